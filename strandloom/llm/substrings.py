"""Exact substring deduplication across a corpus, using word windows grouped into super-k-mers.

A window's minimiser is its word n-gram with the smallest hash, so identical windows have identical minimisers.
Consecutive windows usually share a minimiser. Each such run, a super-k-mer, is shuffled to the minimiser's bucket as
one packed string, so a word is shuffled about three times instead of once per window. Within a bucket, windows are
unpacked and sorted by their words. Hashes are used only for bucketing, never to test windows for equality.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strandloom.functions import named_columns
from strandloom.functions.flat import (
    sizes_to_offsets,
    byte_lengths,
    to_arrow_strings,
    iter_batch_slices,
    ranges,
    find_run_offsets,
    flatten_arrow_lists,
)
from strandloom.llm.hashing import integer_hashes, string_hashes, window_hashes
from strandloom.llm.tables import nest_rows, unnest_rows
from strandloom.llm.tasks import CHUNK_BYTES, chunk_by_text_size
from strandloom.llm.words import Words
from strandloom.session import get_shuffle_partitions
from strandloom.storage import stage, staged_result

WINDOW_WORDS = 20
MAX_HOT_MINIMISERS = 1_000_000

_RUNS_PER_BATCH = 100_000
# ``variant`` distinguishes rows that share an id but have different texts.
_POSITION_COLUMNS = ["doc_id", "variant", "start"]
_SPAN_SCHEMA = "doc_id bigint, variant int, start int, words int"
_KEYS = {"doc_id": "bigint(doc_id)", "variant": "hash(text)"}


@dataclass(frozen=True)
class Partitioning:
    """Settings for partitioning windows into buckets. They do not affect the result.

    ``passes`` splits the buckets across that many scans, so only one scan's shuffle files exist at a time.
    To mitigate skew, a minimiser with more than ``hot_runs`` super-k-mers has its windows bucketed by their own hashes.
    The threshold grows with the total number of hot runs, so fewer than ``MAX_HOT_MINIMISERS`` keys are broadcast.
    """

    minimiser_words: int = 5
    passes: int = 2
    hot_runs: int = 2000


class _WindowBatch:
    """The word windows in a batch of texts, each with its batch-relative start index and its minimiser."""

    def __init__(self, texts: pa.Array, width: int, minimiser_words: int):
        self.words, self.width = Words(texts), width
        self.hashes = string_hashes(self.words.strings())
        self.firsts = ranges(
            self.words.bounds[:-1], np.maximum(self.words.counts - width + 1, 0)
        )
        ngram_hashes = window_hashes(self.hashes, minimiser_words)
        # Store the position in the low 32 bits so that a window's minimum key is its leftmost minimum hash.
        keys = ngram_hashes >> 32 << 32 | np.arange(len(ngram_hashes), dtype=np.uint64)
        covered = 1
        ngrams_per_window = width - minimiser_words + 1
        while step := min(covered, ngrams_per_window - covered):
            keys = np.minimum(keys[:-step], keys[step:])
            covered += step
        self.chosen = (keys[self.firsts] & 0xFFFFFFFF).astype(np.int64)
        self.minimisers = ngram_hashes[self.chosen].view(np.int64)

    def runs(self, hot: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each super-k-mer's bucket, start index and word count, given the sorted ``hot`` minimisers."""
        offsets = find_run_offsets(self.chosen)
        buckets = self.minimisers
        run_keys = buckets[offsets[:-1]]
        if (
            len(hot)
            and (
                is_hot := hot.take(np.searchsorted(hot, run_keys), mode="clip")
                == run_keys
            ).any()
        ):
            in_hot_run = np.repeat(is_hot, np.diff(offsets))
            buckets = np.where(
                in_hot_run,
                window_hashes(self.hashes, self.width)[self.firsts].view(np.int64),
                buckets,
            )
            offsets = find_run_offsets(
                self.chosen, np.where(in_hot_run, self.firsts, -1)
            )
        return (
            buckets[offsets[:-1]],
            self.firsts[offsets[:-1]],
            np.diff(offsets) + self.width - 1,
        )


def _count_recurring_minimisers(
    batches: Iterator[pa.RecordBatch], width: int, how: Partitioning
) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_by_text_size(batches):
        buckets, _, _ = _WindowBatch(chunk["text"], width, how.minimiser_words).runs(
            np.empty(0)
        )
        minimisers, run_counts = np.unique(buckets, return_counts=True)
        yield pa.record_batch(
            {
                "minimiser": minimisers[run_counts > 1],
                "runs": run_counts[run_counts > 1],
            }
        )


def _find_hot_minimisers(texts: DataFrame, width: int, how: Partitioning) -> np.ndarray:
    """Return the sorted hot minimisers. Any minimiser frequent enough to cause skew also recurs within batches."""
    counts = texts.select("text").mapInArrow(
        partial(_count_recurring_minimisers, width=width, how=how),
        "minimiser bigint, runs bigint",
    )
    hot = (
        counts.groupBy("minimiser")
        .agg(F.sum("runs").alias("runs"))
        .filter(f"runs > {how.hot_runs}")
    )
    hot = stage(hot, "hot-minimisers")
    threshold = hot.selectExpr(
        f"coalesce(ceil(sum(runs) / {MAX_HOT_MINIMISERS}), 0)"
    ).first()[0]
    return np.sort(hot.filter(f"runs > {threshold}").toArrow()["minimiser"].to_numpy())


def _sort_by_corpus_order(batch: pa.RecordBatch) -> pa.RecordBatch:
    return batch.take(
        np.lexsort([batch[name].to_numpy() for name in reversed(_POSITION_COLUMNS)])
    )


def _find_first_and_repeated_rows(
    batch: pa.RecordBatch, contents: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first row index of each distinct content, and a mask of its duplicates at other corpus positions.

    ``batch`` must be in corpus order.
    """
    _, first_indices, content_ids = np.unique(
        contents, return_index=True, return_inverse=True
    )
    columns = [batch[name].to_numpy() for name in _POSITION_COLUMNS]
    return first_indices, np.logical_or.reduce(
        [column != column[first_indices[content_ids]] for column in columns]
    )


def _merge_spans(spans: pa.RecordBatch) -> pa.RecordBatch:
    """Merge each span, in corpus order, into the previous one if it starts within or at its end and ends no earlier."""
    doc_ids, variants, starts = (spans[name].to_numpy() for name in _POSITION_COLUMNS)
    stops = starts + spans["words"].to_numpy()
    is_new_span = np.zeros(len(spans), bool)
    is_new_span[1:] = (
        (starts[1:] > stops[:-1])
        | (starts[1:] < starts[:-1])
        | (stops[1:] < stops[:-1])
    )
    offsets = find_run_offsets(doc_ids, variants, np.cumsum(is_new_span))
    word_counts = stops[offsets[1:] - 1] - starts[offsets[:-1]]
    return (
        spans.select(_POSITION_COLUMNS)
        .take(offsets[:-1])
        .append_column("words", pa.array(word_counts, pa.int32()))
    )


def _pack_runs(
    batches: Iterator[pa.RecordBatch],
    width: int,
    how: Partitioning,
    hot: Broadcast,
    this_pass: int,
) -> Iterator[pa.RecordBatch]:
    """Yield this pass's packed super-k-mers. Duplicates within a batch are emitted as spans with a null payload."""
    for chunk in chunk_by_text_size(batches):
        windows = _WindowBatch(chunk["text"], width, how.minimiser_words)
        buckets, starts, sizes = windows.runs(hot.value)
        normalised, offsets = windows.words.single_spaced()
        pass_indices = np.flatnonzero(buckets % how.passes == this_pass)
        for indices in np.split(
            pass_indices, range(_RUNS_PER_BATCH, len(pass_indices), _RUNS_PER_BATCH)
        ):
            doc_indices = (
                np.searchsorted(windows.words.bounds, starts[indices], "right") - 1
            )
            byte_ranges = zip(
                offsets[starts[indices]].tolist(),
                offsets[starts[indices] + sizes[indices]].tolist(),
            )
            columns = {
                "doc_id": chunk["doc_id"].take(doc_indices),
                "variant": chunk["variant"].take(doc_indices),
                "start": pa.array(
                    starts[indices] - windows.words.bounds[doc_indices], pa.int32()
                ),
                "words": pa.array(sizes[indices], pa.int32()),
                "bucket": buckets[indices],
                "packed": pa.array(
                    [normalised[start:stop] for start, stop in byte_ranges], pa.binary()
                ),
            }
            runs = _sort_by_corpus_order(pa.record_batch(columns))
            first_indices, is_duplicate = _find_first_and_repeated_rows(
                runs, runs["packed"].dictionary_encode().indices.to_numpy()
            )
            yield runs.take(first_indices)
            duplicates = _merge_spans(runs.filter(is_duplicate))
            span_buckets = (
                integer_hashes(duplicates["doc_id"].to_numpy()).view(np.int64)
                ^ duplicates["start"].to_numpy()
            )
            yield pa.record_batch(
                [
                    *duplicates.columns,
                    span_buckets,
                    pa.nulls(len(duplicates), pa.binary()),
                ],
                list(columns),
            )


def _deduplicate_windows(
    runs: pa.RecordBatch, width: int
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Unpack runs in corpus order; return the spans of duplicate windows and the runs containing a first occurrence."""
    words = Words(runs["packed"])
    window_counts = words.counts - width + 1
    word_ids = words.strings().dictionary_encode().indices.to_numpy()
    contents = sliding_window_view(word_ids, width)[
        ranges(words.bounds[:-1], window_counts)
    ]
    run_indices = np.repeat(np.arange(len(runs)), window_counts)
    windows = pa.record_batch(
        {
            "doc_id": runs["doc_id"].take(run_indices),
            "variant": runs["variant"].take(run_indices),
            "start": ranges(runs["start"].to_numpy(), window_counts).astype(np.int32),
            "words": np.full(len(run_indices), width, np.int32),
        }
    )
    first_indices, is_duplicate = _find_first_and_repeated_rows(
        windows, contents.view(f"S{width * word_ids.itemsize}").ravel()
    )
    return _merge_spans(windows.filter(is_duplicate)), runs.filter(
        np.bincount(run_indices[first_indices], minlength=len(runs)) > 0
    )


def _find_duplicate_spans(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield the spans to remove, given batches sorted by bucket. A bucket with a single run has no duplicates.

    When a bucket may continue in the next batch, only runs containing a window's first occurrence are buffered.
    Memory therefore scales with the bucket's distinct windows, regardless of the number of duplicates.
    """
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        yield batch.filter(batch["packed"].is_null()).select(
            [*_POSITION_COLUMNS, "words"]
        )
        runs = pa.concat_batches([*pending, batch.filter(batch["packed"].is_valid())])
        last_bucket = batch["bucket"][-1].as_py()
        bucket_sizes = np.diff(find_run_offsets(runs["bucket"].to_numpy()))
        runs = runs.filter(
            np.repeat(bucket_sizes > 1, bucket_sizes)
            | (runs["bucket"].to_numpy() == last_bucket)
        )
        pending = []
        if len(runs):
            spans, retained_runs = _deduplicate_windows(
                _sort_by_corpus_order(runs), width
            )
            pending = [
                retained_runs.filter(retained_runs["bucket"].to_numpy() == last_bucket)
            ]
            yield spans


@staged_result
def repeated_spans(
    docs: DataFrame,
    window_words: int = WINDOW_WORDS,
    how: Partitioning = Partitioning(),
) -> DataFrame:
    """Return the ``spans`` (``start``, ``words``) of duplicate windows for each text that has any. Spans may overlap."""
    if not 1 <= how.minimiser_words <= window_words or how.passes < 1:
        raise ValueError(
            "a minimiser must fit into a window, and there must be at least one pass"
        )
    spark = docs.sparkSession
    texts = docs.filter("doc_id IS NOT NULL").select(*named_columns(**_KEYS), "text")
    hot = spark.sparkContext.broadcast(_find_hot_minimisers(texts, window_words, how))

    def find_spans_for_pass(this_pass: int) -> DataFrame:
        pack = partial(
            _pack_runs, width=window_words, how=how, hot=hot, this_pass=this_pass
        )
        runs = texts.mapInArrow(pack, f"{_SPAN_SCHEMA}, bucket bigint, packed binary")
        partitioned = runs.repartition(
            get_shuffle_partitions(spark), "bucket"
        ).sortWithinPartitions("bucket")
        return stage(
            partitioned.mapInArrow(
                partial(_find_duplicate_spans, width=window_words), _SPAN_SCHEMA
            ),
            "spans",
        )

    spans = reduce(DataFrame.union, map(find_spans_for_pass, range(how.passes)))
    return spans.groupBy(*_KEYS).agg(
        *named_columns(spans="collect_set(struct(start, words))")
    )


def _remove_spans(
    texts: pa.Array, starts: pa.ListArray, sizes: pa.ListArray
) -> pa.StructArray:
    """Remove the words in the given spans from each text, along with their trailing whitespace."""
    words = Words(texts)
    (span_starts, span_offsets), (lengths, _) = flatten_arrow_lists(
        starts
    ), flatten_arrow_lists(sizes)
    span_starts = span_starts + np.repeat(words.bounds[:-1], np.diff(span_offsets))
    n_bins = len(words.starts) + 1
    is_removed = (
        np.cumsum(
            np.bincount(span_starts, minlength=n_bins)
            - np.bincount(span_starts + lengths, minlength=n_bins)
        )
        > 0
    )
    removed_indices = np.flatnonzero(is_removed)
    n_removed = np.diff(np.searchsorted(removed_indices, words.bounds))

    padding_offsets = words.text_bounds[1:] - 1
    stops = np.minimum(
        np.append(words.starts, len(words.data))[removed_indices + 1],
        np.repeat(padding_offsets, n_removed),
    )
    removed_lengths = stops - words.starts[removed_indices]
    keep_mask = np.ones(len(words.data), bool)
    keep_mask[padding_offsets] = keep_mask[
        ranges(words.starts[removed_indices], removed_lengths)
    ] = False
    text_offsets = (
        words.text_bounds
        - np.arange(len(texts) + 1)
        - sizes_to_offsets(removed_lengths)[sizes_to_offsets(n_removed)]
    )
    columns = [
        to_arrow_strings(words.data[keep_mask], text_offsets),
        words.counts,
        n_removed,
    ]
    return pa.StructArray.from_arrays(columns, ["text", "n_words", "n_removed"])


def _remove_spans_in_chunks(
    texts: pa.Array, starts: pa.Array, sizes: pa.Array
) -> pa.Array:
    chunks = iter_batch_slices(byte_lengths(texts), CHUNK_BYTES)
    return pa.concat_arrays(
        [_remove_spans(texts[chunk], starts[chunk], sizes[chunk]) for chunk in chunks]
    )


def _with_deduplicated_text(
    docs: DataFrame, window_words: int, how: Partitioning
) -> DataFrame:
    with_spans = nest_rows(docs, **_KEYS).join(
        repeated_spans(docs, window_words, how), list(_KEYS), "left"
    )
    # Mark the UDF as nondeterministic so that Catalyst does not evaluate it again for a filter on its result.
    remove_spans_udf = F.arrow_udf(
        _remove_spans_in_chunks, "text string, n_words bigint, n_removed bigint"
    ).asNondeterministic()
    return with_spans.select(
        "row", remove_spans_udf("row.text", "spans.start", "spans.words").alias("cut")
    )


def remove_repeats(
    docs: DataFrame,
    window_words: int = WINDOW_WORDS,
    how: Partitioning = Partitioning(),
) -> DataFrame:
    """Remove duplicate passages from each row's ``text``, adding ``n_words`` (before removal) and ``n_removed``.

    A word is removed if it is in a window of ``window_words`` words that also occurs in a document with a smaller id
    or earlier in the same document. Windows are compared on the original input, and remaining text keeps its spacing.

    Texts shorter than one window, null texts and rows with a null id are unchanged. Identical rows do not count as
    duplicates of each other and get the same result; different texts with the same id are ordered by hash.
    Each text is processed by one task, using memory proportional to its length. Existing ``n_words`` and
    ``n_removed`` columns are overwritten and all others are preserved. Empty input produces empty output.
    """
    deduplicated = _with_deduplicated_text(docs, window_words, how)
    return unnest_rows(
        deduplicated,
        text="nvl2(row.text, cut.text, NULL)",
        n_words="cut.n_words",
        n_removed="cut.n_removed",
    )


def deduplicate_passages(
    docs: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Deduplicate like ``remove_repeats``, but add no columns and drop rows whose words were all removed."""
    deduplicated = _with_deduplicated_text(docs, window_words, Partitioning())
    return unnest_rows(
        deduplicated.filter("cut.n_removed < greatest(cut.n_words, 1)"),
        text="nvl2(row.text, cut.text, NULL)",
    )
