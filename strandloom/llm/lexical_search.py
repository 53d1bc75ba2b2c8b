"""BM25 ranking of a corpus for a set of search items (queries), indexing the items instead of the corpus.

An inverted index over the items' terms is broadcast. Each document's term counts are scored against it once, and every
task keeps a top-k heap of documents per item. Only these heaps are shuffled, so neither a frequent term nor a large
group of duplicates can cause skew. Everything but the logarithm uses integer arithmetic, which makes ties exact.
"""

import heapq
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from strandloom import storage
from strandloom.bounded import collect_metadata
from strandloom.counters import counted
from strandloom.functions import derive_columns, named_columns
from strandloom.functions.arrays import text_bytes
from strandloom.functions.flat import (
    sizes_to_offsets,
    byte_lengths,
    to_arrow_strings,
    to_arrow_lists,
    iter_batch_slices,
    ranges,
    flatten_arrow_lists,
)
from strandloom.llm.tasks import cache_per_worker, chunk_by_text_size
from strandloom.llm.words import SPACE, Words

MAX_BLOCK_BYTES = 4 << 20

_HIT_SCHEMA = "item_id bigint, doc_id bigint, score bigint"
_MAX_BATCH_POSTINGS = 1 << 20
# Pre-merge the heaps in groups of this many tasks, so that the final merge stays small however many tasks there are.
_HEAPS_PER_MERGE = 1024

# Terms consist of digits, letters and non-ASCII bytes. This table lowercases A-Z and maps non-term bytes to spaces.
_TERM_BYTES = np.frombuffer(
    bytes(b if b > 0x7F or chr(b).isalnum() else SPACE for b in range(256)).lower(),
    np.uint8,
)


@dataclass(frozen=True)
class Bm25:
    """BM25 parameters as scaled integers: term frequency saturation (k1) and length normalization (b)."""

    k1_tenths: int = 12
    b_percent: int = 25

    def __post_init__(self):
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError("k1 can't be negative, and b is a percentage")

    @staticmethod
    def weights(holders: np.ndarray, documents: int) -> np.ndarray:
        """Return each term's IDF in thousandths, given its document frequency in ``holders``."""
        ratios = (
            (2 * documents + 2) / (2 * doc_freq + 1) for doc_freq in holders.tolist()
        )
        return np.fromiter(
            (math.floor(1000 * math.log(ratio)) for ratio in ratios), np.int64
        )

    def dampings(
        self, doc_lengths: np.ndarray, documents: int, terms: int
    ) -> np.ndarray:
        """Return each document's length norm for the BM25 denominator. The intermediate product can exceed 64 bits."""
        relative_lengths = np.fromiter(
            (
                self.b_percent * length * documents // terms
                for length in doc_lengths.tolist()
            ),
            np.int64,
        )
        return self.k1_tenths * (100 - self.b_percent + relative_lengths)

    @staticmethod
    def saturated(counts: np.ndarray, length_norms: np.ndarray) -> np.ndarray:
        """Return the saturated term frequencies, in millionths."""
        return 1_000_000_000 * counts // (1000 * counts + length_norms)


def _extract_terms(texts: pa.Array) -> Words:
    return Words(
        to_arrow_strings(
            _TERM_BYTES[text_bytes(texts)], sizes_to_offsets(byte_lengths(texts))
        )
    )


def _pair_counts(
    keys: np.ndarray, values: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count the distinct values of each of ``count`` keys, returning offsets, values and counts in CSR layout."""
    pairs, frequencies = np.unique(
        keys.astype(np.int64) << 32 | values, return_counts=True
    )
    return (
        np.searchsorted(pairs, np.arange(count + 1) << 32),
        pairs.astype(np.int32),
        frequencies.astype(np.int32),
    )


class ItemIndex:
    """An inverted index that maps each of ``terms`` to the items containing it and their term frequencies."""

    def __init__(self, items: pa.Table):
        self.item_ids, item_nos = np.unique(
            items["item_id"].to_numpy(), return_inverse=True
        )
        tokens = _extract_terms(items["text"].combine_chunks())
        encoded = tokens.strings().dictionary_encode()
        self.terms = encoded.dictionary
        token_item_nos = np.repeat(item_nos, tokens.counts)
        offsets, self._item_nos, self._repeats = _pair_counts(
            encoded.indices.to_numpy(), token_item_nos, len(self.terms)
        )
        self._starts = offsets[:-1]
        self.sizes = np.diff(offsets)

    def count_terms(self, docs: pa.RecordBatch) -> pa.RecordBatch:
        """Return each document's total token count as ``length``, with its indexed ``terms`` and their ``counts``."""
        tokens = _extract_terms(docs["text"])
        term_nos = pc.index_in(tokens.strings(), self.terms).fill_null(-1).to_numpy()
        token_doc_nos = np.repeat(np.arange(len(docs)), tokens.counts)
        is_indexed = term_nos >= 0
        offsets, terms, counts = _pair_counts(
            token_doc_nos[is_indexed], term_nos[is_indexed], len(docs)
        )
        columns = [
            docs["doc_id"],
            tokens.counts,
            to_arrow_lists(terms, offsets),
            to_arrow_lists(counts, offsets),
        ]
        return pa.record_batch(columns, ["doc_id", "length", "terms", "counts"])

    def scores(
        self, terms: np.ndarray, offsets: np.ndarray, values: np.ndarray
    ) -> np.ndarray:
        """Accumulate each document's term scores over the posting lists into a document-by-item matrix."""
        scores = np.zeros((len(offsets) - 1, len(self.item_ids)), np.int64)
        sizes = self.sizes[terms]
        postings = ranges(self._starts[terms], sizes)
        row_starts = np.repeat(
            np.arange(0, scores.size, len(self.item_ids)), np.diff(offsets)
        )
        flat_indices = np.repeat(row_starts, sizes) + self._item_nos[postings]
        np.add.at(
            scores.reshape(-1),
            flat_indices,
            np.repeat(values, sizes) * self._repeats[postings],
        )
        return scores


class _TopKHeaps:
    """Per-item min-heaps of the top ``k`` documents so far. Once a heap is full, a new document must beat its root."""

    def __init__(self, num_items: int, k: int):
        self._k = k
        self._heaps = [[] for _ in range(num_items)]
        self._bar_scores = np.zeros(num_items, np.int64)
        self._bar_ids = np.full(num_items, np.iinfo(np.int64).min)

    def offer(self, doc_ids: np.ndarray, scores: np.ndarray) -> None:
        wins_tie = (scores == self._bar_scores) & (doc_ids[:, None] < self._bar_ids)
        doc_nos, item_nos = np.nonzero((scores > self._bar_scores) | wins_tie)
        for item_no, score, doc_id in zip(
            item_nos.tolist(),
            scores[doc_nos, item_nos].tolist(),
            doc_ids[doc_nos].tolist(),
        ):
            heap = self._heaps[item_no]
            (heapq.heappush if len(heap) < self._k else heapq.heappushpop)(
                heap, (score, -doc_id)
            )
            if len(heap) == self._k:
                self._bar_scores[item_no], self._bar_ids[item_no] = (
                    heap[0][0],
                    -heap[0][1],
                )

    def hits(self, item_ids: np.ndarray) -> pa.RecordBatch:
        rows = [
            (item_id, -neg_doc_id, score)
            for item_id, heap in zip(item_ids, self._heaps)
            for score, neg_doc_id in heap
        ]
        return pa.record_batch(
            list(np.array(rows, np.int64).reshape(-1, 3).T),
            ["item_id", "doc_id", "score"],
        )


@dataclass(frozen=True)
class _Bm25Scorer:
    """Scores documents against an item index using corpus-wide statistics."""

    index: ItemIndex
    bm25: Bm25
    weights: np.ndarray
    documents: int
    terms: int

    def best(self, batches: Iterator[pa.RecordBatch], k: int) -> pa.RecordBatch:
        num_items = len(self.index.item_ids)
        heaps = _TopKHeaps(num_items, k)
        for batch in batches:
            terms, offsets = flatten_arrow_lists(batch["terms"])
            for batch_slice in iter_batch_slices(
                np.diff(sizes_to_offsets(self.index.sizes[terms])[offsets]) + num_items,
                _MAX_BATCH_POSTINGS,
            ):
                heaps.offer(
                    batch["doc_id"][batch_slice].to_numpy(),
                    self._scores(batch[batch_slice]),
                )
        return heaps.hits(self.index.item_ids)

    def _scores(self, docs: pa.RecordBatch) -> np.ndarray:
        (terms, offsets), counts = flatten_arrow_lists(docs["terms"]), docs[
            "counts"
        ].flatten().to_numpy().astype(np.int64)
        length_norms = np.repeat(
            self.bm25.dampings(docs["length"].to_numpy(), self.documents, self.terms),
            np.diff(offsets),
        )
        return self.index.scores(
            terms,
            offsets,
            self.weights[terms] * self.bm25.saturated(counts, length_norms),
        )


def _count_terms(
    index: Callable[[], ItemIndex], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    return map(index().count_terms, chunk_by_text_size(batches))


def _score_partition(
    scorer: Callable[[], _Bm25Scorer], k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    yield scorer().best(batches, k)


def _select_top_k(hits: DataFrame, k: int, partition_by: str) -> DataFrame:
    ranked = derive_columns(
        hits,
        rank=f"row_number() OVER (PARTITION BY {partition_by} ORDER BY score DESC, doc_id)",
    )
    return ranked.filter(f"rank <= {k}")


@storage.staged_result
def _search_block(texts: DataFrame, index: ItemIndex, k: int, bm25: Bm25) -> DataFrame:
    """Search one block of items in a single corpus scan, reusing staged term counts for statistics and scoring."""
    spark = texts.sparkSession
    schema = "doc_id bigint, length bigint, terms array<int>, counts array<int>"
    term_counts = texts.mapInArrow(
        partial(_count_terms, cache_per_worker(spark, lambda: index)), schema
    )
    term_counts, corpus_stats = counted(
        term_counts, documents="count_if(length > 0)", terms="coalesce(sum(length), 0L)"
    )
    term_counts = storage.stage(term_counts, "term-counts")

    term_stats = collect_metadata(
        term_counts.selectExpr("explode(terms) AS term").groupBy("term").count(),
        "terms",
    )
    doc_freqs = np.zeros(len(index.terms), np.int64)
    doc_freqs[term_stats["term"].to_numpy()] = term_stats["count"].to_numpy()
    scorer = _Bm25Scorer(
        index,
        bm25,
        bm25.weights(doc_freqs, corpus_stats.get["documents"]),
        **corpus_stats.get,
    )

    matching_docs = term_counts.filter("doc_id IS NOT NULL AND size(terms) > 0")
    hits = matching_docs.mapInArrow(
        partial(_score_partition, cache_per_worker(spark, lambda: scorer), k),
        _HIT_SCHEMA,
    )
    partial_top_k = _select_top_k(
        derive_columns(hits, merge=f"spark_partition_id() div {_HEAPS_PER_MERGE}"),
        k,
        "item_id, merge",
    )
    return _select_top_k(partial_top_k, k, "item_id").select(
        "item_id", "rank", "doc_id", "score"
    )


def _blocks(items: DataFrame, max_bytes: int) -> Iterator[pa.Table]:
    """Yield blocks of items in id order. A block's text may exceed ``max_bytes``, but by less than its last item."""
    items = (
        items.filter("item_id IS NOT NULL AND text != ''")
        .select(items["item_id"].cast("bigint"), "text")
        .distinct()
    )
    sizes = collect_metadata(
        items.groupBy("item_id").agg(*named_columns(size="sum(octet_length(text))")),
        "items",
    )
    item_ids, sizes = (column.to_numpy() for column in sizes.sort_by("item_id").columns)
    for block in iter_batch_slices(sizes, max_bytes):
        yield items.filter(
            items["item_id"].between(int(item_ids[block][0]), int(item_ids[block][-1]))
        ).toArrow()


def search(
    docs: DataFrame,
    items: DataFrame,
    k: int,
    bm25: Bm25 = Bm25(),
    max_block_bytes: int = MAX_BLOCK_BYTES,
) -> DataFrame:
    """Return ``rank``, ``doc_id`` and ``score`` of the top ``k`` documents for each item (``item_id``, ``text``).

    A term is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. A term repeated in an item
    counts each time. Only positive scores are ranked, and ties go to the smaller ``doc_id``. Items are broadcast in
    blocks of ``max_block_bytes``, each of which costs one corpus scan. The block size doesn't affect the result.

    Null or empty text has no terms: such documents are excluded from the statistics, and such items produce no rows,
    nor do items with a null id. ``docs`` is not deduplicated, so a duplicate row is counted and ranked twice. A row
    with a null id counts in the statistics but isn't ranked. Distinct texts with the same ``item_id`` form one item.
    Texts are never truncated, so memory use scales with the longest. Empty input returns no rows, and no other
    columns are read.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "text")
    block_results = [
        _search_block(texts, ItemIndex(block), k, bm25)
        for block in _blocks(items, max_block_bytes)
    ]
    empty_result = storage.read_table(
        docs.sparkSession, "item_id bigint, rank int, doc_id bigint, score bigint"
    )
    return reduce(DataFrame.union, block_results, empty_result)
