"""Pack documents into fixed-length training sequences, splitting only documents that exceed that length."""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strandloom.bounded import collect_metadata
from strandloom.functions import named_columns
from strandloom.functions.arrays import places
from strandloom.functions.flat import to_arrow_strings
from strandloom.llm.packing_plan import GROUPS, LARGE_SHARE, Placement, plan_packing
from strandloom.llm.tables import nest_rows, unnest_rows, with_position
from strandloom.llm.tasks import chunk_by_text_size
from strandloom.llm.tokenizing import Encoder, Tokenization
from strandloom.storage import stage, staged_result

SEQUENCE_TOKENS = 4096


def _cut(
    batches: Iterator[pa.RecordBatch], encoder: Callable[[], Encoder], capacity: int
) -> Iterator[pa.RecordBatch]:
    for batch in chunk_by_text_size(batches):
        token_ids, doc_offsets = encoder()(batch["text"])
        pieces_per_doc = -(-np.diff(doc_offsets) // capacity)
        doc_indices = np.repeat(np.arange(len(batch)), pieces_per_doc)
        piece_indices = places(pieces_per_doc)
        piece_offsets = np.append(
            doc_offsets[doc_indices] + piece_indices * capacity, len(token_ids)
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "piece": piece_indices.astype(np.int32),
                "start": piece_indices * capacity,
                "length": np.diff(piece_offsets),
                "ids": to_arrow_strings(token_ids, piece_offsets, pa.binary()),
            }
        )


def split_into_pieces(
    docs: DataFrame, tokenization: Tokenization, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Tokenize each document, append the EOS token, and split the result into pieces of ``capacity`` tokens.

    Only a document's last piece may be shorter. Returns ``doc_id``, ``piece`` (from 0), the ``start`` offset in the
    document, ``length`` and ``ids`` (little-endian 32-bit integers). A null or empty text produces one piece with just
    the EOS token. Rows with null or duplicate ids are split like any other. A very long text is encoded in full by one
    task. Other columns aren't read, and empty input returns no rows.
    """
    split_batches = partial(
        _cut, encoder=tokenization.on_workers(docs.sparkSession), capacity=capacity
    )
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "text")
    return texts.mapInArrow(
        split_batches,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )


@staged_result
def place_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    groups: int = GROUPS,
    large_share: float = LARGE_SHARE,
) -> DataFrame:
    """Add ``sequence_id`` and a contiguous ``offset`` to rows with ``doc_id``, ``piece`` and ``length``.

    One packing plan covers the whole table; see ``plan_packing`` for ``groups`` and ``large_share``. It is built from
    a length histogram of at most ``capacity`` entries, and each piece is assigned a slot by its rank. Pieces of equal
    length are ranked by ``doc_id`` and ``piece``, and duplicate rows each get their own slot. A length that is null or
    not between 1 and ``capacity`` raises an error. Existing ``sequence_id`` and ``offset`` columns are replaced, all
    others are preserved, and empty input returns no rows.
    """
    nested = stage(
        nest_rows(pieces, length="bigint(length)", doc_id="doc_id", piece="piece"),
        "pieces",
    )
    histogram = collect_metadata(
        nested.groupBy("length").count(), "lengths", capacity
    ).sort_by("length")
    counts = dict(zip(*histogram.to_pydict().values()))
    if not counts.keys() <= set(range(1, capacity + 1)):
        raise ValueError(f"pieces must have 1 to {capacity} tokens")
    rank_offsets = dict(zip(counts, accumulate(counts.values(), initial=0)))
    placements = [
        (*placement, rank_offsets[placement.length])
        for placement in plan_packing(counts, capacity, groups, large_share)
    ]
    columns = [*Placement._fields, "shorter"]
    plan = pa.table(
        list(np.array(placements, np.int64).reshape(-1, len(columns)).T), columns
    )
    assigned = (
        with_position(nested, "length", "doc_id", "piece")
        .join(F.broadcast(pieces.sparkSession.createDataFrame(plan)), "length")
        .withColumn("nth", F.expr("position - shorter - first_rank"))
        .filter("nth >= 0 AND nth < count")
    )
    return unnest_rows(
        assigned,
        sequence_id="first_sequence + nth div per_sequence",
        offset="first_offset + nth % per_sequence * length",
    )


def pack_sequences(
    docs: DataFrame, tokenization: Tokenization, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Return the packed sequences: ``sequence_id``, unpadded token ``ids``, and the ``pieces`` in each sequence.

    Placement runs on the piece metadata only; the token ids are joined back afterwards.
    """
    join_key_expr = "struct(doc_id, piece, length, xxhash64(ids) AS content)"
    pieces = stage(
        split_into_pieces(docs, tokenization, capacity).selectExpr(
            "*", f"{join_key_expr} AS key"
        ),
        "pieces",
    )
    assigned = place_pieces(pieces.drop("ids"), capacity).join(
        pieces.select("key", "ids").dropDuplicates(["key"]), "key"
    )
    sorted_pieces_expr = "sort_array(collect_list(struct(offset, struct(doc_id, piece, offset, length) AS piece, ids)))"
    return (
        assigned.groupBy("sequence_id")
        .agg(*named_columns(parts=sorted_pieces_expr))
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, X'', (joined, more) -> concat(joined, more)) AS ids",
            "parts.piece AS pieces",
        )
    )
