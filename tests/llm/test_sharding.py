"""Tests that shards have balanced row counts, contiguous slots and the same source distribution as the corpus."""

import zlib
from collections import Counter
from random import Random

import pyarrow.parquet as pq
import pytest

from strandloom.llm.queries import mixed_shards
from strandloom.llm.sharding import assign_shards, write_shards
from strandloom.session import setting
from tests.llm.corpora import CONFLICTING_COLUMNS, sort_rows, documents, edge_case_rows

SCHEMA = "doc_id bigint, source string"
MIXTURE = {"web": 700, "books": 200, None: 95, "": 7, "rare": 1}


def mixed_rows() -> list[tuple]:
    sources = list(Counter(MIXTURE).elements())
    Random(4).shuffle(sources)
    return list(enumerate(sources))


def assert_shards_balanced_and_contiguous(rows, shards: int) -> None:
    slots_by_shard = [
        sorted(row.slot for row in rows if row.shard == shard)
        for shard in range(shards)
    ]
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard)
    assert (
        sum(map(len, slots_by_shard)) == len(rows)
        and max(map(len, slots_by_shard)) - min(map(len, slots_by_shard)) <= 1
    )


def test_shard_prefixes_preserve_source_distribution(spark):
    rows = assign_shards(documents(spark, mixed_rows(), SCHEMA), 8).collect()
    assert_shards_balanced_and_contiguous(rows, 8)
    assert sort_rows(row[:2] for row in rows) == sort_rows(mixed_rows())
    for shard in range(8):
        for prefix_length in (30, 126):
            counts = Counter(
                row.source
                for row in rows
                if row.shard == shard and row.slot < prefix_length
            )
            assert all(
                abs(counts[source] - size * counts.total() / len(rows)) <= 2
                for source, size in MIXTURE.items()
            )


def test_matches_reference_interleaving(spark):
    docs_df = documents(spark, mixed_rows(), SCHEMA)
    source_counts, sort_keys = Counter(), []
    for doc_hash, doc_id, source in sorted(
        docs_df.selectExpr("xxhash64(0L, doc_id)", "doc_id", "source").collect()
    ):
        sort_keys.append(
            ((source_counts[source] + 0.5) / MIXTURE[source], doc_hash, doc_id)
        )
        source_counts[source] += 1
    shards = [[] for _ in range(8)]
    for position, (_, _, doc_id) in enumerate(sorted(sort_keys)):
        shards[position * 8 // len(sort_keys)].append(doc_id)
    expected = [
        (doc_id, shard, slot)
        for shard, doc_ids in enumerate(shards)
        for slot, doc_id in enumerate(doc_ids)
    ]
    assert sort_rows(
        assign_shards(docs_df, 8).select("doc_id", "shard", "slot")
    ) == sort_rows(expected)


def test_assignment_depends_on_seed_but_not_partitioning(spark):
    docs_df = documents(spark, mixed_rows(), SCHEMA)
    baseline = sort_rows(assign_shards(docs_df, 3))
    with setting(spark, "spark.sql.shuffle.partitions", 7):
        assert sort_rows(assign_shards(docs_df.repartition(5), 3)) == baseline
    assert sort_rows(assign_shards(docs_df, 3, seed=1)) != baseline


@pytest.mark.parametrize("count", [0, 3])
def test_fewer_rows_than_shards(spark, count):
    rows = assign_shards(documents(spark, mixed_rows()[:count], SCHEMA), 8).collect()
    assert len(rows) == count
    assert_shards_balanced_and_contiguous(rows, 8)


def test_written_shards_contain_all_edge_case_rows_in_slot_order(spark, tmp_path):
    rows = [(*row, ["web", None][len(row[1] or "") % 2]) for row in edge_case_rows()]
    write_shards(
        documents(spark, rows, "doc_id bigint, text string, source string"),
        f"{tmp_path}/shards",
        4,
    )
    written_rows = []
    for shard in range(4):
        files = sorted((tmp_path / f"shards/shard={shard}").glob("*.parquet"))
        shard_rows = [
            row for file in files for row in pq.ParquetFile(file).read().to_pylist()
        ]
        assert [row["slot"] for row in shard_rows] == list(range(len(shard_rows)))
        written_rows += shard_rows
    assert sort_rows(
        (row["doc_id"], row["text"], row["source"]) for row in written_rows
    ) == sort_rows(rows)
    assert {row[name] for row in written_rows for name in CONFLICTING_COLUMNS} == {
        "kept"
    }


def test_sample_corpus_checksums_match_and_shards_are_balanced(spark, data_dir):
    rows = mixed_shards(spark, str(data_dir / "sf0.001")).collect()
    docs = pq.read_table(data_dir / "sf0.001/documents.parquet").to_pydict()
    texts = zip(docs["doc_id"], map(str.encode, docs["text"]))
    assert sort_rows(row[:4] for row in rows) == sort_rows(
        (doc_id, len(text) + 1, zlib.crc32(text), "rows") for doc_id, text in texts
    )
    assert_shards_balanced_and_contiguous(rows, 8)
