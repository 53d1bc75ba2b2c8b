"""Check that rewriting a region in parallel matches a single sequential pass. Records are synthetic."""

from collections import Counter
from dataclasses import replace
from operator import itemgetter
from random import Random

import pyarrow as pa
import pytest

from strandloom.operators.mate_overlap import MATE_OVERLAP_MASKING
from strandloom.operators.rewriting import RegionRewrite
from strandloom.plans.regions.routing import region_rewrite_step
from strandloom.session import setting
from tests.comparing import assert_tables_equal, expected, collect_sorted_rows
from tests.outputs import region_folders, read_table_rows, list_data_files
from tests.tables import dictionary, record, write_tables


def write_single_region_tables(folder, records) -> str:
    return write_tables(
        folder / "in", alignments=records, dict_lines=dictionary(chr1=2 * 10**9)
    )


def test_mate_overlap_masking_matches_hand_computed_result(spark, tmp_path):
    mates = [
        record(flag=65, pos=100, cigar="4M9000N2M2D4M"),
        record(flag=129, pos=9103, cigar="1S4M1I4M", qual="0123456é89"),
        record(flag=129, pos=500),
        record(flag=65, pos=100),
        record(flag=385, pos=100),
        record(flag=129, pos=100, read_name="other"),
    ]
    actual = collect_sorted_rows(
        region_rewrite_step(spark, write_single_region_tables(tmp_path, mates)),
        "rec_id",
        "qual",
        "masked_bases",
    )
    assert [row for row in actual if row[1:] != ("I" * 10, 0)] == [(2, "01!!456!!!", 5)]


@pytest.mark.parametrize(
    "step", [MATE_OVERLAP_MASKING, replace(MATE_OVERLAP_MASKING, related=())]
)
def test_skewed_region_is_masked_in_parallel(spark, tmp_path, step):
    rng = Random(1)
    cigars = ["10M", "10M", "3S7M", "4M2D6M", "5M1I4M", "5M900N5M"]
    records = [
        record(
            read_name=f"r{read_id}",
            flag=rng.choice([65, 129]),
            pos=pos,
            cigar=rng.choice(cigars),
        )
        for read_id in range(900)
        for pos in [
            1000 if read_id % 3 == 0 else read_id + offset + rng.randrange(6)
            for offset in (0, 0, 900)
        ]
    ]
    rng.shuffle(records)
    tables = write_single_region_tables(tmp_path, records)
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 37):
        actual = region_rewrite_step(
            spark, tables, f"{tmp_path}/out", step=step
        ).toArrow()
    assert_tables_equal(actual, expected(tables, "region_rewrite_step"))
    (folder,) = region_folders(tmp_path / "out/regions").values()
    assert (
        len(list_data_files(folder)) == 8
        and sum(map(bool, actual["masked_bases"].to_pylist())) > 500
    )


def drop_isolated_and_duplicate_dense(rows: list[dict]) -> list[dict]:
    """Set mapq to the nearby record count, drop isolated records, and copy dense ones to a mirrored position."""
    counts_by_pos = Counter(row["pos"] for row in rows)
    rewritten = []
    for row in rows:
        nearby_count = sum(
            counts_by_pos[row["pos"] + offset] for offset in range(-29, 8)
        )
        rewritten += [row | {"mapq": nearby_count}] * (nearby_count > 1)
        rewritten += [row | {"rec_id": -row["rec_id"], "pos": 9000 - row["pos"]}] * (
            nearby_count > 5
        )
    return rewritten


def test_step_can_update_drop_and_add_records_based_on_neighbours(spark, tmp_path):
    def rewrite(batches):
        records = pa.Table.from_batches(batches)
        yield pa.RecordBatch.from_pylist(
            drop_isolated_and_duplicate_dense(records.to_pylist()), records.schema
        )

    records = [
        record(rec_id=rec_id, pos=Random(rec_id).randint(1, 8000))
        for rec_id in range(1, 700)
    ]
    step = RegionRewrite(rewrite, behind=20, ahead=7)
    region_rewrite_step(
        spark,
        write_single_region_tables(tmp_path, records),
        f"{tmp_path}/out",
        step=step,
    )
    (folder,) = region_folders(tmp_path / "out/regions").values()
    get_fields = itemgetter("pos", "rec_id", "mapq")
    assert list(map(get_fields, read_table_rows(folder))) == sorted(
        map(get_fields, drop_isolated_and_duplicate_dense(records))
    )
