"""Test that sketches stay within their error bounds and models beat their baselines on held-out data."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from strandloom.operators.recalibration import predict_errors
from strandloom.plans.quality.jobs import (
    approx_insert_size_quantiles,
    base_error_model,
    recalibrate_base_qualities,
    recalibration_table,
)
from strandloom.plans.regions.planning import (
    approx_balanced_regions,
    approx_pileup_hotspots,
)
from strandloom.plans.regions.routing import approx_region_complexity
from strandloom.plans.variants.analysis import call_confidence_model
from strandloom.sources.inputs import Paths
from tests.comparing import expected, collect_sorted_rows
from tests.tables import (
    dictionary,
    genome_blocks,
    lines,
    mutate_bases,
    random_bases,
    record,
    write_tables,
)


@pytest.fixture(params=["awkward", "sample"])
def tables(request, awkward, data_dir):
    return awkward if request.param == "awkward" else str(data_dir / "sf0.1")


def expected_measured_records(tables):
    return (
        expected(tables, "measured_records")
        .drop_columns(["seq", "qual", "tags", "written_at"])
        .to_pylist()
    )


def assert_rank(sorted_values, value, target_rank, tolerance):
    lower_rank = bisect_left(sorted_values, value)
    upper_rank = bisect_right(sorted_values, value)
    assert (
        lower_rank < upper_rank
        and lower_rank <= target_rank + tolerance
        and upper_rank >= target_rank - tolerance
    )


def test_balanced_region_boundaries(spark, tables):
    contig_index = {
        row["contig"]: row["contig_idx"]
        for row in expected(tables, "read_dictionary").to_pylist()
    }
    positions = sorted(
        (contig_index[r["contig"]], r["pos"])
        for r in expected_measured_records(tables)
        if r["is_placed"] and r["contig"] in contig_index
    )
    boundaries = collect_sorted_rows(approx_balanced_regions(spark, tables))
    assert [boundary[0] for boundary in boundaries] == list(range(1, 1260))
    for cut_no, contig, pos in boundaries:
        assert_rank(
            positions,
            (contig_index[contig], pos),
            cut_no * len(positions) / 1260,
            len(positions) / 10_000 + 1,
        )


def test_insert_size_quantiles(spark, tables):
    sizes = defaultdict(list)
    for row in sorted(expected_measured_records(tables), key=lambda row: row["tlen"]):
        if row["flag"] & 2319 == 3 and row["tlen"] > 0:
            sizes[row["lib"]].append(row["tlen"])
    quantiles = collect_sorted_rows(approx_insert_size_quantiles(spark, tables))
    assert len(quantiles) == 7 * len(sizes)
    for lib, percentile, record_count, size in quantiles:
        assert record_count == len(sizes[lib])
        assert_rank(
            sizes[lib], size, record_count * percentile / 100, record_count / 1000 + 1
        )


def test_hotspots_are_exact(spark, tables):
    counts = Counter(
        (row["contig"], row["pos"])
        for row in expected_measured_records(tables)
        if row["is_placed"]
    )
    total = counts.total()
    expected_rows = sorted(
        (*start, count, total)
        for start, count in counts.items()
        if count >= 0.002 * total
    )
    assert (
        expected_rows
        and collect_sorted_rows(approx_pileup_hotspots(spark, tables)) == expected_rows
    )


def test_region_complexity(spark, tables):
    home_regions = {
        row["rec_id"]: row["region_id"]
        for row in expected(tables, "assign_regions").to_pylist()
        if row["is_home"]
    }
    reads_by_region = defaultdict(list)
    for row in expected_measured_records(tables):
        if row["rec_id"] in home_regions and row["is_placed"] and row["is_primary"]:
            reads_by_region[home_regions[row["rec_id"]]].append(
                (row["read_name"], (row["contig"], row["five_prime"], row["flag"] & 16))
            )
    estimates = collect_sorted_rows(approx_region_complexity(spark, tables))
    assert [row[:2] for row in estimates] == sorted(
        (region, len(rows)) for region, rows in reads_by_region.items()
    )
    for region, _, *approx_counts in estimates:
        for approx_count, values in zip(approx_counts, zip(*reads_by_region[region])):
            assert abs(approx_count - len(set(values))) <= max(
                2, 0.05 * len(set(values))
            )


def log_loss(bins, probability):
    matches = bins.observations - bins.mismatches
    return (
        -(
            bins.mismatches * np.log(probability) + matches * np.log1p(-probability)
        ).sum()
        / bins.observations.sum()
    )


def test_base_error_model_beats_reported_scores_and_constant_baseline(spark, data_dir):
    tables = str(data_dir / "sf0.01")
    observations = expected(tables, "base_observations").to_pandas()
    bins = base_error_model(spark, tables).toPandas()
    assert bins.observations.sum() == observations.held_out.sum()
    assert (
        bins.mismatches.sum() == observations[observations.held_out].is_mismatch.sum()
    )
    loss = log_loss(bins, bins.error_probability)
    assert loss < log_loss(bins, np.minimum(10 ** (-bins.score / 10), 0.75))
    assert loss < 0.9 * log_loss(
        bins, observations[~observations.held_out].is_mismatch.mean()
    )


def test_base_error_model_predicts_every_held_out_covariate_bin(spark, awkward):
    held_out = [
        row
        for row in expected(awkward, "base_observations").to_pylist()
        if row["held_out"]
    ]
    bins = base_error_model(spark, awkward).collect()
    assert {row[:3]: row.observations for row in bins} == Counter(
        tuple(row.values())[1:4] for row in held_out
    )
    assert all(0 < row.error_probability < 1 for row in bins)


def test_held_out_bases_do_not_leak_into_error_model(spark, tmp_path):
    genome = random_bases(Random(1), 300)

    def fit_predict(tables_dir, mismatch_offsets):
        reads = {
            pos: mutate_bases(
                genome[pos - 1 : pos + 19], *(mismatch_offsets if pos % 2 else [3])
            )
            for pos in range(1, 200)
        }
        records = [record(pos=pos, seq=seq) for pos, seq in reads.items()]
        tables = write_tables(
            tables_dir, alignments=records, ref_blocks=genome_blocks("chr1", genome)
        )
        return [
            row[1]
            for row in collect_sorted_rows(
                base_error_model(spark, tables), "cycle", "error_probability"
            )
        ]

    assert fit_predict(tmp_path / "clean", []) == pytest.approx(
        fit_predict(tmp_path / "noisy", [12, 15])
    )


def test_recalibrated_scores_match_per_base_model_predictions(spark, awkward, tmp_path):
    long_read = record(rec_id=0, flag=16, seq="A" * 1100, read_group="unseen")
    records = [long_read, *pq.read_table(f"{awkward}/alignments.parquet").to_pylist()]
    base_error_model(spark, awkward, str(tmp_path / "out"))
    model_path = str(tmp_path / "out/model")

    def get_covariates(row):
        cycles = (
            range(len(row["qual"]), 0, -1)
            if row["flag"] & 16
            else range(1, len(row["qual"]) + 1)
        )
        return [
            (row["read_group"], ord(qual_char) - 33, cycle)
            for qual_char, cycle in zip(row["qual"], cycles)
        ]

    valid_records = [
        row
        for row in records
        if row["qual"] is not None and all("!" <= c <= "~" for c in row["qual"])
    ]
    bins = {covariates for row in valid_records for covariates in get_covariates(row)}
    bins_df = spark.createDataFrame(
        list(bins), "read_group string, score int, cycle int"
    )
    predictions = predict_errors(bins_df, spark.read.parquet(model_path)).collect()
    qual_chars = {
        row[:3]: chr(33 + int(np.rint(-10 * np.log10(row.error_probability))))
        for row in predictions
    }
    expected_quals = {row["rec_id"]: (False, row["qual"]) for row in records}
    expected_quals |= {
        row["rec_id"]: (True, "".join(map(qual_chars.get, get_covariates(row))))
        for row in valid_records
    }
    result = recalibrate_base_qualities(
        spark, write_tables(tmp_path / "in", alignments=records), model=model_path
    )
    assert {
        row.rec_id: (row.recalibrated, row.qual) for row in result.collect()
    } == expected_quals


def test_recalibrated_scores_predict_mismatches_per_read_group(
    spark, data_dir, tmp_path
):
    tables = str(data_dir / "sf0.01")
    recalibrate_base_qualities(spark, tables, str(tmp_path / "out"))
    bins = recalibration_table(
        spark, Paths(tables=tables, alignments=str(tmp_path / "out/records"))
    ).toPandas()
    groups = (
        bins.assign(promised=bins.observations * 10 ** (-bins.score / 10))
        .groupby("read_group")
        .sum()
    )
    assert list(groups.promised) == pytest.approx(list(groups.mismatches), rel=0.1)


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def test_call_confidence_beats_ranking_by_quality(spark, data_dir):
    tables = str(data_dir / "sf0.01")
    best_calls = expected(tables, "combine_variants_best").to_pandas()
    calls = (
        call_confidence_model(spark, tables)
        .toPandas()
        .merge(best_calls)
        .query("held_out")
    )
    baseline_auc = area_under_curve(calls.qual.fillna(-1), calls.is_known)
    assert area_under_curve(calls.confidence, calls.is_known) > baseline_auc + 0.03


def test_call_confidence_scores_calls_with_malformed_annotations(spark, awkward):
    scored = call_confidence_model(spark, awkward)
    expected_labels = sorted(
        (row["contig"], row["pos"], row["is_known"])
        for row in expected(awkward, "annotate_calls").to_pylist()
    )
    assert collect_sorted_rows(scored, "contig", "pos", "is_known") == expected_labels
    assert all(
        0 <= row.confidence <= 1 and row.held_out == (row.pos % 3 == 0)
        for row in scored.collect()
    )


def test_held_out_labels_do_not_leak_into_confidence_model(spark, tmp_path):
    calls = lines(
        {
            "a.vcf": [
                f"chr1\t{pos}\t.\tA\tC\t{pos}\tPASS\tDP={pos % 7}"
                for pos in range(1, 90)
            ]
        }
    )

    def fit_predict(tables_dir, known_positions):
        sites = [
            {
                "file_name": "k",
                "contig": "chr1",
                "pos": pos,
                "ref_allele": "A",
                "alt_alleles": ["C"],
            }
            for pos in known_positions
        ]
        tables = write_tables(
            tables_dir,
            vcf_lines=calls,
            known_sites=sites,
            dict_lines=dictionary(chr1=99),
        )
        return [
            row[1]
            for row in collect_sorted_rows(
                call_confidence_model(spark, tables), "pos", "confidence"
            )
        ]

    train_positions = [pos for pos in range(40, 90) if pos % 3]
    assert fit_predict(tmp_path / "a", train_positions) == pytest.approx(
        fit_predict(tmp_path / "b", [*train_positions, *range(3, 40, 3)])
    )
