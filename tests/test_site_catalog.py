"""Tests that known-site catalog lookups read only the requested tiles. All sites are synthetic."""

import gzip
import shutil

import pytest
from pyspark.errors import AnalysisException

from strandloom.operators.site_catalog import SiteCatalog
from strandloom.plans.regions.ranges import region_known_sites
from strandloom.plans.variants.combining import catalog_fetch
from strandloom.sources.inputs import Inputs, Paths
from tests.comparing import assert_tables_equal, expected, collect_sorted_rows
from tests.outputs import read_table_rows
from tests.tables import dictionary, write_tables


def test_saved_catalog_replaces_known_sites_input(spark, awkward, tmp_path):
    assert_tables_equal(
        catalog_fetch(spark, awkward, f"{tmp_path}/out", tile_bits=8),
        expected(awkward, "catalog_fetch"),
    )
    shutil.copytree(
        awkward,
        tmp_path / "tables",
        ignore=shutil.ignore_patterns("known_sites.parquet"),
    )
    source = Paths(tables=f"{tmp_path}/tables", site_catalog=f"{tmp_path}/out/catalog")
    assert_tables_equal(
        catalog_fetch(spark, source), expected(awkward, "catalog_fetch")
    )
    assert_tables_equal(
        region_known_sites(spark, source), expected(awkward, "region_known_sites")
    )


def test_fetch_prunes_tiles_outside_target_panel(spark, tmp_path):
    alleles = [*((pos, "A") for pos in range(100, 20_000, 100)), (150, "C" * 9000)]
    sites = [
        {
            "file_name": "a",
            "contig": "chr1",
            "pos": p,
            "ref_allele": r,
            "alt_alleles": ["T"],
        }
        for p, r in alleles
    ]
    inputs = Inputs(
        spark,
        write_tables(
            tmp_path / "in", known_sites=sites, dict_lines=dictionary(chr1=10**6)
        ),
    )
    SiteCatalog.save(
        inputs.known_sites, inputs.contigs, f"{tmp_path}/whole", tile_bits=10
    )
    tiles = tmp_path.glob("whole/alleles/folder=*")
    excluded_tiles = [
        tile.name for tile in tiles if read_table_rows(tile)[0]["tile"] not in (7, 8)
    ]
    shutil.copytree(
        tmp_path / "whole",
        tmp_path / "part",
        ignore=shutil.ignore_patterns(*excluded_tiles),
    )
    assert len(excluded_tiles) == 18

    source = Paths(targets=f"{tmp_path}/panel.bed.gz", site_catalog=f"{tmp_path}/part")
    (tmp_path / "panel.bed.gz").write_bytes(
        gzip.compress(b"chr1\t8000\t8200\nchr1\t9150\t9160\nchr2\t0\t900\n")
    )
    fetched = collect_sorted_rows(
        catalog_fetch(spark, source), "target_id", "pos", "shared_bases"
    )
    assert fetched == [(0, 150, 200), (0, 8100, 1), (0, 8200, 1)]
    (tmp_path / "panel.bed.gz").write_bytes(gzip.compress(b"chr1\t0\t900\n"))
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        catalog_fetch(spark, source)
