"""Shuffle and broadcast sizes in alignment and variant calling stay small as input grows. Sequences are synthetic."""

import re
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strandloom import bounded, catalog
from strandloom.operators import (
    calling,
    genome,
    genome_index,
    placement,
    salting,
    seed_filter,
)
from strandloom.operators.regions import EvenRegions
from strandloom.operators.routing import route
from strandloom.operators.splicing import SplicedSearch
from strandloom.sinks import stored
from strandloom.sources.fastq import parse_valid_reads
from strandloom.sources.inputs import Inputs
from tests.comparing import collect_sorted_rows
from tests.tables import (
    dictionary,
    fastq,
    genome_blocks,
    lines,
    mutate_bases,
    random_bases,
    record,
    reverse_complement,
    write_tables,
)

pytestmark = pytest.mark.usefixtures("many_tasks")

GENOME = random_bases(Random(11), 40_000)
FRAGMENT_STARTS = range(1000, 39_000, 4000)
EXPECTED_POSITIONS = [
    (start + offset + 1,) for start in FRAGMENT_STARTS for offset in (0, 200)
]


@pytest.fixture(scope="module")
def tables(tmp_path_factory) -> str:
    """Write input tables with a few error-free read pairs that cover 5% of the genome."""
    mates = (
        (
            pos,
            GENOME[pos : pos + 100],
            reverse_complement(GENOME[pos + 200 : pos + 300]),
        )
        for pos in FRAGMENT_STARTS
    )
    return write_tables(
        tmp_path_factory.mktemp("sparse"),
        ref_blocks=genome_blocks("chr1", GENOME),
        dict_lines=dictionary(chr1=50_000_000),
        fastq_lines=lines(
            {"a": fastq(*((f"pair{pos}", seq) for pos, *seqs in mates for seq in seqs))}
        ),
    )


def is_broadcast(df: DataFrame) -> bool:
    return "strategy=broadcast" in df._jdf.queryExecution().analyzed().toString()


def spy_on_calls(monkeypatch, module, name: str) -> list[tuple]:
    """Patch a function and return a list that records the positional arguments of each subsequent call."""
    original, calls = getattr(module, name), []
    monkeypatch.setattr(
        module,
        name,
        lambda *args, **kwargs: calls.append(args) or original(*args, **kwargs),
    )
    return calls


@pytest.mark.parametrize(
    "name",
    [
        "align_split_reads",
        "rna_two_pass_alignment",
        "rna_fastq_to_regions_and_counts",
        "place_mates_together",
    ],
)
def test_small_reference_is_not_broadcast_per_join(spark, tables, monkeypatch, name):
    monkeypatch.setattr(bounded, "MAX_BROADCAST_BYTES", 2 * len(GENOME))
    join_calls = spy_on_calls(monkeypatch, genome, "_on_tiles")
    assert (
        collect_sorted_rows(catalog.jobs()[name](spark, tables), "pos")
        == EXPECTED_POSITIONS
    )
    assert len(join_calls) > 1 and not any(
        is_broadcast(tiles) for _, tiles in join_calls
    )


def test_small_saved_reference_stays_bucketed(spark, tables, tmp_path, monkeypatch):
    monkeypatch.setattr(bounded, "MAX_BROADCAST_BYTES", 2 * len(GENOME))
    index = genome_index.GenomeIndex.save(
        Inputs(spark, tables).genome, f"{tmp_path}/index"
    )
    assert isinstance(index.tiles, genome.BucketedTiles)


def test_small_junction_table_is_not_broadcast_per_exon(spark, tables, monkeypatch):
    monkeypatch.setattr(bounded, "MAX_BROADCAST_BYTES", 2 * len(GENOME))
    inputs = Inputs(spark, tables)
    junctions = spark.range(1, 101).selectExpr(
        "'chr1' AS contig",
        "id * 300 AS start_pos",
        "id * 300 + 99 AS end_pos",
        "false AS is_new",
    )
    splice_sites = SplicedSearch(parse_valid_reads(inputs.fastq), inputs.genome).gates(
        junctions
    )
    assert splice_sites.count() == 200 and not is_broadcast(splice_sites)


def test_spliced_alignment_does_not_broadcast_reference(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(bounded, "MAX_BROADCAST_BYTES", 2 * len(GENOME))
    join_calls = spy_on_calls(monkeypatch, genome, "_on_tiles")
    reads = lines(
        {
            "a": fastq(
                (
                    "transcript",
                    "".join(GENOME[pos : pos + 80] for pos in (1000, 3000, 6000)),
                )
            )
        }
    )
    source = write_tables(
        tmp_path, ref_blocks=genome_blocks("chr1", GENOME), rna_fastq_lines=reads
    )
    alignments = catalog.jobs()["align_transcript_reads"](
        spark, source, single_end=True
    )
    assert collect_sorted_rows(alignments, "pos", "introns", "mismatches") == [
        (1001, 2, 0)
    ]
    assert len(join_calls) > 1 and not any(
        is_broadcast(tiles) for _, tiles in join_calls
    )


def build_pileup(spark, folder, records: list[dict]) -> calling.Pileup:
    ref_tables = {
        "ref_blocks": genome_blocks("chr1", GENOME),
        "dict_lines": dictionary(chr1=50_000_000),
    }
    inputs = Inputs(spark, write_tables(folder, alignments=records, **ref_tables))
    regions = EvenRegions(inputs.contigs)
    return calling.Pileup(
        route(inputs.alignments, regions),
        ["rec_id"],
        inputs.genome,
        regions,
        calling.CallingOptions(),
    )


def create_sites_df(spark, positions) -> DataFrame:
    sites = [("chr1", pos, GENOME[pos - 1]) for pos in positions]
    return spark.createDataFrame(sites, "contig string, pos bigint, ref_allele string")


def test_deep_pileup_is_spread_across_partitions_and_aggregated_before_shuffle(
    spark, tmp_path, monkeypatch, capsys
):
    join_calls = spy_on_calls(monkeypatch, calling, "overlap_join")
    pileup = build_pileup(
        spark, tmp_path, [record(pos=101, seq=GENOME[100:150])] * 2000
    )
    evidence = pileup.evidence(create_sites_df(spark, range(101, 151))).select("depth")
    assert [site.depth for site in evidence.collect()] == [2000] * 50

    partition_sizes = join_calls[0][0].groupBy(F.spark_partition_id()).count().collect()
    assert max(count for _, count in partition_sizes) < 1000
    evidence.explain("formatted")
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage.*rowCount=([0-9.E+]+)", capsys.readouterr().out
    )
    assert max(map(float, shuffle_row_counts)) <= 2000


def test_pileup_deduplicates_records_and_sites(spark, tmp_path):
    records = [
        record(rec_id=rec_id, pos=101, seq=GENOME[100:150])
        for rec_id in (1, 1, 2, None, None)
    ]
    assert collect_sorted_rows(
        build_pileup(spark, tmp_path, records).evidence(
            create_sites_df(spark, [120, 120])
        ),
        "depth",
    ) == [(3,)]


def test_variant_calling_does_not_broadcast_reference(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(bounded, "MAX_BROADCAST_BYTES", 2 * len(GENOME))
    join_calls = spy_on_calls(monkeypatch, genome, "_on_tiles")
    variants = build_pileup(
        spark, tmp_path, [record(pos=101, seq=mutate_bases(GENOME[100:150], 19))] * 10
    ).calls()
    assert collect_sorted_rows(variants, "pos", "genotype", "depth") == [
        (120, "1/1", 10)
    ]
    assert len(join_calls) > 1 and not any(
        is_broadcast(tiles) for _, tiles in join_calls
    )


@pytest.mark.parametrize(
    "name",
    [
        "fastq_to_vcf",
        "fastq_to_region_files",
        "align_reads_ungapped",
        "align_reads_local",
    ],
)
def test_unmatched_index_seeds_are_filtered_before_shuffle(
    spark, tables, monkeypatch, name
):
    def spy_join_in_place(probes, max_rows, index_seeds, *args):
        shuffle_row_counts.append(index_seeds.count())
        return salting.join_in_place(probes, max_rows, index_seeds, *args)

    shuffle_row_counts = []
    monkeypatch.setattr(genome_index, "MAX_BROADCAST_SEEDS", 0)
    monkeypatch.setattr(genome_index, "join_in_place", spy_join_in_place)
    assert collect_sorted_rows(catalog.jobs()[name](spark, tables), "pos") == (
        [] if name == "fastq_to_vcf" else EXPECTED_POSITIONS
    )
    assert 5 * len(EXPECTED_POSITIONS) <= sum(shuffle_row_counts) < len(GENOME) / 5


@pytest.mark.parametrize(("rows", "max_words"), [(0, 1000), (5000, 1000), (5000, 3)])
def test_seed_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, rows, max_words
):
    monkeypatch.setattr(seed_filter, "MAX_WORDS", max_words)
    seeds = spark.range(rows).selectExpr(
        "shiftrightunsigned(xxhash64(id), 2 + int(id % 62)) AS seed"
    )
    bloom_filter = seed_filter.SeedFilter.of(seeds, rows)
    assert (
        len(bloom_filter.words) <= max_words
        and bloom_filter.passes(seeds.toArrow()["seed"].to_numpy()).sum() == rows
    )


def test_reference_window_is_fetched_once_for_all_read_segments(
    spark, tables, monkeypatch
):
    def spy_with_genome_text(windows, tiles):
        window_counts.append(windows.count())
        return genome.with_genome_text(windows, tiles)

    window_counts = []
    monkeypatch.setattr(placement, "with_genome_text", spy_with_genome_text)
    assert (
        collect_sorted_rows(catalog.jobs()["align_reads_gapped"](spark, tables), "pos")
        == EXPECTED_POSITIONS
    )
    assert window_counts == [len(EXPECTED_POSITIONS)]


def test_hot_key_detection_is_exact_on_sorted_buckets(spark, tmp_path):
    df = spark.range(1, 300).selectExpr(
        "id AS key", "explode(sequence(1, id)) AS place"
    )
    stored.write_bucketed(df, f"{tmp_path}/table", ["key"], 5)
    bucketed = stored.read_bucketed(
        spark, f"{tmp_path}/table", "key bigint, place bigint", ["key"], 5
    )
    rows_per_salt = salting.MIN_SHARE_ROWS
    expected_rows = [
        (key, -(-key // rows_per_salt)) for key in range(rows_per_salt + 1, 300)
    ]
    assert (
        collect_sorted_rows(salting.find_hot_keys_in_sorted_table(bucketed, ["key"]))
        == expected_rows
    )


@pytest.mark.parametrize("buckets", [1, 7])
def test_write_bucketed_matches_spark_bucket_by(spark, tmp_path, buckets):
    def read_buckets(folder):
        files = (
            (re.search(r"_(\d+)\.c", path.name)[1], pq.read_table(path))
            for path in folder.glob("*.parquet")
        )
        return sorted((bucket, table.to_pydict()) for bucket, table in files)

    keys = ["contig", "tile"]
    df = spark.range(500).selectExpr(
        "'chr' || nullif(id % 3, 0) AS contig", "-id AS tile"
    )
    stored.write_bucketed(df, f"{tmp_path}/own", keys, buckets)
    with stored._temp_table_name(spark) as name:
        df.coalesce(1).write.bucketBy(buckets, *keys).sortBy(*keys).saveAsTable(
            name, path=f"{tmp_path}/usual"
        )
    assert read_buckets(tmp_path / "own") == read_buckets(tmp_path / "usual")
