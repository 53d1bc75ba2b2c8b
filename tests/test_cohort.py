"""Test joint genotyping on synthetic samples with known variants."""

from random import Random

import pytest

from strandloom.plans.variants.cohort import cohort_vcf
from tests.comparing import collect_sorted_rows
from tests.outputs import report, text_lines
from tests.tables import dictionary, genome_blocks, random_bases, record, write_tables

# The reference sequence is GACTG at positions 100-104 and 300-304.
GENOME = "GACTG".join(random_bases(Random(size), size) for size in (99, 195, 100))


def reads(
    count: int, site: int, base: str = "A", deleted: int = 0, shift: int = 0
) -> list[dict]:
    """Build reads with distinct start positions and `base` at `site`, optionally followed by a deletion."""
    right_flank = GENOME[site + deleted :][:20]
    return [
        record(
            pos=site - n,
            seq=GENOME[site - n - 1 : site - 1] + base + right_flank,
            read_name=f"{site}-{n}",
        )
        | ({"cigar": f"{n + 1}M{deleted}D20M"} if deleted else {})
        for n in range(20 + shift, 20 + shift + count)
    ]


def test_every_sample_is_genotyped_at_every_site(spark, tmp_path):
    samples = {
        "second": reads(10, 101, "T") + reads(12, 301),
        "first": reads(6, 101) + reads(7, 101, deleted=2, shift=6) + reads(3, 301),
        "third": reads(8, 301, "G") + reads(9, 301, "C", shift=8),
    }
    ref_tables = {
        "ref_blocks": genome_blocks("chr1", GENOME),
        "dict_lines": dictionary(chr1=10**8),
    }
    sample_dirs = {
        name: write_tables(tmp_path / name, alignments=records, **ref_tables)
        for name, records in samples.items()
    }
    samples_arg = ",".join(
        f"{name}={sample_dir}/alignments.parquet"
        for name, sample_dir in sample_dirs.items()
    )
    genotypes = cohort_vcf(
        spark, sample_dirs["first"], f"{tmp_path}/out", samples=samples_arg
    )
    assert collect_sorted_rows(genotypes.drop("contig")) == [
        (101, "first", 1, "ACT", "A,TCT", "0/1", 13, "6,7,0"),
        (101, "second", 1, "ACT", "A,TCT", "2/2", 10, "0,0,10"),
        (101, "third", 1, "ACT", "A,TCT", "./.", 0, "0,0,0"),
        (301, "first", 2, "A", "C,G", "./.", 3, "3,0,0"),
        (301, "second", 2, "A", "C,G", "0/0", 12, "12,0,0"),
        (301, "third", 2, "A", "C,G", "1/2", 17, "0,9,8"),
    ]
    *meta_lines, header, _, _ = text_lines(tmp_path / "out/calls")
    assert (
        header.endswith("FORMAT\tsecond\tfirst\tthird")
        and "##contig=<ID=chr1,length=100000000>" in meta_lines
    )
    assert report(tmp_path / "out")["genotypes"]["second"] == {
        "variant": 1,
        "reference": 1,
        "missing": 0,
    }
    with pytest.raises(FileExistsError):
        cohort_vcf(spark, sample_dirs["first"], f"{tmp_path}/out")


@pytest.mark.parametrize("samples", ["a", "a=x,a=y", "a b=x"])
def test_rejects_invalid_sample_list(spark, awkward, samples):
    with pytest.raises(ValueError, match="NAME=PATH"):
        cohort_vcf(spark, awkward, samples=samples)
