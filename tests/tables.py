"""Helpers for building small input tables. All reads, genomes and file contents are synthetic test data."""

from collections.abc import Iterable, Mapping
from datetime import UTC, datetime
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

_TEXT = pa.string()
_INT = pa.int32()
_LONG = pa.int64()
_LINES = {"file_name": _TEXT, "line_no": _LONG, "line_text": _TEXT}
_SINGLE_FILE = {"line_no": _LONG, "line_text": _TEXT}

SCHEMAS = {
    "alignments": {
        "rec_id": _LONG,
        "file_name": _TEXT,
        "written_at": pa.timestamp("us", "UTC"),
        "read_name": _TEXT,
        "flag": _INT,
        "contig": _TEXT,
        "pos": _LONG,
        "mapq": _INT,
        "cigar": _TEXT,
        "mate_contig": _TEXT,
        "mate_pos": _LONG,
        "tlen": _LONG,
        "seq": _TEXT,
        "qual": _TEXT,
        "read_group": _TEXT,
        "lib": _TEXT,
        "tags": pa.list_(_TEXT),
    },
    "targets": {
        "target_id": _LONG,
        "contig": _TEXT,
        "start_pos": _LONG,
        "end_pos": _LONG,
        "target_name": _TEXT,
    },
    "known_sites": {
        "file_name": _TEXT,
        "contig": _TEXT,
        "pos": _LONG,
        "site_name": _TEXT,
        "ref_allele": _TEXT,
        "alt_alleles": pa.list_(_TEXT),
        "allele_freq": pa.float64(),
    },
    "ref_blocks": {"contig": _TEXT, "start_pos": _LONG, "bases": _TEXT},
    "dict_lines": _SINGLE_FILE,
    "region_bed": _SINGLE_FILE,
    **{
        f"{kind}_lines": _LINES
        for kind in ("fastq", "rna_fastq", "sam", "vcf", "gtf", "count", "junction")
    },
}
SCHEMAS["donor2_alignments"] = SCHEMAS["alignments"]


def write_tables(
    folder: Path, rows_per_group: int = 100_000, **tables: Iterable[Mapping]
) -> str:
    """Write all input tables as Parquet. Omitted tables are empty, and ``alignments.rec_id`` defaults to the row number."""
    folder.mkdir(parents=True, exist_ok=True)
    tables["alignments"] = [
        {"rec_id": rec_id, **row}
        for rec_id, row in enumerate(tables.get("alignments", ()), 1)
    ]
    for name, schema in SCHEMAS.items():
        table = pa.Table.from_pylist(list(tables.get(name, ())), pa.schema(schema))
        pq.write_table(table, folder / f"{name}.parquet", row_group_size=rows_per_group)
    return str(folder)


def record(**fields: object) -> dict:
    """Build a valid, mapped single-end record of ten bases, with ``fields`` overriding the defaults."""
    seq = fields.get("seq", "ACGTACGTAC")
    defaults = {
        "file_name": "a.bam",
        "written_at": datetime(2024, 3, 4, 5, 6, tzinfo=UTC),
        "read_name": "read",
        "flag": 0,
        "contig": "chr1",
        "pos": 100,
        "mapq": 60,
        "cigar": f"{len(seq or 'A')}M",
        "tlen": 0,
        "seq": seq,
        "qual": seq and "I" * len(seq),
        "read_group": "lane1",
        "lib": "libA",
        "tags": [],
    }
    return defaults | fields


def lines(files: Mapping[str, Iterable[str]]) -> list[dict]:
    """Build line table rows from a mapping of file names to their lines."""
    return [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for name, file_lines in files.items()
        for line_no, text in enumerate(file_lines)
    ]


def dictionary(**lengths: int) -> list[dict]:
    """Build sequence dictionary rows from contig lengths, preserving argument order."""
    return lines(
        {
            "": [
                "@HD\tVN:1.6",
                *(f"@SQ\tSN:{name}\tLN:{length}" for name, length in lengths.items()),
            ]
        }
    )


def fastq(*reads: tuple[str, str]) -> list[str]:
    """Build FASTQ lines from ``(name, sequence)`` pairs."""
    return [
        line for name, seq in reads for line in (f"@{name}", seq, "+", "I" * len(seq))
    ]


def random_bases(rng: Random, length: int) -> str:
    """Generate a uniformly random DNA sequence."""
    return "".join(rng.choices("ACGT", k=length))


def reverse_complement(seq: str) -> str:
    """Return the reverse complement of a DNA sequence."""
    return seq.translate(str.maketrans("ACGT", "TGCA"))[::-1]


def mutate_bases(seq: str, *positions: int) -> str:
    """Return ``seq`` with a substitution at each given 0-based position."""
    bases = list(seq)
    for pos in positions:
        bases[pos] = {"A": "C", "C": "G", "G": "T"}.get(bases[pos], "A")
    return "".join(bases)


def genome_blocks(
    contig: str, bases: str, start_pos: int = 1, size: int = 500
) -> list[dict]:
    """Split a contig segment into ``ref_blocks`` rows of at most ``size`` bases."""
    return [
        {
            "contig": contig,
            "start_pos": start_pos + offset,
            "bases": bases[offset : offset + size],
        }
        for offset in range(0, len(bases), size)
    ]
