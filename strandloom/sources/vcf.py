"""Read and parse variant calls and known-site catalogs from VCF text."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strandloom import storage
from strandloom.bounded import collect_metadata
from strandloom.functions import derive_columns, derive_columns_once
from strandloom.functions.text import parse_finite_double, parse_integer
from strandloom.sources.lines import read_numbered_lines

_IS_VCF_FILE = "endswith(file_name, '.vcf')"
IS_HEADER = "startswith(line_text, '#')"

# Packed integer key that sorts by sequence dictionary order, then by position.
SORT_KEY = "shiftleft(bigint(contig_idx), 32) + pos - 1"


def read_vcf_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read the lines of a folder's ``.vcf`` files. Raise ``FileNotFoundError`` if there are no such files."""
    if not storage.is_folder(spark, folder):
        raise NotADirectoryError(f"not a folder: {folder}")
    files = [
        entry.path
        for entry in storage.list_files(spark, folder)
        if entry.name.endswith(".vcf")
    ]
    if not files:
        raise FileNotFoundError(f"no .vcf file in {folder}")
    return read_numbered_lines(spark, files)


def read_first_header(lines: DataFrame) -> str:
    """Return the header of the first ``.vcf`` file by name. Raise ``FileNotFoundError`` if there is no such file."""
    first_file = lines.filter(_IS_VCF_FILE).agg(F.min("file_name")).first()[0]
    if first_file is None:
        raise FileNotFoundError("the input has no .vcf file")
    header = collect_metadata(
        lines.filter(F.col("file_name") == first_file).filter(IS_HEADER), "header lines"
    )
    return "".join(
        f"{line}\n" for line in header.sort_by("line_no")["line_text"].to_pylist()
    )


def info_value(key: str) -> str:
    """Build a SQL expression for the INFO value of ``key`` (exact match), or an empty string if it is absent."""
    return f"regexp_extract(info, '(?:^|;){key}=([^;]*)')"


def _parse(lines: DataFrame) -> DataFrame:
    parsed = derive_columns(
        derive_columns(
            lines.filter(f"NOT {IS_HEADER}"), fields=r"split(line_text, '\t', 9)"
        ),
        position=parse_integer("get(fields, 1)"),
        quality=parse_finite_double("get(fields, 5)"),
    )
    validated = derive_columns_once(
        parsed,
        is_valid="""coalesce(size(fields) >= 8 AND fields[0] != '' AND position >= 1
            AND (quality IS NOT NULL OR get(fields, 5) = '.'), false)""",
        contig="fields[0]",
        pos="position",
    )
    return validated.selectExpr(
        *lines.columns,
        "is_valid",
        "contig",
        "pos",
        "get(fields, 2) AS site_name",
        "get(fields, 3) AS ref_allele",
        "get(fields, 4) AS alt_allele",
        "quality AS qual",
        "get(fields, 6) AS filter_text",
        "get(fields, 7) AS info",
    )


def parse_calls(lines: DataFrame, contigs: DataFrame) -> DataFrame:
    """Parse each non-header line into its fields, an ``is_valid`` flag and a ``sort_key``.

    ``sort_key`` is null for malformed lines and for contigs missing from the sequence dictionary.
    """
    parsed = _parse(lines).join(
        contigs.select("contig", "contig_idx"), "contig", "left"
    )
    return derive_columns(parsed, sort_key=f"IF(is_valid, {SORT_KEY}, NULL)").drop(
        "contig_idx"
    )


def parse_vcf(lines: DataFrame, contigs: DataFrame) -> DataFrame:
    """Apply ``parse_calls`` to lines from ``.vcf`` files, skipping logs and other files in the same folder."""
    return parse_calls(lines.filter(_IS_VCF_FILE), contigs)


def unusable_lines(parsed: DataFrame) -> DataFrame:
    """Return the ``parse_vcf`` lines that are malformed or have an unknown contig, with the rejection ``reason``."""
    return parsed.filter("sort_key IS NULL").selectExpr(
        "file_name",
        "line_no",
        "line_text",
        "IF(is_valid, 'unknown_contig', 'malformed') AS reason",
    )


def known_sites_from_vcf(lines: DataFrame) -> DataFrame:
    """Parse a catalog's valid records into known sites. ``allele_freq`` is the maximum AF value in the INFO field."""
    allele_freqs_expr = f"transform(split({info_value('AF')}, ','), text -> {parse_finite_double('text')})"
    return (
        _parse(lines)
        .filter("is_valid")
        .selectExpr(
            "file_name",
            "contig",
            "pos",
            "nullif(site_name, '.') AS site_name",
            "ref_allele",
            "array_remove(split(alt_allele, ','), '.') AS alt_alleles",
            f"array_max({allele_freqs_expr}) AS allele_freq",
        )
    )
