"""Load job inputs from a folder of Parquet tables, from files in standard genomics formats, or from both."""

from dataclasses import astuple, dataclass, replace
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strandloom import storage
from strandloom.bounded import collect_metadata, broadcast_lookup_table
from strandloom.functions import named_columns
from strandloom.operators.genome_index import Genome, GenomeIndex
from strandloom.operators.read_groups import header_lines
from strandloom.options import option
from strandloom.sources import schemas
from strandloom.sources.bam import read_bam, read_bam_headers
from strandloom.sources.bam_table import BamTable
from strandloom.sources.bed import targets_from_bed
from strandloom.sources.dictionary import parse_dictionary
from strandloom.sources.fasta import parse_fasta
from strandloom.sources.junctions import parse_junctions
from strandloom.sources.line_groups import Text, TextFiles
from strandloom.sources.lines import read_numbered_lines, read_lines
from strandloom.sources.records import read_records
from strandloom.sources.vcf import known_sites_from_vcf, read_vcf_folder


@dataclass(frozen=True)
class Paths:
    """Input paths. Inputs without an explicit path fall back to the ``tables`` folder."""

    tables: str | None = option(
        "folder of Parquet tables, used for every input that has no path of its own"
    )
    alignments: str | None = option(
        "BAM file, folder of BAM files, or Parquet table of alignment records"
    )
    fastq: str | None = option("interleaved FASTQ file or folder, plain or gzipped")
    sam: str | None = option("SAM text file or folder")
    vcf: str | None = option("folder of .vcf files with variant calls")
    gtf: str | None = option("GTF file or folder")
    counts: str | None = option("gene count file or folder")
    junctions: str | None = option("splice junction file or folder")
    dictionary: str | None = option("sequence dictionary (.dict) file")
    region_bed: str | None = option("BED file that splits the genome into regions")
    targets: str | None = option("BED file of capture targets, plain or gzipped")
    known_sites: str | None = option(
        "comma-separated VCF files or folders of known variant sites"
    )
    site_catalog: str | None = option(
        "the catalog that catalog_fetch has stored, which is then read only in parts"
    )
    genome: str | None = option("FASTA file or folder")
    genome_index: str | None = option(
        "output of build_genome_index, which aligners then use instead of the genome"
    )


Source = str | Paths


class Inputs:
    """A job's input DataFrames, loaded lazily. A plain path is treated as a folder of Parquet tables."""

    def __init__(self, spark: SparkSession, source: Source):
        self.spark = spark
        self.paths = source if isinstance(source, Paths) else Paths(tables=str(source))
        # Fail fast on a mistyped path, before the job claims its output folder.
        catalog_paths = (self.paths.known_sites or "").split(",")
        for path in (*astuple(replace(self.paths, known_sites=None)), *catalog_paths):
            if path and not storage.exists(spark, path):
                raise FileNotFoundError(f"the input {path} doesn't exist")

    def has(self, path_field: str, table_name: str) -> bool:
        """Return whether an optional input is available through the given ``Paths`` field or Parquet table."""
        explicit_path = getattr(self.paths, path_field)
        tables_dir = self.paths.tables
        return bool(
            explicit_path
            or (
                tables_dir
                and storage.exists(self.spark, f"{tables_dir}/{table_name}.parquet")
            )
        )

    def _table(self, table_name: str, schema: str, path_field: str) -> DataFrame:
        if self.paths.tables is None:
            raise ValueError(
                f"this job needs the input '{path_field}', or a folder of tables that holds {table_name}.parquet"
            )
        return self.spark.read.schema(schema).parquet(
            f"{self.paths.tables}/{table_name}.parquet"
        )

    def _lines(self, path_field: str, table_name: str) -> DataFrame:
        path = getattr(self.paths, path_field)
        return (
            read_lines(self.spark, path)
            if path
            else self._table(table_name, schemas.LINES, path_field)
        )

    def _one_file(self, path: str) -> DataFrame:
        files = storage.list_files(self.spark, path)
        if len(files) != 1:
            raise ValueError(f"expected one file at {path}, found {len(files)}")
        return read_numbered_lines(self.spark, [files[0].path]).drop("file_name")

    def _single_file_lines(self, path_field: str, table_name: str) -> DataFrame:
        path = getattr(self.paths, path_field)
        return (
            self._one_file(path)
            if path
            else self._table(table_name, schemas.SINGLE_FILE_LINES, path_field)
        )

    @cached_property
    def bam_files(self) -> list[storage.FileEntry]:
        """The BAM files at the alignments path, if any."""
        files = (
            storage.list_files(self.spark, self.paths.alignments)
            if self.paths.alignments
            else []
        )
        return [entry for entry in files if entry.name.endswith(".bam")]

    @cached_property
    def alignments(self) -> DataFrame:
        """Alignment records keyed by ``rec_id``. BAM input is decoded and staged for jobs that make multiple passes."""
        if self.bam_files:
            return storage.stage(read_bam(self.spark, self.bam_files), "alignments")
        if self.paths.alignments:
            return read_records(self.spark, self.paths.alignments)
        return self._table("alignments", schemas.ALIGNMENTS, "alignments")

    def alignments_once(self, *columns: str, where: str | None = None) -> DataFrame:
        """Read ``alignments`` for a single pass, with an optional projection and filter.

        BAM input is scanned without staging, reading only the required data.
        """
        if self.bam_files and where:
            return self._bam_table.scan(where, columns)
        records = (
            read_bam(self.spark, self.bam_files, columns=columns)
            if self.bam_files
            else self.alignments
        )
        return records.filter(where or "true").select(*columns or records.columns)

    @cached_property
    def _bam_table(self) -> BamTable:
        return BamTable(self.spark, self.paths.alignments)

    @cached_property
    def read_group_lines(self) -> list[str]:
        """One header line per read group, read from the BAM headers or derived from the alignment records."""
        if not self.bam_files:
            read_groups = collect_metadata(
                self.alignments.select("read_group", "lib").distinct(), "read groups"
            )
            return header_lines(zip(*read_groups.to_pydict().values()))
        lines = read_bam_headers(self.spark, self.bam_files).filter(
            r"startswith(line_text, '@RG\t')"
        )
        read_groups = lines.groupBy(
            F.expr(r"regexp_extract(line_text, '\tID:([^\t]*)')")
        )
        deduplicated = read_groups.agg(
            *named_columns(line="min_by(line_text, file_name)")
        )
        return sorted(collect_metadata(deduplicated, "read groups")["line"].to_pylist())

    @cached_property
    def fastq_lines(self) -> DataFrame:
        """FASTQ lines of unaligned reads."""
        return self._lines("fastq", "fastq_lines")

    @cached_property
    def fastq(self) -> Text:
        """FASTQ input for parsing reads. Files are passed directly to avoid numbering and shuffling every line."""
        if not self.paths.fastq:
            return self.fastq_lines
        return TextFiles(
            self.spark,
            [entry.path for entry in storage.list_files(self.spark, self.paths.fastq)],
        )

    @cached_property
    def rna_fastq(self) -> Text:
        """Same as ``fastq``, but falls back to the RNA reads table when no FASTQ path is set."""
        return (
            self.fastq
            if self.paths.fastq
            else self._table("rna_fastq_lines", schemas.LINES, "fastq")
        )

    @cached_property
    def sam_lines(self) -> DataFrame:
        """SAM lines produced by an aligner."""
        return self._lines("sam", "sam_lines")

    @cached_property
    def vcf_lines(self) -> DataFrame:
        """VCF lines of variant calls."""
        if self.paths.vcf:
            return read_vcf_folder(self.spark, self.paths.vcf)
        return self._table("vcf_lines", schemas.LINES, "vcf")

    @cached_property
    def gtf_lines(self) -> DataFrame:
        """GTF lines of gene annotations."""
        return self._lines("gtf", "gtf_lines")

    @cached_property
    def count_lines(self) -> DataFrame:
        """Lines of gene counts."""
        return self._lines("counts", "count_lines")

    @cached_property
    def junction_lines(self) -> DataFrame:
        """Lines of splice junctions."""
        return self._lines("junctions", "junction_lines")

    @cached_property
    def junctions(self) -> DataFrame:
        """Valid splice junctions, or an empty DataFrame if the job has no junction input."""
        has_lines = self.has("junctions", "junction_lines")
        lines = (
            self.junction_lines
            if has_lines
            else storage.read_table(self.spark, schemas.LINES)
        )
        return parse_junctions(lines).filter("is_valid")

    @cached_property
    def dictionary_lines(self) -> DataFrame:
        """Lines of the sequence dictionary."""
        return self._single_file_lines("dictionary", "dict_lines")

    @cached_property
    def region_bed_lines(self) -> DataFrame:
        """Lines of the BED file that defines regions."""
        return self._single_file_lines("region_bed", "region_bed")

    @cached_property
    def contigs(self) -> DataFrame:
        """The parsed sequence dictionary, as a lookup table for broadcast joins."""
        return broadcast_lookup_table(parse_dictionary(self.dictionary_lines))

    @cached_property
    def targets(self) -> DataFrame:
        """Capture targets as 0-based, half-open intervals."""
        if self.paths.targets:
            return targets_from_bed(self._one_file(self.paths.targets))
        return self._table("targets", schemas.TARGETS, "targets")

    @cached_property
    def known_sites(self) -> DataFrame:
        """Known variant sites from all catalogs. Every listed path must exist."""
        if not self.paths.known_sites:
            return self._table("known_sites", schemas.KNOWN_SITES, "known_sites")
        return known_sites_from_vcf(
            reduce(
                DataFrame.union, map(self._catalog, self.paths.known_sites.split(","))
            )
        )

    def _catalog(self, path: str) -> DataFrame:
        """Read catalog lines with the full path as ``file_name``, since names may collide across folders."""
        full_path = (
            F.concat(F.lit(f"{path}/"), "file_name")
            if storage.is_folder(self.spark, path)
            else F.lit(path)
        )
        return read_lines(self.spark, path).withColumn("file_name", full_path)

    @cached_property
    def genome(self) -> DataFrame:
        """The available sequence blocks of the reference genome."""
        if self.paths.genome:
            return parse_fasta(read_lines(self.spark, self.paths.genome))
        return self._table("ref_blocks", schemas.GENOME_BLOCKS, "genome")

    @cached_property
    def aligner_genome(self) -> Genome:
        """The saved genome index if configured, otherwise the reference genome."""
        return (
            GenomeIndex.load(self.spark, self.paths.genome_index)
            if self.paths.genome_index
            else self.genome
        )
