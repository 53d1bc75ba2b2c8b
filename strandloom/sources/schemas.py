"""Schemas of the stored input tables."""

LINES = "file_name string, line_no bigint, line_text string"
SINGLE_FILE_LINES = "line_no bigint, line_text string"

ALIGNMENTS = (
    "rec_id bigint, file_name string, written_at timestamp, read_name string, flag int, contig string, "
    "pos bigint, mapq int, cigar string, mate_contig string, mate_pos bigint, tlen bigint, seq string, "
    "qual string, read_group string, lib string, tags array<string>"
)
TARGETS = "target_id bigint, contig string, start_pos bigint, end_pos bigint, target_name string"
KNOWN_SITES = (
    "file_name string, contig string, pos bigint, site_name string, ref_allele string, "
    "alt_alleles array<string>, allele_freq double"
)
GENOME_BLOCKS = "contig string, start_pos bigint, bases string"

# The eleven mandatory fields of a SAM record, in specification order.
SAM_FIELDS = (
    "read_name",
    "flag",
    "contig",
    "pos",
    "mapq",
    "cigar",
    "mate_contig",
    "mate_pos",
    "tlen",
    "seq",
    "qual",
)
# The SAM fields that describe a record's alignment position and mapping confidence.
LAYOUT = ("flag", "contig", "pos", "mapq", "cigar")
