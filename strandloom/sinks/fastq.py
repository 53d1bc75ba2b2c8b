"""SQL expressions that format reads as FASTQ.

Each read or pair is a single multi-line row, so it is never split across files or processes.
"""


def fastq_text(seq: str = "seq", qual: str = "qual", name_suffix: str = "") -> str:
    """Return a SQL expression for a four-line FASTQ record, without the trailing newline."""
    return rf"concat('@', read_name, '{name_suffix}\n', {seq}, '\n+\n', {qual})"


FIRST_MATE_TEXT = fastq_text("seq1", "qual1")
SECOND_MATE_TEXT = fastq_text("seq2", "qual2")
PAIR_TEXT = rf"concat({FIRST_MATE_TEXT}, '\n', {SECOND_MATE_TEXT})"
# Appending /1 and /2 lets a read name that already ends in a mate suffix round-trip unchanged.
NUMBERED_PAIR_TEXT = rf"concat({fastq_text('seq1', 'qual1', '/1')}, '\n', {fastq_text('seq2', 'qual2', '/2')})"
