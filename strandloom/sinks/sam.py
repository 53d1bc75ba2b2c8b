"""Format headers and alignment records as SAM text."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame

from strandloom.bounded import collect_metadata
from strandloom.functions.text import join_with_tabs


@dataclass(frozen=True)
class Header:
    """A SAM header: sort order, sequence dictionary and read groups."""

    sort_order: str
    contigs: Sequence[tuple[str, int]]
    read_group_lines: Sequence[str]

    @classmethod
    def of(
        cls,
        contigs: DataFrame | None,
        read_group_lines: Sequence[str],
        sort_order: str = "coordinate",
    ) -> Self:
        """Build a header from a parsed sequence dictionary."""
        if contigs is None:
            return cls(sort_order, [], read_group_lines)
        columns = collect_metadata(contigs, "contigs").sort_by("contig_idx").to_pydict()
        return cls(
            sort_order,
            list(zip(columns["contig"], columns["contig_length"])),
            read_group_lines,
        )

    @classmethod
    def parse(cls, text: str) -> Self:
        """Parse SAM header text. This is the inverse of the ``text`` property."""
        contigs = [
            (name, int(length))
            for name, length in re.findall(
                r"^@SQ\tSN:(.*)\tLN:(\d+)$", text, re.MULTILINE
            )
        ]
        return cls(
            re.search(r"\tSO:(\w+)", text)[1],
            contigs,
            re.findall(r"^@RG\t.*", text, re.MULTILINE),
        )

    @property
    def text(self) -> str:
        """The header as newline-terminated SAM lines."""
        contig_lines = (f"@SQ\tSN:{name}\tLN:{length}" for name, length in self.contigs)
        return "\n".join(
            [
                f"@HD\tVN:1.6\tSO:{self.sort_order}",
                *contig_lines,
                *self.read_group_lines,
                "",
            ]
        )


def _star_if_empty(column: str) -> str:
    return f"IF({column} != '', {column}, '*')"


SAM_LINE = join_with_tabs(
    _star_if_empty("read_name"),
    "string(flag)",
    _star_if_empty("contig"),
    "string(coalesce(pos, 0))",
    "string(mapq)",
    _star_if_empty("cigar"),
    f"IF(mate_contig != '' AND mate_contig = contig, '=', {_star_if_empty('mate_contig')})",
    "string(coalesce(mate_pos, 0))",
    "string(tlen)",
    _star_if_empty("seq"),
    _star_if_empty("qual"),
    "tags",
    "concat('RG:Z:', read_group)",
)
