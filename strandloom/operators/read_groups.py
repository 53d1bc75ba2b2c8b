"""Read groups, which identify a record's sequencing run, library and sample."""

from collections.abc import Iterable
from dataclasses import astuple, dataclass
from typing import Self

from pyspark.sql import DataFrame

from strandloom.functions import derive_columns
from strandloom.functions.text import literal

_TAGS = ("ID", "LB", "PL", "PU", "SM")

_OTHER_TAGS = "filter(coalesce(tags, array()), tag -> NOT startswith(tag, 'RG:'))"
# A record's optional fields, serialized for the end of its SAM line.
TAGS_TEXT = r"concat_ws('\t', tags, concat('RG:Z:', read_group))"


@dataclass(frozen=True)
class ReadGroup:
    """The five fields of a read group, each with a default."""

    name: str = "GROUP1"
    library: str = "LIB1"
    platform: str = "ILLUMINA"
    platform_unit: str = "UNIT1"
    sample: str = "SAMPLE1"

    @classmethod
    def parse(cls, text: str) -> Self:
        """Parse options like ``'ID:run7 lb:libS'``.

        Keys are case-insensitive, a repeated key takes its last value, and unknown keys are ignored.
        """
        entries = (entry.partition(":") for entry in text.split())
        overrides = {key.upper(): value for key, colon, value in entries if colon}
        return cls(
            *(
                overrides.get(tag, default)
                for tag, default in zip(_TAGS, astuple(cls()))
            )
        )

    @property
    def header_line(self) -> str:
        """The read group's ``@RG`` line in a SAM header."""
        return "\t".join(
            ["@RG", *(f"{tag}:{value}" for tag, value in zip(_TAGS, astuple(self)))]
        )


def header_lines(groups: Iterable[tuple[str | None, str | None]]) -> list[str]:
    """Build one ``@RG`` line per group from (read group, library) pairs, using its first library in sort order."""
    libraries_by_group: dict[str, set[str]] = {}
    for name, library in groups:
        libraries_by_group.setdefault(name, set()).update({library} - {None})
    libraries_by_group.pop(None, None)
    return sorted(
        f"@RG\tID:{name}" + (f"\tLB:{min(libraries)}" if libraries else "")
        for name, libraries in libraries_by_group.items()
    )


def replace_read_group(records: DataFrame, group: ReadGroup) -> DataFrame:
    """Overwrite every record's read group and library with those of ``group``."""
    return derive_columns(
        records,
        read_group=literal(group.name),
        lib=literal(group.library),
        tags=_OTHER_TAGS,
    )
