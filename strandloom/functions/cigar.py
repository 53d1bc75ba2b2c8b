"""Where a record lies on the genome, read from its position and CIGAR."""

from strandloom.functions.flags import IS_MAPPED, IS_REVERSE
from strandloom.functions.lists import let, prefix_scan
from strandloom.functions.text import matches

# CIGAR operations by what they consume, as the SAM format defines them.
ALIGNED_OPS = "M=X"
REFERENCE_CONSUMING_OPS = "MDN=X"
READ_CONSUMING_OPS = "MIS=X"

_OP_LENGTH_PATTERN = "[0-9]{1,9}"
# Possessive, so that the regex engine loops instead of recursing over the CIGAR of a long read.
_CIGAR_PATTERN = f"(?:{_OP_LENGTH_PATTERN}[MIDNSHP=X])++"


def is_well_formed(cigar: str = "cigar") -> str:
    """One or more operations, each of one to nine digits and a known letter."""
    return matches(cigar, _CIGAR_PATTERN)


# Most short reads are one match from end to end. Testing for that first spares them the general, interpreted way.
IS_SINGLE_MATCH = matches("cigar", "[1-9][0-9]{0,8}M")
SINGLE_MATCH_LENGTH = "try_cast(substring_index(cigar, 'M', 1) AS bigint)"


def _sum_op_lengths(pattern: str, of_one_match: str) -> str:
    lengths = f"regexp_extract_all(cigar, r'{pattern}')"
    return f"IF({IS_SINGLE_MATCH}, {of_one_match}, aggregate({lengths}, 0L, (total, digits) -> total + bigint(digits)))"


def total_length(kinds: str) -> str:
    """The summed length of the operations whose letter is in ``kinds``."""
    return _sum_op_lengths(
        f"({_OP_LENGTH_PATTERN})[{kinds}]",
        SINGLE_MATCH_LENGTH if "M" in kinds else "0L",
    )


READ_LENGTH = "coalesce(length(seq), 0)"
REFERENCE_SPAN = f"IF({is_well_formed()}, {total_length(REFERENCE_CONSUMING_OPS)}, 0L)"

# Mapped, with a contig, a position and at least one genome base. Never null.
_HAS_SPAN = matches(
    "cigar", f"(?=.*?[1-9][0-9]*[{REFERENCE_CONSUMING_OPS}]){_CIGAR_PATTERN}"
)
IS_PLACED = (
    f"coalesce({IS_MAPPED} AND contig IS NOT NULL AND pos >= 1 AND {_HAS_SPAN}, false)"
)

# The next two have a meaning for placed records only.
END_POS = f"(pos + {total_length(REFERENCE_CONSUMING_OPS)} - 1)"

# Where the first sequenced base would lie if nothing had been clipped.
_LEADING_CLIPS = _sum_op_lengths(rf"\G({_OP_LENGTH_PATTERN})[SH]", "0L")
_SPAN_AND_TRAILING_CLIPS = _sum_op_lengths(
    rf"({_OP_LENGTH_PATTERN})(?:[{REFERENCE_CONSUMING_OPS}]|[SH](?=[0-9SH]*\z))",
    SINGLE_MATCH_LENGTH,
)
UNCLIPPED_FIVE_PRIME_POS = (
    f"IF({IS_REVERSE}, pos + {_SPAN_AND_TRAILING_CLIPS} - 1, pos - {_LEADING_CLIPS})"
)


def operations(kinds: str = "MIDNSHP=X", min_size: int = 1) -> str:
    """The operations of a placed record whose letter is in ``kinds``, as an array in CIGAR order.

    Each has its ``kind`` and ``size``, the genome position ``start_pos`` and the 1-based place
    ``read_pos`` in ``seq`` at which it begins, and ``aligned_before``, the aligned bases ahead of it.
    """
    tokens = f"""transform(regexp_extract_all(cigar, '{_OP_LENGTH_PATTERN}[^0-9]', 0),
        token -> struct(substr(token, -1) AS kind, bigint(substr(token, 1, length(token) - 1)) AS size))"""
    # The three sums run over the operations before each one, so the first operation starts from their origins.
    sums = {
        "start_pos": ("pos", REFERENCE_CONSUMING_OPS),
        "read_pos": ("1L", READ_CONSUMING_OPS),
        "aligned_before": ("0L", ALIGNED_OPS),
    }
    step = ", ".join(
        f"IF(i = 0, {origin}, IF(contains('{counted}', walk[i - 1].kind), walk[i - 1].size, 0L)) AS {name}"
        for name, (origin, counted) in sums.items()
    )
    added = f"struct({', '.join(f'{{0}}.{name} + {{1}}.{name} AS {name}' for name in sums)})"
    placed = f"transform(walk, (op, i) -> struct(op.kind, op.size, {', '.join(f'ahead[i].{name}' for name in sums)}))"
    return let(
        f"filter({placed}, op -> contains('{kinds}', op.kind) AND op.size >= {min_size})",
        walk=tokens,
        ahead=prefix_scan(f"transform(walk, (op, i) -> struct({step}))", added),
    )
