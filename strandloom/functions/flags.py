"""SAM flag bits and SQL predicates for testing them."""

PAIRED = 1
PROPER_PAIR = 2
UNMAPPED = 4
MATE_UNMAPPED = 8
REVERSE = 16
MATE_REVERSE = 32
FIRST_MATE = 64
SECOND_MATE = 128
SECONDARY = 256
FAILED_CHECKS = 512
DUPLICATE = 1024
SUPPLEMENTARY = 2048


def has(bits: int, flag: str = "flag") -> str:
    """Return a SQL predicate that checks whether all of ``bits`` are set."""
    return f"(({flag} & {bits}) = {bits})"


def has_none(bits: int, flag: str = "flag") -> str:
    """Return a SQL predicate that checks whether none of ``bits`` are set."""
    return f"(({flag} & {bits}) = 0)"


def with_bit(bit: int, condition: str) -> str:
    """Return SQL for the flag with ``bit`` set where ``condition`` is true and cleared otherwise."""
    return f"IF({condition}, flag | {bit}, flag & ~{bit})"


IS_MAPPED = has_none(UNMAPPED)
IS_PRIMARY = has_none(SECONDARY | SUPPLEMENTARY)
IS_REVERSE = has(REVERSE)

# Minimum mapping quality at which a record's position is trusted for counting and coverage.
CONFIDENT_MAPQ = 10
