"""SQL builders for strict parsing of text fields. Malformed input yields null instead of an error."""

from string import ascii_lowercase, ascii_uppercase

TAB_FIELDS = r"split(line_text, '\t')"
LINE_BYTES = "octet_length(line_text) + 1"


def literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    escaped = (
        char if char.isalnum() or ord(char) > 0xFF else f"\\u{ord(char):04x}"
        for char in text
    )
    return f"'{''.join(escaped)}'"


def matches(text: str, pattern: str) -> str:
    """Return a SQL predicate that checks whether ``text`` fully matches a Java regular expression."""
    return rf"({text} RLIKE r'^(?:{pattern})\z')"


def parse_integer(text: str, signed: bool = False) -> str:
    """Return SQL that parses ASCII digits as a bigint, or null if malformed or outside the signed 32-bit range."""
    pattern = "[+-]?[0-9]+" if signed else "[0-9]+"
    return (
        f"bigint(CASE WHEN {matches(text, pattern)} THEN try_cast({text} AS INT) END)"
    )


def parse_finite_double(text: str, signed: bool = False) -> str:
    """Return SQL that parses digits with an optional fraction and exponent as a finite double, or null otherwise."""
    pattern = ("[+-]?" if signed else "") + r"[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"
    value = f"try_cast({text} AS DOUBLE)"
    return f"CASE WHEN {matches(text, pattern)} AND abs({value}) < double('Infinity') THEN {value} END"


def ascii_upper(text: str) -> str:
    """Return SQL that uppercases only the ASCII letters in ``text``, so that its length never changes."""
    return f"IF({text} RLIKE '[a-z]', translate({text}, '{ascii_lowercase}', '{ascii_uppercase}'), {text})"


def join_with_tabs(*fields: str) -> str:
    """Return SQL that joins values or arrays with tabs, skipping nulls."""
    return rf"concat_ws('\t', {', '.join(fields)})"


def interval_text(contig: str, start: str, end: str) -> str:
    """Return SQL that formats a closed 1-based interval as ``contig:start-end``."""
    return f"concat({contig}, ':', {start}, '-', {end})"
