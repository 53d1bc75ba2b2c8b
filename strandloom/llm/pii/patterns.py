"""PII regexes, and SQL expressions that extract their matches with offsets and context.

Quantifiers are possessive and matches start only at the beginning of a run of matching characters. This gives the
same results as the plain patterns, but in linear time and without deep recursion on very long words or numbers.
"""

from strandloom.functions.lists import let, prefix_scan

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "ssn", "iban", "secret")

CONTEXT_CHARACTERS = 32

# SQL expressions for validating a match ``hit``.
DIGITS = "regexp_replace(hit.value, '[^0-9]+', '')"
HAS_VALID_OCTETS = r"hit.value NOT RLIKE r'(?<![0-9])0*+(?:25[6-9]|2[6-9][0-9]|[3-9][0-9]{2}|[0-9]{4})'"

# Per PII kind: the strict pattern and the validation predicate its matches must pass.
BASE_RULES = {
    "email": (
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "true",
    ),
    "ip": (r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", HAS_VALID_OCTETS),
    "card": (
        r"[0-9](?:[ -]?[0-9])++",
        f"length({DIGITS}) BETWEEN 16 AND 19 AND luhn_check({DIGITS})",
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", f"length({DIGITS}) BETWEEN 8 AND 15"),
}

OBFUSCATED_AT = r" ?[\[({<](?i:at)[\])}>] ?"
OBFUSCATED_DOT = r" ?[\[({<](?:(?i:dot)|\.)[\])}>] ?"
_EMAIL_TOKEN = r"[\p{L}0-9_%+-]{1,64}+"
_DOT = rf"(?:{OBFUSCATED_DOT}| (?i:dot) |\.)"
_MAILBOX = rf"(?<![\p{{L}}0-9_%+-]){_EMAIL_TOKEN}(?:{_DOT}{_EMAIL_TOKEN}){{0,3}}"

# (kind, pattern) pairs for candidate generation. They favour recall, and their matches may overlap.
CANDIDATE_PATTERNS = (
    (
        "email",
        rf"{_MAILBOX}(?:{OBFUSCATED_AT}| ?@ ?| (?i:at) )(?:{_EMAIL_TOKEN}{_DOT}){{1,4}}\p{{L}}{{2,}}+",
    ),
    ("ip", rf"(?<![0-9])[0-9]{{1,3}}+(?:{_DOT}[0-9]{{1,3}}+){{3}}(?![0-9])"),
    ("ip", r"(?<![\w:])(?:\p{XDigit}{0,4}+:){2,7}+\p{XDigit}{1,4}+(?![\w:])"),
    (
        "card",
        r"(?<![0-9])(?:[0-9]{13,19}+|[0-9]{4}([ .-])[0-9]{4,6}\1[0-9]{4,5}(?:\1[0-9]{3,4})?)(?![0-9])",
    ),
    (
        "phone",
        r"(?<![0-9])(?:\+?[0-9]{1,2}[ .-])?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
    ),
    ("phone", r"(?<![0-9+])[+(]?[0-9](?:[ ./()-]{0,2}[0-9]){6,14}(?!\.?[0-9])"),
    ("ssn", r"(?<![0-9])[0-9]{3}([ -]?)[0-9]{2}\1[0-9]{4}(?![0-9])"),
    ("iban", r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?\b"),
    ("secret", r"(?<![\w+/-])(?=[A-Za-z_+/-]*+[0-9])[\w+/-]{16,}+={0,2}"),
)

# Cheap prefilters. The first must hold for an email pattern to match, and the second for any other kind.
MAY_CONTAIN_EMAIL = (
    r"contains(body, '@') OR body RLIKE r'[\[({< ](?i:at[\])}>]|dot[\])}> ])|\.[^\s.]'"
)
MAY_CONTAIN_NUMBER = "body RLIKE '[0-9]'"


def hits(kind: str, pattern: str) -> str:
    """Build a SQL expression that extracts all matches of ``pattern`` from ``body``.

    Each match has ``kind``, ``start``, ``end``, ``value``, ``before`` and ``after``. Offsets are in code points.
    Spark's functions don't return them, so they are computed as a running sum of match and gap lengths.
    """
    hit_struct = f"""struct({KINDS.index(kind)} AS kind, ends[i] - length(value) AS start, ends[i] AS end, value,
        right(gaps[i], {CONTEXT_CHARACTERS}) AS before, left(gaps[i + 1], {CONTEXT_CHARACTERS}) AS after)"""
    hits_with_offsets = let(
        f"transform(values, (value, i) -> {hit_struct})",
        gaps=f"split(body, r'{pattern}')",
        ends=prefix_scan(
            "transform(values, (value, i) -> length(gaps[i]) + length(value))"
        ),
    )
    prefilter = "may_hold_email" if kind == "email" else "may_hold_number"
    matches = f"IF({prefilter}, regexp_extract_all(body, r'{pattern}', 0), array())"
    return let(f"IF(size(values) = 0, array(), {hits_with_offsets})", values=matches)


BASE_HITS = f"concat({', '.join(f'filter({hits(kind, rule[0])}, hit -> {rule[1]})' for kind, rule in BASE_RULES.items())})"
CANDIDATES = f"concat({', '.join(hits(*rule) for rule in CANDIDATE_PATTERNS)})"


def bind_text(expression: str, text: str) -> str:
    """Bind the input text for an expression that uses ``BASE_HITS`` or ``CANDIDATES``, treating null as empty."""
    return let(
        expression,
        body=f"coalesce({text}, '')",
        may_hold_email=MAY_CONTAIN_EMAIL,
        may_hold_number=MAY_CONTAIN_NUMBER,
    )
