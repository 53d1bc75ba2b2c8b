"""SQL feature expressions describing the format and surrounding context of a candidate ``hit``."""

from strandloom.llm.pii.patterns import (
    DIGITS,
    HAS_VALID_OCTETS,
    KINDS,
    OBFUSCATED_AT,
    OBFUSCATED_DOT,
)

# Context keywords that indicate each PII kind, followed by those that indicate a non-PII number or name.
_CUES = {
    "email": "e-?mail|contact|write|reach|correo|courriel|kontakt",
    "ip": "ip|ipv[46]|host|server|client|address|login|ssh",
    "card": "card|visa|mastercard|amex|credit|debit|karte|kreditkarte|carte|tarjeta",
    "phone": "phone|telephone|tel|call|mobile|cell|fax|telefon|handy|téléphone|tél|teléfono|móvil|my number",
    "ssn": "ssn|social|security|taxpayer",
    "iban": "iban|account|bank|transfer|konto|compte|cuenta",
    "secret": "token|key|apikey|secret|password|passwd|bearer|credentials?|auth",
}
_NON_PII_CUES = (
    "order|invoice|tracking|serial|isbn|ean|sku|part|item|ticket|version|release|build|section|commit|checksum"
    "|sha|md|hash|uuid|timestamp|total|price|population|figures|bestellung|commande|pedido"
)
_UNITS = "%|€|usd|eur|km|kg|ms|bytes|dollars|euros|people|units"
_COMMON_DOMAINS = "com|org|net|edu|gov|io|info|de|fr|es|uk"


def _ends_with_cue(cues: str) -> str:
    """Build a SQL predicate that checks for a cue in the last three words before the candidate."""
    return rf"lower(hit.before) RLIKE r'(?<!\p{{L}})(?:{cues})(?:\P{{L}}+\p{{L}}+){{0,2}}\P{{L}}*$'"


_IBAN = "replace(hit.value, ' ', '')"
_IBAN_REMAINDER = f"""aggregate(split(substr({_IBAN}, 5) || left({_IBAN}, 4), ''), 0,
    (rest, sign) -> (rest * IF(sign > '9', 100, 10) + int(conv(sign, 36, 10))) % 97)"""
_KIND_CUE_CASES = " ".join(
    f"WHEN {kind_id} THEN {_ends_with_cue(_CUES[kind])}"
    for kind_id, kind in enumerate(KINDS)
)

FEATURES = {
    **{f"is_{kind}": f"hit.kind = {kind_id}" for kind_id, kind in enumerate(KINDS)},
    "length": "length(hit.value)",
    "digits": f"length({DIGITS})",
    "groups": r"regexp_count(hit.value, r'[\p{L}0-9]+')",
    "case_changes": "regexp_count(hit.value, '[a-z][A-Z]')",
    "digit_changes": "regexp_count(hit.value, '[A-Za-z][0-9]')",
    "passes_luhn": f"luhn_check({DIGITS})",
    "passes_iban_check": f"IF(hit.kind = {KINDS.index('iban')}, {_IBAN_REMAINDER} = 1, false)",
    "valid_octets": HAS_VALID_OCTETS,
    "is_masked": f"hit.value RLIKE r'{OBFUSCATED_AT}|{OBFUSCATED_DOT}| (?i:dot) '",
    "has_at_sign": "contains(hit.value, '@')",
    "common_domain": rf"lower(hit.value) RLIKE r'\b(?:{_COMMON_DOMAINS})$'",
    "like_ipv6": r"hit.value RLIKE r'\p{XDigit}{4}.{0,30}::|(?::\p{XDigit}{1,4}){7}'",
    "dial_prefix": r"hit.value RLIKE r'^(?:[+(]|0[0-9])'",
    "like_phone": r"hit.value RLIKE r'^(?:\+?[0-9]{1,2}[ .-])?\(?[0-9]{3}[ .)-]+[0-9]{3}[ .-][0-9]{4}$'",
    "like_ssn": "hit.value RLIKE '^[0-9]{3}-[0-9]{2}-[0-9]{4}$'",
    "like_date": r"hit.value RLIKE r'^(?:[0-3]?[0-9][./-]){2}(?:19|20)[0-9]{2}\b|^\(?(?:19|20)[0-9]{2}[ ./-]'",
    "issuer_prefix": "hit.value RLIKE '^(?:4|5[1-5]|3[47]|6011|65)'",
    "only_spaced_digits": "hit.value RLIKE '^[0-9]++ [0-9 ]++$'",
    "round_groups": r"regexp_count(hit.value, r'[1-9]00++\b')",
    "key_prefix": "hit.value RLIKE '^(?:AKIA|AIza|gh[pos]_|sk[-_]|xox[bp]-|eyJ)'",
    "glued_before": r"hit.before RLIKE r'(?:[\p{L}0-9/$€#_]|[0-9][.,:-])$'",
    "glued_after": r"hit.after RLIKE r'^(?:[\p{L}0-9/_]|[.,:-][0-9])'",
    "is_assigned": r"""hit.before RLIKE r'[=:] ?["\x27]?$'""",
    "own_cue": f"CASE hit.kind {_KIND_CUE_CASES} END",
    "harmless_cue": _ends_with_cue(_NON_PII_CUES),
    "unit_after": rf"lower(hit.after) RLIKE r'^ ?(?:{_UNITS})(?!\p{{L}})'",
}

FEATURE_ARRAY = (
    f"array({', '.join(f'int({feature})' for feature in FEATURES.values())})"
)
