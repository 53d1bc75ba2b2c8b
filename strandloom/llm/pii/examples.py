"""Synthetic training sentences for use when no annotated text is available. All values are randomly generated."""

import string
from random import Random

from pyspark.sql import DataFrame, SparkSession

EXAMPLE_SCHEMA = "text string, spans array<struct<kind: string, start: int, end: int>>"

# In a template, each placeholder expands to a random character from its charset, and ~ expands to a random word.
_PLACEHOLDER_CHARSETS = {
    "#": string.digits,
    "!": "23456789",
    "^": string.ascii_uppercase,
    "&": "0123456789abcdef",
    "*": string.ascii_letters + string.digits,
}

# Per PII kind: standalone templates, ambiguous templates that need a preceding context cue, and the cues.
_PII_TEMPLATES = {
    "email": (
        "~@~.com|~.~##@~.~.org|~é~@~.fr|~ [at] ~ [dot] com|~(at)~.de|~ at ~ dot net"
        "|~ @ ~.es|~.~{at}~{dot}~|~ AT ~ DOT org",
        "~ at ~.com|~.~ at ~.edu",
        "email|e-mail:|contact|write to|correo:|courriel :|Kontakt:",
    ),
    "ip": (
        "1##.!#.#.1##|!#[.]1##[.]!#[.]#|1##(.)#(.)!#(.)!#"
        "|2001:db8::&&&&|fe80::&&&:&&&&:&&&&|2###:&&&:&&&&:&:&&&&:&&:&&&:&&&&",
        "!#.1##.!#.!#",
        "IP|host|server at|login from|client address",
    ),
    "card": (
        "################|4### #### #### ####|54## #### #### ####|####-####-####-####"
        "|####.####.####.####|37## ###### #####",
        "4############|34#############|!##################|#### #### #### ####",
        "card|credit card number|Visa|Kreditkarte|carte bancaire|tarjeta",
    ),
    "phone": (
        "(###) ###-####|!##-###-####|!##.###.####|+1 (###) ###-####|1-!##-###-####|+!# ## #### ####|+!#########"
        "|0! ## ## ## ##|0!# ########|0!##/#######|0!# #### ####|00!# ### #######",
        "!#########|!## ### ###|!##-####",
        "phone|Tel.:|call me on|my number is|mobile|fax|Telefon|téléphone :|teléfono",
    ),
    "ssn": ("###-##-####", "#########|### ## ####", "SSN|SSN:|social security number"),
    "iban": (
        "DE## #### #### #### #### ##|FR#########################|GB## ^^^^ #### #### #### ##",
        "NL##^^^^##########",
        "IBAN|account|Konto",
    ),
    "secret": (
        f"ghp_{'*' * 35}#|sk-#{'*' * 31}|AKIA^^#^^^^#^^^#^^^^|xoxb-##########-{'*' * 24}",
        f"{'&' * 32}|{'&' * 40}|{'&' * 64}|#{'*' * 19}|{'*' * 42}#=",
        "token =|api_key:|secret =|password:|Authorization: Bearer|ACCESS_KEY =",
    ),
}

# Hard negatives: standalone templates that resemble PII, then templates paired with cues that mark them as non-PII.
_NON_PII_TEMPLATES = (
    "20##-0#-1#|1#.0#.20##|0#/1#/19##|20##-0#-2# 1#:##:##|1#:##:##|19##-20##|(19## - 20##)|!.###.###|! ### ### ###"
    "|!.##############|0.#######|!#######|!########|1############|#.#.#.#.#|!!#.!!#.9##.#|## ## ### # ##|$!######.##"
    "|~ at ~.com|~ at ~.~|~ at www.~.org|~_~_~_v#_~|~-~-~-20##-~|~/~/~#/~/~|~~~~#|978-#-###-#####-#|^^##^^^^####"
    f"|{'&' * 40}|{'&' * 32}|&&&&&&&&-&&&&-4&&&-&&&&-{'&' * 12}|x################y|&&f#########a&&|!#:!:1#"
    "|1### #### #### ####|9### #### #### ####|2### #### ####|!00 !00 !000|### #### ### ####|1## ### #### ####"
)
_CUED_NON_PII_TEMPLATES = {
    "#.#.#.####|!#.#.9##.#": "version|release|section",
    "################|#### #### #### ####|!##-###-####|###-##-####|0#########|978##########": (
        "order|invoice no.|tracking number|serial|part|ISBN|ticket|Bestellung|commande|pedido"
    ),
    f"{'&' * 40}|{'&' * 64}": "commit|checksum:|sha256 =|hash =",
}


def _random_word(rng: Random) -> str:
    return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 8)))


def _fill_random_template(templates: str, rng: Random) -> str:
    """Choose one of the pipe-delimited templates at random and expand its placeholders."""
    template = rng.choice(templates.split("|"))
    return "".join(
        (
            _random_word(rng)
            if char == "~"
            else rng.choice(_PLACEHOLDER_CHARSETS.get(char, char))
        )
        for char in template
    )


def _with_check_digits(iban: str) -> str:
    digits = "".join(
        str(int(char, 36)) for char in f"{iban[4:]}{iban[:2]}00".replace(" ", "")
    )
    return f"{iban[:2]}{98 - int(digits) % 97:02d}{iban[4:]}"


def _random_number_series(rng: Random) -> str:
    """Generate a sorted series typical of tables and lists: years, powers of two, round amounts or measurements."""
    count = rng.randint(3, 5)
    min_exponent = rng.randint(7, 12)
    series_options = [
        rng.sample(range(1700, 2050), count),
        [1 << min_exponent + step for step in range(count)],
        [rng.randint(1, 9) * 10 ** rng.randint(2, 3) for _ in range(count)],
        rng.sample(range(100, 4000), count),
    ]
    return " ".join(map(str, sorted(rng.choice(series_options))))


def _random_sentence(rng: Random) -> tuple[str, list[tuple[str, int, int]], str]:
    kind = rng.choice([rng.choice(list(_PII_TEMPLATES)), None])
    has_cue = rng.random() < 0.4
    if kind:
        standalone, ambiguous, cues = _PII_TEMPLATES[kind]
        templates = f"{standalone}|{ambiguous}|{ambiguous}" if has_cue else standalone
    else:
        templates, cues = (
            rng.choice(list(_CUED_NON_PII_TEMPLATES.items()))
            if has_cue
            else (_NON_PII_TEMPLATES, "")
        )
    if templates == _NON_PII_TEMPLATES and rng.random() < 0.3:
        template = "series"
        value = _random_number_series(rng)
    else:
        template = rng.choice(templates.split("|"))
        value = (
            _with_check_digits(_fill_random_template(template, rng))
            if kind == "iban"
            else _fill_random_template(template, rng)
        )
    quote = rng.choice(["", "", '"'])
    prefix = (
        _fill_random_template("|~ |~ ~ |~, ~. |~ ~:\n", rng)
        + (f"{_fill_random_template(cues, rng)} " * has_cue)
        + quote
    )
    text = prefix + value + quote + _fill_random_template("|.| ~ ~|, ~.|.\n~|) ~", rng)
    spans = [(kind, len(prefix), len(prefix) + len(value))] if kind else []
    return text.upper() if rng.random() < 0.05 else text, spans, template


def generate_synthetic_examples(
    spark: SparkSession, num_sentences: int = 6000, seed: int = 0
) -> DataFrame:
    """Generate sentences of which about half contain PII, annotated in ``spans``, and the rest are hard negatives.

    ``form`` records the template that produced each value, so that entire templates can be held out.
    """
    rng = Random(seed)
    return spark.createDataFrame(
        [_random_sentence(rng) for _ in range(num_sentences)],
        f"{EXAMPLE_SCHEMA}, form string",
    )
