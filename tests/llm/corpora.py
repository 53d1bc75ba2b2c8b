"""Small synthetic corpora for the tests."""

import re
from random import Random

from pyspark.sql import DataFrame, SparkSession

# Column names that the operators use internally or in their output.
CONFLICTING_COLUMNS = (
    "row position salt words hit body start count cut variant found dotted.name".split()
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "  two  words ",
    "İSTANBUL Straße ΣΊΣΥΦΟΣ é ́x ﬁn",
    "no break em\u0085next line \x1c \x00 nul",
    "😀 漢字かな 𝔘𝔫𝔦 ﻿bom ▁mark ▁▁ �",
    "it's <|endoftext|> <s> </s> <unk> <0x41> 3.14 'll",
    "a" * 5000,
    " " * 700 + "far" + "=" * 900,
    "la " * 3000,
]


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace, matching the operators' definition of a word."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(rng: Random, num_words: int, vocabulary: int = 5000) -> str:
    """Generate text from random words of a few syllables, with occasional line breaks."""
    syllables = "an be ci do eu fa go hi ju ka lo mé ni or pu ra si tö".split()

    def make_word(word_id: int) -> str:
        return syllables[word_id % len(syllables)] + (
            make_word(word_id // len(syllables)) if word_id >= len(syllables) else ""
        )

    separators = [" "] * 14 + [".\n"]
    return "".join(
        make_word(rng.randrange(vocabulary)) + rng.choice(separators)
        for _ in range(num_words)
    ).strip()


def replace_random_words(rng: Random, text: str, num_edits: int) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    words = text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"x{rng.randrange(10**6)}"
    return " ".join(words)


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with random, edge-case and very long texts, a null ID, a duplicate row, and an ID with two texts."""
    rng = Random(1)
    texts = [
        *(prose(rng, rng.randint(1, 400)) for _ in range(60)),
        *EDGE_CASE_TEXTS,
        prose(rng, 30_000),
    ]
    rows = [(3 * i - 7, text) for i, text in enumerate(texts)]
    rows += [(None, prose(rng, 30)), rows[5], (rows[6][0], prose(rng, 30))]
    rng.shuffle(rows)
    return rows


def documents(
    spark: SparkSession, rows: list[tuple], schema: str = "doc_id bigint, text string"
) -> DataFrame:
    """Create a three-partition DataFrame from the rows, with extra columns to test for name collisions."""
    df = spark.createDataFrame(spark.sparkContext.parallelize(rows, 3), schema)
    return df.selectExpr("*", *(f"'kept' AS `{name}`" for name in CONFLICTING_COLUMNS))


def sort_rows(rows) -> list[tuple]:
    """Return the rows of an iterable or DataFrame as tuples in a deterministic order."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )
