"""Fixtures for the corpus operator tests."""

from collections.abc import Callable, Iterator

import pytest
from tokenizers import Tokenizer

from strandloom.llm.queries import WORD_TOKENIZER, resolve_tokenizer_path
from strandloom.session import setting


@pytest.fixture(scope="module", autouse=True)
def few_partitions(spark) -> Iterator[None]:
    """Use enough shuffle partitions to exercise partition boundaries while keeping the tests fast."""
    with setting(spark, "spark.sql.shuffle.partitions", 3):
        yield


@pytest.fixture(scope="session")
def library_ids() -> Callable[[str | None], list[int]]:
    """Return a reference encoder that converts a whole text to token IDs with the tokenizers library."""
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(WORD_TOKENIZER))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
