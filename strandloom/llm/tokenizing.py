"""Encode text as token IDs using a ``tokenizers`` vocabulary file."""

import hashlib
import re
from collections.abc import Callable
from dataclasses import dataclass, field
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from strandloom.functions.arrays import text_bytes
from strandloom.functions.flat import (
    sizes_to_offsets,
    to_arrow_strings,
    to_arrow_lists,
    flatten_arrow_lists,
)
from strandloom.llm.tasks import cache_per_worker
from strandloom.llm.words import WordCache, Words

_PROBE_TEXT = " One two,\tThree. \r\n\n4\x0b5\x0c it 's It's, e.g. Mr. ! ? Zyxwv. six "
_WORDS_PER_CALL = 256


@dataclass(frozen=True)
class Tokenization:
    """Tokenizer configuration: the JSON ``definition`` and the ``end_id`` appended to each document."""

    definition: str = field(repr=False)
    end_id: int

    @classmethod
    def from_file(cls, path: str, end_id: int) -> "Tokenization":
        """Load the definition once. It is serialized with the tasks, so executors don't need the file."""
        return cls(Path(path).read_text(encoding="utf-8"), end_id)

    @property
    def sha256(self) -> str:
        """The SHA-256 of the definition, which identifies the vocabulary."""
        return hashlib.sha256(self.definition.encode()).hexdigest()

    def on_workers(self, spark: SparkSession) -> Callable[[], "Encoder"]:
        """Return a getter for the calling worker's cached encoder."""
        return cache_per_worker(spark, partial(Encoder, self))


def _extract_plain_words(words: Words) -> tuple[pa.Array, np.ndarray]:
    return words.strings(), words.bounds


def _extract_base_forms(words: Words) -> tuple[pa.Array, np.ndarray]:
    """Lowercase initial capitals and split off trailing commas and periods, when next to a lowercase letter."""
    data = text_bytes(words.strings()).copy()
    offsets = sizes_to_offsets(words.sizes)
    is_lower = (data >= ord("a")) & (data <= ord("z"))
    candidate_idx = np.flatnonzero(words.sizes > 1)
    first_pos = offsets[candidate_idx]
    last_pos = offsets[candidate_idx + 1] - 1
    data[
        first_pos[
            (data[first_pos] >= ord("A"))
            & (data[first_pos] <= ord("Z"))
            & is_lower[first_pos + 1]
        ]
    ] += ord("a") - ord("A")
    split_idx = candidate_idx[
        ((data[last_pos] == ord(",")) | (data[last_pos] == ord(".")))
        & is_lower[last_pos - 1]
    ]
    forms = to_arrow_strings(
        data, np.insert(offsets, split_idx + 1, offsets[split_idx + 1] - 1)
    )
    return forms, words.bounds + np.searchsorted(split_idx, words.bounds)


class Encoder:
    """Encode full texts to the same IDs as ``tokenizers``, without its BOS and EOS tokens.

    A tokenizer that discards whitespace encodes each word independently, so each distinct word is encoded once and
    cached. This is many times faster than encoding full texts, the fallback for other tokenizers. If the tokenizer
    also ignores case and splits off punctuation, forms of a word share a cache entry. A probe text detects which
    of these behaviors apply.
    """

    def __init__(self, tokenization: Tokenization):
        self._end_id = tokenization.end_id
        self._tokenizer = Tokenizer.from_str(tokenization.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.largest_id = max(self._end_id, *self._tokenizer.get_vocab().values())
        self._cache = WordCache(self._word_ids)
        self._split = next(
            filter(self._is_faithful, (_extract_base_forms, _extract_plain_words)), None
        )

    def _is_faithful(
        self, split_fn: Callable[[Words], tuple[pa.Array, np.ndarray]]
    ) -> bool:
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        per_word_ids = (
            self._word_ids(split_fn(Words(pa.array([_PROBE_TEXT])))[0])
            .flatten()
            .to_pylist()
        )
        return per_word_ids == self._ids(_PROBE_TEXT) and all(
            re.fullmatch(r"[<\[]\S*[>\]]", token) for token in added_tokens
        )

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _word_ids(self, words: pa.Array) -> pa.ListArray:
        word_list = words.to_numpy(zero_copy_only=False).tolist()
        ids = []
        word_indices = []
        for start in range(0, len(word_list), _WORDS_PER_CALL):
            batch = word_list[start : start + _WORDS_PER_CALL]
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, np.int32))
            word_indices.append(np.array(encoding.word_ids, np.int64) + start)
        return to_arrow_lists(
            np.concatenate(ids),
            sizes_to_offsets(
                np.bincount(np.concatenate(word_indices), minlength=len(word_list))
            ),
        )

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token IDs, with ``end_id`` after each text, and the per-text offsets."""
        if self._split is None:
            ids, offsets = flatten_arrow_lists(
                pa.array(
                    map(self._ids, texts.fill_null("").to_pylist()),
                    pa.list_(pa.int32()),
                )
            )
        else:
            words, text_offsets = self._split(Words(texts))
            ids, word_offsets = flatten_arrow_lists(self._cache(words))
            offsets = word_offsets[text_offsets]
        return np.insert(
            ids.view("<u4"), offsets[1:], self._end_id
        ), offsets + np.arange(len(offsets))
