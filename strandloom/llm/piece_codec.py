"""Vectorised SentencePiece BPE encoding and decoding.

The symbols of many words are stored in one flat array. Each round merges the leftmost best-ranked adjacent pair in
every word, then compacts the array. A word is removed once it has no mergeable pairs.
"""

import heapq
import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from strandloom.functions.arrays import code_points, text_bytes, text_lengths
from strandloom.functions.flat import (
    sizes_to_offsets,
    byte_lengths,
    to_arrow_strings,
    to_arrow_lists,
    iter_batch_slices,
    find_run_offsets,
    flatten_arrow_lists,
)
from strandloom.llm.pieces import PieceVocabulary
from strandloom.llm.tasks import CHUNK_BYTES, cache_per_worker, chunk_by_text_size
from strandloom.llm.words import WordCache

_NO_PAIR = np.iinfo(np.int32).max
_SYMBOL_BITS = 31
# Each merge takes one round. Words still unfinished after this many rounds (e.g. long runs of spaces) fall back to
# a priority queue, which applies the same merges without rescanning the whole word each time.
_LOCKSTEP_ROUNDS = 256
_PROBE_PIECES = 500


class PieceCodec:
    """Batch encoder and decoder. A symbol is a merged piece's id, or a code point offset by the vocabulary size."""

    def __init__(self, vocabulary: PieceVocabulary):
        self._vocabulary = vocabulary
        self._first_character = len(vocabulary.surfaces)
        # Pieces with equal scores share a rank, so ties are broken by leftmost position.
        ranks = {
            score: rank
            for rank, score in enumerate(
                sorted(set(vocabulary.scores.values()), reverse=True)
            )
        }
        self._merges = {
            left << _SYMBOL_BITS | right: (ranks[vocabulary.scores[piece]], piece_id)
            for piece, piece_id in vocabulary.ids.items()
            for split in range(1, len(piece))
            if (left := self._symbol(piece[:split])) is not None
            and (right := self._symbol(piece[split:])) is not None
        }
        table = sorted(
            (key, *merge)
            for key, merge in {
                **self._merges,
                1 << 2 * _SYMBOL_BITS: (_NO_PAIR, 0),
            }.items()
        )
        self._pair_keys, self._pair_ranks, self._pair_pieces = map(
            np.array, zip(*table)
        )
        self._surfaces = pa.array(vocabulary.surfaces, pa.binary())
        self._drops_space = np.zeros(len(vocabulary.surfaces), bool)
        if vocabulary.adds_space:
            self._drops_space[
                [
                    piece_id
                    for piece, piece_id in vocabulary.ids.items()
                    if piece[0] == " "
                ]
            ] = True
        self._cache = WordCache(self._encode_words)

    def _symbol(self, text: str) -> int | None:
        return (
            self._first_character + ord(text)
            if len(text) == 1
            else self._vocabulary.ids.get(text)
        )

    def _pairs(
        self, symbols: np.ndarray, word_ids: np.ndarray, left_indices: np.ndarray
    ) -> np.ndarray:
        """Look up the merge table row of each pair starting at ``left_indices``, or -1 (the sentinel row) if none."""
        right_indices = np.minimum(left_indices + 1, len(symbols) - 1)
        keys = (
            symbols[left_indices].astype(np.int64) << _SYMBOL_BITS
            | symbols[right_indices]
        )
        rows = np.searchsorted(self._pair_keys, keys)
        in_same_word = (word_ids[left_indices] == word_ids[right_indices]) & (
            left_indices < right_indices
        )
        return np.where(in_same_word & (self._pair_keys[rows] == keys), rows, -1)

    def _merge_rounds(
        self, symbols: np.ndarray, word_ids: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Run the merge rounds, yielding the final symbols and their word ids as words finish."""
        pairs = self._pairs(symbols, word_ids, np.arange(len(symbols)))
        for _ in range(_LOCKSTEP_ROUNDS):
            if len(symbols) == 0:
                return
            ranks = self._pair_ranks[pairs]
            offsets = find_run_offsets(word_ids)
            best_ranks = np.repeat(
                np.minimum.reduceat(ranks, offsets[:-1]), np.diff(offsets)
            )
            is_active = best_ranks != _NO_PAIR
            yield symbols[~is_active], word_ids[~is_active]
            candidates = np.flatnonzero((ranks == best_ranks) & is_active)
            merged = candidates[find_run_offsets(word_ids[candidates])[:-1]]
            symbols[merged] = self._pair_pieces[pairs[merged]]
            is_active[merged + 1] = False
            active = np.flatnonzero(is_active)
            symbols = symbols[active]
            word_ids = word_ids[active]
            pairs = pairs[active]
            merged = np.searchsorted(active, merged)
            changed = np.concatenate([np.maximum(merged - 1, 0), merged])
            pairs[changed] = self._pairs(symbols, word_ids, changed)
        offsets = find_run_offsets(word_ids)
        for word_id, word in zip(
            word_ids[offsets[:-1]], np.split(symbols, offsets[1:-1])
        ):
            final_symbols = self._merge_by_queue(word.tolist())
            yield np.array(final_symbols, np.int32), np.full(
                len(final_symbols), word_id
            )

    def _merge_by_queue(self, symbols: list[int]) -> list[int]:
        """Finish merging one word using a priority queue and a linked list; -1 marks the end and removed symbols."""
        symbols = [*symbols, -1]
        prev_index = list(range(-1, len(symbols)))
        next_index = list(range(1, len(symbols) + 1))
        queue: list[tuple[int, int, int]] = []

        def get_merge(left: int) -> tuple[int, int] | None:
            if symbols[left] < 0:
                return None
            return self._merges.get(
                symbols[left] << _SYMBOL_BITS | symbols[next_index[left]]
            )

        def enqueue_merges(*left_indices: int) -> None:
            for left in left_indices:
                if merge := get_merge(left):
                    heapq.heappush(queue, (merge[0], left, merge[1]))

        enqueue_merges(*range(len(symbols)))
        while queue:
            rank, left, piece_id = heapq.heappop(queue)
            if get_merge(left) == (rank, piece_id):
                symbols[left], symbols[next_index[left]] = piece_id, -1
                next_index[left] = next_index[next_index[left]]
                prev_index[next_index[left]] = left
                enqueue_merges(prev_index[left], left)
        return [symbol for symbol in symbols if symbol >= 0]

    def _ids(self, symbol: int) -> list[int]:
        if symbol < self._first_character:
            return [symbol]
        character = chr(symbol - self._first_character)
        vocabulary = self._vocabulary
        if character in vocabulary.ids:
            return [vocabulary.ids[character]]
        return [vocabulary.byte_ids[byte] for byte in character.encode()]

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        char_symbols = code_points(words).astype(np.int32) + self._first_character
        char_word_ids = np.repeat(
            np.arange(len(words), dtype=np.int32), text_lengths(words)
        )
        symbols, word_ids = map(
            np.concatenate, zip(*self._merge_rounds(char_symbols, char_word_ids))
        )
        dict_encoded = pa.array(
            symbols[np.argsort(word_ids, kind="stable")]
        ).dictionary_encode()
        ids_by_symbol = pa.array(
            map(self._ids, dict_encoded.dictionary.to_numpy().tolist()),
            pa.list_(pa.int32()),
        )
        ids, symbol_offsets = flatten_arrow_lists(
            ids_by_symbol.take(dict_encoded.indices)
        )
        return to_arrow_lists(
            ids,
            symbol_offsets[
                sizes_to_offsets(np.bincount(word_ids, minlength=len(words)))
            ],
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids. Null or empty text produces an empty list."""
        words, text_offsets = self._vocabulary.words(texts)
        ids, word_offsets = flatten_arrow_lists(self._cache(words))
        return to_arrow_lists(ids, word_offsets[text_offsets])

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids, skipping control ids and replacing each invalid UTF-8 byte with U+FFFD."""
        ids, offsets = flatten_arrow_lists(id_lists)
        surfaces = self._surfaces.take(ids)
        data = text_bytes(surfaces.view(pa.string()))
        surface_offsets = sizes_to_offsets(byte_lengths(surfaces))
        text_offsets = surface_offsets[offsets]
        starts = text_offsets[:-1][np.diff(text_offsets) > 0]
        prefix_spaces = starts[
            self._drops_space[
                ids[np.searchsorted(surface_offsets, starts, "right") - 1]
            ]
        ]
        text_offsets -= np.searchsorted(prefix_spaces, text_offsets)
        texts = to_arrow_strings(
            np.delete(data, prefix_spaces), text_offsets, pa.binary()
        )
        try:
            return texts.cast(pa.string())
        except pa.ArrowInvalid:
            escaped = (
                text.decode(errors="surrogateescape") for text in texts.to_pylist()
            )
            return pa.array([re.sub("[\udc80-\udcff]", "�", text) for text in escaped])


def _load_bpe_vocabulary(model_path: str) -> PieceVocabulary:
    """Load the vocabulary and check that the model is plain BPE by test-encoding its first pieces."""
    vocabulary = PieceVocabulary.from_file(model_path)
    probe = ["".join(list(vocabulary.ids)[:_PROBE_PIECES])]
    if PieceCodec(vocabulary).encode(
        pa.array(probe)
    ).to_pylist() != SentencePieceProcessor(model_path).encode(probe):
        raise ValueError(f"{model_path} isn't a BPE model, or has user-defined symbols")
    return vocabulary


def encode_documents(
    docs: DataFrame, model_path: str, decode_again: bool = False
) -> DataFrame:
    """Return ``doc_id`` and the token ``ids`` of each row's full text, matching SentencePiece without BOS/EOS ids.

    ``decode_again`` adds ``decoded``, the round-tripped text that a model would see. Null or empty text produces no
    tokens and decodes to an empty string. Rows with a null or duplicate ``doc_id`` are encoded normally. No shuffle
    is needed. Among equally ranked pairs, the leftmost merges first. Even a very long text is encoded by a single
    task. Other columns aren't read, and empty input returns no rows.
    """
    get_codec = cache_per_worker(
        docs.sparkSession, partial(PieceCodec, _load_bpe_vocabulary(model_path))
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_by_text_size(batches):
            encoded = pa.record_batch(
                {"doc_id": chunk["doc_id"], "ids": get_codec().encode(chunk["text"])}
            )
            yield (
                encoded.append_column("decoded", get_codec().decode(encoded["ids"]))
                if decode_again
                else encoded
            )

    schema = "doc_id bigint, ids array<int>" + (
        ", decoded string" if decode_again else ""
    )
    return docs.selectExpr("bigint(doc_id) AS doc_id", "text").mapInArrow(
        encode_batches, schema
    )


def decode_documents(encoded_df: DataFrame, model_path: str) -> DataFrame:
    """Decode ``ids`` and return ``doc_id`` and ``text``. Nulls count as no ids; out-of-range ids raise an error."""
    get_codec = cache_per_worker(
        encoded_df.sparkSession, partial(PieceCodec, _load_bpe_vocabulary(model_path))
    )

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_batch_slices(
                np.diff(flatten_arrow_lists(batch["ids"])[1]), CHUNK_BYTES
            ):
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][chunk],
                        "text": get_codec().decode(batch["ids"][chunk]),
                    }
                )

    ids_df = encoded_df.selectExpr(
        "bigint(doc_id) AS doc_id", "array_compact(ids) AS ids"
    )
    return ids_df.mapInArrow(decode_batches, "doc_id bigint, text string")
