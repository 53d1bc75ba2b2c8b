"""Count tokens under a unigram model using a Viterbi search, without materialising the tokens.

An Aho-Corasick automaton finds every vocabulary piece in a text. At each position, the search tracks the score and
token count of the best segmentation of that prefix. Ties are broken in favour of the segmentation whose last piece
starts earliest, matching unigram tokenizers.
"""

from collections.abc import Iterator
from functools import partial
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame

from strandloom.functions.arrays import code_points, places, text_bytes, text_lengths
from strandloom.functions.flat import sizes_to_offsets, iter_batch_slices
from strandloom.llm.pieces import PieceVocabulary
from strandloom.llm.tasks import cache_per_worker, chunk_by_text_size
from strandloom.llm.words import WordCache

# A unigram model scores an out-of-vocabulary character this far below the lowest piece score.
UNKNOWN_PENALTY = 10.0

# The smallest code points that require two, three and four bytes in UTF-8.
_UTF8_STEPS = (0x80, 0x800, 0x10000)
_CHARACTERS_PER_SEARCH = 100_000


class TokenCounter:
    """Counts tokens in batches of texts."""

    def __init__(self, vocabulary: PieceVocabulary):
        self._vocabulary = vocabulary
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for piece_id, piece in enumerate(vocabulary.scores):
            self._automaton.add_word(piece, piece_id)
        self._automaton.make_automaton()
        self._scores = np.array(list(vocabulary.scores.values()))
        self._lengths = np.array([len(piece) for piece in vocabulary.scores])
        self._cache = WordCache(self._count_words)

    def _search(self, words: pa.Array) -> np.ndarray:
        """Run a vectorised Viterbi search on all words, one character per step, ignoring matches that span words."""
        characters = code_points(words)
        lengths = text_lengths(words)
        max_piece_len = self._lengths.max()
        matches = self._automaton.iter(text_bytes(words).tobytes().decode())
        matches = np.fromiter(chain.from_iterable(matches), np.int32).reshape(-1, 2)
        ends, piece_ids = matches[
            self._lengths[matches[:, 1]] <= places(lengths)[matches[:, 0]] + 1
        ].T
        # Row c holds the scores of the pieces ending at character c, longest piece first.
        scores = np.full((len(characters), max_piece_len), -np.inf, np.float32)
        scores[ends, max_piece_len - self._lengths[piece_ids]] = self._scores[piece_ids]
        is_unknown = np.isinf(scores[:, -1])
        scores[is_unknown, -1] = self._scores.min() - UNKNOWN_PENALTY
        extra_bytes = is_unknown * np.searchsorted(_UTF8_STEPS, characters, "right")

        # Entry max_piece_len + c is for the prefix ending at character c. A word's last entry stays 0 because it is
        # the next word's initial state.
        best_scores = np.zeros(max_piece_len + len(characters))
        prefix_counts = np.zeros(max_piece_len + len(characters), np.int64)
        previous_scores = sliding_window_view(best_scores, max_piece_len)
        offsets = sizes_to_offsets(lengths)
        counts = np.zeros(len(words), np.int32)
        active = np.arange(len(words))
        positions = offsets[:-1]
        while len(active):
            candidate_scores = previous_scores[positions] + scores[positions]
            best = candidate_scores.argmax(axis=1)
            counts[active] = (
                prefix_counts[positions + best]
                + 1
                + (best == max_piece_len - 1) * extra_bytes[positions]
            )
            unfinished = np.flatnonzero(positions + 1 < offsets[active + 1])
            active = active[unfinished]
            positions = positions[unfinished]
            (
                best_scores[max_piece_len + positions],
                prefix_counts[max_piece_len + positions],
            ) = (candidate_scores[unfinished, best[unfinished]], counts[active])
            positions = positions + 1
        return counts

    def _count_words(self, words: pa.Array) -> pa.Array:
        chunks = iter_batch_slices(text_lengths(words), _CHARACTERS_PER_SEARCH)
        return pa.array(
            np.concatenate([self._search(words[chunk]) for chunk in chunks])
        )

    def __call__(self, texts: pa.Array) -> np.ndarray:
        """Return the token count of each text."""
        words, text_offsets = self._vocabulary.words(texts)
        return np.diff(sizes_to_offsets(self._cache(words).to_numpy())[text_offsets])


def count_tokens(docs: DataFrame, vocabulary: PieceVocabulary) -> DataFrame:
    """Return each row's ``doc_id`` and ``n_tokens``, the number of pieces in its text's highest-scoring segmentation.

    Out-of-vocabulary characters count as one token per byte. Null or empty text has 0 tokens, and rows with null or
    duplicate ids are counted normally. There is no shuffle, other columns are not read, and empty input produces empty
    output. A long text costs no more than its words, but a single very long word takes one NumPy step per character.
    """
    get_counter = cache_per_worker(docs.sparkSession, partial(TokenCounter, vocabulary))

    def count_partition_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_by_text_size(batches):
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "n_tokens": get_counter()(chunk["text"])}
            )

    return docs.selectExpr("bigint(doc_id) AS doc_id", "text").mapInArrow(
        count_partition_tokens, "doc_id bigint, n_tokens bigint"
    )
