"""SentencePiece vocabulary loading, and pre-tokenisation at boundaries that no piece can span."""

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from strandloom.functions.arrays import text_bytes
from strandloom.functions.flat import sizes_to_offsets, byte_lengths, to_arrow_strings

SPACE_MARK = "▁"

_NORMALISER_PROBE = " ﬁ  Ａ\t é "


@dataclass(frozen=True)
class PieceVocabulary:
    """A SentencePiece vocabulary with space markers replaced by plain spaces.

    ``ids`` and ``scores`` cover the pieces that can match text. ``byte_ids`` holds the 256 byte-fallback ids for
    out-of-vocabulary characters, and ``surfaces`` holds the decoded bytes of each id.
    """

    ids: dict[str, int]
    scores: dict[str, float]
    byte_ids: list[int]
    surfaces: list[bytes]
    adds_space: bool

    @classmethod
    def from_file(cls, path: str) -> "PieceVocabulary":
        """Load a model's vocabulary. Raise ``ValueError`` if the model normalises text or has no byte fallback."""
        model = SentencePieceProcessor(model_file=path)
        byte_ids = [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        normalised = model.normalize(_NORMALISER_PROBE).replace(SPACE_MARK, " ")
        if normalised not in (_NORMALISER_PROBE, " " + _NORMALISER_PROBE) or not all(
            map(model.is_byte, byte_ids)
        ):
            raise ValueError(f"{path} normalises texts or has no byte fallback")
        ids, surfaces = {}, []
        for piece_id in range(len(model)):
            if model.is_byte(piece_id):
                surfaces.append(bytes([byte_ids.index(piece_id)]))
            elif model.is_control(piece_id) or model.is_unknown(piece_id):
                surfaces.append(model.decode([piece_id]).encode())
            else:
                piece = model.id_to_piece(piece_id).replace(SPACE_MARK, " ")
                ids[piece] = piece_id
                surfaces.append(piece.encode())
        scores = {piece: model.get_score(piece_id) for piece, piece_id in ids.items()}
        return cls(ids, scores, byte_ids, surfaces, normalised != _NORMALISER_PROBE)

    @cached_property
    def _separates(self) -> np.ndarray:
        """Lookup table of byte pairs that are safe to split because they never occur within a character or piece."""
        can_split = np.ones((256, 256), bool)
        can_split[:, 0x80:0xC0] = False
        for pair in {pair for piece in self.ids for pair in pairwise(piece.encode())}:
            can_split[pair] = False
        return can_split.ravel()

    def words(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into words that can be tokenised independently. Return the words and each text's word offsets."""
        texts = pc.replace_substring(
            texts.cast(pa.string()).fill_null(""), SPACE_MARK, " "
        )
        if self.adds_space:
            texts = pc.binary_join_element_wise(
                pc.if_else(pc.equal(texts, ""), "", " "), texts, ""
            )
        data = text_bytes(texts)
        text_offsets = sizes_to_offsets(byte_lengths(texts))
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._separates.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        return to_arrow_strings(data, word_offsets), np.searchsorted(
            word_offsets, text_offsets
        )
