"""A SentencePiece vocabulary as a table of pieces with additive segmentation scores."""

from collections.abc import Mapping
from dataclasses import dataclass
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

# SentencePiece's whitespace marker. `PieceModel` stores plain spaces instead.
METASPACE = "▁"
# Lattice decoding time is quadratic in the word length.
MAX_WORD_BYTES = 512
# Log-probability of a character that needs byte fallback, lower than that of any piece.
UNKNOWN_SCORE = -100.0

_NORMALIZATION_PROBE = " Aﬁ  b\t"


@dataclass(frozen=True)
class PieceModel:
    """The text and score of each piece, indexed by id. Control and byte ids have empty text.

    The 256 ids starting at `first_byte_id` provide byte fallback for out-of-vocabulary characters.
    Scores are merge priorities if `is_bpe`, and unigram log-probabilities otherwise.
    """

    pieces: list[str]
    scores: list[float]
    first_byte_id: int
    is_bpe: bool

    @classmethod
    def load(cls, path: str | Path) -> Self:
        """Load a model. It must use byte fallback and normalize only by adding a leading space."""
        model = SentencePieceProcessor(model_file=str(path))
        first_byte_id = model.piece_to_id("<0x00>")
        normalized = model.normalize(_NORMALIZATION_PROBE).replace(METASPACE, " ")
        if not model.is_byte(first_byte_id) or normalized != " " + _NORMALIZATION_PROBE:
            raise ValueError(f"{path} lacks byte fallback or rewrites texts.")
        ids = range(model.get_piece_size())
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        pieces = [
            "" if any(check(i) for check in special_checks) else model.id_to_piece(i)
            for i in ids
        ]
        scores = [model.get_score(i) for i in ids]
        return cls(
            [piece.replace(METASPACE, " ") for piece in pieces],
            scores,
            first_byte_id,
            is_bpe=all(score.is_integer() for score in scores),
        )

    def weights(self) -> dict[str, float]:
        """Return each piece's score. BPE scores are spaced so position in a word can break ties."""
        scores = dict(zip(self.pieces, self.scores, strict=True))
        if not self.is_bpe:
            return scores
        ranks = {score: rank for rank, score in enumerate(sorted(set(self.scores)), 1)}
        return {
            piece: 2.0 * MAX_WORD_BYTES * ranks[score]
            for piece, score in scores.items()
        }

    def table(self) -> pa.Table:
        """Return each multi-character `piece`, its `id` and its `gains` over single characters.

        A unigram piece has a single log-probability gain. A BPE piece has one gain per merge that
        builds it, ranked by merge priority and then by leftmost position. BPE merges greedily in
        the same order, so its segmentation has the lexicographically greatest sorted gains.
        """
        weights = self.weights()

        def compute_gains(piece: str) -> list[float] | None:
            if self.is_bpe:
                boundaries, merge_gains = merge_greedily(piece, weights)
                return merge_gains if len(boundaries) == 2 else None
            return [
                weights[piece] - sum(weights.get(char, UNKNOWN_SCORE) for char in piece)
            ]

        rows = [
            {"piece": piece, "id": piece_id, "gains": compute_gains(piece)}
            for piece_id, piece in enumerate(self.pieces)
            if len(piece) > 1
        ]
        schema = {
            "piece": pa.string(),
            "id": pa.int32(),
            "gains": pa.list_(pa.float64()),
        }
        return pa.Table.from_pylist(rows, pa.schema(schema)).drop_null()

    def spellings(self) -> pa.Array:
        """Return the bytes that each id decodes to."""
        id_to_bytes = [piece.encode() for piece in self.pieces]
        id_to_bytes[self.first_byte_id : self.first_byte_id + 256] = (
            bytes([i]) for i in range(256)
        )
        return pa.array(id_to_bytes, pa.large_binary())

    def separable_pairs(self) -> np.ndarray:
        """Return a mask of the byte pairs that no piece can span, indexed as big-endian uint16."""
        separable = np.ones((256, 256), bool)
        separable[:, 0x80:0xC0] = False
        for piece in map(str.encode, self.pieces):
            separable[list(piece[:-1]), list(piece[1:])] = False
        return separable.ravel()


def merge_greedily(
    text: str, weights: Mapping[str, float]
) -> tuple[list[int], list[float]]:
    """Run BPE on a short text. Return the piece boundaries, including both ends, and merge gains."""
    boundaries = list(range(len(text) + 1))
    merge_gains = []
    while candidates := [
        (weights[text[start:end]] - start, middle)
        for start, middle, end in zip(
            boundaries, boundaries[1:], boundaries[2:], strict=False
        )
        if text[start:end] in weights
    ]:
        gain, middle = max(candidates)
        merge_gains.append(gain)
        boundaries.remove(middle)
    return boundaries, merge_gains
