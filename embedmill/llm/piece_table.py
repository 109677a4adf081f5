"""A piece table that represents text as spans of immutable buffers for zero-copy reordering."""

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple


class Piece(NamedTuple):
    """A byte range of `buffer`, from `start` (inclusive) to `end` (exclusive)."""

    buffer: bytes
    start: int
    end: int

    @property
    def view(self) -> memoryview:
        return memoryview(self.buffer)[self.start : self.end]

    @property
    def n_chars(self) -> int:
        return len(str(self.view, "utf-8"))


@dataclass(frozen=True)
class PieceTable:
    pieces: tuple[Piece, ...]

    @classmethod
    def over(cls, *buffers: bytes) -> "PieceTable":
        """Create a table with one piece per buffer."""
        return cls(tuple(Piece(buffer, 0, len(buffer)) for buffer in buffers))

    def cut(self, index: int, offsets: Sequence[int]) -> "PieceTable":
        """Split a piece at ascending `offsets` from its start. Empty pieces are kept so the count is predictable."""
        buffer, start, end = self.pieces[index]
        bounds = pairwise([start, *(start + offset for offset in offsets), end])
        new_pieces = tuple(Piece(buffer, *pair) for pair in bounds)
        return PieceTable(self.pieces[:index] + new_pieces + self.pieces[index + 1 :])

    def take(self, indices: Sequence[int]) -> "PieceTable":
        """Return a table of the pieces at `indices`, in that order."""
        return PieceTable(tuple(self.pieces[index] for index in indices))

    def sha256(self) -> str:
        """Return the text's SHA-256 hex digest without concatenating the pieces."""
        digest = hashlib.sha256()
        for view in self._views():
            digest.update(view)
        return digest.hexdigest()

    def __bytes__(self) -> bytes:
        return b"".join(self._views())

    def _views(self) -> Iterator[memoryview]:
        return (piece.view for piece in self.pieces)


def invert_permutation(permutation: Sequence[int]) -> list[int]:
    """Return the inverse of `permutation`."""
    return sorted(range(len(permutation)), key=permutation.__getitem__)
