"""Statistics for a wrapper's text slots across a host's pages. Partial aggregates can be merged in any order."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import xxhash

from embedmill.llm.html_blocks import Node

_SKETCH_SIZE = 64
_LENGTH_BITS = 31


def text_key(text: str) -> int:
    """Pack the text's hash (high bits) and length (low bits) into an integer key."""
    return xxhash.xxh32_intdigest(text.encode()) << _LENGTH_BITS | len(text)


class Slot(NamedTuple):
    """Summary statistics for a text slot. `constants` holds the keys of texts common to all its articles.

    `page_chars` and `block_chars` are the average lengths per page and per block, excluding constants.
    `novelty` is the number of distinct texts per article, capped at 1; it is low for a few rotating ads.
    """

    constants: Sequence[int]
    constant_chars: int
    page_chars: float
    block_chars: float
    block_words: float
    link_share: float
    novelty: float
    is_shared: bool


class SlotSums(NamedTuple):
    """Partial aggregates for a slot, with k-minimum-values (KMV) sketches of its `texts` and page `subjects`."""

    pages: int
    blocks: int
    words: int
    chars: int
    link_chars: int
    constants: list[int]
    texts: list[int]
    subjects: list[int]

    @classmethod
    def of(cls, blocks: Sequence[Node], subject: str) -> "SlotSums":
        texts = [block.text for block in blocks]
        link_chars = sum(block.link_chars for block in blocks)
        keys = sorted(set(map(text_key, texts)))
        word_count = sum(text.count(" ") + 1 for text in texts)
        return cls(
            1,
            len(texts),
            word_count,
            sum(map(len, texts)),
            link_chars,
            keys,
            _build_kmv_sketch(keys),
            [text_key(subject)],
        )

    def times(self, count: int) -> "SlotSums":
        return SlotSums(*(count * total for total in self[:5]), *self[5:])

    def plus(self, other: "SlotSums") -> "SlotSums":
        totals = map(sum, zip(self[:5], other[:5]))
        constants = sorted({*self.constants} & {*other.constants})
        return SlotSums(
            *totals,
            constants,
            _build_kmv_sketch(self.texts + other.texts),
            _build_kmv_sketch(self.subjects + other.subjects)
        )

    def summary(self) -> Slot:
        """Compute the slot's summary statistics.

        Duplicates and revisions of an article have the same subject, so text shared only by them is not a constant.
        """
        is_shared = len(self.subjects) > 1
        constants = self.constants if is_shared else []
        constant_chars = sum(key % (1 << _LENGTH_BITS) for key in constants)
        variable_chars = self.chars - self.pages * constant_chars
        variable_blocks = self.blocks - self.pages * len(constants)
        averages = (
            variable_chars / self.pages,
            variable_chars / max(variable_blocks, 1),
            self.words / self.blocks,
        )
        novelty = min(
            1,
            _estimate_distinct_count(self.texts)
            / _estimate_distinct_count(self.subjects),
        )
        return Slot(
            constants,
            constant_chars,
            *averages,
            self.link_chars / self.chars,
            novelty,
            is_shared
        )


def _build_kmv_sketch(keys: Iterable[int]) -> list[int]:
    return sorted(set(keys))[:_SKETCH_SIZE]


def _estimate_distinct_count(sketch: list[int]) -> float:
    """Estimate the number of distinct keys from a KMV sketch (Bar-Yossef et al., 2002)."""
    return (
        len(sketch)
        if len(sketch) < _SKETCH_SIZE
        else (_SKETCH_SIZE - 1) * 2**63 / sketch[-1]
    )
