"""Fill-in-the-middle (FIM): move a random span of each text to its end to train infilling (Bavarian et al., 2022).

Each document is a piece table over its text and the three sentinels. The text's descriptor is split in
three, each FIM format is a permutation of the six descriptors, and the inverse permutation restores the text.
"""

import hashlib
import struct
from dataclasses import dataclass
from functools import cached_property
from itertools import permutations, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from embedmill.llm.piece_table import PieceTable, invert_permutation
from embedmill.llm.texts import text_or_empty, rebatch_by_text_bytes
from embedmill.tasks import Batches, arrow_column, map_batches

PLAIN = "plain"

_PREFIX, _MIDDLE, _SUFFIX, _PREFIX_MARK, _SUFFIX_MARK, _MIDDLE_MARK = range(6)
_SEGMENT_ORDERS = {
    "psm": (_PREFIX_MARK, _PREFIX, _SUFFIX_MARK, _SUFFIX, _MIDDLE_MARK, _MIDDLE),
    "spm": (_SUFFIX_MARK, _SUFFIX, _PREFIX_MARK, _PREFIX, _MIDDLE_MARK, _MIDDLE),
}
_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_OUTPUT_SCHEMA = "doc_id long, n_units long, form string, prefix_chars long, middle_chars long, text string, sha256 string"


class FimSample(NamedTuple):
    """A text of `n_units` units in the format `form`. Plain samples have no prefix or middle length."""

    table: PieceTable
    n_units: int
    form: str = PLAIN
    prefix_chars: int | None = None
    middle_chars: int | None = None


@dataclass(frozen=True)
class FillInMiddle:
    """Applies FIM to `rate_percent` of texts, using the suffix-first (SPM) format for `spm_percent` of those.

    Texts are split at unit boundaries. A unit is a word with its leading whitespace, or the text's trailing
    whitespace. Sampling is based on a hash of `seed` and the document id, so reruns and task retries are
    deterministic; change the seed for a new epoch. The `sentinels` precede the prefix, suffix and middle.
    """

    rate_percent: int = 50
    spm_percent: int = 80
    seed: int = 42
    sentinels: tuple[str, str, str] = ("<P>", "<S>", "<M>")

    def __post_init__(self) -> None:
        is_nested = any(
            left in right for left, right in permutations(self.sentinels, 2)
        )
        pairs = product(self.sentinels, repeat=2)
        if is_nested or any(
            right.startswith(left[start:])
            for left, right in pairs
            for start in range(1, len(left))
        ):
            raise ValueError(
                "Sentinels must not contain or overlap each other, or texts could not be restored."
            )

    def arrange(self, doc_id: int | None, text: bytes) -> FimSample:
        """Sample a format and split points for a UTF-8 text, and reorder its segments accordingly."""
        key = f"{self.seed}:{'' if doc_id is None else doc_id}"
        *split_draws, rate_draw, form_draw = struct.unpack_from(
            ">4I", hashlib.sha256(key.encode()).digest()
        )
        bounds = _unit_bounds(text)
        if (
            not text
            or rate_draw % 100 >= self.rate_percent
            or any(sentinel in text for sentinel in self._marks)
        ):
            return FimSample(PieceTable.over(text), len(bounds) - 1)
        split_points = sorted(int(bounds[draw % len(bounds)]) for draw in split_draws)
        table = PieceTable.over(text, *self._marks).cut(0, split_points)
        form = "spm" if form_draw % 100 < self.spm_percent else "psm"
        sizes = (table.pieces[segment].n_chars for segment in (_PREFIX, _MIDDLE))
        return FimSample(
            table.take(_SEGMENT_ORDERS[form]), len(bounds) - 1, form, *sizes
        )

    def restore(self, output: bytes, form: str | None) -> PieceTable | None:
        """Return the original text as a piece table over `output`, or None if `output` does not match `form`."""
        if form not in _SEGMENT_ORDERS:
            return PieceTable.over(output) if form == PLAIN else None
        sentinels = [
            self._marks[segment - _PREFIX_MARK]
            for segment in _SEGMENT_ORDERS[form][::2]
        ]
        bounds = [
            output.find(sentinel) + offset
            for sentinel in sentinels
            for offset in (0, len(sentinel))
        ]
        if bounds[0] or bounds != sorted(bounds):
            return None
        table = (
            PieceTable.over(output)
            .cut(0, bounds[1:])
            .take(invert_permutation(_SEGMENT_ORDERS[form]))
        )
        return table.take([_PREFIX, _MIDDLE, _SUFFIX])

    @cached_property
    def _marks(self) -> list[bytes]:
        return [sentinel.encode() for sentinel in self.sentinels]


def fill_in_middle(
    docs: DataFrame, fim: FillInMiddle = FillInMiddle(), round_trip: bool = False
) -> DataFrame:
    """Apply the FIM transformation to each document.

    Returns `doc_id`, `n_units`, `form`, `prefix_chars`, `middle_chars`, the transformed `text` and its `sha256`.
    `form` is `psm` (prefix, suffix, middle), `spm` or `plain`. Null texts become empty. Empty texts and those
    that already contain a sentinel stay plain. With `round_trip`, `restored_sha256` is the digest of the text
    restored from the output. Rows are processed independently, without a shuffle. Rows with the same `doc_id`,
    including null, use the same random draws.
    """
    schema = StructType.fromDDL(
        _OUTPUT_SCHEMA + (", restored_sha256 string" if round_trip else "")
    )
    arrow_schema = to_arrow_schema(schema)

    def transform_row(doc_id: int | None, text: bytes) -> tuple:
        table, n_units, form, *sizes = fim.arrange(doc_id, text)
        output = bytes(table)
        restored_digest = [fim.restore(output, form).sha256()] if round_trip else []
        return doc_id, n_units, form, *sizes, output, table.sha256(), *restored_digest

    def transform_batches(batches: Batches) -> Batches:
        for batch in rebatch_by_text_bytes(batches):
            rows = map(
                transform_row, batch["doc_id"].to_pylist(), _as_bytes(batch["text"])
            )
            yield pa.record_batch(
                [list(column) for column in zip(*rows)], schema=arrow_schema
            )

    return map_batches(
        docs.select(F.col("doc_id").cast("long"), text_or_empty()),
        transform_batches,
        schema,
    )


def restore_text(
    text: Column | str, form: Column | str, fim: FillInMiddle = FillInMiddle()
) -> Column:
    """Restore the original text from `fill_in_middle` output. Returns null if `text` is null or not in `form`."""

    def restore_batch(outputs: pa.Array, forms: pa.Array) -> pa.Array:
        pairs = zip(_as_bytes(outputs), forms.to_pylist())
        tables = (
            None if output is None else fim.restore(output, row_form)
            for output, row_form in pairs
        )
        return pa.array([table and bytes(table) for table in tables], pa.string())

    return arrow_column(restore_batch, "string", text, form)


def _as_bytes(texts: pa.Array) -> list[bytes | None]:
    return texts.cast(pa.large_binary()).to_pylist()


def _unit_bounds(text: bytes) -> np.ndarray:
    """Return the byte offsets of all unit boundaries, including the start and end of the text."""
    is_space = _IS_SPACE[np.frombuffer(text, np.uint8)]
    is_boundary = np.ones(len(text) + 1, bool)
    is_boundary[1:-1] = is_space[1:] & ~is_space[:-1]
    return np.flatnonzero(is_boundary)
