"""WordPiece vocabulary loading and validation."""

import hashlib
import json
from dataclasses import dataclass, field
from functools import cached_property

import pyarrow.dataset as ds

from embedmill import storage

SPECIAL_PIECES = ("[PAD]", "[UNK]", "[CLS]", "[SEP]")
MAX_PIECES = 1 << 20
# File names within a tokenizer directory.
PIECES_FILE = "vocab.txt"
SETTINGS_FILE = "tokenizer_config.json"

# A vocabulary is considered cased if more than this fraction of its pieces contain uppercase letters.
_MAX_CAPITALIZED_SHARE = 0.05


@dataclass(frozen=True)
class Vocabulary:
    """Word pieces in id order. Continuation pieces are prefixed with `##`.

    If `lower_case` is set, text is lowercased and stripped of accents before tokenization.
    The vocabulary is copied to every task, so its size is capped at `MAX_PIECES`. Published models
    are well below this limit.
    """

    pieces: tuple[str, ...] = field(repr=False, compare=False)
    lower_case: bool = True
    digest: str = field(init=False)

    def __post_init__(self):
        if len(self.pieces) > MAX_PIECES:
            raise ValueError(f"A vocabulary may have at most {MAX_PIECES} pieces.")
        if missing := [piece for piece in SPECIAL_PIECES if piece not in self.pieces]:
            raise ValueError(f"The vocabulary lacks {', '.join(missing)}.")
        n_capitalized = sum(
            piece != piece.lower() for piece in self.pieces if not piece.startswith("[")
        )
        if self.lower_case and n_capitalized > _MAX_CAPITALIZED_SHARE * len(
            self.pieces
        ):
            raise ValueError(
                f"The vocabulary is cased. Load its folder with a {SETTINGS_FILE} that says so."
            )
        # Workers use the vocabulary as the tokenizer cache key on every batch, so comparison must be cheap.
        object.__setattr__(
            self, "digest", hashlib.sha256(repr(self.pieces).encode()).hexdigest()
        )

    @classmethod
    def load(cls, path: str, lower_case: bool = True) -> "Vocabulary":
        """Read a `.txt` file with one piece per line, or a Parquet table with `piece` and `piece_no`.

        `path` may also be a tokenizer directory, whose `do_lower_case` setting overrides `lower_case`.
        """
        uri = storage.qualify_path(path)
        if uri.endswith(".txt"):
            return cls(
                tuple(line.decode() for line in storage.read_bytes(uri).splitlines()),
                lower_case,
            )
        if storage.is_file(f"{uri}/{PIECES_FILE}"):
            return cls.load(
                f"{uri}/{PIECES_FILE}",
                tokenizer_settings(uri).get("do_lower_case", lower_case),
            )
        filesystem, location = storage.locate(uri)
        dataset = ds.dataset(location, filesystem=filesystem)
        if dataset.count_rows() > MAX_PIECES:
            raise ValueError(f"A vocabulary may have at most {MAX_PIECES} pieces.")
        table = dataset.to_table(["piece", "piece_no"]).sort_by("piece_no")
        if table["piece_no"].to_pylist() != list(range(len(table))):
            raise ValueError(f"piece_no must count from 0 without gaps in {path}.")
        return cls(tuple(table["piece"].to_pylist()), lower_case)

    @cached_property
    def pad_id(self) -> int:
        return self.pieces.index("[PAD]")

    @cached_property
    def unk_id(self) -> int:
        return self.pieces.index("[UNK]")

    @cached_property
    def cls_id(self) -> int:
        return self.pieces.index("[CLS]")

    @cached_property
    def sep_id(self) -> int:
        return self.pieces.index("[SEP]")


def tokenizer_settings(path: str) -> dict:
    """Read `SETTINGS_FILE` from a tokenizer directory, or return an empty dict if it is missing."""
    uri = f"{storage.qualify_path(path)}/{SETTINGS_FILE}"
    return json.loads(storage.read_bytes(uri)) if storage.is_file(uri) else {}
