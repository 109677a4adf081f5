"""Rule-based English sentence splitting (after Koehn 2005), evaluated in the JVM."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from embedmill.functions.fields import literal_pattern

# Abbreviations whose period does not end a sentence. Numeric prefixes only apply before a number.
PREFIXES = ("Mr", "Mrs", "Ms", "Dr", "Prof", "St", "vs", "e.g", "i.e")
NUMERIC_PREFIXES = ("No", "Art", "pp")
# Quotes and brackets that may follow the end of a sentence or precede the start of the next.
CLOSERS = "\"')]”’»"
OPENERS = "\"'([“‘«¿¡"

# Java lookbehinds only count whole code points if the pattern contains a supplementary (non-BMP) character.
_CODE_POINT_MODE = "(?:\N{DESERET CAPITAL LETTER LONG I}){0}"


class Abbreviations(NamedTuple):
    """Non-breaking prefixes for `sentences`. Pipeline steps given the same lists split text identically."""

    prefixes: tuple[str, ...] = PREFIXES
    numeric_prefixes: tuple[str, ...] = NUMERIC_PREFIXES

    def plus(
        self, prefixes: Iterable[str] = (), numeric_prefixes: Iterable[str] = ()
    ) -> "Abbreviations":
        return Abbreviations(
            (*self.prefixes, *prefixes), (*self.numeric_prefixes, *numeric_prefixes)
        )


def sentences(
    text: Column | str,
    prefixes: Iterable[str] = PREFIXES,
    numeric_prefixes: Iterable[str] = NUMERIC_PREFIXES,
) -> Column:
    """Split text into an ordered array of sentences. Null or blank text returns an empty array.

    A sentence ends at a line feed, or at a space between `.`, `?` or `!` and a capital or caseless
    letter. After a period, a digit also starts a new sentence. Initials and the given abbreviations do
    not end a sentence. Consecutive spaces are collapsed, and only whitespace is ever removed.
    """
    text = F.coalesce(text, F.lit(""))
    single_spaced = F.when(
        text.contains("  "), F.regexp_replace(text, "  +", " ")
    ).otherwise(text)
    return F.regexp_extract_all(
        single_spaced, F.lit(_sentence_pattern(prefixes, numeric_prefixes)), 0
    )


def has_sentence(text: Column | str) -> Column:
    """Check whether `sentences` would return at least one sentence, without splitting the text."""
    return F.coalesce(text, F.lit("")).rlike(r"[^ \t\r\n]")


def parse_prefixes(content: str) -> Abbreviations:
    """Parse a list of non-breaking prefixes in Moses format.

    Each line contains an abbreviation without its final period. A trailing `#NUMERIC_ONLY#` marks a
    numeric prefix, and any other `#` starts a comment.
    """
    prefixes, numeric_prefixes = [], []
    for line in content.splitlines():
        if prefix := line.partition("#")[0].strip():
            (numeric_prefixes if "#NUMERIC_ONLY#" in line else prefixes).append(prefix)
    return Abbreviations(tuple(prefixes), tuple(numeric_prefixes))


def _sentence_pattern(prefixes: Iterable[str], numeric_prefixes: Iterable[str]) -> str:
    """Build a regex for one trimmed sentence. A possessive quantifier avoids stack overflows on long texts."""
    closers = f"[{literal_pattern(CLOSERS)}]*+"
    separator = f"{closers} [{literal_pattern(OPENERS)}]*+"
    next_sentence = rf"{separator}[\p{{Lu}}\p{{Lt}}\p{{Lo}}]|(?<=\.){separator}[0-9]"
    abbreviation = _word_lookbehind([r"\p{Lu}", *map(literal_pattern, prefixes)]) + " "
    numeric_abbreviation = (
        _word_lookbehind([*map(literal_pattern, numeric_prefixes)]) + " [0-9]"
    )
    sentence_boundary = f"(?={next_sentence})(?!{abbreviation}|{numeric_abbreviation})"

    start = r"(?=[^ \t\r\n])"
    words = r"[^.?!\n]+(?<![ \t\r])"
    space_before_punctuation = r"[ \t\r]++(?=[.?!])"
    inner_punctuation = f"[.?!](?!{sentence_boundary})"
    end = f"(?:[.?!]{closers})?"
    return f"{start}(?:{words}|{space_before_punctuation}|{inner_punctuation})*+{end}{_CODE_POINT_MODE}"


def _word_lookbehind(alternatives: list[str]) -> str:
    """Build a lookbehind that matches any of `alternatives` as a whole word followed by a period."""
    if not alternatives:
        return "(?!)"
    return rf"(?<=(?<![\p{{L}}\p{{Nd}}])(?:{'|'.join(alternatives)})\.)"
