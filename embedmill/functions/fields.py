"""Column functions for parsing delimited text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The spaces are part of the delimiter.
DELIMITER = " ::: "


def literal_pattern(text: str) -> str:
    """Escape `text` so that it matches literally in a Java regular expression."""
    return "".join(char if char.isalnum() else f"\\x{{{ord(char):x}}}" for char in text)


def split_fields(line: Column | str, delimiter: str = DELIMITER) -> Column:
    """Split a line into fields from left to right, with no quoting, escaping or trimming."""
    if not delimiter:
        raise ValueError("The delimiter must not be empty.")
    return F.split(line, literal_pattern(delimiter))


def without_carriage_return(line: Column) -> Column:
    """Strip the single trailing carriage return left by a CRLF line ending."""
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)


def is_blank(text: Column) -> Column:
    """Check whether the text is empty or contains only spaces and tabs."""
    return text.rlike(r"\A[ \t]*\z")
