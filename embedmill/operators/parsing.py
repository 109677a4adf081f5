"""Parse delimited lines into labelled text records."""

from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from embedmill.functions.fields import DELIMITER, split_fields


def parse_records(
    lines_df: DataFrame,
    line_col: str = "line_text",
    delimiter: str = DELIMITER,
    on_malformed: Literal["fail", "drop"] = "fail",
) -> DataFrame:
    """Replace the line column with its last two fields, `genre` and `summary`.

    Fields are indexed from the right, so a delimiter in the title is harmless, but one in the summary
    shifts text into the genre. A line without the delimiter is malformed and either fails the job or
    is dropped, depending on `on_malformed`.
    """
    if on_malformed not in ("fail", "drop"):
        raise ValueError(
            f"on_malformed must be 'fail' or 'drop', not {on_malformed!r}."
        )
    line = F.col(line_col)
    fields = split_fields(line, delimiter)
    if on_malformed == "drop":
        lines_df = lines_df.filter(line.contains(delimiter))
    else:
        error_message = F.concat_ws(
            "", F.lit(f"Line without the delimiter {delimiter!r}: "), line
        )
        fields = F.when(line.contains(delimiter), fields).otherwise(
            F.raise_error(error_message)
        )
    return (
        lines_df.withColumn("_fields", fields)
        .drop(line_col)
        .withColumns(
            {
                "genre": F.element_at("_fields", -2),
                "summary": F.element_at("_fields", -1),
            }
        )
        .drop("_fields")
    )


def malformed_lines(
    lines_df: DataFrame, line_col: str = "line_text", delimiter: str = DELIMITER
) -> DataFrame:
    """Return the lines that `parse_records` cannot parse."""
    return lines_df.filter(
        F.col(line_col).isNull() | ~F.col(line_col).contains(delimiter)
    )


@dataclass(frozen=True)
class TextLayout:
    """Input file format: the number of header lines and the field delimiter."""

    skip_header_lines: int = 1
    delimiter: str = DELIMITER

    def is_record(self) -> Column:
        """Return a predicate for numbered lines that follow the header and contain the delimiter."""
        return self._is_below_header() & F.col("line_text").contains(self.delimiter)

    def lacks_delimiter(self) -> Column:
        """Return a predicate for lines without the delimiter, which are malformed unless in the header."""
        return ~F.col("line_text").contains(self.delimiter)

    def records(self, lines_df: DataFrame) -> DataFrame:
        """Parse `genre` and `summary`, skipping header and malformed lines."""
        return parse_records(
            lines_df.filter(self._is_below_header()),
            "line_text",
            self.delimiter,
            "drop",
        )

    def malformed(self, lines_df: DataFrame) -> DataFrame:
        """Return malformed non-header lines with their file name and line number."""
        malformed_df = malformed_lines(
            lines_df.filter(self._is_below_header()), "line_text", self.delimiter
        )
        return malformed_df.select("file_name", "line_no", "line_text")

    def _is_below_header(self) -> Column:
        return F.col("line_no") > self.skip_header_lines
