"""Find lines that would fail to parse or parse incorrectly. Input: `file_name`, `line_no`, `line_text`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from embedmill.functions.fields import DELIMITER, is_blank, split_fields
from embedmill.operators.sharding import RECORDS_PER_SHARD
from embedmill.sources.quarantine import quarantine

INVALID_LINE_CLASSES = ("malformed", "short", "surplus", "blank")

# A valid line has the fields id, movie, genre and summary.
_N_FIELDS = 4
_ID, _GENRE, _SUMMARY = 0, 2, 3


def classify_lines(lines: DataFrame, delimiter: str = DELIMITER) -> DataFrame:
    """Add a `line_class` column.

    A file's first line is a `header`, or a `skipped_record` if it looks like data. Any other line is
    `malformed` (one field), `short` (too few fields), `surplus` (too many fields), `blank` (no genre
    or no summary) or `clean`.
    """
    fields = F.col("_fields")
    n_fields = F.array_size(fields)
    is_record = (n_fields >= _N_FIELDS) & F.get(fields, _ID).rlike(r"\A[0-9]+\z")
    line_class = (
        F.when(
            F.col("line_no") == 1,
            F.when(is_record, "skipped_record").otherwise("header"),
        )
        .when(n_fields == 1, "malformed")
        .when(n_fields < _N_FIELDS, "short")
        .when(n_fields > _N_FIELDS, "surplus")
        .when(
            is_blank(F.get(fields, _GENRE)) | is_blank(F.get(fields, _SUMMARY)), "blank"
        )
        .otherwise("clean")
    )
    return (
        _with_fields(lines, delimiter)
        .withColumn("line_class", line_class)
        .drop("_fields")
    )


def validate_files(
    lines: DataFrame,
    quarantine_dir: str,
    delimiter: str = DELIMITER,
    records_per_shard: int = RECORDS_PER_SHARD,
) -> DataFrame:
    """Count each file's lines by class and quarantine the invalid ones.

    `first_line_is_record` flags a file without a header, whose first record a run would skip.
    """
    classified = classify_lines(
        lines.select("file_name", "line_no", "line_text"), delimiter
    )
    line_class = F.col("line_class")
    quarantine(
        classified.filter(line_class.isin(*INVALID_LINE_CLASSES)), quarantine_dir
    )
    return classified.groupBy("file_name").agg(
        F.count("*").alias("n_lines"),
        F.ceil(F.count("*") / records_per_shard).alias("num_shards"),
        F.bool_or(line_class == "skipped_record").alias("first_line_is_record"),
        *(
            F.count_if(line_class == name).alias(f"n_{name}")
            for name in (*INVALID_LINE_CLASSES, "clean")
        ),
    )


def find_ambiguous_lines(lines: DataFrame, delimiter: str = DELIMITER) -> DataFrame:
    """Return lines whose genre or summary depends on whether fields are indexed from the left or right."""
    fields = F.col("_fields")
    n_fields = F.array_size(fields)
    parsed = _with_fields(lines.filter(F.col("line_no") > 1), delimiter).select(
        "file_name",
        "line_no",
        n_fields.alias("n_fields"),
        F.get(fields, _GENRE).alias("left_genre"),
        F.get(fields, _SUMMARY).alias("left_summary"),
        F.get(fields, n_fields - 2).alias("right_genre"),
        F.get(fields, n_fields - 1).alias("right_summary"),
    )
    fields_match = F.equal_null("left_genre", "right_genre") & F.equal_null(
        "left_summary", "right_summary"
    )
    return parsed.filter((F.col("n_fields") >= 2) & ~fields_match)


def _with_fields(lines: DataFrame, delimiter: str) -> DataFrame:
    """Add `_fields`, using `explode` so that filters do not re-evaluate the split for every reference."""
    return lines.withColumn(
        "_fields", F.explode(F.array(split_fields("line_text", delimiter)))
    )
