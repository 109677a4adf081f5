"""Read text files as lines or as delimited columns.

The only line separator is a line feed. A single carriage return before it is stripped, as is a
byte-order mark at the start of a file.
"""

from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import DataType, IntegralType, StructType

from embedmill.cluster import broadcast_if_small, checkpoint, checkpoint_with_metrics
from embedmill.functions.fields import (
    DELIMITER,
    is_blank,
    split_fields,
    without_carriage_return,
)
from embedmill.sources.splits import repeatable_scan, scan_with_headers

_SPLIT_KEY_COLS = ["file_path", "_split_start", "_split_length"]
_FILE_GROUPS = 32
# The digest consists of sums modulo this prime, which is small enough that their terms cannot overflow.
_PRIME = 2**31 - 1
_DIGEST_SUMS = range(2)


class NumberedLines(NamedTuple):
    """The numbered lines of a set of text files.

    Attributes:
        rows: Has `file_name`, `line_no` (1-based within each file), `line_text` and `position`, a
            0-based index across all files. The file order depends only on the paths.
        total: The total line count.
        digest: Changes if any line is added, removed, edited or moved.
        set_aside: `file_name`, `line_no` and `line_text` of the lines captured during the counting
            pass. Using it does not rescan the files.
    """

    rows: DataFrame
    total: int
    digest: str | None = None
    set_aside: DataFrame | None = None


def read_lines(
    spark: SparkSession, path: str | Sequence[str], skip_header_lines: int = 0
) -> DataFrame:
    """Read lines as `file_name` and `line_text`, skipping the first `skip_header_lines` of each file.

    Files are scanned once, in the JVM, with no join or shuffle, and large files are split across tasks.
    Skipping headers requires at least one task per file. For line numbers, see `read_numbered_lines`.
    """
    if skip_header_lines > 0:
        scan_df, is_header = scan_with_headers(spark, path, skip_header_lines)
        scan_df = scan_df.filter(~is_header)
    else:
        scan_df = spark.read.text(path, lineSep="\n")
    lines_df = _with_split_metadata(scan_df).select(
        _extract_file_name(F.col("file_path")), "line_text"
    )
    # Bind the result to `spark`: a union uses the session of its first input, which is pruned as empty.
    return spark.sql("SELECT '' AS file_name, '' AS line_text LIMIT 0").union(lines_df)


def read_numbered_lines(
    spark: SparkSession, path: str | Sequence[str], set_aside: Column | None = None
) -> NumberedLines:
    """Read text files with line numbers. Lines are counted eagerly and rescanned when `rows` is evaluated."""
    return number_lines(_with_split_metadata(repeatable_scan(spark, path)), set_aside)


def stream_lines(reader: DataStreamReader, folder: str) -> DataFrame:
    """Stream lines from files as they arrive in a folder. Pass each micro-batch to `number_lines`."""
    return _with_split_metadata(reader.text(folder, lineSep="\n"))


def _with_split_metadata(scan_df: DataFrame) -> DataFrame:
    """Select each line of a text scan with its source file and input split."""
    return scan_df.select(
        F.col("_metadata.file_path"),
        F.col("_metadata.file_block_start").alias("_split_start"),
        F.col("_metadata.file_block_length").alias("_split_length"),
        without_carriage_return(F.col("value")).alias("line_text"),
    )


def number_lines(df: DataFrame, set_aside: Column | None = None) -> NumberedLines:
    """Number each file's lines without shuffling them into one partition.

    A first pass counts the lines in every split, producing one row per split with its line offset.
    A line's number is that offset plus its position in the split. The offsets table is purely numeric,
    so it can still be broadcast for 100 TB of text in 128 MB splits. If `set_aside`, a predicate on
    `line_text`, is given, the same pass also captures the matching lines and computes the digest.
    """
    lines_df = df.withColumn("_row_id", F.monotonically_increasing_id())
    group_sums_sql = ", ".join(
        f"sum(if(_group = {group}, _n_lines, 0))" for group in range(_FILE_GROUPS)
    )
    metric_exprs = {"group_lines": F.expr(f"array({group_sums_sql})")}
    if set_aside is None:
        counts_df = lines_df.groupBy(_SPLIT_KEY_COLS).agg(
            F.min("_row_id").alias("_first_id"), F.count("*").alias("_n_lines")
        )
    else:
        counts_df, set_aside_df = _inspect_splits(lines_df, set_aside)
        metric_exprs["digest"] = _build_digest_expr()
    splits_df, metrics = checkpoint_with_metrics(
        _with_split_offsets(counts_df), **metric_exprs
    )
    *group_starts, total = accumulate(
        (count or 0 for count in metrics["group_lines"]), initial=0
    )
    group_start = F.expr(
        f"array({', '.join(f'{start}L' for start in group_starts)})[_group]"
    )
    offsets_df = splits_df.select(
        F.xxhash64(*_SPLIT_KEY_COLS).alias("_split_hash"),
        "_first_id",
        "_n_lines",
        "_before_in_file",
        (group_start + F.col("_before_in_group")).alias("_position"),
    )
    offsets_df = broadcast_if_small(offsets_df, metrics["count"])
    if set_aside is None:
        return NumberedLines(_assign_line_numbers(lines_df, offsets_df), total)
    return NumberedLines(
        _assign_line_numbers(lines_df, offsets_df),
        total,
        metrics["digest"],
        _assign_line_numbers(set_aside_df, offsets_df).drop("position"),
    )


def _assign_line_numbers(lines_df: DataFrame, offsets_df: DataFrame) -> DataFrame:
    # Row ids are unique across splits, so a line matches only its own split even if hashes collide.
    index_in_split = F.col("_row_id") - F.col("_first_id")
    join_condition = (
        F.xxhash64(*_SPLIT_KEY_COLS) == F.col("_split_hash")
    ) & index_in_split.between(0, F.col("_n_lines") - 1)
    input_changed_error = F.raise_error(
        "The text files, or the way they are split, changed after they were counted."
    )
    # Each coalesce must wrap the whole sum, or a filter on the result would make this an inner join.
    return lines_df.join(offsets_df, join_condition, "left").select(
        _extract_file_name(F.col("file_path")).alias("file_name"),
        F.coalesce(
            F.col("_before_in_file") + index_in_split + 1, input_changed_error
        ).alias("line_no"),
        "line_text",
        F.coalesce(F.col("_position") + index_in_split, input_changed_error).alias(
            "position"
        ),
    )


def _inspect_splits(
    lines_df: DataFrame, set_aside: Column
) -> tuple[DataFrame, DataFrame]:
    """Return per-split counts and hash sums, and the lines matching `set_aside`, from a single scan."""
    terms = {"_n_lines": "1"}
    for seed in _DIGEST_SUMS:
        line_hash = f"pmod(xxhash64({seed}, line_text), {_PRIME})"
        terms |= {
            f"_plain{seed}": line_hash,
            f"_weighted{seed}": f"{line_hash} * (_row_id % {_PRIME}) % {_PRIME}",
        }
    # Each matching line gets its own group; the remaining lines of a split share one group.
    set_aside_keys = F.when(set_aside, F.col("_row_id")).alias("_picked"), F.when(
        set_aside, F.col("line_text")
    ).alias("_text")
    sum_exprs = [F.expr(f"sum({term}) AS {name}") for name, term in terms.items()]
    partial_agg_df = checkpoint(
        lines_df.groupBy(*_SPLIT_KEY_COLS, *set_aside_keys).agg(
            F.min("_row_id").alias("_first_id"), *sum_exprs
        )
    )
    total_exprs = [
        F.min("_first_id").alias("_first_id"),
        *(F.sum(name).alias(name) for name in terms),
    ]
    set_aside_df = partial_agg_df.filter("_picked IS NOT NULL").selectExpr(
        *_SPLIT_KEY_COLS, "_picked AS _row_id", "_text AS line_text"
    )
    return partial_agg_df.groupBy(_SPLIT_KEY_COLS).agg(*total_exprs), set_aside_df


def _build_digest_expr() -> Column:
    """Build a digest from sums of file hash * line hash * line number, independent of split boundaries."""
    line_no_offset = f"pmod(_before_in_file + 1 - _first_id, {_PRIME})"
    sum_exprs = [
        f"sum((_weighted{seed} % {_PRIME} + _plain{seed} % {_PRIME} * {line_no_offset}) % {_PRIME}"
        f" * pmod(xxhash64({seed}, file_path), {_PRIME}) % {_PRIME}) % {_PRIME}"
        for seed in _DIGEST_SUMS
    ]
    return F.expr(f"concat_ws('-', sum(_n_lines), {', '.join(sum_exprs)})")


def _with_split_offsets(splits_df: DataFrame) -> DataFrame:
    """Add each split's line offset within its file and within its hash group of files."""

    def count_preceding_lines(*partition_cols: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(
            "file_path", "_split_start"
        )
        return F.sum("_n_lines").over(window) - F.col("_n_lines")

    return (
        splits_df.withColumn("_group", F.pmod(F.hash("file_path"), F.lit(_FILE_GROUPS)))
        .withColumn("_before_in_group", count_preceding_lines("_group"))
        .withColumn("_before_in_file", count_preceding_lines("_group", "file_path"))
    )


def read_delimited(
    spark: SparkSession,
    path: str | Sequence[str],
    schema: str,
    delimiter: str = DELIMITER,
) -> DataFrame:
    """Read `file_name` and the leading fields of every non-blank line, cast to a DDL `schema`.

    Quotes and backslashes are treated literally. Extra fields are dropped. A field that is missing,
    empty or invalid for its type becomes null, and the rest of its line is kept.
    """
    lines_df = _with_split_metadata(spark.read.text(path, lineSep="\n")).filter(
        ~is_blank(F.col("line_text"))
    )
    columns = [
        _cast_strict(F.get("_fields", position), field.dataType).alias(field.name)
        for position, field in enumerate(StructType.fromDDL(schema))
    ]
    fields_df = lines_df.withColumn("_fields", split_fields("line_text", delimiter))
    return fields_df.select(
        _extract_file_name(F.col("file_path")).alias("file_name"), *columns
    )


def _cast_strict(text: Column, data_type: DataType) -> Column:
    """Cast text, or return null if it is empty or invalid. Unlike a plain cast, reject space-padded integers."""
    is_integer = isinstance(data_type, IntegralType)
    is_valid = text.rlike(r"\A[+-]?[0-9]+\z") if is_integer else text != ""
    return F.when(is_valid, text.try_cast(data_type))


def _extract_file_name(uri: Column) -> Column:
    """Return the last segment of a URI, decoding percent escapes and preserving plus signs."""
    name = F.substring_index(uri, "/", -1)
    decoded = F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))
    return F.when(name.contains("%"), decoded).otherwise(name)
