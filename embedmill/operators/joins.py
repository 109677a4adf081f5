"""Salted joins for skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from embedmill.cluster import broadcast_if_small, checkpoint_with_metrics, text_bytes

_SALT_BUCKETS = 4096


def salted_anti_join(
    df: DataFrame, other_df: DataFrame, on: str, salt: Sequence[str]
) -> DataFrame:
    """Return the rows of `df` whose join key `on` has no match in `other_df`.

    The `salt` columns must vary among rows with the same key. Each distinct (key, salt bucket) pair
    is looked up once, then `df` is semi-joined to the unmatched pairs, which spreads hot keys across
    partitions. If few pairs are unmatched, they are broadcast and the full rows are never shuffled.
    """
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*salt), F.lit(_SALT_BUCKETS)))
    unmatched = (
        salted.select(on, "_salt")
        .distinct()
        .join(other_df.select(on).distinct(), on, "anti")
    )
    unmatched, metrics = checkpoint_with_metrics(
        unmatched, key_bytes=F.sum(text_bytes(unmatched, on))
    )
    unmatched = broadcast_if_small(
        unmatched, metrics["count"], metrics["key_bytes"] or 0
    )
    return salted.join(unmatched, [on, "_salt"], "semi").select(df.columns)


def salted_lookup(
    df: DataFrame, lookup_df: DataFrame, on: str, salt: Sequence[str]
) -> DataFrame:
    """Left-join `df` to `lookup_df` using null-safe equality.

    `lookup_df` can be any size, but its join key `on` must be unique. Each lookup row is replicated
    once per salt bucket in which its key occurs, as in `salted_anti_join`.
    """
    bucket = F.pmod(F.xxhash64(*salt), F.lit(_SALT_BUCKETS)).alias("bucket")
    salted = df.withColumn("_slot", F.struct(F.col(on).alias("value"), bucket))
    replicated = (
        salted.select("_slot")
        .distinct()
        .join(lookup_df, F.equal_null("_slot.value", on))
        .drop(on)
    )
    return salted.join(replicated.hint("merge"), "_slot", "left").drop("_slot")


def content_digest(*text_cols: Column | str) -> Column:
    """Return a SHA-256 hash of the text columns, for use as a compact join or grouping key.

    Nulls hash identically to each other and differently from the empty string.
    """
    return F.unhex(F.sha2(F.to_json(F.array(*text_cols)), 256))


def rows_digest(df: DataFrame) -> Column:
    """Return an order-independent aggregate checksum that changes if a row is added, removed or modified."""
    values = [
        F.to_json(df[f"`{name}`"]) if "map<" in dtype else df[f"`{name}`"]
        for name, dtype in df.dtypes
    ]
    # xxhash64 skips nulls, so include null flags to detect a value moving to an adjacent column.
    row_hash = F.xxhash64(*values, *(value.isNull() for value in values))
    return F.concat_ws(":", F.count("*"), F.sum(row_hash.cast("decimal(28)")))
