"""Deduplicate logs and streams with at-least-once delivery."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from embedmill.arrays import first_occurrence_indices
from embedmill.tasks import arrow_column

_DEDUP_BATCH_ROWS = 10_000


def deduplicate_by_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Deduplicate on `keys`, which must be non-null integer columns.

    Spark deduplicates both before and after the shuffle in batch queries, but only after it in streaming
    ones. Streams are therefore deduplicated within each Arrow batch first, to avoid sending every
    duplicate of a hot key to one task.
    """

    def is_first_in_batch(key_lists: pa.Array) -> pa.Array:
        return pa.array(
            first_occurrence_indices(key_lists) == np.arange(len(key_lists))
        )

    if df.isStreaming:
        is_first = arrow_column(
            is_first_in_batch, "boolean", F.array(keys), step_rows=_DEDUP_BATCH_ROWS
        )
        df = df.filter(is_first)
    return df.dropDuplicates(keys)
