"""Quarantine rejected rows so that they are never silently dropped."""

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession

from embedmill.sources.batches import BatchFolder

logger = logging.getLogger(__name__)


def quarantine(rejected_df: DataFrame, folder: str, run_name: str | None = None) -> int:
    """Write rejected rows and return their count. Idempotent for a given `run_name`."""
    batch = BatchFolder(rejected_df.sparkSession, folder).add(
        run_name or uuid.uuid4().hex, rejected_df
    )
    if count := batch.figures["count"]:
        logger.info("%d rows are quarantined in %s", count, folder)
    return count


def read_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Read the rows quarantined in `folder` across all runs."""
    return BatchFolder(spark, folder).read()
