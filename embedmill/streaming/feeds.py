"""File source, trigger and checkpoint configuration for streaming jobs."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from embedmill.cluster import temporary_settings

# Duplicates can arrive at any time, so state never expires and must be stored on disk, not on the heap.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Spark ignores files that are this much older than the newest it has seen (seven days by default).
# Files delivered by rename keep their modification time, so the limit must exceed any real file age.
_MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class Feed:
    """A landing folder and the settings that one streaming job uses to consume it.

    Attributes:
        folder: The input folder. Files must appear atomically, for example by rename, and may be
            of any age.
        checkpoint: The checkpoint location, on storage shared by all executors.
        interval: The trigger interval, such as `"1 minute"`. If unset, the job processes the
            available files and stops.
        max_files_per_trigger: Limits the size of a micro-batch.
        partitions: The number of shuffle partitions for this job only. A stateful job keeps the
            number it was first started with.
    """

    folder: str
    checkpoint: str
    interval: str | None = None
    max_files_per_trigger: int | None = None
    partitions: int | None = None

    def reader(self, spark: SparkSession) -> DataStreamReader:
        rate_limit_options = (
            {"maxFilesPerTrigger": self.max_files_per_trigger}
            if self.max_files_per_trigger
            else {}
        )
        return spark.readStream.options(maxFileAge=_MAX_FILE_AGE, **rate_limit_options)

    def read_parquet(self, spark: SparkSession, schema: str) -> DataFrame:
        return self.reader(spark).schema(schema).parquet(self.folder)

    def start(
        self, df: DataFrame, write_batch: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Start a query that passes each micro-batch's new or updated rows to `write_batch`.

        Batches may be replayed, so `write_batch` must be idempotent.
        """
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            df.writeStream.outputMode("update")
            .foreachBatch(write_batch)
            .trigger(**trigger)
        )
        conf = df.sparkSession.conf
        settings = {
            name: conf.get(name, None) or value
            for name, value in _STATE_STORE_DEFAULTS.items()
        }
        if self.partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.partitions)
        # A query copies the session's settings when it starts.
        with temporary_settings(df.sparkSession, settings):
            return writer.option("checkpointLocation", self.checkpoint).start()
