"""Append text files to a TFRecord training set as they arrive."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from embedmill import storage
from embedmill.models import EncoderConfig
from embedmill.operators.parsing import TextLayout
from embedmill.operators.sharding import RECORDS_PER_SHARD
from embedmill.plans.restarts import get_encoder_metadata
from embedmill.plans.training_set import lines_to_tfrecords
from embedmill.sources.manifests import ensure_manifest_matches
from embedmill.sources.runs import Run, new_run_stamp
from embedmill.sources.text import number_lines, stream_lines
from embedmill.streaming.feeds import Feed
from embedmill.tasks import ship_package


def stream_text_to_tfrecords(
    spark: SparkSession,
    feed: Feed,
    output_path: str,
    config: EncoderConfig,
    quarantine_folder: str,
    layout: TextLayout = TextLayout(),
    records_per_shard: int = RECORDS_PER_SHARD,
) -> StreamingQuery:
    """Embed each micro-batch of text files and append its records exactly once.

    Every micro-batch is a restartable run, named after the stream id and the batch id. A replayed
    batch detects its existing shards and quarantine entry, and writes only what is missing. Resuming
    the stream with a different encoder is rejected.
    """
    checkpoint_path = storage.qualify_path(feed.checkpoint)
    ensure_manifest_matches(
        f"{checkpoint_path}/encoder.json", get_encoder_metadata(spark, config)
    )
    stream_id, run_stamp = _get_or_create_stream_identity(checkpoint_path, output_path)
    ship_package(spark)

    def export_batch(batch_df: DataFrame, batch_id: int) -> None:
        run = Run.at(
            output_path,
            run_stamp,
            records_per_shard,
            prefix=f"{stream_id}.{batch_id:06d}",
        )
        lines = number_lines(batch_df, set_aside=layout.lacks_delimiter())
        lines_to_tfrecords(lines, run, config, quarantine_folder, layout)

    return feed.start(stream_lines(feed.reader(spark), feed.folder), export_batch)


def _get_or_create_stream_identity(checkpoint_path: str, output_path: str) -> list[str]:
    """Return the stream id and run stamp, which are generated on first start and stored with the checkpoint."""
    identity_path = f"{checkpoint_path}/shard-identity"
    if not storage.is_file(identity_path):
        storage.write_bytes(
            identity_path,
            f"{uuid.uuid4().hex[:8]} {new_run_stamp(output_path)}".encode(),
        )
    return storage.read_bytes(identity_path).decode().split()
