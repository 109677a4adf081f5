import os
import time
from dataclasses import replace
from datetime import date, datetime
from math import nan
from pathlib import Path

import pytest

from embedmill import storage
from embedmill.functions.sentences import Abbreviations
from embedmill.operators.pooling import mean_pool
from embedmill.plans.embedding_tables import DocumentEmbeddingTable
from embedmill.schemas import REVISION_SCHEMA, SENTENCE_VECTOR_SCHEMA
from embedmill.sources.keyed_table import KeyedTable
from embedmill.sources.quarantine import read_quarantine
from embedmill.streaming.feeds import Feed
from embedmill.streaming.tables import (
    stream_daily_encoder_load,
    stream_mean_pool,
    stream_upsert_embeddings,
)
from embedmill.streaming.training_set import stream_text_to_tfrecords
from tests.brute_force import read_files, parse_training_rows
from tests.compare import assert_same_rows, collect_rows

IT_RUNS_VECTOR = [0.2890625, -0.4296875, 0.859375, 0.140625]


def backdate(paths, batch_idx: int) -> None:
    """Set file timestamps so that each batch appears 40 days older than the previous one."""
    for path in paths:
        os.utime(path, (time.time() - batch_idx * 40 * 86400,) * 2)


@pytest.fixture
def feed(tmp_path):
    (tmp_path / "landing").mkdir()
    return Feed(str(tmp_path / "landing"), str(tmp_path / "progress"))


@pytest.fixture
def forget_last_commit(tmp_path):
    """Return a function that simulates a crash between a batch write and its checkpoint commit."""

    def delete_last_commit():
        last_commit = max((tmp_path / "progress/commits").glob("[0-9]*"))
        last_commit.unlink()
        last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)

    return delete_last_commit


@pytest.fixture
def follow(spark, feed, forget_last_commit):
    """Write batches with decreasing file timestamps, restarting the query for each and replaying the second."""

    def run_batches(start_query, schema, batches):
        for batch_idx, rows in enumerate(batches):
            existing_paths = set(Path(feed.folder).iterdir())
            spark.createDataFrame(rows, schema).coalesce(1).write.mode(
                "append"
            ).parquet(feed.folder)
            backdate(set(Path(feed.folder).iterdir()) - existing_paths, batch_idx)
            start_query().awaitTermination()
            if batch_idx == 1:
                forget_last_commit()

    return run_batches


def make_revision(revision_id, doc_id, day, hours_late, summary, deleted=False):
    received_at = datetime(2025, 1, day + hours_late // 24, hours_late % 24)
    return (
        revision_id,
        doc_id,
        datetime(2025, 1, day),
        received_at,
        deleted,
        "drama",
        summary,
    )


REVISION_DELIVERIES = [
    [
        make_revision(1, 7, 5, 0, "The cat plays. It runs!"),
        make_revision(2, 8, 5, 24, "Ignored.", deleted=True),
    ],
    [
        make_revision(3, 7, 6, 1, "It runs!"),
        make_revision(1, 7, 5, 0, "The cat plays. It runs!"),
    ],
    [make_revision(4, 8, 1, 200, "cat " * 600), make_revision(5, 9, 5, 25, None)],
]


def test_lines_are_written_exactly_once_across_restarts(
    spark, tmp_path, feed, config, forget_last_commit, monkeypatch
):
    output_dir = tmp_path / "out"
    quarantine_dir = tmp_path / "quarantine"
    for batch_idx in range(3):
        (tmp_path / f"landing/{batch_idx}.txt").write_text(
            "head\n" + f"g{batch_idx} ::: It runs!\n" * 60 + "bad"
        )
        backdate([tmp_path / f"landing/{batch_idx}.txt"], batch_idx)
        stream_text_to_tfrecords(
            spark, feed, output_dir, config, quarantine_dir
        ).awaitTermination()
        # Make any subsequent directory listing fail.
        monkeypatch.setattr(storage, "list_files", None)
        monkeypatch.setattr(storage, "scan_files", None)
        if batch_idx == 1:
            forget_last_commit()
            max(output_dir.glob("*.tfrecord")).unlink()
    monkeypatch.undo()
    actual = [row[2:] for row in parse_training_rows(read_files(output_dir))]
    assert_same_rows(
        actual,
        [("It runs!", f"g{batch_idx}", IT_RUNS_VECTOR) for batch_idx in range(3)] * 60,
    )
    assert_same_rows(
        read_quarantine(spark, quarantine_dir),
        [(f"{n}.txt", 62, "bad") for n in range(3)],
    )
    with pytest.raises(ValueError, match="another .*max_seq_len"):
        stream_text_to_tfrecords(
            spark, feed, output_dir, replace(config, max_seq_len=9), quarantine_dir
        )


def test_upsert_keeps_latest_revision_regardless_of_arrival_order(
    spark, tmp_path, feed, config, follow
):
    path = str(tmp_path / "table")
    follow(
        lambda: stream_upsert_embeddings(spark, feed, path, config),
        REVISION_SCHEMA,
        REVISION_DELIVERIES,
    )
    stored_df = DocumentEmbeddingTable(spark, path).read(include_removed=True)
    assert_same_rows(
        stored_df.drop("revised_at", "summary"),
        [
            (7, 3, False, "drama", IT_RUNS_VECTOR),
            (8, 2, True, None, None),
            (9, 5, False, "drama", None),
        ],
    )


def test_late_and_duplicate_revisions_are_counted_once_by_event_date(
    spark, tmp_path, feed, vocabulary, follow
):
    path = str(tmp_path / "table")
    follow(
        lambda: stream_daily_encoder_load(spark, feed, path, vocabulary),
        REVISION_SCHEMA,
        REVISION_DELIVERIES,
    )
    assert_same_rows(
        KeyedTable(spark, path, "revised_on").read(),
        [
            (date(2025, 1, 1), 1, 0, 1, 1, 512),
            (date(2025, 1, 5), 3, 1, 1, 2, 13),
            (date(2025, 1, 6), 1, 0, 0, 1, 6),
        ],
    )


def test_stream_mean_pool_updates_incrementally(spark, tmp_path, feed, follow):
    path = str(tmp_path / "table")
    now = datetime(2025, 1, 1)
    batches = [
        [(1, 0, now, [1.0, 2.0]), (2, 0, now, None)],
        [(1, 1, now, [2.0, 4.0]), (3, 0, now, [nan, 1.0])],
        [(1, 0, now, [1.0, 2.0]), (1, 5, now, [6.0, 0.0]), (3, 1, now, [1.0])],
    ]
    follow(
        lambda: stream_mean_pool(spark, feed, path, width=2),
        SENTENCE_VECTOR_SCHEMA,
        batches,
    )
    assert_same_rows(
        KeyedTable(spark, path, "doc_id").read(),
        [(1, 3, 3, [3.0, 2.0]), (2, 1, 0, None), (3, 2, 1, [nan, 1.0])],
    )
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


@pytest.mark.parametrize("width", [65, 768])
def test_high_dimensional_means_match_batch_pooling_after_restart(
    spark, tmp_path, feed, follow, width
):
    path = str(tmp_path / "table")
    now = datetime(2025, 1, 1)
    rows = [
        (n % 3, n, now, [float(n * dim % 7) for dim in range(width)]) for n in range(8)
    ] + [(5, 0, now, None)]
    follow(
        lambda: stream_mean_pool(spark, feed, path, width),
        SENTENCE_VECTOR_SCHEMA,
        [rows[:7], rows[6:]],
    )
    expected_df = mean_pool(
        spark.createDataFrame(rows, SENTENCE_VECTOR_SCHEMA),
        ["doc_id"],
        "pooled_output",
        width,
        "n",
    )
    assert_same_rows(
        KeyedTable(spark, path, "doc_id").read(), collect_rows(expected_df)
    )


def test_daily_encoder_load_uses_custom_abbreviations(
    spark, tmp_path, feed, vocabulary, follow
):
    path = str(tmp_path / "table")
    abbreviations = Abbreviations().plus(["Capt"])
    batches = [[make_revision(1, 7, 5, 0, "Capt. Cat plays. It runs!")]]
    follow(
        lambda: stream_daily_encoder_load(
            spark, feed, path, vocabulary, 512, abbreviations
        ),
        REVISION_SCHEMA,
        batches,
    )
    assert KeyedTable(spark, path, "revised_on").read().first().n_sentences == 2


def test_rows_are_partially_deduplicated_before_shuffle(spark, tmp_path, feed):
    duplicates_df = spark.range(30_000, numPartitions=1).selectExpr(
        "1L AS doc_id", "0 AS sent_idx", "array(float(2)) AS pooled_output"
    )
    duplicates_df.write.mode("append").parquet(feed.folder)
    query = stream_mean_pool(spark, feed, str(tmp_path / "table"), width=1)
    query.awaitTermination()
    operators = {op.operatorName: op for op in query.recentProgress[0].stateOperators}
    assert operators["dedupe"].customMetrics["numDroppedDuplicateRows"] < 10
    assert_same_rows(
        KeyedTable(spark, tmp_path / "table", "doc_id").read(), [(1, 1, 1, [2.0])]
    )
