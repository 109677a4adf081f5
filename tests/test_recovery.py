import math

from pyspark.sql import functions as F

from embedmill.operators.joins import salted_lookup
from embedmill.plans.recovery import recover_embeddings
from embedmill.sources.shards import shards_in_table
from tests.brute_force import encode_example, record
from tests.compare import assert_same_rows, collect_rows


def records(*pairs):
    return b"".join(
        record(encode_example(summary=text, label="any", summary_average_embeddings=v))
        for text, v in pairs
    )


def test_recovery_selects_first_valid_record_from_latest_run(spark, tmp_path):
    # The last file is intentionally truncated.
    files = {
        "a250101-000000.tfrecord": records(
            ("One.", [1, 1]), ("Two.", [2, 2]), ("Two.", [2, 2])
        ),
        "c250201-000000.tfrecord": records(
            ("One.", [3, 3]), ("Two.", [4]), (None, [5, 5]), ("", [6, 6])
        ),
        "b250201-000000.tfrecord": records(
            ("One.", [math.nan, 0]), ("One.", [7, 7]), ("One.", [8, 8])
        ),
        "d250301-000000.tfrecord": records(
            ("Two.", [math.inf, 0]), ("Other.", [9, 9]), ("One.", [0, 0])
        )[:-1],
    }
    shards = shards_in_table(
        spark.createDataFrame(
            list(files.items()), "file_name string, file_bytes binary"
        )
    )
    films = [
        (1, "x", "One."),
        (2, None, "One."),
        (3, "y", "Two."),
        (4, "y", "one."),
        (5, "y", None),
        (6, "y", ""),
    ]
    catalogue_df = spark.createDataFrame(
        films, "doc_id long, genre string, summary string"
    )
    expected = [
        (1, "x", 4, "b250201-000000.tfrecord", 1, [7, 7]),
        (2, None, 4, "b250201-000000.tfrecord", 1, [7, 7]),
        (3, "y", 2, "a250101-000000.tfrecord", 1, [2, 2]),
        (4, "y", 0, None, None, None),
        (5, "y", 0, None, None, None),
        (6, "y", 1, "c250201-000000.tfrecord", 3, [6, 6]),
    ]
    assert_same_rows(
        recover_embeddings(catalogue_df, shards, 2, str(tmp_path / "table")), expected
    )
    assert_same_rows(spark.read.parquet(str(tmp_path / "table")), expected)


def test_salted_lookup_distributes_skewed_key_across_partitions(spark, configure):
    configure("spark.sql.adaptive.enabled", False)
    skewed_df = spark.range(9000).selectExpr(
        "id", "CASE WHEN id < 6000 THEN 0 WHEN id < 8000 THEN id END AS key"
    )
    lookup_df = spark.createDataFrame(
        [(0, "frequent"), (7000, "rare"), (None, "null")], "key long, found string"
    )
    joined_df = salted_lookup(skewed_df, lookup_df, "key", salt=["id"])
    assert dict(collect_rows(joined_df.groupBy("found").count())) == {
        "frequent": 6000,
        "rare": 1,
        "null": 1000,
        None: 1999,
    }
    assert (
        max(
            count
            for _, count in collect_rows(
                joined_df.groupBy(F.spark_partition_id()).count()
            )
        )
        < 1500
    )
