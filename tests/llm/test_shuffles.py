import random

import pyarrow as pa
from pyspark.sql import functions as F

from embedmill.llm import shuffles
from embedmill.llm.components import connected_components
from tests.compare import assert_same_rows, collect_rows


def test_lookup_matches_left_join_semantics(spark, either_join):
    rows = [(key, n) for n, key in enumerate([1] * 40 + [2, 3] + [None] * 20)]
    lookup_df = spark.createDataFrame(
        [(1, "a"), (1, "b"), (2, "c"), (4, "d")], "key long, value string"
    )
    result_df = shuffles.lookup(
        spark.createDataFrame(rows, "key long, n long"),
        lookup_df,
        "key",
        "n",
        how="left",
    )
    values_by_key = {1: ["a", "b"], 2: ["c"]}
    assert_same_rows(
        result_df,
        [
            (key, n, value)
            for key, n in rows
            for value in values_by_key.get(key, [None])
        ],
    )


def test_lookup_salts_hot_key_across_partitions(spark, monkeypatch, configure):
    monkeypatch.setattr(shuffles, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(shuffles, "ROWS_PER_SALT", 50)
    configure("spark.sql.adaptive.enabled", "false")
    skewed_df = spark.range(30_000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    joined_df = shuffles.lookup(
        skewed_df, spark.range(30_000).toDF("key"), "key", salt="id"
    )
    assert (
        max(
            count
            for _, count in collect_rows(
                joined_df.groupBy(F.spark_partition_id()).count()
            )
        )
        < 5000
    )


def test_map_groups_preserves_groups_across_arrow_batches(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 7)

    def collect_group_ids(batch, offsets):
        yield pa.record_batch({"ids": pa.ListArray.from_arrays(offsets, batch["id"])})

    df = spark.range(400).selectExpr("id", "bigint(sqrt(id)) AS root")
    result_df = shuffles.map_groups(
        df, "root", ["id"], collect_group_ids, "ids array<long>"
    )
    assert sorted(collect_rows(result_df)) == [
        (list(range(n * n, (n + 1) ** 2)),) for n in range(20)
    ]


def test_connected_components_on_long_chain_star_and_shuffled_chain(spark):
    shuffled_ids = random.Random(1).sample(range(1000, 1200), 200)
    edges = [(n, n + 1) for n in range(-5, 200)] + [
        (999, n) for n in range(500, 600)
    ] * 2
    edges += [*zip(shuffled_ids, shuffled_ids[1:]), (7000, 7000)]
    result_df = connected_components(
        spark.createDataFrame(edges, "left long, right long")
    )
    components = [range(-5, 201), [*range(500, 600), 999], range(1000, 1200)]
    assert_same_rows(
        result_df,
        [
            (vertex, component[0])
            for component in components
            for vertex in component[1:]
        ],
    )
