import random
from dataclasses import replace
from datetime import datetime

import numpy as np
import pyarrow.parquet as pq
import pytest

from embedmill import cluster
from embedmill.plans.embedding_tables import DocumentEmbeddingTable, LineEmbeddingTable
from embedmill.sources.keyed_table import KeyedTable
from embedmill.sources.quarantine import quarantine, read_quarantine
from tests.compare import assert_same_rows, plan_nodes, collect_rows
from tests.encoders import with_stub_encoder

REVISION_SCHEMA = "revision_id long, doc_id long, revised_at timestamp_ntz, deleted boolean, genre string, summary string"
IT_RUNS_VECTOR = [0.2890625, -0.4296875, 0.859375, 0.140625]
CAT_PLAYS_VECTOR = [0.4453125, -0.1171875, -0.6796875, 0.765625]


def revisions(spark, *rows):
    dated_rows = [
        (revision_id, doc_id, datetime(2025, 1, day), *rest)
        for revision_id, doc_id, day, *rest in rows
    ]
    return spark.createDataFrame(dated_rows, REVISION_SCHEMA)


@pytest.fixture
def config(config):
    return with_stub_encoder(config)


@pytest.fixture
def table(spark, tmp_path, config):
    films = [(1, "drama", "It runs!"), (2, "comedy", "It runs!"), (3, None, None)]
    doc_table = DocumentEmbeddingTable(spark, tmp_path)
    doc_table.create(
        spark.createDataFrame(films, ["doc_id", "genre", "summary"]), config
    )
    return doc_table


def read_table_state(table):
    return table.read().select(
        "doc_id", "revision_id", "label", "summary_average_embeddings"
    )


def test_newer_rows_replace_older_rows_across_compactions(spark, tmp_path):
    keyed_table = KeyedTable(spark, tmp_path, "key", max_batches=3)
    expected = {}
    rng = random.Random(4)
    for version in range(7):
        batch = {key: [(key, version)] * 2 for key in rng.sample([None, *"abcdefg"], 3)}
        keyed_table.replace(
            spark.createDataFrame(sum(batch.values(), []), "key string, version int")
        )
        expected |= batch
        assert_same_rows(keyed_table.read(), sum(expected.values(), []))
    before_df = keyed_table.read()
    keyed_table.compact()
    assert_same_rows(keyed_table.read(), collect_rows(before_df))
    assert "00000000-00000000" in keyed_table.superseded()


def test_quarantine_is_idempotent_per_run(spark, tmp_path):
    counts = [quarantine(spark.range(3), tmp_path, name) for name in ("a", "a", "b")]
    assert counts == [3, 3, 3] and read_quarantine(spark, tmp_path).count() == 6


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0, 2, 1)])
def test_merge_is_order_independent_and_idempotent(spark, config, table, order):
    batches = [
        revisions(
            spark, (10, 1, 5, True, None, None), (11, 4, 1, False, "new", "It runs!")
        ),
        revisions(
            spark,
            (12, 1, 4, False, "late", "It runs!"),
            (13, 2, 3, False, "tie", "It runs!"),
        ),
        revisions(
            spark,
            *[(14, 2, 3, False, None, "The cat plays.")] * 2,
            (15, 9, 1, True, None, None),
        ),
    ]
    for batch_idx in order:
        table.merge(batches[batch_idx], config)
    assert_same_rows(
        read_table_state(table),
        [
            (2, 14, None, CAT_PLAYS_VECTOR),
            (3, None, None, None),
            (4, 11, "new", IT_RUNS_VECTOR),
        ],
    )


def test_only_changed_texts_are_encoded(spark, config, table):
    sentinel_config = with_stub_encoder(
        config, lambda word_ids, *_: np.ones((len(word_ids), 4))
    )
    updates_df = revisions(
        spark, (1, 1, 1, False, "war", "It runs!"), (2, 2, 1, False, "war", "New")
    )
    table.merge(updates_df, sentinel_config)
    assert_same_rows(
        read_table_state(table),
        [
            (1, 1, "war", IT_RUNS_VECTOR),
            (2, 2, "war", [1.0] * 4),
            (3, None, None, None),
        ],
    )


def test_failed_merge_leaves_table_unchanged(spark, config, table):
    rows_before = collect_rows(read_table_state(table))
    updates_df = revisions(spark, (1, 3, 1, False, "war", "It runs!"))
    with pytest.raises(Exception, match="configured width"):
        table.merge(
            updates_df,
            with_stub_encoder(config, lambda word_ids, *_: np.ones((len(word_ids), 5))),
        )
    assert_same_rows(read_table_state(table), rows_before)
    table.merge(updates_df, config)
    assert (3, 1, "war", IT_RUNS_VECTOR) in collect_rows(read_table_state(table))


def test_merge_rejects_mismatched_encoder_config(spark, config, table):
    rows_before = collect_rows(read_table_state(table))
    updates_df = revisions(spark, (1, 3, 1, False, "war", "It runs!"))
    with pytest.raises(ValueError, match="another name and max_seq_len"):
        table.merge(
            updates_df, replace(config, name="newer", max_seq_len=64, chunk_size=7)
        )
    with pytest.raises(ValueError, match="another encoder and width"):
        table.merge(
            updates_df,
            replace(
                config, encoder=replace(config.encoder, digest="new weights"), width=5
            ),
        )
    assert_same_rows(read_table_state(table), rows_before)


def test_small_merge_reads_only_affected_buckets(spark, tmp_path, config):
    films_df = spark.range(400).selectExpr(
        "id AS doc_id", "'drama' AS genre", "'It runs!' AS summary"
    )
    DocumentEmbeddingTable(spark, tmp_path, buckets=8).create(films_df, config)
    files = {path: path.read_bytes() for path in tmp_path.rglob("*.parquet")}
    [bucket_dir] = {
        path.parent
        for path in files
        if 7 in pq.ParquetFile(path).read()["doc_id"].to_pylist()
    }
    unaffected_files = {
        path: content for path, content in files.items() if path.parent != bucket_dir
    }
    assert len({path.parent for path in unaffected_files}) == 7
    for path, content in unaffected_files.items():
        path.write_bytes(bytes(len(content)))
    doc_table = DocumentEmbeddingTable(spark, tmp_path)
    doc_table.merge(revisions(spark, (1, 7, 1, False, "war", "The cat plays.")), config)
    for path, content in unaffected_files.items():
        path.write_bytes(content)
    assert_same_rows(
        read_table_state(doc_table),
        [
            (7, 1, "war", CAT_PLAYS_VECTOR),
            *((n, None, "drama", IT_RUNS_VECTOR) for n in range(400) if n != 7),
        ],
    )


def test_rows_are_not_shuffled_when_changed_keys_exceed_broadcast_limit(
    spark, tmp_path, configure, monkeypatch
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(cluster, "MAX_BROADCAST_BYTES", 10_000)
    keyed_table = KeyedTable(spark, tmp_path, "id", buckets=8)
    original_merge = KeyedTable._merge
    plans = []

    def spy_on_merge(*args):
        plans.append(plan_nodes(merged_df := original_merge(*args)))
        return merged_df

    monkeypatch.setattr(KeyedTable, "_merge", spy_on_merge)
    for version, count in enumerate([1000, 100, 400, 20]):
        keyed_table.replace(
            spark.range(count).selectExpr("id", f"{version} AS version")
        )
    assert_same_rows(
        keyed_table.read(),
        [(n, 3 if n < 20 else 2 if n < 400 else 0) for n in range(1000)],
    )
    assert len(plans) > 3 and all(
        "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan for plan in plans
    )


def test_base_batch_rewrite_depends_on_changed_fraction_not_count(
    spark, tmp_path, configure, monkeypatch
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(cluster, "MAX_BROADCAST_BYTES", 6400)
    keyed_table = KeyedTable(spark, tmp_path, "id", buckets=8)
    expected = {}

    def upsert_and_verify(version, start, end):
        keyed_table.replace(
            spark.range(start, end, numPartitions=1).selectExpr(
                "id", f"{version} AS version"
            )
        )
        expected.update(dict.fromkeys(range(start, end), version))
        assert_same_rows(keyed_table.read(), list(expected.items()))

    upsert_and_verify(0, 0, 4000)
    upsert_and_verify(1, 0, 250)
    assert plan_nodes(keyed_table.read()).count("BroadcastHashJoin") == 4
    upsert_and_verify(2, 200, 600)
    assert keyed_table.superseded() == [] and "BroadcastHashJoin" not in plan_nodes(
        keyed_table.read()
    )
    *group_dfs, subset_df = [
        *keyed_table.read_in_groups(),
        keyed_table.read_keys(spark.range(190, 610, 10)),
    ]
    assert all("SortMergeJoin" not in plan_nodes(df) for df in [*group_dfs, subset_df])
    assert_same_rows(
        [row for df in group_dfs for row in collect_rows(df)], list(expected.items())
    )
    assert_same_rows(subset_df, [(key, expected[key]) for key in range(190, 610, 10)])
    upsert_and_verify(3, 3800, 4200)
    assert len(keyed_table.superseded()) == 4 and not [
        node for node in plan_nodes(keyed_table.read()) if "Join" in node
    ]


def test_small_merge_keeps_base_batch_when_broadcast_is_disabled(
    spark, tmp_path, config, monkeypatch
):
    monkeypatch.setattr(cluster, "MAX_BROADCAST_BYTES", 0)
    doc_table = DocumentEmbeddingTable(spark, tmp_path, buckets=2)
    doc_table.create(
        spark.range(40).selectExpr(
            "id AS doc_id", "'drama' AS genre", "'It runs!' AS summary"
        ),
        config,
    )
    doc_table.merge(
        revisions(
            spark,
            (1, 0, 1, False, "war", "The cat plays."),
            (2, 1, 2, True, None, None),
        ),
        config,
    )
    doc_table.merge(
        revisions(
            spark,
            (3, 0, 2, False, "new", "The cat plays."),
            (4, 1, 1, False, "late", ""),
        ),
        config,
    )
    assert doc_table.stored.superseded() == []
    assert_same_rows(
        read_table_state(doc_table),
        [
            (0, 3, "new", CAT_PLAYS_VECTOR),
            *((n, None, "drama", IT_RUNS_VECTOR) for n in range(2, 40)),
        ],
    )


@pytest.mark.parametrize("max_broadcast_bytes", [0, cluster.MAX_BROADCAST_BYTES])
def test_reloading_file_replaces_only_its_rows(
    spark, tmp_path, config, monkeypatch, max_broadcast_bytes
):
    monkeypatch.setattr(cluster, "MAX_BROADCAST_BYTES", max_broadcast_bytes)
    line_table = LineEmbeddingTable(spark, tmp_path)

    def load_files(**files):
        rows = [
            (name, *line)
            for name, lines in files.items()
            for line in enumerate(["head", *lines], 1)
        ]
        lines = spark.createDataFrame(
            rows, "file_name string, line_no long, line_text string"
        )
        line_table.load(lines, config)

    load_files(
        a=["x ::: It runs!", "y ::: It runs!", "mended"],
        b=["z ::: It runs!"],
        c=["gone ::: It runs!"],
    )
    load_files(a=["x ::: The cat plays."], c=["malformed"])
    assert_same_rows(
        line_table.read(),
        [
            ("a", 2, "x", "The cat plays.", 1, CAT_PLAYS_VECTOR),
            ("b", 2, "z", "It runs!", 1, IT_RUNS_VECTOR),
        ],
    )
    assert collect_rows(line_table.malformed()) == [("c", 2, "malformed")]
    config = replace(config, encoder=replace(config.encoder, digest="new weights"))
    with pytest.raises(ValueError, match="another encoder"):
        load_files(d=["x ::: It runs!"])


def test_patches_are_preserved_by_minor_and_major_compaction(spark, tmp_path):
    keyed_table = KeyedTable(
        spark, tmp_path, "key", patch_cols=["light"], max_batches=3
    )
    batches = [
        [(key, "first", "first", False) for key in "abcd"],
        [
            ("a", "patched", None, True),
            ("b", "patched", None, True),
            ("c", "second", "second", False),
        ],
        [("a", None, None, True), ("b", "third", "third", False)],
        [("c", "patched", None, True)],
        [("e", "last", "last", False)],
    ]
    schema = "key string, light string, bulky string, is_patch boolean"
    for rows in batches:
        keyed_table.replace(spark.createDataFrame(rows, schema))
    expected = [
        ("a", None, "first"),
        ("b", "third", "third"),
        ("c", "patched", "second"),
    ]
    expected += [("d", "first", "first"), ("e", "last", "last")]
    assert_same_rows(keyed_table.read(), expected)
    keyed_table.compact()
    assert_same_rows(keyed_table.read(), expected)


def test_small_changes_are_compacted_without_rewriting_large_batches(spark, tmp_path):
    keyed_table = KeyedTable(spark, tmp_path, "id", patch_cols=["light"], max_batches=4)
    changes = [
        (0, 100, False),
        (0, 40, False),
        (39, 41, True),
        (0, 1, False),
        (1, 2, True),
        (2, 3, True),
    ]
    expected = {}
    for version, (start, end, is_patch) in enumerate(changes):
        columns = (
            f"{version} AS light",
            f"{version} AS bulky",
            f"{is_patch} AS is_patch",
        )
        keyed_table.replace(spark.range(start, end).selectExpr("id", *columns))
        for key in range(start, end):
            expected[key] = (key, version, expected[key][2] if is_patch else version)
    assert_same_rows(keyed_table.read(), list(expected.values()))
    assert min(keyed_table.superseded()) == "00000002-00000002"
