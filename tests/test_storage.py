from types import SimpleNamespace

import pytest

from embedmill import storage
from embedmill.cluster import (
    MAX_BROADCAST_BYTES,
    broadcast_if_small,
    get_shared_dir,
    text_bytes,
)
from embedmill.sources.parquet import read_balanced
from tests.compare import plan_nodes, collect_rows


def test_qualify_and_locate_paths_with_special_characters(spark, tmp_path):
    path = tmp_path / "a b%20#c"
    assert storage.qualify_path(path) == f"file:{path}"
    assert (
        storage.locate(f"file:{path}")[1]
        == storage.locate(f"file://{path}")[1]
        == str(path)
    )


def test_failed_atomic_write_does_not_create_target_file(tmp_path):
    with pytest.raises(RuntimeError), storage.atomic_output(
        f"file:{tmp_path}/f", f"file:{tmp_path}"
    ) as out:
        out.write(b"half")
        raise RuntimeError
    assert not (tmp_path / "f").exists()


@pytest.mark.parametrize(
    ("same_volume", "parent"), [(True, "scratch"), (False, "output")]
)
def test_cleanup_removes_only_its_own_staging_dir(
    tmp_path, monkeypatch, same_volume, parent
):
    if not same_volume:
        monkeypatch.setattr(storage, "_can_rename", lambda *dirs: False)
    for name in ("scratch", "output"):
        (tmp_path / name / "_staging-of-another-job").mkdir(parents=True)
    paths_before = set(tmp_path.rglob("*"))
    with storage.staging_folder(
        f"file:{tmp_path}/output", f"file:{tmp_path}/scratch"
    ) as staging_dir:
        assert staging_dir.startswith(f"file:{tmp_path}/{parent}/_")
        storage.write_bytes(f"{staging_dir}/leftover", b"")
    assert set(tmp_path.rglob("*")) == paths_before


def test_shared_dir_must_be_configured_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


@pytest.mark.parametrize("many_files", [False, True])
def test_read_balanced_shuffles_only_tables_with_too_few_splits(
    spark, tmp_path, many_files
):
    n_files = 4 * spark.sparkContext.defaultParallelism if many_files else 1
    spark.range(1000, numPartitions=n_files).write.parquet(str(tmp_path / "table"))
    df = read_balanced(spark, str(tmp_path / "table"), "id long")
    assert df.count() == 1000 and ("Exchange" in plan_nodes(df)) != many_files


@pytest.mark.parametrize(
    ("row_count", "extra_bytes", "join"),
    [
        (10, 0, "BroadcastHashJoin"),
        (10**8, 0, "SortMergeJoin"),
        (10, MAX_BROADCAST_BYTES, "SortMergeJoin"),
    ],
)
def test_broadcast_is_skipped_above_size_threshold(spark, row_count, extra_bytes, join):
    right_df = broadcast_if_small(spark.range(10), row_count, extra_bytes)
    assert join in plan_nodes(spark.range(100).join(right_df, "id"))


def test_text_bytes_counts_only_selected_string_and_binary_columns(spark):
    df = spark.createDataFrame(
        [(1, "é", b"abc", "x"), (2, None, b"", "x")], ["n", "text", "raw", "other"]
    )
    assert collect_rows(df.select(text_bytes(df, "n", "text", "raw"))) == [(5,), (0,)]
