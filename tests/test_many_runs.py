import pytest

from embedmill import storage
from embedmill.sources.many_runs import begin_runs
from embedmill.sources.runs import ManifestMismatchError, Run, RunStampConflictError

STAMPS = [f"250401-{n:06d}" for n in range(1000)]


def begin(spark, folder, plans):
    plans_df = spark.createDataFrame(
        plans, "run_stamp string, num_shards long, input string"
    )
    return begin_runs(plans_df, len(plans), storage.qualify_path(folder), 50)


def read_manifests(folder):
    return {path.name: path.read_text() for path in folder.glob("_runs/[0-9]*.json")}


def test_runs_started_in_bulk_can_resume_in_bulk_or_individually(spark, tmp_path):
    plans = [(stamp, 1 + n % 3, f"digest {n}") for n, stamp in enumerate(STAMPS)]
    assert begin(spark, tmp_path, [])
    assert begin(spark, tmp_path, plans[:600])
    assert not begin(spark, tmp_path, plans)
    assert len(read_manifests(tmp_path)) == len(plans)
    folder = storage.qualify_path(tmp_path)
    assert not any(
        Run(folder, stamp).begin(spark, n_shards, {"input": digest})
        for stamp, n_shards, digest in plans
    )


def test_changed_run_restarts_only_if_no_shards_exist(spark, tmp_path):
    assert begin(spark, tmp_path, [(STAMPS[1], 2, "first")])
    assert begin(spark, tmp_path, [(STAMPS[1], 3, "second")])
    (tmp_path / f"-00002-of-00003{STAMPS[1]}.tfrecord").touch()
    original_manifests = read_manifests(tmp_path)
    with pytest.raises(ManifestMismatchError, match=STAMPS[1]) as exc_info:
        begin(spark, tmp_path, [(STAMPS[0], 1, "new"), (STAMPS[1], 1, "third")])
    assert exc_info.value.changed == ["num_shards", "input"]
    assert read_manifests(tmp_path) == original_manifests


def test_run_stamp_conflict_aborts_all_runs(spark, tmp_path):
    (tmp_path / f"-00003-of-00009{STAMPS[2]}.tfrecord").touch()
    with pytest.raises(RunStampConflictError, match=STAMPS[2]):
        begin(spark, tmp_path, [(stamp, 1, "digest") for stamp in STAMPS[:5]])
    assert not read_manifests(tmp_path)
