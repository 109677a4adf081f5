"""Test that jobs recover from worker crashes through task retries."""

import os
import subprocess
import sys
from dataclasses import replace
from pathlib import Path

from pyspark import TaskContext
from pyspark.sql import SparkSession

from embedmill.models import EncoderConfig, OrderProbeEncoder, Vocabulary
from embedmill.plans.training_set import text_to_tfrecords
from embedmill.sources.runs import Run
from tests.brute_force import read_files, list_subfolders

N_LINES = 5000


def export_with_worker_failures(folder: Path) -> None:
    """Export twice: once normally, then with each task's first attempt crashing after writing some shards."""
    spark = (
        SparkSession.builder.master("local[2, 2]")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    vocabulary = Vocabulary(
        ("[PAD]", "[UNK]", "[CLS]", "[SEP]", *map(str, range(N_LINES)))
    )
    config = EncoderConfig(OrderProbeEncoder(2), vocabulary, width=2)
    calls = []

    def crashing_encoder(*inputs):
        calls.append(None)
        if TaskContext.get().attemptNumber() == 0 and len(calls) > 25:
            (folder / f"death-{TaskContext.get().partitionId()}").touch()
            os._exit(1)
        return config.encoder(*inputs)

    for name, run_config in {
        "calm": config,
        "stormy": replace(config, encoder=crashing_encoder),
    }.items():
        run = Run.at(folder / name, "250401-000000")
        text_to_tfrecords(
            spark,
            str(folder / "input.txt"),
            run,
            run_config,
            folder / f"{name}-quarantine",
        )


def test_retried_tasks_write_identical_files(tmp_path):
    (tmp_path / "input.txt").write_text(
        "".join(f"genre ::: Film {i}.\n" for i in range(N_LINES))
    )
    # Task retries are configured on the SparkContext, so the job must run in a separate process.
    command = [sys.executable, "-m", __name__, tmp_path]
    subprocess.run(command, cwd=Path(__file__).parents[1], check=True, timeout=600)
    assert len(list(tmp_path.glob("death-*"))) == 2
    assert len(read_files(tmp_path / "stormy")) == 100 and list_subfolders(
        tmp_path / "stormy"
    ) == ["_runs"]
    assert read_files(tmp_path / "stormy") == read_files(tmp_path / "calm")


if __name__ == "__main__":
    export_with_worker_failures(Path(sys.argv[1]))
