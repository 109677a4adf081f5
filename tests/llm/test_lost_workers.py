"""Test that corpus operators return the same results when tasks are retried after worker failures."""

import os
import subprocess
import sys
from pathlib import Path
from unittest import mock

import pandas as pd
import pytest
from pyspark import TaskContext
from pyspark.sql import SparkSession
from pyspark.sql.classic.dataframe import DataFrame

from embedmill.llm import queries

# The remaining operators are omitted because they do not use Python workers.
QUERIES = [
    queries.score_with_language_model,
    queries.classify_documents,
    queries.extract_articles,
    queries.encode_and_decode,
    queries.find_benchmark_passages,
    queries.judge_by_rules,
    queries.group_near_duplicates,
    queries.count_document_tokens,
    queries.rearrange_for_infilling,
    queries.compress_embeddings,
]


def inject_worker_failures(failure_marker: Path):
    """Return a context manager that crashes each mapInArrow task's first attempt after it yields a batch."""
    original_map_in_arrow = DataFrame.mapInArrow

    def map_in_arrow_with_failure(df, func, schema):
        def crash_on_first_attempt(batches):
            for batch in func(batches):
                yield batch
                if TaskContext.get().attemptNumber() == 0:
                    failure_marker.touch()
                    os._exit(1)

        return original_map_in_arrow(df, crash_on_first_attempt, schema)

    return mock.patch.object(DataFrame, "mapInArrow", map_in_arrow_with_failure)


def run_queries_with_and_without_failures(data_dir: str, output_dir: Path) -> None:
    spark_conf = {
        "spark.ui.enabled": "false",
        "spark.sql.shuffle.partitions": "4",
        "spark.log.level": "OFF",
    }
    spark = (
        SparkSession.builder.master("local[4, 2]").config(map=spark_conf).getOrCreate()
    )
    if spark.conf.get("spark.checkpoint.dir", None) is None:
        spark.sparkContext.setCheckpointDir(str(output_dir / "shared"))
    for query in QUERIES:
        query(spark, data_dir).write.parquet(str(output_dir / query.__name__ / "calm"))
        with inject_worker_failures(output_dir / query.__name__ / "death"):
            query(spark, data_dir).write.parquet(
                str(output_dir / query.__name__ / "stormy")
            )


@pytest.fixture(scope="module")
def results(data_root, tmp_path_factory) -> Path:
    output_dir = tmp_path_factory.mktemp("lost-workers")
    # Task retries are configured on the SparkContext, so this needs a separate process.
    command = [sys.executable, "-m", __name__, data_root / "sf0.001", output_dir]
    subprocess.run(command, cwd=Path(__file__).parents[2], check=True, timeout=600)
    return output_dir


@pytest.mark.parametrize("name", [query.__name__ for query in QUERIES])
def test_task_retries_do_not_change_results(results, name):
    dfs = (pd.read_parquet(results / name / run) for run in ("calm", "stormy"))
    baseline_df, retried_df = (
        df.sort_values(df.columns[0], ignore_index=True) for df in dfs
    )
    assert (results / name / "death").exists() and len(baseline_df) > 0
    pd.testing.assert_frame_equal(retried_df, baseline_df, rtol=1e-9)


if __name__ == "__main__":
    run_queries_with_and_without_failures(sys.argv[1], Path(sys.argv[2]))
