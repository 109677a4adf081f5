"""Initialize any number of runs in one folder, reading and writing their manifests on the executors."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from embedmill.cluster import checkpoint_with_metrics, estimate_task_count
from embedmill.sources.files import find_existing_files
from embedmill.sources.manifests import (
    find_changed_fields,
    read_manifest,
    write_manifest,
)
from embedmill.sources.runs import (
    ManifestMismatchError,
    Run,
    RunStampConflictError,
    extract_run_stamp,
    find_runs_without_manifest,
    format_shard_name,
)
from embedmill.tasks import Batches, map_batches

_RUN_STATE_SCHEMA = pa.schema(
    {
        "run_stamp": pa.string(),
        "is_taken": pa.bool_(),
        "recorded_shards": pa.int64(),
        "changed": pa.list_(pa.string()),
    }
)


def begin_runs(
    plans_df: DataFrame, n_runs: int, folder: str, records_per_shard: int
) -> bool:
    """Initialize `n_runs` runs in bulk, as `Run.begin` does for one. Return True if none is being resumed.

    Each row of the materialized `plans_df` has a unique `run_stamp` and `num_shards`; its other columns are
    the manifest fields that determine the run's records. All plans are validated before any is written,
    so a validation failure leaves every manifest unchanged.
    """
    plans_df = plans_df.repartition(estimate_task_count(plans_df.sparkSession, n_runs))
    find_runs_without_manifest(folder, remember=True)

    def parse_plans(batch: pa.RecordBatch) -> list[tuple[Run, dict]]:
        runs = [
            (Run(folder, plan.pop("run_stamp"), records_per_shard), plan)
            for plan in batch.to_pylist()
        ]
        return [
            (run, run.manifest(fields.pop("num_shards"), fields))
            for run, fields in runs
        ]

    def compare_manifests(batches: Batches) -> Batches:
        external_runs = find_runs_without_manifest(folder)
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [_get_run_state(*plan, external_runs) for plan in parse_plans(batch)],
                _RUN_STATE_SCHEMA,
            )

    def write_manifests(batches: Batches) -> Batches:
        for batch in batches:
            for run, manifest in parse_plans(batch):
                if read_manifest(run.manifest_uri) != manifest:
                    write_manifest(run.manifest_uri, manifest)
            yield batch.select(["run_stamp"])

    is_changed = F.array_size("changed") > 0
    states_df, metrics = checkpoint_with_metrics(
        map_batches(plans_df, compare_manifests, from_arrow_schema(_RUN_STATE_SCHEMA)),
        taken=F.min(F.when(F.col("is_taken"), F.col("run_stamp"))),
        resumed=F.count_if(~is_changed),
        changed_shards=F.sum(F.when(is_changed, F.col("recorded_shards"))),
    )
    if metrics["taken"] is not None:
        raise RunStampConflictError(Run(folder, metrics["taken"]))
    if metrics["changed_shards"]:
        _raise_if_shards_published(
            states_df.where(is_changed), folder, metrics["changed_shards"]
        )
    if metrics["resumed"] < n_runs:
        map_batches(plans_df, write_manifests, "run_stamp string").count()
    return not metrics["resumed"]


def _get_run_state(run: Run, manifest: dict, external_runs: set[str]) -> dict:
    if (stored := read_manifest(run.manifest_uri)) is None:
        return {"run_stamp": run.stamp, "is_taken": run.name in external_runs}
    changed = find_changed_fields(stored, manifest)
    return {
        "run_stamp": run.stamp,
        "recorded_shards": stored["num_shards"],
        "changed": changed,
    }


def _raise_if_shards_published(
    changed_df: DataFrame, folder: str, n_shards: int
) -> None:
    """Raise for the earliest run in `changed_df` that has published any shard under its stored manifest."""
    shard_count = F.col("recorded_shards")
    shards_df = changed_df.withColumn(
        "shard_id", F.explode(F.sequence(F.lit(0), shard_count - 1))
    )
    names_df = shards_df.select(
        format_shard_name("", F.col("shard_id"), shard_count, F.col("run_stamp"))
    )
    published_df = find_existing_files(
        names_df.repartition(estimate_task_count(changed_df.sparkSession, n_shards)),
        folder,
    )
    if (
        stamp := published_df.agg(F.min(extract_run_stamp("file_name"))).first()[0]
    ) is not None:
        mismatch = changed_df.where(F.lit(stamp).endswith(F.col("run_stamp"))).first()
        raise ManifestMismatchError(Run(folder, mismatch.run_stamp), mismatch.changed)
