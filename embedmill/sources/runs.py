"""Runs and their shard naming scheme: `<prefix>-<index>-of-<count><run stamp>.tfrecord`.

Before writing its first shard, a run stores a manifest under `_runs` in its folder. All shard names can be
derived from it, so writing, resuming or reading a run does not require listing a folder of millions of files.
"""

import re
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from embedmill import storage
from embedmill.cluster import estimate_task_count
from embedmill.operators.sharding import RECORDS_PER_SHARD
from embedmill.sources.files import find_existing_files
from embedmill.sources.manifests import (
    find_changed_fields,
    read_manifest,
    write_manifest,
)

# The run stamp is a UTC timestamp. Shard index and count are zero-padded to five digits.
STAMP_FORMAT = "%y%m%d-%H%M%S"
SUFFIX = ".tfrecord"
_NAME_FORMAT = "%s-%05d-of-%05d%s" + SUFFIX
_STAMP_PATTERN = "[0-9]{6}-[0-9]{6}"
_NUMBER_PATTERN = "[0-9]{5}|[1-9][0-9]{5,17}"
_NAME_PATTERN = (
    rf"-({_NUMBER_PATTERN})-of-({_NUMBER_PATTERN})({_STAMP_PATTERN})\.tfrecord"
)
MANIFEST_FOLDER = "_runs"


class ManifestMismatchError(ValueError):
    """An interrupted run cannot be resumed because the fields in `changed` differ from its manifest."""

    def __init__(self, run: "Run", changed: list[str]):
        reason = f"which was begun with another {' and '.join(changed)}"
        super().__init__(
            f"{run.folder} already holds run {run.name}, {reason}. Use a new run stamp."
        )
        self.changed = changed


class RunStampConflictError(ValueError):
    """Another program has already written shards under this run's name."""

    def __init__(self, run: "Run"):
        super().__init__(
            f"{run.folder} already holds run {run.name}. Use a new run stamp."
        )


@dataclass(frozen=True)
class Run:
    """The output folder, shard naming and shard size of a single run."""

    folder: str
    stamp: str
    records_per_shard: int = RECORDS_PER_SHARD
    prefix: str = ""

    @classmethod
    def at(
        cls,
        folder: str,
        stamp: str | None = None,
        records_per_shard: int = RECORDS_PER_SHARD,
        prefix: str = "",
    ) -> "Run":
        """Return the run to start or resume for `stamp`, or a new run stamped with the current UTC time."""
        if stamp is not None and not re.fullmatch(_STAMP_PATTERN, stamp):
            raise ValueError(f"A run stamp looks like 250401-093000, not {stamp!r}.")
        uri = storage.qualify_path(folder)
        return cls(uri, stamp or new_run_stamp(uri), records_per_shard, prefix)

    @property
    def name(self) -> str:
        return f"{self.prefix}-{self.stamp}" if self.prefix else self.stamp

    def begin(self, spark: SparkSession, num_shards: int, fields: dict) -> bool:
        """Write or validate the run's manifest. Return True for a fresh start and False when resuming.

        `fields` determine the run's records. Once any shard exists, the run can only resume with the same values.
        """
        fields = self.manifest(num_shards, fields)
        if (stored := read_manifest(self.manifest_uri)) is None:
            if self.name in find_runs_without_manifest(self.folder, remember=True):
                raise RunStampConflictError(self)
        elif not (changed := find_changed_fields(stored, fields)):
            return False
        elif self.has_shards(spark):
            raise ManifestMismatchError(self, changed)
        write_manifest(self.manifest_uri, fields)
        return True

    def manifest(self, num_shards: int, fields: dict) -> dict:
        """Build the manifest that a restart must match: `fields` plus the shard layout."""
        return {
            "num_shards": num_shards,
            "records_per_shard": self.records_per_shard,
            **fields,
        }

    def planned_shards(self) -> int | None:
        """Return the run's expected shard count, or None if it has no manifest."""
        return (read_manifest(self.manifest_uri) or {}).get("num_shards")

    def has_shards(self, spark: SparkSession) -> bool:
        """Return whether any of the planned shards has been published."""
        num_shards = self.planned_shards()
        return (
            num_shards is not None
            and not find_existing_files(
                self.file_names(spark, num_shards), self.folder
            ).isEmpty()
        )

    def file_name(self, shard_id: Column, num_shards: int) -> Column:
        return format_shard_name(
            self.prefix, shard_id, F.lit(num_shards), F.lit(self.stamp)
        )

    def file_names(self, spark: SparkSession, num_shards: int) -> DataFrame:
        """Return the `file_name` of every shard."""
        shard_ids_df = spark.range(
            num_shards, numPartitions=estimate_task_count(spark, num_shards)
        )
        return shard_ids_df.select(
            self.file_name(F.col("id"), num_shards).alias("file_name")
        )

    @property
    def manifest_uri(self) -> str:
        return f"{self.folder}/{MANIFEST_FOLDER}/{self.name}.json"


def new_run_stamp(folder: str) -> str:
    """Return a stamp for the current UTC time, or for the next second not used by a run in `folder`."""
    uri = storage.qualify_path(folder)
    timestamp = datetime.now(UTC)
    external_runs = find_runs_without_manifest(uri)
    while True:
        stamp = timestamp.strftime(STAMP_FORMAT)
        if stamp not in external_runs and Run(uri, stamp).planned_shards() is None:
            return stamp
        timestamp += timedelta(seconds=1)


def find_runs_without_manifest(folder: str, remember: bool = False) -> set[str]:
    """Return the names of runs written to `folder` by other programs.

    Every call lists the folder until one with `remember=True` caches the result in storage.
    """
    cache_path = f"{folder}/{MANIFEST_FOLDER}/_found.json"
    if cached := read_manifest(cache_path):
        return set(cached["runs"])
    files = storage.scan_files(folder, SUFFIX) if storage.exists(folder) else []
    matches = (re.fullmatch(f"(.*){_NAME_PATTERN}", name) for name, _ in files)
    run_names = {
        Run(folder, match[4], prefix=match[1]).name for match in matches if match
    }
    if remember:
        write_manifest(cache_path, {"runs": sorted(run_names)})
    return run_names


def format_shard_name(
    prefix: str, shard_id: Column, num_shards: Column, run_stamp: Column
) -> Column:
    return F.format_string(_NAME_FORMAT, F.lit(prefix), shard_id, num_shards, run_stamp)


def parse_shard_name(file_name: Column) -> dict[str, Column]:
    """Extract `prefix`, `shard_id`, `num_shards` and `run_stamp`. Numeric fields are null for non-matching names."""
    prefix, index, count, stamp = (
        F.regexp_extract(file_name, rf"\A(.*){_NAME_PATTERN}\z", group)
        for group in range(1, 5)
    )
    return {
        "prefix": prefix,
        "shard_id": index.try_cast("long"),
        "num_shards": count.try_cast("long"),
        "run_stamp": stamp,
    }


def extract_run_stamp(file_name: Column | str) -> Column:
    """Return the 13 characters before the suffix, without validating the file name."""
    return F.substring(file_name, -13 - len(SUFFIX), 13)
