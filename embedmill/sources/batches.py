"""Idempotent Parquet writes that can be retried after a failure without duplicating or deleting rows."""

import json
import re
import uuid
from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from embedmill import storage

_COMMIT_MARKER_PATTERN = re.compile(r"_(.+)\.committed")


@dataclass(frozen=True)
class Batch:
    """A committed batch: its rows and the metrics observed during the write, including `count`."""

    rows: DataFrame
    figures: dict


class BatchFolder:
    """A folder of named Parquet batches, each committed atomically.

    Every attempt writes to a new subfolder and then publishes a commit marker that points to it.
    This avoids a folder rename, so it also works on object stores. Assumes a single writer at a time.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = storage.qualify_path(path)

    def names(self) -> list[str]:
        files = storage.list_files(self.path) if storage.exists(self.path) else []
        return [
            match[1]
            for file in files
            if (match := _COMMIT_MARKER_PATTERN.fullmatch(file.base_name))
        ]

    def add(self, name: str, df: DataFrame, **aggregates: Column) -> Batch:
        """Write `df` as batch `name` unless it is already committed, and return the committed batch."""
        self.add_in_parts(name, [df], **aggregates)
        return self.get(name)

    def add_in_parts(
        self,
        name: str,
        parts: Iterable[DataFrame],
        partition_by: Sequence[str] = (),
        **aggregates: Column,
    ) -> None:
        """Like `add`, but write `parts` in sequential jobs and sum their metrics."""
        if storage.is_file(self._marker(name)):
            return
        folder = f"{name}-{uuid.uuid4().hex[:12]}"
        metrics = Counter()
        metric_cols = [
            column.alias(key)
            for key, column in {"count": F.count("*"), **aggregates}.items()
        ]
        for part in parts:
            observation = Observation()
            part.observe(observation, *metric_cols).write.parquet(
                f"{self.path}/{folder}", "append", list(partition_by)
            )
            metrics.update(observation.get)
        marker = {
            "folder": folder,
            "schema": part.schema.jsonValue(),
            "figures": metrics,
        }
        storage.write_bytes(self._marker(name), json.dumps(marker).encode())

    def get(self, name: str) -> Batch:
        marker = self._read_marker(name)
        return Batch(self._rows([marker]), marker["figures"])

    def figures(self, name: str) -> dict:
        """Return a batch's metrics without listing its data files."""
        return self._read_marker(name)["figures"]

    def read(self) -> DataFrame:
        """Read all committed batches, which must share the same schema."""
        if not (names := self.names()):
            raise FileNotFoundError(f"Nothing has been committed to {self.path}.")
        return self._rows([self._read_marker(name) for name in names])

    def _rows(self, markers: list[dict]) -> DataFrame:
        reader = self.spark.read.schema(StructType.fromJson(markers[0]["schema"]))
        return reader.parquet(
            *(f"{self.path}/{marker['folder']}" for marker in markers)
        )

    def _read_marker(self, name: str) -> dict:
        return json.loads(storage.read_bytes(self._marker(name)))

    def _marker(self, name: str) -> str:
        return f"{self.path}/_{name}.committed"
