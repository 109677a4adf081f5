"""Run Python over Arrow batches in Spark tasks, on executors that need not have this package."""

import io
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterator
from importlib import resources
from importlib.resources.abc import Traversable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from embedmill import storage
from embedmill.arrays import batch_slices
from embedmill.cluster import get_shared_dir

STEP_ROWS = 1000

Batches = Iterator[pa.RecordBatch]

_contexts_with_package = weakref.WeakSet()


def arrow_column(
    function: Callable[..., pa.Array],
    return_type: DataType | str,
    *columns: Column | str,
    step_rows: int = STEP_ROWS,
) -> Column:
    """A column that `function` computes from Arrow arrays of `columns`, `step_rows` at a time.

    Short steps keep a worker's memory small and reusable, even where a row's result is far larger
    than its input, as an embedding is.
    """

    def in_steps(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            arrays = batch if isinstance(batch, tuple) else (batch,)
            for step in batch_slices(len(arrays[0]), step_rows):
                yield function(*(array[step] for array in arrays))

    in_steps.__name__ = getattr(function, "func", function).__name__
    ship_package(SparkSession.active())
    return F.arrow_udf(in_steps, return_type)(*columns)


def map_batches(
    rows: DataFrame, function: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """`rows.mapInArrow` for a function that uses this package."""
    ship_package(rows.sparkSession)
    return rows.mapInArrow(function, schema)


def slice_batches(batches: Batches, step_rows: int = STEP_ROWS) -> Batches:
    """The same rows in batches of at most `step_rows`."""
    return (
        batch[step] for batch in batches for step in batch_slices(len(batch), step_rows)
    )


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on the executors, once per application."""
    context = spark.sparkContext
    if context in _contexts_with_package:
        return
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w") as archive:
        for name, module in _iter_modules(resources.files(__package__), __package__):
            archive.writestr(name, module.read_bytes())
    path = f"{get_shared_dir(spark)}/{__package__}-{uuid.uuid4().hex}.zip"
    storage.write_bytes(path, content.getvalue())
    context.addPyFile(path)
    _contexts_with_package.add(context)


def _iter_modules(
    folder: Traversable, prefix: str
) -> Iterator[tuple[str, Traversable]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_modules(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py") and not entry.name.endswith("_sql.py"):
            yield f"{prefix}/{entry.name}", entry
