"""Look up files by name on the executors instead of listing their folder on the driver."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from embedmill import storage
from embedmill.tasks import Batches, map_batches


def find_existing_files(names_df: DataFrame, folder: str) -> DataFrame:
    """Return `file_name` and `n_bytes` for each name in the single-column `names_df` that exists in `folder`."""
    return _with_file_sizes(names_df, folder).filter(F.col("n_bytes").isNotNull())


def find_missing_files(names_df: DataFrame, folder: str) -> DataFrame:
    """Return the file names in `names_df` that do not exist in `folder`."""
    return (
        _with_file_sizes(names_df, folder)
        .filter(F.col("n_bytes").isNull())
        .drop("n_bytes")
        .toDF(*names_df.columns)
    )


def _with_file_sizes(names_df: DataFrame, folder: str) -> DataFrame:
    uri = storage.qualify_path(folder)

    def get_file_sizes(batches: Batches) -> Batches:
        filesystem, path = storage.locate(uri)
        for batch in batches:
            files = filesystem.get_file_info(
                [f"{path}/{name}" for name in batch[0].to_pylist()]
            )
            sizes = pa.array(
                [file.size if file.is_file else None for file in files], pa.int64()
            )
            yield pa.record_batch({"file_name": batch[0], "n_bytes": sizes})

    return map_batches(
        names_df.toDF("file_name"), get_file_sizes, "file_name string, n_bytes long"
    )
