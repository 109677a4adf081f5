"""List a folder of any size with bounded memory.

File systems return a folder's entries sequentially, so a single process has to list them. It spills
them to the shared scratch folder one page at a time, and all further processing runs on the executors.
"""

from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from embedmill import storage
from embedmill.cluster import create_scratch_dir, drop_size_estimate, temporary_settings

PAGE_FILES = 100_000

_FILE_LISTING_SCHEMA = pa.schema({"file_name": pa.string(), "n_bytes": pa.int64()})


@dataclass(frozen=True)
class Listing:
    """A paginated file listing. Any full pages are spilled to `pages_folder`, and the `rest` stays in memory."""

    n_files: int
    total_bytes: int
    largest: int
    pages_folder: str | None
    rest: pa.Table

    @classmethod
    def of(cls, spark: SparkSession, uri: str, suffix: str = "") -> "Listing":
        """List the files whose names end in `suffix`. The listing is a snapshot and excludes files added later."""
        files = storage.scan_files(uri, suffix)
        pages_folder = None
        n_files = total_bytes = max_bytes = 0
        while True:
            entries = list(islice(files, PAGE_FILES))
            sizes = [size for _, size in entries]
            page = pa.table(
                [[name for name, _ in entries], sizes], schema=_FILE_LISTING_SCHEMA
            )
            n_files = n_files + len(page)
            total_bytes = total_bytes + sum(sizes)
            max_bytes = max([max_bytes, *sizes])
            if len(page) < PAGE_FILES:
                return cls(n_files, total_bytes, max_bytes, pages_folder, page)
            pages_folder = pages_folder or create_scratch_dir(spark, "listing")
            filesystem, path = storage.locate(f"{pages_folder}/{n_files}.parquet")
            pq.write_table(page, path, filesystem=filesystem)

    def dealt(self, spark: SparkSession, tasks: int) -> DataFrame:
        """Return `file_name` and `n_bytes`, distributed in balanced partitions, one per task.

        The listing's size estimate is hidden from Spark. Otherwise the optimizer would assume the records
        read from these files are equally small and broadcast them in a join.
        """
        sorted_files = self.rest.sort_by(
            [("n_bytes", "ascending"), ("file_name", "ascending")]
        )
        n_slices = tasks if self.pages_folder is None else 1
        table = pa.concat_tables(
            sorted_files.take(np.arange(i, len(sorted_files), n_slices))
            for i in range(n_slices)
        )
        with temporary_settings(
            spark, {"spark.sql.execution.arrow.localRelationThreshold": "0"}
        ):
            last_page_df = spark.createDataFrame(table)
        if self.pages_folder is None:
            return last_page_df
        return (
            drop_size_estimate(spark.read.parquet(self.pages_folder))
            .union(last_page_df)
            .repartition(tasks)
        )
