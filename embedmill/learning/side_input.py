"""A side input of vectors that every task scores its own rows against."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.dataset as ds
from pyspark.sql import DataFrame

from embedmill import storage
from embedmill.cluster import create_scratch_dir

MAX_BROADCAST_COMPONENTS = 1 << 22
BLOCK_ROWS = 512


class SideInput:
    """Broadcast if it is small, and otherwise streamed by each task from the shared folder.

    Either way tasks see it in blocks of bounded size, and no row is left out.
    """

    def __init__(self, df: DataFrame, width: int, max_components: int | None = None):
        max_rows = (max_components or MAX_BROADCAST_COMPONENTS) // width
        head = df.limit(max_rows + 1).toArrow()
        self._broadcast = self._path = None
        if len(head) <= max_rows:
            self._broadcast = df.sparkSession.sparkContext.broadcast(
                head.combine_chunks()
            )
        else:
            self._path = f"{create_scratch_dir(df.sparkSession, 'side-input')}/rows"
            df.write.parquet(self._path)

    def blocks(self) -> Iterator[pa.RecordBatch]:
        if self._path is None:
            batches = self._broadcast.value.to_batches(BLOCK_ROWS)
        else:
            filesystem, path = storage.locate(self._path)
            batches = ds.dataset(path, filesystem=filesystem).to_batches(
                batch_size=BLOCK_ROWS
            )
        return filter(len, batches)
