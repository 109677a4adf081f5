"""Sufficient statistics for means and covariances, computed in a single pass."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from embedmill.arrays import to_matrix
from embedmill.tasks import Batches, map_batches


class Moments(NamedTuple):
    """The total weight, and the weighted sums of the vectors and of their outer products."""

    weight: float
    total: np.ndarray
    products: np.ndarray


def compute_moments(
    df: DataFrame, vector_col: str, width: int, weight: Column | None = None
) -> Moments:
    """Compute the moments of finite vectors. The result size depends on `width`, not on the row count."""
    augmented_width = width + 1

    def sum_outer_products(batches: Batches) -> Batches:
        sums = np.zeros((augmented_width, augmented_width))
        for batch in batches:
            augmented = np.ones((len(batch), augmented_width))
            augmented[:, 1:] = to_matrix(batch[0], width)
            sums += (augmented * batch[1].to_numpy()[:, None]).T @ augmented
        yield pa.record_batch({"cell": np.arange(sums.size), "value": sums.ravel()})

    weighted_df = df.select(
        vector_col, (F.lit(1) if weight is None else weight).cast("double")
    )
    partial_sums_df = map_batches(
        weighted_df, sum_outer_products, "cell long, value double"
    )
    cell_totals = partial_sums_df.groupBy("cell").sum("value").toArrow()
    sums = np.zeros((augmented_width, augmented_width))
    sums.flat[cell_totals[0].to_numpy()] = cell_totals[1].to_numpy()
    return Moments(sums[0, 0], sums[0, 1:], sums[1:, 1:])
