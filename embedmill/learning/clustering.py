"""Cluster vectors with k-means."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from embedmill.arrays import to_struct_array, to_matrix
from embedmill.functions.vectors import is_finite
from embedmill.operators.pooling import compute_centroids
from embedmill.tasks import arrow_column

# k-means|| alone can leave clusters stuck on outliers, so random initialization is tried as well.
INIT_MODES = ("k-means||", "random")


def cluster(
    df: DataFrame,
    vector_col: str,
    width: int,
    k: int,
    max_iterations: int = 20,
    seed: int = 0,
    init_modes: Sequence[str] = INIT_MODES,
) -> DataFrame:
    """Run k-means on the rows with a finite vector and return them with `cluster_id` and `sq_distance`.

    One model per entry in `init_modes` is fitted to all valid rows, and the lowest-cost one is kept. Distances
    are to the mean of each cluster's final members, because the model's own centres lag one iteration behind.
    """
    valid_df = df.filter(is_finite(vector_col, width))
    features_df = valid_df.select(array_to_vector(F.col(vector_col)).alias("features"))
    if valid_df.isEmpty():
        return valid_df.withColumns({"cluster_id": F.lit(0), "sq_distance": F.lit(0.0)})
    # The default block solver fails on a partition that holds only a few rows.
    k_means = KMeans(k=k, maxIter=max_iterations, seed=seed, solver="row")
    models = [
        k_means.setInitMode(init_mode).fit(features_df) for init_mode in init_modes
    ]
    centres = np.array(
        min(models, key=lambda model: model.summary.trainingCost).clusterCenters()
    )

    assigned_df = valid_df.withColumn(
        "cluster_id", _assign_cluster(vector_col, centres, centres)["cluster_id"]
    )
    centroids = compute_centroids(
        assigned_df, "cluster_id", vector_col, width
    ).toArrow()
    means = centres.copy()
    means[centroids["cluster_id"].to_numpy()] = to_matrix(centroids["centroid"], width)
    clustered_df = valid_df.withColumn(
        "_place", _assign_cluster(vector_col, centres, means)
    )
    return clustered_df.select(*df.columns, "_place.*")


def _assign_cluster(vector_col: str, centres: np.ndarray, means: np.ndarray) -> Column:
    """Return the `cluster_id` of the nearest centre and the `sq_distance` to that cluster's entry in `means`."""

    def assign_batch(vectors: pa.Array) -> pa.Array:
        points = to_matrix(vectors, centres.shape[1])
        nearest = (np.vecdot(centres, centres) - 2 * points @ centres.T).argmin(axis=1)
        residuals = points - means[nearest]
        return to_struct_array(
            cluster_id=nearest.astype(np.int32),
            sq_distance=np.vecdot(residuals, residuals),
        )

    return arrow_column(assign_batch, "cluster_id int, sq_distance double", vector_col)
