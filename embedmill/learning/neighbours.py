"""Approximate k-nearest-neighbour graph construction that shuffles a fixed number of copies of each row.

A *search* pass assigns each row to the block of its nearest k-means centroid and groups nearby blocks into
regions. Each row probes a fixed number of regions, scanning the nearest blocks in each. The region size and the
number of blocks scanned are tuned up front on the exact neighbours of a small sample, so one pass should suffice.
If recall on a held-out sample misses the target, further searches alternate with a *refinement* pass, which
compares each row's neighbours pairwise (NN-Descent, Dong et al. 2011).
"""

import math
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from embedmill.arrays import normalize_rows, to_matrix
from embedmill.cluster import (
    broadcast_if_small,
    checkpoint,
    checkpoint_with_metrics,
    estimate_task_count,
)
from embedmill.functions.vectors import is_finite, is_zero
from embedmill.learning.cells import (
    HIT_LISTS_SCHEMA,
    HITS_SCHEMA,
    ROUTE_SCHEMA,
    best_hits,
    local_join,
    plan_probes,
    search_cell,
)
from embedmill.learning.routes import Routes, fit_centres, nearest_centres
from embedmill.learning.search import top_matches
from embedmill.tasks import Batches, arrow_column, map_batches

# A hit counts as correct if its similarity is at most this far below the lowest in the exact top k.
_TIE_TOLERANCE = 1e-6
# Size of the k-means training sample: rows per centroid, and an approximate cap on total vector components.
_SAMPLE_ROWS_PER_BLOCK = 32
_SAMPLE_COMPONENTS = 1 << 23
# Blocks larger than this multiple of `block_rows` are split into partitions for probe planning.
_BLOCKS_PER_PART = 4
# Approximate cap on vector components per task, applied separately to indexed rows and query rows.
_TILE_COMPONENTS = 1 << 24


def approximate_neighbours(
    df: DataFrame,
    id_col: str,
    vector_col: str,
    width: int,
    k: int = 10,
    recall: float = 0.95,
    block_rows: int = 1024,
    probes: int = 12,
    check_rows: int = 500,
) -> DataFrame:
    """Find `k` approximate neighbours for each row with a finite, non-zero vector, ranked by exact cosine similarity.

    Returns the id, `hit_rank`, `neighbour_id` and `cosine`, excluding self-matches. Ids must be unique integers.
    Every row is indexed, in blocks of about `block_rows` rows. Centroids are fitted on a sample capped at about
    8 million components; blocks grow once that cap is reached. Each row probes `max(probes, k + 1)` regions,
    regardless of the total number of regions. Passes repeat until recall@k reaches `recall`. Recall is measured
    on `check_rows` rows, and the search is tuned on a separate sample of the same size. Exact search runs on both
    samples solely to provide ground truth; 500 rows estimate recall to within about half a percent.
    """
    if block_rows < 2 or not 0 < recall < 1:
        raise ValueError("block_rows must be at least 2, and recall between 0 and 1.")
    valid_df = df.filter(is_finite(vector_col, width) & ~is_zero(vector_col))
    points = valid_df.select(
        F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")
    )
    points = checkpoint(points.withColumn("digest", F.xxhash64("vector")))
    # Ties are broken by smallest id, so only the first k + 1 duplicates of a vector can appear as neighbours.
    duplicate_rank = F.row_number().over(Window.partitionBy("digest").orderBy("id"))
    ranked = points.withColumn("copy", duplicate_rank).filter(F.col("copy") <= k + 1)
    candidates, metrics = checkpoint_with_metrics(
        ranked, copied=F.count_if(F.col("copy") == k + 1)
    )

    search_points = candidates.select("id", "vector")
    builder = _KnnGraphBuilder(
        search_points,
        metrics["count"],
        width,
        k,
        block_rows,
        max(probes, k + 1),
        recall,
        check_rows,
    )
    hits = builder.converge().unionByName(
        _hits_for_duplicates(points, candidates, metrics["copied"], k)
    )
    non_self_hits = F.filter(
        F.arrays_zip("ids", "cosines"), lambda hit: hit["ids"] != F.col("id")
    )
    return hits.select("id", F.posexplode(F.slice(non_self_hits, 1, k))).select(
        F.col("id").alias(id_col),
        (F.col("pos") + 1).alias("hit_rank"),
        F.col("col.ids").alias("neighbour_id"),
        F.col("col.cosines").alias("cosine"),
    )


def _hits_for_duplicates(
    points: DataFrame, candidates: DataFrame, n_duplicate_groups: int, k: int
) -> DataFrame:
    """Use a vector's first `k + 1` occurrences as the hits for its remaining duplicates, avoiding a search."""
    first_ids = candidates.groupBy("digest").agg(
        F.sort_array(F.collect_list("id")).alias("ids")
    )
    first_ids = broadcast_if_small(
        first_ids.filter(F.size("ids") > k),
        n_duplicate_groups,
        8 * (k + 3) * n_duplicate_groups,
    )
    duplicates = points.join(first_ids, "digest").filter(F.col("id") > F.col("ids")[k])
    return duplicates.select(
        "id", "ids", F.array_repeat(F.lit(1.0), k + 1).alias("cosines")
    )


@dataclass(frozen=True)
class _KnnGraphBuilder:
    """Builds a k-NN graph over `points` (columns `id` and `vector`). A row's hits include the row itself."""

    points: DataFrame
    n_points: int
    width: int
    k: int
    block_rows: int
    probes: int
    recall: float
    check_rows: int

    @property
    def n_kept(self) -> int:
        """Number of hits retained per row. Exceeds `k` because extra candidates help refinement find closer ones."""
        return 2 * self.k + 1

    @cached_property
    def truth(self) -> DataFrame:
        """Ground-truth hits for sampled rows, with their `vector`. Rows flagged `is_checked` are held out from tuning."""
        sample = (
            self.points.orderBy(F.xxhash64("id")).limit(2 * self.check_rows).toArrow()
        )
        sample = sample.append_column(
            "is_checked", pa.array(np.arange(len(sample)) % 2 == 0)
        )
        sample = self.points.sparkSession.createDataFrame(sample)
        exact_matches = top_matches(
            self.points, sample.select("id", "vector"), self.width, self.k + 1
        )
        return checkpoint(
            exact_matches.withColumnRenamed("query_id", "id").join(
                F.broadcast(sample), "id"
            )
        )

    def converge(self) -> DataFrame:
        hits = self.keep_best(self.search(seed=0), self.n_kept)
        if self.n_points <= self.block_rows:
            return hits
        thresholds = (
            self.truth.filter("is_checked")
            .groupBy("id")
            .agg(F.min("cosine").alias("floor"))
        )
        thresholds = broadcast_if_small(thresholds, self.check_rows)
        n_misses = F.size(
            F.filter(
                F.slice("cosines", 1, self.k + 1),
                lambda cosine: cosine < F.col("floor") - _TIE_TOLERANCE,
            )
        )
        for iteration in count(1):
            [(mean_misses,)] = (
                hits.join(thresholds, "id").agg(F.avg(n_misses)).collect()
            )
            if mean_misses <= (1 - self.recall) * self.k:
                return hits
            new_hits = (
                self.refine(hits) if iteration % 2 else self.search(seed=iteration)
            )
            hits = self.keep_best(hits.unionByName(new_hits), self.n_kept)

    def search(self, seed: int) -> DataFrame:
        """Assign each row to a block, then plan and execute its probes."""
        spark = self.points.sparkSession
        width = self.width
        n_hits = self.k + 1
        centroids = spark.sparkContext.broadcast(self.fit(seed))

        def assign_blocks(vectors: pa.Array) -> pa.Array:
            return pa.array(
                nearest_centres(
                    normalize_rows(to_matrix(vectors, width)), centroids.value
                )
            )

        assigned = checkpoint(
            self.points.withColumn(
                "block", arrow_column(assign_blocks, "int", "vector")
            )
        )
        n_partitions = F.ceil(
            F.count("*") / (_BLOCKS_PER_PART * self.block_rows)
        ).alias("parts")
        partition_counts = (
            assigned.groupBy("block").agg(n_partitions).toArrow().sort_by("block")
        )
        routes = Routes.by_block(
            centroids.value, partition_counts["block"].to_numpy(), self.probes
        )
        routes = spark.sparkContext.broadcast(
            self.tune(routes, assigned)
            if len(partition_counts) > self.probes
            else routes
        )

        def plan_partition_probes(partition: pa.Table) -> pa.Table:
            return plan_probes(
                partition.select(["id", "vector", "block"]), width, n_hits, routes.value
            )

        salted = assigned.join(
            F.broadcast(spark.createDataFrame(partition_counts)), "block"
        ).withColumn("part", _hash_partition_id("parts"))
        salted = salted.repartition(
            estimate_task_count(spark, self.n_points), "block", "part"
        ).groupBy("block", "part")
        routed = checkpoint(
            salted.applyInArrow(
                plan_partition_probes,
                f"{assigned.schema.toNullable().toDDL()}, {ROUTE_SCHEMA}",
            )
        )
        return self.visit(routed, centroids)

    def fit(self, seed: int) -> np.ndarray:
        """Fit one k-means centroid per block on a sample of the points."""
        max_blocks = _SAMPLE_COMPONENTS // (_SAMPLE_ROWS_PER_BLOCK * self.width)
        n_blocks = min(math.ceil(self.n_points / self.block_rows), max_blocks)
        if n_blocks <= 1:
            return np.zeros((1, self.width), np.float32)
        sample_key = F.shiftrightunsigned(F.xxhash64("id", F.lit(seed)), 1) / 2.0**63
        sample = self.points.filter(
            sample_key <= _SAMPLE_ROWS_PER_BLOCK * n_blocks / self.n_points
        )
        sample = (
            sample.select(sample_key.alias("draw"), "vector").toArrow().sort_by("draw")
        )
        return fit_centres(
            normalize_rows(to_matrix(sample["vector"], self.width)), n_blocks
        )

    def tune(self, routes: Routes, assigned: DataFrame) -> Routes:
        """Widen `routes` until the miss rate on the tuning sample is half of what `recall` allows."""
        tuning_matches = self.truth.filter(
            ~F.col("is_checked") & (F.col("id") != F.col("match_id"))
        )
        match_blocks = (
            assigned.select(F.col("id").alias("match_id"), "block")
            .join(F.broadcast(tuning_matches), "match_id")
            .toArrow()
        )
        _, first_indices, query_indices = np.unique(
            match_blocks["id"].to_numpy(), return_index=True, return_inverse=True
        )
        query_vectors = normalize_rows(
            to_matrix(match_blocks["vector"].take(first_indices), self.width)
        )
        return routes.widened(
            query_vectors,
            query_indices,
            match_blocks["block"].to_numpy(),
            (1 - self.recall) / 2,
        )

    def visit(self, routed: DataFrame, centroids: Broadcast) -> DataFrame:
        """Return each routed row's hits among the rows indexed in the regions it probes.

        Regions with too many indexed rows or queries are split into tiles to bound both inputs of each task.
        """
        queries = routed.select(
            "id",
            "vector",
            "block",
            "floor",
            "horizon",
            F.explode("visited").alias("region"),
        )
        indexed = routed.select("id", "vector", "block", F.col("home").alias("region"))
        n_partitions = F.ceil(F.count("*") * self.width / _TILE_COMPONENTS)
        grid_rows = queries.groupBy("region").agg(n_partitions.alias("rows"))
        grid_sizes, metrics = checkpoint_with_metrics(
            grid_rows.join(
                indexed.groupBy("region").agg(n_partitions.alias("columns")), "region"
            )
        )
        n_tasks = estimate_task_count(routed.sparkSession, self.n_points * self.probes)
        width = self.width
        n_hits = self.n_kept

        def group_by_tile(df: DataFrame, **coordinates: Column):
            tiled = df.join(
                broadcast_if_small(grid_sizes, metrics["count"]), "region"
            ).withColumns(coordinates)
            column_names = df.drop("region").columns
            # Re-alias the columns so Spark treats the two sides as distinct relations, avoiding self-join ambiguity.
            tiled = tiled.select(
                *column_names, F.xxhash64("region", "row", "column")
            ).toDF(*column_names, "tile")
            return tiled.repartition(n_tasks, "tile").groupBy("tile")

        def search_tile(query_table: pa.Table, index_table: pa.Table) -> pa.Table:
            return search_cell(query_table, index_table, width, n_hits, centroids.value)

        query_tiles = group_by_tile(
            queries,
            row=_hash_partition_id("rows"),
            column=_explode_partition_ids("columns"),
        )
        index_tiles = group_by_tile(
            indexed,
            row=_explode_partition_ids("rows"),
            column=_hash_partition_id("columns"),
        )
        return query_tiles.cogroup(index_tiles).applyInArrow(search_tile, HITS_SCHEMA)

    def refine(self, hits: DataFrame) -> DataFrame:
        """Find better hits with an NN-Descent local join over each row's closest forward and reverse neighbours."""
        edges = hits.select("id", F.inline(F.arrays_zip("ids", "cosines"))).toDF(
            "centre", "id", "cosine"
        )
        edges = edges.union(edges.select("id", "centre", "cosine")).distinct()
        similarity_rank = F.row_number().over(
            Window.partitionBy("centre").orderBy(F.desc("cosine"), "id")
        )
        top_edges = edges.withColumn("closeness", similarity_rank).filter(
            F.col("closeness") <= 2 * self.n_kept
        )
        threshold = F.coalesce(F.get("cosines", self.n_kept - 1), F.lit(-2.0)).alias(
            "floor"
        )
        vertices = self.points.join(hits.select("id", threshold), "id")
        neighbours = top_edges.select("centre", "id").join(checkpoint(vertices), "id")
        partitioned = neighbours.repartition(
            estimate_task_count(hits.sparkSession, self.n_points * self.n_kept),
            "centre",
        )
        neighbourhoods = partitioned.groupBy("centre").agg(
            F.collect_list(F.struct(vertices.columns)).alias("circle")
        )
        width = self.width

        def compare_neighbours(batches: Batches) -> Batches:
            for batch in batches:
                yield from local_join(batch["circle"], width)

        return map_batches(neighbourhoods, compare_neighbours, HITS_SCHEMA)

    def keep_best(self, hits: DataFrame, n_hits: int) -> DataFrame:
        """Merge hit lists into one row per id, keeping the top `n_hits`."""
        partitioned = hits.repartition(
            estimate_task_count(hits.sparkSession, self.n_points), "id"
        )
        grouped = partitioned.groupBy("id").agg(
            F.collect_list(F.struct("ids", "cosines")).alias("all")
        )
        top_hits = arrow_column(
            partial(best_hits, count=n_hits),
            HIT_LISTS_SCHEMA,
            F.flatten("all.ids"),
            F.flatten("all.cosines"),
        )
        return checkpoint(
            grouped.select("id", top_hits.alias("best")).select("id", "best.*")
        )


def _hash_partition_id(parts: str) -> Column:
    return F.pmod(F.hash("id"), F.col(parts))


def _explode_partition_ids(parts: str) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.col(parts) - 1))
