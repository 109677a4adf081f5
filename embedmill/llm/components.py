"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from embedmill.llm.shuffles import compact_checkpoint, lookup


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Reduce a (`left`, `right`) edge list to one star per connected component, with the same columns.

    In the result, `right` is the component's minimum id, and every other id in the component appears as
    `left` in exactly one row. The number of iterations is logarithmic even for a long chain.
    """
    edges = compact_checkpoint(_canonicalize_edges(raw_edges))
    while not _is_star_forest(edges):
        edges = compact_checkpoint(_small_star(compact_checkpoint(_large_star(edges))))
    return edges


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    endpoints = [
        F.greatest("left", "right").alias("left"),
        F.least("left", "right").alias("right"),
    ]
    return edges.filter(F.col("left") != F.col("right")).select(endpoints).distinct()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("left").agg(F.min("right").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each vertex's larger neighbours to the minimum id among the vertex and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("left", "right")
    joined_df = lookup(edges, min_neighbours, "right", salt="left", how="left")
    return joined_df.select("left", F.coalesce("lowest", "right").alias("right"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each vertex and its smaller neighbours to the minimum id among them."""
    joined_df = lookup(edges, _min_neighbours(edges), "left", salt="right")
    new_left = F.when(F.col("right") == F.col("lowest"), F.col("left")).otherwise(
        F.col("right")
    )
    return joined_df.select(
        new_left.alias("left"), F.col("lowest").alias("right")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every vertex with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("right", "left")).alias("is_upper", "id")
    )
    degrees = endpoints.groupBy("id").agg(
        F.max("is_upper").alias("is_upper"), F.count("*").alias("degree")
    )
    return degrees.filter((F.col("is_upper") == 1) & (F.col("degree") > 1)).count() == 0
