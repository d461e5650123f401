"""Connected components by alternating large-star and small-star steps (Kiveris et al., SoCC 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from facetwise.operators.joins import repartition_for_skew_join
from facetwise.sources.workspace import checkpoint


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, the minimum id in its component. Roots are omitted.

    Adjacency lists are never collected. Every step is an aggregation and a join, so adaptive query
    execution can split the skewed partitions caused by high-degree nodes.
    """
    id_cols = edge_list.columns
    edges = edge_list.select(
        F.greatest(*id_cols).alias("node"), F.least(*id_cols).alias("root")
    )
    edges = checkpoint(edges.filter(F.col("node") != F.col("root")).distinct())
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(_large_star(edges)))
    return edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return repartition_for_skew_join(
        edges.groupBy("node").agg(F.min("root").alias("lowest"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace the smaller endpoint of each edge with its own minimum neighbour, if that is smaller still."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    return edges.join(min_neighbours, "root", "left").select(
        "node", F.coalesce("lowest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    new_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = edges.join(_min_neighbours(edges), "node")
    return joined.select(
        new_node.alias("node"), F.col("lowest").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("is_upper", "id")
    )
    degrees = endpoints.groupBy("id").agg(
        F.max("is_upper").alias("has_lower"), F.count("*").alias("degree")
    )
    return (
        degrees.filter((F.col("has_lower") == 1) & (F.col("degree") > 1)).count() == 0
    )
