"""Compute connected components by alternating large-star and small-star steps.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). It
never increases the number of edges, and a chain of n nodes converges in about log n iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulpay.operators.joins import lookup_join
from haulpay.sources.datasets import IterationStager


def find_connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its connected component.

    ``input_edges`` has two columns, the endpoints of each edge. Roots and isolated nodes are
    omitted from the result.
    """
    endpoint_columns = input_edges.columns
    edges = input_edges.select(
        F.greatest(*endpoint_columns).alias("node"),
        F.least(*endpoint_columns).alias("root"),
    )
    stager = IterationStager()
    edges = stager.stage(edges.filter(F.col("node") != F.col("root")).distinct())
    while not _is_star_forest(edges):
        edges = stager.stage(_small_star(stager.stage(_large_star(edges))))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's smallest neighbour, if smaller."""
    min_neighbours = edges.groupBy(F.col("node").alias("root")).agg(
        F.min("root").alias("smallest")
    )
    joined_df = lookup_join(edges, min_neighbours, ["root"])
    return joined_df.select("node", F.coalesce("smallest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("smallest"))
    node = F.when(F.col("root") == F.col("smallest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined_df = lookup_join(edges, min_neighbours, ["node"])
    return joined_df.select(
        node.alias("node"), F.col("smallest").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has degree 1."""
    endpoints = edges.select(F.posexplode(F.array("node", "root")).alias("end", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.min("end").alias("end"), F.count("*").alias("degree")
    )
    return degrees.filter((F.col("end") == 0) & (F.col("degree") > 1)).isEmpty()
