"""Connected components by alternating large-star and small-star steps.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations is logarithmic in path length, and the edge count never grows. Each step is a per-node
minimum and a join, so a high-degree node's neighbours are never collected in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    inline,
    least,
    struct,
    when,
)

from tillpoints.operators.joins import lookup
from tillpoints.session import Materializer, materialize


def _edge(src_col: str, dst_col: str) -> Column:
    return struct(col(src_col).alias("node"), col(dst_col).alias("other"))


def _smallest_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("other").alias("smallest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's smallest neighbour, if smaller."""
    min_neighbours = _smallest_neighbours(edges).withColumnRenamed("node", "other")
    new_dst = coalesce("smallest", "other").alias("other")
    return lookup(edges, min_neighbours, ["other"]).select("node", new_dst)


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    new_src = when(col("other") == col("smallest"), col("node")).otherwise(col("other"))
    return (
        lookup(edges, _smallest_neighbours(edges), ["node"])
        .select(new_src.alias("node"), col("smallest").alias("other"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a smaller node has no other edge."""
    symmetric_edges = edges.select(
        inline(array(_edge("node", "other"), _edge("other", "node")))
    )
    is_unconverged = (F.min("other") < col("node")) & (count("*") > 1)
    return (
        symmetric_edges.groupBy("node")
        .agg(is_unconverged.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )


def find_component_roots(
    pairs: DataFrame, materializer: Materializer = materialize
) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the smallest node in its component.

    Roots and nodes that have only self-loops are omitted from the result.
    ``materializer`` persists the edges between iterations.
    """
    oriented = pairs.select(greatest(*pairs.columns), least(*pairs.columns)).toDF(
        "node", "other"
    )
    edges = materializer(oriented.filter(col("node") != col("other")).distinct())
    while not _is_star_forest(edges):
        edges = materializer(_small_star(_large_star(edges)))
    return edges.withColumnRenamed("other", "root")
