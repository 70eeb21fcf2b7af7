"""Connected components using alternating large-star and small-star steps.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of iterations grows with
the logarithm of a component's size rather than with its diameter, and the edge count never increases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
)

from reeltide.operators.joins import lookup_join
from reeltide.runtime.scratch import Materializer, materialize


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the minimum of its lower endpoint and that endpoint's neighbours."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "smallest")
    joined = lookup_join(edges, min_neighbours, ["low"], "left", spread_by="high")
    return joined.select("high", coalesce("smallest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("smallest"))
    neighbours = lookup_join(
        edges, min_neighbours, ["high"], "inner", spread_by="low"
    ).select("low", "smallest")
    return (
        neighbours.filter(col("low") != col("smallest"))
        .union(min_neighbours)
        .toDF("high", "low")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node has either only incoming edges, or one outgoing edge and no others."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("points", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.sum("points").alias("outgoing"), count("*").alias("edges")
    )
    return degrees.filter((col("outgoing") > 0) & (col("edges") > 1)).isEmpty()


def connected_components(
    input_edges: DataFrame,
    src_col: str,
    dst_col: str,
    materializer: Materializer = materialize,
) -> DataFrame:
    """Return ``node, component`` for every node connected to another. A component's id is its smallest node.

    ``materializer`` writes out the edges after every step.
    """
    endpoint_cols = (src_col, dst_col)
    non_loop_edges = input_edges.filter(col(src_col) != col(dst_col))
    edges = materializer(
        non_loop_edges.select(
            greatest(*endpoint_cols).alias("high"), least(*endpoint_cols).alias("low")
        ),
        "edges",
    )
    while not _is_star_forest(edges):
        edges = materializer(
            _small_star(materializer(_large_star(edges), "edges")), "edges"
        )
    roots = edges.select("low").distinct().select("low", "low")
    return edges.union(roots).toDF("node", "component")
