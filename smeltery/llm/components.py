"""Connected components by alternating large-star and small-star (Kiveris et al., 2014)."""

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
    when,
)

from smeltery.llm.runtime import store
from smeltery.operators.joins import lookup_join


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component``, identified by the smallest node id in it.

    The smallest node of each component is omitted. ``input_edges`` has two columns of node ids;
    self-loops and edges with a null endpoint are ignored. Adjacency lists are never collected:
    each step is a partial aggregation and a join that Spark can split, so components can be of any
    size. The number of iterations is polylogarithmic in the component size.
    """
    edges = store(
        input_edges.select(
            greatest(*input_edges.columns).alias("high"),
            least(*input_edges.columns).alias("low"),
        )
        .filter("high != low")
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = store(_small_star(_large_star(edges)))
    return edges.toDF("node", "component")


def _min_neighbours(edges: DataFrame, node_column: str) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low")).toDF(node_column, "least")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return lookup_join(edges, _min_neighbours(edges, "low"), "low").select(
        "high", coalesce("least", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    source_node = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return (
        lookup_join(edges, _min_neighbours(edges, "high"), "high", "inner")
        .select(source_node.alias("high"), col("least").alias("low"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.select(posexplode(array("low", "high")).alias("is_high", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("n")
    )
    return degrees.filter("is_high = 1 AND n > 1").count() == 0
