"""Connected components using the large-star/small-star algorithm of Kiveris et al. (2014).

Edges are stored as ``(node, parent)``, where the parent is the smaller endpoint. The edge count never grows and
long paths shrink geometrically, so the number of iterations is roughly logarithmic in the longest path length.
"""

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

from marketlake.operators.joins import lookup
from marketlake.workspace import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``root``, the minimum node of its component.

    Root nodes do not get a row of their own.
    """
    src, dst = (col(name) for name in edges.columns)
    oriented = (
        edges.filter(src != dst)
        .select(greatest(src, dst), least(src, dst))
        .toDF("node", "parent")
    )
    edges = materialize(oriented.distinct(), "edges")
    while not _has_converged(edges):
        edges = materialize(_large_star(edges), "edges")
        edges = materialize(_small_star(edges), "edges")
    return edges.withColumnRenamed("parent", "root")


def shared_link_edges(links: DataFrame) -> DataFrame:
    """Connect each ``node`` sharing a ``link`` to that link's minimum node, which avoids generating all pairs."""
    link_stats = links.groupBy("link").agg(
        F.min("node").alias("least"), count("*").alias("holders")
    )
    return lookup(links, link_stats.filter(col("holders") > 1), "link").select(
        "node", "least"
    )


def _least_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's minimum parent, if it has one."""
    grandparents = _least_parents(edges).withColumnRenamed("node", "parent")
    return lookup(edges, grandparents, "parent", "left").select(
        "node", coalesce("least", "parent").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its minimum parent."""
    child = when(col("parent") == col("least"), col("node")).otherwise(col("parent"))
    new_edges = lookup(edges, _least_parents(edges), "node").select(
        child.alias("node"), col("least").alias("parent")
    )
    return new_edges.distinct()


def _has_converged(edges: DataFrame) -> bool:
    """Check whether every child has exactly one edge, which must then point to its component's root."""
    endpoints = edges.select(
        posexplode(array("parent", "node")).alias("is_child", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("is_child").alias("is_child"), count("*").alias("edges")
    )
    return degrees.filter((col("is_child") == 1) & (col("edges") > 1)).isEmpty()
