"""Connected components of a graph too large for one machine.

Alternating large-star and small-star: each step hangs every node below the smallest neighbour it
knows of, until the graph consists of stars around the smallest node of each component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casepanel.llm.tables import saved


def _hang(edges: DataFrame) -> DataFrame:
    """For edges (a, b): each b, and a itself, below the smallest of a and its neighbours."""
    least = edges.groupBy("a").agg(F.min("b").alias("least")).withColumn("least", F.least("a", "least"))
    return edges.join(least, "a")


def large_star(edges: DataFrame) -> DataFrame:
    """Every node's larger neighbours go below the smallest of the node and its neighbours."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    return _hang(both).where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def small_star(edges: DataFrame) -> DataFrame:
    """Every node and its smaller neighbours go below the smallest of them."""
    hung = _hang(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    pairs = hung.select(F.explode(F.array(F.struct(F.col("a"), F.col("least").alias("b")), F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("e"))
    return pairs.select("e.a", "e.b").where(F.col("a") != F.col("b")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """node and component, the smallest node that can be reached, of every node with an edge.

    ``edges`` has two columns a and b of one type, in any direction; loops and repeated edges change
    nothing. Each round writes its edges, so the plan stays short and a lost executor costs a read.
    """
    edges = saved(edges.select("a", "b").where(F.col("a") != F.col("b")), "edges")
    before = None
    while True:
        edges = saved(small_star(large_star(edges)), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            break
        before = now
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
