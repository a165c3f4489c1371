"""Connected components of links, by alternating star contractions.

Every step is a pair of joins on the graph's edges; nothing but a count and a
checksum comes to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortkit.llm.storage import stored


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Per linked node its component: rows (node, component), the component being its smallest node.

    Nodes without links have no row. Null ends and links of a node with itself are ignored.
    """
    edges = (links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("component"))
             .where((F.col("node") > F.col("component")) & F.col(a).isNotNull() & F.col(b).isNotNull())
             .distinct())
    seen = None
    while True:
        edges = stored(_small_star(_large_star(edges)), "components")
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "component"))).first()
        if tuple(state) == seen:
            break
        seen = tuple(state)
    roots = edges.select(F.col("component").alias("node"), "component").distinct()
    return edges.unionByName(roots)


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of its neighbourhood."""
    both = edges.unionByName(edges.select(F.col("component").alias("node"), F.col("node").alias("component")))
    least = both.groupBy("node").agg(F.min("component").alias("least"))
    return (both.join(least, "node").where(F.col("component") > F.col("node"))
            .select(F.col("component").alias("node"), F.least("least", "node").alias("component")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("node").agg(F.min("component").alias("least"))
    moved = (edges.join(least, "node").where(F.col("component") > F.col("least"))
             .select(F.col("component").alias("node"), F.col("least").alias("component")))
    return moved.unionByName(least.withColumnRenamed("least", "component")).distinct()
