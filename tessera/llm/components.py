"""Connected components of a large undirected graph, by alternating star contractions.

Each round turns every neighbourhood into a star around its smallest member, first over the larger and then
over the smaller neighbours.  The number of edges never grows and the graph ends as one star for each
component after a number of rounds that is logarithmic in its size.  All state is in tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.batches import written


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """One contraction of ``u, v`` edges with ``u > v``."""
    if larger:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    else:
        both = edges
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    joined = both.join(least, "u")
    if larger:
        return joined.where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
            least.where("m < u").select("u", F.col("m").alias("v"))).distinct()
    return joined.where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v")).unionByName(
        least.where("m < u").select("u", F.col("m").alias("v"))).distinct()


def connected_components(edges: DataFrame, folder: str) -> DataFrame:
    """``node, component`` for every node of the edges ``a, b`` (bigint); a component is named after its
    smallest node.  ``folder`` takes the table of each round."""
    current = written(edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                      .where("u != v").distinct(), f"{folder}/edges-0")
    turn = 0
    while True:
        summary = current.agg(F.count("u").alias("n"), F.count_distinct("u").alias("leaves"),
                              F.bit_xor(F.xxhash64("u", "v")).alias("state")).first()
        if turn and summary == previous:
            return current.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                current.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
        previous = summary
        turn += 1
        current = written(_stars(_stars(current, larger=True), larger=False), f"{folder}/edges-{turn}")
