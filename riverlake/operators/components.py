"""Connected components of a graph that is given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """``node`` and ``component`` (the smallest node it reaches) for every node of ``links`` (columns ``a`` and ``b``).

    Each round ties the neighbours of a node to the smallest of them, first the larger ones, then the smaller ones, until
    every node is tied to its component alone; that takes about as many rounds as the logarithm of the
    number of nodes.  Rounds are written below ``folder``, so a lost executor costs one round at most.
    """
    spark = links.sparkSession
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to")).distinct()
    before = None
    for step in range(100):
        edges.write.parquet(f"{folder}/round-{step}")
        edges = spark.read.parquet(f"{folder}/round-{step}")
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.selectExpr("node", "to as component").union(edges.selectExpr("to", "to")).distinct()
        before = state
        both = edges.union(edges.select("to", "node"))
        least = both.groupBy("node").agg(F.min("to").alias("least"))
        larger = both.join(least, "node").where("to > node").select(F.col("to").alias("node"), F.least("node", "least").alias("to")).distinct()
        least = larger.groupBy("node").agg(F.min("to").alias("least"))
        smaller = larger.join(least, "node").select(F.explode(F.array("node", "to")).alias("node"), F.col("least").alias("to"))
        edges = smaller.where("node <> to").distinct()
    raise RuntimeError("components did not settle")
