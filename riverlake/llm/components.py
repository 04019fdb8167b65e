"""Connected components: of pairs within one task, and of a whole table of pairs."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverlake.session import run_folder


def join_pairs(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge pairs of entries into ``root``, which names each entry's component by its lowest entry."""
    while len(a):
        ra, rb = root[a], root[b]
        apart = ra != rb
        a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
        np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
        while True:
            up = root[root]
            if (up == root).all():
                break
            root = up
    return root


def connected_components(pairs: DataFrame) -> DataFrame:
    """The component of every id in ``pairs`` (columns ``a`` and ``b``, long) as (``id``, ``component``).

    A component is named by its smallest id.  Each round links every id's larger
    neighbours, then its smaller ones, to the smallest id it knows; the rounds end when
    nothing changes, after about the logarithm of the longest chain.  Rounds are written
    to the shared folder, so a lost executor costs no earlier round.
    """
    spark = pairs.sparkSession
    folder = run_folder(spark, "components")

    def saved(links: DataFrame, k: int) -> tuple[DataFrame, tuple]:
        path = f"{folder}/{k}"
        links.distinct().write.parquet(path)
        links = spark.read.parquet(path)
        return links, tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    # From here on ``a`` is always the larger id.
    links = pairs.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links, state = saved(links, 0)
    k, before = 0, None
    while state != before and state[0]:
        k += 1
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where("a <> b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(
            F.greatest("b", "m").alias("a"), F.least("b", "m").alias("b")))).alias("l")).select("l.a", "l.b").where("a <> b")
        before = state
        links, state = saved(small, k)
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
        links.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
