"""Global quantiles without gathering the values in one task.

``exact_quantiles`` follows the inverse-CDF definition: the q-quantile is the
smallest value v such that at least q*n of the n values are <= v.  The values are
first counted per distinct value (a partial aggregation), the distinct values are
cut into ranges by an approximate pass (each value finds its range by binary
search), and only the one or two ranges that hold the target ranks are scanned
in order.  Only range totals are collected to Spark's driver.

``approx_quantiles`` is Spark's mergeable Greenwald-Khanna summary with a stated
relative rank error.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _rank_target(q: float, n: int) -> int:
    """ceil(q * n) computed exactly on the decimal value of q, at least 1."""
    return max(1, math.ceil(Fraction(str(q)) * n))


def exact_quantiles(df: DataFrame, column: str, probs: Sequence[float],
                    per_range: int = 50_000) -> tuple[list[float | None], int]:
    """Exact quantiles of the non-null values of ``column``; returns (values, n).

    The distinct values are cut into ranges of about ``per_range`` values, so the
    final ordered scan touches at most a few ranges of bounded size.
    """
    counts = (
        df.select(F.col(column).cast("double").alias("v"))
        .where(F.col("v").isNotNull())
        .groupBy("v")
        .agg(F.count(F.lit(1)).alias("c"))
    ).persist()
    try:
        stats = counts.agg(F.sum("c").alias("n"), F.count(F.lit(1)).alias("d")).first()
        n, ranges = int(stats["n"] or 0), 2 + int(stats["d"]) // per_range
        if n == 0:
            return [None for _ in probs], 0
        cuts = counts.agg(F.percentile_approx("v", [i / ranges for i in range(1, ranges)], 4 * ranges)).first()[0]
        splits = [-math.inf] + sorted(set(float(c) for c in cuts)) + [math.inf]
        ranged = Bucketizer(splits=splits, inputCol="v", outputCol="r").transform(counts)
        totals = sorted((int(r["r"]), int(r["t"])) for r in ranged.groupBy("r").agg(F.sum("c").alias("t")).collect())
        before, acc = {}, 0
        for r, t in totals:
            before[r] = acc
            acc += t
        where = []
        for k in (_rank_target(q, n) for q in probs):
            where.append((k, next(r for r, t in totals if before[r] + t >= k)))
        wanted = sorted({r for _, r in where})
        scan = ranged.where(F.col("r").isin(wanted)).withColumn(
            "cum", F.sum("c").over(Window.partitionBy("r").orderBy("v").rowsBetween(Window.unboundedPreceding, 0))
        )
        offset = F.create_map(*[x for r in wanted for x in (F.lit(float(r)), F.lit(before[r]))])[F.col("r")]
        picks = scan.withColumn("off", offset)
        conds = [F.min(F.when((F.col("r") == r) & (F.col("cum") + F.col("off") >= k), F.col("v"))).alias(f"q{i}")
                 for i, (k, r) in enumerate(where)]
        row = picks.agg(*conds).first()
        return [row[f"q{i}"] for i in range(len(probs))], n
    finally:
        counts.unpersist()


def approx_quantiles(df: DataFrame, column: str, probs: Sequence[float], relative_error: float = 0.1) -> tuple[list[float | None], int]:
    """Quantiles with rank error at most ``relative_error * n``; returns (values, n)."""
    accuracy = max(1, int(round(4.0 / relative_error)))  # well inside the promised error
    vals = df.select(F.col(column).cast("double").alias("v")).where(F.col("v").isNotNull())
    row = vals.agg(F.percentile_approx("v", list(probs), accuracy).alias("qs"), F.count(F.lit(1)).alias("n")).first()
    n = int(row["n"])
    if n == 0:
        return [None for _ in probs], 0
    return [float(x) for x in row["qs"]], n
