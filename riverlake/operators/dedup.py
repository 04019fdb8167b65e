"""Keep one row per key.

``latest_per_key`` is a grouped ``max`` over a struct whose leading fields are the
ordering keys, so Spark pre-aggregates on the map side before the shuffle: a key
repeated millions of times (resent history, redelivered records) reaches the
reducer as one row per map partition, and no key is ever gathered whole.
Struct ordering puts null below every value, which is "null lowest".
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``keys``: the row greatest under ``order`` (descending, null lowest).

    Remaining columns break ties in column order, so the result is deterministic.
    """
    others = [c for c in df.columns if c not in keys]
    packed = F.struct(*[o.alias(f"_k{i}") for i, o in enumerate(order)], *[F.col(c) for c in others])
    best = df.groupBy(*keys).agg(F.max(packed).alias("_best"))
    return best.select(*keys, *[F.col(f"_best.{c}").alias(c) for c in others])


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per ``keys``: the first under an arbitrary sort ``order``.

    For tables of bounded size per key (the station and area registers hold a
    few fetches per key), a ranking window is the clearest way to mix ascending
    and descending keys.  All columns are appended as final tie-breakers.
    """
    w = Window.partitionBy(*keys).orderBy(*order, *[F.col(c).asc_nulls_last() for c in df.columns if c not in keys])
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")
