"""Per-station time-series features that stay parallel when one station is hot.

A window partitioned by station alone would put every reading of the busiest
station into one task.  Instead each reading is placed in its station's time
bucket (one day by default) and copied into the following buckets that its
look-back span reaches, so a range frame of ``[t - span, t]`` is complete inside
the ``(station, bucket)`` partition.  The previous reading of the first row in a
bucket can lie further back than the span; it is taken from the last reading of
the nearest earlier bucket, found on a table with one row per station and bucket.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _micros(d: timedelta) -> int:
    return int(d.total_seconds() * 1_000_000)


def station_series(
    df: DataFrame,
    key: str = "station_id",
    time: str = "reading_datetime",
    tie: str = "reading_id",
    value: str = "water_level",
    span: timedelta = timedelta(hours=3),
    bucket: timedelta = timedelta(days=1),
    with_std: bool = False,
    with_change: bool = False,
    with_count: bool = False,
    include_current: bool = True,
) -> DataFrame:
    """Add rolling statistics of ``value`` over ``[t - span, t]`` per ``key``.

    Adds ``rolling_avg`` (mean of non-null values in the frame), optionally
    ``rolling_std`` (sample deviation, null below two values) and
    ``level_change`` (value minus the previous row's value, rows ordered by
    ``time`` then ``tie``; null on the first row or when either value is null)
    and ``rolling_count`` (non-null values in the frame).  With
    ``include_current=False`` the frame is ``[t - span, t)``: rows at the same
    time are left out.  Rows with a null ``time`` must be removed beforehand.
    """
    span_us, bucket_us = _micros(span), _micros(bucket)
    cols = df.columns
    us = F.unix_micros(F.col(time))
    staged = df.withColumn("_us", us).withColumn("_home", F.floor(F.col("_us") / F.lit(bucket_us)))
    copies = staged.withColumn(
        "_b", F.explode(F.sequence(F.col("_home"), F.floor((F.col("_us") + F.lit(span_us)) / F.lit(bucket_us))))
    )
    part = Window.partitionBy(key, "_b")
    frame = part.orderBy("_us").rangeBetween(-span_us, 0 if include_current else -1)
    feats = [F.avg(value).over(frame).alias("rolling_avg")]
    if with_std:
        feats.append(F.stddev_samp(value).over(frame).alias("rolling_std"))
    if with_count:
        feats.append(F.count(value).over(frame).alias("rolling_count"))
    if with_change:
        feats.append(F.lag(F.struct(F.col(value).alias("v")), 1).over(part.orderBy("_us", tie)).alias("_prev"))
    out = copies.select(*cols, "_b", "_home", *feats).where(F.col("_b") == F.col("_home"))
    if not with_change:
        return out.drop("_b", "_home")

    last = staged.groupBy(key, "_home").agg(F.max(F.struct("_us", tie, F.col(value).alias("v"))).alias("_last"))
    before = last.select(
        key,
        F.col("_home").alias("_b"),
        F.lag("_last", 1).over(Window.partitionBy(key).orderBy("_home")).alias("_fallback"),
    )
    joined = out.join(before, [key, "_b"], "left")
    prev_value = F.when(F.col("_prev").isNotNull(), F.col("_prev.v")).otherwise(F.col("_fallback.v"))
    return joined.select(
        *cols, *[f for f in ("rolling_avg", "rolling_std", "rolling_count") if f in out.columns],
        (F.col(value) - prev_value).alias("level_change"),
    )
