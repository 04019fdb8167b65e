"""Figures kept up to date from summaries: risk thresholds per fetch date, and stations that report per day.

A new delivery adds to the summaries of what it touches.  Answers come from the summaries alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverlake.functions import parse_iso_time, station_from_measure
from riverlake.operators.dedup import latest_per_key
from riverlake.operators.serving import HISTORICAL_FEED
from riverlake.plans.context import HIGH_QUANTILE, MEDIUM_QUANTILE, FeedTables
from riverlake.session import run_folder
from riverlake.sources.tables import table_exists

# ---- thresholds ----

SAMPLE = 16_384  # a date's thresholds come from this many values at least, or from all
FINEST = 30
CHANGES = "id string, value double, old double, day string, date string, level int, batch string"


def add_readings(readings: DataFrame, table: str) -> None:
    """Add fetch dates of historical readings (``id``, ``date_time``, ``measure``, ``value``, ``date``) to the value changes.

    A change says that from a date on an id has another value than before, or none.  Ids are spread by their
    hash over levels: level k and above hold one id in 2^k, a fair sample of any size.  Earlier values are looked
    up among ids of the same measuring days only.  Dates must not lie before those added earlier; a date added again
    is replaced.
    """
    spark = readings.sparkSession
    first = readings.agg(F.min("date")).first()[0]
    if first is None:
        return
    chosen = readings.groupBy("id", "date").agg(F.max(F.struct("value", "date_time", "measure")).alias("r")).select(
        "id", "date", F.when(parse_iso_time("r.date_time").isNotNull(), F.col("r.value")).alias("value"))
    day = F.substring(F.substring_index("id", "/", -1), -20, 10)  # measuring day, if the id ends in a time; any text will do
    rows = chosen.withColumn("day", day)
    if table_exists(spark, table):
        days = rows.agg(F.min("day"), F.max("day")).first()
        earlier = spark.read.schema(CHANGES).parquet(table).where(
            (F.col("day") >= days[0]) & (F.col("day") <= days[1]) & (F.col("date") < first))
        rows = rows.unionByName(latest_per_key(earlier.select("id", "date", "value", "day"), ["id"], [F.col("date")]))
    rows = rows.withColumn("old", F.lag("value").over(Window.partitionBy("id").orderBy("date")))
    zeros = F.length(F.regexp_extract(F.bin(F.xxhash64("id")), "0*$", 0))
    changed = rows.where((F.col("date") >= first) & ~F.col("value").eqNullSafe(F.col("old"))).withColumn(
        "level", F.least(zeros, F.lit(FINEST)))
    changed.hint("rebalance", "level").sortWithinPartitions("level", "day").write.mode("overwrite").partitionBy("level").parquet(
        f"{table}/batch={first}")


def threshold_history(spark: SparkSession, table: str, dates: DataFrame) -> DataFrame:
    """The number of values and the HIGH and MEDIUM thresholds as of each of ``dates``.

    Thresholds are quantiles of a sample that halves whenever twice ``SAMPLE`` values are there,
    so a date costs the same however long the history is; up to that size they are exact.
    """
    changes = spark.read.schema(CHANGES).parquet(table)
    growth = changes.groupBy("date").agg((F.count("value") - F.count("old")).alias("added"))
    sizes = dates.select("date").distinct().join(growth, "date", "left").select(
        "date", F.coalesce(F.sum("added").over(Window.orderBy("date")), F.lit(0)).alias("n_values"))  # one row per fetch date
    level = F.greatest(F.lit(0), F.floor(F.log2(F.col("n_values") / SAMPLE))).cast("int")
    wanted = sizes.withColumn("least", F.when(F.col("n_values") > 0, level).otherwise(0)).select(
        F.col("date").alias("as_of"), F.explode(F.sequence("least", F.lit(FINEST))).alias("level"))
    until = F.lead("date").over(Window.partitionBy("id").orderBy("date"))
    values = changes.select("id", "value", "date", "level").withColumn("until", until).where("value is not null")
    held = values.join(F.broadcast(wanted), "level").where("date <= as_of and (until is null or as_of < until)")
    quantile = lambda q: F.expr(f"percentile_disc({q}) within group (order by value)")
    found = held.groupBy("as_of").agg(quantile(HIGH_QUANTILE).alias("high"), quantile(MEDIUM_QUANTILE).alias("medium"))
    return sizes.join(found, sizes["date"] == found["as_of"], "left").select("date", "high", "medium", "n_values")


def run_risk_threshold_history(spark: SparkSession, root: str) -> DataFrame:
    """Add the history up to the last fetch date but one, then the last date on top of it."""
    t = FeedTables(spark, root)
    readings = t.raw("reading_items").where(F.col("feed") == HISTORICAL_FEED)
    table = run_folder(t.spark, "level-changes")
    last = readings.agg(F.max("date")).first()[0]
    if last is None:
        return t.spark.createDataFrame([], "date string, high double, medium double, n_values bigint")
    add_readings(readings.where(F.col("date") < last), table)
    add_readings(readings.where(F.col("date") == last), table)
    return threshold_history(t.spark, table, readings)


# ---- stations that report ----

SKETCH_BITS = 14  # exact up to 16,384 stations, then within 5 % at more than six standard errors
DAYS = "day date, stations binary, batch string"


def add_station_days(readings: DataFrame, table: str, batch: str) -> None:
    """Add a summary of the stations in a batch of readings for every UTC day they were measured on.

    Late readings add to the summaries of their own days.  Adding a batch again replaces it.
    """
    timed = readings.select(station_from_measure("measure").alias("station_id"), F.to_date(parse_iso_time("date_time")).alias("day"))
    timed.where(F.col("day").isNotNull()).groupBy("day").agg(
        F.theta_sketch_agg("station_id", SKETCH_BITS).alias("stations")).write.mode("overwrite").parquet(f"{table}/batch={batch}")


def station_trend(spark: SparkSession, table: str) -> DataFrame:
    """Stations that reported on each day, in the 7 days and in the 30 days that end with it.

    Days are handled in blocks of 30, each with a copy of the block before.
    """
    days = spark.read.schema(DAYS).parquet(table).groupBy("day").agg(F.theta_union_agg("stations", SKETCH_BITS).alias("stations"))
    number = F.unix_date("day")
    blocks = days.select("day", "stations", number.alias("n"), F.floor(number / 30).alias("home")).withColumn(
        "block", F.explode(F.array(F.col("home"), F.col("home") + 1)))
    order = Window.partitionBy("block").orderBy("n")
    span = lambda length: F.theta_sketch_estimate(F.theta_union_agg("stations", SKETCH_BITS).over(order.rangeBetween(1 - length, 0)))
    return blocks.select("day", "home", "block", F.theta_sketch_estimate("stations").alias("stations_1d"), span(7).alias("stations_7d"),
                         span(30).alias("stations_30d")).where("block = home").drop("home", "block")


def run_active_station_trend(spark: SparkSession, root: str) -> DataFrame:
    """Add both feeds as two batches, then report from the summaries."""
    t = FeedTables(spark, root)
    readings, table = t.raw("reading_items"), run_folder(t.spark, "station-days")
    for feed in ("historical-readings", "water-levels"):
        add_station_days(readings.where(F.col("feed") == feed), table, feed)
    return station_trend(t.spark, table)
