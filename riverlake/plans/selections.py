"""Feed selections computed over the landed tables: latest readings, station lists
and station histories, as the poller requests them from the feed service."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverlake.functions import station_from_measure
from riverlake.operators.series import station_series
from riverlake.operators.serving import newest_per_measure, readings_per_id, typed_per_id
from riverlake.plans.context import FeedTables


def typed_readings(reading_items: DataFrame) -> DataFrame:
    """Readings of both feeds, one row per id, with station and parsed time."""
    return typed_per_id(readings_per_id(reading_items.drop("feed")))


def latest_readings(reading_items: DataFrame) -> DataFrame:
    """The newest reading of every measure across both feeds (ties: greatest id).

    Both steps are grouped maxima, so the busiest measure is reduced on the map
    side and never gathered into one task.
    """
    return newest_per_measure(readings_per_id(reading_items.drop("feed")))


STATION_LIST_COLUMNS = ["station_id", "station_name", "station_type", "river_name", "town", "latitude", "longitude"]


def stations_by_type(stations: DataFrame, station_type: str | None = None, limit: int = 500) -> DataFrame:
    """Up to ``limit`` stations in id order, optionally only one exact station type."""
    rows = stations if station_type is None else stations.where(F.col("station_type") == F.lit(station_type))
    return rows.orderBy(F.col("station_id").asc()).limit(limit).select(*STATION_LIST_COLUMNS)


def _readings_of(reading_items: DataFrame, station_ids: DataFrame) -> DataFrame:
    """Per-id readings whose station is in ``station_ids``.

    Reading ids carrying any row of those stations are found first, then every
    row of those ids is deduplicated, so the per-id choice sees all deliveries
    while only the wanted stations' rows are shuffled.
    """
    tagged = reading_items.withColumn("station_id", station_from_measure("measure"))
    ids = tagged.join(station_ids, "station_id", "left_semi").select("id").distinct()
    rows = reading_items.join(ids, "id", "left_semi")
    return typed_readings(rows).join(station_ids, "station_id", "left_semi")


def station_history(reading_items: DataFrame, station_id: str, end: date, days: int = 30) -> DataFrame:
    """One station's readings over the ``days`` calendar days ending at ``end``, newest first."""
    spark = reading_items.sparkSession
    wanted = spark.createDataFrame([(station_id,)], "station_id string")
    rows = _readings_of(reading_items, F.broadcast(wanted))
    day = F.to_date(F.col("reading_datetime"))
    return (
        rows.where(day.between(F.lit(end - timedelta(days=days)), F.lit(end)))
        .select("reading_id", "measure", "reading_datetime", "value")
        .orderBy(F.col("reading_datetime").desc(), F.col("reading_id").asc())
    )


def sample_station_history(stations: DataFrame, reading_items: DataFrame, end: date, n: int = 5, days: int = 30) -> DataFrame:
    """30-day histories of the first ``n`` SingleLevel stations by id, as the poller samples them."""
    first = (
        stations.where((F.col("station_type") == "SingleLevel") & (F.col("station_id") != ""))
        .orderBy(F.col("station_id").asc()).limit(n).select("station_id")
    )
    rows = _readings_of(reading_items, F.broadcast(first))  # bounded: n rows
    day = F.to_date(F.col("reading_datetime"))
    return (
        rows.where(day.between(F.lit(end - timedelta(days=days)), F.lit(end)))
        .select("station_id", "reading_id", "measure", "reading_datetime", "value")
        .orderBy(F.col("station_id").asc(), F.col("reading_datetime").desc(), F.col("reading_id").asc())
    )


def measure_gaps(reading_items: DataFrame, min_gap: timedelta = timedelta(hours=1)) -> DataFrame:
    """Gaps longer than ``min_gap`` between consecutive readings of each measure (both feeds).

    Readings are one row per id with a parsed time; consecutive means ordered by
    time then reading id.  The previous reading is found with the same bucketed
    series operator as the station features, so the busiest measure is spread
    over its days instead of one task.
    """
    timed = typed_readings(reading_items).where(F.col("reading_datetime").isNotNull())
    micros = timed.withColumn("_t", F.unix_micros("reading_datetime"))
    steps = station_series(micros, key="measure", value="_t", span=timedelta(0), with_change=True)
    return (
        steps.where(F.col("level_change") > F.lit(int(min_gap.total_seconds() * 1_000_000)))
        .select(
            "measure", "station_id",
            F.timestamp_micros(F.col("_t") - F.col("level_change")).alias("gap_start"),
            F.col("reading_datetime").alias("gap_end"),
            (F.col("level_change") / F.lit(3_600_000_000.0)).alias("gap_hours"),
        )
    )


def level_anomalies(historical: DataFrame, span: timedelta = timedelta(hours=3), z: float = 3.0,
                    min_readings: int = 3) -> DataFrame:
    """Historical readings more than ``z`` deviations from the mean of the same measure's readings
    in the ``span`` before them (at least ``min_readings`` of them, with a non-zero deviation)."""
    levels = historical.where(F.col("water_level").isNotNull())
    stats = station_series(levels, key="measure", span=span, with_std=True, with_count=True, include_current=False)
    score = (F.col("water_level") - F.col("rolling_avg")) / F.col("rolling_std")
    return (
        stats.where((F.col("rolling_count") >= min_readings) & (F.col("rolling_std") > 0))
        .withColumn("z_score", score)
        .where(F.abs(F.col("z_score")) > F.lit(z))
        .select("measure", "station_id", "reading_id", "reading_datetime", "water_level",
                F.col("rolling_avg").alias("previous_mean"), F.col("rolling_std").alias("previous_std"),
                F.col("rolling_count").alias("previous_readings"), "z_score")
    )


SLOTS_PER_DAY = 96  # readings on the 15-minute grid in one UTC day


def station_reading_coverage(reading_items: DataFrame) -> DataFrame:
    """Per station, measure and UTC day: readings received, distinct 15-minute slots filled, and coverage.

    Readings are one row per id (both feeds) with a parsed time; a slot is
    filled by a reading exactly on a quarter hour; coverage = filled slots / 96.
    """
    timed = typed_readings(reading_items).where(F.col("reading_datetime").isNotNull())
    t = F.col("reading_datetime")
    on_grid = (F.minute(t) % 15 == 0) & (F.second(t) == 0) & (F.unix_micros(t) % 1_000_000 == 0)
    return timed.groupBy("station_id", "measure", F.to_date(t).alias("reading_date")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.countDistinct(F.when(on_grid, t)).alias("filled_slots"),
    ).withColumn("coverage", F.col("filled_slots") / F.lit(float(SLOTS_PER_DAY)))


# Runners: (spark, root) -> DataFrame over the landed tables under ``root``.

def run_latest_readings(spark: SparkSession, root: str) -> DataFrame:
    return latest_readings(FeedTables(spark, root).raw("reading_items"))


def run_stations_by_type(spark: SparkSession, root: str) -> DataFrame:
    return stations_by_type(FeedTables(spark, root).stations)


def _latest_day(df: DataFrame) -> date | None:
    return df.agg(F.max(F.to_date("reading_datetime"))).first()[0]


def run_station_history(spark: SparkSession, root: str) -> DataFrame:
    """History of the busiest historical station up to its latest reading day."""
    t = FeedTables(spark, root)
    top = (
        t.historical_base.groupBy("station_id")
        .agg(F.count(F.lit(1)).alias("n"), F.max(F.to_date("reading_datetime")).alias("last_day"))
        .orderBy(F.col("n").desc(), F.col("station_id").asc()).first()
    )
    station, end = (top["station_id"], top["last_day"]) if top else ("", date(1970, 1, 1))
    return station_history(t.raw("reading_items"), station, end)


def run_sample_station_history(spark: SparkSession, root: str) -> DataFrame:
    """Sampled histories ending at the latest reading day of the latest-readings feed."""
    t = FeedTables(spark, root)
    end = _latest_day(t.water_levels) or date(1970, 1, 1)
    return sample_station_history(t.stations, t.raw("reading_items"), end)


def run_measure_gaps(spark: SparkSession, root: str) -> DataFrame:
    return measure_gaps(FeedTables(spark, root).raw("reading_items"))


def run_station_reading_coverage(spark: SparkSession, root: str) -> DataFrame:
    return station_reading_coverage(FeedTables(spark, root).raw("reading_items"))


def run_level_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return level_anomalies(FeedTables(spark, root).historical_base)
