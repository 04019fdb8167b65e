"""Serving tables: the current, cleaned view of each feed that the reports read.

Every serving table carries ``processed_at``, the processing time of the run
that built it.  Keys and tie-breaking rules:

* stations, areas: one current row per id, from the latest fetch date;
* readings: one row per reading id, from the latest delivery, the greatest
  value winning among revisions of that delivery date (null lowest);
* warnings: exact repeats across polls collapse to one row.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riverlake.functions import last_segment, parse_iso_time, station_from_measure, title_case, trim_spaces
from riverlake.operators.dedup import first_per_key, latest_per_key
from riverlake.operators.series import station_series

# The specific station types a station's type list may name (last URI segment).
STATION_TYPES = ["SingleLevel", "MultiTraceLevel", "Coastal", "Groundwater", "Meteorological"]

WATER_LEVELS_FEED = "water-levels"
HISTORICAL_FEED = "historical-readings"


def _now(now: datetime | Column) -> Column:
    return now if isinstance(now, Column) else F.lit(now).cast("timestamp")


def station_type(types: Column) -> Column:
    """Last segment of the first type URI that names one of ``STATION_TYPES``."""
    named = F.filter(types, lambda t: F.substring_index(t, "/", -1).isin(STATION_TYPES))
    return F.substring_index(F.get(named, 0), "/", -1)


def serving_stations(station_items: DataFrame, now: datetime | Column) -> DataFrame:
    """One current row per station with clean names, position and station type."""
    current = first_per_key(
        station_items.withColumn("station_id", last_segment("id")),
        ["station_id"],
        [F.col("date").desc(), F.col("label").asc_nulls_last(), F.col("lat").asc_nulls_last()],
    )
    return current.select(
        "station_id",
        title_case("label").alias("station_name"),
        station_type(F.col("type")).alias("station_type"),
        title_case("river_name").alias("river_name"),
        title_case("town").alias("town"),
        F.col("lat").alias("latitude"),
        F.col("long").alias("longitude"),
        _now(now).alias("processed_at"),
    )


def serving_areas(area_items: DataFrame, now: datetime | Column) -> DataFrame:
    """One current row per flood area with county, river or sea, and name."""
    current = first_per_key(
        area_items.withColumn("area_id", trim_spaces("notation")),
        ["area_id"],
        [F.col("date").desc(), F.col("label").asc_nulls_last()],
    )
    return current.select(
        "area_id",
        title_case("county").alias("county"),
        title_case("river_or_sea").alias("river_or_sea"),
        title_case("label").alias("area_name"),
        _now(now).alias("processed_at"),
    )


def readings_per_id(reading_items: DataFrame) -> DataFrame:
    """One row per reading id: the latest delivery date, then the greatest value."""
    return latest_per_key(reading_items, ["id"], [F.col("date"), F.col("value")])


def _typed_readings(per_id: DataFrame, now: datetime | Column) -> DataFrame:
    return per_id.select(
        F.col("id").alias("reading_id"),
        station_from_measure("measure").alias("station_id"),
        "measure",
        parse_iso_time("date_time").alias("reading_datetime"),
        F.col("value").alias("water_level"),
        _now(now).alias("processed_at"),
    )


LATEST_COLUMNS = ["measure", "station_id", "reading_id", "reading_datetime", "value"]


def typed_per_id(per_id: DataFrame) -> DataFrame:
    """One-row-per-id readings with station and parsed time (``value`` kept as is)."""
    return per_id.select(
        F.col("id").alias("reading_id"),
        "measure",
        station_from_measure("measure").alias("station_id"),
        parse_iso_time("date_time").alias("reading_datetime"),
        "value",
    )


def newest_per_measure(per_id: DataFrame) -> DataFrame:
    """Newest reading per measure (ties: greatest id) over one chosen row per reading id."""
    timed = typed_per_id(per_id).where(F.col("reading_datetime").isNotNull())
    latest = latest_per_key(timed, ["measure"], [F.col("reading_datetime"), F.col("reading_id")])
    return latest.select(*LATEST_COLUMNS)


def serving_water_levels(reading_items: DataFrame, now: datetime | Column) -> DataFrame:
    """Latest-readings serving table: one row per reading id with station, typed time and level."""
    feed = reading_items.where(F.col("feed") == WATER_LEVELS_FEED).drop("feed")
    return _typed_readings(readings_per_id(feed), now)


def historical_base(reading_items: DataFrame, now: datetime | Column) -> DataFrame:
    """Historical readings, one row per id with a parsed time, before features."""
    feed = reading_items.where(F.col("feed") == HISTORICAL_FEED).drop("feed")
    return _typed_readings(readings_per_id(feed), now).where(F.col("reading_datetime").isNotNull())


def calendar_fields(df: DataFrame, time: str = "reading_datetime") -> DataFrame:
    """UTC year, month, day, hour and day of week (Sunday = 1 to Saturday = 7)."""
    t = F.col(time)
    return df.select(
        "*",
        F.year(t).alias("year"), F.month(t).alias("month"), F.dayofmonth(t).alias("day"),
        F.hour(t).alias("hour"), F.dayofweek(t).alias("dayofweek"),
    )


HISTORICAL_COLUMNS = [
    "reading_id", "station_id", "measure", "reading_datetime", "water_level",
    "year", "month", "day", "hour", "dayofweek", "rolling_avg_3h", "processed_at",
]


def serving_historical_readings(reading_items: DataFrame, now: datetime | Column) -> DataFrame:
    """Historical serving table with calendar fields and a three-hour rolling mean per station."""
    base = historical_base(reading_items, now)
    rolled = station_series(base).withColumnRenamed("rolling_avg", "rolling_avg_3h")
    return calendar_fields(rolled).select(*HISTORICAL_COLUMNS)


def serving_warnings(warning_items: DataFrame, now: datetime | Column) -> DataFrame:
    """Warning serving table; rows equal in every column but the poll date count once."""
    distinct = warning_items.drop("date").distinct()
    raised = parse_iso_time("time_raised")
    changed = parse_iso_time("time_message_changed")
    hours = (F.unix_micros(changed) - F.unix_micros(raised)) / F.lit(3_600_000_000.0)
    return distinct.select(
        last_segment("id").alias("warning_id"),
        trim_spaces("flood_area_id").alias("flood_area_id"),
        trim_spaces("severity").alias("severity"),
        "severity_level",
        raised.alias("time_raised"),
        F.when(hours.isNotNull(), F.greatest(hours, F.lit(0.0))).alias("warning_duration_hours"),
        title_case("ea_area_name").alias("area_name"),
        title_case("flood_area.county").alias("county"),
        trim_spaces("description").alias("description"),
        _now(now).alias("processed_at"),
    )


FEATURE_COLUMNS = [
    "station_id", "station_name", "latitude", "longitude", "river_name", "town", "reading_id",
    "reading_datetime", "water_level", "level_change", "rolling_avg_3h", "rolling_std_3h",
    "risk_level", "processed_at",
]


def risk_level(level: Column, high: float | None, medium: float | None) -> Column:
    """``HIGH`` at or above ``high``, else ``MEDIUM`` at or above ``medium``, else ``LOW``; null level gives null."""
    h = F.lit(high).cast("double")
    m = F.lit(medium).cast("double")
    return (
        F.when(level.isNull(), F.lit(None).cast("string"))
        .when(level >= h, F.lit("HIGH"))
        .when(level >= m, F.lit("MEDIUM"))
        .otherwise(F.lit("LOW"))
    )


def station_features(
    historical: DataFrame, stations: DataFrame, high: float | None, medium: float | None, now: datetime | Column
) -> DataFrame:
    """Readings of known stations with level change, rolling mean and deviation, and risk level.

    ``historical`` is ``historical_base`` output.  The result keeps
    ``station_type`` so that per-type summaries need no second join; drop it
    (``ml_features``) for the published table.
    """
    series = station_series(historical, with_std=True, with_change=True)
    st = stations.select("station_id", "station_name", "station_type", "latitude", "longitude", "river_name", "town")
    joined = series.join(st, "station_id", "inner")
    return joined.select(
        "station_id", "station_name", "latitude", "longitude", "river_name", "town", "reading_id",
        "reading_datetime", "water_level", "level_change",
        F.col("rolling_avg").alias("rolling_avg_3h"),
        F.col("rolling_std").alias("rolling_std_3h"),
        risk_level(F.col("water_level"), high, medium).alias("risk_level"),
        _now(now).alias("processed_at"),
        "station_type",
    )


def ml_features(features_with_type: DataFrame) -> DataFrame:
    """The published feature table (``station_features`` without the station type)."""
    return features_with_type.select(*FEATURE_COLUMNS)
