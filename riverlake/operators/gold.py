"""Silver to gold: one cleaning ``select`` per table, stamped with ``ingested_at``.

Gold keeps one row per silver row (repeats included); names become snake case,
place names are trimmed and title-cased, other text is trimmed (spaces only),
and warning times become timestamps (null when unparseable, never an error).
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riverlake.functions import parse_iso_time, title_case, trim_spaces


def _now(now: datetime | Column) -> Column:
    return (now if isinstance(now, Column) else F.lit(now).cast("timestamp")).alias("ingested_at")


def gold_stations(silver: DataFrame, now: datetime | Column) -> DataFrame:
    return silver.select(
        trim_spaces("id").alias("id"), trim_spaces("station_reference").alias("station_reference"),
        title_case("label").alias("label"), trim_spaces("notation").alias("notation"),
        title_case("town").alias("town"), title_case("river_name").alias("river_name"),
        trim_spaces("rloi_id").alias("rloi_id"), trim_spaces("catchment_name").alias("catchment_name"),
        trim_spaces("wiski_id").alias("wiski_id"), "easting", "northing", "lat", "long",
        trim_spaces("status").alias("status"), trim_spaces("date_opened").alias("date_opened"),
        _now(now),
    )


def gold_flood_areas(silver: DataFrame, now: datetime | Column) -> DataFrame:
    return silver.select(
        "id", trim_spaces("notation").alias("notation"), title_case("label").alias("label"),
        title_case("county").alias("county"), title_case("ea_area_name").alias("ea_area_name"),
        title_case("flood_watch_area").alias("flood_watch_area"), trim_spaces("fwd_code").alias("fwd_code"),
        "lat", "long", trim_spaces("polygon").alias("polygon"),
        trim_spaces("quick_dial_number").alias("quick_dial_number"),
        title_case("river_or_sea").alias("river_or_sea"), trim_spaces("description").alias("description"),
        _now(now),
    )


def _zoneless_time(c: str) -> Column:
    return parse_iso_time(c)


def gold_flood_warnings(silver: DataFrame, now: datetime | Column) -> DataFrame:
    return silver.select(
        trim_spaces("id").alias("id"), trim_spaces("description").alias("description"),
        trim_spaces("ea_area_name").alias("ea_area_name"), trim_spaces("flood_area_id").alias("flood_area_id"),
        F.col("is_tidal").alias("isTidal"), trim_spaces("message").alias("message"),
        trim_spaces("severity").alias("severity"), "severity_level",
        _zoneless_time("time_message_changed").alias("time_message_changed"),
        _zoneless_time("time_raised").alias("time_raised"),
        _zoneless_time("time_severity_changed").alias("time_severity_changed"),
        _now(now),
    )


def gold_water_levels(silver: DataFrame, now: datetime | Column) -> DataFrame:
    return silver.select("id", F.col("date_time").alias("dateTime"), "value", "measure", _now(now))


def gold_historical_readings(silver: DataFrame, now: datetime | Column) -> DataFrame:
    return silver.select(F.col("date_time").alias("dateTime"), "measure", F.col("id").alias("reading_id"), "value", _now(now))
