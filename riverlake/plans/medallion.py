"""Gold jobs over one silver date, and the table profile of the landed tables.

The landed ``*_items`` tables are the silver layer: one row per item per fetch
``date``.  A gold job reads one date (the filter reaches the scan), cleans it
and replaces the gold table, which is returned as read back.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverlake.operators import gold as g
from riverlake.operators.serving import HISTORICAL_FEED, WATER_LEVELS_FEED
from riverlake.session import REPLAY_TIME, configure, run_folder
from riverlake.sources.lake import read_silver, write_gold
from riverlake.sources.tables import SCHEMAS, read_table, table_path

# gold table -> (silver table, feed filter, cleaning step, schema change allowed)
GOLD_JOBS = {
    "gold_stations": ("station_items", None, g.gold_stations, False),
    "gold_flood_areas": ("area_items", None, g.gold_flood_areas, False),
    "gold_flood_warnings": ("warning_items", None, g.gold_flood_warnings, True),
    "gold_water_levels": ("reading_items", WATER_LEVELS_FEED, g.gold_water_levels, False),
    "gold_historical_readings": ("reading_items", HISTORICAL_FEED, g.gold_historical_readings, True),
}


def refresh_gold(silver: DataFrame, gold_path: str, job: str, now: datetime = REPLAY_TIME) -> DataFrame:
    """Clean one silver date into the gold table ``job`` at ``gold_path``."""
    _, feed, clean, allow = GOLD_JOBS[job]
    if feed is not None:
        silver = silver.where(F.col("feed") == feed)
    return write_gold(clean(silver, now), gold_path, allow)


def latest_date(spark: SparkSession, root: str, table: str, feed: str | None = None) -> str | None:
    """Newest fetch date of a silver table (optionally of one feed)."""
    df = read_table(spark, root, table)
    if feed is not None:
        df = df.where(F.col("feed") == feed)
    return df.agg(F.max("date")).first()[0]


def _run_gold(spark: SparkSession, root: str, job: str) -> DataFrame:
    configure(spark)
    table, feed, _, _ = GOLD_JOBS[job]
    date = latest_date(spark, root, table, feed)
    silver = read_silver(spark, table_path(root, table), date, SCHEMAS[table])
    return refresh_gold(silver, f"{run_folder(spark, job)}/{job}", job)


def run_gold_stations(spark: SparkSession, root: str) -> DataFrame:
    """Gold stations from the newest silver date."""
    return _run_gold(spark, root, "gold_stations")


def run_gold_flood_areas(spark: SparkSession, root: str) -> DataFrame:
    """Gold flood areas from the newest silver date."""
    return _run_gold(spark, root, "gold_flood_areas")


def run_gold_flood_warnings(spark: SparkSession, root: str) -> DataFrame:
    """Gold flood warnings from the newest silver date."""
    return _run_gold(spark, root, "gold_flood_warnings")


def run_gold_water_levels(spark: SparkSession, root: str) -> DataFrame:
    """Gold latest water levels from the newest silver date of that feed."""
    return _run_gold(spark, root, "gold_water_levels")


def run_gold_historical_readings(spark: SparkSession, root: str) -> DataFrame:
    """Gold historical readings from the newest silver date of that feed."""
    return _run_gold(spark, root, "gold_historical_readings")


PROFILE_KEYS = {
    "feed_messages": ["topic", "kafka_partition", "kafka_offset"],
    "station_items": ["id"], "area_items": ["id"], "warning_items": ["id"], "reading_items": ["id"],
}


def _digest(text: Column) -> Column:
    """128 bits of a text's SHA-256, to tell texts apart without moving them; null for null."""
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32))


def table_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, distinct non-null identifiers and exact repeats of each raw table (one row per table).

    Each table is grouped once by short digests of its whole rows and of their identifiers
    (map-side combined, so repeated rows collapse before the shuffle); the three figures come from
    that grouping: total rows, distinct rows and distinct identifiers.
    """
    out = None
    for name, df in tables.items():
        row = _digest(F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}))
        first, *rest = PROFILE_KEYS[name]
        key = _digest(F.concat(F.col(first), *[F.concat(F.lit("\n"), F.col(c)) for c in rest]))  # null if any part is
        whole = df.select(row.alias("_row"), key.alias("_key")).groupBy("_row", "_key").agg(F.count(F.lit(1)).alias("_n"))
        figures = whole.agg(
            F.lit(name).alias("table_name"),
            F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("row_count"),
            F.countDistinct("_key").alias("distinct_keys"),
            (F.coalesce(F.sum("_n"), F.lit(0)) - F.count(F.lit(1))).cast("bigint").alias("duplicate_rows"),
        )
        out = figures if out is None else out.unionByName(figures)
    return out


def run_table_profile(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    return table_profile({name: read_table(spark, root, name) for name in PROFILE_KEYS})
