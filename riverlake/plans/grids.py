"""Levels on even grids: quarter hours in time, and map tiles in space."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverlake.functions import last_segment
from riverlake.plans.context import FeedTables
from riverlake.plans.gauges import gauge_levels, positions
from riverlake.session import run_folder

MINUTE = 60_000_000
STEP, LONGEST_GAP, DAY = 15 * MINUTE, 60 * MINUTE, 24 * 60 * MINUTE


def level_grid(levels: DataFrame) -> DataFrame:
    """Levels at full quarter hours, gaps of up to an hour filled on a straight line.

    Each level looks ahead to the next one.  The first hour of a day is copied to the day before, so
    a gauge is worked on day by day and a busy one spreads over tasks.
    """
    at = F.unix_micros("reading_datetime")
    staged = levels.select("measure", "water_level", at.alias("t"), F.floor(at / DAY).alias("home"))
    days = staged.withColumn("day", F.explode(F.sequence(F.floor((F.col("t") - LONGEST_GAP) / DAY), "home")))
    following = F.lead(F.struct("t", F.col("water_level").alias("v"))).over(Window.partitionBy("measure", "day").orderBy("t"))
    pairs = days.withColumn("next", following).where("day = home")
    last = F.when(F.col("next.t") - F.col("t") <= LONGEST_GAP, F.col("next.t") - 1).otherwise(F.col("t"))  # the next level has a row of its own
    first = F.ceil(F.col("t") / STEP) * STEP
    points = pairs.withColumn("last", last).withColumn("first", first).where("first <= last").withColumn(
        "g", F.explode(F.sequence("first", "last", F.lit(STEP).cast("long"))))
    v, w = F.col("water_level"), F.col("next.v")
    line = v + (w - v) * ((F.col("g") - F.col("t")) / (F.col("next.t") - F.col("t")))
    filled = F.greatest(F.least(v, w), F.least(F.greatest(v, w), line))  # rounding must not leave the two levels
    measured = F.col("g") == F.col("t")
    return points.select("measure", F.timestamp_micros("g").alias("grid_time"), F.when(measured, v).otherwise(filled).alias("water_level"),
                         measured.alias("is_measured"))


FINEST_ZOOM = 12
TILES = "tile_x int, tile_y int, station_count bigint, level_count bigint, mean_level double, max_level double, zoom int"


def map_tiles(levels: DataFrame, station_items: DataFrame) -> DataFrame:
    """Stations, levels and their mean and maximum in every web map tile, for zoom 0 to ``FINEST_ZOOM``.

    Levels are first added up per station, stations per finest tile, and coarser tiles from those; a
    station has one position, so its count adds up as well.
    """
    stations = levels.groupBy("station_id").agg(
        F.count("water_level").alias("level_count"), F.sum("water_level").alias("total"), F.max("water_level").alias("max_level"))
    placed = positions(station_items, last_segment("id")).withColumnRenamed("place", "station_id").where(
        "lat between -85 and 85 and long >= -180 and long < 180")
    size, lat = 2**FINEST_ZOOM, F.radians("lat")
    x = F.floor(size * (F.col("long") + 180) / 360).cast("int")
    y = F.floor(size * (1 - F.log(F.tan(lat) + 1 / F.cos(lat)) / F.pi()) / 2).cast("int")

    def add_up(rows: DataFrame, keys: list[str]) -> DataFrame:
        return rows.groupBy(*keys).agg(F.sum("station_count").alias("station_count"), F.sum("level_count").alias("level_count"),
                                       F.sum("total").alias("total"), F.max("max_level").alias("max_level"))

    finest = add_up(stations.join(placed, "station_id").select("*", x.alias("x"), y.alias("y"), F.lit(1).alias("station_count")), ["x", "y"])
    zooms = finest.withColumn("zoom", F.explode(F.sequence(F.lit(0), F.lit(FINEST_ZOOM))))
    coarser = zooms.withColumn("tile_x", F.expr(f"shiftright(x, {FINEST_ZOOM} - zoom)")).withColumn(
        "tile_y", F.expr(f"shiftright(y, {FINEST_ZOOM} - zoom)"))
    return add_up(coarser, ["zoom", "tile_x", "tile_y"]).select(
        "zoom", "tile_x", "tile_y", "station_count", "level_count", (F.col("total") / F.col("level_count")).alias("mean_level"), "max_level")


# Runners: (spark, root) -> DataFrame over the landed tables under ``root``.

def run_level_grid(spark: SparkSession, root: str) -> DataFrame:
    return level_grid(gauge_levels(FeedTables(spark, root).raw("reading_items")))


def run_map_tiles(spark: SparkSession, root: str) -> DataFrame:
    """Writes the tiles in a folder per zoom level and returns them as read back."""
    t = FeedTables(spark, root)
    folder = run_folder(t.spark, "map-tiles")
    tiles = map_tiles(gauge_levels(t.raw("reading_items")), t.raw("station_items"))
    tiles.repartition("zoom").write.partitionBy("zoom").parquet(folder)
    return t.spark.read.schema(TILES).parquet(folder).select("zoom", *[c.split()[0] for c in TILES.split(", ")[:-1]])
