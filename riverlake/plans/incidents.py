"""Flood incidents: warnings that belong together in time and place."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverlake.functions import trim_spaces
from riverlake.operators.components import connected_components
from riverlake.plans.context import FeedTables
from riverlake.plans.gauges import EARTH_RADIUS_KM, distance_km, positions, raised_warnings
from riverlake.session import run_folder

NEAR_KM = 30.0
APART = timedelta(hours=24)
CELL_KM = 17.3  # a cube of this size has no two points that are NEAR_KM apart
REACH = 2  # cells from one place to any that is near


def spells(rows: DataFrame, keys: list[str], name: str) -> DataFrame:
    """Number the spells of each key: rows (``start`` to ``end``) without more than 24 hours between them."""
    order = Window.partitionBy(*keys).orderBy("start", "end")
    before = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    return rows.withColumn("new", F.coalesce(F.col("start") > before + F.lit(APART), F.lit(True)).cast("int")).withColumn(
        name, F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0))).drop("new")


def near_areas(placed: DataFrame) -> DataFrame:
    """Pairs of areas in different cells that are at most ``NEAR_KM`` apart, each once, found among neighbouring cells."""
    other = placed.select(*[F.col(c).alias(f"other_{c}") for c in ("warning_id", "lat", "long")], F.col("cell").alias("at"))
    around = placed
    for axis in "xyz":
        here = F.col(f"cell.{axis}")
        around = around.withColumn(axis, F.explode(F.sequence(here - REACH, here + REACH)))
    pairs = around.withColumn("at", F.struct("x", "y", "z")).where("cell < at").join(other, "at")
    near = distance_km(F.col("lat"), F.col("long"), F.col("other_lat"), F.col("other_long")) <= NEAR_KM
    return pairs.where(near).select("warning_id", "other_warning_id")


def flood_incidents(warning_items: DataFrame, area_items: DataFrame, folder: str) -> DataFrame:
    """One row per incident: warnings linked by at most 24 hours and the same area or ``NEAR_KM``, directly or through others.

    Warnings of one area make spells first, then spells of one small cell, where all areas are near.  Only spells of
    different cells are compared in pairs, and only along pairs of near areas, which the register bounds.
    Warnings without a position link with those of their own area alone.
    """
    spark = warning_items.sparkSession
    raised = raised_warnings(warning_items).withColumn("start", F.col("time_raised")).withColumn("end", F.col("time_raised"))
    runs = spells(raised, ["warning_id"], "run").groupBy("warning_id", "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.count(F.lit(1)).alias("warnings"), F.min("severity_level").alias("severity_level"))
    lat, long = F.radians("lat"), F.radians("long")
    axes = {"x": F.cos(lat) * F.cos(long), "y": F.cos(lat) * F.sin(long), "z": F.sin(lat)}
    cell = F.struct(*[F.floor(v * EARTH_RADIUS_KM / CELL_KM).alias(a) for a, v in axes.items()])
    placed = positions(area_items, trim_spaces("notation")).withColumnRenamed("place", "warning_id").withColumn("cell", cell)
    located = runs.join(placed.select("warning_id", "cell"), "warning_id", "left").withColumn(
        "place", F.coalesce(F.to_json("cell"), F.concat(F.lit("area "), "warning_id")))
    spells(located, ["place"], "spell").select(
        "warning_id", "start", "end", "warnings", "severity_level", F.concat_ws("#", "place", "spell").alias("node")).write.parquet(f"{folder}/spells")
    nodes = spark.read.parquet(f"{folder}/spells")

    other = nodes.select(F.col("warning_id").alias("other_warning_id"), F.col("start").alias("s"), F.col("end").alias("e"), F.col("node").alias("b"))
    met = (F.col("start") <= F.col("e") + F.lit(APART)) & (F.col("s") <= F.col("end") + F.lit(APART))
    links = near_areas(placed).join(nodes, "warning_id").join(other, "other_warning_id").where(met).select(F.col("node").alias("a"), "b").distinct()
    joined = nodes.join(connected_components(links, f"{folder}/components"), "node", "left")
    first = F.min(F.struct("start", "warning_id"))
    return joined.groupBy(F.coalesce("component", "node").alias("incident")).agg(
        F.min("start").alias("first_raised"), first["warning_id"].alias("first_warning_id"), F.max("end").alias("last_raised"),
        F.sum("warnings").alias("warning_count"), F.countDistinct("warning_id").alias("area_count"),
        F.min("severity_level").alias("severity_level")).drop("incident")


def run_flood_incidents(spark: SparkSession, root: str) -> DataFrame:
    t = FeedTables(spark, root)
    return flood_incidents(t.raw("warning_items"), t.raw("area_items"), run_folder(t.spark, "flood-incidents"))
