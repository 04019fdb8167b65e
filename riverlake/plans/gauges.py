"""Level gauges: high-water events, how warnings turned out, training examples, forecasts and the gauge nearest to an area.

A gauge is one level measure of a station.  A level is high when it reaches the gauge's own
0.9 quantile.  A warning concerns the gauges whose station names the same river as its area.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverlake.functions import last_segment, parse_iso_time, station_from_measure, trim_spaces
from riverlake.operators.dedup import first_per_key
from riverlake.plans.context import FeedTables
from riverlake.plans.reports import level_readings, measure_quantile
from riverlake.session import run_folder

EARTH_RADIUS_KM = 6371.0


def gauge_levels(reading_items: DataFrame) -> DataFrame:
    """One level per gauge and time, from both feeds: that of the latest fetch date, then the greatest.

    Times that can't be read, missing levels and the -999 marker drop out.
    """
    timed = reading_items.select(
        "measure", station_from_measure("measure").alias("station_id"), parse_iso_time("date_time").alias("reading_datetime"),
        "date", F.col("value").alias("water_level"),
    ).where(F.col("reading_datetime").isNotNull())
    chosen = timed.groupBy("measure", "station_id", "reading_datetime").agg(
        F.max(F.struct("date", "water_level"))["water_level"].alias("water_level"))
    return level_readings(chosen).where(F.col("water_level").isNotNull() & ~F.isnan("water_level"))


def with_threshold(levels: DataFrame) -> DataFrame:
    """Levels with their UTC day and the gauge's own high-water threshold."""
    high = measure_quantile(levels).withColumnRenamed("measure_q90", "threshold")
    return levels.withColumn("day", F.to_date("reading_datetime")).join(high, "measure")


def high_water_events(levels: DataFrame) -> DataFrame:
    """Every longest run of high levels of a gauge, with its first and last time and its peak.

    Levels of one run have equally many low levels before them.  Those are counted within
    each day and added up over days, so a gauge's history is never ordered in one task.
    """
    marked = with_threshold(levels).withColumn("low", (F.col("water_level") < F.col("threshold")).cast("long"))
    days = marked.groupBy("measure", "day").agg(F.sum("low").alias("lows"))
    before = Window.partitionBy("measure").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    earlier = days.select("measure", "day", F.coalesce(F.sum("lows").over(before), F.lit(0)).alias("earlier"))
    within = F.sum("low").over(Window.partitionBy("measure", "day").orderBy("reading_datetime"))
    high = marked.withColumn("within", within).where("low = 0").join(earlier, ["measure", "day"])
    peak = F.max(F.struct("water_level", (-F.unix_micros("reading_datetime")).alias("t")))
    return (
        high.groupBy("measure", "station_id", "threshold", (F.col("earlier") + F.col("within")).alias("run"))
        .agg(F.min("reading_datetime").alias("event_start"), F.max("reading_datetime").alias("event_end"),
             F.count(F.lit(1)).alias("level_count"), peak.alias("peak"))
        .select("measure", "station_id", "event_start", "event_end", "level_count", F.col("peak.water_level").alias("peak_level"),
                F.timestamp_micros(-F.col("peak.t")).alias("peak_time"), "threshold")
    )


def rivers(items: DataFrame, place: Column, name: str) -> DataFrame:
    """The rivers that the rows of each place's latest fetch date name, regardless of case and white space."""
    river = F.nullif(F.trim(F.regexp_replace(F.lower(name), r"\s+", " ")), F.lit(""))
    rows = items.select(place.alias("place"), river.alias("river"), "date")
    newest = rows.withColumn("last", F.max("date").over(Window.partitionBy("place")))
    return newest.where("date = last and river is not null").select("place", "river").distinct()


def station_rivers(station_items: DataFrame) -> DataFrame:
    return rivers(station_items, last_segment("id"), "river_name").withColumnRenamed("place", "station_id")


def area_rivers(area_items: DataFrame) -> DataFrame:
    return rivers(area_items, trim_spaces("notation"), "river_or_sea").withColumnRenamed("place", "warning_id")


def raised_warnings(warning_items: DataFrame) -> DataFrame:
    """One row per warning and time raised, with its most severe level, if that is 1 to 3 (in force)."""
    rows = warning_items.select(last_segment("id").alias("warning_id"), parse_iso_time("time_raised").alias("time_raised"), "severity_level")
    return (
        rows.where(F.col("time_raised").isNotNull()).groupBy("warning_id", "time_raised")
        .agg(F.min("severity_level").alias("severity_level")).where(F.col("severity_level").between(1, 3))
    )


def warning_verification(warning_items: DataFrame, area_items: DataFrame, station_items: DataFrame, levels: DataFrame) -> DataFrame:
    """Whether a gauge of the warned river was high within 24 hours of each warning, and how long after it.

    Warnings meet levels by station and day, so the time window never compares a warning
    with a station's whole history.
    """
    raised = raised_warnings(warning_items)
    stations = raised.join(area_rivers(area_items), "warning_id").join(station_rivers(station_items), "river")
    watched = stations.select("warning_id", "time_raised", "station_id").distinct().withColumn("day", F.explode(F.array(
        F.to_date("time_raised"), F.date_add(F.to_date("time_raised"), 1))))
    in_window = F.col("reading_datetime").between(F.col("time_raised"), F.col("time_raised") + F.expr("interval 24 hours"))
    high = F.when(F.col("water_level") >= F.col("threshold"), F.col("reading_datetime"))
    gauges = watched.join(with_threshold(levels), ["station_id", "day"]).where(in_window).groupBy(
        "warning_id", "time_raised", "measure").agg(F.min(high).alias("first_high"))
    found = gauges.groupBy("warning_id", "time_raised").agg(
        F.count(F.lit(1)).alias("gauges_read"), F.count("first_high").alias("gauges_high"), F.min("first_high").alias("first_high"))
    lead = (F.unix_micros("first_high") - F.unix_micros("time_raised")) / F.lit(3_600_000_000.0)
    return raised.join(found, ["warning_id", "time_raised"], "left").select(
        "warning_id", "time_raised", "severity_level",
        F.coalesce("gauges_read", F.lit(0)).alias("gauges_read"), F.coalesce("gauges_high", F.lit(0)).alias("gauges_high"),
        "first_high", lead.alias("lead_hours"),
        F.when(F.col("gauges_high") > 0, "hit").when(F.col("gauges_read") > 0, "false alarm").otherwise("unchecked").alias("outcome"),
    )


def flood_training_set(levels: DataFrame, station_items: DataFrame, area_items: DataFrame, warning_items: DataFrame) -> DataFrame:
    """One example per gauge and day with levels: the levels up to that day, and whether its river was warned on the next.

    The label is null for days after which no warning could have been seen yet.
    """
    days = levels.groupBy("measure", "station_id", F.to_date("reading_datetime").alias("day")).agg(
        F.count(F.lit(1)).alias("level_count"), F.sum("water_level").alias("total"), F.max("water_level").alias("max_level"),
        F.max(F.struct("reading_datetime", "water_level"))["water_level"].alias("last_level"))
    order = Window.partitionBy("measure").orderBy("day")
    week = Window.partitionBy("measure").orderBy(F.unix_date("day")).rangeBetween(-6, 0)
    raised = raised_warnings(warning_items).select("warning_id", F.to_date("time_raised").alias("raised"))
    last = raised.agg(F.max("raised")).first()[0]
    warned = (
        raised.join(area_rivers(area_items), "warning_id").select("river", "raised").distinct()
        .join(station_rivers(station_items), "river")
        .select("station_id", F.date_sub("raised", 1).alias("day"), F.lit(True).alias("warned")).distinct()
    )
    return days.select(
        "measure", "station_id", "day", "level_count", (F.col("total") / F.col("level_count")).alias("mean_level"), "max_level", "last_level",
        (F.col("last_level") - F.lag("last_level").over(order)).alias("level_change"),
        (F.sum("total").over(week) / F.sum("level_count").over(week)).alias("mean_level_7d"),
    ).join(warned, ["station_id", "day"], "left").select(
        "measure", "station_id", "day", "level_count", "mean_level", "max_level", "last_level", "level_change", "mean_level_7d",
        F.when(F.date_add("day", 1) <= F.lit(last).cast("date"), F.coalesce("warned", F.lit(False))).alias("warned_next_day"))


def positions(items: DataFrame, place: Column) -> DataFrame:
    """Each place's position on its latest fetch date that has one (then lowest latitude and longitude)."""
    rows = items.select(place.alias("place"), "date", "lat", "long").where("not isnan(lat) and not isnan(long)")
    order = [F.col("date").desc(), F.col("lat").asc(), F.col("long").asc()]
    return first_per_key(rows.where("lat is not null and long is not null"), ["place"], order).drop("date")


def distance_km(lat: Column, long: Column, other_lat: Column, other_long: Column) -> Column:
    """Great-circle distance of two positions."""
    half = lambda a, b: F.pow(F.sin((F.radians(a) - F.radians(b)) / 2), F.lit(2.0))
    chord = half(lat, other_lat) + F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)) * half(long, other_long)
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.lit(1.0), F.sqrt(chord)))


LEVELS = 13  # cell sizes double from 1/1024 of the radius (6 km) to one cell for the whole sphere


def _cells(levels: Column) -> Column:
    """The cell of a position (unit vector) in cubic grids of several sizes."""
    lat, long = F.radians("lat"), F.radians("long")
    axes = {"x": F.cos(lat) * F.cos(long), "y": F.cos(lat) * F.sin(long), "z": F.sin(lat)}
    return F.transform(levels, lambda k: F.struct(k.alias("level"), *[
        F.floor((v + 1) * 1024 / F.pow(F.lit(2.0), k)).alias(n) for n, v in axes.items()]))


def area_nearest_gauge(area_items: DataFrame, station_items: DataFrame, levels: DataFrame) -> DataFrame:
    """The gauge station nearest to every flood area on the sphere, and its distance (null without position or gauges).

    The smallest cell around an area that holds a gauge bounds the distance to the nearest
    one; it then lies in that cell's double-sized neighbourhood, and only gauges there are compared.
    """
    cell = ["level", "x", "y", "z"]
    gauges = positions(station_items, last_segment("id")).join(levels.select(F.col("station_id").alias("place")).distinct(), "place")
    gauges = gauges.select(F.col("place").alias("station_id"), F.col("lat").alias("g_lat"), F.col("long").alias("g_long"),
                           F.explode(_cells(F.sequence(F.lit(0), F.lit(LEVELS)))).alias("c")).select("station_id", "g_lat", "g_long", "c.*")
    areas = positions(area_items, trim_spaces("notation")).withColumnRenamed("place", "area_id")
    near = areas.select("area_id", "lat", "long", F.explode(_cells(F.sequence(F.lit(0), F.lit(LEVELS - 1)))).alias("c")).select(
        "area_id", "lat", "long", "c.*").join(gauges.select(cell).distinct(), cell, "left_semi")
    near = near.groupBy("area_id", "lat", "long").agg(F.min("level").alias("level"))
    near = near.select("area_id", "lat", "long", F.explode(_cells(F.array(F.col("level") + 1))).alias("c")).select("area_id", "lat", "long", "c.*")
    for axis in "xyz":
        near = near.withColumn(axis, F.explode(F.sequence(F.col(axis) - 1, F.col(axis) + 1)))
    distance = distance_km(F.col("lat"), F.col("long"), F.col("g_lat"), F.col("g_long"))
    best = near.join(gauges, cell).groupBy("area_id").agg(F.min(F.struct(distance.alias("km"), "station_id")).alias("best"))
    return area_items.select(trim_spaces("notation").alias("area_id")).distinct().join(best, "area_id", "left").select(
        "area_id", "best.station_id", F.col("best.km").alias("distance_km"))


def _daily_wave() -> tuple[Column, Column]:
    angle = F.unix_micros("reading_datetime") % 86_400_000_000 * (2 * 3.141592653589793 / 86_400_000_000)
    return F.cos(angle), F.sin(angle)


def fit_daily_cycle(history: DataFrame) -> DataFrame:
    """Per gauge its mean level and the daily wave that fits its history best (least squares, slightly damped).

    Everything comes from means and covariances, so one grouped pass fits all gauges.
    """
    c, s = _daily_wave()
    v = F.col("water_level")
    sums = history.groupBy("measure").agg(
        F.avg(v).alias("baseline_level"), F.avg(c).alias("mean_cos"), F.avg(s).alias("mean_sin"),
        (F.var_pop(c) + 1 / F.count(v)).alias("cc"), (F.var_pop(s) + 1 / F.count(v)).alias("ss"), F.covar_pop(c, s).alias("cs"),
        F.covar_pop(c, v).alias("cv"), F.covar_pop(s, v).alias("sv"))
    return sums.selectExpr(
        "measure", "baseline_level", "mean_cos", "mean_sin", "(cv * ss - sv * cs) / (cc * ss - cs * cs) as cos_weight",
        "(sv * cc - cv * cs) / (cc * ss - cs * cs) as sin_weight")


def forecast_levels(model: DataFrame, later: DataFrame) -> DataFrame:
    """The model's level beside each measured one, for gauges that the model knows."""
    c, s = _daily_wave()
    wave = F.col("cos_weight") * (c - F.col("mean_cos")) + F.col("sin_weight") * (s - F.col("mean_sin"))
    return later.join(model, "measure").select(
        "measure", "reading_datetime", "water_level", "baseline_level", (F.col("baseline_level") + wave).alias("predicted_level"))


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Mean absolute error of the forecast and of each gauge's mean level."""
    error = lambda name: F.avg(F.abs(F.col(name) - F.col("water_level")))
    return forecasts.agg(error("predicted_level").alias("forecast_error"), error("baseline_level").alias("baseline_error"))


def level_forecast(levels: DataFrame, folder: str, days: int = 7) -> DataFrame:
    """Forecast the last ``days`` days of levels from those before; saves the model and the errors under ``folder``."""
    newest = levels.agg(F.max("reading_datetime")).first()[0]
    later = F.col("reading_datetime") > F.lit(newest - timedelta(days=days) if newest else None).cast("timestamp")
    fit_daily_cycle(levels.where(~later)).write.parquet(f"{folder}/model")
    forecasts = forecast_levels(levels.sparkSession.read.parquet(f"{folder}/model"), levels.where(later))
    forecast_errors(forecasts).write.parquet(f"{folder}/errors")
    return forecasts


# Runners: (spark, root) -> DataFrame over the landed tables under ``root``.

def _saved_levels(t: FeedTables) -> DataFrame:
    """Gauge levels written once, for jobs that read them several times."""
    folder = run_folder(t.spark, "gauge-levels")
    gauge_levels(t.raw("reading_items")).write.parquet(folder)
    return t.spark.read.parquet(folder)


def run_high_water_events(spark: SparkSession, root: str) -> DataFrame:
    return high_water_events(_saved_levels(FeedTables(spark, root)))


def run_warning_verification(spark: SparkSession, root: str) -> DataFrame:
    t = FeedTables(spark, root)
    return warning_verification(t.raw("warning_items"), t.raw("area_items"), t.raw("station_items"), _saved_levels(t))


def run_flood_training_set(spark: SparkSession, root: str) -> DataFrame:
    """Writes the examples for model training and returns them as read back."""
    t = FeedTables(spark, root)
    folder = run_folder(t.spark, "flood-training-set")
    flood_training_set(gauge_levels(t.raw("reading_items")), t.raw("station_items"), t.raw("area_items"),
                       t.raw("warning_items")).write.parquet(folder)
    return t.spark.read.parquet(folder)


def run_area_nearest_gauge(spark: SparkSession, root: str) -> DataFrame:
    t = FeedTables(spark, root)
    return area_nearest_gauge(t.raw("area_items"), t.raw("station_items"), gauge_levels(t.raw("reading_items")))


def run_level_forecast(spark: SparkSession, root: str) -> DataFrame:
    t = FeedTables(spark, root)
    return level_forecast(_saved_levels(t), run_folder(t.spark, "level-forecast"))
