"""Datasets behind the monitoring charts: map points, heat map, series, correlations.

Global figures (map centre, level bounds, a quantile threshold) are one-row
aggregates read back as scalars and applied as literals, so no job needs an
unpartitioned window or a join against a whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverlake.operators.quantiles import approx_quantiles
from riverlake.operators.serving import calendar_fields
from riverlake.plans.context import FeedTables
from riverlake.session import run_folder
from riverlake.sources.tables import table_exists, table_path


def station_map_points(stations: DataFrame, limit: int = 1000) -> DataFrame:
    """The first ``limit`` stations by id, then those with coordinates, with popup fields and the map centre."""
    first = stations.orderBy(F.col("station_id").asc()).limit(limit)
    kept = first.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())
    centre = kept.agg(F.avg("latitude").alias("lat"), F.avg("longitude").alias("lon")).first()
    return kept.select(
        "station_id",
        F.col("station_name").alias("name"),
        "latitude",
        "longitude",
        F.coalesce("river_name", F.lit("N/A")).alias("river_name"),
        F.coalesce("town", F.lit("N/A")).alias("town"),
        F.lit(centre["lat"]).cast("double").alias("center_latitude"),
        F.lit(centre["lon"]).cast("double").alias("center_longitude"),
    )


def _located_levels(levels: DataFrame, stations: DataFrame) -> DataFrame:
    st = stations.select("station_id", "station_name", "latitude", "longitude")
    return levels.join(st, "station_id", "inner").where(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & F.col("water_level").isNotNull()
    )


def level_heatmap(levels: DataFrame, stations: DataFrame) -> DataFrame:
    """Located latest readings with level scaled to 0..1 over all points, and the map centre.

    When every level is equal the scale is undefined and ``intensity`` is null.
    """
    kept = _located_levels(levels, stations)
    b = kept.agg(
        F.min("water_level").alias("lo"), F.max("water_level").alias("hi"),
        F.avg("latitude").alias("lat"), F.avg("longitude").alias("lon"),
    ).first()
    lo, hi = F.lit(b["lo"]).cast("double"), F.lit(b["hi"]).cast("double")
    return kept.select(
        "reading_id", "station_id", "latitude", "longitude", "water_level",
        F.try_divide(F.col("water_level") - lo, hi - lo).alias("intensity"),
        F.lit(b["lat"]).cast("double").alias("center_latitude"),
        F.lit(b["lon"]).cast("double").alias("center_longitude"),
    )


def busiest_stations(historical: DataFrame, k: int) -> DataFrame:
    """The ``k`` stations with most rows (ties: lowest id); at most ``k`` rows."""
    return (
        historical.groupBy("station_id").agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("station_id").asc()).limit(k).select("station_id")
    )


def top_station_series(historical: DataFrame, k: int = 5, ranking: DataFrame | None = None) -> DataFrame:
    """Time-ordered levels of the ``k`` stations with the most readings.

    ``ranking`` may give the same readings without derived columns (cheaper to count).
    """
    top = F.broadcast(busiest_stations(historical if ranking is None else ranking, k))  # bounded: k rows
    return (
        historical.join(top, "station_id", "left_semi")
        .select("station_id", "reading_id", "reading_datetime", "water_level")
        .orderBy("station_id", "reading_datetime", "reading_id")
    )


def warnings_by_severity(warnings: DataFrame) -> DataFrame:
    """Warnings per severity label, sorted by label (null first)."""
    return warnings.groupBy("severity").agg(F.count(F.lit(1)).alias("warning_count")).orderBy(
        F.col("severity").asc_nulls_first())


def top_warning_areas(warnings: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` operating areas with the most warnings."""
    return (
        warnings.groupBy("area_name").agg(F.count(F.lit(1)).alias("warning_count"))
        .orderBy(F.col("warning_count").desc(), F.col("area_name").asc_nulls_last()).limit(k)
    )


CORRELATION_VARIABLES = ["value", "hour", "dayofweek", "day", "month"]


def level_time_correlation(historical: DataFrame) -> DataFrame:
    """Pearson correlations of level and calendar fields for the station with most readings.

    Each pair uses the rows where both variables are non-null; a pair with fewer
    than two such rows or a constant variable gives null.
    """
    top = F.broadcast(busiest_stations(historical, 1))  # bounded: one row
    rows = historical.join(top, "station_id", "left_semi").select(
        F.col("water_level").cast("double").alias("value"),
        *[F.col(c).cast("double").alias(c) for c in CORRELATION_VARIABLES[1:]],
    )
    names = CORRELATION_VARIABLES
    aggs = []
    for i, x in enumerate(names):
        for y in names[i:]:
            both = F.col(x).isNotNull() & F.col(y).isNotNull()
            xm, ym = F.when(both, F.col(x)), F.when(both, F.col(y))
            aggs += [
                F.covar_samp(xm, ym).alias(f"cov_{x}_{y}"),
                F.stddev_samp(xm).alias(f"sx_{x}_{y}"),
                F.stddev_samp(ym).alias(f"sy_{x}_{y}"),
            ]
    stats = rows.agg(*aggs)

    def corr(x: str, y: str):
        a, b = (x, y) if names.index(x) <= names.index(y) else (y, x)
        sx, sy = F.col(f"sx_{a}_{b}"), F.col(f"sy_{a}_{b}")
        if a == b:
            return F.when(sx > 0, F.lit(1.0))
        return F.when((sx > 0) & (sy > 0), F.try_divide(F.col(f"cov_{a}_{b}"), sx * sy))

    cells = [F.struct(F.lit(x).alias("var_x"), F.lit(y).alias("var_y"), corr(x, y).cast("double").alias("correlation"))
             for x in names for y in names]
    return stats.select(F.explode(F.array(*cells)).alias("c")).select("c.*")


def high_water_points(levels: DataFrame, stations: DataFrame, q: float = 0.9, relative_error: float = 0.1) -> DataFrame:
    """Located latest readings at or above an approximate ``q`` quantile of level, with station name."""
    kept = _located_levels(levels, stations)
    (threshold,), _ = approx_quantiles(kept, "water_level", [q], relative_error)
    t = F.lit(threshold).cast("double")
    return kept.where(F.col("water_level") >= t).select(
        "reading_id", "station_id", "station_name", "latitude", "longitude", "water_level", t.alias("threshold"))


def warning_details(warnings: DataFrame) -> DataFrame:
    """Per-warning rows for the warning table view."""
    return warnings.select("county", "severity", "severity_level", "description")


SUMMARY_FIELDS = [
    ("total_stations", "bigint"), ("total_warnings", "bigint"), ("severity_counts", "map<string,bigint>"),
    ("min_level", "double"), ("avg_level", "double"), ("max_level", "double"),
]


def dashboard_summary(
    spark: SparkSession, out_path: str,
    stations: DataFrame | None, warnings: DataFrame | None, levels: DataFrame | None,
) -> DataFrame:
    """One summary row and JSON document; figures of an absent table are null and left out of the document.

    Each present table gives a one-row aggregate holding its own figures; the
    rows are unioned and folded into one row, whose document is written as a
    text file under ``out_path``.
    """
    parts = []
    if stations is not None:
        parts.append(stations.agg(F.count(F.lit(1)).alias("total_stations")))
    if warnings is not None:
        per = warnings.groupBy("severity").agg(F.count(F.lit(1)).alias("k"))
        parts.append(per.agg(
            F.coalesce(F.sum("k"), F.lit(0)).alias("total_warnings"),
            F.map_from_entries(F.coalesce(
                F.collect_list(F.when(F.col("severity").isNotNull(), F.struct("severity", "k"))),
                F.array())).alias("severity_counts"),
        ))
    if levels is not None:
        parts.append(levels.agg(F.min("water_level").alias("min_level"), F.avg("water_level").alias("avg_level"),
                                F.max("water_level").alias("max_level")))
    rows = spark.createDataFrame([], ", ".join(f"{n} {t}" for n, t in SUMMARY_FIELDS))
    for part in parts:
        rows = rows.unionByName(part.select(*[
            (F.col(n) if n in part.columns else F.lit(None)).cast(t).alias(n) for n, t in SUMMARY_FIELDS]))
    one = rows.groupBy(F.lit(0).alias("_one")).agg(*[F.first(n, ignorenulls=True).alias(n) for n, _ in SUMMARY_FIELDS])
    doc = one.select(*[n for n, _ in SUMMARY_FIELDS]).withColumn(
        "document", F.to_json(F.struct(*[F.col(n) for n, _ in SUMMARY_FIELDS])))
    doc.select("document").coalesce(1).write.mode("overwrite").text(out_path)
    return spark.read.text(out_path).select(
        F.from_json("value", ", ".join(f"{n} {t}" for n, t in SUMMARY_FIELDS)).alias("d"), F.col("value").alias("document")
    ).select(*[F.col(f"d.{n}").alias(n) for n, _ in SUMMARY_FIELDS], "document")


# Runners: (spark, root) -> DataFrame over the landed tables under ``root``.

def run_station_map_points(spark: SparkSession, root: str) -> DataFrame:
    return station_map_points(FeedTables(spark, root).stations)


def run_level_heatmap(spark: SparkSession, root: str) -> DataFrame:
    t = FeedTables(spark, root)
    return level_heatmap(t.water_levels, t.stations)


def run_top_station_series(spark: SparkSession, root: str) -> DataFrame:
    t = FeedTables(spark, root)
    return top_station_series(t.historical, ranking=t.historical_base)


def run_warnings_by_severity(spark: SparkSession, root: str) -> DataFrame:
    return warnings_by_severity(FeedTables(spark, root).warnings)


def run_top_warning_areas(spark: SparkSession, root: str) -> DataFrame:
    return top_warning_areas(FeedTables(spark, root).warnings)


def run_level_time_correlation(spark: SparkSession, root: str) -> DataFrame:
    # the historical readings with their calendar fields; the rolling mean is not needed here
    return level_time_correlation(calendar_fields(FeedTables(spark, root).historical_base))


def run_high_water_points(spark: SparkSession, root: str) -> DataFrame:
    t = FeedTables(spark, root)
    return high_water_points(t.water_levels, t.stations)


def run_warning_details(spark: SparkSession, root: str) -> DataFrame:
    return warning_details(FeedTables(spark, root).warnings)


def run_dashboard_summary(spark: SparkSession, root: str) -> DataFrame:
    t = FeedTables(spark, root)

    def present(name: str) -> bool:
        return table_exists(spark, table_path(root, name))

    return dashboard_summary(
        spark, f"{run_folder(spark, 'dashboard_summary')}/document",
        t.stations if present("station_items") else None,
        t.warnings if present("warning_items") else None,
        t.water_levels if present("reading_items") else None,
    )
