"""Station, river, warning, risk and freshness reports over the serving tables.

A ``*_delta`` report is its plain twin plus freshness columns (``processed_at``
maxima), so each pair shares one function with a ``freshness`` flag.

Large inputs are reduced before they meet a join: readings are aggregated per
station before joining the station table, and the county report aggregates
warnings per area and stations per river so the areas x warnings x stations
fan-out is never materialised.
"""

from __future__ import annotations

from datetime import datetime
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riverlake.functions import last_segment, parse_iso_time, trim_spaces, utc_text
from riverlake.operators.dedup import latest_per_key
from riverlake.operators.series import station_series
from riverlake.plans.context import FeedTables

DAILY_SINCE = datetime(2024, 1, 1)


def _mean(total: str, count: str):
    return F.try_divide(F.sum(total), F.sum(count).cast("double"))


def station_overview(stations: DataFrame, freshness: bool = False) -> DataFrame:
    """Stations per type with mean position; most common type first."""
    aggs = [F.count(F.lit(1)).alias("station_count"), F.avg("latitude").alias("avg_latitude"),
            F.avg("longitude").alias("avg_longitude")]
    if freshness:
        aggs.append(F.max("processed_at").alias("last_processed"))
    return stations.groupBy("station_type").agg(*aggs).orderBy(
        F.col("station_count").desc(), F.col("station_type").asc_nulls_last())


def river_levels(stations: DataFrame, levels: DataFrame, k: int = 20, freshness: bool = False) -> DataFrame:
    """Top ``k`` (river, town) groups by mean latest level; stations without readings stay."""
    per_station = levels.groupBy("station_id").agg(
        F.sum("water_level").alias("s"), F.count("water_level").alias("c"),
        F.max("water_level").alias("mx"), F.min("water_level").alias("mn"),
        F.max("processed_at").alias("last"),
    )
    st = stations.where(F.col("river_name").isNotNull()).select("station_id", "river_name", "town")
    # station_id is unique in the station table, so a count of rows is the distinct count
    joined = st.join(per_station, "station_id", "left")
    aggs = [
        F.count("station_id").alias("station_count"),
        _mean("s", "c").alias("avg_water_level"),
        F.max("mx").alias("max_water_level"),
        F.min("mn").alias("min_water_level"),
    ]
    if freshness:
        aggs.append(F.max("last").alias("last_updated"))
    return (
        joined.groupBy("river_name", "town").agg(*aggs)
        .orderBy(F.col("avg_water_level").desc_nulls_last(), F.col("river_name").asc_nulls_last(),
                 F.col("town").asc_nulls_last())
        .limit(k)
    )


def warning_severity(warnings: DataFrame, freshness: bool = False) -> DataFrame:
    """Warnings and mean duration per severity label and level, by level."""
    aggs = [F.count(F.lit(1)).alias("warning_count"), F.avg("warning_duration_hours").alias("avg_duration_hours")]
    if freshness:
        aggs += [F.min("time_raised").alias("earliest_warning"), F.max("time_raised").alias("latest_warning"),
                 F.max("processed_at").alias("last_processed")]
    return warnings.groupBy("severity", "severity_level").agg(*aggs).orderBy(
        F.col("severity_level").asc_nulls_last(), F.col("severity").asc_nulls_last())


def daily_levels(historical: DataFrame, since: datetime = DAILY_SINCE, k: int = 100, freshness: bool = False) -> DataFrame:
    """Daily level statistics per station since ``since`` (UTC); the newest ``k`` groups."""
    rows = historical.where(F.col("reading_datetime") >= F.lit(since).cast("timestamp"))
    day = F.date_trunc("day", F.col("reading_datetime")).alias("reading_date")
    aggs = [F.avg("water_level").alias("daily_avg_level")]
    if freshness:
        aggs.append(F.avg("rolling_avg_3h").alias("daily_avg_rolling_3h"))
    aggs += [F.max("water_level").alias("daily_max_level"), F.min("water_level").alias("daily_min_level"),
             F.stddev_samp("water_level").alias("daily_std_level")]
    if freshness:
        aggs.append(F.count(F.lit(1)).alias("reading_count"))
    return (
        rows.groupBy(day, "station_id").agg(*aggs)
        .orderBy(F.col("reading_date").desc(), F.col("daily_avg_level").desc_nulls_last(), F.col("station_id").asc())
        .limit(k)
    )


HIGH_GROUP = ["station_id", "station_name", "latitude", "longitude", "river_name", "town", "risk_level"]


def high_risk_stations(features: DataFrame, k: int = 20, freshness: bool = False) -> DataFrame:
    """Top ``k`` stations by number of HIGH-risk readings."""
    aggs = [F.count(F.lit(1)).alias("risk_occurrence_count"), F.avg("water_level").alias("avg_risk_level"),
            F.avg("rolling_avg_3h").alias("avg_rolling_3h")]
    if freshness:
        aggs += [F.avg("level_change").alias("avg_level_change"), F.max("processed_at").alias("last_updated")]
    return (
        features.where(F.col("risk_level") == "HIGH").groupBy(*HIGH_GROUP).agg(*aggs)
        .orderBy(F.col("risk_occurrence_count").desc(), F.col("station_id").asc_nulls_last())
        .limit(k)
    )


def county_summary(areas: DataFrame, warnings: DataFrame, stations: DataFrame, freshness: bool = False) -> DataFrame:
    """Per county: distinct stations on its rivers, distinct warnings on its areas, mean station position.

    The mean is over the rows of areas LEFT JOIN warnings LEFT JOIN stations (by
    river name), so a station weighs once per warning row of its area.  With
    w(a) = max(1, warning rows of area a) it equals
    sum_a w(a) * lat_sum(river(a)) / sum_a w(a) * lat_count(river(a)).
    """
    a = areas.where(F.col("county").isNotNull()).select("area_id", "county", "river_or_sea")
    w_per_area = warnings.groupBy(F.col("flood_area_id").alias("area_id")).agg(
        F.count(F.lit(1)).alias("w_rows"), F.max("processed_at").alias("w_last"))
    s_per_river = stations.where(F.col("river_name").isNotNull()).groupBy(F.col("river_name").alias("river_or_sea")).agg(
        F.sum("latitude").alias("lat_sum"), F.count("latitude").alias("lat_n"),
        F.sum("longitude").alias("lon_sum"), F.count("longitude").alias("lon_n"),
        F.max("processed_at").alias("s_last"),
    )
    weighted = (
        a.join(w_per_area, "area_id", "left").join(s_per_river, "river_or_sea", "left")
        .withColumn("w", F.greatest(F.coalesce(F.col("w_rows"), F.lit(0)), F.lit(1)))
        .groupBy("county").agg(
            F.try_divide(F.sum(F.col("w") * F.col("lat_sum")), F.sum(F.col("w") * F.col("lat_n")).cast("double")).alias("avg_latitude"),
            F.try_divide(F.sum(F.col("w") * F.col("lon_sum")), F.sum(F.col("w") * F.col("lon_n")).cast("double")).alias("avg_longitude"),
            F.max("s_last").alias("stations_last_updated"),
            F.max("w_last").alias("warnings_last_updated"),
        )
    )
    st_count = (
        a.select("county", "river_or_sea").distinct()
        .join(stations.select(F.col("river_name").alias("river_or_sea"), "station_id").distinct(), "river_or_sea")
        .groupBy("county").agg(F.countDistinct("station_id").alias("station_count"))
    )
    w_count = (
        a.select("county", "area_id").distinct()
        .join(warnings.select(F.col("flood_area_id").alias("area_id"), "warning_id").distinct(), "area_id")
        .groupBy("county").agg(F.countDistinct("warning_id").alias("warning_count"))
    )
    out = (
        weighted.join(st_count, "county", "left").join(w_count, "county", "left")
        .select(
            "county",
            F.coalesce("station_count", F.lit(0)).alias("station_count"),
            F.coalesce("warning_count", F.lit(0)).alias("warning_count"),
            "avg_latitude", "avg_longitude",
            *(["stations_last_updated", "warnings_last_updated"] if freshness else []),
        )
    )
    return out.orderBy(F.col("warning_count").desc(), F.col("station_count").desc(), F.col("county").asc())


def feature_summary(features_typed: DataFrame, freshness: bool = False) -> DataFrame:
    """Feature rows per station type and risk level with means of level, change and rolling statistics."""
    aggs = [
        F.count(F.lit(1)).alias("record_count"), F.avg("water_level").alias("avg_water_level"),
        F.avg("level_change").alias("avg_level_change"), F.avg("rolling_avg_3h").alias("avg_rolling_3h"),
        F.avg("rolling_std_3h").alias("avg_rolling_std_3h"),
    ]
    if freshness:
        aggs.append(F.max("processed_at").alias("last_updated"))
    return features_typed.groupBy("station_type", "risk_level").agg(*aggs).orderBy(
        F.col("station_type").asc_nulls_last(), F.col("risk_level").asc_nulls_last())


def hourly_pattern(historical: DataFrame) -> DataFrame:
    """Mean level and reading count per UTC hour of day and month."""
    return historical.groupBy("hour", "month").agg(
        F.avg("water_level").alias("avg_water_level"), F.count(F.lit(1)).alias("reading_count")
    ).orderBy("month", "hour")


def _kpi(df: DataFrame, metric: str, value, last=None) -> DataFrame:
    cols = [F.lit(metric).alias("metric"), value.cast("string").alias("value")]
    if last is not None:
        cols.append(utc_text(last).alias("last_updated"))
    return df.agg(*cols)


def dashboard_kpis(stations: DataFrame, warnings: DataFrame, features: DataFrame, levels: DataFrame,
                   freshness: bool = False) -> DataFrame:
    """Four headline figures as text (metric, value[, last_updated])."""
    tag = " (Delta)" if freshness else ""
    last = (lambda: F.max("processed_at")) if freshness else (lambda: None)
    high = features.where(F.col("risk_level") == "HIGH")
    parts = [
        _kpi(stations, f"Total Stations{tag}", F.countDistinct("station_id"), last()),
        _kpi(warnings, f"Active Warnings{tag}", F.count(F.lit(1)), last()),
        _kpi(high, f"High Risk Stations{tag}", F.countDistinct("station_id"), last()),
        _kpi(levels, f"Latest Reading Time{tag}", utc_text(F.max("reading_datetime")), last()),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def table_freshness(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count and first and last processing time of each named serving table."""
    out = None
    for name, df in tables.items():
        part = df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("record_count"),
                      F.min("processed_at").alias("first_processed"), F.max("processed_at").alias("last_processed"))
        out = part if out is None else out.unionByName(part)
    return out


def station_completeness(stations: DataFrame) -> DataFrame:
    """One-row completeness check of the station table.

    ``stations_with_coords`` and ``stations_with_river`` are 0/1 presence flags
    (a distinct count over a CASE that yields only 1); ``coords_count`` and
    ``river_count`` are the true row counts beside them.
    """
    return stations.agg(
        F.countDistinct("station_type").alias("unique_station_types"),
        F.countDistinct(F.when(F.col("latitude").isNotNull(), F.lit(1))).alias("stations_with_coords"),
        F.countDistinct(F.when(F.col("river_name").isNotNull(), F.lit(1))).alias("stations_with_river"),
        F.count("latitude").alias("coords_count"),
        F.count("river_name").alias("river_count"),
        F.min("processed_at").alias("first_processed"),
        F.max("processed_at").alias("last_processed"),
    )


def partition_profile(historical: DataFrame, k: int = 50, table_name: str = "historical_readings_delta") -> DataFrame:
    """Readings per station, year and month with first and last time; the ``k`` newest and largest."""
    return (
        historical.groupBy("station_id", "year", "month").agg(
            F.count(F.lit(1)).alias("record_count"),
            F.min("reading_datetime").alias("earliest_reading"),
            F.max("reading_datetime").alias("latest_reading"),
        )
        .select(F.lit(table_name).alias("table_name"), "station_id", "year", "month", "record_count",
                "earliest_reading", "latest_reading")
        .orderBy(F.col("year").desc(), F.col("month").desc(), F.col("record_count").desc(), F.col("station_id").asc())
        .limit(k)
    )


def measures_level() -> Column:
    """Whether a measure is one of levels: the word after the station in its name."""
    return F.get(F.split(last_segment("measure"), "-"), 1) == "level"


def level_readings(readings: DataFrame) -> DataFrame:
    """Readings of level measures, without the -999 marker."""
    return readings.where(measures_level() & (F.col("water_level").isNull() | (F.col("water_level") != -999)))


def measure_quantile(historical: DataFrame, q: float = 0.9) -> DataFrame:
    """Per measure the exact ``q`` quantile of its historical levels (smallest v with >= q*n levels <= v).

    Levels are first counted per (measure, value), so the ordered window runs
    over each measure's distinct values rather than its readings.
    """
    num, den = Fraction(str(q)).numerator, Fraction(str(q)).denominator
    counts = historical.where(F.col("water_level").isNotNull()).groupBy("measure", "water_level").agg(
        F.count(F.lit(1)).alias("c"))
    w = Window.partitionBy("measure")
    cum = counts.select(
        "measure", "water_level",
        F.sum("c").over(w.orderBy("water_level").rowsBetween(Window.unboundedPreceding, 0)).alias("cum"),
        F.sum("c").over(w).alias("n"),
    )
    return cum.where(F.col("cum") * den >= F.col("n") * num).groupBy("measure").agg(
        F.min("water_level").alias("measure_q90"))


def warnings_in_force(warning_items: DataFrame, areas: DataFrame) -> DataFrame:
    """Per river, the distinct warnings of the latest poll with severity level 1 to 3 on its areas."""
    latest = warning_items.agg(F.max("date")).first()[0]
    live = warning_items.where((F.col("date") == F.lit(latest)) & F.col("severity_level").between(1, 3))
    return (
        live.select(trim_spaces("flood_area_id").alias("area_id"), last_segment("id").alias("warning_id"))
        .join(areas.select("area_id", "river_or_sea"), "area_id")
        .groupBy(F.col("river_or_sea").alias("river_name")).agg(F.countDistinct("warning_id").alias("warnings_in_force"))
    )


def station_alerts(stations: DataFrame, levels: DataFrame, historical: DataFrame, warning_items: DataFrame,
                   areas: DataFrame) -> DataFrame:
    """Level measures whose newest reading is at or above their own 0.9 quantile while a warning is in force on the river."""
    newest = latest_per_key(
        level_readings(levels).where(F.col("reading_datetime").isNotNull()).select(
            "station_id", "measure", "reading_id", "reading_datetime", "water_level"),
        ["measure"], [F.col("reading_datetime"), F.col("reading_id")])
    return (
        stations.where(F.col("river_name").isNotNull()).select("station_id", "station_name", "river_name")
        .join(newest, "station_id")
        .join(measure_quantile(level_readings(historical)), "measure")
        .join(warnings_in_force(warning_items, areas), "river_name")
        .where(F.col("water_level") >= F.col("measure_q90"))
        .select("station_id", "station_name", "river_name", "measure", "reading_id", "reading_datetime", "water_level",
                "measure_q90", "warnings_in_force")
    )


def run_station_alerts(spark: SparkSession, root: str) -> DataFrame:
    t = FeedTables(spark, root)
    return station_alerts(t.stations, t.water_levels, t.historical_base, t.raw("warning_items"), t.areas)


def warning_episodes(warning_items: DataFrame) -> DataFrame:
    """One row per warning episode (warning id and raise time) across the polls that saw it.

    Counts the polls and rows, the first and last poll date, the distinct
    severity levels, the most severe level (1 is most severe) and the level of
    the latest poll (the greatest level when one poll shows several).  A null or
    unparseable raise time forms its own episode per warning.
    """
    rows = warning_items.select(
        last_segment("id").alias("warning_id"),
        parse_iso_time("time_raised").alias("time_raised"),
        "severity_level", "date",
    )
    return rows.groupBy("warning_id", "time_raised").agg(
        F.countDistinct("date").alias("polls"),
        F.count(F.lit(1)).alias("rows"),
        F.min("date").alias("first_poll"),
        F.max("date").alias("last_poll"),
        F.countDistinct("severity_level").alias("severity_levels"),
        F.min("severity_level").alias("most_severe_level"),
        F.max(F.struct("date", "severity_level"))["severity_level"].alias("latest_severity_level"),
    )


def river_daily_trend(stations: DataFrame, historical: DataFrame) -> DataFrame:
    """Per river and UTC day: mean change from each level measure's previous reading, readings and stations.

    A positive mean means the river was rising that day.
    """
    rows = station_series(level_readings(historical), key="measure", with_change=True).join(
        stations.where(F.col("river_name").isNotNull()).select("station_id", "river_name"), "station_id")
    return rows.groupBy("river_name", F.to_date("reading_datetime").alias("reading_date")).agg(
        F.avg("level_change").alias("avg_level_change"),
        F.count(F.lit(1)).alias("reading_count"),
        F.countDistinct("station_id").alias("station_count"),
    )


def run_river_daily_trend(spark: SparkSession, root: str) -> DataFrame:
    t = FeedTables(spark, root)
    return river_daily_trend(t.stations, t.historical_base)


def county_risk_daily(features: DataFrame, areas: DataFrame, warnings: DataFrame) -> DataFrame:
    """Per county and UTC day: distinct stations on its rivers with HIGH readings, and warning episodes
    (warning id and raise time) raised on its areas; a county-day with either appears, the other count 0."""
    counties = areas.where(F.col("county").isNotNull())
    high = (
        features.where(F.col("risk_level") == "HIGH")
        .select(F.col("river_name").alias("river_or_sea"), "station_id", F.to_date("reading_datetime").alias("day"))
        .distinct()
        .join(counties.select("county", "river_or_sea").distinct(), "river_or_sea")
        .groupBy("county", "day").agg(F.countDistinct("station_id").alias("high_risk_stations"))
    )
    raised = (
        warnings.where(F.col("time_raised").isNotNull())
        .select(F.col("flood_area_id").alias("area_id"), "warning_id", "time_raised", F.to_date("time_raised").alias("day"))
        .join(counties.select("area_id", "county"), "area_id")
        .groupBy("county", "day").agg(F.countDistinct("warning_id", "time_raised").alias("warnings_raised"))
    )
    return high.join(raised, ["county", "day"], "full").select(
        "county", "day",
        F.coalesce("high_risk_stations", F.lit(0)).alias("high_risk_stations"),
        F.coalesce("warnings_raised", F.lit(0)).alias("warnings_raised"),
    )


def run_county_risk_daily(spark: SparkSession, root: str) -> DataFrame:
    t = FeedTables(spark, root)
    return county_risk_daily(t.features, t.areas, t.warnings)


def run_warning_episodes(spark: SparkSession, root: str) -> DataFrame:
    return warning_episodes(FeedTables(spark, root).raw("warning_items"))


SERVING_TABLE_NAMES = {
    "stations_delta": "stations",
    "water_levels_delta": "water_levels",
    "historical_readings_delta": "historical_times",
    "flood_warnings_delta": "warnings",
    "flood_areas_delta": "areas",
}


# Runners: (spark, root) -> DataFrame over the landed tables under ``root``.

def run_station_overview(spark: SparkSession, root: str) -> DataFrame:
    return station_overview(FeedTables(spark, root).stations)


def run_station_overview_delta(spark: SparkSession, root: str) -> DataFrame:
    return station_overview(FeedTables(spark, root).stations, freshness=True)


def run_river_levels(spark: SparkSession, root: str) -> DataFrame:
    t = FeedTables(spark, root)
    return river_levels(t.stations, t.water_levels)


def run_river_levels_delta(spark: SparkSession, root: str) -> DataFrame:
    t = FeedTables(spark, root)
    return river_levels(t.stations, t.water_levels, freshness=True)


def run_warning_severity(spark: SparkSession, root: str) -> DataFrame:
    return warning_severity(FeedTables(spark, root).warnings)


def run_warning_severity_delta(spark: SparkSession, root: str) -> DataFrame:
    return warning_severity(FeedTables(spark, root).warnings, freshness=True)


def run_daily_levels(spark: SparkSession, root: str) -> DataFrame:
    return daily_levels(FeedTables(spark, root).historical_times)


def run_daily_levels_delta(spark: SparkSession, root: str) -> DataFrame:
    return daily_levels(FeedTables(spark, root).historical, freshness=True)


def run_high_risk_stations(spark: SparkSession, root: str) -> DataFrame:
    return high_risk_stations(FeedTables(spark, root).features)


def run_high_risk_stations_delta(spark: SparkSession, root: str) -> DataFrame:
    return high_risk_stations(FeedTables(spark, root).features, freshness=True)


def run_county_summary(spark: SparkSession, root: str) -> DataFrame:
    t = FeedTables(spark, root)
    return county_summary(t.areas, t.warnings, t.stations)


def run_county_summary_delta(spark: SparkSession, root: str) -> DataFrame:
    t = FeedTables(spark, root)
    return county_summary(t.areas, t.warnings, t.stations, freshness=True)


def run_feature_summary(spark: SparkSession, root: str) -> DataFrame:
    return feature_summary(FeedTables(spark, root).features_typed)


def run_feature_summary_delta(spark: SparkSession, root: str) -> DataFrame:
    return feature_summary(FeedTables(spark, root).features_typed, freshness=True)


def run_hourly_pattern(spark: SparkSession, root: str) -> DataFrame:
    return hourly_pattern(FeedTables(spark, root).historical_times)


def run_dashboard_kpis(spark: SparkSession, root: str) -> DataFrame:
    t = FeedTables(spark, root)
    return dashboard_kpis(t.stations, t.warnings, t.features, t.water_levels)


def run_dashboard_kpis_delta(spark: SparkSession, root: str) -> DataFrame:
    t = FeedTables(spark, root)
    return dashboard_kpis(t.stations, t.warnings, t.features, t.water_levels, freshness=True)


def run_table_freshness(spark: SparkSession, root: str) -> DataFrame:
    t = FeedTables(spark, root)
    return table_freshness({name: getattr(t, attr) for name, attr in SERVING_TABLE_NAMES.items()})


def run_station_completeness(spark: SparkSession, root: str) -> DataFrame:
    return station_completeness(FeedTables(spark, root).stations)


def run_partition_profile(spark: SparkSession, root: str) -> DataFrame:
    return partition_profile(FeedTables(spark, root).historical_times)
