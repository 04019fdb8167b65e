"""Chart datasets on hand-made edge cases and their laws on the tables."""

from __future__ import annotations

import math
import tempfile
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from riverlake.plans import charts
from riverlake.plans.context import FeedTables

STATION_SCHEMA = "station_id string, station_name string, latitude double, longitude double, river_name string, town string"
LEVEL_SCHEMA = "reading_id string, station_id string, water_level double"


def test_constant_level_gives_null_intensity(spark):
    st = spark.createDataFrame([("S1", "A", 50.0, -1.0, None, None), ("S2", "B", None, 1.0, None, None)], STATION_SCHEMA)
    lv = spark.createDataFrame([("r1", "S1", 2.0), ("r2", "S1", 2.0), ("r3", "S2", 5.0), ("r4", "S1", None)], LEVEL_SCHEMA)
    out = charts.level_heatmap(lv, st).collect()
    assert sorted(r["reading_id"] for r in out) == ["r1", "r2"]
    assert all(r["intensity"] is None and r["center_latitude"] == 50.0 for r in out)


def test_map_points_limit_before_dropping_unlocated(spark):
    rows = [(f"S{i:02d}", f"n{i}", None if i % 2 else 50.0 + i, 1.0, None, "T") for i in range(10)]
    st = spark.createDataFrame(rows, STATION_SCHEMA)
    out = charts.station_map_points(st, limit=4).collect()
    assert [r["station_id"] for r in out] == ["S00", "S02"]
    assert all(r["river_name"] == "N/A" and r["center_latitude"] == 51.0 for r in out)


def test_correlation_of_constant_month_is_null(spark):
    t0 = datetime(2024, 1, 1)
    rows = [(f"r{i}", "S1", t0 + timedelta(hours=7 * i), float(i % 5), (t0 + timedelta(hours=7 * i)).hour,
             ((t0 + timedelta(hours=7 * i)).isoweekday() % 7) + 1, (t0 + timedelta(hours=7 * i)).day, 1)
            for i in range(60)]
    df = spark.createDataFrame(rows, "reading_id string, station_id string, reading_datetime timestamp, "
                                     "water_level double, hour int, dayofweek int, day int, month int")
    cells = {(r["var_x"], r["var_y"]): r["correlation"] for r in charts.level_time_correlation(df).collect()}
    assert len(cells) == 25
    assert cells[("month", "month")] is None and cells[("value", "month")] is None
    assert cells[("value", "value")] == 1.0
    assert math.isclose(cells[("value", "hour")], cells[("hour", "value")])


def test_high_water_points_law(spark, sf001):
    t = FeedTables(spark, sf001)
    out = charts.high_water_points(t.water_levels, t.stations).collect()
    kept = charts._located_levels(t.water_levels, t.stations)
    levels = sorted(r[0] for r in kept.select("water_level").collect())
    threshold = out[0]["threshold"]
    n = len(levels)
    ranks = [i + 1 for i, v in enumerate(levels) if v == threshold]
    assert any(abs(r - math.ceil(0.9 * n)) <= 0.1 * n for r in ranks)
    assert len(out) == sum(1 for v in levels if v >= threshold)


def test_dashboard_summary_leaves_out_absent_tables(spark, sf001):
    t = FeedTables(spark, sf001)
    row = charts.dashboard_summary(spark, tempfile.mkdtemp(prefix="riverlake-test-") + "/doc",
                                   t.stations, None, t.water_levels).first()
    assert row["total_warnings"] is None and row["severity_counts"] is None
    assert '"total_stations"' in row["document"] and "total_warnings" not in row["document"]
    full = charts.dashboard_summary(spark, tempfile.mkdtemp(prefix="riverlake-test-") + "/doc",
                                    t.stations, t.warnings, t.water_levels).first()
    assert sum(full["severity_counts"].values()) == t.warnings.where(F.col("severity").isNotNull()).count()


def test_station_alerts_on_hand_made_rows(spark):
    from riverlake.plans.reports import station_alerts
    from riverlake.sources.tables import WARNING_ITEMS

    t0 = datetime(2024, 1, 1)
    # made-up stations, readings, areas and warnings for the test
    stations = spark.createDataFrame(
        [("S1", "One", "Avon"), ("S2", "Two", "Avon"), ("S3", "Three", "Dee"), ("S4", "Four", None)],
        "station_id string, station_name string, river_name string")
    history = spark.createDataFrame(
        [(s, float(v)) for s in ("S1", "S2", "S3", "S4") for v in range(1, 11)], "station_id string, water_level double").withColumn(
        "measure", F.concat("station_id", F.lit("-level-stage")))
    levels = spark.createDataFrame(
        [("r1", "S1", t0, 9.5), ("r0", "S1", t0 - timedelta(hours=1), 1.0), ("r2", "S2", t0, 5.0),
         ("r3", "S3", t0, 10.0), ("r4", "S4", t0, 10.0)],
        "reading_id string, station_id string, reading_datetime timestamp, water_level double").withColumn(
        "measure", F.concat("station_id", F.lit("-level-stage")))
    flow = levels.select("reading_id", "station_id", "reading_datetime", F.lit(99.0).alias("water_level"),
                         F.concat("station_id", F.lit("-flow-mean")).alias("measure"))
    areas = spark.createDataFrame([("A1", "Avon"), ("A2", "Dee")], "area_id string, river_or_sea string")
    warn = [("https://h/id/floods/A1", "A1", 2, "2024-01-02"), ("https://h/id/floods/A2", "A2", 4, "2024-01-02"),
            ("https://h/id/floods/A2", "A2", 1, "2024-01-01")]
    warnings = spark.createDataFrame(warn, "id string, flood_area_id string, severity_level int, date string")
    for f in WARNING_ITEMS:
        if f.name not in warnings.columns:
            warnings = warnings.withColumn(f.name, F.lit(None).cast(f.dataType))
    out = station_alerts(stations, levels.unionByName(flow), history, warnings, areas).collect()
    assert [(r["station_id"], r["reading_id"], r["measure_q90"], r["warnings_in_force"]) for r in out] == [
        ("S1", "r1", 9.0, 1)]


def test_dashboard_summary_of_empty_tables(spark, sf001):
    t = FeedTables(spark, sf001)
    row = charts.dashboard_summary(spark, tempfile.mkdtemp(prefix="riverlake-test-") + "/doc",
                                   t.stations.limit(0), t.warnings.limit(0), t.water_levels.limit(0)).first()
    assert (row["total_stations"], row["total_warnings"], row["severity_counts"]) == (0, 0, {})
    assert row["min_level"] is None and row["max_level"] is None
