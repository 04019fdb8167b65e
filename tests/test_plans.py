"""Plan shape: filters and projections reach the scans, and the hot paths stay in the JVM."""

from __future__ import annotations

from riverlake.plans import reports
from riverlake.plans.context import FeedTables
from riverlake.plans.selections import latest_readings
from riverlake.sources.tables import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_feed_filter_reaches_the_reading_scan(spark, sf001):
    t = FeedTables(spark, sf001)
    plan = _plan(reports.river_levels(t.stations, t.water_levels))
    scans = [line for line in plan.splitlines() if "FileScan" in line and "reading_items" in line]
    assert scans and all("EqualTo(feed,water-levels)" in s for s in scans)


def test_reports_scan_only_their_tables(spark, sf001):
    t = FeedTables(spark, sf001)
    plan = _plan(reports.daily_levels(t.historical))
    assert "reading_items" in plan and "station_items" not in plan and "warning_items" not in plan


def test_no_python_in_report_and_feature_plans(spark, sf001):
    t = FeedTables(spark, sf001)
    for df in (reports.daily_levels(t.historical), latest_readings(read_table(spark, sf001, "reading_items")),
               reports.high_risk_stations(t.features)):
        plan = _plan(df)
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def _window_lists(line: str) -> list[str]:
    """Top-level bracket lists after ``Window``: expressions, then partition keys and/or ordering."""
    text = line[line.index("Window [") + len("Window "):]
    depth, lists, current = 0, [], ""
    for ch in text:
        if ch in "[(":
            if depth == 0 and ch == "[":
                current = ""
            depth += 1
        elif ch in "])":
            depth -= 1
            if depth == 0 and ch == "]":
                lists.append(current)
                continue
        if depth > 0:
            current += ch
    return lists


def _is_ordering(items: str) -> bool:
    return " ASC " in f"{items} " or " DESC " in f"{items} "


def _unpartitioned_windows(plan: str) -> list[str]:
    bad = []
    for line in plan.splitlines():
        if "Window [" not in line:
            continue
        specs = _window_lists(line)[1:]
        if not specs or not specs[0].strip() or _is_ordering(specs[0]):
            bad.append(line)
    return bad


def test_no_window_gathers_a_whole_table(spark, sf001):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from riverlake.plans import charts, selections

    probe = spark.range(4)
    assert _unpartitioned_windows(_plan(probe.withColumn("a", F.sum("id").over(Window.partitionBy()))))
    assert _unpartitioned_windows(_plan(probe.withColumn("a", F.sum("id").over(Window.orderBy("id")))))
    assert not _unpartitioned_windows(_plan(probe.withColumn("a", F.sum("id").over(Window.partitionBy(F.col("id") % 2)))))

    t = FeedTables(spark, sf001)
    jobs = [
        reports.river_levels(t.stations, t.water_levels), reports.county_summary(t.areas, t.warnings, t.stations),
        reports.daily_levels(t.historical), t.features, charts.level_heatmap(t.water_levels, t.stations),
        charts.top_station_series(t.historical), selections.latest_readings(read_table(spark, sf001, "reading_items")),
        selections.measure_gaps(read_table(spark, sf001, "reading_items")),
    ]
    for df in jobs:
        assert not _unpartitioned_windows(_plan(df))


def test_profile_counts_rows_and_ids_without_moving_them(spark):
    from riverlake.plans.medallion import table_profile

    # made-up rows: an exact copy, one id with two texts, and missing ids or key parts
    items = spark.createDataFrame([("a", "x"), ("a", "x"), ("a", "y"), (None, "x"), ("b", None)], "id string, label string")
    records = spark.createDataFrame([("t", 0, 1), ("t", 0, 1), ("t", 0, 11), ("t", 1, 1), ("t", None, 1)],
                                    "topic string, kafka_partition int, kafka_offset long")
    profile = table_profile({"area_items": items, "feed_messages": records})
    assert sorted(map(tuple, profile.collect())) == [("area_items", 5, 2, 1), ("feed_messages", 5, 3, 1)]
    moved = [line for line in profile._jdf.queryExecution().executedPlan().toString().split("\n") if "Exchange hashpartitioning" in line]
    assert moved and not any(f"{column}#" in line for line in moved for column in ("id", "topic", "label"))
