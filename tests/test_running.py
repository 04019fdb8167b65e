"""Figures from summaries equal those over everything, however the history is split."""

from __future__ import annotations

import bisect

from pyspark.sql import functions as F

from riverlake.plans import running
from riverlake.session import run_folder
from riverlake.sources.tables import read_table

READING = "id string, date_time string, measure string, value double, date string"


def _readings(spark, rows):
    return spark.createDataFrame([(f"r/m/2024-01-0{i}T00:00:00Z", t, "m", v, d) for i, t, v, d in rows], READING)


def test_corrections_and_repeats_added_date_by_date(spark):
    good, bad, nan = "2024-01-01T00:00:00Z", "no time", float("nan")
    # made-up deliveries: a correction, a repeat, a value withdrawn, one that comes back, one whose time breaks, one that can't be compared
    readings = _readings(spark, [
        (1, good, 1.0, "a"), (2, good, 2.0, "a"), (2, good, 1.5, "a"), (3, bad, 9.0, "a"),
        (1, good, 5.0, "b"), (2, good, 2.0, "b"), (4, good, None, "b"),
        (1, good, None, "c"), (2, bad, 2.0, "c"), (5, good, nan, "d"), (1, good, 7.0, "d")])
    expected = [("a", 2.0, 2.0, 2), ("b", 5.0, 5.0, 2), ("c", None, None, 0), ("d", "nan", "nan", 2)]
    for batches in (["abcd"], ["a", "b", "c", "d", "d"], ["ab", "cd"]):
        table = run_folder(spark, "test-changes")
        for batch in batches:
            running.add_readings(readings.where(F.col("date").isin(list(batch))), table)
        rows = running.threshold_history(spark, table, readings).orderBy("date").collect()
        assert [tuple("nan" if v != v else v for v in r) for r in rows] == expected


def test_thresholds_of_a_sample_stay_near_their_ranks(spark, sf001, monkeypatch):
    monkeypatch.setattr(running, "SAMPLE", 1024)
    readings = read_table(spark, sf001, "reading_items").where("feed = 'historical-readings'").cache()
    table = run_folder(spark, "test-changes")
    running.add_readings(readings, table)
    last = running.threshold_history(spark, table, readings).orderBy(F.col("date").desc()).first()
    values = sorted(r[0] for r in readings.groupBy("id").agg(F.max(F.struct("date", "value", "date_time")).alias("r")).where(
        "r.value is not null and try_cast(r.date_time as timestamp) is not null").select("r.value").collect())
    assert last["n_values"] == len(values) > 8 * 1024
    for name, q in (("high", 0.9), ("medium", 0.7)):
        low, high = bisect.bisect_left(values, last[name]) + 1, bisect.bisect_right(values, last[name])
        assert low <= high and low - 0.06 * len(values) <= q * len(values) <= high + 0.06 * len(values)
    readings.unpersist()


def test_late_readings_count_on_their_own_day(spark):
    table = run_folder(spark, "test-days")
    first = _readings(spark, [(1, "2024-01-01T00:00:00Z", 1.0, "a"), (1, "2024-01-08T00:00:00Z", None, "a")])
    late = _readings(spark, [(1, "2024-01-01T10:00:00Z", 1.0, "b"), (2, "2024-01-02T00:00:00Z", 1.0, "b")]).withColumn(
        "measure", F.concat(F.lit("n"), F.substring("id", 13, 2)))
    for batch in ("a", "b", "b"):
        running.add_station_days(first if batch == "a" else late, table, batch)
    assert [tuple(r)[1:] for r in running.station_trend(spark, table).orderBy("day").collect()] == [(2, 2, 2), (1, 3, 3), (1, 2, 3)]
