"""The versioned station register: old versions stay unchanged, bad requests fail cleanly."""

from __future__ import annotations

import tempfile
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from riverlake.operators import register as rg
from riverlake.plans.register_jobs import build_register, insert_rows, set_status


@pytest.fixture(scope="module")
def register(spark, odd):
    path = f"{tempfile.mkdtemp(prefix='riverlake-test-')}/register"
    dates = build_register(spark, odd, path)
    return path, dates


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_versions_are_fetch_dates(spark, register):
    path, dates = register
    hist = rg.history(spark, path).collect()
    assert [h["version"] for h in hist] == list(range(len(dates)))[::-1]
    assert [h["committed_at"] for h in hist][::-1] == [datetime.fromisoformat(d) for d in dates]
    assert all(h["operation"] == "WRITE" for h in hist)


def test_incremental_versions_equal_the_full_definition(spark, register, odd):
    from riverlake.sources.tables import read_table

    path, dates = register
    items = read_table(spark, odd, "station_items")
    for k, d in enumerate(dates):
        assert _rows(rg.read_version(spark, path, k).drop("_version")) == _rows(rg.register_rows(items, d))


def test_time_travel_errors(spark, register):
    path, dates = register
    with pytest.raises(ValueError):
        rg.read_version(spark, path, len(dates))
    with pytest.raises(ValueError):
        rg.read_as_of(spark, path, datetime(2000, 1, 1, tzinfo=timezone.utc))
    at_first = rg.read_as_of(spark, path, datetime.fromisoformat(dates[0]).replace(tzinfo=timezone.utc))
    assert _rows(at_first) == _rows(rg.read_version(spark, path, 0))


def test_commits_leave_older_versions_unchanged(spark, register):
    path, dates = register
    before = {v: _rows(rg.read_version(spark, path, v)) for v in range(len(dates))}
    last = len(dates) - 1
    some = [r[0] for r in rg.read_version(spark, path, last).select("station_id").limit(3).collect()]
    new = set_status(spark, path, some, "statusSuspended")
    assert new.where(F.col("station_id").isin(some) & (F.col("status") != "statusSuspended")).count() == 0
    assert new.count() == len(before[last])
    for v, rows in before.items():
        assert _rows(rg.read_version(spark, path, v)) == rows
    assert rg.history(spark, path).first()["operation"] == "UPDATE"


def test_mismatched_batch_is_rejected_whole(spark, register):
    path, _ = register
    versions_before = rg.versions(spark, path)
    last = rg.last_version(spark, path)
    good = rg.read_version(spark, path, last).drop("_version").limit(2)
    with pytest.raises(ValueError):
        insert_rows(spark, path, good.withColumn("phone", F.lit("0")))
    with pytest.raises(ValueError):
        insert_rows(spark, path, good.drop("town"))
    with pytest.raises(ValueError):
        insert_rows(spark, path, good.withColumn("latitude", F.col("latitude").cast("string")))
    assert rg.versions(spark, path) == versions_before
    added = insert_rows(spark, path, good.select(*reversed(good.columns)))
    assert added.count() == rg.read_version(spark, path, last).count() + 2


def test_row_operators_treat_unknown_conditions_as_no_match(spark):
    df = spark.createDataFrame([("a", "x"), ("b", None)], "station_id string, status string")
    cond = F.col("status").endswith("x")
    assert _rows(rg.delete_where(df, cond)) == [("b", None)]
    assert _rows(rg.update_where(df, cond, {"status": F.lit("y")})) == [("a", "y"), ("b", None)]
    assert rg.add_column(df, "phone", "string").columns[-1] == "phone"
