"""Bucketed station windows against a brute-force computation on hand-made series."""

from __future__ import annotations

import math
import random
from datetime import datetime, timedelta

import pytest

from riverlake.operators.series import station_series

T0 = datetime(2024, 1, 1, 21, 0)


def _brute(rows):
    """rows: (station, id, time, level) -> {id: (avg, std, change)} over [t - 3h, t] and previous row."""
    out = {}
    by_station = {}
    for r in rows:
        by_station.setdefault(r[0], []).append(r)
    for series in by_station.values():
        series.sort(key=lambda r: (r[2], r[1]))
        for i, (_, rid, t, v) in enumerate(series):
            frame = [x[3] for x in series if t - timedelta(hours=3) <= x[2] <= t and x[3] is not None]
            avg = sum(frame) / len(frame) if frame else None
            std = None
            if len(frame) >= 2:
                m = sum(frame) / len(frame)
                std = math.sqrt(sum((x - m) ** 2 for x in frame) / (len(frame) - 1))
            prev = series[i - 1][3] if i > 0 else None
            change = v - prev if (i > 0 and v is not None and prev is not None) else None
            out[rid] = (avg, std, change)
    return out


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


def _check(spark, rows):
    df = spark.createDataFrame(rows, "station_id string, reading_id string, reading_datetime timestamp, water_level double")
    got = {r["reading_id"]: (r["rolling_avg"], r["rolling_std"], r["level_change"])
           for r in station_series(df, with_std=True, with_change=True).collect()}
    want = _brute(rows)
    assert set(got) == set(want)
    for k in want:
        assert all(_close(a, b) for a, b in zip(got[k], want[k])), (k, got[k], want[k])


def test_edges_of_the_three_hour_frame(spark):
    rows = [
        ("A", "a1", T0, 1.0),
        ("A", "a2", T0 + timedelta(hours=3), 3.0),               # exactly three hours later: both in frame
        ("A", "a3", T0 + timedelta(hours=3, seconds=1), None),  # null level
        ("A", "a4", T0 + timedelta(hours=9), 5.0),              # gap across midnight, longer than the frame
        ("A", "a5", T0 + timedelta(hours=9), 7.0),              # same time, later id
        ("B", "b1", T0, 2.0),                                   # a single reading
    ]
    _check(spark, rows)


def test_random_series_across_many_days(spark):
    rnd = random.Random(7)
    rows = []
    for s in ["hot", "x", "y"]:
        n = 400 if s == "hot" else 40
        for i in range(n):
            t = T0 + timedelta(minutes=15 * rnd.randint(0, 2000))
            v = None if rnd.random() < 0.1 else round(rnd.uniform(-1, 5), 3)
            rows.append((s, f"{s}{i}", t, v))
    _check(spark, rows)


@pytest.mark.parametrize("hours", [1, 30])
def test_spans_shorter_and_longer_than_a_bucket(spark, hours):
    rows = [("A", f"r{i}", T0 + timedelta(hours=5 * i), float(i)) for i in range(20)]
    df = spark.createDataFrame(rows, "station_id string, reading_id string, reading_datetime timestamp, water_level double")
    got = {r["reading_id"]: r["rolling_avg"] for r in station_series(df, span=timedelta(hours=hours)).collect()}
    for _, rid, t, _v in rows:
        frame = [x[3] for x in rows if t - timedelta(hours=hours) <= x[2] <= t]
        assert _close(got[rid], sum(frame) / len(frame))


def test_frame_before_the_current_time(spark):
    rows = [("A", "a1", T0, 1.0), ("A", "a2", T0 + timedelta(hours=1), 3.0), ("A", "a3", T0 + timedelta(hours=1), 5.0),
            ("A", "a4", T0 + timedelta(hours=4), 7.0), ("A", "a5", T0 + timedelta(hours=4, minutes=1), None)]
    df = spark.createDataFrame(rows, "station_id string, reading_id string, reading_datetime timestamp, water_level double")
    got = {r["reading_id"]: (r["rolling_avg"], r["rolling_count"])
           for r in station_series(df, with_count=True, include_current=False).collect()}
    for _, rid, t, _v in rows:
        frame = [x[3] for x in rows if t - timedelta(hours=3) <= x[2] < t and x[3] is not None]
        want = (sum(frame) / len(frame) if frame else None, len(frame))
        assert _close(got[rid][0], want[0]) and got[rid][1] == want[1], (rid, got[rid], want)
