"""The flood-risk model sees nothing of the reading that it predicts."""

from __future__ import annotations

from datetime import datetime, timedelta

from riverlake.plans.model import FEATURES, flood_risk_model, reading_features

START = datetime(2024, 1, 1)


def _features(spark, levels):
    rows = [(f"r{i:03d}", "https://h/id/measures/S1-level-stage-i-15_min-m", "S1", START + timedelta(minutes=15 * i), v)
            for i, v in enumerate(levels)]
    historical = spark.createDataFrame(
        rows, "reading_id string, measure string, station_id string, reading_datetime timestamp, water_level double")
    stations = spark.createDataFrame([("S1", 51.0, 0.5, "River X")], "station_id string, latitude double, longitude double, river_name string")
    warnings = spark.createDataFrame([("W1", "A1", START), ("W2", "A1", START + timedelta(days=1))],
                                     "warning_id string, flood_area_id string, time_raised timestamp")
    areas = spark.createDataFrame([("A1", "River X")], "area_id string, river_or_sea string")
    return reading_features(historical, stations, warnings, areas)


def test_features_hold_nothing_of_the_reading_or_later_ones(spark):
    levels = [float(i % 7) for i in range(120)]
    changed = levels[:100] + [v + 50 for v in levels[100:]]
    before, after = ({r["reading_id"]: tuple(r[f] for f in FEATURES) for r in _features(spark, v).collect()} for v in (levels, changed))
    assert len(before) == 120 and all(before[f"r{i:03d}"] == after[f"r{i:03d}"] for i in range(101))
    assert before["r101"] != after["r101"]
    warnings = FEATURES.index("river_warnings")
    assert before["r095"][warnings] == 0 and before["r096"][warnings] == 1  # raised the day before, not on the same day


def test_model_is_measured_on_later_readings(spark):
    levels = [float(i // 10 % 5) for i in range(400)]
    found = {r["metric"]: r["value"] for r in flood_risk_model(_features(spark, levels)).collect()}
    assert found["train_rows"] + found["test_rows"] == 400 and 70 <= found["test_rows"] <= 90
    assert 0.5 < found["test_auc"] <= 1
