"""Hand-written edge cases for the refinement steps and reports."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime


from riverlake.functions import id_from_uri
from riverlake.operators.gold import gold_flood_warnings
from riverlake.operators.serving import serving_warnings
from riverlake.plans.reports import county_summary
from riverlake.sources.part_files import recover_part_files
from riverlake.sources.tables import WARNING_ITEMS

NOW = datetime(2024, 5, 1)


def _warnings(spark, rows):
    """Warning item rows from dicts, absent fields null."""
    names = [f.name for f in WARNING_ITEMS]
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], WARNING_ITEMS)


def test_part_files_with_binary_prefixes_and_two_records(spark):
    folder = tempfile.mkdtemp(prefix="riverlake-test-")
    # made-up bronze records, each preceded by bytes that are not UTF-8
    first = b'{"data":"{\\"items\\": []}","kafka_timestamp":"2024-01-01T00:00:00.000Z","ingest_timestamp":"2024-05-01T00:00:00.000Z"}'
    second = b'{"data":"x","kafka_timestamp":"2024-01-02T00:00:00.000Z","ingest_timestamp":"2024-05-01T00:00:00.000Z"}'
    with open(os.path.join(folder, "part-00000"), "wb") as out:
        out.write(b"\x00\xff\xfe\x81junk" + first + b"\n\xc3" + second)
        # a record without payload, one cut short, and a whole one right after it
        out.write(b"\xff" + second.replace(b'"data":"x",', b"").replace(b"01-02", b"01-03") + second[:30] + second.replace(b"01-02", b"01-04"))
    rows = sorted(recover_part_files(spark, folder).collect(), key=lambda r: r["kafka_timestamp"])
    assert [r["data"] for r in rows] == ['{"items": []}', "x", None, "x"]
    assert rows[1]["kafka_timestamp"] == datetime(2024, 1, 2)


def test_id_from_uri_gives_empty_text_for_missing_ids(spark):
    df = spark.createDataFrame([("https://h/id/stations/E1",), ("https://h/id/stations/",), (None,)], "u string")
    assert [r[0] for r in df.select(id_from_uri("u")).collect()] == ["E1", "", ""]


def test_gold_warning_times_never_fail(spark):
    df = _warnings(spark, [{"id": " https://h/id/floods/A ", "time_raised": "x", "time_message_changed": " 2024-01-02T03:04:05 ",
                            "severity": " Flood alert ", "date": "2024-01-02"}])
    row = gold_flood_warnings(df, NOW).first()
    assert row["time_raised"] is None and row["time_message_changed"] == datetime(2024, 1, 2, 3, 4, 5)
    assert row["id"] == "https://h/id/floods/A" and row["severity"] == "Flood alert"


def test_duration_is_floored_at_zero_and_repeats_collapse(spark):
    base = {"id": "https://h/id/floods/A", "time_raised": "2024-01-02T00:00:00", "time_message_changed": "2024-01-01T23:59:26"}
    df = _warnings(spark, [dict(base, date="2024-01-02"), dict(base, date="2024-01-03"),
                           dict(base, id="https://h/id/floods/B", time_message_changed=None, date="2024-01-02")])
    rows = {r["warning_id"]: r["warning_duration_hours"] for r in serving_warnings(df, NOW).collect()}
    assert rows == {"A": 0.0, "B": None}


def test_county_mean_is_weighted_by_warning_rows(spark):
    # made-up county: area A1 with three warnings and a station at 50, area A2 with none and a station at 54
    areas = spark.createDataFrame([("A1", "Shire", "River X", NOW), ("A2", "Shire", "River Y", NOW)],
                                  "area_id string, county string, river_or_sea string, processed_at timestamp")
    warnings = spark.createDataFrame([("W1", "A1", NOW), ("W2", "A1", NOW), ("W3", "A1", NOW)],
                                     "warning_id string, flood_area_id string, processed_at timestamp")
    stations = spark.createDataFrame([("S1", "River X", 50.0, 1.0, NOW), ("S2", "River Y", 54.0, 2.0, NOW)],
                                     "station_id string, river_name string, latitude double, longitude double, processed_at timestamp")
    row = county_summary(areas, warnings, stations).first()
    assert (row["county"], row["station_count"], row["warning_count"]) == ("Shire", 2, 3)
    assert row["avg_latitude"] == 51.0 and row["avg_longitude"] == 1.25
