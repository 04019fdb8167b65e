"""Text and time cleaning on hand-written values, including odd ones."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from riverlake.functions import last_segment, parse_iso_time, station_from_measure, title_case, trim_spaces


def test_title_case_splits_on_spaces_only(spark):
    df = spark.createDataFrame(
        [(" stoke-on-TRENT ",), ("RIVER  nant\tsel",), ("\tx y",), ("ÉCOLE élan",), ("",), (None,)], "s string")
    got = [r[0] for r in df.select(title_case("s")).collect()]
    assert got == ["Stoke-on-trent", "River  Nant\tsel", "\tx Y", "École Élan", "", None]


def test_trim_keeps_tabs_and_newlines(spark):
    df = spark.createDataFrame([("  a\t \n",), (None,)], "s string")
    assert [r[0] for r in df.select(trim_spaces("s")).collect()] == ["a\t \n", None]


def test_uri_segments(spark):
    df = spark.createDataFrame(
        [("https://h/id/measures/E2529-level-stage-i-15_min-mASD",), ("plain",), ("https://h/id/stations/",), (None,)],
        "m string")
    got = [tuple(r) for r in df.select(last_segment("m"), station_from_measure("m")).collect()]
    assert got == [("E2529-level-stage-i-15_min-mASD", "E2529"), ("plain", "plain"), ("", ""), (None, None)]


def test_iso_times_honour_zone_and_fraction(spark):
    rows = [("2023-12-01T01:45:00Z",), ("2023-12-01T01:45:00.250Z",), ("2023-12-01T01:45:00",),
            ("2023-12-01T01:45:00+01:00",), ("NaN",), ("",), (None,)]
    df = spark.createDataFrame(rows, "s string")
    got = [r[0] for r in df.select(parse_iso_time("s")).collect()]
    assert got == [datetime(2023, 12, 1, 1, 45), datetime(2023, 12, 1, 1, 45, 0, 250000), datetime(2023, 12, 1, 1, 45),
                   datetime(2023, 12, 1, 0, 45), None, None, None]


def test_station_type_takes_first_known_type(spark):
    from riverlake.operators.serving import station_type

    rows = [(["https://h/def/core/Station", "https://h/def/core/SingleLevel"],),
            (["https://h/def/core/Station"],), (None,),
            (["https://h/def/core/singlelevel", "https://h/def/core/Coastal", "https://h/def/core/Groundwater"],)]
    df = spark.createDataFrame(rows, "t array<string>")
    assert [r[0] for r in df.select(station_type(F.col("t"))).collect()] == ["SingleLevel", None, None, "Coastal"]
