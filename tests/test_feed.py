"""Feed envelopes: payload rules on hand-made payloads, and the feed jobs against plain Python."""

from __future__ import annotations

import math

import pytest

# Made-up payloads for the test: valid, trailing text, truncated, arrays, bad bytes.
PAYLOADS = [
    (b'{"items": [{"@id": "https://h/id/stations/A1", "lat": 50.5}]} -- end of response --', None, 1),
    (b'  \n{"items": []}', None, 0),
    (b'{"meta": {}}', None, None),
    (b'{"items": [{"@id": "x"', "malformed", None),
    (b"[1, 2]", "malformed", None),
    (b"", "empty", None),
    (None, "null", None),
    (b'\xff\xfe{"items": []}', "malformed", None),
    (b'{"items": [{"@id": "caf\xc3\xa9 \xff"}]}', None, 1),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def feed_dir(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_a_time_without_a_date_is_no_time(spark):
    from riverlake.functions.times import parse_iso_time

    df = spark.createDataFrame([("10:30",), ("2024-01-02T10:30:00Z",), ("2024",)], "t string")
    assert [r[0] is None for r in df.select(parse_iso_time("t")).collect()] == [True, False, True]
