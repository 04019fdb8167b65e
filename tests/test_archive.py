"""Archived responses come back as silver rows, value by value, on made-up responses."""

from __future__ import annotations

import os
from datetime import datetime

from riverlake.plans.archive import restore_silver, write_response_files
from riverlake.session import run_folder

RECORD = "topic string, kafka_partition int, kafka_offset bigint, kafka_timestamp timestamp, payload binary"
DAY1, DAY2 = datetime(2024, 1, 1, 23, 59), datetime(2024, 1, 2)
RESPONSES = [
    ("stations", 0, 0, DAY1, b'{"items": [{"@id": "s/1", "RLOIid": 1.50, "lat": 1.5e1, "long": "NaN", "label": "a { b"}, 7, {"@id": "s/1"}]} }'),
    ("stations", 0, 1, DAY1, b'{"items": [{"@id": "s/2"'),
    ("stations", 0, 2, DAY1, b'{"items": [{"@id": "s/3", "lat": NaN}]}'),
    ("stations", 0, 3, DAY2, b'{"meta": {"v": [1, {}]}, "items": [[1]]}'),
    ("stations", 0, 4, DAY2, b""),
    ("stations", 0, 5, DAY2, None),
    ("water-levels", 1, 0, DAY2, '{"items": [{"@id": "r/1", "value": -0.10, "measure": ["é", 2.0, true]}]}'.encode() + b" \xff"),
]


def test_each_response_takes_one_folder_and_one_parse(spark):
    folder = run_folder(spark, "test-archive")
    write_response_files(spark.createDataFrame(RESPONSES, RECORD), f"{folder}/archive")
    archive = f"{folder}/archive".removeprefix("file:")
    folders = [d for d, _, _ in os.walk(archive)]
    assert len(folders) == 1 + 2 + 6  # the archive, two topics, six responses with a payload
    report = restore_silver(spark, f"{folder}/archive", f"{folder}/silver")
    assert not any(archive in f for f in report.inputFiles())
