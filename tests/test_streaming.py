"""Streaming jobs: restarts add nothing twice, and any split of the input gives the batch answer."""

from __future__ import annotations

import random
import tempfile

import os

import pyarrow as pa
import pyarrow.parquet as pq
from riverlake.plans.selections import latest_readings
from riverlake.sources.tables import read_table, table_path


def _arrow(root: str, name: str) -> pa.Table:
    return pq.read_table(table_path(root, name))


def test_replay_continues_in_the_middle_of_a_partition(spark):
    from datetime import datetime

    from riverlake.session import run_folder
    from riverlake.streaming import replay

    # made-up records: out of order, a repeat, a gap wider than a segment, null and empty payloads
    offsets = {("a", 0): [5, 3, 4, 4, 2_500, 2_501], ("a", 1): [0], ("b", 0): list(range(20))}
    rows = [(t, p, o, datetime(2024, 1, 1, 0, 0, 0, o), [None, b"", b"x"][o % 3]) for (t, p), many in offsets.items() for o in many]
    messages = spark.createDataFrame(rows[::-1], replay.SCHEMA)
    folder = run_folder(spark, "test-replay")
    replay.write_record_log(messages, f"{folder}/log")
    read = lambda out: sorted((r[0], r[1], r[2], r[3], r[4] and bytes(r[4])) for r in spark.read.schema(replay.SCHEMA).parquet(f"{folder}/{out}").collect())
    ends = [{("a", 0): 4, ("b", 0): 7, ("a", 1): 0}, {("b", 0): 8}, None]
    for end in ends:
        replay.replay_records(spark, f"{folder}/log", f"{folder}/all", f"{folder}/checkpoint", end=end, batch_offsets=1_000)
        if end and ("a", 0) in end:
            assert [r[:3] for r in read("all")] == [("a", 0, 3)] + [("b", 0, o) for o in range(7)]
    assert read("all") == sorted(set(rows))
    start = {("a", 0): 2_501, ("a", 1): 9, ("b", 0): 18}
    replay.replay_records(spark, f"{folder}/log", f"{folder}/some", f"{folder}/checkpoint-2", start=start, batch_offsets=1)
    assert [r[:3] for r in read("some")] == [("a", 0, 2_501), ("b", 0, 18), ("b", 0, 19)]
