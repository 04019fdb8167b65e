"""Publishing readings as envelopes is an exact round trip with bounded messages."""

from __future__ import annotations

import json
import tempfile
from collections import Counter

from riverlake.sources.publish import publish_envelopes, write_messages
from riverlake.sources.tables import read_table


def test_envelopes_round_trip_every_row_once(spark, sf001):
    readings = read_table(spark, sf001, "reading_items")
    messages = write_messages(publish_envelopes(readings, max_items=50), tempfile.mkdtemp(prefix="riverlake-test-"))
    got = Counter()
    for m in messages.collect():
        doc = json.loads(bytes(m["payload"]).decode("utf-8"))
        assert set(doc) == {"@context", "meta", "items"}
        assert 1 <= len(doc["items"]) <= 50 and m["item_count"] == len(doc["items"])
        for it in doc["items"]:
            got[(m["topic"], it.get("@id"), it.get("dateTime"), it.get("measure"), it.get("value"))] += 1
    want = Counter((r["feed"], r["id"], r["date_time"], r["measure"], r["value"]) for r in readings.collect())
    assert got == want


def test_small_input_gives_single_feed_messages(spark):
    # made-up readings of two feeds, with a repeated row and null fields
    rows = [("water-levels", "r1", "2024-01-01T00:00:00Z", "m/E1-level", 1.0),
            ("water-levels", "r1", "2024-01-01T00:00:00Z", "m/E1-level", 1.0),
            ("historical-readings", "r2", None, "m/E2-level", None)]
    df = spark.createDataFrame(rows, "feed string, id string, date_time string, measure string, value double")
    out = publish_envelopes(df, max_items=1).collect()
    assert sorted((m["topic"], m["item_count"]) for m in out) == [
        ("historical-readings", 1), ("water-levels", 1), ("water-levels", 1)]


def test_messages_fill_up_without_a_shuffle(spark):
    # made-up readings whose feeds alternate, in several Arrow batches of one partition
    feeds = ["water-levels", "historical-readings"]
    rows = [(feeds[i % 2], f"r{i}", None, "m/E1-level", float(i)) for i in range(1200)]
    df = spark.createDataFrame(rows, "feed string, id string, date_time string, measure string, value double").coalesce(1)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "70")
    try:
        messages = publish_envelopes(df, max_items=250)
        counts = sorted((m["topic"], m["item_count"]) for m in messages.collect())
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert counts == [(feed, n) for feed in sorted(feeds) for n in (100, 125, 125, 125, 125)]
    assert "Exchange" not in messages._jdf.queryExecution().executedPlan().toString()
