"""Serialise reading rows back into feed envelope messages of bounded size.

Messages are made where the rows already lie: Spark writes every row as a JSON
item, and each task cuts its rows into chunks of ``max_items`` and makes one envelope
of each feed's items in a chunk.  Nothing is shuffled, and a task holds one open chunk
and one Arrow batch.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_CONTEXT = "urn:riverlake:feed-envelope"

# Feeds whose files a task keeps open at once; with more, Spark sorts the messages by feed first.
OPEN_FEEDS = 16


def publish_envelopes(readings: DataFrame, max_items: int = 500, context: str = DEFAULT_CONTEXT,
                      publisher: str = "riverlake") -> DataFrame:
    """One row per message: ``topic`` (the items' feed), UTF-8 JSON ``payload`` and ``item_count``."""
    item = F.struct(
        F.col("id").alias("@id"), F.col("date_time").alias("dateTime"), F.col("measure"), F.col("value"))
    head = f'{{"@context":{json.dumps(context)},"meta":{{"publisher":{json.dumps(publisher)},"itemCount":'

    def message(topic: str | None, items: list[str]) -> tuple[str | None, bytes, int]:
        return topic, f'{head}{len(items)}}},"items":[{",".join(items)}]}}'.encode(), len(items)

    def chunk_messages(topics: list[str | None], items: list[str]) -> list[tuple[str | None, bytes, int]]:
        by_topic: dict[str | None, list[str]] = {}
        for topic, item in zip(topics, items):
            by_topic.setdefault(topic, []).append(item)
        return [message(topic, of_topic) for topic, of_topic in by_topic.items()]

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        topics, items = [], []  # rows of the chunk that isn't full yet
        for batch in batches:
            topics += batch["topic"].to_pylist()
            items += batch["item"].to_pylist()
            whole = len(items) - len(items) % max_items
            yield _rows([m for i in range(0, whole, max_items)
                         for m in chunk_messages(topics[i:i + max_items], items[i:i + max_items])])
            topics, items = topics[whole:], items[whole:]
        yield _rows(chunk_messages(topics, items))

    return readings.select(F.col("feed").alias("topic"), F.to_json(item).alias("item")).mapInArrow(
        fill, "topic string, payload binary, item_count int")


def _rows(messages: list[tuple[str | None, bytes, int]]) -> pa.RecordBatch:
    topics, payloads, counts = zip(*messages) if messages else ((), (), ())
    return pa.RecordBatch.from_arrays(
        [pa.array(topics, pa.string()), pa.array(payloads, pa.binary()), pa.array(counts, pa.int32())],
        ["topic", "payload", "item_count"])


def write_messages(messages: DataFrame, path: str) -> DataFrame:
    """Write messages to a text sink (one JSON payload per line, a folder per topic, gzip files) and read them back."""
    spark = messages.sparkSession
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(OPEN_FEEDS))  # no sort of whole messages by topic
    try:
        messages.select("topic", F.decode("payload", "UTF-8").alias("value")).write.mode("overwrite").option(
            "compression", "gzip").partitionBy("topic").text(path)
    finally:
        spark.conf.set(setting, before)
    back = spark.read.text(path)
    items = F.from_json(F.from_json("value", "map<string,string>")["items"], "array<string>")
    return back.select("topic", F.encode("value", "UTF-8").alias("payload"), F.size(items).alias("item_count"))


def write_kafka(messages: DataFrame, servers: str) -> None:
    """Send messages to Kafka topics named by ``topic`` (needs the Kafka connector on the classpath)."""
    messages.select("topic", F.col("payload").alias("value")).write.format("kafka").option(
        "kafka.bootstrap.servers", servers).save()
