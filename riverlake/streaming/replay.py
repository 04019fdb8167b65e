"""Replay stream records by offset, each exactly once.

``write_record_log`` lays records out by topic, partition and range of offsets.  ``RecordLog`` is a
streaming source over that layout: its positions are the next offset of every topic and partition,
which Spark keeps in the query's checkpoint.  A batch takes a bounded range of offsets from each partition
and its tasks open only the folders of those ranges.

The source reads with Arrow, so executors need the log on a mounted folder or on a store that Arrow
can open (``hdfs://``, ``s3://``, ``gs://``).
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.dataset as ds
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from riverlake.session import configure, run_folder
from riverlake.sources.tables import read_table

SCHEMA = "topic string, kafka_partition int, kafka_offset bigint, kafka_timestamp timestamp, payload binary"
SEGMENT = 1_000  # offsets in one folder of the log
BATCH_OFFSETS = 100_000  # most offsets that a batch takes from a partition

Offsets = dict[tuple[str, int], int]


def write_record_log(messages: DataFrame, path: str) -> None:
    """Write each record once, in a folder per topic, partition and ``SEGMENT`` offsets."""
    place = ["topic", "kafka_partition", "segment"]
    placed = messages.withColumn("segment", F.floor(F.col("kafka_offset") / SEGMENT)).repartition(*place)
    placed.dropDuplicates([*place, "kafka_offset"]).write.partitionBy(*place).parquet(path)


def log_bounds(spark: SparkSession, path: str) -> tuple[Offsets, Offsets]:
    """First offset and the offset after the last of every topic and partition."""
    log = spark.read.schema("topic string, kafka_partition int, kafka_offset bigint").parquet(path)
    rows = log.groupBy("topic", "kafka_partition").agg(F.min("kafka_offset"), F.max("kafka_offset") + 1).collect()
    return {(r[0], r[1]): r[2] for r in rows}, {(r[0], r[1]): r[3] for r in rows}


def _to_text(offsets: Offsets) -> str:
    return json.dumps({f"{topic}/{partition}": offset for (topic, partition), offset in offsets.items()})


class OffsetRange(InputPartition):
    """Offsets ``first`` to ``last - 1`` of one partition, within one segment."""

    def __init__(self, place: str, first: int, last: int):
        self.place, self.first, self.last = place, first, last


class RecordLogReader(DataSourceStreamReader):
    def __init__(self, options: dict[str, str]):
        self.path, self.batch = options["path"], int(options["batch"])
        self.start, self.end = json.loads(options["start"]), json.loads(options["end"])
        self.position = self.start

    def initialOffset(self) -> dict:
        return self.start

    def latestOffset(self) -> dict:
        """The end of the next batch: a bounded step from the last one planned."""
        ends = {}
        for place, end in self.end.items():
            at = self.position.get(place, self.start.get(place, end))
            ends[place] = max(at, min(end, at + self.batch))
        return ends

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        """Ranges of one segment each.  After a restart Spark first asks for the empty range at the checkpoint."""
        self.position = end
        ranges = []
        for place, last in end.items():
            first = start.get(place, self.start.get(place, last))
            while first < last:
                stop = min(last, (first // SEGMENT + 1) * SEGMENT)
                ranges.append(OffsetRange(place, first, stop))
                first = stop
        return ranges

    def read(self, partition: OffsetRange) -> Iterator[pa.RecordBatch]:
        topic, number = partition.place.rsplit("/", 1)
        folder = f"{self.path}/topic={topic}/kafka_partition={number}/segment={partition.first // SEGMENT}"
        store, folder = fs.FileSystem.from_uri(folder) if "://" in folder else (fs.LocalFileSystem(), folder.removeprefix("file:"))
        if store.get_file_info(folder).type == fs.FileType.NotFound:  # offsets that no record has
            return
        offset = ds.field("kafka_offset")
        rows = ds.dataset(folder, filesystem=store, format="parquet").to_table(
            columns=["kafka_offset", "kafka_timestamp", "payload"], filter=(offset >= partition.first) & (offset < partition.last))
        times = pc.assume_timezone(rows["kafka_timestamp"].cast(pa.timestamp("us")), "UTC") if \
            rows.schema.field("kafka_timestamp").type.tz is None else rows["kafka_timestamp"].cast(pa.timestamp("us", "UTC"))
        yield from pa.table({
            "topic": pa.repeat(topic, len(rows)), "kafka_partition": pa.repeat(pa.scalar(int(number), pa.int32()), len(rows)),
            "kafka_offset": rows["kafka_offset"], "kafka_timestamp": times, "payload": rows["payload"]}).to_batches()


class RecordLog(DataSource):
    """``spark.readStream.format("record_log")`` with options path, start, end and batch."""

    @classmethod
    def name(cls) -> str:
        return "record_log"

    def schema(self) -> str:
        return SCHEMA

    def streamReader(self, schema) -> RecordLogReader:
        return RecordLogReader(dict(self.options))


def replay_records(spark: SparkSession, log: str, out: str, checkpoint: str, start: Offsets | None = None,
                   end: Offsets | None = None, batch_offsets: int = BATCH_OFFSETS) -> None:
    """Append the records from ``start`` (included) to ``end`` (excluded) to the Parquet table ``out``.

    Partitions without a given offset are replayed from their first or to their last record.  A run with the
    checkpoint of an earlier one goes on after the last offset finished there, whatever its ``start``.
    """
    first, last = log_bounds(spark, log)
    start, end = first | (start or {}), last | (end or {})
    spark.dataSource.register(RecordLog)
    records = (spark.readStream.format("record_log").option("path", log).option("batch", str(batch_offsets))
               .option("start", _to_text(start)).option("end", _to_text(end)).load())
    query = records.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint).start()
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def run_replay_feed(spark: SparkSession, root: str) -> DataFrame:
    """Replay all landed records in two runs; the second goes on from the middle of every partition."""
    configure(spark)
    folder = run_folder(spark, "replay-feed")
    log, out, checkpoint = (f"{folder}/{name}" for name in ("log", "records", "checkpoint"))
    write_record_log(read_table(spark, root, "feed_messages"), log)
    first, last = log_bounds(spark, log)
    replay_records(spark, log, out, checkpoint, end={place: (first[place] + last[place]) // 2 for place in last})
    replay_records(spark, log, out, checkpoint)
    return spark.read.schema(SCHEMA).parquet(out)
