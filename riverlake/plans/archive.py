"""Archived feed responses: one indented JSON file per response, and the silver tables restored from such files.

Each response has one folder, named by its arrival time, partition and offset
(``topic=<t>/record=<yyyyMMdd_HHmmss>.<partition>.<offset>``), so that making and listing
the archive takes one folder a response.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverlake.functions.json_text import first_object, indented, object_end, plain_text
from riverlake.plans.feed_jobs import RECORD_KEY, SNAPSHOT_FORMAT, distinct_records
from riverlake.plans.silver import SILVER_OF_TOPIC
from riverlake.session import configure, run_folder
from riverlake.sources.feed import decode_payload, envelope_of, item_fields, items_of_envelope, payload_reason, typed_items
from riverlake.sources.lake import write_silver_dates
from riverlake.sources.tables import read_table, table_path

FILES = "data string, topic string, record string"
PARSED = ("kafka_partition int, kafka_offset bigint, date string, complete boolean, "
          "objects array<map<string,string>>, topic string")


def write_response_files(messages: DataFrame, path: str) -> None:
    """Write every response to a file of its own: its JSON object over many lines, or its bytes if it holds none."""
    text = decode_payload(F.col("payload"))
    content = F.when(payload_reason(F.col("payload"), text).isNull(), indented(first_object(text))).otherwise(F.col("payload").cast("string"))
    record = F.concat_ws(".", F.date_format("kafka_timestamp", SNAPSHOT_FORMAT), "kafka_partition", "kafka_offset")
    files = distinct_records(messages.where(F.col("payload").isNotNull())).select(
        content.alias("data"), "topic", record.alias("record"))
    # tasks put their files in place themselves; the folder is new, so no reader sees half an archive
    files.write.option("mapreduce.fileoutputcommitter.algorithm.version", "2").partitionBy("topic", "record").text(path)


def read_response_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per archived file with its whole text, broken files included, and its silver ``date``."""
    files = spark.read.schema(FILES).text(path, wholetext=True)
    part = lambda n: F.split_part("record", F.lit("."), F.lit(n))
    return files.select(
        decode_payload(F.col("data")).alias("data"), "topic", part(1).alias("snapshot"),
        part(2).cast("int").alias("kafka_partition"), part(3).cast("bigint").alias("kafka_offset"),
        F.regexp_replace(part(1), r"^(\d{4})(\d{2})(\d{2}).*", "$1-$2-$3").alias("date"))


def _complete(text: Column) -> Column:
    """Whether a text is one JSON object and nothing else."""
    return envelope_of(text).isNotNull() & (object_end(text) == F.length(F.regexp_replace(text, r"\s++\z", "")))


def parsed_files(files: DataFrame) -> DataFrame:
    """Each file's record and date, whether it is ``complete``, and the fields of its items (``objects``; null if broken)."""
    found = files.withColumn("complete", _complete(F.col("data")))
    items = F.transform(items_of_envelope(F.when(F.col("complete"), F.col("data"))), item_fields)
    return found.select(*RECORD_KEY, "date", "complete", F.filter(items, lambda item: item.isNotNull()).alias("objects"))


def restore_report(parsed: DataFrame) -> DataFrame:
    """What each file gives: ``broken``, ``empty`` or ``loaded``, with its items and their distinct ids."""
    ids = F.transform(F.col("objects"), lambda item: plain_text(item["@id"]))
    loaded = F.col("complete") & (F.coalesce(F.size("objects"), F.lit(0)) > 0)
    count = lambda items: F.when(loaded, F.size(items)).otherwise(0).cast("bigint")
    return parsed.select(
        *RECORD_KEY, F.col("date").alias("silver_date"),
        F.when(~F.col("complete"), "broken").when(loaded, "loaded").otherwise("empty").alias("status"),
        count(F.col("objects")).alias("item_count"),
        count(F.array_distinct(F.filter(ids, lambda i: i.isNotNull()))).alias("id_count"))


def restore_silver(spark: SparkSession, archive: str, silver: str) -> DataFrame:
    """Load all archived files into the silver tables below ``silver`` and report what each file gave.

    Every date that the archive has files of is replaced, also where they hold no items; other dates
    stay.  A broken file gives no rows and keeps no other from loading.  A repeated restore changes nothing.
    Files are read and parsed once; the tables and the report come from the parsed items.
    """
    folder = run_folder(spark, "parsed-archive")
    parsed_files(read_response_files(spark, archive)).write.partitionBy("topic").parquet(folder)
    parsed = spark.read.schema(PARSED).parquet(folder)
    dates: dict[str, list[str]] = {}
    for row in parsed.select("topic", "date").distinct().collect():  # five topics, one row a day
        dates.setdefault(row["topic"], []).append(row["date"])
    for topic, (table, feed) in SILVER_OF_TOPIC.items():
        items = parsed.where(F.col("topic") == topic).select("date", F.explode("objects").alias("item"))
        write_silver_dates(typed_items(items, topic, ["date"]), table_path(silver, table), dates.get(topic, []), feed)
    return restore_report(parsed)


def run_archive_restore(spark: SparkSession, root: str) -> DataFrame:
    """Archive all landed responses as files, then restore the silver tables from the files alone."""
    configure(spark)
    folder = run_folder(spark, "archive-restore")
    write_response_files(read_table(spark, root, "feed_messages"), f"{folder}/archive")
    return restore_silver(spark, f"{folder}/archive", f"{folder}/silver")
