"""Recover bronze records from raw part files that carry binary junk before each record.

A record is JSON on one line (line feeds inside it are escaped), so the files are read
as lines and large ones are split between tasks.  Invalid bytes become U+FFFD.  Each
line is cut before every bronze record that starts in it, and each piece is parsed as
one record; text after the record is ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# A record starts with its first field that isn't null.
RECORD_START = r'\{"(?:data|kafka_timestamp|ingest_timestamp)":'
PART_RECORD_SCHEMA = "data string, kafka_timestamp timestamp, ingest_timestamp timestamp, _corrupt_record string"


def recover_part_files(spark: SparkSession, path: str, pattern: str = "*") -> DataFrame:
    """One row per recovered record: ``path``, ``data``, ``kafka_timestamp``, ``ingest_timestamp``.

    Records with a null payload are kept; a record that was cut short gives no row.
    """
    lines = spark.read.option("pathGlobFilter", pattern).text(path)
    pieces = lines.select(F.col("_metadata.file_path").alias("path"),
                          F.explode(F.split(F.make_valid_utf8("value"), f"(?={RECORD_START})")).alias("piece"))
    records = pieces.where(F.col("piece").rlike(f"^{RECORD_START}")).select(
        "path", F.from_json("piece", PART_RECORD_SCHEMA).alias("r"))
    return records.where(F.col("r._corrupt_record").isNull()).select("path", "r.data", "r.kafka_timestamp", "r.ingest_timestamp")
