"""Declared schemas of the landed feed tables and their readers.

The five tables are the feeds as the landing jobs receive them: stream records
(``feed_messages``) and one row per item per fetch (the ``*_items`` tables, the
silver layer, with their fetch ``date``).  Declaring the schemas keeps types
stable whatever the files infer.
"""

from __future__ import annotations

import posixpath

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, D, I, L, B = T.StringType(), T.DoubleType(), T.IntegerType(), T.LongType(), T.BooleanType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


FEED_MESSAGES = _schema(
    ("topic", S), ("kafka_partition", I), ("kafka_offset", L),
    ("kafka_timestamp", T.TimestampType()), ("payload", T.BinaryType()),
)

STATION_ITEMS = _schema(
    ("id", S), ("rloi_id", S), ("catchment_name", S), ("date_opened", S), ("easting", D),
    ("label", S), ("lat", D), ("long", D), ("northing", D), ("notation", S), ("river_name", S),
    ("station_reference", S), ("status", S), ("town", S), ("wiski_id", S),
    ("type", T.ArrayType(S)), ("date", S),
)

AREA_ITEMS = _schema(
    ("id", S), ("county", S), ("description", S), ("ea_area_name", S), ("flood_watch_area", S),
    ("fwd_code", S), ("label", S), ("lat", D), ("long", D), ("notation", S), ("polygon", S),
    ("quick_dial_number", S), ("river_or_sea", S), ("date", S),
)

FLOOD_AREA_REF = _schema(("county", S), ("notation", S), ("polygon", S), ("river_or_sea", S))

WARNING_ITEMS = _schema(
    ("id", S), ("description", S), ("ea_area_name", S), ("ea_region_name", S),
    ("flood_area", FLOOD_AREA_REF), ("flood_area_id", S), ("is_tidal", B), ("message", S),
    ("severity", S), ("severity_level", I), ("time_message_changed", S), ("time_raised", S),
    ("time_severity_changed", S), ("date", S),
)

READING_ITEMS = _schema(
    ("id", S), ("date_time", S), ("measure", S), ("value", D), ("feed", S), ("date", S),
)

SCHEMAS: dict[str, T.StructType] = {
    "feed_messages": FEED_MESSAGES,
    "station_items": STATION_ITEMS,
    "area_items": AREA_ITEMS,
    "warning_items": WARNING_ITEMS,
    "reading_items": READING_ITEMS,
}

RAW_TABLES = tuple(SCHEMAS)


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root`` (a single Parquet file or folder)."""
    return posixpath.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read a landed table with its declared schema; filters and projections push into the scan."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def file_stream(spark: SparkSession, schema: T.StructType, folder: str, pattern: str = "*",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows arriving as Parquet files in ``folder``, or only in its files and subfolders named by ``pattern``.

    A table is streamed by its name whether it is a single file or a folder of part files.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # braces make any name a pattern: a stream takes a single file only by a pattern
    return reader.parquet(folder if pattern == "*" else posixpath.join(folder, f"{{{pattern}}}"))


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet table can be found at ``path``."""
    try:
        spark.read.parquet(path).schema
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):  # no folder, or one without files
            return False
        raise
    return True
