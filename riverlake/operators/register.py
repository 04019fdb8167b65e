"""A versioned station register: each commit writes a whole new version.

Layout under the register folder: ``data/_version=<k>/`` holds version k's rows
(Parquet) and ``history/`` one row per commit (version, committed_at,
operation, row_count).  A version folder is written once and never replaced,
so older versions stay readable unchanged.  Reads prune to one ``_version``
partition; versions with added columns are read with schema merging, so an
older version shows a later column as null.

The row operators (update, delete, add column, checked insert) are plain
DataFrame transformations; ``commit`` turns their result into the next version.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riverlake.functions import last_segment, title_case, trim_spaces
from riverlake.operators.dedup import first_per_key
from riverlake.sources.tables import table_exists

HISTORY_SCHEMA = "version int, committed_at timestamp, operation string, row_count bigint"
REGISTER_COLUMNS = ["station_id", "station_name", "river_name", "town", "status", "latitude", "longitude"]


def register_rows(station_items: DataFrame, through_date: Column | str) -> DataFrame:
    """The register as of a fetch date: per station the latest row dated on or before it."""
    limit = through_date if isinstance(through_date, Column) else F.lit(through_date)
    return _best_rows(station_items.where(F.col("date") <= limit))


def next_register_rows(previous: DataFrame, station_items: DataFrame, date: str) -> DataFrame:
    """The register as of fetch date ``date`` from the version before it.

    Stations fetched on ``date`` take their best row of that date (it is later
    than anything in ``previous``); every other station keeps its previous row.
    Only one date of the station table is read.
    """
    fresh = _best_rows(station_items.where(F.col("date") == F.lit(date)))
    kept = previous.select(*REGISTER_COLUMNS).join(fresh.select("station_id"), "station_id", "left_anti")
    return fresh.unionByName(kept)


def _best_rows(station_items: DataFrame) -> DataFrame:
    current = first_per_key(
        station_items.withColumn("station_id", last_segment("id")),
        ["station_id"],
        [F.col("date").desc(), F.col("label").asc_nulls_last(), F.col("lat").asc_nulls_last()],
    )
    return current.select(
        "station_id",
        title_case("label").alias("station_name"), title_case("river_name").alias("river_name"),
        title_case("town").alias("town"), trim_spaces("status").alias("status"),
        F.col("lat").alias("latitude"), F.col("long").alias("longitude"),
    )


def _history_path(path: str) -> str:
    return f"{path}/history"


def _data_path(path: str) -> str:
    return f"{path}/data"


def history(spark: SparkSession, path: str) -> DataFrame:
    """One row per committed version, newest first."""
    return spark.read.schema(HISTORY_SCHEMA).parquet(_history_path(path)).orderBy(F.col("version").desc())


def versions(spark: SparkSession, path: str) -> list[tuple[int, datetime]]:
    """(version, committed_at) of every commit, oldest first; bounded by the number of commits."""
    rows = spark.read.schema(HISTORY_SCHEMA).parquet(_history_path(path)).select("version", "committed_at").collect()
    return sorted((int(r["version"]), r["committed_at"]) for r in rows)


def last_version(spark: SparkSession, path: str) -> int | None:
    vs = versions(spark, path) if table_exists(spark, _history_path(path)) else []
    return vs[-1][0] if vs else None


def commit(df: DataFrame, path: str, operation: str, committed_at: datetime | None = None,
           version: int | None = None) -> int:
    """Write ``df`` as the next version of the register at ``path`` and record it in the history."""
    spark = df.sparkSession
    if version is None:
        last = last_version(spark, path)
        version = 0 if last is None else last + 1
    when = committed_at or datetime.now(timezone.utc)
    target = f"{_data_path(path)}/_version={version}"
    df.drop("_version").write.mode("errorifexists").parquet(target)
    count = spark.read.parquet(target).count()
    entry = spark.createDataFrame([(version, when, operation, count)], HISTORY_SCHEMA)
    entry.coalesce(1).write.mode("append").parquet(_history_path(path))
    return version


def read_version(spark: SparkSession, path: str, version: int) -> DataFrame:
    """The register at ``version`` with a ``_version`` column; an unknown version is an error."""
    known = [v for v, _ in versions(spark, path)]
    if version not in known:
        raise ValueError(f"version {version} does not exist; versions are {known}")
    return spark.read.parquet(f"{_data_path(path)}/_version={version}").withColumn("_version", F.lit(version))


def read_as_of(spark: SparkSession, path: str, ts: datetime) -> DataFrame:
    """The newest version committed at or before ``ts``; a time before the first commit is an error."""
    limit = ts if ts.tzinfo is not None else ts.replace(tzinfo=timezone.utc)
    known = [v for v, at in versions(spark, path) if at is not None and as_utc(at) <= limit]
    if not known:
        raise ValueError(f"no version was committed at or before {ts}")
    return read_version(spark, path, max(known))


def as_utc(t: datetime) -> datetime:
    # collected timestamps are naive in the session zone, which jobs pin to UTC
    return t if t.tzinfo is not None else t.replace(tzinfo=timezone.utc)


def update_where(df: DataFrame, cond: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """Set ``assignments`` on rows where ``cond`` holds; an unknown (null) condition leaves the row."""
    return df.select(*[
        F.when(cond, assignments[c]).otherwise(F.col(c)).cast(df.schema[c].dataType).alias(c) if c in assignments else F.col(c)
        for c in df.columns
    ])


def delete_where(df: DataFrame, cond: Column) -> DataFrame:
    """Remove rows where ``cond`` holds; rows whose condition is unknown (null) are kept."""
    return df.where(~F.coalesce(cond, F.lit(False)))


def add_column(df: DataFrame, name: str, data_type: str) -> DataFrame:
    """Add ``name`` as the last column, null on every existing row."""
    return df.withColumn(name, F.lit(None).cast(data_type))


def insert_checked(df: DataFrame, batch: DataFrame) -> DataFrame:
    """Append ``batch`` when its column names and types equal the table's (order free); else raise."""
    want = {f.name: f.dataType for f in df.schema}
    got = {f.name: f.dataType for f in batch.schema}
    if want != got:
        missing = sorted(set(want) - set(got))
        extra = sorted(set(got) - set(want))
        typed = sorted(n for n in set(want) & set(got) if want[n] != got[n])
        raise ValueError(f"batch does not match the table: missing {missing}, extra {extra}, other type {typed}")
    return df.unionByName(batch)
