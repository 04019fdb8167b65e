"""Station register jobs: build one version per fetch date, read old versions,
and commit updates, deletes and schema changes as new versions."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverlake.operators import register as rg
from riverlake.session import REPLAY_TIME, configure, run_folder
from riverlake.sources.tables import read_table

OUTPUT_COLUMNS = rg.REGISTER_COLUMNS + ["_version"]
# Status URI segment of a closed station.
CLOSED_STATUS = "statusClosed"


def build_register(spark: SparkSession, root: str, path: str) -> list[str]:
    """Commit version k = the register as of the k-th fetch date d_k, committed at d_k 00:00 UTC.

    Each version is built from the one before and the rows of its own date, so
    the station table is read once in total, one date per commit.
    """
    items = read_table(spark, root, "station_items")
    dates = sorted(r[0] for r in items.select("date").distinct().collect())  # one per fetch: bounded
    for k, d in enumerate(dates):
        at = datetime.fromisoformat(d).replace(tzinfo=timezone.utc)
        rows = rg.register_rows(items, d) if k == 0 else rg.next_register_rows(rg.read_version(spark, path, k - 1), items, d)
        rg.commit(rows, path, "WRITE", committed_at=at, version=k)
    return dates


def fresh_register(spark: SparkSession, root: str, job: str) -> str:
    configure(spark)
    path = f"{run_folder(spark, job)}/register"
    build_register(spark, root, path)
    return path


def run_register_version_as_of(spark: SparkSession, root: str, version: int = 0) -> DataFrame:
    """The register as it stood at ``version`` (by default the first, oldest one)."""
    path = fresh_register(spark, root, "register_version_as_of")
    return rg.read_version(spark, path, version).select(*OUTPUT_COLUMNS)


def run_register_timestamp_as_of(spark: SparkSession, root: str, after_commit: int = 1) -> DataFrame:
    """The register as of half a day after commit ``after_commit`` (the newest version committed by then)."""
    path = fresh_register(spark, root, "register_timestamp_as_of")
    vs = rg.versions(spark, path)
    _, at = vs[min(after_commit, len(vs) - 1)]
    return rg.read_as_of(spark, path, rg.as_utc(at) + timedelta(hours=12)).select(*OUTPUT_COLUMNS)


def run_register_history(spark: SparkSession, root: str) -> DataFrame:
    path = fresh_register(spark, root, "register_history")
    return rg.history(spark, path).select("version", "committed_at", "operation", "row_count")


def _latest(spark: SparkSession, path: str) -> tuple[int, DataFrame]:
    last = rg.last_version(spark, path)
    return last, rg.read_version(spark, path, last).drop("_version")


def set_status(spark: SparkSession, path: str, station_ids: list[str], status: str,
               now: datetime = REPLAY_TIME) -> DataFrame:
    """Commit a version in which the listed stations have ``status``; returns the new version."""
    _, df = _latest(spark, path)
    changed = rg.update_where(df, F.col("station_id").isin(station_ids), {"status": F.lit(status)})
    v = rg.commit(changed, path, "UPDATE", committed_at=now)
    return rg.read_version(spark, path, v).select(*OUTPUT_COLUMNS)


def run_register_update(spark: SparkSession, root: str) -> DataFrame:
    """Suspend the first five stations by id (and an id not in the register, which changes nothing)."""
    path = fresh_register(spark, root, "register_update")
    _, df = _latest(spark, path)
    ids = [r[0] for r in df.select("station_id").orderBy("station_id").limit(5).collect()]
    return set_status(spark, path, ids + ["not-a-station"], "statusSuspended")


def run_register_delete(spark: SparkSession, root: str, now: datetime = REPLAY_TIME) -> DataFrame:
    """Commit a version without the closed stations; a null status keeps the row."""
    path = fresh_register(spark, root, "register_delete")
    _, df = _latest(spark, path)
    kept = rg.delete_where(df, F.col("status").endswith(CLOSED_STATUS))
    v = rg.commit(kept, path, "DELETE", committed_at=now)
    return rg.read_version(spark, path, v).select(*OUTPUT_COLUMNS)


def run_register_add_column(spark: SparkSession, root: str, now: datetime = REPLAY_TIME) -> DataFrame:
    """Commit a version with a new ``phone`` column, null on every existing row."""
    path = fresh_register(spark, root, "register_add_column")
    _, df = _latest(spark, path)
    v = rg.commit(rg.add_column(df, "phone", "string"), path, "ADD COLUMNS", committed_at=now)
    return rg.read_version(spark, path, v).select(*OUTPUT_COLUMNS, "phone")


def insert_rows(spark: SparkSession, path: str, batch: DataFrame, now: datetime = REPLAY_TIME) -> DataFrame:
    """Commit the latest version plus ``batch`` if the batch fits the schema; a mismatch commits nothing."""
    _, df = _latest(spark, path)
    v = rg.commit(rg.insert_checked(df, batch), path, "WRITE", committed_at=now)
    return rg.read_version(spark, path, v).select(*OUTPUT_COLUMNS)
