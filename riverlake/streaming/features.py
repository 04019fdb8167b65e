"""Level change and three-hour mean of every gauge, kept up to date while latest readings arrive.

Readings come in the order of their fetch dates, and a reading is timely up to the day after it was measured.
State per gauge is therefore its levels since the day before its newest fetch date, with what their features look
back on: three hours and one earlier level.  Every micro-batch logs the features that changed under its
batch id, so a retried batch replaces its own rows.  Late readings go to a table of their own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.stateful_processor import StatefulProcessor, StatefulProcessorHandle

from riverlake.functions import parse_iso_time
from riverlake.operators.dedup import latest_per_key
from riverlake.operators.serving import WATER_LEVELS_FEED
from riverlake.plans.reports import measures_level

LOOK_BACK = 3 * 3_600_000_000
NO_LEVEL = -999.0
STATE = "t bigint, date string, kind int, value double"
COLUMNS = {"t": "int64", "date": "object", "kind": "int64", "value": "float64"}
FEATURES = "measure string, t bigint, water_level double, level_change double, rolling_avg_3h double"


def _one_per_time(rows: pd.DataFrame) -> pd.DataFrame:
    """The reading of the latest fetch date at each time, then the greatest (NaN above numbers, null below)."""
    return rows.sort_values(list(COLUMNS)).drop_duplicates("t", keep="last")


class LevelFeatures(StatefulProcessor):
    """Features of one gauge; ``kind`` is 0 for a missing value, 1 for a number, 2 for NaN."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.levels = handle.getListState("levels", STATE)

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        known = pd.DataFrame(list(self.levels.get()), columns=list(COLUMNS)).astype(COLUMNS)
        merged, settled = known, 0
        for chunk in rows:  # joined chunk by chunk, so repeats never pile up
            settled = max(settled, int(chunk["settled"].max()))
            merged = _one_per_time(pd.concat([merged, chunk[list(COLUMNS)].astype(COLUMNS)]))
        before = merged.merge(known, how="left", on=list(COLUMNS), indicator=True)
        changed = before.loc[before["_merge"] == "left_only", "t"]
        is_level = (merged["kind"] == 1) & (merged["value"] != NO_LEVEL)
        t, v = merged.loc[is_level, "t"].to_numpy(np.int64), merged.loc[is_level, "value"].to_numpy(float)
        keep_from = settled - LOOK_BACK
        earlier = t[t < keep_from]
        kept = merged[(merged["t"] >= keep_from) | (merged["t"] == (earlier[-1] if len(earlier) else -1))]
        self.levels.put([tuple(r) for r in kept.astype(object).itertuples(index=False)])
        if changed.empty:
            return
        first = np.searchsorted(t, t - LOOK_BACK)
        after = np.arange(1, len(t) + 1)
        sums = np.add.reduceat(np.append(v, 0.0), np.column_stack([first, after]).ravel())[::2] if len(t) else v
        features = pd.DataFrame({"t": t, "water_level": v, "level_change": np.diff(v, prepend=np.nan), "rolling_avg_3h": sums / (after - first)})
        gone = pd.DataFrame({"t": merged.loc[~is_level, "t"]})  # a time whose level was withdrawn has a row without one
        out = pd.concat([features, gone.reindex(columns=features.columns)]) if len(gone) else features
        out = out[out["t"] >= changed.min()]
        yield out.assign(measure=key[0])[["measure", *features.columns]]


def _timed(stream: DataFrame) -> DataFrame:
    rows = stream.where(F.col("feed") == WATER_LEVELS_FEED).withColumn("reading_datetime", parse_iso_time("date_time"))
    return rows.where(F.col("reading_datetime").isNotNull()).withColumn(
        "late", F.col("date") > F.date_format(F.date_add("reading_datetime", 1), "yyyy-MM-dd"))


def start_live_features(stream: DataFrame, out: str, checkpoint: str) -> None:
    """Process what has arrived in ``stream`` (the reading table's columns) and wait for the end of it."""
    spark = stream.sparkSession
    timed = _timed(stream)
    day_before = F.date_sub(F.col("date").try_cast("date"), 1).cast("timestamp")
    kind = F.when(F.col("value").isNull(), 0).when(F.isnan("value"), 2).otherwise(1)
    number = F.when(kind == 1, F.col("value")).otherwise(0.0)
    levels = timed.where(~F.col("late") & measures_level()).select(
        "measure", F.unix_micros("reading_datetime").alias("t"), "date", kind.alias("kind"), number.alias("value"),
        F.coalesce(F.unix_micros(day_before), F.lit(0)).alias("settled"))
    features = levels.groupBy("measure").transformWithStateInPandas(LevelFeatures(), FEATURES, "Update", "None")

    def log_changes(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/changes/batch_id={batch_id}")

    store = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(store)
    spark.conf.set(store, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        queries = [
            features.writeStream.outputMode("update").foreachBatch(log_changes)
            .option("checkpointLocation", f"{checkpoint}/features").trigger(availableNow=True).start(),
            timed.where("late").drop("late").writeStream.format("parquet").option("path", f"{out}/late")
            .option("checkpointLocation", f"{checkpoint}/late").trigger(availableNow=True).start()]
    finally:
        spark.conf.set(store, before)
    for query in queries:
        query.awaitTermination()


def read_live_features(spark: SparkSession, out: str) -> DataFrame:
    """The newest features of every gauge and time with a level."""
    changes = spark.read.schema(f"{FEATURES}, batch_id bigint").parquet(f"{out}/changes")
    newest = latest_per_key(changes, ["measure", "t"], [F.col("batch_id")]).where(F.col("water_level").isNotNull())
    return newest.select("measure", F.timestamp_micros("t").alias("reading_datetime"), "water_level", "level_change", "rolling_avg_3h")
