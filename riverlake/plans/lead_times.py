"""Which gauges give early notice: how many hours each gauge runs ahead of the others on its river."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverlake.plans.context import FeedTables
from riverlake.plans.gauges import gauge_levels, station_rivers

LAGS = 24
LEAST_PAIRS = 24
EQUAL = 1e-9
FOUND = "leading_measure string, following_measure string, lag_hours int, correlation double, pair_count bigint"


def lagged_correlations(levels: np.ndarray, lag: int) -> tuple[np.ndarray, np.ndarray]:
    """Correlation and number of pairs of every row with every row ``lag`` columns later; missing values are NaN.

    A correlation is NaN with fewer than ``LEAST_PAIRS`` pairs or if a side doesn't change.
    """
    x, y = levels[:, : levels.shape[1] - lag], levels[:, lag:]
    has_x, has_y = (~np.isnan(v) for v in (x, y))
    x0, y0, mx, my = np.where(has_x, x, 0.0), np.where(has_y, y, 0.0), has_x.astype(float), has_y.astype(float)
    n = mx @ my.T
    with np.errstate(divide="ignore", invalid="ignore"):
        sum_x, sum_y = x0 @ my.T, mx @ y0.T
        vary_x, vary_y = (x0**2) @ my.T - sum_x**2 / n, mx @ (y0**2).T - sum_y**2 / n
        found = (x0 @ y0.T - sum_x * sum_y / n) / np.sqrt(vary_x * vary_y)
    found[n < LEAST_PAIRS] = np.nan
    for i, j in np.argwhere((n >= LEAST_PAIRS) & (np.minimum(vary_x, vary_y) < 1e-6 * n)):  # too close to constant for sums
        both = has_x[i] & has_y[j]
        a, b = x[i, both], y[j, both]
        found[i, j] = np.corrcoef(a, b)[0, 1] if min(np.ptp(a), np.ptp(b)) > EQUAL else np.nan
    return found, n.astype(np.int64)


def river_lead_times(rows: pd.DataFrame) -> pd.DataFrame:
    """The best lag of every ordered pair of gauges of one river, from rows of measure, station_id, hour and level."""
    table = rows.pivot_table(index=["measure", "station_id"], columns="hour", values="level")
    table = table.reindex(columns=range(rows["hour"].min(), rows["hour"].max() + 1))
    names, stations = (table.index.get_level_values(k).to_numpy() for k in (0, 1))
    levels = table.to_numpy(float)
    levels = levels - np.nanmean(levels, axis=1, keepdims=True)  # a gauge's datum doesn't matter, and sums stay small
    lags = [lagged_correlations(levels, lag) for lag in range(min(LAGS, levels.shape[1]))]
    found, counts = np.stack([c for c, _ in lags]), np.stack([n for _, n in lags])
    best = np.max(np.nan_to_num(found, nan=-2.0), axis=0)
    lead, follow = np.nonzero((best > -2.0) & (stations[:, None] != stations[None, :]))
    lag = np.argmax(found[:, lead, follow] >= best[lead, follow] - EQUAL, axis=0)  # the shortest of equal ones
    return pd.DataFrame({"leading_measure": names[lead], "following_measure": names[follow], "lag_hours": lag.astype(np.int32),
                         "correlation": found[lag, lead, follow], "pair_count": counts[lag, lead, follow]})


def gauge_lead_times(levels: DataFrame, station_items: DataFrame) -> DataFrame:
    """For gauges of different stations on one river, the lag at which the following gauge repeats the leading one best.

    Levels are averaged by hour before they move.  One task then holds one river's gauges and hours, which
    the register and the calendar bound, however many readings there are.
    """
    hour = F.floor(F.unix_micros("reading_datetime") / 3_600_000_000).alias("hour")
    hourly = levels.groupBy("measure", "station_id", hour).agg(F.avg("water_level").alias("level"))
    rivers = hourly.join(station_rivers(station_items), "station_id")
    found = rivers.groupBy("river").applyInPandas(river_lead_times, FOUND)
    return found.dropDuplicates(["leading_measure", "following_measure"])  # gauges may share two rivers


def run_gauge_lead_times(spark: SparkSession, root: str) -> DataFrame:
    t = FeedTables(spark, root)
    return gauge_lead_times(gauge_levels(t.raw("reading_items")), t.raw("station_items"))
