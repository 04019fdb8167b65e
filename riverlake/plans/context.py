"""Serving tables built from a folder of landed feed tables, shared by the jobs."""

from __future__ import annotations

from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from riverlake.operators import serving as sv
from riverlake.operators.quantiles import exact_quantiles
from riverlake.session import REPLAY_TIME, configure, run_folder
from riverlake.sources.tables import read_table

# Quantiles of historical levels that split readings into HIGH, MEDIUM and LOW risk.
HIGH_QUANTILE = 0.9
MEDIUM_QUANTILE = 0.7


class FeedTables:
    """Lazily built serving tables over the landed tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str, now: datetime = REPLAY_TIME):
        self.spark = configure(spark)
        self.root = root
        self.now = now

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def stations(self) -> DataFrame:
        return sv.serving_stations(self.raw("station_items"), self.now)

    @cached_property
    def areas(self) -> DataFrame:
        return sv.serving_areas(self.raw("area_items"), self.now)

    @cached_property
    def warnings(self) -> DataFrame:
        return sv.serving_warnings(self.raw("warning_items"), self.now)

    @cached_property
    def water_levels(self) -> DataFrame:
        return sv.serving_water_levels(self.raw("reading_items"), self.now)

    @cached_property
    def historical(self) -> DataFrame:
        return sv.serving_historical_readings(self.raw("reading_items"), self.now)

    @cached_property
    def historical_base(self) -> DataFrame:
        return sv.historical_base(self.raw("reading_items"), self.now)

    @cached_property
    def historical_times(self) -> DataFrame:
        """Historical readings with calendar fields but without rolling figures, for reports that count and average."""
        return sv.calendar_fields(self.historical_base)

    @cached_property
    def saved_history(self) -> DataFrame:
        """The historical readings written once, for jobs that read them several times."""
        folder = run_folder(self.spark, "history")
        self.historical_base.write.parquet(folder)
        return self.spark.read.schema(self.historical_base.schema).parquet(folder)

    @cached_property
    def thresholds(self) -> tuple[float | None, float | None, int]:
        """(high, medium, n): exact 0.9 and 0.7 quantiles of historical levels."""
        return self._thresholds(self.historical_base)

    @staticmethod
    def _thresholds(history: DataFrame) -> tuple[float | None, float | None, int]:
        (high, medium), n = exact_quantiles(history, "water_level", [HIGH_QUANTILE, MEDIUM_QUANTILE])
        return high, medium, n

    @cached_property
    def features_typed(self) -> DataFrame:
        high, medium, _ = self._thresholds(self.saved_history)
        return sv.station_features(self.saved_history, self.stations, high, medium, self.now)

    @cached_property
    def features(self) -> DataFrame:
        return sv.ml_features(self.features_typed)
