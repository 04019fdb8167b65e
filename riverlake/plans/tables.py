"""Runners that publish the serving tables and risk thresholds themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riverlake.operators.quantiles import approx_quantiles
from riverlake.plans.context import HIGH_QUANTILE, MEDIUM_QUANTILE, FeedTables

THRESHOLD_SCHEMA = "high double, medium double, n_values bigint"


def run_serving_stations(spark: SparkSession, root: str) -> DataFrame:
    return FeedTables(spark, root).stations


def run_serving_water_levels(spark: SparkSession, root: str) -> DataFrame:
    return FeedTables(spark, root).water_levels


def run_serving_historical_readings(spark: SparkSession, root: str) -> DataFrame:
    return FeedTables(spark, root).historical


def run_serving_warnings(spark: SparkSession, root: str) -> DataFrame:
    return FeedTables(spark, root).warnings


def run_serving_areas(spark: SparkSession, root: str) -> DataFrame:
    return FeedTables(spark, root).areas


def run_ml_features(spark: SparkSession, root: str) -> DataFrame:
    return FeedTables(spark, root).features


def run_risk_thresholds(spark: SparkSession, root: str) -> DataFrame:
    """Exact 0.9 and 0.7 quantiles of historical levels (one row)."""
    high, medium, n = FeedTables(spark, root).thresholds
    return spark.createDataFrame([(high, medium, n)], THRESHOLD_SCHEMA)


def run_risk_thresholds_approx(spark: SparkSession, root: str, relative_error: float = 0.1) -> DataFrame:
    """The same quantiles from a mergeable summary with bounded rank error (one row)."""
    (high, medium), n = approx_quantiles(
        FeedTables(spark, root).historical_base, "water_level", [HIGH_QUANTILE, MEDIUM_QUANTILE], relative_error)
    return spark.createDataFrame([(high, medium, n)], THRESHOLD_SCHEMA)
