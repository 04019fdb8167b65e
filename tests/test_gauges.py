"""Forecasts and the curated readings table, where the result is a law rather than a statement in SQL."""

from __future__ import annotations

from pyspark.sql import functions as F

from riverlake.plans import gauges
from riverlake.session import run_folder


def test_forecast_beats_the_mean_and_ignores_later_levels(spark, sf001):
    items = spark.read.parquet(f"{sf001}/reading_items.parquet")
    levels = gauges.gauge_levels(items).cache()
    folder = run_folder(spark, "test-forecast")
    found = gauges.level_forecast(levels, folder)
    errors = spark.read.parquet(f"{folder}/errors").first()
    assert errors["forecast_error"] <= 0.75 * errors["baseline_error"]
    start = found.agg(F.min("reading_datetime")).first()[0]
    changed = levels.withColumn("water_level", F.when(F.col("reading_datetime") >= start, 7.0).otherwise(F.col("water_level")))
    again = gauges.level_forecast(changed, run_folder(spark, "test-forecast"))
    columns = ["measure", "reading_datetime", "predicted_level"]
    assert sorted(found.select(columns).collect()) == sorted(again.select(columns).collect())
    assert gauges.level_forecast(levels.where("false"), run_folder(spark, "test-forecast")).count() == 0
