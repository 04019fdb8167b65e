"""Flood-risk model: predict whether a reading will be HIGH risk from what was known before it.

Features per historical reading of a level measure: mean, deviation and number of the
measure's levels in the three hours before it, position, calendar fields, and the
warnings raised on the station's river in the seven days before its day.  The label is
whether the level reaches the HIGH threshold, which is learned from the training period
alone.  Training uses readings before the 80th percentile of time; the later readings
measure accuracy and area under ROC, so the evaluation is a forecast.  Spark ML fits
the logistic regression with distributed gradient aggregation.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator, MulticlassClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverlake.operators.quantiles import approx_quantiles, exact_quantiles
from riverlake.operators.series import station_series
from riverlake.operators.serving import calendar_fields
from riverlake.plans.context import HIGH_QUANTILE, FeedTables
from riverlake.plans.reports import level_readings
from riverlake.session import shared_dir

FEATURES = ["earlier_avg", "earlier_std", "earlier_count", "latitude", "longitude",
            "hour", "dayofweek", "month", "river_warnings"]


def recent_river_warnings(warnings: DataFrame, areas: DataFrame, days: int = 7) -> DataFrame:
    """Per river and day, the warnings raised in the ``days`` days before that day."""
    raised = F.to_date("time_raised")
    return (
        warnings.where(F.col("time_raised").isNotNull())
        .join(areas.select(F.col("area_id").alias("flood_area_id"), F.col("river_or_sea").alias("river_name")), "flood_area_id")
        .select("river_name", "warning_id", "time_raised").distinct()
        .select("river_name", F.explode(F.sequence(F.date_add(raised, 1), F.date_add(raised, days))).alias("reading_day"))
        .groupBy("river_name", "reading_day").agg(F.count(F.lit(1)).alias("river_warnings"))
    )


def reading_features(historical: DataFrame, stations: DataFrame, warnings: DataFrame, areas: DataFrame) -> DataFrame:
    """Level readings with features that hold nothing of the reading itself or of anything later but its time and place."""
    levels = level_readings(historical).where(F.col("water_level").isNotNull() & ~F.isnan("water_level"))
    series = station_series(levels, key="measure", with_std=True, with_count=True, include_current=False)
    rows = (
        calendar_fields(series).withColumn("reading_day", F.to_date("reading_datetime"))
        .join(stations.select("station_id", "latitude", "longitude", "river_name"), "station_id")
        .join(recent_river_warnings(warnings, areas), ["river_name", "reading_day"], "left")
        .withColumnsRenamed({"rolling_avg": "earlier_avg", "rolling_std": "earlier_std", "rolling_count": "earlier_count"})
    )
    return rows.select("reading_id", "reading_datetime", "water_level",
                       *[F.coalesce(F.col(f).cast("double"), F.lit(0.0)).alias(f) for f in FEATURES])


def flood_risk_model(rows: DataFrame, train_fraction: float = 0.8) -> DataFrame:
    """Fit on the earlier readings, evaluate on the later ones; one row per metric."""
    spark = rows.sparkSession
    shared_dir(spark)
    # the optimiser makes many passes over the rows: cut the feature lineage once, to the shared folder
    timed = rows.withColumn("_t", F.unix_micros("reading_datetime").cast("double")).checkpoint(eager=True)
    (cut,), n = approx_quantiles(timed, "_t", [train_fraction], 0.001)
    if n == 0:
        return spark.createDataFrame([], "metric string, value double")
    (high,), _ = exact_quantiles(timed.where(F.col("_t") <= F.lit(cut)), "water_level", [HIGH_QUANTILE])
    labelled = timed.withColumn("label", (F.col("water_level") >= F.lit(high)).cast("double"))
    train = labelled.where(F.col("_t") <= F.lit(cut))
    test = labelled.where(F.col("_t") > F.lit(cut))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=30, regParam=0.01),
    ])
    model = pipeline.fit(train)
    scored = model.transform(test)
    n_test = scored.count()
    auc = BinaryClassificationEvaluator(labelCol="label", metricName="areaUnderROC").evaluate(scored) if n_test else None
    acc = MulticlassClassificationEvaluator(labelCol="label", metricName="accuracy").evaluate(scored) if n_test else None
    base = test.agg(F.avg("label")).first()[0]
    metrics = [
        ("train_rows", float(train.count())), ("test_rows", float(n_test)),
        ("test_auc", auc), ("test_accuracy", acc),
        ("test_majority_accuracy", None if base is None else max(base, 1 - base)),
    ]
    return spark.createDataFrame(metrics, "metric string, value double")


def run_flood_risk_model(spark: SparkSession, root: str) -> DataFrame:
    t = FeedTables(spark, root)
    return flood_risk_model(reading_features(t.historical_base, t.stations, t.warnings, t.areas))
