"""One processing date end to end: stream ingest, five silver jobs, five gold jobs, serving views.

Lake layout under ``lake``: ``bronze/<topic>/date_str=<d>/`` (JSON, one stream
query and checkpoint per topic), ``silver/<table>.parquet/`` (partitioned by
fetch ``date``, readings also by ``feed``), ``gold/<table>/`` (replaced per
run) and ``serving/<table>/``, each serving table written once and registered as
a temporary view over the written files.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverlake.plans.medallion import GOLD_JOBS, refresh_gold
from riverlake.plans.silver import SILVER_OF_TOPIC, SilverTables, silver_from_bronze
from riverlake.session import REPLAY_TIME, configure, run_folder
from riverlake.sources.lake import write_silver
from riverlake.streaming.ingest import file_records, ingest_topics, read_bronze

SERVING_VIEWS = {
    "serving_stations": "stations", "serving_water_levels": "water_levels",
    "serving_historical_readings": "historical", "serving_warnings": "warnings", "serving_areas": "areas",
    "ml_features": "features",
}


def refresh_date(spark: SparkSession, records_for: Callable[[str], DataFrame], lake: str,
                 now: datetime = REPLAY_TIME) -> DataFrame:
    """Run the whole refresh for the processing date of ``now``; returns rows per stage and table."""
    configure(spark)
    date = now.strftime("%Y-%m-%d")
    topics = list(SILVER_OF_TOPIC)
    ingest_topics(records_for, topics, f"{lake}/bronze", f"{lake}/_checkpoints", now)
    bronze = read_bronze(spark, f"{lake}/bronze", topics, date)
    counts = [("bronze", "records", bronze.count())]
    for topic in topics:
        table, feed = SILVER_OF_TOPIC[topic]
        write_silver(silver_from_bronze(bronze, topic), f"{lake}/silver/{table}.parquet", date, feed)
    serving = SilverTables(spark, f"{lake}/silver", now)
    for table in sorted({t for t, _ in SILVER_OF_TOPIC.values()}):
        counts.append(("silver", table, serving.raw(table).where(F.col("date") == date).count()))
    for job, (table, _, _, _) in GOLD_JOBS.items():
        gold = refresh_gold(serving.raw(table).where(F.col("date") == date), f"{lake}/gold/{job}", job, now)
        counts.append(("gold", job, gold.count()))
    for view, attr in SERVING_VIEWS.items():
        getattr(serving, attr).write.mode("overwrite").parquet(f"{lake}/serving/{view}")
        spark.read.parquet(f"{lake}/serving/{view}").createOrReplaceTempView(view)
        counts.append(("serving", view, spark.table(view).count()))
    return spark.createDataFrame(counts, "stage string, table_name string, row_count bigint")


def run_daily_medallion_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Refresh the processing date of the replay time from the landed feed records."""
    lake = f"{run_folder(spark, 'daily_medallion_refresh')}/lake"
    return refresh_date(spark, lambda _t: file_records(spark, root, "feed_messages.parquet"), lake)
