"""Image files as a table: decode with Spark's image source, save, and read back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def load_images(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded images (Spark's image struct: origin, height, width, nChannels, mode, data in BGR order)."""
    return spark.read.format("image").option("dropInvalid", True).load(folder)


def image_table(spark: SparkSession, folder: str, table_path: str, table_name: str | None = None) -> DataFrame:
    """Save the decoded images of ``folder`` as a Parquet table at ``table_path`` (registered in the
    catalog as ``table_name`` when given) and return it read back, one row per image."""
    writer = load_images(spark, folder).write.mode("overwrite")
    if table_name:
        writer.option("path", table_path).saveAsTable(table_name)
        back = spark.table(table_name)
    else:
        writer.parquet(table_path)
        back = spark.read.parquet(table_path)
    return back.select(
        F.col("image.origin").alias("origin"), F.col("image.height").alias("height"),
        F.col("image.width").alias("width"), F.col("image.nChannels").alias("n_channels"),
        F.col("image.mode").alias("mode"), F.length("image.data").alias("data_bytes"),
        F.sha2(F.col("image.data"), 256).alias("data_sha256"),
    )
