"""Bounded labelled samples to fit classifiers on, drawn without bias and alike on every run."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


PARTS = 256


def first_keys(rows: DataFrame, per_class: int) -> DataFrame:
    """The ``per_class`` keys of each label whose hashes come first, as distinct ``key`` and ``label``.

    Keys are ranked within ``PARTS`` parts of each label and then among the first of all
    parts, so that no task ranks all keys of a frequent label.
    """
    chosen = rows.select("key", "label").distinct().withColumn("part", F.pmod(F.hash("key"), F.lit(PARTS)))
    for group in (["label", "part"], ["label"]):
        order = Window.partitionBy(*group).orderBy(F.xxhash64("key"), "key")
        chosen = chosen.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= per_class)
    return chosen.select("key", "label")


def labelled_sample(rows: DataFrame, per_class: int) -> tuple[pd.DataFrame, dict]:
    """Up to ``per_class`` keys of each label with their texts, and how many rows each label has in all.

    ``rows`` has the columns ``key``, ``text`` and ``label``; rows without text or
    label are left out, and rows that repeat a key and label count once in the sample,
    with the smallest text.  The sample depends neither on partitioning nor on row
    order.  Texts are fetched for the chosen keys alone.
    """
    rows = rows.where(F.col("label").isNotNull() & F.col("text").isNotNull() & F.col("key").isNotNull())
    totals = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    sample = (
        rows.join(F.broadcast(first_keys(rows, per_class)), ["key", "label"], "left_semi")
        .groupBy("key", "label").agg(F.min("text").alias("text")).select("key", "text", "label").toPandas()
    )
    return sample.sort_values(["key", "label"], kind="stable").reset_index(drop=True), totals


def sample_for_labels(documents: DataFrame, labels: DataFrame, per_class: int) -> tuple[pd.DataFrame, dict]:
    """As ``labelled_sample``, for labels 0 and 1 (``key``, ``label``) that lie in a table of their own.

    Only keys are joined to find the sample; its texts are then fetched where they lie, so no other text moves.
    """
    documents = documents.where(F.col("text").isNotNull() & F.col("key").isNotNull())
    marks = documents.select("key").join(labels.where(F.col("label").isin(0, 1)), "key")
    totals = {r["label"]: r["count"] for r in marks.groupBy("label").count().collect()}
    sample = (
        documents.join(F.broadcast(first_keys(marks, per_class)), "key")
        .groupBy("key", "label").agg(F.min("text").alias("text")).select("key", "text", "label").toPandas()
    )
    return sample.sort_values(["key", "label"], kind="stable").reset_index(drop=True), totals
