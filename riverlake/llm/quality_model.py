"""Text quality classifier on learned subword vectors.

Every word and every three- and four-character piece of a word has a hashed vector.
A text is the mean of its vectors; a softmax layer turns it into the probability of
each quality label.  Vectors and layer are trained together by stochastic gradient
descent.  Since the mean is linear, the trained model folds into one number per hashed
feature, so scoring a text is one lookup for each feature.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverlake.llm import linear, texts
from riverlake.llm.samples import sample_for_labels

ROWS = 1 << 17
WIDTH = 12
PIECES = (3, 4)


def subword_rows(chunk: texts.Chunk) -> list[tuple[np.ndarray, np.ndarray]]:
    """For words and for each piece length: hashed vector rows, and where each text's rows start.

    White space is read as one space and marks word edges; letters keep their case,
    which tells shouted text from prose.
    """
    points, bounds = texts.characters(chunk, lower=False)
    space = (points == 32) | ((points >= 9) & (points <= 13))
    codes = np.where(space, 32, points).astype(np.uint64)
    left = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(points))
    out = []
    hashed = np.zeros(len(points), np.uint64)
    inner = np.zeros(len(points), bool)
    for k in range(PIECES[-1]):
        n = len(points) - k
        if n <= 0:
            break
        hashed[:n] = (hashed[:n] + codes[k:] + np.uint64(1)) * np.uint64(0xC2B2AE3D27D4EB4F)
        if k > 1:
            inner[:n] |= space[k - 1 : k - 1 + n]
        if k + 1 in PIECES:
            at = np.flatnonzero((left > k) & ~inner)
            out.append(((hashed[at] >> np.uint64(47)).astype(np.int64), np.searchsorted(at, bounds)))
    w = texts.words(chunk)
    out.append(((w.hash >> np.uint64(47)).astype(np.int64), np.searchsorted(w.doc, np.arange(len(chunk) + 1))))
    return out


@dataclass
class QualityModel:
    """Log-odds of label 1 for each vector row, and the constant part."""

    table: np.ndarray
    bias: float

    def score(self, column: pa.Array) -> pa.Array:
        out = [np.zeros(0)]
        for chunk in texts.chunks(column):
            total, count = np.zeros(len(chunk)), np.zeros(len(chunk))
            for piece, weight in texts.pieces(chunk, reach=PIECES[-1] - 1):
                for rows, bounds in subword_rows(piece):
                    total += weight * texts.per_text_sum(self.table[rows], bounds)
                    count += weight * np.diff(bounds)
            out.append(linear.sigmoid(total / np.maximum(count, 1) + self.bias))
        return pa.array(np.concatenate(out), pa.float64())


def fit_quality_model(sample: pd.DataFrame, positive_share: float, *, epochs: int = 6, rate: float = 20.0) -> QualityModel:
    """Train vectors and softmax layer on ``text`` and ``label`` (0 or 1).

    The sample may hold the labels in other proportions than the table;
    ``positive_share`` is the table's share of label 1 and corrects the constant part.
    """
    examples = []
    for chunk in texts.chunks(pa.array(sample["text"], pa.string())):
        parts = subword_rows(chunk)
        for i in range(len(chunk)):
            rows, counts = np.unique(np.concatenate([r[b[i] : b[i + 1]] for r, b in parts] or [np.zeros(0, np.int64)]),
                                     return_counts=True)
            examples.append((rows.astype(np.int32), (counts / max(counts.sum(), 1)).astype(np.float32)))
    labels = sample["label"].to_numpy().astype(int)
    chance = np.random.default_rng(11)
    vectors = chance.normal(0, 1 / WIDTH, (ROWS, WIDTH)).astype(np.float32)
    layer, bias = np.zeros((WIDTH, 2)), np.zeros(2)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in chance.permutation(len(examples)):
            rows, share = examples[i]
            if not len(rows):
                continue
            mean = share @ vectors[rows]
            error = linear.softmax(mean @ layer + bias)
            error[labels[i]] -= 1.0
            back = layer @ error
            layer -= 0.05 * np.outer(mean, error)
            bias -= 0.01 * error
            vectors[rows] -= (step * share[:, None] * back).astype(np.float32)
    drawn = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    real = np.clip(positive_share, 1e-3, 1 - 1e-3)
    shift = np.log(real / (1 - real)) - np.log(drawn / (1 - drawn))
    return QualityModel((vectors @ (layer[:, 1] - layer[:, 0])).astype(np.float32), float(bias[1] - bias[0] + shift))


def score_quality(documents: DataFrame, labels: DataFrame, *, key: str = "doc_id", per_label: int = 3000,
                  threshold: float = 0.3) -> DataFrame:
    """Probability that each whole text would be labelled good (1).

    Learns from the labelled documents outside the held-out fifth (CRC-32 of the key
    modulo 5 is 0), at most ``per_label`` of each label.  A null text scores like an
    empty one: by the labels' proportions alone.  Without any label every score is 0.5.
    Returns the key, ``held_out``, ``score`` and ``predicted`` (1 from ``threshold`` on).
    """
    held_out = texts.fold(F.col(key), 5) == 0
    sample, totals = sample_for_labels(documents.where(~held_out).select(F.col(key).alias("key"), "text"),
                                       labels.select(F.col(key).alias("key"), F.col("quality").alias("label")), per_label)
    out = documents.select(key, held_out.alias("held_out"), "text")
    if sample.empty:
        score = F.lit(0.5)
    else:
        model = fit_quality_model(sample, totals.get(1, 0) / sum(totals.values()))
        shared = documents.sparkSession.sparkContext.broadcast(model)

        @F.arrow_udf("double")
        def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                yield shared.value.score(batch)

        score = scored("text")
    out = out.select(key, "held_out", score.alias("score"))
    return out.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
