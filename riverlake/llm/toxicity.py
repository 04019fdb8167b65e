"""Toxicity classifier chain: each category's model sees the probabilities of the categories before it.

The features of a text are its distinct words and word beginnings (lower-case letter
runs), hashed.  Models are linear and sparse, so only telling words keep a weight.  The
earlier categories' probabilities that a later model learns from are out-of-fold: they
come from models that did not see the text, as they won't when the chain is applied.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riverlake.llm import linear, texts
from riverlake.llm.samples import sample_for_labels

COLUMNS = 1 << 20
STARTS = (4, 5)


def word_columns(chunk: texts.Chunk) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed word features of every text, and where each text's features start."""
    keys = np.unique(np.concatenate([_word_keys(piece) for piece, _ in texts.pieces(chunk)]))
    return keys & (COLUMNS - 1), np.searchsorted(keys, np.arange(len(chunk) + 1, dtype=np.int64) << 20)


def _word_keys(chunk: texts.Chunk) -> np.ndarray:
    """Text number and hashed feature of its words and their beginnings, in one number."""
    points, bounds = texts.characters(chunk)
    edge = np.zeros(len(points) + 1, np.int8)
    letter = texts.is_letter(points)
    edge[:-1] = letter
    edge[1:] -= letter
    cut = bounds[1:-1]
    cut = np.unique(cut[(cut > 0) & (cut < len(points))])
    cut = cut[letter[cut - 1] & letter[cut]] if len(cut) else cut
    start = np.sort(np.concatenate([np.flatnonzero(edge == 1), cut]))
    end = np.sort(np.concatenate([np.flatnonzero(edge == -1), cut]))
    doc = np.searchsorted(bounds, start, "right") - 1
    prefix = texts.running_hash(texts.mix(points.astype(np.uint64) + np.uint64(1)))
    found = [(doc, texts.span_hash(prefix, start, end))]
    for size in STARTS:
        long = end - start >= size
        found.append((doc[long], texts.span_hash(prefix, start[long], start[long] + size) ^ np.uint64(1 << 63)))
    return np.unique(np.concatenate([(d.astype(np.int64) << 20) | (h >> np.uint64(44)).astype(np.int64) for d, h in found]))


@dataclass
class ToxicityChain:
    """Per category: feature weights, weights of the earlier categories' probabilities, and a constant.

    Few features keep a weight, so only those are sent to the tasks.
    """

    categories: list[str]
    features: np.ndarray
    weights: np.ndarray  # features x categories
    earlier: np.ndarray  # categories x categories, row i feeds column j > i
    bias: np.ndarray

    @cached_property
    def words(self) -> np.ndarray:
        table = np.zeros((COLUMNS, len(self.categories)), np.float32)
        table[self.features] = self.weights
        return table

    def probabilities(self, chunk: texts.Chunk) -> np.ndarray:
        columns, bounds = word_columns(chunk)
        total = texts.per_text_sum(self.words[columns], bounds) + self.bias
        out = np.zeros_like(total)
        for j in range(len(self.categories)):
            out[:, j] = linear.sigmoid(total[:, j] + out[:, :j] @ self.earlier[:j, j])
        return out

    def predict(self, column: pa.Array) -> pa.Array:
        found = [self.probabilities(c) for c in texts.chunks(column)]
        rows = np.concatenate(found) if found else np.zeros((0, len(self.categories)))
        return pa.StructArray.from_arrays([pa.array(rows[:, j]) for j in range(rows.shape[1])], self.categories)


@dataclass
class Examples:
    """Word features of value one, then extra values and a constant, put together when asked for."""

    rows: list[np.ndarray]
    extra: np.ndarray

    def __len__(self) -> int:
        return len(self.rows)

    def __getitem__(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        values = np.append(self.extra[i], 1.0)
        return (np.concatenate([self.rows[i], COLUMNS + np.arange(len(values))]),
                np.concatenate([np.ones(len(self.rows[i])), values]))


def _fit_one(rows: list[np.ndarray], extra: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Weights for word features, then the extra values, then a constant."""
    return linear.fit(Examples(rows, extra), target[:, None].astype(float), COLUMNS + extra.shape[1] + 1, rate=1.0, l1=3.0,
                      l2=0.05, epochs=4, link=linear.sigmoid)[:, 0]


def sample_features(bodies: pd.Series) -> list[np.ndarray]:
    rows = []
    for chunk in texts.chunks(pa.array(bodies, pa.string())):
        columns, bounds = word_columns(chunk)
        rows += np.split(columns.astype(np.int32), bounds[1:-1])
    return rows


def fit_chain(rows: list[np.ndarray], targets: dict[str, np.ndarray], folds: int = 3) -> ToxicityChain:
    """Fit one model for each category's targets (0 or 1), in the given order, on the features of a sample."""
    categories = list(targets)
    fold = np.arange(len(rows)) % folds
    n = len(categories)
    words, earlier, bias = np.zeros((COLUMNS, n), np.float32), np.zeros((n, n)), np.zeros(n)
    extra = np.zeros((len(rows), 0))
    for j, name in enumerate(categories):
        target = targets[name]
        weights = _fit_one(rows, extra, target)
        words[:, j], earlier[:j, j], bias[j] = weights[:COLUMNS], weights[COLUMNS:-1], weights[-1]
        if j + 1 < n:
            unseen = np.zeros(len(rows))
            for k in range(folds):
                w = _fit_one([r for r, f in zip(rows, fold) if f != k], extra[fold != k], target[fold != k])
                for i in np.flatnonzero(fold == k):
                    unseen[i] = w[rows[i]].sum() + extra[i] @ w[COLUMNS:-1] + w[-1]
            extra = np.column_stack([extra, linear.sigmoid(unseen)])
    used = np.flatnonzero(words.any(axis=1))
    return ToxicityChain(categories, used, words[used], earlier, bias)


def heavily_toxic(rows: list[np.ndarray], toxic: np.ndarray) -> np.ndarray:
    """Which toxic texts hold at least six telling features, such as three telling words with their beginnings.

    Telling features occur in several toxic texts of the sample and in no other one.
    """
    seen = [np.bincount(np.concatenate([r for r, t in zip(rows, toxic) if t == k] or [np.zeros(0, np.int32)]), minlength=COLUMNS)
            for k in (0, 1)]
    telling = (seen[0] == 0) & (seen[1] >= max(3, 0.005 * toxic.sum()))
    return np.array([int(t == 1 and telling[r].sum() >= 6) for r, t in zip(rows, toxic)])


def fit_toxicity(documents: DataFrame, labels: DataFrame, *, key: str = "doc_id", per_label: int = 4000) -> ToxicityChain | None:
    """The chain from heavy (``repeated``) to any toxicity (``toxic``), or None without labelled documents.

    Fitted on at most ``per_label`` labelled documents with and as many without toxicity.
    """
    sample, _ = sample_for_labels(documents.select(F.col(key).alias("key"), "text"),
                                  labels.select(F.col(key).alias("key"), F.col("toxic").alias("label")), per_label)
    if sample.empty:
        return None
    rows, toxic = sample_features(sample.pop("text")), sample["label"].to_numpy()
    return fit_chain(rows, {"repeated": heavily_toxic(rows, toxic), "toxic": toxic})


def toxicity(chain: ToxicityChain, text: Column, documents: DataFrame) -> Column:
    """Probabilities of every category as one struct column; a null text scores like an empty one."""
    shared = documents.sparkSession.sparkContext.broadcast(chain)

    @F.arrow_udf(", ".join(f"{c} double" for c in chain.categories))
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield shared.value.predict(batch)

    return scored(text)


def find_toxic(documents: DataFrame, labels: DataFrame, *, key: str = "doc_id", threshold: float = 0.5) -> DataFrame:
    """The toxic documents: key and the probability of each category.

    Documents whose ``toxic`` probability stays under ``threshold`` are left out, as are
    all documents where nothing is labelled.
    """
    chain = fit_toxicity(documents, labels, key=key)
    if chain is None:
        return documents.where(F.lit(False)).select(key, F.lit(0.0).alias("repeated"), F.lit(0.0).alias("toxic"))
    scored = documents.select(F.col(key), toxicity(chain, F.col("text"), documents).alias("p"))
    return scored.select(key, *[f"p.{c}" for c in chain.categories]).where(F.col("toxic") >= threshold)


def drop_toxic(documents: DataFrame, labels: DataFrame, *, key: str = "doc_id", threshold: float = 0.5) -> DataFrame:
    """The same columns, without the rows whose text is toxic."""
    chain = fit_toxicity(documents, labels, key=key)
    if chain is None:
        return documents
    return documents.where(toxicity(chain, F.col("text"), documents)["toxic"] < threshold)
