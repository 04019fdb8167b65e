"""Language identification: sparse multinomial logistic regression on TF-IDF character n-grams.

The features of a text are its one- to three-character n-grams (lower case, anything
but letters read as one space), hashed into a fixed number of columns and weighted by
relative frequency times inverse document frequency.  The classifier is trained with
follow-the-regularised-leader under an elastic-net penalty on a bounded labelled
sample; a temperature fitted on a part of the sample that training did not see makes
its probabilities honest.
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
from riverlake.llm.samples import labelled_sample

UNKNOWN = "und"
COLUMNS = 1 << 16
ORDERS = (1, 2, 3)
SCALE = 100.0  # relative frequencies are small; the penalties expect values around one


def gram_columns(chunk: texts.Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed column of every n-gram, where each text's characters start, and its number of letters.

    N-grams that would reach into the next text get the spare last column.
    """
    points, bounds = texts.characters(chunk)
    letter = texts.is_letter(points)
    codes = np.where(letter, points, 32).astype(np.uint64)
    left = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(points))
    out = np.full((len(ORDERS), len(points)), COLUMNS, np.int32)
    hashed = np.zeros(len(points), np.uint64)
    for k in range(ORDERS[-1]):
        hashed[: len(points) - k] = (hashed[: len(points) - k] + codes[k:] + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        if k + 1 in ORDERS:
            out[ORDERS.index(k + 1)] = np.where(left > k, (hashed >> np.uint64(48)).astype(np.int32), COLUMNS)
    return out, bounds, texts.per_text_sum(letter, bounds)


@dataclass
class LanguageModel:
    """Languages in order, one weight row per hashed n-gram (inverse frequency included), and the temperature."""

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0

    def logits(self, chunk: texts.Chunk) -> tuple[np.ndarray, np.ndarray]:
        total, size, letters = 0.0, 0, 0
        for piece, weight in texts.pieces(chunk, reach=ORDERS[-1] - 1):
            columns, bounds, n = gram_columns(piece)
            total += weight * sum(texts.per_text_sum(self.table[row], bounds) for row in columns)
            size += weight * np.diff(bounds)
            letters += weight * n
        return total / np.maximum(size, 1)[:, None] + self.bias, letters

    def predict(self, column: pa.Array) -> pa.Array:
        names, scores = [], []
        for chunk in texts.chunks(column):
            logits, letters = self.logits(chunk)
            shares = linear.softmax(logits / self.temperature)
            best = shares.argmax(axis=1)
            names += [self.languages[b] if n else UNKNOWN for b, n in zip(best, letters)]
            scores.append(np.where(letters > 0, shares.max(axis=1), 0.0))
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.string()), pa.array(np.concatenate(scores) if scores else [], pa.float64())],
            ["lang_pred", "score"])


def fit_language_model(sample: pd.DataFrame) -> LanguageModel:
    """Fit on the ``text`` and ``label`` columns of a sample; every fifth row only sets the temperature."""
    languages = sorted(sample["label"].unique())
    rows, sizes = [], []
    for chunk in texts.chunks(pa.array(sample["text"], pa.string())):
        columns, bounds, _ = gram_columns(chunk)
        for start, end in zip(bounds[:-1], bounds[1:]):
            ids, counts = np.unique(columns[:, start:end], return_counts=True)
            keep = ids < COLUMNS
            rows.append((ids[keep].astype(np.int32), (counts[keep] / max(end - start, 1)).astype(np.float32)))
            sizes.append(end - start)
    seen = np.bincount(np.concatenate([ids for ids, _ in rows]), minlength=COLUMNS)
    rarity = np.log((1 + len(rows)) / (1 + seen)) + 1.0
    bias = np.array([COLUMNS], np.int32)
    examples = [(np.concatenate([ids, bias]), np.append(share * rarity[ids] * SCALE, 1.0).astype(np.float32)) for ids, share in rows]
    targets = (sample["label"].to_numpy()[:, None] == np.array(languages)[None, :]).astype(float)
    kept_out = np.arange(len(examples)) % 5 == 4
    weights = linear.fit([e for e, out in zip(examples, kept_out) if not out], targets[~kept_out], COLUMNS + 1,
                         rate=0.1, l1=0.05, l2=1.0, epochs=3, link=linear.softmax)
    model = LanguageModel(languages, np.vstack([weights[:-1] * (rarity * SCALE)[:, None], np.zeros(len(languages))])
                          .astype(np.float32), weights[-1])
    if kept_out.any():
        logits = np.array([values @ weights[ids] for (ids, values), out in zip(examples, kept_out) if out])
        loss = [-np.log(np.maximum((linear.softmax(logits / t) * targets[kept_out]).sum(axis=1), 1e-12)).mean()
                for t in TEMPERATURES]
        model.temperature = float(TEMPERATURES[int(np.argmin(loss))])
    return model


TEMPERATURES = np.geomspace(0.1, 10, 81)


def predict_languages(documents: DataFrame, *, key: str = "doc_id", per_language: int = 1500) -> DataFrame:
    """Predict the language of every whole text.

    Learns from text and known language of the documents outside the held-out fifth
    (CRC-32 of the key modulo 5 is 0), at most ``per_language`` documents each.
    A very long text is added up in pieces, with the same result.
    A null text, one without letters, or a table without known languages gives
    ``und`` with score 0.  Returns the key, ``held_out``, ``lang_pred`` and ``score``.
    """
    held_out = texts.fold(F.col(key), 5) == 0
    known = documents.where(~held_out).select(F.col(key).alias("key"), "text", F.col("lang").alias("label"))
    sample, _ = labelled_sample(known, per_language)
    out = documents.select(key, held_out.alias("held_out"), "text")
    if sample.empty:
        return out.select(key, "held_out", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    shared = documents.sparkSession.sparkContext.broadcast(fit_language_model(sample))

    @F.arrow_udf("lang_pred string, score double")
    def predicted(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield shared.value.predict(batch)

    return out.withColumn("p", predicted("text")).select(key, "held_out", "p.lang_pred", "p.score")
