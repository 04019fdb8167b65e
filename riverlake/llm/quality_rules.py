"""Quality rules: fixed limits on document statistics, then a learned verdict on the rest.

Statistics such as the share of symbols, repeated lines and repeated passages are
computed for every whole text.  Gradient-boosted trees learn from labelled documents
how they combine; chosen statistics may only ever lower the verdict as they grow.  The
trees are perfect binary trees flattened into arrays, so a batch of documents walks
all trees with a few vector operations.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riverlake.llm import linear, texts
from riverlake.llm.samples import first_keys

SYMBOLS = b"#*$%&|<>"
WINDOW = 5
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

#: Statistics the trees see, with the direction in which each may move the verdict (0: either).
FEATURES = {
    "symbols_per_word": -1, "dup_line_share": -1, "repeat_word_share": -1, "shouted_share": -1, "mark_share": -1,
    "mean_word_chars": 0, "digit_share": 0, "words": 0, "words_per_line": 0, "sentence_end_share": 0,
}


def _flags(codes: bytes | range) -> np.ndarray:
    return texts.separator_table(tuple(codes))


_SYMBOL, _UPPER, _LOWERCASE, _DIGIT = _flags(SYMBOLS), _flags(range(65, 91)), _flags(range(97, 123)), _flags(range(48, 58))
_MARK, _END = _flags(b"!?"), _flags(b".!?")
_LEADS = np.ones(256, bool)
_LEADS[0x80:0xC0] = False  # continuation bytes don't start a character


def statistics(chunk: texts.Chunk) -> dict[str, np.ndarray]:
    """The counts in ``COUNTS`` and the shares in ``FEATURES`` for every text of a chunk."""
    w = texts.words(chunk)
    solid = ~texts.SPACE_TABLE[chunk.data]
    out = {"n_words": w.per_doc, "word_chars": chunk.counts(_LEADS[chunk.data] & solid),
           "n_symbols": chunk.counts(_SYMBOL[chunk.data])}

    breaks = np.flatnonzero(chunk.data == 10)
    line_start = np.sort(np.concatenate([chunk.offsets[:-1], breaks + 1]))
    line_end = np.sort(np.concatenate([breaks, chunk.offsets[1:]]))
    filled = np.concatenate([[0], np.cumsum(solid)])
    with_word = filled[line_end] > filled[line_start]
    start, end = line_start[with_word], line_end[with_word]
    doc = np.searchsorted(chunk.offsets, start, "right") - 1
    hashes = texts.span_hash(texts.running_hash(texts.byte_codes(chunk.data)), start, end)
    lines = np.bincount(doc, minlength=len(chunk))
    keys = np.unique(np.stack([doc.astype(np.uint64), hashes]), axis=1)
    out["n_dup_lines"] = lines - np.bincount(keys[0].astype(np.int64), minlength=len(chunk))

    at, window_hash = texts.windows(w, WINDOW)
    covered = np.zeros(len(w.hash) + WINDOW, np.int64)
    twice = at[texts.repeated(w.doc[at], window_hash)]
    covered[twice] += 1
    covered[twice + WINDOW] -= 1
    out["n_repeat_words"] = np.bincount(w.doc[np.cumsum(covered)[: len(w.hash)] > 0], minlength=len(chunk))

    n = np.maximum(w.per_doc, 1)
    upper, lower = chunk.counts(_UPPER[chunk.data]), chunk.counts(_LOWERCASE[chunk.data])
    ends = np.bincount(w.doc[_END[chunk.data[w.end - 1]]], minlength=len(chunk)) if len(w.end) else np.zeros(len(chunk))
    out |= {
        "symbols_per_word": out["n_symbols"] / n, "dup_line_share": out["n_dup_lines"] / np.maximum(lines, 1),
        "repeat_word_share": out["n_repeat_words"] / n, "shouted_share": upper / np.maximum(upper + lower, 1),
        "mark_share": chunk.counts(_MARK[chunk.data]) / n, "mean_word_chars": out["word_chars"] / n,
        "digit_share": chunk.counts(_DIGIT[chunk.data]) / np.maximum(out["word_chars"], 1), "words": np.log1p(w.per_doc),
        "words_per_line": w.per_doc / np.maximum(lines, 1), "sentence_end_share": ends / n,
    }
    return out


STATISTICS_TYPE = T.StructType(
    [T.StructField(c, T.LongType()) for c in COUNTS] + [T.StructField("features", T.ArrayType(T.DoubleType()))])


@F.arrow_udf(STATISTICS_TYPE)
def text_statistics(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """``COUNTS`` and the ``FEATURES`` values (in that order) of every text."""
    for batch in batches:
        found = [statistics(c) for c in texts.chunks(batch)]
        counts = [pa.array(np.concatenate([f[c] for f in found] or [[]]).astype(np.int64)) for c in COUNTS]
        values = np.concatenate([np.stack([f[c] for c in FEATURES], axis=1) for f in found] or [np.zeros((0, len(FEATURES)))])
        rows = pa.ListArray.from_arrays(np.arange(0, values.size + 1, len(FEATURES), dtype=np.int32), pa.array(values.ravel()))
        yield pa.StructArray.from_arrays([*counts, rows], [*COUNTS, "features"])


@dataclass
class Trees:
    """Perfect binary trees of one depth: inner nodes level by level, then the leaf values."""

    feature: np.ndarray  # trees x inner nodes
    limit: np.ndarray
    leaf: np.ndarray  # trees x leaves
    base: float

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        total = np.full(len(rows), self.base)
        inner = self.feature.shape[1]
        each = np.arange(len(rows))
        for feature, limit, leaf in zip(self.feature, self.limit, self.leaf):
            node = np.zeros(len(rows), np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (rows[each, feature[node]] > limit[node])
            total += leaf[node - inner]
        return total


def fit_trees(rows: np.ndarray, labels: np.ndarray, directions: np.ndarray, *, trees: int = 60, depth: int = 3,
              rate: float = 0.2, bins: int = 32, l2: float = 5.0) -> Trees:
    """Boost trees on the logistic loss, splitting at quantiles of each feature.

    ``directions`` holds +1, -1 or 0 per feature.  A split on a constrained feature must
    order its two sides accordingly, and everything below keeps to its side of their
    middle, so the whole model is monotonic in that feature.
    """
    n, width = rows.shape
    cuts = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, bins + 1)[1:-1])) for f in range(width)]
    binned = np.stack([np.searchsorted(c, rows[:, f], "left") for f, c in enumerate(cuts)], axis=1)
    share = np.clip(labels.mean(), 0.01, 0.99)
    base = float(np.log(share / (1 - share)))
    score = np.full(n, base)
    inner = 2**depth - 1
    feature, limit, leaf = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1))
    for t in range(trees):
        p = linear.sigmoid(score)
        slope, bend = labels - p, p * (1 - p)
        node = np.zeros(n, np.int64)
        low, high = np.full(2 * inner + 1, -np.inf), np.full(2 * inner + 1, np.inf)
        for level in range(depth):
            first, many = 2**level - 1, 2**level
            best = np.full(many, 1e-6)
            middle = {}
            for f in range(width):
                size = len(cuts[f]) + 1
                slot = (node - first) * size + binned[:, f]
                g = np.bincount(slot, slope, many * size).reshape(many, size).cumsum(axis=1)
                h = np.bincount(slot, bend, many * size).reshape(many, size).cumsum(axis=1)
                gl, hl, gr, hr = g[:, :-1], h[:, :-1], g[:, -1:] - g[:, :-1], h[:, -1:] - h[:, :-1]
                lo, hi = low[first : first + many, None], high[first : first + many, None]
                vl, vr = np.clip(gl / (hl + l2), lo, hi), np.clip(gr / (hr + l2), lo, hi)
                v = np.clip(g[:, -1:] / (h[:, -1:] + l2), lo, hi)
                worth = lambda g, h, v: 2 * g * v - (h + l2) * v**2
                gain = worth(gl, hl, vl) + worth(gr, hr, vr) - worth(g[:, -1:], h[:, -1:], v)
                gain = np.where((directions[f] * (vr - vl) >= 0) & (hl > 1) & (hr > 1), gain, 0)
                for k in np.flatnonzero(gain.max(axis=1, initial=0) > best):
                    at = int(gain[k].argmax())
                    best[k] = gain[k, at]
                    feature[t, first + k], limit[t, first + k] = f, cuts[f][at]
                    middle[k] = (directions[f], (vl[k, at] + vr[k, at]) / 2)
            for k in range(many):
                left, right = 2 * (first + k) + 1, 2 * (first + k) + 2
                low[[left, right]], high[[left, right]] = low[first + k], high[first + k]
                way, mid = middle.get(k, (0, 0.0))
                if way > 0:
                    high[left], low[right] = mid, mid
                elif way < 0:
                    low[left], high[right] = mid, mid
            node = 2 * node + 1 + (rows[np.arange(n), feature[t, node]] > limit[t, node])
        g, h = np.bincount(node - inner, slope, inner + 1), np.bincount(node - inner, bend, inner + 1)
        leaf[t] = rate * np.clip(g / (h + l2), low[inner:], high[inner:])
        score += leaf[t, node - inner]
    return Trees(feature, limit, leaf, base)


def apply_quality_rules(documents: DataFrame, labels: DataFrame, *, key: str = "doc_id", per_label: int = 4000,
                        min_words: int = 10, max_repeat_percent: int = 20, threshold: float = 0.3) -> DataFrame:
    """Statistics of every whole text and whether it is worth keeping.

    A text fails outright with fewer than ``min_words`` words or more than
    ``max_repeat_percent`` percent of its words in repeated passages.  The others are
    kept if the trees, fitted on at most ``per_label`` documents of each quality label,
    give label 1 a probability of ``threshold`` or more (without labels: always).  A
    null text has no words and fails.  Returns the key, ``COUNTS``, ``base_failed``,
    ``kept`` and the trees' ``probability``.
    """
    spark = documents.sparkSession
    marks = labels.select(F.col(key).alias("key"), F.col("quality").alias("label")).where(F.col("label").isin(0, 1))
    totals = {r["label"]: r["count"] for r in marks.groupBy("label").count().collect()}
    sample = (
        documents.select(F.col(key).alias("key"), "text").join(F.broadcast(first_keys(marks, per_label)), "key")
        .select("key", "label", text_statistics("text")["features"].alias("features"))
        .groupBy("key", "label").agg(F.min("features").alias("features")).orderBy("key", "label").collect()
    )
    out = documents.select(key, text_statistics("text").alias("s"))
    if sample:
        y = np.array([r["label"] for r in sample], float)
        trees = fit_trees(np.array([r["features"] for r in sample]), y, np.array(list(FEATURES.values())))
        real = np.clip(totals.get(1, 0) / sum(totals.values()), 1e-3, 1 - 1e-3)
        drawn = np.clip(y.mean(), 1e-3, 1 - 1e-3)
        trees.base += float(np.log(real / (1 - real)) - np.log(drawn / (1 - drawn)))
        shared = spark.sparkContext.broadcast(trees)

        @F.arrow_udf("double")
        def judged(rows: pa.Array) -> pa.Array:
            values = np.asarray(rows.flatten()).reshape(len(rows), len(FEATURES))
            return pa.array(linear.sigmoid(shared.value.log_odds(values)))

        probability = judged("s.features")
    else:
        probability = F.lit(1.0)
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    return (
        out.select(key, *[f"s.{c}" for c in COUNTS], probability.alias("probability"))
        .select(key, *COUNTS, failed.alias("base_failed"), (~failed & (F.col("probability") >= threshold)).alias("kept"),
                "probability")
    )
