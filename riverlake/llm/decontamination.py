"""Benchmark decontamination with spaced-seed hashes.

A seed reads some words of a short window and ignores the others, after a fixed mask.
Test and training windows with equal seeds meet although words at ignored positions
differ.  Around every meeting the two word sequences are compared in full, and the
longest stretch in which most words agree decides.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverlake.llm import texts

#: 1: the word counts, 0: any word.  Together they meet every stretch of 8 words or more of which 80 % agree: with one
#: word in five changed, either four unchanged words stand together, or three do and two more follow the next change.
MASKS = ("1111", "111011")
BLOCK_BYTES = 8 << 20
MEETINGS = 1 << 18  # so many meetings, or compared words, are held at once
SHORT_ITEM = 8  # items with fewer words are phrases that may well occur by chance, so all their words must agree


@dataclass
class BenchmarkBlock:
    """Word hashes of some items side by side, and the seeds found in them, ordered."""

    items: np.ndarray
    offsets: np.ndarray
    words: np.ndarray
    seeds: np.ndarray
    at: np.ndarray
    masks: list[str]


def seeds(w: texts.Words, mask: str) -> tuple[np.ndarray, np.ndarray]:
    """Start positions and hashes of all windows of a mask that lie in one text."""
    n = len(w.hash) - len(mask) + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    total = np.full(n, int(mask, 2), np.uint64)
    for j, used in enumerate(mask):
        if used == "1":
            total = total * np.uint64(0x9E3779B97F4A7C15) + w.hash[j : j + n]
    inside = w.doc[:n] == w.doc[len(mask) - 1 :]
    return np.flatnonzero(inside), texts.mix(total[inside])


def index_benchmark(items: list, bodies: list[str | None]) -> BenchmarkBlock:
    chunk = next(texts.chunks(pa.array(bodies, pa.string()), limit=1 << 62))
    w = texts.words(chunk, texts.SYMBOL_TABLE, lower=True)
    found = [seeds(w, m) for m in MASKS]
    shorter = [n for n in range(1, MASKS[0].count("1")) if (w.per_doc == n).any()]
    for n in shorter:  # items too short for any mask are sought as a whole
        at, hashes = seeds(w, "1" * n)
        whole = w.per_doc[w.doc[at]] == n
        found.append((at[whole], hashes[whole]))
    at, hashes = (np.concatenate(x) for x in zip(*found))
    order = np.argsort(hashes, kind="stable")
    return BenchmarkBlock(np.array(items), np.searchsorted(w.doc, np.arange(len(items) + 1)), w.hash, hashes[order], at[order],
                          [*MASKS, *("1" * n for n in shorter)])


def longest_agreement(same: np.ndarray, share: float) -> tuple[int, int]:
    """The longest stretch [start, end) of flags of which at least ``share`` are set."""
    height = np.concatenate([[0.0], np.cumsum(np.where(same, 1 - share, -share))]) + 1e-9 * np.arange(len(same) + 1)
    least = np.minimum.accumulate(height)  # earliest start for an end at height h: first prefix not above h
    start = np.searchsorted(-least, -height, "left")
    best = int(np.argmax(np.arange(len(height)) - start))
    return int(start[best]), best


def slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Runs of entries whose sizes add up to about ``limit``; an entry above it has a run of its own."""
    total = np.cumsum(sizes)
    start = 0
    while start < len(sizes):
        end = max(start + 1, int(np.searchsorted(total, (total[start - 1] if start else 0) + limit, "right")))
        yield slice(start, end)
        start = end


def flat_ranges(first: np.ndarray, many: np.ndarray) -> np.ndarray:
    """The numbers first, first + 1, ... of every entry, ``many`` each, one entry after the other."""
    return np.repeat(first - np.cumsum(many) + many, many) + np.arange(many.sum())


def meetings(block: BenchmarkBlock, w: texts.Words) -> Iterator[np.ndarray]:
    """Rows (text, item, shift between their words) for which a seed of a text equals one of an item."""
    for mask in block.masks:
        at, hashes = seeds(w, mask)
        left = np.searchsorted(block.seeds, hashes, "left")
        hit = (left < len(block.seeds)) & (block.seeds[np.minimum(left, len(block.seeds) - 1)] == hashes)
        at, left = at[hit], left[hit]
        many = np.searchsorted(block.seeds, hashes[hit], "right") - left
        for part in slices(many, MEETINGS):
            other = block.at[flat_ranges(left[part], many[part])]
            here = np.repeat(at[part], many[part])
            item = np.searchsorted(block.offsets, other, "right") - 1
            yield np.unique(np.stack([w.doc[here], item, here - other], axis=1), axis=0)


def overlaps(block: BenchmarkBlock, chunk: texts.Chunk, min_words: int, share: float) -> list[tuple]:
    """(text, item, first word, words, agreeing words, item words) of every text and item that overlap enough.

    A common phrase meets many items.  So the agreeing words of all meetings are counted
    together first, and only those with enough of them for an overlap are looked at.
    """
    w = texts.words(chunk, texts.SYMBOL_TABLE, lower=True)
    first = np.searchsorted(w.doc, np.arange(len(chunk) + 1))
    item_sizes = np.diff(block.offsets)
    needed = np.where(item_sizes < SHORT_ITEM, item_sizes, share * np.minimum(item_sizes, min_words) - 1e-6)
    promising = [np.zeros((0, 3), np.int64)]
    for met in meetings(block, w):
        doc, item, shift = met.T
        low = np.maximum(block.offsets[item], first[doc] - shift)
        many = np.minimum(block.offsets[item + 1], first[doc + 1] - shift) - low
        for part in slices(many, MEETINGS):
            at = flat_ranges(low[part], many[part])
            same = block.words[at] == w.hash[at + np.repeat(shift[part], many[part])]
            agreeing = np.add.reduceat(same.astype(np.int64), np.cumsum(many[part]) - many[part])
            promising.append(met[part][agreeing >= needed[item[part]]])
    best: dict[tuple[int, int], tuple] = {}
    for doc, item, shift in np.unique(np.concatenate(promising), axis=0):
        low = max(block.offsets[item], first[doc] - shift)
        high = min(block.offsets[item + 1], first[doc + 1] - shift)
        same = block.words[low:high] == w.hash[low + shift : high + shift]
        start, end = longest_agreement(same, share)
        whole = item_sizes[item] < min_words and same[start:end].sum() >= needed[item]
        if (end - start >= min_words or whole) and end - start > best.get((doc, item), (0, 0))[1]:
            best[doc, item] = (int(low + start + shift - first[doc]), end - start, int(same[start:end].sum()))
    return [(chunk.first + int(doc), int(item), *found, int(item_sizes[item]))
            for (doc, item), found in best.items()]


FOUND = "array<struct<item:long,first_word:long,words:long,agreeing:long,item_words:long>>"


def _blocks(benchmark: DataFrame, item: str) -> Iterator[BenchmarkBlock]:
    """The benchmark in indexed blocks of bounded size, each small enough to send to every task."""
    rows = benchmark.where(F.col("text").isNotNull() & F.col(item).isNotNull()).select(F.col(item).cast("long").alias("item"), "text")
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    many = -(-size // BLOCK_BYTES)
    for k in range(many):
        part = rows.where(F.pmod(F.xxhash64("item", "text"), F.lit(many)) == k).orderBy("item", "text").collect()
        if part:
            yield index_benchmark([r["item"] for r in part], [r["text"] for r in part])


def benchmark_hits(documents: DataFrame, benchmark: DataFrame, *, item: str = "item_id", min_words: int = 12,
                   share: float = 0.8, short_items: bool = True) -> list:
    """One column for each block of the benchmark: an array of its overlaps with ``text``.

    An overlap is the longest stretch of at least ``min_words`` words of which ``share``
    agree; an item with fewer words counts when the text holds that share of all of it.
    Items of less than eight words must be there word for word, and count only with ``short_items``.
    """
    def column(block: BenchmarkBlock):
        shared = documents.sparkSession.sparkContext.broadcast(block)

        @F.arrow_udf(FOUND)
        def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            names = ("item", "first_word", "words", "agreeing", "item_words")
            kind = pa.list_(pa.struct([(n, pa.int64()) for n in names]))
            for batch in batches:
                out: list[list] = [[] for _ in range(len(batch))]
                for chunk in texts.chunks(batch):
                    for doc, i, *rest in overlaps(shared.value, chunk, min_words, share):
                        if short_items or rest[-1] >= SHORT_ITEM:
                            out[doc].append(dict(zip(names, (int(shared.value.items[i]), *rest))))
                yield pa.array(out, kind)

        return found("text")

    return [column(b) for b in _blocks(benchmark, item)]


def find_contamination(documents: DataFrame, benchmark: DataFrame, *, key: str = "doc_id", item: str = "item_id",
                       min_words: int = 12, share: float = 0.8) -> DataFrame:
    """One row per document and benchmark item that overlap; documents without overlap give none.

    Items of less than eight words are reported where a text holds them word for word.
    Null and empty texts on either side never overlap.
    """
    found = benchmark_hits(documents, benchmark, item=item, min_words=min_words, share=share) or [F.array().cast(FOUND)]
    rows = documents.select(key, F.explode(F.concat(*found)).alias("o"))
    return rows.select(key, F.col("o.item").alias(item), "o.first_word", "o.words", "o.agreeing", "o.item_words")


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, *, item: str = "item_id", min_words: int = 12,
                      share: float = 0.8, short_items: bool = False) -> DataFrame:
    """The same columns, without the rows whose text overlaps a benchmark item.

    Items of less than eight words cost a document its place only with ``short_items``.
    """
    for found in benchmark_hits(documents, benchmark, item=item, min_words=min_words, share=share, short_items=short_items):
        documents = documents.where(F.size(found) == 0)
    return documents
