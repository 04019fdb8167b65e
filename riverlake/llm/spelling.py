"""Spelling variants: frequent words grouped with the much more frequent word that they are one letter away from.

Words are counted over all texts.  Two words that differ by one letter share their first or their last half, so words
are grouped by their halves.  In a group, each (position, letter) has a bitset of the words with that letter there.
One pass over the letters of a word then follows two sets at once: the words that agree so far, and those
with one difference so far.  A difference that shifts the rest compares with the next or the previous position.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverlake.session import run_folder

RUN = re.compile("[a-zÀ-ÿ]+")
BREAK = re.compile("[^A-Za-zÀ-ÿ]")
PIECE = 1 << 20  # characters of a text that are worked on at once
COUNTED = 200_000  # distinct words that a task counts before it passes them on
LARGEST = 20_000  # words in a group; larger groups are split by another half

COUNTS = pa.schema([("word", pa.string()), ("n", pa.int64())])
MATCHES = pa.schema([("word", pa.string()), ("n_near", pa.int64()), ("form_n", pa.int64()), ("form", pa.string())])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[str] = Counter()

    def passed_on() -> pa.RecordBatch:
        rows = pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], schema=COUNTS)
        counts.clear()
        return rows

    for batch in batches:
        for value in batch.column(0):
            text, start = value.as_py() or "", 0
            while start < len(text):
                stop = BREAK.search(text, start + PIECE)
                end = stop.start() if stop else len(text)
                counts.update(RUN.findall(text[start:end].encode().lower().decode()))  # lowers A to Z alone
                start = end
            if len(counts) > COUNTED:
                yield passed_on()
    yield passed_on()


def count_words(documents: DataFrame, least: int = 3, shortest: int = 5) -> DataFrame:
    """Words of at least ``shortest`` letters that occur at least ``least`` times in all texts, with their counts."""
    counts = documents.select("text").mapInArrow(_count, "word string, n bigint")
    return counts.where(F.length("word") >= shortest).groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def _halve(groups: DataFrame) -> DataFrame:
    """Split groups: once by the first half of what may differ, once by the last half.

    ``rest`` is the part that may differ and ``size`` its length in the shorter words.  An added letter
    between the halves would be found in both groups; ``open`` says whether it counts at the end of ``rest``.
    """
    half = F.floor(F.col("size") / 2).cast("int")
    first = groups.select("word", "n", "longer", F.concat("key", F.lit("<"), F.substring("rest", F.lit(1), half)).alias("key"),
                          F.substring("rest", half + 1, F.length("rest")).alias("rest"), (F.col("size") - half).alias("size"), "open")
    kept = F.length("rest") - F.col("size") + half  # letters before the last half
    last = groups.select("word", "n", "longer", F.concat("key", F.lit(">"), F.substring("rest", kept + 1, F.length("rest"))).alias("key"),
                         F.substring("rest", F.lit(1), kept).alias("rest"), half.alias("size"), F.lit(False).alias("open"))
    return first.unionByName(last)


def word_groups(words: DataFrame, folder: str) -> DataFrame:
    """Groups in one of which any two words that are one letter apart meet; none holds more than ``LARGEST`` words."""
    length = F.length("word")
    roles = words.withColumn("longer", F.explode(F.array(F.lit(False), F.lit(True)))).withColumn("size", length - F.col("longer").cast("int"))
    groups = _halve(roles.select("word", "n", "longer", F.col("size").cast("string").alias("key"), F.col("word").alias("rest"), "size",
                                 F.lit(True).alias("open")))
    done = []
    for step in range(30):  # each step halves what may differ
        path = f"{folder}/groups-{step}"
        groups.write.parquet(path)
        groups = words.sparkSession.read.parquet(path)
        large = groups.where("size > 1").groupBy("key").count().where(F.col("count") > LARGEST).select("key")
        if large.isEmpty():
            break
        done.append(groups.join(large, "key", "left_anti"))
        groups = _halve(groups.join(large, "key", "left_semi"))
    for part in done:
        groups = groups.unionByName(part)
    return groups


def near_in_group(rows: list[tuple[str, int, bool, str]], size: int, is_open: bool) -> Iterator[tuple[str, int, int, str]]:
    """For each word (word, count, longer, rest) of a group: how many are one letter apart, and the most frequent of them."""
    rows = sorted(rows, key=lambda r: (-r[1], r[0]))  # the lowest bit of a set is its most frequent word
    at: list[dict[str, int]] = [defaultdict(int) for _ in range(size + 2)]
    long = short = 0
    for i, (_, _, longer, rest) in enumerate(rows):
        bit = 1 << i
        if longer:
            long |= bit
        else:
            short |= bit
        for position, letter in enumerate(rest):
            at[position][letter] |= bit
    at = [dict(letters) for letters in at]
    for word, _, longer, rest in rows:
        if longer:  # words without one of this word's letters
            same, other, before = short, 0, 0
            for position, letter in enumerate(rest):
                other = other & at[position - 1].get(letter, 0) | same if position else same
                before = same
                same &= at[position].get(letter, 0)
            near = other if is_open else other & ~before
        else:  # words with another letter in one place, and words with one more
            same, changed, added = short | long, 0, 0
            for position, letter in enumerate(rest):
                here = at[position].get(letter, 0)
                changed = changed & here | same & short & ~here
                added = (added | same & long) & at[position + 1].get(letter, 0)
                same &= here
            near = changed | (added | same & long if is_open else added & ~same)
        if near:
            form = rows[(near & -near).bit_length() - 1]
            yield word, near.bit_count(), form[1], form[0]


def _near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Work on groups whose rows follow each other."""
    key, size, is_open, rows, found = None, 0, False, [], []
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if row[0] != key:
                found += near_in_group(rows, size, is_open)
                key, size, is_open, rows = row[0], row[1], row[2], []
            rows.append(row[3:])
        if len(found) > 50_000:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), MATCHES.types)], schema=MATCHES)
            found = []
    found += near_in_group(rows, size, is_open)
    if found:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), MATCHES.types)], schema=MATCHES)


def _with_roots(words: DataFrame, folder: str) -> DataFrame:
    """Follow forms to the last one.  Each step doubles how far a word looks ahead."""
    links = words.select("word", F.coalesce("form", "word").alias("root"))
    for step in range(64):
        links.write.parquet(f"{folder}/roots-{step}")
        links = words.sparkSession.read.parquet(f"{folder}/roots-{step}")
        ahead = links.where("word <> root").select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = links.join(ahead, "root", "left")
        if moved.where("next is not null").isEmpty():
            break
        links = moved.select("word", F.coalesce("next", "root").alias("root"))
    return words.join(links, "word")


def spelling_variants(documents: DataFrame, least: int = 3, shortest: int = 5, times: int = 2) -> DataFrame:
    """Group the words of all texts by spelling.

    Words are runs of the letters A to Z and U+00C0 to U+00FF, A to Z lower-cased, with at least ``shortest`` letters and
    ``least`` occurrences.  Words are near if one letter is added, left out or another one.  A word's ``form`` is its
    most frequent near word (of equals the first in code-point order), if that occurs at least ``times`` times as often.
    Returns ``word``, ``form``, ``root`` (the last form that forms lead to, else the word), ``n``, ``n_near`` and ``form_n``.

    Null texts have no words, repeated rows count repeatedly, texts may have any length, and other columns are left out.
    """
    spark, folder = documents.sparkSession, run_folder(documents.sparkSession, "spelling")
    count_words(documents, least, shortest).write.parquet(f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    groups = word_groups(words, folder).select("key", "size", "open", "word", "n", "longer", "rest")
    near = groups.repartition("key").sortWithinPartitions("key").mapInArrow(_near, "word string, n_near bigint, form_n bigint, form string")
    best = near.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct((-F.col("form_n")).alias("n"), "form")).alias("best"))
    frequent = -F.col("best.n") >= times * F.col("n")
    words.join(best, "word", "left").select(
        "word", F.when(frequent, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(frequent, -F.col("best.n")).alias("form_n")).write.parquet(f"{folder}/forms")
    return _with_roots(spark.read.parquet(f"{folder}/forms"), folder).select("word", "form", "root", "n", "n_near", "form_n")
