"""Near-duplicate documents by MinHash with tensored banding.

Two small collections of MinHash keys are computed for every text; each table key of
the locality-sensitive hash combines one key of either, so a few dozen minimums serve as
many tables as the square would need.  Texts that meet in a table are candidates.

Work stays linear in large groups of copies: equal shingle sets are collapsed first,
candidates are gathered into groups through spanning links rather than pairs, and only
the texts of a group are compared, on their full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riverlake.llm import texts
from riverlake.llm.components import connected_components, join_pairs
from riverlake.session import run_folder

KEYS = 8  # per collection; pairs of them make KEYS * KEYS tables
JOINED = 2  # minimums in one key of a collection
MINIMUMS = 2 * KEYS * JOINED
#: Candidates must agree in so many of the 32 minimums' last four bits; 0.85-similar texts agree in 28 on average.
MIN_AGREEING = 18
MEETING_LIMIT = 4096  # more texts under one table key form a group without looking at their minimums
BLOCK_TEXTS, BLOCK_SHINGLES = 2048, 1 << 20

_SEEDS = texts.mix(np.arange(1, 2 * MINIMUMS + 1, dtype=np.uint64))
_XOR, _MULTIPLY = _SEEDS[:MINIMUMS], _SEEDS[MINIMUMS:] | np.uint64(1)

SIGNATURE = T.StructType([
    T.StructField("n_shingles", T.LongType()), T.StructField("digest", T.ArrayType(T.LongType())),
    T.StructField("left", T.ArrayType(T.LongType())), T.StructField("right", T.ArrayType(T.LongType())),
    T.StructField("sketch", T.ArrayType(T.LongType())),
])


def _rows(table: np.ndarray) -> pa.Array:
    table = np.ascontiguousarray(table).view(np.int64)
    return pa.ListArray.from_arrays(np.arange(0, table.size + 1, table.shape[1], dtype=np.int32), pa.array(table.ravel()))


def signatures(chunk: texts.Chunk, size: int) -> list[np.ndarray]:
    """Set size, 128-bit digest of the set, the two key collections and the minimums' last bits, per text."""
    doc, hashes = texts.shingle_sets(texts.words(chunk, lower=True), len(chunk), size)
    many = np.bincount(doc, minlength=len(chunk))
    full = np.flatnonzero(many)
    digest, minimums = np.zeros((len(chunk), 2), np.uint64), np.zeros((len(chunk), MINIMUMS), np.uint64)
    if len(full):
        first = np.concatenate([[0], np.cumsum(many[full])[:-1]])
        digest[full, 0] = np.add.reduceat(texts.mix(hashes), first)
        digest[full, 1] = np.add.reduceat(texts.mix(hashes ^ np.uint64(0x5DEECE66D)), first)
        for k in range(MINIMUMS):
            minimums[full, k] = np.minimum.reduceat((hashes ^ _XOR[k]) * _MULTIPLY[k], first)
    mixed = texts.mix(minimums)
    keys = np.zeros((len(chunk), 2 * KEYS), np.uint64)
    for j in range(JOINED):
        keys = texts.mix(keys + mixed[:, j :: JOINED])
    bits = mixed & np.uint64(15)
    sketch = np.zeros((len(chunk), 2), np.uint64)
    for k in range(MINIMUMS):
        sketch[:, k % 2] |= bits[:, k] << np.uint64(4 * (k // 2))
    return [many, digest, keys[:, :KEYS], keys[:, KEYS:], sketch]


def _signature_column(size: int):
    @F.arrow_udf(SIGNATURE)
    def signed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            found = [signatures(c, size) for c in texts.chunks(batch)] or [signatures(texts.Chunk(
                0, np.zeros(0, np.uint8), np.zeros(1, np.int64)), size)]
            many, *tables = (np.concatenate(x) for x in zip(*found))
            yield pa.StructArray.from_arrays([pa.array(many), *map(_rows, tables)], SIGNATURE.names)

    return signed


def _meet(keys: np.ndarray, ids: np.ndarray, sizes: np.ndarray, sketch: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Spanning links of the candidates among rows ordered by table key."""
    names, entry = np.unique(ids, return_inverse=True)
    root = np.arange(len(names))
    at = np.arange(len(keys) - 1)
    step = 1
    while len(at):
        at = at[at + step < len(keys)]
        at = at[keys[at] == keys[at + step]]
        a, b = at, at + step
        near = (100 * np.minimum(sizes[a], sizes[b]) >= percent * np.maximum(sizes[a], sizes[b])) & (root[entry[a]] != root[entry[b]])
        a, b = a[near], b[near]
        differ = np.zeros(len(a), np.int64)
        for k in range(2):
            x = sketch[a, k] ^ sketch[b, k]
            x |= x >> np.uint64(2)
            x |= x >> np.uint64(1)
            differ += np.bitwise_count(x & np.uint64(0x1111111111111111))
        good = MINIMUMS - differ >= MIN_AGREEING
        root = join_pairs(root, entry[a[good]], entry[b[good]])
        step += 1
    linked = root != np.arange(len(names))
    return names[linked], names[root[linked]]


def _candidate_links(percent: int):
    """Task over rows (table key, id, set size, sketch) ordered by table key; gives spanning links."""
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

        held: list[np.ndarray] = [np.zeros((0, 5), np.int64)]
        crowd, leader = None, 0  # a table key with too many texts to hold, and the text they all link to
        for batch in batches:
            rows = np.stack([np.asarray(c) for c in batch.columns], axis=1)
            if crowd is not None:
                same = rows[:, 0] == crowd
                yield out(rows[same, 1], np.full(same.sum(), leader))
                rows = rows[~same]
                if not len(rows):
                    continue
                crowd = None
            rows = np.concatenate([*held, rows])
            last = np.searchsorted(rows[:, 0], rows[-1, 0], "left") if len(rows) else 0
            done, rest = rows[:last], rows[last:]
            if len(rest) > MEETING_LIMIT:
                crowd, leader = rest[0, 0], rest[0, 1]
                yield out(rest[1:, 1], np.full(len(rest) - 1, leader))
                rest = rest[:0]
            held = [rest]
            if len(done):
                yield out(*_meet(done[:, 0], done[:, 1], done[:, 2], done[:, 3:].view(np.uint64), percent))
        rest = held[0]
        if len(rest) > 1:
            yield out(*_meet(rest[:, 0], rest[:, 1], rest[:, 2], np.ascontiguousarray(rest[:, 3:]).view(np.uint64), percent))

    return links


def linked_in_group(ids: np.ndarray, owner: np.ndarray, shingles: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Spanning links of one group: texts (by position in ``ids``) whose full sets overlap by ``percent`` or more.

    Walks from text to text.  Each text reached is compared with all texts not reached
    yet through the shingles they share, so in a dense group hardly any are left after
    the first steps.
    """
    n = len(ids)
    size = np.bincount(owner, minlength=n)
    by_text = np.concatenate([[0], np.cumsum(size)])
    order = np.argsort(shingles, kind="stable")
    posted, post = shingles[order], owner[order]
    waiting = np.ones(n, bool)
    left, kept = n, n
    links, queue, following = [], [], 0
    while left:
        if not queue:
            while not waiting[following]:
                following += 1
            queue.append(following)
            waiting[following] = False
            left -= 1
        at = queue.pop()
        if left < kept // 2:
            live = waiting[post]
            posted, post, kept = posted[live], post[live], left
        own = shingles[by_text[at] : by_text[at + 1]]
        start, end = np.searchsorted(posted, own, "left"), np.searchsorted(posted, own, "right")
        many = end - start
        if not many.any():
            continue
        met = post[np.repeat(start - np.cumsum(many) + many, many) + np.arange(many.sum())]
        other, shared = np.unique(met, return_counts=True) if len(met) < n else (np.arange(n), np.bincount(met, minlength=n))
        near = waiting[other] & (100 * shared >= percent * (size[at] + size[other] - shared))
        for k in other[near]:
            links.append((int(ids[at]), int(ids[k])))
            queue.append(int(k))
        waiting[other[near]] = False
        left -= int(near.sum())
    return links


def _confirmed_links(size: int, percent: int):
    """Task over rows (unit, id, text) ordered by unit: links within each unit, confirmed on full shingle sets."""
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unit, ids, sets = None, [], []

        def out() -> pa.RecordBatch:
            found = []
            if len(ids) > 1:
                owner = np.repeat(np.arange(len(ids)), [len(s) for s in sets])
                found = linked_in_group(np.array(ids), owner, np.concatenate(sets), percent)
            a, b = zip(*found) if found else ((), ())
            return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

        for batch in batches:
            for chunk in texts.chunks(batch.column(2)):
                doc, hashes = texts.shingle_sets(texts.words(chunk, lower=True), len(chunk), size)
                bounds = np.searchsorted(doc, np.arange(len(chunk) + 1))
                for i in range(len(chunk)):
                    here = batch.column(0)[chunk.first + i].as_py()
                    if here != unit:
                        if len(ids) > 1:
                            yield out()
                        unit, ids, sets = here, [], []
                    ids.append(batch.column(1)[chunk.first + i].as_py())
                    sets.append(hashes[bounds[i] : bounds[i + 1]].copy())
        yield out()

    return links


def near_duplicates(documents: DataFrame, *, key: str = "doc_id", shingle_words: int = 5, percent: int = 85) -> DataFrame:
    """The near-duplicate group of every document.

    Texts are linked if their sets of ``shingle_words``-word shingles (letters A to Z in
    lower case) overlap by ``percent`` percent or more of their union.  A text with fewer
    words has them all as its one shingle; a null text or one without words is linked
    with nothing.  Returns the key, ``n_shingles``, ``component_id`` (the smallest key that
    can be reached over links) and ``kept`` (whether that is the document itself).
    """
    spark = documents.sparkSession
    folder = run_folder(spark, "near-duplicates")
    sign = _signature_column(shingle_words)
    documents.select(F.col(key).cast("long").alias("id"), sign("text").alias("s")).select("id", "s.*").write.parquet(f"{folder}/signatures")
    signed = spark.read.parquet(f"{folder}/signatures")

    # One text stands for all with the same set.
    full = signed.where("n_shingles > 0 and id is not null")
    same = full.groupBy("digest").agg(F.min("id").alias("id"))
    single = full.join(same, ["digest", "id"]).dropDuplicates(["id"])
    tables = F.flatten(F.transform("left", lambda x, i: F.transform("right", lambda y, j: F.xxhash64(x, y, i, j))))
    met = single.select(F.explode(tables).alias("table"), "id", "n_shingles", F.col("sketch")[0].alias("s0"), F.col("sketch")[1].alias("s1"))
    pairs = "a long, b long"
    candidates = met.repartition("table").sortWithinPartitions("table").mapInArrow(_candidate_links(percent), pairs)

    # A unit of comparison is a group, or a pair of blocks of a group that is too large for one task.
    groups = connected_components(candidates).join(signed.select("id", "n_shingles").dropDuplicates(["id"]), "id")
    blocks = groups.groupBy("component").agg(F.greatest(
        F.ceil(F.count(F.lit(1)) / BLOCK_TEXTS), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    placed = groups.join(blocks, "component").select("id", "component", "blocks", own.alias("own")).select("id", F.explode(F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1),
        lambda k: F.xxhash64("component", F.least(k, F.col("own")), F.greatest(k, F.col("own"))))).alias("unit"))
    read = placed.join(documents.select(F.col(key).cast("long").alias("id"), "text"), "id").select("unit", "id", "text")
    links = read.repartition("unit").sortWithinPartitions("unit").mapInArrow(_confirmed_links(shingle_words, percent), pairs)

    component = connected_components(links)
    whole = same.join(component, "id", "left").select("digest", F.coalesce("component", "id").alias("c"))
    out = signed.join(whole, "digest", "left").select(
        F.col("id").alias(key), "n_shingles", F.when(F.col("n_shingles") > 0, F.coalesce("c", "id")).otherwise(F.col("id")).alias("component_id"))
    return out.withColumn("kept", F.coalesce(F.col(key) == F.col("component_id"), F.lit(True)))
