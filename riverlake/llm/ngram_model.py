"""Language-model scores from n-gram counts held in a log-frequency Bloom filter.

Counts of all words and word pairs are gathered by a shuffle.  A filter then stores each
n-gram once for every level its count reaches (levels are powers of two).  A reader
learns an n-gram's rough count by probing level after level until one is missing.
The filter grows with the n-grams and goes to every task.  Where the pairs would make it
too large, it takes the frequent ones, and the levels of the others are joined in.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riverlake.llm import texts
from riverlake.session import run_folder

SEGMENT_BITS = 1 << 21
PROBES = 3
BITS_PER_ENTRY = 6  # about one probe in fifteen of an absent entry then succeeds
PAIR_ENTRIES = 170_000_000  # so many entries of pairs travel with the tasks, in 128 MB
SURE_LEVELS = 3  # where pairs are left out, one found at fewer levels may be absent, and is joined too
COMMON_WORDS = 1 << 18  # so many of the most frequent words travel with the tasks
PAIR_WEIGHT = 0.6
END = np.uint64(0x2545F4914F6CDD1D)
START = np.uint64(0x9E6C63D0876A9A47)

COUNTS = T.StructType([T.StructField("gram", T.LongType()), T.StructField("pair", T.BooleanType()),
                       T.StructField("n", T.LongType()), T.StructField("learned", T.LongType())])


def tokens(chunk: texts.Chunk) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of every text's words and its end, the hash before each, and where each text starts."""
    w = texts.words(chunk, lower=True)
    bounds = np.concatenate([[0], np.cumsum(w.per_doc + 1)])
    out = np.full(bounds[-1], END)
    out[np.arange(len(w.hash)) + w.doc] = w.hash
    before = np.concatenate([[START], out[:-1]])
    before[bounds[:-1]] = START
    return out, before, bounds


def pair_hash(before: np.ndarray, after: np.ndarray) -> np.ndarray:
    return texts.mix(before * np.uint64(0x9E3779B97F4A7C15) + after)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words (in all texts and in learned ones) and of pairs (in learned ones), summed within a task's parts."""
    held: list[list[np.ndarray]] = [[], []]
    waiting = 0

    def out() -> Iterator[pa.RecordBatch]:
        for pair, parts in enumerate(held):
            if not parts:
                continue
            rows = np.concatenate(parts)
            order = np.argsort(rows["gram"], kind="stable")
            rows = rows[order]
            first = np.flatnonzero(np.concatenate([[True], rows["gram"][1:] != rows["gram"][:-1]]))
            learned = np.add.reduceat(rows["learned"].astype(np.int64), first)
            yield pa.RecordBatch.from_arrays(
                [pa.array(rows["gram"][first].view(np.int64)), pa.array(np.full(len(first), bool(pair))),
                 pa.array(np.diff(np.append(first, len(rows)))), pa.array(learned)], COUNTS.names)
            parts.clear()

    kind = np.dtype([("gram", np.uint64), ("learned", bool)])
    for batch in batches:
        learns = np.asarray(batch.column(0).to_numpy(zero_copy_only=False), bool)
        for chunk in texts.chunks(batch.column(1)):
            after, before, bounds = tokens(chunk)
            learned = np.repeat(learns[chunk.first : chunk.first + len(chunk)], np.diff(bounds))
            one = np.empty(len(after), kind)
            one["gram"], one["learned"] = after, learned
            two = np.empty(int(learned.sum()), kind)
            two["gram"], two["learned"] = pair_hash(before, after)[learned], True
            held[0].append(one)
            held[1].append(two)
            waiting += len(after)
            if waiting > 2_000_000:
                yield from out()
                waiting = 0
    yield from out()


@dataclass
class CountFilter:
    """Levels of n-gram counts, readable by probing; pairs are stored from the level ``floor`` on."""

    bits: np.ndarray
    floor: int
    top: int

    @property
    def settled(self) -> int:
        """The lowest level at which a pair's count is taken from the filter; 1 if it holds all pairs."""
        return 1 if self.floor == 1 else self.floor + SURE_LEVELS - 1

    @staticmethod
    def places(grams: np.ndarray, at_level: np.ndarray | int, segments: int) -> list[np.ndarray]:
        """Bit positions of an n-gram at a level; all lie in the segment its hash names."""
        base = ((grams >> np.uint64(32)) * np.uint64(segments) >> np.uint64(32)) * np.uint64(SEGMENT_BITS)
        h = texts.mix(grams + np.asarray(at_level).astype(np.uint64) * np.uint64(0xA24BAED4963EE407))
        return [base + ((h >> np.uint64(21 * k)) & np.uint64(SEGMENT_BITS - 1)) for k in range(PROBES)]

    def levels(self, grams: np.ndarray, floor: int = 1) -> np.ndarray:
        """The level of every n-gram's count, 0 if it isn't stored."""
        found = np.zeros(len(grams), np.int64)
        at = np.arange(len(grams))
        for q in range(floor, self.top + 1):
            hit = np.ones(len(at), bool)
            for p in self.places(grams[at], q, len(self.bits) * 8 // SEGMENT_BITS):
                hit &= (self.bits[p >> np.uint64(3)] >> (p & np.uint64(7)).astype(np.uint8)) & 1 == 1
            at = at[hit]
            found[at] = q
            if not len(at):
                break
        return found


def least_count(level: np.ndarray) -> np.ndarray:
    """The smallest count of a level."""
    return np.where(level > 0, 2.0 ** (level - 1), 0.0)


def level() -> Column:
    """The level of the count in ``learned``."""
    return F.floor(F.log2("learned") + 1e-9).cast("int") + 1


def build_filter(grams: DataFrame) -> CountFilter:
    """A filter over ``gram``, ``pair`` and ``learned`` counts: all words, and pairs from the most frequent down."""
    leveled = grams.where("learned > 0").select("gram", "pair", level().alias("level"))
    many = [(r["pair"], r["level"], r["count"]) for r in leveled.groupBy("pair", "level").count().collect()]
    top = max((q for _, q, _ in many), default=0)

    def entries(of_pairs: bool, floor: int) -> int:  # an n-gram is stored at every level from the floor to its own
        return sum(n * (q - floor + 1) for pair, q, n in many if pair == of_pairs and q >= floor)

    floor = top + 1
    while floor > 1 and entries(True, floor - 1) <= PAIR_ENTRIES:
        floor -= 1
    segments = max(1, -(-(entries(False, 1) + entries(True, floor)) * BITS_PER_ENTRY // SEGMENT_BITS))

    def fill(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, np.ndarray] = {}
        for batch in rows:
            gram = np.asarray(batch.column(0)).view(np.uint64)
            least = np.where(batch.column(1).to_numpy(zero_copy_only=False), floor, 1)
            own = np.asarray(batch.column(2))
            for q in range(1, int(own.max(initial=0)) + 1):
                for p in CountFilter.places(gram[(own >= q) & (least <= q)], q, segments):
                    part = (p // np.uint64(SEGMENT_BITS)).astype(np.int64)
                    for k in np.unique(part):
                        flags = held.setdefault(int(k), np.zeros(SEGMENT_BITS, bool))
                        flags[(p[part == k] % np.uint64(SEGMENT_BITS)).astype(np.int64)] = True
        for k, flags in held.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array([k], pa.int32()), pa.array([np.packbits(flags, bitorder="little").tobytes()])], ["segment", "bits"])

    bits = np.zeros(segments * SEGMENT_BITS // 8, np.uint8)
    segment = F.shiftright(F.shiftrightunsigned("gram", 32) * segments, 32)
    stored = leveled.where(~F.col("pair") | (F.col("level") >= floor))
    for r in stored.repartition(segments, segment).mapInArrow(fill, "segment int, bits binary").collect():
        start = r["segment"] * SEGMENT_BITS // 8
        bits[start : start + SEGMENT_BITS // 8] |= np.frombuffer(r["bits"], np.uint8)
    return CountFilter(bits, floor, top)


def common_words(words: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Exact counts of the most frequent words over all texts, ordered by hash; at most ``COMMON_WORDS``."""
    step = F.floor(F.log2("n") * 16).cast("int")
    left, least = COMMON_WORDS, None
    for r in words.groupBy(step.alias("step")).count().orderBy(F.desc("step")).collect():
        left -= r["count"]
        if left < 0:
            break
        least = r["step"]
    if least is None:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    found = words.where(step >= least).select("gram", "learned").toPandas()
    gram = found["gram"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(gram)
    return gram[order], found["learned"].to_numpy(np.int64)[order]


def per_text(grams: np.ndarray, doc: np.ndarray, many: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct n-grams of each of ``many`` texts: where one stands, how often it occurs, and where each text's end."""
    order = np.lexsort((grams, doc))
    doc, grams = doc[order], grams[order]
    first = np.flatnonzero(np.concatenate([[True], (doc[1:] != doc[:-1]) | (grams[1:] != grams[:-1])])[: len(doc)])
    return order[first], np.diff(np.append(first, len(doc))), np.searchsorted(doc[first], np.arange(1, many + 1))


def lists(parts: list[tuple], ends: list[np.ndarray], kind: pa.StructType) -> pa.ListArray:
    """Lists of structs, one for each text, from the fields of every chunk and where its texts' lists end."""
    fields = [pa.array(np.concatenate(x)).cast(f.type, safe=False) for x, f in zip(zip(*parts), kind)] if parts else [
        pa.array([], f.type) for f in kind]
    start = np.cumsum([0] + [len(p[0]) for p in parts])
    offsets = np.concatenate([[0], *[e + at for e, at in zip(ends, start)]])
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(fields, fields=list(kind)))


@dataclass
class Scorer:
    """What every task needs: the filter, exact counts of common words, and the totals behind the smoothing."""

    filter: CountFilter
    common: np.ndarray
    counts: np.ndarray
    total: int
    distinct: int

    def base(self, count: np.ndarray) -> np.ndarray:
        return np.log10((count + 0.5) / (self.total + 0.5 * (self.distinct + 1)))

    def score(self, column: pa.Array) -> pa.Array:
        """Per text: tokens, known common ones, their summed base score, the model's score, the other words, and the pairs to join."""
        found: list[list[np.ndarray]] = []
        rare, rare_ends, missing, missing_ends = [], [], [], []
        for chunk in texts.chunks(column):
            after, before, bounds = tokens(chunk)
            at = np.minimum(np.searchsorted(self.common, after), max(len(self.common) - 1, 0))
            common = self.common[at] == after if len(self.common) else np.zeros(len(after), bool)
            count = np.where(common, self.counts[at], 0) if len(self.common) else np.zeros(len(after))
            names, entry = np.unique(after, return_inverse=True)
            least = least_count(self.filter.levels(names))[entry]
            # Rounded down as a word that follows and up as a word before, counts never give more than all probability.
            single = (np.where(common, count, least) + 0.5) / (self.total + 0.5 * (self.distinct + 1))
            most = np.where(common, count, 2 * least - 1)
            most_before = np.concatenate([[0.0], most[:-1]])
            most_before[bounds[:-1]] = most[bounds[1:] - 1]  # a text follows an end, as often as texts end
            pairs = pair_hash(before, after)
            reached = self.filter.levels(pairs, self.filter.floor)
            settled = reached >= self.filter.settled if self.filter.settled > 1 else np.ones(len(reached), bool)
            most_before = np.maximum(most_before, 1)
            follows = np.where(settled, np.minimum(least_count(reached) / most_before, 1.0), 0.0)
            model = np.log10(PAIR_WEIGHT * follows + (1 - PAIR_WEIGHT) * single)
            found.append([np.diff(bounds), texts.per_text_sum(common & (count > 0), bounds),
                          texts.per_text_sum(np.where(common, self.base(count), 0.0), bounds), texts.per_text_sum(model, bounds)])
            doc = np.repeat(np.arange(len(chunk)), np.diff(bounds))
            at, n, ends = per_text(after[~common], doc[~common], len(chunk))
            rare.append((after[~common][at].view(np.int64), n))
            rare_ends.append(ends)
            at, n, ends = per_text(pairs[~settled], doc[~settled], len(chunk))
            missing.append((pairs[~settled][at].view(np.int64), n, most_before[~settled][at], single[~settled][at]))
            missing_ends.append(ends)
        n, known, base, score = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0),) * 4
        return pa.StructArray.from_arrays(
            [pa.array(n.astype(np.int64)), pa.array(known.astype(np.int64)), pa.array(base, pa.float64()), pa.array(score, pa.float64()),
             lists(rare, rare_ends, OTHERS), lists(missing, missing_ends, PAIRS)], SCORED.names)


OTHERS = pa.struct([("gram", pa.int64()), ("n", pa.int64())])
PAIRS = pa.struct([("gram", pa.int64()), ("n", pa.int64()), ("before", pa.float32()), ("single", pa.float32())])
SCORED = T.StructType([
    T.StructField("n_tokens", T.LongType()), T.StructField("known", T.LongType()), T.StructField("base", T.DoubleType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("others", T.ArrayType(T.StructType([T.StructField("gram", T.LongType()), T.StructField("n", T.LongType())]))),
    T.StructField("pairs", T.ArrayType(T.StructType([
        T.StructField("gram", T.LongType()), T.StructField("n", T.LongType()), T.StructField("before", T.FloatType()),
        T.StructField("single", T.FloatType())]))),
])


def score_documents(documents: DataFrame, *, key: str = "doc_id", folds: int = 5, held_out_fold: int = 1) -> DataFrame:
    """Log10 probability of every whole text under a model learned from the others' counts.

    Tokens are words (letters A to Z in lower case) and one end for each text, which a
    null text has too.  Texts whose key falls into the held-out part (CRC-32 modulo
    ``folds``) aren't learned from.  ``score`` mixes the probabilities of word pairs and of
    words at a fixed weight.  Over all words that may follow one, they add up to at most
    one, but for pairs never learned that the filter takes for rare ones (about one in
    fifteen).  Every learned pair counts, in the filter or not.  ``base_score`` sums smoothed
    single-token log probabilities from exact counts; counts of words too rare to travel
    with every task are joined in.  Also returns ``held_out``, ``n_tokens``, ``n_known``
    (tokens seen in learned texts) and ``train_tokens``.
    """
    spark = documents.sparkSession
    folder = run_folder(spark, "ngram-model")
    held_out = texts.fold(F.col(key), folds) == held_out_fold
    counted = documents.select((~held_out).alias("learns"), "text").mapInArrow(_count, COUNTS)
    counted.groupBy("pair", "gram").agg(F.sum("n").alias("n"), F.sum("learned").alias("learned")).write.partitionBy("pair").parquet(folder + "/counts")
    grams = spark.read.schema(COUNTS).parquet(folder + "/counts")
    words = grams.where("not pair")
    total, distinct = words.where("learned > 0").agg(F.coalesce(F.sum("learned"), F.lit(0)), F.count(F.lit(1))).first()
    common, counts = common_words(words)
    levels = build_filter(grams)
    shared = spark.sparkContext.broadcast(Scorer(levels, common, counts, total, distinct))

    @F.arrow_udf(SCORED)
    def scored(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield shared.value.score(batch)

    documents.select(F.col(key).alias("key"), held_out.alias("held_out"), scored("text").alias("s")).select(
        "key", "held_out", "s.*", F.monotonically_increasing_id().alias("row")).write.parquet(folder + "/scored")
    scores = spark.read.parquet(folder + "/scored")
    rare = scores.select("row", F.explode("others").alias("o")).select("row", "o.gram", "o.n")
    learned = F.coalesce("learned", F.lit(0))
    summed = rare.join(words.where("learned > 0").select("gram", "learned"), "gram", "left").groupBy("row").agg(
        F.sum(F.when(learned > 0, F.col("n")).otherwise(0)).alias("more_known"),
        F.sum(F.col("n") * F.log10((learned + 0.5) / F.lit(total + 0.5 * (distinct + 1)))).alias("more_base"))
    rows = scores.join(summed, "row", "left")
    if levels.settled > 1:
        left_out = grams.where("pair and learned > 0").where(level() < levels.settled).select("gram", F.pow(2.0, level() - 1).alias("least"))
        # A pair that follows adds to what its second word alone has given.
        gain = F.log10(1 + PAIR_WEIGHT / (1 - PAIR_WEIGHT) * F.least(F.col("least") / F.col("before"), F.lit(1.0)) / F.col("single"))
        pairs = scores.select("row", F.explode("pairs").alias("p")).select("row", "p.*").join(left_out, "gram")
        rows = rows.join(pairs.groupBy("row").agg(F.sum(F.col("n") * gain).alias("more_score")), "row", "left")
    else:
        rows = rows.withColumn("more_score", F.lit(0.0))
    return rows.select(
        F.col("key").alias(key), "held_out", "n_tokens", (F.col("known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), (F.col("base") + F.coalesce("more_base", F.lit(0.0))).alias("base_score"),
        (F.col("score") + F.coalesce("more_score", F.lit(0.0))).alias("score"))
