"""Histogram sort: put rows into shards of near equal bytes, in one global order.

The order is by a hash of the text, then by key, so equal texts lie side by side.  The
boundaries are found without sorting: each round counts the exact bytes below some
candidate boundaries, then sets new candidates between the two around every share that
none has met closely enough.  Rows are exchanged once, each to the partition that the
boundaries give it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riverlake.session import run_folder

CANDIDATES = 4096  # candidate boundaries counted in one round
PARTITION_BYTES = 512 << 20  # text in one partition of the exchange
PARTITION_SLACK = 0.1  # by how much of its share a partition's end may be off
LOWEST, HIGHEST = -(1 << 63), (1 << 63) - 1

Boundary = tuple[int, int]  # a hash and a place: rows from there on lie behind it


def boundaries_passed(boundaries: list[Boundary]) -> Column:
    """How many of the ordered boundaries a row (``hash``, ``place``) lies behind, by binary search."""
    if not boundaries:
        return F.lit(0)
    hashes, places = (F.split(F.lit(",".join(map(str, v))), ",").cast("array<bigint>") for v in zip(*boundaries))

    def halve(passed: Column, step: Column) -> Column:
        h, p = F.get(hashes, passed + step - 1), F.get(places, passed + step - 1)  # null beyond the last boundary
        return F.when((h < F.col("hash")) | ((h == F.col("hash")) & (p <= F.col("place"))), passed + step).otherwise(passed)

    steps = [1 << k for k in reversed(range(len(boundaries).bit_length()))]
    return F.aggregate(F.array(*map(F.lit, steps)), F.lit(0), halve)


def _between(first: Boundary, last: Boundary, many: int) -> list[Boundary]:
    """Evenly spaced candidates after ``first`` up to ``last``: between hashes, or between the places of one hash."""
    at = 0 if first[0] < last[0] else 1
    gap = last[at] - first[at]
    steps = {first[at] - (-gap * j // many) for j in range(1, many + 1)}
    return [(s, LOWEST) if at == 0 else (first[0], s) for s in steps]


def find_boundaries(rows: DataFrame, parts: int, slack: float) -> list[Boundary]:
    """The ``parts`` - 1 boundaries that cut ``rows`` (``hash``, ``place``, ``size``) into equal sums of ``size``.

    Each is off by at most ``slack``, a share of the whole sum, or by one row.  It stands
    between two hash values where that is close enough; otherwise it cuts the rows of one
    hash value by place.
    """
    found: dict[int, Boundary] = {}
    candidates = [(LOWEST + j * (1 << 64) // CANDIDATES, LOWEST) for j in range(1, CANDIDATES)]
    while len(found) < parts - 1:
        key = F.struct("hash", "place")
        bins = rows.groupBy(boundaries_passed(candidates).alias("bin")).agg(
            F.sum("size").alias("size"), F.min(key).alias("first"), F.max(key).alias("last")).orderBy("bin").collect()
        total = sum(b["size"] for b in bins)
        if not total:
            return [(HIGHEST, HIGHEST)] * (parts - 1)
        edges = [tuple(b["first"]) for b in bins] + [(HIGHEST, HIGHEST)]
        unmet = set()
        k, below = 0, 0
        for i in range(1, parts):
            target = total * i / parts
            while below + bins[k]["size"] <= target:
                below += bins[k]["size"]
                k += 1
            short, over = target - below, below + bins[k]["size"] - target
            if i in found:
                continue
            if min(short, over) <= slack * total or bins[k]["first"] == bins[k]["last"]:
                found[i] = edges[k] if short <= over else edges[k + 1]
            else:
                unmet.add(k)
        candidates = sorted({c for k in unmet for c in (
            edges[k], edges[k + 1], *_between(edges[k], tuple(bins[k]["last"]), max(2, CANDIDATES // len(unmet))))})
    return [found[i] for i in range(1, parts)]


def shard_documents(documents: DataFrame, *, key: str = "doc_id", shards: int = 8, tolerance: float = 0.005) -> DataFrame:
    """The documents with all their columns, in shards near equal in bytes.

    A row counts as the UTF-8 length of its text plus one (a null text has none).
    ``slot`` numbers a shard's rows from 0 without gaps, in the global order.  Equal texts
    share a shard, but for groups that a boundary has to cut to keep the shards even.
    Rows equal in text and key stay together.  ``shard`` and ``slot`` follow the documents'
    columns and replace any of these names.
    """
    spark = documents.sparkSession
    text = F.coalesce("text", F.lit(""))
    folder = run_folder(spark, "sharding")
    rows = documents.drop("shard", "slot").select(
        F.struct("*").alias("document"), F.xxhash64(text).alias("hash"), F.coalesce(F.col(key).cast("long"), F.lit(LOWEST)).alias("place"))
    rows.select("hash", "place", text_size(F.col("document.text")).alias("size")).write.parquet(f"{folder}/sizes")
    sizes = spark.read.parquet(f"{folder}/sizes")

    # Every shard is a run of as many partitions, so its ends are partition ends too.
    total = sizes.agg(F.sum("size")).first()[0] or 0
    runs = -(-max(total // PARTITION_BYTES, int(spark.conf.get("spark.sql.shuffle.partitions"))) // shards)
    boundaries = find_boundaries(sizes, shards * runs, min(tolerance, PARTITION_SLACK / runs) / shards)
    (
        rows.withColumn("part", boundaries_passed(boundaries)).repartitionById(shards * runs, "part").sortWithinPartitions("hash", "place")
        .select("document", "part", F.monotonically_increasing_id().alias("at")).write.parquet(f"{folder}/sorted")
    )
    # A row's place in its partition and the rows of the shard's partitions before it make its slot.
    ordered = spark.read.parquet(f"{folder}/sorted")
    shard = F.floor(F.col("part") / runs).cast("int")
    parts = ordered.groupBy("part").agg(F.count(F.lit(1)).alias("rows"), F.min("at").alias("first")).withColumn("shard", shard)
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", "shard", (F.col("first") - F.coalesce(F.sum("rows").over(before), F.lit(0))).alias("start"))
    # One row per partition of the exchange.
    return ordered.join(F.broadcast(parts), "part").select("document.*", "shard", (F.col("at") - F.col("start")).alias("slot"))


def text_size(text: Column) -> Column:
    """Bytes that a text takes in a shard: its UTF-8 length and one for its end."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def byte_shards(documents: DataFrame, *, key: str = "doc_id", shards: int = 8) -> DataFrame:
    """Size and CRC-32 of every text in the shards of ``shard_documents``, with the law they keep.

    Such shards don't grow by one, so ``grown_shard`` is null.
    """
    return shard_documents(documents, key=key, shards=shards).select(
        key, text_size(F.col("text")).alias("size"), F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
