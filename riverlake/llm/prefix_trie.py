"""The prefix trie of conversations: which opening turns they share, how often, and where they end.

A conversation becomes a path of hashes, one for each of its opening sequences.  Tasks insert their
conversations, batch by batch, into a z-fast trie: chains of turns without a branch are one node, and a hash
table finds a node by the prefix at its handle, the depth in it that is divisible by the highest power of two.
A conversation of n turns thus finds the node where it leaves the trie with about log n look-ups.  The batch's
nodes are then expanded to one row per opening sequence, which Spark adds up over all batches.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riverlake.session import run_folder

ROOT = bytes(16)
BATCH_TURNS = 500_000  # turns of the conversations in one trie
BLOCK = 1 << 14  # conversation ids joined to one text

PATHS = "conv_id bigint, path array<binary>, sizes array<bigint>"
NODES = "node binary, parent binary, depth bigint, size bigint, conv_id bigint, n_convs bigint"


def handle(above: int, below: int) -> int:
    """The depth in (above, below] that is divisible by the highest power of two."""
    return below & (-1 << (above ^ below).bit_length() - 1)


class Node:
    """A chain of opening sequences, from below depth ``start`` to depth ``end``, without a branch between."""

    __slots__ = ("path", "sizes", "start", "end", "parent", "first", "count")

    def __init__(self, path: list[bytes], sizes: list[int], start: int, end: int, parent: Node | None) -> None:
        self.path, self.sizes, self.start, self.end, self.parent = path, sizes, start, end, parent
        self.first, self.count = None, 0  # smallest id and number of the conversations that end here, later of all below


class ZFastTrie:
    """Paths are lists of hashes by depth, the root's first; equal prefixes have equal hashes."""

    def __init__(self) -> None:
        self.root = Node([ROOT], [0], -1, 0, None)
        self.handles: dict[bytes, Node] = {}
        self.edges: dict[bytes, Node] = {}  # by the first sequence of a chain
        self.turns = 0

    def _exit(self, path: list[bytes]) -> tuple[Node, int]:
        """The deepest node that ``path`` reaches, and the depth down to which they agree."""
        node, above, below = self.root, 0, len(path) - 1
        while above < below:
            depth = handle(above, below)
            found = self.handles.get(path[depth])
            if found is None:
                below = depth - 1
            elif found.end < len(path) and path[found.end] == found.path[found.end]:
                node, above = found, found.end
            else:
                return found, self._agree(found, path, depth)
        if node.end + 1 < len(path) and path[node.end + 1] in self.edges:  # it leaves within a chain above its handle
            found = self.edges[path[node.end + 1]]
            return found, self._agree(found, path, node.end + 1)
        return node, node.end

    @staticmethod
    def _agree(node: Node, path: list[bytes], depth: int) -> int:
        """The last depth, from ``depth`` on, at which a path still has the sequences of a chain."""
        low, high = depth, min(node.end, len(path) - 1)
        while low < high:
            middle = (low + high + 1) // 2
            low, high = (middle, high) if path[middle] == node.path[middle] else (low, middle - 1)
        return low

    def _register(self, node: Node) -> None:
        self.handles[node.path[handle(node.start, node.end)]] = node
        self.edges[node.path[node.start + 1]] = node

    def insert(self, conversation: int, path: list[bytes], sizes: list[int]) -> None:
        node, depth = self._exit(path)
        if depth < node.end:  # split the chain
            upper = Node(node.path, node.sizes, node.start, depth, node.parent)
            del self.handles[node.path[handle(node.start, node.end)]]
            node.start, node.parent = depth, upper
            self._register(upper)
            self._register(node)
            node = upper
        if depth < len(path) - 1:
            node = Node(path, sizes, depth, len(path) - 1, node)
            self._register(node)
        node.count += 1
        node.first = conversation if node.first is None else min(node.first, conversation)
        self.turns += len(path)

    def expand(self) -> Iterator[tuple]:
        """One row per opening sequence, in the columns of ``NODES``."""
        for node in sorted([*self.edges.values(), self.root], key=lambda n: -n.end):  # children before their parents
            above = node.parent
            if above is not None:
                above.count += node.count
                above.first = node.first if above.first is None else min(above.first, node.first)
            for depth in range(node.start + 1, node.end + 1):
                yield (node.path[depth], node.path[depth - 1] if depth else None, depth, node.sizes[depth], node.first, node.count)


NODE_ROWS = pa.schema([("node", pa.binary()), ("parent", pa.binary()), ("depth", pa.int64()), ("size", pa.int64()),
                       ("conv_id", pa.int64()), ("n_convs", pa.int64())])
PATH_ROWS = pa.schema([("conv_id", pa.int64()), ("path", pa.list_(pa.binary())), ("sizes", pa.list_(pa.int64()))])


def _tables(rows: Iterator[tuple], schema: pa.Schema, limit: int = 50_000) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == limit:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chain the turns' digests, so that a hash stands for a whole opening sequence."""
    for batch in batches:
        def rows() -> Iterator[tuple]:
            for conversation, turns in zip(batch.column(0), batch.column(1)):
                path, sizes = [ROOT], [0]
                for turn in turns.as_py() or []:
                    path.append(hashlib.blake2b(path[-1] + turn["digest"], digest_size=16).digest())
                    sizes.append(turn["size"])
                yield conversation.as_py(), path, sizes
        yield from _tables(rows(), PATH_ROWS, 1_000)


def _batch_tries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    trie = ZFastTrie()
    for batch in batches:
        for conversation, path, sizes in zip(*(c.to_pylist() for c in batch.columns)):
            trie.insert(conversation, path, sizes)
            if trie.turns >= BATCH_TURNS:
                yield from _tables(trie.expand(), NODE_ROWS)
                trie = ZFastTrie()
    if trie.turns:
        yield from _tables(trie.expand(), NODE_ROWS)


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Each conversation as hashes of its opening sequences; texts are digested where they lie."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)))
    rows = turns.select(F.col("conv_id").cast("bigint"), F.struct("turn", digest.alias("digest"), F.octet_length(text).cast("bigint").alias("size")).alias("t"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("bigint"), F.lit(None).cast(rows.schema["t"].dataType).alias("t")))
    lists = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("turns"))  # nulls are left out
    lists = lists.where(F.col("conv_id").isNotNull())
    return lists.select("conv_id", F.transform("turns", lambda t: F.struct(t["digest"].alias("digest"), t["size"].alias("size"))).alias("turns")).mapInArrow(_paths, PATHS)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The trie of all conversations (``conv_id``, ``turn``, ``role``, ``text``) and where each of them ends.

    The first table has a row per distinct opening sequence: ``node`` (its hash), ``conv_id`` (the smallest
    conversation that begins with it), ``depth``, ``parent_conv_id``, ``n_convs``, ``n_children``, and over all that
    continue it ``n_leaves`` (sequences that nothing continues) and ``saved_bytes`` (last texts that need not be stored
    again).  The second has ``conv_id`` and the ``node`` of its whole sequence.

    Turns are ordered by ``turn``, null first; equal numbers by their content.  A null role or text counts as empty; rows
    without a ``conv_id`` belong to no conversation.  Repeated rows are repeated turns.  ``conversations`` may name more
    ids, which have no turns.  Without any conversation both tables are empty.  Other columns are left out.
    """
    spark, folder = turns.sparkSession, run_folder(turns.sparkSession, "prefix-trie")
    conversation_paths(turns, conversations).write.parquet(f"{folder}/paths")
    paths = spark.read.schema(PATHS).parquet(f"{folder}/paths")
    paths.mapInArrow(_batch_tries, NODES).groupBy("node", "parent", "depth", "size").agg(
        F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs")).write.parquet(f"{folder}/nodes")
    nodes = spark.read.schema(NODES).parquet(f"{folder}/nodes")

    children = nodes.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count(F.lit(1)).alias("n_children"))
    own = nodes.join(children, "node", "left").fillna(0, ["n_children"]).withColumn(
        "leaf", (F.col("n_children") == 0).cast("long")).withColumn("saved", (F.col("n_convs") - 1) * F.col("size"))
    # A conversation is the smallest of all sequences from some depth to its end.  Sums over that stretch are its
    # part of every subtree that it lies in.
    stretch = Window.partitionBy("conv_id").orderBy(F.col("depth").desc())
    summed = own.select("*", F.sum("leaf").over(stretch).alias("leaves_below"), F.sum("saved").over(stretch).alias("saved_below"))
    tops = own.groupBy("conv_id").agg(F.min("depth").alias("top"), F.sum("leaf").alias("leaves_above"), F.sum("saved").alias("saved_above"))
    higher = tops.where("top > 0").join(paths.select("conv_id", "path"), "conv_id")
    higher = higher.select(F.explode(F.slice("path", F.lit(1), F.col("top").cast("int"))).alias("node"), "leaves_above", "saved_above")
    added = higher.groupBy("node").agg(F.sum("leaves_above").alias("leaves_above"), F.sum("saved_above").alias("saved_above"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    trie = summed.join(added, "node", "left").fillna(0, ["leaves_above", "saved_above"]).join(parents, "parent", "left").select(
        "node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children",
        (F.col("leaves_below") + F.col("leaves_above")).alias("n_leaves"), (F.col("saved_below") + F.col("saved_above")).alias("saved_bytes"))
    return trie, paths.select("conv_id", F.element_at("path", -1).alias("node"))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's texts in order; the rows of a node follow each other."""
    def rows() -> Iterator[tuple]:
        last, digest = None, None
        for batch in batches:
            for node, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                if node != last:
                    if last is not None:
                        yield last, digest.hexdigest()
                    last, digest = node, hashlib.sha256(text.as_py().encode())
                else:
                    digest.update(b"," + text.as_py().encode())
        if last is not None:
            yield last, digest.hexdigest()
    yield from _tables(rows(), pa.schema([("node", pa.binary()), ("ends_sha256", pa.string())]))


def end_digests(ends: DataFrame) -> DataFrame:
    """Per node the SHA-256 of the ids that end there, ascending and joined by commas.

    Ids are joined in blocks by many tasks; what one task hashes in order is a node's blocks.
    """
    ids = F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string"))
    blocks = ends.groupBy("node", F.floor(F.col("conv_id") / BLOCK).alias("block")).agg(F.array_join(ids, ",").alias("ids"))
    return blocks.repartition("node").sortWithinPartitions("node", "block").select("node", "ids").mapInArrow(_digests, "node binary, ends_sha256 string")


def trie_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The trie with a digest of the conversations that end at each node, without the nodes' hashes."""
    trie, ends = prefix_trie(turns, conversations)
    none = hashlib.sha256(b"").hexdigest()
    return trie.join(end_digests(ends), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved_bytes").alias("saved_tokens"),
        F.coalesce("ends_sha256", F.lit(none)).alias("ends_sha256"))
