"""Token packing: whole documents as token ids, laid into fixed-length training sequences.

Each task keeps a fixed number of open sequences.  A document's full-length parts are
sequences of their own; its remainder goes into the open sequence it fits best.  When
it fits none, the fullest one is closed.  What a task leaves open is merged afterwards
with the leftovers of its neighbours, largest pieces first.
"""

from __future__ import annotations

import json
from bisect import bisect_left, insort
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riverlake.session import run_folder

END_ID = 0
OPEN_SEQUENCES = 64
MERGED_TASKS = 64  # so many tasks' leftovers are merged in one group

#: How byte-level tokenizers cut a text before merging bytes within each piece.
PIECE_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space other than the plain space and the line feed.
_OTHER_SPACES = [chr(i) for i in (9, 11, 12, 13, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)]

PIECES = T.StructType([
    T.StructField("key", T.LongType()), T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
    T.StructField("doc_tokens", T.LongType()), T.StructField("ids", T.BinaryType()), T.StructField("sequence_id", T.LongType()),
    T.StructField("offset", T.LongType()), T.StructField("leftover", T.BooleanType()),
])


def byte_ranks(path: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """Tokens as bytes with their ids, and special tokens, of a byte-level tokenizer file.

    Such files write each byte as a printable character: itself where it has one in
    Latin-1, else the next free one from code point 256 on.  Ids must follow the order of
    the merges, as they do in files where every merge made the next token.
    """
    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    byte = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}
    special = {t["content"]: t["id"] for t in stored["added_tokens"]}
    return {bytes(byte[c] for c in t): i for t, i in stored["model"]["vocab"].items() if t not in special}, special


class TextEncoder:
    """Token ids of whole texts as little-endian unsigned 32-bit integers.

    No token reaches over a single space or line feed into the next word, so words seen
    before come from a table of bounded size, and only new ones are encoded.
    Texts with other white space are encoded directly.
    """

    def __init__(self, path: str, remembered: int = 300_000) -> None:
        ranks, special = byte_ranks(path)
        self.coder = tiktoken.Encoding("texts", pat_str=PIECE_PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self.direct = ("  ", " \n", "\n ", "\n\n", *_OTHER_SPACES, *special)
        self.written = [i.to_bytes(4, "little") for i in range(self.coder.n_vocab)]
        self.remembered = remembered
        self.known: dict[str, bytes] = {}  # by word, with the line feed before it if there is one, else for a space before it

    def _learn(self, word: str) -> bytes:
        ids = b"".join([self.written[i] for i in self.coder.encode_ordinary(word if word[:1] == "\n" else " " + word)])
        if len(self.known) < self.remembered:
            self.known[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if any(s in text for s in self.direct):
            return self.coder.encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes()
        first, *words = text.replace("\n", " \n").split(" ")
        parts = list(map(self.known.get, words))
        if None in parts:
            parts = [self._learn(w) if p is None else p for w, p in zip(words, parts)]
        return b"".join([self.written[i] for i in self.coder.encode_ordinary(first)] + parts)


class OpenSequences:
    """A bounded set of unfinished sequences, ordered by free room."""

    def __init__(self, length: int, limit: int, first_id: int) -> None:
        self.length, self.limit, self.next_id = length, limit, first_id
        self.room: list[tuple[int, int]] = []  # (free tokens, sequence id)
        self.pieces: dict[int, list[list]] = {}

    def new_id(self) -> int:
        self.next_id += 1
        return self.next_id - 1

    def place(self, piece: list) -> list[list]:
        """Put a piece (its length at index 2) where it fits best; returns the pieces of a closed sequence, if any."""
        size, closed = piece[2], []
        at = bisect_left(self.room, (size, -1))
        if at == len(self.room):
            if len(self.room) >= self.limit:
                closed = self.pieces.pop(self.room.pop(0)[1])
            free, sequence = self.length, self.new_id()
            self.pieces[sequence] = []
        else:
            free, sequence = self.room.pop(at)
        self.pieces[sequence].append([*piece[:5], sequence, self.length - free, False])
        if free > size:
            insort(self.room, (free - size, sequence))
            return closed
        return closed + self.pieces.pop(sequence)


def _batch(rows: list[list]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[]] * len(PIECES)
    kinds = [pa.binary() if f.dataType == T.BinaryType() else pa.bool_() if f.dataType == T.BooleanType() else pa.int64()
             for f in PIECES]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], PIECES.names)


def pack_documents(documents: DataFrame, tokenizer: str, *, key: str = "doc_id", length: int = 1024,
                   open_sequences: int = OPEN_SEQUENCES) -> DataFrame:
    """Pack every whole text, followed by the end id 0, into sequences of at most ``length`` tokens.

    A null text is packed as an empty one.  Returns one row per piece: the key, ``start``
    (tokens of the document before it), ``length``, ``doc_tokens``, ``ids`` (little-endian
    unsigned 32-bit), ``sequence_id`` and ``offset`` in that sequence.  ``tokenizer`` is the
    path of a tokenizer file that every executor can read.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(tokenizer)
        open_now = OpenSequences(length, open_sequences, TaskContext.get().partitionId() << 33)
        end = END_ID.to_bytes(4, "little")
        for batch in batches:
            out, held = [], 0
            for name, text in zip(batch.column(0), batch.column(1)):
                ids = encoder.encode(text.as_py() or "") + end
                tokens = len(ids) // 4
                for start in range(0, tokens, length):
                    size = min(length, tokens - start)
                    piece = [name.as_py(), start, size, tokens, ids[4 * start : 4 * (start + size)]]
                    out += [[*piece, open_now.new_id(), 0, False]] if size == length else open_now.place(piece)
                held += len(ids)
                if held > 1 << 22:
                    yield _batch(out)
                    out, held = [], 0
            yield _batch(out)
        yield _batch([[*p[:7], True] for pieces in open_now.pieces.values() for p in pieces])

    def merge(group: pa.Table) -> pa.Table:
        rows = sorted((list(r.values()) for r in group.to_pylist()), key=lambda r: (-r[2], r[5], r[6]))
        if not rows:
            return pa.Table.from_batches([_batch([])])
        merged = OpenSequences(length, len(rows), min(r[5] for r in rows) | 1 << 32)
        done = [p for r in rows for p in merged.place(r)]
        return pa.Table.from_batches([_batch(done + [p for pieces in merged.pieces.values() for p in pieces])])

    folder = run_folder(documents.sparkSession, "packing")
    documents.select(F.col(key).cast("long").alias("key"), "text").mapInArrow(pack, PIECES).write.parquet(folder)
    packed = documents.sparkSession.read.schema(PIECES).parquet(folder)
    group = F.floor(F.shiftright("sequence_id", 33) / MERGED_TASKS)
    merged = packed.where("leftover").groupBy(group).applyInArrow(merge, PIECES)
    return packed.where("not leftover").unionByName(merged).drop("leftover").withColumnRenamed("key", key)


def packing_report(documents: DataFrame, tokenizer: str, *, key: str = "doc_id") -> DataFrame:
    """Where every piece lies, with a CRC-32 of its ids instead of the ids."""
    return pack_documents(documents, tokenizer, key=key).select(
        key, "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
