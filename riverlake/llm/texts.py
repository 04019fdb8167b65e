"""Vectorised views of document texts, shared by the operators of this package.

Texts arrive as Arrow string arrays.  They are cut into chunks of a few hundred
kilobytes so that working memory stays bounded whatever the batch holds, and every
function works on all texts of a chunk at once.  A very long text forms a chunk of its
own, which ``pieces`` cuts further.  Words are maximal runs of bytes outside a separator table;
separators are ASCII, so words never cut a UTF-8 character.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

CHUNK_BYTES = 1 << 19
SPACES = (0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D)

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit changes every output bit."""
    x = x.astype(_U, copy=True)
    x ^= x >> _U(30)
    x *= _U(0xBF58476D1CE4E5B9)
    x ^= x >> _U(27)
    x *= _U(0x94D049BB133111EB)
    x ^= x >> _U(31)
    return x


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``size`` powers of the hash base and of its inverse, modulo 2^64."""
    out = []
    for base in (_BASE, _INVERSE):
        steps = np.full(size, base, _U)
        steps[0] = 1
        out.append(np.cumprod(steps, dtype=_U))
    return out[0], out[1]


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    return _powers(max(1 << 20, 1 << int(size).bit_length()))


def running_hash(values: np.ndarray) -> np.ndarray:
    """Prefix sums from which ``span_hash`` gives the hash of any span in constant time."""
    up, _ = powers(len(values) + 1)
    out = np.zeros(len(values) + 1, _U)
    np.cumsum(values * up[: len(values)], dtype=_U, out=out[1:])
    return out


def span_hash(prefix: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of the spans [start, end): equal content gives equal hashes wherever it stands."""
    _, down = powers(len(prefix))
    return mix((prefix[end] - prefix[start]) * down[start] + (end - start).astype(_U))


_BYTE_CODES = mix(np.arange(1, 257, dtype=_U) * _U(0xD6E8FEB86659FD93))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def byte_codes(data: np.ndarray) -> np.ndarray:
    """A fixed random 64-bit value for each byte, as input of ``running_hash``."""
    return _BYTE_CODES[data]


def separator_table(codes: tuple[int, ...] = SPACES) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(codes)] = True
    return table


#: White space only, and every ASCII character but letters and digits.
SPACE_TABLE = separator_table()
SYMBOL_TABLE = separator_table(tuple(i for i in range(128) if not chr(i).isalnum()))


@dataclass
class Chunk:
    """Some texts side by side: their UTF-8 bytes, and where each text starts (with a final end)."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def counts(self, flags: np.ndarray) -> np.ndarray:
        """Per text, how many of its bytes are flagged."""
        total = np.zeros(len(self.data) + 1, np.int64)
        np.cumsum(flags, out=total[1:])
        return total[self.offsets[1:]] - total[self.offsets[:-1]]


def chunks(texts: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """Cut a string array into chunks of about ``limit`` bytes; a null counts as an empty text."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    start = 0
    while start < len(texts):
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1)
        yield Chunk(start, data[offsets[start] : offsets[end]], offsets[start : end + 1] - offsets[start])
        start = end


def _cut(data: np.ndarray, at: int, whole_words: bool) -> int:
    """Where to cut a long text from ``at`` on: before white space, or between characters of a run without any."""
    for start in range(at, len(data), CHUNK_BYTES):
        spaces = np.flatnonzero(SPACE_TABLE[data[start : start + CHUNK_BYTES]])
        if len(spaces):
            return start + int(spaces[0])
        if not whole_words:
            return at + int(np.argmax((data[at : at + 4] & 0xC0) != 0x80))
    return len(data)


def pieces(chunk: Chunk, reach: int = 0, whole_words: bool = False) -> Iterator[tuple[Chunk, int]]:
    """A chunk in pieces of bounded size, with the weights at which their features add up to those of the whole.

    Only one long text is cut.  A piece reads ``reach`` characters on, so that it holds all
    n-grams that start in it; what it reads there comes again by itself, to be taken off.
    With ``whole_words``, a run without white space stays in one piece, however long.
    """
    data = chunk.data
    if len(chunk) != 1 or len(data) <= 2 * CHUNK_BYTES:
        yield chunk, 1
        return
    start = 0
    while start < len(data):
        end = _cut(data, start + CHUNK_BYTES, whole_words)
        following = np.flatnonzero((data[end : end + 4 * reach + 4] & 0xC0) != 0x80)
        stop = end + int(following[reach]) if len(following) > reach else len(data)
        yield Chunk(chunk.first, data[start:stop], np.array([0, stop - start])), 1
        if stop > end:
            yield Chunk(chunk.first, data[end:stop], np.array([0, stop - end])), -1
        start = end


@dataclass
class Words:
    """The words of a chunk: byte spans, the text each belongs to, and 64-bit hashes."""

    start: np.ndarray
    end: np.ndarray
    doc: np.ndarray
    hash: np.ndarray
    per_doc: np.ndarray


def words(chunk: Chunk, separators: np.ndarray = SPACE_TABLE, lower: bool = False) -> Words:
    """Find and hash all words of a chunk; ``lower`` folds the letters A to Z.  White space must be among the separators."""
    found, start = [], 0
    for piece, _ in pieces(chunk, whole_words=True):
        w = _words(piece, separators, lower)
        found.append((w.start + start, w.end + start, w.doc, w.hash, w.per_doc))
        start += len(piece.data)
    *spans, per_doc = zip(*found)
    return Words(*map(np.concatenate, spans), sum(per_doc))


def _words(chunk: Chunk, separators: np.ndarray, lower: bool) -> Words:
    inside = ~separators[chunk.data]
    bounds = chunk.offsets[1:-1]
    edge = np.zeros(len(inside) + 1, bool)
    edge[:-1] = inside
    edge[1:] ^= inside
    cut = bounds[(bounds > 0) & (bounds < len(inside))]
    cut = cut[inside[cut - 1] & inside[cut]] if len(cut) else cut
    points = np.flatnonzero(edge)
    if len(cut):  # two texts that touch without white space: an end and a start at one place
        points = np.sort(np.concatenate([points, np.repeat(np.unique(cut), 2)]))
    start, end = points[::2], points[1::2]
    data = _LOWER[chunk.data] if lower else chunk.data
    doc = np.searchsorted(chunk.offsets, start, "right") - 1
    return Words(start, end, doc, span_hash(running_hash(byte_codes(data)), start, end),
                 np.bincount(doc, minlength=len(chunk)))


def windows(w: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions (word indexes) and hashes of all windows of ``size`` words that lie in one text."""
    n = len(w.hash) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, _U)
    at = np.flatnonzero(w.doc[:n] == w.doc[size - 1 :])
    total = np.zeros(len(at), _U)
    for j in range(size):
        total = total * _U(_BASE) + w.hash[at + j]
    return at, mix(total)


def repeated(doc: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Flags the entries whose (text, hash) occurs more than once."""
    keys = mix(hashes + mix(doc.astype(_U) + _U(1)))
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(twice, keys), len(twice) - 1)
    return twice[at] == keys


def shingle_sets(w: Words, n_docs: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of every text as (text, hash), ordered by both.

    A text with fewer than ``size`` words has its whole word sequence as its one
    shingle; a text without words has none.
    """
    at, hashes = windows(w, size)
    doc = w.doc[at]
    short = np.flatnonzero((w.per_doc > 0) & (w.per_doc < size))
    if len(short):
        first = np.searchsorted(w.doc, short)
        total = w.per_doc[short].astype(_U)
        for j in range(size - 1):
            more = w.per_doc[short] > j
            total[more] = total[more] * _U(_BASE) + w.hash[first[more] + j]
        doc, hashes = np.concatenate([doc, short]), np.concatenate([hashes, mix(total)])
    order = np.lexsort((hashes, doc))
    doc, hashes = doc[order], hashes[order]
    if len(doc):
        new = np.ones(len(doc), bool)
        new[1:] = (doc[1:] != doc[:-1]) | (hashes[1:] != hashes[:-1])
        doc, hashes = doc[new], hashes[new]
    return doc, hashes


def per_text_sum(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between consecutive ``bounds`` (0 for an empty text)."""
    total = np.zeros((len(values) + 1, *values.shape[1:]))
    np.cumsum(values, axis=0, out=total[1:])
    return total[bounds[1:]] - total[bounds[:-1]]


def characters(chunk: Chunk, lower: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """Code points of a chunk's texts (lower-cased unless told otherwise), and where each text starts."""
    raw, at = chunk.data.tobytes(), chunk.offsets
    texts = [raw[at[i] : at[i + 1]].decode("utf-8", "replace") for i in range(len(chunk))]
    texts = [t.lower() for t in texts] if lower else texts
    bounds = np.zeros(len(texts) + 1, np.int64)
    np.cumsum([len(t) for t in texts], out=bounds[1:])
    return np.frombuffer("".join(texts).encode("utf-32-le", "replace"), np.uint32), bounds


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """One flag for each code point: whether it is a letter."""
    return np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)


def is_letter(points: np.ndarray) -> np.ndarray:
    return _letters()[points]


def fold(key: Column, parts: int) -> Column:
    """Which of ``parts`` parts a row falls into, by the CRC-32 of its key as text."""
    return F.pmod(F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")), F.lit(parts))
