"""Secret scanning: fixed patterns, plus assignments read from source and configuration text.

The fixed patterns find credentials by their shape.  The assignment reader finds name
and value pairs in whatever syntax a text holds (``name = "value"``, ``name: value``,
``"name": "value"``, ``NAME=value``, ``name := value``), follows names that are
assigned other names to the literal they stand for, and scores each literal by how
sensitive the names are that it reaches.  A literal is thus found under a harmless name
if a sensitive one takes it over.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Span kinds in reporting order; ``literal`` spans come from the assignment reader.
KINDS = ("assign", "access", "hex", "literal")

_ASSIGN = re.compile(
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")

_PAIR = re.compile(
    r"""(?<![\w.-])["']?([A-Za-z_][\w.-]*+)["']?[ \t]*+(?::=|=>|[:=])(?!=)[ \t]*+"""
    r"""(?:"((?:[^"\\\n]|\\.)++)"|'((?:[^'\\\n]|\\.)++)'|([^\s"',;(){}\[\]<>]++))""", re.ASCII)
_NAME_PART = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+|\d+", re.ASCII)
_PLAIN_NAME = re.compile(r"[A-Za-z_][\w.]*\Z", re.ASCII)

#: How strongly a part of a name says that its value is secret.
SENSITIVE = {
    "password": 1.0, "passwd": 1.0, "pwd": 1.0, "passphrase": 1.0, "secret": 1.0, "token": 0.9, "credential": 0.9,
    "credentials": 0.9, "apikey": 1.0, "private": 0.6, "auth": 0.6, "bearer": 0.8, "access": 0.3, "key": 0.5, "api": 0.4,
    "signing": 0.5, "encryption": 0.5, "session": 0.3, "cookie": 0.4, "client": 0.1, "salt": 0.5,
}
#: Name parts that mark a value as a description of a secret, not the secret itself.
HARMLESS = {"count", "length", "len", "size", "limit", "type", "name", "id", "url", "uri", "path", "file", "public", "ttl"}
PLACEHOLDER = re.compile(r"(?i)(.)\1*\Z|.*(example|changeme|placeholder|your[_-]?|dummy|xxxx|\$\{|<|%\()")


def name_score(name: str) -> float:
    """Sensitivity of a variable or key name, from the words it is made of."""
    parts = {p.lower() for p in _NAME_PART.findall(name)}
    if parts & HARMLESS:
        return 0.0
    return sum(SENSITIVE.get(p, 0.0) for p in parts)


def literal_score(value: str) -> float:
    """How far a literal looks like a random secret: 0 for placeholders and short words, up to 1."""
    if len(value) < 8 or " " in value or PLACEHOLDER.match(value):
        return 0.0
    shares = [n / len(value) for n in Counter(value).values()]
    bits = -sum(s * math.log2(s) for s in shares)
    kinds = any(c.isdigit() for c in value) + any(c.isupper() for c in value) + any(c.islower() for c in value)
    return min(1.0, bits / 4 + 0.15 * (kinds - 1))


def assigned_secrets(text: str, threshold: float = 0.6) -> list[tuple[int, int]]:
    """Spans of literals that reach a sensitive name, directly or through other names."""
    literals: dict[str, tuple[int, int, str]] = {}
    found = set()
    for m in _PAIR.finditer(text):
        name, group = m[1], m.lastindex
        value = m[group]
        known = literals.get(value) if group == 4 and _PLAIN_NAME.match(value) else None
        start, end, content = known or (m.start(group), m.end(group), value)
        literals[name] = (start, end, content)
        sensitive = name_score(name)
        if sensitive and min(1.0, sensitive) * literal_score(content) >= threshold:
            found.add((start, end))
    return sorted(found)


def find_secrets(text: str) -> list[tuple[int, int, str]]:
    """All spans as (start, end, kind) in code points, ordered by start, then by kind as in ``KINDS``.

    The fixed patterns match leftmost and without overlap; matches that are too short
    are dropped after matching, so they still use up their characters.
    """
    spans = []
    if "=" in text or ":" in text:
        spans += [(m.start(), m.end(), "assign") for m in _ASSIGN.finditer(text) if len(m[1]) >= 12]
        spans += [(start, end, "literal") for start, end in assigned_secrets(text)]
    spans += [(m.start(), m.end(), "access") for m in _ACCESS.finditer(text)]
    spans += [(m.start(), m.end(), "hex") for m in _HEX.finditer(text)]
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))


def mask(text: str) -> str:
    """The text with every character of a secret replaced by ``*``; its length stays."""
    parts, done = [], 0
    for start, end, _ in find_secrets(text):
        if end > done:
            parts += [text[done:start], "*" * (end - max(start, done))]
            done = end
    return "".join(parts) + text[done:]


SPANS_TYPE = T.ArrayType(T.StructType([
    T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType()), T.StructField("kind", T.StringType())]))


@F.arrow_udf(SPANS_TYPE)
def secret_spans(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Spans of every text, in order; a null text has none."""
    kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))
    for batch in batches:
        found = (find_secrets(t.as_py() or "") for t in batch)
        yield pa.array([[{"start": s, "end": e, "kind": k} for s, e, k in spans] for spans in found], kind)


@F.arrow_udf(T.StringType())
def masked_text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Every text with its secrets masked; null stays null."""
    for batch in batches:
        yield pa.array((None if t.as_py() is None else mask(t.as_py()) for t in batch), pa.string())


def scan_secrets(documents: DataFrame, *, key: str = "doc_id") -> DataFrame:
    """One row per document with its key and ``secrets``, an array of spans (empty for a null text)."""
    return documents.select(key, secret_spans("text").alias("secrets"))


def secret_report(documents: DataFrame, *, key: str = "doc_id") -> DataFrame:
    """Counts of each fixed pattern per document, a SHA-256 digest of their spans, and all spans as text."""
    base = F.filter("secrets", lambda s: s["kind"] != "literal")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    many = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return scan_secrets(documents, key=key).select(
        key, many("assign").alias("n_assign"), many("access").alias("n_access"), many("hex").alias("n_hex"),
        F.sha2(joined(base), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans"))


def mask_secrets(documents: DataFrame) -> DataFrame:
    """The same rows and columns, with the secrets in ``text`` masked."""
    return documents.withColumn("text", masked_text("text"))
