"""Token ids of whole texts for byte-pair tokenizers with word ends, and texts from ids.

The ids of a word follow from those of its prefixes: the encoding of a prefix is the encoding of a shorter
prefix plus one last token.  The words of a batch therefore form a trie, which is walked depth first.  Each
node keeps the last token of its prefix, found once for all words that share it.  A last token is right when
no merge would have reached over its start; that shows in how it and the token before it were merged.
"""

from __future__ import annotations

import json
import re
import struct
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

REMEMBERED = 500_000  # words kept from batch to batch
PIECE = 1 << 23  # bytes of text that are worked on at once
AFTER_WORD = re.compile(rb"(?<=[a-z0-9])([.,])(?=[ \n])")
NEVER = 1 << 62
SPACE = re.compile(rb"[ \t\n\v\f\r]")


class Merges:
    """The tokens of a tokenizer file: their symbols, how they are merged, and which may stand side by side.

    Ids must follow the order of the merges, as they do in files where every merge made the next token.
    """

    def __init__(self, model: dict) -> None:
        self.word_end = model["end_of_word_suffix"]
        self.ids: dict[str, int] = model["vocab"]
        pairs = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        self.parts = {self.ids[a + b]: (self.ids[a], self.ids[b]) for a, b in pairs}
        self.merged = {parts: token for token, parts in self.parts.items()}
        # all tokens by their symbols from last to first; None holds the id
        self.backwards: dict = {}
        for text, token in self.ids.items():
            node = self.backwards
            for symbol in reversed(self.symbols(text)):
                node = node.setdefault(symbol, {})
            node[None] = token
        self.side_by_side: dict[tuple[int, int], bool] = {}

    def symbols(self, text: str) -> list[str]:
        """The characters of a token; the last one of a word carries the word end."""
        if len(text) > len(self.word_end) and text.endswith(self.word_end):
            whole = text[: -len(self.word_end)]
            return [*whole[:-1], whole[-1] + self.word_end]
        return list(text)

    def stay_apart(self, left: int, right: int) -> bool:
        """Whether two tokens side by side stay as they are.

        While they were merged, parts of them met at the border.  A merge of two such parts would have come first
        if it ranks before the merges that took either part away; of equal ones the left one comes first.
        """
        until_left = until_right = NEVER  # when the part at the border is merged with its own neighbour
        while True:
            joined = self.merged.get((left, right), NEVER)
            if joined < until_left and joined <= until_right:
                return False
            if left in self.parts and (left > right or right not in self.parts):  # undo the later merge
                until_left, left = left, self.parts[left][1]
            elif right in self.parts:
                until_right, right = right, self.parts[right][0]
            else:
                return True

    def last_token(self, path: list[str], states: list[tuple[int, int]]) -> tuple[int, int]:
        """The last token of ``path`` and its number of symbols, from the last tokens of all shorter prefixes."""
        node, at, found = self.backwards, len(path), []
        while at:
            at -= 1
            node = node.get(path[at])
            if node is None:
                break
            if None in node:
                found.append((node[None], at))
        for token, at in reversed(found):  # the longest is right most often
            if not at:
                return token, len(path)
            pair = (states[at - 1][0], token)
            apart = self.side_by_side.get(pair)
            if apart is None:
                apart = self.side_by_side[pair] = self.stay_apart(*pair)
            if apart:
                return token, len(path) - at
        raise ValueError(f"no token ends {''.join(path)!r}")

    def encode_words(self, words: Iterable[str]) -> Iterator[tuple[str, list[int]]]:
        """Ids of distinct words.  In sorted order, each word shares a path of the trie with the one before it."""
        path, states = [], []
        for word in sorted(words):
            inner = len(word) - 1
            shared = 0
            for a, b in zip(path, word):
                if a != b:
                    break
                shared += 1
            shared = min(shared, inner)
            del path[shared:], states[shared:]
            for symbol in word[shared:inner]:
                path.append(symbol)
                states.append(self.last_token(path, states))
            path.append(word[-1] + self.word_end)
            token, length = self.last_token(path, states)
            path.pop()
            ids, at = [token], inner + 1 - length
            while at:
                token, length = states[at - 1]
                ids.append(token)
                at -= length
            yield word, ids[::-1]


class WordEncoder:
    """Encodes texts word by word; text is normalised and split by the tokenizer file's own rules."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            stored = json.load(file)
        self.merges = Merges(stored["model"])
        self.rules = Tokenizer.from_file(path)
        self.special = {t["content"]: t["id"] for t in stored["added_tokens"]}
        self.at_special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        names = {i: t for t, i in (self.merges.ids | self.special).items()}
        self.names = pa.array([names.get(i, "") for i in range(max(names) + 1)], pa.string())
        self.words: dict[str | int, bytes] = {}
        self.known: dict[bytes, bytes] = {}  # ids by what stands between white space
        self._forget()

    def _forget(self) -> None:
        """Keep memory bounded over many batches."""
        self.known.clear()
        self.words = {i: struct.pack("<i", i) for i in self.special.values()}
        self.merges.side_by_side.clear()

    def _chunks(self, text: bytes) -> list[bytes]:
        """What stands between white space (of ASCII), in lower case, without the stop after a word."""
        if b"<|" not in text:  # special tokens have a case
            text = text.lower()
        return AFTER_WORD.sub(rb" \1", text).split()

    def _split(self, chunk: bytes) -> list[str | int]:
        """The words of a chunk without white space, and the ids of special tokens in it."""
        if chunk.isalpha():  # ASCII letters only
            return [chunk.lower().decode()]
        out: list[str | int] = []
        for piece in self.at_special.split(chunk.decode("utf-8", "replace")):
            if piece in self.special:
                out.append(self.special[piece])
            elif piece:
                out += [word for word, _ in self.rules.pre_tokenizer.pre_tokenize_str(self.rules.normalizer.normalize_str(piece))]
        return out

    def _learn(self, chunks: set[bytes]) -> None:
        split = {chunk: self._split(chunk) for chunk in chunks}
        new = {w for found in split.values() for w in found if w not in self.words and isinstance(w, str)}
        for word, ids in self.merges.encode_words(new):
            self.words[word] = struct.pack(f"<{len(ids)}i", *ids)
        for chunk, found in split.items():
            self.known[chunk] = b"".join([self.words[w] for w in found])

    def encode(self, texts: pa.Array) -> pa.Array:
        """Token ids of each text; a null text has none."""
        if len(self.known) > REMEMBERED:
            self._forget()
        rows = [b""] * len(texts)
        for block in _blocks(texts):
            words = [self._chunks(piece) for _, piece in block]
            self._learn({w for piece in words for w in piece if w not in self.known})
            for (row, _), piece in zip(block, words):
                rows[row] += b"".join(map(self.known.__getitem__, piece))
        ends = np.cumsum([0] + [len(r) // 4 for r in rows], dtype=np.int32)
        return pa.ListArray.from_arrays(ends, pa.array(np.frombuffer(b"".join(rows), "<i4"), pa.int32()))

    def decode(self, ids: pa.Array) -> pa.Array:
        """The tokens of each row as text, one space between two."""
        tokens = self.names.take(pc.list_flatten(ids))
        ends = np.cumsum(np.append(0, pc.fill_null(pc.list_value_length(ids), 0)), dtype=np.int32)
        return pc.binary_join(pa.ListArray.from_arrays(ends, tokens), " ")


def _blocks(texts: pa.Array) -> Iterator[list[tuple[int, bytes]]]:
    """Texts in blocks of about ``PIECE`` bytes, each with its row; long texts are cut at white space."""
    block, size = [], 0
    for row, text in enumerate(texts.cast(pa.large_binary())):
        data, start = text.as_py() or b"", 0
        while start < len(data):
            space = SPACE.search(data, start + PIECE)
            end = space.start() if space else len(data)
            block.append((row, data[start:end]))
            size, start = size + end - start, end
            if size >= PIECE:
                yield block
                block, size = [], 0
    yield block


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    return WordEncoder(path)


def encode_texts(documents: DataFrame, tokenizer: str, *, text: str = "text", ids: str = "ids") -> DataFrame:
    """Add the token ids of every whole text as the column ``ids``, as the tokenizers library gives them.

    No special tokens are added; those that stand in a text count.  Null and empty texts have no ids.  A column
    already named ``ids`` is replaced.  ``tokenizer`` is the path of a tokenizer file that every executor can read:
    byte-pair merges with a word end, each merge making the next id.  Texts may have any length.
    """
    encode = F.arrow_udf(lambda texts: word_encoder(tokenizer).encode(texts), T.ArrayType(T.IntegerType()))
    return documents.withColumn(ids, encode(F.col(text)))


def decode_ids(encoded: DataFrame, tokenizer: str, *, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Add the tokens of the column ``ids`` as text, joined by spaces, special tokens and word ends included."""
    decode = F.arrow_udf(lambda rows: word_encoder(tokenizer).decode(rows), T.StringType())
    return encoded.withColumn(text, decode(F.col(ids)))


def encoding_report(documents: DataFrame, tokenizer: str, *, key: str = "doc_id") -> DataFrame:
    """Per document the number of token ids, and digests of the ids and of the text decoded from them."""
    encoded = encode_texts(documents.select(key, "text"), tokenizer).drop("text")
    decimal = F.array_join(F.col("ids").cast("array<string>"), " ")
    return decode_ids(encoded, tokenizer).select(
        key, F.size("ids").cast("bigint").alias("n_tokens"), F.sha2(decimal, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
