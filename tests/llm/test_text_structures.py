"""Tries, token ids and spelling groups against plain versions on small made-up tables."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import pytest
from tokenizers import Tokenizer

from riverlake.llm import bpe, prefix_trie, spelling

ODD_TEXTS = [None, "", "  ", "\n", "a", "Hello,  WORLD's é 12³ x", "<|endoftext|>a<|startoftext|><|x|>", "é ́x á", "word\x1c, word.",
             "x" * 3000, "ab " * 5, "你好 😀👍 z", "I'LL  we've\t\r\n'd"]


def tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_ids_and_decoded_texts_equal_the_library(spark, monkeypatch):
    draw = random.Random(3)
    texts = ODD_TEXTS + ["".join(draw.choices("abdehinorst ' ,éE1", k=draw.randint(1, 60))) for _ in range(3_000)]
    rows = [(i, t, [0], "n") for i, t in enumerate(texts)]
    documents = spark.createDataFrame(rows + rows[:2], "doc_id long, text string, ids array<int>, decoded string")
    library = Tokenizer.from_file(tokenizer())
    expected = {i: library.encode(t or "", add_special_tokens=False).ids for i, t, *_ in rows}
    found = bpe.decode_ids(bpe.encode_texts(documents, tokenizer()), tokenizer()).collect()
    assert len(found) == len(rows) + 2
    for row in found:
        assert row["ids"] == expected[row["doc_id"]]
        assert row["decoded"] == library.decode(row["ids"], skip_special_tokens=False)
    report = {r["doc_id"]: r for r in bpe.encoding_report(documents, tokenizer()).collect()}
    assert report[5]["n_tokens"] == len(expected[5])
    assert report[5]["ids_sha256"] == hashlib.sha256(" ".join(map(str, expected[5])).encode()).hexdigest()
    assert bpe.encoding_report(documents.where("false"), tokenizer()).count() == 0


def test_long_texts_are_cut_without_a_trace(monkeypatch):
    import pyarrow as pa

    text = " ".join(f"wörd{i % 97} <|endoftext|>" for i in range(2_000)) + "y" * 5_000
    whole = bpe.WordEncoder(tokenizer()).encode(pa.array([text, None, text]))
    monkeypatch.setattr(bpe, "PIECE", 1_000)
    monkeypatch.setattr(bpe, "REMEMBERED", 10)
    small = bpe.WordEncoder(tokenizer())
    assert small.encode(pa.array([text])) .to_pylist() == small.encode(pa.array([text])).to_pylist() == whole.to_pylist()[:1]
    assert whole.to_pylist()[1] == []


def plain_trie(conversations: dict[int, list[tuple]]) -> set[tuple]:
    members, children = defaultdict(list), defaultdict(set)
    for c, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(c)
            if depth:
                children[tuple(turns[: depth - 1])].add(tuple(turns[:depth]))

    def below(node):
        leaves, saved = not children[node], (len(members[node]) - 1) * len((node[-1][1] if node else "").encode())
        for child in children[node]:
            more = below(child)
            leaves, saved = leaves + more[0], saved + more[1]
        return leaves, saved

    ends = {node: ",".join(str(c) for c in sorted(m) if len(conversations[c]) == len(node)) for node, m in members.items()}
    return {(min(m), len(node), min(members[node[:-1]]) if node else None, len(m), len(children[node]), *map(int, below(node)),
             hashlib.sha256(ends[node].encode()).hexdigest()) for node, m in members.items()}


@pytest.mark.parametrize("batch_turns", [40, 500_000])
def test_the_trie_equals_a_plain_one(spark, monkeypatch, batch_turns):
    monkeypatch.setattr(prefix_trie, "BATCH_TURNS", batch_turns)
    draw = random.Random(batch_turns)
    # made-up chats over few texts, so that many begin alike; some are equal, one is long, one has no turns
    talk = {c: [(draw.choice("ua"), draw.choice(["", "é", "abc"])) for _ in range(draw.randint(1, 9))] for c in range(60, 0, -1)}
    talk |= {c: talk[7] for c in range(100, 130)} | {200: [("u", "x")] * 70, 201: [("u", "x")] * 33}
    rows = [(c, t if t else None, *turn, "k") for c, turns in talk.items() for t, turn in enumerate(turns)]
    rows = [(c, t, r, x or None, k) for c, t, r, x, k in rows] + [(None, 0, "u", "x", "k")]
    draw.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, node string")
    ids = spark.createDataFrame([(c,) for c in (*talk, 300)], "conv_id long")
    found = [tuple(r) for r in prefix_trie.trie_report(turns, ids).collect()]
    expected = plain_trie(talk | {300: []})
    assert len(found) == len(expected) and set(found) == expected
    assert prefix_trie.trie_report(turns.where("false")).count() == 0


def apart(a: str, b: str) -> bool:
    """Whether one letter is added, left out or another one."""
    if len(a) > len(b):
        a, b = b, a
    k = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a != b and (a[k:] == b[k + 1 :] or len(a) == len(b) and a[k + 1 :] == b[k + 1 :])


@pytest.mark.parametrize("largest", [3, 20_000])
def test_spelling_groups_equal_all_comparisons(spark, monkeypatch, largest):
    monkeypatch.setattr(spelling, "LARGEST", largest)
    monkeypatch.setattr(spelling, "PIECE", 50)
    draw = random.Random(largest)
    words = ["".join(draw.choices("aabÀ", k=draw.randint(3, 8))) for _ in range(500)]
    texts = [None, "", "123", "AAAAA!" * 40] + [" ".join(draw.choices(words, [1 / (i + 1) for i in range(500)], k=200)) for _ in range(40)]
    documents = spark.createDataFrame([(i, t, "n") for i, t in enumerate(texts)], "doc_id long, text string, word string")
    counts = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", (t or "").replace("A", "a")))
    counts = {w: n for w, n in counts.items() if n >= 3 and len(w) >= 5}
    near = {w: [v for v in counts if apart(v, w)] for w in counts}
    forms = {w: min(vs, key=lambda v: (-counts[v], v)) for w, vs in near.items() if vs}
    forms = {w: f for w, f in forms.items() if counts[f] >= 2 * counts[w]}

    def root(w):
        return root(forms[w]) if w in forms else w

    found = {tuple(r) for r in spelling.spelling_variants(documents).collect()}
    assert found == {(w, forms.get(w), root(w), n, len(near[w]), counts.get(forms.get(w))) for w, n in counts.items()}
    assert len(forms) > 20
    assert spelling.spelling_variants(documents.where("false")).count() == 0
