"""Conversation tries, periodic runs and similar documents against plain versions on small made-up tables."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict
from fractions import Fraction

import numpy as np
import pytest

from strata.llm import conversations, jaccard, periodic
from strata.llm.words import word_hashes

CHATS = "conv_id long, turn int, role string, text string, n long, depth string"
DOCS = "doc_id long, text string, item long, keys string"


def test_word_hashes_tell_words_apart():
    texts = [b"Aa aa\x0bb\n\nab ba", b"", b" \t", "ä aa\rb".encode(), b"x"]
    hashes, sizes = word_hashes(texts)
    assert sizes.tolist() == [5, 0, 0, 3, 1]
    words = [w for t in texts for w in t.lower().split()]
    assert len(set(hashes.tolist())) == len(set(words)) == len({(h, w) for h, w in zip(hashes.tolist(), words)})
    assert len(set(word_hashes(texts, fold_case=False)[0].tolist())) == len(set(words)) + 1
    assert [len(x) for x in word_hashes([])] == [0, 0]


def plain_trie(rows):
    turns = defaultdict(list)
    for c, turn, role, text, *_ in rows:
        if c is not None:
            turns[c].append((turn is not None, turn or 0, role or "", text or ""))
    members, ends = defaultdict(list), defaultdict(list)
    for c in sorted(turns):
        path = tuple(x[2:] for x in sorted(turns[c]))
        for d in range(len(path) + 1):
            members[path[:d]].append(c)
        ends[path].append(c)
    found = []
    for node, own in members.items():
        below = [x for x in members if x[:len(node)] == node]
        found.append((own[0], len(node), members[node[:-1]][0] if node else None, len(own), sum(len(x) == len(node) + 1 for x in below),
                      sum(not any(len(y) > len(x) and y[:len(x)] == x for y in below) for x in below),
                      sum((len(members[x]) - 1) * len(x[-1][1]) for x in below if x),
                      hashlib.sha256(",".join(map(str, ends.get(node, []))).encode()).hexdigest()))
    return sorted(map(repr, found))


@pytest.mark.parametrize("block_turns", [1, 3, 4])
def test_trie_of_conversations(spark, monkeypatch, block_turns):
    monkeypatch.setattr(conversations, "MAX_WIDE", 1)
    rng = random.Random(block_turns)
    # made-up turns, with repeated conversations, prefixes of each other and a long one
    rows = []
    for c in range(60):
        size = rng.choice([1, 2, 3, 5, 8, 9])
        rows += [(c, i, "user" if i % 2 else None, rng.choice(["é", "hello", None, ""]) if i > 2 else "hi", 1, "x") for i in range(size)]
    rows += [(70, i, "user", "hi" * i, 1, "x") for i in range(50)] + [(71, None, "user", "first", 1, "x"), (71, 0, "user", "next", 1, "x")]
    rows += [(None, 0, "user", "nobody's", 1, "x")]
    found = conversations.prefix_trie(spark.createDataFrame(rows, CHATS).repartition(3), block_turns=block_turns)
    assert sorted(repr(tuple(r)) for r in found.collect()) == plain_trie(rows)


def test_trie_of_conversations_without_turns(spark):
    turns = spark.createDataFrame([], CHATS)
    assert conversations.prefix_trie(turns).count() == 0
    ids = spark.createDataFrame([(3,), (12,), (3,)], "conv_id long")
    row = conversations.prefix_trie(turns, ids).first()
    assert tuple(row) == (3, 0, None, 2, 0, 1, 0, hashlib.sha256(b"3,12").hexdigest())


def plain_runs(w, min_words, min_repeats):
    n, found = len(w), []
    for p in range(1, n):
        i = 0
        while i + p < n:
            j = i
            while j + p < n and w[j] == w[j + p]:
                j += 1
            size = j + p - i
            if j > i and size >= max(min_words, min_repeats * p) and not any(w[i:i + size - q] == w[i + q:i + size] for q in range(1, p)):
                found.append((i, size, p))
            i = max(j, i + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("limits", [(6, 4), (2, 2), (5, 3)])
def test_runs_match_a_search_of_every_period(limits):
    rng = random.Random(4)
    for _ in range(300):
        texts = []
        for _ in range(3):
            words = [str(rng.randrange(rng.choice([1, 2, 3, 30]))) for _ in range(rng.randint(0, 50))]
            if len(words) > 6 and rng.random() < 0.5:
                a, p = rng.randrange(len(words) - 5), rng.randint(1, 5)
                words = [w if i < a else words[a + (i - a) % p] for i, w in enumerate(words)]
            texts.append(words)
        assert periodic.text_runs([" ".join(w).encode() for w in texts], *limits) == [plain_runs(w, *limits) for w in texts]


def test_runs_of_documents(spark):
    rows = [(1, "so " * 5 + "it goes", 0, "k"), (2, "la " * 30000, 0, "k"), (3, None, 0, "k"), (3, "", 0, "k"),
            (None, "x a b\ta\nb a b a b a y", 0, "k"), (2, "la " * 30000, 0, "k")]
    found = periodic.periodic_runs(spark.createDataFrame(rows, DOCS)).collect()
    assert sorted((repr(r.doc_id), [tuple(x) for x in r.runs], r.collapsed) for r in found) == sorted([
        ("1", [], "so so so so so it goes"), ("2", [(0, 30000, 1)], "la"), ("2", [(0, 30000, 1)], "la"), ("3", [], ""), ("3", [], ""),
        ("None", [(1, 9, 2)], "x a b y")])
    assert periodic.periodic_runs(spark.createDataFrame([], DOCS)).count() == 0


@pytest.mark.parametrize("limit", [0, 9, 13])
def test_similar_sets_share_a_key(limit):
    rng, least = random.Random(limit), Fraction(85, 100)
    for _ in range(3000):
        n = rng.choice([5, 6, 7, 12, 13, 14, 20, 31, 32, 33, 63, 64, 130, 260])
        numbers = rng.sample(range(2**62), n + n // 6 + 1)
        a = set(numbers[:n])
        b = set(rng.sample(numbers[:n], n - rng.randint(0, n // 8))) | set(numbers[n:n + rng.randint(0, n // 8)])
        if a != b and 100 * len(a & b) >= 85 * len(a | b):
            keys, sizes = jaccard.meeting_keys(np.array(sorted(a) + sorted(b), np.uint64), np.array([len(a), len(b)]), limit, least)
            assert set(keys[:sizes[0]].tolist()) & set(keys[sizes[0]:].tolist())


@pytest.mark.parametrize("whole_clusters", [True, False])
def test_similar_documents_match_all_pairs(spark, monkeypatch, whole_clusters):
    if not whole_clusters:  # compare key by key, in small groups
        monkeypatch.setattr(jaccard, "BLOCK_ITEMS", 1)
        cells = jaccard.cells
        monkeypatch.setattr(jaccard, "cells", lambda members: cells(members, block_items=4))
    rng = random.Random(6)
    rows = []
    for _ in range(12):
        words = [f"w{rng.randrange(200)}" for _ in range(rng.choice([3, 9, 12, 16, 40, 90, 150]))]
        for _ in range(rng.randint(1, 8)):
            own = [w if rng.random() > 0.02 else "Other" for w in words]
            rows.append((len(rows), " \n".join(own[rng.randint(0, 1):]), 1, "k"))
    rows += [(900, None, 1, "k"), (901, "", 1, "k"), (902, "one two", 1, "k"), (903, "ONE  two", 1, "k"), (None, rows[5][1], 1, "k"), rows[7]]
    sets = []
    for _, text, *_ in rows:
        w = (text or "").lower().split()
        sets.append({tuple(w[i:i + 4]) for i in range(max(1, len(w) - 3))} if w else set())
    root = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                root = [root[j] if r == root[i] else r for r in root]
    least = [min((rows[j][0] for j in range(len(rows)) if root[j] == r and rows[j][0] is not None), default=None) for r in root]
    expected = sorted(repr((row[0], len(s), c)) for row, s, c in zip(rows, sets, least))
    found = jaccard.similar_documents(spark.createDataFrame(rows, DOCS))
    assert sorted(repr(tuple(r)) for r in found.collect()) == expected
    assert jaccard.similar_documents(spark.createDataFrame([], DOCS)).count() == 0
