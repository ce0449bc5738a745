"""Quality rules, near duplicates, repeated lines and scores against plain versions on small tables."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from strata.llm import lines, quality, scoring, simhash, tables

SCHEMA = "doc_id long, text string, source string, fingerprint int"
WORDS = [a + b for a in ("ka", "lo", "mi", "ne", "pu", "ra", "so", "ty", "ve", "zo") for b in ("r", "nd", "st", "l", "m", "sk")]


def sentence(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Invented texts with copies, near copies, nulls, repeated rows and ids, and one long text."""
    rng = random.Random(5)
    texts = ["\n".join(sentence(rng, rng.randint(5, 30)) for _ in range(rng.randint(2, 12))) for _ in range(60)]
    texts += [texts[3], texts[3], texts[4].replace("kar", "Kar", 1), texts[5] + " tail", texts[6].upper()]
    texts += ["", None, "one", "one two three four", " \t\n ", "ä ö ü €\n# $ x", "a b c " * 40, sentence(rng, 30000)]
    data = [(i, t, f"host{i % 3}", 7) for i, t in enumerate(texts)]
    return [*data, data[0], (1, texts[7], None, None), (None, texts[8], "host1", 1)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_quality_figures(docs, rows):
    def plain(text):
        text = text or ""
        w = words_of(text)
        windows = Counter(zip(w, w[1:], w[2:]))
        repeated = {i + j for i in range(len(w) - 2) if windows[tuple(w[i:i + 3])] > 1 for j in range(3)}
        seen, copies = set(), 0
        for x in text.split("\n"):
            copies += bool(words_of(x)) and x in seen
            seen.add(x)
        return (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), copies, len(repeated),
                len(w) < 50 or 100 * len(repeated) > 50 * len(w))

    found = quality.quality_report(docs).collect()
    assert sorted(map(repr, ((r[0], *r[1:7]) for r in found))) == sorted(repr((r[0], *plain(r[1]))) for r in rows)
    assert all(r.kept != r.base_failed for r in found)


def test_boilerplate_is_removed_and_depleted_documents_go(spark):
    rng = random.Random(1)
    banner, menu = sentence(rng, 60), "Item 12 " + sentence(rng, 60)
    data = [(i, f"{banner}\n{sentence(rng, 80)}", "a") for i in range(30)]
    data += [(100 + i, f"{banner}\n{menu.replace('12', str(10 + i))}\nrest {i}", "a") for i in range(30)]
    copied = sentence(rng, 80)
    data += [(200 + i, copied, "b") for i in range(40)] + [(300, f"{banner}\nother", "b")]
    docs = spark.createDataFrame(data, "doc_id long, text string, source string")
    kept = {r.doc_id: r.text for r in quality.clean_documents(docs).collect()}
    assert sorted(kept) == [*range(30), *range(200, 240), 300]
    assert all(kept[i] == data[i][1].split("\n")[1] for i in range(30))
    assert kept[300] == data[-1][1]


def test_boilerplate_of_a_large_host(spark):
    rng = random.Random(2)
    banner = sentence(rng, 60)
    data = [(i, (f"{banner}\n" if i < 25 else "") + sentence(rng, 55 if i >= 25 else 10), "a") for i in range(400)]
    docs = spark.createDataFrame(data, "doc_id long, text string, source string")
    assert sorted(r.doc_id for r in quality.quality_report(docs).where("kept").collect()) == [*range(25, 400)]


def components(items, linked):
    root = {x: x for x in items}

    def find(x):
        while root[x] != x:
            root[x] = x = root[root[x]]
        return x

    items = list(items)
    for i, a in enumerate(items):
        for b in items[i + 1:]:
            if find(a) != find(b) and linked(a, b):
                root[find(a)] = find(b)
    return {x: find(x) for x in items}


def plain_fingerprint(text, k=4):
    words = words_of(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + k]) for i in range(len(words) - k + 1)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(docs, rows):
    prints = [plain_fingerprint(t) for _, t, *_ in rows]
    root = components(set(prints), lambda a, b: (a ^ b).bit_count() <= 4)
    least = {}
    for (i, *_), f in zip(rows, prints):
        if i is not None:
            least[root[f]] = min(i, least.get(root[f], i))
    expected = [(i, f"{f:016x}", least[root[f]]) for (i, *_), f in zip(rows, prints)]
    assert sorted(map(repr, map(tuple, simhash.near_duplicates(docs).collect()))) == sorted(map(repr, expected))
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(least.values())


@pytest.mark.parametrize("distance", [0, 1, 4, 7])
def test_probe_masks_miss_no_close_pair(distance):
    rng = random.Random(distance)
    base = rng.getrandbits(64)
    clustered = [base ^ (rng.getrandbits(64) & rng.getrandbits(64) & rng.getrandbits(64)) for _ in range(300)]
    for rows in (2, 10**6, 10**10):
        masks = simhash.probe_masks(clustered, rows, distance)
        for _ in range(500):
            a = rng.choice(clustered)
            b = a
            for bit in rng.sample(range(64), distance):
                b ^= 1 << bit
            assert any(a & m == b & m for m in masks)


def test_large_groups_of_close_fingerprints_stay_linked(spark, monkeypatch):
    from strata.llm import blocking
    base = 0x0123456789ABCDEF
    values = sorted({base ^ (1 << a) ^ (1 << b) for a in range(60) for b in range(60)} | {base ^ (0xFF << 40)})
    prints = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    monkeypatch.setattr(simhash, "cells", lambda members: blocking.cells(members, block_items=100))
    found = {r.fingerprint: r.root for r in simhash.linked_fingerprints(prints, 4).collect()}
    root = components(values, lambda a, b: (a ^ b).bit_count() <= 4)
    assert len(set(found.values())) == 1
    assert set(found) == {v for v in values if sum(r == root[v] for r in root.values()) > 1}


def test_similar_lines_match_all_pairs(spark):
    rng = random.Random(9)
    base = [sentence(rng, 25) for _ in range(12)]
    edited = [x[:60] + c + x[60:] for x in base[:6] for c in "xyz"]
    data = [(i, "\n".join(rng.sample(base + edited, 4) + ["", "  "]), "keep") for i in range(25)]
    data += [(25, None, None), (26, "", ""), (None, base[0], "no id"), (3, data[3][1], "again")]
    docs = spark.createDataFrame(data, "doc_id long, text string, line string")
    found = lines.drop_repeated_lines(docs).collect()

    def alike(a, b):
        a, b = lines.shingles(a), lines.shingles(b)
        return len(a & b) >= 0.8 * len(a | b)

    root = components({x.strip() for _, t, _ in data for x in (t or "").split("\n") if x.strip()}, alike)
    seen, expected = set(), []
    for i, t, extra in sorted(data, key=lambda r: (r[0] is None, r[0] or 0)):
        kept = []
        for x in (t or "").split("\n"):
            if not x.strip() or root[x.strip()] not in seen:
                kept.append(x)
            seen.add(root.get(x.strip()))
        expected.append((i, None if t is None else "\n".join(kept)))
    assert sorted(map(repr, ((r.doc_id, r.text) for r in found))) == sorted(map(repr, expected))
    assert Counter(r.line for r in found) == Counter(r[2] for r in data)


def test_only_texts_with_rare_repeated_lines_are_joined(spark, monkeypatch):
    monkeypatch.setattr(lines, "COMMON_LINES", 10)
    joined, join_few = [], lines.join_few
    monkeypatch.setattr(lines, "join_few", lambda rows, few, key: joined.append(few.count()) or join_few(rows, few, key))
    own = [f"{i} {chr(97 + i % 26) * 30}" for i in range(30)]
    data = [(i, f"{x}\n all rights reserved\n\n" + "seen twice" * (i in (4, 7))) for i, x in enumerate(own)]
    found = lines.drop_repeated_lines(spark.createDataFrame(data, "doc_id long, text string")).collect()
    assert joined == [1]
    texts = {0: data[0][1], 4: f"{own[4]}\n\nseen twice", 7: f"{own[7]}\n"}
    expected = [(i, texts.get(i, f"{x}\n\n"), int(i > 0) + (i == 7)) for i, x in enumerate(own)]
    assert sorted(map(tuple, found)) == expected


def test_lines_with_a_shared_key_meet_across_batches():
    keys = [1, 2, 2, 2, 3, 4, 4, 5, 5, 5, 5, 6]
    rows = pa.record_batch({"key": keys, "item": list(range(len(keys)))})
    for size in range(1, len(keys) + 1):
        batches = [rows.slice(0, 0), *[rows.slice(i, size) for i in range(0, len(keys), size)]]
        found = [x for b in lines._meeting(batches) for x in b["item"].to_pylist()]
        assert found == [1, 2, 3, 5, 6, 7, 8, 9, 10]


def test_lines_are_removed_from_a_long_text():
    text = "\n".join(["again"] * 300_000)
    left = lines._without(pa.array([text, "a\nb", ""]), pa.array([list(range(1, 300_000)), [0], None], pa.list_(pa.int32())))
    assert left.to_pylist() == ["again", "b", ""]


def test_large_groups_of_lines_are_linked_like_small_ones(monkeypatch):
    rng = random.Random(9)
    stems = [sentence(rng, 12) for _ in range(12)]
    group = [{"line": i, "text": " ".join(w for w in rng.choice(stems).split() if rng.random() > 0.06) or "x"} for i in range(150)]

    def components():
        root = {x["line"]: x["line"] for x in group}
        for a, b in lines._forest(group, 0.8):
            old, new = root[a], root[b]
            assert old != new  # no cycle
            root = {k: new if r == old else r for k, r in root.items()}
        return Counter(frozenset(k for k, r in root.items() if r == own) for own in root.values())

    in_arrays = components()
    monkeypatch.setattr(lines, "ARRAY_LINES", 1000)
    assert components() == in_arrays
    assert 12 <= len(in_arrays) < 150


def test_scores(docs, rows):
    held = F.coalesce(F.col("doc_id") % 5 == 1, F.lit(False))
    found = scoring.score_documents(docs, held).collect()
    tokens = [[*words_of(re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), ""] for _, t, *_ in rows]
    counts = Counter(w for (i, *_), own in zip(rows, tokens) if i is None or i % 5 != 1 for w in own)
    total, kinds = sum(counts.values()), len(counts)
    expected = [(i, len(own), sum(w in counts for w in own),
                 sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (kinds + 1))) for w in own)) for (i, *_), own in zip(rows, tokens)]
    key = lambda r: (repr(r[0]), r[1], r[3])
    for a, b in zip(sorted(((r.doc_id, r.n_tokens, r.n_known, r.base_score) for r in found), key=key), sorted(expected, key=key)):
        assert a[:3] == b[:3] and a[3] == pytest.approx(b[3], rel=1e-9)
    assert {r.train_tokens for r in found} == {total}
    # held-out texts of the same language take less than half of the bits of unknown bytes
    sizes = {i: len((t or "").encode()) for i, t, *_ in rows}
    own = [r for r in found if r.held_out and r.doc_id < 60]
    assert sum(r.score for r in own) > 0.5 * sum(-math.log10(256) * sizes[r.doc_id] for r in own)


def plain_byte_scores(training, texts, order=5):
    """Log10 probability of each text by a byte model that keeps every context."""
    counts = {}

    def steps(text):
        data = b"\xff" * order + (text or "").encode().lower() + b"\xff"
        return [(data[i - order:i], data[i]) for i in range(order, len(data))]

    for text in training:
        for before, byte in steps(text):
            for k in range(order + 1):
                counts.setdefault(before[order - k:], Counter())[byte] += 1

    def chance(before, byte):
        left, excluded = 1.0, set()
        for k in range(order + 1):
            seen = {b: n for b, n in counts.get(before[k:], {}).items() if b not in excluded}
            total = sum(seen.values()) + len(seen)
            if byte in seen:
                return left * seen[byte] / total
            left *= len(seen) / total if seen else 1
            excluded |= set(seen)
        return left / (256 - len(excluded))

    return [sum(math.log10(chance(*x)) for x in steps(t)) for t in texts]


@pytest.mark.parametrize("common", [0, 500, 2**20])
def test_byte_scores_count_every_context(spark, monkeypatch, common):
    rng = random.Random(8)
    data = [(i, sentence(rng, 300) + f" Once{i}é", "a", 0) for i in range(40)] + [(40, None, "a", 0), (41, "", "a", 0), (46, "zq€ \n" * 9, "a", 0)]
    monkeypatch.setattr(scoring.common_grams, "__defaults__", (common,))
    monkeypatch.setattr(scoring, "_BUFFER", 5000)
    found = {r.doc_id: r.score for r in scoring.score_documents(spark.createDataFrame(data, SCHEMA), F.col("doc_id") % 5 == 1).collect()}
    expected = plain_byte_scores([t for i, t, *_ in data if i % 5 != 1], [t for _, t, *_ in data])
    assert found == pytest.approx(dict(zip([i for i, *_ in data], expected)), rel=1e-9)


def test_byte_model_is_a_distribution(spark, docs):
    texts = docs.select(F.col("text").cast("binary").alias("utf8"), F.lit(False).alias("held_out"))
    grams = scoring.count_grams(texts)
    contexts = grams.select(F.shiftright("gram", 8).alias("context")).distinct().orderBy("context").limit(300).union(spark.createDataFrame([(0x0102030405,)], "context long"))
    bytes_ = spark.range(256).withColumnRenamed("id", "byte")
    every = contexts.crossJoin(bytes_).select((F.shiftleft("context", 8) + F.col("byte")).alias("gram"), F.lit(0).alias("n"), F.lit(1).alias("uses"))
    scores = scoring.gram_scores(grams.union(every).groupBy("gram").agg(F.sum("n").alias("n"), F.sum("uses").alias("uses")))
    sums = scores.join(contexts, F.shiftright("gram", 8) == F.col("context")).groupBy("context").agg(F.sum(F.pow(F.lit(10.0), "score")).alias("all"), F.count("*").alias("n"))
    assert [(r.n, r["all"]) for r in sums.collect()] == [(256, pytest.approx(1, abs=1e-9))] * 301


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert quality.quality_report(empty).count() == 0 == quality.clean_documents(empty).count()
    assert simhash.near_duplicates(empty).count() == 0 == simhash.drop_near_duplicates(empty).count()
    assert lines.drop_repeated_lines(empty).count() == 0
    assert scoring.score_documents(empty, F.lit(True)).count() == 0


@pytest.mark.parametrize("bits", [1, 5, 31])
def test_prefixes_of_shared_keys(spark, bits):
    rng = random.Random(bits)
    keys = [[rng.randrange(-2**63, 2**63) for _ in range(9)] for _ in range(200)]
    keys[7][2] = keys[150][4] = keys[151][4] = -5
    keys[8][0] = keys[9][0] = 2**62 + 1
    signed = spark.createDataFrame([(x,) for x in keys], "keys array<long>").repartition(3)
    found = [r.prefix for r in lines.shared_prefixes(signed, bits).collect()]
    assert sorted(found) == sorted((k % 2**64) >> (32 - bits) for k in (-5, 2**62 + 1))


def test_large_batches_are_computed_in_parts():
    batch = pa.RecordBatch.from_pydict({"text": ["x" * 10_000] * 2000 + ["y" * 2 * tables.PART_BYTES]})
    found = list(tables.parts(iter([batch, batch.slice(0, 3), batch.slice(0, 0)])))
    assert pa.Table.from_batches(found).equals(pa.Table.from_batches([batch, batch.slice(0, 3)]))
    assert max(len(x) for x in found) < 1000


def test_python_workers_use_memory_that_is_given_back(spark):
    pool = tables.map_batches(spark.range(1), "pool string", lambda batch: [[pa.default_memory_pool().backend_name] * len(batch)])
    assert pool.first().pool == "system"
