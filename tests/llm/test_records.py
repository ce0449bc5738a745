"""Archives, secrets, packing, segmentations, vector search and licences on small tables."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import string
import textwrap
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import archives, credentials, licenses, packing, search, segmentation


@pytest.fixture(scope="module")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]


def test_archives_give_back_every_payload(spark, scratch):
    rng = random.Random(2)
    long = "".join(rng.choice("abé€\r\n<> ") for _ in range(60000))
    pages = [(1, "http://a/1", "x" * 120), (2, "http://a/2", "x" * 120), (3, None, "short"), (4, "u\r\nv", "short"), (5, "", None),
             (6, "f", ""), (7, "g", long), (8, "h", "WARC/1.1\r\nContent-Length: 9\r\n\r\n" * 9), (9, "i", long), (1, "j", "y\r\n"), (None, "k", "x" * 120)]
    df = spark.createDataFrame([(*p, "extra") for p in pages], "page_id long, url string, html string, digest string")
    archives.write_archives(df.repartition(3), f"{scratch}/a")
    records = archives.read_archives(spark, f"{scratch}/a")
    assert records.where("segment_number > 1").count() > 3
    found = archives.reassemble(records).collect()
    assert all(r.complete for r in found)
    full = {r.record_id: bytes(r.payload) for r in found if r.record_type == "response"}
    seen = [(r.record_id.split(":")[2], full[r.refers_to or r.record_id]) for r in found]
    assert sorted(seen) == sorted((str(i or ""), (h or "").encode()) for i, _, h in pages)
    revisits = sorted((r.record_id.split(":")[2], r.refers_to.split(":")[2]) for r in found if r.record_type == "revisit")
    assert revisits == [("", "1"), ("2", "1"), ("9", "7")]

    broken = archives.reassemble(records.where("segment_number is null or segment_number <> 2")).collect()
    assert [r.record_id.split(":")[2] for r in broken if not r.complete] == ["7"]
    twice = archives.reassemble(records.union(records.where("segment_number is not null"))).collect()
    assert len(twice) == len(found) and all(r.complete for r in twice)


def test_broken_framing():
    assert archives.from_chunks(archives.to_chunks(b"abc" * 5000)) == (b"abc" * 5000, True)
    assert archives.from_chunks(b"3;x=1\r\nabc\r\n0\r\n\r\n") == (b"abc", True)
    assert archives.from_chunks(b"3\r\nabc\r\n") == (b"abc", False)
    assert archives.from_chunks(b"zz\r\nabc") == (b"", False)
    assert archives.payload_of(b"HTTP/1.1 200 OK\r\n\r\nplain") == (b"plain", True)


def test_secrets(spark):
    """All credentials are made up for the test."""
    rng = random.Random(3)
    mixed = "".join(rng.choice(string.ascii_letters + string.digits) for _ in range(40))
    texts = ["Password = 'abcdefgh1'", "token: short", 'api_key":"A1b2C3d4E5"', "ſecret=abcdefghijk", "x AKIA0123456789AB y AKIA12",
             "é " + "0a" * 16 + "G", "secret=token=abcdefgh", f"key {mixed} end", "keiterkeitenlicherte Donaudampfschifffahrt", "", None]
    texts += [f"see GetUserNameFromTheAccountTable{i}AndTheOtherTable{i} there" for i in range(50)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")

    def plain(text):
        found = []
        for kind, pattern, fits in (
                ("assign", r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                 lambda m: len(m[2]) >= 8),
                ("access", "AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 16), ("hex", "[0-9a-f]+", lambda m: len(m[0]) >= 32)):
            found += [(m.start(), len(found), f"{kind}:{m.start()}:{m.end()}") for m in re.finditer(pattern, text or "") if fits(m)]
        return ",".join(x[2] for x in sorted(found))

    rows = credentials.secret_report(df).collect()
    for r in rows:
        base = plain(texts[r.doc_id])
        assert r.base_sha256 == hashlib.sha256(base.encode()).hexdigest()
        assert r.n_assign + r.n_access + r.n_hex == len([x for x in base.split(",") if x])
    assert {r.doc_id: r.spans for r in rows if "random" in r.spans} == {7: "random:4:44"}
    masked = {r.doc_id: r.text for r in credentials.mask_secrets(df).collect()}
    assert masked[7] == "key [secret] end" and masked[1] == texts[1] and masked[10] is None
    assert masked[4] == "x [secret] y AKIA12"


def test_randomness_levels():
    rng = random.Random(4)
    random_strings = ["".join(rng.choice(string.ascii_letters + string.digits + "+/") for _ in range(48)) for _ in range(400)]
    values = [r[1] for r in map(credentials.randomness, random_strings) if r]
    assert len(values) > 390 and np.mean(np.array(values) < 0.05) < 0.1
    assert credentials.randomness("Aa1" * 12)[1] < 1e-4
    assert credentials.randomness("1234567890" * 3) is None


def test_ordinary_identifiers_are_no_secrets(spark):
    """All credentials are made up for the test."""
    rng = random.Random(8)
    words = ("find from request get user name account table the other value list index of item state handler create update delete "
             "session token response query builder factory service manager default config parser stream reader writer").split()
    names = ["".join(w.title() for w in rng.choices(words, k=rng.randint(4, 6))) for _ in range(300)]
    names += ["".join(rng.choices(words, k=5)) for _ in range(100)] + ["/".join(rng.choices(words, k=6)) for _ in range(100)]
    keys = ["".join(rng.choices(string.ascii_letters + string.digits, k=n)) for n in [24, 32, 40] * 10]
    prose = [" ".join(rng.choices(words, k=40)) for _ in range(100)]
    df = spark.createDataFrame(list(enumerate([f"see {t} there" for t in names + keys] + prose)), "doc_id long, text string")
    found = {r.doc_id for r in credentials.secret_report(df).collect() if "random" in r.spans}
    expected = set(range(len(names), len(names) + len(keys)))
    assert len(found - expected) <= 0.05 * len(found)
    assert len(expected - found) <= 1


def test_many_known_secrets_in_one_text():
    """Checksums are made up for the test; each hides only the token that it overlaps."""
    ordinary = np.full((len(credentials.CHARS) + 1, len(credentials.CHARS)), 1000.0)
    sums = " ".join(hashlib.sha256(str(i).encode()).hexdigest() for i in range(50_000))
    text = f"{sums} AbcdefghijklmnoPqrst {sums}"
    known = credentials.base_spans(text)
    assert len(known) == 100_000
    assert [x[:2] for x in credentials.tested_tokens(text, known, ordinary)] == [(len(sums) + 1, len(sums) + 21)]


def test_secrets_with_a_prefix_or_few_character_sets_are_found(spark):
    """All credentials are made up for the test."""
    rng = random.Random(12)
    own = lambda chars, n: "".join(rng.choice(chars) for _ in range(n))
    keys = ["key-" + own(string.ascii_lowercase + string.digits, 32), "Key_" + own(string.ascii_lowercase + string.digits, 32),
            "-".join(own("0123456789abcdef", n) for n in (8, 4, 4, 4, 12)), own(string.ascii_letters, 40), own(string.ascii_lowercase, 48)]
    words = ["GetUserNameFromTheAccountTable", "state-of-the-art-in-the-north-of-the-country", "Donaudampfschifffahrtsgesellschaft"] * 20
    df = spark.createDataFrame(list(enumerate(f"see {t} there" for t in keys + words)), "doc_id long, text string")
    masked = {r.doc_id: r.text for r in credentials.mask_secrets(df).collect()}
    assert [i for i, t in sorted(masked.items()) if t == "see [secret] there"] == [0, 1, 2, 3, 4]


def test_packing_against_the_tokenizer(spark, tokenizers):
    from tokenizers import Tokenizer
    plain = Tokenizer.from_file(f"{tokenizers}/byte_bpe_50k.json")
    rng = random.Random(6)
    texts = ["", None, "a  b\n \n c ", "it's 12 o'clock x y\x1c\x85z", "<|endoftext|> x", "naïve 日本語 🙂🏽 é", "word " * 3000]
    texts += ["a" + " " * 100_000 + "b", "\n" * 3000, " " * 2500 + "<|endoftext|>" + "\n\t" * 2000 + "1", "\x1c" + "\u3000" * 2100 + "\x1c"]
    texts += [" ".join(rng.choice(["in", "Water", "x9", "--"]) for _ in range(rng.randint(0, 900))) for _ in range(40)]
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, ids int").repartition(4)
    rows = packing.pack(df, f"{tokenizers}/byte_bpe_50k.tiktoken").collect()
    by_doc, by_sequence = {}, {}
    for r in rows:
        assert len(r.ids) == 4 * r.length > 0
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
    for i, t in enumerate(texts):
        parts = sorted(by_doc[i], key=lambda r: r.start)
        ids = np.frombuffer(b"".join(bytes(r.ids) for r in parts), "<u4").tolist()
        assert ids == [*plain.encode(t or "", add_special_tokens=False).ids, 0]
        assert {r.doc_tokens for r in parts} == {len(ids)}
        assert [r.start for r in parts] == np.cumsum([0, *(r.length for r in parts[:-1])]).tolist()
    sizes = []
    for i in sorted(by_sequence):
        at = 0
        for r in sorted(by_sequence[i], key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        sizes.append(at)
    assert set(sizes[:-1]) == {1024} and sizes[-1] <= 1024


def test_segmentations(spark, tokenizers):
    path = f"{tokenizers}/piece_bpe_32k.model"
    vocab = segmentation.vocabulary(open(path, "rb").read())
    texts = ["Hello there", " two  spaces ", "日本語 🙂\n\ttab", "a", "", None, "water " * 500, "x" * 300]
    rows = segmentation.sampled_segmentations(
        spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, sample int"), path, k=4).collect()
    for i, t in enumerate(texts):
        own = [r for r in rows if r.doc_id == i]
        assert len({tuple(r.ids) for r in own}) == len(own) == {"a": 2, "": 1, None: 1}.get(t, 4)
        assert all(segmentation.decode(r.ids, vocab) == (t or "") and 0 <= r.inclusion <= 1 for r in own)


def test_samples_follow_the_probabilities(tokenizers):
    vocab = segmentation.vocabulary(open(f"{tokenizers}/piece_bpe_32k.model", "rb").read())
    first, second, logs, n = Counter(), Counter(), {}, 6000
    for a, b in segmentation.sample(["the cat"] * n, 2, vocab, range(n)):
        first[tuple(a[0])] += 1
        second[tuple(a[0]), tuple(b[0])] += 1
        logs.update({tuple(x[0]): x[1] for x in (a, b)})
    assert sum(math.exp(x) for x in logs.values()) == pytest.approx(1, abs=0.02)
    for way, _ in first.most_common(3):
        p = math.exp(logs[way])
        assert first[way] / n == pytest.approx(p, abs=5 * math.sqrt(p / n))
    # without replacement: the second follows what is left without the first
    (a, b), count = second.most_common(1)[0]
    p = math.exp(logs[a]) * math.exp(logs[b]) / (1 - math.exp(logs[a]))
    assert count / n == pytest.approx(p, abs=5 * math.sqrt(p / n))


def test_search_against_all_pairs(spark, monkeypatch):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(400, 20)).round(2)
    vectors[50:90] = vectors[3]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    rows += [(1000, None, ""), (1010, [None] * 20, ""), (1020, [float("nan")] * 20, ""), (1030, [float("inf")] * 20, ""), (None, [1.0] * 20, ""),
             (1040, [1.0, 2.0], ""), (1041, [0.5, 2.0], ""), (1050, [], "")]
    monkeypatch.setattr(search, "CANDIDATE_BLOCK", 64)
    monkeypatch.setattr(search, "QUERY_BLOCK", 8)
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, rank string").repartition(3)
    found = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in search.top_k(df, F.col("vec_id") % 10 == 0).collect()}
    whole = np.floor(vectors * 256).astype(int)
    expected = {}
    for q in range(0, 400, 10):
        best = sorted((-int(s), i) for i, s in enumerate(whole @ whole[q]) if i != q)[:5]
        expected |= {(q, n): (i, -s) for n, (s, i) in enumerate(best, 1)}
    expected[1040, 1] = (1041, 256 * 128 + 512 * 512)
    assert found == expected
    assert search.top_k(df.limit(0), F.lit(True)).count() == 0


def test_licences(spark):
    files = [("lib/LICENSE", "MIT License\n\nReleased under the MIT License."), ("lib/a/b/code.py", "x = 1"), ("lib/gpl/COPYING.txt", "This program is licensed under the GNU General Public License, version 3."),
             ("lib/gpl/deep/er.c", None), ("lib/gpl/own.c", "long\n" * 500 + "# Licensed under the Apache License, Version 2.0 (the \"License\");"),
             ("other/x.py", "a driving licence is needed"), ("top.py", ""), (None, "Licensed under CC BY-NC 4.0."), ("lib/a/b/code.py", "x = 1"), ("LICENSES/x", "none")]
    df = spark.createDataFrame([(*f, "k") for f in files], "path string, text string, license string")
    found = [(r.path, r.license, r.origin) for r in licenses.file_licenses(df).collect()]
    assert sorted(map(repr, found)) == sorted(map(repr, [
        ("lib/LICENSE", "MIT", "notice"), ("lib/a/b/code.py", "MIT", "directory"), ("lib/a/b/code.py", "MIT", "directory"),
        ("lib/gpl/COPYING.txt", "GPL-3.0", "notice"), ("lib/gpl/deep/er.c", "GPL-3.0", "directory"), ("lib/gpl/own.c", "Apache-2.0", "notice"),
        ("other/x.py", None, None), ("top.py", None, None), (None, "CC-BY-NC-4.0", "notice"), ("LICENSES/x", None, None)]))
    assert licenses.file_licenses(df.limit(0)).count() == 0


def test_whole_licence_texts_and_headers(spark):
    texts = dict(licenses.full_texts()[:-len(licenses.HEADERS)])
    assert {"CC-BY-4.0", "CC-BY-NC-4.0", "GPL-2.0", "LGPL-2.1", "BSD-2-Clause"} < set(texts)
    files = [(f"{k}/LICENSE", "Copyright (c) 2020 Some Author\n\n" + t, k) for k, t in texts.items()]
    files += [(f"{k}/x/code.c", "int x;", k) for k in texts]
    files += [(f"src/{k}.py", "#!/bin/x\n# Copyright 2021 Some Author\n#\n# " + "\n# ".join(textwrap.wrap(t, 70)) + "\n\nimport os\n", k) for k, t in licenses.HEADERS.items()]
    files += [("src/mit.c", "/*\n" + texts["MIT"] + "*/\nint x;", "MIT"), ("prose/LICENSE", "You need a licence to drive the car on the road. " * 30, None)]
    found = licenses.file_licenses(spark.createDataFrame(files, "path string, text string, expected string"))
    assert {r.path: r.license for r in found.collect()} == {p: k for p, _, k in files}


def test_files_with_an_equal_path_keep_their_own_licence(spark):
    files = [(1, "a/LICENSE", "Released under the MIT License."), (2, "a/LICENSE", "Licensed under CC BY-NC 4.0."), (3, None, "Licensed under CC BY-NC 4.0."), (4, "a/LICENSE", "none")]
    found = licenses.file_licenses(spark.createDataFrame(files, "id long, path string, text string"), key="id").collect()
    assert {r.id: (r.license, r.origin) for r in found} == {1: ("MIT", "notice"), 2: ("CC-BY-NC-4.0", "notice"), 3: ("CC-BY-NC-4.0", "notice"), 4: ("CC-BY-NC-4.0", "directory")}


def test_search_sends_no_vectors_through_the_driver(spark):
    df = spark.range(200).selectExpr("id AS vec_id", "transform(sequence(1, 8), i -> sin(id * i)) AS embedding")
    found = search.top_k(df, F.col("vec_id") % 10 == 0)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" in plan and "Broadcast" not in plan
    assert found.count() == 20 * 5
