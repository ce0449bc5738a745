"""Find secrets in texts: named patterns, and strings that look random.

Long tokens are tested for randomness in the encoding that their characters
suggest: chi-squared uniformity over the alphabet, the share above its
middle, runs above and below that, and serial correlation. Of a token with
hyphens or underscores the longest part is tested, so a prefix does not
matter, or all parts together if each is short.

A token that passes may still be ordinary text. Its evidence is how much
likelier its characters are in a random string than in the corpus, where
each depends on the one before. Ordinary text reaches evidence e with a
chance of at most 1 / e, whatever its length. As there are many tokens, those
with evidence of at least m / (rate * k) are reported, where m tokens of the
same encoding and length class were tested and k reach it; so at most the
given rate of what is reported is expected to be ordinary. Strings of digits
only are numbers and not tested.
"""

from __future__ import annotations

import hashlib
import math
import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.tables import map_batches

ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
TOKEN = re.compile(r"[A-Za-z0-9+/_-]{16,}=*")
#: Parts of which every match of ASSIGN holds one, in lower case.
ASSIGN_HINTS = ("passw", "secret", "token", "apikey", "api_key")
KINDS = ("assign", "access", "hex", "random")

UPPER, LOWER, DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz", "0123456789"
#: Encodings from narrow to wide: alphabet, and the sets of which a token must show each.
ENCODINGS = {
    "hex": (DIGITS + "abcdef", (DIGITS, "abcdef")),
    "HEX": (DIGITS + "ABCDEF", (DIGITS, "ABCDEF")),
    "lower": (LOWER, (LOWER,)),
    "UPPER": (UPPER, (UPPER,)),
    "base32": (UPPER + "234567", (UPPER, "234567")),
    "base36": (DIGITS + LOWER, (DIGITS, LOWER)),
    "BASE36": (DIGITS + UPPER, (DIGITS, UPPER)),
    "letters": (UPPER + LOWER, (UPPER, LOWER)),
    "base64": (UPPER + LOWER + DIGITS + "+/", (UPPER, LOWER)),
}
#: Chance that a random string is missed, by the randomness tests together.
MISSED = 0.001
FALSE_DISCOVERIES = 0.05
#: Highest power of ten up to which evidence is told apart.
STEPS = 200

#: Characters as the model of ordinary text tells them apart, in either case; all others are one more.
CHARS = LOWER + DIGITS + "+/"
_CLASS = np.full(256, len(CHARS), np.uint8)
for _chars in (CHARS, CHARS.upper()):
    _CLASS[np.frombuffer(_chars.encode(), np.uint8)] = np.arange(len(CHARS))
_CHANCES = {name: np.log(np.maximum(np.bincount(_CLASS[list(alphabet.encode())], minlength=len(CHARS)), 1e-9) / len(alphabet))
            for name, (alphabet, _) in ENCODINGS.items()}


def _tail(z: float) -> float:
    return 0.5 * math.erfc(z / math.sqrt(2))


def body_of(token: str) -> str:
    """The part of a token that is tested."""
    parts = re.split("[-_]+", token.rstrip("="))
    longest = max(parts, key=len)
    return longest if len(longest) >= 16 else "".join(parts)


def randomness(token: str) -> tuple[str, float] | None:
    """Encoding of a token and the p-value of the hypothesis that it is random; None if it can't be judged."""
    body = body_of(token)
    chars = set(body)
    for name, (alphabet, needed) in ENCODINGS.items():
        if chars <= set(alphabet) and all(chars & set(x) for x in needed):
            break
    else:
        return None
    n, k = len(body), len(alphabet)
    if n < 16:
        return None
    values = np.array([alphabet.index(c) for c in body], float)
    # chi-squared of a sparse table: match mean and variance, then the cube-root approximation
    counts = np.bincount(values.astype(int), minlength=k)
    scale = (n - 1) / n
    freedom = (k - 1) / scale
    statistic = (float((counts**2).sum()) * k / n - n) / scale
    uniform = _tail(((max(statistic, 0) / freedom) ** (1 / 3) - 1 + 2 / (9 * freedom)) / math.sqrt(2 / (9 * freedom)))
    high = values >= k / 2
    a = int(high.sum())
    b = n - a
    share = 2 * _tail(abs(a - b) / math.sqrt(n))
    runs = 1.0
    if a and b:
        mean = 2 * a * b / n + 1
        spread = (mean - 1) * (mean - 2) / (n - 1)
        if spread > 0:
            runs = 2 * _tail(abs(int((high[1:] != high[:-1]).sum()) + 1 - mean) / math.sqrt(spread))
    moved = values - values.mean()
    total = float((moved**2).sum())
    serial = 2 * _tail(abs(float((moved[1:] * moved[:-1]).sum()) / total * math.sqrt(n) + 1 / math.sqrt(n))) if total else 0.0
    least = min(uniform, share, runs, serial)
    return name, 1 - (1 - least) ** 4


def stratum(encoding: str, token: str) -> str:
    return f"{encoding}:{len(token).bit_length()}"


def ordinary_text(docs: DataFrame, text: str = "text") -> np.ndarray:
    """How often each character follows each other one within the words of ``docs``.

    Includes five more for each former character, spread as characters are in the whole.
    """
    size = len(CHARS) + 1

    def count(batch: pa.RecordBatch) -> list:
        pairs = np.zeros(size * size, np.int64)
        for t in batch.column(0).to_pylist():
            own = _CLASS[np.frombuffer(b" " + (t or b""), np.uint8)].astype(np.int64)
            pairs += np.bincount(own[:-1] * size + own[1:], minlength=size * size)
        at = np.flatnonzero(pairs)
        return [at, pairs[at]]

    pairs = map_batches(docs.select(F.col(text).cast("binary").alias("text")), "at long, n long", count)
    counts = np.zeros((size, size))
    for at, n in pairs.groupBy("at").agg(F.sum("n")).collect():
        counts[at // size, at % size] = n
    counts = counts[:, :-1]
    single = (counts.sum(0) + 1) / (counts.sum() + len(CHARS))
    return counts + 5 * single


def evidence(token: str, encoding: str, ordinary: np.ndarray) -> int:
    """Power of ten by which a token is likelier as a random string than as ordinary text, from 0 to ``STEPS``.

    The token is left out of the counts in ``ordinary``, so that in a small table it is no evidence for itself.
    """
    own = _CLASS[np.frombuffer(body_of(token).encode(), np.uint8)]
    before = np.append(len(CHARS), own[:-1])
    _, pair, times = np.unique(before * (len(CHARS) + 1) + own, return_inverse=True, return_counts=True)
    follows = np.maximum(ordinary[before, own] - times[pair], 0.005)
    total = np.maximum(ordinary.sum(1)[before] - np.bincount(before)[before], 5)
    return int(min(max((_CHANCES[encoding][own] - np.log(follows / total)).sum() / math.log(10), 0), STEPS))


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """Matches of the named patterns as (start, kind, end), in order."""
    found = []
    low = text.lower()
    if any(x in low for x in ASSIGN_HINTS):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def tested_tokens(text: str, known: list[tuple[int, int, int]], ordinary: np.ndarray) -> list[tuple[int, int, str, int]]:
    """Tokens outside the ``known`` spans, which are in order, as (start, end, stratum, evidence)."""
    found, at, reach = [], 0, 0
    for m in TOKEN.finditer(text):
        while at < len(known) and known[at][0] < m.end():
            reach = max(reach, known[at][2])
            at += 1
        if reach <= m.start() and (r := randomness(m[0])):
            found.append((m.start(), m.end(), stratum(r[0], m[0]), evidence(m[0], r[0], ordinary) if r[1] >= MISSED else 0))
    return found


class Levels(NamedTuple):
    """What tells random strings from ordinary text: its model, and the least evidence for each encoding and length class."""

    ordinary: np.ndarray
    least: dict[str, int]


def random_levels(docs: DataFrame, text: str = "text", rate: float = FALSE_DISCOVERIES) -> Levels:
    """The evidence from which a token of ``docs`` counts as random.

    Counts the evidence of all tokens; the driver gets one count per class
    and power of ten, which the number of documents does not change.
    """
    ordinary = ordinary_text(docs, text)

    def count(batch: pa.RecordBatch) -> list:
        return [[[f"{s} {e}" for _, _, s, e in tested_tokens(t, base_spans(t), ordinary)] if t else []
                 for t in batch.column(0).to_pylist()]]

    steps = map_batches(docs.select(F.col(text).alias("text")), "steps array<string>", count)
    by_class: dict[str, dict[int, int]] = {}
    for key, n in steps.select(F.explode("steps").alias("s")).groupBy("s").count().collect():
        name, at = key.split(" ")
        by_class.setdefault(name, {})[int(at)] = n
    least = {}
    for name, counts in by_class.items():
        total, reached = sum(counts.values()), 0
        for at in sorted(counts, reverse=True):
            reached += counts[at]
            if 10.0 ** at >= total / (rate * reached):
                least[name] = at
    return Levels(ordinary, least)


def find_spans(text: str | None, levels: Levels) -> list[tuple[int, int, int]]:
    """All secrets of a text as (start, kind, end) in code points."""
    if not text:
        return []
    known = base_spans(text)
    return sorted(known + [(a, 3, b) for a, b, s, e in tested_tokens(text, known, levels.ordinary)
                           if e >= levels.least.get(s, STEPS + 1)])


def _joined(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{a}:{b}" for a, kind, b in spans)


def secret_report(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                  rate: float = FALSE_DISCOVERIES) -> DataFrame:
    """Secrets of each row of ``docs``.

    ``n_assign``, ``n_access`` and ``n_hex`` count the matches of the named
    patterns and ``base_sha256`` is the digest of their spans; ``spans``
    lists these and the random strings as ``kind:start:end`` in code points.
    A null or empty text has none. Equal rows give equal results.
    """
    levels = random_levels(docs, text, rate)
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    schema = rows.select("doc_id").schema
    for name, kind in (("n_assign", "long"), ("n_access", "long"), ("n_hex", "long"), ("base_sha256", "string"), ("spans", "string")):
        schema = schema.add(name, kind)

    def compute(batch: pa.RecordBatch) -> list:
        found = [find_spans(t, levels) for t in batch.column(1).to_pylist()]
        base = [[x for x in spans if x[1] < 3] for spans in found]
        return [batch.column(0), *[[sum(x[1] == kind for x in spans) for spans in base] for kind in range(3)],
                [hashlib.sha256(_joined(spans).encode()).hexdigest() for spans in base], [_joined(s) for s in found]]

    return map_batches(rows, schema, compute)


def masked(text: str | None, levels: Levels, mask: str) -> str | None:
    """The text with ``mask`` in place of each secret; overlapping spans are masked together."""
    spans = find_spans(text, levels)
    if not spans:
        return text
    parts, done = [], 0
    for a, _, b in spans:
        if a >= done:
            parts += [text[done:a], mask]
        done = max(done, b)
    return "".join([*parts, text[done:]])


def mask_secrets(docs: DataFrame, text: str = "text", mask: str = "[secret]", rate: float = FALSE_DISCOVERIES) -> DataFrame:
    """All rows of ``docs`` with the secrets in their text masked; null and empty texts and other columns stay."""
    levels = random_levels(docs, text, rate)
    at = docs.columns.index(text)

    def compute(batch: pa.RecordBatch) -> list:
        return [[masked(t, levels, mask) for t in c.to_pylist()] if i == at else c for i, c in enumerate(batch.columns)]

    return map_batches(docs, docs.schema, compute)
