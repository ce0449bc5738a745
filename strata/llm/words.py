"""Hashes of the words of many texts at once, without an object for each word."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACES = b" \t\n\v\f\r"
_SLICE_BYTES = 500_000
_MIX = np.uint64(0x9E3779B97F4A7C15)

_values = np.random.default_rng(11).integers(1, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_values[list(SPACES)] = 0
_folded = _values.copy()
_folded[65:91] = _values[97:123]


def mixed(x: np.ndarray, salt: int) -> np.ndarray:
    """Well-spread hashes of unsigned numbers."""
    x = (x ^ np.uint64(salt * 0xD6E8FEB86659FD93 % 2**64)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(29))


def slices(texts: pa.Array) -> Iterator[list[bytes]]:
    """The texts of a binary column in lists of bounded size, or alone if longer; null is empty."""
    own, size = [], 0
    for text in texts:
        own.append(text.as_py() or b"")
        size += len(own[-1])
        if size >= _SLICE_BYTES:
            yield own
            own, size = [], 0
    if own:
        yield own


def word_hashes(texts: list[bytes], fold_case: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word, text after text, and the number of words of each text.

    Words are separated by ASCII white space. With ``fold_case``, A-Z count as lower case.
    """
    data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
    values = (_folded if fold_case else _values)[data]
    inside = values != 0
    starts = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]]))
    ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1)
    sizes = np.diff(np.searchsorted(starts, ends), prepend=0)
    if not len(starts):
        return np.zeros(0, np.uint64), sizes
    lengths = np.diff(starts, append=len(data))
    powers = np.full(lengths.max(), _MIX)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    values = values[starts[0]:]
    values *= powers[np.arange(starts[0], len(data)) - np.repeat(starts, lengths)]
    return mixed(np.add.reduceat(values, starts - starts[0]), 0), sizes
