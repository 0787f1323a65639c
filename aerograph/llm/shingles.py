"""Sets of word n-grams, as sorted arrays of 64-bit numbers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from aerograph.llm.arrowtext import flat, lower, mixed

_BYTES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_STEP = np.uint64(0xD1342543DE82EF95)


def run_hashes(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run of bytes (none empty, none overlapping, in order)."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    at = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    powers = np.cumprod(np.full(sizes.max(), _STEP))
    codes = _BYTES[data[np.repeat(starts, sizes) + at]] * powers[at]
    return mixed(np.add.reduceat(codes, np.cumsum(sizes) - sizes) + sizes.astype(np.uint64))


def distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


def word_sets(column: pa.Array, n: int) -> list[np.ndarray]:
    """Distinct n-word shingles of each text, A-Z in lower case; words are cut at ASCII white space.

    A text of fewer than n words has them all as its one shingle; a null text or one without words has none.
    """
    data, bounds = flat(column)
    data = lower(data)
    inside = ~((data == 32) | ((data >= 9) & (data <= 13)))
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    opens[bounds[:-1][bounds[:-1] < len(data)]] |= inside[bounds[:-1][bounds[:-1] < len(data)]]
    starts = np.flatnonzero(opens)
    owner = np.cumsum(inside)
    ends = np.append(starts[1:], len(data))
    sizes = owner[ends - 1] - owner[starts] + 1 if len(starts) else np.zeros(0, np.int64)
    words = run_hashes(data, starts, sizes)
    upto = np.searchsorted(starts, bounds)
    out = []
    for a, b in zip(upto, upto[1:]):
        w = words[a:b]
        if len(w) > n:
            rows = np.lib.stride_tricks.sliding_window_view(w, n)
        else:
            rows = w[None, :]
        code = np.full(len(rows), len(w[:n]), np.uint64)
        for i in range(rows.shape[1]):
            code = (code ^ rows[:, i]) * _STEP + (code >> np.uint64(29))
        out.append(distinct(mixed(code)) if len(w) else w)
    return out
