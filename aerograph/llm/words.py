"""Words of many texts at once, as ranges of bytes with 64-bit codes."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from aerograph.llm.shingles import run_hashes


def byte_class(characters: str) -> np.ndarray:
    """A table that tells for every byte whether it is one of these ASCII characters."""
    table = np.zeros(256, bool)
    table[list(characters.encode("ascii"))] = True
    return table


def word_places(data: np.ndarray, bounds: np.ndarray, gaps: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, size and text of every run of bytes that are no gaps; runs end with their text."""
    inside = ~gaps[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    starts = np.flatnonzero(inside & (edge[:-1] | ~np.append(False, inside[:-1])))
    ends = np.flatnonzero(inside & (edge[1:] | ~np.append(inside[1:], False))) + 1
    return starts, ends - starts, np.searchsorted(bounds, starts, "right") - 1


def word_codes(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return run_hashes(data, starts, sizes)


def spelled(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """The words themselves, as an array of texts."""
    ends = np.cumsum(sizes)
    at = np.arange(sizes.sum()) - np.repeat(ends - sizes, sizes) + np.repeat(starts, sizes)
    offsets = np.append(0, ends).astype(np.int32)
    return pa.StringArray.from_buffers(len(sizes), pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data[at])))
