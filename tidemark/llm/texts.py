"""Whole batches of texts as flat byte arrays.

Word work over millions of documents is slow one Python string at a time.
These helpers view an Arrow text column as one byte array with offsets, so
splitting, lower-casing and hashing run in numpy and Arrow over a bounded
slice of texts at once.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 2 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BLANK = np.zeros(256, dtype=bool)
_BLANK[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


class Words(NamedTuple):
    """Words of several texts: those of text i are ``codes[bounds[i]:bounds[i + 1]]`` into ``distinct``."""

    codes: np.ndarray
    distinct: pa.Array
    bounds: np.ndarray


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text",
                limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each slice holds about ``limit`` bytes of text (one text at least)."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False),
                         dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = int(ends[start - 1]) if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + limit, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts (null: none) and the offsets where each begins and ends."""
    filled = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = filled.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[filled.offset:filled.offset + len(filled) + 1]
    if data is None or bounds[-1] == bounds[0]:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(filled) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def pieces(data: np.ndarray, starts: np.ndarray) -> pa.Array:
    """The byte array cut at ``starts`` (the first is 0) as an Arrow binary array."""
    offsets = np.append(starts, len(data)).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def lower_words(texts: pa.Array) -> Words:
    """Words between ASCII blanks (space, tab to carriage return), A-Z lower-cased."""
    data, bounds = flat_bytes(texts)
    keep = ~_BLANK[data]
    first = keep.copy()
    first[1:] &= ~keep[:-1]
    inside = bounds[:-1][bounds[:-1] < bounds[1:]]
    first[inside] = keep[inside]
    where = np.flatnonzero(first)
    starts = (np.cumsum(keep, dtype=np.int32)[where] - 1) if len(where) else where
    encoded = pieces(_LOWER[data[keep]], starts).dictionary_encode()
    return Words(encoded.indices.to_numpy(), encoded.dictionary, np.searchsorted(where, bounds))


def as_list(values: pa.Array) -> list:
    """The values as Python objects, through numpy, which is many times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def hashes(values: pa.Array) -> np.ndarray:
    """A 64-bit hash of each value."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, as_list(values)), dtype=np.uint64, count=len(values))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every input bit moves every output bit."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
