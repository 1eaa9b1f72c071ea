"""Words of Arrow text columns as NumPy arrays, whole batches at a time.

A word is a run of bytes other than ASCII white space (0x20, 0x09 to 0x0D).
All functions work on the UTF-8 buffer of a slice of rows, so their cost is a
few array passes and does not depend on the number of rows or words.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

#: Rows are taken in slices of about this many bytes of text, which bounds a worker's memory.
SLICE_BYTES = 2 << 20

_PRIME = np.uint64(0x9E3779B97F4A7C15)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every input bit reaches every output bit."""
    out = values.astype(np.uint64, copy=True)
    out ^= out >> np.uint64(30)
    out *= np.uint64(0xBF58476D1CE4E5B9)
    out ^= out >> np.uint64(27)
    out *= np.uint64(0x94D049BB133111EB)
    out ^= out >> np.uint64(31)
    return out


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _PRIME)
_BYTE_VALUES[IS_SPACE] = 0


class TextSlice(NamedTuple):
    """Some consecutive rows of a text column."""

    first_row: int
    data: np.ndarray  # the UTF-8 bytes of all rows
    offsets: np.ndarray  # where each row begins in data, and the end


class Words(NamedTuple):
    """The words of a text slice in order."""

    begins: np.ndarray  # byte position of each word
    ends: np.ndarray
    rows: np.ndarray  # for each row, the number of its first word; then the number of all words


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[TextSlice]:
    """Cut a string column into slices of whole rows; null counts as empty text."""
    texts = pc.fill_null(texts, "")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    width = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    _, offsets, data = texts.buffers()
    if len(texts) == 0:
        return
    offsets = np.frombuffer(offsets, dtype=width)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + slice_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield TextSlice(first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


def find_words(part: TextSlice) -> Words:
    """Locate every word; a row's end also ends its last word."""
    inside = ~IS_SPACE[part.data]
    edge = np.zeros(len(part.data) + 1, dtype=bool)
    edge[part.offsets] = True
    before = np.zeros(len(part.data) + 1, dtype=bool)
    before[1:] = inside
    begins = np.flatnonzero(inside & (~before[:-1] | edge[:-1]))
    after = np.zeros(len(part.data), dtype=bool)
    after[:-1] = inside[1:]
    ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return Words(begins, ends, np.searchsorted(begins, part.offsets))


_powers = np.ones(1, dtype=np.uint64)


def fold(values: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """One order-dependent 64-bit hash for each run of values that starts at ``begins``."""
    global _powers
    if not len(begins):
        return np.zeros(0, dtype=np.uint64)
    values = values[begins[0]:]
    begins = begins - begins[0]
    lengths = np.diff(begins, append=len(values))
    longest = int(lengths.max())
    if longest > len(_powers):
        _powers = np.cumprod(np.full(2 * longest, _PRIME, dtype=np.uint64), dtype=np.uint64)
    place = np.arange(len(values)) - np.repeat(begins, lengths)
    return mix(np.add.reduceat(values * _powers[place], begins))


def hash_words(part: TextSlice, words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes."""
    return fold(_BYTE_VALUES[part.data], words.begins)


def hash_windows(values: np.ndarray, length: int) -> np.ndarray:
    """A hash of every ``length`` consecutive values, built by doubling."""
    if len(values) < length:
        return np.zeros(0, dtype=np.uint64)
    whole, covered, block, size = None, 0, values, 1
    while True:
        if length & size:
            if whole is None:
                whole = block
            else:
                factor = np.uint64(pow(int(_PRIME), size, 1 << 64))
                rest = block[covered:]
                whole = whole[:len(rest)] * factor + rest
            covered += size
        if covered == length:
            return mix(whole[:len(values) - length + 1])
        factor = np.uint64(pow(int(_PRIME), size, 1 << 64))
        block = block[:-size] * factor + block[size:]
        size *= 2


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive values."""
    if len(values) < width:
        return values[:0]
    size = 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[:len(values) - (width - size)], values[width - size:])
