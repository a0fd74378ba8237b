"""Words of whole texts as numpy arrays: positions and 64-bit hashes, without a Python loop over words.

A word is a run of bytes other than blank, tab, line feed, vertical tab, form
feed and carriage return.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.types import StructType

#: Text bytes handled at once; bounds the arrays below at about 200 MB.
SLICE = 4 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_VALUES = np.random.default_rng(20).integers(0, 1 << 64, 256, np.uint64)


def return_memory() -> None:
    """Give freed memory back to the system.

    Workers stay alive between tasks and share an executor's memory with the JVM;
    by themselves Arrow and the C library keep what a large batch has needed.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # not in every C library
    if trim:
        trim(0)


def by_size(
    batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE
) -> Iterator[pa.RecordBatch]:
    """Slices of the batches whose ``column`` holds about ``limit`` bytes, one row at least.

    Memory that is free again goes back to the system after each batch.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        group = np.cumsum(sizes, dtype=np.int64) // limit
        starts = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(sizes)] if len(sizes) else [0]
        for a, b in zip(starts, starts[1:]):
            yield batch.slice(a, b - a)
        return_memory()


def plain_strings(texts: pa.Array) -> pa.Array:
    """The texts with null as empty, in buffers of their own.

    ``ascii_lower`` returns wrong offsets for a slice that begins within its buffer.
    """
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    return texts.take(pa.array(np.arange(len(texts))))


def extended(schema: StructType, columns: str) -> StructType:
    """A schema with more columns, given as in DDL."""
    return StructType([*schema.fields, *StructType.fromDDL(columns).fields])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All positions of the ranges, one range after another."""
    sizes = ends - starts
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


@dataclass
class Words:
    """The words of several texts, one after another.

    ``data`` holds the texts' bytes with a line end after each; text ``i`` has
    the words ``offsets[i]`` to ``offsets[i + 1]``, word ``j`` the bytes
    ``starts[j]`` to ``ends[j]``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    hashes: np.ndarray


def words_of(texts: pa.Array, lower: bool = False) -> Words:
    """Split and hash the words; null has none, ``lower`` folds A-Z first."""
    texts = plain_strings(texts)
    if lower:
        texts = pc.ascii_lower(texts)
    none, line_end = (pa.scalar(x, pa.large_string()) for x in ("", "\n"))
    lined = pc.binary_join_element_wise(texts, none, line_end)
    if not len(lined):
        empty = np.zeros(0, np.int64)
        return Words(np.zeros(0, np.uint8), empty, empty, np.zeros(1, np.int64), empty.view(np.uint64))
    bounds = np.frombuffer(lined.buffers()[1], np.int64)[lined.offset : lined.offset + len(lined) + 1]
    data = np.frombuffer(lined.buffers()[2], np.uint8)[bounds[0] : bounds[-1]]
    bounds = bounds - bounds[0]
    space = np.concatenate([[True], (data == 32) | ((data >= 9) & (data <= 13))])
    edges = np.flatnonzero(space[1:] != space[:-1])
    starts, ends = edges[0::2], edges[1::2]
    hashes = np.empty(len(starts), np.uint64)
    # Prefix sums of value * base^position; a word is a difference, shifted back to position 0.
    step = 1 << 20
    word = 0
    while word < len(starts):
        low = starts[word]
        last = max(word + 1, int(np.searchsorted(ends, low + step, "right")))
        part = data[low : ends[last - 1]]
        powers = np.full(len(part), _BASE)
        powers[:1] = 1
        powers = np.cumprod(powers, dtype=np.uint64)
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_VALUES[part] * powers, dtype=np.uint64)])
        back = np.full(len(part), _INVERSE)
        back[:1] = 1
        back = np.cumprod(back, dtype=np.uint64)
        a, b = starts[word:last] - low, ends[word:last] - low
        hashes[word:last] = (sums[b] - sums[a]) * back[a] + (b - a).astype(np.uint64)
        word = last
    return Words(data, starts, ends, np.searchsorted(starts, bounds), mix(hashes))


def runs(hashes: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash of the ``size`` words from each word on, and whether they all lie in the word's text."""
    n = len(hashes)
    total = np.zeros(n, np.uint64)
    factor = np.uint64(0xA24BAED4963EE407)
    for j in range(min(size, n) - 1, -1, -1):
        total[: n - j] = total[: n - j] * factor + hashes[j:]
        total[n - j :] = 0
    ends = np.repeat(offsets[1:], np.diff(offsets))
    return mix(total), np.arange(n) + size <= ends
