"""Exchange of sorted 64-bit keys between blocks of data.

Work that needs to look up every n-gram or every text window of a corpus has too
many keys for one row each. Here a block of texts sends one row per key range,
with its distinct keys of that range packed into one binary value, and gets one
row back with an answer per key, in the same order.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext


def packed(values: np.ndarray) -> bytes:
    """Compress an array of whole numbers, one byte of all values after the other."""
    width = values.dtype.itemsize
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, width).T.tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def unpacked(data: bytes, dtype: type) -> np.ndarray:
    size = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.decompress(data[8:], size, codec="zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(dtype).itemsize, -1).T).view(dtype).ravel()


def packed_keys(keys: np.ndarray) -> bytes:
    """Compress sorted distinct keys by the steps between them."""
    return packed(np.diff(keys, prepend=np.uint64(0)))


def unpacked_keys(data: bytes) -> np.ndarray:
    return np.cumsum(unpacked(data, np.uint64), dtype=np.uint64)


def key_ranges(keys: np.ndarray, parts: int) -> Iterator[tuple[int, int, int]]:
    """Cut sorted keys into ``parts`` equal ranges of the key space: (part, from, to)."""
    edges = np.array([(p << 64) // parts for p in range(1, parts)], np.uint64)
    cuts = np.r_[0, np.searchsorted(keys, edges), len(keys)]
    return ((p, a, b) for p, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if b > a)


def block_numbers() -> Iterator[int]:
    """Numbers for the blocks that this task writes; no other task of the job gives them."""
    return count(TaskContext.get().partitionId() << 32)
