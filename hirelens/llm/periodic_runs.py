"""Detection of periodic runs: the same words over and over.

A run is a stretch of words in which words ``period`` apart are equal, at least
``REPEATS`` periods and ``SHORTEST`` words long, and as long as it can be.

At each scale B (8, 16, 32, ...) the texts are cut into blocks of B words. Any run
with a period from B up to 2B holds a whole block together with the block's next
occurrence, one period on. To find such occurrences, the sum of squared differences
between a block and every place of the following window is worked out as a
convolution, by a number-theoretic transform over whole numbers: it is zero exactly
where the block occurs. These distances are the seeds. Neighbouring blocks with the
same distance lie in one run, whose ends are then less than a block away.

Blocks with a word that doesn't recur soon enough can't occur again in the window
and are passed over before the transform; in prose that is nearly every block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHORTEST = 24
REPEATS = 3

BYTES_AT_ONCE = 1 << 21
WORDS_AT_ONCE = 1 << 17
CELLS_AT_ONCE = 1 << 20
_FIRST_SCALE = 8  # blocks of this size fit SHORTEST-word runs of the shortest periods
_PRIME = 15 * 2**27 + 1  # holds transforms of up to 2**27 words
_ROOT = 31


def _roots(half: int, inverse: bool) -> np.ndarray:
    """The powers 0 to half - 1 of a root of unity of order 2 * half."""
    step = pow(_ROOT, (_PRIME - 1) // (2 * half), _PRIME)
    if inverse:
        step = pow(step, -1, _PRIME)
    powers = np.ones(1, np.uint64)
    while len(powers) < half:
        powers = np.concatenate([powers, powers * np.uint64(pow(step, len(powers), _PRIME)) % _PRIME])
    return powers


def transform(x: np.ndarray) -> np.ndarray:
    """The number-theoretic transform of each row, in bit-reversed order."""
    rows, size = x.shape
    half = size // 2
    while half:
        x = x.reshape(rows, -1, 2, half)
        a, b = x[:, :, 0], x[:, :, 1]
        x = np.stack([(a + b) % _PRIME, (a + _PRIME - b) * _roots(half, False) % _PRIME], axis=2)
        half //= 2
    return x.reshape(rows, size)


def inverse_transform(x: np.ndarray) -> np.ndarray:
    """Undo ``transform``."""
    rows, size = x.shape
    half = 1
    while half < size:
        x = x.reshape(rows, -1, 2, half)
        a, b = x[:, :, 0], x[:, :, 1] * _roots(half, True) % _PRIME
        x = np.stack([(a + b) % _PRIME, (a + _PRIME - b) % _PRIME], axis=2)
        half *= 2
    return x.reshape(rows, size) * np.uint64(pow(size, -1, _PRIME)) % _PRIME


def occurrences(blocks: np.ndarray, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each block of B words occurs in its own window of 2B words: the pairs
    (row, place) with no difference, places 0 to B - 1."""
    rows, size = blocks.shape
    turned = np.zeros_like(windows)
    turned[:, :size] = blocks[:, ::-1]
    both = transform(turned) * transform(windows) % _PRIME
    products = inverse_transform(both)[:, size - 1 : 2 * size - 1]
    squares = np.zeros((rows, 2 * size + 1), np.uint64)
    np.cumsum(windows * windows % _PRIME, axis=1, out=squares[:, 1:])
    own = (blocks * blocks % _PRIME).sum(axis=1, keepdims=True)
    there = squares[:, size : 2 * size] - squares[:, :size]
    return np.nonzero((own + there + 2 * (_PRIME - products)) % _PRIME == 0)


def _equal_blocks(codes: np.ndarray, at: np.ndarray, distance: np.ndarray, size: int) -> np.ndarray:
    """Whether the ``size`` words at each place equal those ``distance`` later."""
    out = np.empty(len(at), bool)
    step = max(1, CELLS_AT_ONCE // size)
    for cut in range(0, len(at), step):
        here = at[cut : cut + step, None] + np.arange(size)
        out[cut : cut + step] = (codes[here] == codes[here + distance[cut : cut + step, None]]).all(axis=1)
    return out


def _reach(codes: np.ndarray, at: int, distance: int, step: int) -> int:
    """How many words from ``at`` on equal those ``distance`` later; backwards if ``step`` is -1."""
    total, width = 0, 64
    while True:
        if step > 0:
            width = min(width, len(codes) - distance - at)
            same = codes[at : at + width] == codes[at + distance : at + distance + width]
        else:
            width = min(width, at + 1)
            same = (codes[at + 1 - width : at + 1] == codes[at + 1 - width + distance : at + 1 + distance])[::-1]
        if not width:
            return total
        if not same.all():
            return total + int(same.argmin())
        total, at, width = total + width, at + step * width, 2 * width


def find_runs(codes: np.ndarray, longest: int) -> list[tuple[int, int, int]]:
    """All runs as (start, end, period), by start and period.

    ``codes``: whole numbers from 1 for words, several texts after another, each
    followed by a number that occurs nowhere else. ``longest``: the most words of a text.
    """
    n = len(codes)
    order = np.argsort(codes, kind="stable")
    follows = codes[order][1:] == codes[order][:-1]
    recurs = np.full(n, n, np.int64)  # how far on each word occurs again
    recurs[order[:-1][follows]] = (order[1:] - order[:-1])[follows]
    runs: dict[tuple[int, int], int] = {}
    inside = np.full(n, -1, np.int64)  # a known run that holds the word
    known: list[tuple[int, int, int]] = []
    ends = periods = np.empty(0, np.int64)

    size, far = _FIRST_SCALE, recurs[: n // _FIRST_SCALE * _FIRST_SCALE].reshape(-1, _FIRST_SCALE).max(axis=1)
    while size == _FIRST_SCALE or REPEATS * size <= longest:
        # The first scale also takes the periods below its block size.
        for nearest in [0, size] if size == _FIRST_SCALE else [size]:
            blocks = np.flatnonzero(far < nearest + size) * size
            if known:
                _, ends, periods = np.array(known).T
                # In the midst of a known run a block recurs at multiples of its period alone.
                run = inside[blocks]
                blocks = blocks[(run < 0) | (periods[run] > size) | (blocks + nearest + 2 * size > ends[run])]
            found_at, found_distance = [], []
            step = max(1, CELLS_AT_ONCE // (8 * size))
            for cut in range(0, len(blocks), step):
                at = blocks[cut : cut + step]
                places = at[:, None] + nearest + np.arange(2 * size)
                windows = np.where(places < n, codes[np.minimum(places, n - 1)], 0).astype(np.uint64)
                row, place = occurrences(codes[at[:, None] + np.arange(size)].astype(np.uint64), windows)
                at, distance = at[row], place + nearest
                new = (distance > 0) & (at + distance + size <= n)
                if known:
                    run = inside[at]
                    new &= (run < 0) | (distance % periods[run] != 0) | (at + distance + size > ends[run])
                at, distance = at[new], distance[new]
                true = _equal_blocks(codes, at, distance, size)
                found_at.append(at[true])
                found_distance.append(distance[true])
            if not sum(map(len, found_at)):
                continue
            at, distance = np.concatenate(found_at), np.concatenate(found_distance)
            order = np.lexsort([at, distance])
            at, distance = at[order], distance[order]
            heads = np.ones(len(at), bool)
            heads[1:] = (distance[1:] != distance[:-1]) | (at[1:] != at[:-1] + size)
            tails = np.append(heads[1:], True)
            for a, b, period in zip(at[heads].tolist(), at[tails].tolist(), distance[heads].tolist()):
                start = a - _reach(codes, a - 1, period, -1)
                end = b + size + _reach(codes, b + size, period, 1) + period
                if end - start >= max(SHORTEST, REPEATS * period) and runs.get((start, end), period) >= period:
                    runs[start, end] = period
                    inside[start:end] = len(known)
                    known.append((start, end, period))
        far = far[: len(far) // 2 * 2].reshape(-1, 2).max(axis=1)
        size *= 2
    return sorted((start, end, period) for (start, end), period in runs.items())


def runs_of_texts(texts: list[list[bytes]]) -> Iterator[list[tuple[int, int, int]]]:
    """The runs of each text, given as its words: (start, length, period)."""
    row = 0
    while row < len(texts):
        numbers: dict[bytes, int] = {}
        codes: list[int] = []
        first = [0]
        while row < len(texts) and (len(first) == 1 or len(codes) + len(texts[row]) < WORDS_AT_ONCE):
            codes += [numbers.setdefault(word, len(numbers) + 1) for word in texts[row]]
            codes.append(-len(first))
            first.append(len(codes))
            row += 1
        array = np.array(codes, np.int64)
        array[array < 0] = len(numbers) - array[array < 0]
        longest = int(np.diff(first).max()) - 1
        found = find_runs(array, longest) if longest >= SHORTEST else []
        starts = np.searchsorted(first, [start for start, _, _ in found], "right") - 1
        of_text: dict[int, list[tuple[int, int, int]]] = {}
        for text, (start, end, period) in zip(starts.tolist(), found):
            of_text.setdefault(text, []).append((start - first[text], end - start, period))
        for text in range(len(first) - 1):
            yield sorted(of_text.get(text, []), key=lambda run: (run[0], run[2]))


RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def with_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """Find the runs of every whole text.

    Each row of ``docs`` is kept whole in the struct column ``row``. Beside it
    stand ``runs`` (start, length and period in words, by start and period) and
    ``collapsed``: the text's words joined by one blank, without those that a run
    repeats after its first period. NULL and empty texts have no runs and an empty
    ``collapsed``.
    """
    run = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])
    kind = pa.struct([("runs", pa.list_(run)), ("collapsed", pa.string())])

    def find(column: pa.Array) -> pa.Array:
        if not len(column):
            return pa.array([], kind)
        place = np.cumsum(pc.binary_length(column).to_numpy()) // BYTES_AT_ONCE
        edges = [0, *(np.flatnonzero(np.diff(place)) + 1), len(column)]
        return pa.concat_arrays([find_in(column[a:b]) for a, b in zip(edges, edges[1:])])

    def find_in(column: pa.Array) -> pa.Array:
        texts = [value.encode().split() for value in column.to_pylist()]  # ASCII white space
        runs, collapsed = [], []
        for words, found in zip(texts, runs_of_texts(texts)):
            kept = np.ones(len(words), bool)
            for start, length, period in found:
                kept[start + period : start + length] = False
            runs.append([dict(zip(("start", "length", "period"), each)) for each in found])
            collapsed.append(b" ".join([words[i] for i in np.flatnonzero(kept)] if found else words).decode())
        return pa.StructArray.from_arrays([pa.array(runs, pa.list_(run)), pa.array(collapsed, pa.string())], fields=list(kind))

    found = F.arrow_udf(find, f"struct<runs: {RUNS}, collapsed: string>")
    rows = docs.select(F.struct("*").alias("row"), found(F.coalesce(text, F.lit(""))).alias("out"))
    return rows.select("row", "out.*")


def summary(docs: DataFrame) -> DataFrame:
    """One row per document: how many runs it has, its most often repeated one,
    and digests of all runs and of the collapsed text.

    The run with the greatest length over period comes first; of equal ones that
    with the smallest start, then period. Documents without a run have NULLs there.
    """
    best = pa.struct([(name, pa.int64()) for name in ("start", "length", "period", "exponent_milli")])

    def digest(runs: pa.Array) -> pa.Array:
        tops, digests = [], []
        for found in runs.to_pylist():
            digests.append(hashlib.sha256("".join(f"{r['start']},{r['length']},{r['period']}\n" for r in found).encode()).hexdigest())
            top = max(found, key=lambda r: (Fraction(r["length"], r["period"]), -r["start"], -r["period"]), default=None)
            tops.append(top and {**top, "exponent_milli": 1000 * top["length"] // top["period"]})
        return pa.StructArray.from_arrays([pa.array(tops, best), pa.array(digests)], names=["best", "runs_sha256"])

    digests = F.arrow_udf(digest, "struct<best: struct<start: bigint, length: bigint, period: bigint, exponent_milli: bigint>, runs_sha256: string>")
    rows = with_runs(docs.select("doc_id", "text"))
    return rows.select("row.doc_id", "runs", F.sha2("collapsed", 256).alias("collapsed_sha256"), digests("runs").alias("out")).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "out.best.*", "out.runs_sha256", "collapsed_sha256"
    )
