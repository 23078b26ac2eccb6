"""Exact nearest neighbours among binary codes by multi-index hashing.

A vector's code has one bit for the sign of each dimension, or for its side of each
of a number of random planes. Neighbours are those of the codes, not of the vectors:
signs of few dimensions miss most of the nearest vectors by cosine, and more planes
find more of them at a higher cost. Codes are cut into
segments of 16 bits, and every segment is an index. Two codes at distance d agree
up to d // segments bits in some segment. The search looks up segment values at
growing radius and checks the full distance of what it finds; it stops once the
k-th best distance is one that no code outside the searched radii can beat.

All rows are searched in blocks. Every block answers a block of queries with its
own k best rows, and the best of these are the result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirelens.llm.common import saved, table

SEGMENT = 16
ROWS = 65_536  # codes of one block
QUERIES = 2_048  # queries of one block
NEIGHBOURS = 10
QUERY_EVERY = 50


def codes_of(vectors: pa.Array, bits: int, planes: int = 0) -> np.ndarray:
    """Codes as rows of 16-bit segments: signs of ``bits`` dimensions, or sides of
    ``planes`` random planes. A shorter vector counts as padded with zeros."""
    sizes = np.diff(vectors.offsets.to_numpy())
    flat = vectors.flatten().to_numpy(zero_copy_only=False)
    values = np.zeros((len(sizes), -(-bits // SEGMENT) * SEGMENT), np.float32)
    row = np.repeat(np.arange(len(sizes)), sizes)
    column = np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    values[row, column] = flat
    if not planes:
        return np.packbits(values > 0, axis=1).view(np.uint16)
    normals = np.random.default_rng(0).standard_normal((bits, planes), np.float32)
    codes = np.zeros((len(sizes), -(-planes // SEGMENT) * 2), np.uint8)
    for at in range(0, len(sizes), 1024):
        sides = np.packbits(values[at : at + 1024, :bits] @ normals > 0, axis=1)
        codes[at : at + 1024, : sides.shape[1]] = sides
    return codes.view(np.uint16)


class SegmentIndex:
    """Rows by the value of each segment. ``ids`` must rise: of equal distances the smaller id wins."""

    def __init__(self, codes: np.ndarray, ids: np.ndarray) -> None:
        self.codes, self.ids = codes, ids
        self.order = [np.argsort(c, kind="stable") for c in codes.T]
        self.starts = [np.searchsorted(c[o], np.arange((1 << SEGMENT) + 1)) for c, o in zip(codes.T, self.order)]

    def nearest(self, code: np.ndarray, own: int, k: int) -> list[tuple[int, int]]:
        """The ``k`` nearest rows but ``own``: (distance, id), nearest first."""
        seen = self.ids == own
        found: list[np.ndarray] = []
        distances = np.empty(0, np.int64)
        covered = -1  # every row up to this distance has been found
        for radius in range(SEGMENT + 1):
            for segment, (order, starts) in enumerate(zip(self.order, self.starts)):
                values = code[segment] ^ _MASKS[radius]
                a, n = starts[values], starts[values + np.uint32(1)] - starts[values]
                places = np.repeat(a - np.cumsum(n) + n, n) + np.arange(n.sum())
                new = order[places]
                new = new[~seen[new]]
                seen[new] = True
                found.append(new)
                distances = np.concatenate([distances, np.bitwise_count(self.codes[new] ^ code).sum(axis=1, dtype=np.int64)])
                covered += 1
                if seen.all():
                    return self._best(np.concatenate(found), distances, k)
                if len(distances) >= k and np.partition(distances, k - 1)[k - 1] <= covered:
                    return self._best(np.concatenate(found), distances, k)
        return self._best(np.concatenate(found), distances, k)

    def _best(self, rows: np.ndarray, distances: np.ndarray, k: int) -> list[tuple[int, int]]:
        best = np.lexsort((self.ids[rows], distances))[:k]
        return list(zip(distances[best].tolist(), self.ids[rows[best]].tolist()))


_MASKS = [
    np.array([sum(1 << b for b in c) for c in combinations(range(SEGMENT), r)], np.uint32) for r in range(SEGMENT + 1)
]


def _blocks(rows: DataFrame, bits: int, planes: int, size: int, name: str) -> DataFrame:
    """Stored blocks of ids and codes."""

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("id").to_numpy()
            order = np.argsort(ids, kind="stable")
            codes = codes_of(batch.column("vector"), bits, planes)
            for at in range(0, len(ids), size):
                some = order[at : at + size]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([ids[some].tobytes()]), pa.array([codes[some].tobytes()])], ["ids", "codes"]
                )

    return saved(rows.mapInArrow(packed, "ids binary, codes binary"), name)


def nearest_codes(rows: DataFrame, queries: DataFrame, k: int = NEIGHBOURS, planes: int = 0) -> DataFrame:
    """The ``k`` rows nearest to each query by Hamming distance of their codes.

    Codes are the signs of the dimensions, or have one bit for each of ``planes``
    random planes if that is given. Both tables have ``id`` (long) and ``vector`` (array of numbers). Returns
    query_id, rank (from 1), id and distance; ties go to the smaller id, and a row
    is no neighbour of the query with its own id. Rows without id or vector take
    no part, NULL numbers count as not positive. Rows that repeat an id count
    once each.
    """
    whole = lambda t: t.filter("id is not null and size(vector) > 0").select("id", F.expr("transform(vector, x -> float(coalesce(x, 0)))").alias("vector"))
    rows, queries = whole(rows), whole(queries)
    bits = rows.unionByName(queries).agg(F.max(F.size("vector"))).first()[0] or SEGMENT
    stored = _blocks(rows, bits, planes, ROWS, "code_blocks")
    # Block numbers need only be distinct; each query block goes to every one of them.
    numbered = saved(stored.withColumn("block", F.monotonically_increasing_id()), "numbered_code_blocks")
    numbers = numbered.agg(F.sort_array(F.collect_list("block"))).first()[0]
    asked = _blocks(queries, bits, planes, QUERIES, "query_blocks").select(
        F.col("ids").alias("query_ids"), F.col("codes").alias("query_codes"),
        F.explode(F.array(*map(F.lit, numbers)) if numbers else F.array().cast("array<bigint>")).alias("block"),
    )
    width = -(-(planes or bits) // SEGMENT)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                unpack = lambda c: np.frombuffer(c, np.uint16).reshape(-1, width)
                index = SegmentIndex(unpack(row["codes"]), np.frombuffer(row["ids"], np.int64))
                out = [
                    (int(q), i, d)
                    for q, code in zip(np.frombuffer(row["query_ids"], np.int64), unpack(row["query_codes"]))
                    for d, i in index.nearest(code, q, k)
                ]
                columns = zip(*out) if out else ([], [], [])
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["query_id", "id", "distance"])

    found = asked.join(numbered, "block").select("query_ids", "query_codes", "ids", "codes").mapInArrow(
        search, "query_id long, id long, distance long"
    )
    best = F.row_number().over(Window.partitionBy("query_id").orderBy("distance", "id"))
    return found.withColumn("rank", best).filter(F.col("rank") <= k).select("query_id", "rank", "id", "distance")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Neighbours of every 50th row of ``embeddings`` among all rows."""
    rows = table(spark, data_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return nearest_codes(rows, rows.filter(F.col("id") % QUERY_EVERY == 0))
