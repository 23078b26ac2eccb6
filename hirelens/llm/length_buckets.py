"""Packing of documents into training batches by optimal length buckets.

Lengths are UTF-8 bytes, the tokens of a byte-level model. A document longer than
``LONGEST`` is cut into pieces of that length. All sequences of a bucket are
padded to its upper boundary. Dynamic programming over the corpus-wide histogram
of lengths chooses the boundaries that waste the least padding, and every bucket
is then cut into batches of at most ``BATCH_TOKENS`` padded tokens.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.llm.common import let, numbered, table

LONGEST = 8192
STEP = 8  # boundaries are multiples of this
BUCKETS = 16
BATCH_TOKENS = 262_144
ROWS_PER_TASK = 20_000  # pieces that are sorted together, at most 160 MB of text


def boundaries(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """Upper boundaries of at most ``buckets`` buckets with the least padding in
    all. ``lengths`` are the distinct lengths in rising order; each sequence is
    padded to the boundary above it. Needs no bucket for no lengths."""
    n = len(lengths)
    if not n:
        return []
    many = np.concatenate([[0], np.cumsum(counts)]).astype(float)
    # Padded tokens when one bucket ends at length j and holds lengths i to j: lengths[j] * (many[j + 1] - many[i]).
    best = np.full(n + 1, np.inf)
    best[0] = 0
    choices = []
    for _ in range(min(buckets, n)):
        costs = [best[: j + 1] + lengths[j] * (many[j + 1] - many[: j + 1]) for j in range(n)]
        choice = np.array([0] + [int(c.argmin()) for c in costs])
        best = np.array([0.0] + [c.min() for c in costs])
        choices.append(choice)
    ends, j = [], n
    for choice in reversed(choices):
        if j:
            ends.append(int(lengths[j - 1]))
            j = choice[j]
    return ends[::-1]


def pack(docs: DataFrame, longest: int = LONGEST, buckets: int = BUCKETS, batch_tokens: int = BATCH_TOKENS) -> DataFrame:
    """Place every piece of every document in a batch.

    Returns one row per piece: doc_id, piece (from 0), start and n_tokens (the
    piece's bytes in the text), bucket (its padded length), batch (from 0 in each
    bucket), slot (from 0 in each batch) and tokens (the bytes themselves, binary
    because a cut can split a character). A NULL or empty text is one piece
    without tokens, in the smallest bucket. Repeated rows are packed each; which
    of them comes first is open.
    """
    last = lambda data: F.greatest(F.ceil(F.octet_length(data) / longest) - 1, F.lit(0)).cast("int")
    cut = let(
        F.coalesce("text", F.lit("")).cast("binary"),
        lambda data: F.transform(
            F.sequence(F.lit(0), last(data)), lambda i: F.substring(data, i * longest + 1, F.lit(longest))
        ),
    )
    pieces = docs.select("doc_id", F.posexplode(cut).alias("piece", "tokens")).withColumn("size", F.octet_length("tokens"))
    padded = F.greatest(F.ceil(F.col("size") / STEP) * STEP, F.lit(STEP)).cast("int")
    # At most longest / STEP rows.
    histogram = sorted(tuple(r) for r in pieces.groupBy(padded.alias("length")).agg(F.count("*").alias("n")).collect())
    ends = boundaries(np.array([h[0] for h in histogram]), np.array([h[1] for h in histogram]), buckets)
    bucket = F.element_at(F.filter(F.array(*map(F.lit, ends or [STEP])), lambda end: end >= padded), 1)
    # The bytes are dealt once, in slices by id and content, and numbered where they land.
    placed = numbered(pieces.withColumn("bucket", bucket), ["bucket"], ["doc_id", "piece", "tokens"], "place", ROWS_PER_TASK)
    room = F.greatest(F.lit(1), F.floor(F.lit(batch_tokens) / F.col("bucket")))
    return placed.select(
        "doc_id",
        "piece",
        (F.col("piece").cast("long") * longest).alias("start"),
        F.col("size").cast("long").alias("n_tokens"),
        "bucket",
        F.floor(F.col("place") / room).alias("batch"),
        (F.col("place") % room).cast("int").alias("slot"),
        "tokens",
    )


def document_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all ``documents`` and list where their pieces lie, without the bytes."""
    return pack(table(spark, data_dir, "documents")).drop("tokens")
