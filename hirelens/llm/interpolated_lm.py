"""Language-model scores by deleted interpolation.

The probability of a token mixes three estimates: its share after the token
before it, its share of all tokens, and one share for every type. How far each
is trusted depends on how often the context was seen: contexts fall into buckets
of doubling frequency with mixture weights of their own. The weights come from
expectation-maximisation over all training tokens, each held out in turn: its own
occurrence is deleted from the counts before they predict it.

The corpus is stored once as blocks of word numbers. Blocks ask for the counts of
their distinct words and word pairs by ranges of the key space, so neither a
frequent word nor the size of the vocabulary gathers in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.llm.byte_words import mixed, text_blocks, words_of
from hirelens.llm.common import in_fold, saved, table
from hirelens.llm.keyed_blocks import block_numbers, key_ranges, packed, packed_keys, unpacked, unpacked_keys
from hirelens.llm.near_copies import whole_groups

HELD_OUT_FOLDS = 10
BLOCK_TOKENS = 1 << 20
PART_KEYS = 4 << 20  # keys that one counting task holds, about
BUCKETS = 20
CELLS = 4  # probabilities are told apart to a quarter of a doubling when weights are learned
END = np.uint64(0x5851F42D4C957F2D)  # the end of a text, and the context of its first word


def _blocks(batches: Iterator[pa.RecordBatch], id_type: pa.DataType) -> Iterator[pa.RecordBatch]:
    """Texts as numbers into their block's sorted list of distinct word hashes."""
    held: list[np.ndarray] = []
    ids: list[pa.Array] = []
    learned: list[np.ndarray] = []
    sizes: list[np.ndarray] = []
    numbers = block_numbers()

    def block() -> pa.RecordBatch:
        words, stream = np.unique(np.concatenate(held), return_inverse=True)
        doc_ids = pa.concat_arrays(ids)
        return pa.RecordBatch.from_arrays(
            [pa.array([next(numbers)]), pa.ListArray.from_arrays([0, len(doc_ids)], doc_ids),
             pa.array([packed(np.concatenate(sizes))]), pa.array([packed(np.concatenate(learned))]),
             pa.array([packed_keys(words)]), pa.array([packed(stream.astype(np.uint32))])],
            ["block", "doc_ids", "sizes", "learned", "words", "stream"],
        )

    for batch in batches:
        train = batch.column("learned").to_numpy(zero_copy_only=False).astype(np.uint8)
        for row, data, offsets in text_blocks(batch.column("text")):
            w, n = words_of(data, offsets), len(offsets) - 1
            held.append(np.insert(w.hashes | np.uint64(1), w.first[1:], END))
            ids.append(batch.column("doc_id").slice(row, n))
            learned.append(train[row : row + n])
            sizes.append(np.diff(w.first) + 1)
            if sum(map(len, held)) >= BLOCK_TOKENS:
                yield block()
                held, ids, learned, sizes = [], [], [], []
    if held:
        yield block()


class Block:
    """A stored block with its distinct keys: words are odd, pairs of neighbours even."""

    def __init__(self, row: dict) -> None:
        self.doc_ids = row["doc_ids"]
        self.sizes = unpacked(row["sizes"], np.int64)
        words, stream = unpacked_keys(row["words"]), unpacked(row["stream"], np.uint32)
        token = words[stream]
        before = np.roll(token, 1)
        starts = np.cumsum(self.sizes) - self.sizes
        before[starts] = END
        self.learned = np.repeat(unpacked(row["learned"], np.uint8), self.sizes).astype(bool)
        pairs, pair = np.unique(mixed(before * np.uint64(3) + token) & ~np.uint64(1), return_inverse=True)
        both = np.concatenate([words, pairs])
        order = np.argsort(both)
        self.keys = both[order]
        place = np.empty(len(both), np.int64)
        place[order] = np.arange(len(both))
        # Of each token: the places of its word, of the word before it and of the pair among the keys.
        self.word, self.pair = place[stream], place[len(words) + pair]
        end = place[np.searchsorted(words, END)]
        self.context = np.roll(self.word, 1)
        self.context[starts] = end
        self.starts = starts


def _counts(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """How often each key of a block occurs in its training texts."""
    for batch in batches:
        for row in batch.to_pylist():
            b = Block(row)
            n = np.bincount(np.concatenate([b.word[b.learned], b.pair[b.learned]]), minlength=len(b.keys))
            ranges = list(key_ranges(b.keys, parts))
            yield pa.RecordBatch.from_arrays(
                [pa.array([p for p, _, _ in ranges], pa.int32()), pa.array([row["block"]] * len(ranges), pa.int64()),
                 pa.array([packed_keys(b.keys[i:j]) for _, i, j in ranges]), pa.array([packed(n[i:j]) for _, i, j in ranges])],
                ["part", "block", "keys", "counts"],
            )


def _totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The corpus-wide count of each key, sent back to every block that has it,
    and for each key range the number of words and of their tokens."""
    for table, offsets in whole_groups(batches, ["part"]):
        for a, b in zip(offsets[:-1], offsets[1:]):
            group = table.slice(a, b - a)
            lists = [unpacked_keys(k.as_py()) for k in group.column("keys")]
            every, at = np.unique(np.concatenate(lists), return_inverse=True)
            counts = np.concatenate([unpacked(c.as_py(), np.int64) for c in group.column("counts")])
            total = np.bincount(at, counts, len(every)).astype(np.int64)
            words = total[every & np.uint64(1) > 0]
            answers = np.split(total[at], np.cumsum([len(k) for k in lists])[:-1])
            yield pa.RecordBatch.from_arrays(
                [group.column("block").combine_chunks(), group.column("part").combine_chunks(), pa.array([packed(t) for t in answers]),
                 *[pa.array([n] + [0] * (b - a - 1), pa.int64()) for n in (np.count_nonzero(words), words.sum())]],
                ["block", "part", "totals", "types", "tokens"],
            )


def _with_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[Block, np.ndarray]]:
    for table, offsets in whole_groups(batches, ["block"]):
        for a, b in zip(offsets[:-1], offsets[1:]):
            rows = table.slice(a, b - a).to_pylist()
            yield Block(rows[0]), np.concatenate([unpacked(r["totals"], np.int64) for r in rows[1:]])


def _bucket(contexts: np.ndarray) -> np.ndarray:
    return np.minimum(np.log2(np.maximum(contexts, 0) + 1).astype(np.int64), BUCKETS - 1)


def _shares(word: np.ndarray, pair: np.ndarray, context: np.ndarray, tokens: int) -> tuple[np.ndarray, np.ndarray]:
    return word / max(tokens, 1), pair / np.maximum(context, 1)


def _held_out(batches: Iterator[pa.RecordBatch], tokens: int) -> Iterator[pa.RecordBatch]:
    """Training tokens by context bucket and by what the other tokens' counts predict for them."""
    for b, total in _with_totals(batches):
        word, pair, context = (total[k[b.learned]] - 1 for k in (b.word, b.pair, b.context))
        cells = [_bucket(context)]
        for share in _shares(word, pair, context, tokens - 1):
            cells.append(np.where(share > 0, np.round(CELLS * np.log2(np.maximum(share, 1e-300))), 1).astype(np.int64) + 1000)
        kinds, n = np.unique(np.ravel_multi_index(cells, (BUCKETS, 1002, 1002)), return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(kinds), pa.array(n)], ["cell", "n"])


def learn_weights(cells: np.ndarray, counts: np.ndarray, types: int, passes: int = 50) -> np.ndarray:
    """Weights (one type, word, pair) for each context bucket. A bucket without
    held-out tokens keeps the first guess."""
    weights = np.tile([0.1, 0.5, 0.4], (BUCKETS, 1))
    if not len(cells):
        return weights
    bucket, *shares = np.unravel_index(cells, (BUCKETS, 1002, 1002))
    p = np.stack([np.full(len(cells), 1 / (types + 1)), *[np.where(s > 1000, 0, 2.0 ** ((s - 1000.0) / CELLS)) for s in shares]], axis=1)
    for _ in range(passes):
        part = weights[bucket] * p
        part *= (counts / part.sum(axis=1))[:, None]
        sums = np.stack([np.bincount(bucket, part[:, k], BUCKETS) for k in range(3)], axis=1) + 1e-3
        seen = np.bincount(bucket, minlength=BUCKETS) > 0
        weights[seen] = (sums / sums.sum(axis=1, keepdims=True))[seen]
    return weights


def _scored(batches: Iterator[pa.RecordBatch], tokens: int, types: int, weights: np.ndarray, id_type: pa.DataType) -> Iterator[pa.RecordBatch]:
    for b, total in _with_totals(batches):
        word, pair, context = total[b.word], total[b.pair], total[b.context]
        p1, p2 = _shares(word, pair, context, tokens)
        w = weights[_bucket(context)]
        model = np.log10(w[:, 0] / (types + 1) + w[:, 1] * p1 + w[:, 2] * p2)
        base = np.log10((word + 0.1) / (tokens + 0.1 * (types + 1)))
        sums = [np.add.reduceat(x, b.starts) for x in ((word > 0).astype(np.int64), base, model)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(b.doc_ids, id_type), pa.array(b.sizes), *map(pa.array, sums)],
            ["doc_id", "n_tokens", "n_known", "base_score", "score"],
        )


def score(docs: DataFrame) -> DataFrame:
    """Score every text with a model of the texts outside fold 0.

    Returns doc_id, held_out, n_tokens (words and one end), n_known (tokens that
    training has), train_tokens, base_score (log10 probability by smoothed word
    shares) and score (log10 probability by the model). A NULL or empty text is
    one end. Rows with NULL id are learned from; repeated rows count each.
    """
    from pyspark.sql.pandas.types import to_arrow_type

    kind = docs.schema["doc_id"].dataType
    id_type, id_name = to_arrow_type(kind), kind.simpleString()

    def quiet(step):  # hashes wrap around by design
        def run(batches):
            with np.errstate(over="ignore"):
                yield from step(batches)

        return run

    texts = docs.select("doc_id", (~in_fold(F.col("doc_id"), HELD_OUT_FOLDS)).alias("learned"), F.coalesce("text", F.lit("")).alias("text"))
    schema = f"block long, doc_ids array<{id_name}>, sizes binary, learned binary, words binary, stream binary"
    blocks = saved(texts.mapInArrow(quiet(lambda b: _blocks(b, id_type)), schema), "word_blocks")
    parts = 16 + blocks.count() * BLOCK_TOKENS // PART_KEYS
    asked = blocks.repartition("block").mapInArrow(quiet(lambda b: _counts(b, parts)), "part int, block long, keys binary, counts binary")
    totals = saved(
        asked.repartition("part")
        .sortWithinPartitions("part")
        .mapInArrow(quiet(_totals), "block long, part int, totals binary, types long, tokens long"),
        "token_totals",
    )
    types, tokens = (n or 0 for n in totals.agg(F.sum("types"), F.sum("tokens")).first())
    both = blocks.withColumn("part", F.lit(-1)).unionByName(totals.drop("types", "tokens"), allowMissingColumns=True)
    both = both.repartition("block").sortWithinPartitions("block", "part")
    # The number of cells is bounded by the buckets and by how finely shares are told apart.
    held_out = both.mapInArrow(quiet(lambda b: _held_out(b, tokens)), "cell long, n long").groupBy("cell").agg(F.sum("n")).collect()
    weights = learn_weights(*np.array([tuple(r) for r in held_out], np.int64).reshape(-1, 2).T, types)
    return both.mapInArrow(
        quiet(lambda b: _scored(b, tokens, types, weights, id_type)),
        f"doc_id {id_name}, n_tokens long, n_known long, base_score double, score double",
    ).select(
        "doc_id",
        in_fold(F.col("doc_id"), HELD_OUT_FOLDS).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all ``documents``."""
    return score(table(spark, data_dir, "documents"))
