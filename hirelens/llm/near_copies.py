"""Near-copy detection by an inverted join on bands of MinHash signatures.

A text is the set of its distinct word shingles. Texts with equal sets become
one node. Every node has a signature of ``COORDINATES`` minimum hashes, and two
nodes of similarity 0.8 agree in about 0.8 of them. Nodes are posted under their
bands, ``ROWS`` neighbouring coordinates each, so only texts that share much of
their shingles meet in a list, however many texts share a common one. Inside a
list the agreeing coordinates are counted; nodes that agree in ``MATCHES`` are
candidates, and their links are confirmed on the full shingle sets.

A pair of similarity 0.8 has no common band with probability 5e-8, and stays
under the threshold with probability 3e-8. Few pairs below 0.5 reach it, so
groups of candidates stay close to the true ones as the number of texts grows.

Lists and groups never turn into all of their pairs: a search from node to node
looks only at nodes it has not reached yet and returns one link for each new
node. A list of more than ``GROUP`` nodes is cut into pieces, and every two
pieces meet in a task of their own, so no link is lost to the cut.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.llm.byte_words import mixed, text_blocks, words_of
from hirelens.llm.common import apart, HashFilter, saved, table
from hirelens.llm.components import components

COORDINATES = 128
ROWS = 4
MATCHES = 76
GROUP = 20_000  # nodes of one list that a single task compares
GROUP_SHINGLES = 20_000_000  # shingles of candidate texts that a single task holds

SIGNED_AT_ONCE = 1 << 16  # shingles, about

_KEYS = mixed(np.arange(1, 2 * COORDINATES + 1, dtype=np.uint64) * np.uint64(0xD1B54A32D192ED03)).astype(np.uint32)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a text with fewer than
    ``size`` words is one shingle, one without words is empty."""
    for _, data, offsets in text_blocks(texts):
        words = words_of(data, offsets)
        h, first = words.hashes, words.first
        rolled = h.copy()
        for k in range(1, size):
            rolled = mixed(rolled[: len(h) - k] * np.uint64(3) + h[k:]) if len(h) > k else rolled[:0]
        for a, b in zip(first[:-1], first[1:]):
            if b - a >= size:
                yield np.unique(rolled[a : b - size + 1])
            elif b > a:
                whole = np.uint64(b - a)
                for x in h[a:b]:
                    whole = mixed(np.array([whole * np.uint64(5) + x], np.uint64))[0]
                yield np.array([whole], np.uint64)
            else:
                yield np.empty(0, np.uint64)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row per set, none of them empty: its smallest hash under each of the
    coordinates' hash functions, in 32 bits."""
    shingles = np.concatenate(sets).astype(np.uint32)
    starts = np.cumsum([0] + [len(s) for s in sets[:-1]])
    least = [np.minimum.reduceat((shingles ^ a) * (b | np.uint32(1)), starts) for a, b in zip(_KEYS[::2], _KEYS[1::2])]
    return np.stack(least, axis=1)


def bands(signed: np.ndarray) -> np.ndarray:
    """A 32-bit hash of every ``ROWS`` neighbouring coordinates of each signature."""
    rows = signed.reshape(len(signed), COORDINATES // ROWS, ROWS).astype(np.uint64)
    out = rows[:, :, 0]
    for k in range(1, ROWS):
        out = mixed(out * np.uint64(3) + rows[:, :, k])
    return out.astype(np.uint32).view(np.int32)


def _signed(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Of each text its node, its bands, and the last byte of every coordinate as its signature."""
    for batch in batches:
        counts, nodes, shorts, posts = [], [], [], []
        held: list[np.ndarray] = []
        size_held = 0

        def sign() -> None:
            full = [s for s in held if len(s)]
            signed = signatures(full) if full else np.empty((0, COORDINATES), np.uint32)
            rows = zip(signed.astype(np.uint8), bands(signed))
            for s in held:
                short, post = next(rows) if len(s) else (None, None)
                shorts.append(None if short is None else short.tobytes())
                posts.append(post)
            held.clear()

        with np.errstate(over="ignore"):
            for s in shingle_sets(batch.column("text"), size):
                counts.append(len(s))
                nodes.append(int(mixed(s * np.uint64(7)).sum().astype(np.int64)) if len(s) else None)
                held.append(s)
                size_held += len(s)
                if size_held >= SIGNED_AT_ONCE:
                    sign()
                    size_held = 0
            sign()
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text_hash"), pa.array(counts, pa.int64()),
             pa.array(nodes, pa.int64()), pa.array(shorts, pa.binary()), pa.array(posts, pa.list_(pa.int32()))],
            ["doc_id", "text_hash", "n_shingles", "node", "signature", "bands"],
        )


def reached(n: int, near: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, int]]:
    """Search a graph of ``n`` nodes: yields (first node of the component, node)
    for each other node. ``near(x, rest)`` tells which of ``rest`` link with x."""
    rest = np.arange(n)
    while len(rest):
        root, rest = rest[0], rest[1:]
        queue = [root]
        while queue and len(rest):
            hit = near(queue.pop(), rest)
            found, rest = rest[hit], rest[~hit]
            queue.extend(found)
            yield from ((root, x) for x in found)


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """From rows sorted by ``keys``, tables that end where a group ends, with the
    offsets of their groups. Only the group that a batch cuts waits for the next."""
    held: list[pa.RecordBatch] = []

    def cut(table: pa.Table, last: bool) -> tuple[pa.Table, np.ndarray, pa.Table]:
        columns = [table.column(k).to_numpy() for k in keys]
        new = np.flatnonzero(np.any([c[1:] != c[:-1] for c in columns], axis=0)) + 1
        end = len(table) if last else (new[-1] if len(new) else 0)
        return table.slice(0, end), np.r_[0, new[new < end], end], table.slice(end)

    for batch in batches:
        held.append(batch)
        same = held[0].slice(0, 1).select(keys).equals(batch.slice(len(batch) - 1).select(keys)) if len(batch) else True
        if not same:
            done, offsets, rest = cut(pa.Table.from_batches(held), False)
            held = rest.combine_chunks().to_batches()
            yield done, offsets
    if sum(map(len, held)):
        yield cut(pa.Table.from_batches(held), True)[:2]


def _linked(nodes: np.ndarray, pairs: list[tuple[int, int]]) -> pa.RecordBatch:
    found = np.array(pairs, np.int64).reshape(-1, 2)
    return pa.RecordBatch.from_arrays([pa.array(nodes[found[:, 0]]), pa.array(nodes[found[:, 1]])], ["a", "b"])


def _signatures_of(table: pa.Table) -> np.ndarray:
    """Column ``signature`` with one row of bytes per node."""
    joined = b"".join(table.column("signature").to_pylist())
    return np.frombuffer(joined, np.uint8).reshape(-1, COORDINATES)


def _alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Candidates of each list: nodes that agree in ``MATCHES`` coordinates."""
    for table, offsets in whole_groups(batches, ["band", "value", "part"]):
        s = _signatures_of(table)
        pairs = []
        twos = offsets[:-1][np.diff(offsets) == 2]
        hit = twos[(s[twos] == s[twos + 1]).sum(axis=1) >= MATCHES]
        pairs.extend(zip(hit, hit + 1))
        for a, b in zip(offsets[:-1], offsets[1:]):
            if b - a > 2:
                own = s[a:b]
                near = lambda x, rest: (own[rest] == own[x]).sum(axis=1) >= MATCHES
                pairs.extend((a + x, a + y) for x, y in reached(b - a, near))
        yield _linked(table.column("node").to_numpy(), pairs)


def _similar(ids: np.ndarray, sizes: np.ndarray, signatures: np.ndarray, percent: int) -> Iterator[tuple[int, int]]:
    """Links between sets, checked in full where the signatures agree enough.
    ``ids``: the sets' elements, one set after another, numbered from 0."""
    starts = np.cumsum(sizes) - sizes
    marked = np.zeros(ids.max(initial=0) + 1, bool)

    def near(x: int, rest: np.ndarray) -> np.ndarray:
        out = (signatures[rest] == signatures[x]).sum(axis=1) >= MATCHES
        own = ids[starts[x] : starts[x] + sizes[x]]
        marked[own] = True
        for k in np.flatnonzero(out):
            r = rest[k]
            common = np.count_nonzero(marked[ids[starts[r] : starts[r] + sizes[r]]])
            out[k] = 100 * common >= percent * (sizes[x] + sizes[r] - common)
        marked[own] = False
        return out

    return reached(len(sizes), near)


def _confirmed(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """Links of each group of candidates, checked on their full sets."""
    for table, offsets in whole_groups(batches, ["root", "part"]):
        sets = table.column("shingles").combine_chunks()
        at, elements = sets.offsets.to_numpy(), sets.flatten().to_numpy()
        at = at - at[0]
        signed, pairs = _signatures_of(table), []
        for a, b in zip(offsets[:-1], offsets[1:]):
            if b - a > 1:
                _, ids = np.unique(elements[at[a] : at[b]], return_inverse=True)
                pairs.extend((a + x, a + y) for x, y in _similar(ids, np.diff(at[a : b + 1]), signed[a:b], percent))
        yield _linked(table.column("node").to_numpy(), pairs)


def _dealt(rows: DataFrame, size: Column, most: int, *group: str) -> DataFrame:
    """Deal groups over ``most`` in ``size`` to several tasks, by column ``part``.
    Such a group is cut by a hash of ``node`` into pieces of half that size, and
    every two pieces meet in one task, so that no two nodes miss each other."""
    pieces = F.when(size > most, F.ceil(2 * size / most)).otherwise(F.lit(1)).cast("long")
    own = F.pmod(F.xxhash64("node", *group), pieces)
    others = F.filter(F.sequence(F.lit(0).cast("long"), pieces - 1), lambda other: other != own)
    meetings = F.transform(others, lambda other: F.least(own, other) * pieces + F.greatest(own, other))
    return rows.withColumn("part", F.explode(F.when(pieces > 1, meetings).otherwise(F.array(own))))


def _grouped(rows: DataFrame, *keys: str) -> DataFrame:
    """The rows of each group next to each other in one partition."""
    return rows.repartition(*keys).sortWithinPartitions(*keys)


def candidate_groups(nodes: DataFrame) -> DataFrame:
    """(``node``, ``root``) of the nodes that have a candidate partner; all
    partners of a node share its root. ``nodes`` has node, signature and bands."""
    posts = nodes.select("node", F.posexplode("bands").alias("band", "value"))
    lengths = posts.groupBy("band", "value").agg(F.count("*").alias("members")).filter("members > 1")
    posted = posts.join(lengths, ["band", "value"]).join(nodes.select("node", "signature"), "node")
    links = _grouped(_dealt(posted, F.col("members"), GROUP, "band", "value"), "band", "value", "part").mapInArrow(
        _alike, "a long, b long"
    )
    return components(saved(links.distinct(), "candidate_links"))


def near_copies(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Find the group of near copies that each document belongs to.

    Two documents are linked when their sets of ``shingle_words``-word shingles
    (A-Z lower-cased) have a Jaccard similarity of at least ``percent`` / 100.
    Returns one row per input row: doc_id, text_hash, n_shingles, component_id
    (smallest doc_id that links reach) and kept (doc_id = component_id).

    A NULL, empty or blank text has no shingles and no links. A row with NULL
    doc_id takes part in links and is kept only if its group has no other id.
    Repeated ids and repeated rows are linked by their texts like any others.
    """
    return _grouped_rows(docs, shingle_words, percent).drop("first")


def signed_texts(docs: DataFrame, shingle_words: int) -> DataFrame:
    """doc_id, text_hash, n_shingles, node, signature and bands of each row; the last three are NULL without words."""
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.xxhash64("text").alias("text_hash")).mapInArrow(
        lambda batches: _signed(batches, shingle_words),
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text_hash long, n_shingles long, "
        "node long, signature binary, bands array<int>",
    )


def _grouped_rows(docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """The rows of ``near_copies`` with column ``first``: whether id and text are
    those that stand for the group. One text does so, also where ids repeat or are NULL."""
    signed = saved(signed_texts(docs, shingle_words), "signatures")
    nodes = saved(
        signed.filter("node is not null")
        .groupBy("node")
        .agg(
            F.min("doc_id").alias("least"),
            F.min(F.struct("doc_id", "text_hash")).alias("shown"),
            F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")).alias("front"),
            F.first("signature").alias("signature"),
            F.first("bands").alias("bands"),
            F.first("n_shingles").alias("n_shingles"),
        ),
        "distinct_texts",
    )
    shown = saved(
        candidate_groups(nodes).join(nodes, "node").select("node", "root", "n_shingles", "signature", "shown.*"), "candidates"
    )
    sizes = shown.groupBy("root").agg(F.count("*").alias("members"), F.sum("n_shingles").alias("total"))
    candidates, _ = HashFilter(shown.select("text_hash")).split(docs, F.xxhash64("text"))
    texts = shown.join(
        candidates.select(F.col("doc_id").alias("d"), F.xxhash64("text").alias("h"), "text"),
        F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("text_hash") == F.col("h")),
    ).select("node", "root", "signature", "text")

    def with_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            with np.errstate(over="ignore"):
                sets = [s.view(np.int64) for s in shingle_sets(batch.column("text"), shingle_words)]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in ("node", "root", "signature")], pa.array(sets, pa.list_(pa.int64()))],
                ["node", "root", "signature", "shingles"],
            )

    sets = texts.mapInArrow(with_sets, "node long, root long, signature binary, shingles array<bigint>").join(sizes, "root")
    links = _grouped(_dealt(sets, F.col("total"), GROUP_SHINGLES, "root"), "root", "part").mapInArrow(
        lambda batches: _confirmed(batches, percent), "a long, b long"
    )
    linked = components(saved(links.distinct(), "confirmed_links"))
    # Of every linked node, the smallest doc_id in its component.
    least = (
        linked.join(nodes.select("node", "least", "front"), "node")
        .groupBy("root")
        .agg(F.min("least").alias("component_id"), F.min("front").alias("group_front"))
    )
    named = nodes.select("node", "least", "front").join(linked, "node", "left").join(least, "root", "left")
    named = named.select(
        "node", F.coalesce("component_id", "least").alias("component_id"), F.coalesce("group_front", "front").alias("front")
    )
    return (
        signed.drop("signature", "bands")
        .join(named, "node", "left")
        .select(
            "doc_id",
            "text_hash",
            "n_shingles",
            F.coalesce("component_id", "doc_id").alias("component_id"),
            F.col("doc_id").eqNullSafe(F.coalesce("component_id", "doc_id")).alias("kept"),
            # A text without shingles stands for itself.
            (
                F.col("front").isNull()
                | (F.col("doc_id").eqNullSafe(F.col("front.doc_id")) & (F.col("text_hash") == F.col("front.text_hash")))
            ).alias("first"),
        )
    )


def keep_first(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """One document of every group of near copies, with all its columns."""
    return apart(docs, lambda rows: _first_copies(rows, shingle_words, percent))


def _first_copies(docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    groups = (
        _grouped_rows(docs, shingle_words, percent)
        .groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_text"))
        .agg(F.first("first").alias("kept"), F.count("*").alias("n"))
    )
    groups = saved(groups, "groups")
    # Texts of which every row stays are not shuffled.
    some, sure = HashFilter(groups.filter("n > 1 or not kept").select("_text")).split(docs, F.xxhash64("text"))
    some = some.withColumn("_hash", F.xxhash64("text"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_hash") == F.col("_text"))
    first = some.join(groups.filter("kept"), same, "left_semi").dropDuplicates(["doc_id", "_hash"])
    return first.select(*docs.columns).unionByName(sure)


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near copies among all ``documents``, on shingles of two words."""
    return near_copies(table(spark, data_dir, "documents"), shingle_words=2).drop("text_hash")
