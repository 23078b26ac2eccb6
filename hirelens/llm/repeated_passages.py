"""Removal of byte passages that occur more than once in a corpus.

A byte goes when a string of ``LENGTH`` bytes that covers it also starts anywhere
else, in the same text or in another. The work goes in four steps:

1. Of every ``LENGTH``-byte window the smallest hash of a ``PIECE``-byte string is
   its anchor. Equal windows have equal anchors, so only windows whose anchor
   occurs at two places can repeat. The repeated anchors make a filter of fixed
   size, the one thing that is broadcast. A fuller filter lets more text through
   to the next steps but never loses a repeat.
2. The passages that pass are cut where their text says so, sorted by a hash of
   their smallest anchor, so that copies of a passage lie side by side, and gathered
   into shards. Each shard sorts its suffixes by
   refining groups of equal prefixes of doubled length, and takes the common
   prefixes of neighbours: suffixes that share ``LENGTH`` bytes are repeats.
3. Only windows whose anchor lies in more than one shard can repeat across shards.
   Each shard sends one fingerprint for each of them that is distinct, and binary
   search in the merged lists tells which others have it.
4. The repeated windows of each text are joined into spans and cut out.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.llm.byte_words import POWERS, mixed, text_blocks
from hirelens.llm.common import apart, HashFilter, let, saved, table
from hirelens.llm.keyed_blocks import block_numbers, key_ranges, packed, packed_keys, unpacked, unpacked_keys
from hirelens.llm.near_copies import whole_groups

LENGTH = 200
PIECE = 64
SHARD = 1 << 20  # bytes of passages that one suffix array covers
TASK = 8 << 20  # bytes of passages that one task sorts, about
BLOCK = 1 << 18  # bytes of texts hashed at once; their hashes and anchors take 80 times as much memory
PASSAGE = 1 << 16  # most windows in one passage; a longer one goes on in the next
PART = 4 << 20  # fingerprints that one merging task holds, about

_SPREAD = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def window_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every string of ``size`` bytes."""
    n = len(data)
    up, down = POWERS.to(n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_SPREAD[data] * up[:n], out=sums[1:])
    return mixed((sums[size:] - sums[:-size]) * down[: n - size + 1])


def sliding(best: np.ufunc, x: np.ndarray, width: int) -> np.ndarray:
    """The smallest or largest of every ``width`` neighbours, in time that does not depend on ``width``."""
    n = len(x)
    rows = np.zeros(-(-n // width) * width, x.dtype)
    rows[:n] = x
    rows = rows.reshape(-1, width)
    ahead = best.accumulate(rows, axis=1).ravel()
    if n % width:  # the filling takes no part
        rows[-1, n % width :] = rows[-1, n % width - 1]
    back = best.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return best(back[: n - width + 1], ahead[width - 1 : n])


def whole_windows(n: int, offsets: np.ndarray) -> np.ndarray:
    """True at each start of a window that lies inside one text."""
    inside = np.zeros(n - LENGTH + 1, bool)
    for a, b in zip(offsets[:-1], offsets[1:]):
        if b - a >= LENGTH:
            inside[a : b - LENGTH + 1] = True
    return inside


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all pieces, the anchor of every window, and which windows are whole."""
    pieces = window_hashes(data, PIECE)
    return pieces, sliding(np.minimum, pieces, LENGTH - PIECE + 1), whole_windows(len(data), offsets)


def anchor_places(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The hash at every place that is the anchor of a window."""
    pieces, least, whole = anchors(data, offsets)
    width = LENGTH - PIECE + 1
    around = np.pad(np.where(whole, least, np.uint64(0)), width - 1)
    # Where one of the windows over a piece has the piece's own hash as its smallest.
    return pieces[sliding(np.maximum, around, width) == pieces]


def suffix_array(data: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Suffixes in the order of their first ``depth`` bytes at least, the group of
    each suffix (equal for suffixes that share those bytes), and the eight bytes
    from every place as one number. Bytes past the end are zero."""
    n = len(data)
    ends = np.concatenate([data, np.zeros(depth + 8, np.uint8)]).astype(np.uint64)
    eight = ends[: n + depth].copy()
    for k in range(1, 8):
        eight <<= np.uint64(8)
        eight |= ends[k : n + depth + k]
    order = np.argsort(eight[:n]).astype(np.int32)  # a shard's places fit 32 bits
    slots = np.arange(n, dtype=np.int32)
    keys = eight[order]
    group = np.zeros(n + 1, np.int32)  # of each suffix: the first slot of those that tie with it, from 1
    done = 8
    while True:
        new = np.r_[True, keys[1:] != keys[:-1]]
        group[order[slots]] = slots[new][np.cumsum(new) - 1] + 1
        tied = ~new
        tied[:-1] |= ~new[1:]
        slots = slots[tied]
        if done >= depth or not len(slots):
            return order, group[:n], eight
        own = order[slots]
        keys = (group[own].astype(np.uint64) << np.uint64(32)) | group[np.minimum(own + done, n)].astype(np.uint64)
        by = np.argsort(keys)
        order[slots], keys = own[by], keys[by]
        done *= 2


def common_prefixes(order: np.ndarray, group: np.ndarray, eight: np.ndarray, depth: int) -> np.ndarray:
    """How many bytes, up to ``depth``, each suffix in ``order`` shares with the one before it.

    A suffix shares at least one byte less than the suffix that starts a byte
    earlier in the text. Places at wide steps are compared first and the places
    between them start from what those imply. Suffixes of one group are not in
    order among themselves; they share ``depth`` bytes and imply nothing.
    """
    n = len(order)
    before = np.full(n, -1, np.int32)
    before[order[1:]] = order[:-1]
    tied = (group == group[before]) & (before >= 0)
    shared = np.zeros(n, np.int32)
    step = 64
    places = np.arange(0, n, step, dtype=np.int32)
    while True:
        places = places[(before[places] >= 0) & ~tied[places]]
        active = places
        while len(active):
            x = eight[active + shared[active]] ^ eight[before[active] + shared[active]]
            same = sum((x < np.uint64(1 << (8 * k))).astype(np.int32) for k in range(8))
            shared[active] += same
            active = active[(same == 8) & (shared[active] < depth)]
        if step == 1:
            return np.where(tied, depth, np.minimum(shared, depth))[order]
        step //= 2
        places = np.arange(step, n, 2 * step, dtype=np.int32)
        shared[places] = np.maximum(shared[places - step] - step, 0)


def _anchored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    with np.errstate(over="ignore"):
        for batch in batches:
            for _, data, offsets in text_blocks(batch.column("text"), BLOCK):
                if len(data) >= LENGTH:
                    yield pa.RecordBatch.from_arrays([pa.array(anchor_places(data, offsets).view(np.int64))], ["anchor"])


def repeated_anchors(docs: DataFrame) -> DataFrame:
    """Every anchor that occurs at two places or more."""
    found = docs.select("text").mapInArrow(_anchored, "anchor long")
    return found.groupBy("anchor").agg(F.count("*").alias("n")).filter("n > 1").select("anchor")


_PLACES = "array<struct<doc_id:{id},text_hash:bigint,start:bigint,size:bigint>>"


def _passages(batches: Iterator[pa.RecordBatch], repeated: HashFilter, id_type: pa.DataType) -> Iterator[pa.RecordBatch]:
    """The passages whose windows pass the filter, with a number that copies of a passage share.

    A passage ends where no window passes, and before one anchor in 64, which is
    the same place in every copy. Its last window's bytes may lie in the next one too."""
    for batch in batches:
        ids, hashes = batch.column("doc_id").to_pylist(), batch.column("text_hash").to_pylist()
        for row, data, offsets in text_blocks(batch.column("text"), BLOCK):
            if len(data) < LENGTH:
                continue
            _, least, whole = anchors(data, offsets)
            hit = np.flatnonzero(whole & repeated.has(least))
            if not len(hit):
                continue
            text = np.searchsorted(offsets, hit, "right") - 1
            anchor = least[hit]
            new = (np.diff(hit) > LENGTH) | (np.diff(text) > 0) | (np.diff((hit - offsets[text]) // PASSAGE) > 0)
            new |= (anchor[1:] != anchor[:-1]) & (anchor[1:] % np.uint64(64) == 0)
            first = np.flatnonzero(np.r_[True, new])
            start, stop = hit[first], hit[np.r_[first[1:], len(hit)] - 1] + LENGTH
            docs = text[first]
            yield pa.RecordBatch.from_arrays(
                [pa.array(mixed(np.minimum.reduceat(anchor, first)).view(np.int64)),
                 pa.array([ids[row + d] for d in docs], id_type), pa.array([hashes[row + d] for d in docs], pa.int64()),
                 pa.array(start - offsets[docs], pa.int64()),
                 pa.array([data[a:b].tobytes() for a, b in zip(start, stop)], pa.binary())],
                ["near", "doc_id", "text_hash", "start", "data"],
            )


def _shards(batches: Iterator[pa.RecordBatch], places: pa.DataType, most: int) -> Iterator[pa.RecordBatch]:
    """Gather passages into shards of about ``most`` bytes. ``twice`` tells, by the shard's suffix array,
    which of its windows occur there more than once."""
    held: list[dict] = []
    size, numbers = 0, block_numbers()

    def shard() -> pa.RecordBatch:
        data = np.frombuffer(b"".join(h["data"] for h in held), np.uint8)
        offsets = np.cumsum([0] + [len(h["data"]) for h in held])
        _, least, whole = anchors(data, offsets)
        order, group, eight = suffix_array(data, LENGTH)
        kind = np.empty(len(data), np.int32)
        kind[order] = np.cumsum(common_prefixes(order, group, eight, LENGTH) < LENGTH)
        kind = kind[: len(whole)][whole]
        spots = [{"doc_id": h["doc_id"], "text_hash": h["text_hash"], "start": h["start"], "size": len(h["data"])} for h in held]
        return pa.RecordBatch.from_arrays(
            [pa.array([next(numbers)]), pa.array([packed(data)], pa.binary()), pa.array([spots], places),
             pa.array([packed(np.packbits(np.bincount(kind)[kind] > 1))], pa.binary()),
             pa.array([np.unique(least[whole]).view(np.int64)], pa.list_(pa.int64()))],
            ["shard", "data", "places", "twice", "anchors"],
        )

    for batch in batches:
        for row in range(len(batch)):
            held.append({c: batch.column(c)[row].as_py() for c in ("doc_id", "text_hash", "start", "data")})
            size += len(held[-1]["data"])
            if size >= most:
                yield shard()
                held, size = [], 0
    if held:
        yield shard()


def _windows(row: dict, shared: HashFilter) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where a shard's windows start, which of them other shards may have, and the fingerprints of those."""
    data = unpacked(row["data"], np.uint8)
    _, least, whole = anchors(data, np.cumsum([0] + [p["size"] for p in row["places"]]))
    whole = np.flatnonzero(whole)
    may = shared.has(least[whole])
    return whole, may, window_hashes(data, LENGTH)[whole[may]] if may.any() else np.zeros(0, np.uint64)


def _asked(batches: Iterator[pa.RecordBatch], shared: HashFilter, parts: int) -> Iterator[pa.RecordBatch]:
    """One fingerprint for each distinct window of a shard that other shards may have."""
    for batch in batches:
        for row in range(len(batch)):
            row = batch.slice(row, 1).to_pylist()[0]
            keys = np.unique(_windows(row, shared)[2])
            ranges = list(key_ranges(keys, parts))
            yield pa.RecordBatch.from_arrays(
                [pa.array([p for p, _, _ in ranges], pa.int32()), pa.array([row["shard"]] * len(ranges), pa.int64()),
                 pa.array([packed_keys(keys[a:b]) for _, a, b in ranges], pa.binary())],
                ["part", "shard", "keys"],
            )


def _answered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each shard's keys of one range, a bit that tells whether another shard has them."""
    for table, offsets in whole_groups(batches, ["part"]):
        for a, b in zip(offsets[:-1], offsets[1:]):
            group = table.slice(a, b - a)
            lists = [unpacked_keys(k.as_py()) for k in group.column("keys")]
            merged = np.sort(np.concatenate(lists))
            several = np.unique(merged[1:][merged[1:] == merged[:-1]])
            answers = []
            for keys in lists:
                found = np.zeros(len(keys), bool)
                at = np.searchsorted(keys, several)
                at, value = at[at < len(keys)], several[at < len(keys)]
                found[at[keys[at] == value]] = True
                answers.append(packed(np.packbits(found)) + len(keys).to_bytes(8, "little"))
            yield pa.RecordBatch.from_arrays(
                [group.column("shard").combine_chunks(), group.column("part").combine_chunks(), pa.array(answers, pa.binary())],
                ["shard", "part", "answer"],
            )


def _repeats(batches: Iterator[pa.RecordBatch], shared: HashFilter, id_type: pa.DataType) -> Iterator[pa.RecordBatch]:
    """Spans of repeated bytes, from a shard's row and the answers that follow it."""
    for table, offsets in whole_groups(batches, ["shard"]):
        for a, b in zip(offsets[:-1], offsets[1:]):
            rows = table.slice(a, b - a).to_pylist()
            whole, may, keys = _windows(rows[0], shared)
            hit = np.unpackbits(unpacked(rows[0]["twice"], np.uint8), count=len(whole)) > 0
            if len(rows) > 1:
                elsewhere = [
                    np.unpackbits(unpacked(r["answer"][:-8], np.uint8), count=int.from_bytes(r["answer"][-8:], "little"))
                    for r in rows[1:]
                ]
                hit[may] |= np.concatenate(elsewhere)[np.unique(keys, return_inverse=True)[1]] > 0
            hit = whole[hit]
            starts = np.cumsum([0] + [p["size"] for p in rows[0]["places"]])
            place = np.searchsorted(starts, hit, "right") - 1
            first = np.r_[True, (np.diff(hit) > LENGTH) | (np.diff(place) > 0)] if len(hit) else np.zeros(0, bool)
            last = np.r_[first[1:], True] if len(hit) else first
            found = [rows[0]["places"][p] for p in place[first]]
            shift = np.array([p["start"] for p in found], np.int64) - starts[place[first]]
            yield pa.RecordBatch.from_arrays(
                [pa.array([p["doc_id"] for p in found], id_type), pa.array([p["text_hash"] for p in found], pa.int64()),
                 pa.array(hit[first] + shift), pa.array(hit[last] + LENGTH + shift)],
                ["doc_id", "text_hash", "start", "stop"],
            )


def repeated_spans(docs: DataFrame) -> DataFrame:
    """(``doc_id``, ``text_hash``, ``start``, ``stop``): the byte ranges of each
    passage that repeated strings cover; those of neighbouring passages may overlap.
    ``text_hash`` is ``xxhash64(text)``."""
    from pyspark.sql.pandas.types import to_arrow_type

    id_type = docs.schema["doc_id"].dataType
    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.coalesce("text", F.lit("")).alias("text"))
    repeated = HashFilter(repeated_anchors(docs))
    id_name, arrow_id = id_type.simpleString(), to_arrow_type(id_type)
    arrow_places = pa.list_(pa.struct([("doc_id", arrow_id), *[(c, pa.int64()) for c in ("text_hash", "start", "size")]]))

    def quiet(step):  # hashes wrap around by design
        def run(batches):
            with np.errstate(over="ignore"):
                yield from step(batches)

        return run

    passages = saved(
        keyed.mapInArrow(
            quiet(lambda b: _passages(b, repeated, arrow_id)),
            f"near long, doc_id {id_name}, text_hash long, start long, data binary",
        ),
        "passages",
    )
    total = passages.agg(F.sum(F.octet_length("data"))).first()[0] or 0
    tasks, parts = 1 + total // TASK, 16 + total // PART
    # Ranges over all three columns also part the copies of one passage, however many there are.
    side_by_side = ["near", "text_hash", "doc_id"]
    shards = saved(
        passages.repartitionByRange(tasks, *side_by_side)
        .sortWithinPartitions(*side_by_side)
        .mapInArrow(
            quiet(lambda b: _shards(b, arrow_places, SHARD)),
            f"shard long, data binary, places {_PLACES.format(id=id_name)}, twice binary, anchors array<bigint>",
        ),
        "passage_shards",
    )
    spread = shards.select(F.explode("anchors").alias("anchor")).groupBy("anchor").agg(F.count("*").alias("n"))
    shared = HashFilter(spread.filter("n > 1").select("anchor"))
    shards = shards.drop("anchors")
    asked = shards.drop("twice").mapInArrow(quiet(lambda b: _asked(b, shared, parts)), "part int, shard long, keys binary")
    answers = asked.repartition("part").sortWithinPartitions("part").mapInArrow(
        quiet(_answered), "shard long, part int, answer binary"
    )
    rows = shards.withColumns({"part": F.lit(-1), "answer": F.lit(None).cast("binary")})
    return saved(
        rows.unionByName(answers, allowMissingColumns=True)
        .repartition(tasks, "shard")
        .sortWithinPartitions("shard", "part")
        .mapInArrow(
            quiet(lambda b: _repeats(b, shared, arrow_id)), f"doc_id {id_name}, text_hash long, start long, stop long"
        ),
        "repeated_spans",
    )


def with_spans(docs: DataFrame, name: str = "spans") -> DataFrame:
    """``docs`` with the repeated byte ranges of each text, in order, in column
    ``name``: an array of (start, stop), empty without repeats.

    NULL and empty texts and texts under ``LENGTH`` bytes have none. Rows that
    repeat in full are texts of their own, so all of their bytes are repeated.
    """
    found = repeated_spans(docs).distinct()

    def joined(s: Column) -> Column:
        starts = F.filter(s, lambda x, i: F.coalesce(x["start"] > F.get(s, i - 1)["stop"], F.lit(True)))
        stops = F.filter(s, lambda x, i: F.coalesce(x["stop"] < F.get(s, i + 1)["start"], F.lit(True)))
        return F.zip_with(starts, stops, lambda a, b: F.struct(a["start"].alias("start"), b["stop"].alias("stop")))

    spans = found.groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).agg(
        F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("_found")
    ).select("_id", "_hash", let(F.col("_found"), joined).alias(name))
    # Only texts that may have spans are shuffled for the join.
    some, none = HashFilter(found.select("text_hash")).split(docs, F.xxhash64("text"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_hash"))
    no_spans = F.array().cast("array<struct<start:bigint,stop:bigint>>")
    joined = some.join(spans, same, "left").select(*[some[c] for c in docs.columns], F.coalesce(name, no_spans).alias(name))
    return joined.unionByName(none.withColumn(name, no_spans))


def kept_bytes(text: str | None, spans: list[dict]) -> bytes:
    """The text's UTF-8 bytes outside the spans."""
    data, out, at = (text or "").encode(), [], 0
    for s in spans:
        out.append(data[at : s["start"]])
        at = s["stop"]
    return b"".join([*out, data[at:]])


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``, and ``n_chars`` counted
    anew. A character that loses some of its bytes goes whole."""

    @F.arrow_udf("string")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), spans.to_pylist())
        return pa.array([kept_bytes(t, s).decode(errors="ignore") if s else t for t, s in pairs], pa.string())

    text = F.when(F.size("spans") > 0, cut("text", "spans")).otherwise(F.col("text"))
    out = apart(docs, lambda rows: with_spans(rows).withColumn("text", text))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return out


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the removal of repeated passages takes from each of ``documents``:
    doc_id, n_bytes, n_removed, n_spans and the SHA-256 of the remaining bytes."""

    @F.arrow_udf("string")
    def digest(texts: pa.Array, spans: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), spans.to_pylist())
        return pa.array([hashlib.sha256(kept_bytes(t, s)).hexdigest() for t, s in pairs], pa.string())

    found = with_spans(table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id",
        F.octet_length(F.coalesce("text", F.lit(""))).cast("long").alias("n_bytes"),
        F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"]).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        digest(F.coalesce("text", F.lit("")), F.col("spans")).alias("kept_sha256"),
    )
