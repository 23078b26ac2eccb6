"""Placement of documents on shards by a weighted hash tree.

The tree has regions, racks and shards. From the root down, a document goes to
the child that wins its draw: each child draws a number from the hash of the
document and the child's name, scaled by the child's weight, so a child wins in
proportion to its weight. Draws of one child never depend on the others. When
the weight of a subtree changes, documents move only into it or out of it.

A shard added to a running tree comes as a region of its own: no other weight
changes, so every document that moves goes to the new shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirelens.llm.common import let, numbered, saved, table

# Region -> rack -> shard -> weight.
Tree = dict[str, dict[str, dict[int, float]]]

SHARDS = 16


def even_tree(shards: int, per_rack: int = 2, racks: int = 2) -> Tree:
    """Shards 0 to ``shards`` - 1 of weight 1, ``per_rack`` to a rack and ``racks`` to a region."""
    tree: Tree = {}
    for shard in range(shards):
        rack, region = shard // per_rack, shard // (per_rack * racks)
        tree.setdefault(f"region{region}", {}).setdefault(f"rack{rack}", {})[shard] = 1.0
    return tree


def grown(tree: Tree, shard: int, weight: float = 1.0) -> Tree:
    """The tree with one more shard, in a region of its own."""
    return tree | {f"added{shard}": {f"added{shard}": {shard: weight}}}


def _winner(key: Column, children: list[tuple[str, float, Column]]) -> Column:
    """The value of the child that wins the draw. A draw is exponential with the
    child's weight as its rate; the smallest wins."""
    if len(children) == 1:
        return children[0][2]

    def drawn(name: str, weight: float) -> Column:
        # 52 bits of the hash as a number between 0 and 1, never either of them.
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(name)), 12) + F.lit(0.5)) / F.lit(float(1 << 52))
        return -F.log(uniform) / weight

    draws = F.array(*[F.struct(drawn(n, w).alias("draw"), F.lit(i).alias("child")) for i, (n, w, _) in enumerate(children)])

    def chosen(child: Column) -> Column:
        out = F.when(child == 0, children[0][2])
        for i, (_, _, value) in enumerate(children[1:], 1):
            out = out.when(child == i, value)
        return out

    return let(F.array_min(draws)["child"], chosen)


def placed(key: Column, tree: Tree) -> Column:
    """The shard of ``key``. NULL is a key like any other."""
    regions = []
    for region, racks in tree.items():
        inner = [
            (rack, sum(shards.values()), _winner(key, [(f"{rack}/{s}", w, F.lit(s)) for s, w in shards.items()]))
            for rack, shards in racks.items()
        ]
        regions.append((region, sum(w for _, w, _ in inner), _winner(key, inner)))
    return _winner(key, regions)


def shard(docs: DataFrame, tree: Tree, added: int) -> DataFrame:
    """Place every document and number the documents of each shard.

    Returns doc_id, size (UTF-8 bytes plus 1), text_crc32, law (``key``: the id
    and the tree decide), shard, slot (from 0 without gaps in each shard) and
    grown_shard (the place once shard ``added`` has joined). NULL texts count as
    empty. Rows with one id, or without id, share a shard and get slots of their own.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        placed(F.col("doc_id"), tree).alias("shard"),
        placed(F.col("doc_id"), grown(tree, added)).alias("grown_shard"),
    )
    out = numbered(saved(rows, "placed_documents"), ["shard"], ["doc_id", "text_crc32"], "slot")
    return out.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place all ``documents`` on ``SHARDS`` shards of equal weight."""
    return shard(table(spark, data_dir, "documents"), even_tree(SHARDS), SHARDS)
