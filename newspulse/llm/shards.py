"""Placement of documents in shards by a weighted hash tree."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newspulse.llm.common import with_position

# Region -> rack -> shard -> weight.
Tree = dict[str, dict[str, dict[int, float]]]


def even_tree(shards: int = 24, per_rack: int = 4, racks_per_region: int = 3, planned: int = 24) -> Tree:
    """A tree of ``shards`` equal shards, which depends on their number alone.

    The ``planned`` first ones fill rack by rack and region by region; each
    further one is added by :func:`grow`, so from there on every new shard takes
    rows only into itself.
    """
    tree: Tree = {}
    for s in range(min(shards, planned)):
        rack = s // per_rack
        tree.setdefault(f"region{rack // racks_per_region}", {}).setdefault(f"rack{rack}", {})[s] = 1.0
    for _ in range(planned, shards):
        tree = grow(tree)
    return tree


def grow(tree: Tree, weight: float = 1.0) -> Tree:
    """``tree`` with one more shard, in a region of its own.

    No other subtree's weight changes, so rows move to the new shard only.  A
    shard put into an existing rack would also draw rows to its neighbours
    there, because the weights of its rack and region rise with it.
    """
    shard = 1 + max(s for racks in tree.values() for leaves in racks.values() for s in leaves)
    return tree | {f"region-of-{shard}": {f"rack-of-{shard}": {shard: weight}}}


def _draw(key: Column, nodes: dict[str, float], chosen: list[Column]) -> Column:
    """The entry of ``chosen`` whose node wins a draw with odds in proportion to weight.

    Each node draws an exponential waiting time from a hash of the key and its
    own name, divided by its weight; the shortest wins.  A node's draw does not
    depend on the others.
    """
    def wait(name: str, weight: float) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(name)), 11) + 0.5) / float(1 << 53)
        return -F.log(uniform) / weight

    if len(nodes) == 1:
        return chosen[0]
    waits = [wait(n, w) for n, w in nodes.items()]
    shortest = F.least(*waits)
    out = chosen[-1]
    for w, c in zip(waits[-2::-1], chosen[-2::-1], strict=True):
        out = F.when(w == shortest, c).otherwise(out)
    return out


def shard_of(key: Column, tree: Tree) -> Column:
    """The shard of ``key``: draw a region, then a rack in it, then a shard in that.

    Only the key and the tree decide.  If a weight changes, rows move only
    between the changed node and its siblings, and the same way at the levels
    above it.  A null key is a key like any other.
    """
    def leaves(shards: dict[int, float]) -> Column:
        return _draw(key, {f"shard{s}": w for s, w in shards.items()}, [F.lit(s) for s in shards])

    def racks(region: dict[str, dict[int, float]]) -> Column:
        return _draw(key, {r: sum(x.values()) for r, x in region.items()}, [leaves(x) for x in region.values()])

    weights = {name: sum(sum(x.values()) for x in region.values()) for name, region in tree.items()}
    return _draw(key, weights, [racks(region) for region in tree.values()])


def place(docs: DataFrame, tree: Tree) -> DataFrame:
    """Shard and slot of every document, with the size and checksum of its text.

    ``size`` is the text's UTF-8 bytes plus 8, ``text_crc32`` its checksum (0
    for a null text, as for an empty one).  ``grown_shard`` is the shard after
    ``grow(tree)``.  ``slot`` numbers a shard's documents from 0 without gaps,
    in the order of a hash of ``doc_id``.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    placed = docs.select(
        "doc_id",
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(F.col("doc_id"), tree).alias("shard"),
        shard_of(F.col("doc_id"), grow(tree)).alias("grown_shard"),
    )
    ordered = with_position(placed, "shard", F.xxhash64("doc_id"), "doc_id", "text_crc32")
    first = {r["shard"]: r["first"] for r in ordered.groupBy("shard").agg(F.min("position").alias("first")).collect()}
    starts = F.lit([first.get(s, 0) for s in range(1 + max(first, default=0))]).cast("array<bigint>")
    return ordered.select(
        "doc_id", "size", "text_crc32", "law", "shard", (F.col("position") - F.get(starts, F.col("shard"))).alias("slot"), "grown_shard"
    )
