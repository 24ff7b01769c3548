"""Mixing of sources to target shares by systematic sampling."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newspulse.llm.common import n_words, numbered_repeats, same, with_position

OFFSETS = 1 << 20


def source_targets(sizes: DataFrame, max_copies: int = 3) -> DataFrame:
    """Add ``target`` to a table of ``source`` and ``source_size``.

    Sources weigh 1, 2, 3, 1, 2, 3, ... in the order of their names, null last,
    and share the sum of all sizes by weight.  A target stops at ``max_copies``
    times its source's size; the excess goes to the others by weight.

    Where the sources are ordered by size over weight, those that stop come
    first, and the share of a unit of weight, taken from what is left at each
    source, rises up to the first that does not stop and falls after it.  So
    its maximum is the final share.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    before = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source")).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    limit = max_copies * F.col("source_size")
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(limit).over(before), F.lit(0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    return (
        sizes.withColumn("weight", (F.row_number().over(by_name) - 1) % 3 + 1)
        .withColumn("_share", left / weight_left)
        .withColumn("target", F.least(limit.cast("double"), F.col("weight") * F.max("_share").over(everything)))
        .drop("_share", "weight")
    )


def copies(docs: DataFrame, seed: int = 0, max_copies: int = 3) -> DataFrame:
    """How often the mix takes each document: ``copies``, with sizes and targets.

    ``docs`` has ``doc_id``, ``source`` and ``size``.  A document's expected
    copies are its source's target over the source's size.  Their running sum,
    moved by one offset drawn for the source from ``seed``, crosses some whole
    numbers within the document: one copy for each.  As documents are taken in
    the order of their size, the words taken differ from the target by about
    one document at most.  The result depends on the rows and the seed alone.
    """
    ordered = with_position(docs.select("doc_id", "source", "size"), "source", "size", F.xxhash64("doc_id"), "doc_id")
    sizes = ordered.groupBy("source").agg(F.sum("size").alias("source_size"), F.min("position").alias("_first"))
    offset = F.pmod(F.xxhash64("source", F.lit(seed)), F.lit(OFFSETS)) / OFFSETS
    sources = source_targets(sizes, max_copies).withColumns(
        {"_offset": offset, "_rate": F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)}
    )
    row = F.col("position") - F.col("_first")
    upto = lambda n: F.floor(n * F.col("_rate") + F.col("_offset"))
    return (
        ordered.join(sources.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("copies", upto(row + 1) - upto(row))
        .select("doc_id", "source", "size", "source_size", "target", "copies")
    )


def mix(docs: DataFrame, seed: int = 0, max_copies: int = 3) -> DataFrame:
    """``docs`` with each row as often as the mix takes it, 0 to ``max_copies`` times.

    Sizes are words.  Rows that share a ``doc_id`` are told apart by number.
    """
    rows = numbered_repeats(docs, "doc_id")
    named = rows.select(F.struct("doc_id", "_repeat").alias("doc_id"), "source", n_words(F.col("text")).alias("size"))
    taken = copies(named, seed, max_copies).where("copies > 0").select("doc_id.*", "copies")
    return (
        rows.join(taken, same(rows, taken, "doc_id", "_repeat"))
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), taken["copies"])))
        .select(*(rows[c] for c in docs.columns))
    )
