"""Helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# ASCII white space: space, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = " \t\n\x0b\x0c\r"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row.

    Higher-order functions see ``value`` as a lambda variable, so the optimizer
    cannot copy its expression into every place that uses it.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words(text: Column) -> Column:
    """The runs of characters other than ASCII white space; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), "[ \\x09-\\x0D]+"), "")


def n_words(text: Column) -> Column:
    """``size(words(text))`` without keeping the words."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit("[^ \\x09-\\x0D]+")).cast("long")


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other character as it was."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def with_position(df: DataFrame, *order: Column | str) -> DataFrame:
    """Add ``position``: the rows' gapless number from 0 in ``order``, nulls first.

    Spark range-partitions and sorts the rows; each task numbers its own, and
    the tasks' row counts, of which there are as many as tasks, give the start
    of each.  ``df`` is checkpointed before, because its rows are also read to
    find the range bounds, and after, so that a task that is run again cannot
    meet other bounds.  Pass only the columns needed.  ``order`` should tell
    rows apart, as rows equal in all of it land in one task.
    """
    task, row = F.shiftright("_at", 33), F.col("_at").bitwiseAND((1 << 33) - 1)
    numbered = (
        df.checkpoint()
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_at", F.monotonically_increasing_id())
        .checkpoint()
    )
    counts = {r["task"]: r["count"] for r in numbered.groupBy(task.alias("task")).count().collect()}
    starts = [0]
    for t in range(max(counts, default=0)):
        starts.append(starts[-1] + counts.get(t, 0))
    start = F.get(F.lit(starts).cast("array<bigint>"), task.cast("int"))
    return numbered.withColumn("position", start + row).drop("_at")


def numbered_repeats(df: DataFrame, *key: str) -> DataFrame:
    """Add ``_repeat``: 1 for the first row of a ``key``, 2 for the next, and so on.

    With it, ``key`` tells rows apart even where a table repeats its ids.  Rows
    of one key are ordered by a hash of all their columns.
    """
    return df.withColumn("_repeat", F.row_number().over(Window.partitionBy(*key).orderBy(F.xxhash64("*"))))


def same(left: DataFrame, right: DataFrame, *columns: str) -> Column:
    """Join condition: ``columns`` are equal or both null."""
    return reduce(lambda a, b: a & b, (left[c].eqNullSafe(right[c]) for c in columns))
