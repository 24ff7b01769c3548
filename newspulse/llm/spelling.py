"""Spelling variants: words one edit apart, each led back to its most frequent form.

The vocabulary is a trie whose edges are a table.  Words walk it level by level
as rows that hold how far they have come, at which node, and whether an edit is
spent; a word that arrives at the end of another with one edit is its neighbour.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newspulse.llm.common import ascii_lower

WORD = "[A-Za-z\\u00C0-\\u00FF]+"
# Words from this length on are compared by hashes of their letters less one, not in the trie.
LONG = 48
_BASE = 0x100000001B3
_INVERSE = pow(_BASE, -1, 1 << 64)


def document_words(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``word`` for every run of Latin letters in ``text``, in its own case."""
    return docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(WORD), 0)).alias("word"))


def _node(side: Column, letters: Column, depth: int | Column) -> Column:
    """The trie node that the first ``depth`` letters lead to; each side has its own trie."""
    return F.xxhash64(side, F.substring(letters, F.lit(1), F.lit(depth)))


def _bit(rest: Column) -> Column:
    """One of 64 bits, by the letters that are still to come."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.xxhash64(rest).bitwiseAND(F.lit(63)).cast("int"))


def _after(letters: Column, at: Column) -> Column:
    return F.substring(letters, at + 1, F.length(letters))


def _edges(paths: DataFrame, depth: int) -> DataFrame:
    """The trie's edges from nodes at ``depth``: letter, child, and what lies below.

    ``below`` has the bits of all word ends that can follow the child; ``end`` is
    the word that ends at it.
    """
    here = paths.where((F.col("size") > depth) & (F.floor((F.col("size") - 1 + F.col("side")) / 2) <= depth))
    letters = F.col("letters")
    return here.groupBy(
        _node(F.col("side"), letters, depth).alias("node"), F.substring(letters, depth + 1, 1).alias("letter")
    ).agg(
        F.first(_node(F.col("side"), letters, depth + 1)).alias("child"),
        F.bit_or(_bit(_after(letters, F.lit(depth + 1)))).alias("below"),
        F.max(F.when(F.col("size") == depth + 1, F.col("word"))).alias("end"),
    )


def _trie_neighbours(words: DataFrame) -> DataFrame:
    """Pairs ``word``, ``other`` one edit apart, at least one way round, of words below ``LONG``.

    An edit leaves the first or the last half of a word as it is.  So every word
    walks two tries, one of words and one of reversed words, from the end of
    that half on, where few words are left.
    """
    paths = words.select("word", F.lit(0).alias("side"), F.col("word").alias("letters")).unionAll(
        words.select("word", F.lit(1).alias("side"), F.reverse("word").alias("letters"))
    )
    paths = paths.withColumn("size", F.length("word")).checkpoint()
    shortest, longest = paths.agg(F.min("size"), F.max("size")).first()
    walking, found = None, []
    for depth in range((shortest or 0) // 2, longest or 0):
        own = paths.where((F.col("size") >= depth) & (F.floor((F.col("size") + F.col("side")) / 2) <= depth)).select(
            "word", "letters", F.lit(depth).alias("position"), _node(F.col("side"), F.col("letters"), depth).alias("node"), F.lit(0).alias("edits")
        )
        states = own if walking is None else own.unionAll(walking)
        letters, position, letter = F.col("letters"), F.col("position"), F.col("letter")
        same = F.substring(letters, position + 1, F.lit(1)) == letter
        reaches = lambda at: F.col("below").bitwiseAND(_bit(_after(letters, at))) != 0
        fresh, inside = F.col("edits") == 0, position < F.length("letters")
        # With an edit spent, the next letter must be the edge's; else the edge replaces it or comes before it.
        forward = F.when(inside & (fresh != same) & reaches(position + 1), position + 1)
        stay = F.when(fresh & reaches(position), position)
        step = (
            states.join(_edges(paths, depth), "node")
            .select("word", "letters", F.explode(F.array_compact(F.array(forward, stay))).alias("position"), F.col("child").alias("node"), "end")
            .withColumn("end", F.when(F.col("position") == F.length("letters"), F.col("end")))
            .where((F.col("position") < F.length("letters")) | F.col("end").isNotNull())
            .checkpoint()
        )
        found.append(step.where("end IS NOT NULL").select("word", F.col("end").alias("other")))
        walking = step.where("end IS NULL").select("word", "letters", "position", "node", F.lit(1).alias("edits"))
    return reduce(DataFrame.unionAll, found) if found else words.select("word", F.col("word").alias("other")).limit(0)


def _shortened(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Hashes of each word (``at`` -1) and of the word without its letter ``at``."""
    for frame in frames:
        for key, word in zip(frame["key"], frame["word"]):
            letters = np.frombuffer(word.encode("utf-32-le"), "<u4").astype(np.uint64)
            n = len(letters)
            powers = np.full(n, _BASE, np.uint64)
            powers[0] = 1
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((letters + np.uint64(1)) * np.multiply.accumulate(powers))])
            without = sums[:-1] + (sums[-1] - sums[1:]) * np.uint64(_INVERSE)
            yield pd.DataFrame({"key": key, "hash": np.append(without, sums[-1]).view(np.int64), "at": np.append(np.arange(n), -1)})


def _long_neighbours(words: DataFrame) -> DataFrame:
    """Pairs one edit apart of very long words, at least one way round.

    Two words differ by a replaced letter if they are equal without the letter
    at one place, and by an inserted one if the longer is the other without it.
    """
    named = words.withColumn("key", F.xxhash64("word"))
    hashes = named.mapInPandas(_shortened, "key long, hash long, at int").checkpoint()
    a, b = hashes.alias("a"), hashes.alias("b")
    replaced = a.join(b, F.expr("a.hash = b.hash AND a.at = b.at AND a.at >= 0 AND a.key < b.key"))
    inserted = a.join(b, F.expr("a.hash = b.hash AND a.at = -1 AND b.at >= 0"))
    pairs = replaced.unionAll(inserted).select(F.col("a.key").alias("key"), F.col("b.key").alias("other_key")).distinct()
    others = named.select(F.col("word").alias("other"), F.col("key").alias("other_key"))
    return pairs.join(named, "key").join(others, "other_key").where(F.levenshtein("word", "other", 1) == 1).select("word", "other")


def neighbours(words: DataFrame) -> DataFrame:
    """``word`` and ``other`` for every two words that differ by one letter.

    One letter (code point) is inserted, deleted or replaced.  Each pair comes
    both ways round.  ``words`` has distinct values in ``word``, none of them null.
    """
    links = _trie_neighbours(words.where(F.length("word") < LONG)).unionAll(_long_neighbours(words.where(F.length("word") >= LONG - 1)))
    both = F.array(F.struct("word", "other"), F.struct(F.col("other").alias("word"), F.col("word").alias("other")))
    return links.select(F.inline(both)).distinct()


def _roots(forms: DataFrame) -> DataFrame:
    """The last form that each word's chain of forms leads to.

    A form is at least twice as frequent as its word, so chains are short, and
    every round doubles the part of them that is gone through.
    """
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        if not moved.where("moved").take(1):
            return roots
        roots = moved.drop("moved")


def group_variants(words: DataFrame, min_chars: int = 5, min_count: int = 3, times: int = 2) -> DataFrame:
    """Each word of the vocabulary with its more frequent form and the root of its group.

    ``words`` has a row for every occurrence of a ``word``.  A-Z is put in lower
    case; words of fewer than ``min_chars`` letters or ``min_count`` occurrences
    are left out, null ones too.  A word's ``form`` is its neighbour with the most
    occurrences, the first in code-point order of equal ones, if it has at least
    ``times`` (2 or more) as many as the word; else null.  ``root`` follows the
    forms to the last one and is the word itself where there is none.  Also
    returns ``n``, ``n_near`` (number of neighbours) and ``form_n``.
    """
    counted = words.groupBy(ascii_lower(F.col("word")).alias("word")).agg(F.count("*").alias("n"))
    counted = counted.where((F.length("word") >= min_chars) & (F.col("n") >= min_count)).checkpoint()
    others = counted.select(F.col("word").alias("other"), F.col("n").alias("other_n"))
    nearest = (
        neighbours(counted.select("word"))
        .join(others, "other")
        .groupBy("word")
        .agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("less"), "other")).alias("top"))
    )
    near = counted.join(nearest, "word", "left").withColumn("form_n", -F.col("top.less"))
    known = F.col("form_n") >= times * F.col("n")
    near = near.select("word", F.when(known, F.col("top.other")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(known, F.col("form_n")).alias("form_n")).checkpoint()
    return near.join(_roots(near.where("form IS NOT NULL")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
