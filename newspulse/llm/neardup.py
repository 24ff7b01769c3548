"""Near-duplicate documents by ProbMinHash signatures, banding and verification."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newspulse.llm.shingles import pairs_in_reach, signatures, similarity, weighted_shingles
from newspulse.operators.graph import components

BANDS, ROWS = 30, 6
BLOCK = 256
TEXTS_AT_ONCE = 500
# An estimate from 180 components is off by over 0.12 less than once in 10,000 times.
MARGIN = 0.12


def _in_parts(frames: Iterator[pd.DataFrame], rows: int) -> Iterator[pd.DataFrame]:
    for frame in frames:
        for at in range(0, len(frame), rows):
            yield frame.iloc[at : at + rows]


def _sketch(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for part in _in_parts(frames, TEXTS_AT_ONCE):
        text, shingle, count, digests = weighted_shingles(part["text"].fillna("").tolist())
        signature = signatures(text, shingle, count, len(part), BANDS * ROWS)
        short = (signature & np.uint64(0xFFFF)).astype("<u2")
        signed = [s.tobytes() if d else None for s, d in zip(short, digests)]
        # Texts without words are copies only if they are equal.
        whole = [d or (hashlib.sha256(t.encode()).digest() if isinstance(t, str) else None) for d, t in zip(digests, part["text"])]
        yield pd.DataFrame({"id": part["id"], "words": whole, "signature": signed})


def _shingle_rows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for part in _in_parts(frames, TEXTS_AT_ONCE):
        text, shingle, count, _ = weighted_shingles(part["text"].tolist())
        ends = np.searchsorted(text, np.arange(1, len(part)))
        yield pd.DataFrame(
            {"id": part["id"], "shingles": [s.tobytes() for s in np.split(shingle, ends)], "counts": [c.astype("<i4").tobytes() for c in np.split(count, ends)]}
        )


def _best_links(signature: np.ndarray, least: float) -> list[tuple[int, int]]:
    """Links of a spanning forest with the highest estimated similarities, none below ``least``."""
    n = len(signature)
    best, parent, todo = np.full(n, -1.0), np.zeros(n, int), np.ones(n, bool)
    links, node = [], 0
    for _ in range(n - 1):
        todo[node] = False
        near = (signature == signature[node]).mean(1)
        closer = todo & (near > best)
        best[closer], parent[closer] = near[closer], node
        node = int(np.argmax(np.where(todo, best, -2.0)))
        if best[node] >= least:
            links.append((parent[node], node))
    return links


def _whole_blocks(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows come sorted by block; the last block of a batch waits for the next batch."""
    rest = None
    for frame in chain(frames, [None]):
        if frame is None:
            whole, rest = rest, None
        else:
            frame = frame if rest is None else pd.concat([rest, frame], ignore_index=True)
            if frame.empty:
                continue
            cut = int(np.searchsorted(frame["block"].to_numpy(), frame["block"].iloc[-1]))
            whole, rest = frame.iloc[:cut], frame.iloc[cut:]
        if whole is not None and not whole.empty:
            yield whole


def _link_blocks(least: float):
    def links(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for whole in _whole_blocks(frames):
            ids, block = whole["id"].to_numpy(), whole["block"].to_numpy()
            signature = np.frombuffer(b"".join(whole["signature"]), "<u2").reshape(len(ids), -1)
            starts = np.flatnonzero(np.r_[True, block[1:] != block[:-1]])
            sizes = np.diff(np.r_[starts, len(ids)])
            two = starts[sizes == 2]
            two = two[(signature[two] == signature[two + 1]).mean(1) >= least]
            found = [np.c_[two, two + 1]]
            for s, n in zip(starts[sizes > 2], sizes[sizes > 2]):
                if pairs := _best_links(signature[s : s + n], least):
                    found.append(np.array(pairs) + s)
            at = np.concatenate(found)
            yield pd.DataFrame({"a": ids[at].min(1), "b": ids[at].max(1)}) if len(at) else pd.DataFrame({"a": [], "b": []}, dtype="int64")

    return links


def _verify(least: float):
    def verified(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for f in frames:
            numbers = [[np.frombuffer(v, t) for v in f[c]] for c, t in (("shingles_a", "<u8"), ("counts_a", "<i4"), ("shingles_b", "<u8"), ("counts_b", "<i4"))]
            alike = np.array([similarity(*row) >= least for row in zip(*numbers)], bool)
            yield f.loc[alike, ["a", "b"]]

    return verified


def _missed_links(block: pd.DataFrame, least: float) -> list[tuple[int, int]]:
    """Classes that a link between a searching and another row of ``block`` connects.

    Pairs of different classes that share enough rare shingles are checked on all
    their shingles, the most alike by estimate first, unless links found before
    already connect them.
    """
    names, own = np.unique(block["class"], return_inverse=True)
    signature = np.frombuffer(b"".join(block["signature"]), "<u2").reshape(len(block), -1)
    shingles = [np.frombuffer(s, "<u8") for s in block["shingles"]]
    counts = [np.frombuffer(c, "<i4") for c in block["counts"]]
    searching = block["searching"].to_numpy(bool)
    row, other = np.nonzero(pairs_in_reach(shingles, counts, least) & searching[:, None] & ~searching & (own[:, None] != own))
    near = np.array([(signature[a] == signature[b]).mean() for a, b in zip(row, other)])
    pairs = np.c_[near, row, other][near >= least - MARGIN]
    found = []
    for a, b in pairs[np.argsort(-pairs[:, 0], kind="stable"), 1:].astype(int):
        if own[a] != own[b] and similarity(shingles[a], counts[a], shingles[b], counts[b]) >= least:
            found.append((int(names[own[a]]), int(names[own[b]])))
            own[own == own[b]] = own[a]
    return found


def _search_blocks(least: float):
    def links(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for whole in _whole_blocks(frames):
            found = [link for _, block in whole.groupby("block") for link in _missed_links(block, least)]
            yield pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return links


def _named(rows: DataFrame, names: DataFrame, column: str) -> DataFrame:
    """``rows`` with the root that ``names`` has for ``column`` in its place, if any."""
    names = names.select(F.col("node").alias(column), F.col("root").alias("_root"))
    return rows.join(names, column, "left").withColumn(column, F.coalesce("_root", column)).drop("_root")


def _join_split_classes(links: DataFrame, roots: DataFrame, nodes: DataFrame, shingles: DataFrame, least: float) -> DataFrame:
    """``roots`` after a search for links that a failed one of ``links`` displaced.

    Only classes between which a link failed can have such links.  In a group of
    classes that failed links connect, every node outside the largest class
    meets every node of the group, in blocks of bounded size.
    """
    failed = _named(_named(links, roots, "a"), roots, "b").where("a <> b")
    groups = components(failed)
    groups = groups.unionAll(groups.select(F.col("root").alias("node"), "root").distinct())
    classes = _named(shingles.select("id", F.col("id").alias("class")), roots, "class")
    members = classes.join(groups.select(F.col("node").alias("class"), F.col("root").alias("group")), "class").checkpoint()
    sizes = members.groupBy("group", "class").agg(F.count("*").alias("n"))
    sizes = sizes.groupBy("group").agg(F.sum("n").alias("n"), F.max(F.struct("n", "class")).alias("largest"))
    parts = lambda n: F.ceil(n / BLOCK).cast("int")
    sizes = sizes.select("group", F.col("largest.class").alias("largest"), parts(F.col("n")).alias("all"), parts(F.col("n") - F.col("largest.n")).alias("few"))

    def dealt(rows: DataFrame, searching: bool) -> DataFrame:
        own, other = ("few", "all") if searching else ("all", "few")
        rows = rows.withColumn("own", F.pmod(F.xxhash64("id"), F.col(own)).cast("int"))
        rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col(other) - 1)))
        block = F.xxhash64("group", *(("own", "other") if searching else ("other", "own")))
        return rows.select("id", "class", F.lit(searching).alias("searching"), block.alias("block"))

    members = members.join(sizes, "group")
    found = (
        dealt(members.where("class <> largest"), True)
        .unionAll(dealt(members, False))
        .join(nodes, "id")
        .join(shingles, "id")
        .repartition("block")
        .sortWithinPartitions("block")
        .mapInPandas(_search_blocks(least), "a long, b long")
    )
    joined = components(found)
    return _named(roots.unionAll(joined), joined, "root").distinct()


def near_duplicates(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """``doc_id`` and ``class_id``, the smallest ``doc_id`` of its class, for every row.

    Two texts are linked if the probability Jaccard similarity of their
    five-word shingles, weighted by count, is ``least`` or more; a class is what
    links connect.  Words are compared in lower case without punctuation.
    Texts without words are in one class if they are equal; a null text is a
    class of its own.

    1. Texts with the same words are one node from here on, so exact copies
       cost one small row each.
    2. Signatures are cut into 30 bands of 6 components; nodes that agree in a
       band meet in a bucket, as two texts of similarity 0.8 do in all but one
       case in 10,000.
    3. A bucket hands on the links of its best spanning forest by estimated
       similarity, never all pairs.  A large bucket is dealt out as pairs of
       blocks of bounded size, so that every two nodes still meet in a task.
    4. Each link is verified on the whole texts, and components are classes.
    5. Where a link fails, the true link that it displaced is searched among
       all pairs of the classes on both sides.
    """
    rows = docs.select(F.col("doc_id").alias("id"), "text")
    sketches = rows.mapInPandas(_sketch, "id long, words binary, signature binary").checkpoint()
    nodes = sketches.where("signature IS NOT NULL").groupBy("words").agg(F.min("id").alias("id"), F.first("signature").alias("signature"))
    nodes = nodes.select("id", "signature").checkpoint()

    width = 2 * ROWS
    bands = F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda b: F.xxhash64(b, F.substring("signature", b * width + 1, F.lit(width))))
    buckets = nodes.select("id", F.explode(bands).alias("bucket"))
    shared = buckets.groupBy("bucket").count().where("count > 1")
    parts = F.ceil(F.col("count") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    blocks = (
        buckets.join(shared, "bucket")
        .withColumn("parts", parts)
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("id", F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other")).alias("block"))
    )
    links = (
        blocks.join(nodes, "id")
        .repartition("block")
        .sortWithinPartitions("block")
        .mapInPandas(_link_blocks(least - MARGIN), "a long, b long")
        .distinct()
        .checkpoint()
    )
    linked = links.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    texts = rows.where("text IS NOT NULL").join(linked, "id", "left_semi").dropDuplicates(["id"])
    shingles = texts.mapInPandas(_shingle_rows, "id long, shingles binary, counts binary").checkpoint()
    sides = [shingles.select(*(F.col(c).alias(f"{c}_{s}") for c in shingles.columns)) for s in "ab"]
    alike = (
        links.join(sides[0], F.col("a") == F.col("id_a"))
        .join(sides[1], F.col("b") == F.col("id_b"))
        .drop("id_a", "id_b")
        .mapInPandas(_verify(least), "a long, b long")
    )
    roots = _join_split_classes(links, components(alike), nodes, shingles, least)
    same_words = sketches.select("id", "words").join(
        sketches.where("words IS NOT NULL").groupBy("words").agg(F.min("id").alias("first")), "words", "left"
    )
    return same_words.join(roots, F.col("first") == F.col("node"), "left").select(
        F.col("id").alias("doc_id"), F.coalesce("root", "first", "id").alias("class_id")
    )


def keep_one_of_each(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """The rows of ``docs`` less near-duplicates: of each class, the smallest ``doc_id`` stays.

    Of rows that repeat a ``doc_id``, one stays; rows with a null ``doc_id`` all stay.
    """
    kept = near_duplicates(docs.where("doc_id IS NOT NULL"), least).where("doc_id = class_id").select("doc_id").distinct()
    first = Window.partitionBy("doc_id").orderBy(F.xxhash64("*"))
    known = docs.join(kept, "doc_id", "left_semi").select(*docs.columns).withColumn("_n", F.row_number().over(first)).where("_n = 1").drop("_n")
    return known.unionAll(docs.where("doc_id IS NULL"))
