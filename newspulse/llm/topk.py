"""Exact nearest vectors by inner product, with a three-phase uniform threshold."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUERIES_AT_ONCE = 2048
ROWS_AT_ONCE = 1024


def _batches(frames: Iterator[pd.DataFrame], dim: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for frame in frames:
        for at in range(0, len(frame), ROWS_AT_ONCE):
            part = frame.iloc[at : at + ROWS_AT_ONCE]
            yield part["vec_id"].to_numpy(), _matrix(part["vector"], dim)


def _matrix(vectors, dim: int) -> np.ndarray:
    """Whole numbers as doubles, which add and multiply exactly below 2**53."""
    out = np.zeros((len(vectors), dim))
    for row, v in zip(out, vectors):
        row[: min(len(v), dim)] = v[:dim]
    return out


def _best(query: np.ndarray, ids: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores of each query, ties to the smaller id."""
    order = np.lexsort((ids, -score, query))
    query = query[order]
    rank = np.arange(len(query)) - np.searchsorted(query, query)
    return order[rank < k]


def _local_lists(ids: np.ndarray, queries: np.ndarray, lists: int, k: int):
    """Phase 1: of each list, a task's ``k`` best rows for each query, with their full scores."""

    def found(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best: list[tuple[np.ndarray, ...]] = [(np.empty(0, int), np.empty(0, int), np.empty(0), np.empty(0))] * lists
        for row_ids, rows in _batches(frames, queries.shape[1]):
            parts = [q @ r.T for q, r in zip(np.array_split(queries, lists, 1), np.array_split(rows, lists, 1))]
            full = sum(parts)
            for i, part in enumerate(parts):
                part = np.where(ids[:, None] == row_ids, -np.inf, part)
                top = np.argpartition(-part, min(k, len(row_ids)) - 1, 1)[:, :k]
                at = np.arange(len(ids))[:, None]
                new = (np.repeat(np.arange(len(ids)), top.shape[1]), row_ids[top].ravel(), part[at, top].ravel(), full[at, top].ravel())
                both = tuple(np.concatenate(x) for x in zip(best[i], new))
                both = tuple(x[np.isfinite(both[2])] for x in both)
                keep = _best(both[0], both[1], both[2], k)
                best[i] = tuple(x[keep] for x in both)
        for query, row, _, full in best:
            yield pd.DataFrame({"query_id": ids[query], "vec_id": row, "score": full.astype("int64")})

    return found


def _sufficient(ids: np.ndarray, queries: np.ndarray, cutoff: np.ndarray, lists: int, k: int):
    """Phases 2 and 3: rows over the uniform threshold in some list, then their full scores.

    A sum of ``lists`` parts that reaches the cutoff has a part that reaches the
    cutoff over ``lists``.  Only for rows with such a part are the other parts
    added.  A task sends its ``k`` best for each query; more cannot win.
    """

    def found(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = (np.empty(0, int), np.empty(0, int), np.empty(0))
        for row_ids, rows in _batches(frames, queries.shape[1]):
            over = np.zeros((len(ids), len(row_ids)), bool)
            for q, r in zip(np.array_split(queries, lists, 1), np.array_split(rows, lists, 1)):
                over |= q @ r.T >= (cutoff / lists)[:, None]
            query, row = np.nonzero(over & (ids[:, None] != row_ids))
            score = np.concatenate(
                [np.einsum("ij,ij->i", queries[query[a : a + 65536]], rows[row[a : a + 65536]]) for a in range(0, len(query), 65536)] or [np.empty(0)]
            )
            enough = score >= cutoff[query]
            both = tuple(np.concatenate(x) for x in zip(best, (query[enough], row_ids[row[enough]], score[enough])))
            keep = _best(*both, k)
            best = tuple(x[keep] for x in both)
        yield pd.DataFrame({"query_id": ids[best[0]], "vec_id": best[1], "score": best[2].astype("int64")})

    return found


def whole_numbers(embedding: Column, scale: int = 256) -> Column:
    """Each component times ``scale``, rounded down; null if any is null or not finite."""
    bad = F.exists(embedding, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(embedding.isNotNull() & ~F.coalesce(bad, F.lit(True)), F.transform(embedding, lambda x: F.floor(x.cast("double") * scale)))


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, lists: int = 2) -> DataFrame:
    """For each query row, the ``k`` other rows with the highest inner product.

    ``vectors`` has ``vec_id`` and ``vector``, an array of whole numbers; rows
    with a null vector take no part, and shorter vectors count as filled with
    zeros.  Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``;
    ties go to the smaller ``vec_id``, and a query with fewer than ``k`` other
    rows gets them all.  Exact: no row is left out by sampling or an index.

    A vector is split into ``lists`` parts, so that each query has a list of
    partial scores for each part.  Tasks first send the best rows of their
    lists; the ``k``-th best full score among them is a safe cutoff.  The
    cutoffs go back to all tasks, which resolve only rows that can reach them.
    Queries are taken in blocks of bounded size, each against all rows.
    """
    rows = vectors.where("vector IS NOT NULL").select("vec_id", "vector").checkpoint()
    dim = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    queries = rows.where(is_query)
    blocks = queries.count() // QUERIES_AT_ONCE + 1
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    schema = "query_id long, vec_id long, score long"
    found = None
    for block in range(blocks):
        some = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).dropDuplicates(["vec_id"]).toPandas()
        if some.empty:
            continue
        ids, matrix = some["vec_id"].to_numpy(), _matrix(some["vector"], dim)
        gathered = rows.mapInPandas(_local_lists(ids, matrix, lists, k), schema).distinct()
        kth = gathered.withColumn("rank", F.row_number().over(order)).where(F.col("rank") == k)
        cutoffs = {r["query_id"]: r["score"] for r in kth.collect()}
        cutoff = np.array([cutoffs.get(i, -np.inf) for i in ids])
        block_rows = rows.mapInPandas(_sufficient(ids, matrix, cutoff, lists, k), schema)
        found = block_rows if found is None else found.unionAll(block_rows)
    if found is None:
        found = vectors.sparkSession.createDataFrame([], schema)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
