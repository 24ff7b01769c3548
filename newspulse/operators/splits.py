"""Train/test splits.

The chronological split is a window per market.  The shuffled split must hold
exactly ``ceil(share * n)`` test rows chosen by a seeded hash of each row's
key.  A global sort would funnel every row through one task, so instead a
fixed-size histogram of the hash's top bits (65,536 buckets, independent of
the data size) locates the boundary bucket; only ordering inside buckets is
needed, and uniform hashes spread buckets evenly over tasks.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HASH_BUCKET_BITS = 16


def chronological_split(
    df: DataFrame, keys: Sequence[str], time_col: str, test_share: float = 0.2, by_time: bool = False
) -> DataFrame:
    """Adds ``split``: the last ``ceil(test_share * n)`` rows of each key are 'test'.

    With ``by_time``, n counts different times, so that repeated rows neither
    move the boundary nor fall on both sides of it.
    """
    ordered = Window.partitionBy(*keys).orderBy(F.col(time_col))
    df = df.withColumn("_pos", (F.dense_rank() if by_time else F.row_number()).over(ordered))
    pos, n = F.col("_pos"), F.max("_pos").over(Window.partitionBy(*keys))
    n_test = F.ceil(F.lit(test_share) * n)
    return df.withColumn("split", F.when(pos > n - n_test, F.lit("test")).otherwise(F.lit("train"))).drop("_pos")


def shuffled_split(
    df: DataFrame, key_cols: Sequence[str], seed: int = 42, test_share: float = 0.2
) -> DataFrame:
    """Adds ``split`` with exactly ``ceil(test_share * n)`` seeded-random 'test' rows.

    The choice depends only on the seed and each row's key, never on
    partitioning or row order.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c).cast("string") for c in key_cols])
    # Unsigned order of the 64-bit hash: bucket from the top bits, then the full value.
    shift = 64 - HASH_BUCKET_BITS
    bucket = F.shiftrightunsigned(h, shift)
    hashed = df.withColumns({"_h": h, "_bucket": bucket})
    hist = hashed.groupBy("_bucket").count().collect()  # at most 2**16 rows
    n = sum(r["count"] for r in hist)
    k = math.ceil(test_share * n)
    below, boundary, need = 0, -1, 0
    for r in sorted(hist, key=lambda r: r["_bucket"]):
        if below + r["count"] >= k:
            boundary, need = r["_bucket"], k - below
            break
        below += r["count"]
    if k == 0:
        return df.withColumn("split", F.lit("train"))
    in_bucket = F.row_number().over(
        Window.partitionBy("_bucket").orderBy(F.col("_h"), *[F.col(c) for c in key_cols])
    )
    test = (F.col("_bucket") < F.lit(boundary)) | (
        (F.col("_bucket") == F.lit(boundary)) & (in_bucket <= F.lit(need))
    )
    return hashed.withColumn("split", F.when(test, "test").otherwise("train")).drop("_h", "_bucket")
