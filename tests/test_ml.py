"""Model, split and attribution properties on small rows built here."""

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F
from newspulse.operators.splits import chronological_split, shuffled_split


def planted(spark, n=400, seed=0):
    """Rows whose label is a noisy function of the first feature (made up for the test)."""
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 3))
    y = (x[:, 0] + 0.3 * rng.normal(size=n) > 0).astype(float)
    rows = [("M", "S", i, x[i].tolist(), float(y[i])) for i in range(n)]
    df = spark.createDataFrame(rows, "country string, symbol string, t int, features array<double>, label double")
    return df.withColumn("bar_time", F.timestamp_seconds(F.col("t") * 3600).cast("timestamp_ntz"))


def test_chronological_split_law(spark):
    df = planted(spark, 53)
    s = chronological_split(df, ["country", "symbol"], "bar_time", 0.2)
    test = s.where("split = 'test'")
    assert test.count() == 11
    assert s.where("split = 'train'").agg(F.max("t")).first()[0] < test.agg(F.min("t")).first()[0]


def test_shuffled_split_is_exact_and_partition_free(spark):
    df = planted(spark, 101).select("country", "symbol", "bar_time")
    a = shuffled_split(df, ["country", "symbol", "bar_time"], 42, 0.2)
    b = shuffled_split(df.repartition(7), ["country", "symbol", "bar_time"], 42, 0.2)
    ta = {r["bar_time"] for r in a.where("split = 'test'").collect()}
    tb = {r["bar_time"] for r in b.where("split = 'test'").collect()}
    assert len(ta) == 21 and ta == tb


def _brute_shap(tree, x, d):
    """Exact Shapley values with path-dependent conditional expectations, by enumerating subsets."""
    from math import factorial

    def value(j, s):
        if tree.left[j] < 0:
            return tree.value[j]
        f = tree.feature[j]
        lc, rc = tree.left[j], tree.right[j]
        if f in s:
            return value(lc if x[f] <= tree.threshold[j] else rc, s)
        cl, cr = tree.cover[lc], tree.cover[rc]
        return (cl * value(lc, s) + cr * value(rc, s)) / (cl + cr)

    phi = np.zeros(d)
    for i in range(d):
        others = [k for k in range(d) if k != i]
        for size in range(d):
            for s in itertools.combinations(others, size):
                w = factorial(size) * factorial(d - size - 1) / factorial(d)
                phi[i] += w * (value(0, set(s) | {i}) - value(0, set(s)))
    return phi
