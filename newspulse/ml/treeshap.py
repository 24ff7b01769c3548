"""Path-dependent TreeSHAP for Spark's tree ensembles.

Exact Shapley values of a tree ensemble's output, with conditional
expectations taken along the trees' training cover (Lundberg, Erion and Lee,
"Consistent Individualized Feature Attribution for Tree Ensembles", 2018,
Algorithm 2).  The trees are read from the model's saved data (node splits,
leaf values, cover counts) into plain arrays; their size is bounded by the
model, not the data, and they travel to executors with the task closure.
Rows are explained in ``mapInPandas``, in parallel over partitions.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DoubleType, StringType, StructField, StructType


@dataclass
class Tree:
    left: np.ndarray
    right: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    cover: np.ndarray

    def predict(self, x) -> float:
        j = 0
        while self.left[j] >= 0:
            j = self.left[j] if x[self.feature[j]] <= self.threshold[j] else self.right[j]
        return float(self.value[j])

    def expected(self) -> float:
        def e(j):
            if self.left[j] < 0:
                return float(self.value[j])
            lc, rc = self.cover[self.left[j]], self.cover[self.right[j]]
            return (lc * e(self.left[j]) + rc * e(self.right[j])) / (lc + rc)

        return e(0)


@dataclass
class Ensemble:
    """Trees with weights; output = sum(weight * tree value).  ``kind`` is 'margin' or 'probability'."""

    trees: list
    weights: list
    kind: str

    def output(self, x) -> float:
        return float(sum(w * t.predict(x) for t, w in zip(self.trees, self.weights)))

    def expected(self) -> float:
        return float(sum(w * t.expected() for t, w in zip(self.trees, self.weights)))


def load_ensemble(spark: SparkSession, tree_model, path: str) -> Ensemble:
    """Read a fitted GBT or random-forest classifier into an :class:`Ensemble`.

    Boosted trees explain the margin whose logistic is the model's probability:
    Spark fits half the log-odds, so it is twice the sum of weighted leaf values.
    Forests explain the probability of class 1 (mean of the leaves' class-1 shares).
    """
    tree_model.write().save(path)
    nodes = spark.read.parquet(f"{path}/data").select("treeID", "nodeData.*").collect()
    meta = spark.read.parquet(f"{path}/treesMetadata").collect()
    weights = {r[0]: float(r[2]) for r in meta}
    classes = {r[0]: json.loads(r[1])["class"] for r in meta}
    by_tree: dict[int, list] = {}
    for r in nodes:
        by_tree.setdefault(r["treeID"], []).append(r)
    trees, ws = [], []
    forest = any("Classification" in c for c in classes.values())
    for tid in sorted(by_tree):
        rows = sorted(by_tree[tid], key=lambda r: r["id"])
        n = len(rows)
        left, right, feat = np.full(n, -1), np.full(n, -1), np.full(n, -1)
        thr, val, cov = np.zeros(n), np.zeros(n), np.zeros(n)
        for r in rows:
            i = r["id"]
            stats = list(r["impurityStats"])
            left[i], right[i] = r["leftChild"], r["rightChild"]
            if r["leftChild"] >= 0:
                feat[i] = r["split"]["featureIndex"]
                thr[i] = r["split"]["leftCategoriesOrThreshold"][0]
            if forest:
                total = sum(stats)
                cov[i] = total
                val[i] = stats[1] / total if total and len(stats) > 1 else 0.0
            else:
                cov[i] = stats[0]
                val[i] = r["prediction"]
        trees.append(Tree(left, right, feat, thr, val, cov))
        ws.append(weights[tid])
    if forest:
        ws = [1.0 / len(trees)] * len(trees)
    else:
        ws = [2.0 * w for w in ws]
    return Ensemble(trees, ws, "probability" if forest else "margin")


def tree_shap_batch(tree: Tree, xs: np.ndarray, phi: np.ndarray, scale: float = 1.0) -> None:
    """Add ``scale`` times the tree's Shapley values of all rows ``xs`` (rows x features) to ``phi``.

    Zero fractions depend only on the tree; one fractions depend on the row,
    so one recursion over the tree carries arrays over all rows.  A child's
    one fraction is the parent's where the row goes that way, else 0.
    """
    n = xs.shape[0]

    def extend(path, zero, one, feature):
        path = [[e[0], e[1], e[2], e[3].copy()] for e in path]
        depth = len(path)
        path.append([feature, zero, one, np.full(n, 1.0 if depth == 0 else 0.0)])
        for i in range(depth - 1, -1, -1):
            path[i + 1][3] = path[i + 1][3] + one * path[i][3] * (i + 1) / (depth + 1)
            path[i][3] = zero * path[i][3] * (depth - i) / (depth + 1)
        return path

    def unwound(path, k):
        """Path weights after removing entry ``k`` (entries shifted)."""
        depth = len(path) - 1
        zero, one = path[k][1], path[k][2]
        nz = one != 0
        safe_one = np.where(nz, one, 1.0)
        carry = path[depth][3].copy()
        weights = [e[3].copy() for e in path]
        for i in range(depth - 1, -1, -1):
            keep = weights[i]
            w_one = carry * (depth + 1) / ((i + 1) * safe_one)
            w_zero = keep * (depth + 1) / (zero * (depth - i)) if zero != 0 else np.zeros(n)
            carry = np.where(nz, keep - w_one * zero * (depth - i) / (depth + 1), carry)
            weights[i] = np.where(nz, w_one, w_zero)
        out = [[e[0], e[1], e[2], None] for e in path]
        for i in range(k, depth):
            out[i][0], out[i][1], out[i][2] = out[i + 1][0], out[i + 1][1], out[i + 1][2]
        for i in range(depth):
            out[i][3] = weights[i]
        return out[:-1]

    def recurse(j, path, zero, one, feature):
        path = extend(path, zero, one, feature)
        if tree.left[j] < 0:
            for i in range(1, len(path)):
                w = sum(e[3] for e in unwound(path, i))
                phi[:, path[i][0]] += scale * w * (path[i][2] - path[i][1]) * tree.value[j]
            return
        f = tree.feature[j]
        lc, rc = tree.left[j], tree.right[j]
        goes_left = xs[:, f] <= tree.threshold[j]
        in_zero, in_one = 1.0, np.ones(n)
        for k in range(1, len(path)):
            if path[k][0] == f:
                in_zero, in_one = path[k][1], path[k][2]
                path = unwound(path, k)
                break
        total = tree.cover[lc] + tree.cover[rc]
        recurse(lc, path, in_zero * tree.cover[lc] / total, np.where(goes_left, in_one, 0.0), f)
        recurse(rc, path, in_zero * tree.cover[rc] / total, np.where(goes_left, 0.0, in_one), f)

    recurse(0, [], 1.0, np.ones(n), -1)


def shap_batch(ensemble: Ensemble, xs: np.ndarray, width: int) -> np.ndarray:
    """Shapley values of every row of ``xs`` (rows x width)."""
    phi = np.zeros((xs.shape[0], width))
    for t, w in zip(ensemble.trees, ensemble.weights):
        tree_shap_batch(t, xs, phi, w)
    return phi


ATTRIBUTION_FIELDS = [
    StructField("feature", StringType(), False),
    StructField("attribution", DoubleType(), False),
    StructField("base_value", DoubleType(), False),
]


def tree_attributions(
    df: DataFrame, ensemble: Ensemble, keys: Sequence[str], names: Sequence[str], features: str = "features"
) -> DataFrame:
    """One row per (row, feature): Shapley attribution and the ensemble's expected output."""
    keys, names = list(keys), list(names)
    base = ensemble.expected()
    schema = StructType([df.schema[k] for k in keys] + ATTRIBUTION_FIELDS)

    def explain(batches):
        for pdf in batches:
            if len(pdf) == 0:
                continue
            xs = np.stack(pdf[features].to_numpy()).astype(float)
            phi = shap_batch(ensemble, xs, len(names))
            res = pdf[keys].loc[pdf.index.repeat(len(names))].reset_index(drop=True)
            res["feature"] = np.tile(names, len(pdf))
            res["attribution"] = phi.ravel()
            res["base_value"] = base
            yield res

    return df.select(*keys, features).mapInPandas(explain, schema)
