"""Logistic regressions on growing training sets, all fitted by the same passes over the rows.

Every row teaches all models from a certain one on.  A pass adds up, for each
model, the gradient and the curvature over its own rows; the driver then takes
one Newton step for each model.  What it receives depends on the number of
models and features, never on the number of rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MAX_PASSES = 60
TOLERANCE = 1e-9


@dataclass
class GrowingModels:
    """For model k: rows fitted on, filling means, deviations, weights and intercept."""

    rows: np.ndarray
    means: np.ndarray
    deviations: np.ndarray
    weights: np.ndarray
    intercepts: np.ndarray


def _growing_statistics(rows: DataFrame, n_models: int, n_features: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Rows, positive rows, and mean and deviation of present values, for every training set."""
    x = [F.get("features", F.lit(i)) for i in range(n_features)]
    values = [a for v in x for a in (F.count(v), F.avg(v), F.var_pop(v))]
    found = rows.where(F.col("first_model") < n_models).groupBy("first_model").agg(F.count("*"), F.sum("label"), *values).collect()
    n, positive = np.zeros(n_models), np.zeros(n_models)
    count, mean, square = (np.zeros((n_models, n_features)) for _ in range(3))
    for row in found:
        k, n[row[0]], positive[row[0]] = row[0], row[1], row[2]
        c, m, v = (np.array([0.0 if a is None else a for a in row[3 + i :: 3]]) for i in range(3))
        count[k], mean[k], square[k] = c, m, v * c
    for k in range(1, n_models):  # two sets joined: their squares, and those of the distance between their means
        total = count[k - 1] + count[k]
        share = np.divide(count[k], total, out=np.zeros(n_features), where=total > 0)
        apart = mean[k] - mean[k - 1]
        square[k] += square[k - 1] + apart**2 * count[k - 1] * share
        mean[k] = mean[k - 1] + apart * share
        count[k] = total
    deviation = np.sqrt(np.divide(square, count, out=np.zeros_like(square), where=count > 0))
    return np.cumsum(n), np.cumsum(positive), mean, deviation


def _scaled(x: np.ndarray, mean: np.ndarray, deviation: np.ndarray) -> np.ndarray:
    filled = np.where(np.isnan(x), mean, x) - mean
    return np.divide(filled, deviation, out=np.zeros_like(filled), where=deviation > 0)


def fit_growing(rows: DataFrame, n_models: int, n_features: int) -> GrowingModels:
    """Fit ``n_models`` L2-penalised logistic regressions (C = 1, free intercept).

    ``rows`` has ``features`` (array of doubles, NULL where missing), ``label``
    (0 or 1) and ``first_model``: the first model that the row teaches.  Each
    model's values are filled and scaled by the statistics of its own rows.  A
    model whose rows all have one label predicts that label.
    """
    n, positive, means, deviations = _growing_statistics(rows, n_models, n_features)
    both = (positive > 0) & (positive < n)
    width = n_features + 1

    def sums(point: np.ndarray, active: np.ndarray) -> dict[int, np.ndarray]:
        def add_up(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            total = np.zeros((n_models, 1 + width + width * width))
            for frame in frames:
                x = np.array(frame["features"].tolist(), float).reshape(-1, n_features)
                y, first = frame["label"].to_numpy(float), frame["first_model"].to_numpy()
                for k in active:
                    own = first <= k
                    z = np.c_[_scaled(x[own], means[k], deviations[k]), np.ones(own.sum())]
                    margin = z @ point[k]
                    p = 1 / (1 + np.exp(-margin))
                    total[k, 0] += (np.logaddexp(0, margin) - y[own] * margin).sum()
                    total[k, 1 : 1 + width] += z.T @ (p - y[own])
                    total[k, 1 + width :] += ((z * (p * (1 - p))[:, None]).T @ z).ravel()
            yield pd.DataFrame({"model": np.repeat(active, total.shape[1]), "at": np.tile(np.arange(total.shape[1]), len(active)), "value": total[active].ravel()})

        parts = rows.select("features", "label", "first_model").mapInPandas(add_up, "model int, at int, value double")
        out = {int(k): np.zeros(1 + width + width * width) for k in active}
        for row in parts.groupBy("model", "at").agg(F.sum("value").alias("value")).collect():
            out[row["model"]][row["at"]] = row["value"]
        return out

    penalty = np.append(np.ones(n_features), 0.0)
    point, accepted = np.zeros((n_models, width)), np.zeros((n_models, width))
    accepted[both, -1] = point[both, -1] = np.log(positive[both] / (n - positive)[both])
    step, loss = np.zeros((n_models, width)), np.full(n_models, np.inf)
    active = np.flatnonzero(both)
    for _ in range(MAX_PASSES):
        if not len(active):
            break
        on = []
        for k, total in sums(point, active).items():
            now = total[0] + 0.5 * (penalty * point[k] ** 2).sum()
            if now > loss[k] + 1e-12 * abs(loss[k]):  # too far: half the way
                step[k] /= 2
            else:
                accepted[k], loss[k] = point[k], now
                gradient = total[1 : 1 + width] + penalty * point[k]
                if np.abs(gradient).max() <= TOLERANCE * n[k]:
                    continue
                step[k] = -np.linalg.solve(total[1 + width :].reshape(width, width) + np.diag(penalty), gradient)
            if np.abs(step[k]).max() > 1e-14:
                point[k] = accepted[k] + step[k]
                on.append(k)
        active = np.array(on, int)
    constant = (n > 0) & ~both
    accepted[constant, -1] = np.where(positive[constant] > 0, np.inf, -np.inf)
    return GrowingModels(n.astype(int), means, deviations, accepted[:, :-1], accepted[:, -1])


MODEL_COLUMNS = "model int, training_rows long, means array<double>, deviations array<double>, weights array<double>, intercept double"


def as_table(spark: SparkSession, models: GrowingModels) -> DataFrame:
    """A row for each model with all that scoring needs; written to Parquet, another process can use it."""
    rows = [
        (k, int(models.rows[k]), models.means[k].tolist(), models.deviations[k].tolist(), models.weights[k].tolist(), float(models.intercepts[k]))
        for k in range(len(models.rows))
    ]
    return spark.createDataFrame(rows, MODEL_COLUMNS)


def predict_growing(rows: DataFrame, models: DataFrame) -> DataFrame:
    """Add ``probability`` and ``training_rows`` by the model that each row names in ``model``.

    ``models`` comes from :func:`as_table`.
    """
    own = models.select("model", "training_rows", F.struct("means", "deviations", "weights", "intercept").alias("_m"))
    of = lambda name, i: F.get(F.col(f"_m.{name}"), i)
    term = lambda x, i: (F.coalesce(x, of("means", i)) - of("means", i)) / of("deviations", i) * of("weights", i)
    terms = F.transform("features", lambda x, i: F.when(of("deviations", i) > 0, term(x, i)).otherwise(0.0))
    margin = F.aggregate(terms, F.col("_m.intercept"), lambda a, b: a + b)
    scored = rows.join(F.broadcast(own), "model")  # one row for each model
    return scored.withColumn("probability", 1 / (1 + F.exp(-margin))).drop("_m")
