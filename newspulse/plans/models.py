"""Model jobs: fit, score, compare, persist and tune direction models."""

from __future__ import annotations

import random
from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, IntegerType, StructField, StructType

from newspulse.ml.metrics import classification_metrics
from newspulse.ml.models import (
    DEFAULT_MODEL,
    DEFAULT_SEED,
    MODEL_NAMES,
    best_epoch_flags,
    fit_direction_model,
    fit_network,
    score,
    validation_rows,
)
from newspulse.ml.network import Network, trained_together
from newspulse.params import DEFAULT_AS_OF, DEFAULT_HOURS, NewsWindow
from newspulse.operators.splits import chronological_split
from newspulse.plans.features import feature_vectors, model_rows, named_model_rows
from newspulse.session import cut_lineage, run_dir

PREDICTION_COLUMNS = ("country", "symbol", "bar_time", "probability", "prediction", "label")


def split_model_rows(spark: SparkSession, data_dir: str, window: NewsWindow) -> DataFrame:
    """Feature vectors with the chronological split, materialised once for repeated fits."""
    rows = model_rows(spark, data_dir, window).select("country", "symbol", "bar_time", "features", "label", "split")
    return cut_lineage(rows)


def test_predictions(name: str, rows: DataFrame, seed: int = DEFAULT_SEED):
    """Fit ``name`` on the training rows and score the test rows; returns (model, predictions)."""
    model = fit_direction_model(name, rows.where(F.col("split") == "train"), seed)
    pred = score(model, rows.where(F.col("split") == "test")).select(*PREDICTION_COLUMNS)
    return model, pred


def _model_job(name: str):
    def job(
        spark: SparkSession,
        data_dir: str,
        as_of: datetime = DEFAULT_AS_OF,
        hours: int = DEFAULT_HOURS,
        seed: int = DEFAULT_SEED,
    ) -> DataFrame:
        rows = split_model_rows(spark, data_dir, NewsWindow(as_of, hours))
        return test_predictions(name, rows, seed)[1]

    job.__name__ = f"{name}_direction_model"
    job.__doc__ = f"Fit the {name.replace('_', ' ')} direction model on training rows and score the held-out rows."
    return job


logistic_direction_model = _model_job("logistic_regression")
random_forest_direction_model = _model_job("random_forest")
boosted_direction_model = _model_job("boosted_trees")
neural_direction_model = _model_job("neural_network")


def metrics_of(pred: DataFrame, model_name: str) -> DataFrame:
    """Pooled accuracy, precision, recall and AUC of one model's test predictions."""
    m = classification_metrics(
        pred.withColumn("_all", F.lit("all")), keys=["_all"], score="probability", pooled=False
    )
    return m.select(F.lit(model_name).alias("model_name"), "n", "accuracy", "precision", "recall", "roc_auc")


def fit_model_by_name(
    spark: SparkSession,
    data_dir: str,
    model_name: str = DEFAULT_MODEL,
    as_of: datetime = DEFAULT_AS_OF,
    hours: int = DEFAULT_HOURS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit the named model, score the test rows and report its metrics (unknown names fail)."""
    if model_name not in MODEL_NAMES:
        raise ValueError(f"Unknown model name: {model_name!r}")
    rows = split_model_rows(spark, data_dir, NewsWindow(as_of, hours))
    _, pred = test_predictions(model_name, rows, seed)
    return metrics_of(pred, model_name).drop("n")


def metrics_by_model(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    hours: int = DEFAULT_HOURS,
    seed: int = DEFAULT_SEED,
    names=MODEL_NAMES,
) -> DataFrame:
    """Each named model fitted on the same training rows and measured on the same test rows.

    The models are fitted concurrently.
    """
    from concurrent.futures import ThreadPoolExecutor

    rows = split_model_rows(spark, data_dir, NewsWindow(as_of, hours))

    def one(name: str) -> DataFrame:
        return metrics_of(cut_lineage(test_predictions(name, rows, seed)[1]), name)

    # The fits are independent; submitting them from threads lets Spark run
    # their jobs side by side on the cluster.
    with ThreadPoolExecutor(max_workers=len(names)) as pool:
        results = list(pool.map(one, names))
    out = results[0]
    for m in results[1:]:
        out = out.unionByName(m)
    return out


def model_roundtrip(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    hours: int = DEFAULT_HOURS,
    seed: int = DEFAULT_SEED,
    model_dir: str | None = None,
) -> DataFrame:
    """Save the default model, load it in a new session and check it scores every row identically.

    The new session has the stored model and the stored rows, nothing else.
    """
    out = model_dir or run_dir(spark, "model")
    rows = split_model_rows(spark, data_dir, NewsWindow(as_of, hours))
    model = fit_direction_model(DEFAULT_MODEL, rows.where(F.col("split") == "train"), seed)
    model.write().overwrite().save(out)
    stored = f"{run_dir(spark, 'scored')}/rows"
    score(model, rows).select(*KEYS, F.col("probability").alias("probability_saved"), "features").write.parquet(stored)
    return scored_again(spark.newSession(), out, stored)


def scored_again(spark: SparkSession, model_dir: str, rows_dir: str) -> DataFrame:
    """Score stored rows with a stored model, beside the probabilities that were stored with them."""
    again = score(PipelineModel.load(model_dir), spark.read.parquet(rows_dir))
    same = F.col("probability_saved") == F.col("probability")
    return again.select(*KEYS, "probability_saved", F.col("probability").alias("probability_loaded"), same.alias("same"))


def best_epoch_checkpoint(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    hours: int = DEFAULT_HOURS,
    seed: int = DEFAULT_SEED,
    model_dir: str | None = None,
) -> DataFrame:
    """Validation accuracy per epoch of the network; the earliest strictly best epoch is saved and flagged."""
    rows = split_model_rows(spark, data_dir, NewsWindow(as_of, hours))
    model, history = fit_network(rows.where(F.col("split") == "train"), seed=seed)
    model.write().save(model_dir or run_dir(spark, "network"))
    schema = StructType(
        [StructField("epoch", IntegerType()), StructField("val_accuracy", DoubleType()), StructField("is_best", BooleanType())]
    )
    return spark.createDataFrame(best_epoch_flags(history), schema)


# Search space of the network tuning.
TUNE_TRIALS = 20
TUNE_EPOCHS = 10
TUNE_CHECKPOINTS = (3, 10)


def sample_configs(n: int = TUNE_TRIALS, seed: int = DEFAULT_SEED) -> list[dict]:
    """Seeded random configurations: width 32-128, 1-3 layers, dropout 0-0.5, log-uniform rate 1e-5-1e-2."""
    rng = random.Random(seed)
    out = []
    for i in range(n):
        out.append(
            {
                "trial": i,
                "width": rng.randint(32, 128),
                "depth": rng.randint(1, 3),
                "dropout": rng.uniform(0.0, 0.5),
                "learning_rate": 10 ** rng.uniform(-5, -2),
            }
        )
    return out


def tune_network(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    hours: int = DEFAULT_HOURS,
    seed: int = DEFAULT_SEED,
    trials: int = TUNE_TRIALS,
) -> DataFrame:
    """Search sampled network configurations with median pruning; report each trial and the best.

    All trials learn in the same passes over the rows.  At every checkpoint of
    ``TUNE_CHECKPOINTS`` but the last, those below the median are pruned.
    """
    rows = split_model_rows(spark, data_dir, NewsWindow(as_of, hours))
    train = rows.where(F.col("split") == "train")
    fit_rows, val_rows = validation_rows(train)
    width = len(fit_rows.select("features").first()["features"])
    configs = {c["trial"]: c for c in sample_configs(trials, seed)}
    living = {k: Network((width, *[c["width"]] * c["depth"], 2), c["learning_rate"], c["dropout"]) for k, c in configs.items()}
    results = []
    for epoch, after in enumerate(trained_together(fit_rows, val_rows, living, seed), 1):
        last = epoch == TUNE_CHECKPOINTS[-1]
        middle = sorted(accuracy for _, accuracy in after.values())[len(after) // 2]
        for trial, (_, accuracy) in after.items():
            if last or (epoch in TUNE_CHECKPOINTS and accuracy < middle):
                c = configs[trial]
                results.append((trial, c["width"], c["depth"], float(c["dropout"]), float(c["learning_rate"]), epoch, accuracy, not last))
                del living[trial]
    finished = [r for r in results if not r[7]]
    best = max(finished, key=lambda r: (r[6], -r[0]))[0] if finished else None
    schema = StructType(
        [
            StructField("trial", IntegerType()),
            StructField("width", IntegerType()),
            StructField("depth", IntegerType()),
            StructField("dropout", DoubleType()),
            StructField("learning_rate", DoubleType()),
            StructField("epochs", IntegerType()),
            StructField("val_accuracy", DoubleType()),
            StructField("pruned", BooleanType()),
        ]
    )
    return spark.createDataFrame(sorted(results), schema).withColumn("is_best", F.col("trial") == F.lit(best))


def quantile_return_forecast(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    hours: int = DEFAULT_HOURS,
) -> DataFrame:
    """Linear forecasts of the next-hour return at seven quantiles for the held-out rows.

    Target: the Return of the next row of the same market (rows without one
    are dropped).  Fitted on training rows of all markets by minimising the
    pinball loss.
    """
    from newspulse.ml.quantile import fit_quantiles, predict_quantiles

    window = NewsWindow(as_of, hours)
    rows = feature_vectors(spark, data_dir, window)
    w = Window.partitionBy("country", "symbol").orderBy("bar_time")
    rows = chronological_split(rows, ["country", "symbol"], "bar_time", 0.2, by_time=True)
    rows = cut_lineage(
        rows.withColumn("target", F.lead("Return", 1).over(w))
        .where(F.col("target").isNotNull())
        .select("country", "symbol", "bar_time", "features", "target", "split")
    )
    betas = fit_quantiles(rows.where(F.col("split") == "train"))
    test = rows.where(F.col("split") == "test")
    return predict_quantiles(test, betas).select("country", "symbol", "bar_time", "quantile", "forecast", "target")


def _named_split_rows(spark: SparkSession, data_dir: str, window: NewsWindow):
    rows, names = named_model_rows(spark, data_dir, window)
    rows = rows.select("country", "symbol", "bar_time", "features", "label", "split")
    return cut_lineage(rows), names


KEYS = ["country", "symbol", "bar_time"]


def tree_shap_attributions(
    spark: SparkSession,
    data_dir: str,
    model_name: str = DEFAULT_MODEL,
    as_of: datetime = DEFAULT_AS_OF,
    hours: int = DEFAULT_HOURS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Exact path-dependent Shapley values of the fitted tree model for each test row and feature.

    Boosted trees are explained on the margin scale, forests on the
    probability scale.
    """
    from newspulse.ml.treeshap import load_ensemble, tree_attributions

    if model_name not in ("boosted_trees", "random_forest"):
        raise ValueError(f"tree attributions need a tree model, not {model_name!r}")
    rows, names = _named_split_rows(spark, data_dir, NewsWindow(as_of, hours))
    model = fit_direction_model(model_name, rows.where(F.col("split") == "train"), seed)
    ensemble = load_ensemble(spark, model.stages[0], run_dir(spark, "trees"))
    return tree_attributions(rows.where(F.col("split") == "test"), ensemble, KEYS, names)


def network_attributions(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = DEFAULT_AS_OF,
    hours: int = DEFAULT_HOURS,
    seed: int = DEFAULT_SEED,
    permutations: int = 16,
) -> DataFrame:
    """Shapley estimates of the network's test-row scores, with the evaluated rows as background."""
    from newspulse.ml.explain import permutation_attributions

    rows, names = _named_split_rows(spark, data_dir, NewsWindow(as_of, hours))
    model = fit_direction_model("neural_network", rows.where(F.col("split") == "train"), seed)
    test = rows.where(F.col("split") == "test")
    return permutation_attributions(model, test, test, KEYS, names, permutations=permutations, seed=seed)


def _linear_model_attributions(model, rows: DataFrame, names) -> DataFrame:
    """w * (x - mean x) for a fitted logistic regression, on the margin scale."""
    from newspulse.ml.attributions import linear_attributions

    lr = model.stages[0]
    weights = {n: float(w) for n, w in zip(names, lr.coefficients.toArray())}
    wide = rows.select(*KEYS, *[F.col("features")[i].alias(n) for i, n in enumerate(names)])
    return linear_attributions(wide, weights, float(lr.intercept), KEYS)


def train_evaluate_explain(
    spark: SparkSession,
    data_dir: str,
    model_name: str = DEFAULT_MODEL,
    as_of: datetime = DEFAULT_AS_OF,
    hours: int = DEFAULT_HOURS,
    seed: int = DEFAULT_SEED,
    out_dir: str | None = None,
) -> DataFrame:
    """The whole job: feature table, fit, held-out predictions, metrics and attributions.

    Predictions and attributions are written under ``out_dir``; the result is
    a report with one row per metric (per market and pooled) and one per
    feature's mean absolute attribution.
    """
    from newspulse.ml.attributions import attribution_summary
    from newspulse.ml.treeshap import load_ensemble, tree_attributions

    out = out_dir or run_dir(spark, "train_evaluate_explain")
    rows, names = _named_split_rows(spark, data_dir, NewsWindow(as_of, hours))
    model, pred = test_predictions(model_name, rows, seed)
    pred.write.mode("errorifexists").parquet(f"{out}/predictions")
    pred = spark.read.parquet(f"{out}/predictions")
    test = rows.where(F.col("split") == "test")
    if model_name in ("boosted_trees", "random_forest"):
        attr = tree_attributions(test, load_ensemble(spark, model.stages[0], f"{out}/trees"), KEYS, names)
    elif model_name == "logistic_regression":
        attr = _linear_model_attributions(model, test, names)
    else:
        from newspulse.ml.explain import permutation_attributions

        attr = permutation_attributions(model, test, test, KEYS, names, seed=seed)
    attr.write.mode("errorifexists").parquet(f"{out}/attributions")
    attr = spark.read.parquet(f"{out}/attributions")
    metrics = classification_metrics(pred, score="probability")
    long_metrics = metrics.select(
        F.lit("metric").alias("section"),
        "country",
        "symbol",
        F.explode(
            F.array(
                *[F.struct(F.lit(m).alias("name"), F.col(m).cast("double").alias("value")) for m in ("n", "accuracy", "precision", "recall", "roc_auc")]
            )
        ).alias("e"),
    ).select("section", "country", "symbol", "e.name", "e.value")
    summary = attribution_summary(attr).select(
        F.lit("attribution").alias("section"),
        F.lit(None).cast("string").alias("country"),
        F.lit(None).cast("string").alias("symbol"),
        F.col("feature").alias("name"),
        F.col("mean_abs").alias("value"),
    )
    return long_metrics.unionByName(summary).withColumn("model_name", F.lit(model_name))
