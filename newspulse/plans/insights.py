"""Analyst jobs: themes that move an index, news close to an interest, forecasts and what they gain from news."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newspulse.functions.entities import clean_names
from newspulse.functions.timecodes import compact_hour
from newspulse.ml.metrics import classification_metrics
from newspulse.ml.models import DEFAULT_MODEL, DEFAULT_SEED, fit_direction_model, score
from newspulse.operators.embeddings import DEFAULT_MODEL as EMBEDDING_MODEL
from newspulse.operators.embeddings import Embedder, HashingEmbedder, text_hash
from newspulse.operators.features import NUMERIC_FEATURES, apply_scaling, fit_scaling
from newspulse.params import DEFAULT_AS_OF, DEFAULT_HOURS, NewsWindow
from newspulse.plans import sqlparts as sp
from newspulse.plans.embeddings import default_store, embed_pending, summary_texts
from newspulse.plans.features import assemble, next_hour_model_rows, unscaled_feature_rows
from newspulse.plans.markets import MARKET_HOUR_DIRECTION_SQL, MARKET_KEYS, market_hour_rows
from newspulse.plans.news import joined_market_news
from newspulse.session import cut_lineage
from newspulse.sources.embedding_store import EmbeddingStore

DEFAULT_INTEREST = "Economic growth and technology sector in Thailand"
PRICE_FEATURES = ("volume_adi", "momentum_rsi", "trend_macd")
NEWS_FEATURES = tuple(f for f in NUMERIC_FEATURES if f not in PRICE_FEATURES)
# A rest of squares below this share of a market's whole is rounding, not variance.
ROUNDING = 1e-13


def theme_return_impact(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF, hours: int = DEFAULT_HOURS
) -> DataFrame:
    """Mean index return in hours with and without each news theme, and Welch's t value.

    Only bars whose hour has the theme are joined to it.  What the other bars
    add up to is the market's total less theirs, so no theme meets all bars.
    Returns are taken from the market's mean first, which keeps the
    difference exact to rounding.
    """
    window = NewsWindow(as_of, hours)
    bars = cut_lineage(market_hour_rows(spark, data_dir, window).select(*MARKET_KEYS, "hour", "Return"))
    means = bars.groupBy(*MARKET_KEYS).agg(F.avg("Return").alias("mean"), F.count("*").alias("bars"))
    centred = bars.join(means, MARKET_KEYS).withColumn("d", F.col("Return") - F.col("mean"))
    totals = centred.groupBy(*MARKET_KEYS, "mean", "bars").agg(F.sum("d").alias("sum"), F.sum(F.col("d") * F.col("d")).alias("squares"))
    cited = (
        joined_market_news(spark, data_dir, window, event_columns=())
        .where(F.col("GKGRECORDID").isNotNull())
        .select("country", compact_hour(F.col("DATEADDED")).alias("hour"), F.explode(clean_names(F.col("V2Themes"))).alias("theme"))
        .distinct()
    )
    found = (
        cited.join(centred, ["country", "hour"])
        .groupBy(*MARKET_KEYS, "theme")
        .agg(
            F.count("*").alias("n1"),
            F.sum("d").alias("sum1"),
            F.sum(F.col("d") * F.col("d")).alias("squares1"),
            F.var_samp("d").alias("v1"),
        )
        .join(totals, MARKET_KEYS)
        .withColumn("n0", F.col("bars") - F.col("n1"))
        .withColumn("sum0", F.col("sum") - F.col("sum1"))
    )
    rest = F.col("squares") - F.col("squares1") - F.col("sum0") * F.col("sum0") / F.col("n0")
    v0 = F.when(rest > ROUNDING * F.col("squares"), rest).otherwise(0.0) / (F.col("n0") - 1)
    mean_with = F.col("mean") + F.col("sum1") / F.col("n1")
    mean_without = F.when(F.col("n0") > 0, F.col("mean") + F.try_divide("sum0", "n0"))
    root = F.when((F.col("n1") > 1) & (F.col("n0") > 1), F.sqrt(F.col("v1") / F.col("n1") + v0 / F.col("n0")))
    return found.select(
        *MARKET_KEYS,
        "theme",
        F.col("n1").alias("bars_with"),
        F.col("n0").alias("bars_without"),
        mean_with.alias("mean_with"),
        mean_without.alias("mean_without"),
        F.when(root > 0, (mean_with - mean_without) / root).alias("t_value"),
    )


THEME_RETURN_IMPACT_SQL = (
    "WITH bars AS ("
    + MARKET_HOUR_DIRECTION_SQL
    + "), news AS ("
    + sp.JOINED_EVENTS_WITH
    + """
  SELECT country, DATEADDED, V2Themes FROM joined WHERE GKGRECORDID IS NOT NULL),
mentions AS (
  SELECT country, make_timestamp(DATEADDED // 10000000000, DATEADDED // 100000000 % 100, DATEADDED // 1000000 % 100,
                                 DATEADDED // 10000 % 100, 0, 0) AS hour,
         unnest(string_split(coalesce(V2Themes, ''), ';')) AS mention
  FROM news),
cited AS (SELECT DISTINCT country, hour, split_part(mention, ',', 1) AS theme FROM mentions WHERE split_part(mention, ',', 1) <> ''),
themes AS (SELECT DISTINCT country, symbol, theme FROM bars JOIN cited USING (country, hour)),
marked AS (
  SELECT b.country, b.symbol, t.theme, b.Return AS r, c.theme IS NOT NULL AS has
  FROM themes t JOIN bars b USING (country, symbol)
  LEFT JOIN cited c ON c.country = b.country AND c.hour = b.hour AND c.theme = t.theme),
stats AS (
  SELECT country, symbol, theme, count(*) FILTER (has) AS bars_with, count(*) FILTER (NOT has) AS bars_without,
         avg(r) FILTER (has) AS mean_with, avg(r) FILTER (NOT has) AS mean_without,
         sqrt(var_samp(r) FILTER (has) / count(*) FILTER (has) + var_samp(r) FILTER (NOT has) / count(*) FILTER (NOT has)) AS root
  FROM marked GROUP BY ALL)
SELECT * EXCLUDE (root), CASE WHEN root > 0 THEN (mean_with - mean_without) / root END AS t_value FROM stats"""
)


def cosine(vector: Column, other: list[float]) -> Column:
    """Cosine of two vectors, exactly 1 for equal ones; NULL if either is all zeros."""
    to = np.asarray(other, np.float64)
    squares = (to * to).sum()

    def one(v: np.ndarray) -> float | None:
        v = v.astype(np.float64)
        own = (v * v).sum()
        return float(np.clip((v * to).sum() / np.sqrt(own * squares), -1, 1)) if own > 0 and squares > 0 else None

    def near(vectors: pd.Series) -> pd.Series:
        return pd.Series([one(v) for v in vectors], dtype="Float64")

    return F.pandas_udf(near, "double")(vector)


def match_news_to_interest(
    spark: SparkSession,
    data_dir: str,
    interest: str = DEFAULT_INTEREST,
    model: str = EMBEDDING_MODEL,
    as_of: datetime = DEFAULT_AS_OF,
    hours: int = DEFAULT_HOURS,
    store: EmbeddingStore | None = None,
    embedder: Embedder | None = None,
) -> DataFrame:
    """Each country's summary texts, ranked by closeness in meaning to ``interest``.

    The interest is embedded and stored like the texts, and only what the store
    lacks is embedded.  A text is compared once, whatever the number of
    countries it is news in.  Texts without a vector are left out.
    """
    if not interest:
        raise ValueError("interest is empty")
    store = store or default_store(spark)
    embedder = embedder or HashingEmbedder(model=model)
    news = cut_lineage(summary_texts(spark, data_dir, NewsWindow(as_of, hours)).select("country", "GlobalEventID", "combined"))
    wanted = spark.createDataFrame([(interest,)], "combined string")
    embed_pending(news.select("combined").unionAll(wanted), store, embedder)
    vectors = store.read(embedder.model).select("text_hash", "embedding")
    own = vectors.join(wanted.select(text_hash(F.col("combined")).alias("text_hash")), "text_hash", "left_semi").first()
    if own is None:
        raise RuntimeError("the interest could not be embedded")
    texts = (
        news.groupBy("country", "combined")
        .agg(F.count_distinct("GlobalEventID").alias("events"))
        .withColumn("text_hash", text_hash(F.col("combined")))
    )
    near = vectors.join(texts.select("text_hash").distinct(), "text_hash", "left_semi").select(
        "text_hash", cosine(F.col("embedding"), [float(x) for x in own["embedding"]]).alias("similarity")
    )
    order = Window.partitionBy("country").orderBy(F.col("similarity").desc_nulls_last(), "text_hash")
    return texts.join(near, "text_hash").select(
        "country", F.row_number().over(order).cast("long").alias("rank"), "text_hash", "combined", "events", "similarity"
    )


def forecast_next_hour(
    spark: SparkSession,
    data_dir: str,
    model_name: str = DEFAULT_MODEL,
    as_of: datetime = DEFAULT_AS_OF,
    hours: int = DEFAULT_HOURS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Whether each market's index rises in the bar after its last one.

    A row's label is the direction of the market's next row.  The model and the
    scaling are fitted on all labelled rows; each market's last row, which has
    no label yet, is forecast.
    """
    following = F.lead(F.struct("Return")).over(Window.partitionBy(*MARKET_KEYS).orderBy("bar_time"))
    rows = unscaled_feature_rows(spark, data_dir, NewsWindow(as_of, hours)).withColumn("_next", following)
    rows = cut_lineage(
        rows.select(
            *MARKET_KEYS,
            "bar_time",
            *NUMERIC_FEATURES,
            F.when(F.col("_next").isNotNull(), F.coalesce(F.col("_next.Return") > 0, F.lit(False)).cast("int")).alias("rises"),
        )
    )
    labelled = F.col("rises").isNotNull()
    n = rows.where(labelled).count()
    if n < 2:
        raise ValueError(f"a forecast needs two labelled rows or more, found {n}")
    stats = fit_scaling(rows, NUMERIC_FEATURES, where=labelled, filled=False)
    ready = assemble(apply_scaling(rows, stats), list(stats), [], "rises")
    model = fit_direction_model(model_name, ready.where(labelled), seed)
    return score(model, ready.where(~labelled)).select(
        *MARKET_KEYS, "bar_time", F.lit(n).cast("long").alias("training_rows"), "probability", "prediction"
    )


def news_feature_ablation(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF, hours: int = DEFAULT_HOURS, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Held-out accuracy and AUC of forecasts from prices, from news, from both, and with the calendar.

    One logistic model for each set of features, fitted on the training rows of
    all markets.  ``auc_gain`` is the AUC less that of prices alone, per market
    and, under a null country and symbol, for all markets together.
    """
    rows, names = next_hour_model_rows(spark, data_dir, NewsWindow(as_of, hours))
    rows = cut_lineage(rows.select(*MARKET_KEYS, "features", "label", "split"))
    sets = {"prices": PRICE_FEATURES, "news": NEWS_FEATURES, "prices_news": PRICE_FEATURES + NEWS_FEATURES, "all": tuple(names)}

    def predicted(name: str) -> DataFrame:
        chosen = [F.get("features", F.lit(i)) for i, n in enumerate(names) if n in sets[name]]
        some = rows.withColumn("features", F.array(*(chosen or [F.lit(0.0)])))
        model = fit_direction_model("logistic_regression", some.where("split = 'train'"), seed)
        tested = score(model, some.where("split = 'test'"))
        return tested.select(F.lit(name).alias("feature_set"), *MARKET_KEYS, "label", "probability", "prediction")

    # The fits are independent, so Spark runs their jobs side by side.
    with ThreadPoolExecutor(len(sets)) as pool:
        tests = list(pool.map(predicted, sets))
    tested = tests[0]
    for other in tests[1:]:
        tested = tested.unionByName(other)
    tested = cut_lineage(tested)
    together = tested.withColumns({k: F.lit(None).cast("string") for k in MARKET_KEYS})
    found = classification_metrics(tested.unionByName(together), ["feature_set", *MARKET_KEYS], score="probability", pooled=False)
    prices = F.max(F.when(F.col("feature_set") == "prices", F.col("roc_auc"))).over(Window.partitionBy(*MARKET_KEYS))
    return found.select("feature_set", *MARKET_KEYS, "n", "accuracy", "roc_auc", (F.col("roc_auc") - prices).alias("auc_gain"))
