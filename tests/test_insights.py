"""Theme impact against reference SQL; laws of interest matching and of forecasts."""

import math

import pytest
from pyspark.sql import functions as F

from newspulse.plans import insights
from newspulse.plans.features import unscaled_feature_rows
from newspulse.params import DEFAULT_AS_OF, DEFAULT_HOURS, NewsWindow
from tests.oracle import assert_same


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_theme_impact_matches_reference_sql(spark, request, folder):
    data = request.getfixturevalue(folder)
    assert_same(insights.theme_return_impact(spark, data), insights.THEME_RETURN_IMPACT_SQL, data)


def test_cosine(spark):
    rows = spark.createDataFrame([([3.0, 4.0],), ([-3.0, -4.0],), ([4.0, -3.0],), ([0.0, 0.0],)], "v array<float>")
    found = [r[0] for r in rows.select(insights.cosine(F.col("v"), [3.0, 4.0])).collect()]
    assert found == [1.0, -1.0, 0.0, None]


def test_an_interest_equal_to_a_text_ranks_it_first(spark, sf001):
    first = insights.match_news_to_interest(spark, sf001).collect()
    assert first and all(r.similarity is None or -1 <= r.similarity <= 1 for r in first)
    by_country = {}
    for r in first:
        by_country.setdefault(r.country, []).append(r)
    for rows in by_country.values():
        rows.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
        order = [(-r.similarity if r.similarity is not None else math.inf, r.text_hash) for r in rows]
        assert order == sorted(order)
    text = first[-1].combined
    again = insights.match_news_to_interest(spark, sf001, interest=text).where(F.col("combined") == text).collect()
    assert again and all(r.similarity == 1.0 for r in again)
    with pytest.raises(ValueError):
        insights.match_news_to_interest(spark, sf001, interest="")


def test_forecast_has_a_row_for_each_market_at_its_last_bar(spark, sf001):
    rows = unscaled_feature_rows(spark, sf001, NewsWindow(DEFAULT_AS_OF, DEFAULT_HOURS))
    last = {(r.country, r.symbol): (r.t, r.n) for r in rows.groupBy("country", "symbol").agg(F.max("bar_time").alias("t"), F.count("*").alias("n")).collect()}
    found = insights.forecast_next_hour(spark, sf001, model_name="logistic_regression").collect()
    assert {(r.country, r.symbol): r.bar_time for r in found} == {k: t for k, (t, _) in last.items()}
    assert {r.training_rows for r in found} == {sum(n - 1 for _, n in last.values())}
    assert all(0 <= r.probability <= 1 and r.prediction == (r.probability > 0.5) for r in found)


def test_ablation_tests_every_feature_set_on_the_same_rows(spark, sf001):
    rows = insights.news_feature_ablation(spark, sf001).collect()
    by_set = {}
    for r in rows:
        by_set.setdefault(r.feature_set, {})[r.country, r.symbol] = r
    assert set(by_set) == {"prices", "news", "prices_news", "all"}
    prices = by_set["prices"]
    for found in by_set.values():
        assert {k: r.n for k, r in found.items()} == {k: r.n for k, r in prices.items()}
        assert found[None, None].n == sum(r.n for k, r in found.items() if k != (None, None))
        for k, r in found.items():
            assert r.auc_gain == (None if r.roc_auc is None else r.roc_auc - prices[k].roc_auc)


def test_cosine_takes_vectors_whole(spark):
    vector = [math.sin(i) for i in range(1536)]
    rows = spark.createDataFrame([(vector,), ([-x for x in vector],)], "v array<float>")
    own = rows.first()["v"]
    found = rows.select(insights.cosine(F.col("v"), own))
    assert [r[0] for r in found.collect()] == [1.0, -1.0]
    # No expression is evaluated for each element.
    assert "lambdafunction" not in found._jdf.queryExecution().optimizedPlan().toString()
