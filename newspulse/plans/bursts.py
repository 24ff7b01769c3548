"""How markets move around sudden bursts of news about their country."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newspulse.params import DEFAULT_AS_OF, DEFAULT_HOURS
from newspulse.plans.markets import SYMBOL_HOURLY_RETURNS_SQL, symbol_hourly_returns
from newspulse.plans.news import HOURLY_NEWS_ROLLUP_SQL, hourly_news_rollup
from newspulse.sources import tables

# Four weeks of hours tell what is usual.
USUAL_HOURS = 672
DEVIATIONS = 3
BARS_AROUND = 5


def burst_hours(rollup: DataFrame, usual_hours: int = USUAL_HOURS, deviations: int = DEVIATIONS) -> DataFrame:
    """``country`` and ``hour`` where mentions exceed the usual mean by ``deviations`` standard deviations.

    Usual are the ``usual_hours`` before, hours without news counting as 0; a
    country's first ``usual_hours`` have no bursts.  Both sides of the comparison
    are whole numbers (multiplied by the hours and squared), so no rounding decides.
    """
    number = F.expr("timestampdiff(HOUR, TIMESTAMP_NTZ'1970-01-01 00:00:00', hour)")
    rows = rollup.select("country", "hour", number.alias("number"), F.col("total_mentions").cast("decimal(18,0)").alias("n"))
    country = Window.partitionBy("country")
    before = country.orderBy("number").rangeBetween(-usual_hours, -1)
    rows = rows.select(
        "country",
        "hour",
        (F.col("number") - F.min("number").over(country)).alias("age"),
        (F.col("n") * usual_hours).alias("scaled"),
        F.coalesce(F.sum("n").over(before), F.lit(0)).cast("decimal(18,0)").alias("total"),
        F.coalesce(F.sum(F.col("n") * F.col("n")).over(before), F.lit(0)).cast("decimal(30,0)").alias("squares"),
    )
    above = (F.col("scaled") - F.col("total")).cast("decimal(19,0)")
    spread = F.col("squares") * usual_hours - F.col("total") * F.col("total")
    return rows.where((F.col("age") >= usual_hours) & (above > 0) & (above * above > spread * deviations**2)).select("country", "hour")


def returns_around(bursts: DataFrame, returns: DataFrame, markets: DataFrame, around: int = BARS_AROUND) -> DataFrame:
    """Mean returns of each market's bars by their distance from the first bar after a burst.

    Bars and bursts of a symbol are ordered together once, which numbers the
    bars and tells each burst its first bar; then the few bars around each burst
    are joined by number.
    """
    series = Window.partitionBy("symbol").orderBy("hour")
    events = bursts.join(markets, "country").select("symbol", "hour", "country", F.lit(None).cast("double").alias("Return"), F.lit(0).alias("bar"))
    bars = returns.select("symbol", "hour", F.lit(None).cast("string").alias("country"), "Return", F.lit(1).alias("bar"))
    # The frame takes in rows of the same hour: a bar at the burst's own hour comes before it.
    placed = events.unionByName(bars).withColumn("number", F.sum("bar").over(series)).withColumn("bars", F.sum("bar").over(Window.partitionBy("symbol")))
    offsets = F.explode(F.sequence(F.lit(-around), F.lit(around)))
    wanted = placed.where("bar = 0 AND number < bars").select("country", "symbol", "number", offsets.alias("bar_offset"))
    wanted = wanted.withColumn("number", F.col("number") + 1 + F.col("bar_offset"))
    numbered = placed.where("bar = 1 AND Return IS NOT NULL").select("symbol", "number", "Return")
    usual = numbered.groupBy("symbol").agg(F.avg(F.abs("Return")).alias("usual_abs_return"))
    moves = wanted.join(numbered, ["symbol", "number"]).groupBy("country", "symbol", "bar_offset").agg(
        F.count("*").alias("bursts"), F.avg("Return").alias("mean_return"), F.avg(F.abs("Return")).alias("mean_abs_return")
    )
    return moves.join(usual, "symbol").select(
        "country", "symbol", F.col("bar_offset").cast("int").alias("bar_offset"), "bursts", "mean_return", "mean_abs_return", "usual_abs_return"
    )


def news_burst_returns(
    spark: SparkSession, data_dir: str, as_of: datetime = DEFAULT_AS_OF, hours: int = DEFAULT_HOURS
) -> DataFrame:
    """Mean index returns in the five bars before and after bursts of news about a country."""
    markets = tables.market_map(spark, data_dir).select("country", "symbol").distinct()
    bursts = burst_hours(hourly_news_rollup(spark, data_dir, as_of, hours))
    return returns_around(bursts, symbol_hourly_returns(spark, data_dir), markets)


NEWS_BURST_RETURNS_SQL = (
    "WITH news AS ("
    + HOURLY_NEWS_ROLLUP_SQL
    + "), rets AS ("
    + SYMBOL_HOURLY_RETURNS_SQL
    + """),
usual AS (
  SELECT n.country, n.hour, n.total_mentions AS n, coalesce(sum(b.total_mentions), 0) / 672.0 AS mean,
    coalesce(sum(b.total_mentions * b.total_mentions), 0) / 672.0 AS squares
  FROM news n LEFT JOIN news b ON b.country = n.country AND b.hour < n.hour AND b.hour >= n.hour - INTERVAL 672 HOUR
  WHERE n.hour >= (SELECT min(f.hour) FROM news f WHERE f.country = n.country) + INTERVAL 672 HOUR
  GROUP BY ALL
),
bursts AS (SELECT country, hour FROM usual WHERE n > mean + 3 * sqrt(greatest(squares - mean * mean, 0))),
bars AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY hour) AS number FROM rets),
firsts AS (
  SELECT u.country, m.symbol, u.hour, min(b.number) AS first
  FROM bursts u JOIN (SELECT DISTINCT country, symbol FROM market_map) m USING (country) JOIN bars b ON b.symbol = m.symbol AND b.hour > u.hour
  GROUP BY ALL
)
SELECT f.country, f.symbol, CAST(b.number - f.first AS INTEGER) AS bar_offset, count(*) AS bursts, avg(b.Return) AS mean_return,
  avg(abs(b.Return)) AS mean_abs_return, (SELECT avg(abs(a.Return)) FROM rets a WHERE a.symbol = f.symbol) AS usual_abs_return
FROM firsts f JOIN bars b ON b.symbol = f.symbol AND b.number BETWEEN f.first - 5 AND f.first + 5
WHERE b.Return IS NOT NULL GROUP BY 1, 2, 3"""
)
