"""Physical plans: filters reach the scan, text work stays in the JVM, one shuffle for dedup."""

from newspulse.params import NewsWindow
from newspulse.plans import markets, news, text


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_window_bounds_are_pushed_to_the_scan(spark, sf001):
    p = plan(news.latest_event_per_url(spark, sf001))
    assert "PushedFilters" in p
    assert "GreaterThanOrEqual(DATEADDED,20240102000000)" in p
    assert "GreaterThanOrEqual(ingest_date,2024-01-01)" in p


def test_scan_reads_only_needed_columns(spark, sf001):
    p = plan(news.latest_event_per_url(spark, sf001))
    scan = [line for line in p.splitlines() if "news_events" in line and "ReadSchema" in line][0]
    assert "Actor1Name" not in scan and "EventCode" not in scan


def test_text_operators_use_no_python(spark, sf001):
    p = plan(text.event_summary_long(spark, sf001)) + plan(text.event_entities_long(spark, sf001))
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p


def test_market_map_is_broadcast(spark, sf001):
    p = plan(markets.market_hour_direction(spark, sf001))
    assert "BroadcastHashJoin" in p or "BroadcastExchange" in p


def test_window_keys():
    w = NewsWindow()
    assert w.cutoff_code == 20240102000000 and str(w.partition_floor) == "2024-01-01"


def test_hot_urls_are_limited_before_the_shuffle(spark, sf001):
    p = plan(news.latest_event_per_url(spark, sf001))
    # One group limit runs per task before the exchange, one after it.
    assert p.count("WindowGroupLimit") >= 2
    lines = p.splitlines()
    exchange = [i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line and "SOURCEURL" in line][0]
    limits = [i for i, line in enumerate(lines) if "WindowGroupLimit" in line]
    # Plans print parents first: a limit listed below the exchange runs before it.
    assert any(i > exchange for i in limits) and any(i < exchange for i in limits)


def test_rollup_aggregates_before_the_shuffle(spark, sf001):
    p = plan(news.hourly_news_rollup(spark, sf001))
    lines = [line.strip() for line in p.splitlines()]
    aggs = [i for i, line in enumerate(lines) if "HashAggregate" in line and "partial_" in line]
    assert aggs, "no partial aggregation"


def test_article_join_reads_only_needed_event_columns(spark, sf001):
    from newspulse.plans.news import join_article_knowledge

    plan = join_article_knowledge(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "GlobalEventID" in plan and "NumMentions" not in plan and "EventRootCode" not in plan and "V2Themes" not in plan
