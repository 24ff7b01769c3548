"""Event versions, returns around news bursts, and stories."""

import datetime
import itertools

import pandas as pd
import pytest

from newspulse.plans import bursts, stories, versions
from newspulse.sources import tables
from tests.oracle import assert_same, rows_of


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_event_versions_match_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert assert_same(versions.event_version_history(spark, data_dir), versions.EVENT_VERSION_HISTORY_SQL, data_dir) > 0


def _copy(event, day, added, mentions, url="u"):
    return (event, datetime.date(2024, 1, day), added, mentions, None, 1, 1, None, None, None, None, url)


COPIES = "GlobalEventID long, ingest_date date, DATEADDED long, NumMentions long, AvgTone double, NumSources long, NumArticles long, " \
    "GoldsteinScale double, Actor1Geo_CountryCode string, Actor2Geo_CountryCode string, ActionGeo_CountryCode string, SOURCEURL string"


def test_days_added_one_by_one_give_the_same_versions(spark, tmp_path):
    rows = [
        _copy(1, 1, 10, 5),
        _copy(1, 1, 10, 5),
        _copy(1, 2, 10, 7),
        _copy(1, 3, 9, 8),  # older than what is known
        _copy(1, 4, 11, 5),
        _copy(2, 2, 10, 1),
        _copy(2, 4, 10, 1),  # nothing new
        _copy(3, 4, 10, 1, None),
    ]
    copies = spark.createDataFrame(rows, COPIES)
    path = str(tmp_path / "versions")
    versions.write_versions(copies.where("ingest_date = '2024-01-01'"), path)
    for day in (2, 3, 4, 4):
        versions.add_load_day(spark, path, copies, datetime.date(2024, 1, day))
    stored = versions.read_table(spark, path, versions.VERSIONS)
    got = [(r.GlobalEventID, r.version, r.valid_from.day, r.valid_to and r.valid_to.day, r.NumMentions) for r in stored.collect()]
    assert sorted(got, key=lambda r: r[:2]) == [(1, 1, 1, 2, 5), (1, 2, 2, 4, 7), (1, 3, 4, None, 5), (2, 1, 2, None, 1), (3, 1, 4, None, 1)]
    whole = versions.event_versions(copies).select(*stored.columns)
    assert rows_of(whole.toPandas(), stored.columns) == rows_of(stored.toPandas(), stored.columns)
    with pytest.raises(ValueError, match="days after"):
        versions.add_load_day(spark, path, copies, datetime.date(2024, 1, 3))


def test_burst_returns_match_sql(spark, sf01):
    assert assert_same(bursts.news_burst_returns(spark, sf01), bursts.NEWS_BURST_RETURNS_SQL, sf01) > 0


def test_returns_around_a_burst(spark):
    hours = [datetime.datetime(2024, 1, 1, h) for h in range(6)]
    rollup = spark.createDataFrame([("US", h, n) for h, n in zip(hours, [1, 1, 1, 1, 50, 1])], "country string, hour timestamp_ntz, total_mentions long")
    found = bursts.burst_hours(rollup, usual_hours=3)
    assert [r.hour for r in found.collect()] == [hours[4]]
    returns = spark.createDataFrame([("X", h, r) for h, r in zip(hours, [None, 0.1, 0.2, 0.3, -0.4, 0.5])], "symbol string, hour timestamp_ntz, Return double")
    markets = spark.createDataFrame([("US", "X")], "country string, symbol string")
    moves = {r.bar_offset: r.mean_return for r in bursts.returns_around(found, returns, markets).collect()}
    assert moves == {0: 0.5, -1: -0.4, -2: 0.3, -3: 0.2, -4: 0.1}
    last = spark.createDataFrame([("US", hours[5])], "country string, hour timestamp_ntz")
    assert bursts.returns_around(last, returns, markets).isEmpty()


def _stories_by_pairs(records: pd.DataFrame) -> dict:
    rows = [
        (r.GKGRECORDID, r.record_time, r.DocumentIdentifier or None, {("p", n) for n in r.persons if n} | {("o", n) for n in r.organizations if n})
        for r in records.itertuples()
    ]
    root = {r[0]: r[0] for r in rows}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in itertools.combinations(rows, 2):
        if abs(a[1] - b[1]) <= datetime.timedelta(hours=48) and ((a[2] and a[2] == b[2]) or len(a[3] & b[3]) >= 3):
            low, high = sorted((find(a[0]), find(b[0])))
            root[high] = low
    return {r[0]: find(r[0]) for r in rows}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_stories_equal_those_of_all_pairs(spark, request, folder):
    checked = stories.validate_article_knowledge(tables.article_knowledge(spark, request.getfixturevalue(folder))).where("reason IS NULL")
    records = stories.parse_article_lists(checked).select("GKGRECORDID", "record_time", "DocumentIdentifier", "persons", "organizations")
    got = {r.GKGRECORDID: r.story for r in stories.record_stories(records).collect()}
    assert got == _stories_by_pairs(records.toPandas())


def test_story_links(spark):
    """Records made up for the test: few names in many mixes, so chains, near misses and copies are common."""
    names = "abcdefg"
    start = datetime.datetime(2024, 1, 1)
    rows = []
    for i in range(240):
        some = [n for k, n in enumerate(names) if (i * 37 + 11 * k * k) % 7 < 3 + i % 2]
        url = [None, "", f"u{i % 50}"][i % 3]
        rows.append((f"r{(i * 71) % 240:03}", start + datetime.timedelta(hours=(i * i * 13) % 4000), url, some[:2] + [""], some[1:]))
    rows += [("x1", start - datetime.timedelta(hours=100), None, ["q", "r", "s"], []), ("x2", start - datetime.timedelta(hours=52), None, ["s", "r", "q", "q"], [])]
    rows += [("x3", start - datetime.timedelta(hours=3, minutes=59, seconds=59), None, ["q", "r", "s"], []), ("x4", start, None, ["q", "r"], ["s"])]
    records = spark.createDataFrame(rows, "GKGRECORDID string, record_time timestamp_ntz, DocumentIdentifier string, persons array<string>, organizations array<string>")
    got = {r.GKGRECORDID: r.story for r in stories.record_stories(records).collect()}
    assert got == _stories_by_pairs(records.toPandas())
    assert (got["x2"], got["x3"], got["x4"]) == ("x1", "x3", "x4")
    assert 5 < len(set(got.values())) < len(got) - 5


def test_news_stories_count_every_record_once(spark, sf001):
    out = stories.news_stories(spark, sf001).toPandas()
    assert out["records"].sum() == tables.article_knowledge(spark, sf001).count()
    assert out["story"].is_unique and (out["last_time"] >= out["first_time"]).all()


def test_links_sort_the_spans_of_a_key_once(spark):
    rows = [("k", 5, 0, 0), ("k", 3, 10, 10), ("k", 9, 105, 105), ("k", 7, 500, 500), ("other", 1, 10, 10)]
    edges = stories.links_in_time(spark.createDataFrame(rows, "key string, id long, start long, end long"), ["key"], 100)
    assert sorted(map(tuple, edges.collect())) == [(5, 3), (9, 3)]
    # One window over the spans and one over the stretches, which are few.
    assert edges._jdf.queryExecution().optimizedPlan().toString().count("Window [") == 2
