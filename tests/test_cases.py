"""Hand-worked cases for the column functions and operators, on small rows built here."""

from datetime import date, datetime

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from newspulse.functions.entities import first_distinct, location_fields, mention_names
from newspulse.functions.labels import impact_label, quad_label, summary_sentence, tone_label
from newspulse.functions.timecodes import compact_hour, utc_hour
from newspulse.operators.bars import forward_filled_returns
from newspulse.operators.embeddings import hourly_vector_mean
from newspulse.operators.events import hourly_rollup, latest_per_key, match_countries
from newspulse.operators.features import apply_scaling, fit_scaling, scale_within
from newspulse.operators.indicators import indicator_values
from newspulse.schemas import NEWS_EVENTS


def one(spark, value, kind="string"):
    return spark.createDataFrame([(value,)], f"v {kind}")


@pytest.mark.parametrize(
    "packed,limit,expected",
    [
        ("Ann Lee,10;Bo Chan,55;Ann Lee,90", 10, "Ann_Lee, Bo_Chan"),
        ("TAX_A,1;ECON_B,7;", 10, "TAX_A, ECON_B, "),
        (None, 10, ""),
        ("", 10, ""),
        (";", 10, ""),
        ("A,1;B,2;C,3;D,4;E,5", 4, "A, B, C, D"),
    ],
)
def test_name_lists(spark, packed, limit, expected):
    got = one(spark, packed).select(first_distinct(mention_names(F.col("v")), limit)).first()[0]
    assert got == expected


def test_location_list(spark):
    packed = "4#Bangkok, Thailand#TH#TH40;1#Japan#JA#JA;bad#x;1#Thailand#TH#TH"
    got = one(spark, packed).select(first_distinct(location_fields(F.col("v")), 10)).first()[0]
    assert got == "TH, JA"


def test_summary_sentence_without_record(spark):
    df = spark.createDataFrame([(20240105000000, None, None, "", None)], "d long, p string, o string, l string, t string")
    got = df.select(summary_sentence(*[F.col(c) for c in "dpolt"])).first()[0]
    assert got == (
        "On 2024-01-05 00:00:00, an event occurred with the following details. Involved persons: None mentioned. "
        "Involved organizations: None mentioned. Locations: None mentioned. Themes associated: None mentioned."
    )


@pytest.mark.parametrize(
    "tone,label",
    [
        (5.1, "a very positive tone"),
        (5.0, "a somewhat positive tone"),
        (0.0, "a neutral tone"),
        (-4.9, "a somewhat negative tone"),
        (-5.0, "a very negative tone"),
        (None, "an unknown tone"),
        (float("nan"), "an unknown tone"),
    ],
)
def test_tone_buckets(spark, tone, label):
    assert one(spark, tone, "double").select(tone_label(F.col("v"))).first()[0] == label


@pytest.mark.parametrize(
    "score,label",
    [
        (7.1, "a highly cooperative event"),
        (7.0, "a moderately cooperative event"),
        (3.0, "a neutral to slightly impactful event"),
        (-3.0, "a moderately conflictual event"),
        (-7.0, "a highly conflictual event"),
        (None, "an event with unknown impact"),
        (float("nan"), "an event with unknown impact"),
    ],
)
def test_impact_buckets(spark, score, label):
    assert one(spark, score, "double").select(impact_label(F.col("v"))).first()[0] == label


def test_quad_labels(spark):
    df = spark.createDataFrame([(q,) for q in (1, 2, 3, 4, 0, None)], "v long")
    got = [r[0] for r in df.select(quad_label(F.col("v"))).collect()]
    assert got == [
        "Verbal Cooperation",
        "Material Cooperation",
        "Verbal Conflict",
        "Material Conflict",
        "Unknown classification",
        "Unknown classification",
    ]


def test_returns_forward_fill_and_zero_close(spark):
    closes = [10.0, None, 11.0, 0.0, 5.0]
    df = spark.createDataFrame([("S", i, c) for i, c in enumerate(closes)], "symbol string, t int, Close double")
    got = [r["Return"] for r in forward_filled_returns(df, ["symbol"], ["t"]).orderBy("t").collect()]
    assert got[0] is None and got[4] is None
    assert got[1:4] == pytest.approx([0.0, 0.1, -1.0])


def test_indicator_table():
    high = [10.5, 11.5, 11, 10.5, 12, 12]
    low = [9, 10, 10, 10.5, 11, 11]
    close = [10, 11, 10.5, 10.5, 12, 11]
    volume = [100, 200, 150, 50, 300, 120]
    v = indicator_values(high, low, close, volume)
    assert v["volume_adi"] == pytest.approx([33.333333, 100, 100, 100, 400, 280], abs=1e-6)
    assert v["momentum_rsi"] == pytest.approx([100, 100, 65, 65, 84.218250, 60.405258], abs=1e-6)
    assert v["trend_macd"] == pytest.approx([0, 0.079772, 0.101476, 0.117325, 0.248063, 0.267894], abs=1e-6)


def test_fill_and_scale(spark):
    df = spark.createDataFrame([(1.0, 5.0), (None, 5.0), (3.0, 5.0)], "a double, c double")
    stats = fit_scaling(df, ["a", "c"])
    got = apply_scaling(df, stats).collect()
    assert [r["a"] for r in got] == pytest.approx([-1.224745, 0.0, 1.224745], abs=1e-6)
    assert [r["c"] for r in got] == [0.0, 0.0, 0.0]
    within = scale_within(df.withColumn("k", F.lit(1)), ["k"], ["a", "c"]).collect()
    assert sorted(r["a"] for r in within) == pytest.approx([-1.224745, 0.0, 1.224745], abs=1e-6)


def test_all_null_feature_is_left_out(spark):
    df = spark.createDataFrame([(1.0, None), (2.0, None)], "a double, b double")
    assert set(fit_scaling(df, ["a", "b"])) == {"a"}


def _event(**kw):
    base = {f: None for f in NEWS_EVENTS.fieldNames()}
    base.update(GlobalEventID=1, DATEADDED=20240105101500, SQLDATE=20240105, ingest_date=date(2024, 1, 5))
    base.update(kw)
    return Row(**base)


def test_latest_per_url_ties_and_nulls(spark):
    # Made-up events for the test.
    rows = [
        _event(GlobalEventID=1, SOURCEURL="u", DATEADDED=20240105101500),
        _event(GlobalEventID=2, SOURCEURL="u", DATEADDED=20240105101500),
        _event(GlobalEventID=3, SOURCEURL=None),
        _event(GlobalEventID=4, SOURCEURL=None),
        _event(GlobalEventID=5, SOURCEURL=""),
    ]
    df = spark.createDataFrame(rows, NEWS_EVENTS).withColumn("country", F.lit("TH"))
    got = {r["SOURCEURL"]: r["GlobalEventID"] for r in latest_per_key(df, ["country", "SOURCEURL"]).collect()}
    assert got == {"u": 2, None: 4, "": 5}


def test_country_filter_comes_first(spark):
    rows = [
        _event(GlobalEventID=1, SOURCEURL="u", DATEADDED=20240105100000, ActionGeo_CountryCode="TH"),
        _event(GlobalEventID=2, SOURCEURL="u", DATEADDED=20240105110000, ActionGeo_CountryCode="JA"),
        _event(GlobalEventID=3, SOURCEURL="v", Actor1Geo_CountryCode="", Actor2Geo_CountryCode=None),
    ]
    df = spark.createDataFrame(rows, NEWS_EVENTS)
    countries = spark.createDataFrame([("TH",)], "country string")
    m = latest_per_key(match_countries(df, countries), ["country", "SOURCEURL"])
    assert [(r["country"], r["GlobalEventID"]) for r in m.collect()] == [("TH", 1)]


def test_hour_of_bar_in_other_zone(spark):
    # 10:30 at UTC+7 is 03:30 UTC, floored to 03:00.
    df = spark.createDataFrame([("2024-01-05T10:30:00+07:00",)], "s string").select(F.to_timestamp("s").alias("t"))
    assert df.select(utc_hour(F.col("t"))).first()[0] == datetime(2024, 1, 5, 3, 0)


def test_hour_with_only_missing_values(spark):
    rows = [_event(GlobalEventID=i, AvgTone=float("nan") if i else None) for i in range(2)]
    df = spark.createDataFrame(rows, NEWS_EVENTS).withColumn("country", F.lit("TH"))
    r = hourly_rollup(df).first()
    assert r["total_mentions"] == 0 and r["avg_tone"] is None and r["event_count"] == 2
    assert r["hour"] == datetime(2024, 1, 5, 10, 0)


def test_vector_mean(spark):
    df = spark.createDataFrame([("TH", [1.0, 2.0]), ("TH", [3.0, 6.0]), ("TH", None)], "country string, embedding array<double>")
    r = hourly_vector_mean(df, ["country"]).first()
    assert list(r["embedding"]) == [2.0, 4.0] and r["vectors"] == 2


def test_compact_hour(spark):
    assert one(spark, 20240229235959, "long").select(compact_hour(F.col("v"))).first()[0] == datetime(2024, 2, 29, 23)


def test_hot_url_salting_keeps_left_join_results(spark):
    from newspulse.operators.events import join_articles

    # Made-up events and article records for the test: one hot URL, one cold, one unmatched.
    events = spark.createDataFrame(
        [("TH", 1, "hot"), ("US", 2, "hot"), ("TH", 3, "cold"), ("TH", 4, "none"), ("TH", 5, None)],
        "country string, GlobalEventID long, SOURCEURL string",
    )
    arts = spark.createDataFrame(
        [(f"r{i}", "hot", 20240101000000 + i) for i in range(40)] + [("c1", "cold", 20240101000000)],
        "GKGRECORDID string, DocumentIdentifier string, DATE long",
    )
    cols = ["GKGRECORDID", "DATE", "DocumentIdentifier"]
    salted = join_articles(events, arts, cols, hot_records=10, salts=4)
    plain = join_articles(events, arts, cols, hot_records=10**9)
    a = sorted((tuple(r) for r in salted.collect()), key=lambda t: (t[1], t[3] or ""))
    b = sorted((tuple(r) for r in plain.select(*salted.columns).collect()), key=lambda t: (t[1], t[3] or ""))
    assert a == b and len(a) == 40 * 2 + 1 + 1 + 1
