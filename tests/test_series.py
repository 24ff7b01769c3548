"""Training sequences and feature drift against plain loops over the feature rows."""

from collections import defaultdict
from datetime import timedelta

import pytest

from newspulse.operators.features import NUMERIC_FEATURES
from newspulse.params import NewsWindow
from newspulse.plans import features, series


def test_sequences_hold_the_rows_before_their_target(spark, sf01, tmp_path):
    returns = {(r["country"], r["symbol"], r["bar_time"]): r["Return"] for r in features.prepare_feature_table(spark, sf01).collect()}
    markets = defaultdict(list)
    for r in features.train_fitted_scaling(spark, sf01).collect():
        markets[r["country"], r["symbol"]].append(r)
    want = {}
    for key, rows in markets.items():
        rows.sort(key=lambda r: r["bar_time"])
        for i in range(4, len(rows) - 1):
            target = returns[(*key, rows[i + 1]["bar_time"])]
            want[(*key, rows[i]["bar_time"])] = ([[r[f] for f in NUMERIC_FEATURES] for r in rows[i - 4 : i + 1]], target, rows[i + 1]["split"])
    got = series.sequence_training_data(spark, sf01, length=5, out_dir=f"{tmp_path}/out").collect()
    assert len(got) == len(want) > 100
    for r in got:
        rows, target, split = want[r["country"], r["symbol"], r["bar_time"]]
        assert r["next_return"] == pytest.approx(target) and r["label"] == int(target > 0) and r["split"] == split
        assert all(a == pytest.approx(b) for a, b in zip(r["sequence"], rows, strict=True))


def test_drift_is_the_largest_gap_between_shares(spark, sf01):
    values = defaultdict(lambda: defaultdict(list))
    for r in features.unscaled_feature_rows(spark, sf01, NewsWindow()).collect():
        day = r["bar_time"].date()
        for f in NUMERIC_FEATURES:
            if r[f] is not None and r[f] == r[f]:
                values[r["country"], r["symbol"], f][day - timedelta(days=day.weekday())].append(r[f])
    want = {}
    for key, weeks in values.items():
        past = []
        for week in sorted(weeks):
            now = weeks[week]
            if past:
                share = lambda sample, x: sum(v <= x for v in sample) / len(sample)
                want[(*key, week)] = (len(now), len(past), max(abs(share(now, x) - share(past, x)) for x in now + past))
            past = past + now
    got = {(r["country"], r["symbol"], r["feature"], r["week"]): r for r in series.weekly_feature_drift(spark, sf01).collect()}
    assert set(got) == set(want)
    for key, (n, m, distance) in want.items():
        r = got[key]
        assert (r["n_week"], r["n_before"]) == (n, m) and r["distance"] == pytest.approx(distance)
        assert r["drifted"] == (distance > 1.36 * ((n + m) / (n * m)) ** 0.5)
