"""Stored models, the live feed, drift, own history, case files and the backtest."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from lookout.operators.features import DOMAIN_FEATURES
from lookout.operators.history import feature_drift, user_history_shifts
from lookout.plans import backtest, jobs
from lookout.plans import detection as D
from lookout.streaming import deliveries
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def base():
    return data_dir("sf0.001")


@pytest.fixture(scope="module")
def feed_pieces(base, tmp_path_factory):
    """The live feed as one file for each few deliveries, oldest first; returns the folders of a part and of all."""
    feed = pq.read_table(os.path.join(base, "live_feed.parquet"))
    stamps = sorted(set(feed["received"].to_pylist()))
    root = tmp_path_factory.mktemp("feed")
    folder = root / "live_feed.parquet"
    folder.mkdir()

    def write(first: int, last: int) -> None:
        for i in range(first, last, 5):
            known = feed["received"]
            inside = pc.and_(pc.greater_equal(known, stamps[i]), pc.less_equal(known, stamps[min(i + 5, last) - 1]))
            path = folder / f"piece-{i:03d}.parquet"
            pq.write_table(feed.filter(inside), path)
            os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))

    return str(root), write, len(stamps)


def _rows(df, digits=9):
    return {r[0]: tuple(round(v, digits) if isinstance(v, float) else v for v in r[1:]) for r in df.collect()}


def test_drift_matches_sorted_samples(spark):
    rng = np.random.default_rng(3)
    past, new = np.round(rng.normal(size=(900, 3)), 2), np.round(rng.normal(0.3, 2, size=(400, 3)), 2)

    def table(x):
        return spark.createDataFrame([("ENRON", [float(v) for v in r]) for r in x], "domain string, features array<double>")

    got = {(r.domain, r.feature): r for r in feature_drift(table(past), table(new), D.materialize).collect()}
    assert len(got) == 18 and got["CERT", "logons"].distance is None and got["CERT", "logons"].n_past == 0
    for i, f in enumerate(DOMAIN_FEATURES["ENRON"]):
        x = np.concatenate([past[:, i], new[:, i]])
        gap = np.abs((past[:, i][:, None] <= x).mean(axis=0) - (new[:, i][:, None] <= x).mean(axis=0)).max()
        r = got["ENRON", f]
        assert (r.n_past, r.n_new) == (900, 400) and r.distance == pytest.approx(gap)
        assert r.new_mean == pytest.approx(new[:, i].mean())
    same = feature_drift(table(past), table(past), D.materialize).where("domain = 'ENRON'").collect()
    assert all(r.distance == 0 for r in same)


def test_history_shift_by_hand(spark):
    weeks = [dt.date(2025, 1, 6) + dt.timedelta(days=7 * i) for i in range(4)]
    rows = [("a", w, x, 1.0, 0) for w, x in zip(weeks, (2, 4, 6, 6))] + [("A", weeks[3], 9, 1.0, 0)]
    df = spark.createDataFrame(rows, "user string, week date, emails long, mean_len double, kw_hits long")
    got = {(r.user, r.week, r.feature): tuple(r)[4:] for r in user_history_shifts({"ENRON": df}).collect()}
    assert got["a", weeks[2], "emails"] == (6.0, 2, 3.0, 1.0, 3.0)
    assert got["a", weeks[0], "emails"] == (2.0, 0, None, None, None)
    assert got["a", weeks[2], "mean_len"] == (1.0, 2, 1.0, 0.0, None)
    assert got["A", weeks[3], "emails"][1] == 0


def test_case_rows_number_the_measures(spark, base):
    cases = jobs.rule_evidence_events(spark, base)
    got = {(r.key, r.rule): r["count"] for r in cases.groupBy("key", "rule").count().collect()}
    evidence = {r.key: r for r in jobs.user_week_evidence(spark, base).collect()}
    measures = {
        "offhours_access": lambda e: e.offhour_logons,
        "write_burst": lambda e: e.file_ops,
        "usb_activity": lambda e: e.usb_mounts,
        "auth_fail_spike": lambda e: e.auth_events - e.auth_success,
        "night_auth_spike": lambda e: e.night_auth,
        "neg_keyword_spike": lambda e: e.kw_hits,
        "email_surge": lambda e: e.emails,
    }
    fired = {(r.key, n) for r in jobs.rule_indicators(spark, base).collect() for n in measures if r[n]}
    assert fired and {k for k in got if k[1] in measures} == fired
    assert all(got[k] == measures[k[1]](evidence[k[0]]) for k in fired)


def test_backtest_ignores_later_weeks(spark, base):
    weekly = D.materialize(jobs.weekly_features(spark, base))
    refits = [dt.date(2025, 5, 5), dt.date(2025, 6, 2)]
    whole = {r.week: tuple(r) for r in backtest.alerts_per_week(backtest.walk_forward(weekly, refits)).collect()}
    early = weekly.where(F.col("week") < "2025-05-19")
    part = {r.week: tuple(r) for r in backtest.alerts_per_week(backtest.walk_forward(early, refits[:1])).collect()}
    assert len(part) == 2 and all(whole[w] == r for w, r in part.items())
    seen = weekly.where("week >= '2025-05-05' and week < '2025-06-30'").select("user", "week").distinct().count()
    assert sum(r[2] for r in whole.values()) == seen
