"""Appended batches, incremental feature upkeep and the resumable build."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lookout.operators import features as fe
from lookout.plans.incremental import WeeklyFeatureStore, build_resumable
from lookout.sources.batches import append_batch, newest_rows
from lookout.sources.tables import LogSources, read_sources
from tests.conftest import data_dir

W1, W2 = dt.date(2025, 1, 6), dt.date(2025, 1, 13)


def test_newest_rows_and_replay(spark, tmp_path):
    path, keys, schema = str(tmp_path / "table"), ["user", "week"], "user string, week date, n bigint"
    assert newest_rows(spark, path, keys) is None
    append_batch(spark.createDataFrame([("a", W1, 1), ("b", W1, 2), ("a", W2, 3), (None, W2, 4)], schema), path, 9)
    append_batch(spark.createDataFrame([("a", W1, None), ("c", W1, 5)], schema), path, 10)
    append_batch(spark.createDataFrame([], schema), path, 11)
    want = {("a", W1): None, ("b", W1): 2, ("c", W1): 5, ("a", W2): 3, (None, W2): 4}
    assert {(r.user, r.week): r.n for r in newest_rows(spark, path, keys).collect()} == want
    # A replayed batch changes nothing, whatever it holds.
    append_batch(spark.createDataFrame([("a", W1, 99)], schema), path, 10)
    assert {(r.user, r.week): r.n for r in newest_rows(spark, path, keys).collect()} == want


def test_store_matches_whole_build_with_replay(spark, tmp_path):
    src = read_sources(spark, data_dir("sf0.001"))
    # Batches cut by event time would be too tidy; cut by a row hash so late rows and copies cross batches.
    parts = []
    for i in range(3):
        frames = {}
        for kind, df in src.present().items():
            h = F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]), F.lit(3))
            frames[kind] = df.where(h == i)
        parts.append(LogSources(**frames))
    store = WeeklyFeatureStore(spark, str(tmp_path / "store"))
    for i, b in enumerate(parts):
        store.ingest(b, i)
    once = {(r.domain, r.key): tuple(r.features) for r in store.current().collect()}
    store.ingest(parts[2], 2)
    again = {(r.domain, r.key): tuple(r.features) for r in store.current().collect()}
    whole = {(r.domain, r.key): tuple(r.features) for r in fe.weekly_feature_table(fe.domain_features(src)).collect()}
    assert once == again
    assert once.keys() == whole.keys()
    for k in whole:
        assert once[k] == pytest.approx(whole[k])


def test_resumable_build_skips_finished_units(spark, tmp_path):
    src = read_sources(spark, data_dir("sf0.001"))
    out = str(tmp_path / "build")
    done = []

    def stop(unit):
        done.append(unit)
        raise RuntimeError("stopped")

    with pytest.raises(RuntimeError):
        build_resumable(spark, src, out, on_unit_done=stop)
    assert not (tmp_path / "build" / "table").exists()
    seen = []
    table = build_resumable(spark, src, out, on_unit_done=seen.append)
    assert done == ["CERT"] and seen == ["LANL", "ENRON"]
    whole = fe.weekly_feature_table(fe.domain_features(src))
    assert table.count() == whole.count()
    assert table.select("domain", "key").exceptAll(whole.select("domain", "key")).isEmpty()


def test_resumable_build_stopped_within_a_unit(spark, tmp_path, monkeypatch):
    src = read_sources(spark, data_dir("sf0.001"))
    out = str(tmp_path / "build")
    make = fe.to_long

    def fail_late(domain, feats):
        rows = make(domain, feats)
        return rows if domain != "LANL" else rows.withColumn("key", F.raise_error(F.lit("stopped")).cast("string"))

    monkeypatch.setattr(fe, "to_long", fail_late)
    with pytest.raises(Exception, match="stopped"):
        build_resumable(spark, src, out)
    assert not (tmp_path / "build" / "table").exists()
    monkeypatch.undo()
    seen = []
    table = build_resumable(spark, src, out, on_unit_done=seen.append)
    assert seen == ["LANL", "ENRON"]
    assert table.count() == fe.weekly_feature_table(fe.domain_features(src)).count()
