"""Missing columns, changed tables, exports and long paths: cases that must not lose or invent rows."""

from __future__ import annotations

import datetime as dt
import logging
import threading

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from lookout.operators import features as fe
from lookout.operators import forest
from lookout.operators.components import connected_components
from lookout.plans import jobs
from lookout.plans.incremental import WeeklyFeatureStore
from lookout.sources import storage
from lookout.sources.tables import LogSources

WEEK = dt.date(2025, 1, 6)
NOON = dt.datetime(2025, 1, 7, 12)


def desktop(spark):
    logon = spark.createDataFrame([("A", NOON, "PC1", "Logon")], "user string, time timestamp_ntz, pc string, activity string")
    file = spark.createDataFrame([("A", NOON, "Write", 5)], "user string, time timestamp_ntz, operation string, bytes long")
    device = spark.createDataFrame([("A", NOON, "Mount")], "user string, time timestamp_ntz, action string")
    return logon, file, device


def test_sources_without_needed_columns_are_skipped(spark, caplog):
    logon, file, device = desktop(spark)
    auth = spark.createDataFrame([(NOON, "C1", "C2", "OK")], "time timestamp_ntz, src_host string, dst_host string, status string")
    with caplog.at_level(logging.INFO, "lookout"):
        assert list(fe.domain_features(LogSources(logon=logon, file=file, device=device, auth=auth))) == ["CERT"]
        assert not fe.domain_features(LogSources(logon=logon.drop("time"), file=file, device=device))
    assert "auth source lacks ['user']" in caplog.text and "logon source lacks ['time']" in caplog.text
    with pytest.raises(ValueError, match="user"):
        fe.auth_weekly_features(auth)


def test_long_chain_is_one_component(spark):
    n = 3000
    links = spark.range(n - 1).selectExpr("(id * 7919) % 2999 AS k").selectExpr("k AS a", "k + 1 AS b")
    found = connected_components(links).toPandas()
    assert len(found) == n and (found.component == 0).all()


def test_trees_draw_from_all_train_rows(spark):
    positions, *_ = forest.tree_samples(spark, {"CERT": 10_000}, forest.ForestConfig(trees=4, max_samples=64))
    assert positions.agg({"pos": "max"}).first()[0] > 4 * 64


def test_exports_read_back_exactly(spark, scratch_dir):
    rows = [("a", ' "quoted", with comma '), ("b", None), ("c", "tail ")]
    target = f"{scratch_dir}/export-text"
    frame = spark.createDataFrame(rows, "k string, v string")
    storage.write_csv_folder(frame, target)
    parts = [pd.read_csv(p) for p in sorted(__import__("glob").glob(f"{target}/part-*.csv"))]
    found = pd.concat(parts).replace({np.nan: None}).sort_values("k")
    assert [tuple(r) for r in found.itertuples(index=False)] == rows
    assert sorted(map(tuple, storage.read_csv_folder(spark, target, frame.schema).collect())) == rows


def test_readers_find_one_whole_result_while_it_is_replaced(spark, scratch_dir):
    target = f"{scratch_dir}/replaced"
    assert storage.latest_version(spark, target) is None
    frame = spark.range(0, 40, 1, 4)
    storage.add_csv_version(frame.withColumn("run", F.lit(0)), target)
    done, seen = threading.Event(), []

    def poll():
        while not done.is_set():
            found = storage.read_csv_folder(spark, storage.latest_version(spark, target), "id long, run int").collect()
            seen.append((len(found), len({r.run for r in found})))

    reader = threading.Thread(target=poll)
    reader.start()
    for run in range(1, 12):  # more than nine, so that names must sort as numbers
        storage.add_csv_version(frame.withColumn("run", F.lit(run)), target)
    done.set()
    reader.join()
    assert set(seen) == {(40, 1)}
    last = storage.read_csv_folder(spark, storage.latest_version(spark, target), "id long, run int")
    assert {r.run for r in last.collect()} == {11}


def test_changed_tables_are_seen(spark, scratch_dir):
    known, made = {}, []
    folder = f"{scratch_dir}/changing"
    logon = desktop(spark)[0]
    for n in (1, 1, 2):
        if n > len(made):
            logon.write.mode("append").parquet(f"{folder}/logon_events.parquet")
        jobs._of_current_tables(spark, folder, known, lambda: made.append(n))
    assert made == [1, 2]


def test_upkeep_of_one_source_at_a_time(spark, scratch_dir):
    logon, file, device = desktop(spark)
    store = WeeklyFeatureStore(spark, f"{scratch_dir}/upkeep")
    for i, batch in enumerate(
        [LogSources(device=device.limit(0)), LogSources(logon=logon), LogSources(file=file), LogSources(device=device)]
    ):
        store.ingest(batch, i)
    want = fe.to_long("CERT", fe.cert_weekly_features(logon, file, device)).collect()
    assert store.current().collect() == want
