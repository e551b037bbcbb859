"""Streaming jobs: arrival in pieces, late rows, repeats, a stop and a restart."""

from __future__ import annotations

import math
import os

import pyarrow.parquet as pq
import pytest

from lookout.operators import features as fe
from lookout.operators import rules as R
from lookout.sources import loaders
from lookout.sources.tables import TABLES, read_sources
from lookout.streaming import alerts as sa
from lookout.streaming import ingest as si
from tests.conftest import data_dir

KINDS = ["logon", "file", "device", "auth", "email"]


def _stage(base: str, target: str, pieces: int, upto: int) -> None:
    """Write each stored table as ``pieces`` files in a scrambled arrival order.

    The order puts later rows first (late rows of earlier weeks arrive after
    newer ones) and repeats one piece, so copies arrive too.  Only the first
    ``upto`` pieces of the order are written.
    """
    for kind in KINDS:
        t = pq.read_table(os.path.join(base, f"{TABLES[kind]}.parquet"))
        n = t.num_rows
        bounds = [round(i * n / pieces) for i in range(pieces + 1)]
        order = list(range(pieces - 1, -1, -2)) + list(range(pieces - 2, -1, -2)) + [0]
        folder = os.path.join(target, f"{TABLES[kind]}.parquet")
        os.makedirs(folder, exist_ok=True)
        for pos, i in enumerate(order[:upto]):
            path = os.path.join(folder, f"piece-{pos:03d}.parquet")
            if os.path.exists(path):
                continue
            pq.write_table(t.slice(bounds[i], bounds[i + 1] - bounds[i]), path)
            # Streams take files in modification-time order; make it the piece order.
            stamp = 1_700_000_000 + pos
            os.utime(path, (stamp, stamp))


def _as_set(df, cols):
    return {tuple(r[c] for c in cols) for r in df.select(*cols).collect()}


@pytest.fixture(scope="module")
def staged(tmp_path_factory):
    base = data_dir("sf0.001")
    root = tmp_path_factory.mktemp("arrivals")
    return base, str(root)


def test_ingest_and_alerts(spark, staged):
    base, root = staged
    src_dir = os.path.join(root, "src2")
    _stage(base, src_dir, pieces=4, upto=5)
    canonical, quarantine = os.path.join(root, "canon"), os.path.join(root, "quar")
    si.run_cert_ingest(spark, src_dir, canonical, quarantine, os.path.join(root, "ck-ingest"), files_per_trigger=1)
    whole = read_sources(spark, src_dir)
    want, bad = loaders.cert_events(whole)
    got = si.read_canonical(spark, canonical)
    cols = want.columns
    assert sorted(map(tuple, got.select(*cols).collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)
    assert spark.read.parquet(quarantine).count() == bad.count()

    alerts = os.path.join(root, "alerts")
    sa.run_rule_alerts(spark, src_dir, alerts, os.path.join(root, "ck-alerts"), files_per_trigger=1)
    sa.run_rule_alerts(spark, src_dir, alerts, os.path.join(root, "ck-alerts"), files_per_trigger=1)
    got = sa.read_alerts(spark, alerts)
    assert got.count() == got.select("key", "rule").distinct().count()
    ind = R.rule_indicators(R.user_week_evidence(fe.domain_features(whole)))
    expected = set()
    for r in ind.collect():
        for rule in sa.ALERTED_RULES:
            if r[rule]:
                expected.add((r.key, rule, R.TAGS[rule]))
    assert _as_set(got, ["key", "rule", "tag"]) == expected
