"""Source profiling, validated loading, host graphs and estimates."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict, deque

import pytest
from pyspark.sql import functions as F

from lookout.operators import approx, quality
from lookout.operators import features as fe
from lookout.plans import jobs
from lookout.sources import loaders
from lookout.sources.tables import LogSources, read_sources
from tests.conftest import assert_same_rows, data_dir, duck

SCALE = "sf0.01"


@pytest.fixture(scope="module")
def tables(spark):
    base = data_dir(SCALE)
    return read_sources(spark, base), duck(base)


def test_quality_reports_match_sql(tables):
    src, con = tables
    assert_same_rows(quality.source_quality(src, jobs.COLLECTION_SPAN), quality.SOURCE_QUALITY_REPORT_SQL, con)
    assert_same_rows(quality.duplicate_audit(src), quality.DUPLICATE_EVENT_AUDIT_SQL, con)
    assert_same_rows(quality.hot_users(src), quality.HOT_USER_PROFILE_SQL, con)
    counts, rows = quality.quarantine_counts(src)
    assert_same_rows(counts, quality.QUARANTINE_INVALID_EVENTS_SQL, con)
    assert sum(r.n_rows for r in counts.collect()) == sum(df.count() for df in rows.values())
    assert_same_rows(quality.hour_profile(src), quality.OFFHOURS_EVENTS_SQL, con)


def test_schema_report(spark, tables):
    src, _ = tables
    rep = quality.schema_report(spark, src).collect()
    assert all(r.present and r.usable for r in rep)
    partial = LogSources(logon=src.logon.drop("time"))
    rep = {(r.source, r.column): r for r in quality.schema_report(spark, partial).collect()}
    assert not rep[("logon_events", "time")].present and not rep[("logon_events", "user")].usable
    assert not rep[("auth_log", "user")].present


def test_loaders_match_sql(spark, tables, scratch_dir):
    src, con = tables
    canon, quar = loaders.cert_events(src)
    assert_same_rows(canon, loaders.LOAD_CERT_SOURCES_SQL, con)
    total = src.logon.count() + src.file.count() + src.device.count()
    assert canon.count() + quar.count() == total
    canon, quar = loaders.auth_events(src.auth)
    assert_same_rows(canon, loaders.LOAD_AUTH_SOURCE_SQL, con)
    canon, quar = loaders.email_events(src.email)
    assert_same_rows(canon, loaders.LOAD_EMAIL_SOURCE_SQL, con)
    assert set(r.reason for r in quar.select("reason").distinct().collect()) <= {"missing_time", "missing_user"}
    back = loaders.write_loaded(canon, quar, f"{scratch_dir}/mail-load")
    assert back.count() == canon.count() and back.columns == canon.columns


def test_loader_rejects_missing_columns(tables):
    src, _ = tables
    with pytest.raises(ValueError, match="status"):
        loaders.auth_events(src.auth.drop("status"))


# --------------------------------------------------------------------------- graphs


def _ts(s):
    return dt.datetime.fromisoformat(s)


def _attempts(spark):
    # A made-up week of attempts: a chain A->B->C->A, a branch C->D, a failed
    # hop D->E, a '?' host and a second week where B only reaches F.
    rows = [
        ("u1", "2024-01-01 09:00:00", "A", "B", "Success"),
        ("u2", "2024-01-01 10:00:00", "B", "C", "Success"),
        ("u3", "2024-01-02 09:00:00", "C", "A", "OK"),
        ("u3", "2024-01-02 09:30:00", "C", "D", "Success"),
        ("u4", "2024-01-02 10:00:00", "D", "E", "Fail"),
        ("u4", "2024-01-02 11:00:00", "?", "E", "Success"),
        ("u5", "2024-01-03 11:00:00", "X", None, "Success"),
        ("u1", "2024-01-08 09:00:00", "B", "F", "Success"),
    ]
    df = spark.createDataFrame(
        [(u, _ts(t), s, d, st) for u, t, s, d, st in rows],
        "user string, time timestamp_ntz, src_host string, dst_host string, status string",
    )
    return df


def _bfs_reach(edges, starts):
    dist = {}
    q = deque()
    for s in starts:
        for n in edges.get(s, ()):
            if n not in dist:
                dist[n] = 1
                q.append(n)
    while q:
        h = q.popleft()
        for n in edges.get(h, ()):
            if n not in dist:
                dist[n] = dist[h] + 1
                q.append(n)
    return dist


def _ring(spark, n=400):
    """A made-up week: a ring of hosts with a few shortcuts, and one user for each host."""
    rows = [(f"u{i}", dt.date(2024, 1, 1), f"h{i}", f"h{(i + step) % n}", 1) for i in range(n) for step in (1, 7 + i % 40)]
    attempts = spark.createDataFrame(rows, "user string, week date, src_host string, dst_host string, success int")
    edges = defaultdict(set)
    for _, _, a, b, _ in rows:
        edges[a].add(b)
    found = {f"u{i}": _bfs_reach(edges, [f"h{i}"]) for i in range(n)}
    return attempts, {u: (1, len(d), max(d.values())) for u, d in found.items()}


# --------------------------------------------------------------------------- estimates


def test_distinct_estimates_within_bounds(tables):
    src, _ = tables
    exact = {(r.user, r.week): (r.uniq_src, r.uniq_dst) for r in fe.auth_weekly_features(src.auth).collect()}
    est = {(r.user, r.week): (r.uniq_src_est, r.uniq_dst_est) for r in approx.distinct_hosts(src.auth).collect()}
    assert est.keys() == exact.keys()
    for k, (es, ed) in est.items():
        for e, x in ((es, exact[k][0]), (ed, exact[k][1])):
            if x <= 1:
                assert e == x
            else:
                assert abs(e - x) <= 0.2 * x
    users = approx.active_users(src).collect()
    assert {r.source for r in users} == {"logon_events", "file_events", "device_events", "auth_log", "email_messages"}


def test_feature_quantiles_rank_bound(tables):
    src, _ = tables
    per_domain = fe.domain_features(src)
    out = approx.feature_quantiles(per_domain).collect()
    cert = sorted(r.unique_pcs for r in per_domain["CERT"].select("unique_pcs").collect())
    n = len(cert)
    for r in out:
        if r.domain == "CERT" and r.feature == "unique_pcs":
            lo = sum(1 for v in cert if v < r.value)
            hi = sum(1 for v in cert if v <= r.value)
            assert lo - 0.01 * n <= r.q * n <= hi + 0.01 * n
    assert len(out) == 4 * 18


def test_top_destinations_exact(tables):
    src, con = tables
    got = [(r.rank, r.dst_host, r.attempts_est) for r in approx.top_destinations(src.auth).collect()]
    want = con.execute(
        "SELECT dst_host, count(*) n FROM auth_log WHERE dst_host IS NOT NULL GROUP BY 1 ORDER BY n DESC, dst_host LIMIT 20"
    ).fetchall()
    assert [(g[1], g[2]) for g in got] == [(w[0], w[1]) for w in want]
    assert [g[0] for g in got] == list(range(1, len(want) + 1))


def test_fingerprint_audit_matches_exact(spark, tables):
    src, _ = tables
    exact = {r.source: tuple(r)[1:] for r in quality.duplicate_audit(src).collect()}
    quick = {r.source: tuple(r)[1:] for r in quality.duplicate_audit(src, fingerprint=True).collect()}
    assert exact == quick
    # Rows that differ only in where a null sits stay distinct.
    df = spark.createDataFrame([("a", None), (None, "a"), ("a", None)], "x string, y string")
    r = quality.duplicate_audit(LogSources(logon=df), fingerprint=True).collect()[0]
    assert (r.n_rows, r.n_distinct_rows, r.n_repeated_groups) == (3, 2, 1)


def test_sketched_profile_close_to_exact(tables):
    src, _ = tables
    exact = {(r.source, r.column): r for r in quality.source_quality(src, jobs.COLLECTION_SPAN).collect()}
    quick = {(r.source, r.column): r for r in quality.source_quality(src, jobs.COLLECTION_SPAN, exact_distinct=False).collect()}
    assert exact.keys() == quick.keys()
    for k, r in exact.items():
        assert (quick[k].n_rows, quick[k].n_null, quick[k].n_out_of_span) == (r.n_rows, r.n_null, r.n_out_of_span)
        assert abs(quick[k].n_distinct - r.n_distinct) <= max(1, 0.05 * r.n_distinct)
