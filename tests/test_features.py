"""Weekly roll-ups: DuckDB comparisons on stored tables and hand-worked rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from lookout.operators import features as fe
from lookout.sources.tables import read_sources
from tests.conftest import assert_same_rows, data_dir, duck


@pytest.fixture(scope="module", params=["sf0.01"])
def tables(request, spark):
    base = data_dir(request.param)
    return read_sources(spark, base), duck(base)


def test_logon_file_device_counts(tables):
    src, con = tables
    assert_same_rows(fe.logon_weekly_counts(src.logon), fe.LOGON_WEEKLY_COUNTS_SQL, con)
    assert_same_rows(fe.file_weekly_counts(src.file), fe.FILE_WEEKLY_COUNTS_SQL, con)
    assert_same_rows(fe.device_weekly_counts(src.device), fe.DEVICE_WEEKLY_COUNTS_SQL, con)


def test_cert_features(tables):
    src, con = tables
    out = fe.cert_weekly_features(src.logon, src.file, src.device)
    assert out.columns == ["user", "week", *fe.CERT_FEATURES]
    assert_same_rows(out, fe.CERT_WEEKLY_FEATURES_SQL, con)


def test_auth_features(tables):
    src, con = tables
    assert_same_rows(fe.auth_weekly_features(src.auth), fe.AUTH_WEEKLY_FEATURES_SQL, con)
    assert_same_rows(fe.auth_status_outcomes(src.auth), fe.AUTH_SUCCESS_FLAG_SQL, con)


def test_email_parsing_and_features(tables):
    src, con = tables
    m = fe.email_messages(src.email)
    assert_same_rows(m.select("msg_id", "from", "user"), fe.EMAIL_SENDER_USER_SQL, con)
    assert_same_rows(m.select("msg_id", "date", "sent_at", "week"), fe.EMAIL_DATE_PARSE_SQL, con)
    assert_same_rows(m.select("msg_id", "body_len", "kw_hit"), fe.EMAIL_KEYWORD_FLAGS_SQL, con)
    assert_same_rows(fe.email_weekly_features(src.email), fe.EMAIL_WEEKLY_FEATURES_SQL, con)


def test_weekly_feature_table(tables):
    src, con = tables
    out = fe.weekly_feature_table(fe.domain_features(src))
    assert_same_rows(out, fe.WEEKLY_FEATURE_TABLE_SQL, con)


def _ts(s):
    return None if s is None else dt.datetime.fromisoformat(s)


def test_cert_hand_worked(spark):
    logon = spark.createDataFrame(
        [
            ("ann", _ts("2024-01-01 07:59:59"), "Logon", "P1"),
            ("ann", _ts("2024-01-01 08:00:00"), "LOGON", "P2"),
            ("ann", _ts("2024-01-03 19:59:59"), "Unlock", None),
            ("ann", _ts("2024-01-07 20:00:00"), "Logoff", "P1"),
            ("ann", _ts("2024-01-08 00:00:00"), "Logon", "P1"),
            ("ann", None, "Logon", "P9"),
            (None, _ts("2024-01-01 09:00:00"), "Logon", "P9"),
        ],
        "user string, time timestamp_ntz, activity string, pc string",
    )
    files = spark.createDataFrame(
        [
            ("ann", _ts("2024-01-02 10:00:00"), "Write", 100),
            ("ann", _ts("2024-01-02 11:00:00"), "Read", None),
            ("ann", _ts("2024-01-02 12:00:00"), None, 50),
            ("bob", _ts("2024-01-02 10:00:00"), "Write", 999),
        ],
        "user string, time timestamp_ntz, operation string, bytes bigint",
    )
    device = spark.createDataFrame(
        [("ann", _ts("2024-01-02 10:00:00"), "Mount"), ("ann", _ts("2024-01-02 11:00:00"), "Unmount")],
        "user string, time timestamp_ntz, action string",
    )
    got = {
        (r.user, r.week): tuple(r[c] for c in fe.CERT_FEATURES)
        for r in fe.cert_weekly_features(logon, files, device).collect()
    }
    assert got == {
        ("ann", dt.date(2024, 1, 1)): (2, 1, 2, 2, 2, 1, 150, 2, 1),
        ("ann", dt.date(2024, 1, 8)): (1, 0, 1, 1, 0, 0, 0, 0, 0),
    }
    # Without the logon anchor, bob's file-only week appears with zero logons.
    loose = fe.cert_weekly_features(logon, files, device, anchor_on_logon=False)
    assert loose.where(F.col("user") == "bob").count() == 1


def test_cert_fallbacks_for_absent_columns(spark):
    logon = spark.createDataFrame(
        [("ann", _ts("2024-01-01 09:00:00")), ("ann", _ts("2024-01-01 23:00:00"))], "user string, time timestamp_ntz"
    )
    files = spark.createDataFrame([("ann", _ts("2024-01-02 10:00:00"))], "user string, time timestamp_ntz")
    device = spark.createDataFrame([("ann", _ts("2024-01-02 10:00:00"))], "user string, time timestamp_ntz")
    r = fe.cert_weekly_features(logon, files, device).collect()[0]
    # logons and unique_pcs fall back to row counts, logoffs to 0; file_ops,
    # bytes_total and usb_events to row counts; writes and mounts to 0.
    assert tuple(r[c] for c in fe.CERT_FEATURES) == (2, 0, 2, 1, 1, 0, 1, 1, 0)


def test_lanl_hand_worked(spark):
    auth = spark.createDataFrame(
        [
            ("ann", _ts("2024-01-01 06:59:59"), "A", "X", "Success"),
            ("ann", _ts("2024-01-01 07:00:00"), "A", "Y", "OK"),
            ("ann", _ts("2024-01-01 20:59:59"), "B", "Y", "Fail"),
            ("ann", _ts("2024-01-01 21:00:00"), None, "Z", None),
        ],
        "user string, time timestamp_ntz, src_host string, dst_host string, status string",
    )
    r = fe.auth_weekly_features(auth).collect()[0]
    assert tuple(r[c] for c in fe.LANL_FEATURES) == (4, 2, 2, 3, 2, 0.5)


def test_enron_hand_worked(spark):
    email = spark.createDataFrame(
        [
            ("ann@x.org", "2024-01-01 09:00:00", "a", "I QUIT I quit"),
            ("ann@y.org", "2024-01-02 09:00:00", None, "frustrated"),
            ("ann@x.org", "2024-01-03 09:00:00", "b", None),
            ("ann@x.org", "2024-01-04 09:00:00", "c", "angry"),
            ("@x.org", "2024-01-04 09:00:00", "d", "quit"),
        ],
        "`from` string, date string, subject string, body string",
    )
    rows = fe.email_weekly_features(email).collect()
    assert [(r.user, r.week, r.emails, r.mean_len, r.kw_hits) for r in rows] == [
        ("ann", dt.date(2024, 1, 1), 3, 7.0, 2)
    ]


def test_mail_helpers_edge_cases(spark):
    # Made-up sender and date strings covering each accepted and rejected shape.
    df = spark.createDataFrame(
        [
            ("Name Surname <X@host>", "Mon, 6 Jan 2025 09:15:22 -0800 (PST)", "quit!"),
            ("<>", "1/6/2025 9:15:22", "quitting and complaint"),
            ("no-reply", "0000-00-00 00:00:00", "angry-and"),
            (" ", "N/A", "Frustrating"),
            ("@corp.example.com", "", "résign"),
            (None, None, None),
        ],
        "`from` string, date string, body string",
    )
    m = fe.email_messages(df).select("user", "sent_at", "kw_hit").collect()
    assert [r.user for r in m] == ["Name", "<", "no-reply", None, None, None]
    assert [r.sent_at for r in m] == [_ts("2025-01-06 09:15:22"), _ts("2025-01-06 09:15:22"), None, None, None, None]
    assert [r.kw_hit for r in m] == [1, 0, 1, 0, 0, 0]
