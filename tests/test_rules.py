"""Evidence, rules and tags: DuckDB comparisons and threshold edges."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lookout.operators import features as fe
from lookout.operators import rules as R
from lookout.sources.tables import read_sources
from tests.conftest import assert_same_rows, data_dir, duck


@pytest.fixture(scope="module")
def tables(spark):
    base = data_dir("sf0.01")
    src = read_sources(spark, base)
    return fe.domain_features(src), duck(base)


def test_evidence_and_universe(tables):
    per_domain, con = tables
    ev = R.user_week_evidence(per_domain)
    cols = ["key", "user", "week", *R.EVIDENCE_FEATURES, "in_cert", "in_lanl", "in_enron"]
    assert_same_rows(ev, R.EVIDENCE_WITH_FLAGS_SQL, con, cols)
    assert_same_rows(ev, R.USER_WEEK_EVIDENCE_SQL, con, ["key", "user", "week", *R.EVIDENCE_FEATURES])
    assert_same_rows(R.user_week_universe(per_domain), R.USER_WEEK_UNIVERSE_SQL, con)


def test_indicators_tags_and_counts(tables):
    per_domain, con = tables
    ind = R.rule_indicators(R.user_week_evidence(per_domain))
    assert_same_rows(ind, R.RULE_INDICATORS_SQL, con)
    tags = R.mitre_tags(ind)
    assert_same_rows(tags, R.MITRE_TAGS_SQL, con)
    assert_same_rows(R.rule_fire_counts(ind), R.RULE_FIRE_COUNTS_SQL, con)
    assert_same_rows(R.tag_counts(tags), R.TAG_COUNTS_ALL_WEEKS_SQL, con)
    # Every rule fires somewhere in the stored tables, and tag lists are never null.
    counts = {r.rule: r.n_weeks for r in R.rule_fire_counts(ind).collect()}
    assert set(counts) == set(R.RULE_NAMES)
    assert tags.where(F.col("mitre_tags").isNull()).count() == 0


def test_rule_threshold_edges(spark):
    # Each rule at its threshold, just below it, and a key with no evidence.
    cols = R.EVIDENCE_FEATURES
    at = dict.fromkeys(cols, None)
    at.update(offhour_logons=3, unique_pcs=4, file_writes=40, file_ops=0, bytes_total=500_000_000,
              usb_mounts=1, auth_events=10, auth_success=4, night_auth=5, uniq_src=5, uniq_dst=0,
              success_rate=0.74, kw_hits=5, emails=80)
    below = dict.fromkeys(cols, None)
    below.update(offhour_logons=2, unique_pcs=3, file_writes=39, file_ops=99, bytes_total=499_999_999,
                 usb_mounts=0, auth_events=10, auth_success=5, night_auth=4, uniq_src=4, uniq_dst=6,
                 success_rate=0.75, kw_hits=4, emails=79)
    empty = dict.fromkeys(cols, None)
    schema = ", ".join(["key string"] + [f"{c} {'double' if c in ('success_rate', 'mean_len') else 'bigint'}" for c in cols])
    rows = [("at", *[at[c] for c in cols]), ("below", *[below[c] for c in cols]), ("none", *[empty[c] for c in cols])]
    out = {r.key: r for r in R.rule_indicators(spark.createDataFrame(rows, schema)).collect()}
    assert all(out["at"][n] for n in R.RULE_NAMES)
    assert not any(out["below"][n] for n in R.RULE_NAMES)
    assert not any(out["none"][n] for n in R.RULE_NAMES)
    tags = R.mitre_tags(R.rule_indicators(spark.createDataFrame(rows, schema))).collect()
    by_key = {r.key: r.mitre_tags for r in tags}
    assert by_key["none"] == []
    assert by_key["at"] == sorted(set(R.TAGS.values()))
    assert len(by_key["at"]) == 11


def test_fire_counts_by_week(tables):
    per_domain, con = tables
    ev = R.with_indicators(R.user_week_evidence(per_domain))
    out = R.rule_fire_counts_by_week(ev)
    assert_same_rows(out, R.RULE_FIRE_COUNTS_BY_WEEK_SQL, con)
    totals = {}
    for r in out.collect():
        totals[r.rule] = totals.get(r.rule, 0) + r.n_weeks
    assert totals == {r.rule: r.n_weeks for r in R.rule_fire_counts(R.rule_indicators(R.user_week_evidence(per_domain))).collect()}


def test_user_tag_summary(tables):
    per_domain, con = tables
    ev = R.user_week_evidence(per_domain)
    out = R.user_tag_summary(ev)
    assert_same_rows(out, R.USER_TAG_SUMMARY_SQL, con)
    assert out.count() == ev.select("user").distinct().count()
