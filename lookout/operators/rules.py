"""User-week evidence across domains, threshold rules and ATT&CK-style tags.

The eleven rules read the raw weekly measures (a missing measure counts as
0) and each one maps to a tag ``tactic | technique (id)``.  Rules, tags and
the evidence pivot are plain column expressions: no Python runs per row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lookout.functions import entity_key, sorted_distinct
from lookout.operators.features import (
    AUTH_WEEKLY_FEATURES_SQL,
    CERT_FEATURES,
    CERT_WEEKLY_FEATURES_SQL,
    DOMAIN_FEATURES,
    DOMAINS,
    EMAIL_WEEKLY_FEATURES_SQL,
    ENRON_FEATURES,
    LANL_FEATURES,
)

EVIDENCE_FEATURES = CERT_FEATURES + LANL_FEATURES + ENRON_FEATURES


@dataclass(frozen=True)
class Rule:
    name: str
    tactic: str
    technique: str
    tech_id: str

    @property
    def tag(self) -> str:
        return f"{self.tactic} | {self.technique} ({self.tech_id})"


# The rule catalog: indicator name, tactic, technique and technique id.  The
# labels are a replaceable default; two have no technique id ("—").
RULES = [
    Rule("offhours_access", "Credential Access", "Valid Accounts", "T1078"),
    Rule("multi_host_access", "Lateral Movement", "Remote Services / Lateral Movement", "T1021"),
    Rule("write_burst", "Collection", "Data from Local System", "T1005"),
    Rule("large_bytes", "Exfiltration", "Exfiltration Over Network", "T1041"),
    Rule("usb_activity", "Exfiltration", "Exfiltration via Removable Media", "T1052"),
    Rule("auth_fail_spike", "Credential Access", "Brute Force", "T1110"),
    Rule("low_success_rate", "Credential Access", "Password Spraying/Guessing", "T1110"),
    Rule("night_auth_spike", "Defense Evasion", "Use of Unusual Hours", "T1036"),
    Rule("host_sprawl", "Lateral Movement", "Internal Pivoting / Discovery", "T1046"),
    Rule("neg_keyword_spike", "Collection", "Sensitive Data Signals in Email", "—"),
    Rule("email_surge", "Collection", "Bulk Emailing (Staging)", "—"),
]
RULE_NAMES = [r.name for r in RULES]
TAGS = {r.name: r.tag for r in RULES}

# Thresholds of the rules; each fires when its measure reaches the value,
# except the success rate, which fires strictly below it.
THRESHOLDS = {
    "offhour_logons": 3,
    "unique_pcs": 4,
    "file_writes": 40,
    "file_ops": 100,
    "bytes_total": 500_000_000,
    "usb_mounts": 1,
    "auth_failures": 6,
    "success_rate": 0.75,
    "night_auth": 5,
    "uniq_src": 5,
    "uniq_dst": 7,
    "kw_hits": 5,
    "emails": 80,
}


def _nz(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(0))


def rule_conditions(th: dict[str, float] | None = None) -> dict[str, Column]:
    """Boolean column per rule over the evidence columns (never null)."""
    t = {**THRESHOLDS, **(th or {})}
    return {
        "offhours_access": _nz("offhour_logons") >= t["offhour_logons"],
        "multi_host_access": _nz("unique_pcs") >= t["unique_pcs"],
        "write_burst": (_nz("file_writes") >= t["file_writes"]) | (_nz("file_ops") >= t["file_ops"]),
        "large_bytes": _nz("bytes_total") >= t["bytes_total"],
        "usb_activity": _nz("usb_mounts") >= t["usb_mounts"],
        "auth_fail_spike": F.coalesce(F.col("auth_events") - F.col("auth_success"), F.lit(0)) >= t["auth_failures"],
        # Without authentication evidence there is no success rate to judge.
        "low_success_rate": F.coalesce(F.col("success_rate") < t["success_rate"], F.lit(False)),
        "night_auth_spike": _nz("night_auth") >= t["night_auth"],
        "host_sprawl": (_nz("uniq_src") >= t["uniq_src"]) | (_nz("uniq_dst") >= t["uniq_dst"]),
        "neg_keyword_spike": _nz("kw_hits") >= t["kw_hits"],
        "email_surge": _nz("emails") >= t["emails"],
    }


def tags_column(rule_cols: list[str] | None = None) -> Column:
    """Sorted distinct tags of the rules that fire on the row; empty if none."""
    names = rule_cols or RULE_NAMES
    return sorted_distinct(F.array(*[F.when(F.col(n), F.lit(TAGS[n])) for n in names]))


def _aligned_rows(per_domain: dict[str, DataFrame]) -> DataFrame:
    """Each domain's rows padded to all evidence columns, stacked."""
    parts = []
    for d in DOMAINS:
        if d not in per_domain:
            continue
        own = set(DOMAIN_FEATURES[d])
        cols = [F.col("user"), F.col("week")]
        cols += [F.lit(d == dd).alias(f"in_{dd.lower()}") for dd in DOMAINS]
        for c in EVIDENCE_FEATURES:
            dtype = "double" if c in ("success_rate", "mean_len") else "long"
            cols.append((F.col(c) if c in own else F.lit(None)).cast(dtype).alias(c))
        parts.append(per_domain[d].select(*cols))
    if not parts:
        raise ValueError("no domain has usable sources")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def user_week_evidence(per_domain: dict[str, DataFrame]) -> DataFrame:
    """All eighteen raw measures of every user-week in one wide row.

    The domains are stacked and pivoted with one aggregation keyed by
    ``(user, week)`` (each domain has at most one row per key), which costs a
    single shuffle where two full outer joins would cost two.  Measures of a
    domain without a row stay null.
    """
    rows = _aligned_rows(per_domain)
    aggs = [F.max(f"in_{d.lower()}").alias(f"in_{d.lower()}") for d in DOMAINS]
    aggs += [F.max(c).alias(c) for c in EVIDENCE_FEATURES]
    return rows.groupBy("user", "week").agg(*aggs).withColumn("key", entity_key("user", "week"))


def user_week_universe(per_domain: dict[str, DataFrame]) -> DataFrame:
    """Every user-week seen in any domain, its key and which domains saw it."""
    keys = []
    for d in DOMAINS:
        if d in per_domain:
            keys.append(
                per_domain[d].select("user", "week", *[F.lit(d == dd).alias(f"in_{dd.lower()}") for dd in DOMAINS])
            )
    rows = keys[0]
    for k in keys[1:]:
        rows = rows.unionByName(k)
    flags = [f"in_{d.lower()}" for d in DOMAINS]
    g = rows.groupBy("user", "week").agg(*[F.max(f).alias(f) for f in flags])
    return g.select(
        entity_key("user", "week").alias("key"),
        "user",
        "week",
        *flags,
        sum(F.col(f).cast("int") for f in flags).alias("domains"),
    )


def with_indicators(evidence: DataFrame, thresholds: dict[str, float] | None = None) -> DataFrame:
    """Add the eleven rule columns to rows that carry evidence columns."""
    conds = rule_conditions(thresholds)
    return evidence.withColumns({n: conds[n] for n in RULE_NAMES})


def rule_indicators(evidence: DataFrame) -> DataFrame:
    """``key`` and the eleven indicators of each evidence row."""
    return with_indicators(evidence).select("key", *RULE_NAMES)


def mitre_tags(indicators: DataFrame) -> DataFrame:
    """``key`` and the sorted distinct tags of the rules each row fires."""
    return indicators.select("key", tags_column().alias("mitre_tags"))


def rule_fire_counts(indicators: DataFrame) -> DataFrame:
    """User-weeks firing each rule and their share of all user-weeks.

    One aggregation over the indicator table, then an unpivot of the
    one-row result; rules that never fire report 0.
    """
    totals = indicators.agg(
        F.count(F.lit(1)).alias("_n"), *[F.count_if(F.col(n)).alias(n) for n in RULE_NAMES]
    )
    stack = ", ".join(f"'{n}', `{n}`" for n in RULE_NAMES)
    return totals.selectExpr(f"stack({len(RULE_NAMES)}, {stack}) AS (rule, n_weeks)", "_n").select(
        "rule", F.col("n_weeks").cast("long").alias("n_weeks"), (F.col("n_weeks") / F.col("_n")).alias("share")
    )


def tag_counts(tagged: DataFrame, tags_col: str = "mitre_tags") -> DataFrame:
    """Rows holding each tag, over the rows of ``tagged``; null lists add nothing."""
    return (
        tagged.select(F.explode(F.coalesce(F.col(tags_col), F.array().cast("array<string>"))).alias("tag"))
        .groupBy("tag")
        .agg(F.count(F.lit(1)).alias("count"))
    )


# --------------------------------------------------------------------------- DuckDB statements
# DuckDB statements over the stored tables stating what the jobs above return.

EVIDENCE_WITH_FLAGS_SQL = f"""
WITH c AS ({CERT_WEEKLY_FEATURES_SQL}), l AS ({AUTH_WEEKLY_FEATURES_SQL}), e AS ({EMAIL_WEEKLY_FEATURES_SQL}),
u AS (SELECT "user", week FROM c UNION SELECT "user", week FROM l UNION SELECT "user", week FROM e)
SELECT u."user" || '|' || strftime(u.week, '%Y-%m-%d') AS "key", u."user", u.week,
       c.logons, c.logoffs, c.unique_pcs, c.offhour_logons, c.file_ops, c.file_writes, c.bytes_total,
       c.usb_events, c.usb_mounts,
       l.auth_events, l.auth_success, l.uniq_src, l.uniq_dst, l.night_auth, l.success_rate,
       e.emails, e.mean_len, e.kw_hits,
       c."user" IS NOT NULL AS in_cert, l."user" IS NOT NULL AS in_lanl, e."user" IS NOT NULL AS in_enron
FROM u LEFT JOIN c ON u."user" = c."user" AND u.week = c.week
       LEFT JOIN l ON u."user" = l."user" AND u.week = l.week
       LEFT JOIN e ON u."user" = e."user" AND u.week = e.week
"""

USER_WEEK_EVIDENCE_SQL = (
    'SELECT "key", "user", week, ' + ", ".join(EVIDENCE_FEATURES) + f" FROM ({EVIDENCE_WITH_FLAGS_SQL})"
)

USER_WEEK_UNIVERSE_SQL = f"""
SELECT "key", "user", week, in_cert, in_lanl, in_enron,
       CAST(in_cert AS INTEGER) + CAST(in_lanl AS INTEGER) + CAST(in_enron AS INTEGER) AS domains
FROM ({EVIDENCE_WITH_FLAGS_SQL})
"""

RULE_SQL = {
    "offhours_access": "coalesce(offhour_logons, 0) >= 3",
    "multi_host_access": "coalesce(unique_pcs, 0) >= 4",
    "write_burst": "(coalesce(file_writes, 0) >= 40 OR coalesce(file_ops, 0) >= 100)",
    "large_bytes": "coalesce(bytes_total, 0) >= 500000000",
    "usb_activity": "coalesce(usb_mounts, 0) >= 1",
    "auth_fail_spike": "coalesce(auth_events - auth_success, 0) >= 6",
    "low_success_rate": "coalesce(success_rate < 0.75, false)",
    "night_auth_spike": "coalesce(night_auth, 0) >= 5",
    "host_sprawl": "(coalesce(uniq_src, 0) >= 5 OR coalesce(uniq_dst, 0) >= 7)",
    "neg_keyword_spike": "coalesce(kw_hits, 0) >= 5",
    "email_surge": "coalesce(emails, 0) >= 80",
}

RULE_INDICATORS_SQL = (
    "SELECT \"key\", "
    + ", ".join(f"{cond} AS {name}" for name, cond in RULE_SQL.items())
    + f" FROM ({USER_WEEK_EVIDENCE_SQL})"
)

MITRE_TAGS_SQL = (
    "SELECT \"key\", list_sort(list_distinct(list_filter(["
    + ", ".join(f"CASE WHEN {n} THEN '{TAGS[n]}' END" for n in RULE_NAMES)
    + f"], lambda x: x IS NOT NULL))) AS mitre_tags FROM ({RULE_INDICATORS_SQL})"
)

RULE_FIRE_COUNTS_SQL = (
    f"WITH r AS ({RULE_INDICATORS_SQL}) "
    + " UNION ALL ".join(
        f"SELECT '{n}' AS rule, CAST(count(*) FILTER (WHERE {n}) AS BIGINT) AS n_weeks, "
        f"count(*) FILTER (WHERE {n}) / count(*) AS share FROM r"
        for n in RULE_NAMES
    )
)

TAG_COUNTS_ALL_WEEKS_SQL = f"""
SELECT tag, CAST(count(*) AS BIGINT) AS "count"
FROM (SELECT unnest(mitre_tags) AS tag FROM ({MITRE_TAGS_SQL})) GROUP BY tag
"""

AUTH_BRUTE_FORCE_WEEKS_SQL = f"""
WITH a AS ({AUTH_WEEKLY_FEATURES_SQL}),
f AS (SELECT "user" || '|' || strftime(week, '%Y-%m-%d') AS "key", auth_events - auth_success AS failures, *,
             {RULE_SQL["auth_fail_spike"]} AS r6, {RULE_SQL["low_success_rate"]} AS r7,
             {RULE_SQL["night_auth_spike"]} AS r8, {RULE_SQL["host_sprawl"]} AS r9 FROM a)
SELECT "key", failures, auth_events, success_rate, night_auth, uniq_src, uniq_dst,
       list_sort(list_filter([CASE WHEN r6 THEN '{TAGS["auth_fail_spike"]}' END,
                              CASE WHEN r7 THEN '{TAGS["low_success_rate"]}' END,
                              CASE WHEN r8 THEN '{TAGS["night_auth_spike"]}' END,
                              CASE WHEN r9 THEN '{TAGS["host_sprawl"]}' END], lambda x: x IS NOT NULL)) AS tags
FROM f WHERE r6 OR r7 OR r8 OR r9
ORDER BY failures DESC, "key" ASC LIMIT 30
"""

USB_EXFIL_WEEKS_SQL = f"""
SELECT "user" || '|' || strftime(week, '%Y-%m-%d') AS "key", "user", week, usb_mounts, bytes_total, file_writes
FROM ({CERT_WEEKLY_FEATURES_SQL}) WHERE usb_mounts >= 1 AND bytes_total >= 500000000
"""


def rule_fire_counts_by_week(indicators_with_week: DataFrame) -> DataFrame:
    """``week, rule, n_weeks, share``: user-weeks of each week firing each rule.

    One aggregation per week over the indicator rows, then an unpivot; rules
    that never fire in a week report 0.
    """
    per_week = indicators_with_week.groupBy("week").agg(
        F.count(F.lit(1)).alias("_n"), *[F.count_if(F.col(n)).alias(n) for n in RULE_NAMES]
    )
    stack = ", ".join(f"'{n}', `{n}`" for n in RULE_NAMES)
    return per_week.selectExpr("week", f"stack({len(RULE_NAMES)}, {stack}) AS (rule, n_weeks)", "_n").select(
        "week", "rule", F.col("n_weeks").cast("long").alias("n_weeks"), (F.col("n_weeks") / F.col("_n")).alias("share")
    )


RULE_FIRE_COUNTS_BY_WEEK_SQL = (
    "WITH r AS (SELECT week, "
    + ", ".join(f"{cond} AS {name}" for name, cond in RULE_SQL.items())
    + f" FROM ({EVIDENCE_WITH_FLAGS_SQL})) "
    + " UNION ALL ".join(
        f"SELECT week, '{n}' AS rule, CAST(count(*) FILTER (WHERE {n}) AS BIGINT) AS n_weeks, "
        f"count(*) FILTER (WHERE {n}) / count(*) AS share FROM r GROUP BY week"
        for n in RULE_NAMES
    )
)


def user_tag_summary(evidence: DataFrame) -> DataFrame:
    """``user, n_weeks, n_tagged_weeks, tags``: each user's weeks and the tags they ever fired.

    Tags are exploded before the per-user set is built, so a user's state is
    bounded by the eleven tags however many weeks the user has.
    """
    tagged = with_indicators(evidence).select("user", tags_column().alias("tags"))
    counts = tagged.groupBy("user").agg(
        F.count(F.lit(1)).alias("n_weeks"), F.count_if(F.size("tags") > 0).alias("n_tagged_weeks")
    )
    sets = (
        tagged.select("user", F.explode("tags").alias("tag"))
        .groupBy("user")
        .agg(F.array_sort(F.collect_set("tag")).alias("tags"))
    )
    return counts.join(sets, "user", "left").select(
        "user",
        "n_weeks",
        "n_tagged_weeks",
        F.coalesce(F.col("tags"), F.array().cast("array<string>")).alias("tags"),
    )


USER_TAG_SUMMARY_SQL = (
    'WITH r AS (SELECT "user", list_filter(['
    + ", ".join(f"CASE WHEN {RULE_SQL[n]} THEN '{TAGS[n]}' END" for n in RULE_NAMES)
    + f"], lambda x: x IS NOT NULL) AS tags FROM ({EVIDENCE_WITH_FLAGS_SQL})) "
    + 'SELECT "user", CAST(count(*) AS BIGINT) AS n_weeks, '
    + "CAST(count(*) FILTER (WHERE len(tags) > 0) AS BIGINT) AS n_tagged_weeks, "
    + 'list_sort(list_distinct(flatten(list(tags)))) AS tags FROM r GROUP BY "user"'
)
