"""Weekly per-user feature roll-ups of the three domains.

* Desktop (``CERT``): logon, file and removable-device logs give nine
  measures per user-week.
* Authentication (``LANL``): six measures per source account and week.
* Mail (``ENRON``): three measures per sender and week.

A week is the Monday-to-Sunday calendar week, named by its Monday.  Rows
without a user or time are ignored and repeated rows count every time.  All
roll-ups are hash aggregations keyed by ``(user, week)``: partial aggregation
runs before the shuffle, so a very busy account costs one partial row per
input partition, not one row per event.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lookout.functions import (
    AUTH_HOURS,
    DESKTOP_HOURS,
    body_length,
    entity_key,
    keyword_hit,
    mail_timestamp,
    off_hours,
    safe_ratio,
    sender_user,
    success_flag,
    week_start,
    word_is,
)
from lookout.sources.tables import REQUIRED, LogSources, normalize_columns

log = logging.getLogger("lookout")

# Measures of each domain, in model order.
CERT_FEATURES = [
    "logons",
    "logoffs",
    "unique_pcs",
    "offhour_logons",
    "file_ops",
    "file_writes",
    "bytes_total",
    "usb_events",
    "usb_mounts",
]
LANL_FEATURES = ["auth_events", "auth_success", "uniq_src", "uniq_dst", "night_auth", "success_rate"]
ENRON_FEATURES = ["emails", "mean_len", "kw_hits"]
DOMAIN_FEATURES = {"CERT": CERT_FEATURES, "LANL": LANL_FEATURES, "ENRON": ENRON_FEATURES}
DOMAINS = list(DOMAIN_FEATURES)


def _count_if(cond) -> F.Column:
    return F.sum(F.when(cond, F.lit(1)).otherwise(F.lit(0))).cast("long")


def timed_events(df: DataFrame, kind: str) -> DataFrame:
    """Rows of a desktop or auth source with a user and a time, plus ``week``."""
    df = normalize_columns(df, kind)
    if missing := [c for c in ("user", "time") if c not in df.columns]:
        raise ValueError(f"{kind} source lacks {missing}")
    # df["user"] and not F.col("user"): without that column, the latter is the session's login name.
    return df.where(df["user"].isNotNull() & df["time"].isNotNull()).withColumn("week", week_start("time"))


# --------------------------------------------------------------------------- desktop


def logon_weekly_counts(logon: DataFrame) -> DataFrame:
    """Logons, logoffs, distinct workstations and off-hours rows per user-week."""
    ev = timed_events(logon, "logon")
    has_act, has_pc = "activity" in ev.columns, "pc" in ev.columns
    return ev.groupBy("user", "week").agg(
        F.count(F.lit(1)).alias("n_rows"),
        (_count_if(word_is("activity", "logon")) if has_act else F.count(F.lit(1))).alias("logons"),
        (_count_if(word_is("activity", "logoff")) if has_act else F.lit(0).cast("long")).alias("logoffs"),
        (F.count_distinct("pc") if has_pc else F.count(F.lit(1))).alias("unique_pcs"),
        _count_if(off_hours("time", DESKTOP_HOURS)).alias("offhour_logons"),
    )


def file_weekly_counts(files: DataFrame) -> DataFrame:
    """File operations, writes and bytes moved per user-week."""
    ev = timed_events(files, "file")
    has_op, has_bytes = "operation" in ev.columns, "bytes" in ev.columns
    ops = F.count("operation") if has_op else F.count(F.lit(1))
    return ev.groupBy("user", "week").agg(
        ops.alias("file_ops"),
        (_count_if(word_is("operation", "write")) if has_op else F.lit(0).cast("long")).alias("file_writes"),
        (F.coalesce(F.sum("bytes"), F.lit(0)).cast("long") if has_bytes else ops).alias("bytes_total"),
    )


def device_weekly_counts(device: DataFrame) -> DataFrame:
    """Removable-media events and mounts per user-week."""
    ev = timed_events(device, "device")
    has_act = "action" in ev.columns
    return ev.groupBy("user", "week").agg(
        (F.count("action") if has_act else F.count(F.lit(1))).alias("usb_events"),
        (_count_if(word_is("action", "mount")) if has_act else F.lit(0).cast("long")).alias("usb_mounts"),
    )


def distinct_count(c: str, exact: bool = True) -> F.Column:
    """Distinct non-null values; ``size(collect_set)`` where streaming needs it."""
    return F.count_distinct(c) if exact else F.size(F.collect_set(c)).cast("long")


def cert_weekly_features(
    logon: DataFrame, files: DataFrame, device: DataFrame, anchor_on_logon: bool = True
) -> DataFrame:
    """The nine desktop measures per user-week.

    The three logs are projected to one narrow shape and rolled up together
    in a single aggregation, which replaces three roll-ups and two joins by
    one shuffle.  With ``anchor_on_logon`` (the default) only user-weeks with
    a logon row are kept, so file or device activity in a week without a
    logon row is dropped; otherwise every user-week of any log is kept.
    """
    out = cert_rollup(cert_rows(logon, files, device))
    if anchor_on_logon:
        out = out.where(F.col("n_logon_rows") > 0)
    return out.select("user", "week", *CERT_FEATURES)


def cert_rows(logon: DataFrame, files: DataFrame, device: DataFrame) -> DataFrame:
    """The three desktop logs projected to one narrow shape and stacked."""
    lg = timed_events(logon, "logon")
    fl = timed_events(files, "file")
    dv = timed_events(device, "device")
    one, zero, none_l, none_s = F.lit(1), F.lit(0), F.lit(None).cast("long"), F.lit(None).cast("string")

    def flag(cond):
        return F.when(cond, one).otherwise(zero)

    has_act, has_pc = "activity" in lg.columns, "pc" in lg.columns
    has_op, has_bytes = "operation" in fl.columns, "bytes" in fl.columns
    has_action = "action" in dv.columns

    def shape(src, pc, logon_hit, logoff_hit, off, op, write, nbytes, act, mount):
        return [
            F.col("user"),
            F.col("time").cast("timestamp_ntz").alias("time"),
            F.col("week"),
            F.lit(src).alias("src"),
            pc.alias("pc"),
            logon_hit.alias("logon_hit"),
            logoff_hit.alias("logoff_hit"),
            off.alias("off"),
            op.alias("op"),
            write.alias("write"),
            nbytes.alias("nbytes"),
            act.alias("act"),
            mount.alias("mount"),
        ]

    logon_rows = lg.select(
        *shape(
            0,
            F.col("pc") if has_pc else none_s,
            flag(word_is("activity", "logon")) if has_act else one,
            flag(word_is("activity", "logoff")) if has_act else zero,
            flag(off_hours("time", DESKTOP_HOURS)),
            zero,
            zero,
            none_l,
            zero,
            zero,
        )
    )
    op_present = flag(F.col("operation").isNotNull()) if has_op else one
    file_rows = fl.select(
        *shape(
            1,
            none_s,
            zero,
            zero,
            zero,
            op_present,
            flag(word_is("operation", "write")) if has_op else zero,
            F.col("bytes").cast("long") if has_bytes else op_present.cast("long"),
            zero,
            zero,
        )
    )
    device_rows = dv.select(
        *shape(
            2,
            none_s,
            zero,
            zero,
            zero,
            zero,
            zero,
            none_l,
            flag(F.col("action").isNotNull()) if has_action else one,
            flag(word_is("action", "mount")) if has_action else zero,
        )
    )
    # Without a workstation column, distinct workstations fall back to logon rows.
    return logon_rows.unionByName(file_rows).unionByName(device_rows).withColumn("pc_known", F.lit(has_pc))


def cert_rollup(rows: DataFrame, exact_distinct: bool = True) -> DataFrame:
    """Roll stacked desktop rows up per user-week; keeps ``n_logon_rows``."""
    n_logon = _count_if(F.col("src") == 0)
    return rows.groupBy("user", "week").agg(
        n_logon.alias("n_logon_rows"),
        F.sum("logon_hit").cast("long").alias("logons"),
        F.sum("logoff_hit").cast("long").alias("logoffs"),
        F.when(F.max("pc_known"), distinct_count("pc", exact_distinct)).otherwise(n_logon).alias("unique_pcs"),
        F.sum("off").cast("long").alias("offhour_logons"),
        F.sum("op").cast("long").alias("file_ops"),
        F.sum("write").cast("long").alias("file_writes"),
        F.coalesce(F.sum("nbytes"), F.lit(0)).cast("long").alias("bytes_total"),
        F.sum("act").cast("long").alias("usb_events"),
        F.sum("mount").cast("long").alias("usb_mounts"),
    )


# --------------------------------------------------------------------------- authentication


def auth_attempts(auth: DataFrame, named_only: bool = True) -> DataFrame:
    """Canonical attempts: ``user, time, week, src_host, dst_host, success``.

    With ``named_only=False``, attempts without a user are kept too.

    ``success`` is taken from a 0/1 ``success`` column when there is one,
    else derived from ``status``; it is null when neither exists.
    """
    if named_only:
        ev = timed_events(auth, "auth")
    else:
        ev = normalize_columns(auth, "auth").where(F.col("time").isNotNull()).withColumn("week", week_start("time"))
    if "success" in ev.columns:
        success = F.col("success").cast("int")
    elif "status" in ev.columns:
        success = success_flag("status")
    else:
        success = F.lit(None).cast("int")
    cols = [F.col("user"), F.col("time"), F.col("week")]
    for host in ("src_host", "dst_host"):
        cols.append(F.col(host) if host in ev.columns else F.lit(None).cast("string").alias(host))
    return ev.select(*cols, success.alias("success"))


def auth_weekly_features(auth: DataFrame, exact_distinct: bool = True) -> DataFrame:
    """The six authentication measures per source account and week."""
    ev = normalize_columns(auth, "auth")
    has_outcome = "success" in ev.columns or "status" in ev.columns
    has_src, has_dst = "src_host" in ev.columns, "dst_host" in ev.columns
    a = auth_attempts(ev)
    rows = F.count(F.lit(1))
    g = a.groupBy("user", "week").agg(
        (F.count("success") if has_outcome else rows).alias("auth_events"),
        (F.coalesce(F.sum("success"), F.lit(0)).cast("long") if has_outcome else rows).alias("auth_success"),
        (distinct_count("src_host", exact_distinct) if has_src else rows).alias("uniq_src"),
        (distinct_count("dst_host", exact_distinct) if has_dst else rows).alias("uniq_dst"),
        _count_if(off_hours("time", AUTH_HOURS)).alias("night_auth"),
    )
    return g.withColumn("success_rate", safe_ratio("auth_success", "auth_events"))


def auth_status_outcomes(auth: DataFrame) -> DataFrame:
    """Rows per distinct raw status value, with the outcome each one maps to."""
    ev = normalize_columns(auth, "auth")
    return ev.groupBy("status").agg(F.count(F.lit(1)).alias("n_rows")).select(
        "status", success_flag("status").alias("success"), "n_rows"
    )


# --------------------------------------------------------------------------- mail


def email_with_user(email: DataFrame) -> DataFrame:
    """Mail rows with the canonical ``user`` column.

    A ``user`` column that already exists is kept; otherwise the user is the
    leading run of the sender address (see ``sender_user``).
    """
    e = normalize_columns(email, "email")
    if "user" in e.columns:
        return e
    if "from" not in e.columns:
        raise ValueError("mail source has neither a user nor a sender column")
    return e.withColumn("user", sender_user("from"))


def email_messages(email: DataFrame) -> DataFrame:
    """Every message with its user, parsed send time, week, length and keyword flag."""
    e = email_with_user(email)
    if "date" not in e.columns:
        raise ValueError("mail source has no date column")
    has_body = "body" in e.columns
    sent = mail_timestamp("date") if dict(e.dtypes)["date"] == "string" else F.col("date").cast("timestamp_ntz")
    e = e.withColumn("sent_at", sent).withColumn("week", week_start("sent_at"))
    return e.withColumn("body_len", body_length("body") if has_body else F.lit(0).cast("long")).withColumn(
        "kw_hit", keyword_hit("body") if has_body else F.lit(0)
    )


def email_weekly_features(email: DataFrame) -> DataFrame:
    """The three mail measures per sender and week."""
    m = email_messages(email)
    has_subject = "subject" in m.columns
    valid = m.where(F.col("user").isNotNull() & F.col("sent_at").isNotNull())
    return valid.groupBy("user", "week").agg(
        (F.count("subject") if has_subject else F.count(F.lit(1))).alias("emails"),
        F.avg("body_len").alias("mean_len"),
        F.coalesce(F.sum("kw_hit"), F.lit(0)).cast("long").alias("kw_hits"),
    )


# --------------------------------------------------------------------------- all domains


def domain_features(src: LogSources) -> dict[str, DataFrame]:
    """Typed weekly feature tables of every domain whose sources are usable; the reason for each skipped one is logged."""
    out: dict[str, DataFrame] = {}
    if _usable(src, "CERT", ("logon", "file", "device")):
        out["CERT"] = cert_weekly_features(src.logon, src.file, src.device)
    if _usable(src, "LANL", ("auth",)):
        out["LANL"] = auth_weekly_features(src.auth)
    if _usable(src, "ENRON", ("email",)):
        out["ENRON"] = email_weekly_features(src.email)
    return out


def _usable(src: LogSources, domain: str, kinds: tuple[str, ...]) -> bool:
    """Whether every source of ``domain`` is present with its required columns, aliases resolved."""
    for kind in kinds:
        df = getattr(src, kind)
        if df is None:
            log.info("%s skipped: no %s source", domain, kind)
            return False
        columns = normalize_columns(df, kind).columns
        needed = [c for c in REQUIRED[kind] if not (c == "from" and "user" in columns)]
        if missing := [c for c in needed if c not in columns]:
            log.warning("%s skipped: the %s source lacks %s", domain, kind, missing)
            return False
    return True


def to_long(domain: str, feats: DataFrame) -> DataFrame:
    """``domain, user, week, key, features``: measures as doubles in model order."""
    cols = DOMAIN_FEATURES[domain]
    return feats.select(
        F.lit(domain).alias("domain"),
        "user",
        "week",
        entity_key("user", "week").alias("key"),
        F.array(*[F.col(c).cast("double") for c in cols]).alias("features"),
    )


def weekly_feature_table(per_domain: dict[str, DataFrame]) -> DataFrame:
    """All present domains stacked into one long feature table."""
    parts = [to_long(d, per_domain[d]) for d in DOMAINS if d in per_domain]
    if not parts:
        raise ValueError("no domain has usable sources")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --------------------------------------------------------------------------- DuckDB statements
# DuckDB statements over the stored tables (registered as views under their
# table names) that state what the roll-ups above return.  Tests compare the
# Spark results with them.

LOGON_WEEKLY_COUNTS_SQL = """
SELECT "user", CAST(date_trunc('week', "time") AS DATE) AS week,
       CAST(count(*) AS BIGINT) AS n_rows,
       CAST(count(*) FILTER (WHERE lower(activity) = 'logon') AS BIGINT) AS logons,
       CAST(count(*) FILTER (WHERE lower(activity) = 'logoff') AS BIGINT) AS logoffs,
       CAST(count(DISTINCT pc) AS BIGINT) AS unique_pcs,
       CAST(count(*) FILTER (WHERE hour("time") < 8 OR hour("time") > 19) AS BIGINT) AS offhour_logons
FROM logon_events WHERE "user" IS NOT NULL AND "time" IS NOT NULL
GROUP BY 1, 2
"""

FILE_WEEKLY_COUNTS_SQL = """
SELECT "user", CAST(date_trunc('week', "time") AS DATE) AS week,
       CAST(count(operation) AS BIGINT) AS file_ops,
       CAST(count(*) FILTER (WHERE lower(operation) = 'write') AS BIGINT) AS file_writes,
       CAST(coalesce(sum(bytes), 0) AS BIGINT) AS bytes_total
FROM file_events WHERE "user" IS NOT NULL AND "time" IS NOT NULL
GROUP BY 1, 2
"""

DEVICE_WEEKLY_COUNTS_SQL = """
SELECT "user", CAST(date_trunc('week', "time") AS DATE) AS week,
       CAST(count(action) AS BIGINT) AS usb_events,
       CAST(count(*) FILTER (WHERE lower(action) = 'mount') AS BIGINT) AS usb_mounts
FROM device_events WHERE "user" IS NOT NULL AND "time" IS NOT NULL
GROUP BY 1, 2
"""

CERT_WEEKLY_FEATURES_SQL = f"""
WITH l AS ({LOGON_WEEKLY_COUNTS_SQL}), f AS ({FILE_WEEKLY_COUNTS_SQL}), d AS ({DEVICE_WEEKLY_COUNTS_SQL})
SELECT l."user", l.week, l.logons, l.logoffs, l.unique_pcs, l.offhour_logons,
       coalesce(f.file_ops, 0) AS file_ops, coalesce(f.file_writes, 0) AS file_writes,
       coalesce(f.bytes_total, 0) AS bytes_total,
       coalesce(d.usb_events, 0) AS usb_events, coalesce(d.usb_mounts, 0) AS usb_mounts
FROM l LEFT JOIN f ON l."user" = f."user" AND l.week = f.week
       LEFT JOIN d ON l."user" = d."user" AND l.week = d.week
"""

AUTH_WEEKLY_FEATURES_SQL = """
WITH a AS (
  SELECT "user", CAST(date_trunc('week', "time") AS DATE) AS week, src_host, dst_host, "time",
         CASE WHEN lower(status) IN ('success', 'ok', 'true', '1') THEN 1 ELSE 0 END AS success
  FROM auth_log WHERE "user" IS NOT NULL AND "time" IS NOT NULL)
SELECT "user", week,
       CAST(count(*) AS BIGINT) AS auth_events,
       CAST(sum(success) AS BIGINT) AS auth_success,
       CAST(count(DISTINCT src_host) AS BIGINT) AS uniq_src,
       CAST(count(DISTINCT dst_host) AS BIGINT) AS uniq_dst,
       CAST(count(*) FILTER (WHERE hour("time") < 7 OR hour("time") > 20) AS BIGINT) AS night_auth,
       sum(success) / count(*) AS success_rate
FROM a GROUP BY 1, 2
"""

AUTH_SUCCESS_FLAG_SQL = """
SELECT status,
       CAST(CASE WHEN lower(status) IN ('success', 'ok', 'true', '1') THEN 1 ELSE 0 END AS INTEGER) AS success,
       CAST(count(*) AS BIGINT) AS n_rows
FROM auth_log GROUP BY status
"""

# Sender user, send time, body length and keyword flag of each message.
EMAIL_PARSED_SQL = r"""
SELECT msg_id, "date", "from", "to", subject, body,
       nullif(regexp_extract("from", '^([^@\s>]+)', 1), '') AS "user",
       coalesce(
         try_strptime("date", '%Y-%m-%d %H:%M:%S'),
         try_strptime(nullif(regexp_extract("date",
           '^[A-Za-z]{3}, (\d{1,2} [A-Za-z]{3} \d{4} \d{2}:\d{2}:\d{2}) [+-]\d{4}( \([A-Za-z]+\))?$', 1), ''),
           '%d %b %Y %H:%M:%S'),
         try_strptime("date", '%m/%d/%Y %H:%M:%S')) AS sent_at,
       CAST(coalesce(length(body), 0) AS BIGINT) AS body_len,
       CAST(CASE WHEN regexp_matches(lower(body),
         '(^|[^\p{L}\p{N}_])(resign|quit|leaving|angry|frustrat|complain)([^\p{L}\p{N}_]|$)')
         THEN 1 ELSE 0 END AS INTEGER) AS kw_hit
FROM email_messages
"""

EMAIL_SENDER_USER_SQL = f'SELECT msg_id, "from", "user" FROM ({EMAIL_PARSED_SQL})'

EMAIL_DATE_PARSE_SQL = f"""
SELECT msg_id, "date", sent_at, CAST(date_trunc('week', sent_at) AS DATE) AS week FROM ({EMAIL_PARSED_SQL})
"""

EMAIL_KEYWORD_FLAGS_SQL = f"SELECT msg_id, body_len, kw_hit FROM ({EMAIL_PARSED_SQL})"

EMAIL_WEEKLY_FEATURES_SQL = f"""
SELECT "user", CAST(date_trunc('week', sent_at) AS DATE) AS week,
       CAST(count(subject) AS BIGINT) AS emails,
       avg(body_len) AS mean_len,
       CAST(sum(kw_hit) AS BIGINT) AS kw_hits
FROM ({EMAIL_PARSED_SQL}) WHERE "user" IS NOT NULL AND sent_at IS NOT NULL
GROUP BY 1, 2
"""

WEEKLY_FEATURE_TABLE_SQL = f"""
SELECT 'CERT' AS domain, "user", week, "user" || '|' || strftime(week, '%Y-%m-%d') AS "key",
       [CAST(logons AS DOUBLE), logoffs, unique_pcs, offhour_logons, file_ops, file_writes,
        bytes_total, usb_events, usb_mounts] AS features
FROM ({CERT_WEEKLY_FEATURES_SQL})
UNION ALL
SELECT 'LANL', "user", week, "user" || '|' || strftime(week, '%Y-%m-%d'),
       [CAST(auth_events AS DOUBLE), auth_success, uniq_src, uniq_dst, night_auth, success_rate]
FROM ({AUTH_WEEKLY_FEATURES_SQL})
UNION ALL
SELECT 'ENRON', "user", week, "user" || '|' || strftime(week, '%Y-%m-%d'),
       [CAST(emails AS DOUBLE), mean_len, kw_hits]
FROM ({EMAIL_WEEKLY_FEATURES_SQL})
"""


_DOUBLE_MEASURES = {"success_rate", "mean_len"}


def from_long(weekly: DataFrame, domain: str) -> DataFrame:
    """A domain's typed weekly table recovered from the long feature table."""
    cols = DOMAIN_FEATURES[domain]
    return weekly.where(F.col("domain") == domain).select(
        "user",
        "week",
        *[
            F.col("features")[i].cast("double" if c in _DOUBLE_MEASURES else "long").alias(c)
            for i, c in enumerate(cols)
        ],
    )
