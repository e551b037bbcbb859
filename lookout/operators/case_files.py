"""The log rows behind every rule that a user-week fires."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lookout.functions import AUTH_HOURS, DESKTOP_HOURS, off_hours, word_is
from lookout.operators import rules as R
from lookout.operators.features import auth_attempts, domain_features, email_messages, timed_events
from lookout.sources.tables import TABLES, LogSources


def _filled(df: DataFrame, name: str) -> Column:
    """Whether ``name`` has a value; without that column every row counts, as in the weekly measures."""
    return F.col(name).isNotNull() if name in df.columns else F.lit(True)


def _counted(df: DataFrame, kind: str, when: dict[str, Column], event_id: str | None, time: str, host: str | None) -> DataFrame:
    """Rows of one source with the rules whose measures count them."""

    def optional(name: str | None) -> Column:
        return F.col(name) if name in df.columns else F.lit(None).cast("string")

    return df.select(
        "user",
        "week",
        F.lit(TABLES[kind]).alias("source"),
        optional(event_id).alias("event_id"),
        F.col(time).cast("timestamp_ntz").alias("time"),
        optional(host).alias("host"),
        F.array_compact(F.array(*[F.when(cond, F.lit(rule)) for rule, cond in when.items()])).alias("counted_by"),
    ).where(F.size("counted_by") > 0)


def _evidence_rows(src: LogSources, domains: list[str]) -> DataFrame:
    parts = []
    if "CERT" in domains:
        logon, files, device = (timed_events(src.get(k), k) for k in ("logon", "file", "device"))
        on_logon = {"offhours_access": off_hours("time", DESKTOP_HOURS), "multi_host_access": _filled(logon, "pc")}
        on_file = {"write_burst": _filled(files, "operation"), "large_bytes": _filled(files, "bytes")}
        mounts = word_is("action", "mount") if "action" in device.columns else F.lit(False)
        parts += [
            _counted(logon, "logon", on_logon, "id", "time", "pc"),
            _counted(files, "file", on_file, "id", "time", "pc"),
            _counted(device, "device", {"usb_activity": mounts}, "id", "time", "pc"),
        ]
    if "LANL" in domains:
        failed = F.col("success") == 0
        on_attempt = {
            "auth_fail_spike": failed,
            "low_success_rate": failed,
            "night_auth_spike": off_hours("time", AUTH_HOURS),
            "host_sprawl": F.col("src_host").isNotNull() | F.col("dst_host").isNotNull(),
        }
        parts.append(_counted(auth_attempts(src.auth), "auth", on_attempt, None, "time", "dst_host"))
    if "ENRON" in domains:
        mail = email_messages(src.email).where("user is not null and sent_at is not null")
        on_mail = {"neg_keyword_spike": F.col("kw_hit") == 1, "email_surge": _filled(mail, "subject")}
        parts.append(_counted(mail, "email", on_mail, "msg_id", "sent_at", None))
    return reduce(DataFrame.unionByName, parts)


def rule_evidence_events(src: LogSources) -> DataFrame:
    """One row per fired rule of a user-week and log row that the rule's measures count; repeated rows are kept.

    The fired rules of a user-week are one short list, joined once to the rows
    of all sources.  Adaptive execution splits the rows of very busy accounts.
    """
    per_domain = domain_features(src)
    evidence = R.with_indicators(R.user_week_evidence(per_domain))
    fired = F.array_compact(F.array(*[F.when(F.col(n), F.lit(n)) for n in R.RULE_NAMES]))
    weeks = evidence.select("user", "week", "key", fired.alias("fired")).where(F.size("fired") > 0)
    rows = _evidence_rows(src, list(per_domain)).join(weeks, ["user", "week"])
    tags = F.create_map(*[F.lit(x) for pair in R.TAGS.items() for x in pair])
    return rows.withColumn("rule", F.explode(F.array_intersect("counted_by", "fired"))).select(
        "key", "rule", tags[F.col("rule")].alias("tag"), "source", "event_id", "time", "host", "week"
    )
