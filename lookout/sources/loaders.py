"""Validated loading: canonical event tables plus a quarantine of unusable rows.

Each loader checks the stored schema before any row is read, splits the rows
into the canonical table (user and time present) and the quarantine (with a
reason), and can write both.  A row has one reason: ``missing_time`` is
checked before ``missing_user``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lookout.functions import success_flag, week_start
from lookout.operators.features import EMAIL_PARSED_SQL, email_messages
from lookout.sources import storage
from lookout.sources.tables import LogSources, normalize_columns

CERT_ACTION = {"logon": "activity", "file": "operation", "device": "action"}


def require_columns(df: DataFrame, kind: str, needed: list[str]) -> None:
    missing = [c for c in needed if c not in df.columns]
    if missing:
        raise ValueError(f"{kind} source lacks required column(s) {missing}")


def quarantine_reason(time_col: str = "time", user_col: str = "user") -> F.Column:
    """``missing_time`` or ``missing_user`` (time first); null for usable rows."""
    return (
        F.when(F.col(time_col).isNull(), F.lit("missing_time"))
        .when(F.col(user_col).isNull(), F.lit("missing_user"))
    )


def cert_events(src: LogSources) -> tuple[DataFrame, DataFrame]:
    """Canonical desktop events and the quarantine, over the three desktop logs.

    Canonical columns: ``source, id, user, time, week, pc, action, bytes``;
    the action is the log's activity, operation or action exactly as given.
    """
    parts = []
    for kind, action in CERT_ACTION.items():
        df = src.get(kind)
        if df is None:
            raise ValueError(f"desktop source {kind} is absent")
        df = normalize_columns(df, kind)
        require_columns(df, kind, ["user", "time", action])
        parts.append(
            df.select(
                F.lit(kind).alias("source"),
                (F.col("id") if "id" in df.columns else F.lit(None).cast("string")).alias("id"),
                "user",
                F.col("time").cast("timestamp_ntz").alias("time"),
                (F.col("pc") if "pc" in df.columns else F.lit(None).cast("string")).alias("pc"),
                F.col(action).alias("action"),
                (F.col("bytes").cast("long") if kind == "file" and "bytes" in df.columns else F.lit(None).cast("long")).alias("bytes"),
            )
        )
    rows = parts[0].unionByName(parts[1]).unionByName(parts[2]).withColumn("reason", quarantine_reason())
    canonical = rows.where(F.col("reason").isNull()).select(
        "source", "id", "user", "time", week_start("time").alias("week"), "pc", "action", "bytes"
    )
    quarantine = rows.where(F.col("reason").isNotNull())
    return canonical, quarantine


def auth_events(auth: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Canonical attempts ``user, time, week, src_host, dst_host, success`` and the quarantine."""
    df = normalize_columns(auth, "auth")
    require_columns(df, "auth", ["user", "time", "src_host", "dst_host", "status"])
    rows = df.withColumn("reason", quarantine_reason())
    canonical = rows.where(F.col("reason").isNull()).select(
        "user",
        F.col("time").cast("timestamp_ntz").alias("time"),
        week_start("time").alias("week"),
        "src_host",
        "dst_host",
        success_flag("status").alias("success"),
    )
    return canonical, rows.where(F.col("reason").isNotNull())


def email_events(email: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Canonical messages ``msg_id, user, sent_at, week, subject, body_len, kw_hit`` and the quarantine."""
    df = normalize_columns(email, "email")
    if "date" not in df.columns or ("from" not in df.columns and "user" not in df.columns):
        raise ValueError("mail source lacks its date or sender column")
    m = email_messages(df).withColumn("reason", quarantine_reason("sent_at", "user"))
    canonical = m.where(F.col("reason").isNull()).select(
        "msg_id", "user", "sent_at", "week", "subject", "body_len", "kw_hit"
    )
    quarantine = m.where(F.col("reason").isNotNull()).select(*df.columns, "reason")
    return canonical, quarantine


def write_loaded(canonical: DataFrame, quarantine: DataFrame, folder: str, partition_by: list[str] | None = None):
    """Write the canonical table and the quarantine under ``folder``; return the canonical table read back."""
    storage.write_parquet_folder(canonical, f"{folder}/canonical", partition_by)
    storage.write_parquet_folder(quarantine, f"{folder}/quarantine")
    back = canonical.sparkSession.read.parquet(f"{folder}/canonical")
    return back.select(*canonical.columns)


# --------------------------------------------------------------------------- DuckDB statements
# DuckDB statements over the stored tables stating the canonical tables.

LOAD_CERT_SOURCES_SQL = """
SELECT 'logon' AS source, id, "user", "time", CAST(date_trunc('week', "time") AS DATE) AS week, pc,
       activity AS action, CAST(NULL AS BIGINT) AS bytes
FROM logon_events WHERE "user" IS NOT NULL AND "time" IS NOT NULL
UNION ALL
SELECT 'file', id, "user", "time", CAST(date_trunc('week', "time") AS DATE), pc, operation, bytes
FROM file_events WHERE "user" IS NOT NULL AND "time" IS NOT NULL
UNION ALL
SELECT 'device', id, "user", "time", CAST(date_trunc('week', "time") AS DATE), pc, action, NULL
FROM device_events WHERE "user" IS NOT NULL AND "time" IS NOT NULL
"""

LOAD_AUTH_SOURCE_SQL = """
SELECT "user", "time", CAST(date_trunc('week', "time") AS DATE) AS week, src_host, dst_host,
       CAST(CASE WHEN lower(status) IN ('success', 'ok', 'true', '1') THEN 1 ELSE 0 END AS INTEGER) AS success
FROM auth_log WHERE "user" IS NOT NULL AND "time" IS NOT NULL
"""

LOAD_EMAIL_SOURCE_SQL = f"""
SELECT msg_id, "user", sent_at, CAST(date_trunc('week', sent_at) AS DATE) AS week, subject, body_len, kw_hit
FROM ({EMAIL_PARSED_SQL}) WHERE "user" IS NOT NULL AND sent_at IS NOT NULL
"""
