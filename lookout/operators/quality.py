"""Source profiling: dirt, repeats, busy accounts, hours and schema presence."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lookout.functions import AUTH_HOURS, DESKTOP_HOURS, mail_timestamp, sender_user
from lookout.operators.features import EMAIL_PARSED_SQL, WEEKLY_FEATURE_TABLE_SQL
from lookout.operators.reports import top_by
from lookout.sources.tables import READ_COLUMNS, REQUIRED, SCHEMAS, TABLES, LogSources


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def source_quality(src: LogSources, span: tuple[str, str], exact_distinct: bool = True) -> DataFrame:
    """``source, column, n_rows, n_null, n_out_of_span, n_distinct`` per column.

    Timestamp columns count values before ``span[0]`` or from ``span[1]`` on;
    the mail ``date`` text counts non-null values that do not parse.  One
    aggregation per table computes every column's measures together.  Exact
    distinct counts expand each row once per column; ``exact_distinct=False``
    uses HyperLogLog++ sketches (about 1% error) and needs no expansion.
    """
    lo, hi = F.lit(span[0]).cast("timestamp_ntz"), F.lit(span[1]).cast("timestamp_ntz")
    parts = []
    for kind, df in src.present().items():
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for i, f in enumerate(df.schema.fields):
            c = F.col(f"`{f.name}`")
            if isinstance(f.dataType, (T.TimestampNTZType, T.TimestampType)):
                odd = F.count_if(c.isNotNull() & ((c < lo) | (c >= hi)))
            elif kind == "email" and f.name == "date":
                odd = F.count_if(c.isNotNull() & mail_timestamp(c).isNull())
            else:
                odd = F.lit(0).cast("long")
            distinct = F.count_distinct(c) if exact_distinct else F.approx_count_distinct(c, 0.01)
            aggs += [F.count(c).alias(f"_c{i}"), odd.alias(f"_o{i}"), distinct.alias(f"_d{i}")]
        g = df.agg(*aggs)
        stack = ", ".join(f"'{f.name}', _c{i}, _o{i}, _d{i}" for i, f in enumerate(df.schema.fields))
        parts.append(
            g.selectExpr(f"stack({len(df.schema.fields)}, {stack}) AS (column, _nn, n_out_of_span, n_distinct)", "_rows")
            .select(
                F.lit(TABLES[kind]).alias("source"),
                "column",
                F.col("_rows").alias("n_rows"),
                (F.col("_rows") - F.col("_nn")).alias("n_null"),
                F.col("n_out_of_span").cast("long"),
                F.col("n_distinct").cast("long"),
            )
        )
    return _union(parts)


def row_fingerprint(df: DataFrame) -> list[F.Column]:
    """Two independent 64-bit hashes of all columns, with a null marker per column.

    Spark's hashes skip null inputs, so ``(a, null)`` and ``(null, a)`` would
    collide without the markers.
    """
    parts = []
    for c in df.columns:
        parts += [F.col(f"`{c}`"), F.col(f"`{c}`").isNull()]
    return [F.xxhash64(F.lit(salt), *parts).alias(f"_fp{salt}") for salt in (1, 2)]


def duplicate_audit(src: LogSources, fingerprint: bool = False) -> DataFrame:
    """Rows, distinct rows (all columns, nulls equal), extra copies and repeated groups per source.

    With ``fingerprint`` rows are grouped by a 128-bit fingerprint instead of
    their full contents, which shuffles 16 bytes per distinct row instead of
    whole rows (mail bodies reach 100 kB); a false match needs a 128-bit
    collision.
    """
    parts = []
    for kind, df in src.present().items():
        keys = row_fingerprint(df) if fingerprint else [F.col(f"`{c}`") for c in df.columns]
        groups = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_k"))
        parts.append(
            groups.agg(
                F.coalesce(F.sum("_k"), F.lit(0)).cast("long").alias("n_rows"),
                F.count(F.lit(1)).alias("n_distinct_rows"),
                F.count_if(F.col("_k") > 1).alias("n_repeated_groups"),
            ).select(
                F.lit(TABLES[kind]).alias("source"),
                "n_rows",
                "n_distinct_rows",
                (F.col("n_rows") - F.col("n_distinct_rows")).alias("n_extra"),
                "n_repeated_groups",
            )
        )
    return _union(parts)


def _user_column(kind: str, df: DataFrame) -> F.Column:
    if kind == "email" and "user" not in df.columns:
        return sender_user("from")
    return F.col("user")


def hot_users(src: LogSources, k: int = 10) -> DataFrame:
    """The ``k`` busiest users per source and their share of all the source's rows."""
    parts = []
    for kind, df in src.present().items():
        name = F.lit(TABLES[kind]).alias("source")
        per_user = df.select(_user_column(kind, df).alias("user")).groupBy("user").agg(F.count(F.lit(1)).alias("n_rows"))
        total = per_user.groupBy(name).agg(F.sum("n_rows").alias("_total"))
        top = top_by(per_user.where(F.col("user").isNotNull()), k, [("n_rows", True), ("user", False)], ["user", "n_rows"])
        parts.append(
            top.withColumn("source", name).join(total, "source").select(
                "source",
                "rank",
                "user",
                "n_rows",
                (F.col("n_rows") / F.col("_total")).alias("share"),
            )
        )
    return _union(parts)


def quarantine_counts(src: LogSources) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Rows set aside per (source, reason), and the set-aside rows of each source."""
    counts, rows = [], {}
    for kind, df in src.present().items():
        if kind == "email":
            t, u = mail_timestamp("date"), _user_column(kind, df)
        else:
            t, u = F.col("time"), F.col("user")
        reason = F.when(t.isNull(), F.lit("missing_time")).when(u.isNull(), F.lit("missing_user"))
        bad = df.withColumn("source", F.lit(TABLES[kind])).withColumn("reason", reason).where(F.col("reason").isNotNull())
        rows[TABLES[kind]] = bad
        counts.append(bad.groupBy("source", "reason").agg(F.count(F.lit(1)).alias("n_rows")))
    return _union(counts), rows


def hour_profile(src: LogSources) -> DataFrame:
    """Rows per hour of day for the logon and auth sources, all 24 hours present."""
    parts = []
    for kind, name, window in (("logon", "logon", DESKTOP_HOURS), ("auth", "auth", AUTH_HOURS)):
        df = src.get(kind)
        if df is None:
            continue
        counts = (
            df.where(F.col("user").isNotNull() & F.col("time").isNotNull())
            .groupBy(F.hour("time").alias("hour"))
            .agg(F.count(F.lit(1)).alias("n_rows"))
        )
        hours = df.sparkSession.range(24).select(F.col("id").cast("int").alias("hour"))
        lo, hi = window
        parts.append(
            hours.join(F.broadcast(counts), "hour", "left").select(
                F.lit(name).alias("source"),
                "hour",
                ((F.col("hour") < lo) | (F.col("hour") > hi)).alias("off_hours"),
                F.coalesce(F.col("n_rows"), F.lit(0)).cast("long").alias("n_rows"),
            )
        )
    return _union(parts)


def schema_report(spark, src: LogSources) -> DataFrame:
    """Presence of each column the weekly jobs read, whether it is required and whether the source is usable.

    Reads only the table schemas.  The desktop domain needs all three of its
    sources usable; a source that is absent reports every column missing.
    """
    rows = []
    for kind, cols in READ_COLUMNS.items():
        df = src.get(kind)
        have = set(df.columns) if df is not None else set()
        usable = all(c in have for c in REQUIRED[kind])
        for c in cols:
            rows.append((TABLES[kind], c, c in have, c in REQUIRED[kind], usable))
    return spark.createDataFrame(rows, "source string, column string, present boolean, required boolean, usable boolean")



# --------------------------------------------------------------------------- DuckDB statements
# DuckDB statements over the stored tables stating what the reports return.


def _sql_user(kind: str) -> str:
    return "nullif(regexp_extract(\"from\", '^([^@\\s>]+)', 1), '')" if kind == "email" else '"user"'


def _source_quality_sql() -> str:
    lo, hi = "TIMESTAMP '2025-01-06 00:00:00'", "TIMESTAMP '2025-06-30 00:00:00'"
    parts = []
    for kind, schema in SCHEMAS.items():
        t = TABLES[kind]
        for f in schema.fields:
            c = f'"{f.name}"'
            if isinstance(f.dataType, T.TimestampNTZType):
                odd = f"count(*) FILTER (WHERE {c} < {lo} OR {c} >= {hi})"
            elif kind == "email" and f.name == "date":
                odd = f"count(*) FILTER (WHERE {c} IS NOT NULL AND sent_at IS NULL)"
            else:
                odd = "0"
            src = f"({EMAIL_PARSED_SQL})" if kind == "email" else t
            parts.append(
                f"SELECT '{t}' AS source, '{f.name}' AS \"column\", CAST(count(*) AS BIGINT) AS n_rows, "
                f"CAST(count(*) - count({c}) AS BIGINT) AS n_null, CAST({odd} AS BIGINT) AS n_out_of_span, "
                f"CAST(count(DISTINCT {c}) AS BIGINT) AS n_distinct FROM {src}"
            )
    return "\nUNION ALL\n".join(parts)


SOURCE_QUALITY_REPORT_SQL = _source_quality_sql()

DUPLICATE_EVENT_AUDIT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS source, CAST(sum(k) AS BIGINT) AS n_rows, CAST(count(*) AS BIGINT) AS n_distinct_rows, "
    f"CAST(sum(k) - count(*) AS BIGINT) AS n_extra, CAST(count(*) FILTER (WHERE k > 1) AS BIGINT) AS n_repeated_groups "
    f"FROM (SELECT *, count(*) AS k FROM {t} GROUP BY ALL)"
    for t in TABLES.values()
)

HOT_USER_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT * FROM (
  SELECT '{TABLES[k]}' AS source,
         CAST(row_number() OVER (ORDER BY n DESC, u ASC) AS INTEGER) AS rank, u AS "user",
         CAST(n AS BIGINT) AS n_rows, n / (SELECT count(*) FROM {TABLES[k]}) AS share
  FROM (SELECT {_sql_user(k)} AS u, count(*) AS n FROM {TABLES[k]} GROUP BY 1) WHERE u IS NOT NULL
) WHERE rank <= 10"""
    for k in TABLES
)

QUARANTINE_INVALID_EVENTS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{TABLES[k]}' AS source, reason, CAST(count(*) AS BIGINT) AS n_rows FROM (
  SELECT CASE WHEN {'sent_at' if k == 'email' else '"time"'} IS NULL THEN 'missing_time'
              WHEN "user" IS NULL THEN 'missing_user' END AS reason
  FROM {f'({EMAIL_PARSED_SQL})' if k == 'email' else TABLES[k]}) WHERE reason IS NOT NULL GROUP BY reason"""
    for k in TABLES
)

OFFHOURS_EVENTS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{name}' AS source, CAST(h.hour AS INTEGER) AS hour, (h.hour < {lo} OR h.hour > {hi}) AS off_hours,
       CAST(coalesce(c.n, 0) AS BIGINT) AS n_rows
FROM (SELECT range AS hour FROM range(24)) h
LEFT JOIN (SELECT hour("time") AS hour, count(*) AS n FROM {table}
           WHERE "user" IS NOT NULL AND "time" IS NOT NULL GROUP BY 1) c ON h.hour = c.hour"""
    for name, table, (lo, hi) in (("logon", "logon_events", DESKTOP_HOURS), ("auth", "auth_log", AUTH_HOURS))
)

# Source sizes, feature rows per domain and exact split sizes.
STAGE_SUMMARY_SQL = (
    "\nUNION ALL\n".join(
        f"SELECT 'source' AS stage, '{TABLES[k]}' AS name, CAST(count(*) AS BIGINT) AS n_rows, "
        f"CAST({len(SCHEMAS[k].fields)} AS INTEGER) AS n_cols FROM {TABLES[k]}"
        for k in TABLES
    )
    + f"""
UNION ALL
SELECT 'features', domain, CAST(count(*) AS BIGINT), CAST(max(len(features)) AS INTEGER) FROM ({WEEKLY_FEATURE_TABLE_SQL}) GROUP BY domain
UNION ALL
SELECT 'split', domain || '/' || s.split, CAST(CASE s.split WHEN 'train' THEN floor(n * 0.8) WHEN 'validation' THEN floor(n * 0.1)
       ELSE n - floor(n * 0.8) - floor(n * 0.1) END AS BIGINT), d
FROM (SELECT domain, count(*) AS n, CAST(max(len(features)) AS INTEGER) AS d FROM ({WEEKLY_FEATURE_TABLE_SQL}) GROUP BY domain),
     (SELECT unnest(['train', 'validation', 'test']) AS split) s
"""
)
