"""The five security-log sources: names, declared schemas, aliases and reading.

A source is one of ``logon``, ``file``, ``device`` (the desktop domain),
``auth`` (network authentication) and ``email`` (the mail export).  Each is
stored as a table ``<name>.parquet`` (or a folder of files) under a base
directory.  A missing source is simply absent: the domains that need it are
skipped downstream.
"""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Source kind -> table name on disk.
TABLES = {
    "logon": "logon_events",
    "file": "file_events",
    "device": "device_events",
    "auth": "auth_log",
    "email": "email_messages",
}

_S, _TS, _L = T.StringType(), T.TimestampNTZType(), T.LongType()

# Declared schemas of the stored tables.
SCHEMAS = {
    "logon": T.StructType(
        [T.StructField(n, t) for n, t in [("id", _S), ("time", _TS), ("user", _S), ("pc", _S), ("activity", _S)]]
    ),
    "file": T.StructType(
        [
            T.StructField(n, t)
            for n, t in [
                ("id", _S),
                ("time", _TS),
                ("user", _S),
                ("pc", _S),
                ("filename", _S),
                ("operation", _S),
                ("bytes", _L),
            ]
        ]
    ),
    "device": T.StructType(
        [T.StructField(n, t) for n, t in [("id", _S), ("time", _TS), ("user", _S), ("pc", _S), ("action", _S)]]
    ),
    "auth": T.StructType(
        [
            T.StructField(n, t)
            for n, t in [
                ("time", _TS),
                ("user", _S),
                ("dst_user", _S),
                ("src_host", _S),
                ("dst_host", _S),
                ("auth_type", _S),
                ("logon_type", _S),
                ("orientation", _S),
                ("status", _S),
            ]
        ]
    ),
    "email": T.StructType(
        [
            T.StructField(n, t)
            for n, t in [("msg_id", _S), ("date", _S), ("from", _S), ("to", _S), ("subject", _S), ("body", _S)]
        ]
    ),
}

# Alternative column names accepted per source: canonical -> aliases, in the
# order they are tried.  A canonical name already present beats every alias.
ALIASES = {
    "logon": {"user": ["id"], "time": ["date"], "activity": ["event"], "pc": ["computer"]},
    "file": {"time": ["date"], "operation": ["activity"]},
    "device": {"time": ["date"], "action": ["activity"]},
    "auth": {
        "user": ["user_name", "source_user", "account"],
        "src_host": ["source_host", "src", "computer"],
        "dst_host": ["dest_host", "destination_host", "target_host"],
    },
    "email": {
        "from": ["sender", "from_address"],
        "to": ["recipients", "to_address"],
        "subject": ["Subject"],
        "date": ["Date", "datetime", "time"],
    },
}

# Columns each weekly job reads, and which of them have no fallback.
READ_COLUMNS = {
    "logon": ["user", "time", "activity", "pc"],
    "file": ["user", "time", "operation", "bytes"],
    "device": ["user", "time", "action"],
    "auth": ["user", "time", "src_host", "dst_host", "status"],
    "email": ["from", "date", "subject", "body"],
}
REQUIRED = {
    "logon": ["user", "time"],
    "file": ["user", "time"],
    "device": ["user", "time"],
    "auth": ["user", "time"],
    "email": ["from", "date"],
}


@dataclass
class LogSources:
    """The raw sources of one run; any of them may be absent (``None``)."""

    logon: DataFrame | None = None
    file: DataFrame | None = None
    device: DataFrame | None = None
    auth: DataFrame | None = None
    email: DataFrame | None = None

    def get(self, kind: str) -> DataFrame | None:
        return getattr(self, kind)

    def present(self) -> dict[str, DataFrame]:
        return {f.name: getattr(self, f.name) for f in fields(self) if getattr(self, f.name) is not None}

    def replace(self, **frames: DataFrame | None) -> LogSources:
        current = {f.name: getattr(self, f.name) for f in fields(self)}
        current.update(frames)
        return LogSources(**current)


def table_path(base_dir: str, kind: str) -> str:
    return f"{base_dir.rstrip('/')}/{TABLES[kind]}.parquet"


def read_table(spark: SparkSession, base_dir: str, kind: str, declared: bool = False) -> DataFrame | None:
    """Read one source table, or ``None`` when it does not exist.

    With ``declared`` the stored schema is checked for the columns the jobs
    need (from the file footers only) and the table is read with its declared
    schema, so no row is read before a missing column is reported.
    """
    path = table_path(base_dir, kind)
    try:
        df = spark.read.parquet(path)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return None
        raise
    if not declared:
        return df
    missing = [c for c in REQUIRED[kind] if c not in df.columns]
    if missing:
        raise ValueError(f"source {TABLES[kind]} lacks required column(s) {missing}")
    wanted = T.StructType([f for f in SCHEMAS[kind].fields if f.name in df.columns])
    return spark.read.schema(wanted).parquet(path)


def read_sources(spark: SparkSession, base_dir: str, kinds: list[str] | None = None) -> LogSources:
    """Read every present source under ``base_dir``."""
    kinds = kinds or list(TABLES)
    return LogSources(**{k: read_table(spark, base_dir, k) for k in kinds})


def normalize_columns(df: DataFrame, kind: str) -> DataFrame:
    """Resolve alias column names to the canonical ones of ``kind``.

    Names are matched exactly (case-sensitive) on ``df.columns`` and renamed
    by position, so ``Date`` and ``date`` never collide.  A canonical name
    already present wins; otherwise the first alias present is used.
    """
    cols = list(df.columns)
    new = list(cols)
    for canonical, aliases in ALIASES.get(kind, {}).items():
        if canonical in cols:
            continue
        for alias in aliases:
            if alias in cols:
                i = cols.index(alias)
                new[i] = canonical
                break
    if new == cols:
        return df
    # Any other column whose name now clashes (ignoring case) is set aside.
    taken = {n.lower() for i, n in enumerate(new) if n != cols[i]}
    for i, n in enumerate(new):
        if n == cols[i] and n.lower() in taken:
            new[i] = f"_orig_{n}"
    return df.toDF(*new)


def capped(df: DataFrame, n: int | None) -> DataFrame:
    """At most ``n`` rows of ``df`` for a quick run; all rows when ``n`` is None.

    Spark does not promise which rows a limit keeps unless the input is
    ordered; this is a smoke-test switch, not a sample.
    """
    return df if n is None else df.limit(n)


def read_capped_sources(spark: SparkSession, base_dir: str, limits: dict[str, int | None]) -> LogSources:
    """Read the sources with an optional row cap per source kind."""
    src = read_sources(spark, base_dir)
    return LogSources(**{k: (None if v is None else capped(v, limits.get(k))) for k, v in src.present().items()})
