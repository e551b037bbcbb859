"""The collector's live feed: all five kinds of log in one table, stamped with their delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lookout.sources.tables import LogSources

TABLE = "live_feed"
KINDS = ("logon", "file", "device", "auth", "email")
_TEXT = ("user", "pc", "action", "src_host", "dst_host", "status", "subject", "body")
SCHEMA = T.StructType(
    [
        T.StructField("id", T.StringType()),
        T.StructField("received", T.TimestampNTZType()),
        T.StructField("source", T.StringType()),
        T.StructField("time", T.TimestampNTZType()),
        *[T.StructField(c, T.StringType()) for c in _TEXT],
        T.StructField("bytes", T.LongType()),
    ]
)


def read_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.schema(SCHEMA).parquet(f"{base_dir.rstrip('/')}/{TABLE}.parquet")


def feed_sources(feed: DataFrame) -> LogSources:
    """The feed's rows as the five source tables; mail keeps its given user and send time."""

    def rows(kind: str, *cols):
        return feed.where(F.col("source") == kind).select("id", "user", *cols)

    return LogSources(
        logon=rows("logon", "time", "pc", F.col("action").alias("activity")),
        file=rows("file", "time", "pc", F.col("action").alias("operation"), "bytes"),
        device=rows("device", "time", "pc", "action"),
        auth=rows("auth", "time", "src_host", "dst_host", "status").drop("id"),
        email=rows("email", F.col("time").alias("date"), "subject", "body"),
    )
