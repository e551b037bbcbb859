"""Continuous validation of desktop log rows into the canonical event table.

The three desktop logs stream in; every arriving row goes either to the
canonical table or to the quarantine (with its reason), by the same rules as
batch loading.  Both sinks are Parquet file sinks, whose commit log makes
each micro-batch land exactly once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lookout.sources import loaders
from lookout.sources.tables import LogSources
from lookout.streaming.features import read_stream


def run_cert_ingest(
    spark: SparkSession, base_dir: str, canonical: str, quarantine: str, checkpoint: str,
    files_per_trigger: int | None = None,
):
    src = LogSources(**{k: read_stream(spark, base_dir, k, files_per_trigger) for k in ("logon", "file", "device")})
    good, bad = loaders.cert_events(src)
    queries = [
        good.writeStream.format("parquet").option("path", canonical)
        .option("checkpointLocation", f"{checkpoint}/canonical").trigger(availableNow=True).start(),
        bad.writeStream.format("parquet").option("path", quarantine)
        .option("checkpointLocation", f"{checkpoint}/quarantine").trigger(availableNow=True).start(),
    ]
    for q in queries:
        q.awaitTermination()


def read_canonical(spark: SparkSession, canonical: str) -> DataFrame:
    return spark.read.parquet(canonical).select("source", "id", "user", "time", "week", "pc", "action", "bytes")
