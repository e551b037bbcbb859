"""Keeping the weekly feature table current, and rebuilding it resumably.

``WeeklyFeatureStore`` ingests log batches as they arrive.  Each batch's raw
rows are appended to a raw store partitioned by week (once per batch id);
the user-weeks the batch touches are recomputed from all rows seen so far,
reading only the touched weeks' partitions, and appended under the batch id.
The current table holds the newest row of each user-week.  Replaying a batch
appends nothing, so the table does not change.  Batches come in ascending
order of their ids.

``build_resumable`` writes the feature table one unit (a domain) at a time:
a finished unit is renamed into a progress folder, which a restarted build
takes over, and the whole table appears at once by a last rename.  So a build
that stops anywhere leaves no part of the table visible.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lookout.functions import week_start
from lookout.operators import features as fe
from lookout.sources.batches import append_batch, newest_rows
from lookout.sources.storage import exists, hadoop_fs, publish
from lookout.sources.tables import SCHEMAS, LogSources, normalize_columns

DOMAIN_SOURCES = {"CERT": ["logon", "file", "device"], "LANL": ["auth"], "ENRON": ["email"]}


class WeeklyFeatureStore:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.features = f"{self.path}/features"

    def _raw(self, kind: str) -> str:
        return f"{self.path}/raw/{kind}"

    def _append_raw(self, kind: str, df: DataFrame, batch_id: int) -> None:
        df = normalize_columns(df, kind)
        if kind == "email":
            rows = fe.email_messages(df).select(*df.columns, F.col("week").alias("_week"))
        else:
            rows = df.withColumn("_week", week_start("time"))
        append_batch(rows, self._raw(kind), batch_id, ["_week"])

    def _seen(self, kind: str, weeks: DataFrame) -> DataFrame:
        """All raw rows of ``kind`` so far in the given weeks (partition-pruned); none for a source not seen yet."""
        root = hadoop_fs(self.spark, f"{self._raw(kind)}/batch=*/_week=*")
        if not root[0].globStatus(root[1]):
            return self.spark.createDataFrame([], SCHEMAS[kind])
        raw = self.spark.read.option("basePath", self._raw(kind)).parquet(self._raw(kind))
        return raw.join(F.broadcast(weeks), "_week", "left_semi").drop("_week", "batch")

    def ingest(self, batch: LogSources, batch_id: int) -> None:
        present = batch.present()
        with ThreadPoolExecutor(max_workers=max(1, len(present))) as pool:
            done = [pool.submit(self._append_raw, kind, df, batch_id) for kind, df in present.items()]
            for f in done:
                f.result()
        parts = []
        for domain, kinds in DOMAIN_SOURCES.items():
            mine = [k for k in kinds if k in present]
            if not mine:
                continue
            touched = None
            for k in mine:
                d = normalize_columns(present[k], k)
                if k == "email":
                    keys = fe.email_messages(d).where(F.col("user").isNotNull() & F.col("sent_at").isNotNull())
                else:
                    keys = fe.timed_events(d, k)
                keys = keys.select("user", "week").distinct()
                touched = keys if touched is None else touched.unionByName(keys).distinct()
            weeks = touched.select(F.col("week").alias("_week")).distinct()
            seen = {k: self._seen(k, weeks) for k in kinds}
            if domain == "CERT":
                feats = fe.cert_weekly_features(seen["logon"], seen["file"], seen["device"])
            elif domain == "LANL":
                feats = fe.auth_weekly_features(seen["auth"])
            else:
                feats = fe.email_weekly_features(seen["email"])
            parts.append(fe.to_long(domain, feats.join(touched, ["user", "week"], "left_semi")))
        if not parts:
            return
        updates = parts[0]
        for p in parts[1:]:
            updates = updates.unionByName(p)
        append_batch(updates, self.features, batch_id)

    def current(self) -> DataFrame | None:
        """``domain, user, week, key, features`` of every user-week so far; ``None`` before the first batch."""
        rows = newest_rows(self.spark, self.features, ["domain", "user", "week"])
        return rows and rows.select("domain", "user", "week", "key", "features")


# --------------------------------------------------------------------------- resumable build


def build_resumable(
    spark: SparkSession,
    src: LogSources,
    out: str,
    on_unit_done: Callable[[str], None] | None = None,
) -> DataFrame:
    """Build the long feature table, one domain per unit; it appears as ``out/table`` once all units are done.

    Finished units wait in ``out/_units``, where the next build finds them.
    """
    out = out.rstrip("/")
    table, units = f"{out}/table", f"{out}/_units"
    if not exists(spark, table):
        per_domain = fe.domain_features(src)
        for domain in fe.DOMAINS:
            unit = f"{units}/domain={domain}"
            if domain not in per_domain or exists(spark, unit):
                continue
            staged = f"{out}/._staging-{domain}-{uuid.uuid4().hex[:12]}"
            fe.to_long(domain, per_domain[domain]).drop("domain").write.parquet(staged)
            publish(spark, staged, unit)
            if on_unit_done is not None:
                on_unit_done(domain)
        publish(spark, units, table)
    return spark.read.parquet(table).select("domain", "user", "week", "key", "features")
