"""Rule alerts raised the first time a user-week crosses a count-based threshold.

The weekly roll-ups stream per domain (see ``features``).  After every
micro-batch the rules of that domain are evaluated on the user-weeks the
batch changed; pairs ``(key, rule)`` that fire and were never alerted before
are appended to the alert table as one folder per domain and batch, staged
and published by rename, so a replayed batch appends nothing twice.  The
success-rate rule can stop holding as rows arrive and is not alerted; the
other rules only turn on as counts grow.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lookout.functions import entity_key
from lookout.operators.rules import RULE_NAMES, TAGS, rule_conditions
from lookout.sources.storage import hadoop_fs, exists
from lookout.streaming import features as sf

DOMAIN_RULES = {
    "CERT": ["offhours_access", "multi_host_access", "write_burst", "large_bytes", "usb_activity"],
    "LANL": ["auth_fail_spike", "night_auth_spike", "host_sprawl"],
    "ENRON": ["neg_keyword_spike", "email_surge"],
}
ALERTED_RULES = [r for r in RULE_NAMES if r != "low_success_rate"]


def fired_pairs(updated: DataFrame, domain: str) -> DataFrame:
    """``key, rule, tag`` for every rule of ``domain`` that holds on the updated rows."""
    conds = rule_conditions()
    rules = DOMAIN_RULES[domain]
    pairs = F.array(*[F.when(conds[r], F.struct(F.lit(r).alias("rule"), F.lit(TAGS[r]).alias("tag"))) for r in rules])
    rows = updated.where(F.col("n_logon_rows") > 0) if domain == "CERT" else updated
    return rows.select(entity_key("user", "week").alias("key"), F.explode(F.array_compact(pairs)).alias("p")).select(
        "key", "p.rule", "p.tag"
    )


def _alert_sink(spark: SparkSession, alerts: str, domain: str):
    def sink(batch: DataFrame, batch_id: int) -> None:
        target = f"{alerts}/domain={domain}/batch={batch_id}"
        if exists(spark, target):
            return
        new = fired_pairs(batch, domain)
        if exists(spark, f"{alerts}/domain={domain}"):
            seen = spark.read.parquet(f"{alerts}/domain={domain}").select("key", "rule")
            new = new.join(seen, ["key", "rule"], "left_anti")
        staged = f"{alerts}/._staging-{uuid.uuid4().hex[:12]}"
        new.write.parquet(staged)
        fs, src, jvm = hadoop_fs(spark, staged)
        dst = jvm.org.apache.hadoop.fs.Path(target)
        fs.mkdirs(dst.getParent())
        if not fs.rename(src, dst):
            raise OSError(f"could not publish alerts of batch {batch_id}")

    return sink


def run_rule_alerts(
    spark: SparkSession, base_dir: str, alerts: str, checkpoint: str, files_per_trigger: int | None = None
) -> None:
    """Run the three domain streams to the end of the available input, appending alerts."""
    streams = {
        "CERT": sf.cert_features_stream(spark, base_dir, files_per_trigger),
        "LANL": sf.auth_features_stream(spark, base_dir, files_per_trigger),
        "ENRON": sf.email_features_stream(spark, base_dir, files_per_trigger)[0],
    }
    queries = []
    for domain, df in streams.items():
        queries.append(
            df.writeStream.outputMode("update")
            .option("checkpointLocation", f"{checkpoint}/{domain}")
            .foreachBatch(_alert_sink(spark, alerts, domain))
            .trigger(availableNow=True)
            .start()
        )
    for q in queries:
        q.awaitTermination()


def read_alerts(spark: SparkSession, alerts: str) -> DataFrame:
    return spark.read.parquet(alerts).select("key", "rule", "tag")
