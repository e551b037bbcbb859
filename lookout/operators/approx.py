"""Cheap estimates for dashboards and threshold tuning at scale.

Distinct counts use HyperLogLog and quantiles the Greenwald-Khanna sketch
(``percentile_approx``); both aggregate with bounded state per group and merge
partial results across partitions.  Where groups are few, the fixed buffers of
``approx_count_distinct`` serve; where they are many and mostly small, so do
the sketches of ``hll_sketch_agg``, which grow with what they have seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lookout.operators.features import DOMAIN_FEATURES, DOMAINS, auth_attempts, email_messages, timed_events
from lookout.operators.reports import top_by
from lookout.sources.tables import TABLES, LogSources

DISTINCT_RSD = 0.01
# 2^13 registers: a standard error of about 1%.
DISTINCT_LG_REGISTERS = 13
QUANTILES = (0.5, 0.9, 0.95, 0.99)
QUANTILE_ACCURACY = 10_000


def active_users(src: LogSources, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct users per source and week."""
    parts = []
    for kind, df in src.present().items():
        if kind == "email":
            rows = email_messages(df).where(F.col("user").isNotNull() & F.col("sent_at").isNotNull())
        else:
            rows = timed_events(df, kind)
        parts.append(
            rows.groupBy("week")
            .agg(F.approx_count_distinct("user", rsd).alias("users_est"))
            .select(F.lit(TABLES[kind]).alias("source"), "week", "users_est")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def distinct_hosts(auth: DataFrame, lg_registers: int = DISTINCT_LG_REGISTERS) -> DataFrame:
    """Estimated distinct source and destination hosts per user-week."""
    hosts = lambda c: F.hll_sketch_estimate(F.hll_sketch_agg(c, F.lit(lg_registers)))
    return (
        auth_attempts(auth)
        .groupBy("user", "week")
        .agg(
            hosts("src_host").alias("uniq_src_est"),
            hosts("dst_host").alias("uniq_dst_est"),
        )
    )


def feature_quantiles(per_domain: dict[str, DataFrame], quantiles=QUANTILES) -> DataFrame:
    """Approximate quantiles of every weekly measure per domain."""
    parts = []
    for d in DOMAINS:
        if d not in per_domain:
            continue
        cols = DOMAIN_FEATURES[d]
        g = per_domain[d].agg(
            *[F.percentile_approx(F.col(c).cast("double"), list(quantiles), QUANTILE_ACCURACY).alias(c) for c in cols]
        )
        stack = ", ".join(f"'{c}', `{c}`" for c in cols)
        parts.append(
            g.selectExpr(f"stack({len(cols)}, {stack}) AS (feature, values)")
            .select(F.lit(d).alias("domain"), "feature", F.posexplode("values").alias("_i", "value"))
            .select(
                "domain",
                "feature",
                F.element_at(F.array(*[F.lit(q) for q in quantiles]), F.col("_i") + 1).alias("q"),
                "value",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def top_destinations(auth: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` destination hosts with most attempts.

    Counting is a hash aggregation with map-side combining, so even the
    busiest servers cost one partial count per partition; its counts are
    exact, which is within any estimate tolerance.
    """
    counts = (
        auth.where(F.col("dst_host").isNotNull())
        .groupBy("dst_host")
        .agg(F.count(F.lit(1)).alias("attempts_est"))
    )
    return top_by(counts, k, [("attempts_est", True), ("dst_host", False)], ["dst_host", "attempts_est"])


# Exact destination counts and their order; the estimates above are exact too.
APPROX_TOP_DST_HOSTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n DESC, dst_host) AS INTEGER) AS rank, dst_host, CAST(n AS BIGINT) AS attempts_est
FROM (SELECT dst_host, count(*) AS n FROM auth_log WHERE dst_host IS NOT NULL GROUP BY dst_host)
ORDER BY n DESC, dst_host LIMIT 20
"""
