"""Exact and approximate percentiles per group without gathering a group.

``exact_percentile`` returns the linearly interpolated percentile (the
``numpy.percentile`` default) of a value column per group.  Spark's exact
``percentile`` aggregate buffers every value of a group in one task; here the
values are cut into buckets at approximate quantiles, bucket sizes are
counted, and only the one or two buckets holding the target ranks are sorted,
so a task holds about ``n / buckets`` values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_percentile(
    df: DataFrame, group: str, value: str, q: float, buckets: int = 128, out: str = "thr"
) -> DataFrame:
    """``group, n, <out>``: the exact ``q`` percentile of ``value`` per group.

    ``q`` is a fraction in [0, 1].  With the values sorted as ``e_0..e_{n-1}``
    and ``p = q (n - 1)``, the result interpolates between ``e_floor(p)`` and
    ``e_ceil(p)``.  Null values are ignored.  Groups are few (domains), so the
    per-group boundary table is broadcast.
    """
    vals = df.select(F.col(group), F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    probs = [i / buckets for i in range(1, buckets)]
    bounds = vals.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("_v", probs, max(10_000, 20 * buckets)).alias("_bounds"),
    )
    bucketed = vals.join(F.broadcast(bounds), group).withColumn(
        "_bk", F.size(F.filter("_bounds", lambda b: b < F.col("_v")))
    )
    per_bucket = bucketed.groupBy(group, "_bk").agg(
        F.count(F.lit(1)).alias("_c"), F.min("_v").alias("_lo"), F.max("_v").alias("_hi"), F.first("n").alias("n")
    )
    w = Window.partitionBy(group).orderBy("_bk")
    pos = F.lit(q) * (F.col("n") - 1)
    starts = per_bucket.select(
        group,
        "_bk",
        "_c",
        "_lo",
        "_hi",
        "n",
        (F.sum("_c").over(w) - F.col("_c")).alias("_start"),
        F.floor(pos).cast("long").alias("_r0"),
        F.ceil(pos).cast("long").alias("_r1"),
        (pos - F.floor(pos)).alias("_frac"),
    )

    def holds(r: str):
        return (F.col(r) >= F.col("_start")) & (F.col(r) < F.col("_start") + F.col("_c"))

    targets = starts.where(holds("_r0") | holds("_r1"))
    # A bucket of equal values needs no sorting: every rank in it has that value.
    flat = targets.where(F.col("_lo") == F.col("_hi")).select(
        group,
        "n",
        "_frac",
        F.when(holds("_r0"), F.col("_lo")).alias("_v0"),
        F.when(holds("_r1"), F.col("_lo")).alias("_v1"),
    )
    # Rows of the other target buckets only, numbered inside their bucket.
    inner = Window.partitionBy(group, "_bk").orderBy("_v")
    sorted_part = (
        bucketed.select(group, "_bk", "_v")
        .join(F.broadcast(targets.where(F.col("_lo") != F.col("_hi"))), [group, "_bk"])
        .withColumn("_r", F.col("_start") + F.row_number().over(inner) - 1)
        .where((F.col("_r") == F.col("_r0")) | (F.col("_r") == F.col("_r1")))
        .select(
            group,
            "n",
            "_frac",
            F.when(F.col("_r") == F.col("_r0"), F.col("_v")).alias("_v0"),
            F.when(F.col("_r") == F.col("_r1"), F.col("_v")).alias("_v1"),
        )
    )
    ends = (
        flat.unionByName(sorted_part)
        .groupBy(group)
        .agg(F.first("n").alias("n"), F.first("_frac").alias("_frac"), F.max("_v0").alias("_v0"), F.max("_v1").alias("_v1"))
    )
    return ends.select(
        group, "n", (F.col("_v0") + F.col("_frac") * (F.col("_v1") - F.col("_v0"))).alias(out)
    )


def approx_percentile(df: DataFrame, group: str, value: str, q: float, accuracy: int = 10_000, out: str = "thr"):
    """``group, n, <out>``: a value whose rank is within ``n / accuracy`` of ``q n``."""
    return df.groupBy(group).agg(
        F.count(F.col(value)).alias("n"), F.percentile_approx(F.col(value).cast("double"), q, accuracy).alias(out)
    )
