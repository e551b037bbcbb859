"""Model inputs: exact random train/validation/test split and standardisation.

Both work per domain on the long feature table ``domain, user, week, key,
features``.  Neither sorts a whole domain in one task: the split ranks rows
inside hash buckets and adds small running totals, and the scaler is a
per-domain aggregate joined back by broadcast (one row per domain).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lookout.functions import split_hash
from lookout.operators.features import WEEKLY_FEATURE_TABLE_SQL

SEED = 42
TRAIN_SHARE = 0.8
VALIDATION_SHARE = 0.1
_BUCKET_BITS = 12  # rows are ranked within 4096 hash buckets per domain
_HASH_BITS = 60
MAX_FEATURES = 9


def assign_split(
    weekly: DataFrame,
    seed: int = SEED,
    train: float = TRAIN_SHARE,
    validation: float = VALIDATION_SHARE,
    salt_by_domain: bool = False,
) -> DataFrame:
    """Add ``split`` ('train', 'validation', 'test') and ``rank`` per domain.

    With ``n`` the domain's rows, exactly ``floor(train * n)`` are train,
    ``floor(validation * n)`` validation and the rest test.  Rows are ordered
    by a seeded hash of ``(user, week)``, so membership is a uniformly random
    partition that does not depend on partitioning or row order.  By default
    every domain uses the same order, so a user-week tends to land in the same
    split in each domain; ``salt_by_domain`` makes the domains independent.

    The rank is computed without a global sort: rows are counted per hash
    bucket (a table of at most 4096 rows per domain), the running totals are
    broadcast, and rows are numbered only inside their bucket.
    """
    parts = [F.col("domain")] if salt_by_domain else []
    keyed = weekly.withColumn("_h", split_hash(seed, *parts, "user", "week")).withColumn(
        "_b", F.shiftright(F.col("_h"), _HASH_BITS - _BUCKET_BITS)
    )
    counts = keyed.groupBy("domain", "_b").agg(F.count(F.lit(1)).alias("_c"))
    by_domain = Window.partitionBy("domain")
    offsets = counts.select(
        "domain",
        "_b",
        (F.sum("_c").over(by_domain.orderBy("_b")) - F.col("_c")).alias("_off"),
        F.sum("_c").over(by_domain).alias("_n"),
    )
    n_train = F.floor(F.col("_n") * F.lit(train))
    n_val = F.floor(F.col("_n") * F.lit(validation))
    in_bucket = Window.partitionBy("domain", "_b").orderBy("_h", "user", "week")
    ranked = keyed.join(F.broadcast(offsets), ["domain", "_b"]).withColumn(
        "rank", F.col("_off") + F.row_number().over(in_bucket) - 1
    )
    split = (
        F.when(F.col("rank") < n_train, F.lit("train"))
        .when(F.col("rank") < n_train + n_val, F.lit("validation"))
        .otherwise(F.lit("test"))
    )
    return ranked.withColumn("split", split).drop("_h", "_b", "_off", "_n")


def check_split_sizes(split: DataFrame) -> dict[str, dict[str, int]]:
    """Rows per domain and split; fails when a domain has no validation rows.

    Returns a small dictionary (domains x 3 counts) for reports and sizing.
    """
    sizes: dict[str, dict[str, int]] = {}
    for r in split.groupBy("domain", "split").count().collect():
        sizes.setdefault(r["domain"], {"train": 0, "validation": 0, "test": 0})[r["split"]] = r["count"]
    for d, s in sizes.items():
        if s["validation"] == 0:
            n = sum(s.values())
            raise ValueError(f"domain {d} has {n} user-weeks, too few for a validation set (need at least 10)")
    return sizes


def fit_scaler(df: DataFrame, col: str = "features") -> DataFrame:
    """Per-domain mean and population standard deviation of each position.

    One aggregation per domain; the result has one row per domain:
    ``domain, mean array<double>, sd array<double>``.
    """
    aggs = [F.max(F.size(col)).alias("_d")]
    for j in range(MAX_FEATURES):
        x = F.try_element_at(F.col(col), F.lit(j + 1))
        aggs += [F.avg(x).alias(f"_m{j}"), F.stddev_pop(x).alias(f"_s{j}")]
    g = df.groupBy("domain").agg(*aggs)
    means = F.slice(F.array(*[F.col(f"_m{j}") for j in range(MAX_FEATURES)]), 1, F.col("_d"))
    sds = F.slice(F.array(*[F.col(f"_s{j}") for j in range(MAX_FEATURES)]), 1, F.col("_d"))
    return g.select("domain", means.alias("mean"), sds.alias("sd"))


def apply_scaler(df: DataFrame, scaler: DataFrame, col: str = "features", out: str = "z") -> DataFrame:
    """``z[j] = (x[j] - mean[j]) / sd[j]``, and 0 where ``sd[j]`` is 0.

    The scaler has one row per domain, so it is broadcast to the rows.
    """
    joined = df.join(F.broadcast(scaler.select("domain", F.col("mean").alias("_mu"), F.col("sd").alias("_sd"))), "domain")
    z = F.transform(
        F.col(col),
        lambda x, i: F.when(F.col("_sd")[i] == 0, F.lit(0.0)).otherwise((x - F.col("_mu")[i]) / F.col("_sd")[i]),
    )
    return joined.withColumn(out, z).drop("_mu", "_sd")


def standardize(df: DataFrame, fit_on: str | None = None, col: str = "features") -> DataFrame:
    """Standardise per domain, fitting on all rows or only those of split ``fit_on``."""
    basis = df if fit_on is None else df.where(F.col("split") == fit_on)
    return apply_scaler(df, fit_scaler(basis, col), col)


# DuckDB statement stating the split (given the stored tables): the same hash,
# numbered over each whole domain.
SPLIT_SQL_TEMPLATE = """
WITH w AS ({weekly}),
h AS (SELECT domain, "user", week,
             ('0x' || substr(md5('{seed}' || chr(1) || "user" || chr(1) || CAST(week AS VARCHAR)), 1, 15))::BIGINT AS hv
      FROM w),
r AS (SELECT *, row_number() OVER (PARTITION BY domain ORDER BY hv, "user", week) - 1 AS rk,
             count(*) OVER (PARTITION BY domain) AS n FROM h)
SELECT domain, "user", week,
       CASE WHEN rk < floor(n * 0.8) THEN 'train'
            WHEN rk < floor(n * 0.8) + floor(n * 0.1) THEN 'validation' ELSE 'test' END AS split
FROM r
"""

SPLIT_USER_WEEKS_SQL = SPLIT_SQL_TEMPLATE.format(weekly=WEEKLY_FEATURE_TABLE_SQL, seed=SEED)
