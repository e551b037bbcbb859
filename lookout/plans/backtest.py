"""Detection replayed over past weeks with models that know only the weeks before."""

from __future__ import annotations

import datetime as dt
import logging
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lookout.operators.autoencoder import train_autoencoders
from lookout.operators.fusion import fuse
from lookout.operators.prepare import apply_scaler
from lookout.operators.scoring import flag_errors, score_rows, validation_thresholds
from lookout.plans.detection import DetectionConfig, materialize, prepare_weekly

log = logging.getLogger("lookout")

MIN_USER_WEEKS = 10  # fewer leave no validation row


def replay_period(weekly: DataFrame, refit: dt.date, days: int, cfg: DetectionConfig) -> DataFrame:
    """``key, week, fitted_before`` and the fused decision of every user-week in the ``days`` from ``refit`` on.

    A domain with too few earlier user-weeks has no model and doesn't vote;
    user-weeks without any vote have a null decision.
    """
    end = refit + dt.timedelta(days=days)
    period = weekly.where((F.col("week") >= F.lit(refit)) & (F.col("week") < F.lit(end)))
    keys = period.select("key", "week").distinct().withColumn("fitted_before", F.lit(refit))
    earlier = weekly.where(F.col("week") < F.lit(refit))
    sizes = {r["domain"]: r["count"] for r in earlier.groupBy("domain").count().collect()}
    domains = [d for d, n in sizes.items() if n >= MIN_USER_WEEKS]
    if not domains:
        log.warning("no domain has enough user-weeks before %s", refit)
        return keys.withColumn("fused_flag", F.lit(None).cast("int"))
    prep = prepare_weekly(earlier.where(F.col("domain").isin(domains)), cfg)
    network = train_autoencoders(prep.rows, prep.train_counts(), cfg.autoencoder)

    def scored(rows: DataFrame) -> DataFrame:
        return score_rows(rows, network.sizes, network.params, None)

    thresholds = validation_thresholds(scored(prep.rows.where("split = 'validation'").select("domain", "split", "z")))
    errors = scored(apply_scaler(period, prep.scaler).select("domain", "key", "z"))
    return keys.join(fuse(flag_errors(errors, thresholds).withColumn("iso", F.lit(None).cast("double"))), "key", "left")


def walk_forward(weekly: DataFrame, refits: list[dt.date], days: int = 28, cfg: DetectionConfig | None = None) -> DataFrame:
    """The replayed decisions of all periods; the periods are fitted side by side."""
    with ThreadPoolExecutor(len(refits)) as pool:
        parts = list(pool.map(lambda d: materialize(replay_period(weekly, d, days, cfg or DetectionConfig())), refits))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def alerts_per_week(replayed: DataFrame) -> DataFrame:
    """User-weeks and flagged ones of every replayed week."""
    return (
        replayed.groupBy("week", "fitted_before")
        .agg(F.count(F.lit(1)).alias("n_scored"), F.count_if(F.col("fused_flag") == 1).alias("n_flagged"))
        .withColumn("flagged_share", F.col("n_flagged") / F.col("n_scored"))
    )
