"""Changes of behaviour over time: each user against their own past, and new weeks against old ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lookout.operators.features import DOMAIN_FEATURES

_CUTS = 127  # each measure's values are cut into at most this many ranges plus one


def user_history_shifts(per_domain: dict[str, DataFrame]) -> DataFrame:
    """Every weekly measure with its distance from the same user's earlier weeks, in standard deviations.

    One window over a user's weeks serves all measures of a domain, so only one
    row per user-week is shuffled.  ``shift`` is null without a past or when all
    past values are equal.
    """
    past = Window.partitionBy("user").orderBy("week").rowsBetween(Window.unboundedPreceding, -1)
    parts = []
    for domain, weekly in per_domain.items():
        measures = []
        for name in DOMAIN_FEATURES[domain]:
            x = F.col(name).cast("double")
            measures.append(
                F.struct(
                    F.lit(name).alias("feature"),
                    x.alias("value"),
                    F.avg(x).over(past).alias("past_mean"),
                    F.stddev_pop(x).over(past).alias("past_sd"),
                    (F.min(x).over(past) < F.max(x).over(past)).alias("varied"),
                )
            )
        n_past = F.count(F.lit(1)).over(past).alias("n_past")
        rows = weekly.select(F.lit(domain).alias("domain"), "user", "week", n_past, F.array(*measures).alias("m"))
        parts.append(rows.select("domain", "user", "week", "n_past", F.inline("m")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    shift = F.when(F.col("varied"), F.round((F.col("value") - F.col("past_mean")) / F.col("past_sd"), 6))
    past_sd = F.when(F.col("varied"), F.col("past_sd")).when(F.col("n_past") > 0, F.lit(0.0))
    return out.select(
        "domain", "user", "week", "feature", "value", "n_past", "past_mean", past_sd.alias("past_sd"), shift.alias("shift")
    )


def _value_counts(past: DataFrame, new: DataFrame) -> DataFrame:
    """User-weeks on each side per domain, measure position and value."""
    both = past.select("domain", "features", F.lit(1).alias("p")).unionByName(
        new.select("domain", "features", F.lit(0).alias("p"))
    )
    return (
        both.select("domain", "p", F.posexplode("features").alias("pos", "value"))
        .groupBy("domain", "pos", "value")
        .agg(F.sum("p").alias("past"), F.sum(1 - F.col("p")).alias("new"))
    )


def feature_drift(past: DataFrame, new: DataFrame, materialize) -> DataFrame:
    """Greatest gap between the cumulative shares of each measure in past and new user-weeks.

    Both arguments are long feature tables.  The cumulative counts are summed
    within ranges of values cut at approximate quantiles, and the totals of the
    lower ranges are added, so no measure is sorted in one task.  ``materialize``
    stores the counts per value, which three steps read.
    """
    counts = materialize(_value_counts(past, new))
    measure = ["domain", "pos"]
    totals = counts.groupBy(*measure).agg(
        F.percentile_approx("value", [i / (_CUTS + 1) for i in range(1, _CUTS + 1)], 10_000).alias("cuts"),
        F.sum("past").alias("n_past"),
        F.sum("new").alias("n_new"),
        F.sum(F.col("value") * F.col("past")).alias("past_sum"),
        F.sum(F.col("value") * F.col("new")).alias("new_sum"),
    )
    ranged = counts.join(F.broadcast(totals.select(*measure, "cuts")), measure).withColumn(
        "range", F.size(F.filter("cuts", lambda c: c < F.col("value")))
    )
    lower = Window.partitionBy(*measure).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    below = ranged.groupBy(*measure, "range").agg(F.sum("past").alias("past"), F.sum("new").alias("new")).select(
        *measure,
        "range",
        F.coalesce(F.sum("past").over(lower), F.lit(0)).alias("past_below"),
        F.coalesce(F.sum("new").over(lower), F.lit(0)).alias("new_below"),
    )
    within = Window.partitionBy(*measure, "range").orderBy("value")
    up_to = ranged.withColumns({"past_to": F.sum("past").over(within), "new_to": F.sum("new").over(within)})

    def share(side: str):
        return F.try_divide(F.col(f"{side}_below") + F.col(f"{side}_to"), F.col(f"n_{side}"))

    gaps = (
        up_to.join(F.broadcast(below), [*measure, "range"])
        .join(F.broadcast(totals.select(*measure, "n_past", "n_new")), measure)
        .groupBy(*measure)
        .agg(F.max(F.abs(share("past") - share("new"))).alias("distance"))
    )
    names = [(d, i, f) for d, fs in DOMAIN_FEATURES.items() for i, f in enumerate(fs)]
    listed = counts.sparkSession.createDataFrame(names, "domain string, pos int, feature string")
    return listed.join(totals, measure, "left").join(gaps, measure, "left").select(
        "domain",
        "feature",
        F.coalesce("n_past", F.lit(0)).alias("n_past"),
        F.coalesce("n_new", F.lit(0)).alias("n_new"),
        F.try_divide("past_sum", "n_past").alias("past_mean"),
        F.try_divide("new_sum", "n_new").alias("new_mean"),
        "distance",
    )
