"""Fusion of per-domain test signals into one decision per user-week.

Signals arrive long (one row per domain and key).  They are pivoted with a
single aggregation keyed by ``key`` instead of a chain of full outer joins:
one shuffle for any number of domains.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lookout.operators.features import DOMAINS

SIGNALS = ("ae_flag", "iso", "ae_err")


def fused_columns(domains: list[str] = DOMAINS) -> list[str]:
    cols = ["key"]
    for d in domains:
        cols += [f"{d}_ae_flag", f"{d}_iso", f"{d}_ae_err"]
    return cols + ["models_present", "votes", "fused_flag", "composite_score"]


FUSED_COLUMNS = fused_columns()


def _decision_columns(domains: list[str]) -> dict[str, Column]:
    flags = [F.col(f"{d}_ae_flag") for d in domains]
    present = sum((f.isNotNull().cast("int") for f in flags), F.lit(0))
    votes = sum((F.coalesce(f, F.lit(0)) for f in flags), F.lit(0))
    signals = [F.col(f"{d}_ae_err") for d in domains] + [F.col(f"{d}_iso") for d in domains]
    n_sig = sum((s.isNotNull().cast("int") for s in signals), F.lit(0))
    total = sum((F.coalesce(s, F.lit(0.0)) for s in signals), F.lit(0.0))
    return {
        "models_present": present.cast("int"),
        "votes": votes.cast("int"),
        "fused_flag": (votes >= F.ceil(present / F.lit(2.0))).cast("int"),
        "composite_score": F.try_divide(total, n_sig.cast("double")),
    }


def fuse(signals: DataFrame, domains: list[str] | None = None) -> DataFrame:
    """One row per key scored by at least one of ``domains``.

    ``signals`` holds ``domain, key, ae_flag, ae_err, iso`` for test rows.
    ``models_present`` counts domains that scored the key, ``votes`` sums
    their flags (the forest never votes), ``fused_flag`` needs votes of at
    least half the present domains rounded up, and ``composite_score`` is the
    mean of the non-null errors and scaled isolation scores.  Columns of
    domains outside ``domains`` are present and null.
    """
    use = [d for d in DOMAINS if domains is None or d in domains]
    rows = signals.where(F.col("domain").isin(*use)) if domains is not None else signals
    aggs = []
    for d in DOMAINS:
        for s in SIGNALS:
            dtype = "int" if s == "ae_flag" else "double"
            if d in use:
                aggs.append(F.max(F.when(F.col("domain") == d, F.col(s))).cast(dtype).alias(f"{d}_{s}"))
    wide = rows.groupBy("key").agg(*aggs)
    for d in DOMAINS:
        if d not in use:
            wide = wide.withColumns(
                {f"{d}_ae_flag": F.lit(None).cast("int"), f"{d}_iso": F.lit(None).cast("double"),
                 f"{d}_ae_err": F.lit(None).cast("double")}
            )
    return wide.withColumns(_decision_columns(use)).select(*FUSED_COLUMNS)


def domain_subsets(domains: list[str] = DOMAINS) -> list[list[str]]:
    """Non-empty subsets in the order CERT, LANL, ENRON, pairs, all three."""
    out = []
    for k in range(1, len(domains) + 1):
        out += [list(c) for c in combinations(domains, k)]
    return out


def fuse_subsets(signals: DataFrame, present: list[str]) -> DataFrame:
    """Fusion computed as if only each subset's domains existed.

    Instead of one fusion per subset, every signal row is replicated to the
    subsets holding its domain (at most four) and the pivot runs once, keyed
    by ``(subset, key)``.
    """
    subsets = domain_subsets([d for d in DOMAINS if d in present])
    names = {"+".join(s): s for s in subsets}
    member = F.array(
        *[F.when(F.col("domain").isin(*s), F.lit(n)) for n, s in names.items()]
    )
    rows = signals.withColumn("subset", F.explode(F.array_compact(member)))
    aggs = []
    for d in DOMAINS:
        for s in SIGNALS:
            dtype = "int" if s == "ae_flag" else "double"
            aggs.append(F.max(F.when(F.col("domain") == d, F.col(s))).cast(dtype).alias(f"{d}_{s}"))
    wide = rows.groupBy("subset", "key").agg(*aggs)
    # Domains outside a row's subset contribute nothing, since their signals
    # were never replicated into it; all domains can be counted uniformly.
    return wide.withColumns(_decision_columns(DOMAINS)).select("subset", *FUSED_COLUMNS)


def anomaly_rate(fused: DataFrame) -> DataFrame:
    """``n_keys, n_flagged, rate`` over the fused rows."""
    return fused.agg(
        F.count(F.lit(1)).alias("n_keys"), F.count_if(F.col("fused_flag") == 1).alias("n_flagged")
    ).withColumn("rate", F.try_divide(F.col("n_flagged").cast("double"), F.col("n_keys").cast("double")))
