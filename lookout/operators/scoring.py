"""Scores, thresholds, flags and scaling of the two detectors.

Both fitted models are small (hundreds of parameters, at most a few hundred
thousand tree nodes) and are broadcast; one ``mapInPandas`` pass over Arrow
batches scores every row with both.  Thresholds, flags and min-max scaling
are per-domain aggregates joined back by broadcast (one row per domain).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lookout.operators.autoencoder import row_errors
from lookout.operators.forest import Forest
from lookout.session import ship_library
from lookout.operators.quantiles import approx_percentile, exact_percentile

VALIDATION_PERCENTILE = 95
MINMAX_EPS = 1e-9


def score_rows(
    df: DataFrame,
    ae_sizes: dict[str, list[int]] | None,
    ae_params: dict[str, np.ndarray] | None,
    forests: dict[str, Forest] | None,
    col: str = "z",
) -> DataFrame:
    """Add ``ae_err`` (reconstruction error) and ``iso_raw`` (isolation score).

    Either model may be omitted, leaving its column null.
    """
    ship_library(df.sparkSession)
    sc = df.sparkSession.sparkContext
    bc = sc.broadcast({"sizes": ae_sizes or {}, "params": ae_params or {}, "forests": forests or {}})
    schema = T.StructType(
        list(df.schema.fields)
        + [T.StructField("ae_err", T.DoubleType()), T.StructField("iso_raw", T.DoubleType())]
    )

    def score(batches):
        models = bc.value
        for pdf in batches:
            ae = np.full(len(pdf), np.nan)
            iso = np.full(len(pdf), np.nan)
            for d, idx in pdf.groupby("domain").indices.items():
                x = np.stack(pdf[col].to_numpy()[idx]) if len(idx) else None
                if x is None:
                    continue
                if d in models["params"]:
                    ae[idx] = row_errors(models["params"][d], models["sizes"][d], x)
                if d in models["forests"]:
                    iso[idx] = models["forests"][d].raw_scores(x)
            yield pdf.assign(ae_err=pd.Series(ae).where(~np.isnan(ae)), iso_raw=pd.Series(iso).where(~np.isnan(iso)))

    return df.mapInPandas(score, schema)


def validation_thresholds(scored: DataFrame, pct: float = VALIDATION_PERCENTILE, exact: bool = True) -> DataFrame:
    """``domain, n_val, thr``: percentile of validation reconstruction errors."""
    val = scored.where(F.col("split") == "validation")
    if exact:
        thr = exact_percentile(val, "domain", "ae_err", pct / 100.0)
    else:
        thr = approx_percentile(val, "domain", "ae_err", pct / 100.0)
    return thr.select("domain", F.col("n").alias("n_val"), "thr")


def flag_errors(scored: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Add ``thr`` and ``ae_flag`` (1 when ``ae_err > thr`` strictly)."""
    return scored.join(F.broadcast(thresholds.select("domain", "thr")), "domain").withColumn(
        "ae_flag", (F.col("ae_err") > F.col("thr")).cast("int")
    )


def minmax_scale(scored: DataFrame, col: str = "iso_raw", out: str = "iso") -> DataFrame:
    """``(s - min) / (max - min + 1e-9)`` per domain over the given rows."""
    bounds = scored.groupBy("domain").agg(F.min(col).alias("_lo"), F.max(col).alias("_hi"))
    return (
        scored.join(F.broadcast(bounds), "domain")
        .withColumn(out, (F.col(col) - F.col("_lo")) / (F.col("_hi") - F.col("_lo") + F.lit(MINMAX_EPS)))
        .drop("_lo", "_hi")
    )


def test_signals(scored: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Test rows with ``ae_err, thr, ae_flag, iso_raw, iso`` per domain."""
    test = scored.where(F.col("split") == "test")
    return minmax_scale(flag_errors(test, thresholds))
