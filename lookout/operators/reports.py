"""Ranked reports, score histograms and count grids for inspection."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BINS = 50


def top_by(df: DataFrame, k: int, keys: list[tuple[str, bool]], cols: list[str]) -> DataFrame:
    """Top ``k`` rows of ``df`` by ``keys`` (name, descending) with a ``rank``.

    Ties beyond the keys are left to the last key, which callers make unique
    (an entity key or a tag).  Descending numeric keys are negated so one
    ascending struct sort reproduces the order; nulls go last.
    """
    order = [F.desc_nulls_last(c) if desc else F.asc_nulls_last(c) for c, desc in keys]
    top = df.orderBy(*order).limit(k)
    sort_cols = []
    for i, (c, desc) in enumerate(keys):
        sort_cols.append(F.col(c).isNull().alias(f"_n{i}"))
        sort_cols.append((-F.col(c) if desc else F.col(c)).alias(f"_o{i}"))
    packed = top.select(F.struct(*sort_cols, F.struct(*cols).alias("_row")).alias("_s"))
    gathered = packed.agg(F.array_sort(F.collect_list("_s")).alias("_rows"))
    return gathered.select(F.posexplode("_rows").alias("_i", "_r")).select(
        (F.col("_i") + 1).cast("int").alias("rank"), *[F.col(f"_r._row.{c}").alias(c) for c in cols]
    )


def histogram(values: DataFrame, group: list[str], value: str, bins: int = BINS) -> DataFrame:
    """Equal-width bins over ``[min, max]`` per group, empty bins included.

    ``bin`` runs 1..bins; a value falls in the bin whose ``[lo, hi)`` holds
    it and the maximum in the last bin.  A flat range is widened by 0.5 each
    way.  Returns ``*group, bin, lo, hi, n``.
    """
    bounds = values.groupBy(*group).agg(F.min(value).alias("_mn"), F.max(value).alias("_mx"))
    flat = F.col("_mn") == F.col("_mx")
    bounds = bounds.select(
        *group,
        F.when(flat, F.col("_mn") - 0.5).otherwise(F.col("_mn")).alias("_lo"),
        F.when(flat, F.col("_mx") + 0.5).otherwise(F.col("_mx")).alias("_hi"),
    )
    width = (F.col("_hi") - F.col("_lo")) / bins
    counts = (
        values.join(F.broadcast(bounds), group)
        .withColumn("bin", _bin_of(F.col(value), F.col("_lo"), F.col("_hi"), bins))
        .groupBy(*group, "bin")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    grid = bounds.select(*group, "_lo", "_hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return (
        grid.join(counts, [*group, "bin"], "left")
        .select(
            *group,
            F.col("bin").cast("int").alias("bin"),
            (F.col("_lo") + (F.col("bin") - 1) * width).alias("lo"),
            (F.col("_lo") + F.col("bin") * width).alias("hi"),
            F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n"),
        )
    )


def _bin_of(v: Column, lo: Column, hi: Column, bins: int) -> Column:
    raw = F.floor((v - lo) / (hi - lo) * bins).cast("int") + 1
    return F.least(F.greatest(raw, F.lit(1)), F.lit(bins))


def count_grid(pairs: DataFrame, group: list[str], x: str, y: str, bins: int = BINS) -> DataFrame:
    """Two-dimensional equal-width bin counts per group; only non-empty cells.

    Returns ``*group, <x>_bin... `` as ``x_bin, y_bin, n``.
    """
    b = pairs.groupBy(*group).agg(
        F.min(x).alias("_xmn"), F.max(x).alias("_xmx"), F.min(y).alias("_ymn"), F.max(y).alias("_ymx")
    )

    def widen(mn, mx):
        flat = F.col(mn) == F.col(mx)
        return (
            F.when(flat, F.col(mn) - 0.5).otherwise(F.col(mn)),
            F.when(flat, F.col(mx) + 0.5).otherwise(F.col(mx)),
        )

    xlo, xhi = widen("_xmn", "_xmx")
    ylo, yhi = widen("_ymn", "_ymx")
    b = b.select(*group, xlo.alias("_xlo"), xhi.alias("_xhi"), ylo.alias("_ylo"), yhi.alias("_yhi"))
    return (
        pairs.join(F.broadcast(b), group)
        .select(
            *group,
            _bin_of(F.col(x), F.col("_xlo"), F.col("_xhi"), bins).alias("x_bin"),
            _bin_of(F.col(y), F.col("_ylo"), F.col("_yhi"), bins).alias("y_bin"),
        )
        .groupBy(*group, "x_bin", "y_bin")
        .agg(F.count(F.lit(1)).alias("n"))
    )
