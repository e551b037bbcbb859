"""Mixing document sources to target weights, down to the exact number of words."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lookout.llm.tables import prepare_workers
from lookout.sources.storage import stored

WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3
WORD = r"[^\x20\x09-\x0D]+"
BUCKET_BITS = 8


def word_count(text: Column) -> Column:
    """Number of words of a text, 0 if null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, max_repeats: int) -> DataFrame:
    """``key, source_size, target`` from ``key, source_size``.

    A source's key is ``=`` and its name, or empty for the null source.  The
    weights are dealt to the sources in code point order (null last), repeating.
    The budget, ``share`` of all sizes, is split by weight; a target stops at
    ``max_repeats`` times its source's size and the excess goes to the others by
    weight, until no target is above.  In closed form: with
    the sources ordered by limit per weight, a source is at its limit exactly
    when filling all sources up to that level still fits the budget.
    """
    order = Window.orderBy(F.col("key") == "", "key")
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    w = F.get(cycle, (F.row_number().over(order) - 1) % len(weights))
    limit = F.col("source_size") * float(max_repeats)
    every = Window.partitionBy()
    level = Window.orderBy("level")  # the default frame includes ties
    ranked = sizes.withColumn("w", w).withColumn("limit", limit).withColumn("level", F.col("limit") / F.col("w"))
    ranked = ranked.withColumn("budget", F.sum("source_size").over(every) * float(share))
    filled = F.sum("limit").over(level) + F.col("level") * (F.sum("w").over(every) - F.sum("w").over(level))
    ranked = ranked.withColumn("full", filled <= F.col("budget"))
    rest = F.col("budget") - F.sum(F.when(F.col("full"), F.col("limit")).otherwise(0.0)).over(every)
    open_weight = F.sum(F.when(F.col("full"), 0.0).otherwise(F.col("w"))).over(every)
    target = F.when(F.col("full"), F.col("limit")).otherwise(F.least("limit", rest * F.col("w") / open_weight))
    return ranked.select("key", "source_size", target.alias("target"))


def fill_budget(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their lengths add up to ``budget``, or just below it.

    All but a few documents' worth of the budget is spent evenly over the sorted
    lengths, so the choice is as long and as short as the source.  The
    remainder is met by a bounded knapsack over the documents left: counts are
    split into powers of two, every reachable total remembers the item that
    first reached it, and the largest reachable total is traced back.
    """
    total, longest = int((lengths * counts).sum()), int(lengths.max())
    if budget >= total:
        return counts.copy()
    share = max(0, budget - 3 * longest) / total
    take = np.diff(np.floor(np.cumsum(counts) * share), prepend=0).astype(np.int64)
    left = budget - int((lengths * take).sum())
    reached = np.full(left + 1, -1, np.int32)
    reached[0] = 0
    items = [(0, 0)]
    free = counts - take
    for k in np.argsort(-lengths, kind="stable"):
        power, n = 1, min(int(free[k]), left // int(lengths[k]))
        while n > 0 and reached[left] < 0:
            part = min(power, n)
            step = part * int(lengths[k])
            new = np.flatnonzero((reached[:-step] >= 0) & (reached[step:] < 0)) + step
            reached[new] = len(items)
            items.append((k, part))
            n, power = n - part, power * 2
        if reached[left] >= 0:
            break
    at = int(np.flatnonzero(reached >= 0)[-1])
    while at:
        k, part = items[reached[at]]
        take[k] += part
        at -= part * int(lengths[k])
    return take


def _quota(table: pd.DataFrame, max_repeats: int) -> pd.DataFrame:
    """One source's lengths with the number of whole repeats and the documents of each length to take once more."""
    table = table.sort_values("size", ignore_index=True)
    whole, rest = divmod(round(table["target"][0]), max(1, int(table["source_size"][0])))
    real = table["size"].to_numpy() > 0
    extra = np.zeros(len(table), np.int64)
    if rest and whole < max_repeats:
        extra[real] = fill_budget(table["size"].to_numpy()[real], table["n"].to_numpy()[real], rest)
    return table.assign(whole=whole, extra=extra)[["key", "size", "whole", "extra"]]


def mix_sources(
    documents: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    share: float = 1.0,
    max_repeats: int = MAX_REPEATS,
    seed: int = 42,
) -> DataFrame:
    """``doc_id, source, size, source_size, target, repeats, taken`` for every row of ``documents``.

    ``size`` counts the words of the whole text, ``repeats`` says how often the
    mix takes the document, 0 to ``max_repeats``, and ``taken`` is their
    product.  Every source is repeated whole as often as its target allows; the
    rest of its budget is met exactly, or as closely as its lengths allow, by a
    knapsack over its table of document lengths.  Which documents of a length
    are taken depends only on ``seed``, the id and the text.

    Null texts and texts without words have size 0 and join only whole
    repeats.  Null sources form one source.  An empty table gives an empty
    result.
    """
    prepare_workers(documents.sparkSession)
    source = F.col("source").cast("string")
    rows = documents.select(
        F.col("doc_id").alias("doc_id"),
        source.alias("source"),
        F.coalesce(F.concat(F.lit("="), source), F.lit("")).alias("key"),
        word_count(F.col("text")).alias("size"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("h"),
    ).withColumn("bucket", F.shiftrightunsigned("h", 64 - BUCKET_BITS).cast("int"))
    rows = stored(rows, "mix-sizes")
    counted = stored(rows.groupBy("key", "size", "bucket").agg(F.count(F.lit(1)).alias("c")), "mix-counts")
    lengths = counted.groupBy("key", "size").agg(F.sum("c").alias("n"))
    sizes = counted.groupBy("key").agg(F.sum(F.col("size") * F.col("c")).alias("source_size"))
    targets = stored(source_targets(sizes, weights, share, max_repeats), "mix-targets")
    # A source has one row per distinct length, so its group grows with its longest text, not with its documents.
    quotas = stored(
        lengths.join(targets, "key")
        .groupBy("key")
        .applyInPandas(lambda t: _quota(t, max_repeats), "key string, size long, whole long, extra long"),
        "mix-quotas",
    )
    # Documents of one length are taken in hash order: whole buckets first, and only the last bucket is ranked.
    before = F.sum("c").over(Window.partitionBy("key", "size").orderBy("bucket")) - F.col("c")
    room = F.col("extra") - F.col("before")
    picks = (
        counted.withColumn("before", before)
        .join(quotas.where("extra > 0"), ["key", "size"])
        .where(room > 0)
        .select("key", "size", "bucket", F.when(room < F.col("c"), room).alias("only"), F.lit(1).alias("picked"))
    )
    marked = rows.join(stored(picks, "mix-picks"), ["key", "size", "bucket"], "left")
    rank = F.row_number().over(Window.partitionBy("key", "size", "bucket").orderBy("h"))
    ranked = marked.where("only IS NOT NULL").withColumn("picked", (rank <= F.col("only")).cast("int"))
    chosen = marked.where("only IS NULL").unionByName(ranked)
    repeats = quotas.groupBy("key").agg(F.max("whole").alias("whole"))
    repeats = stored(targets.join(repeats, "key"), "mix-repeats")
    return (
        chosen.join(repeats, "key")
        .withColumn("repeats", (F.col("whole") + F.coalesce("picked", F.lit(0))).cast("int"))
        .select(
            "doc_id", "source", "size", "source_size", "target", "repeats", (F.col("size") * F.col("repeats")).alias("taken")
        )
    )
