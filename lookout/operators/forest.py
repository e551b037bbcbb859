"""Isolation forests per domain (Liu, Ting and Zhou, 2008), fitted on Spark.

Each of the ``trees`` trees is grown on ``min(256, m)`` distinct train rows,
``m`` being the domain's train rows, with depth capped at
``ceil(log2(sample size))``.  A node splits a random non-constant feature at a
uniform point between its minimum and maximum.

Nothing is cross-joined with the trees.  The split already numbers the train
rows (``rank``).  Each tree draws its distinct positions among all of them (a
small seeded table bounded by ``trees * samples``), an equi-join fetches those
rows, and the trees grow in
parallel, one ``applyInPandas`` group per ``(domain, tree)``.  The fitted
forest holds at most ``trees * (2 * samples - 1)`` nodes per domain, a bound
set by the parameters, not the data, so it is broadcast for scoring.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lookout.operators.features import DOMAINS
from lookout.session import ship_library

EULER_GAMMA = 0.5772156649


@dataclass
class ForestConfig:
    trees: int = 200
    max_samples: int = 256
    seed: int = 42


def average_path(n: float) -> float:
    """Expected path length of an unsuccessful search in a tree of ``n`` rows."""
    if n <= 1:
        return 0.0
    if n == 2:
        return 1.0
    return 2.0 * (math.log(n - 1.0) + EULER_GAMMA) - 2.0 * (n - 1.0) / n


def grow_tree(x: np.ndarray, rng: np.random.Generator, max_depth: int):
    """Grow one isolation tree; returns parallel node arrays.

    ``feature`` is -1 at leaves; ``value`` at a leaf is its depth plus the
    average path length of its row count.
    """
    feature, threshold, left, right, value = [], [], [], [], []

    def new_node():
        feature.append(-1)
        threshold.append(0.0)
        left.append(-1)
        right.append(-1)
        value.append(0.0)
        return len(feature) - 1

    root = new_node()
    stack = [(root, np.arange(len(x)), 0)]
    while stack:
        node, idx, depth = stack.pop()
        n = len(idx)
        if depth >= max_depth or n <= 1:
            value[node] = depth + average_path(n)
            continue
        xs = x[idx]
        lo, hi = xs.min(axis=0), xs.max(axis=0)
        candidates = np.flatnonzero(hi > lo)
        if len(candidates) == 0:
            value[node] = depth + average_path(n)
            continue
        f = int(rng.choice(candidates))
        t = float(rng.uniform(lo[f], hi[f]))
        go_left = xs[:, f] <= t
        feature[node], threshold[node] = f, t
        left[node], right[node] = new_node(), new_node()
        stack.append((right[node], idx[~go_left], depth + 1))
        stack.append((left[node], idx[go_left], depth + 1))
    return feature, threshold, left, right, value


@dataclass
class Forest:
    """One domain's forest as padded arrays ``[trees, max_nodes]``."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    sample_size: int
    max_depth: int

    def raw_scores(self, x: np.ndarray) -> np.ndarray:
        """``2 ** (-mean path / c(sample size)) - 0.5``; higher is stranger."""
        n_trees, width = self.feature.shape
        # All trees in one row of nodes.  A leaf leads to itself, whatever the value compared there.
        first = np.arange(n_trees)[:, None] * width
        leaf, here = self.feature < 0, first + np.arange(width)
        after = np.stack([np.where(leaf, here, first + self.right), np.where(leaf, here, first + self.left)], 2).ravel()
        feature, threshold, value = np.maximum(self.feature, 0).ravel(), self.threshold.ravel(), self.value.ravel()
        mean_path = np.empty(len(x))
        for i in range(0, len(x), _ROWS_AT_ONCE):
            part = x[i : i + _ROWS_AT_ONCE]
            row, flat = np.arange(len(part)) * x.shape[1], part.ravel()
            node = np.repeat(first, len(part), axis=1)
            for _ in range(self.max_depth + 1):
                node = after.take(2 * node + (flat.take(feature.take(node) + row) <= threshold.take(node)))
            mean_path[i : i + _ROWS_AT_ONCE] = value.take(node).mean(axis=0)
        c = average_path(self.sample_size)
        return np.power(2.0, -mean_path / c) - 0.5 if c > 0 else np.full(len(x), 0.5)


_TREE_SCHEMA = T.StructType(
    [
        T.StructField("domain", T.StringType()),
        T.StructField("tree", T.IntegerType()),
        T.StructField("feature", T.ArrayType(T.IntegerType())),
        T.StructField("threshold", T.ArrayType(T.DoubleType())),
        T.StructField("left", T.ArrayType(T.IntegerType())),
        T.StructField("right", T.ArrayType(T.IntegerType())),
        T.StructField("value", T.ArrayType(T.DoubleType())),
    ]
)


_ROWS_AT_ONCE = 256  # the nodes of so many rows in all trees stay in a processor's cache
TREES_PER_GROUP = 25  # trees grown by one Python call


def _fit_fn(seed: int, depth: dict[str, int]):
    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        domain = pdf["domain"].iloc[0]
        out = []
        for tree, rows in pdf.groupby("tree", sort=True):
            rows = rows.sort_values("pos", kind="stable")
            x = np.stack(rows["z"].to_numpy())
            rng = np.random.default_rng([seed, DOMAINS.index(domain), int(tree), 1])
            f, t, lft, rgt, v = grow_tree(x, rng, depth[domain])
            out.append((domain, int(tree), f, t, lft, rgt, v))
        return pd.DataFrame(out, columns=["domain", "tree", "feature", "threshold", "left", "right", "value"])

    return fit


def tree_samples(spark, train_counts: dict[str, int], cfg: ForestConfig) -> tuple[DataFrame, dict, dict]:
    """Seeded positions among all train rows per ``(domain, tree)``: ``trees * samples`` rows per domain at most."""
    parts, psi, depth = [], {}, {}
    for d, m in train_counts.items():
        psi[d] = min(cfg.max_samples, m)
        depth[d] = int(math.ceil(math.log2(psi[d]))) if psi[d] > 1 else 0
        pos = np.concatenate(
            [
                np.random.default_rng([cfg.seed, DOMAINS.index(d), tree]).choice(m, size=psi[d], replace=False)
                for tree in range(cfg.trees)
            ]
        )
        parts.append(pd.DataFrame({"domain": d, "tree": np.repeat(np.arange(cfg.trees), psi[d]), "pos": pos}))
    pdf = pd.concat(parts, ignore_index=True)
    return spark.createDataFrame(pdf, "domain string, tree int, pos long"), psi, depth


def fit_forests(rows: DataFrame, train_counts: dict[str, int], cfg: ForestConfig | None = None) -> dict[str, Forest]:
    """Fit one forest per domain on the train rows of ``rows`` (``domain, split, rank, z``)."""
    cfg = cfg or ForestConfig()
    spark = rows.sparkSession
    ship_library(spark)
    positions, psi, depth = tree_samples(spark, train_counts, cfg)
    train = rows.where(F.col("split") == "train").select("domain", F.col("rank").alias("pos"), "z")
    # At most trees * samples positions per domain, whatever the number of train rows.
    sample = train.join(F.broadcast(positions), ["domain", "pos"])
    block = (F.col("tree") / F.lit(TREES_PER_GROUP)).cast("int").alias("_block")
    trees = sample.groupBy("domain", block).applyInPandas(_fit_fn(cfg.seed, depth), _TREE_SCHEMA).collect()
    forests = {}
    for d in train_counts:
        ts = sorted((r for r in trees if r["domain"] == d), key=lambda r: r["tree"])
        width = max(len(r["feature"]) for r in ts)

        def pad(name, fill, dtype):
            return np.array([list(r[name]) + [fill] * (width - len(r[name])) for r in ts], dtype=dtype)

        forests[d] = Forest(
            feature=pad("feature", -1, np.int64),
            threshold=pad("threshold", 0.0, float),
            left=pad("left", 0, np.int64),
            right=pad("right", 0, np.int64),
            value=pad("value", 0.0, float),
            sample_size=psi[d],
            max_depth=depth[d],
        )
    return forests


def forest_frame(spark, forests: dict[str, Forest]) -> DataFrame:
    """Node table ``domain, tree, node, feature, threshold, left, right, value``."""
    rows = []
    for d, fo in forests.items():
        for t in range(fo.feature.shape[0]):
            for n in range(fo.feature.shape[1]):
                if fo.feature[t, n] < 0 and fo.left[t, n] == 0:
                    continue  # padding after the tree's last node
                rows.append(
                    (
                        d,
                        t,
                        n,
                        int(fo.feature[t, n]),
                        float(fo.threshold[t, n]),
                        int(fo.left[t, n]),
                        int(fo.right[t, n]),
                        float(fo.value[t, n]),
                    )
                )
    return spark.createDataFrame(
        rows,
        "domain string, tree int, node int, feature int, threshold double, left int, right int, value double",
    )


NODE_ARRAYS = ("feature", "threshold", "left", "right", "value")
STORED_TREES = T.StructType(
    _TREE_SCHEMA.fields + [T.StructField("sample_size", T.IntegerType()), T.StructField("max_depth", T.IntegerType())]
)


def tree_frame(spark, forests: dict[str, Forest]) -> DataFrame:
    """One row per tree with its node arrays and the forest's sample size and depth, for storing a fitted forest."""
    rows = [
        (d, t, *(getattr(fo, name)[t].tolist() for name in NODE_ARRAYS), fo.sample_size, fo.max_depth)
        for d, fo in forests.items()
        for t in range(fo.feature.shape[0])
    ]
    return spark.createDataFrame(rows, STORED_TREES)


def forests_from_frame(trees: DataFrame) -> dict[str, Forest]:
    """Read forests back from ``tree_frame`` (a fixed number of trees per domain)."""
    by_domain: dict[str, list] = {}
    for r in sorted(trees.collect(), key=lambda r: (r["domain"], r["tree"])):
        by_domain.setdefault(r["domain"], []).append(r)
    return {
        d: Forest(*(np.array([r[name] for r in ts]) for name in NODE_ARRAYS), ts[0]["sample_size"], ts[0]["max_depth"])
        for d, ts in by_domain.items()
    }
