"""Near-duplicate vectors: one-bit codes decide which pairs need their exact cosine."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lookout.llm.binary_codes import estimates
from lookout.llm.vector_search import coded_vectors
from lookout.operators.components import connected_components
from lookout.sources.storage import stored

COSINE = 0.93
BLOCK = 8192
_ROWS_AT_ONCE = 512


def _compare(cell: pd.DataFrame, cosine: float) -> pd.DataFrame:
    """Links between the two blocks of one cell: per vector how many others it links with, and connecting pairs.

    Rows ``a, b, n``: with ``b`` null, ``a`` has ``n`` more links; otherwise ``a`` and ``b`` are connected.
    """
    i, j = int(cell["i"].iloc[0]), int(cell["j"].iloc[0])
    left, right = cell[cell["own"] == i], cell[cell["own"] == j]
    ids, copies = [x["vec_id"].to_numpy() for x in (left, right)], [x["copies"].to_numpy() for x in (left, right)]
    if not len(left) or not len(right):
        return pd.DataFrame({"a": [], "b": [], "n": []})
    x, y = [np.stack(s["v"].to_numpy()) / s["length"].to_numpy()[:, None] for s in (left, right)]
    codes = np.stack([np.frombuffer(c, "u1") for c in left["code"]])
    more, parent, pairs = [np.zeros(len(x), np.int64), np.zeros(len(y), np.int64)], {}, []

    def root(v: int) -> int:
        while (up := parent.get(v, v)) != v:
            parent[v] = parent.get(up, up)
            v = up
        return v

    for k in range(0, len(x), _ROWS_AT_ONCE):
        at = slice(k, k + _ROWS_AT_ONCE)
        found, bound = estimates(codes[at], left["fit"].to_numpy()[at], y)
        unsure = found.T + bound[:, None] >= cosine
        if i == j:
            unsure &= ids[0][at][:, None] < ids[1][None, :]
        rows, columns = np.flatnonzero(unsure.any(1)), np.flatnonzero(unsure.any(0))
        linked = unsure[np.ix_(rows, columns)] & (x[at][rows] @ y[columns].T >= cosine)
        more[0][k + rows] += linked @ copies[1][columns]
        more[1][columns] += copies[0][at][rows] @ linked
        for r in np.flatnonzero(linked.any(1)):
            a = int(ids[0][k + rows[r]])
            for b in ids[1][columns[linked[r]]].tolist():
                if (p := root(a)) != (q := root(b)):
                    parent[max(p, q)] = min(p, q)
                    pairs.append((a, b))
    counts = [pd.DataFrame({"a": v[n > 0], "b": None, "n": n[n > 0]}) for v, n in zip(ids, more) if (n > 0).any()]
    links = [pd.DataFrame({"a": [a for a, _ in pairs], "b": [b for _, b in pairs], "n": 0})] if pairs else []
    return pd.concat(counts + links) if counts else pd.DataFrame({"a": [], "b": [], "n": []})


def near_duplicate_vectors(vectors: DataFrame, cosine: float = COSINE) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vec_id, embedding, label``.

    Vectors with equal, non-null labels link if their cosine is at least
    ``cosine``.  ``n_links`` counts the other vectors linked directly,
    ``component_id`` is the smallest ``vec_id`` reachable over links, and
    ``kept`` marks the rows that are their own component's smallest.

    Equal vectors of a label are compared as one and their copies counted.  The
    rest of a label is dealt into blocks of about eight thousand, and every two
    blocks meet in a task of their own.  There the codes' estimates rule out
    all pairs whose upper bound is below the threshold, and the others get
    their exact cosine in double precision.  Vectors that are null, zero or
    hold null or non-finite components link with nothing, nor do vectors of
    different lengths or rows without an id.  Ids should be
    unique: rows that repeat one are still compared each by its own vector, but
    vectors whose smallest id is the same share their links.  An empty table
    gives an empty result.
    """
    rows = vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("v"), "label"
    )
    # Two hashes with unrelated seeds, together 128 bits, stand for a label and vector.
    mine = F.struct(F.xxhash64("label", "v").alias("x"), F.xxhash64("v", "label").alias("y"))
    whole = rows.where("label IS NOT NULL AND vec_id IS NOT NULL")
    distinct = whole.groupBy("label", "v").agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies"))
    coded = stored(coded_vectors(distinct), "vector-codes")
    sizes = coded.groupBy("label", "dim").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int")
    meets = F.expr("explode(transform(sequence(0, blocks - 1), x -> struct(least(x, own) AS i, greatest(x, own) AS j)))")
    cells = coded.join(stored(sizes, "vector-blocks"), ["label", "dim"]).withColumn("own", own)
    cells = cells.withColumn("cell", meets).select("*", "cell.i", "cell.j").drop("cell", "blocks")
    found = cells.groupBy("label", "dim", "i", "j").applyInPandas(
        lambda cell: _compare(cell, cosine), "a long, b long, n long"
    )
    found = stored(found, "vector-links")
    components = connected_components(found.where("b IS NOT NULL"))
    more = found.where("b IS NULL").groupBy(F.col("a").alias("vec_id")).agg(F.sum("n").alias("more"))
    groups = (
        coded.join(more, "vec_id", "left")
        .join(components.withColumnRenamed("vertex", "vec_id"), "vec_id", "left")
        .select(
            mine.alias("h"),
            (F.coalesce("more", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("component", "vec_id").alias("component_id"),
        )
    )
    groups = stored(groups, "vector-groups")
    keyed = stored(rows.select("vec_id", F.when(F.col("label").isNotNull() & F.col("vec_id").isNotNull(), mine).alias("h")), "vector-keys")
    component = F.coalesce("component_id", "vec_id")
    return keyed.join(groups, "h", "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(component == F.col("vec_id"), F.lit(True)).alias("kept"),
    )
