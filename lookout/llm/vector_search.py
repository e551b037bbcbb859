"""Nearest neighbours by inner product: one-bit codes choose the vectors to compare exactly."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lookout.llm.binary_codes import encode, estimates, unit, usable
from lookout.llm.tables import prepare_workers
from lookout.sources.storage import stored

NEIGHBOURS = 20
QUERY_BLOCK, VECTOR_BLOCK = 4096, 8192
# Bits of code for every component.
WIDENING = 4
_QUERIES_AT_ONCE = 128
# So many times the wanted neighbours are compared first.
_FIRST = 4


def _search(block: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best vectors of one block for each of its queries."""
    asked, data = block[block["asks"]], block[~block["asks"]]
    out = []
    if len(asked) and len(data):
        ids, x = data["vec_id"].to_numpy(), np.stack(data["v"].to_numpy()).astype(np.float64)
        codes = np.stack([np.frombuffer(c, "u1") for c in data["code"]])
        fit, length = data["fit"].to_numpy(), data["length"].to_numpy()
        queries, names = np.stack(asked["v"].to_numpy()).astype(np.float64), asked["vec_id"].to_numpy()
        many = min(_FIRST * k, len(data))
        for i in range(0, len(queries), _QUERIES_AT_ONCE):
            q = queries[i : i + _QUERIES_AT_ONCE]
            found, bound = estimates(codes, fit, unit(q), WIDENING)
            most = (found + bound.astype(np.float32)) * length
            most[names[i : i + len(q), None] == ids] = -np.inf
            # The exact scores of the best estimates set the bar that the others' upper bounds must reach.
            first = np.argpartition(most, len(data) - many, axis=1)[:, -many:]
            score = np.einsum("qnd,qd->qn", x[first], q)
            score[np.isneginf(np.take_along_axis(most, first, 1))] = -np.inf
            bar = np.sort(score, axis=1)[:, -k] if many >= k else np.full(len(q), -np.inf)
            bar = (bar - 1e-6 * np.abs(bar)) / np.linalg.norm(q, axis=1)
            asking, rest = np.nonzero((most >= bar[:, None]) & (most > -np.inf))
            score = np.concatenate([(x[r] * y).sum(1) for y, r in zip(q, np.split(rest, np.searchsorted(asking, range(1, len(q)))))])
            order = np.lexsort((ids[rest], -score, asking))
            place = np.arange(len(order)) - np.searchsorted(asking, asking)
            top = order[place < k]
            out.append(pd.DataFrame({"query_id": names[i + asking[top]], "vec_id": ids[rest[top]], "score": score[top]}))
    empty = pd.DataFrame({"query_id": np.zeros(0, np.int64), "vec_id": np.zeros(0, np.int64), "score": np.zeros(0)})
    return pd.concat(out) if out else empty


def coded_vectors(vectors: DataFrame, widening: int = 1) -> DataFrame:
    """``vec_id, v, dim, code, fit, length`` of the usable vectors of ``vec_id, v``; ``widening`` bits a component."""
    prepare_workers(vectors.sparkSession)

    def run(frames):
        for frame in frames:
            for dim, same in frame.groupby("dim"):
                x = np.stack(same["v"].to_numpy()).astype(np.float64)
                codes, fit = encode(unit(x), widening)
                yield same.assign(code=[c.tobytes() for c in codes], fit=fit, length=np.linalg.norm(x, axis=1))

    fields = ", ".join(f"{c} {t}" for c, t in vectors.dtypes)
    return (
        vectors.where(usable(F.col("v")))
        .withColumn("dim", F.size("v"))
        .mapInPandas(run, f"{fields}, dim int, code binary, fit double, length double")
    )


def nearest(vectors: DataFrame, asks: Column, k: int = NEIGHBOURS) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` vectors with the largest inner product for each query.

    ``vectors`` holds ``vec_id, embedding``; the rows for which ``asks`` is true
    are the queries, and every other row is a candidate.  All vectors are
    coded.  Queries and vectors are dealt into blocks, every block of queries
    meets every block of vectors, and a vector is compared exactly unless the
    upper bound of its estimate is below the ``k``-th best.  Scores are inner
    products of the original vectors in double precision; ties go to the
    smaller ``vec_id``.  Vectors that are null, zero or hold null or non-finite
    components, and rows without an id, take no part; vectors of different
    lengths don't meet.  Of rows that repeat an id, the smallest vector counts,
    and an empty table gives an empty result.
    """
    rows = vectors.where("vec_id IS NOT NULL").select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.col("embedding").cast("array<double>").alias("v"),
        F.coalesce(asks, F.lit(False)).alias("asks"),
    )
    rows = rows.where(usable(F.col("v"))).groupBy("vec_id").agg(F.min("v").alias("v"), F.bool_or("asks").alias("asks"))
    rows = stored(coded_vectors(rows, WIDENING), "search-codes")
    total, asked = rows.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    across, down = -(-asked // QUERY_BLOCK) or 1, -(-total // VECTOR_BLOCK) or 1
    place = F.xxhash64("vec_id")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    queries = rows.where("asks").withColumn("q", F.pmod(place, F.lit(across)).cast("int")).withColumn("d", every(down))
    data = rows.withColumn("asks", F.lit(False)).withColumn("d", F.pmod(place, F.lit(down)).cast("int"))
    data = data.withColumn("q", every(across))
    found = (
        queries.unionByName(data)
        .groupBy("dim", "q", "d")
        .applyInPandas(lambda block: _search(block, k), "query_id long, vec_id long, score double")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )
