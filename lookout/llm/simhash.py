"""Near-duplicate documents by SimHash fingerprints that differ in few bits."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lookout.llm.tables import prepare_workers
from lookout.operators.components import connected_components
from lookout.sources.storage import stored

BITS = 64
SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
_SHINGLES_AT_ONCE = 1 << 15
_SMALLEST_SHARE, _LARGEST_SHARE = 1 << 10, 1 << 16


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a UTF-8 text: a bit is 1 if it is set in over half of the shingles' hashes.

    A-Z are lower-cased and words are divided by ASCII white space.  A shorter
    text is one shingle; a text without words has fingerprint 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.r_[0, ends[:-1] + 1]
    n = max(1, len(words) - shingle_words + 1)
    first, last = starts[:n].tolist(), ends[-n:].tolist()
    digest, ones = xxhash.xxh64_intdigest, np.zeros(BITS, np.int64)
    for k in range(0, n, _SHINGLES_AT_ONCE):
        spans = zip(first[k : k + _SHINGLES_AT_ONCE], last[k : k + _SHINGLES_AT_ONCE])
        hashes = np.array([digest(line[a:b], SEED) for a, b in spans], "<u8")
        ones += np.unpackbits(hashes.view("u1").reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, fp`` with the fingerprint as a signed 64-bit number."""
    prepare_workers(documents.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t, shingle_words) for t in batch.column(1).to_pylist()], "<u8")
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view("<i8"))], ["doc_id", "fp"])

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(run, "doc_id bigint, fp bigint")


def bit_statistics(prints: DataFrame) -> tuple[int, np.ndarray]:
    """Number of fingerprints, and for each pair of bits how many fingerprints have both."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = np.zeros((BITS, BITS))
        for batch in batches:
            raw = np.ascontiguousarray(batch.column(0).to_numpy()).view("u1").reshape(-1, 8)
            bits = np.unpackbits(raw, axis=1, bitorder="little").astype(np.float32)
            both += bits.T @ bits
        cells = np.flatnonzero(both)
        columns = [pa.array(cells, pa.int32()), pa.array(both.ravel()[cells].astype(np.int64))]
        yield pa.RecordBatch.from_arrays(columns, ["cell", "n"])

    both = np.zeros(BITS * BITS)
    for row in prints.select("fp").mapInArrow(run, "cell int, n bigint").groupBy("cell").agg(F.sum("n")).collect():
        both[row[0]] = row[1]
    return prints.count(), both.reshape(BITS, BITS)


def group_bits(n: int, both: np.ndarray, parts: int) -> list[list[int]]:
    """Divide the bits into ``parts`` groups of nearly equal width, keeping correlated bits together.

    Correlated bits in one group make that group less selective and the others
    more so, which unequal thresholds then exploit.
    """
    p = both.diagonal() / max(n, 1)
    spread = np.sqrt(p * (1 - p)) + 1e-9
    tie = np.abs(both / max(n, 1) - np.outer(p, p)) / np.outer(spread, spread)
    np.fill_diagonal(tie, 0)
    free, groups = set(range(BITS)), []
    for k in range(parts):
        size = len(free) // (parts - k)
        group = [max(sorted(free), key=lambda b: tie[b, sorted(free)].sum())]
        free.remove(group[0])
        while len(group) < size:
            group.append(max(sorted(free), key=lambda b: tie[b, group].sum()))
            free.remove(group[-1])
        groups.append(sorted(group))
    return groups


def probe_plan(n: int, both: np.ndarray, max_bits: int = MAX_BITS) -> list[int]:
    """Masks whose bits two fingerprints within ``max_bits`` must share for at least one mask.

    By the general pigeonhole principle, thresholds ``t`` with
    ``sum(t + 1) = max_bits + 1`` over the groups lose no pair: some group
    differs in at most its own ``t`` bits (-1: the group isn't probed).  A
    dynamic program gives every group its threshold so that the keys written
    plus the candidate pairs expected from the bits' frequencies are fewest,
    and the number of groups is chosen by the same cost.
    """
    p = both.diagonal() / max(n, 1)
    agree = p * p + (1 - p) ** 2
    best: tuple[float, list[int]] = (math.inf, [])
    for parts in range(1, max_bits + 2):
        groups = group_bits(n, both, parts)

        def masks(group: list[int], t: int) -> list[int]:
            return [sum(1 << b for b in group if b not in out) for out in combinations(group, t)] if t >= 0 else []

        plans: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
        for group in groups:
            alike, longer = float(np.prod(agree[group])), {}
            for t in range(-1, max_bits + 1):
                keys = math.comb(len(group), t) if t >= 0 else 0
                if keys > BITS:
                    break
                cost = keys * n * (1 + n * alike / float(agree[group].mean()) ** max(t, 0) / 2)
                for used, (so_far, chosen) in plans.items():
                    total = used + t + 1
                    if total <= max_bits + 1 and so_far + cost < longer.get(total, (math.inf,))[0]:
                        longer[total] = (so_far + cost, chosen + masks(group, t))
            plans = longer
        best = min(best, plans.get(max_bits + 1, (math.inf, [])), key=lambda x: x[0])
    return best[1]


def _roots(parent: np.ndarray, at: np.ndarray) -> np.ndarray:
    while True:
        up = parent[at]
        if (up == at).all():
            return at
        at = up


def spanning_links(key: np.ndarray, prints: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Row pairs that connect all rows with equal ``key`` whose fingerprints link, without listing every link.

    ``key`` is sorted.  All rows are compared with the row ``step`` places
    further on at once, for growing steps, as long as any two share a key.
    """
    parent, links, step = np.arange(len(key)), [], 1
    at = np.flatnonzero(key[1:] == key[:-1])
    while len(at):
        near = at[np.bitwise_count(prints[at] ^ prints[at + step]) <= max_bits]
        near = near[_roots(parent, near) != _roots(parent, near + step)]
        for a in near.tolist():
            x, y = a, a + step
            while parent[x] != x:
                x = parent[x]
            while parent[y] != y:
                y = parent[y]
            if x != y:
                parent[max(x, y)] = min(x, y)
                links.append((a, a + step))
        step += 1
        at = at[at + step < len(key)]
        at = at[key[at] == key[at + step]]
    return links


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a, b`` between the ``rep`` of distinct fingerprints ``fp, rep`` that connect all within ``max_bits``.

    Fingerprints meet in buckets of equal masked bits and are verified there.
    A bucket larger than an even share of one task is divided into blocks, and
    every two blocks meet in a task of their own, so none grows with the data.
    """
    spark = prints.sparkSession
    n, both = bit_statistics(prints)
    masks = probe_plan(n, both, max_bits)
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    value = F.explode(F.array(*[F.xxhash64(F.lit(i), F.col("fp").bitwiseAND(F.lit(m))) for i, m in enumerate(signed)]))
    keys = prints.select("fp", "rep", value.alias("k"))
    even = n * len(masks) // int(spark.conf.get("spark.sql.shuffle.partitions"))
    share = min(max(even, _SMALLEST_SHARE), _LARGEST_SHARE)
    busy = keys.groupBy("k").agg(F.count(F.lit(1)).alias("c")).where(F.col("c") > share)
    busy = stored(busy.select("k", F.ceil(F.col("c") / share).cast("int").alias("blocks")), "simhash-buckets")
    own = F.pmod(F.xxhash64("fp", F.lit(7)), F.col("blocks")).cast("int")
    meets = F.explode(F.expr("transform(sequence(0, blocks - 1), x -> xxhash64(k, least(x, own), greatest(x, own)))"))
    divided = keys.join(busy, "k").withColumn("own", own).select("fp", "rep", meets.alias("k"))
    cells = keys.join(busy, "k", "left_anti").select("fp", "rep", "k").unionByName(divided)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None

        def linked(fp, rep, k):
            pairs = np.array(spanning_links(k, fp.view("u8"), max_bits), np.int64).reshape(-1, 2)
            return pa.RecordBatch.from_arrays([pa.array(rep[pairs[:, 0]]), pa.array(rep[pairs[:, 1]])], ["a", "b"])

        for batch in batches:
            new = [c.to_numpy() for c in batch.columns]
            held = [np.concatenate(x) for x in zip(held, new)] if held else new
            if len(held[2]) and (cut := int(np.searchsorted(held[2], held[2][-1]))):  # the last bucket may go on
                yield linked(*[x[:cut] for x in held])
                held = [x[cut:] for x in held]
        if held and len(held[2]):
            yield linked(*held)

    return cells.repartition("k").sortWithinPartitions("k").mapInArrow(run, "a bigint, b bigint")


def near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``documents``.

    Two documents link if their fingerprints differ in at most ``max_bits``
    bits; ``component_id`` is the smallest ``doc_id`` reachable over links, the
    document's own included.  Equal texts, also empty and null ones, share a
    fingerprint.  A null ``doc_id`` can't name a component: such rows get the
    smallest id among equal fingerprints and their component, or null.
    """
    prints = stored(fingerprints(documents, shingle_words), "simhash-prints")
    distinct = stored(prints.groupBy("fp").agg(F.min("doc_id").alias("rep")), "simhash-distinct")
    links = fingerprint_links(distinct.where("rep IS NOT NULL"), max_bits)
    found = connected_components(links)
    named = distinct.join(found.withColumnRenamed("vertex", "rep"), "rep", "left")
    named = stored(named.select("fp", F.coalesce("component", "rep").alias("component_id")), "simhash-components")
    return prints.join(named, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )
