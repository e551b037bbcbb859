"""Token ids stored compressed by a grammar of repeated pairs, with random access to every document."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lookout.llm.tables import prepare_workers
from lookout.llm.tokens import encoder
from lookout.session import run_dir

BLOCK_IDS = 1 << 20
MIN_REPEATS = 32
_SLOTS = 1 << 18
FILE_SCHEMA = (
    "shard int, block int, doc_ids array<bigint>, ends array<bigint>, n_ids bigint, first_rule bigint, "
    "rules binary, lengths binary, low binary, high binary"
)


def _slot(pairs: np.ndarray) -> np.ndarray:
    return ((pairs * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(46)).astype(np.int32)


def compress(ids: np.ndarray, min_repeats: int = MIN_REPEATS) -> tuple[np.ndarray, np.ndarray, int]:
    """``symbols, rules, first_rule``: ids with their frequent pairs replaced by nonterminals.

    Each pass replaces every pair that occurs at least ``min_repeats`` times
    by a new symbol; rule ``k`` holds the pair behind symbol ``first_rule + k``.
    Where frequent pairs overlap, the left one goes first.  Passes repeat until
    no pair is frequent.
    """
    seq = ids.astype(np.uint32)
    first_rule = int(seq.max()) + 1 if len(seq) else 0
    rules, next_symbol = [], first_rule
    while len(seq) > 1:
        pairs = seq[:-1].astype(np.uint64) << np.uint64(32) | seq[1:]
        slots = _slot(pairs)
        busy = np.bincount(slots, minlength=_SLOTS) >= min_repeats
        likely = np.flatnonzero(busy[slots])
        found, counts = np.unique(pairs[likely], return_counts=True)
        order = np.argsort(counts, kind="stable")
        order = order[counts[order] >= min_repeats]
        # One pair per slot and pass: the most frequent one is written last and wins.
        chosen = np.zeros(_SLOTS, np.uint64)
        chosen[_slot(found[order])] = found[order]
        at = likely[chosen[slots[likely]] == pairs[likely]]
        if len(at):  # within a run of overlapping pairs, every second one is replaced
            starts = np.r_[True, np.diff(at) > 1]
            run = np.maximum.accumulate(np.where(starts, np.arange(len(at)), 0))
            at = at[(np.arange(len(at)) - run) % 2 == 0]
        kept, which, uses = np.unique(pairs[at], return_inverse=True, return_counts=True)
        good = uses >= min_repeats // 2
        if not good.any():
            break
        symbol = np.cumsum(good) - 1 + next_symbol
        at, which = at[good[which]], which[good[which]]
        seq[at] = symbol[which]
        seq = np.delete(seq, at + 1)
        rules.append(np.stack([kept[good] >> np.uint64(32), kept[good] & np.uint64(0xFFFFFFFF)], 1).astype("<u4"))
        next_symbol += int(good.sum())
    return seq, np.concatenate(rules) if rules else np.zeros((0, 2), "<u4"), first_rule


def rule_lengths(rules: np.ndarray, first_rule: int) -> np.ndarray:
    """How many ids each nonterminal stands for."""
    size = np.ones(len(rules), np.int64)
    inner = rules >= first_rule
    child = np.where(inner, rules.astype(np.int64) - first_rule, 0)
    while len(rules):
        grown = np.where(inner, size[child], 1).sum(1)
        if (grown == size).all():
            break
        size = grown
    return size


def _laid_out(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The positions ``start, start + 1, ...`` of each run of ``count``, one run after the other."""
    stop = np.cumsum(count)
    return np.repeat(start - stop + count, count) + np.arange(stop[-1] if len(stop) else 0)


def expand(symbols: np.ndarray, rules: np.ndarray, first_rule: int) -> np.ndarray:
    """The ids behind ``symbols``: nonterminals are replaced by their pairs until none is left."""
    seq = symbols.astype(np.int64)
    while (deep := seq >= first_rule).any() and len(rules):
        count = deep + 1
        out = np.repeat(seq, count)
        at = (np.cumsum(count) - count)[deep]
        pair = rules[seq[deep] - first_rule]
        out[at], out[at + 1] = pair[:, 0], pair[:, 1]
        seq = out
    return seq.astype("<u4")


class Block:
    """One stored block: a grammar, its symbols, and where each document lies."""

    def __init__(self, row: dict):
        self.doc_ids, self.ends, self.first_rule = row["doc_ids"], np.array(row["ends"], np.int64), row["first_rule"]
        self.rules = np.frombuffer(row["rules"], "<u4").reshape(-1, 2)
        lengths = np.frombuffer(row["lengths"], "<u4").astype(np.int64)
        low, high = np.frombuffer(row["low"], "<u2"), np.frombuffer(row["high"], "u1")
        self.symbols = low.astype(np.int64) | high.astype(np.int64) << 16
        self.size = np.r_[np.ones(self.first_rule, np.int64), lengths]
        self.stops = np.cumsum(self.size[self.symbols])

    def all_ids(self) -> np.ndarray:
        """Every rule is expanded once; the ids are then copied from the expansions."""
        every = np.arange(len(self.size))
        expansions = np.r_[every[: self.first_rule], expand(every[self.first_rule :], self.rules, self.first_rule)]
        start = np.cumsum(self.size) - self.size
        return expansions[_laid_out(start[self.symbols], self.size[self.symbols])].astype("<u4")

    def document(self, k: int) -> np.ndarray:
        """The ids of the block's document ``k``, expanding only the symbols that cover it."""
        start, end = int(self.ends[k - 1]) if k else 0, int(self.ends[k])
        a, b = np.searchsorted(self.stops, start, "right"), np.searchsorted(self.stops, end, "left") + 1
        before = int(self.stops[a - 1]) if a else 0
        return expand(self.symbols[a:b], self.rules, self.first_rule)[start - before : end - before]


def _stored_block(shard: int, block: int, doc_ids: list, sizes: list[int], parts: list[np.ndarray]) -> dict:
    symbols, rules, first_rule = compress(np.concatenate(parts))
    return {
        "shard": shard,
        "block": block,
        "doc_ids": doc_ids,
        "ends": np.cumsum(sizes).tolist(),
        "n_ids": int(sum(sizes)),
        "first_rule": first_rule,
        "rules": rules.tobytes(),
        "lengths": rule_lengths(rules, first_rule).astype("<u4").tobytes(),
        "low": (symbols & 0xFFFF).astype("<u2").tobytes(),
        "high": (symbols >> 16).astype("u1").tobytes(),
    }


def write_token_ids(documents: DataFrame, tokenizer: str, target: str, end_id: int = 1) -> None:
    """Encode every whole text and write the ids to the folder ``target`` in ascending ``doc_id`` order.

    Each row of the files is a block of about a million ids with its own
    grammar: the rules, how many ids each rule stands for, and the remaining
    symbols in two planes of 16 and 8 bits.  ``shard`` and ``block`` number the
    blocks in order.  Null texts count as empty, null ids sort first, and rows
    that share an id are ordered by their text's hash.
    """
    prepare_workers(documents.sparkSession)
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import StructType

    schema = to_arrow_schema(StructType.fromDDL(FILE_SCHEMA))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, block, held = TaskContext.get().partitionId(), 0, 0
        doc_ids, sizes, parts = [], [], []
        for batch in batches:
            keys = batch.column(0).to_pylist()
            for first, ids, ends in encoder(tokenizer).encode(batch.column(1), end_id):
                doc_ids += keys[first : first + len(ends)]
                sizes += np.diff(ends, prepend=0).tolist()
                parts.append(ids)
                held += len(ids)
                if held >= BLOCK_IDS:
                    yield pa.RecordBatch.from_pylist([_stored_block(shard, block, doc_ids, sizes, parts)], schema)
                    block, held, doc_ids, sizes, parts = block + 1, 0, [], [], []
        if doc_ids:
            yield pa.RecordBatch.from_pylist([_stored_block(shard, block, doc_ids, sizes, parts)], schema)

    ordered = (
        documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.xxhash64("text").alias("h"))
        .repartitionByRange("doc_id", "h")
        .sortWithinPartitions("doc_id", "h")
        .select("doc_id", "text")
    )
    ordered.mapInArrow(encode, FILE_SCHEMA).write.option("compression", "zstd").parquet(target)


def read_token_ids(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` of every document, from the files that ``write_token_ids`` wrote.

    ``start`` counts the ids of all documents before it.
    """
    prepare_workers(spark)
    files = spark.read.schema(FILE_SCHEMA).parquet(path)
    totals = files.groupBy("shard").agg(F.sum("n_ids").alias("n"))
    shards = totals.select("shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("shard_start"))
    blocks = files.select("shard", "block", "n_ids").join(shards, "shard")
    within = F.sum("n_ids").over(Window.partitionBy("shard").orderBy("block")) - F.col("n_ids")
    starts = blocks.select("shard", "block", (F.col("shard_start") + within).alias("block_start"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                block = Block(row)
                raw, ends = memoryview(block.all_ids().tobytes()), block.ends
                start = np.r_[0, ends[:-1]]
                crc = [zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(start.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([row["shard"]] * len(ends), pa.int32()),
                        pa.array([row["block"]] * len(ends), pa.int32()),
                        pa.array(block.doc_ids, pa.int64()),
                        pa.array(start),
                        pa.array(ends - start),
                        pa.array(crc, pa.int64()),
                    ],
                    ["shard", "block", "doc_id", "at", "n_tokens", "ids_crc32"],
                )

    decoded = files.mapInArrow(
        decode, "shard int, block int, doc_id bigint, at bigint, n_tokens bigint, ids_crc32 bigint"
    )
    return decoded.join(starts, ["shard", "block"]).select(
        "doc_id", (F.col("block_start") + F.col("at")).alias("start"), "n_tokens", "ids_crc32"
    )


def stored_token_ids(documents: DataFrame, tokenizer: str) -> DataFrame:
    """Write the ids of all documents to a new folder of the shared folder and describe them from the files."""
    spark = documents.sparkSession
    path = run_dir(spark, "token-ids")
    write_token_ids(documents, tokenizer, path)
    return read_token_ids(spark, path)
