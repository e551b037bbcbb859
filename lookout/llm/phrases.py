"""Frequent phrases whose words belong together, found by fingerprints of all word sequences.

Texts stay bytes in NumPy arrays.  Sums of a rolling polynomial up to every
byte give the fingerprint of any word, and sums up to every word that of any
phrase, each with one subtraction.  Fingerprints are counted over all documents
first, shorter phrases before longer ones, since a frequent phrase has frequent
parts.  Only phrases with a frequent fingerprint are then cut from the text,
each task at one occurrence of each; all other occurrences are compared with
the words found there, and the shuffled texts give the exact counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lookout.llm.tables import prepare_workers
from lookout.sources.storage import stored

LONGEST = 4
FILTER_BITS = 27  # 16 MB; a fuller filter lets more rare phrases through but loses no frequent one
BUCKET_BITS = 14  # fingerprints are counted by their first bits, one bucket at a time
_CHUNK = 1 << 21
_HELD = 1 << 22
_BYTE_BASE, _WORD_BASE = 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F
_WORD, _BLANK, _BREAK = 0, 1, 2
_KIND = np.zeros(256, np.uint8)
_KIND[list(b" \t")] = _BLANK
_KIND[list(b".,;:!?\n\x0b\x0c\r")] = _BREAK
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below ``n``, kept for the next call."""
    if len(_POWERS.get(base, ())) < n:
        table = np.full(max(n, _CHUNK), base, np.uint64)
        table[0] = 1
        _POWERS[base] = np.cumprod(table, dtype=np.uint64)
    return _POWERS[base][:n]


def _sequence_hashes(values: np.ndarray, base: int, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Polynomial fingerprints of the values from each ``first`` up to before ``last``, wherever they stand."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(base, len(values)), out=sums[1:])
    back = _powers(pow(base, -1, 1 << 64), len(values) + 1)
    return (sums[last] - sums[first]) * back[first]


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(31))


class Words:
    """The words of a run of texts: where each lies, its fingerprint, its piece of text and its group."""

    def __init__(self, raw: np.ndarray, text_starts: np.ndarray, group: np.ndarray, salts: np.ndarray):
        """``raw`` holds the texts back to back; ``group`` numbers each text's group, and ``salts`` keep groups apart."""
        kind = _KIND[raw]
        word = kind == _WORD
        inner = text_starts[(text_starts > 0) & (text_starts < len(raw))]
        before = np.r_[False, word[:-1]]
        before[inner] = False
        after = np.r_[word[1:], False]
        after[inner - 1] = False
        self.raw = _LOWER[raw]
        self.start, self.end = np.flatnonzero(word & ~before), np.flatnonzero(word & ~after) + 1
        breaks = (kind == _BREAK).astype(np.int32)
        breaks[inner] += 1
        self.piece = np.cumsum(breaks, dtype=np.int32)[self.start]
        self.group = group[np.searchsorted(text_starts, self.start, "right") - 1]
        self.salt = salts[self.group]
        letters = self.raw.astype(np.uint64) + np.uint64(1)
        self.word_hash = _mixed(_sequence_hashes(letters, _BYTE_BASE, self.start, self.end))

    def __len__(self) -> int:
        return len(self.start)

    def phrases(self, size: int) -> np.ndarray:
        """First words of all phrases of ``size`` words within a piece."""
        if len(self) < size:
            return np.zeros(0, np.int64)
        return np.flatnonzero(self.piece[size - 1 :] == self.piece[: len(self) - size + 1])

    def prints(self, first: np.ndarray, size: int) -> np.ndarray:
        """Fingerprints of the phrases of ``size`` words that begin at the words ``first``."""
        return _mixed(_sequence_hashes(self.word_hash, _WORD_BASE, first, first + size) ^ self.salt[first] + np.uint64(size))

    def texts(self, first: np.ndarray, size: int) -> pa.Array:
        """The phrases themselves, their words joined by single spaces."""
        words = (first[:, None] + np.arange(size)).ravel()
        length = self.end[words] - self.start[words] + 1
        length[size - 1 :: size] -= 1
        ends = np.cumsum(length)
        at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.start[words] - ends + length, length)
        letters = np.append(self.raw, np.uint8(32))[at]
        spaces = ends.reshape(-1, size)[:, :-1].ravel() - 1
        letters[spaces] = 32
        offsets = np.r_[0, ends[size - 1 :: size]].astype(np.int32)
        return pa.StringArray.from_buffers(len(first), pa.py_buffer(offsets), pa.py_buffer(letters))

    @cached_property
    def codes(self) -> np.ndarray:
        """A number per word, equal only for words of equal text; fingerprints that several texts share are told apart."""
        _, one, code = np.unique(self.word_hash, return_index=True, return_inverse=True)
        length = self.end - self.start
        same = length == length[one][code]
        whole = np.flatnonzero(same)
        ends = np.cumsum(length[whole])
        step = np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - length[whole], length[whole])
        differs = self.raw[step + np.repeat(self.start[whole], length[whole])] != (
            self.raw[step + np.repeat(self.start[one[code[whole]]], length[whole])]
        )
        same[whole[np.searchsorted(ends, np.flatnonzero(differs), "right")]] = False
        more: dict[bytes, int] = {}
        for i in np.flatnonzero(~same):
            text = self.raw[self.start[i] : self.end[i]].tobytes()
            code[i] = more.setdefault(text, len(one) + len(more))
        return code


def _runs(batch: pa.RecordBatch) -> Iterator[tuple[Words, list[str]]]:
    """The words of a batch of ``lang, text`` in runs of a few megabytes, cut between texts or pieces."""
    langs, texts = batch.column(0).dictionary_encode(), batch.column(1)
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
    names = langs.dictionary.to_pylist()
    if not len(texts) or offsets[-1] == offsets[0]:
        return
    raw = np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    starts = (offsets[:-1] - offsets[0]).astype(np.int64)
    salts = np.array([xxhash.xxh64_intdigest(name.encode()) for name in names], np.uint64)
    groups = langs.indices.to_numpy()
    cuts = np.union1d(starts, np.flatnonzero(_KIND[raw] == _BREAK)) if len(raw) > _CHUNK else starts
    at = 0
    while at < len(raw):
        k = np.searchsorted(cuts, at + _CHUNK, "right") - 1
        stop = len(raw) if len(raw) - at <= _CHUNK else int(cuts[k])
        if stop <= at:  # a piece longer than a run
            stop = int(cuts[k + 1]) if k + 1 < len(cuts) else len(raw)
        i, j = np.searchsorted(starts, at, "right") - 1, np.searchsorted(starts, stop)
        yield Words(raw[at:stop], np.maximum(starts[i:j] - at, 0), groups[i:j], salts), names
        at = stop


def _packed(found: list[np.ndarray], least: int) -> pa.RecordBatch:
    """``bucket, prints, counts``: the fingerprints by their first bits, in 4 bytes each, with counts up to ``least``."""
    values = np.sort(np.concatenate(found)) >> np.uint64(64 - BUCKET_BITS - 32)
    first = np.flatnonzero(np.r_[True, values[1:] != values[:-1]][: len(values)])
    counts = np.minimum(np.diff(np.r_[first, len(values)]), least).astype(np.uint32)
    bucket = (values[first] >> np.uint64(32)).astype(np.int32)
    starts = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]][: len(bucket)])
    offsets = pa.py_buffer((np.r_[starts, len(bucket)] * 4).astype(np.int32))
    packed = [
        pa.BinaryArray.from_buffers(pa.binary(), len(starts), [None, offsets, pa.py_buffer(np.ascontiguousarray(part))])
        for part in (values[first].astype(np.uint32), counts)
    ]
    return pa.RecordBatch.from_arrays([pa.array(bucket[starts]), *packed], ["bucket", "prints", "counts"])


def _filter_part(prints: list[bytes], counts: list[bytes], least: int) -> bytes:
    """One bucket's part of the filter: a bit is set where a fingerprint occurs ``least`` times or more."""
    values, n = np.frombuffer(b"".join(prints), np.uint32), np.frombuffer(b"".join(counts), np.uint32)
    order = np.argsort(values)
    values = values[order]
    first = np.flatnonzero(np.r_[True, values[1:] != values[:-1]])
    often = values[first[np.add.reduceat(n[order].astype(np.int64), first) >= least]]
    bits = np.zeros(1 << (FILTER_BITS - BUCKET_BITS), bool)
    bits[often >> np.uint32(32 + BUCKET_BITS - FILTER_BITS)] = True
    return np.packbits(bits, bitorder="little").tobytes()


def _passes(bits: np.ndarray, prints: np.ndarray) -> np.ndarray:
    at = prints >> np.uint64(64 - FILTER_BITS)
    return (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 > 0


def _likely(words: Words, size: int, filters: dict) -> np.ndarray:
    """First words of the phrases of ``size`` words all of whose longest counted parts are frequent."""
    first = words.phrases(size)
    part = max((s for s in filters if s < size), default=0)
    if part and len(first):
        bits = np.frombuffer(filters[part].value, np.uint8)
        fine = np.zeros(len(words) + 1, bool)
        parts = words.phrases(part)
        fine[parts] = _passes(bits, words.prints(parts, part))
        for k in range(size - part + 1):
            first = first[fine[first + k]]
    return first


def _frequent(texts: DataFrame, sizes: tuple[int, ...], filters: dict, least: int):
    """A bit filter that every phrase of these sizes with at least ``least`` occurrences passes."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, held = [], 0
        for batch in batches:
            for words, _ in _runs(batch):
                for size in sizes:
                    found.append(words.prints(_likely(words, size, filters), size))
                    held += len(found[-1])
                if held > _HELD:
                    yield _packed(found, least)
                    found, held = [], 0
        if held:
            yield _packed(found, least)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for bucket, parts in groupby(rows, itemgetter(0)):
            _, prints, counts = zip(*parts)
            part = _filter_part(prints, counts, least)
            yield pa.RecordBatch.from_arrays([pa.array([bucket], pa.int32()), pa.array([part])], ["bucket", "bits"])

    packed = texts.mapInArrow(count, "bucket int, prints binary, counts binary")
    parts = packed.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(build, "bucket int, bits binary")
    size = 1 << (FILTER_BITS - BUCKET_BITS - 3)
    bits = bytearray(1 << (FILTER_BITS - 3))
    for row in parts.collect():  # at most the size of the filter
        bits[row.bucket * size : (row.bucket + 1) * size] = row.bits
    return texts.sparkSession.sparkContext.broadcast(bytes(bits))


def cut_phrases(words: Words, first: np.ndarray, size: int) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """``phrase, group, n``: the distinct phrases among those that begin at ``first``.

    One occurrence of every fingerprint is cut from the text.  The others count
    for it if their words equal those found there, else they are cut themselves.
    """
    _, one, back = np.unique(words.prints(first, size), return_index=True, return_inverse=True)
    code, sample = words.codes, first[one][back]
    same = words.group[first] == words.group[sample]
    for k in range(size):
        same &= code[first + k] == code[sample + k]
    cut = np.r_[first[one], first[~same]]
    n = np.r_[np.bincount(back[same], minlength=len(one)), np.ones((~same).sum(), np.int64)]
    return words.texts(cut, size), words.group[cut], n


def frequent_phrases(documents: DataFrame, least: int = 30) -> DataFrame:
    """``lang, phrase, size, f``: phrases of up to four words with at least ``least`` occurrences in their language.

    A row of size 0 with an empty phrase holds the language's number of words.
    """
    spark = documents.sparkSession
    prepare_workers(spark)
    lang = F.coalesce(F.col("lang").cast("string"), F.lit("und"))
    texts = documents.select(lang.alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
    filters: dict = {}
    for sizes in ((1,), (2,), (3, 4)):
        frequent = _frequent(texts, sizes, filters, least)
        filters |= dict.fromkeys(sizes, frequent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["lang", "phrase", "size", "f"]
        for batch in batches:
            for words, langs in _runs(batch):
                langs = pa.array(langs, pa.string())
                totals = np.bincount(words.group, minlength=len(langs))
                empty = pa.array([""] * len(langs))
                yield pa.RecordBatch.from_arrays([langs, empty, pa.array([0] * len(langs), pa.int32()), pa.array(totals)], names)
                for size in range(1, LONGEST + 1):
                    first = _likely(words, size, {s: f for s, f in filters.items() if s < min(size, 3)})
                    bits = np.frombuffer(filters[size].value, np.uint8)
                    first = first[_passes(bits, words.prints(first, size))]
                    if len(first):
                        phrase, group, n = cut_phrases(words, first, size)
                        sizes = pa.array(np.full(len(n), size, np.int32))
                        yield pa.RecordBatch.from_arrays([langs.take(pa.array(group)), phrase, sizes, pa.array(n)], names)

    found = texts.mapInArrow(run, "lang string, phrase string, size int, f bigint")
    return found.groupBy("lang", "phrase", "size").agg(F.sum("f").alias("f")).where((F.col("f") >= least) | (F.col("size") == 0))


def collocations(documents: DataFrame, least: int = 30, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two to four words in each language whose words occur mostly together.

    Returns ``lang, rank, phrase, a, l, r, n, score``: the phrase occurs ``a``
    times, at least ``least``, among the ``n`` words of its language.  It is
    divided where its first part (``l`` occurrences) and the rest (``r``) give
    the lowest score, floor(2000000 * a / (l + r)), or at the first such place.
    A phrase that lies within a longer frequent one at least 0.8 times as often
    as it occurs at all is left out.  Equal scores rank by ``a``, then by text.

    A-Z are lower-cased; phrases don't cross line ends or ``.,;:!?``.  Rows
    without a language form the language ``und``; null and empty texts have no
    words.  Repeated rows count each time.  An empty table gives an empty
    result, and other columns are ignored.
    """
    frequent = stored(frequent_phrases(documents, least), "phrases")
    totals = frequent.where("size = 0").select("lang", F.col("f").alias("n"))
    words = F.split("phrase", " ")

    def part(first, length):
        return F.array_join(F.slice(F.col("_words"), first, length), " ")

    split = frequent.where("size > 1").withColumn("_words", words)
    spans = [(s, n) for n in range(2, LONGEST) for s in range(1, LONGEST - n + 2)]
    inner = F.array(*[F.when(F.col("size") >= F.greatest(F.lit(s + n - 1), F.lit(n + 1)), part(s, n)) for s, n in spans])
    within = split.where("size > 2").select("lang", F.explode(inner).alias("phrase"), F.lit(None).cast("long").alias("a"), F.col("f").alias("longer"))
    own = split.select("lang", "phrase", F.col("f").alias("a"), F.lit(None).cast("long").alias("longer"))
    kept = (
        own.unionByName(within.where("phrase IS NOT NULL"))
        .groupBy("lang", "phrase")
        .agg(F.max("a").alias("a"), F.max("longer").alias("longer"))
        .where("a IS NOT NULL AND (longer IS NULL OR CAST(longer AS decimal(20)) * 100 < CAST(a AS decimal(20)) * 80)")
        .withColumn("_words", words)
    )
    cuts = kept.withColumn("k", F.explode(F.sequence(F.lit(1), F.size("_words") - 1)))
    sides = F.array(
        F.struct(F.lit(True).alias("left"), part(F.lit(1), F.col("k")).alias("part")),
        F.struct(F.lit(False).alias("left"), part(F.col("k") + 1, F.size("_words")).alias("part")),
    )
    parts = cuts.select("lang", "phrase", "a", "k", F.inline(sides))
    known = frequent.select("lang", F.col("phrase").alias("part"), "f")
    scored = (
        parts.join(known, ["lang", "part"])
        .groupBy("lang", "phrase", "a", "k")
        .agg(F.max(F.when(F.col("left"), F.col("f"))).alias("l"), F.max(F.when(~F.col("left"), F.col("f"))).alias("r"))
        .withColumn("score", F.expr("(CAST(a AS decimal(20)) * 2000000) div (CAST(l AS decimal(20)) + r)"))
        .groupBy("lang", "phrase", "a")
        .agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
        .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    )
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(best).cast("long")).where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
