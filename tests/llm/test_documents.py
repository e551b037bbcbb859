"""Text operators against brute-force versions, on small made-up rows with odd ones among them."""

from __future__ import annotations

import re
import zlib
from functools import cache
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lookout.llm import grammar_store, license_scan, mixing, packing, simhash, tokens, toxicity
from lookout.llm.tokens import PieceEncoder, tokenizer_file

WORDS = "the quick brown fox jumps over a lazy dog while seven grey geese watch from the old stone bridge".split()
DOCUMENTS = "doc_id long, text string, source string, size int, key string, fp string"


def sentence(seed: int, n: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join(rng.choice(WORDS, n)) + "."


def rows() -> list[tuple]:
    texts = [sentence(i, 5 + 7 * i) for i in range(12)]
    texts += [texts[3], texts[5].upper(), texts[8] + " end", "", None, " \n\t ", "one", "one two", "  double  blanks \n \n x "]
    texts += ["日本語 のテキスト", "a b\u0085c it's <|endoftext|>", "x" * 5000, sentence(99, 9000).replace(".", "")]
    sources = ["web", "books", None, "a"]
    return [(i, t, sources[i % 4], -1, "k", "f") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame(rows(), DOCUMENTS).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCUMENTS)


@cache
def tokenizer_of(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file(name))


def ids_of(name: str, text: str | None) -> np.ndarray:
    tokenizer = tokenizer_of(name)
    return np.array(tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4")


def test_grammar_round_trip():
    rng = np.random.default_rng(1)
    for ids in ([], [7], [1] * 999, rng.integers(0, 9, 5000), np.tile(rng.integers(0, 50000, 40), 90)):
        symbols, rules, first = grammar_store.compress(np.array(ids, "u4"), 4)
        assert (grammar_store.expand(symbols, rules, first) == np.array(ids)).all()
    assert len(symbols) < len(ids) / 10


def test_stored_token_ids(spark, documents, none, scratch_dir):
    path = f"{scratch_dir}/token-ids"
    grammar_store.write_token_ids(documents, tokenizer_file("word_bpe_49k.json"), path)
    found = {r.doc_id: r for r in grammar_store.read_token_ids(spark, path).collect()}
    start = 0
    for i, text, *_ in rows():
        ids = ids_of("word_bpe_49k.json", text)
        assert (found[i].start, found[i].n_tokens, found[i].ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)
    for row in spark.read.parquet(path).collect():  # random access to single documents
        block = grammar_store.Block(row.asDict())
        for k in (0, len(block.doc_ids) - 1):
            assert (block.document(k) == ids_of("word_bpe_49k.json", rows()[block.doc_ids[k]][1])).all()
    assert grammar_store.stored_token_ids(none, tokenizer_file("word_bpe_49k.json")).count() == 0


def test_packing_holds_every_id_once(documents, none):
    tokenizer = tokenizer_file("byte_bpe_50k.json")
    pieces = packing.pack_documents(documents, tokenizer).toPandas()
    for i, text, *_ in rows():
        ids, at = ids_of("byte_bpe_50k.json", text), 0
        for p in pieces[pieces.doc_id == i].sort_values("start").itertuples():
            assert (p.start, p.doc_tokens) == (at, len(ids))
            assert p.ids_crc32 == zlib.crc32(ids[at : at + p.length].tobytes())
            at += p.length
        assert at == len(ids)
    padding = 0
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert (sequence.offset == sequence.length.cumsum() - sequence.length).all()
        size = int(sequence.length.sum())
        assert size <= 2048
        padding += 0 if size & (size - 1) == 0 else 2048 - size
    assert padding <= 0.02 * pieces.length.sum()
    assert packing.pack_documents(none, tokenizer).count() == 0


def test_cuts_are_optimal():
    rng = np.random.default_rng(3)
    for _ in range(20):
        places = np.r_[0, np.cumsum(rng.integers(1, 9, 12))]
        costs = rng.integers(0, 4, 13).astype(float)
        best = [0.0] + [np.inf] * 12
        for j in range(1, 13):
            for i in range(j):
                length = int(places[j] - places[i])
                k = -(-length // 10)
                if k <= packing.SPAN:
                    best[j] = min(best[j], best[i] + k * 10 - length + (k - 1) * 3 + costs[j])
        ends = [0, *packing.choose_cuts(places, costs, 10, 3)]
        total = 0.0
        for i, j in zip(ends, ends[1:]):
            length = int(places[j] - places[i])
            k = -(-length // 10)
            total += k * 10 - length + (k - 1) * 3 + costs[j]
        assert total == best[12]


def test_every_sentence_end_may_close_a_sequence():
    # Sentences of 7 tokens fill sequences of 10 best when each ends one: no cut falls within a sentence.
    sentences = np.arange(7, 71, 7)
    assert packing.windows(np.array([70]), sentences, 10, 4, False).tolist() == sentences[:-1].tolist()
    # A text without any sentence end is cut into full sequences, and nothing is lost before or after it.
    stops = packing.windows(np.array([5, 1005, 1012]), np.array([], int), 10, 4, True)
    assert stops[-1] == 1012 and np.diff(stops, prepend=0).max() == 10 and len(stops) <= 104
    stops = packing.windows(np.array([1005]), np.array([], int), 10, 4, False).tolist()
    assert stops == list(range(10, stops[-1] + 1, 10)) and stops[-1] >= 980


def slow_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), 42) for i in range(max(1, len(words) - 2))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_simhash_groups(documents, none):
    found = {r.doc_id: r for r in simhash.near_duplicates(documents.union(documents.limit(3))).collect()}
    prints = [slow_fingerprint(t) for _, t, *_ in rows()]
    component = list(range(len(prints)))
    for _ in prints:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= 3:
                    component[i] = min(component[i], component[j])
    for i, fp in enumerate(prints):
        assert (found[i].fingerprint, found[i].component_id) == (f"{fp:016x}", component[i])
    assert simhash.near_duplicates(none).count() == 0


def test_every_close_pair_shares_a_probe():
    rng = np.random.default_rng(5)
    prints = rng.integers(0, 1 << 63, 400, dtype=np.uint64)
    bits = np.unpackbits(prints.view("u1").reshape(-1, 8), axis=1, bitorder="little").astype(float)
    for n in (400, 10**6, 10**9):  # larger corpora get wider groups with unequal thresholds
        masks = simhash.probe_plan(n, bits.T @ bits * (n / 400))
        for _ in range(300):
            flipped = sum(1 << int(b) for b in rng.choice(64, 3, replace=False))
            assert any(mask & flipped == 0 for mask in masks)


def test_large_buckets_are_divided(spark, monkeypatch):
    monkeypatch.setattr(simhash, "_SMALLEST_SHARE", 4)
    monkeypatch.setattr(simhash, "_LARGEST_SHARE", 4)
    prints = spark.createDataFrame([((1 << k) - 1, k) for k in range(40)], "fp long, rep long")  # a chain, one bit apart
    links = simhash.fingerprint_links(prints).collect()
    reach = list(range(40))
    for _ in range(40):
        for a, b in links:
            reach[a] = reach[b] = min(reach[a], reach[b])
    assert set(reach) == {0}


def test_mix_meets_its_targets(documents, none):
    mix = mixing.mix_sources(documents).toPandas()
    again = mixing.mix_sources(documents.repartition(5)).toPandas()
    assert mix.set_index("doc_id").repeats.sort_index().equals(again.set_index("doc_id").repeats.sort_index())
    sizes = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t, *_ in rows()}
    assert (mix["size"] == mix.doc_id.map(sizes)).all() and mix.repeats.max() <= 3
    per = mix.groupby("source", dropna=False).agg({"source_size": "first", "target": "first", "taken": "sum"})
    assert abs(per.target.sum() - sum(sizes.values())) < 1e-6
    assert (per.target <= 3 * per.source_size + 1e-6).all()
    assert mixing.mix_sources(none).count() == 0


def test_budget_is_met_exactly_where_lengths_allow():
    rng = np.random.default_rng(2)
    lengths = np.unique(rng.integers(1, 400, 60))
    counts = rng.integers(1, 30, len(lengths))
    for budget in (1, 399, 5000, int((lengths * counts).sum()) - 1):
        take = mixing.fill_budget(lengths, counts, budget)
        assert (take <= counts).all() and 0 <= budget - (lengths * take).sum() <= (lengths.min() if budget > 399 else 399)
    assert mixing.fill_budget(np.array([4, 6]), np.array([2, 2]), 11).tolist() in ([1, 1],)


def test_toxicity_on_held_out_rows(spark, none):
    # Invented words stand for insults.
    rng = np.random.default_rng(4)
    made = []
    for i in range(1500):
        words = rng.choice([f"w{chr(97 + a)}{chr(97 + b)}rd" for a in range(20) for b in range(20)], 60).tolist()
        if toxic := i % 8 == 0:
            words[::9] = [rng.choice(["blargh", "snorkish"]) + rng.choice(["", "en", "ly"]) for _ in words[::9]]
        made.append((i, " ".join(words), int(toxic)))
    table = spark.createDataFrame(made, "doc_id long, text string, toxic int")
    extra = spark.createDataFrame([(9000, None), (9001, ""), (None, "wabrd")], "doc_id long, text string")
    scores = toxicity.toxicity_scores(table.select("doc_id", "text").union(extra), table.select("doc_id", "toxic")).toPandas()
    assert len(scores) == 1503 and scores.score.between(0, 1).all()
    held = scores[scores.held_out & (scores.doc_id < 9000)]
    assert (held.held_out == [zlib.crc32(str(int(i)).encode()) % 5 == 0 for i in held.doc_id]).all()
    assert ((held.doc_id % 8 == 0) == (held.predicted == 1)).mean() > 0.98
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.toxicity_scores(extra, labels).agg({"score": "max"}).first()[0] < 0.5
    all_toxic = table.select("doc_id", F.lit(1).alias("toxic"))
    assert toxicity.toxicity_scores(table.select("doc_id", "text"), all_toxic).where("score BETWEEN 0 AND 1").count() == table.count()
    assert toxicity.toxicity_scores(none, labels).count() == 0


def test_licenses(spark, none):
    mit = " ".join(license_scan.LICENSE_TEXTS["MIT"].split())
    changed = mit.replace("copyright notice", "notice of copyright").replace("liable", "held liable")
    notice = "Released under the MIT License."
    texts = [f"Intro.\n{changed}\nOutro.", f"a b {notice} {notice} c", "A license to software, under the sun.", "", None]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = [(r.doc_id, r.license, texts[r.doc_id][r.begin : r.end]) for r in license_scan.scan_licenses(table).collect()]
    assert sorted(found) == [(0, "MIT", changed[:-1]), (1, "MIT notice", notice[:-1]), (1, "MIT notice", notice[:-1])]
    assert license_scan.scan_licenses(none).count() == 0


@pytest.mark.parametrize(
    ("text", "license"),
    [
        ("Released under the BSD License.", "BSD notice"),
        ("Distributed under the 3-clause BSD licence", "BSD-3-Clause notice"),
        ("Licensed under CC BY 4.0.", "CC-BY-4.0 notice"),
        ("Licensed under CC BY-NC 4.0.", "CC-BY-NC-4.0 notice"),
        ("licensed under a Creative Commons Attribution-ShareAlike 3.0 licence", "CC-BY-SA-3.0 notice"),
        ("This work is licensed under the GNU General Public License, version 2.", "GPL-2.0 notice"),
        ("This work is licensed under the GNU General Public License, version 3.", "GPL-3.0 notice"),
        ("Licensed under the GNU General Public License v3.0", "GPL-3.0 notice"),
        ("Licensed under the GNU General Public License.", "GPL notice"),
        ("Licensed under the GNU Lesser General Public License, version 2.1", "LGPL-2.1 notice"),
        ("It is licensed under the GNU Affero General Public License version 3", "AGPL-3.0 notice"),
        ("Licensed under the Mozilla Public License, v. 2.0", "MPL-2.0 notice"),
        ("Licensed under the Apache License, Version 2.0.", "Apache-2.0 notice"),
        ("// SPDX-License-Identifier: GPL-2.0-only", "GPL-2.0 notice"),
        ("Released under CC0 1.0", "CC0-1.0 notice"),
        ("released under the MIT or some other License", None),
        ("licensed under the Apache License, Version 1.1", None),
    ],
)
def test_license_notices_name_variant_and_version(text, license):
    found = [f[0] for f in license_scan.LicenseScanner().scan(f"See below. {text} Some more words follow.")]
    assert found == ([license] if license else [])


def test_whole_license_texts_are_told_apart():
    scanner = license_scan.LicenseScanner()
    for name, text in license_scan.LICENSE_TEXTS.items():
        if isinstance(text, str):
            text = text.replace("[[", "").replace("]]", "")
            assert [(f[0], f[1]) for f in scanner.scan(f"Copyright 2020 A. Person. {text} int main")] == [(name, 1.0)]


def test_encoder_keeps_few_of_many_words():
    """Rare words, here half a million made-up ones, don't pile up in a worker's memory."""
    coder = PieceEncoder(tokenizer_file("byte_bpe_50k.json"))
    letters = str.maketrans("0123456789", "abcdefghij")
    most = 0
    for first in range(0, 500_000, 50_000):
        words = [f"{i:09d}".translate(letters) for i in range(first, first + 50_000)]
        next(coder.encode(pa.array([" ".join(words)]), 1))
        most = max(most, sum(len(w) for w in coder.known))
    assert most < 4_600_000


def test_words_at_hand_stay_known(monkeypatch):
    """A worker that forgets rare words to save memory doesn't encode the others again."""
    monkeypatch.setattr(tokens, "CACHED_CHARS", 10)
    coder = PieceEncoder(tokenizer_file("byte_bpe_50k.json"))
    merge, merged = coder.model.tokenize, []
    coder.model = SimpleNamespace(tokenize=lambda piece: merged.append(piece) or merge(piece))
    for text in ("some common words", "some common words", "some other common words"):
        next(coder.encode(pa.array([text]), 1))
    assert merged == ["Ġsome", "Ġcommon", "Ġwords", "some", "Ġother"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_odd_texts_are_cut_as_the_tokenizer_does(name):
    """Made-up texts of white space, apostrophes, digits and letters within and beyond Latin-1."""
    parts = [*" \n\t\r\x0b\x0c\xa0\x85\x1c\x00'aé3²¼.$÷ßÉÿ日İ", "'s", "'re", "'LL", "'ve", " the", "22", "!!", "<|endoftext|>"]
    rng = np.random.default_rng(8)
    texts = ["".join(rng.choice(rng.choice(parts, 9), rng.integers(0, 14))) for _ in range(3000)]
    _, ids, ends = next(PieceEncoder(tokenizer_file(name)).encode(pa.array(texts), 1))
    for text, found in zip(texts, np.split(ids, ends[:-1])):
        assert (found == ids_of(name, text)).all(), repr(text)
