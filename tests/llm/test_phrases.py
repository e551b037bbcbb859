"""Collocations against a plain count of all phrases, on made-up texts with odd ones among them."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from lookout.llm import phrases

DOCUMENTS = "doc_id long, text string, lang string, phrase string, n int, size int"


def plain(rows: list[tuple], least: int, top: int) -> set[tuple]:
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, 5):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = set()
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        covered = defaultdict(int)
        for p, a in candidates.items():
            for size in range(2, len(p)):
                for i in range(len(p) - size + 1):
                    covered[p[i : i + size]] = max(covered[p[i : i + size]], a)
        found = []
        for p, a in candidates.items():
            if 100 * covered[p] < 80 * a:
                score, k = min((2000000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, p, l, r) in enumerate(sorted(found)[:top], 1):
            out.add((lang, rank, p.decode(), -a, l, r, totals[lang], -score))
    return out


def made_up() -> list[tuple]:
    rng = np.random.default_rng(2)
    words = ["The", "new", "york", "times", "of", "Ünder", "ärger", "日本", "a", "\x00", "b c", "\x1c", "it's"]
    ends = [" ", " ", " ", "  ", "\t", ". ", ",", "\n", " ? ", "\r\n"]
    rows = []
    for i in range(120):
        text = "".join(w + e for w, e in zip(rng.choice(words, 90), rng.choice(ends, 90)))
        rows.append((i, text + " New York  Times", [None, "en", "de", "und"][i % 4], "p", 1, 1))
    return rows + [(200, None, "en", "p", 1, 1), (201, "", None, "p", 1, 1), (202, " \t.", "xx", "p", 1, 1), rows[3], rows[3]]


def test_collocations_equal_a_plain_count(spark):
    rows = made_up()
    frame = spark.createDataFrame(rows, DOCUMENTS).repartition(4)
    for least, top, some in ((30, 2000, 5), (5, 40, 60)):
        found = {tuple(r) for r in phrases.collocations(frame, least, top).collect()}
        assert found == plain(rows, least, top) and len(found) > some
    assert phrases.collocations(frame.limit(0)).count() == 0


def test_runs_hold_whole_pieces(monkeypatch):
    monkeypatch.setattr(phrases, "_CHUNK", 64)
    texts = [r[1] or "" for r in made_up()[:20]] + ["x" * 300 + " tail", "", "end"]
    batch = pa.RecordBatch.from_arrays([pa.array(["en"] * len(texts)), pa.array(texts)], ["lang", "text"])
    found = Counter()
    for words, _ in phrases._runs(batch.slice(1)):
        for size in (1, 3):
            found.update(words.texts(words.phrases(size), size).to_pylist())
    want = Counter()
    for text in texts[1:]:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", re.sub("[A-Z]", lambda m: m[0].lower(), piece))
            want.update(words + [" ".join(words[i : i + 3]) for i in range(len(words) - 2)])
    assert found == want


def test_equal_fingerprints_of_different_words_are_told_apart(monkeypatch):
    monkeypatch.setattr(phrases, "_mixed", lambda x: x % np.uint64(3))
    text = "one two three four five one two three six one two seven " * 9
    batch = pa.RecordBatch.from_arrays([pa.array(["en"]), pa.array([text])], ["lang", "text"])
    ((words, _),) = phrases._runs(batch)
    found = Counter()
    phrase, _, n = phrases.cut_phrases(words, words.phrases(2), 2)
    for p, k in zip(phrase.to_pylist(), n.tolist()):
        found[p] += k
    split = text.split()
    assert found == Counter(" ".join(pair) for pair in zip(split, split[1:]))
