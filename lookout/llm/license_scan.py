"""Finding licence wordings in documents by patience alignment."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Sequence
from math import ceil

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lookout.llm.license_texts import LICENSE_TEXTS
from lookout.llm.tables import prepare_workers

COVERAGE = 0.8
# A version's "v" is a word of its own.
_WORD = re.compile(r"[vV](?=\d)|[^\W_]+(?:[.-][^\W_]+)*")
_SAME = {
    "v": "version",
    "licence": "license",
    "licenced": "licensed",
    "released": "licensed",
    "distributed": "licensed",
}
NOTICES = "doc_id bigint, license string, coverage double, matched int, begin bigint, end bigint"


def plain(word: str) -> str:
    """A word as it is compared: in lower case, with one word for those that notices use alike."""
    low = word.lower().removesuffix(".0")
    return _SAME.get(low, low)


def words(text: str) -> list[str]:
    return [plain(w) for w in _WORD.findall(text)]


def longest_rise(values: Sequence[int]) -> list[int]:
    """Positions of a longest increasing subsequence, by patience sorting."""
    tops, piles, before = [], [], []
    for i, v in enumerate(values):
        k = bisect_left(tops, v)
        before.append(piles[k - 1] if k else -1)
        tops[k : k + 1], piles[k : k + 1] = [v], [i]
    out, i = [], piles[-1] if piles else -1
    while i >= 0:
        out.append(i)
        i = before[i]
    return out[::-1]


def align(a: Sequence[str], b: Sequence[str]) -> list[tuple[int, int]]:
    """Matching word positions of ``a`` and ``b``, increasing in both.

    Equal words at both ends match first.  Words that occur exactly once on
    either side anchor the rest: the longest subsequence of anchors in the same
    order is kept, and the gaps between them are aligned in the same way.
    """
    found, gaps = [], [(0, len(a), 0, len(b))]
    while gaps:
        i, m, j, n = gaps.pop()
        while i < m and j < n and a[i] == b[j]:
            found.append((i, j))
            i, j = i + 1, j + 1
        while i < m and j < n and a[m - 1] == b[n - 1]:
            m, n = m - 1, n - 1
            found.append((m, n))
        if i == m or j == n:
            continue
        once_a, once_b = [{w for w, c in Counter(x).items() if c == 1} for x in (a[i:m], b[j:n])]
        place = {w: k for k, w in enumerate(b[j:n], j) if w in once_a and w in once_b}
        anchors = [(k, place[w]) for k, w in enumerate(a[i:m], i) if w in place]
        kept = [anchors[k] for k in longest_rise([y for _, y in anchors])]
        found += kept
        if kept:
            edges = [(i - 1, j - 1), *kept, (m, n)]
            gaps += [(x + 1, p, y + 1, q) for (x, y), (p, q) in zip(edges, edges[1:])]
    return sorted(found)


class Wording:
    """One wording of a licence and the runs of its words that must occur unbroken (``[[marked]]`` in its text)."""

    def __init__(self, license: str, text: str):
        self.license, self.words, self.fixed = license, [], []
        for i, part in enumerate(re.split(r"\[\[|\]\]", text)):
            begin = len(self.words)
            self.words += words(part)
            if i % 2:
                self.fixed.append((begin, len(self.words)))

    def signs(self, coverage: float) -> list[int]:
        """Positions of words of which one occurs wherever the wording does."""
        if self.fixed:
            return [max(range(*self.fixed[0]), key=lambda k: len(self.words[k]))]
        need, chosen, n = len(self.words) - ceil(coverage * len(self.words)) + 1, set(), 0
        for word, count in sorted(Counter(self.words).items(), key=lambda x: (-len(x[0]), x[0])):
            if n < need:
                chosen.add(word)
                n += count
        return [k for k, word in enumerate(self.words) if word in chosen]

    def match(self, text: Sequence[str], at: int, sign: int) -> list[tuple[int, int]]:
        """Aligned positions of the wording and of ``text``, whose word ``at`` is the wording's word ``sign``."""
        slack, start = len(self.words) // 4 + 1, at - sign
        first, last = max(0, start - slack), start + len(self.words) + slack
        if not self.fixed:
            return [(i, first + j) for i, j in align(self.words, text[first:last])]
        begin, end = self.fixed[0]
        if start + begin < 0 or text[start + begin : start + end] != self.words[begin:end]:
            return []
        before = align(self.words[:begin], text[first : start + begin])
        after = align(self.words[end:], text[start + end : last])
        pairs = [(i, first + j) for i, j in before] + [(i, start + i) for i in range(begin, end)]
        pairs += [(end + i, start + end + j) for i, j in after]
        place = dict(pairs)
        whole = all(place.get(k, -1) == place.get(b, -2) + k - b for b, e in self.fixed[1:] for k in range(b, e))
        return pairs if whole else []


class LicenseScanner:
    """Finds every wording of which a text holds at least ``coverage`` and all marked words."""

    def __init__(self, texts: dict[str, str | list[str]] = LICENSE_TEXTS, coverage: float = COVERAGE):
        self.coverage = coverage
        self.signs: dict[str, list[tuple[Wording, int]]] = {}
        hints = set()
        for name, wordings in texts.items():
            for text in [wordings] if isinstance(wordings, str) else wordings:
                wording = Wording(name, text)
                places = wording.signs(coverage)
                for k in places:
                    self.signs.setdefault(wording.words[k], []).append((wording, k))
                hints |= {frozenset(wording.words[slice(*wording.fixed[0])])} if wording.fixed else {
                    frozenset([wording.words[k]]) for k in places
                }
        # Sets of words of which one occurs wherever any wording does; "version" has a short form.
        self.hints = {frozenset(h - {"version"}) for h in hints}
        self.hints = [sorted(h, key=len, reverse=True) for h in self.hints if not any(o < h for o in self.hints)]

    def scan(self, text: str) -> list[tuple[str, float, int, int, int]]:
        """``license, coverage, matched words, begin, end`` of each wording found, in text order.

        Positions count code points.  Where wordings overlap, the one with
        more matched words is reported.
        """
        low = text.lower().replace("licence", "license")
        if not any(all(w in low for w in hint) for hint in self.hints):
            return []
        spans = [(m.start(), m.end()) for m in _WORD.finditer(text)]
        said = [plain(text[a:b]) for a, b in spans]
        found, tried = [], set()
        for at, word in enumerate(said):
            for wording, k in self.signs.get(word, ()):
                if not wording.fixed:
                    key = (wording, (at - k) // (len(wording.words) // 4 + 1))
                    if key in tried:
                        continue
                    tried.add(key)
                pairs = wording.match(said, at, k)
                if pairs and len(pairs) >= self.coverage * len(wording.words):
                    begin, end = spans[pairs[0][1]][0], spans[pairs[-1][1]][1]
                    found.append((len(pairs), len(pairs) / len(wording.words), wording.license, begin, end))
        kept: list[tuple] = []
        for f in sorted(found, key=lambda f: (-f[0], -f[1], f[4] - f[3], f[3], f[2])):
            if all(f[4] <= k[3] or f[3] >= k[4] for k in kept):
                kept.append(f)
        return [(name, share, n, begin, end) for n, share, name, begin, end in sorted(kept, key=lambda f: f[3])]


def scan_licenses(
    documents: DataFrame, texts: dict[str, str | list[str]] = LICENSE_TEXTS, coverage: float = COVERAGE
) -> DataFrame:
    """One row for every licence wording found in ``documents`` (``doc_id, text``).

    ``license`` names the wording, ``coverage`` is the share of its words that
    align with the text, ``matched`` their number, and ``begin`` and ``end``
    delimit them in code points.  Of overlapping wordings, the one with more
    matched words counts, then the one matched more fully.  ``texts`` gives each
    licence one or several wordings; words in ``[[double brackets]]`` must occur
    unbroken.  Null and empty texts hold none, and an empty table gives none.
    Repeated rows are each scanned.
    """
    prepare_workers(documents.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = LicenseScanner(texts, coverage)
        for batch in batches:
            pairs = zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())
            rows = [(i, *found) for i, text in pairs if text for found in scanner.scan(text)]
            kinds = (pa.int64(), pa.string(), pa.float64(), pa.int32(), pa.int64(), pa.int64())
            columns = [pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in NOTICES.split(", ")])

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, NOTICES)
