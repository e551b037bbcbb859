"""The main text of web pages: the contiguous region with the largest sum of word and tag scores."""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lookout.llm.tables import prepare_workers

# Elements whose content is not main text, unless they hold an article or main element.
LEFT_OUT = (
    "head script style noscript template nav header footer aside button select textarea iframe object svg canvas audio "
    "video menu dialog"
).split()
# Words in an element's class, id or role that hint at what surrounds the main text.
SURROUNDINGS = (
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary contentinfo cookie "
    "cookies consent disqus footer header menu nav navbar navigation newsletter notice notices pager pagination popup "
    "promo promotion related respond responses search share sharing sidebar skip social sponsor sponsored subscribe "
    "toolbar widget"
).split()
BLOCKS = (
    "address article blockquote body caption center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 hr "
    "li main ol p pre section summary table tbody td tfoot th thead tr ul"
).split()
VOID = "area base br col embed hr img input link meta param source track wbr".split()
INLINE = "a abbr b cite code em font i img label mark q s small span strong sub sup time u".split()
MARKED = ("article", "main")
DEFAULT_WEIGHT, HEAVIEST, LIGHTEST = -2.0, -200.0, -0.2
# The weights of text tags on pages whose authors marked their main content, for pages without any such mark.
TEXT_WEIGHTS = dict.fromkeys("p br h1 h2 h3 h4 h5 h6 b i em strong".split(), LIGHTEST)
# What a region counts that lies in an element hinting at surroundings, against one outside of it.
LOWERED = 0.25

_LEFT_OUT, _BLOCKS, _VOID, _INLINE = frozenset(LEFT_OUT), frozenset(BLOCKS), frozenset(VOID), frozenset(INLINE)
_KNOWN = frozenset([*BLOCKS, *VOID, *INLINE])
_NEVER_HINT = frozenset(["html", "body", *MARKED, "h1", "h2", "h3", "h4", "h5", "h6"])
_IN_HEAD = frozenset("head title base link meta script style noscript template".split())
_ENDS_PARAGRAPH = _BLOCKS.union("nav header footer aside form menu dialog".split()).difference("tbody td tfoot th thead tr".split())
_CELLS, _ROWS, _LISTS = ("td", "th", "caption", "object"), ("tbody", "thead", "tfoot"), ("ul", "ol", "menu")
# Elements whose end tag may be missing: which open ones a new one ends, and the elements it does not reach beyond.
_SIBLINGS = {
    "li": (("li",), _LISTS),
    **dict.fromkeys(("dt", "dd"), (("dt", "dd"), ("dl",))),
    **dict.fromkeys(("td", "th"), (("td", "th"), ("table",))),
    "tr": (("tr",), ("table",)),
    **dict.fromkeys(_ROWS, (_ROWS, ("table",))),
}
_RAW = r"script|style|noscript|template|textarea|iframe|svg"
# Outside of quotes a tag ends before the next "<", so a broken page is still read in one pass.
_MARKUP = re.compile(
    rf"<!--.*?(?:-->|\Z)|(?!<svg\b[^<>]*/>)<({_RAW})\b[^<>]*>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-zA-Z][\w:-]*+)((?:[^<>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?][^<>]*+>",
    re.S | re.I,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
# Names like no-sidebar or has-comments tell of the page, not of the element.
_SURROUNDING = re.compile(
    r"(?<![a-z0-9])(?<!\bno[-_])(?<!\bhas[-_])(?<!\bwith[-_])(?<!\bwithout[-_])(?:" + "|".join(SURROUNDINGS) + r")(?![a-z0-9])",
    re.I,
)


class _Page:
    """The tokens of a page, and the elements open at its current place."""

    def __init__(self) -> None:
        self.tokens: list[tuple[str, str]] = []
        self.hints: list[tuple[int, int]] = []
        self.open: list[tuple[str, int, bool]] = []  # name, first token, whether it hints at surroundings
        self.places: dict[str, list[int]] = {}  # where the open elements of each name are in ``open``
        self.blocks: list[int] = []  # where those are that are not inline
        self.marked = self.main = -1  # the last article or main element, the last main element

    def start(self, name: str, hint: bool) -> None:
        self.places.setdefault(name, []).append(len(self.open))
        if name not in _INLINE:
            self.blocks.append(len(self.open))
        self.open.append((name, len(self.tokens), hint))
        if name in MARKED:
            self.marked = len(self.tokens)
            self.main = self.marked if name == "main" else self.main

    def last(self, names: tuple[str, ...]) -> int:
        return max((self.places[n][-1] for n in names if self.places.get(n)), default=-1)

    def end(self, names: tuple[str, ...], within: tuple[str, ...] = (), tag: str = "") -> None:
        """End the last open element of ``names`` and all it holds, unless one of ``within`` started after it.

        ``tag`` is the end tag, if there is one.
        """
        at = self.last(names)
        if at < 0 or self.last(within) > at or tag in _INLINE and self.blocks and self.blocks[-1] > at:
            if tag:
                self.tokens.append(("/" + tag, ""))
            return
        while len(self.open) > at:
            name, first, hint = self.open.pop()
            self.places[name].pop()
            if name not in _INLINE:
                self.blocks.pop()
            ended = tag if len(self.open) == at else ""
            if name == "head" or name in _LEFT_OUT and ended and self.marked < first:
                del self.tokens[first:]
                while self.hints and self.hints[-1][0] >= first:
                    self.hints.pop()
                continue
            if ended:
                self.tokens.append(("/" + tag, ""))
            if (hint or name in _LEFT_OUT) and self.main < first:
                self.hints.append((first, len(self.tokens)))


def parse(page: str) -> tuple[list[tuple[str, str]], list[tuple[int, int]]]:
    """The ``(tag, text)`` tokens of a page in order, and the runs of them that hint at surroundings.

    A text has tag ``""``, an end tag starts with ``/``.  Comments, scripts,
    styles and elements that are never main text are left out with all they
    hold.  Forms and elements named like surroundings stay, each as one run.
    An element without an end tag ends with its parent or, where HTML allows
    that, at its next sibling; one that should have had an end tag is not left out.
    """
    found, at = _Page(), 0

    def add(text: str) -> None:
        if found.open and found.open[-1][0] == "head" and not text.isspace():
            found.end(("head",))
        found.tokens.append(("", text))

    for m in _MARKUP.finditer(page):
        if m.start() > at:
            add(page[at : m.start()])
        at = m.end()
        name = m[3] and m[3].lower()
        if not name:
            continue
        siblings, within = _SIBLINGS.get(name, ((), ()))
        if m[2]:
            found.end((name,), within or (() if name in ("table", *_CELLS) else _CELLS), name)
            continue
        if name not in _IN_HEAD and found.places.get("head"):
            found.end(("head",))
        if name in _ENDS_PARAGRAPH and found.places.get("p"):
            found.end(("p",), (*_CELLS, "button"))
        if siblings:
            found.end(siblings, within)
        if name not in _VOID and not (name in _LEFT_OUT and m[4].rstrip().endswith("/")):
            named = m[4] and name not in _NEVER_HINT and _NAMES.findall(m[4])
            found.start(name, name == "form" or bool(named and _SURROUNDING.search(" ".join(named))))
        elif name in _LEFT_OUT:
            continue
        found.tokens.append((name, ""))
    if at < len(page):
        add(page[at:])
    while found.open:
        found.end((found.open[-1][0],))
    return found.tokens, sorted(found.hints)


def best_region(scores: list[float], hints: list[tuple[int, int]] = ()) -> tuple[int, int]:
    """Start and end of the contiguous run with the largest positive sum, found in one scan; ``(0, 0)`` if none.

    ``hints`` are nested runs that seem to surround the main text.  Seen from
    outside, their positive scores count nothing; a region inside one counts
    ``LOWERED`` times its sum.
    """
    best, region, k = 0.0, (0, 0), 0
    outer: list[tuple] = []
    stop, start, total, costs, share = len(scores) + 1, 0, 0.0, 0.0, 1.0
    for i, s in enumerate(scores):
        while i >= stop:
            inner = costs
            stop, start, total, costs, share = outer.pop()
            total, costs = total + inner, costs + inner
        if k < len(hints) and hints[k][0] == i:
            outer.append((stop, start, total, costs, share))
            stop, start, total, costs, share = hints[k][1], i, 0.0, 0.0, LOWERED
            k += 1
        if total <= 0:
            start, total = i, 0.0
        total += s
        if s < 0:
            costs += s
        if total * share > best:
            best, region = total * share, (start, i + 1)
    return region


def main_text(page: str | None, weights: dict[str, float]) -> str:
    """The text blocks of the best region, joined by an empty line."""
    found, hints = parse(page or "")
    scores = [float(len(text.split())) if not tag else weights.get(tag.lstrip("/"), DEFAULT_WEIGHT) for tag, text in found]
    start, end = best_region(scores, hints)
    blocks, run = [], []
    for tag, text in [*found[start:end], ("p", "")]:
        if not tag:
            run.append(text)
        elif tag == "br":
            run.append(" ")
        elif tag.lstrip("/") in _BLOCKS:
            if block := " ".join(html.unescape("".join(run)).split()):
                blocks.append(block)
            run = []
    return "\n\n".join(blocks)


def learn_weights(pages: DataFrame) -> dict[str, float]:
    """Tag weights from labelled pages: those whose author marked the main content as an article or main element.

    A tag costs more, the more often it lies outside the marked content rather
    than inside, counted over all pages.  Only HTML's own tag names are
    counted, so the result is small.  Without labelled pages, ``TEXT_WEIGHTS`` hold.
    """
    prepare_workers(pages.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        inside, outside = Counter(), Counter()
        for batch in batches:
            for page in batch.column(0).to_pylist():
                depth, tags = 0, ([], [])
                for tag, _ in parse(page or "")[0]:
                    name = tag.lstrip("/")
                    if name in MARKED:
                        depth += -1 if tag[0] == "/" else 1
                        tags[0].append(name)
                    elif name in _KNOWN:
                        tags[depth > 0].append(name)
                if set(MARKED).intersection(tags[0]):
                    outside.update(tags[0])
                    inside.update(tags[1])
        names = sorted({*inside, *outside})
        counts = [pa.array([c[n] for n in names], pa.int64()) for c in (inside, outside)]
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), *counts], ["tag", "inside", "outside"])

    found = pages.select("html").mapInArrow(count, "tag string, inside bigint, outside bigint")
    rows = found.groupBy("tag").agg(F.sum("inside").alias("i"), F.sum("outside").alias("o")).collect()
    odds = {r["tag"]: np.log((r["o"] + 0.5) / (r["i"] + 0.5)) for r in rows}
    return {tag: float(np.clip(-20 * x, HEAVIEST, LIGHTEST)) for tag, x in odds.items()} or TEXT_WEIGHTS


def extract_main_text(pages: DataFrame, weights: dict[str, float] | None = None) -> DataFrame:
    """``page_id, url, text, n_chars`` for every row of ``pages`` (``page_id, url, html``).

    Words score 1 and tags their negative weight, by default learned from
    ``pages`` themselves; the contiguous region with the largest sum is the
    main text.  White space within a block becomes one space, character
    references are decoded, and blocks are joined by an empty line.  A page
    without words, also a null one, has an empty text.
    """
    prepare_workers(pages.sparkSession)
    costs = learn_weights(pages) if weights is None else weights

    @F.arrow_udf("string")
    def extract(page: pa.Array) -> pa.Array:
        return pa.array([main_text(p, costs) for p in page.to_pylist()], pa.string())

    texts = pages.select("page_id", "url", extract("html").alias("text"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))
