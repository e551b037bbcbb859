"""Web page and vector operators on small made-up rows."""

from __future__ import annotations

import hashlib
import re
import time

import numpy as np

from lookout.llm import main_text, vector_dedup, vector_search, web_archive

PAGES = "page_id long, url string, html string, strong string, n int"


def test_archive_round_trip(spark, scratch_dir):
    long, short = "é" * 600, "short"
    htmls = [long, short, long, None, "", short, long + "x", long]
    pages = spark.createDataFrame([(i, f"http://e.org/{i}\r\nX: y", h, "s", 1) for i, h in enumerate(htmls)], PAGES)
    web_archive.write_archive(pages, f"{scratch_dir}/archive")
    assert spark.read.parquet(f"{scratch_dir}/archive/payloads").count() == 4
    for r in web_archive.read_archive(spark, f"{scratch_dir}/archive").collect():
        payload = (htmls[r.page_id] or "").encode()
        revisit = r.page_id in (0, 2)
        assert (bytes(r.payload), r.payload_bytes) == (payload, len(payload))
        assert r.payload_digest == hashlib.sha1(payload).hexdigest()
        assert (r.record_type, r.refers_to) == (("revisit", 7) if revisit else ("response", None))
        header, _, body = bytes(r.record).partition(b"\r\n\r\n")
        assert body == (b"" if revisit else payload) + b"\r\n\r\n"
        assert re.search(rb"\r\nWARC-Date: \d{4}-\d\d-\d\dT\d\d:\d\d:\d\dZ\r\n", header)
        assert f"Content-Length: {len(body) - 4}".encode() in header.split(b"\r\n")
    assert web_archive.archived_pages(spark.createDataFrame([], PAGES)).count() == 0


def test_main_text(spark):
    page = (
        "<html><head><title>T</title><script>if (a<b) x('</p>')</script></head><body><nav><a href=/>Home</a></nav>"
        "<div class='cookie notice'>We use <b>cookies</b><div>ok</div></div><div>Skip to it</div>"
        "<{0}><h1>A  &amp;\n title</h1><p>One <b>bold</b>word<br>next &lt;b&gt; line of the text"
        "<aside>Related things</aside><p>Second\tparagraph with several words</p>"
        "<section id=comments><p>First!</p></section></{0}><footer>Imprint &copy;</footer></body></html>"
    )
    want = "A & title\n\nOne boldword next <b> line of the text\n\nSecond paragraph with several words"
    # Two pages mark their article; the third does not and profits from the weights learned from them.
    htmls = [page.format("article"), page.format("main"), page.format("div"), None, "", "<p></p>", "plain words", "<div"]
    table = spark.createDataFrame([(i, None, h, "s", 1) for i, h in enumerate(htmls)], PAGES)
    found = {r.page_id: (r.text, r.n_chars) for r in main_text.extract_main_text(table).collect()}
    assert found[0] == found[1] == (want, len(want))
    assert want in found[2][0]
    assert [found[i][0] for i in (3, 4, 5, 6)] == ["", "", "", "plain words"]
    assert main_text.extract_main_text(table.limit(0)).count() == 0


def test_main_text_within_suspicious_or_unclosed_elements():
    words = " ".join(["word"] * 60)
    part = f"<p>{words}</p>"
    weights = {"article": -200.0, "main": -200.0}
    for page in (
        f'<div class="site no-sidebar"><div>{part}</div></div><footer>Imprint</footer>',
        f'<div class="sidebar widget"><p>{words}</div>',
        f'<div class="post has-comments"><article>{part}</article></div>',
        f'<form id="page">{part}</form>',
        f"<header>Menu<main>{part}</main></header>",
        f'<ul><li class="share">x<li>y</ul>{part}',
        f'<dl><dt class="ad">x<dd>y</dl>{part}',
        f'<table><tr><td class="ad">x<td>y<tr><td>z</table>{part}',
        f"<head><title>T</title><body>{part}",
        f"<nav>Home{part}",
    ):
        assert main_text.main_text(page, weights) == words, page
    headed = f'<article>{part}<h2 id="search-options">Search options</h2>{part}<div class="comments"><p>{words}</div></article>'
    assert main_text.main_text(headed, weights) == f"{words}\n\nSearch options\n\n{words}"


def vectors(spark):
    rng = np.random.default_rng(6)
    x = rng.standard_normal((400, 24))
    x[50:90] = x[3]  # copies
    x[100:160] = x[4] + 0.05 * rng.standard_normal((60, 24))  # near copies of each other
    rows = [(i, v.tolist(), int(i % 3) if i < 390 else None, 1.0) for i, v in enumerate(x)]
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [None] * 24, [float("inf")] + [1.0] * 23, [1.0, 2.0]]
    rows += [(400 + i, v, 1, 1.0) for i, v in enumerate(odd)]
    return x, spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int, length double")


def test_nearest_vectors(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "VECTOR_BLOCK", 150)
    monkeypatch.setattr(vector_search, "QUERY_BLOCK", 10)
    x, table = vectors(spark)
    found = vector_search.nearest(table, table["vec_id"] % 20 == 0, k=20).toPandas()
    assert sorted(found.query_id.unique()) == list(range(0, 400, 20))
    hits = 0
    for q, rows in found.groupby("query_id"):
        rows = rows.sort_values("rank")
        score = (x * x[q]).sum(1)
        others = np.array([i for i in range(400) if i != q])
        want = others[np.lexsort((others, -score[others]))][:20]
        assert np.allclose(rows.score, score[rows.vec_id], rtol=0, atol=1e-12)
        hits += len(set(want) & set(rows.vec_id))
    assert hits >= 0.95 * 400
    assert vector_search.nearest(table.limit(0), table["vec_id"] >= 0).count() == 0


def test_vectors_with_repeated_and_missing_ids(spark):
    rows = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, 0.1]), (3, [0.0, 1.0]), (3, [1.0, 0.0]), (None, [1.0, 0.0])]
    table = spark.createDataFrame([(i, v, 1, 0.5) for i, v in rows], "vec_id long, embedding array<double>, label int, v double")
    found = vector_search.nearest(table, table["vec_id"] == 1, k=20).collect()
    assert [(r.query_id, r.rank, r.vec_id, r.score) for r in found] == [(1, 1, 2, 1.0), (1, 2, 3, 0.0)]
    groups = vector_dedup.near_duplicate_vectors(table).toPandas()
    assert len(groups) == 6
    assert sorted(zip(groups.vec_id.fillna(0), groups.component_id.fillna(0))) == [(0, 0), (1, 1), (1, 1), (2, 1), (3, 1), (3, 3)]
    assert groups.n_links[groups.vec_id.isna()].tolist() == [0]


def test_vector_groups(spark, monkeypatch):
    monkeypatch.setattr(vector_dedup, "BLOCK", 30)
    x, table = vectors(spark)
    found = vector_dedup.near_duplicate_vectors(table).toPandas().set_index("vec_id").sort_index()
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    label = np.where(np.arange(400) < 390, np.arange(400) % 3, np.nan)
    link = (unit @ unit.T >= 0.93) & (label[:, None] == label[None, :])
    np.fill_diagonal(link, False)
    component = np.arange(400)
    for _ in range(10):
        component = np.array([min([component[i], *component[link[i]]]) for i in range(400)])
    assert (found.n_links[:400] == link.sum(1)).all()
    assert (found.component_id[:400] == component).all()
    assert (found.n_links[400:] == 0).all() and found.kept[400:].all()
    assert vector_dedup.near_duplicate_vectors(table.limit(0)).count() == 0


def test_broken_pages_are_read_in_one_pass():
    for part in ("a <b ", "<b \"", "<svg ", "<! ", "<b a='x' ", "<!-- "):
        begin = time.perf_counter()
        main_text.main_text("<p>" + part * (1_000_000 // len(part)), main_text.TEXT_WEIGHTS)
        assert time.perf_counter() - begin < 30


def test_short_blocks_without_labelled_pages(spark):
    long = " ".join(["word"] * 40)
    page = f"<h1>Short title</h1><p>{long}</p><p>One two.</p><p>Three four.</p>"
    table = spark.createDataFrame([(1, None, page, "s", 1)], PAGES)
    assert main_text.extract_main_text(table).first().text == f"Short title\n\n{long}\n\nOne two.\n\nThree four."


def test_best_region_equals_exhaustive_search():
    rng = np.random.default_rng(8)
    for _ in range(300):
        scores = rng.integers(-6, 7, rng.integers(1, 25)).astype(float).tolist()
        start, end = main_text.best_region(scores)
        best = max(sum(scores[i:j]) for i in range(len(scores)) for j in range(i, len(scores) + 1))
        assert sum(scores[start:end]) == best
