from __future__ import annotations

import time

import numpy as np
import pytest

from shelfmark.llm import jobs, page_text
from shelfmark.llm.block_labeller import SIDE_BY_SIDE, BlockLabeller
from shelfmark.llm.page_blocks import text_blocks

# Made-up pages in layouts that differ from those of the data; each is paired with its article.
ARTICLE = [
    "Storm closes the harbour for two days",
    "A storm that nobody had expected closed the harbour on Monday, and ferries stayed in port until Wednesday.",
    "What the port master says",
    "We had four hours to bring everyone in, which was just enough. Two boats lost their nets, but no one was hurt.",
    "Repairs to the outer wall will take until spring, according to the town.",
]
_TEXT = "<h1>{}</h1><p>{}</p><h2>{}</h2><p>{}</p><p>{}</p>".format(*ARTICLE)
LAYOUTS = [
    f"<body><header><a href=/>The Gazette</a></header><nav><a href=/a>News</a></nav><main>{_TEXT}</main><aside><h3>Most read</h3><ul><li><a>Fire at the mill</a></ul></aside><footer>&copy; Gazette</footer>",
    f"<body><div class='cookie-notice'>We use cookies to make this page better. <button>Accept</button></div><div id=content>{_TEXT}</div><div id=comments><p>I was there on that day and it was much worse than they say here.</p><p>Agreed!</p></div>",
    f"<body><ul class=menu><li><a>Home</a><li><a>Sport</a></ul><div class=\"post-body\">{_TEXT}<div class=ad>Buy new boots today, half price for all readers.</div></div><div class='site-footer'>All rights reserved.</div>",
    f"<body><form class=search><label>Search this site</label></form><article>{_TEXT}</article><section class=comments><p>What a terrible storm, we lost our roof as well.</p></section><form class=newsletter><p>Get our news every morning.</p></form>",
]


@pytest.fixture(scope="module")
def model(spark, sf01):
    return page_text.learn(spark.read.parquet(f"{sf01}/pages.parquet"))


def _marked_article(html: str) -> str:
    return "\n".join(b.text for b in text_blocks(html) if any(e.split()[0] == "article" for e in b.path))


def test_blocks_of_broken_markup():
    html = """<p>one<br>two&nbsp;&lt;b&gt; <b>three<p class="x">fo<i>u</i>r <script>var p="</p>five"</script><!-- six > --><li>a<li>b<ul><li>c</ul>
    <div title="a > b">seven</div></nav> eight<title>nine</title><textarea>ten</textarea> &amp <style>p{}"""
    found = [(b.path, b.text) for b in text_blocks(html)]
    assert found == [
        (("p",), "one two\xa0<b> three"), (("p x",), "four"), (("li",), "a"), (("li",), "b"), (("li", "ul", "li"), "c"),
        (("li", "div"), "seven"), (("li",), "eight"), (("li",), "&"),
    ]


@pytest.mark.parametrize("bad", ["<!--", "<", '<a b="', "<div>", "<b>", "</p>", "<li><ul>", "<script>", "&"])
def test_endless_markup_is_read_in_one_pass(bad):
    start = time.monotonic()
    text_blocks(bad * 100_000)
    assert time.monotonic() - start < 20


def test_network_gradients_are_those_of_its_loss():
    rng, lengths = np.random.default_rng(0), np.array([3, 5, 1])
    model = BlockLabeller(5, hidden=3)
    x, truth = rng.standard_normal((9, 5)), rng.integers(0, 2, 9)
    model.weights = {k: w.astype(np.float64) for k, w in model.weights.items()}
    rows, at, seq = model._places(lengths, np.array([1, 0, 2]))

    def loss() -> float:
        p, _ = model._forward(x[rows], at, seq)
        return -np.log(np.where(truth[rows], p, 1 - p)).mean()

    for name, slope in model._gradient(x[rows], truth[rows], at, seq).items():
        weights = model.weights[name]
        place = tuple(rng.integers(0, n) for n in weights.shape)
        kept, step = weights[place], 1e-3
        weights[place] = kept + step
        more = loss()
        weights[place] = kept - step
        assert slope[place] == pytest.approx((more - loss()) / (2 * step), rel=0.05, abs=1e-5)
        weights[place] = kept


def test_long_sequences_are_labelled_in_pieces_like_short_ones(monkeypatch):
    x = np.random.default_rng(1).standard_normal((700, 5)).astype(np.float32)
    model = BlockLabeller(5)
    whole = model.label(lambda rows: x[rows], np.array([690, 0, 10]))
    monkeypatch.setattr("shelfmark.llm.block_labeller.SIDE_BY_SIDE", 64)
    assert SIDE_BY_SIDE > 700
    np.testing.assert_allclose(model.label(lambda rows: x[rows], np.array([690, 0, 10])), whole, atol=1e-5)


def test_articles_in_unseen_layouts(model):
    assert page_text.main_texts(LAYOUTS, model) == ["\n".join(ARTICLE)] * len(LAYOUTS)


def test_unseen_pages_without_their_article_tag(spark, sf01, sf001, model):
    seen = {r.html for r in spark.read.parquet(f"{sf01}/pages.parquet").collect()}
    pages = [r.html for r in spark.read.parquet(f"{sf01}/../sf0.1/pages.parquet").limit(1500).collect() if r.html not in seen]
    expected = [_marked_article(html) for html in pages]
    for shown in (pages, [p.replace("<article>", "<div>").replace("</article>", "</div>") for p in pages]):
        right = sum(a == b for a, b in zip(page_text.main_texts(shown, model), expected, strict=True))
        assert right >= 0.99 * len(pages)


def test_odd_rows_and_clashing_columns(spark, model):
    rows = [(1, None, "u", "old"), (None, "", None, None), (3, LAYOUTS[0], "u", ""), (3, LAYOUTS[0], "u", ""), (4, "<p>" * 50_000, "", ""), (5, "x " * 10**6, "", "")]
    got = page_text.extract_text(spark.createDataFrame(rows, "page_id long, html string, url string, text string"), model)
    assert got.columns == ["page_id", "url", "text", "n_chars"]
    found = got.collect()
    assert [(r.page_id, r.url) for r in found] == [(r[0], r[2]) for r in rows]
    assert [r.text for r in found[:5]] == ["", "", "\n".join(ARTICLE), "\n".join(ARTICLE), ""]
    assert all(r.n_chars == len(r.text) for r in found)


def test_tables_without_pages_or_texts(spark):
    schema = "page_id long, url string, html string"
    for rows in ([], [(1, "u", None), (2, "u", "<br>")]):
        pages = spark.createDataFrame(rows, schema)
        model = page_text.learn(pages, composed=20)
        assert [r.text for r in page_text.extract_text(pages, model).collect()] == [""] * len(rows)


def test_job_returns_every_page(spark, sf001):
    got = jobs.page_texts(spark, sf001)
    assert got.columns[:4] == ["page_id", "url", "text", "n_chars"]
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{sf001}/pages.parquet").collect()}
    found = got.collect()
    assert len(found) == len(pages)
    assert sum(r.text == _marked_article(pages[r.page_id]) for r in found) >= 0.99 * len(found)
