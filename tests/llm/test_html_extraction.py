import numpy as np
import pytest

from hourwise.llm import html_extraction as hx
from hourwise.llm.page_layouts import labelled_pages
from hourwise.llm.queries import page_texts, table

#: Made-up pages of layouts that the training grammar does not draw.
NEWS = """<!doctype html><html><head><title>Not this</title><style>p{}</style></head><body>
<div id="cookie-banner"><p>We use cookies to improve your visit. Accept?</p></div>
<header class="site-header"><a href="/">The Daily</a><form action="/s"><input name=q><button>Search</button></form></header>
<nav><ul><li><a href="/a">World</a><li><a href="/b">Sport</a></ul></nav>
<main><article><h1>Rain &amp; wind</h1>
<p>It rained   all day, and the river rose by <b>two metres</b>
overnight.<p>People were told to stay&nbsp;at home, said the mayor.
<div class="advertisement"><p>Buy umbrellas now, half price for all our readers.</p></div>
<ul><li>Roads are closed<li>Trains run late</ul>
<script>if (a < b) document.write("<p>no</p>")</script></article>
<section id="comments"><h2>Comments</h2><div class="comment"><p>I was there and it was truly a terrible day for all of us.</p></div></section></main>
<aside class="sidebar"><h3>Most read</h3><ul><li><a href="/c">Snow comes</a></li></ul></aside>
<footer><p>&copy; The Daily, all rights reserved.</p></footer></body></html>"""

NEWS_TEXT = """Rain & wind
It rained all day, and the river rose by two metres overnight.
People were told to stay at home, said the mayor.
Roads are closed
Trains run late"""


def test_news_page():
    assert hx.fit().extract([NEWS, "", NEWS]) == [NEWS_TEXT, "", NEWS_TEXT]


def test_held_out_pages_of_the_grammar():
    tree = hx.Tree()
    for html in labelled_pages(200, seed=7):
        tree.read(html)
    label = []
    for i, attributes in enumerate(tree.attributes):
        stated = hx.LABELLED.search(attributes)
        label.append(stated[1] == "1" if stated else i > 0 and tree.parent[i] >= 0 and label[tree.parent[i]])
    total = hx.fit().marginals(hx.fit().encode(tree))[0]
    right = [(total[i] > 0) == label[i] for i, _ in tree.blocks]
    assert sum(right) >= 0.98 * len(right)


def test_messages_give_exact_marginals():
    """Against the sum over all labellings of a small tree."""
    tree = hx.Tree()
    tree.read("<div class=menu><p>a<p>b, c.</div><article>x<section>y</section></article>")
    model = hx.fit()
    encoded = at, ids, kind, _, parent = model.encode(tree)
    unary = np.bincount(at, model.weights[ids], len(parent))
    weight = np.zeros((2, len(parent)))
    for code in range(1 << len(parent)):
        y = [code >> i & 1 for i in range(len(parent))]
        w = np.exp(np.dot(unary, y) + sum(model.bonds[kind[i], y[parent[i]], y[i]] for i in range(1, len(parent))))
        weight[y, range(len(parent))] += w
    assert model.marginals(encoded)[0] == pytest.approx(np.log(weight[1] / weight[0]))


def test_broken_markup_does_not_crash():
    odd = ["<", "<p", "<!-- open", "<script>x", "</p></div>", "<a href='x>y</a><p>z", "<div>" * 3000 + "deep", "a < b && c > d", '<p class="' + "x" * 1000]
    assert len(hx.fit().extract(odd)) == len(odd)


def test_every_page_is_returned(spark, odd, tmp_path):
    rows = {r.page_id: r for r in page_texts(spark, odd).collect()}
    pages = table(spark, odd, "pages").collect()
    assert len(rows) == len(pages)
    for p in pages:
        r = rows[p.page_id]
        assert r.url == p.url and r.n_chars == len(r.text) and (p.html is not None or r.text == "")
    spark.createDataFrame([], "page_id long, url string, html string, text string").write.parquet(f"{tmp_path}/pages.parquet")
    assert page_texts(spark, str(tmp_path)).count() == 0


@pytest.mark.parametrize("mark", ["<svg/>", '<svg class="a/b" />', "<svg><title>x</title></svg>", "<svg-icon></svg-icon>", "<title-bar>", "<svg-icon/>"])
def test_drawings_and_custom_elements_do_not_hide_what_follows(mark):
    """A made-up page with one such element in the middle of its article."""
    long = "This sentence belongs to the article and tells a whole story. " * 3
    page = f"<html><body><nav><a href='/'>Home</a></nav><article><h1>Title of it</h1><p>{long}</p>{mark}<p>Second {long}</p></article></body></html>"
    text = hx.fit().extract([page])[0]
    assert text.split("\n")[-1] == f"Second {long}".strip()
