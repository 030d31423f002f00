"""Main text of pages: the parser, the field's decoding and learning, and whole pages.

All pages here are made up for the tests.
"""

from __future__ import annotations

import html as entities
import re
from itertools import product

import numpy as np
import pytest

from lotshift.llm import jobs
from lotshift.llm.example_pages import example_pages
from lotshift.llm.main_text import BlockLabeller, default_labeller, extract_main_text, labelled_blocks, main_text
from lotshift.llm.page_blocks import Block, read_blocks
from tests.conftest import data_dir


@pytest.mark.parametrize("page, texts", [
    (None, []),
    ("", []),
    ("  just\n text ", ["just text"]),
    ("<p>one<p>two <b>bold</b>er<br>still</p>three", ["one", "two bolder still", "three"]),
    ("<script>var t='</p><p>no'</script><p>a &lt;b&gt; &amp;&nbsp;&#233;</p><style>p{}</style>", ["a <b> & é"]),
    ("<ul><li>a<li>b<ul><li>c</ul><li>d</ul>", ["a", "b", "c", "d"]),
    ("<table><tr><td>a<td>b<tr><td>c</table>d", ["a", "b", "c", "d"]),
    ("<head><title>no</title><p>in body", ["in body"]),
    ("</div></p>a</span>b<!-- no --> c<unknown>d</unknown>", ["ab cd"]),
    ("<p>a<script>x</script>b</p><noscript><p>no</p></noscript><p hidden>c", ["ab", "c"]),
    ("<div>a<p>unclosed <b>tags", ["a", "unclosed tags"]),
])
def test_blocks_of_a_page(page, texts):
    assert [b.text for b in read_blocks(page)] == texts


def test_blocks_know_their_elements_and_links():
    first, second, third = read_blocks('<div class="siteMenu top"><p><a href="/">all</a></p><p>half <a>here</a></p></div><p>out')
    assert {"<div>", "site", "menu", "top", "<p>"} == first.inside and first.links == 1 and not first.follows
    assert second.follows and 0 < second.links < 1
    assert third.inside == {"<p>"} and not third.follows


def test_deep_pages_take_time_in_proportion():
    assert len(read_blocks("<div class=a>x" * 50_000 + "</div>" * 50_000)) == 50_000


def test_viterbi_finds_the_best_of_all_chains():
    rng = np.random.default_rng(1)
    for n in range(1, 8):
        model = BlockLabeller({"x": 1.3, "y": -1.1, "any block": 0.1}, rng.normal(size=(2, 2, 2)).tolist())
        blocks = [Block("t", frozenset(rng.choice(["x", "y"], rng.integers(0, 3))), 0, bool(rng.integers(2))) for _ in range(n)]

        def score(labels):
            own = sum(now * (0.1 + sum(model.weights[f] for f in b.inside)) for b, now in zip(blocks, labels))
            return own + sum(model.steps[b.follows][before][now] for b, before, now in zip(blocks[1:], labels, labels[1:]))

        assert tuple(model.label(blocks)) == max(product([False, True], repeat=n), key=score)


def test_learned_labels_hold_on_other_pages():
    pages = [labelled_blocks(page) for page in example_pages(200, seed=77)]
    wrong = sum(said != true for page in pages for said, (_, true) in zip(default_labeller().label([b for b, _ in page]), page))
    assert wrong < 0.03 * sum(map(len, pages))


PAGE = """<!doctype html><html><head><title>Harbour news</title><script>if (a < b) document.write("<p>no</p>")</script></head><body>
<header class="site-header"><div class="logo">The Harbour Post</div><form action="/s"><label>Search</label><button>Go</button></form></header>
<nav><ul><li><a href="/">Home</a></li><li><a href="/news">News</a></li><li><a href="/sport">Sport</a></li></ul></nav>
<div class="cookie-notice"><p>We use cookies to remember your choices on this page.</p></div>
<main><article><h1>New ferry &amp; old pier</h1>
<p>The new ferry left the pier on Monday, with two hundred people on board.</p>
<div class="ad">Buy two tickets, get one free, only this week.</div>
<p>Why?</p>
<h2>What comes next</h2><ul><li>A second ferry.</li><li>A longer pier, by spring.</li></ul>
<p>The town will vote
on the plan in May.</p></article>
<section id="comments"><h3>Comments</h3><div class="comment"><p>I took it yesterday, and it was a lovely trip across the bay.</p></div></section></main>
<aside class="sidebar"><p>Most read: the lighthouse keeper tells her story.</p></aside>
<footer>&copy; The Harbour Post. All rights reserved.</footer></body></html>"""


def test_main_text_leaves_out_all_that_is_not_the_article():
    assert main_text(PAGE, default_labeller()).split("\n\n") == [
        "New ferry & old pier", "The new ferry left the pier on Monday, with two hundred people on board.", "Why?",
        "What comes next", "A second ferry.", "A longer pier, by spring.", "The town will vote on the plan in May."]


def test_tables_of_pages(spark):
    rows = spark.createDataFrame([(1, PAGE, "old"), (2, None, None), (3, "", ""), (1, PAGE, "old")], "page_id int, html string, main_text string")
    found = extract_main_text(rows)
    assert found.columns == ["page_id", "html", "main_text"]
    texts = [r.main_text for r in found.orderBy("page_id").collect()]
    assert texts[0] == texts[1] != "" and texts[2:] == ["", ""]
    assert extract_main_text(rows.limit(0)).collect() == []


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_articles_of_the_given_pages(spark, folder):
    pages = {r.page_id: r.html for r in spark.read.parquet(f"{data_dir(folder)}/pages.parquet").collect()}
    for row in jobs.page_articles(spark, data_dir(folder)).collect():
        inner = re.search("<article>(.*)</article>", pages[row.page_id] or "", re.S)
        blocks = re.split("</?(?:p|h1)>", inner[1].replace("<br>", " ")) if inner else []
        blocks = [" ".join(entities.unescape(re.sub("<[^>]+>", "", b)).split()) for b in blocks]
        assert row.text == "\n\n".join(filter(None, blocks)) and row.n_chars == len(row.text)
