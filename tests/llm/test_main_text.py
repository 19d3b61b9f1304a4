"""Page reading, decoding against all labellings, and extraction from pages not trained on."""

import html
import itertools
import os
import re

import numpy as np
from pyspark.sql import functions as F

from quarry.llm import main_text as mt


def test_blocks():
    page = """<body><!-- <p>no</p> --><DIV class="side-Bar x">a &amp; <b>b</b>c<br>d</div><p>one<p>two
      &nbsp;three <script>var t = "</p>";</script><ul><li><a href='?a>b'>link</a><li>last</ul> 1 < 2"""
    blocks = mt.page_blocks(page)
    assert [b.text for b in blocks] == ["a & bc d", "one", "two three", "link", "last", "1 < 2"]
    assert {"side", "bar", "x", "<div>"} <= blocks[0].above
    assert "<p>" not in blocks[3].above and blocks[3].linked == 1
    assert mt.page_blocks(None) == mt.page_blocks("") == mt.page_blocks("<p> </p>") == []


def test_hidden_elements_take_only_their_own_text():
    texts = lambda page: [b.text for b in mt.page_blocks(page)]
    for tag in ("<svg/>", '<svg class="x" />', "<math/>", "<svg><title/><path d='x'/></svg>", "<button>no <p>no</p></button>", "<select><option>no</select>"):
        assert texts(f"<p>be{tag}fore</p>{tag}<article><p>Text.</p></article>") == ["before", "Text."], tag
    for tag in ("object", "button", "select"):
        assert texts(f"<{tag}><article><p>Text.</p></article><{tag}>no</{tag}><p>More.") == ["Text.", "More."]
    assert texts("<p>where <math><mi>x</mi><mo>=</mo><mn>1</mn></math> holds</p>") == ["where x=1 holds"]


def test_omitted_end_tags():
    for start, cell, end in (("<table>", "<tr><td>a<td><p>b", "</table>"), ("<dl>", "<dt>a<dd>b", "</dl>"), ("<ul>", "<li><p>a<li>b", "</ul>")):
        blocks = mt.page_blocks(f"<aside>{start}{cell * 300}{end}</aside><article>Text.</article>")
        assert len(blocks) == 601 and blocks[-1].above == {"<article>"}
    deep = mt.page_blocks(f"<aside>{'<div>' * 500}a</aside><article>Text.</article>")
    assert deep[-1].above == {"<article>"}
    nested = mt.page_blocks("<table><tr><td class=out><table><tr><td>a<td>b</table>c<td>d</table>")
    assert [(b.text, "out" in b.above) for b in nested] == [("a", True), ("b", True), ("c", True), ("d", False)]


def test_viterbi_finds_the_best_labelling():
    rng = np.random.default_rng(1)
    for _ in range(30):
        blocks = [mt.Block("x", frozenset([f"f{k}"]), 0.0) for k in range(6)]
        field = mt.BlockField({f"f{k}": rng.normal() for k in range(6)}, rng.normal(size=(2, 2)), rng.normal(size=2))

        def score(labels, field=field):
            total = field.first[labels[0]] + sum(field.weights[f"f{k}"] for k, y in enumerate(labels) if y)
            return total + sum(field.steps[a, b] for a, b in itertools.pairwise(labels))

        best = max(itertools.product((0, 1), repeat=6), key=score)
        assert tuple(map(int, field.decode(blocks))) == best


def test_pages_not_trained_on(spark, data_root):
    pages = spark.read.parquet(os.path.join(data_root, "sf0.01", "pages.parquet"))
    half = F.col("page_id") % 2 == 0
    model = mt.fit(pages.where(half), sample=60)
    for page in pages.where(~half).collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        article = re.sub("<[^>]*>", "", re.sub("<br>|</?(p|h1)>", " ", article))
        assert model.text(page.html) == " ".join(html.unescape(article).split())
    other = mt.labelled_pages([r.html for r in pages.where(~half).limit(40).collect()], seed=8)[40:]
    right = [a == b for blocks, labels in other for a, b in zip(model.decode(blocks), labels, strict=True)]
    assert np.mean(right) > 0.97


def test_pages_that_mark_no_article(spark, data_root):
    pages = spark.read.parquet(os.path.join(data_root, "sf0.01", "pages.parquet"))
    unmarked = pages.withColumn("html", F.regexp_replace("html", "(</?)(article|main)\\b", "$1div"))
    wanted = {r.page_id: r.text for r in mt.extract_text(pages).collect()}
    found = {r.page_id: r.text for r in mt.extract_text(unmarked).collect()}
    assert np.mean([found[k] == wanted[k] for k in wanted]) > 0.95


def test_adverts_and_notices_inside_articles(data_root, spark):
    pages = [r.html for r in spark.read.parquet(os.path.join(data_root, "sf0.01", "pages.parquet")).orderBy("page_id").limit(120).collect()]
    model = mt.train(mt.labelled_pages(pages[:100]))
    for beside in ('<div class="ad">Buy the new phone today and save.</div>', '<div class="notice">We changed our terms of service.</div>',
                   '<div class="advertisement"><p>Great offers this week only.</p></div>', '<div id="newsletter">Subscribe now</div>'):
        for page in pages[100:]:
            assert model.text(page.replace("</p>", f"</p>{beside}", 1)) == model.text(page)


def test_odd_rows(spark):
    rows = [(1, "u", None, 3), (None, None, "", 3), (1, "u", "plain words only", 3), (2, "v", "<article><p>Some text.</p></article>" * 2, 3)]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string, text int")
    got = mt.extract_text(frame).collect()
    assert len(got) == 4 and all(r.n_chars == len(r.text) for r in got)
    assert mt.extract_text(frame.limit(0)).count() == 0
