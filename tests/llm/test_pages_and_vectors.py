"""Main text of made-up pages with known content, and nearest neighbours against a full comparison."""

import random
import time

import numpy as np
from pyspark.sql import functions as F

from feedstatus.llm.main_text import HIDDEN, Page, extract_main_text, trained_model
from feedstatus.llm.neighbours import nearest_neighbours
from feedstatus.llm.sample_pages import sample_page


def test_held_out_pages():
    r, model, exact = random.Random(12345), trained_model(), 0
    for _ in range(200):
        page = Page(sample_page(r))
        wanted = " ".join("".join(t if b.main and b.tag not in HIDDEN else " " for b, t in page.pieces).split())
        exact += page.main_text(model.log_odds(page.features())) == wanted
    assert exact >= 180


def test_page_with_unclosed_tags(spark):
    html = (
        "<body><nav><ul><li><a href=/x>Home</a><li><a href=/y>News</a></ul></nav><script>var a='</p>';</script>"
        "<article><h1>Title &amp; more</h1><p>First   <b>bold</b>ly said text, long enough.<p>Second\n part &lt;here&gt; with more words in it.</article>"
        "<div class=comments><p>Nice article, thank you!</div><footer>&copy; site</footer>")
    rows = [(1, "u", html), (2, None, None), (3, "v", ""), (None, "w", "<p>")]
    found = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {
        1: "Title & more First boldly said text, long enough. Second part <here> with more words in it.", 2: "", 3: "", None: ""}


def test_neighbours(spark):
    random_state = np.random.default_rng(5)
    vectors = random_state.normal(size=(300, 12)).round(1).tolist()
    vectors[7] = vectors[8] = vectors[0]
    vectors[20], vectors[21], vectors[22], vectors[23] = None, [0.0] * 12, [None] + [1.0] * 11, [float("nan")] * 12
    frame = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")
    found = {}
    for r in nearest_neighbours(frame, F.col("vec_id") % 10 == 0, k=5, query_rows=10, candidate_rows=50).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    valid = [k for k in range(300) if k not in (20, 21, 22, 23)]
    matrix = np.array([vectors[k] for k in valid], np.float32).astype(float)
    unit = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    for at, k in enumerate(valid):
        if k % 10 == 0:
            order = np.lexsort((valid, -(unit @ unit[at]).round(12)))
            assert found.pop(k) == [valid[i] for i in order if i != at][:5]
    assert not found
    assert nearest_neighbours(frame.limit(0), F.lit(True)).count() == 0


def test_articles_keep_tables_links_and_folded_parts(spark):
    """The page is made up for this test."""
    long = "Some words of the article that go on for a while and then stop."
    parts = {
        "table": ("<table><tr><th>Name</th><th>Size</th></tr><tr><td>Alpha</td><td>12</td></tr></table>", "Name Size Alpha 12"),
        "links": ('<ul><li><a href="/a">First source</a></li><li><a href="/b">Second source</a></li></ul>', "First source Second source"),
        "details": ("<details><summary>More on this</summary><p>Folded words of the article.</p></details>", "More on this Folded words of the article."),
        "figure": ('<figure><img src="x.png"><figcaption>A bridge at night</figcaption></figure>', "A bridge at night"),
        "section": ("<section><h2>Second part</h2><p>Its own words.</p></section>", "Second part Its own words."),
    }
    rows = [(k, "u", (
        f'<body><header><h1>Site</h1></header><nav><ul><li><a href="/">Home</a></li><li><a href="/n">News</a></li></ul></nav><article><h1>Title</h1>'
        f'<p>{long}</p>{html}<p>{long}</p></article><div class="sidebar"><ul><li><a href="/x">Other story</a></li></ul></div>'
        "<footer><table><tr><td>Imprint</td></tr></table></footer>")) for k, (html, _) in enumerate(parts.values())]
    found = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {k: f"Title {long} {text} {long}" for k, (_, text) in enumerate(parts.values())}


def test_deep_pages_take_linear_time():
    for html in ("<div></b></section>" * 100_000 + "end", "<li><ul>" + "<div>" * 50_000 + "<li>x</li>" * 50_000):
        start = time.process_time()
        page = Page(html)
        assert len(page.features()) > 100_000 and time.process_time() - start < 60


def test_no_pages(spark):
    assert extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0
