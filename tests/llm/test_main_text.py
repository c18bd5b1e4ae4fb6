"""Main text of small pages made up for the test."""

import re

import pytest
from pyspark.sql import functions as F

from colscrub.llm.main_text import extract_main_text, host_templates, main_text

PAGE = (
    "<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t='</p>';</script></head><body><nav><a href='/x'>x</a></nav>"
    "<!-- note --><div class=\"ad\">Buy</div><header>Site</header><article class=post><h1>Title &amp; more</h1><p><b>One\n two<br>three<p>Four&nbsp;five</p>"
    "<div class='share-bar'>Share</div></article><section id=comments><article>Me too</article></section><footer>&copy; us</footer></body></html>"
)


def test_marked_article():
    assert main_text(PAGE) == "Title & more\n\nOne two three\n\nFour five"
    assert main_text(PAGE[: PAGE.index("Four") + 2]) == "Title & more\n\nOne two three\n\nFo"
    assert main_text("<article>a < b &am") == "a < b &am"
    assert main_text("plain") == "plain"
    assert main_text("<p " + "a='" * 20_000) == ""


def test_template_texts_are_dropped(spark):
    page = "<html><body><div>Our Site</div><div><p>text number {}</p><p>Fixed line</p></div></body></html>"
    rows = [(i, f"https://a.test/{i}", page.format(i)) for i in range(8)]
    rows += [(20, "https://b.test/", page.format(20)), (21, None, None), (22, "odd", "")]
    # Copies of a marked article stay, however often they occur.
    rows += [(30 + i, f"https://c.test/{i}", "<body><article><p>same</p></article></body>") for i in range(8)]
    df = spark.createDataFrame([(*r, 1) for r in rows], "page_id long, url string, html string, text int")
    out = {r.page_id: r.text for r in extract_main_text(df, ["page_id", "text"]).collect()}
    expected = {i: f"text number {i}" for i in range(8)} | {20: "Our Site\n\ntext number 20\n\nFixed line", 21: "", 22: ""} | {30 + i: "same" for i in range(8)}
    assert out == expected
    assert extract_main_text(df.limit(0), ["page_id"]).count() == 0


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ('<div class="page has-sidebar"><div>menu</div><article><p>body</p></article></div>', "body"),
        ('<div class="sidebar"><article class="post promo"><p>the body</p></article>x</div>', "the body"),
        ('<main id="main-menu"><p>body</p><div class="related-posts">more</div></main>', "body"),
        ('<article><p>one</p><section id="related-work"><p>two</p></section></article>', "one\n\ntwo"),
        ("<article><p>so <math><mi>x</mi><mo>=</mo><mn>2</mn></math> holds</p></article>", "so x=2 holds"),
        ('<div>text of the page</div><div class="comments"><article>me too, and at length</article></div>', "text of the page"),
        ('<div>text of the page</div><div class="sidebar"><article>teaser</article></div>', "text of the page"),
        ('<form class="wrapper"><input></form><article itemprop=articleBody>body</article>', "body"),
    ],
)
def test_names_of_wrappers(html, text):
    assert main_text(f"<body>{html}</body>") == text


def test_pages_without_marks(spark, data_root):
    """Real layouts with every hint taken out: only the template can tell the article from the rest."""
    pages = spark.read.parquet(str(data_root / "sf0.1" / "pages.parquet")).repartition(8)
    plain = F.regexp_replace(F.regexp_replace("html", r"<(/?)(article|main|section|nav|header|footer|aside)\b", "<$1div"), r"\s(class|id|role)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+)", "")
    unmarked = pages.withColumn("html", plain)
    hosts = pages.select(F.regexp_extract("url", "//([^/?#]*)", 1)).distinct().count()
    assert host_templates(unmarked).where("content is not null").count() >= 0.9 * hosts
    texts = extract_main_text(unmarked, ["page_id"]).withColumnRenamed("text", "found").join(pages, "page_id").select("found", "html").collect()
    article = lambda html: main_text(re.search(r"<article.*?</article>", html, re.DOTALL)[0]) if "</article>" in html else main_text(html)
    assert sum(r.found == article(r.html) for r in texts) >= 0.9 * len(texts)


def test_kept_columns_with_names_of_the_template(spark):
    df = spark.createDataFrame([(1, "https://a.test/", "<p>x</p>", "h", "c")], "page_id long, url string, html string, host string, content string")
    assert [tuple(r) for r in extract_main_text(df, ["host", "content", "html"]).collect()] == [("h", "c", "<p>x</p>", "x")]
