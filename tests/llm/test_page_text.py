"""Main text of small pages, with broken markup and everything that surrounds an article."""

import time

from martlet.llm.page_text import extract, page_texts

PAGE = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style><script>var t="</p>";</script></head><body>
<header><h1>Site</h1></header><nav><ul><li><a href=/x>Menu</a></li></ul></nav><div class="cookie-notice">We use cookies, always.</div>
<!-- <p>no</p> --><div class="ad">Buy, now!</div><div id="wrap"><article><h1>Title &amp; more</h1>
<p><b>First, of   two<br>lines.<p>Second &lt;p&gt; one,
with <a href="/a">a link</a>.</p><div class="share">Share me</div><ul><li>Item one<li>Item two</ul>
<section id="comments"><p>A reader, long, long, long comment.</p></section></article><aside>Aside</aside></div>
<form><p>Name</p></form><footer>&copy; Foot, er</footer>"""


def test_article():
    assert extract(PAGE) == "Title & more\nFirst, of two lines.\nSecond <p> one, with a link.\nItem one\nItem two"


def test_without_article_element():
    prose = "Some words, and more words, that make up a paragraph of fair length for the page. " * 3
    page = f"<body><div><a href=1>One</a> <a href=2>Two</a></div><div class=post><p>{prose}</p><p>Short.</p></div><div class=sidebar><p>{prose}</p></div>"
    assert extract(page) == prose.strip() + "\nShort."


def test_plain_divs_lose_only_links():
    prose = "Some words, and more words, that make up a paragraph of fair length for the page. " * 3
    links = "<a href=1>One</a> | <a href=2>Two</a>"
    page = (f"<body>{links}<h1>Title</h1><div><h2>Part</h2><div><p>{prose}</p><p>{prose}</p><p>{prose}</p></div><div>Short section.</div>"
            f"<ul><li>Item</ul><blockquote>Quote</blockquote><ul><li><a href=3>Three</a></ul></div>See <a href=4>this</a> for the whole story.</body>")
    assert extract(page).split("\n") == ["Title", "Part", *[prose.strip()] * 3, "Short section.", "Item", "Quote", "See this for the whole story."]


def test_odd_pages(spark):
    assert [extract(p) for p in (None, "", "<", "plain  text", "<div><p>a</div><p>b</p>", "<script>x", "a < b")] == ["", "", "<", "plain text", "a\nb", "", "a < b"]
    assert extract("<div>" * 5000 + "deep") == "deep"
    pages = spark.createDataFrame([(1, "<p>x", "old", 2), (2, None, None, None)], "page_id long, html string, text string, _text int")
    assert [tuple(r) for r in page_texts(pages).orderBy("page_id").collect()] == [(1, 2, "x"), (2, None, "")]


def test_layouts_keep_title_and_text(spark):
    prose = "Some words, and more words, that make up a paragraph of fair length for the page. " * 3
    text = prose.strip()
    assert extract(f'<div class="layout has-sidebar"><article><h1>T</h1><p>{prose}</article></div>') == f"T\n{text}"
    assert extract(f'<div id="page" class="content no-sidebar"><p>{prose}</div><div class="sidebar">Links</div>') == text
    assert extract(f'<article><header class="entry-header"><h1>T</h1></header><p>{prose}</article>') == f"T\n{text}"
    assert extract(f"<main><h1>T</h1><article><p>{prose}</article><article><p>{prose}</article></main>") == f"T\n{text}\n{text}"
    assert page_texts(spark.createDataFrame([], "page_id long, html string")).count() == 0


def test_unclosed_tags_take_linear_time():
    for piece in ("<x ", "<a href=\"", "<", "</p ", "<!-- "):
        started = time.monotonic()
        extract(piece * (1_000_000 // len(piece)))
        assert time.monotonic() - started < 20, piece
