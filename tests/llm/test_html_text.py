"""Main text of made-up pages with what usually stands around an article."""

from __future__ import annotations

import time

from reelrank.llm import html_text

AROUND = (
    "<head><title>T</title><style>p{}</style></head><body><header><h1>Site</h1></header><nav><ul><li>Menu</ul></nav>"
    '<div class="cookie-notice">We use cookies</div><div class="ad">Buy</div><aside>Side</aside>{article}'
    '<form>Name <input></form><section id="comments"><p>First!</p></section><footer>&copy; us</footer></body>'
)
LONG = "Words of an article that goes on for a while. " * 5


def page(article: str) -> str:
    return AROUND.replace("{article}", article)


def texts(spark, pages):
    table = spark.createDataFrame([(i, u, h, "x") for i, (u, h) in enumerate(pages)], "page_id long, url string, html string, host string")
    rows = sorted(html_text.extract_text(table).collect(), key=lambda r: r.page_id)
    assert all(r.n_chars == len(r.text) for r in rows)
    return [r.text for r in rows]


def test_article_without_its_surroundings(spark):
    article = '<article><h1>A &amp; B</h1><p><b>One\n  two<br><p>three&nbsp;four<script>var t="</p>";</script></p><!-- x --></article>'
    assert texts(spark, [("http://a.org/1", page(article))]) == ["A & B\n\nOne two\n\nthree four"]


def test_pages_of_a_host_agree(spark):
    usual = f'<div class="post post-1"><h2>Title</h2><p>{LONG}</p></div>'
    short = '<div class="post post-22"><p>Short.</p></div><div class="more"><p>' + "Teasers of other pages. " * 20 + "</p></div>"
    found = texts(spark, [("http://a.org/1", page(usual)), ("http://a.org/2", page(usual)), ("http://a.org/3", page(usual)), ("http://a.org/4", page(short))])
    assert found[0] == "Title\n\n" + LONG.strip()
    assert found[3] == "Short."


def test_title_beside_the_body_container(spark):
    """Also where most pages of the host have no title, and where no container holds both."""
    body = f'<div class="body"><p>{LONG * 3}</p></div>'
    titled = f'<div class="post"><h1>Title</h1><p>Lead</p>{body}</div>'
    found = texts(spark, [
        ("http://a.org/1", page(titled)), ("http://b.org/1", page(titled)),
        *[(f"http://b.org/{i}", page(f'<div class="post">{body}</div>')) for i in (2, 3, 4)], (None, "<h1>Title</h1><p>Lead</p>" + body),
        ("http://c.org/1", page("<h1>Title</h1><p>Lead</p>" + body)), *[(f"http://c.org/{i}", page(body)) for i in (2, 3)],
    ])
    whole = "Title\n\nLead\n\n" + (LONG * 3).strip()
    assert [found[i] for i in (0, 1, 5, 6)] == [whole] * 4


def test_names_inside_an_article(spark):
    """Names that headings or subjects gave stay; those of comments, adverts and links to other pages go."""
    kept = (
        '<h2 id="related-work">A</h2><h2 id="search">B</h2><section id="social-impact"><p>C</section><p class="notice-period">D</p>'
        '<section id="search"><h3>E</h3></section><div class="has-sidebar">F</div>'
    )
    gone = (
        '<div class="related-posts">x</div><div class="ad ad-1">x</div><section id="comments"><p>x</section><div class="share-buttons">x</div>'
        '<article class="comment">x</article><div role="navigation">x</div>'
    )
    found = texts(spark, [(None, page(f"<article>{kept}{gone}</article>")), (None, page(f'<div class="post">{kept.replace("section", "div")}</div>'))])
    assert found[0] == "A\n\nB\n\nC\n\nD\n\nE\n\nF"
    assert found[1].startswith("A\n\nB\n\n")


def test_title_beside_an_article(spark):
    article = f"<article><p>{LONG * 3}</p></article>"
    titled = [
        f"<main>Skip<h1>Title</h1><p>Lead.</p>{article}</main>", f"<main><div><h1>Title</h1></div><p>Lead.</p>{article}</main>",
        f"<h1>Title</h1><p>Lead.</p>{article}", f"<h1>Title</h1><p>Lead.</p><main>{article}</main>",
    ]
    own = page(f"<h1>Name of the site</h1><article><h1>Title</h1><p>{LONG * 3}</p></article>")
    found = texts(spark, [*[(None, page(t)) for t in titled], (None, own)])
    assert found == ["Title\n\nLead.\n\n" + (LONG * 3).strip()] * 4 + ["Title\n\n" + (LONG * 3).strip()]


def test_time_grows_with_the_length_of_a_page():
    """Half a megabyte of tags that never end; comparing each with all open ones would take minutes."""
    for piece in ("<font>x ", "<div>x ", "<div class=a><p>x<b>", "<li><table>x"):
        started = time.process_time()
        read = html_text.read_page(piece * (500_000 // len(piece)))
        assert len(html_text._text_of(read, read.find(html_text.article_path(read)[0]))) == len(read.blocks) > 0
        assert time.process_time() - started < 15


def test_odd_pages(spark):
    found = texts(spark, [
        (None, None), ("http://a.org", ""), ("http://a.org", "just text &lt;b&gt;"), (None, "<p>a<p>b</div></p>c"),
        ("http://b.org", "<article><p>cut off <b"), ("http://b.org", "<div>" * 3000 + "deep"),
    ])
    assert found == ["", "", "just text <b>", "a\n\nb\n\nc", "cut off", "deep"]
