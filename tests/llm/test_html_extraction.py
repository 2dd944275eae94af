"""Tests for main text extraction from HTML. All pages and hosts are synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from forecourt.llm import html_extraction
from forecourt.llm.html_extraction import extract_main_text, select_content_paths
from forecourt.llm.html_page import Page
from tests.helpers import to_multiset, collect_rows

ARTICLE_HTML = "<h1>Big &amp; small</h1><p>First\n  <b>bold</b>ly &#233;<p>See <a href=x>this</a> one.</p>"
ARTICLE_TEXT = "Big & small\nFirst boldly é\nSee this one."
BOILERPLATE_TEXT = "Words that are not the article. " * 20
NAV_LINKS_HTML = "<ul><li><a href=/>Home</a><li><a href=/a>About us</a></ul>"

LAYOUTS = {
    "semantic": f"<title>t</title><header>{BOILERPLATE_TEXT}</header><nav>{NAV_LINKS_HTML}</nav><article>{ARTICLE_HTML}"
    f"</article><aside>{BOILERPLATE_TEXT}</aside><footer>{BOILERPLATE_TEXT}",
    "classes": f'<div class="cookieNotice">{BOILERPLATE_TEXT}</div><div class="wrap has-sidebar"><div id=post>'
    f'{ARTICLE_HTML}</div><div id="sidebar">{BOILERPLATE_TEXT}</div></div><div class="site-footer">{BOILERPLATE_TEXT}</div>',
    "furniture inside": f'<article><div class="ad">{BOILERPLATE_TEXT}</div>{ARTICLE_HTML}<div>{NAV_LINKS_HTML}</div><form>'
    f'{BOILERPLATE_TEXT}</form><section id="comments"><article>{BOILERPLATE_TEXT}</article></section></article>',
    "scripts": f'<script>a="</p><p>x"</script><style>p{{}}</style><!-- <p>c --><![if x]>{ARTICLE_HTML}'
    f'<p hidden>{BOILERPLATE_TEXT}<p style="display: none">{BOILERPLATE_TEXT}',
    "table": f"<table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}<td>Short note</table>",
    "wrapped in a form": f"<form><nav>{NAV_LINKS_HTML}</nav><div>{ARTICLE_HTML}</div></form>",
    "no names": f"<div>{NAV_LINKS_HTML}</div><div>A notice.</div><div>{ARTICLE_HTML}</div><div><p>Side note</div>",
    "teasers": f"<article>{ARTICLE_HTML}</article><article><h2>Next</h2><p>Read on.</article>",
    "divs as paragraphs": "<p>Hi<div><div>Big &amp; small</div><div>First boldly é</div>"
    "<div>See this one.</div></div>",
    "misleading names": f'<div class="content-sidebar-wrap"><article class="comments-open">{ARTICLE_HTML}'
    f'</article><div class="sidebar">{BOILERPLATE_TEXT}</div></div><p>Small print',
    "names run together": f'<div>{ARTICLE_HTML}<p class="commentlist">{BOILERPLATE_TEXT}<p id="adbox">{BOILERPLATE_TEXT}</div>',
    "numbered columns": f'<div class="col-8">{ARTICLE_HTML}</div><div class="col-4"><p>Side note</div>',
    "nested articles": f"<article>{ARTICLE_HTML}<section><h2>Responses</h2><article>{BOILERPLATE_TEXT}</section>",
    "links inside": f"<main><p><a href=/>Home</a> &gt; <a href=/n>News</a>{ARTICLE_HTML}{NAV_LINKS_HTML}</main>",
    "bare": NAV_LINKS_HTML + ARTICLE_HTML,
    "header of the article": "<article><header><h1>Big &amp; small</h1>by someone</header>"
    "<section>First boldly é</section><section>See this one.</section></article>",
    "headline apart": "<div><h1>Big &amp; small</h1><div>First boldly é<br>See this one.",
}


def extract_page_text(html):
    return Page(html).text_under([])[0]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert extract_page_text(LAYOUTS[layout]) == ARTICLE_TEXT


def test_keeps_short_repeated_and_linked_article_blocks():
    html = "<article><p>A.<p>A.<p><a href=x>Source</a><ul><li>one<li>two</ul></article>"
    assert extract_page_text(html) == "A.\nA.\nSource\none\ntwo"


def test_empty_article_does_not_fall_back_to_other_text():
    assert (
        Page(f"<div>{BOILERPLATE_TEXT}</div><article></article>").text_under(
            ["/article"]
        )[0]
        == ""
    )


def test_long_and_deeply_nested_pages_are_not_truncated():
    assert (
        extract_page_text("<article>" + "<p><b>line<br>" * 20_000).split("\n")
        == ["line"] * 20_000
    )
    assert extract_page_text("<div>" * 5_000 + "deep<script>x</script>") == "deep"


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            "< > </ <! <![ -- & &# p div td a li nav x = ' /".split() + [" "]
        )
    )
)
def test_malformed_html_does_not_raise(fragments):
    assert isinstance(extract_page_text("".join(fragments)), str)


def make_blog_page(page_id, post_text, comments_text):
    return f'<div class="a{page_id} k"><p>{post_text}</div><div class="zz"><p>{comments_text}</div>'


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 0])
@pytest.mark.usefixtures("like_a_cluster")
def test_host_content_path_overrides_page_heuristic(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(html_extraction, "MAX_BROADCAST_BYTES", broadcast_bytes)
    misleading_html = make_blog_page(99, "Brief.", BOILERPLATE_TEXT)
    long_text = BOILERPLATE_TEXT.strip()
    cases = [
        *(
            (
                f"https://blog.example/{n}",
                make_blog_page(n, BOILERPLATE_TEXT, "Nice!"),
                long_text,
            )
            for n in range(6)
        ),
        ("HTTP://user@Blog.Example:80/?a", misleading_html, "Brief."),
        (
            "HTTP://user@Blog.Example:80/?a",
            "<main>Another layout</main>",
            "Another layout",
        ),
        ("https://other.example/", misleading_html, long_text),
        *[(None, ARTICLE_HTML, ARTICLE_TEXT)] * 2,
        ("https://blog.example/", None, ""),
        ("", f"<nav>{NAV_LINKS_HTML}</nav>", ""),
    ]
    pages_df = spark.createDataFrame(
        cases, "url string, html string, main string"
    ).coalesce(2)
    content_paths_df = select_content_paths(pages_df)
    assert collect_rows(content_paths_df) == [("blog.example", ["/div.a*.k"])]

    result_df = extract_main_text(
        pages_df.selectExpr("*", "1 AS text", "2 AS host"), content_paths_df
    )
    assert result_df.columns == ["url", "html", "main", "host", "text", "path"]
    assert to_multiset(result_df.select("url", "html", "text")) == to_multiset(cases)
