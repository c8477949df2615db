"""Tests for main text extraction across page layouts. Pages and reader comments are synthetic."""

import html
import random
import re

import pytest

from tallyhouse.llm.extraction import extract_main_text, main_text
from tallyhouse.llm.tables import PAGES
from tests.llm.corpus import collect_and_check_columns, with_conflicting_columns
from tests.support import make_dataframe, to_records

SENTENCE = (
    "The ferry, which was late again, left the harbour at dusk and did not come back."
)
BLOCKS = [
    "Ferry news",
    SENTENCE * 3,
    "Why",
    "Fog",
    "Tides",
    "It happens.",
    SENTENCE * 2,
    "End.",
]
HEADLINE = f"<h1>{BLOCKS[0]}</h1>"
BODY = "<p>{}<h2>{}</h2><ul><li>{}<li>{}</ul><blockquote><p>{}</blockquote><p>{}</p><p>{}".format(
    *BLOCKS[1:]
)
LINK_LIST_HTML = (
    "<ul>" + '<li><a href="/x">Another story about boats</a></li>' * 12 + "</ul>"
)
COMMENT_HTML = f"<div><b>Sam</b><p>I was there, and I must say: {SENTENCE}</p></div>"

LAYOUTS = {
    "semantic": f"""<header><h1>Gazette</h1></header><nav>{LINK_LIST_HTML}</nav><main><article>
        <header>{HEADLINE}</header><div>{BODY}</div><aside>Buy now, pay later.</aside>
        <footer>Filed under boats.</footer></article>
        <section id="comments">{COMMENT_HTML * 30}</section></main><footer>{SENTENCE}</footer>""",
    "named": f"""<div class="page has-sidebar"><div id="topNav">{LINK_LIST_HTML}</div>
        <div class="cookie-notice">{SENTENCE}</div><div class="post">{HEADLINE}
        <div class="text">{BODY}<div class="ad-slot">Cheap, good, fast!</div></div></div>
        <form><p>Your address, please:<input></form></div>""",
    "anonymous": f"""<div class="a">{LINK_LIST_HTML}</div><div class="b">{HEADLINE}{BODY}<div>{LINK_LIST_HTML}</div>
        </div><div class="c">{COMMENT_HTML * 3}</div><div class="d">{SENTENCE}</div>""",
    "bare": f"""<div><p>We use biscuits, as all do.</p></div><div>{LINK_LIST_HTML}</div>
        <div>{HEADLINE}{BODY}</div><div>{COMMENT_HTML * 12}</div><div><p>{SENTENCE}</p></div>""",
    "title apart": f"""<div>{LINK_LIST_HTML}</div><div><div class="t">{HEADLINE}</div>
        <div class="u">{BODY}</div></div><div class="v">Made by us, 2020.</div>""",
    "in parts": f"""<div>{HEADLINE}<div class="x">{BODY.removesuffix("<p>End.")}</div>
        <div class="y"><p>End.</div></div><div>Made by us, 2020.</div>""",
    "crowded main": f"""<main><article>{HEADLINE}{BODY}</article><div>{COMMENT_HTML * 40}</div></main>
        <div><article><h2>Next</h2><p>{SENTENCE}</article></div>""",
    "table": f"""<table><tr><td class=l>{LINK_LIST_HTML}<td class=m>{HEADLINE}{BODY}
        <tr><td class=f>Made by us, 2020.</table>""",
    "one form": f"<form><nav>{LINK_LIST_HTML}</nav><div>{HEADLINE}{BODY}</div></form>",
    "two titles": f"""<header><h1>Gazette</h1></header><div class="layout-sidebar">
        <div class="post">{HEADLINE}{BODY}</div><div class="sidebar">{LINK_LIST_HTML}</div></div>""",
    "qualified classes": f"""<div class="page has-sidebar"><div class="post tag-social">
        <h2>{BLOCKS[0]}</h2>{BODY}</div><div class="sidebar">{SENTENCE * 9}</div></div>""",
    "inner articles": f"""<article>{HEADLINE}{BODY}
        <section>{f"<article>{COMMENT_HTML}</article>" * 8}</section></article>""",
    "wrapped article": f"<article>{HEADLINE}<article>{BODY}</article></article>",
    "discussion": f'<article>{HEADLINE}{BODY}<div id="discussion">{COMMENT_HTML * 8}</div></article>',
    "inline adverts": f"""<article>{HEADLINE}{BODY}<span hidden>no</span></p>
        <ins class="advert">Buy it.</ins> <span class="ad">Cheap, <span>good</span>, fast!</span>
        </article>""",
    "long thread": f"""<div class="content-sidebar-wrap"><div>{HEADLINE}{BODY}</div></div>
        <div id="comments">{COMMENT_HTML * 40}</div>""",
    "entry header": f"""<div><header class="entry-header">{HEADLINE}</header>
        <div class="entry-content">{BODY}</div></div><footer>Us</footer>""",
    "header in main": f"<header>Gazette</header><main><header>{HEADLINE}</header>{BODY}</main>",
    "custom tags": f"""<site-nav>Home, news, sport.</site-nav><div>{HEADLINE}<ad-slot/>{BODY}
        <cookie-banner>{SENTENCE}</cookie-banner></div>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert main_text(LAYOUTS[layout]).split("\n") == BLOCKS


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p> a\n\t<b>b</b>c<br>d &amp;&#233;&#x41;&nbsp;&lt;i&gt; </p><p>e",
            "a bc d &éA <i>\ne",
        ),
        (
            '<title>t</title><script>x="</p><p>no"</script><STYLE>p{}</Style><p>yes',
            "yes",
        ),
        ('<p title="a > b">1 < 2<!-- <p>no --> <span', "1 < 2"),
        (
            "</div></p><p>stray<p hidden>no<p style='display: none'>no<p>cut <",
            "stray\ncut",
        ),
        ("<p>kept<script>never closed <p>no", "kept"),
        (
            "<p>See <a href=x>the long list of ferries</a>.<p>And more words follow here.",
            None,
        ),
        ("plain text", "plain text"),
        ("<nav>Home</nav><footer>Us</footer>", ""),
        (
            '<div id="masthead"><h1>Gazette</h1>Daily.</div><footer>Made by us.</footer>',
            "",
        ),
        (
            '<p>Do <em class="notice">not</em> <img hidden>swim<i hidden>no<p>b',
            "Do not swim\nb",
        ),
        ("<p>&#" + "9" * 5000 + ";", "�"),
    ],
    ids=range(11),
)
def test_parses_markup_like_a_browser(page, text):
    text_with_link = "See the long list of ferries.\nAnd more words follow here."
    assert main_text(page) == (text_with_link if text is None else text)


def test_handles_deeply_nested_long_and_malformed_pages():
    assert main_text("<div>" * 20_000 + "deep" + "</p>" * 20_000) == "deep"
    assert main_text(f"<p>{SENTENCE}" * 20_000) == "\n".join([SENTENCE] * 20_000)
    rng = random.Random(1)
    fragments = re.findall(r"<[^>]{0,9}|[^<]{1,9}", "".join(LAYOUTS.values()))
    fragments += ["<svg>", '="', "<!--"]
    for _ in range(300):
        assert "\n\n" not in main_text("".join(rng.choices(fragments, k=80)))


def test_sample_page_text_matches_article_element(spark, sample_dir):
    for row in to_records(extract_main_text(PAGES.read(spark, sample_dir))):
        article = row["html"].partition("<article>")[2].partition("</article>")[0]
        blocks = (re.sub("<[^>]*>", "", block) for block in re.split("<p>", article))
        expected = (" ".join(html.unescape(block).split()) for block in blocks)
        assert row["text"] == "\n".join(filter(None, expected))


def test_handles_null_empty_and_duplicate_pages(spark):
    pages = make_dataframe(spark, [(None,), ("",), ("<p>a",), ("<p>a",)], "html string")
    rows = collect_and_check_columns(
        extract_main_text(with_conflicting_columns(pages, "text"))
    )
    assert sorted(row["text"] for row in rows) == ["", "", "a", "a"]
