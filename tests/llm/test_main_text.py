"""Tests for main text extraction. All HTML pages are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from filmmart.llm import queries
from filmmart.llm.main_text import extract_main_text, extract_page_text
from filmmart.sources.tables import from_records
from tests.llm.corpus import with_conflicting_columns
from tests.support import read_parquet_rows, collect_tuples

FIRST_PARAGRAPH = "The river rose in the night, and by morning the lower town, mill included, stood in water."
SECOND_PARAGRAPH = "Boats were fetched, loaded and rowed from door to door until nobody was left behind."
ARTICLE_HTML = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
COMMENTS_HTML = (
    "<p>Well, well, well, I said so, didn't I, years ago, and at great length, too.</p>"
    * 9
)
LINKS_HTML = (
    "<ul>"
    + '<li><a href="/more">Another story, with a long title, to click</a>' * 9
    + "</ul>"
)


@pytest.mark.parametrize(
    "page",
    [
        f"<header><h1>Site</h1></header><nav>{LINKS_HTML}</nav><article>{ARTICLE_HTML}</article>"
        "<footer>Printed by us.</footer>",
        f"<p>Welcome</p><article>{ARTICLE_HTML}</article><div>{COMMENTS_HTML[:240]}</div><h3>More</h3>",
        f"<div>{LINKS_HTML}</div><div><div>{ARTICLE_HTML}</div></div><div>Printed by us.</div>",
        f'<div class="post">{ARTICLE_HTML}<div id="userComments"><article>{COMMENTS_HTML}</article></div></div>',
        f'<main><p>{FIRST_PARAGRAPH}<div class="ad-slot">Buy, buy</div><aside>{COMMENTS_HTML}</aside><p>{SECOND_PARAGRAPH}</main>',
        f"<article>{ARTICLE_HTML}<form>{COMMENTS_HTML}<button>Send</button></form>{LINKS_HTML}</article>",
        f'<body class="sidebar"><form><div class="has-sidebar"><main>{ARTICLE_HTML}</main></div></form>',
        f'<div class="part"><p>{FIRST_PARAGRAPH}</p></div><hr><div class="part"><p>{SECOND_PARAGRAPH}</p></div>',
        f"<article><section><p>{FIRST_PARAGRAPH}</p></section><section><div>{SECOND_PARAGRAPH}</div></section></article>",
        f"<table><tr><td>{LINKS_HTML}<td>{FIRST_PARAGRAPH}<br> <br>{SECOND_PARAGRAPH}<tr><td>Imprint</table>",
        f'<div role="dialog">{COMMENTS_HTML}</div><div>{ARTICLE_HTML}<p hidden>x<p style="display: none">x</div>',
        f'<title>No</title><SCRIPT>"</p><p>no"</SCRIPT ><style>p{{}}</style><!-- <p>no -->{ARTICLE_HTML}',
        f'<article><p title="a > b"><b>{FIRST_PARAGRAPH}<br><p><i>{SECOND_PARAGRAPH[:9]}</b>{SECOND_PARAGRAPH[9:]}</span></article><p',
        f"<article>{ARTICLE_HTML}<section><h3>9 comments</h3>{COMMENTS_HTML}</section></article>",
        f"<div>{ARTICLE_HTML}</div><div><h2>Leave a Reply</h2>{COMMENTS_HTML}</div>",
        f"<article>{ARTICLE_HTML}<section><article>{COMMENTS_HTML}</article></section></article>",
        f"<article><div><article>{ARTICLE_HTML}</article></div></article>",
        f'<div class="content-sidebar-wrap"><article>{ARTICLE_HTML}</article><aside>{COMMENTS_HTML}</aside>',
        f'<form><div class="menu">{LINKS_HTML}</div><div class="post">{ARTICLE_HTML}</div></form>',
        f'<article class="post comments-open">{ARTICLE_HTML}</article>',
        f"<nav>{LINKS_HTML}<article>{ARTICLE_HTML}</article>",
        f'<div>{ARTICLE_HTML}</div><div class="sidebar-wrap"><article>{COMMENTS_HTML}</article></div>',
        f'<main>{ARTICLE_HTML}<section id="related-posts"><h2>Related posts</h2>{COMMENTS_HTML}</section></main>',
    ],
)
def test_extracts_article_from_various_layouts(page):
    assert extract_page_text(page) == f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"


def test_preserves_article_content():
    page = """<article><header><h1>Tom &amp; Ann</h1><p>Posted today</p></header>
        <p>1 < 2 &lt;b&gt; &#233;&#xE9;&nbsp;&amp;lt;<br>next\n\t line</p><p></p><p>Ok</p><p>Ok</p>
        <p><a href="/source">A paragraph that is one link</a></p><ul><li>a<li>b</ul>
        <blockquote>Quoted</blockquote>loose <em>te</em>xt</article>"""
    assert extract_page_text(page).split("\n") == [
        "Tom & Ann",
        "1 < 2 <b> éé &lt; next line",
        "Ok",
        "Ok",
        "A paragraph that is one link",
        "a",
        "b",
        "Quoted",
        "loose text",
    ]


def test_preserves_content_with_boilerplate_like_class_or_id():
    page = f"""<article><p>See <a class="related-link" href="/map">the map</a> first.</p>
        <h2 id="related-work">Related work</h2><p><a class="share" href="/share">Share</a></p>
        <section id="binary-search"><h2>Binary search</h2><p>{FIRST_PARAGRAPH}</p></section>
        <pre><code>x = 1 <span class="token comment"># one</span></code></pre></article>"""
    expected = [
        "See the map first.",
        "Related work",
        "Binary search",
        FIRST_PARAGRAPH,
        "x = 1 # one",
    ]
    assert extract_page_text(page).split("\n") == expected


def test_boilerplate_only_page_returns_empty_text():
    assert (
        extract_page_text(
            f'<div id="comments"><article>{COMMENTS_HTML}</article></div>'
        )
        == ""
    )
    assert (
        extract_page_text(
            f'<div class="sidebar"><div class="text">{COMMENTS_HTML}</div></div>'
        )
        == ""
    )
    assert (
        extract_page_text(
            f'{LINKS_HTML}<div class="ad">{FIRST_PARAGRAPH}</div><article><h1></h1></article>'
        )
        == ""
    )


def test_handles_deeply_nested_and_long_pages():
    assert (
        extract_page_text("<div><span>" * 20_000 + FIRST_PARAGRAPH + "</b>" * 20_000)
        == FIRST_PARAGRAPH
    )
    assert (
        extract_page_text('<form><div class="post">' * 10_000 + FIRST_PARAGRAPH)
        == FIRST_PARAGRAPH
    )
    assert extract_page_text(ARTICLE_HTML * 10_000).count("\n") == 19_999
    assert extract_page_text("<p>&#" + "9" * 5000 + ";<a " * 20_000) == "�"


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            "< > </ <p> </p> <li> <td> <a> </a> <div> </div> <!-- = ' x".split()
        )
    )
)
def test_handles_malformed_markup(fragments):
    text = extract_page_text("".join(fragments))
    assert text == text.strip() and "\n\n" not in text


def test_handles_nulls_duplicates_and_empty_input(spark):
    rows = [
        (1, "a", None),
        (2, None, ""),
        (None, "b", FIRST_PARAGRAPH),
        (3, "c", ARTICLE_HTML),
        (3, "c", ARTICLE_HTML),
    ]
    pages_df = with_conflicting_columns(
        from_records(spark, rows, "page_id long, url string, html string")
    )
    expected_texts = [
        "",
        "",
        FIRST_PARAGRAPH,
        f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}",
        f"{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}",
    ]
    assert collect_tuples(extract_main_text(pages_df)) == [
        (*row[:2], text) for row, text in zip(rows, expected_texts)
    ]
    assert extract_main_text(pages_df.limit(0)).count() == 0


def test_query_extracts_article_text_from_sample_pages(spark, sample_dir):
    expected = []
    for page in read_parquet_rows(sample_dir, "pages"):
        blocks = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1].split(
            "<p>"
        )
        lines = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        text = "\n".join(filter(None, lines))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert sorted(collect_tuples(queries.page_texts(spark, sample_dir))) == sorted(
        expected
    )
