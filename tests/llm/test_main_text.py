"""Tests for article extraction. The pages and their user comments are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hangarcast.llm.main_text import article_of, extract_main_text
from hangarcast.llm.queries import page_texts
from tests.compare import assert_rows
from tests.llm.builders import make_documents, prose, values, with_conflicting_columns

LINES = [prose(seed, 40).replace(". ", ", ") for seed in range(4)]
PARAGRAPHS = [f"<p>{line}</p>" for line in LINES]
BODY = "".join(PARAGRAPHS)
ARTICLE = "\n".join(["Title", *LINES])
NOISE = f"<p>{prose('noise', 25)}</p>"
LINKS = (
    "<ul>"
    + "<li><a href='/more'>Another story, and a long one, that you may like</a>" * 12
    + "</ul>"
)
USER_COMMENTS = [
    f"<p>{prose(f'remark {i}', 60).replace('. ', ', ')}</p>" for i in range(12)
]
COMMENT_THREAD = "".join(
    f"<div class=u><div>reader{i}, 3 May</div>{comment}</div>"
    for i, comment in enumerate(USER_COMMENTS)
)
FRAGMENTS = "<p> </p> <div> </div> <li> <td> <b> </b> <nav> <form> <h1> <![x <!-- < & &#0; x é Comments Anzeige"

LAYOUTS = {
    "semantic tags": f"<header><h1>Site</h1></header><nav>{LINKS}</nav><main><article><h1>Title</h1>{BODY}</article>"
    f"<aside>{NOISE * 30}</aside></main><footer>{NOISE}</footer>",
    "telling classes": f"<div id=cookieNotice>{NOISE}</div><div class=post><h1>Title</h1>{BODY}</div>"
    f"<div class='user_comments'>{NOISE * 30}</div><div class=sidebar2>{NOISE}</div>",
    "no hints": f"<div class=a>{LINKS}</div><div class=b><div class=c><h1>Title</h1>{BODY}</div>"
    f"<div class=d>{NOISE}{LINKS}</div></div><div class=e>{NOISE}</div>",
    "clutter within": f"<article><header><h1>Title</h1></header>{PARAGRAPHS[0]}<div class='ad-slot'>{NOISE}</div>"
    f"{PARAGRAPHS[1]}<form>{NOISE}</form><script>var t='</p>'</script><!-- no -->{PARAGRAPHS[2]}<div>{LINKS}</div>"
    f"<p hidden>no</p><div style='display: none'>no</div>{PARAGRAPHS[3]}"
    f"<section id=comments>{NOISE}</section></article>",
    "sections": f"<article><h1>Title</h1>{''.join(f'<section><div>{p}</div></section>' for p in PARAGRAPHS)}</article>",
    "wrapped in clutter": f"<form><div class='with-sidebar'><div><h1>Title</h1>{BODY}</div>"
    f"<div class=sidebar>{NOISE}</div></div></form>",
    "table and breaks": f"<table><tr><td>{LINKS}<td><h1>Title</h1>{'<br><br>'.join(LINES)}<tr><td>All rights</table>",
    "divisions as paragraphs": f"<div>{LINKS}</div><div><h1>Title</h1><div>{'</div><div>'.join(LINES)}</div></div>",
    "classes that tell a state": f"<div class='page has-sidebar'><div class='post category-social tag-search "
    f"comments-open'><h2>Title</h2>{BODY}</div></div><div id=comments>{NOISE * 30}</div>",
    "a form around everything": f"<form><nav>{LINKS}</nav><div><h2>Title</h2>{BODY}</div><footer>{NOISE}</footer>",
    "a wrapper beside long comments": f"<div class=sidebar-layout><div><h1>Title</h1>{BODY}</div></div>"
    f"<div class=comments>{NOISE * 30}</div>",
    "a thread without hints": f"<div class=a><h1>Title</h1>{BODY}</div><div class=b><h3>Voices</h3>{COMMENT_THREAD}</div>",
    "a thread within": f"<div class=a><h1>Title</h1>{BODY}{COMMENT_THREAD}</div>",
    "a thread of articles": f"<div><h1>Title</h1>{BODY}</div><div>{COMMENT_THREAD.replace('div', 'article')}</div>",
    "headed comments": f"<div><h1>Title</h1>{BODY}</div><div><h3>12 Comments</h3>{''.join(USER_COMMENTS)}</div>",
    "headed parts within": f"<article><h1>Title</h1><div><p>Advertisement</p>{NOISE}</div>{BODY}"
    f"<section><h2>Kommentare (1)</h2>{NOISE}</section><div aria-hidden=true>{NOISE}</div></article>",
    "a headline above the text": f"<div class=a><div class=b><h1>Title</h1></div><div class=c>"
    f"<div class=d>{BODY}</div><div class=e>{LINKS}</div></div></div>",
    "a header in a division": f"<header><h1>Site</h1></header><div class=post><header class=entry-header>"
    f"<h1>Title</h1></header><div class=entry-content>{BODY}</div></div>",
    "a teaser beside": f"<div><h1>Title</h1>{BODY}</div><div><article><h3><a href=/x>Next</a></h3>{NOISE}</article>",
    "unclosed tags": f"<div class=ad>Buy</div><ARTICLE><H1>Title</H1><p><b>{'<br><p>'.join(LINES)}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert (
        article_of(
            f"<html><head><title>No</title><style>p{{}}</style></head><body>{LAYOUTS[layout]}"
        )
        == ARTICLE
    )


def test_keeps_content_siblings_of_top_scoring_container():
    page = (
        f"<div><h1>Title</h1><div class=a>{BODY * 3}</div><div class=b>Buy now</div><div class=a>{PARAGRAPHS[0]}</div>"
        f"{PARAGRAPHS[1]}<p><a href=/>Back to the top.</a></p><div class=c>{BODY}</div></div>"
    )
    assert article_of(page) == "\n".join(["Title", *LINES * 3, *LINES[:2], *LINES])


def test_keeps_short_blocks_lists_and_links_and_decodes_html_entities():
    page = """<article><h2> A&nbsp;&amp;amp;\n\t&#66; &lt;i&gt; </h2><p>Ok.<p>un<em>believ</em>able <a href=/x>link</a>
    <ul><li>one<li>two</ul><p><a href=/y>Only a link</a></p><pre>a\n  b</pre><p>Ok.<button>Share</button></article>"""
    assert (
        article_of(page)
        == "A &amp; B <i>\nOk.\nunbelievable link\none\ntwo\nOnly a link\na b\nOk."
    )


def test_repeated_article_sections_are_not_treated_as_comment_thread():
    steps = "".join(
        f"<section><h2>Step {i}</h2>{paragraph}</section>"
        for i, paragraph in enumerate(PARAGRAPHS)
    )
    rows = "".join(f"<tr><td>Step {i}<td>{line}" for i, line in enumerate(LINES))
    cards = "".join(
        f"<div class=u><div>Step {i}</div>{paragraph}</div>"
        for i, paragraph in enumerate(PARAGRAPHS)
    )
    expected = [text for i, line in enumerate(LINES) for text in (f"Step {i}", line)]
    for markup in (steps, f"<table>{rows}</table>"):
        assert article_of(
            f"<article><h1>Title</h1>{BODY}{markup}</article>"
        ) == "\n".join([ARTICLE, *expected])
    assert article_of(f"<article><h1>Title</h1>{cards}</article>") == "\n".join(
        ["Title", *expected]
    )
    assert article_of(f"<div><h1>Title</h1>{BODY}{cards}{BODY}</div>") == "\n".join(
        [ARTICLE, *expected, *LINES]
    )


def test_boilerplate_only_page_returns_empty_text():
    page = f"<header><h1>Site</h1></header><form>{NOISE * 9}</form><div id=comments>{COMMENT_THREAD}</div><footer>Us</footer>"
    assert article_of(page) == ""


def test_selects_first_container_when_scores_tie():
    assert (
        article_of(
            "<div class=a><p>First text</p></div><div class=b><p>Other text</p></div>"
        )
        == "First text"
    )


@given(st.lists(st.sampled_from(FRAGMENTS.split())))
@settings(database=None, deadline=None, max_examples=500)
def test_malformed_html_yields_trimmed_non_empty_lines(fragments):
    text = article_of("".join(fragments))
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


def test_handles_null_empty_duplicate_deeply_nested_and_long_pages(spark):
    nested_page = "<div>" * 20_000 + BODY
    long_page = f"<article>{BODY * 3000}</article>"
    pages = [
        None,
        "",
        "<nav>Menu</nav>",
        "bare text",
        "bare text",
        nested_page,
        long_page,
    ]
    expected = [
        "",
        "",
        "",
        "bare text",
        "bare text",
        "\n".join(LINES),
        "\n".join(LINES * 3000),
    ]
    assert (
        values(
            with_conflicting_columns(
                make_documents(spark, pages).toDF("doc_id", "html"), "text n_chars"
            ),
            extract_main_text(),
        )
        == expected
    )
    assert values(make_documents(spark, []), extract_main_text("text")) == []


def test_extracts_article_blocks_from_sample_pages(spark, corpus):
    def extract_expected_text(page: str) -> str:
        blocks = re.split(
            "</?(?:h1|p|b|br)>",
            page.partition("<article>")[2].partition("</article>")[0],
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    expected = [
        (*row[:2], text := extract_expected_text(row.html), len(text))
        for row in corpus.table("pages").collect()
    ]
    assert_rows(page_texts(spark, corpus.folder), expected)
