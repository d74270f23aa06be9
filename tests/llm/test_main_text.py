"""Main text extraction tests. All pages and reader comments are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from procure_spark.llm import jobs
from procure_spark.llm.main_text import extract_main_text, main_text
from tests.llm.samples import run_on_sample, sample_rows, table
from tests.support import assert_same_rows

ENGLISH_PARAGRAPH = " ".join(
    ["The river rose in the night, and by morning it was over the top of a wall."] * 3
)
GERMAN_PARAGRAPH = " ".join(
    ["Das Wasser stand in der Stadt, und die Leute sind mit dem Boot gefahren."] * 3
)
READER_COMMENT = " ".join(
    ["I was there at the time and I do not think that it was as bad as that."] * 3
)
KEYWORDS = (
    "cheap boats pumps sandbags waders insurance quotes rubber boots dehumidifiers mops"
)
MENU_HTML = '<ul><li><a href="/">Home</a><li><a href="/news">All of the news</a></ul>'
ARTICLE_HTML = f"<h1>Flood</h1><p>{ENGLISH_PARAGRAPH}</p><p>Short line.</p><p>{GERMAN_PARAGRAPH}</p><p>The end.</p>"
EXPECTED_TEXT = f"Flood\n{ENGLISH_PARAGRAPH}\nShort line.\n{GERMAN_PARAGRAPH}\nThe end."


@pytest.mark.parametrize(
    "page",
    [
        f"<div>Site</div>{MENU_HTML}<div>{ARTICLE_HTML}</div><div>{KEYWORDS}</div><div>Top</div>{MENU_HTML}",
        f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<tr><td>&copy; Site</table>",
        f"<header><h1>Site</h1></header><main>{ARTICLE_HTML}<aside>{READER_COMMENT}</aside></main><p>{READER_COMMENT}",
        f'<div class="cookie-notice">{READER_COMMENT}</div><div id="content">{ARTICLE_HTML}</div><p>{READER_COMMENT}',
        f'<article>{ARTICLE_HTML}<div id="comments"><article>{READER_COMMENT * 9}</article></div></article>',
        f"<article>{ARTICLE_HTML}</article><div><article><p>{READER_COMMENT}</article></div>",
        f'<body class="sidebar"><form>{MENU_HTML}<div class="page-sidebar-wrap">{ARTICLE_HTML}</div></form>',
        f'<div>{ARTICLE_HTML}</div><div class="readerComments"><p>{READER_COMMENT}</div><form><p>{READER_COMMENT}</form>',
        f'<article>{ARTICLE_HTML}<p hidden>{READER_COMMENT}<p><a href="/x">Read more of this</a></article>',
        f'<script>a = "<p>{READER_COMMENT}</p>"</script><style>p {{}}</style><!-- <p>{READER_COMMENT} -->{ARTICLE_HTML}',
        "<article>"
        + ARTICLE_HTML.replace(
            "<p>Short", f'<div class="ad">{READER_COMMENT}</div><p>Short'
        ),
        "<article><header>"
        + ARTICLE_HTML.replace("</h1>", "</h1><p>By a writer</p></header>"),
        f'<article>{ARTICLE_HTML}<a href="/cut off',
        f"<div><p>{READER_COMMENT}</div><div>{ARTICLE_HTML}<div><b>Ann</b><p>{READER_COMMENT}</div></div><p>{READER_COMMENT}",
        f"<p>Site</p>{MENU_HTML}{ARTICLE_HTML}<p>{KEYWORDS}</p><p>Top</p>",
    ],
)
def test_extracts_same_article_from_different_layouts(page):
    assert main_text(page) == EXPECTED_TEXT


def test_short_blocks_are_classified_by_neighbouring_blocks():
    blocks = [
        KEYWORDS,
        "Lost",
        KEYWORDS,
        ENGLISH_PARAGRAPH,
        "Kept",
        GERMAN_PARAGRAPH,
        "Lost too",
        KEYWORDS,
    ]
    page = "".join(f"<div>{block}</div>" for block in blocks)
    assert main_text(page) == f"{ENGLISH_PARAGRAPH}\nKept\n{GERMAN_PARAGRAPH}"


def test_handles_html_entities_whitespace_and_inline_markup():
    page = "<article><p> a&amp;lt;\n\t<b>b</b>c&nbsp;&#x1F600; <br>d<br> <br>e<li>f &eacute;"
    assert main_text(page) == "a&lt; bc 😀 d\ne\nf é"


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.sampled_from(
            "< > </ <! <![ ]]> <!-- <? & &# ; x \x00 <p> </p> <a> <li> </div> <div> <h1> <br>"
            " <article> <main> <form> <header> <script> <svg> &#55296;".split()
            + ["&#" + "9" * 5_000]
        )
    )
)
def test_malformed_markup_does_not_raise(fragments):
    main_text("".join(fragments)).encode()


def test_extracts_full_article_from_sample_pages(spark):
    expected = []
    for page in sample_rows("pages"):
        article = re.search("(?s)<article>(.*)</article>", page["html"])[1]
        blocks = [
            re.sub("<[^>]*>", "", block) for block in re.split("</?(?:p|h1)>", article)
        ]
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(run_on_sample(spark, jobs.html_extraction), expected)


def test_edge_case_rows(spark):
    schema = "page_id bigint, url string, html string"
    cases = [
        (None, ""),
        ("", ""),
        (MENU_HTML, ""),
        ("<main>😀", "😀"),
        ("<main>😀", "😀"),
    ]
    cases += [
        (
            f"<div><b><p>{ENGLISH_PARAGRAPH}" * 20_000,
            "\n".join([ENGLISH_PARAGRAPH] * 20_000),
        )
    ]
    pages_df = table(spark, [(None, None, page) for page, _ in cases], schema)
    assert extract_main_text(pages_df).collect() == [
        (None, None, t, len(t)) for _, t in cases
    ]
    assert extract_main_text(table(spark, [], schema)).collect() == []
