"""Tests for main text extraction and site template removal. All pages defined here are synthetic."""

import html
import re

import pytest

from reelwise.llm import queries
from reelwise.llm.corpus import read_table
from reelwise.llm.page_outline import Outline
from reelwise.llm.site_templates import extract_main_text, learn_templates
from tests.llm.support import (
    assert_clashing_columns_preserved,
    collect_by_id,
    with_clashing_columns,
)
from tests.support import make_df

PAGES_SCHEMA = "page_id bigint, url string, html string"


def make_pages(spark, *sites):
    return make_df(
        spark,
        PAGES_SCHEMA,
        [
            (page_id, *page)
            for page_id, page in enumerate(page for site in sites for page in site)
        ],
    )


def make_page_without_template_hints(content, page_number=0):
    """Build a page whose template cannot be identified from tag names or CSS classes."""
    template = f'<div data-n="{page_number}"><div>Our motto</div><div>Open <b>daily</b></div></div>'
    return f"{template}<div>{content} <b>daily</b></div>"


def collect_texts(df):
    return [row.text for row in df.orderBy("page_id").collect()]


@pytest.mark.parametrize(
    ("source", "expected"),
    [
        ("<P>a<b>b</b>\n c&nbsp;&amp;lt; &#233;<BR>d<p>1 < 2", "ab c &lt; é d 1 < 2"),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- <p>c --><p title="a>b">kept',
            "kept",
        ),
        (
            "<header>h</header><nav>n</nav><p>kept</p><aside>s</aside><form>f</form><footer>f</footer>",
            "kept",
        ),
        (
            '<p>out<article><header><h1>T</h1></header>a<span class="ad">x</span> b<div id="comments"><p>c',
            "T a b",
        ),
        (
            "<aside><article>teaser</article></aside><div class='x sidebar'><main>kept</main>side</div>",
            "kept",
        ),
        (
            "<form><article>kept<form><label>name</label></form></article></form>",
            "kept",
        ),
        (
            "<ul><li><a>Home</a> | <a>News</a><li>see <a>this</a><li class=ad>buy<li>end</ul>",
            "see this end",
        ),
        (
            "<body class=has-sidebar><p hidden>no<p class=download>yes</div></span> too",
            "yes too",
        ),
        ("<p>cut <a href='x", "cut"),
        ("&#" + "9" * 5_000 + ";a", "�a"),
        ("<div>" * 30_000 + "deep" + "</i>" * 30_000, "deep"),
    ],
    ids=lambda value: value[:20],
)
def test_outline_identifies_content_from_markup(source, expected):
    outline = Outline(source)
    assert (
        " ".join(outline.blocks[index] for index in outline.declared_content())
        == expected
    )


def test_removes_only_blocks_shared_by_nearly_all_articles(spark):
    site = [
        ("//a.example", f"<article><p>{n}<p>{'Catchphrase' * (n < 7)}<p>Subscribe!")
        for n in range(10)
    ]
    new_pages = make_pages(
        spark, [("//a.example", "<article><p>New<p>Catchphrase<p>Subscribe!")]
    )
    assert collect_texts(
        extract_main_text(new_pages, learn_templates(make_pages(spark, site)))
    ) == ["New Catchphrase"]


def test_handles_nulls_duplicates_very_long_pages_and_clashing_columns(spark):
    long_html = "".join(f"<p>{i}" for i in range(50_000))
    rows = [
        (None, None, None),
        (1, "", ""),
        (2, None, "<p>x"),
        (2, None, "<p>x"),
        (3, "::", long_html),
    ]
    result = extract_main_text(
        with_clashing_columns(make_df(spark, PAGES_SCHEMA, rows)).selectExpr(
            "*", "0 AS text"
        )
    )
    assert collect_texts(result) == [
        "",
        "",
        "x",
        "x",
        " ".join(map(str, range(50_000))),
    ]
    assert_clashing_columns_preserved(result.collect())
    assert extract_main_text(make_df(spark, PAGES_SCHEMA, [])).isEmpty()


def test_query_extracts_article_text_from_sample_pages(spark, medium_sample):
    rows = collect_by_id(queries.page_texts(spark, medium_sample), "page_id")
    for page in read_table(spark, medium_sample, "pages").collect():
        article = re.sub(
            "<[^>]*>",
            " ",
            re.search("<article>(.*)</article>", page.html, re.DOTALL)[1],
        )
        expected_text = " ".join(html.unescape(article).split())
        assert (rows[page.page_id].text, rows[page.page_id].n_chars) == (
            expected_text,
            len(expected_text),
        )
    assert any(row.n_template_blocks for row in rows.values())
