"""Tests for density-based article extraction on synthetic pages with and without semantic markup."""

from __future__ import annotations

import html
import math
import re
import time

import pytest
from hypothesis import given
from hypothesis import strategies as st

from seriate.llm import extract_main_text, jobs
from seriate.llm.html_tree import parse_html
from seriate.llm.main_text import composite_density, main_text
from tests.llm.corpora import generate_prose, with_conflicting_columns
from tests.support.compare import assert_same_rows, collect_rows, read_parquet_rows


def line(seed: int, n_words: int) -> str:
    return generate_prose(seed, n_words).replace("\n", " ")


def make_links_html(count: int) -> str:
    return "".join(f'<li><a href="/{i}">{line(i, 2)}</a>' for i in range(count))


BLOCKS = ["Headline", line(1, 90), "Short.", line(2, 60), line(3, 120)]
PARAGRAPHS = "".join(f"<p>{block}</p>" for block in BLOCKS[1:])
ARTICLE = f"<h1>Headline</h1>{PARAGRAPHS}"
REPLIES = "".join(
    f'<div><a href="/u">Reader</a><p>{line(i, 25)}</p></div>' for i in range(10, 14)
)

LAYOUTS = {
    "semantic tags": f"""<header><h1>Site</h1></header><nav><ul>{make_links_html(9)}</ul></nav>
        <main><article><header><h1>Headline</h1></header>{PARAGRAPHS}<footer>Tags</footer></article>
        <section id="comments">{REPLIES * 9}</section></main><aside><p>{line(5, 200)}</p></aside>
        <form><label>Mail</label><input></form><footer>Imprint</footer>""",
    "class names": f"""<div class="site-header">Site</div>
        <div class="cookieNotice">{line(6, 90)}</div><div class="sidebar-layout">
        <div class="post has-comments">{ARTICLE}<div class="ad">{line(7, 30)}</div></div>
        <div class="sidebar">{line(8, 150)}</div></div><div hidden>{line(9, 400)}</div>""",
    "no names at all": f"""<div><ul>{make_links_html(12)}</ul></div><div>{line(6, 14)}</div>
        <div><div><h1>Headline</h1><div>{PARAGRAPHS}<ul>{make_links_html(4)}</ul></div></div>
        <div>{REPLIES}</div><div><h3>More</h3><ul>{make_links_html(8)}</ul></div></div>
        <div>{line(7, 8)} <a href="/i">Imprint</a></div>""",
    "a table": f"""<table><tr><td><ul>{make_links_html(15)}</ul><td>{"<br><br>".join(BLOCKS)}
        <tr><td><a href="/">Home</a><td>{line(7, 6)}</table>""",
    "two parts": f"""<ul>{make_links_html(20)}</ul>
        <div><div><div><h1>Headline</h1><p>{BLOCKS[1]}<p>Short.</div></div>
        <ul>{make_links_html(5)}</ul><div><div><p>{BLOCKS[3]}<p>{BLOCKS[4]}</div></div></div>""",
    "sections": f"""<ul>{make_links_html(20)}</ul><div><h1>Headline</h1>
        {"".join(f"<div><p>{block}</p></div>" for block in BLOCKS[1:])}</div>""",
    "replies and a menu inside": f"""<ul>{make_links_html(9)}</ul><div>{ARTICLE}<div>{REPLIES * 3}</div>
        <div><h3>More</h3><p>{line(5, 12)}</p><ul>{make_links_html(6)}</ul></div></div>""",
    "a form around all": f"<form><ul>{make_links_html(9)}</ul><div>{ARTICLE}</div></form>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_without_boilerplate(layout):
    head = "<head><title>Title</title><style>p{}</style><script>x='</p><p>'</script></head>"
    page = f"<!DOCTYPE html><html>{head}<body>{LAYOUTS[layout]}</body></html>"
    assert main_text(page).split("\n") == BLOCKS


LONG = [line(i, 60) for i in range(20, 30)]
SHORT = [line(i, 60) for i in range(30, 33)]
LEAD = line(40, 70)
PAGE_PARTS = {
    "h1": ("<h1>Headline</h1>", ["Headline"]),
    "h2": ("<h2>Next</h2>", ["Next"]),
    "lead": (f"<div class=lead>{LEAD}</div>", [LEAD]),
    "long": ("".join(f"<p>{block}</p>" for block in LONG), LONG),
    "short": ("".join(f"<p>{block}</p>" for block in SHORT), SHORT),
}


def render_layout(layout: str) -> tuple[str, list[str]]:
    """Fill a layout template from PAGE_PARTS and return the HTML and its expected text blocks."""
    page = layout.format_map({name: markup for name, (markup, _) in PAGE_PARTS.items()})
    return page, [
        block
        for name in re.findall(r"{(\w+)}", layout)
        for block in PAGE_PARTS[name][1]
    ]


@pytest.mark.parametrize(
    "layout",
    [
        "<main>{h1}<section id=a>{long}</section><section id=b>{short}</section></main>",
        "<main><section id=a>{h1}{long}</section><section id=b>{h2}{short}</section></main>",
        "<div>{h1}{lead}<div class=body>{long}</div></div>",
        "<div>{lead}<div><div class=body>{long}</div></div></div>",
        "<div><div id=a>{h1}<div>{long}</div></div><div id=b>{h2}<div>{short}</div></div></div>",
        "{h1}{lead}<section id=a>{long}</section><section id=b>{h2}{short}</section>",
        "<div id=a>{h1}{long}</div><div id=b>{short}</div>",
    ],
)
def test_keeps_short_sections_adjacent_to_long_section(layout):
    article, blocks = render_layout(layout)
    page = f"<ul>{make_links_html(20)}</ul>{article}<div>{REPLIES}</div><aside><p>{line(5, 90)}</p></aside>"
    assert main_text(page).split("\n") == blocks


@pytest.mark.parametrize(
    "rest", ["", f"<div><p>{line(5, 90)}</p></div><ul>{make_links_html(20)}</ul>"]
)
def test_excludes_text_outside_article_container(rest):
    article, blocks = render_layout(
        "<main>{h1}<div id=a>{long}</div><div id=b>{short}</div></main>"
    )
    assert main_text(article + rest).split("\n") == blocks


@pytest.mark.parametrize(
    "page, text",
    [
        ("plain  text", "plain text"),
        ("<p>a &amp;lt; b&nbsp;&#x1F600;&#233;\n\t c</p>", "a &lt; b 😀é c"),
        ("<p>in<b>line</b> <a href=x>link</a> stays<P>next", "inline link stays\nnext"),
        ("<p title='a>b'>1 < 2<!-- <p>no --></div></p></p>", "1 < 2"),
        ("<p>cut off<script>var a", "cut off"),
        (f"<p>&#{'9' * 5_000}; &#0000000065;", "� A"),
        ("<nav>menu</nav><footer>end</footer>", ""),
    ],
)
def test_extracts_text_from_small_and_malformed_pages(page, text):
    assert main_text(page) == text


def test_composite_density_matches_formula():
    body, div, *_ = parse_html('<div><p>twelve chars</p><a href="x">four</a></div>rest')
    log_base = math.log(16 / 12 * 4 + 4 / 20 * 16 + math.e)
    assert composite_density(div, body) == pytest.approx(
        16 / 2 * math.log(16 / 4 * 2, log_base)
    )


@given(
    st.lists(
        st.sampled_from(
            [*"<>/=\"' &;!-", "p", "<a href>", "<p>", "</a>", "<![", "<h1>"]
        )
    )
)
def test_normalizes_whitespace_for_arbitrary_markup(fragments):
    assert all(
        block == " ".join(block.split())
        for block in main_text("".join(fragments)).split("\n")
    )


@pytest.mark.parametrize(
    "piece", ["<div>word ", "<a ", "<!--", '<p a="', "</b>", "<title>"]
)
def test_pathological_pages_take_linear_time(piece):
    start_time = time.process_time()
    main_text(piece * 50_000)
    assert time.process_time() - start_time < 10


def test_handles_null_empty_and_duplicate_rows(spark):
    rows = [
        (1, None, "old"),
        (None, "", None),
        (2, "<p>kept", "old"),
        (2, "<p>kept", "old"),
    ]
    pages = with_conflicting_columns(
        spark.createDataFrame(rows, "id int, html string, text string")
    )
    expected = [
        row | {"text": "kept" if row["html"] else ""} for row in collect_rows(pages)
    ]
    assert_same_rows(extract_main_text(pages), expected)
    assert not collect_rows(extract_main_text(pages.limit(0)))


def test_extracts_sample_articles_without_semantic_markup(sample_dir):
    pages = [page["html"] for page in read_parquet_rows(sample_dir, "pages")]
    stripped_pages = [
        re.sub(r"<(/?)(nav|article|footer|div)[^>]*>", r"<\1div>", page)
        for page in pages
    ]
    assert sum(
        main_text(a) == main_text(b) for a, b in zip(pages, stripped_pages)
    ) > 0.97 * len(pages)


def test_job_extracts_sample_articles(spark, sample_dir):
    expected = []
    for page in read_parquet_rows(sample_dir, "pages"):
        article = re.search("<article>(.*)</article>", page.pop("html"), re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append(page | {"text": text, "n_chars": len(text)})
    assert_same_rows(jobs.page_texts(spark, sample_dir), expected)
