"""Tests for main text extraction across page layouts. All pages are synthetic."""

import html
import re
from collections import Counter

import pytest

from barlake.llm.html_extraction import main_text, page_main_text
from tests.llm.corpora import generate_text, read_rows

BLOCKS = [
    "A title",
    generate_text(1, 60),
    "Short.",
    "Also short.",
    generate_text(2, 90),
    "The end.",
]
BODY = f"<h1>{BLOCKS[0]}</h1>" + "".join(f"<p>{block}</p>" for block in BLOCKS[1:])
LINK_LIST_HTML = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{generate_text(n, 6)}</a>' for n in range(8))
    + "</ul>"
)
OTHER = generate_text(3, 25)

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{LINK_LIST_HTML}</nav><main><article>{BODY}</article>"
    f'<section id="comments"><article><p>{generate_text(4, 400)}</article></section></main>'
    f"<aside>{generate_text(5, 300)}</aside><form><label>{OTHER}</label></form><footer>{OTHER}</footer>",
    "named": f'<div class="cookieNotice">{OTHER}</div><div id="site-header">{OTHER}</div>'
    f'<div class="post has-sidebar">{BODY}</div><div class="sidebar"><p>{generate_text(5, 300)}</div>',
    "anonymous": f"<div><div>{LINK_LIST_HTML}</div><div>{OTHER}</div><div>{BODY}</div><div><div><p>Ann<p>"
    f"{OTHER}</div><div><p>Bo<p>{OTHER}</div></div><div>{OTHER}</div></div>",
    "long anonymous comments": f"<div><div>{BODY}</div><div>{f'<p>{OTHER}' * 8}</div></div>",
    "title in a box of its own": f"<div>{LINK_LIST_HTML}<h1>{BLOCKS[0]}</h1></div>"
    f"<div>{BODY.partition('</h1>')[2]}</div><div>{OTHER}</div>",
    "table": f"<table><tr><td>{LINK_LIST_HTML}<td>{BODY}<td>{OTHER}<tr><td>{OTHER}</table>",
    "line breaks": f"<div>{OTHER}</div><div>{'<br><br>'.join(BLOCKS)}</div><div>{OTHER}</div>",
    "divs": f"<div>{LINK_LIST_HTML}</div><div>{''.join(f'<div>{block}</div>' for block in BLOCKS)}</div>",
    "wrapped in a form": f"<form><div>{LINK_LIST_HTML}</div><div>{BODY}</div></form>",
    "interrupted": "<article>"
    + BODY.replace(
        "<p>", f'<div class="ad-slot">{OTHER}</div><aside>x</aside>{LINK_LIST_HTML}<p>'
    )
    + "</article>",
    "interrupted and anonymous": "<div>"
    + BODY.replace(
        "<p>",
        f'<div class="ad-slot"><p>{OTHER}</div><script>x</script>{LINK_LIST_HTML}<p>',
    )
    + f"</div><div>{OTHER}</div>",
    "hidden": f'<div>{BODY}<p hidden>x</p><p style="display: none">x</p><!-- <p>x</p> --></div>',
    "unclosed": "<BODY><DIV class=ad>x</DIV><Article>"
    + BODY.replace("</p>", "<b><span>"),
}


@pytest.mark.parametrize("layout", LAYOUTS)
@pytest.mark.parametrize("between_tags", ["", "\n  "])
def test_extracts_full_article_without_boilerplate(layout, between_tags):
    head = (
        '<head><title>x</title><style>p{}</style><script>a="</p><p>b"</script></head>'
    )
    page = f"<!DOCTYPE html><html>{head}{LAYOUTS[layout]}".replace(
        "><", f">{between_tags}<"
    )
    assert main_text(page) == "\n".join(BLOCKS)


def test_handles_entities_whitespace_and_inline_markup():
    page = '<p title="a>b"> A&amp;lt;&#233;&nbsp;<i>b</i>c\n\t<a href=x>link</a> 1 < 2 </p><p>D'
    assert main_text(page) == "A&lt;é bc link 1 < 2\nD"


def test_prefers_article_element_even_if_short_or_empty():
    assert (
        main_text(f"<div>{OTHER}</div><article><p>Hi.</article><div>{OTHER}</div>")
        == "Hi."
    )
    assert main_text(f'<div class="ad">{OTHER}</div><article><h1></h1></article>') == ""


@pytest.mark.parametrize(
    "broken", ["<", "<a ", '<a b="', "<!--", "<div>", "</p>", "<b>", "<script/>"]
)
def test_parses_malformed_markup_in_linear_time(broken):
    assert main_text(f"<p>Text &#{'9' * 5000};</p>" + broken * 50_000).startswith(
        "Text �"
    )


def test_query_returns_article_text_for_each_page(spark, corpus, market_dir):
    def extract_article(page):
        inner_html = "".join(
            re.findall("<article>(.*)</article>", page or "", re.DOTALL)
        )
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", inner_html)
        )
        return "\n".join(filter(None, blocks))

    rows = read_rows(market_dir, "pages")
    rows += [rows[0], (None, None, None), (-1, "", "")]
    rows.append((-2, "", f"<article>{BODY * 999}</article>"))

    result = page_main_text(spark, corpus(pages=rows)).collect()

    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in rows
    ]
    assert Counter(map(tuple, result)) == Counter(expected)


def test_empty_input_returns_no_rows(spark, corpus):
    assert page_main_text(spark, corpus()).collect() == []
