"""Tests for main text extraction on synthetic site templates, with and without semantic markup."""

from html import escape

import pytest

from cardvigil.functions.columns import create_literal_df
from cardvigil.llm.html_blocks import parse_page
from cardvigil.llm.main_text import extract_main_text
from cardvigil.llm.page_pruning import extract_article_text
from tests.llm.corpus import generate_prose, untouched, with_conflicting_columns
from tests.support.results import collect_rows

MENU = "<ul><li><a href='/'>Home</a><li><a href='/news'>All the news</a></ul>"
NOTICE = generate_prose(-1, 120)
DATA_TABLE_HTML = "<table><tr><th>Year<th>Count<tr><td>2020<td>yes</table><ul><li>The same on every page</ul>"

# These have no semantic markup, so boilerplate can only be detected by comparing pages of the same site.
NON_SEMANTIC_LAYOUTS = {
    "boxes": f"<div class=a1>{MENU}</div><div class=b>{NOTICE}</div><div class=c><h1>{{title}}</h1>{{body}}</div>"
    "<div class=d><p>All rights reserved</div>",
    "bare": f"<div>{NOTICE}</div><div><h1>{{title}}</h1>{{body}}</div><div>Imprint</div>",
    "grid": f"<table><tr><td>{MENU}<td><h1>{{title}}</h1>{{body}}<td>{NOTICE}<tr><td>Imprint</table>",
    "inset": f"<div id=post-{{number}}><h1>{{title}}</h1><div class=x>{NOTICE}</div>{{body}}</div>",
}
# These contain boilerplate that varies between pages, just like the article text.
VARYING_LAYOUTS = {
    "semantic": f"<header><h1>Site</h1><nav>{MENU}</nav></header><main><article><header><h1>{{title}}</h1></header>"
    "<div class='adSlot'>{other}</div>{body}<footer>{other}</footer></article>"
    "<section id=comments><article><p>{other}</p></article></section></main><aside>{other}</aside>",
    "wrapped": "<form><div class='page has-sidebar'><div class=top><h1><a href=#>{title}</a></h1></div>"
    "<div class=story>{body}</div><div class=more><a href=/>{other}</a></div>"
    "<div class=z><div class=y><p>{other}</div></div></div></form>",
}


def site(host, template, num_pages):
    for page_index in range(num_pages):
        lines = [
            f"Title {page_index} <of> {host}",
            *generate_prose(page_index, 60 + 30 * page_index).split("\n"),
            "Thanks for reading.",
        ]
        body = "".join(f"<p>{escape(line)}</p>" for line in lines[1:])
        html = template.format(
            title=escape(lines[0]),
            body=body,
            number=page_index,
            other=generate_prose(900 + page_index, 20),
        )
        yield f"https://user@{host.upper() if page_index % 2 else host}.example:80/{page_index}", html, "\n".join(
            lines
        )


def get_extracted_and_expected(spark, pages, **options):
    pages_df = with_conflicting_columns(
        create_literal_df(spark, pages, "url string, html string, expected string")
    )
    rows = collect_rows(extract_main_text(pages_df, **options))
    assert len(rows) == len(pages) and all(map(untouched, rows))
    return [(row["url"], row["text"]) for row in rows], [
        (row["url"], row["expected"]) for row in rows
    ]


@pytest.mark.parametrize("max_broadcast_nodes", [1000, 0])
def test_entropy_removes_boilerplate_without_markup_hints(
    strained, max_broadcast_nodes
):
    pages = [
        page
        for host, template in NON_SEMANTIC_LAYOUTS.items()
        for page in site(host, template, 30 if host == "boxes" else 3)
    ]
    actual, expected = get_extracted_and_expected(
        strained, pages, trust_markup=False, max_broadcast_nodes=max_broadcast_nodes
    )
    assert actual == expected


def test_handles_varying_boilerplate_small_sites_duplicates_and_edge_cases(spark):
    pages = [
        page
        for host, html in VARYING_LAYOUTS.items()
        for size in (1, 6)
        for page in site(f"{host}{size}", html, size)
    ]
    teaser_template = "<div class=post><div class=post-header><h1>{title}</h1></div>{body}</div><article>{other}</article>"
    pages += site("teased", teaser_template, 4)
    pages += list(site("mirror", VARYING_LAYOUTS["semantic"], 1)) * 3
    data_table_pages = site(
        "data",
        f"<div>{NOTICE}</div><div><h1>{{title}}</h1>{{body}}{DATA_TABLE_HTML}</div>",
        4,
    )
    pages += [
        (url, html, f"{text}\nYear\nCount\n2020\nyes\nThe same on every page")
        for url, html, text in data_table_pages
    ]
    pages += [
        (None, "<p>No address", "No address"),
        ("nonsense", "Plain", "Plain"),
        (None, None, ""),
        ("", "", ""),
    ]
    pages += [
        (
            "//semantic6.example",
            f"<nav>{MENU}</nav><main><article></article></main><footer>End</footer>",
            "",
        )
    ]
    pages += [("//long.example", "<p>line</p>" * 50_000, "\n".join(["line"] * 50_000))]
    actual, expected = get_extracted_and_expected(spark, pages)
    assert actual == expected


@pytest.mark.parametrize(
    "html, text",
    [
        (
            "<p> a &amp;\n b&nbsp;&#x263A; &lt;p&gt; </p><p> </p><P>c<br>d",
            "a & b ☺ <p>\nc\nd",
        ),
        (
            "<p>un<b>bro</i>ken <a href='x>y' title=\"<p>\">link</a> 1 < 2",
            "unbroken link 1 < 2",
        ),
        (
            "<!DOCTYPE html><title>t</title><script>x='</p><p>'</script><style>p{}</style>a<!-- <p>b -->c",
            "ac",
        ),
        (
            "<p>a<span hidden>x<span>y</span>z</span>b<button>Go</button><svg/>c<div style='display: none'>d",
            "abc",
        ),
        ("</div></p>a<script>never closed <p>b", "a"),
        ("a<p class='never closed", "a"),
        pytest.param("<div>" * 20_000 + "deep", "deep", id="deep"),
        pytest.param("<a " * 50_000, "", id="unfinished"),
    ],
)
def test_handles_malformed_html(html, text):
    assert extract_article_text(parse_page(html, "host"), {}, 0.4, True) == text
