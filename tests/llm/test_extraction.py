import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from daybook.llm.extraction import (
    cluster_threshold,
    extract_text,
    extract_main_text,
    smooth,
)
from daybook.llm.queries import run_html_extraction
from tests.llm.corpora import sort_rows, generate_prose, load_sample_rows

# The pages in this module are synthetic.
BLOCKS = [
    "A title",
    generate_prose(1, 70),
    "Yes.",
    "A heading",
    generate_prose(2, 50),
    "One",
    "Two",
    "The end.",
]
ARTICLE_TEMPLATE = (
    "<h1>{}</h1><p>{}<p>{}</p><h2>{}</h2><p>{}</p><ul><li>{}<li>{}</ul><p>{}</p>"
)
ARTICLE_HTML = ARTICLE_TEMPLATE.format(*BLOCKS)
ARTICLE_WITH_HEADER = "<header>" + ARTICLE_HTML.replace("</h1>", "</h1></header>")
LINKS = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">Section {n}</a></li>' for n in range(8))
    + "</ul>"
)
COMMENT = f"<div><b>someone</b><p>{generate_prose(3, 200)}</p></div>"
REPLY = f"<div><b>someone else</b><p>{generate_prose(7, 60)}</p></div>"

LAYOUTS = {
    "semantic": f"<header>Site</header><nav>{LINKS}</nav><main><article>{ARTICLE_HTML}</article>"
    f"<section id=comments><article>{COMMENT}</article></section></main>"
    f"<aside>{generate_prose(4, 90)}</aside>",
    "named": f"<body class=has-sidebar><div class=cookieNotice>{generate_prose(5, 40)}</div>"
    f"<div class='post tag-social'>{ARTICLE_HTML}<div class='ad-slot'>Buy now</div></div>"
    f"<div class=comments>{COMMENT}</div>",
    "nameless": f"<div><div>{LINKS}</div><div><i>Hot</i> <b>deal</b></div><div>{ARTICLE_HTML}</div>"
    f"<div>{LINKS}<span>All rights reserved</span></div></div>",
    "discussed": f"<div>{LINKS}<div>{ARTICLE_HTML}</div><div>{REPLY * 9}</div></div>",
    "table": f"<table><tr><td>{LINKS}<td>{ARTICLE_HTML}<td><b>Weather</b><tr><td>Imprint</table>",
    "flat": f"<body>{LINKS}{ARTICLE_HTML}{LINKS}<form><p>{generate_prose(6, 30)}<input></form></body>",
    "in a form": f"<form id=page><nav>{LINKS}</nav><div>{ARTICLE_HTML}</div><footer>Legal</footer></form>",
    "misnamed": f"<header><h1>Site</h1></header><div class=content-sidebar><div>{ARTICLE_HTML}</div>"
    f"<div class=sidebar>{generate_prose(4, 300)}</div><div id=comments>{COMMENT}</div></div>",
    "header in main": f"<header>Site</header><main>{ARTICLE_WITH_HEADER}</main>",
    "header in a post": f"<header><h1>Site</h1></header><div class=post>{ARTICLE_WITH_HEADER}</div>",
    "nested comments": f"<article>{ARTICLE_HTML}<section><article>{COMMENT}</article></section></article>",
    "nested story": f"<article>{ARTICLE_HTML.replace('</h1>', '</h1><article>')}</article></article>",
    "long comment": f"<article>{ARTICLE_HTML}</article><article>{COMMENT}</article>",
    "inline advert": f"<article>{ARTICLE_HTML}<span class=ad>Buy <b>now</b></span></article>",
    "notices": f"<article><div role=alert>{generate_prose(5, 40)}</div>{ARTICLE_HTML}"
    "<p aria-hidden=true>Loading</p></article>",
    "bare": ARTICLE_HTML,
}
TAGS = re.findall("<[^>]*>", "".join(LAYOUTS.values()))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_main_content_from_every_layout(layout):
    assert extract_main_text(LAYOUTS[layout]).split("\n\n") == BLOCKS


def test_strips_markup_decodes_entities_and_collapses_whitespace():
    page = (
        "<title>No</title><style>p{}</style><script>'</p>'</script>"
        "<p> a &amp;\n b&#233;<b>c</b><br>"
        "<a href=x>d</a><!-- no --><span hidden>no</span> &lt;e&gt; </p><![odd[ no ]]>"
    )
    assert extract_main_text(page) == "a & béc d <e>"


def test_boilerplate_with_a_headline_is_not_main_content():
    assert (
        extract_main_text(f"<header><h1>Site</h1><p>{generate_prose(1, 200)}</header>")
        == ""
    )
    assert (
        extract_main_text("<form><h1>Sign in</h1><p>Your name, please.<input></form>")
        == ""
    )
    promo_html = f"<div class=promo><h1>Offer</h1>{generate_prose(1, 500)}</div>"
    assert extract_main_text(promo_html + ARTICLE_HTML) == extract_main_text(
        ARTICLE_HTML
    )


def test_block_in_ignored_element_is_dropped_without_splitting_paragraph():
    assert (
        extract_main_text("<p>one <button><div>Press</div></button> two</p>")
        == "one two"
    )


def test_boilerplate_class_on_part_of_a_line_preserves_text():
    assert (
        extract_main_text("<pre>x = 1 <span class=comment># one</span></pre>")
        == "x = 1 # one"
    )


def test_smoothing_raises_short_line_between_long_lines_above_threshold():
    ratios = np.array([0, 0, 0, 1, 0, 0, 0, 6, 1, 6], float)
    smoothed = smooth(ratios, 1.0)
    assert ratios[8] < cluster_threshold(ratios)
    assert smoothed[3] < cluster_threshold(smoothed) < smoothed[8]


@settings(deadline=None)
@given(st.lists(st.sampled_from([*TAGS, *"<>&!x "])))
def test_malformed_html_does_not_raise(parts):
    text = extract_main_text("".join(parts))
    assert text == text.strip()


def test_handles_edge_case_rows(spark):
    nested_html = "<div>" * 5000 + "deep"
    long_html = "<p>word</p>" * 20_000
    text_by_page = {
        None: "",
        "": "",
        LINKS: "",
        "plain": "plain",
        nested_html: "deep",
        "<p>😀": "😀",
    }
    text_by_page[long_html] = "\n\n".join(["word"] * 20_000)
    rows = [(None, page, "extra", "extra") for page in text_by_page] * 2
    pages = spark.createDataFrame(
        rows, "page_id long, html string, text string, row string"
    )
    expected = [
        (None, page, "extra", text, len(text)) for page, text in text_by_page.items()
    ] * 2
    assert sort_rows(extract_text(pages).collect()) == sort_rows(expected)
    assert extract_text(pages.limit(0)).collect() == []


def test_query_returns_article_text(spark, samples):
    def extract_article(page):
        blocks = re.split(
            r"</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    pages = load_sample_rows("pages", "page_id", "url", "html")
    expected = [
        (i, url, extract_article(page), len(extract_article(page)))
        for i, url, page in pages
    ]
    assert sort_rows(run_html_extraction(spark, samples).collect()) == sort_rows(
        expected
    )
