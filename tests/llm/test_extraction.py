"""Tests for main text extraction on layouts not seen in training. All pages are synthetic."""

import html
import random
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.support import make_documents
from tests.support import collect_sorted_rows
from tillwise.llm import jobs
from tillwise.llm.dom import Forest, Page
from tillwise.llm.extraction import (
    decode_tree,
    extract_main_text,
    fit_extractor,
    main_texts,
    fit_on_pages,
)
from tillwise.llm.layouts import generate_training_pages

FIRST_PARAGRAPH = (
    "The river rose overnight, and the ferry stayed in port. " * 5
).strip()
SECOND_PARAGRAPH = ("Repairs start soon. " * 9).strip()
MENU = "<ul>" + '<li><a href="/">Section</a>' * 6 + "</ul>"
COMMENT_PARAGRAPH = "<p>I have taken this ferry for years and I must say that it was never once on time.</p>"
COMMENT = f"<article>{COMMENT_PARAGRAPH * 2}</article>"
HEAD = '<title>Site</title><script>a="</p>"</script><!-- note -->'
ARTICLE_HTML = f"<h1>Flood</h1><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}"
LAYOUTS = {
    "semantic": f"<header><h1>Site</h1>{MENU}</header><main><article>{ARTICLE_HTML}</article></main><aside>{COMMENT_PARAGRAPH}</aside>",
    "named": f'<div id="topNav">{MENU}</div><div class="post-body">{ARTICLE_HTML}</div><div class="my_footer">{COMMENT_PARAGRAPH}</div>',
    "unnamed": f"<div><div>{MENU}</div><div>{ARTICLE_HTML}</div><div>{MENU}</div></div><div>© Site</div>",
    "table": f"<table><tr><td>{MENU}<td>{ARTICLE_HTML}<tr><td><a href=/>Contact</a></table>",
    "long comments": f'<article>{ARTICLE_HTML}</article><section id="comments">{COMMENT * 9}</section>',
    "inserts": f'<article><h1>Flood</h1><div class="ad">Buy now</div><p>{FIRST_PARAGRAPH}<form>{COMMENT_PARAGRAPH}</form><p>{SECOND_PARAGRAPH}</article>',
    "notice": f'<div class="cookie-banner">{COMMENT_PARAGRAPH}<button>OK</button></div><div class="content">{ARTICLE_HTML}</div>',
    "odd wrapper": f'<div class="with-sidebar"><article>{ARTICLE_HTML}</article><div class="sidebar">{COMMENT_PARAGRAPH}</div></div>',
    "unseen parts": f"{HEAD}<article>{ARTICLE_HTML}<p hidden>no</p><style>b{{}}</style>",
    "unclosed hidden part": f"<nav><ul><li hidden>More</ul></nav><article>{ARTICLE_HTML}</article>",
    "bare": ARTICLE_HTML,
    "only divs": f"<div>{MENU}</div><div><div>Flood</div><div>{FIRST_PARAGRAPH}</div><div>{SECOND_PARAGRAPH}</div></div><div>© Site</div>",
    "in a form": f'<form><div class="menu">{MENU}</div><div id="content"><h2>Flood</h2><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</div></form>',
    "inline advert": f'<article>{ARTICLE_HTML} <span class="ad"><span>Buy</span> now</span></article>',
}


@pytest.fixture(scope="module")
def model():
    return fit_on_pages(generate_training_pages())


def make_pages(spark, rows: list[tuple]):
    return make_documents(spark, rows, clashing=True).selectExpr("*", "text AS html")


@pytest.mark.parametrize("layout", LAYOUTS)
def test_hand_written_layouts(model, layout):
    assert main_texts(pa.array([LAYOUTS[layout]]), model).to_pylist() == [
        f"Flood {FIRST_PARAGRAPH} {SECOND_PARAGRAPH}"
    ]


def test_held_out_layouts(model):
    labelled_pages = generate_training_pages(200, seed=1)
    expected_texts = [
        " ".join(
            text for text, is_main in zip(page.texts, page.marks) if text and is_main
        )
        for page in map(Page, labelled_pages)
    ]
    actual_texts = main_texts(
        pa.array(
            [page.replace("data-main-content", "data-x") for page in labelled_pages]
        ),
        model,
    ).to_pylist()
    assert (
        np.mean(
            [
                actual == expected
                for actual, expected in zip(actual_texts, expected_texts)
            ]
        )
        >= 0.9
    )


def test_decode_tree_returns_highest_scoring_valid_mask():
    forest = Forest([Page("<div><p>a<p>b</div>c"), Page("<ul><li>d")])
    rng = random.Random(1)
    masks = [
        np.array(mask) for mask in product([False, True], repeat=len(forest.nodes))
    ]
    valid_masks = [mask for mask in masks if mask[forest.parents[mask]].all()]
    for _ in range(100):
        log_odds = np.array([rng.gauss(0, 1) for _ in forest.nodes])
        assert (
            decode_tree(forest, log_odds).tolist()
            == max(valid_masks, key=log_odds.dot).tolist()
        )


def test_malformed_markup_does_not_raise_or_appear_in_output(model):
    malformed_pages = [
        f"<article>{ARTICLE_HTML}</art",
        f"<article>{ARTICLE_HTML}" + "<a " * 100_000,
        f"<article>{ARTICLE_HTML}&#{'9' * 5000};",
    ]
    assert main_texts(pa.array(malformed_pages), model).to_pylist() == [
        f"Flood {FIRST_PARAGRAPH} {SECOND_PARAGRAPH}{suffix}"
        for suffix in ("", "", "\ufffd")
    ]


def test_edge_case_rows(spark, model):
    inline_html = "<article><h1>A&amp;B &#x1F35C;</h1><p>un<b>break</b>able\n <i>line</i><br>next &lt;p&gt;<![odd]>"
    nested_html = "<div>" * 5000 + f"<article>{ARTICLE_HTML}"
    long_html = (
        f"<article><h1>Flood</h1>{f'<p>{FIRST_PARAGRAPH}' * 10_000}</div></span>"
    )
    rows = [
        (1, None),
        (2, ""),
        (3, f"<nav>{MENU}</nav>"),
        (4, inline_html),
        (4, inline_html),
        (5, nested_html),
        (None, long_html),
    ]
    assert collect_sorted_rows(
        extract_main_text(make_pages(spark, rows), model), "doc_id", "text"
    ) == [
        *((doc_id, "") for doc_id in (1, 2, 3)),
        *[(4, "A&B 🍜 unbreakable line next <p>")] * 2,
        (5, f"Flood {FIRST_PARAGRAPH} {SECOND_PARAGRAPH}"),
        (None, "Flood" + f" {FIRST_PARAGRAPH}" * 10_000),
    ]
    assert extract_main_text(make_pages(spark, []), model).collect() == []


def test_extractor_learns_main_content_from_custom_labels(spark):
    labelled_pages = make_pages(
        spark,
        [
            (n, f"<article>{'x' * n}</article><aside data-main-content>note</aside>")
            for n in range(1, 30)
        ],
    )
    result_df = extract_main_text(
        make_pages(spark, [(1, "<aside>this</aside><article>that</article>")]),
        fit_extractor(labelled_pages),
    )
    assert result_df.first().text == "this"


def test_job_extracts_article_from_each_sample_page(spark, sample):
    def build_expected_row(page: dict) -> tuple:
        inner_html = re.search("(?s)<article>(.*)</article>", page["html"])[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())
        return page["page_id"], page["url"], text, len(text)

    expected = map(
        build_expected_row, pq.read_table(sample / "pages.parquet").to_pylist()
    )
    assert collect_sorted_rows(jobs.html_extraction(spark, sample)) == sorted(expected)
