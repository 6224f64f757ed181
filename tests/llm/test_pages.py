"""Tests for main-text extraction on hand-written and held-out pages, with brute-force checks. All pages are synthetic."""

import html
import random
import re
import time
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import make_edge_case_documents, random_words
from tests.support import collect_rows
from tickloom.llm.pages.boosting import fit_trees
from tickloom.llm.pages.dom import TEXT, parse
from tickloom.llm.pages.extraction import (
    decode,
    extract_main_text,
    join_text_nodes,
    extract_text_batch,
    generate_synthetic_pages,
    train_extractor,
)
from tickloom.llm.pages.layouts import SyntheticLayout

FIRST_PARAGRAPH = "The river rose through the night, and by morning the lower town stood in a foot of brown water."
SECOND_PARAGRAPH = "Nobody was hurt, the mayor said, although two bridges will stay closed until engineers have seen them."
THIRD_PARAGRAPH = "It was the third flood in ten years. The council meets on Monday to talk about a new wall along the quay."
READER_COMMENT = "I have lived here for forty years and have never seen anything like it, and I blame the new car park."
MENU_HTML = "<ul><li><a href=/>Home</a><li><a href=/news>News</a><li><a href=/sport>Sport</a></ul>"
BODY_HTML = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p><p>{THIRD_PARAGRAPH}</p>"
ARTICLE_TEXT = (
    f"Town under water {FIRST_PARAGRAPH} {SECOND_PARAGRAPH} {THIRD_PARAGRAPH}"
)

PAGES = {
    "semantic": f"""<header><a href=/>The Daily</a><nav>{MENU_HTML}</nav></header><main><article>
        <header><h1>Town under water</h1></header>{BODY_HTML}</article>
        <section id=comments><h2>Comments</h2><article class=comment><p>{READER_COMMENT * 6}</p></article></section></main>
        <aside><h3>About us</h3><p>{READER_COMMENT}</p></aside><footer>&copy; The Daily</footer>""",
    "class names": f"""<div class="cookieBanner">We use cookies to improve this site. <button>OK</button></div>
        <div id=topnav>{MENU_HTML}</div><div class="layout has-sidebar"><div class=post-body><h1>Town under water</h1>
        {BODY_HTML}</div><div class=sidebar><p>{READER_COMMENT}</p></div></div><div class=sitefooter>All rights reserved.</div>""",
    "no names": f"""<div class=a1>{MENU_HTML}</div><div class=b2><h1>Town under water</h1>{BODY_HTML}</div>
        <div class=c3><a href=/terms>Terms</a> &copy; The Daily</div>""",
    "table": f"""<table><tr><td>{MENU_HTML}<td><h1>Town under water</h1>{FIRST_PARAGRAPH}<br><br>{SECOND_PARAGRAPH}<br><br>{THIRD_PARAGRAPH}
        <tr><td colspan=2>&copy; The Daily</table>""",
    "intrusions": f"""<nav>{MENU_HTML}</nav><article><h1>Town under water</h1><p>{FIRST_PARAGRAPH}<div class=ad-slot>{READER_COMMENT}</div>
        <p>{SECOND_PARAGRAPH}<script>document.write("<p>no</p>")</script><aside>{READER_COMMENT}</aside><p hidden>{READER_COMMENT}<p>{THIRD_PARAGRAPH}
        <form><p>Get our newsletter every morning.</p><input><button>Join</button></form></article>""",
    "inside a form": f"<form id=page><div class=menu>{MENU_HTML}</div><div><h1>Town under water</h1>{BODY_HTML}</div></form>",
    "site name": f"""<header><h1>The Daily</h1><p>{READER_COMMENT}</p></header><section><h2>Town under water</h2>
        <p>{FIRST_PARAGRAPH}</p></section><section><p>{SECOND_PARAGRAPH}</p><p>{THIRD_PARAGRAPH}</p></section><footer>{READER_COMMENT}</footer>""",
    "bare": f"<h1>Town under water</h1>{BODY_HTML}",
    "unwrapped": f"<nav>{MENU_HTML}</nav><h1>Town under water</h1>{BODY_HTML}<footer>{READER_COMMENT}</footer>",
}


def extract_all_text(markup):
    nodes = parse(markup).nodes
    return join_text_nodes(nodes, [True] * len(nodes))


@pytest.fixture(scope="module")
def model(session, sample_dir):
    return train_extractor(
        generate_synthetic_pages(session.read.parquet(f"{sample_dir}/pages.parquet"))
    )


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        ("<p>un<b>bro</b>ken<br>line</p><p>\n next\t</p>", "unbroken line next"),
        (
            "&lt;b&gt; &amp;amp; &eacute;&#x41;&#000000000066;&nbsp;&bogus;",
            "<b> &amp; éAB &bogus;",
        ),
        ('a < b <a title="x > y">c</a><!-- <p>no</p> --><STYLE>p{}</STYLE>', "a < b c"),
        ("<title>no</title><script>'</p>'</script>yes<script>never closed", "yes"),
        ("</div>a</p>b<span class=share>c</span>d<![odd", "a bcd"),
        ("&#" + "9" * 5000 + ";", "�"),
    ],
)
def test_parsed_text_matches_browser_rendering(markup, text):
    assert extract_all_text(markup) == text


@pytest.mark.parametrize(
    "piece",
    ["<a ", "<!--", '<a b="', "<div>x", "<b>", "</b>", "<p>x", "<script>", "<li><ul>"],
)
def test_pathological_markup_is_processed_in_linear_time(model, piece):
    start_time = time.process_time()
    extract_text_batch([piece * 20_000], model)
    assert time.process_time() - start_time < 10


def test_decode_finds_optimal_consistent_labelling():
    nodes = parse("<div><p>a</p><p>b<span class=ad>c</span></p><p></p></div>d").nodes
    children = [
        [child for child in range(1, len(nodes)) if nodes[child].parent == i]
        for i in range(len(nodes))
    ]
    consistent_labellings = [
        list(labels)
        for labels in product((False, True), repeat=len(nodes))
        if all(
            node.kind == TEXT or labels[i] == any(labels[c] for c in children[i])
            for i, node in enumerate(nodes)
        )
    ]
    for seed in range(200):
        log_odds = np.random.default_rng(seed).normal(size=len(nodes))
        assert decode(nodes, log_odds.tolist()) == max(
            consistent_labellings, key=log_odds.dot
        )


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).normal(size=(5, 6000)).astype(np.float32)
    labels = (features[0] > 0.3) ^ (features[1] > -0.2)
    trees = fit_trees(features[:, :5000], labels[:5000])
    assert np.mean((trees.log_odds(features[:, 5000:]) > 0) == labels[5000:]) > 0.95


@pytest.mark.parametrize("name", PAGES)
def test_extracts_article_from_hand_written_layouts(model, name):
    page = f"<html><head><title>Town under water</title></head><body>{PAGES[name]}</body></html>"
    assert extract_text_batch([page, PAGES[name]], model) == [
        ARTICLE_TEXT,
        ARTICLE_TEXT,
    ]


def test_f1_score_on_held_out_layouts(model):
    pages = [
        SyntheticLayout(
            random_words(seed, 200), random.Random(seed).getrandbits(60)
        ).html()
        for seed in range(300)
    ]
    overlap = total = 0
    for page, text in zip(
        pages,
        extract_text_batch([page.replace("data-main", "x") for page in pages], model),
        strict=True,
    ):
        nodes = parse(page).nodes
        actual = Counter(text.split())
        expected = Counter(
            join_text_nodes(nodes, [node.label for node in nodes]).split()
        )
        overlap = overlap + (actual & expected).total()
        total = total + actual.total() + expected.total()
    assert 2 * overlap / total > 0.97


def test_extracts_articles_from_sample_pages(spark, model, sample_dir):
    for row in collect_rows(
        extract_main_text(spark.read.parquet(f"{sample_dir}/pages.parquet"), model)
    ):
        article = re.sub(
            "<[^>]*>",
            " ",
            re.search("<article>(.*)</article>", row["html"], re.DOTALL)[1],
        )
        assert row["text"] == " ".join(html.unescape(article).split())
        assert row["n_chars"] == len(row["text"])


def test_handles_edge_case_rows_and_long_article(spark, model):
    rows = collect_rows(
        extract_main_text(
            make_edge_case_documents(spark).selectExpr("*", "text AS html"), model
        ),
        "doc_id",
    )
    assert [(row["text"], row["n_chars"], row["result"]) for row in rows[1:4]] == [
        ("", 0, "kept")
    ] * 3
    long_page_df = spark.createDataFrame(
        pa.table(
            {"html": [f"<nav>{MENU_HTML}</nav><article>{BODY_HTML * 3000}</article>"]}
        )
    )
    assert extract_main_text(long_page_df, model).first().text == " ".join(
        [FIRST_PARAGRAPH, SECOND_PARAGRAPH, THIRD_PARAGRAPH] * 3000
    )


def test_handles_empty_input(spark):
    pages_df = spark.range(0).selectExpr("string(id) AS html")
    assert (
        collect_rows(
            extract_main_text(
                pages_df, train_extractor(generate_synthetic_pages(pages_df, 20))
            )
        )
        == []
    )
    assert extract_text_batch([BODY_HTML], train_extractor(pages_df)) == [""]
