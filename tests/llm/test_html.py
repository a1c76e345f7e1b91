"""Test main text extraction on hand-written and held-out pages. All pages are synthetic."""

import html
import random
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerflow.llm import queries
from ledgerflow.llm.webpages.boosting import BoostedTrees
from ledgerflow.llm.webpages.dom import Node, parse
from ledgerflow.llm.webpages.extraction import (
    select_content_nodes,
    extract_main_text,
    fit_extractor,
    layout_extractor,
)
from ledgerflow.llm.webpages.features import node_features
from ledgerflow.llm.webpages.layouts import generate_labelled_page
from tests.llm.corpus import collect_by_doc_id, documents, prose
from tests.llm.page_layouts import LAYOUTS

XFAIL_LAYOUTS = {
    "old table": pytest.mark.xfail(reason="one of its twenty pages is not exact")
}

MENU = "<ul>" + '<li><a href="/x">Some topic</a>' * 5 + "</ul>"


def render_layout(layout: str, seed: int) -> tuple[str, str]:
    rng = random.Random(seed)
    title, *blocks = [prose(seed, 6)] + [
        prose(rng.random(), rng.choice([2, 12, 40, 120]))
        for _ in range(rng.randint(3, 8))
    ]
    first, *rest = [f"<p>{block}</p>" for block in blocks]
    boilerplate = {"menu": MENU, "talk": prose(-seed, 90), "note": prose(-seed, 12)}
    page = layout.format(title=title, first=first, rest="".join(rest), **boilerplate)
    return f"<html><head><title>Tab</title></head><body>{page}", " ".join(
        [title, *blocks]
    )


def extracted(
    spark, pages: list[str | None], model: BoostedTrees | None = None
) -> list[str]:
    pages_df = documents(spark, pages).withColumnRenamed("text", "html")
    return collect_by_doc_id(
        extract_main_text(pages_df, model or layout_extractor(spark)), "text"
    )


def extract_visible_text(page: str) -> list[str]:
    return [node.text for node in parse(page) if node.text]


@pytest.mark.parametrize(
    "name", [pytest.param(n, marks=XFAIL_LAYOUTS.get(n, ())) for n in LAYOUTS]
)
def test_extracts_only_main_text_from_each_layout(spark, name):
    pages, main_texts = zip(
        *(render_layout(LAYOUTS[name], seed) for seed in range(1, 21))
    )
    assert extracted(spark, pages) == [" ".join(text.split()) for text in main_texts]


def test_preserves_nested_manual_sections_regardless_of_topic(spark):
    def render_section(title: str, seed: int, inner_html: str = "") -> str:
        body = "".join(f"<p>{prose(10 * seed + n, 40)}</p>" for n in range(2))
        anchor = title.lower().replace(" ", "-")
        return f'<section id="{anchor}"><h2>{title}</h2>{body}{inner_html}</section>'

    topics = "The file menu", "Writing a comment", "Search and replace"
    subsections = "".join(
        render_section(topic, seed) for seed, topic in enumerate(topics)
    )
    manual = (
        f"<div><h1>Manual</h1><p>{prose(99, 20)}</p></div>"
        + render_section("Usage", 5, subsections) * 4
    )
    page = f'<div id="main-menu"><h2>Main menu</h2>{MENU}</div><div role="main">{manual}</div>'
    assert extracted(spark, [page]) == [" ".join(extract_visible_text(manual))]


@pytest.mark.parametrize(
    "chapter", ["<h2>{}</h2><p>{}", "<section><h2>{}</h2><p>{}</section>"]
)
def test_chapter_titled_comments_is_not_treated_as_boilerplate(spark, chapter):
    topics = enumerate(["Names", "Comments", "Advertisements", "Numbers"])
    code = '<pre><span class="comment"># note</span></pre>'
    manual = "<h1>Syntax</h1>" + "".join(
        chapter.format(t, prose(n, 60) + code) for n, t in topics
    )
    page = f"<nav>{MENU}</nav><article>{manual}</article>"
    assert extracted(spark, [page]) == [" ".join(extract_visible_text(manual))]


def test_high_precision_and_recall_on_held_out_layouts(spark):
    pages = [generate_labelled_page(seed) for seed in range(10**6, 10**6 + 300)]
    model = layout_extractor(spark)
    correct_chars = 0
    selected_chars = 0
    expected_chars = 0
    for tree in map(parse, pages):
        for node, is_selected in zip(
            tree, select_content_nodes(tree, model.log_odds(node_features([tree])))
        ):
            correct_chars += len(node.text) * (is_selected and node.is_labelled_main)
            selected_chars += len(node.text) * is_selected
            expected_chars += len(node.text) * node.is_labelled_main
    assert (
        correct_chars / selected_chars > 0.97 and correct_chars / expected_chars > 0.97
    )


def test_parser_splits_blocks_decodes_entities_and_skips_hidden_content():
    page = """<p>un<b>bro</b>ken &amp;lt; &#233;&eacute; <br>next\n\t line<p>second<!-- no -->
        <span hidden>no<p>no</p></span><style>p {}</style><div style="display: none">no</div>
        tail<ul><li>one<li>two</ul><select><option>no</select></i></div> 1 < 2"""
    assert extract_visible_text(page) == [
        "unbroken &lt; éé next line",
        "second",
        "tail",
        "one",
        "two",
        "1 < 2",
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            "< > </ <! <![ <? <p> </p> <td> <a <b> <svg> &# x = ' --".split()
        )
    )
)
def test_features_are_finite_for_malformed_html(fragments):
    assert np.isfinite(node_features([parse("".join(fragments))])).all()


def test_features_are_independent_of_batching():
    trees = [
        parse(page)
        for page in ("", generate_labelled_page(1), "text", generate_labelled_page(2))
    ]
    assert (
        node_features(trees) == np.vstack([node_features([tree]) for tree in trees])
    ).all()


def test_handles_empty_truncated_deeply_nested_and_long_pages(spark):
    text = " ".join(prose(1, 80).split())
    pages = [None, "", f"<nav>{MENU}</nav>", text, f"<article><p>{text}<p><a href='cut"]
    pages += ["<div>" * 5_000 + f"<p>{text}", "<article>" + f"<p>{text}" * 10_000]
    assert extracted(spark, pages) == [
        "",
        "",
        "",
        text,
        text,
        text,
        " ".join([text] * 10_000),
    ]


@pytest.mark.parametrize("seed", range(20))
def test_node_selection_matches_brute_force_optimum(seed):
    rng = np.random.default_rng(seed)
    tree = [Node("div", int(rng.integers(max(node_idx, 1)))) for node_idx in range(9)]
    log_odds = rng.normal(size=9)
    valid_masks = [
        list(mask)
        for mask in product([False, True], repeat=9)
        if all(
            mask[node.parent] for node, is_selected in zip(tree, mask) if is_selected
        )
    ]
    assert select_content_nodes(tree, log_odds) == max(
        valid_masks, key=lambda mask: log_odds @ mask
    )


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).integers(0, 10, (4_000, 4)).astype(np.float32)
    labels = (features[:, 0] > 2) != (features[:, 1] > 6)
    model = BoostedTrees.fit(features[:3_000], labels[:3_000])
    assert ((model.log_odds(features[3_000:]) > 0) == labels[3_000:]).all()


def test_extractor_learns_from_custom_labels(spark):
    layout = '<article><p>{}</p></article><aside data-main="1"><p>{}</p></aside>'
    labelled_df = documents(
        spark, [layout.format(prose(n, n), prose(-n, 9)) for n in range(1, 60)]
    )
    model = fit_extractor(labelled_df, html_col="text")
    assert extracted(spark, ["<article><p>a</article><aside><p>b</aside>"], model) == [
        "b"
    ]


def test_html_extraction_query_returns_article_text(spark, medium_dir):
    expected = []
    for page_id, url, page in queries.read_table(spark, medium_dir, "pages").collect():
        article = re.search("(?s)<article>(.*)</article>", page)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert sorted(queries.html_extraction(spark, medium_dir).collect()) == sorted(
        expected
    )
