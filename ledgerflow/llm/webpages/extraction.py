"""Extract main text by scoring DOM nodes with boosted trees and selecting the best subtree."""

from functools import lru_cache
from itertools import compress

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, inline, xxhash64

from ledgerflow.llm.batches import map_texts
from ledgerflow.llm.rows import column
from ledgerflow.llm.webpages.boosting import BoostedTrees
from ledgerflow.llm.webpages.dom import Node, parse
from ledgerflow.llm.webpages.features import node_features
from ledgerflow.llm.webpages.layouts import generate_labelled_page
from ledgerflow.llm.words import decode

_EXAMPLES_SCHEMA = "examples array<struct<features: binary, is_main: boolean>>"
_LAYOUT_PAGES = 2_000


def fit_extractor(
    pages_df: DataFrame, max_nodes: int = 80_000, html_col: str = "html"
) -> BoostedTrees:
    """Train on a deterministic sample of at most ``max_nodes`` nodes from labelled pages.

    ``data-main="1"`` marks the main content and ``data-main="0"`` marks boilerplate within it. A
    node is a positive example if its subtree contains any main text.
    """

    def build_examples(batch: list[bytes]) -> list[tuple]:
        trees = [parse(decode(html)) for html in batch]
        vectors = iter(node_features(trees))
        return [
            ([(next(vectors).tobytes(), label) for label in _get_node_labels(tree)],)
            for tree in trees
        ]

    examples_df = map_texts(
        pages_df.select(column(html_col).alias("html")),
        "html",
        build_examples,
        _EXAMPLES_SCHEMA,
    )
    examples_df = examples_df.select(inline("examples"))
    sample = (
        examples_df.orderBy(xxhash64("features"), "is_main").limit(max_nodes).toArrow()
    )
    if not len(sample):
        raise ValueError("There are no pages to learn from")
    features = np.frombuffer(b"".join(sample["features"].to_pylist()), np.float32)
    return BoostedTrees.fit(
        features.reshape(len(sample), -1), sample["is_main"].to_numpy()
    )


@lru_cache(maxsize=1)
def layout_extractor(spark: SparkSession) -> BoostedTrees:
    """Return a site-agnostic model trained on synthetic pages with common layouts."""

    def generate_pages(seeds: list[bytes]) -> list[tuple]:
        return [(generate_labelled_page(int(seed)),) for seed in seeds]

    seeds_df = spark.range(_LAYOUT_PAGES).select(col("id").cast("string"))
    return fit_extractor(map_texts(seeds_df, "id", generate_pages, "html string"))


def extract_main_text(
    pages_df: DataFrame, model: BoostedTrees, html_col: str = "html"
) -> DataFrame:
    """Add or replace ``text`` with each page's main content blocks, in order and space-separated.

    Character references are decoded and whitespace is collapsed. Malformed or truncated HTML is
    parsed as far as possible; a null page, or one without main content, yields an empty string.
    Each row's result depends only on its own full HTML, so no shuffle is needed. All other columns
    are preserved.
    """

    def extract_batch(batch: list[bytes]) -> list[tuple]:
        trees = [parse(decode(html)) for html in batch]
        scores = np.split(
            model.log_odds(node_features(trees)), np.cumsum([*map(len, trees)])
        )
        selected = (
            compress(tree, select_content_nodes(tree, log_odds))
            for tree, log_odds in zip(trees, scores)
        )
        return [
            (" ".join(node.text for node in nodes if node.text),) for nodes in selected
        ]

    return map_texts(pages_df, html_col, extract_batch, "text string")


def select_content_nodes(tree: list[Node], log_odds: np.ndarray) -> list[bool]:
    """Return the most likely selection mask in which no node is selected without its parent.

    Uses dynamic programming. The bottom-up pass scores each node as its own log odds plus the
    positive scores of its children. The top-down pass selects a node if its score is positive and
    its parent is selected.
    """
    subtree_scores = log_odds.tolist()
    for index in range(len(tree) - 1, 0, -1):
        subtree_scores[tree[index].parent] += max(subtree_scores[index], 0)
    is_selected = [subtree_scores[0] > 0]
    for node, score in zip(tree[1:], subtree_scores[1:]):
        is_selected.append(is_selected[node.parent] and score > 0)
    return is_selected


def _get_node_labels(tree: list[Node]) -> list[bool]:
    has_main_text = [node.is_labelled_main and bool(node.text) for node in tree]
    for index in range(len(tree) - 1, 0, -1):
        has_main_text[tree[index].parent] |= has_main_text[index]
    return has_main_text
