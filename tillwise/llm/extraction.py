"""Extract the main text of web pages by classifying DOM nodes with gradient-boosted trees.

The model predicts the log odds that each node's subtree contains main text. Independent predictions can be
inconsistent, for example keeping a paragraph inside a dropped sidebar. They are therefore decoded jointly: the result
is the most likely set of nodes in which every selected node's parent is also selected.
"""

from collections.abc import Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.llm.documents import make_text_udf, sanitise_text
from tillwise.llm.dom import Forest, Page
from tillwise.llm.layouts import generate_training_pages
from tillwise.llm.learning import BoostedTrees


def extract_main_text(pages: DataFrame, model: BoostedTrees | None = None) -> DataFrame:
    """Add `text`, the main content of each page's `html`, without boilerplate such as menus, adverts and comments.

    Character references are decoded, whitespace is collapsed to single spaces, and blocks are joined with a space in
    document order. If no `model` is given, one is trained on the built-in layouts.

    Rows are processed independently, without a shuffle, so ids, duplicate rows and empty input need no special
    handling. A null or empty page, or one without main content, yields an empty string. Malformed markup is parsed
    on a best-effort basis, at any nesting depth. Other columns are preserved, and an existing `text` is overwritten.
    """
    extract = partial(
        main_texts, model=model or fit_on_pages(generate_training_pages())
    )
    return pages.withColumn(
        "text", make_text_udf(extract, "string")(sanitise_text("html"))
    )


def fit_extractor(
    labelled_pages: DataFrame, max_pages: int = 1000, max_bytes: int = 1 << 18
) -> BoostedTrees:
    """Train on one's own pages, in whose `html` the attribute `data-main-content` marks the article.

    At most `max_pages` distinct pages of at most `max_bytes` each are drawn, by their hash.
    """
    pages = labelled_pages.select(sanitise_text("html").alias("html")).filter(
        F.octet_length("html").between(1, max_bytes)
    )
    sampled_pages = pages.distinct().orderBy(F.xxhash64("html")).limit(max_pages)
    return fit_on_pages([row.html for row in sampled_pages.collect()])


def fit_on_pages(labelled_pages: Sequence[str]) -> BoostedTrees:
    if not labelled_pages:
        raise ValueError("there are no labelled pages to train on")
    forest = Forest([Page(html) for html in labelled_pages])
    return BoostedTrees.fit(forest.features(), forest.labels())


def main_texts(pages: pa.Array, model: BoostedTrees) -> pa.Array:
    forest = Forest([Page(html) for html in pages.to_pylist()])
    is_selected = decode_tree(forest, model.log_odds(forest.features()))
    blocks_by_root: dict[int, list[str]] = {
        root: [] for root in np.unique(forest.roots).tolist()
    }
    for node, root in zip(
        np.flatnonzero(is_selected).tolist(), forest.roots[is_selected].tolist()
    ):
        if forest.texts[node]:
            blocks_by_root[root].append(forest.texts[node])
    return pa.array([" ".join(texts) for texts in blocks_by_root.values()], pa.string())


def decode_tree(forest: Forest, log_odds: np.ndarray) -> np.ndarray:
    """Return the node mask that maximises total log odds while including every selected node's ancestors."""
    subtree_scores = log_odds.tolist()
    for node, parent in zip(
        reversed(range(len(subtree_scores))), forest.parents[::-1].tolist()
    ):
        if subtree_scores[node] > 0 and parent != node:
            subtree_scores[parent] += subtree_scores[node]
    return forest.above(np.array(subtree_scores) <= 0) == 0
