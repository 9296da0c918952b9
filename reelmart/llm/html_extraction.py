"""Main content extraction from web pages, using a tree-structured model of their DOM nodes. Pages are not shuffled."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from reelmart.llm.batches import map_texts, counts_to_offsets
from reelmart.llm.content_model import ContentModel, Forest, fit
from reelmart.llm.frames import lot, with_struct_fields
from reelmart.llm.html_features import node_features
from reelmart.llm.html_tree import Tree, parse_html
from reelmart.llm.starter_pages import generate_synthetic_pages

_SLICE_BYTES = 1 << 20


def _label_nodes(tree: Tree, main_text: str) -> list[bool]:
    """Label text nodes that match a line of the main text, and all their ancestors, as content."""
    lines = {" ".join(line.split()) for line in main_text.split("\n")} - {""}
    labels = [text in lines for text in tree.texts]
    for node in range(len(labels) - 1, 0, -1):
        labels[tree.parents[node]] |= labels[node]
    return labels


def _fit_pages(pages: Iterable[tuple[str, str]]) -> ContentModel:
    parents, features, labels = [], [], []
    for html, main_text in pages:
        tree = parse_html(html)
        parents.append(tree.parents)
        features += node_features(tree)
        labels += _label_nodes(tree, main_text)
    if not parents:
        raise ValueError("there are no labelled pages to train on")
    return fit(Forest(parents), features, labels)


def train(labelled_df: DataFrame, sample_pages: int = 500) -> ContentModel:
    """Fit a model on at most ``sample_pages`` distinct rows of ``html`` and ``main_text`` (one line per block).

    Rows with a null in either column are ignored. Raises ``ValueError`` if no rows remain.
    """
    pages_df = labelled_df.select("html", "main_text").dropna()
    candidates_df = pages_df.filter(
        lot("html") * pages_df.count() < 2 * sample_pages
    ).distinct()
    return _fit_pages(
        candidates_df.orderBy(lot("html"), "main_text").head(sample_pages)
    )


def default_model() -> ContentModel:
    """Train a model on synthetic pages with common layouts, for use until the target crawl has labelled pages."""
    return _fit_pages(generate_synthetic_pages())


def extract_main_texts(pages: list[str | None], model: ContentModel) -> list[str]:
    """Return each page's text blocks with a content probability above 0.5, one per line in document order."""
    trees = [parse_html(html) for html in pages]
    features = [names for tree in trees for names in node_features(tree)]
    is_content = (
        model.marginals(Forest([tree.parents for tree in trees]), features) > 0.5
    )
    page_masks = np.split(
        is_content, counts_to_offsets([len(tree.tags) for tree in trees])[1:-1]
    )
    page_texts = (
        [tree.texts[node] for node in np.flatnonzero(mask)]
        for tree, mask in zip(trees, page_masks, strict=True)
    )
    return ["\n".join(filter(None, texts)) for texts in page_texts]


def extract(
    pages_df: DataFrame, model: ContentModel, html_col: str = "html"
) -> DataFrame:
    """Add each page's main content as ``text`` and its length in code points as ``n_chars``.

    The HTML is parsed in full, however long, deeply nested or malformed. Character references are decoded, whitespace
    within a block is collapsed, and blocks are joined with newlines. Pages that are null, empty or have no main
    content yield an empty string. Blocks with a content probability of exactly 0.5 are excluded.
    Duplicate rows are preserved, empty input gives empty output, and existing columns with these names are replaced.
    """

    def extract_slice(batch: pa.Array) -> pa.Array:
        texts = pa.array(extract_main_texts(batch.to_pylist(), model), pa.string())
        return pa.StructArray.from_arrays(
            [texts, pc.utf8_length(texts).cast(pa.int64())], ["text", "n_chars"]
        )

    return with_struct_fields(
        pages_df,
        map_texts(html_col, extract_slice, "text STRING, n_chars BIGINT", _SLICE_BYTES),
    )
