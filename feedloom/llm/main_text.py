"""Extract the main text of web pages, using a decision tree to classify text blocks as content or boilerplate."""

from collections import Counter
from itertools import chain, compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm.arrays import lengths_to_offsets, map_texts, sanitize_text
from feedloom.llm.decision_tree import Tree, fit_tree, predict
from feedloom.llm.html_blocks import (
    FEATURES,
    Block,
    block_features,
    extract_text_blocks,
)
from feedloom.llm.page_examples import generate_example_pages


def standard_labelled_pages(spark: SparkSession) -> DataFrame:
    """Return the synthetic pages from ``page_examples`` as training data for ``fit_block_tree``."""
    return spark.createDataFrame(
        pa.table(list(zip(*generate_example_pages())), names=["html", "main_text"])
    )


def fit_block_tree(
    labelled_df: DataFrame,
    max_pages: int = 2000,
    max_depth: int = 14,
    min_leaf: int = 3,
) -> Tree:
    """Train a block classifier on pages (``html``) and their ``main_text``, which has one line per content block.

    Training uses at most ``max_pages`` pages, sampled by content hash. Nulls are treated as empty strings.
    """
    pages_df = labelled_df.select(
        sanitize_text("html").alias("html"),
        sanitize_text("main_text").alias("main_text"),
    )
    page_blocks, labels = [], []
    for html, expected_text in (
        pages_df.orderBy(F.xxhash64("html", "main_text")).limit(max_pages).collect()
    ):
        page_blocks.append(extract_text_blocks(html))
        labels += _label_content_blocks(page_blocks[-1], expected_text)
    return fit_tree(
        _build_feature_matrix(page_blocks), np.array(labels, bool), max_depth, min_leaf
    )


def main_text(html_col: Column | str, tree: Tree) -> Column:
    """Return the blocks classified as content, one per line in page order. Null input yields an empty string."""

    def extract_batch(pages: pa.Array) -> pa.Array:
        page_blocks = [extract_text_blocks(html) for html in pages.to_pylist()]
        content_masks = np.split(
            predict(tree, _build_feature_matrix(page_blocks)),
            lengths_to_offsets(list(map(len, page_blocks)))[1:-1],
        )
        content_blocks = map(compress, page_blocks, content_masks)
        return pa.array(
            ("\n".join(block.text for block in blocks) for blocks in content_blocks),
            pages.type,
        )

    return map_texts(html_col, extract_batch, "string")


def extract_main_text(pages_df: DataFrame, tree: Tree) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text`` from ``html`` and its ``n_chars`` for each row, without a shuffle.

    Null pages and pages without main text yield an empty string. Duplicate rows and null ids are preserved.
    Pages are parsed in linear time and never truncated. Empty input returns no rows.
    """
    extracted_df = pages_df.select(
        "page_id", "url", main_text("html", tree).alias("text")
    )
    return extracted_df.withColumn("n_chars", F.length("text").cast("long"))


def _build_feature_matrix(page_blocks: list[list[Block]]) -> np.ndarray:
    return np.array(
        list(chain.from_iterable(map(block_features, page_blocks))), float
    ).reshape(-1, len(FEATURES))


def _label_content_blocks(blocks: list[Block], expected_text: str) -> list[bool]:
    """Flag the blocks that match a line of ``expected_text``. Among duplicates, prefer the lowest link density."""
    unmatched_counts = Counter(expected_text.split("\n"))
    is_content = [False] * len(blocks)
    for index in sorted(
        range(len(blocks)),
        key=lambda i: (blocks[i].link_density, blocks[i].element.n_furniture),
    ):
        is_content[index] = unmatched_counts[blocks[index].text] > 0
        unmatched_counts[blocks[index].text] -= 1
    return is_content
