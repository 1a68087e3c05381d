"""Extract the main content of web pages by minimum-cut labelling of their text blocks.

A logistic classifier scores each block's log odds of being content from its text features and page
zone. These scores become the block's source and sink capacities. Edges connect each block to the
next block and to its next sibling, with higher capacity the closer they are in the DOM tree. The
minimum cut is the lowest-cost labelling, so a short line or link inside the article is kept while
an isolated sentence among menus is dropped. Each page is one row, so no shuffle is needed.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import sumprod

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tokenmeter.llm.frames import sanitize_utf8
from tokenmeter.llm.html_blocks import Block, Element
from tokenmeter.llm.min_cut import find_source_side
from tokenmeter.llm.page_zones import assign_block_zones
from tokenmeter.llm.weak_labels import fit_logistic
from tokenmeter.llm.words import as_bytes, iter_chunks

# Per-zone log odds, added to the score from a block's text features.
ZONE_LOG_ODDS = {"article": 6.0, "open": 0.5, "beside": -4.0, "furniture": -15.0}

# The penalty for assigning different labels to adjacent siblings, in log odds.
SMOOTHNESS = 1.5

# Scale factor for converting log odds to integer capacities.
_RESOLUTION = 100

_MAX_TREE_DISTANCE = 8


@dataclass(frozen=True)
class BlockClassifier:
    """Logistic content model with weights for intercept, log2 length, link density and sentence end.

    The defaults are the prior for training, and the fallback when no page has informative markup.
    """

    weights: Sequence[float] = (-0.5, 0.8, -4.0, 1.0)


def fit_block_classifier(pages: DataFrame, sample_size: int = 2000) -> BlockClassifier:
    """Fit the classifier on weak labels derived from the markup of up to ``sample_size`` pages.

    The two classes, article blocks and boilerplate blocks, are weighted equally.
    """

    @F.arrow_udf("array<struct<looks: array<double>, is_content: boolean>>")
    def extract_examples(documents: pa.Array) -> pa.Array:
        examples = [
            [
                (_extract_block_features(block), zone == "article")
                for block, zone in assign_block_zones(html)
                if zone in ("article", "furniture")
            ]
            for html in _decode_documents(documents)
        ]
        example_type = pa.struct(
            {"looks": pa.list_(pa.float64()), "is_content": pa.bool_()}
        )
        return pa.array(examples, pa.list_(example_type))

    sampled_ids = (
        pages.select("page_id")
        .distinct()
        .orderBy(F.xxhash64("page_id"))
        .limit(sample_size)
    )
    sampled_pages = pages.join(F.broadcast(sampled_ids), "page_id", "left_semi")
    blocks = sampled_pages.select(
        F.inline_outer(extract_examples(sanitize_utf8("html")))
    )
    # Features are discretized, so this aggregate has at most a few hundred rows.
    feature_counts = blocks.groupBy("looks", "is_content").count()
    rows = sorted(row for row in feature_counts.collect() if row.looks)
    if len({row.is_content for row in rows}) < 2:
        return BlockClassifier()
    features, is_content, counts = (np.array(column, float) for column in zip(*rows))
    sample_weights = counts / np.where(
        is_content, counts @ is_content, counts @ (1 - is_content)
    )
    prior = np.array(BlockClassifier().weights)
    weights = fit_logistic(
        features, is_content, sample_weights, prior, pull=0.1 + 10 / counts.sum()
    )
    return BlockClassifier(tuple(weights.tolist()))


def extract_main_text(
    pages: DataFrame, model: BlockClassifier = BlockClassifier()
) -> DataFrame:
    """Add ``text``: the content blocks of the full ``html`` in document order, joined by spaces.

    Character references are decoded and whitespace is collapsed. Null pages and pages without
    content yield an empty string. Malformed HTML is parsed on a best-effort basis.
    """

    @F.arrow_udf("string")
    def extract(documents: pa.Array) -> pa.Array:
        texts = (
            _extract_page_text(html, model.weights)
            for html in _decode_documents(documents)
        )
        return pa.array(texts, pa.string(), size=len(documents))

    return pages.withColumn("text", extract(sanitize_utf8("html")))


def _decode_documents(documents: pa.Array) -> Iterator[str]:
    return (
        html.decode()
        for chunk in iter_chunks(documents)
        for html in as_bytes(documents[chunk])
    )


def _extract_page_text(html: str, weights: Sequence[float]) -> str:
    block_zones = assign_block_zones(html)
    blocks = [block for block, _ in block_zones]
    log_odds = (
        sumprod(weights, _extract_block_features(block)) + ZONE_LOG_ODDS[zone]
        for block, zone in block_zones
    )
    content_mask = find_source_side(
        [round(score * _RESOLUTION) for score in log_odds], _build_block_edges(blocks)
    )
    return " ".join(
        block.text for block, is_content in zip(blocks, content_mask) if is_content
    )


def _extract_block_features(block: Block) -> tuple[float, ...]:
    log_length = min(max(len(block.text).bit_length() - 6, -3), 3)
    is_sentence = block.text.endswith((".", "!", "?", '"', "”", "。"))
    return 1.0, float(log_length), round(block.link_share * 10) / 10, float(is_sentence)


def _build_block_edges(blocks: list[Block]) -> Iterator[tuple[int, int, int]]:
    """Yield weighted edges connecting each block to the previous block and its previous sibling."""
    last_child: dict[Element | None, int] = {}
    for block_idx, block in enumerate(blocks):
        if block_idx:
            distance = _tree_distance(blocks[block_idx - 1].element, block.element)
            yield block_idx - 1, block_idx, round(
                2 * SMOOTHNESS * _RESOLUTION / max(distance, 2)
            )
        sibling_idx = last_child.get(block.element.parent, block_idx)
        if sibling_idx < block_idx - 1:
            yield sibling_idx, block_idx, round(SMOOTHNESS * _RESOLUTION)
        last_child[block.element.parent] = block_idx


def _tree_distance(node_a: Element, node_b: Element) -> int:
    """Return the path length between two block-level elements, capped at ``_MAX_TREE_DISTANCE``."""
    distance = 0
    while node_a is not node_b and distance < _MAX_TREE_DISTANCE:
        if node_a.depth < node_b.depth:
            node_a, node_b = node_b, node_a
        node_a, distance = node_a.parent.box, distance + 1
    return distance
