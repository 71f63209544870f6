"""Extract the main text of a web page using a conditional random field (CRF) over its DOM tree.

Each node is labelled as frame (an ancestor of the article), content or boilerplate. Parent-child potentials propagate
evidence in both directions: long paragraphs mark their container as the article, which preserves its short lines,
while even well-written paragraphs are dropped inside a comment section. Blocks with a content marginal above 0.5
are kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from difflib import SequenceMatcher
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm import tree_crf
from starloom.llm.arrays import flatten_lists, split_text_batch
from starloom.llm.dom import Node, parse_blocks
from starloom.llm.dom_features import FEATURE_COUNT, is_container, extract_node_features
from starloom.shipping import ship_package

FRAME, CONTENT, BOILERPLATE = _STATES = range(3)
_EXAMPLE_COLUMNS = ("parents", "depths", "features", "labels")


@dataclass(frozen=True)
class ExtractionModel:
    """Tree CRF weights: each feature's contribution to the log-potential of a parent-child state pair."""

    weights: np.ndarray

    def content_marginals(
        self, pages: list[str | None]
    ) -> list[list[tuple[str, float]]]:
        """Return each page's text blocks in order, paired with their probability of being article content."""
        trees = [parse_blocks(page or "") for page in pages]
        marginals = tree_crf.compute_marginals(
            self.weights, tree_crf.Forest.of(map(_featurize_nodes, trees))
        )
        content_probs = iter(marginals[:, CONTENT].tolist())
        return [
            [
                (node.text, marginal)
                for node, marginal in zip(nodes, islice(content_probs, len(nodes)))
                if node.text
            ]
            for nodes in trees
        ]


def train_extraction_model(
    labelled_pages: DataFrame, max_pages: int = 2000
) -> ExtractionModel:
    """Train on at most ``max_pages`` rows of ``html`` and ``main_text`` (the article, one block per line).

    Pages are sampled deterministically by content hash. Rows with a null in either column are dropped. Raises
    ``ValueError`` if no rows remain.
    """
    ship_package(labelled_pages.sparkSession)
    sample = (
        labelled_pages.select("html", "main_text")
        .dropna()
        .orderBy(F.xxhash64("html", "main_text"))
        .limit(max_pages)
    )
    examples = sample.mapInArrow(
        _build_training_examples,
        ", ".join(f"{name} array<int>" for name in _EXAMPLE_COLUMNS),
    ).toArrow()
    if not len(examples):
        raise ValueError("there is no labelled page to learn from")
    columns = (flatten_lists(examples[name]) for name in _EXAMPLE_COLUMNS)
    parents, depths, features, labels = (
        np.split(values, offsets[1:-1]) for values, offsets in columns
    )
    features = [
        page_features.reshape(len(page_parents), -1)
        for page_features, page_parents in zip(features, parents)
    ]
    forest = tree_crf.Forest.of(zip(parents, depths, features))
    return ExtractionModel(
        tree_crf.fit(forest, np.concatenate(labels), FEATURE_COUNT, len(_STATES))
    )


def extract_main_text(pages: DataFrame, model: ExtractionModel) -> DataFrame:
    """Add or replace a ``text`` column with the article extracted from the full ``html``, one block per line.

    Character references are decoded and whitespace within a block is collapsed. Null or empty pages and pages with
    no article produce an empty text. Blocks with a marginal of exactly 0.5 are excluded. Pages are processed
    independently, so duplicate rows and nulls in other columns pass through. Empty input produces empty output.
    """
    ship_package(pages.sparkSession)

    def extract_batch(html_batch: pa.Array) -> pa.Array:
        texts = [
            "\n".join(text for text, marginal in blocks if marginal > 0.5)
            for span in split_text_batch(html_batch, 1 << 19)
            for blocks in model.content_marginals(html_batch[span].to_pylist())
        ]
        return pa.array(texts, html_batch.type)

    return pages.withColumn(
        "text", F.arrow_udf(extract_batch, "string")(F.col("html").cast("string"))
    )


def _featurize_nodes(
    nodes: list[Node],
) -> tuple[list[int], list[int], list[tuple[int, ...]]]:
    return (
        [node.parent for node in nodes],
        [node.depth for node in nodes],
        extract_node_features(nodes),
    )


def _build_training_examples(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for page in batch.to_pylist():
            nodes = parse_blocks(page["html"])
            parents, depths, features = _featurize_nodes(nodes)
            rows.append(
                (
                    parents,
                    depths,
                    np.ravel(features),
                    _label_nodes(nodes, page["main_text"]),
                )
            )
        yield pa.record_batch(
            [pa.array(column, pa.list_(pa.int32())) for column in zip(*rows)],
            _EXAMPLE_COLUMNS,
        )


def _label_nodes(nodes: list[Node], main_text: str) -> list[int]:
    """Label nodes by aligning text blocks with the lines of ``main_text``.

    Ancestors of the smallest container enclosing all matched blocks are labelled ``FRAME``.
    """
    leaves = [index for index, node in enumerate(nodes) if node.text]
    lines = [" ".join(line.split()) for line in main_text.split("\n")]
    match_counts = [0] * len(nodes)
    alignment = SequenceMatcher(
        None, [nodes[index].text for index in leaves], lines, autojunk=False
    )
    for start, _, size in alignment.get_matching_blocks():
        for index in leaves[start : start + size]:
            match_counts[index] = 1
    for index in range(len(nodes) - 1, 0, -1):
        match_counts[nodes[index].parent] += match_counts[index]
    containers = [
        i
        for i, node in enumerate(nodes)
        if match_counts[i] == match_counts[0] and is_container(node.tag)
    ]
    return [
        BOILERPLATE if not count else FRAME if i < containers[-1] else CONTENT
        for i, count in enumerate(match_counts)
    ]
