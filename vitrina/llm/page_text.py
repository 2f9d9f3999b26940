"""The main text of web pages by a linear-chain conditional random field.

Each text block of a page is article or surroundings.  A block's evidence are
the tags and labels of the elements around it and the shape of its text; the
chain adds how likely neighbours share a label.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina import worker_cache
from vitrina.llm.page_blocks import Block, labelled_pages, page_blocks


class Chain(NamedTuple):
    """Weights of features for label 1 against 0, and of label pairs."""

    features: dict[str, float]
    pairs: np.ndarray

    def evidence(self, blocks: list[Block]) -> list[float]:
        return [sum(self.features.get(feature, 0.0) for feature in block.features) for block in blocks]


def _expected(evidence: np.ndarray, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of label 1 per block, and expected counts of label pairs."""
    states = np.exp(np.stack([np.zeros(len(evidence)), evidence], 1) - np.maximum(evidence, 0)[:, None])
    moves = np.exp(pairs)
    forward, backward = states.copy(), np.ones_like(states)
    forward[0] /= forward[0].sum()
    for i in range(1, len(states)):
        forward[i] *= forward[i - 1] @ moves
        forward[i] /= forward[i].sum()
    for i in range(len(states) - 2, -1, -1):
        backward[i] = moves @ (states[i + 1] * backward[i + 1])
        backward[i] /= backward[i].sum()
    both = forward * backward
    steps = forward[:-1, :, None] * moves * (states * backward)[1:, None, :]
    return both[:, 1] / both.sum(1), (steps / steps.sum((1, 2), keepdims=True)).sum(0)


def fit_chain(pages: list[tuple[str, list[int]]], rounds: int = 12, rate: float = 0.3, decay: float = 1e-4) -> Chain:
    """Raise the likelihood of the labels by gradient steps, page by page, each
    weight's step shrinking with the gradients it has seen.  Features of one or
    two pages are left out."""
    parsed = [(page_blocks(html), np.array(labels)) for html, labels in pages]
    spread = Counter(f for blocks, _ in parsed for f in {f for block in blocks for f in block.features})
    names = {name: i for i, name in enumerate(sorted(name for name, pages_with in spread.items() if pages_with > 2))}
    weights, seen = np.zeros(len(names)), np.full(len(names), 1e-2)
    pairs, pairs_seen = np.zeros((2, 2)), np.full((2, 2), 1e-2)
    rows = [([np.array([names[f] for f in block.features if f in names], int) for block in blocks], labels) for blocks, labels in parsed if blocks]
    for _ in range(rounds):
        for features, labels in rows:
            chance, steps = _expected(np.array([weights[f].sum() for f in features]), pairs)
            slope = np.zeros(len(names))
            for found, error in zip(features, labels - chance):
                slope[found] += error
            slope -= decay * weights
            seen += slope**2
            weights += rate * slope / np.sqrt(seen)
            counted = np.zeros((2, 2))
            np.add.at(counted, (labels[:-1], labels[1:]), 1)
            pairs_seen += (counted - steps)**2
            pairs = pairs + rate * (counted - steps) / np.sqrt(pairs_seen)
    return Chain({name: float(weights[i]) for name, i in names.items()}, pairs)


def decode(evidence: list[float], pairs: np.ndarray) -> list[int]:
    """The likeliest labels of a page's blocks (Viterbi)."""
    (stay0, go1), (go0, stay1) = pairs.tolist()
    zero, one, back = 0.0, 0.0, []
    for i, found in enumerate(evidence):
        if i:
            back.append((int(one + go0 > zero + stay0), int(one + stay1 > zero + go1)))
            zero, one = max(zero + stay0, one + go0), max(zero + go1, one + stay1)
        one += found
    labels = [int(one > zero)] if evidence else []
    for step in reversed(back):
        labels.append(step[labels[-1]])
    return labels[::-1]


def main_text(html: str | None, chain: Chain) -> str:
    blocks = page_blocks(html or "")
    return "\n".join(block.text for block, label in zip(blocks, decode(chain.evidence(blocks), chain.pairs)) if label)


@worker_cache(1)
def default_chain() -> Chain:
    """A chain learned from 600 labelled pages of many layouts."""
    return fit_chain(labelled_pages(600))


def extract_text(pages: DataFrame, chain: Chain | None = None) -> DataFrame:
    """The article of every page, one line a block.

    Per row: ``page_id``, ``url``, ``text`` (empty if there is none) and
    ``n_chars``.  A null html is an empty page.  Repeated rows each get their
    text; columns other than ``page_id``, ``url`` and ``html`` are not read.
    """
    chain = chain or default_chain()

    @F.pandas_udf("string")
    def extract(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series([main_text(html, chain) for html in batch], dtype=object)

    return pages.select("page_id", "url", extract("html").alias("text")).withColumn("n_chars", F.length("text").cast("bigint"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every stored page, as a source of documents."""
    return extract_text(spark.read.parquet(f"{folder}/pages.parquet"))
