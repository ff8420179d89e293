"""Document quality scores by histogram gradient-boosted trees.

The trees are grown on a bounded sample of labelled documents, from counts per
bin of each statistic. They are kept as flat arrays, so that a batch of
documents descends all trees at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.llm.frames import add_columns, share_of
from riskweave.llm.statistics import MEASURES, measures_of, with_statistics

# About this many labelled documents are used for training; with fewer labels, all are.
TRAINING_DOCUMENTS = 20_000

ACCEPTED_SCORE = 0.3

SCHEMA = "score double"


@dataclass
class TreeModel:
    """Complete binary trees of one depth as arrays of shape (trees, nodes); the children of node i are 2i+1 and 2i+2."""

    base: float
    depth: int
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Probability of the label 1 for each row of measures."""
        total = np.full(len(rows), self.base)
        if len(self.feature):
            trees = np.arange(len(self.feature))
            node = np.zeros((len(rows), len(trees)), np.int64)
            for _ in range(self.depth):
                above = np.take_along_axis(rows, self.feature[trees, node], axis=1) > self.threshold[trees, node]
                node = 2 * node + 1 + above
            total += self.value[trees, node].sum(axis=1)
        return 1 / (1 + np.exp(-total))


def fit_trees(
    rows: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 80,
    depth: int = 3,
    n_bins: int = 64,
    rate: float = 0.15,
    min_weight: float = 2.0,
) -> TreeModel:
    """Boosted trees for the logistic loss; without labels of both kinds, a constant score."""
    share = (labels.sum() + 1) / (len(labels) + 2)
    inner, size = 2**depth - 1, 2 ** (depth + 1) - 1
    model = TreeModel(float(np.log(share / (1 - share))), depth, *(np.zeros((0, size), t) for t in (np.int64, float, float)))
    if len(np.unique(labels)) < 2:
        return model
    n, n_features = rows.shape
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, n_bins + 1)[1:-1])) for column in rows.T]
    bins = np.stack([np.searchsorted(c, column, side="left") for c, column in zip(cuts, rows.T, strict=True)], axis=1)
    slots = bins + np.arange(n_features) * n_bins
    total = np.full(n, model.base)
    trees = []
    for _ in range(n_trees):
        p = 1 / (1 + np.exp(-total))
        slope, weight = labels - p, p * (1 - p)
        feature, threshold, value = np.zeros(size, np.int64), np.full(size, np.inf), np.zeros(size)
        node = np.zeros(n, np.int64)
        for level in range(depth):
            first, count = 2**level - 1, 2**level
            cell = ((node - first)[:, None] * (n_features * n_bins) + slots).ravel()
            shape = (count, n_features, n_bins)
            sums = [
                np.bincount(cell, np.repeat(v, n_features), count * n_features * n_bins).reshape(shape).cumsum(axis=2)
                for v in (slope, weight)
            ]
            (left_s, left_w), (all_s, all_w) = sums, [s[:, :, -1:] for s in sums]
            gain = left_s**2 / (left_w + 1) + (all_s - left_s) ** 2 / (all_w - left_w + 1) - all_s**2 / (all_w + 1)
            gain[(left_w < min_weight) | (all_w - left_w < min_weight)] = 0
            best = gain.reshape(count, -1).argmax(axis=1)
            chosen, cut = best // n_bins, best % n_bins
            useful = gain.reshape(count, -1)[np.arange(count), best] > 1e-9
            above = np.zeros(n, bool)
            for k in np.flatnonzero(useful):
                feature[first + k], threshold[first + k] = chosen[k], cuts[chosen[k]][min(cut[k], len(cuts[chosen[k]]) - 1)]
                here = node == first + k
                above[here] = rows[here, chosen[k]] > threshold[first + k]
            node = 2 * node + 1 + above
        leaf_s, leaf_w = np.bincount(node, slope, size), np.bincount(node, weight, size)
        value[inner:] = rate * leaf_s[inner:] / (leaf_w[inner:] + 1)
        total += value[node]
        trees.append((feature, threshold, value))
    model.feature, model.threshold, model.value = (np.stack(part) for part in zip(*trees, strict=True))
    return model


def training_sample(docs: DataFrame, labels: DataFrame, key: str = "doc_id", size: int = TRAINING_DOCUMENTS) -> DataFrame:
    """About ``size`` rows of ``docs`` with their label from ``labels`` (``key``, quality), spread by a hash of the key.

    The sample is bounded, so it can be sent to every task instead of moving the texts.
    """
    known = labels.select(key, F.col("quality").cast("int").alias("_label")).dropna().dropDuplicates([key])
    sample = known.filter(share_of(key, min(1.0, size / max(1, known.count()))))
    return docs.join(F.broadcast(sample), key)


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", column: str = "text") -> TreeModel:
    """Fit the trees to the labelled ``docs``; ``labels`` holds ``key`` and quality (1 good, 0 poor)."""
    sample = training_sample(docs.select(key, column), labels, key)
    found = with_statistics(sample, column).select("_label", *MEASURES).toPandas()
    found = found.sort_values(list(found.columns))  # the order of rows must not change the trees
    return fit_trees(found[list(MEASURES)].to_numpy(float), found["_label"].to_numpy(float))


def with_scores(docs: DataFrame, model: TreeModel, column: str = "text") -> DataFrame:
    """``docs`` with ``score``, from 0 (poor) to 1 (good), of each whole text.

    NULL and empty texts are scored by their statistics, which are all zero.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            scores = shared.value.scores(measures_of([text.as_py() for text in batch]))
            yield pa.StructArray.from_arrays([pa.array(scores)], ["score"])

    return add_columns(docs, run, SCHEMA, column)
