"""Exact Shapley values of boosted trees.

A leaf counts for the customers whose features lie in the ranges that its path
sets. While a feature is unknown, both branches of its splits count, weighted by
the training rows that took each. A leaf thus depends on the few features of its
path only: for every choice of ranges that a customer meets, the features' shares
of the leaf's value are worked out once, from all subsets, and then looked up.
The tables double with each feature that a path can hold, which suits trees as
shallow as boosting uses.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import SparkSession

# Customers explained at a time.
ROWS = 64


@dataclass
class Leaves:
    """One row per leaf and one column per feature of its path; paths with fewer features are filled up with open ranges."""

    feature: np.ndarray
    low: np.ndarray
    high: np.ndarray
    value: np.ndarray
    shares: np.ndarray

    def explain(self, rows: np.ndarray, group: np.ndarray) -> np.ndarray:
        """Margin of each row, followed by the contribution of each group that ``group`` assigns the features to."""
        width = self.feature.shape[1]
        belongs = np.zeros((self.feature.size, group.max(initial=0) + 1))
        belongs[np.arange(self.feature.size), group[self.feature.ravel()]] = 1
        found = np.empty((len(rows), 1 + belongs.shape[1]))
        for start in range(0, len(rows), ROWS):
            values = rows[start : start + ROWS][:, self.feature]
            met = (values > self.low) & (values <= self.high)
            choice = met @ (1 << np.arange(width))
            shares = self.shares[np.arange(len(self.value)), choice]
            found[start : start + ROWS, 0] = met.all(axis=2) @ self.value
            found[start : start + ROWS, 1:] = shares.reshape(len(values), -1) @ belongs
        return found


def path_shares(value: np.ndarray, weight: np.ndarray) -> np.ndarray:
    """Shapley values of each leaf's features, for every choice of ranges met.

    ``weight`` has the share of training rows that stayed on the leaf's path at the splits on each feature.
    """
    width = weight.shape[1]
    met = np.arange(1 << width)[:, None] >> np.arange(width) & 1
    shares = np.empty((len(value), 1 << width, width))
    for feature in range(width):
        # Sums over all subsets of the other features, by size.
        sums = np.ones((len(value), 1 << width, 1))
        for other in set(range(width)) - {feature}:
            unknown = np.pad(sums, ((0, 0), (0, 0), (0, 1))) * weight[:, other, None, None]
            sums = unknown + np.pad(sums, ((0, 0), (0, 0), (1, 0))) * met[:, other, None]
        orders = [math.factorial(size) * math.factorial(width - size - 1) / math.factorial(width) for size in range(width)]
        shares[:, :, feature] = (met[:, feature] - weight[:, feature, None]) * (sums @ np.array(orders)) * value[:, None]
    return shares


def leaf_ranges(spark: SparkSession, path: str, tree_weights: list[float]) -> list[tuple[int, float, dict[int, tuple[float, float, float]]]]:
    """Tree, value and ranges of every leaf of a saved model; the values of the leaves reached add up to the margin.

    A range has its lower end (excluded), its upper end, and the share of
    training rows that stayed on the leaf's path at the splits on that feature.
    """
    nodes: dict[int, dict[int, tuple]] = {}
    # One row per node of the model.
    for tree, node in spark.read.parquet(f"{path}/data").select("treeID", "nodeData").collect():
        nodes.setdefault(tree, {})[node["id"]] = node
    leaves = []

    def walk(number: int, node, ranges: dict[int, tuple[float, float, float]]) -> None:
        tree = nodes[number]
        if node["leftChild"] < 0:
            leaves.append((number, node["prediction"] * tree_weights[number], ranges))
            return
        split = node["split"]
        if split["numCategories"] >= 0:
            raise ValueError("only splits on numbers can be explained")
        feature, threshold = split["featureIndex"], split["leftCategoriesOrThreshold"][0]
        low, high, weight = ranges.get(feature, (-math.inf, math.inf, 1.0))
        for child, low, high in ((node["leftChild"], low, min(high, threshold)), (node["rightChild"], max(low, threshold), high)):
            taken = tree[child]["rawCount"] / node["rawCount"]
            walk(number, tree[child], {**ranges, feature: (low, high, weight * taken)})

    for number, members in nodes.items():
        walk(number, members[0], {})
    return leaves


def read_leaves(spark: SparkSession, path: str, tree_weights: list[float]) -> Leaves:
    """The leaves of a saved model; their values add up to the margin that the trees give."""
    leaves = [(value, ranges) for _, value, ranges in leaf_ranges(spark, path, tree_weights)]
    width = max(1, *[len(ranges) for _, ranges in leaves])
    filled = [[*((f, *r) for f, r in ranges.items()), *[(0, -math.inf, math.inf, 1.0)] * (width - len(ranges))] for _, ranges in leaves]
    feature, low, high, weight = np.moveaxis(np.array(filled), 2, 0)
    value = np.array([value for value, _ in leaves])
    return Leaves(feature.astype(int), low, high, value, path_shares(value, weight))
