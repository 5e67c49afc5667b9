"""Simple linear stand-ins for a risk model, one around each customer.

Every feature of a customer is either kept or replaced by its typical value,
which gives 2^n variants for n features. A variant weighs half as much for each
feature replaced. The stand-in is the weighted least-squares fit of the
variants' log odds by an intercept and one effect per kept feature.

With these weights the features are kept independently of each other, two times
in three. A feature's least-squares effect is then the mean difference that
keeping it makes, so that sums over a customer's variants are all that the fit
needs.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.config import job_folder, spread_rows
from riskloom.functions.names import column
from riskloom.operators.explain import feature_groups
from riskloom.operators.models import RiskModel
from riskloom.operators.tree_values import leaf_ranges

# Weighted share of variants that keep a feature, and the variance of that choice.
KEPT = 2 / 3
SPREAD = KEPT * (1 - KEPT)

# Customers explained at a time.
ROWS = 8
ALL_LEAVES = ~np.uint64(0)


def typical_values(table: DataFrame, names: list[str]) -> list[float]:
    """Mean of each number; of one-hot columns, 1 for the most frequent category and 0 for the others.

    The columns of a category are in the order of its values, and ties go to the first.
    """
    means = table.agg(*[F.avg(F.coalesce(column(name).cast("double"), F.lit(0.0))).alias(f"m{i}") for i, name in enumerate(names)]).first()
    typical = [mean or 0.0 for mean in means]
    for feature, members in feature_groups(names).items():
        if [names[i] for i in members] != [feature]:
            most = max(members, key=lambda i: (typical[i], -i))
            for i in members:
                typical[i] = float(i == most)
    return typical


@dataclass
class LinearOdds:
    """Log odds of a logistic model."""

    weights: np.ndarray

    def variants(self, own: np.ndarray, typical: np.ndarray, groups: list[list[int]]) -> np.ndarray:
        added = (own - typical) * self.weights
        return _kept(len(groups)) @ np.stack([added[:, members].sum(axis=1) for members in groups])


@dataclass
class TreeOdds:
    """Log odds of boosted trees, with the leaves of each tree as bits of one or more words.

    ``allowed`` has, per feature, the leaves open to values between two of its
    ``thresholds``. What is left of a tree once all features have spoken is the
    leaf that it reaches. ``values`` has the leaves' values by word and bit, after
    a 0 for words without a leaf.
    """

    thresholds: list[np.ndarray]
    allowed: list[np.ndarray]
    values: np.ndarray

    def variants(self, own: np.ndarray, typical: np.ndarray, groups: list[list[int]]) -> np.ndarray:
        rows = np.vstack([typical, own])
        left = np.full((1, len(own), len(self.values)), ALL_LEAVES)
        for members in groups:
            allowed = np.bitwise_and.reduce([self.allowed[i][np.searchsorted(self.thresholds[i], rows[:, i])] for i in members])
            left = np.concatenate([left & allowed[0], left & allowed[1:]])
        # A word with one bit is a power of two, whose exponent tells the bit.
        place = np.frexp(left.astype(np.float64))[1]
        place += np.arange(len(self.values), dtype=place.dtype) * self.values.shape[1]
        margin = self.values.ravel().take(place).sum(axis=2)
        return margin - margin[0]


def tree_odds(spark: SparkSession, model: RiskModel) -> TreeOdds:
    """The boosted trees in the form that scores all variants of a customer together."""
    path = job_folder(spark, "explained_trees")
    model.model.write().save(path)
    # The trees' margin is half the log odds.
    leaves = leaf_ranges(spark, path, [2 * weight for weight in model.model.treeWeights])
    bounds = [{end for _, _, ranges in leaves if i in ranges for end in ranges[i][:2] if math.isfinite(end)} for i in range(len(model.features))]
    thresholds = [np.array(sorted(ends)) for ends in bounds]
    seen: dict[int, int] = {}
    words: dict[tuple[int, int], int] = {}
    places = []
    for tree, _, _ in leaves:
        seen[tree] = seen.get(tree, -1) + 1
        word, bit = divmod(seen[tree], 64)
        places.append((words.setdefault((tree, word), len(words)), bit))
    values = np.zeros((len(words), 65))
    used = np.zeros(len(words), np.uint64)
    for (word, bit), (_, value, _) in zip(places, leaves):
        values[word, bit + 1] = value
        used[word] |= np.uint64(1 << bit)
    allowed = [np.tile(used, (len(ends) + 1, 1)) for ends in thresholds]
    for (word, bit), (_, _, ranges) in zip(places, leaves):
        others = ~np.uint64(1 << bit)
        for i, (low, high, _) in ranges.items():
            first = np.searchsorted(thresholds[i], low, side="right")
            last = np.searchsorted(thresholds[i], high)
            allowed[i][:first, word] &= others
            allowed[i][last + 1 :, word] &= others
    return TreeOdds(thresholds, allowed, values)


def _kept(features: int) -> np.ndarray:
    """Per variant, 1 for each feature that it keeps and 0 for the others."""
    return np.arange(1 << features)[:, None] >> np.arange(features) & 1


def linear_fits(odds: np.ndarray, features: int) -> np.ndarray:
    """Per customer the fit of the stand-in, then each feature's effect, from the log odds by variant and customer.

    They are measured from the variant that keeps nothing, so equal ones are exactly 0.
    """
    weight = np.where(_kept(features), KEPT, 1 - KEPT).prod(axis=1)
    effects = np.empty((features, odds.shape[1]))
    for number in range(features):
        # Variants in pairs that differ in this feature only.
        pairs = odds.reshape(-1, 2, 1 << number, odds.shape[1])
        shared = weight.reshape(-1, 2, 1 << number).sum(axis=1)
        effects[number] = np.einsum("ab,abc->c", shared, pairs[:, 1] - pairs[:, 0])
    variance = weight @ (odds - weight @ odds) ** 2
    same = ~odds.any(axis=0)
    fit = np.minimum(SPREAD * (effects**2).sum(axis=0) / np.where(same, 1.0, variance), 1.0)
    return np.vstack([np.where(same, 1.0, fit), effects]).T


def surrogate_effects(table: DataFrame, model: RiskModel, key: str = "CustomerId") -> DataFrame:
    """Per customer and feature: its effect in the stand-in, and the share of the log odds' variance that the stand-in explains.

    ``table`` has one row per customer. Absent values count as 0, as in scoring.
    The share is 1 where the log odds are the same for all variants. The variants
    of a customer are scored together, so they never become rows.
    """
    spark = table.sparkSession
    groups = feature_groups(model.features)
    odds = tree_odds(spark, model) if model.kind == "boosted_trees" else LinearOdds(model.model.coefficients.toArray())
    shared = spark.sparkContext.broadcast((odds, np.array(typical_values(table, model.features)), list(groups.values())))

    def explained(rows: pa.Array) -> pa.Array:
        odds, typical, groups = shared.value
        own = rows.flatten().to_numpy().reshape(len(rows), -1)
        found = np.empty((len(own), 1 + len(groups)))
        for start in range(0, len(own), ROWS):
            found[start : start + ROWS] = linear_fits(odds.variants(own[start : start + ROWS], typical, groups), len(groups))
        return pa.FixedSizeListArray.from_arrays(found.ravel(), found.shape[1]).cast(pa.list_(pa.float64()))

    own = F.array(*[F.coalesce(column(name).cast("double"), F.lit(0.0)) for name in model.features])
    found = spread_rows(table, key).select(key, F.arrow_udf(explained, "array<double>")(own).alias("found"))
    terms = F.array(*[F.struct(F.lit(name).alias("feature"), F.get("found", F.lit(i)).alias("effect")) for i, name in enumerate(groups, 1)])
    return found.select(key, F.get("found", F.lit(0)).alias("fit"), F.explode(terms).alias("term")).select(key, "term.feature", "term.effect", "fit")
