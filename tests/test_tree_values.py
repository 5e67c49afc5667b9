"""Contributions in boosted trees against all subsets of the columns."""

from __future__ import annotations

import math
import random
from itertools import combinations

from riskloom.operators import explain, models
from riskloom.plans import review

NAMES = ["Recency", "Frequency", "Most_Used_Channel_x.1", "Most_Used_Channel_y"]


def _worth(tree, node, row, known):
    """What a tree gives while only some columns are known."""
    if node["leftChild"] < 0:
        return node["prediction"]
    feature, threshold = node["split"]["featureIndex"], node["split"]["leftCategoriesOrThreshold"][0]
    left, right = tree[node["leftChild"]], tree[node["rightChild"]]
    if feature in known:
        return _worth(tree, left if row[feature] <= threshold else right, row, known)
    return sum(_worth(tree, side, row, known) * side["rawCount"] for side in (left, right)) / node["rawCount"]


def test_contributions_equal_those_of_all_subsets(spark, scratch_dir):
    chance = random.Random(4)
    rows = []
    for i in range(400):
        x, y, channel = chance.gauss(0, 1), chance.randrange(5), chance.random() < 0.5
        rows.append((f"c{i:03}", x if i else None, float(y), float(channel), float(not channel), int(x + y * channel + chance.gauss(0, 1) > 1.5)))
    table = spark.createDataFrame(rows, f"CustomerId string, {', '.join(f'`{name}` double' for name in NAMES)}, is_high_risk int")
    model = models.fit_boosted_trees(table, NAMES, maxIter=4, maxDepth=4)
    model.save(spark, f"{scratch_dir}/m")
    found = explain.tree_contributions(table, model, f"{scratch_dir}/m").toPandas()
    trees = {}
    for tree, node in spark.read.parquet(f"{scratch_dir}/m/model/data").collect():
        trees.setdefault(tree, {})[node["id"]] = node
    odds = {r["CustomerId"]: r["probability"] for r in model.score(table).collect()}

    for customer, *values, _ in rows[:12]:
        values = [value or 0.0 for value in values]
        worth = {
            known: sum(2 * weight * _worth(trees[t], trees[t][0], values, known) for t, weight in enumerate(model.model.treeWeights))
            for size in range(5) for known in combinations(range(4), size)
        }
        shares = [
            sum(
                math.factorial(len(known)) * math.factorial(3 - len(known)) / 24 * (worth[tuple(sorted((*known, i)))] - value)
                for known, value in worth.items() if i not in known
            )
            for i in range(4)
        ]
        mine = found[found["CustomerId"] == customer].set_index("feature")
        want = {"Recency": shares[0], "Frequency": shares[1], "Most_Used_Channel": shares[2] + shares[3]}
        for name, share in want.items():
            assert math.isclose(mine.loc[name, "contribution"], share, abs_tol=1e-9)
        assert list(mine.sort_values("rank").index) == sorted(want, key=lambda name: (-mine.loc[name, "contribution"], name))
        assert math.isclose(mine["log_odds"].iloc[0], worth[0, 1, 2, 3], abs_tol=1e-9)
        assert math.isclose(1 / (1 + math.exp(-mine["log_odds"].iloc[0])), odds[customer], rel_tol=1e-9)


def test_boosted_scores_add_up(spark, sf0001):
    found = review.explain_boosted_scores(spark, sf0001).toPandas()
    customers = found.groupby("CustomerId")
    assert (customers.size() == 9).all() and (customers["log_odds"].nunique() == 1).all()
    rest = customers["log_odds"].first() - customers["contribution"].sum()
    assert rest.max() - rest.min() < 1e-6


def test_customers_are_explained_on_all_cores(spark):
    from riskloom.config import spread_rows

    table = spark.range(100).coalesce(1)
    assert spread_rows(table, "id").rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
