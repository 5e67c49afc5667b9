"""Linear stand-ins against least squares over all variants of a customer."""

from __future__ import annotations

import itertools

import numpy as np
import pytest

from riskloom.operators import explain, models, surrogate
from riskloom.plans import review

NAMES = ["Recency", "Frequency", "Most_Used_Channel_a", "Most_Used_Channel_b", "Total_Value"]


@pytest.fixture(scope="module")
def table(spark):
    chance = np.random.default_rng(5)
    numbers = chance.normal(size=(80, 3)).round(2)
    channel = chance.integers(0, 2, 80)
    label = (numbers[:, 0] * numbers[:, 1] + channel > 0.4).astype(int)
    rows = [(f"c{i:02}", n[0], n[1], float(c == 0), float(c == 1), n[2], y) for i, (n, c, y) in enumerate(zip(numbers.tolist(), channel, label.tolist()))]
    schema = "CustomerId string, " + ", ".join(f"{name} double" for name in NAMES) + ", is_high_risk int"
    return spark.createDataFrame(rows, schema).cache()


def _least_squares(spark, table, model):
    """Effects and fit per customer, from a regression on the variants' probabilities."""
    data = table.toPandas().set_index("CustomerId")[NAMES]
    typical = data.mean()
    channels = NAMES[2:4]
    most = typical[channels].idxmax()
    typical[channels] = [float(name == most) for name in channels]
    groups = [["Recency"], ["Frequency"], channels, ["Total_Value"]]
    masks = np.array(list(itertools.product([0, 1], repeat=4)))
    rows = []
    for customer, own in data.iterrows():
        for number, mask in enumerate(masks):
            variant = typical.copy()
            for keep, members in zip(mask, groups):
                if keep:
                    variant[members] = own[members]
            rows.append((customer, number, *map(float, variant)))
    schema = "CustomerId string, number int, " + ", ".join(f"{name} double" for name in NAMES)
    scored = model.score(spark.createDataFrame(rows, schema)).select("CustomerId", "number", "probability").toPandas()
    weight = 0.5 ** (4 - masks.sum(axis=1))
    found = {}
    for customer, part in scored.groupby("CustomerId"):
        p = part.sort_values("number")["probability"].to_numpy()
        odds = np.log(p / (1 - p))
        design = np.column_stack([np.ones(len(masks)), masks])
        root = np.sqrt(weight)
        solution = np.linalg.lstsq(design * root[:, None], odds * root, rcond=None)[0]
        spread = np.average((odds - np.average(odds, weights=weight)) ** 2, weights=weight)
        left = np.average((odds - design @ solution) ** 2, weights=weight)
        found[customer] = (solution[1:], 1 - left / spread if spread > 1e-20 else 1.0)
    return found


@pytest.mark.parametrize("kind", ["logistic", "trees"])
def test_effects_equal_a_regression(spark, table, kind):
    model = models.fit_logistic(table, NAMES) if kind == "logistic" else models.fit_boosted_trees(table, NAMES, maxIter=5, maxDepth=3)
    found = surrogate.surrogate_effects(table, model).toPandas()
    want = _least_squares(spark, table, model)
    assert len(found) == 4 * len(want)
    for customer, part in found.groupby("CustomerId"):
        part = part.set_index("feature").loc[["Recency", "Frequency", "Most_Used_Channel", "Total_Value"]]
        assert np.allclose(part["effect"], want[customer][0], atol=1e-8)
        assert np.allclose(part["fit"], want[customer][1], atol=1e-8)


def test_logistic_effects_are_the_contributions(table):
    model = models.fit_logistic(table, NAMES)
    found = surrogate.surrogate_effects(table, model).toPandas().set_index(["CustomerId", "feature"])
    exact = explain.contributions(table, model).toPandas().set_index(["CustomerId", "feature"])["contribution"]
    assert np.allclose(found["fit"], 1)
    for feature in ("Recency", "Frequency", "Total_Value"):
        assert np.allclose(found["effect"].xs(feature, level=1).sort_index(), exact.xs(feature, level=1).sort_index())
    # Customers of the most frequent channel have the typical value.
    most = surrogate.typical_values(table, NAMES)[2:4].index(1.0)
    typical = [r["CustomerId"] for r in table.where(f"{NAMES[2 + most]} = 1").collect()]
    assert np.allclose(found["effect"].xs("Most_Used_Channel", level=1)[typical], 0)


def test_both_trained_models_are_explained(spark, sf0001, scratch_dir):
    found = review.surrogate_explanations(spark, sf0001, scratch_dir).toPandas()
    customers = spark.read.parquet(f"{scratch_dir}/target/model_ready").count()
    assert found.groupby("model").size().to_dict() == {"logistic_regression": 9 * customers, "boosted_trees": 9 * customers}
    assert np.allclose(found.loc[found["model"] == "logistic_regression", "fit"], 1)
    assert found["fit"].between(0, 1).all() and found["effect"].notna().all()


def test_variants_do_not_become_rows(table):
    model = models.fit_boosted_trees(table, NAMES, maxIter=2, maxDepth=2)
    plan = surrogate.surrogate_effects(table, model)._jdf.queryExecution().optimizedPlan().toString()
    assert "sequence" not in plan and "Aggregate" not in plan and plan.count("Generate") == 1
