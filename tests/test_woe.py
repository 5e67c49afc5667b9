"""The weight-of-evidence scorecard against bins recomputed in pandas."""

from __future__ import annotations

import numpy as np
import pandas as pd

from riskloom.operators.woe import WoeBins, fit_woe
from riskloom.plans import training


def _expected(train, numeric, categorical, label):
    low, high = (train[label] == 0).sum(), (train[label] == 1).sum()
    rows = []
    for name in [*numeric, *categorical]:
        if name in numeric:
            cuts = np.unique(np.quantile(train[name].dropna(), np.arange(1, 10) / 10))
            slots = pd.Series(np.searchsorted(cuts, train[name]), index=train.index)[train[name].notna()]
        else:
            slots = train[name]
        groups = train.groupby(slots)[label].agg(["size", "sum"])
        if name == "Most_Used_Pricing":
            groups = groups.sort_index(key=lambda keys: keys.str.replace("Missing", "99").astype(int))
        g, h = groups["size"] - groups["sum"], groups["sum"]
        woe = np.log((g + 0.5) / (low + 0.5) / ((h + 0.5) / (high + 0.5)))
        iv = ((g / low - h / high) * woe).sum()
        for number, slot in enumerate(groups.index, 1):
            upper = cuts[int(slot)] if name in numeric and number < len(groups) else None
            rows.append((name, number, upper, None if name in numeric else slot, *groups.loc[slot], woe[slot], iv))
    return rows


def _same(found, expected):
    assert [tuple(r)[:2] + tuple(r)[3:6] for r in found] == [r[:2] + r[3:6] for r in expected]
    for column in (2, 6, 7):
        assert np.allclose([r[column] or 0 for r in found], [r[column] or 0 for r in expected], rtol=1e-9, atol=1e-12)


def test_bins_of_ties_and_missing_values(spark, scratch_dir):
    chance = np.random.default_rng(1)
    table = pd.DataFrame({
        "CustomerId": [f"c{i}" for i in range(200)], "x": np.where(chance.random(200) < 0.4, 1.0, chance.integers(0, 9, 200)),
        "same": 5.0, "Most_Used_Pricing": chance.choice(["2", "10", "Missing"], 200), "y": chance.integers(0, 2, 200),
    })
    table.loc[:9, "x"] = None
    customers = spark.createDataFrame(table.astype(object).where(table.notna(), None), "CustomerId string, x double, same double, Most_Used_Pricing string, y int")
    bins = fit_woe(customers, "y", ["x", "same"], ["Most_Used_Pricing"])
    _same(bins.rows, _expected(table, ["x", "same"], ["Most_Used_Pricing"], "y"))
    bins.save(spark, f"{scratch_dir}/bins")
    new = spark.createDataFrame([(1.0, 7.0, "2"), (None, None, "never seen"), (99.0, 5.0, None)], "x double, same double, Most_Used_Pricing string")
    weights = {(r.feature, r.bin): r.woe for r in bins.rows}
    first, unseen, high = WoeBins.load(spark, f"{scratch_dir}/bins").transform(new, []).collect()
    last = max(r.bin for r in bins.rows if r.feature == "x")
    uppers = [r.upper for r in bins.rows if r.feature == "x"][:-1]
    assert first["x"] == weights["x", int(np.searchsorted(uppers, 1.0)) + 1] and first["Most_Used_Pricing"] == weights["Most_Used_Pricing", 1]
    assert tuple(unseen) == (0.0, 0.0, 0.0) and high["x"] == weights["x", last]


def test_scorecard_is_saved_and_ranks_customers(spark, sf001, scratch_dir):
    card = training.train_woe_scorecard(spark, sf001, scratch_dir).toPandas()
    assert card["feature"].nunique() == 9 and not card[["woe", "iv", "coefficient"]].isna().any().any()
    assert not card.duplicated(["feature", "bin"]).any()
    assert spark.read.parquet(f"{scratch_dir}/metrics").first()["roc_auc"] >= 0.9
    customers = spark.read.parquet(f"{scratch_dir}/target/features/customer_rfm")
    scored = training.score_with_woe(spark, customers, scratch_dir)
    assert scored.count() == customers.count() and scored.where("high_risk_probability is null").isEmpty()
    # Scores are the sum of coefficient and weight over a customer's bins.
    row = customers.limit(1).first()
    total = spark.read.parquet(f"{scratch_dir}/model/model/data").first()["interceptVector"][0]
    for _, bins in card.sort_values("bin").groupby("feature"):
        value = row[bins["feature"].iloc[0]]
        inside = bins["value"] == value if bins["value"].notna().any() else bins["upper"].fillna(np.inf) >= value
        total += (bins["woe"] * bins["coefficient"])[inside].iloc[:1].sum()
    found = scored.where(scored["CustomerId"] == row["CustomerId"]).first()["high_risk_probability"]
    assert abs(found - 1 / (1 + np.exp(-total))) <= 1e-4
