"""Feature scaling and encoding: reference SQL, fixed small cases and save/load."""

from __future__ import annotations

import math
import os

import pytest

from riskloom.operators.features import CustomerFeatureModel, CustomerFeatureScaler
from riskloom.plans import features
from tests.compare import assert_same, duckdb_result


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_scaled_matches_sql(spark, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(
        features.scaled_rfm_features(spark, tables),
        duckdb_result(tables, features.SCALED_RFM_FEATURES_SQL),
        rel=1e-7,
        abs_tol=1e-7,
    )


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_one_hot_matches_sql(spark, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(features.one_hot_categories(spark, tables), duckdb_result(tables, features.ONE_HOT_CATEGORIES_SQL))


def _customers(spark):
    # Made-up customers: a refund, a single payment, tied and missing
    # categories, a payment after the snapshot and no money at all.
    rows = [
        ("C1", 9, 3, 1600.0, 533.333333, 600.0, 1200.0, "ch2", "airtime", "2"),
        ("C2", 0, 1, 500.0, 500.0, 0.0, 500.0, "ch3", "tv", "0"),
        ("C3", -1, 2, 400.0, 200.0, 141.421356, 400.0, "ch1", "Missing", "2"),
        ("C4", 30, 1, 0.0, None, 0.0, 0.0, "ch1", "tv", "1"),
    ]
    schema = (
        "CustomerId string, Recency bigint, Frequency bigint, Total_Value double, Avg_Value double, "
        "Std_Amount double, Total_Amount double, Most_Used_Channel string, Most_Used_Category string, "
        "Most_Used_Pricing string"
    )
    return spark.createDataFrame(rows, schema)


def test_population_scaling_and_vocabulary(spark):
    model = CustomerFeatureScaler().fit(_customers(spark))
    out = {r["CustomerId"]: r for r in model.transform(_customers(spark)).collect()}
    expected = {"C1": -0.040129, "C2": -0.762444, "C3": -0.842701, "C4": 1.645273}
    for k, v in expected.items():
        assert math.isclose(out[k]["Recency"], v, abs_tol=1e-6)
    assert out["C4"]["Avg_Value"] is None
    assert model.feature_names()[6:] == [
        "Most_Used_Channel_ch1", "Most_Used_Channel_ch2", "Most_Used_Channel_ch3",
        "Most_Used_Category_Missing", "Most_Used_Category_airtime", "Most_Used_Category_tv",
        "Most_Used_Pricing_0", "Most_Used_Pricing_1", "Most_Used_Pricing_2",
    ]


def test_constant_and_two_point_columns(spark):
    df = spark.createDataFrame([("a", 1.0, 5.0), ("b", 3.0, 5.0)], "CustomerId string, Recency double, Std_Amount double")
    model = CustomerFeatureScaler(categoricalColumns=[]).fit(df)
    got = {r["CustomerId"]: (r["Recency"], r["Std_Amount"]) for r in model.transform(df).collect()}
    assert got == {"a": (-1.0, 0.0), "b": (1.0, 0.0)}


def test_pricing_order_puts_missing_last(spark):
    from riskloom.operators.features import vocabulary_order

    assert vocabulary_order("Most_Used_Pricing", ["Missing", "10", "2", "0"]) == ["0", "2", "10", "Missing"]


def test_saved_transform_encodes_unseen_as_zero(spark, scratch_dir):
    model = CustomerFeatureScaler().fit(_customers(spark))
    path = os.path.join(scratch_dir, "transform")
    model.write().overwrite().save(path)
    loaded = CustomerFeatureModel.load(path)
    assert loaded.feature_names() == model.feature_names()
    fresh = spark.createDataFrame(
        [("C9", 3, 2, 10.0, 5.0, 1.0, 10.0, "ch9", "tv", "4")],
        _customers(spark).schema,
    )
    row = loaded.transform(fresh).first()
    assert row["Most_Used_Channel_ch1"] == row["Most_Used_Channel_ch2"] == row["Most_Used_Channel_ch3"] == 0.0
    assert row["Most_Used_Category_tv"] == 1.0
    assert all(row[f"Most_Used_Pricing_{v}"] == 0.0 for v in ["0", "1", "2"])


def test_missing_saved_transform_fails_clearly(spark, scratch_dir):
    from riskloom.sources.tables import MissingTableError

    with pytest.raises(MissingTableError):
        features.load_feature_model(os.path.join(scratch_dir, "absent"))


def test_build_features_writes_all_tables(spark, sf0001, scratch_dir):
    where = features.build_customer_features_to(spark, sf0001, scratch_dir)
    feats = spark.read.parquet(where.features)
    customers = spark.read.parquet(where.customers)
    assert feats.count() == customers.count()
    model = CustomerFeatureModel.load(where.transform)
    assert feats.columns == ["CustomerId"] + model.feature_names()


def test_wide_features_agree_with_long_one_hot_and_scaled(spark, sf001, scratch_dir):
    where = features.build_customer_features_to(spark, sf001, scratch_dir)
    wide = spark.read.parquet(where.features).toPandas().set_index("CustomerId").sort_index()
    scaled = features.scaled_rfm_features(spark, sf001).toPandas().set_index("CustomerId").sort_index()
    for c in scaled.columns:
        assert ((wide[c] - scaled[c]).abs().fillna(0) < 1e-9).all()
    long = features.one_hot_categories(spark, sf001).toPandas()
    pivot = long.pivot(index="CustomerId", columns="feature", values="value").sort_index()
    for c in pivot.columns:
        assert (wide[c] == pivot[c]).all()
    for prefix in ("Most_Used_Channel_", "Most_Used_Category_", "Most_Used_Pricing_"):
        cols = [c for c in wide.columns if c.startswith(prefix)]
        assert (wide[cols].sum(axis=1) == 1.0).all()


def test_saved_transform_against_brute_force(spark, sf001, scratch_dir):
    import datetime as dt

    import numpy as np

    from riskloom.operators import ingest, rfm
    from riskloom.plans.landing import load_payments

    cutoff = dt.datetime(2018, 12, 1, tzinfo=dt.timezone.utc)
    got = features.apply_saved_feature_transform(spark, sf001, scratch_dir, cutoff).toPandas().set_index("CustomerId")
    accepted = ingest.accepted_payments(load_payments(spark, sf001))
    early = rfm.customer_rfm(accepted.filter(accepted.IngestedAt < cutoff)).toPandas()
    full = rfm.customer_rfm(accepted).toPandas().set_index("CustomerId")
    assert set(got.index) == set(full.index)
    for c in ["Recency", "Frequency", "Total_Value", "Avg_Value", "Std_Amount", "Total_Amount"]:
        fit = early[c].astype(float)
        cur = full[c].astype(float)
        if c in ("Frequency", "Total_Value", "Avg_Value"):
            fit, cur = np.log1p(fit), np.log1p(cur)
        fit = fit.dropna()
        scale = fit.std(ddof=0) if fit.max() != fit.min() else 1.0
        want = (cur - fit.mean()) / scale
        diff = (got[c] - want.reindex(got.index)).abs()
        assert (diff.fillna(0) < 1e-9).all(), c
    fitted = {c: set(early[c]) for c in ["Most_Used_Channel", "Most_Used_Category", "Most_Used_Pricing"]}
    onehot = [c for c in got.columns if c.startswith("Most_Used_")]
    assert len(onehot) == sum(len(v) for v in fitted.values())
    for cid, row in full.iterrows():
        for col, vocab in fitted.items():
            cols = [f"{col}_{v}" for v in vocab]
            expected = 1.0 if row[col] in vocab else 0.0
            assert got.loc[cid, cols].sum() == expected


def test_category_names_with_dots_and_backticks(spark, scratch_dir):
    from riskloom.operators import models, segments as seg

    # Made-up customers whose category text holds a dot, a space and a backtick.
    rows = [(f"C{i}", i % 7, i % 5 + 1, 100.0 * i, 10.0 + i, 1.0 * (i % 3), 50.0 * i, "ch", cat, "2")
            for i, cat in enumerate(["tv.subscription", "bill payment", "odd`name"] * 4)]
    df = spark.createDataFrame(rows, _customers(spark).schema)
    model = CustomerFeatureScaler().fit(df)
    wide = model.transform_with(df, {"Recency": "raw_Recency"})
    points = seg.segment_vectors(wide, carry=[c for c in wide.columns if c != "CustomerId"])
    run = seg.kmeans_restarts(points, seeds=(42,))[0]
    assigned = seg.assign_segments(run.model, points, carry=model.feature_names())
    assert "Most_Used_Category_tv.subscription" in assigned.columns and assigned.count() == len(rows)
    scored = models.scorecard("t", model.feature_names(), [0.1] * len(model.feature_names()), 0.0).score(wide)
    assert scored.filter("probability IS NULL").count() == 0
