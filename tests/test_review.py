"""Snapshots, drift, stability, score bands, explanations, back-test and request audit."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.operators import explain, features as feature_ops, models, scoring, segments
from riskloom.plans import customers, features, review, scoring as request_plans, segments as segment_plans
from tests.compare import assert_same, duckdb_result


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_customer_table_at_snapshots(spark, folder, request):
    tables = request.getfixturevalue(folder)
    assert_same(customers.customer_rfm_at_cutoffs(spark, tables), duckdb_result(tables, customers.CUSTOMER_RFM_AT_CUTOFFS_SQL))


def test_repeated_snapshot_counts_once(spark, sf0001):
    moment = dt.datetime(2018, 12, 20, tzinfo=dt.timezone.utc)
    once = customers.customer_rfm_at_cutoffs(spark, sf0001, (moment,)).count()
    assert customers.customer_rfm_at_cutoffs(spark, sf0001, (moment, moment)).count() == once > 0


def test_drift_against_pandas(spark, sf0001):
    report = features.feature_drift_report(spark, sf0001).toPandas().set_index("feature")
    everyone = customers.customer_rfm(spark, sf0001).toPandas()
    value = np.log1p(everyone["Total_Value"])
    assert math.isclose(report.loc["Total_Value", "new_mean"], value.mean(), rel_tol=1e-9)
    assert math.isclose(report.loc["Total_Value", "new_deviation"], value.std(ddof=0), rel_tol=1e-9)
    row = report.loc["Total_Value"]
    assert math.isclose(row["shift"], (row["new_mean"] - row["fitted_mean"]) / row["fitted_deviation"], rel_tol=1e-9, abs_tol=1e-12)
    for column in feature_ops.CATEGORICAL_FEATURES:
        shares = report[report.index.str.startswith(f"{column}_")]
        assert math.isclose(shares["new_mean"].sum(), 1) and math.isclose(shares["fitted_mean"].sum(), 1)


def test_new_category_is_outside_the_transform(spark):
    schema = "Recency long, Frequency long, Total_Value double, Avg_Value double, Std_Amount double, Total_Amount double, " \
             "Most_Used_Channel string, Most_Used_Category string, Most_Used_Pricing string"
    old = spark.createDataFrame([(1, 1, 1.0, None, 0.0, 1.0, "a", "x", "2")] * 2, schema)
    new = spark.createDataFrame([(3, 1, 1.0, 1.0, 0.0, 1.0, "b", "x", "2")], schema)
    found = feature_ops.population_shift(feature_ops.population_statistics(old), feature_ops.population_statistics(new))
    rows = {r["feature"]: r for r in found.collect()}
    assert (rows["Most_Used_Channel_b"]["in_transform"], rows["Most_Used_Channel_b"]["shift"]) == (False, 1.0)
    assert (rows["Most_Used_Channel_a"]["in_transform"], rows["Most_Used_Channel_a"]["shift"]) == (True, -1.0)
    assert rows["Recency"]["shift"] == 2.0 and rows["Avg_Value"]["shift"] is None


def test_transition_shares(spark):
    moves = [(0, 0), (0, 1), (2, 2), (2, 2), (None, 1), (0, None)]
    found = segments.transition_shares(spark.createDataFrame(moves, "before int, after int"), "before", "after").collect()
    rows = {(r["before"], r["after"]): r for r in found}
    assert rows[2, 2]["customers"] == 2 and rows[2, 2]["share"] == 0.5
    assert rows[None, 1]["share"] is None and {r["changed_share"] for r in found} == {0.25}
    alone = segments.transition_shares(spark.createDataFrame([(None, 1)], "before int, after int"), "before", "after").first()
    assert alone["share"] is None and alone["changed_share"] is None


def test_same_window_twice_is_stable(spark, sf0001):
    window = segment_plans.DEFAULT_WINDOWS[1]
    found = segment_plans.segment_stability(spark, sf0001, (window, window)).collect()
    assert {r["changed_share"] for r in found} == {0.0} and math.isclose(sum(r["share"] for r in found), 1)


@pytest.mark.parametrize("n", [3, 10, 23])
def test_bands_against_sorted_rows(spark, n):
    rows = [(f"c{i:02}", int(i % 3 == 0), round(i % 7 / 7, 3)) for i in range(n)]
    found = explain.risk_bands(spark.createDataFrame(rows, "CustomerId string, y int, probability double"), "y").collect()
    parts = [p for p in np.array_split(np.arange(n), 10) if len(p)]
    ordered = sorted(rows, key=lambda r: (-r[2], r[0]))
    got = sorted((r["band"], r["customers"], r["high_risk"], r["min_probability"]) for r in found)
    assert got == [(i + 1, len(p), sum(ordered[j][1] for j in p), min(ordered[j][2] for j in p)) for i, p in enumerate(parts)]
    last = max(found, key=lambda r: r["band"])
    assert last["high_risk_caught"] == 1 and last["low_risk_refused"] == 1


def test_contributions_add_up(spark):
    rows = [("a", 1.0, 1.0, 0.0, 1), ("b", 2.0, 0.0, 1.0, 0), ("c", None, 0.0, 1.0, 0), ("d", 4.0, 1.0, 0.0, 1)]
    names = ["Recency", "Most_Used_Channel_x.1", "Most_Used_Channel_y"]
    table = spark.createDataFrame(rows, "CustomerId string, Recency double, `Most_Used_Channel_x.1` double, Most_Used_Channel_y double, is_high_risk int")
    model = models.fit_logistic(table, names)
    found = explain.contributions(table, model).toPandas()
    assert set(found["feature"]) == {"Recency", "Most_Used_Channel"} and set(found["rank"]) == {1, 2}
    assert np.allclose(found.groupby("feature")["contribution"].mean(), 0)
    rest = found.groupby("CustomerId")["log_odds"].first() - found.groupby("CustomerId")["contribution"].sum()
    assert np.allclose(rest, rest.iloc[0])
    odds = {r["CustomerId"]: r["probability"] for r in model.score(table).collect()}
    for customer, value in found.groupby("CustomerId")["log_odds"].first().items():
        assert math.isclose(1 / (1 + math.exp(-value)), odds[customer], rel_tol=1e-9)


def test_request_audit(spark):
    # Made-up request bodies.
    bodies = [("a", '{"features": {"x": 1, "x": 3, "z": 5}}'), ("a", '{"features": {}}'), ("b", '{"features": {"X": 1}}'), ("a", "no")]
    requests = spark.createDataFrame(bodies, "CustomerId string, body string")
    table = spark.createDataFrame([("a", 1.0, None), ("q", 2.0, 2.0)], "CustomerId string, x double, y double")
    found = {r["feature"]: tuple(r)[1:] for r in scoring.audit_features(scoring.parse_requests(requests), table).collect()}
    assert found == {
        "x": (True, 1, 2, 2, 1.5), "y": (True, 0, 3, 0, None), "z": (False, 1, 2, 0, None), "X": (False, 1, 2, 0, None),
    }


def test_backtest_foresees_high_risk(spark, sf001, scratch_dir):
    forecast = review.backtest_risk_forecast(spark, sf001, scratch_dir)
    assert forecast.count() == forecast.select("CustomerId").distinct().count() > 0
    assert forecast.where(F.col("predicted_class") != (F.col("high_risk_probability") > 0.5).cast("int")).isEmpty()
    assert spark.read.parquet(f"{scratch_dir}/metrics").first()["roc_auc"] >= 0.8


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_request_tables_match_sql(spark, folder, request):
    tables = request.getfixturevalue(folder)
    assert_same(request_plans.validate_score_requests(spark, tables), duckdb_result(tables, request_plans.VALIDATE_SCORE_REQUESTS_SQL))
    assert_same(request_plans.align_request_features(spark, tables), duckdb_result(tables, request_plans.ALIGN_REQUEST_FEATURES_SQL))


def test_training_hands_over_its_hold_out(spark, scratch_dir):
    from riskloom.operators import sampling
    from riskloom.plans import training

    rows = [(f"c{i:03d}", float(i % 17), float(i), int(i % 3 == 0)) for i in range(90)]
    table = spark.createDataFrame(rows, "CustomerId string, Recency double, Frequency double, is_high_risk int")
    trained = training.train_models(spark, table, scratch_dir, c_grid=(1.0,), trees={"maxIter": 1})
    expected = sampling.stratified_split(table).where("part = 'test'").select(*table.columns)
    assert sorted(trained.hold_out.select(*table.columns).collect()) == sorted(expected.collect())
