"""Fits and pipelines on the sf0.01 tables: invariants and quality, not equality."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.operators import metrics, models, sampling, segments
from riskloom.plans import customers, features, segments as segment_plans, training


@pytest.fixture(scope="module")
def scaled(spark, sf001):
    customers = features._customers(spark, sf001, features.DEFAULT_SNAPSHOT)
    return features.fit_feature_model(customers, categorical=False).transform_numeric(customers)


@pytest.fixture(scope="module")
def restarts(scaled):
    points = segments.segment_points(scaled)
    return points, segments.kmeans_restarts(points, seeds=(42, 43, 44))


def test_kmeans_assignments_are_nearest_to_cluster_means(spark, restarts):
    points, runs = restarts
    best = segments.best_restart(runs)
    assert best.cost == min(r.cost for r in runs)
    assigned = segments.assign_segments(best.model, points)
    pdf = points.join(assigned, "CustomerId").select("cluster", "features").toPandas()
    x = np.array([v.toArray() for v in pdf["features"]])
    labels = pdf["cluster"].to_numpy()
    assert len(set(labels)) == 3
    means = np.array([x[labels == k].mean(axis=0) for k in range(3)])
    d = ((x[:, None, :] - means[None, :, :]) ** 2).sum(axis=2)
    own = d[np.arange(len(x)), labels]
    assert np.all(own <= d.min(axis=1) + 1e-9)
    assert math.isclose(own.sum(), best.cost, rel_tol=1e-6)


def test_kmeans_ignores_row_order(spark, scaled):
    a = segments.segment_points(scaled)
    b = segments.segment_points(scaled.orderBy(F.desc("CustomerId")).repartition(5))
    ra = segments.kmeans_restarts(a, seeds=(42,))[0]
    rb = segments.kmeans_restarts(b, seeds=(42,))[0]
    assert math.isclose(ra.cost, rb.cost, rel_tol=1e-12)


def test_logistic_gradient_near_zero(spark, sf001):
    target = segment_plans.build_proxy_target_to(spark, sf001, seeds=(42, 43))
    table = spark.read.parquet(target.model_ready)
    feats = features.CustomerFeatureModel.load(target.features.transform).numeric()
    C = 1.0
    fit = models.fit_logistic(table, feats, C=C, tol=1e-10)
    pdf = table.select(*feats, "is_high_risk").toPandas()
    x = pdf[feats].to_numpy(dtype=float)
    y = pdf["is_high_risk"].to_numpy(dtype=float)
    w = fit.model.coefficients.toArray()
    b = fit.model.intercept
    p = 1 / (1 + np.exp(-(x @ w + b)))
    grad_w = w + C * x.T @ (p - y)
    grad_b = C * (p - y).sum()
    scale = max(1.0, np.abs(w).max())
    assert np.abs(grad_w).max() < 1e-3 * scale and abs(grad_b) < 1e-3 * scale


def test_end_to_end_quality(spark, sf001, scratch_dir):
    scores = training.credit_risk_end_to_end(spark, sf001, scratch_dir).toPandas()
    assert scores["model_used"].nunique() == 1
    agree = (scores["predicted_class"] == scores["is_high_risk"]).mean()
    assert agree >= 0.95
    assert scores["high_risk_probability"].between(0, 1).all()
    metrics_table = spark.read.parquet(f"{scratch_dir}/metrics").toPandas()
    assert set(metrics_table["model"]) == {"logistic_regression", "boosted_trees"}
    assert (metrics_table["roc_auc"] >= 0.95).all() and (metrics_table["accuracy"] >= 0.9).all()
    reloaded = models.RiskModel.load(spark, f"{scratch_dir}/chosen_model")
    assert reloaded.name == scores["model_used"].iloc[0]


def test_segments_are_numbered_from_worst_to_best(spark, sf0001):
    found = segment_plans.segment_customers(spark, sf0001)
    means = found.join(customers.customer_rfm(spark, sf0001), "CustomerId").groupBy("cluster").agg(
        F.avg("Recency").alias("r"), F.avg("Frequency").alias("f"), F.avg("Total_Value").alias("v"))
    rows = sorted(means.collect(), key=lambda row: (-row["r"], row["f"], row["v"]))
    assert [row["cluster"] for row in rows] == [0, 1, 2]


def test_restart_costs_keep_the_cheapest(spark, sf0001):
    rows = segment_plans.kmeans_restart_costs(spark, sf0001).collect()
    kept = [row for row in rows if row["kept"]]
    assert [row["seed"] for row in rows] == list(segments.DEFAULT_SEEDS) and len(kept) == 1
    assert kept[0]["cost"] == min(row["cost"] for row in rows)


def test_tuning_scores_match_separate_fits(spark):
    values = np.random.default_rng(5).normal(size=(90, 2))
    rows = [(f"c{i}", float(a), float(b), int(a + b / 2 + (i % 5 - 2) / 2 > 0), i % 3) for i, (a, b) in enumerate(values)]
    folded = spark.createDataFrame(rows, "CustomerId string, a double, b double, is_high_risk int, fold int")
    grid = (0.01, 10.0)
    table, chosen = models.tune_logistic(folded, ["a", "b"], grid=grid)
    means = {}
    for c in grid:
        areas = []
        for fold in range(3):
            model = models.fit_logistic(folded.where(F.col("fold") != fold), ["a", "b"], C=c, tol=models.TUNING_TOL)
            held = model.score(folded.where(F.col("fold") == fold)).select("is_high_risk", "probability").toPandas()
            high, low = (held.loc[held["is_high_risk"] == y, "probability"].to_numpy() for y in (1, 0))
            areas.append(((high[:, None] > low) + (high[:, None] == low) / 2).mean())
        means[c] = np.mean(areas)
    assert {row["C"]: pytest.approx(row["mean_auc"]) for row in table.collect()} == means
    assert chosen == max(grid, key=means.get)
