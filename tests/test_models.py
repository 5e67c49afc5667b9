"""Metrics, splits, segment ranking, scorecards and request scoring on small built rows."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from riskloom.operators import metrics, models, sampling, scoring, segments


def _scores(spark, probs_pos, probs_neg):
    rows = [(f"p{i}", 1, p) for i, p in enumerate(probs_pos)] + [(f"n{i}", 0, p) for i, p in enumerate(probs_neg)]
    df = spark.createDataFrame(rows, "CustomerId string, label int, probability double")
    return df.withColumn("prediction", (F.col("probability") > 0.5).cast("int"))


@pytest.mark.parametrize(
    "pos,neg,expected",
    [
        ([0.9, 0.6, 0.4], [0.7, 0.6, 0.5, 0.2, 0.1], (0.625, 0.5, 2 / 3, 4 / 7, 0.7)),
        ([0.3] * 3, [0.3] * 5, (0.625, 0.0, 0.0, 0.0, 0.5)),
        ([0.0] * 3, [0.0] * 5, (0.625, 0.0, 0.0, 0.0, 0.0)),
    ],
)
def test_metric_cases(spark, pos, neg, expected):
    row = metrics.classification_metrics(_scores(spark, pos, neg)).first()
    for name, want in zip(metrics.METRIC_COLUMNS, expected):
        assert math.isclose(row[name], want, abs_tol=1e-9), (name, row[name], want)


def test_auc_null_for_one_class(spark):
    assert metrics.classification_metrics(_scores(spark, [0.2, 0.9], [])).first()["roc_auc"] is None


def test_grouped_auc_matches_brute_force(spark):
    import random

    rng = random.Random(7)
    rows = [(g, rng.randint(0, 1), round(rng.random(), 2)) for g in ("a", "b", "c") for _ in range(300)]
    df = spark.createDataFrame(rows, "model string, label int, probability double").withColumn(
        "prediction", (F.col("probability") > 0.5).cast("int"))
    got = {r["model"]: r["roc_auc"] for r in metrics.roc_auc(df, "label", "probability", ["model"], 5).collect()}
    for g in ("a", "b", "c"):
        pos = [p for m, y, p in rows if m == g and y == 1]
        neg = [p for m, y, p in rows if m == g and y == 0]
        brute = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg) / (len(pos) * len(neg))
        assert math.isclose(got[g], brute, rel_tol=1e-12)


def test_select_best_prefers_boosted_trees_on_ties(spark):
    df = spark.createDataFrame([("logistic_regression", 0.9), ("boosted_trees", 0.9), ("x", None)],
                               "model string, roc_auc double")
    assert metrics.select_best_model(df).first()["model"] == "boosted_trees"


def test_split_quotas_exact(spark):
    rows = [(f"c{i:02d}", 0) for i in range(18)] + [(f"d{i:02d}", 1) for i in range(5)]
    df = spark.createDataFrame(rows, "CustomerId string, is_high_risk int")
    split = sampling.stratified_split(df)
    counts = {(r["is_high_risk"], r["part"]): r["n"] for r in split.groupBy("is_high_risk", "part").agg(F.count("*").alias("n")).collect()}
    assert counts[(0, "test")] == 4 and counts[(1, "test")] == 1
    again = sampling.stratified_split(df.orderBy(F.desc("CustomerId")).repartition(3))
    assert sorted(split.collect()) == sorted(again.collect())


def test_split_refuses_single_member_class(spark):
    df = spark.createDataFrame([("a", 0), ("b", 0), ("c", 1)], "CustomerId string, is_high_risk int")
    with pytest.raises(ValueError):
        sampling.stratified_split(df)


def test_fold_sizes_balanced(spark):
    rows = [(f"c{i}", i % 2) for i in range(61)]
    folds = sampling.stratified_folds(spark.createDataFrame(rows, "CustomerId string, is_high_risk int"))
    sizes = {}
    for r in folds.groupBy("is_high_risk", "fold").agg(F.count("*").alias("n")).collect():
        sizes.setdefault(r["is_high_risk"], []).append(r["n"])
    for v in sizes.values():
        assert len(v) == 3 and max(v) - min(v) <= 1


def test_rank_segments_worst_first(spark):
    profile = spark.createDataFrame([(0, 30.0, 5.0, 900.0), (1, 30.0, 2.0, 5000.0), (2, 3.0, 1.0, 10.0)],
                                    "cluster int, Recency double, Frequency double, Total_Value double")
    ranks = {r["cluster"]: r["rank"] for r in segments.rank_segments(profile).collect()}
    assert ranks == {1: 1, 0: 2, 2: 3}


# Made-up scoring requests for a two-feature test model (weights 1 and -2).
REQUESTS = [
    (1, '{"features": {"a": 2, "b": 0.5}}', 0.7311, 1),
    (2, '{"features": {"b": 1, "extra": 9}}', 0.1192, 0),
    (3, '{"features": {}}', 0.5, 0),
    (4, '{"features": {"a": 0.0001}}', 0.5, 1),
    (5, '{"features": {"a": "1.5"}}', 0.8176, 1),
    (6, '{"features": {"a": "x"}}', None, None),
    (7, "{}", None, None),
    (8, None, None, None),
    (9, '{"features": {"a": 1', None, None),
    (10, '{"features": null}', None, None),
]


def test_request_scoring_cases(spark, scratch_dir):
    import datetime as dt

    t0 = dt.datetime(2019, 1, 1)
    df = spark.createDataFrame([(i, "CU1", t0, "api", b) for i, b, _, _ in REQUESTS],
                               "request_id bigint, CustomerId string, received_at timestamp, source string, body string")
    card = models.scorecard("test_card", ["a", "b"], [1.0, -2.0], 0.0)
    path = os.path.join(scratch_dir, "card")
    card.save(spark, path)
    loaded = models.RiskModel.load(spark, path)
    got = {r["request_id"]: r for r in scoring.score_requests(df, loaded).collect()}
    for i, _, p, cls in REQUESTS:
        r = got[i]
        if p is None:
            assert r["error"] and r["high_risk_probability"] is None and r["model_used"] is None
        else:
            assert r["error"] is None and r["model_used"] == "test_card"
            assert r["high_risk_probability"] == p and r["predicted_class"] == cls
            assert r["risk_status"] == ("High Risk" if cls == 1 else "Low Risk")


def test_half_even_rounding(spark):
    df = spark.createDataFrame([(0.03125,), (0.03135,)], "probability double")
    got = [r[0] for r in df.select(F.bround("probability", 4)).collect()]
    assert got[0] == 0.0312


def test_missing_model_fails_clearly(spark, scratch_dir):
    from riskloom.sources.tables import MissingTableError

    with pytest.raises(MissingTableError):
        models.RiskModel.load(spark, os.path.join(scratch_dir, "nothing"))


def test_fits_use_more_tasks_as_rows_grow(spark):
    from riskloom.config import sized_partitions

    table = spark.range(0, 10, numPartitions=12)
    assert [sized_partitions(table, rows).rdd.getNumPartitions() for rows in (50_000, 400_000, 4_000_000)] == [1, 8, 12]


def test_tuning_takes_few_jobs(spark):
    rows = [(f"c{i}", (i * 37 % 101) / 50 - 1, (i * 53 % 97) / 48 - 1, int(i * 37 % 101 > 40), i % 3) for i in range(300)]
    folded = spark.createDataFrame(rows, "CustomerId string, a double, b double, is_high_risk int, fold int")
    tracker = spark.sparkContext.statusTracker()
    spark.range(1).count()
    before = max(tracker.getJobIdsForGroup())
    models.tune_logistic(folded, ["a", "b"])
    spark.range(1).count()
    assert max(tracker.getJobIdsForGroup()) - before < 100


def test_tuning_with_one_class_left_to_learn_from(spark):
    rows = [("a", 1.0, 1, 0), ("b", 2.0, 0, 0), ("c", 3.0, 0, 1), ("d", 4.0, 0, 2)]
    folded = spark.createDataFrame(rows, "CustomerId string, a double, is_high_risk int, fold int")
    table, chosen = models.tune_logistic(folded, ["a"])
    assert chosen == 0.01 and table.where("mean_auc is not null").isEmpty()
