"""Jobs that examine trained models and the data that reaches them."""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.config import DEFAULT_SNAPSHOT, job_folder, materialize, sized_partitions
from riskloom.operators import explain, ingest, metrics, models, sampling, scoring, surrogate
from riskloom.plans import features, segments
from riskloom.plans.customers import DEFAULT_CUTOFFS
from riskloom.plans.landing import land_payments
from riskloom.plans.scoring import load_requests
from riskloom.plans.training import KEY, LABEL, feature_columns, fit_tuned_logistic, train_models
from riskloom.sources.tables import read_table, write_table


def _hold_out_split(labelled: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The training and hold-out parts that ``train_models`` uses."""
    split = sampling.stratified_split(labelled, LABEL, KEY)
    return tuple(split.where(F.col("part") == part).drop("part") for part in ("train", "test"))


def risk_score_bands(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, snapshot: _dt.datetime = DEFAULT_SNAPSHOT
) -> DataFrame:
    """Predicted against observed high risk per tenth of the hold-out, for both trained models."""
    root = out_dir or job_folder(spark, "score_bands")
    target = segments.build_proxy_target_to(spark, tables_dir, f"{root}/target", snapshot)
    labelled = read_table(spark, target.model_ready)
    trained = train_models(spark, labelled, root)
    found = []
    for name, path in trained.model_paths.items():
        scored = models.RiskModel.load(spark, path).score(trained.hold_out).select(KEY, LABEL, "probability")
        bands = explain.risk_bands(materialize(spark, scored, "hold_out_scores"), LABEL)
        found.append(bands.select(F.lit(name).alias("model"), "*"))
    return reduce(DataFrame.unionByName, found)


def explain_risk_scores(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, snapshot: _dt.datetime = DEFAULT_SNAPSHOT
) -> DataFrame:
    """How much each feature raised or lowered every customer's score in the logistic model."""
    root = out_dir or job_folder(spark, "explained_scores")
    target = segments.build_proxy_target_to(spark, tables_dir, f"{root}/target", snapshot)
    labelled = read_table(spark, target.model_ready)
    train, _ = _hold_out_split(labelled)
    _, model = fit_tuned_logistic(spark, train)
    model.save(spark, f"{root}/model")
    return explain.contributions(labelled, model).select(KEY, "feature", "contribution", "rank", "log_odds")


def explain_boosted_scores(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, snapshot: _dt.datetime = DEFAULT_SNAPSHOT
) -> DataFrame:
    """How much each feature raised or lowered every customer's score in the boosted trees."""
    root = out_dir or job_folder(spark, "explained_trees")
    target = segments.build_proxy_target_to(spark, tables_dir, f"{root}/target", snapshot)
    labelled = read_table(spark, target.model_ready)
    train = materialize(spark, _hold_out_split(labelled)[0], "train")
    train = sized_partitions(train, train.count())
    model = models.fit_boosted_trees(train, feature_columns(labelled), LABEL)
    model.save(spark, f"{root}/model")
    return explain.tree_contributions(labelled, model, f"{root}/model").select(KEY, "feature", "contribution", "rank", "log_odds")


def surrogate_explanations(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, snapshot: _dt.datetime = DEFAULT_SNAPSHOT
) -> DataFrame:
    """Each customer's score in both trained models, explained by a linear stand-in, and how well that fits."""
    root = out_dir or job_folder(spark, "surrogates")
    target = segments.build_proxy_target_to(spark, tables_dir, f"{root}/target", snapshot)
    labelled = read_table(spark, target.model_ready)
    trained = train_models(spark, labelled, root)
    found = []
    for name, path in trained.model_paths.items():
        effects = surrogate.surrogate_effects(labelled, models.RiskModel.load(spark, path))
        found.append(effects.select(F.lit(name).alias("model"), KEY, "feature", "effect", "fit"))
    return reduce(DataFrame.unionByName, found)


def backtest_risk_forecast(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, dates: tuple[_dt.datetime, ...] = DEFAULT_CUTOFFS
) -> DataFrame:
    """Forecast who is high risk at the last date from what was known at the date before.

    The model learns from features at the first date and labels at the second.
    Payments are landed once; each date has its own tables, from those landed before it only.
    """
    root = out_dir or job_folder(spark, "backtest")
    clean = ingest.read_landing_clean(spark, land_payments(spark, tables_dir, f"{root}/landing"))
    known = [clean.where(F.col("IngestedAt") < F.lit(date)) for date in dates]
    first = features.build_customer_features_to(spark, tables_dir, f"{root}/first", dates[0], known[0])
    second = segments.build_proxy_target_to(spark, tables_dir, f"{root}/second", dates[1], clean=known[1])
    third = segments.build_proxy_target_to(spark, tables_dir, f"{root}/third", dates[2], clean=known[2])

    labels = read_table(spark, second.model_ready).select(KEY, LABEL)
    _, model = fit_tuned_logistic(spark, read_table(spark, first.features).join(labels, KEY))
    model.save(spark, f"{root}/model")

    transform = features.load_feature_model(first.transform)
    scored = model.score(transform.transform(read_table(spark, second.features.customers)))
    outcome = read_table(spark, third.model_ready).select(KEY, LABEL)
    forecast = scored.select(KEY, "probability", "prediction").join(outcome, KEY)
    forecast = forecast.join(labels.withColumnRenamed(LABEL, "was_high_risk"), KEY, "left").select(
        KEY, LABEL, "was_high_risk", F.col("probability").alias("high_risk_probability"), F.col("prediction").alias("predicted_class")
    )
    write_table(forecast, f"{root}/forecast", key=KEY)
    forecast = read_table(spark, f"{root}/forecast")
    write_table(metrics.classification_metrics(forecast, LABEL, "predicted_class", "high_risk_probability"), f"{root}/metrics")
    return forecast


def audit_request_features(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, snapshot: _dt.datetime = DEFAULT_SNAPSHOT
) -> DataFrame:
    """Compare the features in scoring requests with the model's and with the customers' own."""
    table = features.build_customer_features(spark, tables_dir, out_dir, snapshot)
    requests = scoring.parse_requests(scoring.distinct_requests(load_requests(spark, tables_dir)))
    return scoring.audit_features(requests, table)
