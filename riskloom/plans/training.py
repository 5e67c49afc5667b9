"""Jobs that train, evaluate and choose risk models, and score every customer."""

from __future__ import annotations

import datetime as _dt
import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.config import DEFAULT_SEED, DEFAULT_SNAPSHOT, job_folder, materialize, sized_partitions
from riskloom.operators import metrics, models, sampling, scoring, woe
from riskloom.plans import segments
from riskloom.plans.scoring import score_requests_batch
from riskloom.sources.tables import read_table, write_table

log = logging.getLogger(__name__)

LABEL = "is_high_risk"
KEY = "CustomerId"

METRICS_COLUMNS = ["model", "params", *metrics.METRIC_COLUMNS]


def feature_columns(table: DataFrame) -> list[str]:
    """Every column but the key and the label, in table order."""
    return [c for c in table.columns if c not in (KEY, LABEL)]


def evaluate(model: models.RiskModel, test: DataFrame) -> DataFrame:
    """The five hold-out metrics of one model, with its name and settings."""
    # Each metric reads the scores several times.
    scored = materialize(test.sparkSession, model.score(test).select(LABEL, "prediction", "probability"), "hold_out_scores")
    row = metrics.classification_metrics(scored, label=LABEL, prediction="prediction", score="probability")
    return row.select(F.lit(model.name).alias("model"), F.lit(model.params).alias("params"), *metrics.METRIC_COLUMNS)


@dataclass
class TrainedModels:
    root: str
    metrics_path: str
    model_paths: dict
    best: str
    tuning: DataFrame
    hold_out: DataFrame


def fit_tuned_logistic(
    spark: SparkSession, train: DataFrame, seed: int = DEFAULT_SEED, c_grid=models.DEFAULT_C_GRID
) -> tuple[DataFrame, models.RiskModel]:
    """Choose the penalty by cross-validation and fit on all of ``train``; returns (tuning table, model)."""
    feats = feature_columns(train)
    folded = materialize(spark, sampling.stratified_folds(train, 3, LABEL, KEY, seed), "folds")
    rows = folded.count()
    folded = sized_partitions(folded, rows)
    tuning, best_c = models.tune_logistic(folded, feats, LABEL, c_grid)
    return tuning, models.fit_logistic(folded, feats, LABEL, C=best_c, rows=rows)


def train_models(
    spark: SparkSession, labelled: DataFrame, root: str, seed: int = DEFAULT_SEED,
    c_grid=models.DEFAULT_C_GRID, trees: dict | None = None,
) -> TrainedModels:
    """Split once, tune and refit logistic regression, fit boosted trees, evaluate both."""
    feats = feature_columns(labelled)
    split = materialize(spark, sampling.stratified_split(labelled, LABEL, KEY, seed), "split")
    rows = split.count()
    split = sized_partitions(split, rows)
    train = split.filter(F.col("part") == "train").drop("part")
    test = split.filter(F.col("part") == "test").drop("part")

    def logistic_branch():
        return fit_tuned_logistic(spark, train, seed, c_grid)

    def boosted_branch():
        return models.fit_boosted_trees(train, feats, LABEL, seed, **(trees or {}))

    # The two model families are independent, so their many short jobs interleave.
    with ThreadPoolExecutor(max_workers=2) as pool:
        lr_future, gbt_future = pool.submit(logistic_branch), pool.submit(boosted_branch)
        (tuning, logistic), boosted = lr_future.result(), gbt_future.result()
    paths = {}
    for m in (logistic, boosted):
        paths[m.name] = f"{root}/models/{m.name}"
        m.save(spark, paths[m.name])
    best_c = logistic.params
    table = evaluate(logistic, test).unionByName(evaluate(boosted, test))
    metrics_path = f"{root}/metrics"
    write_table(table, metrics_path, key="model")
    # The winner is written next to the metrics so scoring jobs can find it.
    write_table(metrics.select_best_model(read_table(spark, metrics_path)), f"{root}/best_model", key="model")
    best = read_table(spark, f"{root}/best_model").first()["model"]
    log.info("best model on the hold-out: %s (logistic %s)", best, best_c)
    return TrainedModels(root, metrics_path, paths, best, tuning, test)


def train_risk_models(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                      snapshot: _dt.datetime = DEFAULT_SNAPSHOT) -> DataFrame:
    """Metrics table of both models, trained on the proxy-labelled customers."""
    root = out_dir or job_folder(spark, "train")
    target = segments.build_proxy_target_to(spark, tables_dir, f"{root}/target", snapshot)
    trained = train_models(spark, read_table(spark, target.model_ready), root)
    return read_table(spark, trained.metrics_path).select(*METRICS_COLUMNS)


def credit_risk_end_to_end(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                           snapshot: _dt.datetime = DEFAULT_SNAPSHOT) -> DataFrame:
    """Payments to a risk score for every labelled customer, with the better model."""
    root = out_dir or job_folder(spark, "end_to_end")
    target = segments.build_proxy_target_to(spark, tables_dir, f"{root}/target", snapshot)
    labelled = read_table(spark, target.model_ready)
    trained = train_models(spark, labelled, root)
    chosen = models.RiskModel.load(spark, trained.model_paths[trained.best])
    chosen.save(spark, f"{root}/chosen_model")
    scores = scoring.score_rows(labelled, chosen, keep=[LABEL])
    out = f"{root}/customer_scores"
    write_table(
        scores.select(KEY, LABEL, "model_used", "predicted_class", "high_risk_probability", "risk_status"),
        out, key=KEY,
    )
    return read_table(spark, out)


def score_requests_with_trained_model(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                                      snapshot: _dt.datetime = DEFAULT_SNAPSHOT) -> DataFrame:
    """Train on payments, save both models, load the better one and score the request table with it."""
    root = out_dir or job_folder(spark, "train_and_score")
    target = segments.build_proxy_target_to(spark, tables_dir, f"{root}/target", snapshot)
    trained = train_models(spark, read_table(spark, target.model_ready), root)
    return score_requests_batch(spark, tables_dir, trained.model_paths[trained.best], f"{root}/request_scores")


def train_woe_scorecard(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                        snapshot: _dt.datetime = DEFAULT_SNAPSHOT) -> DataFrame:
    """Train a scorecard that can be read off a table: each feature's bins, what they say about risk and their weight.

    The bins, the model on their weights of evidence and its hold-out metrics
    are saved for ``score_with_woe``.
    """
    root = out_dir or job_folder(spark, "woe_scorecard")
    target = segments.build_proxy_target_to(spark, tables_dir, f"{root}/target", snapshot)
    labels = sampling.stratified_split(read_table(spark, target.model_ready).select(KEY, LABEL), LABEL, KEY)
    split = materialize(spark, read_table(spark, target.features.customers).join(labels, KEY), "split_customers")
    train, test = (split.where(F.col("part") == part) for part in ("train", "test"))
    bins = woe.fit_woe(train, LABEL)
    bins.save(spark, f"{root}/bins")
    model = models.fit_logistic(bins.transform(train, [KEY, LABEL]), bins.features, LABEL, C=1.0)
    model.save(spark, f"{root}/model")
    write_table(evaluate(model, bins.transform(test, [KEY, LABEL])), f"{root}/metrics", key="model")
    coefficients = models.logistic_terms(spark, model).withColumnRenamed("term", "feature")
    card = bins.table(spark).join(coefficients, "feature").select(*woe.BIN_COLUMNS, "coefficient")
    write_table(card, f"{root}/scorecard", key="feature")
    return read_table(spark, f"{root}/scorecard")


def score_with_woe(spark: SparkSession, customers: DataFrame, root: str) -> DataFrame:
    """Score rows of the unscaled customer table with the scorecard that ``train_woe_scorecard`` saved under ``root``."""
    bins = woe.WoeBins.load(spark, f"{root}/bins")
    return scoring.score_rows(bins.transform(customers, [KEY]), models.RiskModel.load(spark, f"{root}/model"))
