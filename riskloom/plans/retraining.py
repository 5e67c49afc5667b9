"""Retraining on newer payments: the new model replaces the saved one only if it ranks the same customers better."""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.config import job_folder
from riskloom.operators import ingest, metrics, models, sampling
from riskloom.plans import features, segments
from riskloom.plans.customers import DEFAULT_CUTOFFS
from riskloom.plans.landing import land_payments
from riskloom.plans.training import KEY, LABEL, train_models
from riskloom.sources.tables import read_table, write_table

SAVED, NEW = "saved", "new"


def copy_version(spark: SparkSession, source: str, target: str) -> None:
    """Save the model under ``source``, with its feature list and transform, under ``target`` too."""
    models.RiskModel.load(spark, f"{source}/model").save(spark, f"{target}/model")
    features.save_feature_model(features.load_feature_model(f"{source}/transform"), f"{target}/transform")


def train_version(spark: SparkSession, tables_dir: str, clean: DataFrame, root: str, date: _dt.datetime) -> None:
    """Train on those of the accepted payments that landed before ``date``.

    Leaves the better model under ``root``/model, its feature transform under
    ``root``/transform, and the unscaled rows and labels of the hold-out
    customers under ``root``/hold_out.
    """
    known = clean.where(F.col("IngestedAt") < F.lit(date))
    target = segments.build_proxy_target_to(spark, tables_dir, f"{root}/target", date, clean=known)
    labelled = read_table(spark, target.model_ready)
    trained = train_models(spark, labelled, f"{root}/training")
    models.RiskModel.load(spark, trained.model_paths[trained.best]).save(spark, f"{root}/model")
    features.save_feature_model(features.load_feature_model(target.features.transform), f"{root}/transform")
    held_out = sampling.stratified_split(labelled, LABEL, KEY).where("part = 'test'").select(KEY, LABEL)
    write_table(read_table(spark, target.features.customers).join(held_out, KEY), f"{root}/hold_out", key=KEY)


def compare_versions(spark: SparkSession, versions: dict[str, str], customers: DataFrame) -> DataFrame:
    """Metrics of saved versions on the same labelled customers, each through its own transform.

    Categories that a version has not seen count as 0.
    """
    labels, size = customers.select(KEY, LABEL), F.lit(customers.count()).alias("customers")
    found = []
    for name, root in versions.items():
        model = models.RiskModel.load(spark, f"{root}/model")
        rows = features.load_feature_model(f"{root}/transform").transform(customers)
        scored = model.score(rows.join(labels, KEY))
        measured = metrics.classification_metrics(scored, LABEL, "prediction", "probability")
        found.append(measured.select(F.lit(name).alias("version"), F.lit(model.name).alias("model"), size, *metrics.METRIC_COLUMNS))
    return reduce(DataFrame.unionByName, found)


def retrain_risk_model(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, dates: tuple[_dt.datetime, _dt.datetime] = DEFAULT_CUTOFFS[1:]
) -> DataFrame:
    """Train at both dates and put the later model in use if it has the higher ROC-AUC; ties keep the saved one.

    The winner lies under ``in_use``, with its transform and feature list.
    """
    root = out_dir or job_folder(spark, "retraining")
    versions = {SAVED: f"{root}/{SAVED}", NEW: f"{root}/{NEW}"}
    clean = ingest.read_landing_clean(spark, land_payments(spark, tables_dir, f"{root}/landing"))
    for folder, date in zip(versions.values(), dates):
        train_version(spark, tables_dir, clean, folder, date)
    compared = compare_versions(spark, versions, read_table(spark, f"{versions[NEW]}/hold_out"))
    write_table(compared, f"{root}/compared", key="version")
    compared = read_table(spark, f"{root}/compared")
    # One row per version.
    areas = {row["version"]: row["roc_auc"] for row in compared.collect()}
    winner = NEW if areas[NEW] is not None and (areas[SAVED] is None or areas[NEW] > areas[SAVED]) else SAVED
    copy_version(spark, versions[winner], f"{root}/in_use")
    write_table(compared.withColumn("in_use", F.col("version") == winner), f"{root}/versions", key="version")
    return read_table(spark, f"{root}/versions")
