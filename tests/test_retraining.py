"""Retraining keeps the better model in use."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from riskloom.operators import ingest, models
from riskloom.plans import features, landing, retraining


def test_the_better_version_is_in_use(spark, sf001, scratch_dir):
    rows = {r["version"]: r for r in retraining.retrain_risk_model(spark, sf001, scratch_dir).collect()}
    assert set(rows) == {"saved", "new"} and rows["saved"]["customers"] == rows["new"]["customers"] > 0
    assert rows["new"]["roc_auc"] >= 0.95
    winner = "new" if rows["new"]["roc_auc"] > rows["saved"]["roc_auc"] else "saved"
    assert [name for name, row in rows.items() if row["in_use"]] == [winner]
    # What is in use scores as the winner did.
    held_out = spark.read.parquet(f"{scratch_dir}/new/hold_out")
    again = retraining.compare_versions(spark, {"in_use": f"{scratch_dir}/in_use"}, held_out).first()
    assert (again["model"], again["roc_auc"]) == (rows[winner]["model"], rows[winner]["roc_auc"])
    names = features.load_feature_model(f"{scratch_dir}/in_use/transform").feature_names()
    assert models.RiskModel.load(spark, f"{scratch_dir}/in_use/model").features == names


def test_equal_dates_keep_the_saved_model(spark, sf0001, scratch_dir):
    date = dt.datetime(2018, 12, 1, tzinfo=dt.timezone.utc)
    saved, new = retraining.retrain_risk_model(spark, sf0001, scratch_dir, (date, date)).orderBy(F.desc("version")).collect()
    assert saved[1:-1] == new[1:-1] and (saved["in_use"], new["in_use"]) == (True, False)


def test_features_from_payments_that_have_landed(spark, sf0001, scratch_dir):
    clean = ingest.accepted_payments(landing.load_payments(spark, sf0001))
    built = features.build_customer_features_to(spark, f"{scratch_dir}/no_tables", f"{scratch_dir}/built", clean=clean)
    assert spark.read.parquet(built.features).count() == clean.select("CustomerId").distinct().count() > 0
    assert not os.path.exists(built.landing)
