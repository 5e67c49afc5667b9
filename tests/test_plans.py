"""Physical-plan checks and pipeline composition."""

from __future__ import annotations

import contextlib
import io
import os

from pyspark.ml import Pipeline, PipelineModel

from riskloom.operators import ingest
from riskloom.operators.features import CustomerFeatureScaler
from riskloom.operators.rfm import CustomerRFM
from riskloom.plans import customers, landing, profile, scoring
from tests.compare import assert_same


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def test_customer_rfm_is_one_scan_and_one_shuffle(spark, sf001):
    plan = _plan(customers.customer_rfm(spark, sf001))
    assert plan.count("Exchange") == 1
    assert "PythonUDF" not in plan and "EvalPython" not in plan
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "TransactionId" not in scan and "IngestedAt" not in scan  # unused columns are pruned
    assert "IsNotNull(CustomerId)" in scan  # the customer filter reaches the scan


def test_no_python_evaluation_in_core_jobs(spark, sf001):
    for df in (
        landing.ingest_payments(spark, sf001),
        landing.payment_validation_summary(spark, sf001),
        scoring.validate_score_requests(spark, sf001),
        profile.top_categories(spark, sf001),
        profile.correlation_matrix(spark, sf001),
    ):
        plan = _plan(df)
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_rfm_and_features_compose_as_a_saved_pipeline(spark, sf001, scratch_dir):
    accepted = ingest.accepted_payments(landing.load_payments(spark, sf001))
    pipeline = Pipeline(stages=[CustomerRFM(), CustomerFeatureScaler()])
    fitted = pipeline.fit(accepted)
    path = os.path.join(scratch_dir, "pipeline")
    fitted.write().overwrite().save(path)
    again = PipelineModel.load(path).transform(accepted)
    assert_same(again, fitted.transform(accepted).toPandas())
    assert again.count() == customers.customer_rfm(spark, sf001).count()
