"""Jobs that turn payments into scaled, encoded customer feature tables."""

from __future__ import annotations

import datetime as _dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.config import DEFAULT_SNAPSHOT, job_folder, materialize
from riskloom.operators import ingest, rfm
from riskloom.operators.features import (
    CustomerFeatureModel,
    CustomerFeatureScaler,
    population_shift,
    population_statistics,
)
from riskloom.plans.customers import CUSTOMER_RFM_SQL as _RFM
from riskloom.plans.landing import land_payments, load_payments
from riskloom.sources.tables import MissingTableError, read_table, write_table

log = logging.getLogger(__name__)

# Default boundary between the payments a saved transform is fitted on and the rest.
DEFAULT_FIT_CUTOFF = _dt.datetime(2018, 12, 1, tzinfo=_dt.timezone.utc)


def fit_feature_model(customers: DataFrame, categorical: bool = True) -> CustomerFeatureModel:
    scaler = CustomerFeatureScaler() if categorical else CustomerFeatureScaler(categoricalColumns=[])
    return scaler.fit(customers)


def save_feature_model(model: CustomerFeatureModel, path: str) -> None:
    model.write().overwrite().save(path)


def load_feature_model(path: str) -> CustomerFeatureModel:
    """Load a saved feature transform; fail clearly when it is missing or damaged."""
    try:
        return CustomerFeatureModel.load(path)
    except Exception as err:
        raise MissingTableError(f"no readable feature transform at {path}") from err


class FeatureBuild:
    """Locations written by ``build_customer_features``."""

    def __init__(self, root: str):
        self.root = root
        self.landing = f"{root}/landing"
        self.customers = f"{root}/customer_rfm"
        self.features = f"{root}/customer_features"
        self.transform = f"{root}/feature_transform"


def build_customer_features_to(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, snapshot: _dt.datetime = DEFAULT_SNAPSHOT,
    clean: DataFrame | None = None,
) -> FeatureBuild:
    """Land payments, write the unscaled customer table, fit and save the
    transform, and write the feature table; return where each went.

    ``clean`` gives accepted payments that have landed already, in place of those in ``tables_dir``.
    """
    where = FeatureBuild(out_dir or job_folder(spark, "features"))
    if clean is None:
        land_payments(spark, tables_dir, where.landing)
        clean = ingest.read_landing_clean(spark, where.landing)
    write_table(rfm.customer_rfm(clean, snapshot), where.customers, key="CustomerId")
    customers = read_table(spark, where.customers)
    model = fit_feature_model(customers)
    save_feature_model(model, where.transform)
    write_table(model.transform(customers), where.features, key="CustomerId")
    log.info("feature table: %d columns", len(model.feature_names()) + 1)
    return where


def build_customer_features(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, snapshot: _dt.datetime = DEFAULT_SNAPSHOT
) -> DataFrame:
    """One scaled, one-hot encoded feature row per customer, as written."""
    where = build_customer_features_to(spark, tables_dir, out_dir, snapshot)
    return read_table(spark, where.features)


def _customers(spark: SparkSession, tables_dir: str, snapshot: _dt.datetime) -> DataFrame:
    table = rfm.customer_rfm(ingest.accepted_payments(load_payments(spark, tables_dir)), snapshot)
    return materialize(spark, table, "customer_rfm")


def scaled_rfm_features(spark: SparkSession, tables_dir: str, snapshot: _dt.datetime = DEFAULT_SNAPSHOT) -> DataFrame:
    """The six numeric customer features after ln(1+x) and standardisation."""
    customers = _customers(spark, tables_dir, snapshot)
    return fit_feature_model(customers, categorical=False).transform_numeric(customers)


def one_hot_categories(spark: SparkSession, tables_dir: str, snapshot: _dt.datetime = DEFAULT_SNAPSHOT) -> DataFrame:
    """Long-form one-hot encoding: one row per customer and vocabulary entry."""
    customers = _customers(spark, tables_dir, snapshot)
    model = CustomerFeatureScaler(numericColumns=[]).fit(customers)
    return model.transform_long(customers)


def apply_saved_feature_transform(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    cutoff: _dt.datetime = DEFAULT_FIT_CUTOFF,
    snapshot: _dt.datetime = DEFAULT_SNAPSHOT,
) -> DataFrame:
    """Fit on payments landed before ``cutoff``, save, reload, apply to everyone."""
    path = f"{out_dir or job_folder(spark, 'saved_transform')}/feature_transform"
    accepted = ingest.accepted_payments(load_payments(spark, tables_dir))
    early = rfm.customer_rfm(accepted.filter(F.col("IngestedAt") < F.lit(cutoff)), snapshot)
    save_feature_model(fit_feature_model(early), path)
    reloaded = load_feature_model(path)
    return reloaded.transform(rfm.customer_rfm(accepted, snapshot))


def feature_drift_report(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    cutoff: _dt.datetime = DEFAULT_FIT_CUTOFF,
    snapshot: _dt.datetime = DEFAULT_SNAPSHOT,
) -> DataFrame:
    """How far customers have shifted from those that the saved transform was fitted on."""
    root = out_dir or job_folder(spark, "feature_drift")
    accepted = ingest.accepted_payments(load_payments(spark, tables_dir))
    early = materialize(spark, rfm.customer_rfm(accepted.where(F.col("IngestedAt") < F.lit(cutoff)), snapshot), "early_customers")
    save_feature_model(fit_feature_model(early), f"{root}/feature_transform")
    write_table(population_statistics(early), f"{root}/fitted_population", key="feature")
    return compare_population(spark, tables_dir, f"{root}/fitted_population", snapshot)


def compare_population(
    spark: SparkSession, tables_dir: str, fitted_population: str, snapshot: _dt.datetime = DEFAULT_SNAPSHOT
) -> DataFrame:
    """Compare all customers with the population statistics saved beside a transform."""
    customers = _customers(spark, tables_dir, snapshot)
    return population_shift(read_table(spark, fitted_population), population_statistics(customers))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the jobs above return, used by the tests.
# ---------------------------------------------------------------------------

_LOGGED_SQL = f"""
SELECT CustomerId,
       CAST(Recency AS DOUBLE) AS Recency,
       ln(1 + Frequency) AS Frequency,
       ln(1 + Total_Value) AS Total_Value,
       ln(1 + Avg_Value) AS Avg_Value,
       Std_Amount, Total_Amount
FROM ({_RFM}) c
"""

SCALED_RFM_FEATURES_SQL = f"""
WITH l AS ({_LOGGED_SQL}),
s AS (
  SELECT {", ".join(f"avg({c}) AS m_{c}, CASE WHEN min({c}) = max({c}) OR min({c}) IS NULL THEN 1.0 ELSE stddev_pop({c}) END AS d_{c}"
                    for c in ["Recency", "Frequency", "Total_Value", "Avg_Value", "Std_Amount", "Total_Amount"])}
  FROM l
)
SELECT CustomerId,
       {", ".join(f"({c} - m_{c}) / d_{c} AS {c}" for c in ["Recency", "Frequency", "Total_Value", "Avg_Value", "Std_Amount", "Total_Amount"])}
FROM l, s
"""

ONE_HOT_CATEGORIES_SQL = f"""
WITH c AS ({_RFM}),
long AS (
  SELECT CustomerId, 'Most_Used_Channel' AS col, Most_Used_Channel AS v FROM c UNION ALL
  SELECT CustomerId, 'Most_Used_Category', Most_Used_Category FROM c UNION ALL
  SELECT CustomerId, 'Most_Used_Pricing', Most_Used_Pricing FROM c
),
vocab AS (SELECT DISTINCT col, v FROM long)
SELECT l.CustomerId, vocab.col || '_' || vocab.v AS feature,
       CASE WHEN l.v = vocab.v THEN 1.0 ELSE 0.0 END AS value
FROM long l JOIN vocab ON l.col = vocab.col
"""
