"""Jobs that validate and score requests and customers with saved models."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.config import DEFAULT_SNAPSHOT, job_folder, prepare_session, table_path
from riskloom.operators import features as feature_ops
from riskloom.operators import ingest, rfm, scoring
from riskloom.operators.models import RiskModel
from riskloom.plans.features import load_feature_model
from riskloom.plans.landing import load_payments
from riskloom.sources.requests import read_score_requests
from riskloom.sources.tables import read_table, write_table


def load_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_score_requests(prepare_session(spark), table_path(tables_dir, "score_requests"))


def validate_score_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity, error and feature count per distinct scoring request."""
    return scoring.validate_requests(load_requests(spark, tables_dir))


def align_request_features(spark: SparkSession, tables_dir: str,
                           features: list[str] = feature_ops.NUMERIC_FEATURES) -> DataFrame:
    """Valid requests laid out in the model's feature order, absent names as 0.0."""
    parsed = scoring.parse_requests(scoring.distinct_requests(load_requests(spark, tables_dir)))
    return scoring.align_features(parsed, features)


def score_request_table(spark: SparkSession, requests: DataFrame, model_path: str,
                        out_dir: str | None = None) -> DataFrame:
    """Load the saved model once, score every distinct request, write and return the scores."""
    model = RiskModel.load(spark, model_path)
    out = out_dir or job_folder(spark, "request_scores")
    write_table(scoring.score_requests(scoring.distinct_requests(requests), model), out)
    return read_table(spark, out)


def score_requests_batch(spark: SparkSession, tables_dir: str, model_path: str,
                         out_dir: str | None = None) -> DataFrame:
    """Score the request table with the model saved at ``model_path``."""
    return score_request_table(spark, load_requests(spark, tables_dir), model_path, out_dir)


def score_customers_from_payments(
    spark: SparkSession, tables_dir: str, transform_path: str, model_path: str,
    out_dir: str | None = None, snapshot: _dt.datetime = DEFAULT_SNAPSHOT,
) -> DataFrame:
    """Customers scored from their payments with a saved transform and model, no refit."""
    transform = load_feature_model(transform_path)
    model = RiskModel.load(spark, model_path)
    customers = rfm.customer_rfm(ingest.accepted_payments(load_payments(spark, tables_dir)), snapshot)
    encoded = transform.transform(customers)
    missing = [f for f in model.features if f not in encoded.columns]
    encoded = encoded.withColumns({f: F.lit(0.0) for f in missing})
    out = out_dir or job_folder(spark, "customer_scores")
    write_table(scoring.score_rows(encoded, model), out, key="CustomerId")
    return read_table(spark, out)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the jobs above return, used by the tests.
# ---------------------------------------------------------------------------

_DECIMAL = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"

# Distinct requests with their parsed feature entries and validity.
PARSED_REQUESTS_SQL = rf"""
WITH r AS (
  SELECT DISTINCT ON (request_id, received_at) * REPLACE (received_at AT TIME ZONE 'UTC' AS received_at)
  FROM score_requests
),
p AS (
  SELECT request_id, received_at, CustomerId, body,
         CASE WHEN body IS NULL THEN NULL
              WHEN NOT json_valid(body) THEN FALSE
              ELSE json_type(body) = 'OBJECT' AND coalesce(json_type(body, '$.features') = 'OBJECT', FALSE)
         END AS is_object
  FROM r
),
objects AS (SELECT * FROM p WHERE is_object),
entries AS (
  SELECT o.request_id, o.received_at, je.key,
         CASE WHEN je.type IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT', 'INTEGER') THEN CAST(je.value AS DOUBLE)
              WHEN je.type = 'VARCHAR' AND regexp_full_match(json_extract_string(je.value, '$'), '{_DECIMAL}')
                THEN CAST(json_extract_string(je.value, '$') AS DOUBLE)
         END AS num
  FROM objects o, json_each(o.body, '$.features') je
),
per_request AS (
  SELECT request_id, received_at, count(*) AS n, bool_and(num IS NOT NULL) AS all_numbers
  FROM entries GROUP BY request_id, received_at
),
checked AS (
  SELECT p.request_id, p.received_at, p.CustomerId,
         CASE WHEN p.body IS NULL THEN '{scoring.MSG_NO_BODY}'
              WHEN NOT p.is_object THEN '{scoring.MSG_NOT_OBJECT.replace("'", "''")}'
              WHEN NOT coalesce(q.all_numbers, TRUE) THEN '{scoring.MSG_BAD_VALUE}'
         END AS error,
         coalesce(q.n, 0) AS n
  FROM p LEFT JOIN per_request q USING (request_id, received_at)
)
"""

VALIDATE_SCORE_REQUESTS_SQL = PARSED_REQUESTS_SQL + """
SELECT request_id, received_at, error IS NULL AS valid, error,
       CASE WHEN error IS NULL THEN CAST(n AS INTEGER) END AS features
FROM checked
"""

_FEATURES = ["Recency", "Frequency", "Total_Value", "Avg_Value", "Std_Amount", "Total_Amount"]

# Valid requests laid out in the given feature order (absent names as 0.0), wide.
ALIGNED_WIDE_SQL = PARSED_REQUESTS_SQL + ", wide AS (SELECT c.request_id, c.received_at, c.CustomerId, " + ", ".join(
    f"coalesce((SELECT max(num) FROM entries e WHERE e.request_id = c.request_id AND e.received_at = c.received_at "
    f"AND e.key = '{f}'), 0.0) AS \"{f}\"" for f in _FEATURES
) + " FROM checked c WHERE c.error IS NULL)"

ALIGN_REQUEST_FEATURES_SQL = ALIGNED_WIDE_SQL + " " + " UNION ALL ".join(
    f"SELECT request_id, received_at, CAST({i + 1} AS INTEGER) AS position, '{f}' AS feature, \"{f}\" AS value FROM wide"
    for i, f in enumerate(_FEATURES)
)
