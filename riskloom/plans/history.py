"""Jobs that follow customers and accounts through time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import history, ingest
from riskloom.plans.landing import ACCEPTED_PAYMENTS_SQL, load_payments


def payment_time_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What was known of the customer just before every payment, for models that decide at payment time."""
    payments = ingest.timed_transactions(load_payments(spark, tables_dir), ["TransactionId", "CustomerId", "Value", "Amount"])
    return history.payment_time_features(payments)


def match_refunds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every credit with the debit it takes back, to tell refunds from real spending."""
    payments = ingest.timed_transactions(load_payments(spark, tables_dir), ["TransactionId", "AccountId", "Amount"])
    return history.match_refunds(payments)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the jobs above return, used by the tests.
# ---------------------------------------------------------------------------

TIMED_TRANSACTIONS_SQL = f"""
SELECT a.* FROM ({ACCEPTED_PAYMENTS_SQL}) a
WHERE event_time IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY TransactionId ORDER BY IngestedAt) = 1
  AND IngestedAt = (SELECT min(IngestedAt) AT TIME ZONE 'UTC' FROM payments p WHERE p.TransactionId = a.TransactionId)
"""

PAYMENT_TIME_FEATURES_SQL = f"""
SELECT TransactionId, CustomerId, event_time, count(*) OVER before AS prior_payments,
       coalesce(sum("Value") OVER before, 0.0) AS prior_value, coalesce(sum(Amount) OVER before, 0.0) AS prior_amount,
       CAST(floor((epoch_us(event_time) - epoch_us(max(event_time) OVER before)) / 1000000) AS BIGINT) AS seconds_since_last
FROM ({TIMED_TRANSACTIONS_SQL}) t
WINDOW before AS (PARTITION BY CustomerId ORDER BY epoch_us(event_time) RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""
