"""Jobs that land raw payments and report on their quality.

Each job takes the folder holding the Parquet tables and, where it writes,
an output folder; without one it writes under the session's checkpoint root.
"""

from __future__ import annotations

import datetime as _dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.config import DEFAULT_SNAPSHOT, job_folder, materialize, prepare_session, table_path
from riskloom.operators import ingest
from riskloom.sources.payments import read_payments, read_payments_csv
from riskloom.sources.tables import write_table

log = logging.getLogger(__name__)


def load_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_payments(prepare_session(spark), table_path(tables_dir, "payments"))


def land_payments(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> str:
    """Land the payments table; return the folder."""
    return land(load_payments(spark, tables_dir), out_dir or job_folder(spark, "landing"))


def land(payments: DataFrame, out: str) -> str:
    """Write the clean table and the quarantine in one pass; return the folder.

    Logs the accepted and quarantined row counts, which come from Parquet
    footers rather than a second scan.
    """
    ingest.write_landing(payments, out)
    outcomes = payments.sparkSession.read.schema("outcome string").parquet(out)
    counts = {r["outcome"]: r["rows"] for r in outcomes.groupBy("outcome")
              .agg(F.count(F.lit(1)).alias("rows")).collect()}
    log.info("landed payments: %d accepted, %d quarantined",
             counts.get(ingest.CLEAN, 0), counts.get(ingest.QUARANTINE, 0))
    return out


def ingest_payments(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed, validated payments as written to the clean table."""
    out = land_payments(spark, tables_dir, out_dir)
    return ingest.read_landing_clean(spark, out)


def ingest_payments_csv(spark: SparkSession, csv_path: str, out_dir: str | None = None) -> DataFrame:
    """Typed, validated payments from a CSV file with a header, as written to the clean table."""
    out = land(read_payments_csv(spark, csv_path), out_dir or job_folder(spark, "csv_landing"))
    return ingest.read_landing_clean(spark, out)


def quarantine_payments(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Refused payment rows with their reason, as written to the quarantine table."""
    out = out_dir or job_folder(spark, "quarantine")
    ingest.quarantined_payments(load_payments(spark, tables_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def repair_missing_customers(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Recover payments that lack a customer by way of their account.

    Writes the clean table with the repaired rows, and what stays in quarantine.
    Both are made from the raw payments, so running the job again adds nothing twice.
    """
    root = out_dir or job_folder(spark, "repaired")
    payments = load_payments(spark, tables_dir)
    found = materialize(spark, ingest.find_missing_customers(payments), "found_customers")
    repaired = ingest.accepted_payments(found)
    write_table(ingest.accepted_payments(payments).unionByName(repaired), f"{root}/clean")
    write_table(ingest.quarantined_payments(payments.where(F.col("CustomerId").isNotNull()).unionByName(found)), f"{root}/quarantine")
    return repaired.select("TransactionId", "AccountId", "CustomerId", "Amount", "Value", "IngestedAt", "event_time")


def dedupe_payments(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """First delivery of every transaction, written as a table keyed by TransactionId."""
    out = out_dir or job_folder(spark, "dedupe")
    ingest.dedupe_payments(load_payments(spark, tables_dir)).write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def payment_validation_summary(
    spark: SparkSession, tables_dir: str, snapshot: _dt.datetime = DEFAULT_SNAPSHOT
) -> DataFrame:
    """Rows failing each data-quality check of one load."""
    return ingest.validation_summary(load_payments(spark, tables_dir), snapshot)


def transaction_time_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """UTC hour, day and month of every accepted payment with a start time."""
    return ingest.transaction_time_parts(ingest.accepted_payments(load_payments(spark, tables_dir)))


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late and early arrivals per landing day."""
    return ingest.late_arrival_report(load_payments(spark, tables_dir))


def fraud_rate_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confirmed-fraud rate and spend per product category and channel of accepted payments.

    Fraud labels are too rare to train on (which is why the risk label is a
    proxy), but where they do occur shows which products and channels carry
    them. Categories and channels are taken as written; null forms its own group.
    """
    return ingest.fraud_rate_by_category(ingest.accepted_payments(load_payments(spark, tables_dir)))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the jobs above return, used by the tests.
# ---------------------------------------------------------------------------

# Payments typed as landed: NaN money as null and the parsed UTC start time.
TYPED_PAYMENTS_SQL = r"""
SELECT TransactionId, BatchId, AccountId, SubscriptionId, CustomerId, CurrencyCode,
       CountryCode, ProviderId, ProductId, ProductCategory, ChannelId,
       CASE WHEN isnan(Amount) THEN NULL ELSE Amount END AS Amount,
       CASE WHEN isnan("Value") THEN NULL ELSE "Value" END AS "Value",
       TransactionStartTime, PricingStrategy, FraudResult, IngestedAt AT TIME ZONE 'UTC' AS IngestedAt,
       CASE WHEN regexp_full_match(trim(TransactionStartTime),
                 '[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})')
            THEN try_cast(trim(TransactionStartTime) AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS event_time,
       CustomerId IS NULL AS no_customer,
       TransactionStartTime IS NOT NULL AND trim(TransactionStartTime) <> '' AS has_time_text
FROM payments
"""

ACCEPTED_PAYMENTS_SQL = f"""
SELECT * EXCLUDE (no_customer, has_time_text) FROM ({TYPED_PAYMENTS_SQL}) t
WHERE NOT no_customer AND NOT (has_time_text AND event_time IS NULL)
"""

INGEST_PAYMENTS_SQL = ACCEPTED_PAYMENTS_SQL

QUARANTINE_PAYMENTS_SQL = f"""
SELECT TransactionId, CustomerId, TransactionStartTime, IngestedAt,
       CASE WHEN no_customer THEN 'missing_customer' ELSE 'malformed_time' END AS reason
FROM ({TYPED_PAYMENTS_SQL}) t
WHERE no_customer OR (has_time_text AND event_time IS NULL)
"""

REPAIR_MISSING_CUSTOMERS_SQL = f"""
SELECT TransactionId, t.AccountId, owner AS CustomerId, Amount, "Value", IngestedAt, event_time
FROM ({TYPED_PAYMENTS_SQL}) t
JOIN (SELECT AccountId, min(CustomerId) AS owner FROM payments GROUP BY 1 HAVING count(DISTINCT CustomerId) = 1) o ON o.AccountId = t.AccountId
WHERE no_customer AND NOT (has_time_text AND event_time IS NULL)
"""

DEDUPE_PAYMENTS_SQL = """
SELECT * EXCLUDE (rn) REPLACE (IngestedAt AT TIME ZONE 'UTC' AS IngestedAt) FROM (
  SELECT *, row_number() OVER (PARTITION BY TransactionId ORDER BY IngestedAt) AS rn FROM payments
) WHERE rn = 1
"""

PAYMENT_VALIDATION_SUMMARY_SQL = f"""
WITH t AS ({TYPED_PAYMENTS_SQL}),
raw AS (SELECT * FROM payments),
firsts AS (SELECT TransactionId, min(IngestedAt) AS first_at FROM payments GROUP BY 1),
c AS (
  SELECT count(*) AS total,
         count(*) FILTER (WHERE no_customer) AS missing_customer,
         count(*) FILTER (WHERE NOT has_time_text) AS missing_time,
         count(*) FILTER (WHERE has_time_text AND event_time IS NULL) AS malformed_time,
         count(*) FILTER (WHERE event_time > TIMESTAMP '2018-12-20 00:00:00') AS after_snapshot,
         count(*) FILTER (WHERE ProductCategory IS NULL) AS null_category
  FROM t
),
m AS (
  SELECT count(*) FILTER (WHERE isnan(Amount)) AS nan_amount,
         count(*) FILTER (WHERE Amount IS NULL) AS null_amount,
         count(*) FILTER (WHERE "Value" IS NULL) AS null_value
  FROM raw
),
r AS (
  SELECT (SELECT count(*) FROM payments) - (SELECT count(*) FROM (SELECT DISTINCT * FROM payments)) AS exact_repeat,
         (SELECT count(*) FROM payments p JOIN firsts f USING (TransactionId) WHERE p.IngestedAt > f.first_at) AS redelivered
)
SELECT * FROM (
  SELECT 'total' AS "check", total AS "rows" FROM c UNION ALL
  SELECT 'missing_customer', missing_customer FROM c UNION ALL
  SELECT 'missing_time', missing_time FROM c UNION ALL
  SELECT 'malformed_time', malformed_time FROM c UNION ALL
  SELECT 'after_snapshot', after_snapshot FROM c UNION ALL
  SELECT 'nan_amount', nan_amount FROM m UNION ALL
  SELECT 'null_amount', null_amount FROM m UNION ALL
  SELECT 'null_value', null_value FROM m UNION ALL
  SELECT 'null_category', null_category FROM c UNION ALL
  SELECT 'exact_repeat', exact_repeat FROM r UNION ALL
  SELECT 'redelivered', redelivered FROM r
)
"""

TRANSACTION_TIME_PARTS_SQL = f"""
SELECT TransactionId, IngestedAt, event_time,
       CAST(hour(event_time) AS INTEGER) AS "Hour",
       CAST(day(event_time) AS INTEGER) AS "Day",
       CAST(month(event_time) AS INTEGER) AS "Month"
FROM ({ACCEPTED_PAYMENTS_SQL}) a
WHERE event_time IS NOT NULL
"""

FRAUD_RATE_BY_CATEGORY_SQL = f"""
SELECT ProductCategory, ChannelId, count(*) AS payments,
       count(*) FILTER (WHERE FraudResult = 1) AS fraud,
       count(*) FILTER (WHERE FraudResult = 1) * 1.0 / count(*) AS fraud_rate,
       coalesce(sum("Value"), 0.0) AS total_value
FROM ({ACCEPTED_PAYMENTS_SQL}) a
GROUP BY ProductCategory, ChannelId
"""

LATE_ARRIVAL_REPORT_SQL = f"""
WITH t AS (
  SELECT CAST(IngestedAt AS DATE) AS ingest_date,
         epoch_us(IngestedAt) - epoch_us(event_time) AS delay_us
  FROM ({TYPED_PAYMENTS_SQL}) x
)
SELECT ingest_date,
       count(*) AS "rows",
       count(*) FILTER (WHERE delay_us > 3600000000) AS late_rows,
       count(*) FILTER (WHERE delay_us < 0) AS early_rows,
       CAST(max(CASE WHEN delay_us >= 0 THEN floor(delay_us / 1000000.0) END) AS BIGINT) AS max_delay_seconds
FROM t GROUP BY ingest_date
"""
