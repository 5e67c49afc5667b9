"""Landing raw payments: typing, validation, quarantine and de-duplication.

Every function here is a projection, a filter or a single grouped
aggregation, so each runs as one scan plus at most one shuffle.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.config import DEFAULT_SNAPSHOT
from riskloom.functions.timeparse import is_blank_time, is_malformed_time, parse_event_time
from riskloom.sources.payments import MONEY_COLUMNS, PAYMENT_COLUMNS, PAYMENTS_SCHEMA, nan_to_null

# Outcome partitions of the landing table.
CLEAN = "clean"
QUARANTINE = "quarantine"

# Reasons a payment cannot enter customer features.
MISSING_CUSTOMER = "missing_customer"
MALFORMED_TIME = "malformed_time"

QUARANTINE_COLUMNS = ["TransactionId", "CustomerId", "TransactionStartTime", "IngestedAt", "reason"]


def quarantine_reason(event_time: "F.Column | None" = None) -> "F.Column":
    """Why a row is refused, or null when it is accepted."""
    return (
        F.when(F.col("CustomerId").isNull(), F.lit(MISSING_CUSTOMER))
        .when(is_malformed_time(F.col("TransactionStartTime"), event_time), F.lit(MALFORMED_TIME))
    )


def classify_payments(payments: DataFrame) -> DataFrame:
    """Add ``event_time``, ``reason`` and ``outcome`` to raw rows; money NaN becomes null.

    Stateless per row, so the same function serves batch and streaming jobs.
    """
    return (
        nan_to_null(payments, MONEY_COLUMNS)
        .withColumn("event_time", parse_event_time(F.col("TransactionStartTime")))
        .withColumn("reason", quarantine_reason(F.col("event_time")))
        .withColumn("outcome", F.when(F.col("reason").isNull(), F.lit(CLEAN)).otherwise(F.lit(QUARANTINE)))
    )


def accepted_payments(payments: DataFrame, columns: list[str] = PAYMENT_COLUMNS) -> DataFrame:
    """Rows that may enter customer features, typed and with ``event_time``, with the given columns."""
    # A plain conjunction lets the scan skip rows without a customer.
    keep = F.col("CustomerId").isNotNull() & ~is_malformed_time(F.col("TransactionStartTime"))
    return (
        nan_to_null(payments.filter(keep), MONEY_COLUMNS)
        .withColumn("event_time", parse_event_time(F.col("TransactionStartTime")))
        .select(*columns, "event_time")
    )


def timed_transactions(payments: DataFrame, columns: list[str]) -> DataFrame:
    """The first delivery of every transaction that is accepted and has a start time."""
    needed = list(dict.fromkeys(["TransactionId", "CustomerId", "TransactionStartTime", *MONEY_COLUMNS, *columns]))
    first = dedupe_payments(payments, needed)
    return accepted_payments(first, columns).where("event_time is not null")


def quarantined_payments(payments: DataFrame) -> DataFrame:
    """Rows refused at landing, with the reason, columns copied unchanged."""
    reason = quarantine_reason()
    return payments.withColumn("reason", reason).filter(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def find_missing_customers(payments: DataFrame) -> DataFrame:
    """The rows without a customer, given that of their account if it has exactly one.

    Rows that would be refused for their time as well stay as they are.
    """
    ids = payments.groupBy("AccountId").agg(F.min("CustomerId").alias("owner"), F.max("CustomerId").alias("other"))
    lost = payments.where(F.col("CustomerId").isNull()).join(ids.where("owner = other").select("AccountId", "owner"), "AccountId", "left")
    owner = F.when(~is_malformed_time(F.col("TransactionStartTime")), F.col("owner"))
    return lost.withColumn("CustomerId", owner).select(*payments.columns)


def write_landing(payments: DataFrame, path: str) -> None:
    """Write accepted and refused rows in one pass, partitioned by outcome.

    One scan of the source feeds both partitions; ``outcome=clean`` holds the
    typed table and ``outcome=quarantine`` the refused rows with their reason.
    """
    (
        classify_payments(payments)
        .write.mode("overwrite")
        .partitionBy("outcome")
        .parquet(path)
    )


def _read_landing(spark, path: str, outcome: str) -> DataFrame:
    """Rows of one outcome; none when no row had it, as its folder is then missing."""
    schema = classify_payments(spark.createDataFrame([], PAYMENTS_SCHEMA)).schema
    return spark.read.schema(schema).parquet(path).where(F.col("outcome") == outcome)


def read_landing_clean(spark, path: str) -> DataFrame:
    return _read_landing(spark, path, CLEAN).select(*PAYMENT_COLUMNS, "event_time")


def read_landing_quarantine(spark, path: str) -> DataFrame:
    return _read_landing(spark, path, QUARANTINE).select(*QUARANTINE_COLUMNS)


def dedupe_payments(payments: DataFrame, columns: list[str] = PAYMENT_COLUMNS) -> DataFrame:
    """One row per ``TransactionId``: the earliest delivery, with the given columns.

    ``min_by`` inside one grouped aggregation keeps the whole first row; the
    aggregation combines map-side, so re-delivered ids cost one shuffle of at
    most one row per id and task.
    """
    first = F.min_by(F.struct(*columns), F.col("IngestedAt")).alias("first")
    return payments.groupBy("TransactionId").agg(first).select("first.*")


def validation_summary(payments: DataFrame, snapshot: _dt.datetime = DEFAULT_SNAPSHOT) -> DataFrame:
    """Count of rows failing each data-quality check, one row per check.

    Row-level checks come from one global aggregation. Repeats and
    re-deliveries come from a two-level aggregation by delivery and then by
    transaction, relying on rows equal in ``TransactionId`` and ``IngestedAt``
    being copies of each other.
    """
    text = F.col("TransactionStartTime")
    event_time = parse_event_time(text)
    row_checks = payments.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("CustomerId").isNull()).alias("missing_customer"),
        F.count_if(is_blank_time(text)).alias("missing_time"),
        F.count_if(is_malformed_time(text)).alias("malformed_time"),
        F.count_if(event_time > F.lit(snapshot)).alias("after_snapshot"),
        F.count_if(F.isnan("Amount")).alias("nan_amount"),
        F.count_if(F.col("Amount").isNull()).alias("null_amount"),
        F.count_if(F.col("Value").isNull()).alias("null_value"),
        F.count_if(F.col("ProductCategory").isNull()).alias("null_category"),
    )
    deliveries = payments.groupBy("TransactionId", "IngestedAt").agg(F.count(F.lit(1)).alias("n"))
    per_tx = deliveries.groupBy("TransactionId").agg(
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("deliveries"),
        F.min_by("n", "IngestedAt").alias("first_rows"),
    )
    repeat_checks = per_tx.agg(
        F.coalesce(F.sum(F.col("rows") - F.col("deliveries")), F.lit(0)).alias("exact_repeat"),
        F.coalesce(F.sum(F.col("rows") - F.col("first_rows")), F.lit(0)).alias("redelivered"),
    )
    return _stack_counts(row_checks, [
        "total", "missing_customer", "missing_time", "malformed_time", "after_snapshot",
        "nan_amount", "null_amount", "null_value", "null_category",
    ]).unionByName(_stack_counts(repeat_checks, ["exact_repeat", "redelivered"]))


def _stack_counts(wide: DataFrame, names: list[str]) -> DataFrame:
    """Turn one row of named counts into (check, rows) rows."""
    stacked = ", ".join(f"'{n}', CAST({n} AS BIGINT)" for n in names)
    return wide.selectExpr(f"stack({len(names)}, {stacked}) AS (check, rows)")


def transaction_time_parts(accepted: DataFrame) -> DataFrame:
    """Hour, day of month and month of each accepted payment's UTC start time."""
    return accepted.filter(F.col("event_time").isNotNull()).select(
        "TransactionId",
        "IngestedAt",
        "event_time",
        F.hour("event_time").alias("Hour"),
        F.dayofmonth("event_time").alias("Day"),
        F.month("event_time").alias("Month"),
    )


def late_arrival_report(payments: DataFrame) -> DataFrame:
    """Per UTC landing day: rows, late rows, rows claiming a future start, worst delay."""
    event_time = parse_event_time(F.col("TransactionStartTime"))
    delay_us = F.unix_micros("IngestedAt") - F.unix_micros(event_time)
    return (
        payments.groupBy(F.to_date("IngestedAt").alias("ingest_date"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(delay_us > F.lit(3_600_000_000)).alias("late_rows"),
            F.count_if(delay_us < 0).alias("early_rows"),
            F.max(F.when(delay_us >= 0, F.floor(delay_us / F.lit(1_000_000)))).cast("bigint").alias("max_delay_seconds"),
        )
    )


def fraud_rate_by_category(accepted: DataFrame) -> DataFrame:
    """Payments, confirmed frauds, fraud rate and total value per category and channel."""
    return accepted.groupBy("ProductCategory", "ChannelId").agg(
        F.count(F.lit(1)).alias("payments"),
        F.count_if(F.col("FraudResult") == 1).alias("fraud"),
        (F.count_if(F.col("FraudResult") == 1) / F.count(F.lit(1))).alias("fraud_rate"),
        F.coalesce(F.sum("Value"), F.lit(0.0)).alias("total_value"),
    )
