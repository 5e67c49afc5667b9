"""Landing, quarantine, de-duplication and quality reports against reference SQL."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from riskloom.config import prepare_session
from riskloom.plans import customers, landing
from tests.compare import assert_same, duckdb_result

CASES = [
    (landing.ingest_payments, landing.INGEST_PAYMENTS_SQL),
    (landing.quarantine_payments, landing.QUARANTINE_PAYMENTS_SQL),
    (landing.dedupe_payments, landing.DEDUPE_PAYMENTS_SQL),
    (landing.repair_missing_customers, landing.REPAIR_MISSING_CUSTOMERS_SQL),
    (landing.payment_validation_summary, landing.PAYMENT_VALIDATION_SUMMARY_SQL),
    (landing.transaction_time_parts, landing.TRANSACTION_TIME_PARTS_SQL),
    (landing.late_arrival_report, landing.LATE_ARRIVAL_REPORT_SQL),
    (landing.fraud_rate_by_category, landing.FRAUD_RATE_BY_CATEGORY_SQL),
    (customers.customer_rfm, customers.CUSTOMER_RFM_SQL),
    (customers.customer_table_roundtrip, customers.CUSTOMER_TABLE_ROUNDTRIP_SQL),
    (customers.customer_channel_mix, customers.CUSTOMER_CHANNEL_MIX_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, job, sql, folder):
    import os

    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(job(spark, tables), duckdb_result(tables, sql), rel=1e-9, abs_tol=1e-6)


def test_ingest_and_quarantine_partition_the_input(spark, odd):
    raw = landing.load_payments(spark, odd).count()
    out = landing.land_payments(spark, odd)
    from riskloom.operators.ingest import read_landing_clean, read_landing_quarantine

    assert read_landing_clean(spark, out).count() + read_landing_quarantine(spark, out).count() == raw


def test_dedupe_is_idempotent(spark, odd, scratch_dir):
    from riskloom.operators.ingest import dedupe_payments

    once = landing.dedupe_payments(spark, odd, scratch_dir + "/once")
    twice = dedupe_payments(once)
    assert once.select("TransactionId").distinct().count() == once.count()
    assert twice.exceptAll(once).count() == 0 and once.exceptAll(twice).count() == 0


def test_time_rule_edge_cases(spark):
    from riskloom.functions.timeparse import is_malformed_time, parse_event_time

    # Made-up start times covering each accepted and refused shape.
    texts = [
        ("2018-12-15T10:57:44+03:00", "2018-12-15 07:57:44", False),
        (" 2018-12-02T09:11:20.498Z ", "2018-12-02 09:11:20.498", False),
        ("2018-02-30T00:00:00Z", None, True),
        ("2018-10-05T25:00:00Z", None, True),
        ("31/10/2018 14:05", None, True),
        ("1538000000", None, True),
        ("2018-10-05 09:12:44", None, True),
        ("N/A", None, True),
        ("", None, False),
        ("   ", None, False),
        (None, None, False),
    ]
    df = spark.createDataFrame([(t,) for t, _, _ in texts], "t string")
    got = df.select(
        F.date_format(parse_event_time(F.col("t")), "yyyy-MM-dd HH:mm:ss.SSS").alias("ts"),
        is_malformed_time(F.col("t")).alias("bad"),
    ).collect()
    for (text, want_ts, want_bad), row in zip(texts, got):
        if want_ts is None:
            assert row.ts is None, text
        else:
            assert row.ts.startswith(want_ts), (text, row.ts)
        assert row.bad == want_bad, text


def test_repaired_payments_leave_quarantine_once(spark, odd, scratch_dir):
    from riskloom.operators.ingest import accepted_payments, quarantined_payments

    raw = landing.load_payments(spark, odd)
    accepted, refused = accepted_payments(raw).count(), quarantined_payments(raw).count()
    for _ in range(2):
        repaired = landing.repair_missing_customers(spark, odd, scratch_dir).count()
        clean, quarantine = (spark.read.parquet(f"{scratch_dir}/{name}") for name in ("clean", "quarantine"))
        assert repaired > 0 and (clean.count(), quarantine.count()) == (accepted + repaired, refused - repaired)


def test_start_time_text_is_matched_once_per_row(spark, sf0001):
    from riskloom.operators.ingest import classify_payments

    plan = classify_payments(landing.load_payments(spark, sf0001))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("[0-9]{4}-[0-9]{2}") == 1 and "regexp_replace" not in plan


def test_rows_are_not_sorted_by_outcome(spark):
    """Sorting all payments only to part them in two would spill them to disk."""
    prepare_session(spark)
    spark.sql("CREATE TABLE parted_case (id BIGINT, outcome STRING) USING parquet PARTITIONED BY (outcome)")
    plan = spark.sql("EXPLAIN INSERT INTO parted_case SELECT id, if(id < 5, 'clean', 'quarantine') FROM range(9)").first()[0]
    assert "WriteFiles" in plan and "Sort" not in plan
