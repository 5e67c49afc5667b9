"""Payment sessions from the stream against SQL over the whole table."""

from __future__ import annotations

import datetime as dt
import time

import pytest

from riskloom.plans.landing import load_payments
from riskloom.streaming import sessions
from tests.compare import assert_same, duckdb_result


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_sessions_match_sql(spark, folder, request, scratch_dir):
    tables = request.getfixturevalue(folder)
    found = sessions.payment_sessions(spark, tables, scratch_dir)
    assert_same(found, duckdb_result(tables, sessions.PAYMENT_SESSIONS_SQL))
    assert spark.read.parquet(f"{scratch_dir}/late").isEmpty()
    # The last days' sessions could still change.
    assert 0 < spark.read.parquet(f"{scratch_dir}/sessions").count() < found.count()


def test_no_payments(spark, odd, scratch_dir):
    load_payments(spark, odd).limit(0).write.parquet(f"{scratch_dir}/payments.parquet")
    assert sessions.payment_sessions(spark, scratch_dir, f"{scratch_dir}/out").isEmpty()
