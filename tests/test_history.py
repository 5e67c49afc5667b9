"""Features at payment time and refunds, against SQL and a search through all debits."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from riskloom.operators import history
from riskloom.plans import history as jobs
from tests.compare import assert_same, duckdb_result

START = dt.datetime(2018, 11, 1, tzinfo=dt.timezone.utc)
SCHEMA = "TransactionId string, AccountId string, Amount double, event_time timestamp"


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_features_at_payment_time_match_sql(spark, folder, request):
    tables = request.getfixturevalue(folder)
    assert_same(jobs.payment_time_features(spark, tables), duckdb_result(tables, jobs.PAYMENT_TIME_FEATURES_SQL), rel=1e-9, abs_tol=1e-6)


def _refunds(rows):
    """Every credit in turn looks through all debits."""
    taken, found = set(), {}
    for credit, account, amount, time in sorted((r for r in rows if r[2] and r[2] < 0), key=lambda r: (r[3], r[0])):
        free = [
            (at, debit) for debit, owner, size, at in rows
            if owner == account and size == -amount and debit not in taken and time - dt.timedelta(hours=48) <= at <= time
        ]
        at, debit = max(free, default=(None, None))
        taken.add(debit)
        found[credit] = (account, amount, debit, (time - at) // dt.timedelta(seconds=1) if at else None)
    return found


@pytest.mark.parametrize("seed,credits", [(1, 0.5), (2, 0.15), (3, 0.85)])
def test_refunds_equal_a_search_through_all_debits(spark, seed, credits):
    chance = random.Random(seed)
    rows = []
    for i in range(1500):
        # Few instants and sizes, so that many payments tie.
        time = START + dt.timedelta(hours=chance.randrange(24 * 25), seconds=chance.choice([0, 0, 0.5]))
        size = chance.choice([1.0, 2.5, 0.0, None]) if chance.random() < 0.1 else chance.choice([1.0, 2.5])
        sign = -1 if chance.random() < credits else 1
        rows.append((f"T{chance.randrange(10**6):06}-{i}", chance.choice("abc"), size and size * sign, time))
    found = history.match_refunds(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.credit_id: tuple(r)[1:] for r in found} == _refunds(rows) and len(found) == len(_refunds(rows))


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_refunds_of_the_payments_table(spark, folder, request):
    tables = request.getfixturevalue(folder)
    rows = duckdb_result(tables, f"SELECT TransactionId, AccountId, Amount, event_time FROM ({jobs.TIMED_TRANSACTIONS_SQL}) t WHERE Amount <> 0")
    want = _refunds([(*r[:3], r[3].to_pydatetime()) for r in rows.itertuples(index=False, name=None)])
    assert {r.credit_id: tuple(r)[1:] for r in jobs.match_refunds(spark, tables).collect()} == want
