"""Readers, column helpers and table hand-over."""

from __future__ import annotations

import os

import pytest

from riskloom.operators import columns
from riskloom.plans import landing
from riskloom.sources.payments import NUMERIC_COLUMNS, read_payments_csv
from riskloom.sources.requests import read_variable_definitions
from riskloom.sources.tables import MissingTableError, read_table, write_table


def test_csv_payments_bind_by_header_and_keep_nulls(spark, scratch_dir):
    path = os.path.join(scratch_dir, "payments.csv")
    # Made-up payment rows: columns out of table order, missing-value tokens and an empty field.
    with open(path, "w") as f:
        f.write("Amount,CustomerId,TransactionStartTime,Value,ChannelId,ProductCategory,PricingStrategy\n")
        f.write("1000,C1,2018-12-01T10:00:00Z,1000,ch2,airtime,2\n")
        f.write("NaN,C2,,NA,ch3,,0\n")
    df = read_payments_csv(spark, path)
    rows = {r["CustomerId"]: r for r in df.collect()}
    assert rows["C1"]["Amount"] == 1000.0 and rows["C1"]["PricingStrategy"] == 2
    assert rows["C2"]["Amount"] is None and rows["C2"]["Value"] is None
    assert rows["C2"]["ProductCategory"] is None and rows["C2"]["TransactionStartTime"] is None
    assert df.columns == [f for f in landing.ingest.PAYMENT_COLUMNS]


def test_column_helpers(spark, sf0001):
    payments = landing.load_payments(spark, sf0001)
    assert columns.numeric_columns(payments) == NUMERIC_COLUMNS
    kept = columns.drop_columns(payments, columns.IDENTIFIER_COLUMNS + ["NotThere"])
    assert "TransactionId" not in kept.columns and "CustomerId" in kept.columns
    assert columns.select_available(payments, ["Value", "Nope", "Amount"]).columns == ["Value", "Amount"]


def test_table_round_trip_and_missing_folder(spark, sf0001, scratch_dir):
    from riskloom.plans import customers

    table = customers.customer_rfm(spark, sf0001)
    out = os.path.join(scratch_dir, "customers")
    write_table(table, out, key="CustomerId")
    back = read_table(spark, out)
    assert [(f.name, f.dataType) for f in back.schema] == [(f.name, f.dataType) for f in table.schema]
    assert back.exceptAll(table).count() == 0 and table.exceptAll(back).count() == 0
    with pytest.raises(MissingTableError):
        read_table(spark, os.path.join(scratch_dir, "absent"))


def test_variable_definitions_from_csv_stay_text(spark, scratch_dir):
    path = f"{scratch_dir}/definitions.csv"
    with open(path, "w", encoding="utf-8") as file:
        file.write('VariableName,Description\nAmount,"Signed, ""raw"" amount\nof a payment"\nCode,007\n')
    rows = read_variable_definitions(spark, path).collect()
    assert [tuple(r) for r in rows] == [("Amount", 'Signed, "raw" amount\nof a payment'), ("Code", "007")]
