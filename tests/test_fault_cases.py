"""Cases where rows could be lost, double-counted or wrongly accepted. All inputs are made up for the tests."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from riskloom.operators import ingest, rfm, scoring
from riskloom.plans import customers, landing
from riskloom.sources.payments import PAYMENTS_SCHEMA


def payment(**values):
    """A valid payment with some columns replaced."""
    row = {f.name: "x" if f.dataType.typeName() == "string" else 1 for f in PAYMENTS_SCHEMA}
    row |= {"Amount": 1.0, "Value": 1.0, "TransactionStartTime": "2018-11-01T10:00:00Z", "IngestedAt": dt.datetime(2018, 11, 2)}
    return tuple((row | values)[f.name] for f in PAYMENTS_SCHEMA)


def test_tied_categories_go_to_the_smaller_text(spark):
    rows = [payment(CustomerId="A", ProductCategory=c, PricingStrategy=p) for c, p in (("10", 10), ("9", 9))]
    accepted = ingest.accepted_payments(spark.createDataFrame(rows, PAYMENTS_SCHEMA))
    partial = rfm.finish_rfm(rfm.pool_partial_stats(rfm.rfm_partial_stats(accepted)), rfm.rfm_partial_modes(accepted)).first()
    assert (partial["Most_Used_Category"], partial["Most_Used_Pricing"]) == ("10", "9")
    assert partial["Most_Used_Category"] == rfm.customer_rfm(accepted).first()["Most_Used_Category"]


@pytest.mark.parametrize("body,features", [
    ('{"features": {"a": 1, "a": 2}}', 1), ("{'features': {'a': 1}}", None), ('{"features": {"a": 1}} more', None),
    ('{"features": {"a": 1}}, {"features": {}}', None), ('{"features": {}}', 0), ("[]", None),
    ('{"features": {"a": 1}}] more', None), ('{"features": {"a": 1}}} more', None), ('{"features": {"a": 1}}], [{}', None),
    ('{"features": {"a": "1.5\\n"}}', None), ('{"features": {"a]": "1.5", "b": 2}, "x": [1]}', 2),
])
def test_request_bodies(spark, body, features):
    row = scoring.parse_requests(spark.createDataFrame([(body,)], "body string")).first()
    assert (row["valid"], row["features"]) == (features is not None, features)


def test_white_space_and_missing_outcomes(spark, scratch_dir):
    rows = [payment(TransactionStartTime=t) for t in ("\t2018-11-01T10:00:00Z\n", "\t", None)]
    ingest.write_landing(spark.createDataFrame(rows, PAYMENTS_SCHEMA), f"{scratch_dir}/landing")
    times = [r["event_time"] for r in ingest.read_landing_clean(spark, f"{scratch_dir}/landing").collect()]
    assert len(times) == 3 and sum(t is not None for t in times) == 1
    assert ingest.read_landing_quarantine(spark, f"{scratch_dir}/landing").count() == 0


def test_csv_lands_as_the_table_does(spark, scratch_dir):
    odd_text = 'a "b", \\c\nd é '
    rows = [payment(ProductCategory=odd_text, PricingStrategy=2, Amount=0.1), payment(CustomerId="NA"), payment(TransactionStartTime="N/A")]
    table = spark.createDataFrame(rows, PAYMENTS_SCHEMA).withColumn("PricingStrategy", F.col("PricingStrategy").cast("double"))
    table.select(*reversed(table.columns)).write.options(header=True, escape='"', ignoreTrailingWhiteSpace=False).csv(f"{scratch_dir}/csv")
    landed = landing.ingest_payments_csv(spark, f"{scratch_dir}/csv", f"{scratch_dir}/landed").collect()
    assert len(landed) == 2
    assert {(r["ProductCategory"], r["PricingStrategy"]) for r in landed} == {(odd_text, 2), ("x", 1)}
