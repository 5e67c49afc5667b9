"""Confirmed fraud per risk label."""

from riskloom.operators.segments import fraud_by_label


def test_fraud_is_counted_per_label(spark):
    labels = spark.createDataFrame([("a", 0), ("b", 0), ("c", 1), ("e", 1)], "CustomerId string, is_high_risk int")
    payments = [("a", 1), ("a", 1), ("a", 0), ("b", 0), ("c", None), ("d", 1)]
    found = fraud_by_label(labels, spark.createDataFrame(payments, "CustomerId string, FraudResult int"))
    assert {tuple(r) for r in found.collect()} == {(0, 2, 1, 0.5, 4, 2, 0.5), (1, 2, 0, 0.0, 1, 0, 0.0)}
