"""Monthly retention, spend subtotals and filled categories against SQL."""

from __future__ import annotations

import datetime as dt

import pytest

from riskloom.operators import impute
from riskloom.plans.landing import load_payments


def test_categories_fall_back_and_may_stay_missing(spark, scratch_dir):
    schema = "CustomerId string, ProviderId string, ProductCategory string, ChannelId string, PricingStrategy int"
    known = [("a", "p", "y", None, 10), ("a", "p", "x", None, 2), ("b", "p", "z", None, 10), ("b", "q", "z", None, None)]
    impute.learn_frequent_values(spark.createDataFrame(known, schema)).save(scratch_dir)
    gaps = [("a", "q", None, None, None), ("c", "p", None, None, None), ("c", "new", None, None, 7), ("a", None, "w", "k", 1)]
    found = impute.FrequentValues.load(spark, scratch_dir).fill(spark.createDataFrame(gaps, schema))
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, [
        ("a", "q", "x", None, 2, 2), ("c", "p", "x", None, 10, 2), ("c", "new", "z", None, 7, 1), ("a", None, "w", "k", 1, 0),
    ]))
