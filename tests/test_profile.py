"""Profiling statistics against reference SQL, plus fixed small cases."""

from __future__ import annotations

import math
import os

import pytest

from riskloom.operators import profiling
from riskloom.plans import profile
from tests.compare import assert_same, duckdb_result

CASES = [
    (profile.table_shape, profile.TABLE_SHAPE_SQL),
    (profile.preview_payments, profile.PREVIEW_PAYMENTS_SQL),
    (profile.column_info, profile.COLUMN_INFO_SQL),
    (profile.describe_numeric, profile.DESCRIBE_NUMERIC_SQL),
    (profile.split_debit_credit, profile.SPLIT_DEBIT_CREDIT_SQL),
    (profile.amount_histogram, profile.AMOUNT_HISTOGRAM_SQL),
    (profile.value_log_histogram, profile.VALUE_LOG_HISTOGRAM_SQL),
    (profile.amount_density, profile.AMOUNT_DENSITY_SQL),
    (profile.top_categories, profile.TOP_CATEGORIES_SQL),
    (profile.correlation_matrix, profile.CORRELATION_MATRIX_SQL),
    (profile.strong_correlations, profile.STRONG_CORRELATIONS_SQL),
    (profile.missing_values, profile.MISSING_VALUES_SQL),
    (profile.box_outliers, profile.BOX_OUTLIERS_SQL),
    (profile.list_variable_definitions, profile.LIST_VARIABLE_DEFINITIONS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, job, sql, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same(job(spark, tables), duckdb_result(tables, sql), rel=1e-7, abs_tol=1e-9)


def _small(spark):
    # x = 1, 2, 3, 4, 100 and a missing value; y is constant, z = -x.
    rows = [(1.0, 5.0, -1.0), (2.0, 5.0, -2.0), (3.0, 5.0, -3.0), (4.0, 5.0, -4.0), (100.0, 5.0, -100.0),
            (None, 5.0, None)]
    return spark.createDataFrame(rows, "Amount double, Value double, z double")


def test_small_quartiles_and_box(spark):
    df = _small(spark)
    q = profiling.exact_quantiles(df, ["Amount"], [0.25, 0.5, 0.75])["Amount"]
    assert q == [2.0, 3.0, 4.0]
    box = {r["column"]: r for r in profiling.box_outliers(df).collect()}["Amount"]
    assert (box["lower_fence"], box["upper_fence"]) == (-1.0, 7.0)
    assert (box["lower_whisker"], box["upper_whisker"], box["outliers"]) == (1.0, 4.0, 1)


def test_small_histograms(spark):
    df = _small(spark).select("Amount")
    values = df.filter("Amount is not null").selectExpr("'s' AS series", "Amount AS x")
    three = [r["rows"] for r in profiling.equal_width_histogram(values, 3).orderBy("bin").collect()]
    assert three == [4, 0, 1]
    logs = df.filter("Amount > 0").selectExpr("'s' AS series", "log10(Amount) AS x")
    two = [r["rows"] for r in profiling.equal_width_histogram(logs, 2).orderBy("bin").collect()]
    assert two == [4, 1]


def test_small_correlations(spark):
    df = _small(spark)
    r = {(x["column_a"], x["column_b"]): x["r"] for x in profiling.correlation_matrix(df, ["Amount", "Value", "z"]).collect()}
    assert r[("Amount", "Value")] is None
    assert math.isclose(r[("Amount", "z")], -1.0)
    assert r[("Amount", "Amount")] == 1.0


def test_approximate_profiles_meet_their_bounds(spark, sf001):
    payments = profile.load_payments(spark, sf001)
    clean = profiling._clean(payments)
    for row in profiling.approx_quartiles(payments).collect():
        values = sorted(v[0] for v in clean.select(row["column"]).dropna().collect())
        n = len(values)
        for p, q in zip([0.25, 0.5, 0.75], [row["q25"], row["q50"], row["q75"]]):
            ranks = [i + 1 for i, v in enumerate(values) if v == q]
            assert ranks and min(abs(rk - p * n) for rk in ranks) <= 0.01 * n
    exact = {(r["column"], r["value"]): r["rows"] for r in profiling.top_categories(payments, ["ProductCategory", "ChannelId"], 1000).collect()}
    n = payments.count()
    for r in profiling.approx_top_categories(payments).collect():
        assert abs(exact[(r["column"], r["value"])] - r["rows"]) <= 0.001 * n
    est = profiling.approx_distinct(payments).first()["customers"]
    assert est == payments.select("CustomerId").dropna().distinct().count()


def test_approx_density_within_one_percent(spark, sf001):
    payments = profile.load_payments(spark, sf001)
    exact = {(r["series"], r["point"]): r["density"] for r in profiling.kernel_density(payments).collect()}
    approx = {(r["series"], r["point"]): (r["x"], r["density"]) for r in profiling.approx_kernel_density(payments).collect()}
    assert set(exact) == set(approx)
    peak = {}
    for (s, _), d in exact.items():
        peak[s] = max(peak.get(s, 0.0), d)
    for key, d in exact.items():
        got = approx[key][1]
        if d >= 0.01 * peak[key[0]]:
            assert abs(got - d) <= 0.01 * d, (key, got, d)
        else:
            assert abs(got - d) <= 1e-4 * peak[key[0]], (key, got, d)


def test_approx_box_outliers_bounds(spark, sf001):
    payments = profile.load_payments(spark, sf001)
    clean = profiling._clean(payments)
    for row in profiling.approx_box_outliers(payments).collect():
        values = sorted(v[0] for v in clean.select(row["column"]).dropna().collect())
        n = len(values)
        for p, q in ((0.25, row["q1"]), (0.75, row["q3"])):
            ranks = [i + 1 for i, v in enumerate(values) if v == q]
            assert ranks and min(abs(rk - p * n) for rk in ranks) <= 0.001 * n
        lo, hi = row["lower_fence"], row["upper_fence"]
        assert row["lower_whisker"] == min(v for v in values if v >= lo)
        assert row["upper_whisker"] == max(v for v in values if v <= hi)
        assert row["outliers"] == sum(1 for v in values if v < lo or v > hi)


def test_profile_payments_has_every_section(spark, sf0001):
    sections = {r[0] for r in profile.profile_payments(spark, sf0001).select("section").distinct().collect()}
    assert {"shape", "columns", "numeric", "debit_credit", "top_categories", "missing", "outliers",
            "correlations", "amount_histogram", "value_log_histogram", "amount_density"} <= sections


def test_distinct_estimate_within_two_percent_on_larger_table(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    payments = profile.load_payments(spark, tables)
    exact = payments.select("CustomerId").dropna().distinct().count()
    est = profiling.approx_distinct(payments).first()["customers"]
    assert abs(est - exact) <= 0.02 * exact
