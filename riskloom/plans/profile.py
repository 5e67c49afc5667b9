"""Jobs that profile the raw payments table, one table per statistic."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.config import table_path
from riskloom.operators import profiling
from riskloom.plans.landing import load_payments
from riskloom.sources.requests import read_variable_definitions


def table_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.table_shape(load_payments(spark, tables_dir))


def preview_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.preview(load_payments(spark, tables_dir), ["IngestedAt", "TransactionId"])


def column_info(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.column_info(load_payments(spark, tables_dir))


def describe_numeric(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.describe_numeric(load_payments(spark, tables_dir))


def split_debit_credit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.split_debit_credit(load_payments(spark, tables_dir))


def amount_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.amount_histogram(load_payments(spark, tables_dir))


def value_log_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.value_log_histogram(load_payments(spark, tables_dir))


def amount_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.kernel_density(load_payments(spark, tables_dir))


def approx_amount_density(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.approx_kernel_density(load_payments(spark, tables_dir))


def top_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.top_categories(load_payments(spark, tables_dir))


def approx_top_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.approx_top_categories(load_payments(spark, tables_dir))


def correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.correlation_matrix(load_payments(spark, tables_dir))


def strong_correlations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.strong_correlations(load_payments(spark, tables_dir))


def missing_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.missing_values(load_payments(spark, tables_dir))


def box_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.box_outliers(load_payments(spark, tables_dir))


def approx_box_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.approx_box_outliers(load_payments(spark, tables_dir))


def approx_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.approx_quartiles(load_payments(spark, tables_dir))


def approx_distinct_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiling.approx_distinct(load_payments(spark, tables_dir), "CustomerId")


def list_variable_definitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_variable_definitions(spark, table_path(tables_dir, "variable_definitions"))


def profile_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every profile in one long table: (section, item, statistic, value as text).

    The sections follow the exploratory report: shape, column types and
    counts, numeric summaries, debit/credit split, top categories, all and strong
    correlations, histograms, densities, missing values and box-plot outliers.
    """
    payments = load_payments(spark, tables_dir)

    def melt(section: str, df: DataFrame, item: str, stats: list[str]) -> DataFrame:
        pairs = ", ".join(f"'{s}', CAST(`{s}` AS STRING)" for s in stats)
        return df.select(
            F.lit(section).alias("section"),
            F.col(item).cast("string").alias("item"),
            F.expr(f"stack({len(stats)}, {pairs})").alias("statistic", "value"),
        )

    shape = profiling.table_shape(payments).withColumn("item", F.lit("payments"))
    parts = [
        melt("shape", shape, "item", ["rows", "columns"]),
        melt("columns", profiling.column_info(payments), "column", ["position", "type", "non_null"]),
        melt("numeric", profiling.describe_numeric(payments), "column",
             ["count", "mean", "std", "min", "q25", "q50", "q75", "max"]),
        melt("debit_credit", profiling.split_debit_credit(payments), "side", ["rows", "total", "min", "max"]),
        melt("top_categories",
             profiling.top_categories(payments).withColumn("item", F.concat_ws(":", "column", "rank")),
             "item", ["value", "rows"]),
        melt("strong_correlations",
             profiling.strong_correlations(payments).withColumn("item", F.concat_ws(":", "column_a", "column_b")),
             "item", ["r"]),
        melt("correlations",
             profiling.correlation_matrix(payments).withColumn("item", F.concat_ws(":", "column_a", "column_b")),
             "item", ["r"]),
        melt("amount_histogram",
             profiling.amount_histogram(payments).withColumn("item", F.concat_ws(":", "side", "bin")),
             "item", ["lower", "upper", "rows"]),
        melt("value_log_histogram", profiling.value_log_histogram(payments), "bin", ["lower", "upper", "rows"]),
        melt("amount_density",
             profiling.kernel_density(payments).withColumn("item", F.concat_ws(":", "series", "point")),
             "item", ["x", "density"]),
        melt("missing", profiling.missing_values(payments), "column", ["missing"]),
        melt("outliers", profiling.box_outliers(payments), "column",
             ["q1", "q3", "iqr", "lower_fence", "upper_fence", "lower_whisker", "upper_whisker", "outliers"]),
    ]
    return reduce(DataFrame.unionByName, parts)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the jobs above return, used by the tests.
# ---------------------------------------------------------------------------

_CLEAN = """(SELECT * REPLACE (CASE WHEN isnan(Amount) THEN NULL ELSE Amount END AS Amount,
                              CASE WHEN isnan("Value") THEN NULL ELSE "Value" END AS "Value") FROM payments)"""

_NUMERIC = ["CountryCode", "Amount", "Value", "PricingStrategy", "FraudResult"]
_ALL = ["TransactionId", "BatchId", "AccountId", "SubscriptionId", "CustomerId", "CurrencyCode", "CountryCode",
        "ProviderId", "ProductId", "ProductCategory", "ChannelId", "Amount", "Value", "TransactionStartTime",
        "PricingStrategy", "FraudResult", "IngestedAt"]

TABLE_SHAPE_SQL = "SELECT count(*) AS \"rows\", CAST(17 AS INTEGER) AS \"columns\" FROM payments"

PREVIEW_PAYMENTS_SQL = "SELECT * REPLACE (IngestedAt AT TIME ZONE 'UTC' AS IngestedAt) FROM payments " \
    "ORDER BY IngestedAt, TransactionId LIMIT 5"

_TYPES = {"CountryCode": "int", "Amount": "double", "Value": "double", "PricingStrategy": "int",
          "FraudResult": "int", "IngestedAt": "timestamp"}

COLUMN_INFO_SQL = " UNION ALL ".join(
    f"SELECT CAST({i + 1} AS INTEGER) AS position, '{c}' AS \"column\", '{_TYPES.get(c, 'string')}' AS type, "
    f"count(\"{c}\") AS non_null FROM {_CLEAN}"
    for i, c in enumerate(_ALL)
)

MISSING_VALUES_SQL = "SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count(*) - count(\"{c}\") AS missing FROM {_CLEAN}" for c in _ALL
) + ") WHERE missing > 0"

DESCRIBE_NUMERIC_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS "column", count(x) AS "count", avg(x) AS mean, stddev_samp(x) AS std, min(x) AS "min",
       quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75, max(x) AS "max"
FROM (SELECT CAST("{c}" AS DOUBLE) AS x FROM {_CLEAN})"""
    for c in _NUMERIC
)

SPLIT_DEBIT_CREDIT_SQL = f"""
SELECT 'debit' AS side, count(*) FILTER (WHERE Amount > 0) AS "rows",
       coalesce(sum(Amount) FILTER (WHERE Amount > 0), 0.0) AS total,
       min(Amount) FILTER (WHERE Amount > 0) AS "min", max(Amount) FILTER (WHERE Amount > 0) AS "max"
FROM {_CLEAN}
UNION ALL
SELECT 'credit', count(*) FILTER (WHERE Amount < 0),
       coalesce(sum(Amount) FILTER (WHERE Amount < 0), 0.0),
       min(Amount) FILTER (WHERE Amount < 0), max(Amount) FILTER (WHERE Amount < 0)
FROM {_CLEAN}
"""


def _histogram_sql(values_sql: str) -> str:
    return f"""
WITH v AS ({values_sql}),
r0 AS (SELECT series, min(x) AS lo0, max(x) AS hi0 FROM v GROUP BY series),
r AS (SELECT series,
             CASE WHEN lo0 = hi0 THEN lo0 - 0.5 ELSE lo0 END AS lo,
             CASE WHEN lo0 = hi0 THEN hi0 + 0.5 ELSE hi0 END AS hi FROM r0),
rw AS (SELECT *, (hi - lo) / 50 AS w FROM r),
b AS (SELECT v.series, CAST(least(floor((x - lo) / w) + 1, 50) AS INTEGER) AS bin
      FROM v JOIN rw USING (series)),
c AS (SELECT series, bin, count(*) AS n FROM b GROUP BY series, bin),
g AS (SELECT series, lo, w, CAST(i AS INTEGER) AS bin FROM rw, range(1, 51) t(i))
SELECT g.series, g.bin, lo + (g.bin - 1) * w AS lower, lo + g.bin * w AS upper, CAST(coalesce(n, 0) AS BIGINT) AS "rows"
FROM g LEFT JOIN c USING (series, bin)
"""


AMOUNT_HISTOGRAM_SQL = "SELECT series AS side, bin, lower, upper, \"rows\" FROM (" + _histogram_sql(
    f"SELECT CASE WHEN Amount > 0 THEN 'debit' ELSE 'credit' END AS series, Amount AS x FROM {_CLEAN} "
    "WHERE Amount > 0 OR Amount < 0"
) + ")"

VALUE_LOG_HISTOGRAM_SQL = "SELECT bin, pow(10.0, lower) AS lower, pow(10.0, upper) AS upper, \"rows\" FROM (" + \
    _histogram_sql(f"SELECT 'log_value' AS series, log10(\"Value\") AS x FROM {_CLEAN} WHERE \"Value\" > 0") + ")"

AMOUNT_DENSITY_SQL = f"""
WITH v AS (
  SELECT CASE WHEN Amount > 0 THEN 'debit' ELSE 'credit' END AS series, Amount AS x FROM {_CLEAN}
  WHERE Amount > 0 OR Amount < 0
  UNION ALL
  SELECT 'log_value', log10("Value") FROM {_CLEAN} WHERE "Value" > 0
),
p AS (
  SELECT series, count(x) AS n, stddev_samp(x) AS s, min(x) AS lo, max(x) AS hi FROM v GROUP BY series
  HAVING count(x) >= 2 AND stddev_samp(x) > 0
),
q AS (SELECT *, s * pow(n, -0.2) AS h, (hi - lo) / 199 AS step FROM p),
g AS (SELECT series, n, h, CAST(i AS INTEGER) AS point, lo + (i - 1) * step AS x FROM q, range(1, 201) t(i)),
w AS (SELECT series, x AS v, count(*) AS c FROM v GROUP BY series, x)
SELECT g.series, g.point, g.x, sum(w.c * exp(-((g.x - w.v) / g.h) * ((g.x - w.v) / g.h) / 2)) / (g.n * g.h * sqrt(2 * pi())) AS density
FROM g JOIN w USING (series)
GROUP BY g.series, g.point, g.x, g.n, g.h
"""

TOP_CATEGORIES_SQL = "SELECT \"column\", CAST(rank AS INTEGER) AS rank, value, \"rows\" FROM (" + " UNION ALL ".join(
    f"""SELECT '{c}' AS "column", value, "rows",
       row_number() OVER (ORDER BY "rows" DESC, value) AS rank
FROM (SELECT coalesce(CAST("{c}" AS VARCHAR), 'nan') AS value, count(*) AS "rows" FROM payments GROUP BY 1)"""
    for c in ["CurrencyCode", "ProductCategory", "ChannelId", "PricingStrategy", "FraudResult"]
) + ") WHERE rank <= 10"


def _corr_pair(a: str, b: str) -> str:
    if a == b:
        return f"""SELECT '{a}' AS column_a, '{b}' AS column_b,
       CASE WHEN count("{a}") >= 2 AND var_pop(CAST("{a}" AS DOUBLE)) > 0 THEN 1.0 END AS r FROM {_CLEAN}"""
    return f"""SELECT '{a}' AS column_a, '{b}' AS column_b,
       CASE WHEN regr_count(CAST("{a}" AS DOUBLE), CAST("{b}" AS DOUBLE)) >= 2
             AND regr_sxx(CAST("{a}" AS DOUBLE), CAST("{b}" AS DOUBLE)) > 0
             AND regr_syy(CAST("{a}" AS DOUBLE), CAST("{b}" AS DOUBLE)) > 0
            THEN greatest(-1.0, least(1.0, regr_sxy(CAST("{a}" AS DOUBLE), CAST("{b}" AS DOUBLE)) /
                 sqrt(regr_sxx(CAST("{a}" AS DOUBLE), CAST("{b}" AS DOUBLE)) *
                      regr_syy(CAST("{a}" AS DOUBLE), CAST("{b}" AS DOUBLE))))) END AS r
FROM {_CLEAN}"""


CORRELATION_MATRIX_SQL = " UNION ALL ".join(_corr_pair(a, b) for a in _NUMERIC for b in _NUMERIC)

STRONG_CORRELATIONS_SQL = f"SELECT * FROM ({CORRELATION_MATRIX_SQL}) WHERE r IS NOT NULL AND abs(r) >= 0.5"

def _box_sql(c: str) -> str:
    return f"""SELECT * FROM (
  WITH v AS (SELECT "{c}" AS x FROM {_CLEAN} WHERE "{c}" IS NOT NULL),
  q AS (SELECT quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.75) AS q3 FROM v),
  f AS (SELECT q1, q3, q3 - q1 AS iqr, q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS hi FROM q)
  SELECT '{c}' AS "column", q1, q3, iqr, lo AS lower_fence, hi AS upper_fence,
         (SELECT min(x) FROM v, f WHERE x >= f.lo) AS lower_whisker,
         (SELECT max(x) FROM v, f WHERE x <= f.hi) AS upper_whisker,
         (SELECT count(*) FROM v, f WHERE x < f.lo OR x > f.hi) AS outliers
  FROM f
)"""


BOX_OUTLIERS_SQL = " UNION ALL ".join(_box_sql(c) for c in ["Amount", "Value"])

LIST_VARIABLE_DEFINITIONS_SQL = "SELECT CAST(VariableName AS VARCHAR) AS VariableName, " \
    "CAST(Description AS VARCHAR) AS Description FROM variable_definitions"
