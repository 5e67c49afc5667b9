"""Scaled and one-hot encoded customer features, as a saveable MLlib stage.

``CustomerFeatureScaler`` is an Estimator: fitting runs one global
aggregation for the means, population deviations and ranges of the six
numeric columns, and one distinct scan for the category vocabularies, which
is the only thing collected to the driver and whose size is checked.
``CustomerFeatureModel`` applies them with plain column arithmetic, so the
transform is a projection with no shuffle and no Python at run time. Both
save and load with MLlib's parameter persistence.
"""

from __future__ import annotations

import math

from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.operators.rfm import MISSING

# Numeric customer columns, in feature-table order.
NUMERIC_FEATURES = ["Recency", "Frequency", "Total_Value", "Avg_Value", "Std_Amount", "Total_Amount"]

# Numeric columns that are log-transformed (ln(1+x)) before scaling.
LOG_FEATURES = ["Frequency", "Total_Value", "Avg_Value"]

# Categorical customer columns, in feature-table order.
CATEGORICAL_FEATURES = ["Most_Used_Channel", "Most_Used_Category", "Most_Used_Pricing"]

# Categorical columns whose values are integer codes written as text.
NUMERIC_CODE_FEATURES = ["Most_Used_Pricing"]


def log_transformed(df: DataFrame) -> DataFrame:
    """ln(1+x) on the skewed columns; values at or below -1 give null."""
    return df.withColumns({c: F.log1p(F.col(c)) for c in LOG_FEATURES if c in df.columns})


def vocabulary_order(column: str, values: list[str]) -> list[str]:
    """Ascending code-point order; integer codes numerically with Missing last."""
    if column in NUMERIC_CODE_FEATURES:
        def key(v: str):
            try:
                return (0, int(v), v)
            except ValueError:
                return (1 if v == MISSING else 0, math.inf, v)
        return sorted(values, key=key)
    return sorted(values)


def one_hot_name(column: str, value: str) -> str:
    return f"{column}_{value}"


def population_statistics(customers: DataFrame) -> DataFrame:
    """Mean and deviation of the numeric features before scaling, and the share of each category value.

    One row per feature: feature, numeric, mean, deviation (null for category values).
    """
    logged = log_transformed(customers)
    numbers = logged.agg(*[
        F.struct(
            F.lit(c).alias("feature"), F.lit(True).alias("numeric"), F.avg(c).alias("mean"),
            F.when(F.min(c) == F.max(c), F.lit(0.0)).otherwise(F.stddev_pop(c)).alias("deviation"),
        ).alias(c)
        for c in NUMERIC_FEATURES
    ]).select(F.inline(F.array(*NUMERIC_FEATURES)))
    values = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("value")) for c in CATEGORICAL_FEATURES])
    counts = customers.select(F.inline(values)).groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    share = F.col("n") / F.sum("n").over(Window.partitionBy("column"))
    shares = counts.select(
        F.concat_ws("_", "column", "value").alias("feature"), F.lit(False).alias("numeric"), share.alias("mean"),
        F.lit(None).cast("double").alias("deviation"),
    )
    return numbers.unionByName(shares)


def population_shift(fitted: DataFrame, new: DataFrame) -> DataFrame:
    """Compare two ``population_statistics``: how far each feature has moved, in fitted deviations."""
    old = fitted.select("feature", "numeric", F.col("mean").alias("fitted_mean"), F.col("deviation").alias("fitted_deviation"))
    now = new.select("feature", F.col("numeric").alias("is_number"), F.col("mean").alias("new_mean"), F.col("deviation").alias("new_deviation"))
    joined = old.join(now, "feature", "full")
    category = ~F.coalesce("numeric", "is_number")
    means = {c: F.when(category, F.coalesce(c, F.lit(0.0))).otherwise(F.col(c)) for c in ("fitted_mean", "new_mean")}
    divisor = F.when(category | (F.col("fitted_deviation") == 0), F.lit(1.0)).otherwise(F.col("fitted_deviation"))
    return joined.withColumn("in_transform", F.col("numeric").isNotNull()).withColumns(means).select(
        "feature", "fitted_mean", "new_mean", "fitted_deviation", "new_deviation",
        ((F.col("new_mean") - F.col("fitted_mean")) / divisor).alias("shift"), "in_transform",
    )


class _FeatureParams(Params):
    keyColumn = Param(Params._dummy(), "keyColumn", "customer key column", TypeConverters.toString)
    numericColumns = Param(Params._dummy(), "numericColumns", "numeric columns to scale", TypeConverters.toListString)
    categoricalColumns = Param(
        Params._dummy(), "categoricalColumns", "categorical columns to one-hot encode", TypeConverters.toListString
    )

    def __init__(self):
        super().__init__()
        self._setDefault(
            keyColumn="CustomerId",
            numericColumns=NUMERIC_FEATURES,
            categoricalColumns=CATEGORICAL_FEATURES,
        )


class CustomerFeatureScaler(Estimator, _FeatureParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fits log transform + standardisation + named one-hot encoding on an RFM table."""


    @keyword_only
    def __init__(self, *, keyColumn="CustomerId", numericColumns=None, categoricalColumns=None):
        super().__init__()
        kwargs = {k: v for k, v in self._input_kwargs.items() if v is not None}
        self._set(**kwargs)

    def _fit(self, dataset: DataFrame) -> "CustomerFeatureModel":
        numeric = [c for c in self.getOrDefault(self.numericColumns) if c in dataset.columns]
        categorical = [c for c in self.getOrDefault(self.categoricalColumns) if c in dataset.columns]
        stats = log_transformed(dataset).agg(
            *[F.avg(c).alias(f"mean_{i}") for i, c in enumerate(numeric)],
            *[F.stddev_pop(c).alias(f"std_{i}") for i, c in enumerate(numeric)],
            *[F.min(c).alias(f"min_{i}") for i, c in enumerate(numeric)],
            *[F.max(c).alias(f"max_{i}") for i, c in enumerate(numeric)],
        ).first() if numeric else None
        means, scales = [], []
        for i, _ in enumerate(numeric):
            mean, std = stats[f"mean_{i}"], stats[f"std_{i}"]
            constant = stats[f"min_{i}"] is None or stats[f"min_{i}"] == stats[f"max_{i}"] or not std
            means.append(float(mean) if mean is not None else 0.0)
            scales.append(1.0 if constant else float(std))
        vocab = fit_vocabularies(dataset, categorical)
        model = CustomerFeatureModel(
            keyColumn=self.getOrDefault(self.keyColumn),
            numericColumns=numeric,
            categoricalColumns=categorical,
            means=means,
            scales=scales,
            vocabularies=[vocab[c] for c in categorical],
        )
        return model


def fit_vocabularies(dataset: DataFrame, columns: list[str]) -> dict[str, list[str]]:
    """Distinct values per categorical column, ordered.

    The values become column names, so they have to reach the driver anyway.
    """
    if not columns:
        return {}
    pairs = ", ".join(f"'{c}', CAST(`{c}` AS STRING)" for c in columns)
    distinct = (
        dataset.selectExpr(f"stack({len(columns)}, {pairs}) AS (feature, value)")
        .filter(F.col("value").isNotNull())
        .distinct()
    )
    rows = distinct.collect()
    found: dict[str, list[str]] = {c: [] for c in columns}
    for r in rows:
        found[r["feature"]].append(r["value"])
    return {c: vocabulary_order(c, vals) for c, vals in found.items()}


class CustomerFeatureModel(Model, _FeatureParams, DefaultParamsReadable, DefaultParamsWritable):
    """Applies fitted means, deviations and vocabularies; a pure projection."""

    means = Param(Params._dummy(), "means", "fitted means of the numeric columns", TypeConverters.toListFloat)
    scales = Param(Params._dummy(), "scales", "fitted divisors of the numeric columns", TypeConverters.toListFloat)
    vocabularies = Param(Params._dummy(), "vocabularies", "ordered vocabulary per categorical column")

    @keyword_only
    def __init__(self, *, keyColumn="CustomerId", numericColumns=None, categoricalColumns=None,
                 means=None, scales=None, vocabularies=None):
        super().__init__()
        kwargs = {k: v for k, v in self._input_kwargs.items() if v is not None}
        self._set(**kwargs)

    # Fitted state accessors.
    def numeric(self) -> list[str]:
        return list(self.getOrDefault(self.numericColumns))

    def categorical(self) -> list[str]:
        return list(self.getOrDefault(self.categoricalColumns))

    def vocabulary(self) -> dict[str, list[str]]:
        return dict(zip(self.categorical(), self.getOrDefault(self.vocabularies)))

    def feature_names(self) -> list[str]:
        """Ordered names of the output feature columns (numeric, then one-hot)."""
        names = self.numeric()
        for column, values in self.vocabulary().items():
            names += [one_hot_name(column, v) for v in values]
        return names

    def scaled_columns(self) -> list[Column]:
        out = []
        for column, mean, scale in zip(self.numeric(), self.getOrDefault(self.means), self.getOrDefault(self.scales)):
            x = F.log1p(F.col(column)) if column in LOG_FEATURES else F.col(column).cast("double")
            out.append(((x - F.lit(mean)) / F.lit(scale)).alias(column))
        return out

    def one_hot_columns(self) -> list[Column]:
        out = []
        for column, values in self.vocabulary().items():
            for v in values:
                out.append(F.col(column).eqNullSafe(F.lit(v)).cast("double").alias(one_hot_name(column, v)))
        return out

    def _transform(self, dataset: DataFrame) -> DataFrame:
        key = self.getOrDefault(self.keyColumn)
        return dataset.select(F.col(key), *self.scaled_columns(), *self.one_hot_columns())

    def transform_with(self, dataset: DataFrame, carry: dict[str, str], one_hot: bool = True) -> DataFrame:
        """The feature row plus input columns carried under new names ({input: name})."""
        key = self.getOrDefault(self.keyColumn)
        return dataset.select(
            F.col(key), *self.scaled_columns(), *(self.one_hot_columns() if one_hot else []),
            *[F.col(src).alias(dst) for src, dst in carry.items()],
        )

    def transform_numeric(self, dataset: DataFrame) -> DataFrame:
        """Only the six scaled numeric columns, keyed by customer."""
        return dataset.select(F.col(self.getOrDefault(self.keyColumn)), *self.scaled_columns())

    def transform_long(self, dataset: DataFrame) -> DataFrame:
        """One-hot encoding in long form: one row per customer and vocabulary entry."""
        entries = [
            F.struct(F.lit(one_hot_name(c, v)).alias("feature"), F.col(c).eqNullSafe(F.lit(v)).cast("double").alias("value"))
            for c, values in self.vocabulary().items()
            for v in values
        ]
        key = self.getOrDefault(self.keyColumn)
        return dataset.select(F.col(key), F.explode(F.array(*entries)).alias("e")).select(key, "e.feature", "e.value")
