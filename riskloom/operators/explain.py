"""Reading fitted risk models: score bands and what each feature adds to a score."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.config import spread_rows
from riskloom.functions.names import column
from riskloom.operators.features import CATEGORICAL_FEATURES
from riskloom.operators.models import RiskModel
from riskloom.operators.ranking import totals_before
from riskloom.operators.tree_values import read_leaves


def risk_bands(scored: DataFrame, label: str, key: str = "CustomerId", bands: int = 10) -> DataFrame:
    """Predicted against observed risk per band of customers, 1 being the riskiest.

    ``scored`` has a row per customer with its ``probability``. Band sizes
    differ by one at most, larger bands first; ties go by key.
    """
    rows = scored.select(
        F.struct((-F.col("probability")).alias("risk"), key).alias("place"), F.col(label).alias("label"), "probability",
        F.lit(1).alias("row"),
    )
    total = rows.count()
    small, larger = divmod(total, bands)
    in_larger = larger * (small + 1)
    ranked = totals_before(rows, "place", ["row"], int(scored.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    at = F.col("row_before")
    band = F.when(at < in_larger, F.floor(at / (small + 1))).otherwise(larger + F.floor((at - in_larger) / max(small, 1)))
    found = ranked.groupBy((band + 1).cast("int").alias("band")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("label") == 1).alias("high_risk"),
        F.avg("probability").alias("mean_probability"),
        F.min("probability").alias("min_probability"),
    )
    # One row per band from here on.
    so_far, every = Window.orderBy("band"), Window.partitionBy()
    low_risk = F.col("customers") - F.col("high_risk")
    return found.select(
        "*",
        F.try_divide(F.sum("high_risk").over(so_far), F.sum("high_risk").over(every)).alias("high_risk_caught"),
        F.try_divide(F.sum(low_risk).over(so_far), F.sum(low_risk).over(every)).alias("low_risk_refused"),
    )


def feature_groups(names: list[str]) -> dict[str, list[int]]:
    """Places of the model's columns by feature; one-hot columns belong to their category column."""
    groups: dict[str, list[int]] = {}
    for i, name in enumerate(names):
        group = next((c for c in CATEGORICAL_FEATURES if name.startswith(f"{c}_")), name)
        groups.setdefault(group, []).append(i)
    return groups


def contributions(table: DataFrame, model: RiskModel, key: str = "CustomerId") -> DataFrame:
    """What each feature adds to a customer's log odds, compared with the mean customer.

    For logistic models. One-hot columns add up to one feature per category
    column. Absent values count as 0, as in scoring.
    """
    weights = [float(w) for w in model.model.coefficients.toArray()]
    values = [F.coalesce(column(name).cast("double"), F.lit(0.0)) for name in model.features]
    means = table.agg(*[F.avg(value).alias(f"m{i}") for i, value in enumerate(values)]).first()
    groups = feature_groups(model.features)

    def added(members: list[int]):
        parts = F.array(*[F.lit(weights[i]) * (values[i] - F.lit(means[i] or 0.0)) for i in members])
        return F.aggregate(parts, F.lit(0.0), lambda a, b: a + b)

    products = F.array(F.lit(float(model.model.intercept)), *[F.lit(w) * value for w, value in zip(weights, values)])
    log_odds = F.aggregate(products, F.lit(0.0), lambda a, b: a + b)
    return _ranked(table, key, log_odds, {name: added(members) for name, members in groups.items()})


def _ranked(table: DataFrame, key: str, log_odds: Column, parts: dict[str, Column]) -> DataFrame:
    """A row per customer and feature, ranked by the largest contribution, then the name."""
    terms = F.array_sort(F.array(*[F.struct((-part).alias("lowered"), F.lit(name).alias("feature")) for name, part in parts.items()]))
    rows = table.select(key, log_odds.alias("log_odds"), F.posexplode(terms).alias("at", "term"))
    return rows.select(
        key, "term.feature", (-F.col("term.lowered")).alias("contribution"), (F.col("at") + 1).cast("int").alias("rank"), "log_odds"
    )


def tree_contributions(table: DataFrame, model: RiskModel, path: str, key: str = "CustomerId") -> DataFrame:
    """What each feature adds to a customer's log odds in the boosted trees saved at ``path``: exact Shapley values.

    The log odds less the contributions are the same for all customers. Absent
    values count as 0, as in scoring.
    """
    spark = table.sparkSession
    groups = feature_groups(model.features)
    group = np.empty(len(model.features), int)
    for number, members in enumerate(groups.values()):
        group[members] = number
    # The trees' margin is half the log odds.
    leaves = read_leaves(spark, f"{path}/model", [2 * weight for weight in model.model.treeWeights])
    shared = spark.sparkContext.broadcast((leaves, group))

    def explained(rows: pa.Array) -> pa.Array:
        leaves, group = shared.value
        found = leaves.explain(rows.flatten().to_numpy().reshape(len(rows), -1), group)
        return pa.FixedSizeListArray.from_arrays(found.ravel(), found.shape[1]).cast(pa.list_(pa.float64()))

    values = F.array(*[F.coalesce(column(name).cast("double"), F.lit(0.0)) for name in model.features])
    found = spread_rows(table, key).select(key, F.arrow_udf(explained, "array<double>")(values).alias("found"))
    return _ranked(found, key, F.get("found", F.lit(0)), {name: F.get("found", F.lit(i)) for i, name in enumerate(groups, 1)})
