"""Weight-of-evidence bins of customer features, the basis of a readable scorecard.

A bin's weight of evidence is how much likelier low-risk customers are to fall
into it than high-risk ones, on a log scale. A feature's information value sums
up how well its bins tell the two apart.

Numbers are cut at the deciles of the fitted customers; a value on a cut belongs
below it. Categories have a bin for each value. Customers without a value, and
values that no fitted customer had, weigh 0.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.names import column
from riskloom.operators.features import CATEGORICAL_FEATURES, NUMERIC_FEATURES, vocabulary_order
from riskloom.operators.profiling import exact_quantiles
from riskloom.sources.tables import read_table, write_table

DECILES = [tenth / 10 for tenth in range(1, 10)]
BIN_COLUMNS = ["feature", "bin", "upper", "value", "customers", "high_risk", "woe", "iv"]
BIN_SCHEMA = "feature string, bin int, upper double, value string, customers bigint, high_risk bigint, woe double, iv double"


@dataclass
class WoeBins:
    """Fitted bins, one row each. There are ten per number at most, and as many per category as the feature table has columns."""

    rows: list[Row]

    @property
    def features(self) -> list[str]:
        return list(dict.fromkeys(row["feature"] for row in self.rows))

    def weight(self, feature: str) -> Column:
        """The weight of evidence of a customer's bin."""
        bins = [row for row in self.rows if row["feature"] == feature]
        found = F.lit(None).cast("double")
        for row in reversed(bins):
            if row["value"] is not None:
                inside = column(feature) == row["value"]
            else:
                inside = column(feature).isNotNull() if row["upper"] is None else column(feature) <= row["upper"]
            found = F.when(inside, row["woe"]).otherwise(found)
        return F.coalesce(found, F.lit(0.0)).alias(feature)

    def transform(self, customers: DataFrame, keep: list[str]) -> DataFrame:
        """Every feature replaced by its weight of evidence, beside the columns to keep."""
        return customers.select(*keep, *[self.weight(feature) for feature in self.features])

    def table(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.rows, BIN_SCHEMA)

    def save(self, spark: SparkSession, path: str) -> None:
        write_table(self.table(spark).coalesce(1), path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> WoeBins:
        return WoeBins(read_table(spark, path).orderBy("feature", "bin").collect())


def fit_woe(
    customers: DataFrame, label: str, numeric: list[str] = NUMERIC_FEATURES, categorical: list[str] = CATEGORICAL_FEATURES
) -> WoeBins:
    """Bins of the given features, from customers labelled 1 for high risk and 0 for low."""
    quantiles = exact_quantiles(customers, numeric, DECILES)
    cuts = {name: sorted(set(values) - {None}) for name, values in quantiles.items()}
    # A number's bin is named by the cuts below the value, so that all features count in one aggregation.
    slots = [
        F.struct(F.lit(name).alias("feature"), F.when(
            column(name).isNotNull(), sum([(column(name) > cut).cast("int") for cut in cuts[name]], F.lit(0)).cast("string")
        ).alias("slot"))
        for name in numeric
    ]
    slots += [F.struct(F.lit(name).alias("feature"), column(name).cast("string").alias("slot")) for name in categorical]
    counted = customers.select(F.col(label).alias("label"), F.inline(F.array(*slots))).where("slot is not null")
    counted = counted.groupBy("feature", "slot").agg(F.count("*").alias("customers"), F.count_if(F.col("label") == 1).alias("high_risk"))
    found: dict[str, dict[str, tuple[int, int]]] = {}
    for row in counted.collect():
        found.setdefault(row["feature"], {})[row["slot"]] = (row["customers"], row["high_risk"])
    total = customers.agg(F.count_if(F.col(label) == 0).alias("low"), F.count_if(F.col(label) == 1).alias("high")).first()
    rows = []
    for name in [*numeric, *categorical]:
        slots_found = found.get(name, {})
        ordered = sorted(slots_found, key=int) if name in numeric else vocabulary_order(name, list(slots_found))
        bins, value = [], 0.0
        for number, slot in enumerate(ordered, 1):
            inside, high = slots_found[slot]
            low = inside - high
            woe = math.log((low + 0.5) / (total["low"] + 0.5) / ((high + 0.5) / (total["high"] + 0.5)))
            value += (low / max(total["low"], 1) - high / max(total["high"], 1)) * woe
            upper = cuts[name][int(slot)] if name in numeric and number < len(ordered) else None
            bins.append((name, number, upper, None if name in numeric else slot, inside, high, woe))
        rows += [Row(*BIN_COLUMNS)(*values, value) for values in bins]
    return WoeBins(rows)
