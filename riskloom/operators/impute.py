"""Filling missing categories with the most frequent known value.

A missing value becomes the most frequent one of the customer, else that of the
payment's provider, else that of all payments. Ties go to the smallest value.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.sources.tables import read_table, write_table

IMPUTED_COLUMNS = ["ProductCategory", "ChannelId", "PricingStrategy"]
# Whose most frequent value is taken, in this order.
LEVELS = ["CustomerId", "ProviderId"]


@dataclass
class FrequentValues:
    """The most frequent value of each column, per customer, per provider and overall."""

    levels: dict[str, DataFrame]
    overall: DataFrame
    columns: list[str]

    def save(self, path: str) -> None:
        for level, table in self.levels.items():
            write_table(table, f"{path}/{level}", key=level)
        write_table(self.overall, f"{path}/overall")

    @staticmethod
    def load(spark: SparkSession, path: str) -> FrequentValues:
        overall = read_table(spark, f"{path}/overall")
        return FrequentValues({level: read_table(spark, f"{path}/{level}") for level in LEVELS}, overall, overall.columns)

    def fill(self, payments: DataFrame) -> DataFrame:
        """``payments`` without missing values in the learned columns; ``filled`` counts those replaced."""
        missing = sum([F.col(name).isNull().cast("int") for name in self.columns], F.lit(0))
        counted = payments.withColumn("filled", missing)
        # Only payments that lack a value look for one.
        gaps = counted.where("filled > 0")
        for level, table in self.levels.items():
            known = table.select(F.col(level).alias("_owner"), *[F.col(name).alias(f"_{name}") for name in self.columns])
            gaps = gaps.join(known, gaps[level] == known["_owner"], "left").select(*[
                F.coalesce(gaps[name], known[f"_{name}"]).alias(name) if name in self.columns else gaps[name] for name in counted.columns
            ])
        usual = self.overall.first()
        types = {name: self.overall.schema[name].dataType for name in self.columns}
        last = {name: F.coalesce(name, F.lit(usual[name]).cast(types[name])) for name in self.columns}
        still_missing = sum([value.isNull().cast("int") for value in last.values()], F.lit(0))
        gaps = gaps.withColumns({**last, "filled": F.col("filled") - still_missing})
        return counted.where("filled = 0").unionByName(gaps)


def learn_frequent_values(payments: DataFrame, columns: list[str] = IMPUTED_COLUMNS) -> FrequentValues:
    """Learn from payments; nulls do not count."""
    usual = [F.mode(F.col(name), True).alias(name) for name in columns]
    return FrequentValues({level: payments.groupBy(level).agg(*usual) for level in LEVELS}, payments.agg(*usual), columns)
