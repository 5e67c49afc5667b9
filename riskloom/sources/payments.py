"""Raw payment records as the gateway delivers them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.config import prepare_session

# Declared layout of a raw payment record, in table order.
PAYMENTS_SCHEMA = T.StructType(
    [
        T.StructField("TransactionId", T.StringType()),
        T.StructField("BatchId", T.StringType()),
        T.StructField("AccountId", T.StringType()),
        T.StructField("SubscriptionId", T.StringType()),
        T.StructField("CustomerId", T.StringType()),
        T.StructField("CurrencyCode", T.StringType()),
        T.StructField("CountryCode", T.IntegerType()),
        T.StructField("ProviderId", T.StringType()),
        T.StructField("ProductId", T.StringType()),
        T.StructField("ProductCategory", T.StringType()),
        T.StructField("ChannelId", T.StringType()),
        T.StructField("Amount", T.DoubleType()),
        T.StructField("Value", T.DoubleType()),
        T.StructField("TransactionStartTime", T.StringType()),
        T.StructField("PricingStrategy", T.IntegerType()),
        T.StructField("FraudResult", T.IntegerType()),
        T.StructField("IngestedAt", T.TimestampType()),
    ]
)

PAYMENT_COLUMNS = [f.name for f in PAYMENTS_SCHEMA.fields]

# Columns of the raw table that hold numbers, in table order.
NUMERIC_COLUMNS = ["CountryCode", "Amount", "Value", "PricingStrategy", "FraudResult"]

# Money columns where a NaN means "no value".
MONEY_COLUMNS = ["Amount", "Value"]


def read_payments(spark: SparkSession, path: str) -> DataFrame:
    """Read raw payments with the declared schema; Parquet binds columns by name."""
    prepare_session(spark)
    return spark.read.schema(PAYMENTS_SCHEMA).parquet(path).select(*PAYMENT_COLUMNS)


# Field texts that mean a missing value, as common data-frame tools write them.
MISSING_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]


def read_payments_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read headered CSV payments, binding by header name and casting per column.

    Empty fields and the usual missing-value tokens become null.
    """
    prepare_session(spark)
    raw = (
        spark.read.option("header", True)
        .option("mode", "PERMISSIVE")
        .option("multiLine", True)
        .option("escape", '"')
        .csv(path)
    )
    missing = [c for c in ("CustomerId", "TransactionStartTime", "Amount", "Value") if c not in raw.columns]
    if missing:
        raise ValueError(f"payments file {path} lacks required columns {missing}")
    cols = []
    for field in PAYMENTS_SCHEMA.fields:
        if field.name in raw.columns:
            c = F.col(f"`{field.name}`")
            c = F.when(~c.isin(MISSING_TOKENS), c)
            if isinstance(field.dataType, T.IntegerType):
                # Integer codes may be written as decimals, such as 2.0.
                c = c.try_cast("double")
            cols.append(c.try_cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return raw.select(*cols)


def nan_to_null(df: DataFrame, columns=MONEY_COLUMNS) -> DataFrame:
    """Replace NaN by null so aggregates skip it as a missing value."""
    return df.withColumns({c: F.nanvl(F.col(c), F.lit(None).cast("double")) for c in columns})
