"""Column selection helpers for tables whose exact layout may vary."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import NumericType

# Identifier and constant columns of raw payments that carry no signal per customer.
IDENTIFIER_COLUMNS = ["CountryCode", "TransactionId", "BatchId", "SubscriptionId", "AccountId", "CurrencyCode"]


def drop_columns(df: DataFrame, names: list[str] = IDENTIFIER_COLUMNS) -> DataFrame:
    """Drop the named columns that are present; absent names are ignored."""
    return df.drop(*[n for n in names if n in df.columns])


def select_available(df: DataFrame, names: list[str]) -> DataFrame:
    """Keep the requested columns that exist, in the requested order."""
    return df.select(*[f"`{n}`" for n in names if n in df.columns])


def numeric_columns(df: DataFrame) -> list[str]:
    """Names of numeric columns (integer codes included), in table order."""
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]


def select_numeric(df: DataFrame) -> DataFrame:
    return df.select(*[f"`{c}`" for c in numeric_columns(df)])
