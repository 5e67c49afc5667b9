"""Scoring requests as they arrive, and the data dictionary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from riskloom.config import prepare_session
from riskloom.sources.tables import read_table

# Declared layout of a raw scoring request.
SCORE_REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("CustomerId", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("source", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

# The data dictionary: every column is text.
VARIABLE_DEFINITIONS_SCHEMA = T.StructType(
    [T.StructField("VariableName", T.StringType()), T.StructField("Description", T.StringType())]
)


def read_score_requests(spark: SparkSession, path: str) -> DataFrame:
    prepare_session(spark)
    return spark.read.schema(SCORE_REQUESTS_SCHEMA).parquet(path)


def read_variable_definitions(spark: SparkSession, path: str) -> DataFrame:
    """The data dictionary, every column read as text, values unchanged; a CSV file has a header."""
    prepare_session(spark)
    if path.lower().endswith((".csv", ".csv.gz")):
        return spark.read.csv(path, header=True, inferSchema=False, multiLine=True, escape='"')
    table = read_table(spark, path)
    return table.select(*[table[c].cast("string").alias(c) for c in table.columns])
