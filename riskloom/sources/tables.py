"""Handing tables between jobs through shared storage.

Tables travel as Parquet folders, which keep types and nulls exactly. A
missing folder fails with a message that names it.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


class MissingTableError(FileNotFoundError):
    """Raised when a table folder a job needs does not exist or cannot be read."""


def write_table(df: DataFrame, path: str, key: str | None = None) -> None:
    """Overwrite ``path`` with ``df``, creating the folder; the key stays a column."""
    if key is not None and key not in df.columns:
        raise ValueError(f"key column {key!r} is not in the table")
    df.write.mode("overwrite").parquet(path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a table written by ``write_table``; fail clearly when it is absent."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        raise MissingTableError(f"no readable table at {path}: run the job that writes it first") from err
