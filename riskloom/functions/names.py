"""Referring to columns whose names come from data."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def column(name: str) -> Column:
    """A column by its exact name, even when the name holds dots, spaces or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")
