"""Global ranks and running totals without funnelling rows into one task.

A window with an ORDER BY and no PARTITION BY runs in a single task. The
helpers here split the order into buckets instead: a small table of per-bucket
totals gives every bucket its offset, and the rank or running total inside a
bucket comes from a window partitioned by bucket. Only the per-bucket table,
whose size is fixed by the bucket count, is broadcast.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.config import checkpoint_root

# Largest number of hash-prefix buckets (16^5), which bounds the broadcast table.
MAX_PREFIX_DIGITS = 5

# Target rows per bucket when ranking inside buckets.
ROWS_PER_BUCKET = 200_000


def seeded_hash(key: Column, salt: str) -> Column:
    """Hex MD5 of ``salt:key``: a seeded, reproducible pseudo-random order."""
    return F.md5(F.concat(F.lit(f"{salt}:"), key.cast("string")))


def prefix_digits(rows: int) -> int:
    """Hex digits of hash prefix so buckets hold about ``ROWS_PER_BUCKET`` rows."""
    if rows <= ROWS_PER_BUCKET:
        return 1
    return max(1, min(MAX_PREFIX_DIGITS, math.ceil(math.log(rows / ROWS_PER_BUCKET, 16))))


def rank_by_hash(df: DataFrame, group: str, hash_col: str, key: str, rows: int) -> DataFrame:
    """1-based rank of each row inside ``group`` ordered by (hash, key).

    Buckets are hash prefixes, so they are balanced whatever the data, and
    ordering by prefix then full hash is the same as ordering by full hash.
    """
    digits = prefix_digits(rows)
    bucketed = df.withColumn("_bucket", F.substring(F.col(hash_col), 1, digits))
    counts = bucketed.groupBy(group, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(group, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy(group, "_bucket").orderBy(hash_col, key)
    return (
        bucketed.join(F.broadcast(offsets), [group, "_bucket"], "inner")
        .withColumn("rank", (F.col("_offset") + F.row_number().over(inside)).cast("bigint"))
        .drop("_bucket", "_offset")
    )


def totals_before(df: DataFrame, order_col: str, value_cols: list[str], partitions: int) -> DataFrame:
    """Adds ``<c>_before``: the sum of ``c`` over rows with a smaller ``order_col``.

    ``order_col`` must be unique. Rows are range-partitioned on it; per-range
    totals (one row per range) give the offsets. The range assignment is
    checkpointed to the shared checkpoint folder so both uses of it agree
    even if a stage is recomputed (range bounds come from a sample).
    """
    checkpoint_root(df.sparkSession)
    ranged = (
        df.repartitionByRange(partitions, order_col)
        .withColumn("_range", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    totals = ranged.groupBy("_range").agg(*[F.sum(c).alias(f"_t_{c}") for c in value_cols])
    prior = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_range", *[F.coalesce(F.sum(f"_t_{c}").over(prior), F.lit(0)).alias(f"_o_{c}") for c in value_cols]
    )
    inside = Window.partitionBy("_range").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.select(
        "*", *[F.coalesce(F.sum(c).over(inside), F.lit(0)).alias(f"_l_{c}") for c in value_cols]
    )
    out = local.join(F.broadcast(offsets), "_range", "inner")
    return out.select(
        *df.columns, *[(F.col(f"_o_{c}") + F.col(f"_l_{c}")).alias(f"{c}_before") for c in value_cols]
    )
