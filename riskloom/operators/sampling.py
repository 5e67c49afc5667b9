"""Exact stratified train/test splits and cross-validation folds.

Membership is a function of a seed and the customer key only: rows are
ordered inside their class by an MD5 of ``seed:key`` (then the key), and the
first rows up to each class quota go to training. Part sizes are exact, not
approximate as with ``randomSplit`` or ``sampleBy``.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.config import DEFAULT_SEED
from riskloom.operators.ranking import rank_by_hash, seeded_hash


def class_counts(df: DataFrame, label: str) -> dict[int, int]:
    """Rows per class (a handful of values, collected)."""
    return {r[label]: r["n"] for r in df.groupBy(label).agg(F.count(F.lit(1)).alias("n")).collect()}


def train_quotas(counts: dict[int, int], test_share: float) -> dict[int, int]:
    """Training rows per class: t * n_c / n rounded by largest remainder.

    The test part has ceil(test_share * n) rows; equal remainders favour the
    smaller class label.
    """
    n = sum(counts.values())
    for c, m in counts.items():
        if m < 2:
            raise ValueError(f"class {c} has {m} row(s); a stratified split needs at least two per class")
    test = math.ceil(Fraction(str(test_share)) * n)
    train = n - test
    exact = {c: Fraction(train * m, n) for c, m in counts.items()}
    quotas = {c: math.floor(v) for c, v in exact.items()}
    left = train - sum(quotas.values())
    order = sorted(exact, key=lambda c: (-(exact[c] - quotas[c]), c))
    for c in order[:left]:
        quotas[c] += 1
    return quotas


def stratified_split(
    df: DataFrame, label: str = "is_high_risk", key: str = "CustomerId", seed: int = DEFAULT_SEED,
    test_share: float = 0.2,
) -> DataFrame:
    """Adds ``part`` (train or test) with exact per-class sizes."""
    counts = class_counts(df, label)
    quotas = train_quotas(counts, test_share)
    ranked = rank_by_hash(df.withColumn("_h", seeded_hash(F.col(key), str(seed))), label, "_h", key,
                          sum(counts.values()))
    quota = F.lit(None).cast("bigint")
    for c, q in quotas.items():
        quota = F.when(F.col(label) == F.lit(c), F.lit(q)).otherwise(quota)
    return ranked.withColumn("part", F.when(F.col("rank") <= quota, F.lit("train")).otherwise(F.lit("test"))).drop(
        "_h", "rank"
    )


def stratified_folds(
    df: DataFrame, folds: int = 3, label: str = "is_high_risk", key: str = "CustomerId",
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Adds ``fold`` in 0..folds-1; within each class fold sizes differ by at most one.

    Uses a salt independent of the split's, so folds are not aligned with it.
    """
    rows = df.count()
    ranked = rank_by_hash(df.withColumn("_h", seeded_hash(F.col(key), f"{seed}:fold")), label, "_h", key, rows)
    return ranked.withColumn("fold", ((F.col("rank") - 1) % folds).cast("int")).drop("_h", "rank")
