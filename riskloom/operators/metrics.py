"""Classification metrics for the high-risk class, computed with Spark.

Counts come from one aggregation. ROC-AUC is exact: scores are grouped to
distinct values with positive and negative counts, and the negatives ranked
below each score come from range-partitioned running totals, so no step
holds all scores in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.operators.ranking import totals_before

METRIC_COLUMNS = ["accuracy", "precision", "recall", "f1_score", "roc_auc"]

# Models preferred on equal ROC-AUC, most preferred first.
TIE_PREFERENCE = ["boosted_trees"]


def _ratio(num, den):
    return F.when(den > 0, num / den).otherwise(F.lit(0.0))


def count_metrics(df: DataFrame, label: str, prediction: str, group: list[str]) -> DataFrame:
    """Accuracy, precision, recall and F1 for class 1; zero denominators give 0."""
    y, p = F.col(label), F.col(prediction)
    grouped = df.groupBy(*group) if group else df.groupBy()
    counts = grouped.agg(
        F.count(F.lit(1)).alias("_n"),
        F.count_if(y == p).alias("_correct"),
        F.count_if((y == 1) & (p == 1)).alias("_tp"),
        F.count_if((y == 0) & (p == 1)).alias("_fp"),
        F.count_if((y == 1) & (p == 0)).alias("_fn"),
    )
    precision = _ratio(F.col("_tp"), F.col("_tp") + F.col("_fp"))
    recall = _ratio(F.col("_tp"), F.col("_tp") + F.col("_fn"))
    return counts.select(
        *group,
        F.when(F.col("_n") > 0, F.col("_correct") / F.col("_n")).alias("accuracy"),
        precision.alias("precision"),
        recall.alias("recall"),
        _ratio(2 * precision * recall, precision + recall).alias("f1_score"),
    )


def roc_auc(df: DataFrame, label: str, score: str, group: list[str], partitions: int | None = None) -> DataFrame:
    """Exact ROC-AUC per group: P(positive scores above negative), ties half.

    0.0 when every score is 0; null when a group has only one class.
    """
    parts = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    by_score = df.groupBy(*group, score).agg(
        F.count_if(F.col(label) == 1).alias("pos"),
        F.count_if(F.col(label) == 0).alias("neg"),
    )
    # One order key across groups: groups sort first, so running totals
    # restart cleanly at each group's first score.
    keyed = by_score.withColumn("_order", F.struct(*[F.col(g) for g in group], F.col(score)))
    ranked = totals_before(keyed, "_order", ["neg"], parts)
    if group:
        first = ranked.groupBy(*group).agg(F.min("neg_before").alias("_group_start"))
        ranked = ranked.join(F.broadcast(first), group, "inner").withColumn(
            "neg_before", F.col("neg_before") - F.col("_group_start")
        )
    grouped = ranked.groupBy(*group) if group else ranked.groupBy()
    sums = grouped.agg(
        F.sum("pos").alias("P"),
        F.sum("neg").alias("N"),
        F.sum(F.col("pos") * (F.col("neg_before") + F.col("neg") / 2.0)).alias("_u"),
        F.max(F.abs(F.col(score))).alias("_max_abs"),
    )
    auc = (
        F.when(F.col("_max_abs") == 0, F.lit(0.0))
        .when((F.col("P") == 0) | (F.col("N") == 0), F.lit(None).cast("double"))
        .otherwise(F.col("_u") / (F.col("P") * F.col("N")))
    )
    return sums.select(*group, auc.alias("roc_auc"))


def classification_metrics(
    df: DataFrame, label: str = "label", prediction: str = "prediction", score: str = "probability",
    group: list[str] | None = None,
) -> DataFrame:
    """All five metrics, one row per group (one row overall without groups)."""
    group = group or []
    counts = count_metrics(df, label, prediction, group)
    auc = roc_auc(df, label, score, group)
    if group:
        return counts.join(auc, group, "inner").select(*group, *METRIC_COLUMNS)
    return _one_row(counts, auc)


def _one_row(counts: DataFrame, auc: DataFrame) -> DataFrame:
    keyed_counts = counts.withColumn("_k", F.lit(1))
    keyed_auc = auc.withColumn("_k", F.lit(1))
    return keyed_counts.join(keyed_auc, "_k", "inner").select(*METRIC_COLUMNS)


def select_best_model(metrics: DataFrame, model: str = "model", score: str = "roc_auc") -> DataFrame:
    """The model with the highest ROC-AUC; ties go to boosted trees, then the smaller name.

    Null ROC-AUC ranks last. The window covers the metrics table, one row per model.
    """
    preference = F.lit(len(TIE_PREFERENCE))
    for i, name in reversed(list(enumerate(TIE_PREFERENCE))):
        preference = F.when(F.col(model) == F.lit(name), F.lit(i)).otherwise(preference)
    order = Window.orderBy(F.col(score).desc_nulls_last(), preference, F.col(model))
    return (
        metrics.select(model, score, F.row_number().over(order).alias("_r"))
        .filter(F.col("_r") == 1)
        .drop("_r")
    )
