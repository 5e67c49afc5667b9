"""Behavioural segments of customers and the proxy high-risk label.

Segments come from MLlib k-means, restarted with several seeds; the restart
with the lowest total squared distance is kept. The restarts share one
persisted input whose layout depends only on the set of customers (hash
partitioned and sorted by key), so the same seed gives the same segments
whatever the input row order. Restarts run concurrently as separate Spark
jobs, as MLlib's own tuning does.

Ranking and labelling work on the k-row segment profile, which is the only
table that is small by construction; the label reaches customers through an
equi-join with that k-row table.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.names import column

log = logging.getLogger(__name__)

# Scaled columns the segmentation uses, in order.
SEGMENT_FEATURES = ["Recency", "Frequency", "Total_Value", "Avg_Value"]

# Unscaled columns whose cluster means decide which segment is worst.
PROFILE_COLUMNS = ["Recency", "Frequency", "Total_Value"]

DEFAULT_K = 3
DEFAULT_SEEDS = tuple(range(42, 52))
DEFAULT_MAX_ITER = 300


@dataclass
class Restart:
    seed: int
    model: KMeansModel
    cost: float
    sizes: list[int]
    iterations: int


def complete_rows(df: DataFrame, columns: list[str] = SEGMENT_FEATURES) -> DataFrame:
    """Rows with a value in every segmentation column."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(F.col(c))
    return df.filter(cond)


# Customers per partition of the k-means input; iterations are short jobs, so
# partitions are sized to the data rather than to the shuffle default.
ROWS_PER_PARTITION = 500_000


def segment_vectors(df: DataFrame, key: str = "CustomerId", columns: list[str] = SEGMENT_FEATURES,
                    carry: list[str] | None = None) -> DataFrame:
    """Key, a ``features`` vector and any ``carry`` columns of the complete rows; a projection."""
    extra = [c for c in (carry or []) if c not in (key, *columns)]
    rows = complete_rows(df.select(key, *columns, *[column(c) for c in extra]), columns)
    assembled = VectorAssembler(inputCols=columns, outputCol="features", handleInvalid="error").transform(rows)
    kept = extra + [c for c in columns if c in (carry or [])]
    return assembled.select(key, "features", *[column(c) for c in kept])


def segment_points(df: DataFrame, key: str = "CustomerId", columns: list[str] = SEGMENT_FEATURES,
                   partitions: int | None = None) -> DataFrame:
    """Key and ``features`` vector, laid out by key hash and sorted within partitions.

    The layout depends only on the set of rows, so seeded fits do not depend
    on the order rows arrived in.
    """
    vectors = segment_vectors(df, key, columns)
    n = partitions or max(1, -(-complete_rows(df, columns).count() // ROWS_PER_PARTITION))
    return vectors.repartition(n, key).sortWithinPartitions(key)


def kmeans_restarts(
    points: DataFrame,
    k: int = DEFAULT_K,
    seeds=DEFAULT_SEEDS,
    max_iter: int = DEFAULT_MAX_ITER,
    parallelism: int = len(DEFAULT_SEEDS),
) -> list[Restart]:
    """One k-means fit per seed, run to a fixed point (tol 0) or ``max_iter``.

    ``points`` must hold a ``features`` vector column (see ``segment_points``)
    and should be persisted by the caller, since every iteration scans it.
    """
    def fit(seed: int) -> Restart:
        # Given a table that is not itself persisted, MLlib keeps the vectors ready
        # for all iterations instead of decoding the persisted rows in each.
        model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=0.0, featuresCol="features").fit(points.select("features"))
        s = model.summary
        return Restart(seed, model, float(s.trainingCost), list(s.clusterSizes), int(s.numIter))

    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(seeds)))) as pool:
        runs = list(pool.map(fit, list(seeds)))
    for r in runs:
        log.info("k-means seed %d: cost %.6f, sizes %s, %d iterations", r.seed, r.cost, r.sizes, r.iterations)
    return runs


def best_restart(runs: list[Restart]) -> Restart:
    """Lowest cost; equal costs go to the smaller seed."""
    return min(runs, key=lambda r: (r.cost, r.seed))


def restart_costs(spark, runs: list[Restart]) -> DataFrame:
    """Cost, smallest segment and whether it is kept, one row per seed."""
    kept = best_restart(runs).seed
    rows = [(r.seed, r.cost, min(r.sizes), r.seed == kept) for r in runs]
    return spark.createDataFrame(rows, "seed int, cost double, smallest bigint, kept boolean")


def assign_segments(model: KMeansModel, points: DataFrame, key: str = "CustomerId",
                    carry: list[str] | None = None) -> DataFrame:
    """Nearest-centre segment of every point: (key, cluster, carried columns)."""
    return model.transform(points).select(key, F.col("prediction").cast("int").alias("cluster"),
                                          *[column(c) for c in (carry or [])])


def carried_profile(assigned: DataFrame, raw: dict[str, str]) -> DataFrame:
    """Segment profile from unscaled columns carried on the assignments (no join).

    ``raw`` maps each profile column to the carried column holding its
    unscaled value.
    """
    return assigned.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("customers"),
        *[F.avg(F.col(raw[c]).cast("double")).alias(c) for c in PROFILE_COLUMNS],
    )


def assign_nearest(df: DataFrame, centres: list[list[float]], columns: list[str] = SEGMENT_FEATURES,
                   key: str = "CustomerId") -> DataFrame:
    """Nearest of fixed centres by Euclidean distance; ties go to the lower number."""
    def sq_dist(centre) -> Column:
        terms = [(F.col(c) - F.lit(float(v))) ** 2 for c, v in zip(columns, centre)]
        total = terms[0]
        for t in terms[1:]:
            total = total + t
        return total

    nearest = F.least(*[F.struct(sq_dist(c).alias("d"), F.lit(i).alias("cluster")) for i, c in enumerate(centres)])
    return complete_rows(df, columns).select(key, nearest.getField("cluster").cast("int").alias("cluster"))


def segment_profile(assigned: DataFrame, unscaled: DataFrame, key: str = "CustomerId") -> DataFrame:
    """Member count and mean unscaled recency, frequency and value per segment."""
    return (
        assigned.join(unscaled.select(key, *PROFILE_COLUMNS), key, "inner")
        .groupBy("cluster")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            *[F.avg(F.col(c).cast("double")).alias(c) for c in PROFILE_COLUMNS],
        )
    )


def rank_segments(profile: DataFrame) -> DataFrame:
    """Worst first: highest mean recency, then lowest frequency, lowest value, lowest id.

    The window has no partition key, which is safe only because a profile has
    one row per segment.
    """
    order = Window.orderBy(
        F.col("Recency").desc_nulls_last(),
        F.col("Frequency").asc_nulls_last(),
        F.col("Total_Value").asc_nulls_last(),
        F.col("cluster").asc(),
    )
    return profile.select("cluster", *PROFILE_COLUMNS, F.row_number().over(order).cast("int").alias("rank"))


def renumber_by_rank(assigned: DataFrame, ranked: DataFrame) -> DataFrame:
    """Replace segment ids by rank - 1, so segment 0 is the worst."""
    mapping = F.broadcast(ranked.select("cluster", (F.col("rank") - 1).cast("int").alias("segment")))
    return assigned.join(mapping, "cluster", "inner").drop("cluster").withColumnRenamed("segment", "cluster")


def label_high_risk(assigned: DataFrame, ranked: DataFrame, key: str = "CustomerId") -> DataFrame:
    """``is_high_risk`` = 1 for members of the rank-1 segment, else 0."""
    flags = F.broadcast(ranked.select("cluster", (F.col("rank") == 1).cast("int").alias("is_high_risk")))
    return assigned.join(flags, "cluster", "inner").select(key, "is_high_risk")


def label_prevalence(labels: DataFrame) -> DataFrame:
    """High-risk count, customer count and percentage."""
    return labels.agg(
        F.coalesce(F.sum("is_high_risk"), F.lit(0)).cast("bigint").alias("high_risk"),
        F.count(F.lit(1)).alias("customers"),
    ).select(
        "high_risk",
        "customers",
        F.when(F.col("customers") > 0, F.col("high_risk") * 100.0 / F.col("customers")).alias("pct"),
    )


def transition_shares(customers: DataFrame, before: str, after: str) -> DataFrame:
    """Customers per pair of segments, with shares among those that have both.

    The windows cover the table of pairs, which has at most (k + 1) squared rows.
    """
    pairs = customers.groupBy(before, after).agg(F.count(F.lit(1)).alias("customers"))
    both = F.col(before).isNotNull() & F.col(after).isNotNull()
    every = Window.partitionBy()
    total = F.sum(F.when(both, F.col("customers"))).over(every)
    moved = F.sum(F.when(both & (F.col(before) != F.col(after)), F.col("customers")).otherwise(0)).over(every)
    return pairs.select(
        before, after, "customers",
        F.when(both, F.col("customers") / total).alias("share"),
        (moved / total).alias("changed_share"),
    )


def fraud_by_label(labels: DataFrame, payments: DataFrame, label: str = "is_high_risk") -> DataFrame:
    """Per label, how many customers and payments have confirmed fraud; customers without a label are left out."""
    fraud = F.count_if(F.col("FraudResult") == 1)
    customers = payments.groupBy("CustomerId").agg(F.count("*").alias("n"), fraud.alias("fraud"))
    found = labels.join(customers, "CustomerId", "left").groupBy(label).agg(
        F.count("*").alias("customers"), F.count_if(F.col("fraud") > 0).alias("fraud_customers"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("payments"), F.coalesce(F.sum("fraud"), F.lit(0)).alias("fraud_payments"),
    )
    return found.select(
        label, "customers", "fraud_customers", (F.col("fraud_customers") / F.col("customers")).alias("fraud_customer_share"),
        "payments", "fraud_payments", F.try_divide("fraud_payments", "payments").alias("fraud_rate"),
    )
