"""Jobs that segment customers and derive the proxy high-risk label."""

from __future__ import annotations

import datetime as _dt
import logging
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.config import DEFAULT_SNAPSHOT, job_folder, materialize
from riskloom.functions.names import column
from riskloom.operators import ingest, rfm, segments
from riskloom.plans import features
from riskloom.plans.landing import load_payments
from riskloom.sources.tables import read_table, write_table

log = logging.getLogger(__name__)


# Unscaled profile columns carried next to the scaled features.
RAW = {c: f"raw_{c}" for c in segments.PROFILE_COLUMNS}


def _segment(wide: DataFrame, seeds=segments.DEFAULT_SEEDS, max_iter: int = segments.DEFAULT_MAX_ITER):
    """Cluster a feature table that carries its raw profile columns.

    Returns the assignments (every input column plus ``cluster``) and the
    ranked k-row profile. Only keys and vectors are shuffled and cached for
    the fits; the chosen model is then applied to the table itself.
    """
    carry = [c for c in wide.columns if c != "CustomerId"]
    points = segments.segment_points(wide).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        best = segments.best_restart(segments.kmeans_restarts(points, seeds=seeds, max_iter=max_iter))
    finally:
        points.unpersist()
    assigned = segments.assign_segments(best.model, segments.segment_vectors(wide, carry=carry), carry=carry)
    return assigned, segments.rank_segments(segments.carried_profile(assigned, RAW))


def kmeans_restart_costs(spark: SparkSession, tables_dir: str, snapshot: _dt.datetime = DEFAULT_SNAPSHOT) -> DataFrame:
    """Cost and smallest segment of every seeded restart, and which one is kept."""
    customers = features._customers(spark, tables_dir, snapshot)
    scaled = features.fit_feature_model(customers, categorical=False).transform_numeric(customers)
    points = segments.segment_points(scaled).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return segments.restart_costs(spark, segments.kmeans_restarts(points))
    finally:
        points.unpersist()


def segment_customers(spark: SparkSession, tables_dir: str, snapshot: _dt.datetime = DEFAULT_SNAPSHOT) -> DataFrame:
    """Each customer's segment, numbered from worst (0) to best."""
    return segment_table(spark, features._customers(spark, tables_dir, snapshot))


def segment_table(spark: SparkSession, customers: DataFrame) -> DataFrame:
    """Segments of a written customer table, scaled by itself."""
    model = features.fit_feature_model(customers, categorical=False)
    assigned, ranked = _segment(model.transform_with(customers, RAW, one_hot=False))
    ranked = materialize(spark, ranked, "segment_profile")
    return materialize(spark, segments.renumber_by_rank(assigned.select("CustomerId", "cluster"), ranked), "segments")


# Two windows of landing time, start included and end excluded, of equal length.
DEFAULT_WINDOWS = tuple(
    (_dt.datetime(2018, *start, tzinfo=_dt.timezone.utc), _dt.datetime(2018, *end, tzinfo=_dt.timezone.utc))
    for start, end in (((9, 21), (11, 5)), ((11, 5), (12, 20)))
)


def segment_stability(
    spark: SparkSession, tables_dir: str, windows: tuple[tuple[_dt.datetime, _dt.datetime], ...] = DEFAULT_WINDOWS
) -> DataFrame:
    """How many customers move from one segment to another between two windows of payments."""
    accepted = ingest.accepted_payments(load_payments(spark, tables_dir))
    sides = []
    for (start, end), name in zip(windows, ("segment_before", "segment_after")):
        landed = accepted.where((F.col("IngestedAt") >= F.lit(start)) & (F.col("IngestedAt") < F.lit(end)))
        found = segment_table(spark, materialize(spark, rfm.customer_rfm(landed, end), "window_customers"))
        sides.append(found.select("CustomerId", F.col("cluster").alias(name)))
    return segments.transition_shares(sides[0].join(sides[1], "CustomerId", "full"), "segment_before", "segment_after")


@dataclass
class ProxyTarget:
    """Where ``build_proxy_target_to`` wrote its tables, and what it reports."""

    features: features.FeatureBuild
    model_ready: str
    profile: DataFrame
    prevalence: DataFrame
    left_out: int


def build_proxy_target_to(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, snapshot: _dt.datetime = DEFAULT_SNAPSHOT,
    seeds=segments.DEFAULT_SEEDS, max_iter: int = segments.DEFAULT_MAX_ITER, clean: DataFrame | None = None,
) -> ProxyTarget:
    """Features, segments on four scaled columns, worst segment labelled, model-ready table written.

    ``clean`` gives accepted payments that have landed already, in place of those in ``tables_dir``.
    """
    root = out_dir or job_folder(spark, "proxy_target")
    built = features.build_customer_features_to(spark, tables_dir, f"{root}/features", snapshot, clean)
    customers = read_table(spark, built.customers)
    model = features.load_feature_model(built.transform)
    feature_cols = model.feature_names()
    # Scaled features are a projection of the customer table, so the raw
    # profile columns come along without a join.
    wide = model.transform_with(customers, RAW)
    assigned, ranked = _segment(wide, seeds, max_iter)
    # The ranked profile has one row per segment; it is written as the
    # cluster report and broadcast to label the customers.
    write_table(ranked, f"{root}/segment_profile")
    ranked = read_table(spark, f"{root}/segment_profile")
    flags = F.broadcast(ranked.select("cluster", (F.col("rank") == 1).cast("int").alias("is_high_risk")))
    model_ready = f"{root}/model_ready"
    labelled = assigned.join(flags, "cluster", "inner").select(
        "CustomerId", *[column(c) for c in feature_cols], "is_high_risk")
    write_table(labelled, model_ready, key="CustomerId")
    written = read_table(spark, model_ready)
    total = customers.count()
    kept = written.count()
    prevalence = segments.label_prevalence(written)
    share = prevalence.first()
    log.info("proxy target: %d customers labelled, %d left out for missing features; %d high risk (%.2f%%)",
             kept, total - kept, share["high_risk"], share["pct"] or 0.0)
    return ProxyTarget(built, model_ready, ranked, prevalence, total - kept)


def proxy_label_fraud_check(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, snapshot: _dt.datetime = DEFAULT_SNAPSHOT
) -> DataFrame:
    """Whether customers labelled high risk have more confirmed fraud, the only bad behaviour that payments record."""
    target = build_proxy_target_to(spark, tables_dir, out_dir, snapshot)
    payments = ingest.accepted_payments(load_payments(spark, tables_dir))
    return segments.fraud_by_label(read_table(spark, target.model_ready).select("CustomerId", "is_high_risk"), payments)


def build_proxy_target(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, snapshot: _dt.datetime = DEFAULT_SNAPSHOT
) -> DataFrame:
    """The model-ready table: every feature column plus ``is_high_risk``."""
    return read_table(spark, build_proxy_target_to(spark, tables_dir, out_dir, snapshot).model_ready)
