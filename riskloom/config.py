"""Session settings and working folders shared by every job.

All jobs compute in UTC. Folders that jobs write when the caller names none
live under the cluster's shared checkpoint folder (``spark.checkpoint.dir``),
never under a machine-local temporary folder, so that a lost executor or a
restarted driver still finds them.
"""

from __future__ import annotations

import datetime as _dt
import os
import uuid

from pyspark.sql import SparkSession

# Default reference instant for recency: midnight UTC after the last day of data.
DEFAULT_SNAPSHOT = _dt.datetime(2018, 12, 20, tzinfo=_dt.timezone.utc)

# Seed used for clustering restarts, splits and boosted trees unless overridden.
DEFAULT_SEED = 42


def prepare_session(spark: SparkSession) -> SparkSession:
    """Apply the settings every job relies on to a caller's session.

    Times are read and written in UTC, and adaptive execution stays on so
    Spark can coalesce small shuffles and split skewed partitions at run time.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    # One-hot column names carry category text as written, so names that
    # differ only in case must stay distinct.
    spark.conf.set("spark.sql.caseSensitive", "true")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    # A task that writes few partitions keeps a file open for each, instead of sorting its rows first.
    spark.conf.set("spark.sql.maxConcurrentOutputFileWriters", "4")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and job outputs.

    Reads ``spark.checkpoint.dir`` from the session; where that is not set, the
    folder lies in the session's warehouse, which is shared as well.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        configured = sc.getConf().get("spark.checkpoint.dir", "") or ""
        sc.setCheckpointDir(configured or f"{spark.conf.get('spark.sql.warehouse.dir')}/checkpoints")
    return sc.getCheckpointDir().rstrip("/")


def job_folder(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named output folder under the checkpoint root."""
    root = checkpoint_root(spark)
    return f"{root}/riskloom/{name}-{uuid.uuid4().hex[:12]}"


def table_path(tables_dir: str, name: str) -> str:
    """Location of a named input table inside a folder of Parquet tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def materialize(spark: SparkSession, df, name: str):
    """Write ``df`` to a fresh folder under the checkpoint root and read it back.

    Cuts the lineage of an intermediate table that later steps scan several
    times, and survives the loss of the executors that computed it.
    """
    path = job_folder(spark, name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# Rows per task for model-fitting inputs: iterative fits run one short job per
# step, so small inputs are packed into few tasks and large ones keep theirs.
ROWS_PER_TASK = 50_000


def sized_partitions(df, rows: int, rows_per_task: int = ROWS_PER_TASK):
    """Coalesce ``df`` to about ``rows / rows_per_task`` partitions when it has more."""
    target = max(1, -(-rows // rows_per_task))
    if df.rdd.getNumPartitions() > target:
        return df.coalesce(target)
    return df


def spread_rows(df, key: str):
    """Deal rows out by ``key`` over all cores, for work that is heavy per row on a table of few bytes."""
    return df.repartition(2 * df.sparkSession.sparkContext.defaultParallelism, key)
