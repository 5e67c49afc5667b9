"""Reading the corpus tables and handing intermediate results between steps."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from riskloom import config

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

# Rows and bytes that go to a Python worker together, whichever limit comes first.
# Documents can be long, so both are below Spark's defaults.
BATCH_ROWS = 1000
BATCH_BYTES = 4 << 20

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def limit_batches(spark: SparkSession) -> None:
    """Bound what a Python worker holds at a time."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(BATCH_ROWS))
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A table of the corpus folder."""
    limit_batches(spark)
    return spark.read.parquet(config.table_path(tables_dir, name))


def materialize(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    These tables hold much text, which zstd keeps about a third smaller than
    Spark's default. Shuffle files are removed as soon as the table is written,
    so a job of many steps needs disk for one step's at a time.
    """
    limit_batches(spark)
    path = config.job_folder(spark, name)
    before = spark.conf.get(SHUFFLE_CLEANUP, "false")
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.parquet(path)


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that the environment names in TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)
