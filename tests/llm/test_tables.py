"""Handing intermediate tables on without leaving their shuffles behind."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from riskloom.llm import tables


def _shuffle_files(spark) -> set[str]:
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {name for name in (files.apply(i).getName() for i in range(files.size())) if name.startswith("shuffle_")}


def test_shuffle_files_go_once_a_table_is_written(spark):
    before = _shuffle_files(spark)
    tables.materialize(spark, spark.range(1000).groupBy(F.col("id") % 7).count(), "counted")
    until = time.monotonic() + 10
    while _shuffle_files(spark) - before and time.monotonic() < until:
        time.sleep(0.2)
    assert not _shuffle_files(spark) - before
