"""Scoring requests as a stream.

The model is loaded once when the query starts; scoring is the same per-row
projection as in batch. Each micro-batch writes a folder of its own, divided by
the day of arrival, and leaves out the requests that earlier batches scored.
It looks for them only among the days it holds itself, so a request is
scored exactly once however late it or its copy comes, and a batch that is
repeated after a restart rewrites its own folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.config import job_folder
from riskloom.operators import scoring
from riskloom.operators.models import RiskModel
from riskloom.sources.requests import SCORE_REQUESTS_SCHEMA
from riskloom.streaming.common import read_if_written, read_stream, run_to_end, table_glob


def start_request_scoring(spark: SparkSession, source: str, model_path: str, out_dir: str, checkpoint: str,
                          max_files_per_trigger: int | None = None, available_now: bool = True):
    model = RiskModel.load(spark, model_path)
    empty = scoring.score_requests(spark.createDataFrame([], SCORE_REQUESTS_SCHEMA), model)
    written = empty.withColumns({"batch": F.lit(0).cast("long"), "received_on": F.lit(None).cast("date")}).schema

    def step(requests: DataFrame, batch_id: int) -> None:
        new = scoring.distinct_requests(requests).withColumn("received_on", F.to_date("received_at"))
        before = read_if_written(spark, out_dir, written)
        if before is not None:
            days = [row[0] for row in new.select("received_on").distinct().collect()]
            seen = before.where((F.col("batch") < batch_id) & F.col("received_on").isin(days))
            new = new.join(seen.select("received_on", *scoring.REQUEST_KEY), ["received_on", *scoring.REQUEST_KEY], "left_anti")
        scored = scoring.score_requests(new, model).withColumn("received_on", F.to_date("received_at"))
        scored.write.mode("overwrite").partitionBy("received_on").parquet(f"{out_dir}/batch={batch_id}")

    writer = (
        read_stream(spark, source, SCORE_REQUESTS_SCHEMA, max_files_per_trigger)
        .writeStream.foreachBatch(step)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_request_scores(spark: SparkSession, out_dir: str) -> DataFrame:
    """All requests scored so far."""
    return spark.read.parquet(out_dir).select(*scoring.SCORE_COLUMNS)


def score_request_stream(spark: SparkSession, tables_dir: str, model_path: str, out_dir: str | None = None,
                         source: str | None = None) -> DataFrame:
    """Score the request table as a stream; return the committed output."""
    root = out_dir or job_folder(spark, "request_stream")
    run_to_end(start_request_scoring(spark, source or table_glob(tables_dir, "score_requests"), model_path,
                                     f"{root}/scores", f"{root}/checkpoint"))
    return read_request_scores(spark, f"{root}/scores")
