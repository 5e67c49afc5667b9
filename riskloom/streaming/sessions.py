"""Sessions of activity: each customer's payments with no long pause between them.

Time is when payments were made; the clock that closes sessions is when they
land. A session is written once nothing that lands later can still extend it,
and never changes afterwards. Payments that land too late to be counted go to a
table of their own. The source is read in landing order.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from riskloom.config import job_folder
from riskloom.operators import ingest
from riskloom.plans.landing import ACCEPTED_PAYMENTS_SQL
from riskloom.streaming.common import run_to_end, table_glob
from riskloom.streaming.payments import payments_stream

# A longer pause than this ends a session.
DEFAULT_PAUSE = _dt.timedelta(minutes=30)
# Payments that land later than this after they were made are not counted.
DEFAULT_LATENESS = _dt.timedelta(days=7)

SESSIONS = "CustomerId string, session_start timestamp, session_end timestamp, payments long, total_value double"


def _sessions(rows: DataFrame, pause: _dt.timedelta) -> DataFrame:
    """Columns of ``SESSIONS`` from a session window, the number of payments and their value."""
    end = F.col("session_window.end") - F.lit(pause)
    return rows.select(
        "CustomerId", F.col("session_window.start").alias("session_start"), end.alias("session_end"),
        F.col("count").alias("payments"), F.coalesce("sum", F.lit(0.0)).alias("total_value"),
    )


def start_sessions(spark: SparkSession, source: str, out_dir: str, pause: _dt.timedelta = DEFAULT_PAUSE, lateness: _dt.timedelta = DEFAULT_LATENESS,
                   max_files_per_trigger: int | None = None, available_now: bool = True) -> list[StreamingQuery]:
    """Start the two streams: finished sessions go to ``out_dir``/sessions, late payments to ``out_dir``/late.

    Both keep their checkpoints beside their tables and resume from them.
    """
    # Each task joins its payments to sessions first, so a customer with many payments shuffles few rows.
    spark.conf.set("spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition", "true")
    seconds = int(lateness.total_seconds())
    landed = payments_stream(spark, source, max_files_per_trigger)
    late = F.col("IngestedAt") > F.col("event_time") + F.lit(lateness)

    clocked = ingest.accepted_payments(landed.withWatermark("IngestedAt", f"{seconds} seconds")).where(~late)
    # Payments can be dated after they land, so the landing time sets the watermark and
    # the payment's time takes it over: one wrong date must not close every session.
    paid = F.col("event_time").alias("paid", metadata={"spark.watermarkDelayMs": seconds * 1000})
    window = F.session_window("paid", f"{int(pause.total_seconds())} seconds")
    sessions = clocked.select("CustomerId", paid, "Value").groupBy("CustomerId", window).agg(F.count(F.lit(1)).alias("count"), F.sum("Value").alias("sum"))

    queries = []
    for name, rows in (("sessions", _sessions(sessions, pause)), ("late", ingest.accepted_payments(landed).where(late))):
        writer = rows.writeStream.format("parquet").option("checkpointLocation", f"{out_dir}/{name}-checkpoint").outputMode("append")
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        queries.append(writer.start(f"{out_dir}/{name}"))
    return queries


def read_sessions(spark: SparkSession, out_dir: str, pause: _dt.timedelta = DEFAULT_PAUSE) -> DataFrame:
    """Finished sessions, and those still open when the stream last stopped, which lie in its state."""
    finished = spark.read.schema(SESSIONS).parquet(f"{out_dir}/sessions")
    still_open = spark.read.format("statestore").load(f"{out_dir}/sessions-checkpoint").select("value.*")
    return finished.unionByName(_sessions(still_open, pause))


def payment_sessions(spark: SparkSession, tables_dir: str, out_dir: str | None = None, source: str | None = None,
                     pause: _dt.timedelta = DEFAULT_PAUSE, lateness: _dt.timedelta = DEFAULT_LATENESS) -> DataFrame:
    """Read the payments table as a stream and return every customer's sessions, open ones included."""
    root = out_dir or job_folder(spark, "payment_sessions")
    for query in start_sessions(spark, source or table_glob(tables_dir, "payments"), root, pause, lateness):
        run_to_end(query)
    return read_sessions(spark, root, pause)


# Reference SQL (DuckDB) stating what ``payment_sessions`` returns, used by the tests.
PAYMENT_SESSIONS_SQL = f"""
WITH used AS (
  SELECT CustomerId, event_time, "Value" FROM ({ACCEPTED_PAYMENTS_SQL}) a
  WHERE event_time IS NOT NULL AND IngestedAt <= event_time + INTERVAL 7 DAY
), marked AS (
  SELECT *, CASE WHEN event_time <= lag(event_time) OVER (PARTITION BY CustomerId ORDER BY event_time) + INTERVAL 30 MINUTE
                 THEN 0 ELSE 1 END AS opens
  FROM used
), numbered AS (
  SELECT *, sum(opens) OVER (PARTITION BY CustomerId ORDER BY event_time) AS session FROM marked
)
SELECT CustomerId, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS payments,
       coalesce(sum("Value"), 0.0) AS total_value
FROM numbered GROUP BY CustomerId, session
"""
