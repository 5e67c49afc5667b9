"""Jobs that build and keep the per-customer RFM table."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.config import DEFAULT_SNAPSHOT, job_folder
from riskloom.operators import ingest, rfm
from riskloom.plans.landing import ACCEPTED_PAYMENTS_SQL as _ACCEPTED
from riskloom.plans.landing import load_payments
from riskloom.sources.tables import read_table, write_table

# Snapshots, a month apart, at which the customer table is compared with itself.
DEFAULT_CUTOFFS = tuple(_dt.datetime(2018, month, 20, tzinfo=_dt.timezone.utc) for month in (10, 11, 12))


def customer_rfm(spark: SparkSession, tables_dir: str, snapshot: _dt.datetime = DEFAULT_SNAPSHOT) -> DataFrame:
    """One RFM row per customer from the accepted payments: one scan, one shuffle."""
    return rfm.customer_rfm(ingest.accepted_payments(load_payments(spark, tables_dir)), snapshot)


def customer_rfm_at_cutoffs(
    spark: SparkSession, tables_dir: str, snapshots: tuple[_dt.datetime, ...] = DEFAULT_CUTOFFS
) -> DataFrame:
    """The customer table as it stood at each snapshot, from the payments landed before it.

    One scan and one shuffle for all snapshots: a payment counts once for every
    later snapshot, and those copies are aggregated before they are shuffled.
    """
    accepted = ingest.accepted_payments(load_payments(spark, tables_dir))
    moments = F.array(*(F.lit(moment) for moment in sorted(set(snapshots))))
    later = F.filter(moments, lambda moment: F.col("IngestedAt") < moment)
    return rfm.customer_rfm(accepted.withColumn("snapshot", F.explode(later)), F.col("snapshot"), within=("snapshot",))


def customer_channel_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each customer's payments and spend going through each channel."""
    return rfm.channel_mix(ingest.accepted_payments(load_payments(spark, tables_dir)))


def customer_table_roundtrip(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, snapshot: _dt.datetime = DEFAULT_SNAPSHOT
) -> DataFrame:
    """Write the customer table keyed by CustomerId and read it back as the next stage would."""
    out = out_dir or job_folder(spark, "customer_rfm")
    write_table(customer_rfm(spark, tables_dir, snapshot), out, key="CustomerId")
    return read_table(spark, out)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) stating what the jobs above return, used by the tests.
# ---------------------------------------------------------------------------

def _mode_sql(column: str, order: str) -> str:
    return f"""
  SELECT CustomerId, CAST({column} AS VARCHAR) AS v FROM (
    SELECT CustomerId, {column},
           row_number() OVER (PARTITION BY CustomerId ORDER BY count(*) DESC, {order}) AS rn
    FROM accepted WHERE {column} IS NOT NULL GROUP BY CustomerId, {column}
  ) WHERE rn = 1"""


def _rfm_sql(snapshot: str, accepted: str = _ACCEPTED) -> str:
    return f"""
WITH accepted AS ({accepted}),
agg AS (
  SELECT CustomerId,
         count(event_time) AS Frequency,
         coalesce(sum("Value"), 0.0) AS Total_Value,
         avg("Value") AS Avg_Value,
         coalesce(stddev_samp(Amount), 0.0) AS Std_Amount,
         coalesce(sum(Amount), 0.0) AS Total_Amount,
         max(event_time) AS last_event
  FROM accepted GROUP BY CustomerId
),
ch AS ({_mode_sql("ChannelId", "ChannelId")}),
ca AS ({_mode_sql("ProductCategory", "ProductCategory")}),
pr AS ({_mode_sql("PricingStrategy", "PricingStrategy")})
SELECT agg.CustomerId, Frequency, Total_Value, Avg_Value, Std_Amount, Total_Amount,
       coalesce(ch.v, 'Missing') AS Most_Used_Channel,
       coalesce(ca.v, 'Missing') AS Most_Used_Category,
       coalesce(pr.v, 'Missing') AS Most_Used_Pricing,
       CAST(floor((epoch_us(TIMESTAMP '{snapshot}') - epoch_us(last_event)) / 86400000000.0) AS BIGINT) AS Recency
FROM agg
LEFT JOIN ch USING (CustomerId)
LEFT JOIN ca USING (CustomerId)
LEFT JOIN pr USING (CustomerId)
"""


CUSTOMER_RFM_SQL = _rfm_sql("2018-12-20 00:00:00")

CUSTOMER_RFM_AT_CUTOFFS_SQL = " UNION ALL ".join(
    f"SELECT TIMESTAMP '{cutoff}' AS snapshot, * FROM ("
    + _rfm_sql(cutoff, f"SELECT * FROM ({_ACCEPTED}) WHERE IngestedAt < TIMESTAMP '{cutoff}'") + ")"
    for cutoff in ("2018-10-20 00:00:00", "2018-11-20 00:00:00", "2018-12-20 00:00:00")
)

CUSTOMER_TABLE_ROUNDTRIP_SQL = CUSTOMER_RFM_SQL

CUSTOMER_CHANNEL_MIX_SQL = f"""
WITH c AS (
  SELECT CustomerId, ChannelId, count(*) AS payments, coalesce(sum("Value"), 0.0) AS total_value
  FROM ({_ACCEPTED}) a GROUP BY CustomerId, ChannelId
)
SELECT CustomerId, ChannelId, payments, total_value,
       payments * 1.0 / sum(payments) OVER (PARTITION BY CustomerId) AS payment_share,
       CASE WHEN sum(total_value) OVER (PARTITION BY CustomerId) <> 0
            THEN total_value / sum(total_value) OVER (PARTITION BY CustomerId) END AS value_share
FROM c
"""
