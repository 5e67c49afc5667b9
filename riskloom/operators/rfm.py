"""Per-customer recency, frequency and monetary (RFM) aggregates.

The batch table is one ``groupBy(CustomerId).agg(...)``: every statistic,
including the three modal categories, is an aggregate that combines
map-side, so a customer holding a large share of all payments is reduced
inside each task before the single shuffle.

For incremental upkeep the same table can be kept as mergeable partial
statistics: counts, sums and (count, mean, M2) triples per customer, plus
value counts per customer and category column. Two partial tables merge
exactly, so a stored table can absorb new batches without rescanning history.
"""

from __future__ import annotations

import datetime as _dt

from pyspark import keyword_only
from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.config import DEFAULT_SNAPSHOT

RFM_COLUMNS = [
    "CustomerId", "Frequency", "Total_Value", "Avg_Value", "Std_Amount", "Total_Amount",
    "Most_Used_Channel", "Most_Used_Category", "Most_Used_Pricing", "Recency",
]

# Customer columns holding the most used value of a payment column.
MODE_SOURCES = {
    "Most_Used_Channel": "ChannelId",
    "Most_Used_Category": "ProductCategory",
    "Most_Used_Pricing": "PricingStrategy",
}

# Text given to a modal column when every value of the customer is missing.
MISSING = "Missing"

_DAY_US = 86_400_000_000


def recency_days(last_event: Column, snapshot: _dt.datetime | Column) -> Column:
    """Whole days from the last event to the snapshot, floored; negative after it."""
    elapsed = F.unix_micros(F.lit(snapshot).cast("timestamp")) - F.unix_micros(last_event)
    return F.floor(elapsed / F.lit(_DAY_US)).cast("bigint")


def _modal(column: str) -> Column:
    # Ties go to the smallest value; the integer code is compared as a number
    # and only then written as text.
    return F.coalesce(F.mode(F.col(column), True).cast("string"), F.lit(MISSING))


def customer_rfm(
    accepted: DataFrame, snapshot: _dt.datetime | Column = DEFAULT_SNAPSHOT, within: tuple[str, ...] = ()
) -> DataFrame:
    """One row per customer from accepted payments (see ``accepted_payments``).

    With ``within``, one row per customer and value of those columns, which
    ``snapshot`` may be one of.
    """
    agg = accepted.groupBy(*within, "CustomerId").agg(
        F.count("event_time").alias("Frequency"),
        F.coalesce(F.sum("Value"), F.lit(0.0)).alias("Total_Value"),
        F.avg("Value").alias("Avg_Value"),
        F.coalesce(F.stddev_samp("Amount"), F.lit(0.0)).alias("Std_Amount"),
        F.coalesce(F.sum("Amount"), F.lit(0.0)).alias("Total_Amount"),
        *[_modal(src).alias(dst) for dst, src in MODE_SOURCES.items()],
        F.max("event_time").alias("last_event"),
    )
    return agg.withColumn("Recency", recency_days(F.col("last_event"), snapshot)).select(*within, *RFM_COLUMNS)


def channel_mix(accepted: DataFrame) -> DataFrame:
    """Each customer's payments and spend per channel, with their shares.

    Aggregated to (customer, channel) first, so the per-customer window that
    computes shares sees a handful of rows per customer, however many
    payments a customer has. Channels are taken as written; null is its own
    channel.
    """
    per_channel = accepted.groupBy("CustomerId", "ChannelId").agg(
        F.count(F.lit(1)).alias("payments"),
        F.coalesce(F.sum("Value"), F.lit(0.0)).alias("total_value"),
    )
    customer = Window.partitionBy("CustomerId")
    return per_channel.select(
        "CustomerId",
        "ChannelId",
        "payments",
        "total_value",
        (F.col("payments") / F.sum("payments").over(customer)).alias("payment_share"),
        F.when(F.sum("total_value").over(customer) != 0,
               F.col("total_value") / F.sum("total_value").over(customer)).alias("value_share"),
    )


# ---------------------------------------------------------------------------
# Mergeable partial statistics
# ---------------------------------------------------------------------------

STAT_COLUMNS = [
    "CustomerId", "n_time", "n_value", "sum_value", "n_amount", "sum_amount",
    "mean_amount", "m2_amount", "last_event",
]


def rfm_partial_stats(accepted: DataFrame) -> DataFrame:
    """Numeric sufficient statistics per customer for one batch of payments."""
    return accepted.groupBy("CustomerId").agg(
        F.count("event_time").alias("n_time"),
        F.count("Value").alias("n_value"),
        F.sum("Value").alias("sum_value"),
        F.count("Amount").alias("n_amount"),
        F.sum("Amount").alias("sum_amount"),
        F.avg("Amount").alias("mean_amount"),
        F.coalesce(F.var_pop("Amount") * F.count("Amount"), F.lit(0.0)).alias("m2_amount"),
        F.max("event_time").alias("last_event"),
    )


def rfm_partial_modes(accepted: DataFrame) -> DataFrame:
    """Row counts per customer, modal column and non-null value for one batch."""
    pairs = ", ".join(f"'{dst}', CAST({src} AS STRING)" for dst, src in MODE_SOURCES.items())
    long = accepted.selectExpr("CustomerId", f"stack({len(MODE_SOURCES)}, {pairs}) AS (feature, value)")
    return long.filter(F.col("value").isNotNull()).groupBy("CustomerId", "feature", "value").agg(
        F.count(F.lit(1)).alias("rows")
    )


def pool_partial_stats(parts: DataFrame) -> DataFrame:
    """Combine any number of partial rows per customer into one, exactly.

    Counts and sums add. The spread of Amount pools as
    sum(M2_i) + sum(n_i * (mean_i - mean)^2) around the pooled mean, taken
    with a window over the customer's partial rows, so no large sums of
    squares cancel. Window and aggregation share one shuffle by customer,
    and a customer has one partial row per merged batch.
    """
    n = F.col("n_amount")
    customer = Window.partitionBy("CustomerId")
    total_n = F.sum(n).over(customer)
    pooled_mean = F.when(total_n > 0, F.sum(F.col("mean_amount") * n).over(customer) / total_n)
    spread = F.coalesce(F.col("m2_amount"), F.lit(0.0)) + F.coalesce(
        n * (F.col("mean_amount") - F.col("_mean")) * (F.col("mean_amount") - F.col("_mean")), F.lit(0.0)
    )
    return (
        parts.select(*STAT_COLUMNS)
        .withColumn("_mean", pooled_mean)
        .groupBy("CustomerId")
        .agg(
            F.sum("n_time").alias("n_time"),
            F.sum("n_value").alias("n_value"),
            F.sum("sum_value").alias("sum_value"),
            F.sum("n_amount").alias("n_amount"),
            F.sum("sum_amount").alias("sum_amount"),
            F.first("_mean", ignorenulls=True).alias("mean_amount"),
            F.sum(spread).alias("m2_amount"),
            F.max("last_event").alias("last_event"),
        )
    )


def finish_rfm(stats: DataFrame, modes: DataFrame, snapshot: _dt.datetime = DEFAULT_SNAPSHOT) -> DataFrame:
    """Customer RFM table from merged partial statistics."""
    # Highest count wins; ties go to the smallest number for integer codes and
    # to the smallest text otherwise.
    code = F.when(F.col("feature") == "Most_Used_Pricing", F.col("value").try_cast("bigint"))
    order_key = F.struct(-F.col("rows"), code, F.col("value"))
    winners = (
        modes.groupBy("CustomerId")
        .pivot("feature", list(MODE_SOURCES))
        .agg(F.min_by("value", order_key))
    )
    std = F.when(
        F.col("n_amount") > 1, F.sqrt(F.col("m2_amount") / (F.col("n_amount") - 1))
    ).otherwise(F.lit(0.0))
    base = stats.select(
        "CustomerId",
        F.col("n_time").alias("Frequency"),
        F.coalesce(F.col("sum_value"), F.lit(0.0)).alias("Total_Value"),
        F.when(F.col("n_value") > 0, F.col("sum_value") / F.col("n_value")).alias("Avg_Value"),
        std.alias("Std_Amount"),
        F.coalesce(F.col("sum_amount"), F.lit(0.0)).alias("Total_Amount"),
        recency_days(F.col("last_event"), snapshot).alias("Recency"),
    )
    joined = base.join(winners, "CustomerId", "left")
    return joined.select(
        *[F.col(c) for c in RFM_COLUMNS[:6]],
        *[F.coalesce(F.col(c), F.lit(MISSING)).alias(c) for c in MODE_SOURCES],
        "Recency",
    )


class CustomerRFM(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Pipeline stage: accepted payments -> one RFM row per customer.

    Stateless (nothing is fitted), so it can lead a ``Pipeline`` whose fitted
    model is saved and later applied to new payments.
    """

    snapshot = Param(Params._dummy(), "snapshot", "reference instant for recency, ISO-8601 UTC",
                     TypeConverters.toString)

    @keyword_only
    def __init__(self, *, snapshot: str | None = None):
        super().__init__()
        self._setDefault(snapshot=DEFAULT_SNAPSHOT.isoformat())
        self._set(**{k: v for k, v in self._input_kwargs.items() if v is not None})

    def _transform(self, dataset: DataFrame) -> DataFrame:
        when = _dt.datetime.fromisoformat(self.getOrDefault(self.snapshot))
        if when.tzinfo is None:
            when = when.replace(tzinfo=_dt.timezone.utc)
        return customer_rfm(dataset, when)
