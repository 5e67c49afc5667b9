"""What was known when a payment was made, and which payments were taken back.

Both follow an account or customer through time. Their payments are divided by
hour or day first, so that one with a large share of all payments is spread over
as many tasks as it has hours or days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# How long after a payment it can be refunded.
REFUND_HOURS = 48
_DAY = 86_400


def _seconds(start: Column, end: Column) -> Column:
    return F.floor((F.unix_micros(end) - F.unix_micros(start)) / 1_000_000).cast("bigint")


def payment_time_features(payments: DataFrame) -> DataFrame:
    """Each payment with its customer's count, sums and time since the last payment before it.

    Only payments of an earlier instant count, whenever they arrived.
    ``payments`` has a row per transaction with ``event_time``, ``Value`` and ``Amount``.
    """
    hourly = ["CustomerId", "hour"]
    rows = payments.withColumn("hour", F.date_trunc("hour", "event_time"))
    totals = {"n": F.count("*"), "value": F.sum("Value"), "amount": F.sum("Amount"), "last": F.max("event_time")}
    # A customer has a row per hour here, however many payments that hour has.
    earlier = Window.partitionBy("CustomerId").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = rows.groupBy(*hourly).agg(*[total.alias(name) for name, total in totals.items()])
    hours = hours.select(
        *hourly, F.sum("n").over(earlier).alias("n_before"), F.sum("value").over(earlier).alias("value_before"),
        F.sum("amount").over(earlier).alias("amount_before"), F.max("last").over(earlier).alias("last_before"),
    )
    inside = Window.partitionBy(*hourly).orderBy(F.unix_micros("event_time")).rangeBetween(Window.unboundedPreceding, -1)
    rows = rows.select("*", *[total.over(inside).alias(name) for name, total in totals.items()]).join(hours, hourly)

    def total(name: str, none: Column) -> Column:
        return F.coalesce(name, none) + F.coalesce(f"{name}_before", none)

    return rows.select(
        "TransactionId", "CustomerId", "event_time", total("n", F.lit(0)).alias("prior_payments"),
        total("value", F.lit(0.0)).alias("prior_value"), total("amount", F.lit(0.0)).alias("prior_amount"),
        _seconds(F.coalesce("last", "last_before"), F.col("event_time")).alias("seconds_since_last"),
    )


def _pair_nested(events: DataFrame, within: list[str]) -> DataFrame:
    """Let every credit close the latest debit still open before it, as brackets pair up.

    Adds ``debit`` (time and id) to paired credits and ``open`` to all events left over.
    """
    order = ["time", "is_credit", "id"]
    so_far = Window.partitionBy(*within).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    before = so_far.rowsBetween(Window.unboundedPreceding, -1)
    # Debits open a level and credits close it; a credit below all levels has no debit.
    counted = events.withColumn("height", F.sum(F.when(F.col("is_credit"), -1).otherwise(1)).over(so_far))
    floor = F.least(F.lit(0), F.min("height").over(before))
    counted = counted.withColumn("level", F.col("height") + F.col("is_credit").cast("int") - floor)
    # On a level, debits and the credits that close them take turns.
    level = Window.partitionBy(*within, "level").orderBy(*order)
    paired = F.col("is_credit") & (F.col("level") > 0)
    closed = ~F.col("is_credit") & F.coalesce(F.lead("is_credit").over(level), F.lit(False))
    return counted.withColumns({
        "debit": F.when(paired, F.lag(F.struct("time", "id")).over(level)), "open": ~paired & ~closed,
    }).drop("height", "level")


def match_refunds(payments: DataFrame, hours: int = REFUND_HOURS) -> DataFrame:
    """Each credit with the debit of the same account and size that it takes back, if any.

    Credits choose in order of time, then id. Each takes the latest debit not
    taken yet, at most ``hours`` before it. A debit too old for one credit is too
    old for all later ones, so credits and debits pair up like brackets and
    pairs too far apart are undone at the end.
    """
    sized = ["AccountId", "size"]
    events = payments.where("Amount != 0").select(
        "AccountId", F.abs("Amount").alias("size"), F.col("event_time").alias("time"), F.col("TransactionId").alias("id"),
        (F.col("Amount") < 0).alias("is_credit"), "Amount", F.floor(F.unix_seconds("event_time") / _DAY).alias("day"),
    )
    same_day = _pair_nested(events, [*sized, "day"])
    left = same_day.where("open").drop("debit", "open")
    # Of a day's debits, no more than the credits left in reach can still be taken, the latest first.
    credits = left.where("is_credit").groupBy(*sized, "day").agg(F.count("*").alias("credits"))
    reach = credits.select(*sized, "credits", F.explode(F.sequence(F.col("day") - F.ceil(F.lit(hours) / 24), F.col("day") - 1)).alias("day"))
    reach = reach.groupBy(*sized, "day").agg(F.sum("credits").alias("credits"))
    latest = Window.partitionBy(*sized, "day").orderBy(F.desc("time"), F.desc("id"))
    debits = left.where("not is_credit").join(reach, [*sized, "day"]).withColumn("place", F.row_number().over(latest))
    debits = debits.where("place <= credits").select(*left.columns)
    later = _pair_nested(left.where("is_credit").unionByName(debits), sized).where("is_credit").drop("open")
    found = same_day.where("is_credit and not open").drop("open").unionByName(later)
    near = F.unix_micros("time") - F.unix_micros("debit.time") <= hours * 3_600_000_000
    return found.select(
        F.col("id").alias("credit_id"), "AccountId", "Amount", F.when(near, F.col("debit.id")).alias("debit_id"),
        F.when(near, _seconds(F.col("debit.time"), F.col("time"))).alias("seconds_between"),
    )
