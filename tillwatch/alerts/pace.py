"""Velocity alerts for sudden spikes in customer and merchant activity."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    greatest,
    lag,
    lit,
    unix_date,
)

from tillwatch.functions.fraud import fraud_measures
from tillwatch.functions.nulls import all_not_null
from tillwatch.functions.numbers import MONEY_TOTAL, money_total
from tillwatch.functions.times import calendar_date, interval_literal, time_bucket
from tillwatch.jobs import job
from tillwatch.operators.columns import union_batches
from tillwatch.operators.joins import HotKeys, lookup_join
from tillwatch.operators.ordered import OrderedGroups, running_sum
from tillwatch.operators.sessions import to_session_spans, aggregate_session_buckets
from tillwatch.plans.transactions import get_confirmed_frauds, fraud_flags, purchases
from tillwatch.scratch import materialize
from tillwatch.session import small_tasks
from tillwatch.sources.tables import Data, Sources

# Minimum number of purchases in a burst, and maximum gap between consecutive purchases.
BURST_PURCHASES = 3
BURST_GAP = timedelta(minutes=10)

_HOUR = timedelta(hours=1)
_DAY = timedelta(hours=24)


def _merchant_presence_intervals(purchases_df: DataFrame) -> DataFrame:
    """Return the intervals during which a merchant is in a customer's trailing one-hour window.

    The [``since``, ``until``) intervals are disjoint. Visits within the same clock hour always
    have overlapping windows, so they are pre-aggregated.
    """
    visits = (
        purchases_df.filter(all_not_null("merchant_id"))
        .groupBy(
            "customer_id",
            "merchant_id",
            time_bucket("transaction_ts", _HOUR).alias("cell"),
        )
        .agg(
            F.min("transaction_ts").alias("since"),
            (F.max("transaction_ts") + interval_literal(_HOUR)).alias("until"),
        )
    )
    visit_window = Window.partitionBy("customer_id", "merchant_id").orderBy("cell")
    return visits.withColumn(
        "since", greatest("since", lag("until").over(visit_window))
    )


def _to_delta_events(df: DataFrame, event_time: Column, **deltas: Column) -> DataFrame:
    delta_columns = (delta.alias(measure) for measure, delta in deltas.items())
    return df.select("customer_id", event_time.alias("transaction_ts"), *delta_columns)


@job
def rolling_customer_velocity(spark: SparkSession, data: Data) -> DataFrame:
    """Compute a customer's rolling purchase count, spend and distinct merchants at each purchase.

    A sliding window frame is quadratic in the customer's purchase rate. Instead, each purchase
    emits a positive delta when it enters the window and a negative delta when it expires, and the
    running sum of the deltas is evaluated at every purchase.
    """
    sources = Sources.open(spark, data)
    purchases_df = materialize(
        purchases(sources, sources.amounts).select(
            "transaction_id", "customer_id", "merchant_id", "transaction_ts", "monto"
        )
    )
    intervals = _merchant_presence_intervals(purchases_df)
    ts = col("transaction_ts")
    amount = col("monto")
    one = lit(1)
    measures = ("purchases_1h", "merchants_1h", "purchases_24h", "amount_24h")
    deltas = (
        union_batches(
            _to_delta_events(
                purchases_df, ts, purchases_1h=one, purchases_24h=one, amount_24h=amount
            ),
            _to_delta_events(
                purchases_df, ts + interval_literal(_HOUR), purchases_1h=-one
            ),
            _to_delta_events(
                purchases_df,
                ts + interval_literal(_DAY),
                purchases_24h=-one,
                amount_24h=-amount,
            ),
            _to_delta_events(intervals, col("since"), merchants_1h=one),
            _to_delta_events(intervals, col("until"), merchants_1h=-one),
        )
        .groupBy("customer_id", "transaction_ts")
        .agg(*(F.sum(measure).alias(measure) for measure in measures))
    )
    # Deltas have a null transaction id, so they sort before purchases with the same timestamp.
    purchase_events = purchases_df.select(
        "transaction_id", "customer_id", "transaction_ts"
    )
    timeline = union_batches(purchase_events, deltas).fillna(0, measures)
    return (
        OrderedGroups(timeline, ["customer_id"], ["transaction_ts", "transaction_id"])
        .scan(**{measure: running_sum(measure) for measure in measures})
        .filter(all_not_null("transaction_id"))
        .withColumn("amount_24h", col("amount_24h").cast(MONEY_TOTAL))
    )


def _filter_burst_spans(
    spans: DataFrame, gap: timedelta, min_purchases: int, hot_keys: HotKeys
) -> DataFrame:
    """Keep the spans that belong to a burst and add the burst's ``session_start``.

    Each span must lie within a single time bucket (``cell``).
    """
    session_window = Window.partitionBy("customer_id", "session_start")
    burst_buckets = (
        aggregate_session_buckets(spans, gap)
        .withColumn("size", F.sum("purchases").over(session_window))
        .filter(col("size") >= min_purchases)
        .select("customer_id", "cell", "session_start")
    )
    return lookup_join(spans, burst_buckets, ["customer_id", "cell"], hot=hot_keys)


def find_burst_purchases(
    purchases_df: DataFrame,
    gap: timedelta = BURST_GAP,
    min_purchases: int = BURST_PURCHASES,
) -> DataFrame:
    """Return the individual purchases that make up the bursts in ``purchase_bursts``."""
    spans = to_session_spans(purchases_df, "transaction_id").withColumn(
        "cell", time_bucket("started_at", gap)
    )
    return _filter_burst_spans(spans, gap, min_purchases, HotKeys(spans))


def _aggregate_bursts(
    purchases_df: DataFrame, gap: timedelta, min_purchases: int
) -> DataFrame:
    bucket = time_bucket("transaction_ts", gap).alias("cell")
    visits = materialize(
        purchases_df.groupBy("customer_id", bucket, "merchant_id")
        .agg(
            F.min("transaction_ts").alias("started_at"),
            F.max("transaction_ts").alias("ended_at"),
            money_total("monto").alias("total_amount"),
            *fraud_measures(),
        )
        .withColumnRenamed("transactions", "purchases")
    )
    return (
        _filter_burst_spans(
            visits, gap, min_purchases, HotKeys(visits, spread_by="merchant_id")
        )
        .groupBy("customer_id", col("session_start").alias("started_at"))
        .agg(
            F.max("ended_at").alias("ended_at"),
            F.sum("purchases").alias("purchases"),
            count_distinct("merchant_id").alias("merchants"),
            money_total("total_amount").alias("total_amount"),
            F.sum("frauds").alias("frauds"),
            money_total("fraud_loss").alias("fraud_loss"),
        )
    )


@job
def purchase_bursts(
    spark: SparkSession,
    data: Data,
    gap: timedelta = BURST_GAP,
    min_purchases: int = BURST_PURCHASES,
) -> DataFrame:
    """Sessionize each customer's rapid purchases into bursts and aggregate fraud per burst."""
    sources = Sources.open(spark, data)
    purchases_df = purchases(sources, sources.amounts, fraud_flags(sources))
    with small_tasks(spark, purchases_df):
        return materialize(_aggregate_bursts(purchases_df, gap, min_purchases))


@job
def merchant_fraud_spikes(
    spark: SparkSession,
    data: Data,
    baseline_days: int = 28,
    factor: float = 4,
    min_frauds: int = 3,
) -> DataFrame:
    """Flag days when a merchant's fraud count spikes above its own trailing daily average."""
    sources = Sources.open(spark, data)
    daily_counts = (
        get_confirmed_frauds(sources, sources.metadata)
        .filter(all_not_null("merchant_id", "transaction_ts"))
        .groupBy("merchant_id", calendar_date("transaction_ts").alias("sale_date"))
        .agg(count("*").alias("frauds"))
    )
    window = Window.partitionBy("merchant_id").orderBy(unix_date("sale_date"))
    trailing_frauds = coalesce(
        F.sum("frauds").over(window.rangeBetween(-baseline_days, -1)), lit(0)
    )
    frauds = col("frauds")
    return (
        daily_counts.withColumn("recent", trailing_frauds)
        .filter(
            (frauds >= min_frauds) & (frauds * baseline_days > col("recent") * factor)
        )
        .select(
            *daily_counts.columns, (col("recent") / baseline_days).alias("baseline")
        )
    )
