"""Sessionize customer purchases by inactivity gap."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tillwatch.functions.times import interval_literal, time_bucket
from tillwatch.operators.ordered import OrderedGroups, lead_value, lag_value


def filter_purchases_within_gap(purchases: DataFrame, gap: timedelta) -> DataFrame:
    """Return purchases at most ``gap`` before or after another purchase by the same customer.

    ``purchases`` is scanned several times, so it should be materialized.
    """
    order_cols = ["transaction_ts", "transaction_id"]
    ts = col("transaction_ts")
    max_gap = interval_literal(gap)
    return (
        OrderedGroups(purchases, ["customer_id"], order_cols, stored=True)
        .scan(_earlier=lag_value(ts), _later=lead_value(ts))
        .filter((ts <= col("_earlier") + max_gap) | (col("_later") <= ts + max_gap))
        .drop("_earlier", "_later")
    )


def to_session_spans(purchases: DataFrame, *extra_cols: str) -> DataFrame:
    """Convert each purchase to a single-purchase session span."""
    return purchases.select(
        *extra_cols,
        "customer_id",
        col("transaction_ts").alias("started_at"),
        col("transaction_ts").alias("ended_at"),
        lit(1).cast("bigint").alias("purchases"),
    )


def aggregate_session_buckets(spans: DataFrame, gap: timedelta) -> DataFrame:
    """Aggregate spans by customer and ``time_bucket`` of width ``gap``, and add ``session_start``.

    Spans that start in the same bucket are less than ``gap`` apart, so they share a session.
    Pre-aggregating limits the window to one row per bucket, even for high-volume customers.
    """
    buckets = spans.groupBy(
        "customer_id", time_bucket("started_at", gap).alias("cell")
    ).agg(
        F.min("started_at").alias("started_at"),
        F.max("ended_at").alias("ended_at"),
        F.sum("purchases").alias("purchases"),
    )
    window = Window.partitionBy("customer_id").orderBy("cell")
    prev_end = F.max("ended_at").over(window.rowsBetween(Window.unboundedPreceding, -1))
    is_new_session = prev_end.isNull() | (
        col("started_at") > prev_end + interval_literal(gap)
    )
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        buckets.withColumn("_opened_at", when(is_new_session, col("started_at")))
        .withColumn("session_start", F.max("_opened_at").over(running_window))
        .drop("_opened_at")
    )


def merge_sessions(spans: DataFrame, gap: timedelta) -> DataFrame:
    """Merge a customer's spans wherever one starts at most ``gap`` after another ends."""
    return (
        aggregate_session_buckets(spans, gap)
        .groupBy("customer_id", "session_start")
        .agg(F.max("ended_at").alias("ended_at"), F.sum("purchases").alias("purchases"))
        .withColumnRenamed("session_start", "started_at")
    )
