"""Reconcile row counts and amounts across the point-of-sale, settlement and warehouse systems."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, inline, lit, struct, when

from tillwatch.functions.fraud import is_fraud
from tillwatch.functions.nulls import all_not_null
from tillwatch.functions.numbers import money_total, to_money
from tillwatch.functions.times import interval_literal, hours_between
from tillwatch.jobs import job
from tillwatch.operators.fragments import merge_by_key
from tillwatch.operators.ordered import OrderedGroups, running_max
from tillwatch.plans.screening import match_to_sources, rejection_reason
from tillwatch.plans.staging import stage_transactions
from tillwatch.plans.transactions import find_hot_keys, get_dated_sales
from tillwatch.sources.tables import Data, Sources


def _screen_transactions(sources: Sources) -> DataFrame:
    matched = match_to_sources(
        stage_transactions(sources),
        sources.customers,
        sources.merchants,
        find_hot_keys(sources),
    )
    return matched.withColumn("reason", rejection_reason())


@job
def rejected_transactions(spark: SparkSession, data: Data) -> DataFrame:
    """List the transactions a load would reject, with reasons, so they can be fixed upstream."""
    rejected = _screen_transactions(Sources.open(spark, data)).filter(
        all_not_null("reason")
    )
    return rejected.select(
        "transaction_id",
        "reason",
        "customer_id",
        "merchant_id",
        "fecha_completa",
        "monto",
        "es_fraude",
        col("repeats").alias("row_count"),
    )


@job
def reconcile_load(spark: SparkSession, data: Data) -> DataFrame:
    """Summarize staged rows by outcome: loaded, loaded as a duplicate, or rejected (by reason)."""
    validated = _screen_transactions(Sources.open(spark, data)).withColumn(
        "monto", to_money("monto")
    )
    is_accepted = col("reason").isNull()
    repeats = col("repeats")
    primary_outcome = struct(
        coalesce("reason", lit("loaded")).alias("outcome"),
        when(is_accepted, 1).otherwise(repeats).alias("row_count"),
    )
    duplicate_outcome = struct(
        lit("repeat").alias("outcome"),
        when(is_accepted, repeats - 1).alias("row_count"),
    )
    amount = col("monto") * col("row_count")
    return (
        validated.select(
            inline(array(primary_outcome, duplicate_outcome)), "monto", "es_fraude"
        )
        .filter(col("row_count") > 0)
        .groupBy("outcome")
        .agg(
            F.sum("row_count").alias("row_count"),
            count("*").alias("transactions"),
            money_total(amount).alias("total_amount"),
            money_total(when(is_fraud("es_fraude"), amount)).alias("fraud_amount"),
        )
    )


@job
def reconcile_amounts(spark: SparkSession, data: Data) -> DataFrame:
    """List transactions with mismatched, missing or invalid point-of-sale and settled amounts."""
    sources = Sources.open(spark, data)
    merged = merge_by_key(
        {"records": sources.records, "settlements": sources.amounts}, "transaction_id"
    )
    till_amount = to_money("amount")
    settled_amount = to_money("transaction_amount")
    issue = (
        when(col("records") == 0, "no_record")
        .when(col("settlements") == 0, "no_settlement")
        .when(col("difference").isNull(), "unusable")
        .otherwise("different")
    )
    return (
        merged.withColumns(
            {"till_amount": till_amount, "settled_amount": settled_amount}
        )
        .withColumn("difference", col("settled_amount") - col("till_amount"))
        .filter(~col("difference").eqNullSafe(0))
        .withColumn("issue", issue)
        .select(
            "transaction_id", "issue", "till_amount", "settled_amount", "difference"
        )
    )


@job
def late_bookings(
    spark: SparkSession, data: Data, tolerance: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Find late-arriving transactions, to size the lookback window for incremental loads."""
    sales = get_dated_sales(Sources.open(spark, data))
    # The running maximum can safely include the current row: a row that advances it is never late.
    with_watermark = OrderedGroups(sales, by=[], order=["transaction_id"]).scan(
        latest_booked_ts=running_max("transaction_ts")
    )
    is_late = col("transaction_ts") + interval_literal(tolerance) < col(
        "latest_booked_ts"
    )
    return with_watermark.filter(is_late).select(
        "transaction_id",
        "merchant_id",
        "transaction_ts",
        "latest_booked_ts",
        hours_between("transaction_ts", "latest_booked_ts").alias("hours_late"),
    )
