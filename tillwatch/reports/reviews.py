"""Fraud review turnaround times."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, datediff, percentile

from tillwatch.functions.fraud import is_fraud
from tillwatch.functions.times import calendar_date, month_start
from tillwatch.jobs import job
from tillwatch.plans.transactions import get_dated_sales, fraud_flags
from tillwatch.plans.verdicts import get_latest_verdicts
from tillwatch.sources.tables import Data, Sources


@job
def review_turnaround(spark: SparkSession, data: Data) -> DataFrame:
    """Report time to final verdict and overturned fraud flags per transaction month.

    This indicates when a period's labels are mature enough for reporting or training. Delays are
    in calendar days, so the exact percentiles keep one counter per day, not one per transaction.
    """
    sources = Sources.open(spark, data)
    was_flagged, delay = is_fraud(), col("delay")
    return (
        get_dated_sales(
            sources, fraud_flags(sources), get_latest_verdicts(sources.reviews)
        )
        .withColumn(
            "delay",
            datediff(calendar_date("reviewed_at"), calendar_date("transaction_ts")),
        )
        .groupBy(month_start("transaction_ts").alias("month_start"))
        .agg(
            count("*").alias("transactions"),
            count("verdict").alias("reviewed"),
            count_if(~was_flagged & (col("verdict") == 1)).alias("frauds_found"),
            count_if(was_flagged & (col("verdict") != 1)).alias("frauds_cleared"),
            percentile(delay, 0.5).alias("median_days"),
            percentile(delay, 0.95).alias("p95_days"),
        )
    )
