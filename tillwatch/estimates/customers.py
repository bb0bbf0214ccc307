"""Approximate distinct customer counts using HyperLogLog sketches."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    sequence,
    when,
)

from tillwatch.functions.fraud import is_fraud
from tillwatch.functions.nulls import all_not_null
from tillwatch.functions.times import calendar_date, month_start
from tillwatch.jobs import job
from tillwatch.plans.transactions import fraud_flags, purchases
from tillwatch.scratch import scratch_path, store
from tillwatch.sources.tables import Data, Sources

# 2**13 registers: at most 8 KB per sketch, with a 1.2% standard error. Small sets are exact.
_SKETCH_PRECISION = 13


def _sketch(customer_id: Column) -> Column:
    return hll_sketch_agg(customer_id, _SKETCH_PRECISION)


def daily_sketches(purchases_df: DataFrame) -> DataFrame:
    """Count purchases and build mergeable customer and fraud victim sketches per ``sale_date``."""
    customer_id = col("customer_id")
    return purchases_df.groupBy(calendar_date("transaction_ts").alias("sale_date")).agg(
        count("*").alias("purchases"),
        _sketch(customer_id).alias("customers"),
        _sketch(when(is_fraud(), customer_id)).alias("victims"),
    )


def merged_estimates() -> list[Column]:
    """Return aggregate expressions that merge any set of ``daily_sketches`` rows into estimates."""
    return [
        F.sum("purchases").alias("purchases"),
        hll_sketch_estimate(hll_union_agg("customers")).alias("customers_estimate"),
        hll_sketch_estimate(hll_union_agg("victims")).alias("victims_estimate"),
    ]


def rolling_estimates(sketches: DataFrame, days: int) -> DataFrame:
    """Compute ``merged_estimates`` over the trailing ``days`` for each date in ``sketches``."""
    window_ends = sequence("sale_date", date_add("sale_date", days - 1))
    return (
        sketches.withColumn("window_end", explode(window_ends))
        .groupBy("window_end")
        .agg(F.max("sale_date").alias("sale_date"), *merged_estimates())
        .filter(col("sale_date") == col("window_end"))
        .drop("window_end")
    )


@job
def approx_customers_per_merchant(spark: SparkSession, data: Data) -> DataFrame:
    """Estimate the number of distinct customers per merchant and month."""
    return (
        purchases(Sources.open(spark, data))
        .filter(all_not_null("merchant_id"))
        .groupBy("merchant_id", month_start("transaction_ts").alias("month_start"))
        .agg(
            count("*").alias("purchases"),
            hll_sketch_estimate(_sketch(col("customer_id"))).alias(
                "customers_estimate"
            ),
        )
    )


@job
def approx_rolling_customers(
    spark: SparkSession, data: Data, target: str | None = None
) -> DataFrame:
    """Write daily sketches to ``target`` and estimate rolling 30-day customer and victim counts."""
    sources = Sources.open(spark, data)
    sketches = daily_sketches(purchases(sources, fraud_flags(sources)))
    stored_sketches = store(sketches, target or scratch_path(spark, "daily-sketches"))
    return rolling_estimates(stored_sketches, days=30).withColumnRenamed(
        "purchases", "purchases_30d"
    )
