"""Fraud trends by hour of the week, by day, and by town, category and payday."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    grouping_id,
    hour,
    lit,
    sequence,
    try_divide,
)

from tillwatch.functions.fraud import fraud_measures
from tillwatch.functions.numbers import MONEY_RUNNING_TOTAL, money_total, total
from tillwatch.functions.times import calendar_date, is_payday, iso_weekday
from tillwatch.jobs import job
from tillwatch.operators.columns import union_batches
from tillwatch.operators.joins import lookup_join
from tillwatch.plans.dimensions import deduplicate_merchants
from tillwatch.plans.transactions import get_dated_sales, fraud_flags
from tillwatch.scratch import materialize, scratch_path, store
from tillwatch.sources.tables import Data, Sources


def _zero_fill_grid(measures: DataFrame, grid: DataFrame) -> DataFrame:
    """Return ``fraud_measures`` for every key in ``grid``, filling missing keys with zeros."""
    return (
        union_batches(measures, grid)
        .groupBy(*grid.columns)
        .agg(
            total("transactions").alias("transactions"),
            total("frauds").alias("frauds"),
            money_total("fraud_loss").alias("fraud_loss"),
        )
    )


@job
def fraud_by_weekday_hour(spark: SparkSession, data: Data) -> DataFrame:
    """Report transactions, frauds, loss and fraud rate for each of the week's 168 hours."""
    sources = Sources.open(spark, data)
    measures = (
        get_dated_sales(sources, sources.amounts, fraud_flags(sources))
        .groupBy(
            iso_weekday("transaction_ts").alias("dia_semana"),
            hour("transaction_ts").alias("hora"),
        )
        .agg(*fraud_measures())
    )
    grid = spark.range(1, 8, numPartitions=1).select(
        col("id").cast("int").alias("dia_semana"),
        explode(sequence(lit(0), lit(23))).alias("hora"),
    )
    return _zero_fill_grid(measures, grid).withColumn(
        "fraud_rate", try_divide("frauds", "transactions")
    )


@job
def daily_fraud_trend(spark: SparkSession, data: Data) -> DataFrame:
    """Report fraud per category and calendar day, with a 7-day rolling rate and cumulative loss."""
    sources = Sources.open(spark, data)
    daily = materialize(
        get_dated_sales(
            sources, sources.amounts, fraud_flags(sources), sources.categories
        )
        .groupBy("category", calendar_date("transaction_ts").alias("sale_date"))
        .agg(*fraud_measures())
    )
    date_range = daily.agg(sequence(F.min("sale_date"), F.max("sale_date"))).scalar()
    date_spine = (
        daily.select("category").distinct().withColumn("sale_date", explode(date_range))
    )

    category_window = Window.partitionBy("category").orderBy("sale_date")
    rolling_window = category_window.rowsBetween(-6, Window.currentRow)
    cumulative_window = category_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return _zero_fill_grid(daily, date_spine).withColumns(
        {
            "fraud_rate_7d": try_divide(
                F.sum("frauds").over(rolling_window),
                F.sum("transactions").over(rolling_window),
            ),
            "cumulative_loss": F.sum("fraud_loss")
            .over(cumulative_window)
            .cast(MONEY_RUNNING_TOTAL),
        }
    )


@job
def fraud_cube(spark: SparkSession, data: Data, target: str | None = None) -> DataFrame:
    """Write and return a cube of totals over town, category and payday.

    ``rolled_up`` is a bitmask of the omitted dimensions: 4 for town, 2 for category, 1 for payday.
    Pre-aggregating per merchant reduces the input to the join and the cube's eightfold expansion.
    """
    sources = Sources.open(spark, data)
    merchant_totals = (
        get_dated_sales(
            sources, sources.amounts, fraud_flags(sources), sources.categories
        )
        .groupBy(
            "merchant_id", "category", is_payday("transaction_ts").alias("is_payday")
        )
        .agg(*fraud_measures(), money_total("monto").alias("total_amount"))
    )
    cube = (
        lookup_join(
            merchant_totals, deduplicate_merchants(sources), "merchant_id", "left"
        )
        .cube("merchant_location", "category", "is_payday")
        .agg(
            grouping_id().cast("int").alias("rolled_up"),
            F.sum("transactions").alias("transactions"),
            money_total("total_amount").alias("total_amount"),
            F.sum("frauds").alias("frauds"),
            money_total("fraud_loss").alias("fraud_loss"),
        )
    )
    summary = cube.select(
        "rolled_up", *(name for name in cube.columns if name != "rolled_up")
    )
    return store(summary, target or scratch_path(spark, "fraud-cube"))
