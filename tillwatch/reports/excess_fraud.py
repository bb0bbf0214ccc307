"""Identify merchants with more fraud than expected for their transaction mix."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    hour,
    lit,
    sqrt,
    struct,
    try_divide,
    when,
)

from tillwatch.functions.fraud import is_fraud, is_labelled
from tillwatch.functions.nulls import all_not_null
from tillwatch.jobs import job
from tillwatch.operators.joins import HotKeys, lookup_join
from tillwatch.plans.transactions import get_dated_sales
from tillwatch.scratch import materialize
from tillwatch.sources.tables import Data, Sources

# The normal quantile of a two-sided 95% confidence interval.
_Z_SCORE_95 = 1.96


@job
def merchant_excess_fraud(spark: SparkSession, data: Data) -> DataFrame:
    """Compare each merchant's observed and expected fraud counts, stratified by category and hour.

    Expected counts use the overall fraud rate of each stratum. A merchant is flagged only if the
    lower confidence bound of its observed-to-expected ratio (Byar's approximation) exceeds 1, so
    that neither high volume nor a single chance fraud triggers an audit.
    """
    sources = Sources.open(spark, data)
    stratum = struct(hour("transaction_ts").alias("hour"), "category").alias("stratum")
    counts = materialize(
        get_dated_sales(sources, sources.flags, sources.categories)
        .filter(all_not_null("merchant_id") & is_labelled())
        .groupBy("merchant_id", stratum)
        .agg(count("*").alias("transactions"), count_if(is_fraud()).alias("frauds"))
    )
    rates = counts.groupBy("stratum").agg(
        (F.sum("frauds") / F.sum("transactions")).alias("rate")
    )
    frauds = col("frauds")
    byar_factor = when(
        frauds > 0, (1 - 1 / (9 * frauds) - _Z_SCORE_95 / (3 * sqrt(frauds))) ** 3
    ).otherwise(0)
    return (
        lookup_join(
            counts, rates, "stratum", hot=HotKeys(counts, spread_by="merchant_id")
        )
        .groupBy("merchant_id")
        .agg(
            F.sum("transactions").alias("transactions"),
            F.sum(frauds).alias("frauds"),
            F.sum(col("transactions") * col("rate")).alias("expected_frauds"),
        )
        .withColumn("risk_ratio", try_divide(frauds, "expected_frauds"))
        .withColumn("risk_ratio_low", col("risk_ratio") * byar_factor)
        .withColumn("is_excessive", coalesce(col("risk_ratio_low") > 1, lit(False)))
    )
