"""Fraud risk by customer and by customer segment."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    try_divide,
    when,
)

from tillwatch.functions.fraud import fraud_measures, is_valid_score
from tillwatch.functions.numbers import money_total, total
from tillwatch.jobs import job
from tillwatch.plans.dimensions import with_suspicious_flag
from tillwatch.plans.transactions import fraud_flags, transactions
from tillwatch.sources.tables import Data, Sources

AGE_BANDS = ((18, 29), (30, 44), (45, 64), (65, 120))


def age_band() -> Column:
    bands = (
        when(col("age").between(low, high), f"{low}-{high}") for low, high in AGE_BANDS
    )
    return coalesce(*bands, lit("unknown"))


def _left_join_customers(metrics: DataFrame, sources: Sources) -> DataFrame:
    customers = with_suspicious_flag(
        sources.customers.dropDuplicates(["customer_id"]), sources
    )
    return customers.join(metrics, "customer_id", "left")


@job
def customer_risk_profile(spark: SparkSession, data: Data) -> DataFrame:
    """Return one row per customer with activity, confirmed fraud, mean score and audit flag."""
    sources = Sources.open(spark, data)
    valid_scores = sources.scores.filter(is_valid_score())
    sales = transactions(
        sources.records,
        sources.metadata,
        sources.amounts,
        valid_scores,
        fraud_flags(sources),
    )
    metrics = sales.groupBy("customer_id").agg(
        *fraud_measures(),
        count_distinct("merchant_id").alias("merchants"),
        F.min("transaction_ts").alias("first_ts"),
        F.max("transaction_ts").alias("last_ts"),
        money_total("monto").alias("total_amount"),
        avg("anomaly_score").alias("mean_score"),
    )
    return (
        _left_join_customers(metrics, sources)
        .fillna(
            0, ["transactions", "merchants", "total_amount", "frauds", "fraud_loss"]
        )
        .select(
            "customer_id",
            "is_suspicious",
            "transactions",
            "merchants",
            "first_ts",
            "last_ts",
            "total_amount",
            "frauds",
            "fraud_loss",
            "mean_score",
        )
    )


@job
def fraud_by_customer_group(spark: SparkSession, data: Data) -> DataFrame:
    """Report victims, fraud rate and loss by age band and audit flag."""
    sources = Sources.open(spark, data)
    sales = transactions(sources.records, sources.amounts, fraud_flags(sources))
    return (
        _left_join_customers(
            sales.groupBy("customer_id").agg(*fraud_measures()), sources
        )
        .groupBy(age_band().alias("age_band"), "is_suspicious")
        .agg(
            count("*").alias("customers"),
            count_if(col("frauds") > 0).alias("victims"),
            total("transactions").alias("transactions"),
            total("frauds").alias("frauds"),
            money_total("fraud_loss").alias("fraud_loss"),
        )
        .withColumn("fraud_rate", try_divide("frauds", "transactions"))
    )
