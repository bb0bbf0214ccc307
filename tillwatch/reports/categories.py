"""Fraud rates by transaction category."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, desc

from tillwatch.functions.numbers import rounded_percentage
from tillwatch.jobs import job
from tillwatch.plans.star import SourceStar, Star
from tillwatch.sources.tables import Data


def category_fraud_rates(star: Star) -> DataFrame:
    """Return the transaction count, fraud count and fraud rate per category, highest rate first."""
    rate_col = "porcentaje_efectivo_fraude"
    return (
        star.merchant_totals("categoria")
        .groupBy("categoria")
        .agg(
            F.sum("facts").alias("transacciones_totales"),
            F.sum("frauds").alias("fraudes_detectados"),
        )
        .withColumn(
            rate_col, rounded_percentage("fraudes_detectados", "transacciones_totales")
        )
        .orderBy(desc(rate_col), asc_nulls_last("categoria"))
    )


@job
def fraud_rate_by_category(spark: SparkSession, data: Data) -> DataFrame:
    """Report the confirmed fraud rate for each category, highest first."""
    return category_fraud_rates(SourceStar.open(spark, data))
