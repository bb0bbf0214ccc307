"""Merchant rankings by confirmed fraud loss."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, asc_nulls_last, col, desc, lag, when

from tillwatch.functions.nulls import all_not_null
from tillwatch.functions.numbers import MONEY_RUNNING_TOTAL, MONEY_TOTAL, money_total
from tillwatch.functions.times import month_start
from tillwatch.jobs import job
from tillwatch.operators.joins import lookup_join
from tillwatch.operators.ranking import rank_descending, top_n_per_group
from tillwatch.plans.dimensions import deduplicate_merchants
from tillwatch.plans.star import SourceStar, Star
from tillwatch.plans.transactions import get_confirmed_frauds
from tillwatch.sources.tables import Data, Sources

_SHOP_KEY = ("nombre_comercio", "ubicacion")
_LOSS_COLUMN = "total_perdido_fraude"


def compute_merchant_losses(star: Star) -> DataFrame:
    """Aggregate fraud loss and total transactions per merchant (name, location) with any fraud."""
    return (
        star.merchant_totals()
        .groupBy(*_SHOP_KEY)
        .agg(
            F.sum("fraud_loss").cast(MONEY_TOTAL).alias(_LOSS_COLUMN),
            F.sum("facts").alias("transacciones_totales"),
        )
        .filter(col(_LOSS_COLUMN).isNotNull())
    )


def most_vulnerable_merchants(star: Star, limit: int = 5) -> DataFrame:
    """Return the top merchants by fraud loss.

    Ranking after the limit is safe because the result includes every merchant with a larger loss.
    """
    sort_order = (desc(_LOSS_COLUMN), *(asc_nulls_last(column) for column in _SHOP_KEY))
    rank = F.rank().over(Window.orderBy(desc(_LOSS_COLUMN))).cast("bigint")
    top_merchants = compute_merchant_losses(star).orderBy(*sort_order).limit(limit)
    return top_merchants.withColumn("ranking_riesgo", rank).orderBy(*sort_order)


def ranked_merchant_losses(star: Star) -> DataFrame:
    """Rank merchants by fraud loss, with the cumulative loss of all ranked equal or higher."""
    return rank_descending(compute_merchant_losses(star), _LOSS_COLUMN).select(
        *_SHOP_KEY,
        _LOSS_COLUMN,
        "transacciones_totales",
        col("rank").alias("ranking_riesgo"),
        col("cumulative").cast(MONEY_RUNNING_TOTAL).alias("perdida_acumulada"),
    )


@job
def top_vulnerable_merchants(
    spark: SparkSession, data: Data, limit: int = 5
) -> DataFrame:
    """Rank the top merchants (five by default) by confirmed fraud loss."""
    return most_vulnerable_merchants(SourceStar.open(spark, data), limit)


@job
def merchant_loss_ranking(spark: SparkSession, data: Data) -> DataFrame:
    """Rank all merchants by fraud loss, with a running total to help prioritize audits."""
    return ranked_merchant_losses(SourceStar.open(spark, data))


@job
def monthly_audit_list(spark: SparkSession, data: Data, per_town: int = 3) -> DataFrame:
    """List the top merchants by fraud loss per town and month, with their previous month's loss."""
    sources = Sources.open(spark, data)
    monthly_losses = (
        get_confirmed_frauds(sources, sources.metadata, sources.amounts)
        .filter(all_not_null("transaction_ts", "merchant_id"))
        .groupBy("merchant_id", month_start("transaction_ts").alias("month_start"))
        .agg(money_total("monto").alias("fraud_loss"))
    )
    merchant_window = Window.partitionBy("merchant_id").orderBy("month_start")
    is_consecutive = lag("month_start").over(merchant_window) == add_months(
        "month_start", -1
    )
    previous_loss = when(
        is_consecutive, lag("fraud_loss").over(merchant_window)
    ).otherwise(0)
    candidates = lookup_join(
        monthly_losses.withColumn("previous_loss", previous_loss).filter(
            col("fraud_loss") > 0
        ),
        deduplicate_merchants(sources).filter(all_not_null("merchant_location")),
        "merchant_id",
    )
    group_keys = ("merchant_location", "month_start")
    top_n = top_n_per_group(
        candidates, group_keys, [desc("fraud_loss"), "merchant_id"], per_town
    )
    return top_n.select(
        *group_keys,
        col("place").alias("audit_rank"),
        "merchant_id",
        "merchant_name",
        "fraud_loss",
        "previous_loss",
    )
