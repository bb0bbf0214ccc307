"""Detect cloned cards and their likely points of compromise."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    floor,
    lower,
    trim,
    when,
)

from tillwatch.functions.fraud import is_fraud
from tillwatch.functions.nulls import all_not_null
from tillwatch.functions.times import interval_literal, minutes_between, time_bucket
from tillwatch.functions.tokens import card_token
from tillwatch.jobs import job
from tillwatch.operators.joins import HotKeys, lookup_join
from tillwatch.operators.ordered import OrderedGroups, lag_value
from tillwatch.operators.ranking import order_statistics, top_n_per_group
from tillwatch.plans.transactions import (
    PURCHASE_ORDER,
    find_hot_keys,
    fraud_flags,
    purchases,
)
from tillwatch.scratch import materialize
from tillwatch.sources.tables import Data, Sources

# Minimum plausible time between purchases in different towns and at different merchants.
TRAVEL_WINDOW = timedelta(minutes=10)
SWITCH_WINDOW = timedelta(minutes=5)


def find_impossible_travel(
    purchases_df: DataFrame, sources: Sources, within: timedelta = TRAVEL_WINDOW
) -> DataFrame:
    """Return purchases made shortly after the customer's previous one, but in a different town.

    Purchases with no known town are ignored.
    """
    town = lower(trim("merchant_location")).alias("town")
    towns_df = (
        sources.merchants.select("merchant_id", town)
        .filter(col("town") != "")
        .distinct()
    )
    with_town_df = lookup_join(
        purchases_df, towns_df, "merchant_id", hot=find_hot_keys(sources)
    ).select("transaction_id", "customer_id", "transaction_ts", "town")
    lagged_df = OrderedGroups(with_town_df, ["customer_id"], PURCHASE_ORDER).scan(
        previous_transaction_id=lag_value("transaction_id"),
        previous_town=lag_value("town"),
        previous_ts=lag_value("transaction_ts"),
    )
    return (
        lagged_df.filter(col("town") != col("previous_town"))
        .filter(col("transaction_ts") <= col("previous_ts") + interval_literal(within))
        .withColumn("gap_minutes", minutes_between("previous_ts", "transaction_ts"))
        .drop("previous_ts")
    )


def find_rapid_merchant_switches(
    purchases_df: DataFrame, within: timedelta = SWITCH_WINDOW
) -> DataFrame:
    """Return purchases made at most ``within`` after one by the same customer at another merchant.

    Purchases are grouped into time buckets of that width. It is enough to check the first two
    merchants visited in the same bucket and the last two in the previous bucket, so each purchase
    is compared with at most four others, regardless of the customer's volume.
    ``purchases_df`` is read several times, so it should be materialized.
    """
    bucket_keys = ["customer_id", "cell"]
    with_merchant_df = purchases_df.filter(all_not_null("merchant_id"))
    bucketed_df = with_merchant_df.withColumn(
        "cell", time_bucket("transaction_ts", within)
    )
    visits_df = bucketed_df.groupBy(
        *bucket_keys, col("merchant_id").alias("other_merchant")
    ).agg(F.min("transaction_ts").alias("first"), F.max("transaction_ts").alias("last"))
    earliest_df = top_n_per_group(visits_df, bucket_keys, ["first"], 2).select(
        *bucket_keys, "other_merchant", "first"
    )
    latest_df = top_n_per_group(visits_df, bucket_keys, [desc("last")], 2).select(
        "customer_id", col("cell") + 1, "other_merchant", "last"
    )
    candidates_df = earliest_df.union(latest_df).withColumnRenamed("first", "other_ts")
    purchase_ts = col("transaction_ts")
    is_switch = (col("other_merchant") != col("merchant_id")) & col("other_ts").between(
        purchase_ts - interval_literal(within), purchase_ts
    )
    return lookup_join(
        bucketed_df, candidates_df, bucket_keys, "semi", is_switch, HotKeys(bucketed_df)
    ).drop("cell")


@job
def impossible_travel_alerts(
    spark: SparkSession, data: Data, within: timedelta = TRAVEL_WINDOW
) -> DataFrame:
    """Flag likely cloned cards: one customer buying in two towns within ten minutes by default."""
    sources = Sources.open(spark, data)
    return find_impossible_travel(purchases(sources), sources, within)


@job
def card_velocity_summary(
    spark: SparkSession, data: Data, rapid_minutes: float = 10
) -> DataFrame:
    """Summarize purchase velocity, distinct merchants and fraud count for each card token."""
    sources = Sources.open(spark, data)
    card_keys = ["customer_id", "tarjeta_simulada_hash"]
    purchases_df = purchases(sources, sources.scores, fraud_flags(sources)).select(
        "customer_id",
        card_token().alias("tarjeta_simulada_hash"),
        *PURCHASE_ORDER,
        "merchant_id",
        "fraud_indicator",
    )
    lagged_df = OrderedGroups(purchases_df, card_keys, PURCHASE_ORDER).scan(
        before=lag_value("transaction_ts")
    )
    gap = minutes_between("before", "transaction_ts").alias("gap")
    gaps_df = materialize(
        lagged_df.select(*card_keys, "merchant_id", "fraud_indicator", gap)
    )

    median_bounds_df = order_statistics(
        gaps_df,
        card_keys,
        "gap",
        lower=lambda n: ceil(n / 2),
        upper=lambda n: floor(n / 2) + 1,
    )
    totals_df = gaps_df.groupBy(*card_keys).agg(
        count("*").alias("purchases"),
        count_distinct("merchant_id").alias("merchants"),
        count_if(is_fraud()).alias("frauds"),
        F.min("gap").alias("min_gap_minutes"),
        count_if(col("gap") <= rapid_minutes).alias("rapid_reuses"),
    )
    return totals_df.join(median_bounds_df, card_keys, "left").select(
        *card_keys,
        "purchases",
        "merchants",
        "frauds",
        "min_gap_minutes",
        ((col("lower") + col("upper")) / 2).alias("median_gap_minutes"),
        "rapid_reuses",
    )


@job
def common_point_of_purchase(
    spark: SparkSession,
    data: Data,
    lookback: timedelta = timedelta(days=30),
    min_victims: int = 3,
) -> DataFrame:
    """Find the merchants that several victims visited shortly before their first fraud.

    Visits are aggregated into time buckets of width ``lookback``. A lookback window covers the end
    of one bucket and the start of the next, so only each bucket's first and last visit are needed.
    """
    sources = Sources.open(spark, data)
    purchase_ts = col("transaction_ts")
    first_fraud_ts = col("struck")
    visits_df = materialize(
        purchases(sources, fraud_flags(sources))
        .groupBy(
            "customer_id",
            "merchant_id",
            time_bucket(purchase_ts, lookback).alias("cell"),
        )
        .agg(
            F.min(purchase_ts).alias("first"),
            F.max(purchase_ts).alias("last"),
            F.min(when(is_fraud(), purchase_ts)).alias("first_fraud"),
        )
    )
    first_frauds_df = (
        visits_df.filter(all_not_null("first_fraud"))
        .groupBy("customer_id")
        .agg(F.min("first_fraud").alias("struck"))
    )

    def is_in_lookback(ts_col: str) -> Column:
        return (col(ts_col) >= first_fraud_ts - interval_literal(lookback)) & (
            col(ts_col) < first_fraud_ts
        )

    hot_keys = HotKeys(visits_df, spread_by="merchant_id")
    return (
        lookup_join(
            visits_df.filter(all_not_null("merchant_id")),
            first_frauds_df,
            "customer_id",
            "left",
            hot=hot_keys,
        )
        .groupBy("merchant_id", "customer_id")
        .agg(
            bool_or(is_in_lookback("first") | is_in_lookback("last")).alias(
                "is_later_victim"
            )
        )
        .groupBy("merchant_id")
        .agg(
            count("*").alias("customers"),
            count_if("is_later_victim").alias("later_victims"),
        )
        .filter(col("later_victims") >= min_victims)
        .withColumn("victim_share", col("later_victims") / col("customers"))
    )
