"""Amount-based detectors for suspicious charges and refunds."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    lit,
    struct,
    when,
    zeroifnull,
)

from tillwatch.functions.fraud import SMALL_AMOUNT_THRESHOLD
from tillwatch.functions.nulls import all_not_null
from tillwatch.functions.numbers import MONEY, MONEY_TOTAL
from tillwatch.functions.times import interval_literal, seconds_between, time_bucket
from tillwatch.jobs import job
from tillwatch.operators.columns import union_batches
from tillwatch.operators.joins import HotKeys, lookup_join
from tillwatch.operators.ordered import (
    OrderedGroups,
    lag_value,
    running_max,
    running_sum,
)
from tillwatch.operators.ranking import order_statistics
from tillwatch.plans.dimensions import get_balance_snapshots
from tillwatch.plans.transactions import PURCHASE_ORDER, purchases, transactions
from tillwatch.scratch import materialize
from tillwatch.sources.tables import Data, Sources

# Card testing: at least MIN_PROBES small test charges (probes) within PROBE_WINDOW before a
# charge of CASH_OUT_AMOUNT or more.
MIN_PROBES = 2
PROBE_WINDOW = timedelta(minutes=60)
CASH_OUT_AMOUNT = 50

DOUBLE_CHARGE_WINDOW = timedelta(seconds=120)

# An outlier exceeds the customer's upper quartile by more than this many interquartile ranges.
# Only customers with at least MIN_HISTORY purchases are checked.
OUTLIER_IQR_MULTIPLIER = 3
MIN_HISTORY = 8

_PURCHASE_COLUMNS = ("transaction_id", "customer_id", "transaction_ts", "monto")


def _count_probes(
    charges_df: DataFrame, probes_df: DataFrame, within: timedelta
) -> DataFrame:
    """Return charges preceded by the customer's probes, with the probe count and first probe time.

    A running probe count is read at both bounds of each charge's window. The first probe in the
    window is the one whose count of earlier probes equals the running count at the window start.
    """
    probe_counts_df = probes_df.groupBy(
        "customer_id", col("transaction_ts").alias("moment")
    ).agg(count("*").alias("probes_now"))
    charge_ts = col("transaction_ts")
    window_bounds_df = charges_df.withColumn(
        "moment", explode(array(charge_ts - interval_literal(within), charge_ts))
    ).withColumn("probes_now", lit(0))
    # Window bound rows have a probe count of 0, so they sort before probes with the same timestamp.
    timeline = OrderedGroups(
        union_batches(window_bounds_df, probe_counts_df),
        by=["customer_id"],
        order=["moment", "probes_now", "transaction_id"],
    )
    running_counts_df = materialize(timeline.scan(so_far=running_sum("probes_now")))
    windows_df = (
        running_counts_df.filter(col("probes_now") == 0)
        .groupBy(*charges_df.columns)
        .agg(
            F.min("so_far").alias("before"),
            (F.max("so_far") - F.min("so_far")).alias("probes"),
        )
        .filter(col("probes") > 0)
    )
    probe_offsets_df = running_counts_df.filter(col("probes_now") > 0).select(
        "customer_id",
        (col("so_far") - col("probes_now")).alias("before"),
        col("moment").alias("first_probe_ts"),
    )
    hot_keys = HotKeys(running_counts_df.withColumnRenamed("so_far", "before"))
    return lookup_join(
        windows_df, probe_offsets_df, ["customer_id", "before"], hot=hot_keys
    ).drop("before")


def find_charges_after_probes(
    purchases_df: DataFrame, within: timedelta = PROBE_WINDOW
) -> DataFrame:
    """Return large purchases made shortly after several small charges by the same customer."""
    amount = col("monto")
    is_probe = (amount > 0) & (amount < SMALL_AMOUNT_THRESHOLD)
    is_large = amount >= CASH_OUT_AMOUNT
    filtered_df = materialize(
        purchases_df.filter(is_probe | is_large).select(*_PURCHASE_COLUMNS)
    )
    probes_df = filtered_df.filter(is_probe)

    # Probes are rare, so avoid sorting charges with no probe in the same or previous time bucket.
    bucket = time_bucket("transaction_ts", within)
    probe_buckets_df = probes_df.select(
        "customer_id", explode(array(bucket, bucket + 1)).alias("cell")
    )
    charges_df = filtered_df.filter(is_large).withColumn("cell", bucket)
    candidates_df = lookup_join(
        charges_df,
        probe_buckets_df.distinct(),
        ["customer_id", "cell"],
        "semi",
        hot=HotKeys(charges_df),
    ).drop("cell")
    return _count_probes(candidates_df, probes_df, within).filter(
        col("probes") >= MIN_PROBES
    )


def find_duplicate_charges(
    purchases_df: DataFrame, within: timedelta = DOUBLE_CHARGE_WINDOW
) -> DataFrame:
    """Return purchases that closely follow one with the same customer, merchant and amount."""
    charge_keys = ["customer_id", "merchant_id", "monto"]
    charges_df = purchases_df.filter(all_not_null("merchant_id") & (col("monto") > 0))
    lagged_df = OrderedGroups(
        charges_df.select(*charge_keys, *PURCHASE_ORDER), charge_keys, PURCHASE_ORDER
    ).scan(
        previous_transaction_id=lag_value("transaction_id"),
        previous_ts=lag_value("transaction_ts"),
    )
    return lagged_df.filter(
        col("transaction_ts") <= col("previous_ts") + interval_literal(within)
    ).select(
        "transaction_id",
        "previous_transaction_id",
        *charge_keys,
        seconds_between("previous_ts", "transaction_ts").alias("gap_seconds"),
    )


def find_amount_outliers(
    sales_df: DataFrame, spreads: int = OUTLIER_IQR_MULTIPLIER
) -> DataFrame:
    """Return sales above the customer's ``Q3 + spreads * IQR``, along with the exact quartiles."""
    charges_df = sales_df.filter(all_not_null("customer_id") & (col("monto") > 0))
    amounts_df = materialize(
        charges_df.select("transaction_id", "customer_id", "monto")
    )
    quartiles_df = order_statistics(
        amounts_df,
        ["customer_id"],
        "monto",
        lower_quartile=lambda n: when(n >= MIN_HISTORY, ceil(n / 4)),
        upper_quartile=lambda n: ceil(n * 3 / 4),
    )
    q1 = col("lower_quartile")
    q3 = col("upper_quartile")
    is_outlier = col("monto") > q3 + (q3 - q1) * spreads
    return lookup_join(
        amounts_df,
        quartiles_df,
        "customer_id",
        where=is_outlier,
        hot=HotKeys(amounts_df),
    )


def with_balances(purchases_df: DataFrame, activity_df: DataFrame) -> DataFrame:
    """Add the balance as of each purchase and a flag for purchases that exceed it.

    The as-of join unions snapshots with purchases and forward-fills the latest snapshot.
    """
    snapshots_df = get_balance_snapshots(activity_df).select(
        "customer_id",
        col("last_login").alias("transaction_ts"),
        struct("last_login", "saldo_cuenta").alias("snapshot"),
    )
    # Snapshots have a null transaction ID, so they sort before purchases with the same timestamp.
    timeline_df = union_batches(purchases_df.select(*_PURCHASE_COLUMNS), snapshots_df)
    return (
        OrderedGroups(timeline_df, ["customer_id"], PURCHASE_ORDER)
        .scan(snapshot=running_max("snapshot"))
        .filter(all_not_null("transaction_id"))
        .select(*_PURCHASE_COLUMNS, "snapshot.*")
        .withColumn("exceeds_balance", col("monto") > col("saldo_cuenta"))
    )


def find_excess_refunds(purchases_df: DataFrame) -> DataFrame:
    """Return refunds that exceed the customer's unrefunded payments to the merchant.

    The refundable amount, ``paid_before``, is floored at zero, so ``uncovered`` is how far the
    refund takes the running balance of payments and refunds below its previous minimum.
    """
    account_keys = ["customer_id", "merchant_id"]
    ledger_df = purchases_df.filter(all_not_null("merchant_id", "monto")).select(
        *_PURCHASE_COLUMNS, "merchant_id"
    )
    refund, debt = -col("monto"), -col("net")
    negative_balance_df = (
        OrderedGroups(ledger_df, account_keys, PURCHASE_ORDER)
        .scan(net=running_sum("monto"))
        .filter((refund > 0) & (debt > 0))
    )
    uncovered = debt - zeroifnull("earlier_debt")
    return (
        OrderedGroups(negative_balance_df, account_keys, PURCHASE_ORDER)
        .scan(earlier_debt=running_max(debt, including_own=False))
        .filter(uncovered > 0)
        .select(
            "transaction_id",
            *account_keys,
            "transaction_ts",
            refund.alias("refund"),
            (refund - uncovered).cast(MONEY_TOTAL).alias("paid_before"),
            uncovered.cast(MONEY).alias("uncovered"),
        )
    )


@job
def card_testing_alerts(
    spark: SparkSession, data: Data, within: timedelta = PROBE_WINDOW
) -> DataFrame:
    """Flag large purchases that follow several small test charges on the same account."""
    sources = Sources.open(spark, data)
    return find_charges_after_probes(purchases(sources, sources.amounts), within)


@job
def double_charges(
    spark: SparkSession, data: Data, within: timedelta = DOUBLE_CHARGE_WINDOW
) -> DataFrame:
    """Find charges duplicated under a new transaction ID within a short time window."""
    sources = Sources.open(spark, data)
    return find_duplicate_charges(purchases(sources, sources.amounts), within)


@job
def amount_outliers(
    spark: SparkSession, data: Data, spreads: int = OUTLIER_IQR_MULTIPLIER
) -> DataFrame:
    """Flag purchases far above what the same customer usually spends."""
    sources = Sources.open(spark, data)
    return find_amount_outliers(transactions(sources.records, sources.amounts), spreads)


@job
def balance_at_purchase(spark: SparkSession, data: Data) -> DataFrame:
    """Attach the balance as of each purchase and flag purchases that exceed it."""
    sources = Sources.open(spark, data)
    return with_balances(purchases(sources, sources.amounts), sources.activity)


@job
def uncovered_refunds(spark: SparkSession, data: Data) -> DataFrame:
    """Flag refunds that exceed what the customer paid the merchant, a common point-of-sale fraud."""
    sources = Sources.open(spark, data)
    return find_excess_refunds(purchases(sources, sources.amounts))
