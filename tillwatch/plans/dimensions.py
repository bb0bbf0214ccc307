"""Build the customer and merchant dimensions with warehouse column names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from tillwatch.functions.numbers import to_money
from tillwatch.operators.columns import fill_null_flags, rename_aliases, union_batches
from tillwatch.operators.fragments import join_fragments, expand_repeats
from tillwatch.operators.joins import HotKeys, lookup_join
from tillwatch.sources.layouts import WAREHOUSE_NAMES
from tillwatch.sources.tables import Sources

CUSTOMER_COLUMNS = (
    "customer_id",
    "nombre",
    "edad",
    "direccion",
    "saldo_cuenta",
    "ultimo_login",
    "es_sospechoso",
)


def account_snapshot() -> Column:
    """Return an activity row as a struct that sorts by login time, then balance, nulls first."""
    return struct(
        col("last_login").alias("ultimo_login"),
        to_money("account_balance").alias("saldo_cuenta"),
    )


def get_balance_snapshots(activity: DataFrame) -> DataFrame:
    """Return the maximum valid balance (``saldo_cuenta``) per customer and ``last_login``."""
    return (
        activity.select(
            "customer_id", "last_login", to_money("account_balance").alias("balance")
        )
        .dropna()
        .groupBy("customer_id", "last_login")
        .agg(F.max("balance").alias("saldo_cuenta"))
    )


def get_suspicious_customers(sources: Sources) -> DataFrame:
    """Return the distinct IDs of customers flagged by any audit."""
    return (
        sources.suspicious.filter(col("suspicious_flag") == 1)
        .select("customer_id")
        .distinct()
    )


def with_suspicious_flag(
    df: DataFrame, sources: Sources, hot: HotKeys | None = None
) -> DataFrame:
    """Add a non-null ``is_suspicious`` column by joining on ``customer_id``."""
    flagged = get_suspicious_customers(sources).withColumn("is_suspicious", lit(True))
    return lookup_join(df, flagged, "customer_id", "left", hot=hot).fillna(
        {"is_suspicious": False}
    )


def get_current_customers(sources: Sources) -> DataFrame:
    """Return one row per customer, with the latest snapshot and the highest audit flag.

    ``repeats`` is the number of rows that ``join_customer_profile`` returns for the customer.
    """
    snapshots = sources.activity.select(
        "customer_id", account_snapshot().alias("snapshot")
    )
    merged = join_fragments(
        sources.customers, snapshots, sources.suspicious, key="customer_id"
    )
    renamed = rename_aliases(merged.select("*", "snapshot.*"), WAREHOUSE_NAMES)
    return fill_null_flags(renamed, "es_sospechoso").select(
        *CUSTOMER_COLUMNS, "repeats"
    )


def join_customer_profile(sources: Sources) -> DataFrame:
    """Left-join customers to their snapshots and audit flags, keeping every combination."""
    profiles = join_fragments(sources.customers, key="customer_id").join(
        _count_distinct_rows(sources.suspicious, "_flag_rows"), "customer_id", "left"
    )
    # Snapshots per customer are unbounded, so this potentially skewed side drives the join.
    snapshots = _count_distinct_rows(sources.activity, "_snapshot_rows")
    hot_keys = HotKeys(
        sources.activity, spread_by=struct("last_login", "account_balance")
    )
    active = lookup_join(snapshots, profiles, "customer_id", hot=hot_keys)
    active_ids = sources.activity.select("customer_id").distinct()
    inactive = profiles.join(active_ids, "customer_id", "anti")
    joined = union_batches(active, inactive).fillna(1, ["_snapshot_rows", "_flag_rows"])
    joined = joined.withColumns(
        {
            "account_balance": to_money("account_balance"),
            "repeats": col("repeats") * col("_snapshot_rows") * col("_flag_rows"),
        }
    )
    renamed = fill_null_flags(rename_aliases(joined, WAREHOUSE_NAMES), "es_sospechoso")
    return expand_repeats(renamed.select(*CUSTOMER_COLUMNS, "repeats"))


def _count_distinct_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Return each distinct row with its number of occurrences in ``count_col``."""
    return df.groupBy(*df.columns).agg(count("*").alias(count_col))


def deduplicate_merchants(sources: Sources) -> DataFrame:
    """Return one row per merchant, keeping the source column names."""
    return sources.merchants.dropDuplicates(["merchant_id"])


def get_current_merchants(sources: Sources) -> DataFrame:
    """Return one row per merchant, with the source row count as ``repeats``."""
    return rename_aliases(
        join_fragments(sources.merchants, key="merchant_id"), WAREHOUSE_NAMES
    )
