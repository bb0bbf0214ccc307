"""Maintain current account balances and balance history from out-of-order snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, isnull, struct, when

from tillwatch.functions.numbers import MONEY
from tillwatch.jobs import job
from tillwatch.operators.columns import fill_null_flags
from tillwatch.operators.joins import HotKeys, lookup_join
from tillwatch.operators.ordered import OrderedGroups, lead_value, lag_value, row_number
from tillwatch.plans.dimensions import (
    account_snapshot,
    get_current_customers,
    get_balance_snapshots,
)
from tillwatch.scratch import materialize, scratch_path
from tillwatch.sources import layouts
from tillwatch.sources.batch_tables import BatchTable, split_into_batches
from tillwatch.sources.tables import Data, Sources
from tillwatch.warehouse.incremental import build_new_dimension_rows
from tillwatch.warehouse.keys import assign_dimension_keys
from tillwatch.warehouse.schema import CUSTOMER_MERGES, CUSTOMERS
from tillwatch.warehouse.store import Warehouse


def merge_snapshots(warehouse: Warehouse, activity: DataFrame) -> None:
    """Upsert a batch of account snapshots into the customer dimension.

    The newer of the existing and incoming snapshots is kept, so batches can arrive out of order
    or be replayed. New customers get new surrogate keys; existing keys never change. Only changed
    rows are written, and a failed merge leaves the dimension unchanged.
    """
    incoming = activity.groupBy(
        col("customer_id").cast("string").alias("customer_id")
    ).agg(F.max(account_snapshot()).alias("offered"))
    existing_snapshot = struct("ultimo_login", "saldo_cuenta")
    joined = materialize(
        incoming.join(warehouse.read(CUSTOMERS), "customer_id", "left").withColumns(
            {
                "inserted": isnull("cliente_key"),
                "is_newer": col("offered") > existing_snapshot,
            }
        )
    )
    new_customers = fill_null_flags(joined.filter("inserted"), "es_sospechoso")
    inserts = assign_dimension_keys(
        new_customers, CUSTOMERS, after=warehouse.last_key(CUSTOMERS)
    )
    upserts = inserts.unionByName(joined.filter(col("is_newer") & ~col("inserted")))
    warehouse.append(CUSTOMER_MERGES, joined)
    patch = upserts.drop("ultimo_login", "saldo_cuenta").select("*", "offered.*")
    warehouse.patch(CUSTOMERS, patch)


def get_merge_outcomes(warehouse: Warehouse) -> DataFrame:
    """Return the customer dimension with each row's merge ``outcome``."""
    outcome = when(bool_or("inserted"), "inserted").otherwise("updated")
    merges = (
        warehouse.read(CUSTOMER_MERGES)
        .groupBy("customer_id")
        .agg(outcome.alias("outcome"))
    )
    customers = warehouse.read(CUSTOMERS).join(merges, "customer_id", "left")
    return customers.fillna({"outcome": "untouched"})


def build_balance_versions(balances: DataFrame) -> DataFrame:
    """Build SCD Type 2 versions, one per balance change, from ``get_balance_snapshots`` output."""
    changes = (
        OrderedGroups(balances, ["customer_id"], ["last_login"])
        .scan(balance_before=lag_value("saldo_cuenta"))
        .filter(~col("saldo_cuenta").eqNullSafe(col("balance_before")))
        .select("customer_id", "saldo_cuenta", col("last_login").alias("valid_from"))
    )
    return (
        OrderedGroups(changes, ["customer_id"], ["valid_from"])
        .scan(version_no=row_number(), valid_to=lead_value("valid_from"))
        .withColumn("is_current", col("valid_to").isNull())
    )


class BalanceHistory:
    """SCD Type 2 history of customer balances, stored under ``folder``.

    All snapshots are retained too: a late-arriving one can split a version in two, and the start
    of the second half comes from a snapshot that did not change the balance when it arrived.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._snapshots = BatchTable(
            spark,
            f"{folder}/snapshots",
            f"customer_id bigint, last_login timestamp_ntz, saldo_cuenta {MONEY}",
        )
        self._versions = BatchTable(
            spark,
            f"{folder}/versions",
            f"customer_id bigint, version_no int, saldo_cuenta {MONEY}, "
            "valid_from timestamp_ntz, valid_to timestamp_ntz, is_current boolean",
        )

    def merge(self, activity: DataFrame) -> None:
        """Append a batch of snapshots and rebuild the versions of the affected customers."""
        batch_no = self._snapshots.next_batch_no()
        self._snapshots.write(get_balance_snapshots(activity), batch_no)
        affected_ids = self._snapshots.batch(batch_no).select("customer_id").distinct()
        snapshots = self._snapshots.read()
        hot_keys = HotKeys(snapshots, spread_by="last_login")
        balances = (
            lookup_join(snapshots, affected_ids, "customer_id", "semi", hot=hot_keys)
            .groupBy("customer_id", "last_login")
            .agg(F.max("saldo_cuenta").alias("saldo_cuenta"))
        )
        self._versions.write(build_balance_versions(balances), batch_no)

    def read(self) -> DataFrame:
        """Return each customer's versions from the latest batch that wrote them."""
        all_versions = self._versions.history()
        latest_batches = all_versions.groupBy("customer_id").agg(
            F.max("batch_no").alias("batch_no")
        )
        hot_keys = HotKeys(all_versions, spread_by="version_no")
        current = lookup_join(
            all_versions,
            latest_batches,
            ["customer_id", "batch_no"],
            "semi",
            hot=hot_keys,
        )
        return current.drop("batch_no")


@job
def upsert_customer_dim(
    spark: SparkSession, data: Data, target: str | None = None, batches: int = 3
) -> DataFrame:
    """Load the customers without balances, then upsert their account snapshots in batches."""
    warehouse = Warehouse(spark, target)
    sources = Sources.open(spark, data)
    profiles = get_current_customers(
        sources.without(layouts.ACTIVITY, layouts.SUSPICIOUS)
    )
    warehouse.append(
        CUSTOMERS, build_new_dimension_rows(warehouse, CUSTOMERS, profiles)
    )
    for batch in split_into_batches(sources.activity, batches):
        merge_snapshots(warehouse, batch)
    return get_merge_outcomes(warehouse).select(
        "cliente_key",
        "customer_id",
        "nombre",
        "saldo_cuenta",
        "ultimo_login",
        "outcome",
    )


@job
def account_balance_history(
    spark: SparkSession, data: Data, target: str | None = None, batches: int = 2
) -> DataFrame:
    """Build an SCD Type 2 balance history from snapshots that arrive out of order."""
    history = BalanceHistory(spark, target or scratch_path(spark, "balances"))
    activity = Sources.open(spark, data).activity
    for batch in split_into_batches(activity, batches):
        history.merge(batch)
    return history.read()
