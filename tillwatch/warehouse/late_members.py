"""Handle late-arriving dimensions: load sales first, then backfill customers and merchants."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tillwatch.functions.nulls import all_not_null
from tillwatch.functions.numbers import MONEY, fits_decimal
from tillwatch.functions.times import from_epoch_micros
from tillwatch.jobs import job
from tillwatch.operators.columns import union_batches, union_labelled
from tillwatch.operators.joins import HotKeys, lookup_join
from tillwatch.parallel import map_concurrently
from tillwatch.plans.staging import StagedStar
from tillwatch.scratch import materialize
from tillwatch.sources import layouts
from tillwatch.sources.batch_tables import split_into_batches
from tillwatch.sources.layouts import Layout
from tillwatch.sources.tables import Data, Sources
from tillwatch.warehouse.incremental import build_new_dimension_rows
from tillwatch.warehouse.load import Load, dimension_members
from tillwatch.warehouse.schema import CUSTOMERS, FACTS, MERCHANTS, PLACEHOLDERS, Table
from tillwatch.warehouse.store import Warehouse


def load_with_placeholders(staged: StagedStar, warehouse: Warehouse) -> None:
    """Reload the star schema with placeholder dimension rows for unknown IDs in otherwise valid sales.

    The ``placeholders`` table tracks these empty rows, and thus which master data is still missing.
    """
    staged, members = staged.stored(), dimension_members(staged.sources)
    is_valid = all_not_null(
        "customer_id", "merchant_id", "fecha_completa"
    ) & fits_decimal("monto", MONEY)

    def find_unknown_ids(table: Table) -> DataFrame:
        referenced_ids = (
            staged.transactions.filter(is_valid).select(table.natural_key).distinct()
        )
        return materialize(
            referenced_ids.join(members[table], table.natural_key, "anti")
        )

    unknown_ids = dict(
        zip(members, map_concurrently(warehouse.spark, find_unknown_ids, members))
    )
    load = Load.prepare(
        staged, {t: union_batches(members[t], unknown_ids[t]) for t in members}
    )
    placeholders = union_labelled(
        {t.name: ids.toDF("natural_key") for t, ids in unknown_ids.items()}, "tabla"
    )
    Load(load.screened, {**load.rows, PLACEHOLDERS: placeholders}).write(warehouse)


def get_placeholder_ids(warehouse: Warehouse, dimension: Table) -> DataFrame:
    """Return the natural keys of the dimension rows whose master data has not arrived yet."""
    placeholders = warehouse.read(PLACEHOLDERS).filter(col("tabla") == dimension.name)
    return placeholders.select(col("natural_key").alias(dimension.natural_key))


def merge_master_data(warehouse: Warehouse, sources: Sources) -> None:
    """Backfill placeholder customers and merchants from ``sources``, and insert new ones.

    Existing keys and facts are unchanged. The merge is idempotent, even when retried after a failure.
    """
    members = dimension_members(sources)

    def merge_dimension(table: Table) -> DataFrame:
        natural_key = table.natural_key
        pending_ids = get_placeholder_ids(warehouse, table)
        incoming = materialize(
            members[table].withColumn(natural_key, col(natural_key).cast("string"))
        )
        updates = incoming.join(pending_ids, natural_key, "semi").join(
            warehouse.key_map(table), natural_key
        )
        warehouse.patch(
            table,
            updates.unionByName(build_new_dimension_rows(warehouse, table, incoming)),
        )
        unresolved_ids = pending_ids.join(incoming, natural_key, "anti").toDF(
            "natural_key"
        )
        return unresolved_ids.withColumn("tabla", lit(table.name))

    remaining_placeholders = map_concurrently(warehouse.spark, merge_dimension, members)
    warehouse.replace(PLACEHOLDERS, union_batches(*remaining_placeholders))


def get_facts_with_placeholder_flags(warehouse: Warehouse) -> DataFrame:
    """Join each fact to its customer and merchant, flagging those that are still placeholders."""
    facts = warehouse.read(FACTS)
    hot_keys = HotKeys(facts, spread_by=FACTS.surrogate_key)
    for table, flag in (
        (CUSTOMERS, "customer_pending"),
        (MERCHANTS, "merchant_pending"),
    ):
        placeholders = get_placeholder_ids(warehouse, table).withColumn(flag, lit(True))
        dim_df = (
            warehouse.read(table)
            .join(placeholders, table.natural_key, "left")
            .fillna({flag: False})
        )
        facts = lookup_join(facts, dim_df, table.surrogate_key, hot=hot_keys)
    return facts.withColumn("fecha_completa", from_epoch_micros("tiempo_key"))


def _get_master_data_batch(
    sources: Sources, batch_no: int, num_batches: int
) -> Sources:
    def open_table(layout: Layout) -> DataFrame:
        is_master = layout in (layouts.CUSTOMERS, layouts.MERCHANTS)
        return (
            split_into_batches(sources[layout], num_batches)[batch_no]
            if is_master
            else sources[layout]
        )

    return Sources(sources.spark, open_table)


@job
def load_late_dimensions(
    spark: SparkSession, data: Data, target: str | None = None, batches: int = 2
) -> DataFrame:
    """Load sales with the first master data batch, then backfill placeholders from later batches."""
    warehouse = Warehouse(spark, target)
    sources = Sources.open(spark, data)
    load_with_placeholders(
        StagedStar.of(_get_master_data_batch(sources, 0, batches)), warehouse
    )
    for batch_no in range(1, batches):
        merge_master_data(warehouse, _get_master_data_batch(sources, batch_no, batches))
    return get_facts_with_placeholder_flags(warehouse).select(
        *("cliente_key", "comercio_key", "transaction_id"),
        *("customer_id", "nombre", "customer_pending"),
        *("merchant_id", "nombre_comercio", "merchant_pending"),
        *("fecha_completa", "monto", "es_fraude"),
    )
