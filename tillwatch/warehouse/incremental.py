"""Incrementally load new sales without rewriting the warehouse or changing existing keys."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, explode, sequence, shiftright

from tillwatch.functions.times import timestamp_literal
from tillwatch.jobs import job
from tillwatch.operators.columns import union_batches
from tillwatch.operators.joins import lookup_join, filter_new_rows
from tillwatch.operators.ordered import OrderedGroups, lead_value
from tillwatch.parallel import map_concurrently
from tillwatch.plans.staging import StagedStar
from tillwatch.scratch import materialize
from tillwatch.sources.tables import Data, Sources
from tillwatch.warehouse.keys import (
    assign_dimension_keys,
    assign_fact_keys,
    with_time_key,
)
from tillwatch.warehouse.load import (
    dimension_members,
    find_issues,
    rejected_facts,
    screen,
)
from tillwatch.warehouse.resume import has_unfinished_load
from tillwatch.warehouse.schema import (
    CUSTOMERS,
    FACTS,
    INCREMENTS,
    ISSUES,
    MERCHANTS,
    QUARANTINE,
    TIMES,
    Table,
)
from tillwatch.warehouse.store import Warehouse

_KEY_BLOCK_BITS = 18


def build_new_dimension_rows(
    warehouse: Warehouse, dimension: Table, df: DataFrame
) -> DataFrame:
    """Return rows with new natural keys, assigning surrogate keys after the dimension's last."""
    natural_key = dimension.natural_key
    incoming = df.withColumn(natural_key, col(natural_key).cast("string"))
    new_rows = incoming.join(warehouse.key_map(dimension), natural_key, "anti")
    return assign_dimension_keys(
        new_rows, dimension, after=warehouse.last_key(dimension)
    )


def append_new_rows(
    warehouse: Warehouse, table: Table, df: DataFrame, *keys: str
) -> None:
    """Append rows idempotently, skipping those whose keys already exist in the table."""
    warehouse.append(
        table, filter_new_rows(table.conform(df), warehouse.read(table), keys)
    )


def _append_dimension_rows(warehouse: Warehouse, sources: Sources) -> None:
    members = dimension_members(sources)
    new_member_dfs = map_concurrently(
        warehouse.spark,
        lambda table: materialize(
            build_new_dimension_rows(warehouse, table, members[table])
        ),
        members,
    )
    new_members = dict(zip(members, new_member_dfs))
    _report_issues(warehouse, new_members)
    map_concurrently(
        warehouse.spark,
        lambda table: warehouse.append(table, new_members[table]),
        new_members,
    )


def _report_issues(
    warehouse: Warehouse, rows_by_table: Mapping[Table, DataFrame]
) -> None:
    issues = union_batches(
        *(find_issues(table, rows_by_table[table]) for table in rows_by_table)
    )
    append_new_rows(
        warehouse, ISSUES, issues, "key_value", "tabla", "issue", "column_name"
    )


def _filter_new_transactions(
    warehouse: Warehouse, transactions: DataFrame
) -> DataFrame:
    join_key = col("transaction_id").cast("string").alias("stored_id")
    incoming = materialize(transactions, compact=True).select("*", join_key)
    return filter_new_rows(
        incoming, warehouse.read(FACTS).select(join_key), ["stored_id"]
    ).drop("stored_id")


def append_increment(warehouse: Warehouse, staged: StagedStar, load_no: int) -> None:
    """Append staged transactions idempotently, skipping ids that are already loaded.

    Dimension rows are written before their facts to preserve referential integrity throughout.
    """
    if staged.augmentation.copies > 1:
        raise ValueError(
            "increments cannot be multiplied: their copies' ids could collide"
        )
    if has_unfinished_load(warehouse):
        raise ValueError(
            "finish the interrupted load first: it has reserved the next keys"
        )
    _append_dimension_rows(warehouse, staged.sources)
    validated = screen(
        staged.with_transactions(
            _filter_new_transactions(warehouse, staged.transactions)
        ),
        warehouse.key_map(CUSTOMERS),
        warehouse.key_map(MERCHANTS),
    )
    append_new_rows(
        warehouse, QUARANTINE, rejected_facts(validated), "transaction_id", "reason"
    )
    accepted = validated.transactions.filter(col("reason").isNull())
    if accepted.isEmpty():
        return

    _report_issues(warehouse, {FACTS: accepted})
    append_new_rows(warehouse, TIMES, with_time_key(validated.times()), "tiempo_key")
    last_key = warehouse.last_key(FACTS)
    warehouse.append_row(INCREMENTS, load_no=load_no, after_key=last_key)
    warehouse.append(FACTS, assign_fact_keys(validated, after=last_key))


def with_load_number(warehouse: Warehouse, facts: DataFrame) -> DataFrame:
    """Add ``load_no``: the increment that loaded each fact, or null for facts from the full load.

    Each increment covers a key range. Bucketing the ranges turns the range join into an equi-join.
    """
    load_log = OrderedGroups(
        warehouse.read(INCREMENTS), [], ["after_key", "load_no"], stored=True
    )
    fact_key, after_key, through_key = map(
        col, ("transaccion_key", "after_key", "through_key")
    )
    bucket, first_bucket, last_bucket = (
        shiftright(key, _KEY_BLOCK_BITS) for key in (fact_key, after_key, through_key)
    )
    load_buckets = (
        load_log.scan(through_key=lead_value("after_key"))
        .fillna({"through_key": warehouse.last_key(FACTS)})
        .withColumn("block", explode(sequence(first_bucket, last_bucket)))
    )
    in_range = fact_key.between(after_key + 1, through_key)
    # The lookup is small (one row per increment and per 262,144 keys), but without a broadcast
    # hint Spark would shuffle the facts before learning its size.
    load_buckets = broadcast(load_buckets)
    joined = lookup_join(
        facts.withColumn("block", bucket), load_buckets, "block", "left", where=in_range
    )
    return joined.drop("block", "after_key", "through_key")


@job
def append_new_transactions(
    spark: SparkSession,
    data: Data,
    target: str | None = None,
    first_load_ends: date = date(2024, 3, 1),
    second_load_starts: date = date(2024, 2, 15),
) -> DataFrame:
    """Load the sales as two overlapping increments, replay the second, and return the facts."""
    warehouse = Warehouse(spark, target)
    staged = StagedStar.of(Sources.open(spark, data))
    sales = materialize(staged.transactions, compact=True)
    first_load = sales.filter(
        col("fecha_completa") < timestamp_literal(first_load_ends)
    )
    second_load = sales.filter(
        col("fecha_completa") >= timestamp_literal(second_load_starts)
    )
    for load_no, increment in ((1, first_load), (2, second_load), (2, second_load)):
        append_increment(warehouse, staged.with_transactions(increment), load_no)
    return with_load_number(warehouse, warehouse.joined_star()).select(
        "transaction_id",
        "customer_id",
        "merchant_id",
        "fecha_completa",
        "monto",
        "es_fraude",
        "load_no",
    )
