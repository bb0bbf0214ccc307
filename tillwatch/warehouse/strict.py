"""An all-or-nothing load for warehouses that don't allow invalid rows to be repaired or quarantined."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, lit, when

from tillwatch.functions.nulls import all_not_null
from tillwatch.functions.numbers import MONEY, SCORE, overflows_decimal, total
from tillwatch.jobs import job
from tillwatch.operators.columns import union_batches
from tillwatch.operators.constraints import exceeds_limit
from tillwatch.operators.fragments import join_fragments
from tillwatch.plans.dimensions import get_current_merchants
from tillwatch.plans.screening import match_to_sources
from tillwatch.plans.staging import StagedStar
from tillwatch.plans.transactions import find_hot_keys
from tillwatch.scratch import materialize
from tillwatch.sources.tables import Data, Sources
from tillwatch.warehouse.load import Load
from tillwatch.warehouse.schema import CUSTOMERS, FACTS, MERCHANTS, Table
from tillwatch.warehouse.store import Warehouse


def _exceeds_text_limits(table: Table) -> Column:
    return greatest(
        lit(False),
        *(exceeds_limit(name, limit) for name, limit in table.text_limits.items())
    )


def _count_violations(df: DataFrame, weight: Column, **rules: Column) -> DataFrame:
    counts = (
        total(when(is_violated, weight)).alias(name)
        for name, is_violated in rules.items()
    )
    return df.agg(*counts).unpivot([], list(rules), "rule_name", "violations")


def count_constraint_violations(staged: StagedStar) -> DataFrame:
    """Count violations of each constraint, per ID for dimensions and per row for the fact table."""
    sources = staged.sources
    balances = sources.activity.select(
        "customer_id",
        overflows_decimal("account_balance", MONEY).alias("balance_overflows"),
    )
    customer_violations = _count_violations(
        join_fragments(
            sources.customers, balances, sources.suspicious, key="customer_id"
        ),
        lit(1),
        customer_unique=col("repeats") > 1,
        customer_bounds=exceeds_limit("customer_name", CUSTOMERS.text_limits["nombre"])
        | col("balance_overflows"),
    )
    merchant_violations = _count_violations(
        get_current_merchants(sources),
        lit(1),
        merchant_unique=col("repeats") > 1,
        merchant_bounds=_exceeds_text_limits(MERCHANTS),
    )
    is_matched = all_not_null("cliente_key", "comercio_key")
    keyed_transactions = match_to_sources(
        staged.transactions,
        sources.customers,
        sources.merchants,
        find_hot_keys(sources),
    )
    fact_violations = _count_violations(
        staged.multiply(keyed_transactions),
        col("repeats"),
        time_required=col("fecha_completa").isNull(),
        amount_required=is_matched & col("monto").isNull(),
        number_bounds=is_matched
        & (
            overflows_decimal("monto", MONEY)
            | overflows_decimal("anomaly_score", SCORE)
        ),
        category_bounds=is_matched & _exceeds_text_limits(FACTS),
    )
    return union_batches(customer_violations, merchant_violations, fact_violations)


def load_if_valid(staged: StagedStar, warehouse: Warehouse) -> DataFrame:
    """Reload the warehouse only if all constraints pass. Return violation counts and a ``loaded`` flag."""
    report = materialize(count_constraint_violations(staged))
    is_valid = report.filter(col("violations") > 0).isEmpty()
    if is_valid:
        Load.prepare(staged).write(warehouse)
    return report.withColumn("loaded", lit(is_valid))


@job
def load_warehouse_strict(
    spark: SparkSession, data: Data, target: str | None = None
) -> DataFrame:
    """Validate and reload the star schema, leaving it unchanged if any constraint is violated."""
    return load_if_valid(
        StagedStar.of(Sources.open(spark, data)), Warehouse(spark, target)
    )
