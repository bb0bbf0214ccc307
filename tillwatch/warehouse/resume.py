"""Run a full reload in checkpointed steps so that it can resume after an interruption."""

import uuid
from collections.abc import Callable, Iterator
from dataclasses import replace
from functools import partial
from itertools import islice

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if

from tillwatch.functions.fraud import is_fraud
from tillwatch.functions.numbers import money_total
from tillwatch.functions.times import calendar_date
from tillwatch.jobs import job
from tillwatch.plans.staging import StagedStar
from tillwatch.sources.tables import Data, Sources
from tillwatch.warehouse.load import Load, replace_star
from tillwatch.warehouse.schema import FACTS, ISSUES, LOAD_PROGRESS, QUARANTINE, STAR
from tillwatch.warehouse.store import Warehouse

# Staging tables in the warehouse that hold a prepared load until it is fully published.
PENDING_TABLES = {
    t: replace(t, name=f"pending_{t.name}") for t in (*STAR, QUARANTINE, ISSUES)
}

_LAST_STEP = "verification"


class ReferentialIntegrityError(Exception):
    """A stored fact refers to a dimension row that doesn't exist."""


def load_in_steps(
    stage: Callable[[], StagedStar],
    warehouse: Warehouse,
    load_id: str,
    num_fact_chunks: int = 3,
    max_steps: int | None = None,
) -> bool:
    """Run the reload steps not yet completed for this ``load_id``.

    Only the first step calls ``stage`` and reads the sources, so a restart skips that work and
    loads the data prepared by the first attempt. Use ``max_steps`` to stop early, e.g. at the end
    of a maintenance window. Returns whether the load is complete.
    """
    progress = warehouse.read(LOAD_PROGRESS).filter(col("load_id") == load_id)
    completed = {row.step for row in progress.collect()}
    if _LAST_STEP not in completed:
        steps = (
            step
            for step in _iter_load_steps(stage, warehouse, num_fact_chunks)
            if step[0] not in completed
        )
        for name, action in islice(steps, max_steps):
            action()
            warehouse.append_row(LOAD_PROGRESS, load_id=load_id, step=name)
            completed.add(name)
    is_complete = _LAST_STEP in completed
    if is_complete:
        warehouse.truncate(*PENDING_TABLES.values())
    return is_complete


def has_unfinished_load(warehouse: Warehouse) -> bool:
    completed = {row.step for row in warehouse.read(LOAD_PROGRESS).collect()}
    return bool(completed) and _LAST_STEP not in completed


def _iter_load_steps(
    stage: Callable[[], StagedStar], warehouse: Warehouse, num_fact_chunks: int
) -> Iterator[tuple[str, Callable[[], None]]]:
    """Yield ``(name, action)`` pairs. Each step is built lazily, after the previous ones have run."""
    yield "preparation", lambda: _write_pending_tables(stage(), warehouse)
    prepared = {
        table: warehouse.read(pending) for table, pending in PENDING_TABLES.items()
    }
    yield "dimensions", partial(replace_star, warehouse, {**prepared, FACTS: None})
    max_key = warehouse.last_key(PENDING_TABLES[FACTS])
    for chunk in range(num_fact_chunks):
        first = max_key * chunk // num_fact_chunks + 1
        last = max_key * (chunk + 1) // num_fact_chunks
        yield f"facts {first}-{last}", partial(
            _append_missing_facts, warehouse, first, last
        )
    yield _LAST_STEP, partial(_verify_referential_integrity, warehouse)


def _write_pending_tables(staged: StagedStar, warehouse: Warehouse) -> None:
    prepared = Load.prepare(staged).rows
    # This abandons any other unfinished load, because its pending tables are overwritten.
    warehouse.replace_all(
        {
            LOAD_PROGRESS: None,
            **{PENDING_TABLES[t]: prepared[t] for t in PENDING_TABLES},
        }
    )


def _append_missing_facts(warehouse: Warehouse, first: int, last: int) -> None:
    """Append the facts in a key range, skipping any that a failed attempt already wrote."""
    in_range = col("transaccion_key").between(first, last)
    pending, existing = (
        warehouse.read(table).filter(in_range)
        for table in (PENDING_TABLES[FACTS], FACTS)
    )
    warehouse.append(FACTS, pending.join(existing, "transaccion_key", "anti"))


def _verify_referential_integrity(warehouse: Warehouse) -> None:
    orphan = warehouse.dangling_facts().first()
    if orphan:
        raise ReferentialIntegrityError(
            f"no dimension row has {orphan.column_name} {orphan.key_value}"
        )


def compute_daily_control_totals(warehouse: Warehouse) -> DataFrame:
    """Compute control totals per sale date for reconciling two loads of the same sources."""
    return (
        warehouse.joined_star()
        .groupBy(calendar_date("fecha_completa").alias("sale_date"))
        .agg(
            count("*").alias("facts"),
            count_distinct("cliente_key").alias("customers"),
            count_distinct("comercio_key").alias("merchants"),
            money_total("monto").alias("total_amount"),
            count_if(is_fraud("es_fraude")).alias("frauds"),
        )
    )


@job
def resume_interrupted_load(
    spark: SparkSession, data: Data, target: str | None = None, stop_after: int = 3
) -> DataFrame:
    """Run a recovery drill: interrupt a load, resume it, and return the daily control totals.

    After three steps, the dimensions and a third of the facts have been written.
    """
    stage = partial(StagedStar.of, Sources.open(spark, data))
    warehouse = Warehouse(spark, target)
    load_id = uuid.uuid4().hex
    load_in_steps(stage, warehouse, load_id, max_steps=stop_after)
    load_in_steps(stage, Warehouse(spark, warehouse.location), load_id)
    return compute_daily_control_totals(warehouse)
