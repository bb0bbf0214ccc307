"""Validate the source tables against warehouse constraints before loading."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, isnull, lit, struct, when

from tillwatch.functions.numbers import MONEY, SCORE, total
from tillwatch.jobs import job
from tillwatch.operators.columns import (
    union_batches,
    union_labelled,
    replace_nans_with_null,
)
from tillwatch.operators.constraints import (
    find_orphan_keys,
    find_limit_violations,
    find_duplicate_keys,
)
from tillwatch.operators.fragments import join_fragments
from tillwatch.scratch import materialize
from tillwatch.session import small_tasks
from tillwatch.sources import layouts
from tillwatch.sources.tables import Data, Sources
from tillwatch.warehouse import schema

# Maps each parent table to the child tables that reference its key.
FOREIGN_KEYS = {
    layouts.CUSTOMERS: (layouts.RECORDS, layouts.ACTIVITY, layouts.SUSPICIOUS),
    layouts.MERCHANTS: (layouts.METADATA,),
    layouts.RECORDS: layouts.FRAGMENTS[1:],
}

# The fact table's input columns mapped to their source tables, followed by the required subset.
FACT_INPUTS = {
    "customer_id": layouts.RECORDS,
    "merchant_id": layouts.METADATA,
    "transaction_ts": layouts.METADATA,
    "transaction_amount": layouts.AMOUNTS,
    "anomaly_score": layouts.SCORES,
    "fraud_indicator": layouts.FLAGS,
    "category": layouts.CATEGORIES,
}
REQUIRED_INPUTS = ("customer_id", "merchant_id", "transaction_ts", "transaction_amount")

COLUMN_LIMITS = {
    layouts.AMOUNTS: {"transaction_amount": MONEY},
    layouts.SCORES: {"anomaly_score": SCORE},
    layouts.CATEGORIES: {"category": schema.FACTS.text_limits["categoria"]},
    layouts.CUSTOMERS: {"customer_name": schema.CUSTOMERS.text_limits["nombre"]},
    layouts.ACTIVITY: {"account_balance": MONEY},
    layouts.MERCHANTS: {
        "merchant_name": schema.MERCHANTS.text_limits["nombre_comercio"],
        "merchant_location": schema.MERCHANTS.text_limits["ubicacion"],
    },
}


@job
def check_unique(spark: SparkSession, data: Data) -> DataFrame:
    """Find duplicate keys in the ten sources, distinguishing exact duplicates from conflicts."""
    sources = Sources.open(spark, data)
    duplicates = {
        layout.name: find_duplicate_keys(sources[layout], layout.key)
        for layout in layouts.WAREHOUSE_SOURCES
    }
    with small_tasks(spark, *duplicates.values()):
        return materialize(union_labelled(duplicates, "source_name"))


@job
def check_not_null(spark: SparkSession, data: Data) -> DataFrame:
    """Count staged rows missing each fact column, split into unmatched fragments and nulls."""
    sources = Sources.open(spark, data)
    tagged = (
        sources[layout].withColumn(layout.name, lit(True))
        for layout in layouts.FRAGMENTS
    )
    repeats = col("repeats")
    counts = [
        struct(
            lit(column).alias("column_name"),
            lit(column in REQUIRED_INPUTS).alias("is_required"),
            total(repeats).alias("staged_rows"),
            total(when(isnull(layout.name), repeats)).alias("absent_rows"),
            total(when(col(layout.name) & isnull(column), repeats)).alias("null_rows"),
        )
        for column, layout in FACT_INPUTS.items()
    ]
    staged = replace_nans_with_null(join_fragments(*tagged))
    return staged.agg(array(*counts).alias("counts")).select(inline("counts"))


@job
def check_foreign_keys(spark: SparkSession, data: Data) -> DataFrame:
    """List orphaned customer, merchant and transaction foreign keys with their row counts."""
    sources = Sources.open(spark, data)
    return union_batches(
        *(
            find_orphan_keys(
                {c.name: sources[c] for c in children}, sources[parent], parent.key
            )
            for parent, children in FOREIGN_KEYS.items()
        )
    )


@job
def check_column_bounds(spark: SparkSession, data: Data) -> DataFrame:
    """Find values that exceed the string length or numeric range of their warehouse columns."""
    sources = Sources.open(spark, data)
    violations = {
        layout.name: find_limit_violations(sources[layout], layout.key, limits)
        for layout, limits in COLUMN_LIMITS.items()
    }
    return union_labelled(violations, "source_name")
