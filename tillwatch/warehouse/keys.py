"""Surrogate key assignment.

Customers, merchants and facts are numbered in natural key order, so their keys are deterministic.
The time key is the timestamp in epoch microseconds: the time dimension is as large as the fact
table, and a computed key avoids both row numbering and a lookup.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwatch.functions.nulls import all_not_null
from tillwatch.functions.numbers import MONEY, double_to_money, fits_decimal, to_score
from tillwatch.functions.times import epoch_micros, format_timestamp
from tillwatch.jobs import job
from tillwatch.operators.columns import union_labelled
from tillwatch.operators.fragments import expand_repeats
from tillwatch.operators.ordered import OrderedGroups, row_number, running_sum
from tillwatch.operators.ranking import add_row_numbers
from tillwatch.plans.staging import StagedStar
from tillwatch.sources.tables import Data, Sources
from tillwatch.warehouse.schema import CUSTOMERS, MERCHANTS, TIMES, Table


def assign_dimension_keys(df: DataFrame, dimension: Table, after: int = 0) -> DataFrame:
    """Cast the natural key (must be unique) to string and assign surrogate keys in its order."""
    natural_key = dimension.natural_key
    with_string_key = df.withColumn(natural_key, col(natural_key).cast("string"))
    return add_row_numbers(
        with_string_key, dimension.surrogate_key, [natural_key], after
    )


def with_time_key(df: DataFrame) -> DataFrame:
    return df.withColumn("tiempo_key", epoch_micros("fecha_completa"))


def assign_fact_keys(validated: StagedStar, after: int = 0) -> DataFrame:
    """Expand the accepted transactions into facts with keys ``after + 1, after + 2, ...``.

    Each transaction reserves a key range for its duplicates and augmented copies, so only the
    unexpanded transactions need sorting. Copies whose amount overflows are dropped.
    """
    accepted = validated.transactions.filter(col("reason").isNull())
    # Compute these before the shuffle, or codegen would defer them and recompute them per copy.
    accepted = with_time_key(accepted).withColumn(
        "anomaly_score", to_score("anomaly_score")
    )
    size, max_repeats = validated.extent
    with_offsets = (
        OrderedGroups(accepted, by=[], order=["transaction_id"], stored=True, size=size)
        .scan(rows_through=running_sum("repeats"))
        .withColumn("rows_before", col("rows_through") - col("repeats"))
    )
    expanded = expand_repeats(with_offsets, numbered=True, most=max_repeats)
    facts = validated.multiply(expanded).filter(fits_decimal("monto", MONEY))
    key_offset = (col("rows_before") + col("repeat_no")) * validated.augmentation.copies
    return facts.withColumns(
        {
            "transaccion_key": key_offset + col("copy_no") + (after + 1),
            "tiempo_key": validated.augmentation.shift_micros(
                col("tiempo_key"), col("copy_no")
            ),
            "monto": double_to_money("monto"),
        }
    )


@job
def assign_surrogate_keys(spark: SparkSession, data: Data) -> DataFrame:
    """Assign deterministic keys 1..n per dimension, in lexicographic order of the natural key."""
    sources = Sources.open(spark, data)
    natural_keys = {
        CUSTOMERS.name: sources.customers.select(col("customer_id").cast("string")),
        MERCHANTS.name: sources.merchants.select(col("merchant_id").cast("string")),
        TIMES.name: sources.metadata.filter(all_not_null("transaction_ts")).select(
            format_timestamp("transaction_ts")
        ),
    }
    renamed = {table: keys.toDF("natural_key") for table, keys in natural_keys.items()}
    members = union_labelled(renamed, "tabla").distinct()
    return OrderedGroups(members, ["tabla"], ["natural_key"]).scan(
        surrogate_key=row_number()
    )
