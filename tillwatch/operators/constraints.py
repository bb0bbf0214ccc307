"""Database-style constraint checks, implemented as queries that return the violations."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, count, explode, length, lit, when

from tillwatch.functions.numbers import overflows_decimal
from tillwatch.operators.fragments import merge_by_key


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Count total (``row_count``) and distinct (``variants``) rows per duplicate ``key_value``."""
    return (
        df.groupBy(*df.columns)
        .agg(count("*").alias("_copies"))
        .groupBy(F.col(key).alias("key_value"))
        .agg(F.sum("_copies").alias("row_count"), count("*").alias("variants"))
        .filter(F.col("row_count") > 1)
    )


def find_orphan_keys(
    children: Mapping[str, DataFrame], parent: DataFrame, key: str
) -> DataFrame:
    """Return each non-null ``key_value`` not in ``parent``, per child table (``source_name``)."""
    keys_by_table = {
        name: df.select(key).filter(F.col(key).isNotNull())
        for name, df in {**children, "_parent": parent}.items()
    }
    return (
        merge_by_key(keys_by_table, key)
        .filter(F.col("_parent") == 0)
        .unpivot(key, list(children), "source_name", "row_count")
        .filter(F.col("row_count") > 0)
        .select(
            "source_name",
            lit(key).alias("column_name"),
            F.col(key).alias("key_value"),
            "row_count",
        )
    )


def exceeds_limit(column: str, limit: int | str) -> Column:
    """Check whether a value exceeds ``limit``: a string length in code points or a decimal type."""
    if isinstance(limit, str):
        return overflows_decimal(column, limit)
    return coalesce(length(column) > limit, lit(False))


def find_limit_violations(
    df: DataFrame,
    key: str,
    limits: Mapping[str, int | str],
    weight_col: str | None = None,
) -> DataFrame:
    """Return the ``row_count`` of limit violations per ``column_name`` and ``key_value``.

    Each row counts once, or is weighted by ``weight_col`` if given.
    """
    violations = array(
        *(when(exceeds_limit(col, limit), col) for col, limit in limits.items())
    )
    return (
        df.withColumn("column_name", explode(violations))
        .filter(F.col("column_name").isNotNull())
        .groupBy("column_name", F.col(key).alias("key_value"))
        .agg(F.sum(weight_col or lit(1)).alias("row_count"))
    )
