"""Compute column-level profiling statistics for a table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    count_distinct,
    inline,
    length,
    lit,
    struct,
    when,
    zeroifnull,
)

from tillwatch.sources.csv_files import column_named


def _profile_column(name: str, dtype: str) -> Column:
    column = column_named(name)
    numeric_value = (
        column if dtype in ("int", "bigint", "double") else lit(None)
    ).cast("double")
    total_length = zeroifnull(F.sum(length(column))) if dtype == "string" else lit(None)
    return struct(
        lit(name).alias("column_name"),
        when(count(column) > 0, dtype).otherwise("empty").alias("inferred_type"),
        count("*").alias("row_count"),
        (count("*") - count(column)).alias("null_count"),
        count_distinct(column).alias("distinct_count"),
        F.min(numeric_value).alias("min_value"),
        F.max(numeric_value).alias("max_value"),
        total_length.cast("bigint").alias("text_length"),
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row of statistics per column.

    Includes the data type, row count, null count, exact distinct count, and either the numeric
    range or the total string length.
    """
    profiles = array(*(_profile_column(name, dtype) for name, dtype in df.dtypes))
    return df.agg(profiles.alias("profiles")).select(inline("profiles"))
