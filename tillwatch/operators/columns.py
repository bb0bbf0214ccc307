"""Column transformations and unions that need no shuffle."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from tillwatch.functions.nulls import nan_to_null


def create_single_row(spark: SparkSession, **values: int | str | None) -> DataFrame:
    columns = (lit(value).alias(name) for name, value in values.items())
    return spark.range(1, numPartitions=1).select(*columns)


def rename_aliases(df: DataFrame, aliases: Mapping[str, str]) -> DataFrame:
    """Rename the columns listed in ``aliases``, matching case-insensitively."""
    canonical_names = {alias.lower(): name for alias, name in aliases.items()}
    return df.toDF(
        *(canonical_names.get(column.lower(), column) for column in df.columns)
    )


def fill_null_flags(df: DataFrame, *flags: str) -> DataFrame:
    """Replace nulls with 0 in the given flag columns."""
    return df.withColumns({flag: coalesce(flag, lit(0)) for flag in flags})


def replace_nans_with_null(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {col: nan_to_null(col) for col, dtype in df.dtypes if dtype == "double"}
    )


def coerce_to_schema(df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Select columns by name and cast them. Values that overflow a decimal type become null."""
    return df.select(
        *(
            (
                F.col(col).try_cast(dtype)
                if dtype.startswith("decimal")
                else F.col(col).cast(dtype)
            )
            for col, dtype in schema.items()
        )
    )


def union_batches(*batches: DataFrame) -> DataFrame:
    """Union the batches by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), batches
    )


def union_labelled(batches: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Apply ``union_batches``, adding a leading column that names each row's source batch."""
    return union_batches(
        *(df.select(lit(name).alias(label_col), "*") for name, df in batches.items())
    )
