"""Column expressions for handling nulls and NaNs."""

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, nanvl


def all_not_null(*columns: str) -> Column:
    """Return whether all columns are non-null. Supports predicate pushdown, unlike ``dropna``."""
    return reduce(and_, (col(name).isNotNull() for name in columns))


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null.

    Exports encode missing numbers as NaN, which Spark orders above all other numeric values.
    """
    return nanvl(value, lit(None).cast("double"))
