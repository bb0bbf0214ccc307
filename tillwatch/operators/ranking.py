"""Row numbering, ranking and order statistics over tables of any size."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from tillwatch.operators.joins import HotKeys, lookup_join
from tillwatch.operators.ordered import (
    OrderedGroups,
    group_sum,
    row_number,
    running_sum,
)
from tillwatch.scratch import materialize


def add_row_numbers(
    df: DataFrame, name: str, order: Sequence[str], after: int = 0
) -> DataFrame:
    """Add consecutive row numbers in the given order, starting at ``after + 1``."""
    numbered = OrderedGroups(df, by=[], order=order).scan(**{name: row_number()})
    return numbered.withColumn(name, col(name) + after)


def rank_descending(df: DataFrame, measure: str) -> DataFrame:
    """Rank all rows by a non-null measure in descending order.

    Adds ``rank``, which tied rows share, and ``cumulative``, the running total of the measure
    through all rows of that rank.
    """
    df = materialize(df)
    value_counts = df.groupBy(measure).agg(
        (-col(measure)).alias("_descending"),
        count("*").alias("_ties"),
        F.sum(measure).alias("_total"),
    )
    ranks = OrderedGroups(value_counts, by=[], order=["_descending"]).scan(
        _through=running_sum("_ties"), cumulative=running_sum("_total")
    )
    rank = col("_through") - col("_ties") + 1
    hot = HotKeys(df, spread_by=struct(*df.columns))
    return lookup_join(
        df, ranks.select(measure, rank.alias("rank"), "cumulative"), measure, hot=hot
    )


def top_n_per_group(
    df: DataFrame, by: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their row number in ``place``.

    Spark applies the limit in every task before the shuffle, so large groups do not cause skew.
    """
    row_num = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("place", row_num).filter(col("place") <= n)


def order_statistics(
    df: DataFrame,
    by: Sequence[str],
    column: str,
    **positions: Callable[[Column], Column]
) -> DataFrame:
    """Compute exact quantiles of the non-null values in ``column`` for each group.

    Each keyword names an output column and maps the group's size to a 1-based position in
    ascending order.
    """
    value_counts = (
        df.filter(col(column).isNotNull())
        .groupBy(*by, column)
        .agg(count("*").alias("_ties"))
    )
    cumulative_counts = OrderedGroups(value_counts, by, [column]).scan(
        _through=running_sum("_ties"), _size=group_sum("_ties")
    )
    return cumulative_counts.groupBy(*by).agg(
        *(
            F.min(when(col("_through") >= position(col("_size")), col(column))).alias(
                name
            )
            for name, position in positions.items()
        )
    )
