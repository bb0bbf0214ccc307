"""Join fragments: tables that each hold a few columns of the same entity.

The exports overlap, so any table can contain duplicate keys, which fan out in a join. Each table
is therefore aggregated by key first, which deduplicates it before the one shuffle that the join
needs anyway. The row count that a plain join would have produced is kept in the ``repeats``
column, so aggregates can use it as a weight and only row-level outputs need to expand it.
"""

from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    sequence,
    try_multiply,
)

from tillwatch.operators.columns import union_batches
from tillwatch.scratch import materialize_with_metrics
from tillwatch.session import get_shuffle_partitions

# Repeat counts that overflow 64 bits saturate at this value.
MAX_ROW_COUNT = 2**63 - 1

_REPEATS_PER_BLOCK = 10_000


def merge_by_key(fragments: Mapping[str, DataFrame], key: str) -> DataFrame:
    """Return one row per key found in any fragment.

    Each row has the maximum of every non-key column, plus a column named after each fragment with
    that fragment's row count for the key.
    """
    unioned = union_batches(
        *(df.withColumn("_fragment", lit(i)) for i, df in enumerate(fragments.values()))
    )
    maxima = [
        F.max(name).alias(name)
        for name in unioned.columns
        if name not in (key, "_fragment")
    ]
    counts = [
        count_if(col("_fragment") == i).alias(name) for i, name in enumerate(fragments)
    ]
    return unioned.groupBy(key).agg(*maxima, *counts)


def _aggregate_by_key(df: DataFrame, key: str, count_col: str) -> DataFrame:
    maxima = (F.max(name).alias(name) for name in df.columns if name != key)
    return df.groupBy(key).agg(*maxima, count("*").alias(count_col))


def join_fragments(
    base: DataFrame, *others: DataFrame, key: str = "transaction_id"
) -> DataFrame:
    """Left-join ``base`` to the other fragments, returning one row per key with its ``repeats``."""
    fragments = {f"_rows_{i}": df for i, df in enumerate((base, *others))}
    deduplicated = (
        _aggregate_by_key(df, key, count_col) for count_col, df in fragments.items()
    )
    joined = reduce(lambda left, right: left.join(right, key, "left"), deduplicated)
    fan_out = reduce(
        try_multiply, (coalesce(count_col, lit(1)) for count_col in fragments)
    )
    # Saturate on overflow, so a key hot in several tables cannot fail jobs that only report counts.
    return joined.withColumn("repeats", coalesce(fan_out, lit(MAX_ROW_COUNT))).drop(
        *fragments
    )


class RepeatStats(NamedTuple):
    """The row count and maximum ``repeats`` value of a DataFrame."""

    rows: int
    most_repeats: int


def materialize_with_stats(df: DataFrame) -> tuple[DataFrame, RepeatStats]:
    maximum = coalesce(F.max("repeats"), lit(1))
    result, metrics = materialize_with_metrics(
        df, compact=True, size=count("*"), most=maximum
    )
    return result, RepeatStats(metrics["size"], metrics["most"])


def expand_repeats(
    df: DataFrame, numbered: bool = False, most: int | None = None
) -> DataFrame:
    """Emit every row ``repeats`` times, with a zero-based ``repeat_no`` if ``numbered`` is set.

    Only rows whose ``repeats`` exceeds the block size are shuffled, which distributes their extra
    blocks across partitions; other rows are exploded in place. ``most`` is the maximum ``repeats``,
    if known. When it fits in one block, the scan for oversized rows is skipped.
    """
    start = col("_block_start")
    last = col("repeats") - 1
    blocks = df.withColumn("_block_start", lit(0).cast("bigint"))
    if most is None or most > _REPEATS_PER_BLOCK:
        step = lit(_REPEATS_PER_BLOCK)
        extra_blocks = df.filter(last >= step).withColumn(
            "_block_start", explode(sequence(step, greatest(last, step), step))
        )
        num_partitions = get_shuffle_partitions(df.sparkSession)
        blocks = blocks.union(
            extra_blocks.repartition(num_partitions, *extra_blocks.columns)
        )
    indices = sequence(start, least(start + (_REPEATS_PER_BLOCK - 1), last))
    expanded = blocks.withColumn("repeat_no", explode(indices)).drop(
        "_block_start", "repeats"
    )
    return expanded if numbered else expanded.drop("repeat_no")
