"""Joins for skewed tables, where one customer or merchant can account for a third of the rows."""

from collections.abc import Sequence
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    explode,
    floor,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import LongType, TimestampNTZType

from tillwatch.functions.nulls import all_not_null
from tillwatch.functions.times import epoch_micros
from tillwatch.session import get_shuffle_partitions

_HOT_KEY_THRESHOLD = 0.01
_SAMPLE_FRACTION = 0.01
_SALTS_PER_TASK = 4

# Values whose average spacing exceeds this are bucketed, and the buckets merged into ranges.
_DENSE_SPACING = 100
_NUM_BUCKETS = 4096
_MAX_RANGES = 16


class HotKeys:
    """Salts the join keys that account for over 1% of a materialized table's rows.

    The salt is derived from ``spread_by``, which should vary within a key. There are at most 100
    hot keys. They are estimated lazily from a sample; a wrong estimate affects performance, never
    correctness. Given several tables, each key is sampled from the first that has its columns.
    """

    def __init__(self, *stored: DataFrame, spread_by: Column | str = "transaction_id"):
        self._stored = stored
        self._spread_by = spread_by
        self._hashes: dict[tuple[str, ...], list[int]] = {}

    def salt(
        self, df: DataFrame, lookup_df: DataFrame, *keys: str
    ) -> tuple[DataFrame, DataFrame]:
        """Add ``_salt`` to both sides, replicating hot-key lookup rows for every salt value."""
        if keys not in self._hashes:
            source = next(
                stored for stored in self._stored if set(keys) <= set(stored.columns)
            )
            sample = source.select(xxhash64(*keys).alias("key")).sample(
                _SAMPLE_FRACTION, 0
            )
            self._hashes[keys] = sample.freqItems(["key"], _HOT_KEY_THRESHOLD).first()[
                0
            ]
        # Both sides must hash the same data types to identify the same hot keys.
        key_hash = xxhash64(
            *(F.col(name).cast(df.schema[name].dataType) for name in keys)
        )
        max_salts = get_shuffle_partitions(df.sparkSession) * _SALTS_PER_TASK
        num_salts = when(key_hash.isin(self._hashes[keys]), max_salts).otherwise(1)
        return (
            df.withColumn("_salt", pmod(F.hash(self._spread_by), num_salts)),
            lookup_df.withColumn("_salt", explode(sequence(lit(0), num_salts - 1))),
        )


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether Spark's size estimate is within the session's broadcast join threshold."""
    threshold = df.sparkSession._jconf.autoBroadcastJoinThreshold()
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    where: Column | None = None,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table with few rows per key. Null keys never match.

    ``how`` is ``inner``, ``left``, ``semi`` or ``anti``; ``where`` is an extra join condition.

    Spark broadcasts ``lookup_df`` if it is small enough. Otherwise the ``hot`` keys are salted,
    and adaptive execution splits any remaining skewed partitions. It skips that split when a join
    reuses the partitioning of an adjacent aggregation, as it would for any deduplicated dimension.
    Null-safe equality forces separate shuffles for the join, so that the split always applies.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    lookup_df = lookup_df.filter(all_not_null(*join_keys))
    if hot and not fits_broadcast(lookup_df):
        df, lookup_df = hot.salt(df, lookup_df, *join_keys)
        join_keys.append("_salt")
    lookup_aliases = {key: f"_lookup_{key}" for key in join_keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(lookup_aliases[key])) for key in join_keys
    ]
    if where is not None:
        conditions.append(where)
    joined = df.join(lookup_df.withColumnsRenamed(lookup_aliases), conditions, how)
    return joined.drop("_salt", *lookup_aliases.values())


def get_value_range(df: DataFrame, column: str) -> tuple[Column, Column]:
    """Return the minimum and maximum of a column as literals.

    Filtering a large table by these bounds before joining it to ``df`` lets the scan skip files and
    row groups that cannot match. If ``df`` is empty, both are null and the filter matches no rows.
    """
    bounds = df.agg(F.min(column).cast("string"), F.max(column).cast("string")).first()
    lower, upper = (lit(bound).cast(df.schema[column].dataType) for bound in bounds)
    return lower, upper


def build_range_filter(batch: DataFrame, column: str) -> Column:
    """Build a pushdown predicate that matches a superset of the batch's values in ``column``.

    Sparse ids and timestamps are covered by several ranges, so that one old duplicate or outlier
    date does not force a scan of everything in between.
    """
    col = F.col(column)
    dtype = batch.schema[column].dataType
    numeric = {LongType(): col, TimestampNTZType(): epoch_micros(col)}.get(
        dtype, lit(0)
    )
    numeric = numeric.cast("double")
    aggregates = (
        *(
            agg_fn(col).cast("string").alias(agg_fn.__name__)
            for agg_fn in (F.min, F.max)
        ),
        F.min(numeric).alias("start"),
        F.max(numeric).alias("end"),
        count(col).alias("values"),
    )
    buckets = batch.agg(*aggregates).collect()
    (stats,) = buckets
    if stats.values and stats.end - stats.start > _DENSE_SPACING * stats.values:
        bucket = floor(
            (numeric - stats.start) / (stats.end - stats.start) * _NUM_BUCKETS
        )
        bucket_stats = (
            batch.filter(all_not_null(column))
            .groupBy(bucket)
            .agg(*aggregates)
            .collect()
        )
        buckets = sorted(bucket_stats, key=lambda row: row.start)
    by_gap_desc = sorted(
        range(1, len(buckets)), key=lambda i: buckets[i - 1].end - buckets[i].start
    )
    splits = [0, *sorted(by_gap_desc[: _MAX_RANGES - 1]), len(buckets)]
    ranges = (
        (buckets[start].min, buckets[stop - 1].max) for start, stop in pairwise(splits)
    )
    return reduce(
        or_, (col.between(*(lit(x).cast(dtype) for x in bounds)) for bounds in ranges)
    )


def find_existing_keys(
    stored: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the distinct batch keys present in ``stored``, scanning only the first key's range.

    If the batch is small enough, Spark pushes the join below the ``distinct`` and shuffles only
    the matches. Otherwise the keys are deduplicated before the shuffle.
    """
    candidate_keys = (
        stored.filter(build_range_filter(batch, keys[0])).select(*keys).distinct()
    )
    return candidate_keys.join(batch.select(*keys).distinct(), list(keys), "semi")


def filter_new_rows(
    batch: DataFrame, stored: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the batch rows whose keys are not in ``stored``. Expects one batch row per key."""
    if stored.isEmpty():
        return batch
    return batch.join(find_existing_keys(stored, batch, keys), list(keys), "anti")
