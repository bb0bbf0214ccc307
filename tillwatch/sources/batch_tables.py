"""Append-only Parquet tables with atomic, idempotent batch writes.

Each batch is written to a staging folder and committed by renaming it to the immutable segment
``batches-N-N``. A step that is retried after a crash skips a batch that is already committed, which
gives streams and merges exactly-once semantics. Like Structured Streaming's own commit log, this
requires a file system with atomic renames.

Consecutive segments can be compacted into one, ``batches-A-B``, which is committed in the same way
and supersedes them. A compaction can therefore stop at any point and leave the table consistent.
"""

import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, max_by, struct, width_bucket
from pyspark.sql.types import StructType

from tillwatch.filesystem import Folder, UniqueFolder
from tillwatch.operators.columns import create_single_row

_SEGMENT_PATTERN = re.compile(r"batches-(\d+)-(\d+)")


def split_into_batches(df: DataFrame, num_batches: int) -> list[DataFrame]:
    """Split ``df`` into ``num_batches`` batches by row hash, independent of row order."""
    bucket = width_bucket(
        F.hash(*df.columns), lit(-(2.0**31)), lit(2.0**31), num_batches
    )
    return [df.filter(bucket == i) for i in range(1, num_batches + 1)]


class Segment(NamedTuple):
    """The inclusive range of batches stored in one folder."""

    first: int
    last: int


class BatchTable:
    """A table to which each batch appends rows.

    Compacted segments are sorted by ``sort_by`` (the first column by default), so that range
    filters on that column skip most of their files.
    """

    def __init__(
        self, spark: SparkSession, path: str, ddl: str, sort_by: str | None = None
    ):
        self.path = path
        self._spark = spark
        self._ddl = ddl
        self._schema = StructType.fromDDL(ddl)
        self._sort_by = sort_by or self._schema.names[0]
        Folder(spark, path).create()

    def write(self, df: DataFrame, batch_no: int) -> None:
        """Write ``df`` as a batch, matching columns by name, unless it is already committed."""
        if not self._holding(batch_no):
            self._store(
                df.withColumn("batch_no", lit(batch_no)), Segment(batch_no, batch_no)
            )

    def write_row(self, batch_no: int, **values: int | str) -> None:
        self.write(create_single_row(self._spark, **values), batch_no)

    def next_batch_no(self) -> int:
        return max((segment.last for segment in self.segments()), default=-1) + 1

    def history(self, before: int | None = None) -> DataFrame:
        """Read all batches, or those preceding ``before``, including the ``batch_no`` column."""
        return self._scan(
            [s for s in self.segments() if before is None or s.first < before]
        )

    def read(self, before: int | None = None) -> DataFrame:
        return self._fold(self.history(before)).drop("batch_no")

    def batch(self, batch_no: int) -> DataFrame:
        """Read the rows of one batch that remain after compaction; empty if it is not committed."""
        df = self._scan(self._holding(batch_no))
        return df.filter(col("batch_no") == batch_no).drop("batch_no")

    def segments(self) -> list[Segment]:
        """Return the segments visible to readers, oldest first."""
        active: list[Segment] = []
        for segment in sorted(
            self._stored_segments(), key=lambda s: (s.first, -s.last)
        ):
            if not active or segment.last > active[-1].last:
                active.append(segment)
        return active

    def fold(self, first_batch: int, last_batch: int) -> Folder | None:
        """Compact the segments in a batch range; return the new folder, or None if fewer than two.

        The batches must be final: none of them may be replayed afterwards.
        """
        segments = [
            s
            for s in self.segments()
            if first_batch <= s.first and s.last <= last_batch
        ]
        if len(segments) < 2:
            return None
        compacted_segment = Segment(segments[0].first, segments[-1].last)
        df = self._fold(self._scan(self._still_needed(segments)))
        return self._store(df.orderBy(self._sort_by), compacted_segment)

    def remove_folded(self) -> list[str]:
        """Delete this run's superseded segments and return the URIs of those from earlier runs."""
        superseded = [
            self._folder(s) for s in set(self._stored_segments()) - set(self.segments())
        ]
        for folder in superseded:
            folder.remove_if_own()
        return sorted(folder.uri for folder in superseded if folder.exists())

    def _fold(self, df: DataFrame) -> DataFrame:
        """Reduce ``df`` to the smallest equivalent set of rows, retaining ``batch_no``."""
        return df

    def _still_needed(self, segments: list[Segment]) -> list[Segment]:
        return segments

    def _stored_segments(self) -> list[Segment]:
        matches = map(
            _SEGMENT_PATTERN.fullmatch, Folder(self._spark, self.path).children()
        )
        return [Segment(int(match[1]), int(match[2])) for match in matches if match]

    def _holding(self, batch_no: int) -> list[Segment]:
        return [s for s in self.segments() if s.first <= batch_no <= s.last]

    def _path(self, segment: Segment) -> str:
        return f"{self.path}/batches-{segment.first}-{segment.last}"

    def _folder(self, segment: Segment) -> Folder:
        return Folder(self._spark, self._path(segment))

    def _scan(self, segments: list[Segment]) -> DataFrame:
        reader = self._spark.read.schema(f"{self._ddl}, batch_no bigint")
        return reader.parquet(*map(self._path, segments))

    def _store(self, df: DataFrame, segment: Segment) -> Folder:
        columns = (col(field.name).cast(field.dataType) for field in self._schema)
        staging = UniqueFolder(self._spark, f"{self.path}/_draft")
        target = self._folder(segment)
        typed = df.select(*columns, col("batch_no").cast("bigint"))
        typed.write.parquet(staging.uri, mode="append")
        staging.rename(target)
        return target


class SnapshotTable(BatchTable):
    """A table in which each batch is a full snapshot. Compaction keeps only the latest one."""

    def read(self, before: int | None = None) -> DataFrame:
        return self.batch((self.next_batch_no() if before is None else before) - 1)

    def _still_needed(self, segments: list[Segment]) -> list[Segment]:
        return segments[-1:]


class _KeyedTableBase(BatchTable):
    def __init__(
        self,
        spark: SparkSession,
        path: str,
        ddl: str,
        keys: Sequence[str],
        sort_by: str | None = None,
    ):
        super().__init__(spark, path, ddl, sort_by)
        self._keys = list(keys)
        self._values = [name for name in self._schema.names if name not in keys]

    def _per_key(self, df: DataFrame, agg_func: Callable[[str], Column]) -> DataFrame:
        agg_exprs = (agg_func(name).alias(name) for name in self._values)
        aggregated = df.groupBy(*self._keys).agg(
            *agg_exprs, F.max("batch_no").alias("batch_no")
        )
        return aggregated.select(*self._schema.names, "batch_no")


class SummedTable(_KeyedTableBase):
    """A table of deltas that are summed per key. Keys whose sums are all zero are dropped."""

    def _fold(self, df: DataFrame) -> DataFrame:
        is_nonzero = greatest(lit(False), *(col(name) != 0 for name in self._values))
        return self._per_key(df, F.sum).filter(is_nonzero)


class UpsertTable(_KeyedTableBase):
    """A table in which a batch's row supersedes earlier rows with the same key."""

    def matching(
        self, batch: DataFrame, before: int, key_filter: Column | None = None
    ) -> DataFrame:
        """Return the latest row for each key in ``batch``; ``key_filter`` prunes the scan."""
        df = self.history(before)
        if key_filter is not None:
            df = df.filter(key_filter)
        batch_keys = batch.select(struct(*self._keys).alias("_wanted")).distinct()
        df = df.join(batch_keys, struct(*self._keys) == col("_wanted"), "semi")
        return self._fold(df).drop("batch_no")

    def add(
        self, deltas: DataFrame, batch_no: int, key_filter: Column | None = None
    ) -> None:
        """Increment the running totals of the keys in ``deltas`` by its value columns."""
        totals = (
            self.matching(deltas, batch_no, key_filter)
            .unionByName(deltas)
            .groupBy(*self._keys)
            .agg(*(F.sum(name).alias(name) for name in self._values))
        )
        self.write(totals, batch_no)

    def _fold(self, df: DataFrame) -> DataFrame:
        return self._per_key(df, lambda name: max_by(name, "batch_no"))
