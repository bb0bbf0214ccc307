"""Shared streaming infrastructure: feed readers, deduplication, compaction and replay."""

from abc import ABC, abstractmethod
from collections.abc import Collection

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, to_json, xxhash64
from pyspark.sql.streaming import StreamingQuery

from tillwatch.filesystem import Folder
from tillwatch.operators.columns import union_labelled
from tillwatch.operators.joins import build_range_filter, filter_new_rows
from tillwatch.parallel import map_concurrently
from tillwatch.plans.transactions import transactions
from tillwatch.scratch import scratch_path, scratch_scope
from tillwatch.session import small_tasks
from tillwatch.sources.batch_tables import BatchTable
from tillwatch.sources.layouts import Layout
from tillwatch.sources.tables import Data, Sources


class CompactionError(Exception):
    """State compaction was rolled back because it would have changed the stream's result."""


class DeduplicatedTable(BatchTable):
    """A table that stores each key once, in the batch where it first appears."""

    def admit(self, df: DataFrame, batch_no: int, *keys: str) -> DataFrame:
        """Write and return the rows with new keys. Rows sharing a key must be exact duplicates."""
        deduplicated = df.dropDuplicates(list(keys))
        self.write(
            filter_new_rows(deduplicated, self.read(before=batch_no), keys), batch_no
        )
        return self.batch(batch_no)


def enrich_transactions(batch: DataFrame, *fragments: DataFrame) -> DataFrame:
    """Join a batch of transactions to static fragment tables, scanning only its id range."""
    join_key = "transaction_id"
    range_filter = build_range_filter(batch, join_key)
    ids = batch.select(join_key)
    lookups = (
        df.filter(range_filter).dropDuplicates([join_key]).join(ids, join_key, "semi")
        for df in fragments
    )
    return transactions(batch, *lookups)


class StreamJob(ABC):
    """Base class for jobs that consume ``feeds`` and keep tables and checkpoints in ``folder``.

    The other tables in ``sources`` serve as lookups and are refreshed at the start of each batch.
    """

    feeds: tuple[Layout, ...]
    fan_in = 8
    """Number of segments with the same batch count that triggers their compaction into one."""

    def __init__(self, sources: Sources, folder: str):
        self.spark = sources.spark
        self.sources = sources
        self.folder = folder

    @abstractmethod
    def process(self, batch: DataFrame, batch_no: int) -> None:
        """Process a micro-batch whose ``feed`` column identifies each row's source table.

        Must be idempotent: after a crash, it is called again with the same arguments.
        """

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result of all batches processed so far."""

    def start(
        self, inbox: str, max_files: int = 1000, **trigger: str | bool
    ) -> StreamingQuery:
        """Stream the Parquet files in ``<inbox>/<feed name>``, resuming from the checkpoint."""
        streams = {}
        for feed in self.feeds:
            Folder(self.spark, f"{inbox}/{feed.name}").create()
            reader = self.spark.readStream.schema(feed.ddl).option(
                "maxFilesPerTrigger", max_files
            )
            streams[feed.name] = reader.parquet(f"{inbox}/{feed.name}")
        writer = (
            union_labelled(streams, "feed")
            .writeStream.foreachBatch(self.apply)
            .option("checkpointLocation", f"{self.folder}/progress")
            .trigger(**(trigger or {"processingTime": "1 minute"}))
        )
        # A streaming query partitions its input files using the config it was started with.
        with small_tasks(self.spark):
            return writer.start()

    def catch_up(self, inbox: str) -> None:
        """Process all data that has arrived since the last run, then stop."""
        self.start(inbox, availableNow=True).awaitTermination()

    def tables(self) -> list[BatchTable]:
        return [table for table in vars(self).values() if isinstance(table, BatchTable)]

    def compact(self) -> list[str]:
        """Compact each table's committed batches into one segment. The job must be stopped.

        The result is verified by checksum, then superseded segments written by this run are
        deleted. Those from earlier runs are never read again; their paths are returned so that
        their owner can clean them up.
        """
        commits = Folder(self.spark, f"{self.folder}/progress/commits")
        commit_files = commits.children() if commits.exists() else []
        last_committed = max(
            (int(name) for name in commit_files if name.isdigit()), default=-1
        )
        expected_checksum = self._checksum()
        compacted = map_concurrently(
            self.spark, lambda table: table.fold(0, last_committed), self.tables()
        )
        if self._checksum() != expected_checksum:
            for segment in filter(None, compacted):
                segment.remove_if_own()
            raise CompactionError(f"the state in {self.folder} is unchanged")
        return [path for table in self.tables() for path in table.remove_folded()]

    def apply(self, batch: DataFrame, batch_no: int) -> None:
        """Process a micro-batch, first compacting earlier batches (now committed) if due."""
        batches_to_compact = 1
        while batch_no and batch_no % (batches_to_compact * self.fan_in) == 0:
            batches_to_compact *= self.fan_in

        def compact_table(table: BatchTable) -> None:
            table.fold(batch_no - batches_to_compact, batch_no - 1)
            table.remove_folded()

        if batches_to_compact > 1:
            map_concurrently(self.spark, compact_table, self.tables())
        self.sources.refresh()
        # The batch uses the streaming query's cloned SparkSession, so configure both sessions.
        with (
            scratch_scope(self.spark),
            small_tasks(self.spark, batch),
            small_tasks(batch.sparkSession, batch),
        ):
            self.process(batch, batch_no)

    def _checksum(self) -> Row:
        row_hash = xxhash64(to_json(struct("*"))).cast("decimal(38,0)")
        return self.result().agg(count("*"), F.sum(row_hash)).first()

    @classmethod
    def replay(
        cls,
        spark: SparkSession,
        data: Data,
        target: str | None,
        portions: int = 3,
        compact_after: Collection[int] = (),
    ) -> DataFrame:
        """Backfill the job from stored tables and return its result.

        Each feed is split into ``portions`` chunks in key order, and lags behind the previous
        feed. After each chunk, the job resumes from its checkpoint, catches up and stops.
        State is compacted after the chunks listed in ``compact_after`` (1-based).
        """
        sources = Sources.open(spark, data)
        stream_job = cls(sources, target or scratch_path(spark, "stream"))
        inbox = f"{stream_job.folder}/inbox"
        chunks_by_feed = [
            _split_by_key_range(sources[feed], feed.key, portions, lag)
            for lag, feed in enumerate(cls.feeds)
        ]
        for chunk_no, chunks in enumerate(zip(*chunks_by_feed), start=1):
            for feed, df in zip(cls.feeds, chunks):
                df.write.parquet(f"{inbox}/{feed.name}", mode="append")
            stream_job.catch_up(inbox)
            if chunk_no in compact_after:
                stream_job.compact()
        return stream_job.result()


def _split_by_key_range(
    df: DataFrame, key: str, portions: int, lag: int
) -> list[DataFrame]:
    """Split ``df`` into consecutive ``key`` ranges. A larger ``lag`` shortens the early ranges."""
    min_key, max_key = (bound or 0 for bound in df.agg(F.min(key), F.max(key)).first())
    span, exponent = max_key - min_key + 1, lag + 1
    bounds = [
        min_key + span * n**exponent // portions**exponent for n in range(portions + 1)
    ]
    return [
        df.filter(col(key).between(start, end - 1))
        for start, end in zip(bounds, bounds[1:])
    ]
