"""Streaming velocity alerts and customer sessions, with support for late-arriving sales."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence

from tillwatch.alerts.cloning import SWITCH_WINDOW, find_rapid_merchant_switches
from tillwatch.functions.nulls import all_not_null
from tillwatch.functions.times import interval_literal, time_bucket
from tillwatch.jobs import job
from tillwatch.operators.joins import HotKeys, lookup_join, get_value_range
from tillwatch.operators.sessions import to_session_spans, merge_sessions
from tillwatch.scratch import materialize
from tillwatch.sources import layouts
from tillwatch.sources.batch_tables import BatchTable, SummedTable
from tillwatch.sources.tables import Data, Sources
from tillwatch.streaming.runner import DeduplicatedTable, StreamJob, enrich_transactions

_PURCHASE_SCHEMA = "transaction_id bigint, customer_id bigint, merchant_id bigint, transaction_ts timestamp_ntz"
_SESSION_COLUMNS = ("customer_id", "started_at", "ended_at", "purchases")


class VelocityAlerts(StreamJob):
    """Writes one alert per rapid merchant switch, as soon as both purchases have arrived."""

    feeds = (layouts.METADATA,)
    within = SWITCH_WINDOW

    def __init__(self, sources: Sources, folder: str):
        super().__init__(sources, folder)
        self._seen = DeduplicatedTable(
            self.spark, f"{folder}/seen", layouts.METADATA.ddl
        )
        self._purchases = BatchTable(
            self.spark, f"{folder}/purchases", _PURCHASE_SCHEMA, "transaction_ts"
        )
        self.alerts = DeduplicatedTable(
            self.spark, f"{folder}/alerts", _PURCHASE_SCHEMA
        )

    def process(self, batch: DataFrame, batch_no: int) -> None:
        new_rows = self._seen.admit(batch.dropna(), batch_no, "transaction_id")
        purchases = enrich_transactions(new_rows, self.sources.records).filter(
            all_not_null("customer_id")
        )
        self._purchases.write(purchases, batch_no)
        new_purchases = self._purchases.batch(batch_no)

        # Include adjacent time buckets: a new purchase can pair with an earlier or a later one.
        bucket = time_bucket("transaction_ts", self.within)
        interval = interval_literal(self.within)
        bucket_keys = new_purchases.select(
            "customer_id", explode(sequence(bucket - 1, bucket + 1)).alias("cell")
        )
        min_ts, max_ts = get_value_range(new_purchases, "transaction_ts")
        candidates = (
            self._purchases.read(before=batch_no + 1)
            .filter(col("transaction_ts").between(min_ts - interval, max_ts + interval))
            .withColumn("cell", bucket)
        )
        affected = materialize(
            lookup_join(
                candidates,
                bucket_keys.distinct(),
                ["customer_id", "cell"],
                "semi",
                hot=HotKeys(candidates),
            )
        )
        switches = materialize(find_rapid_merchant_switches(affected, self.within))
        self.alerts.admit(switches, batch_no, "transaction_id")

    def result(self) -> DataFrame:
        return self.alerts.read()


class CustomerSessions(StreamJob):
    """Maintains shopping sessions. A row with ``sign`` -1 retracts an extended or merged one."""

    feeds = (layouts.METADATA,)
    gap = timedelta(minutes=30)

    def __init__(self, sources: Sources, folder: str):
        super().__init__(sources, folder)
        self._seen = DeduplicatedTable(
            self.spark,
            f"{folder}/seen",
            "transaction_id bigint, transaction_ts timestamp_ntz",
        )
        self._sessions = SummedTable(
            self.spark,
            f"{folder}/sessions",
            "customer_id bigint, started_at timestamp_ntz, ended_at timestamp_ntz, "
            "purchases bigint, sign int",
            keys=_SESSION_COLUMNS,
            sort_by="ended_at",
        )

    def process(self, batch: DataFrame, batch_no: int) -> None:
        new_rows = self._seen.admit(
            batch.filter(all_not_null("transaction_ts")), batch_no, "transaction_id"
        )
        purchases = enrich_transactions(new_rows, self.sources.records).filter(
            all_not_null("customer_id")
        )
        spans = materialize(to_session_spans(purchases))

        min_ts, max_ts = get_value_range(spans, "started_at")
        candidates = self._sessions.read(before=batch_no).filter(
            (col("ended_at") >= min_ts - interval_literal(self.gap))
            & (col("started_at") <= max_ts + interval_literal(self.gap))
        )
        customer_ids = spans.select("customer_id").distinct()
        hot_keys = HotKeys(candidates, spread_by="started_at")
        affected = lookup_join(
            candidates, customer_ids, "customer_id", "semi", hot=hot_keys
        )
        existing = materialize(self._net(affected))
        merged = merge_sessions(existing.drop("sign").unionByName(spans), self.gap)
        inserts = merged.withColumn("sign", lit(1))
        retractions = existing.withColumn("sign", lit(-1))
        self._sessions.write(self._net(inserts.unionByName(retractions)), batch_no)

    def result(self) -> DataFrame:
        return self._sessions.read().drop("sign")

    @staticmethod
    def _net(changes: DataFrame) -> DataFrame:
        return (
            changes.groupBy(*_SESSION_COLUMNS)
            .agg(F.sum("sign").alias("sign"))
            .filter(col("sign") != 0)
        )


@job
def stream_velocity_alerts(
    spark: SparkSession, data: Data, target: str | None = None
) -> DataFrame:
    """Stream alerts for customers who buy at different merchants within five minutes."""
    return VelocityAlerts.replay(spark, data, target)


@job
def stream_customer_sessions(
    spark: SparkSession, data: Data, target: str | None = None
) -> DataFrame:
    """Sessionize a stream of purchases, merging sessions that a late-arriving sale connects."""
    return CustomerSessions.replay(spark, data, target)


@job
def stream_compact_state(
    spark: SparkSession, data: Data, target: str | None = None
) -> DataFrame:
    """Sessionize a stream of purchases, compacting the state halfway through and at the end."""
    return CustomerSessions.replay(
        spark, data, target, portions=4, compact_after=(2, 4)
    )
