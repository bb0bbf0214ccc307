"""Simulate a point-of-sale velocity limit to find the purchases it would have declined."""

from collections import deque
from collections.abc import Iterator
from datetime import timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, isnull

from tillwatch.alerts.pace import find_burst_purchases
from tillwatch.functions.fraud import is_fraud
from tillwatch.functions.numbers import money_total
from tillwatch.functions.times import epoch_micros, from_epoch_micros
from tillwatch.jobs import job
from tillwatch.operators.ordered import OrderedGroups, running_max
from tillwatch.operators.ranking import top_n_per_group
from tillwatch.plans.transactions import PURCHASE_ORDER, fraud_flags, purchases
from tillwatch.scratch import materialize, scratch_path, store
from tillwatch.sources.tables import Data, Sources


def _apply_rate_limit(
    candidates_df: DataFrame, limit: int, window: timedelta
) -> DataFrame:
    """Return accepted transaction IDs, each with the earliest time the next purchase is allowed.

    Each decision depends on earlier ones, so a burst is scanned sequentially. The scan keeps only
    the last ``limit`` accepted timestamps and binary-searches for the next accepted purchase.
    """
    window_micros = window // timedelta(microseconds=1)

    def filter_accepted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_customer = None
        accepted_times = deque(maxlen=limit)
        for batch in batches:
            customer_ids = batch["customer_id"].to_numpy()
            timestamps = batch["micros"].to_numpy()
            accepted_indices = []
            next_allowed_times = []
            idx = 0
            while idx < len(batch):
                if customer_ids[idx] != current_customer:
                    current_customer = customer_ids[idx]
                    accepted_times.extend([timestamps[idx] - window_micros] * limit)
                end_idx = customer_ids.searchsorted(current_customer, "right")
                idx += timestamps[idx:end_idx].searchsorted(
                    accepted_times[0] + window_micros
                )
                if idx < end_idx:
                    accepted_times.append(timestamps[idx])
                    accepted_indices.append(idx)
                    next_allowed_times.append(accepted_times[0] + window_micros)
                    idx += 1
            if accepted_indices:
                ids = batch["transaction_id"].take(accepted_indices)
                yield pa.record_batch(
                    {"transaction_id": ids, "free_from": next_allowed_times}
                )

    return (
        candidates_df.repartition("customer_id", "session_start")
        .select(
            "customer_id",
            epoch_micros("transaction_ts").alias("micros"),
            "transaction_id",
        )
        .sortWithinPartitions("customer_id", "micros", "transaction_id")
        .mapInArrow(filter_accepted, "transaction_id bigint, free_from bigint")
    )


def find_declined_purchases(
    purchases_df: DataFrame, limit: int, window: timedelta
) -> DataFrame:
    """Return purchases whose customer has ``limit`` accepted purchases in the preceding ``window``.

    A gap of a full window resets the limit, so bursts are independent and only those with more than
    ``limit`` purchases can contain a decline. Among purchases with the same timestamp, only the
    first ``limit`` can be accepted. ``purchases_df`` should be materialized.
    """
    bursts_df = find_burst_purchases(purchases_df, window, limit + 1).select(
        "transaction_id", "session_start"
    )
    burst_purchases_df = materialize(purchases_df.join(bursts_df, "transaction_id"))
    candidates_df = top_n_per_group(
        burst_purchases_df, ["customer_id", "transaction_ts"], ["transaction_id"], limit
    )
    decisions_df = burst_purchases_df.join(
        _apply_rate_limit(candidates_df, limit, window), "transaction_id", "left"
    )
    return (
        OrderedGroups(decisions_df, ["customer_id"], PURCHASE_ORDER)
        .scan(blocked_until=running_max("free_from"))
        .filter(isnull("free_from"))
        .select(
            *purchases_df.columns,
            from_epoch_micros("blocked_until").alias("blocked_until"),
        )
    )


@job
def velocity_limit_declines(
    spark: SparkSession,
    data: Data,
    limit: int = 2,
    window: timedelta = timedelta(minutes=10),
    target: str | None = None,
) -> DataFrame:
    """Backtest a velocity limit on historical purchases and return those it would have declined.

    ``<target>/summary`` holds the declined count and amount for fraud and non-fraud sales.
    """
    if limit < 1 or window <= timedelta(0):
        raise ValueError("the limit and the window must be positive")
    sources = Sources.open(spark, data)
    target = target or scratch_path(spark, "declines")
    sale_cols = ("transaction_id", "customer_id", "merchant_id", "transaction_ts")
    purchases_df = purchases(sources, sources.amounts, fraud_flags(sources))
    purchases_df = materialize(
        purchases_df.select(*sale_cols, "monto", is_fraud().alias("is_fraud"))
    )
    declined_df = find_declined_purchases(purchases_df, limit, window)
    stored_df = store(
        declined_df.select(*sale_cols, "blocked_until", "monto", "is_fraud"),
        f"{target}/sales",
    )
    agg_exprs = count("*").alias("declined"), money_total("monto").alias("amount")
    store(stored_df.groupBy("is_fraud").agg(*agg_exprs), f"{target}/summary")
    return stored_df
