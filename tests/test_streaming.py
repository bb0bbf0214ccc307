"""Streaming results match the batch queries regardless of arrival order or job failures."""

import random
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.datasets import generate_edge_case_tables
from tests.support import (
    create_arrow_table,
    assert_matches_sql,
    load_duckdb_tables,
    create_df,
    read_sales,
    collect_sorted_rows,
)
from tillwatch import filesystem
from tillwatch.sources import layouts
from tillwatch.sources.tables import Sources
from tillwatch.sql_definitions import load_sql_definitions
from tillwatch.streaming.behaviour import CustomerSessions, VelocityAlerts
from tillwatch.streaming.ingest import FactLoader, FragmentJoiner
from tillwatch.streaming.runner import CompactionError, DeduplicatedTable, StreamJob
from tillwatch.streaming.totals import (
    CategoryIndicators,
    DailyClose,
    MerchantWindows,
    ReviewedLosses,
    stream_close_daily_totals,
)

STREAMS = {
    "stream_load_facts": FactLoader,
    "stream_join_fragments": FragmentJoiner,
    "stream_dashboard_kpis": CategoryIndicators,
    "stream_merchant_windows": MerchantWindows,
    "stream_reviewed_losses": ReviewedLosses,
    "stream_velocity_alerts": VelocityAlerts,
    "stream_customer_sessions": CustomerSessions,
}


class DistinctSalesStream(StreamJob):
    """Minimal streaming job that deduplicates sales by transaction ID."""

    feeds = (layouts.RECORDS,)

    def __init__(self, sources, folder):
        super().__init__(sources, folder)
        self.seen = DeduplicatedTable(
            self.spark, f"{folder}/seen", "transaction_id bigint"
        )

    def process(self, batch_df, batch_id):
        self.seen.admit(batch_df, batch_id, "transaction_id")

    def result(self):
        return self.seen.read()


class StreamHarness:
    """Writes input files to an inbox and processes them with a new job instance on each run."""

    def __init__(self, spark, job_class, data_dir, folder):
        self.new_job = lambda: job_class(
            Sources.open(spark, data_dir), str(folder / "job")
        )
        self._inbox = folder / "inbox"

    def deliver(self, feed, rows):
        folder = self._inbox / feed.name
        folder.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            create_arrow_table(feed, rows),
            folder / f"{len(list(folder.iterdir()))}.parquet",
        )

    def run(self):
        stream_job = self.new_job()
        stream_job.catch_up(str(self._inbox))
        return stream_job

    def die_before_saving_progress(self):
        stream_job = self.new_job()
        original_process = stream_job.process

        def process_then_fail(batch_df, batch_id):
            original_process(batch_df, batch_id)
            raise RuntimeError("crash made up for the test")

        stream_job.process = process_then_fail
        with pytest.raises(StreamingQueryException, match="made up"):
            stream_job.catch_up(str(self._inbox))


@pytest.mark.parametrize("name", STREAMS)
def test_matches_sql_after_out_of_order_input_crash_and_compaction(
    spark, awkward_dir, tmp_path, name
):
    harness = StreamHarness(spark, STREAMS[name], awkward_dir, tmp_path)
    tables = generate_edge_case_tables()
    for rows in tables.values():
        random.Random(len(rows)).shuffle(rows)
    for batch_id in range(3):
        for feed in STREAMS[name].feeds:
            harness.deliver(feed, tables[feed.name][batch_id::3])
        if batch_id == 2:
            harness.die_before_saving_progress()
            harness.new_job().compact()
        stream_job = harness.run()
    assert all(table.segments() == [(0, 1), (2, 2)] for table in stream_job.tables())
    assert_matches_sql(
        stream_job.result(),
        load_duckdb_tables(awkward_dir),
        load_sql_definitions()[name],
    )


def test_invalid_sales_are_quarantined_once(spark, five_sales_dir, tmp_path):
    harness = StreamHarness(spark, FactLoader, five_sales_dir, tmp_path)
    for _ in range(2):
        harness.deliver(layouts.RECORDS, [(1, 5.0, 9), (8, 5.0, 77), (99, 5.0, 9)])
        loader = harness.run()
    assert loader.result().count() == 1
    assert [row[:2] for row in collect_sorted_rows(loader.quarantine.read())] == [
        ("no_time", "99"),
        ("unknown_customer", "8"),
    ]


def test_stream_starts_with_missing_feeds(spark, empty_dir, tmp_path):
    harness = StreamHarness(spark, FragmentJoiner, empty_dir, tmp_path)
    harness.deliver(layouts.RECORDS, [(1, 5.0, 9)])
    assert harness.run().result().isEmpty()


def at(hour, minute):
    return datetime(2024, 1, 1, hour, minute)


def test_late_sale_merges_two_sessions(spark, tables, tmp_path):
    data_dir = tables(transaction_records=[(n, 5.0, 9) for n in range(4)])
    harness = StreamHarness(spark, CustomerSessions, data_dir, tmp_path)
    harness.deliver(
        layouts.METADATA, [(0, at(9, 0), 1), (1, at(10, 0), 1), (2, at(10, 31), 1)]
    )
    assert harness.run().result().count() == 3
    harness.deliver(layouts.METADATA, [(3, at(9, 30), None)])
    assert collect_sorted_rows(harness.run().result()) == [
        (9, at(9, 0), at(10, 0), 3),
        (9, at(10, 31), at(10, 31), 1),
    ]


def test_late_sale_triggers_alerts_on_already_processed_sales(spark, tables, tmp_path):
    data_dir = tables(transaction_records=[(n, 5.0, 9) for n in range(4)])
    harness = StreamHarness(spark, VelocityAlerts, data_dir, tmp_path)
    harness.deliver(
        layouts.METADATA, [(0, at(9, 8), 1), (1, at(9, 9), 1), (2, at(9, 10), 1)]
    )
    assert harness.run().result().isEmpty()
    harness.deliver(layouts.METADATA, [(3, at(9, 4), 2)])
    assert [row[0] for row in collect_sorted_rows(harness.run().result())] == [0, 1]


def test_overturned_loss_is_removed_from_ranking(spark, five_sales_dir, tmp_path):
    harness = StreamHarness(spark, ReviewedLosses, five_sales_dir, tmp_path)
    harness.deliver(layouts.REVIEWS, [(1, 4, 1, at(9, 0))])
    assert collect_sorted_rows(harness.run().result()) == [(3, 1, 20, 1)]
    harness.deliver(layouts.REVIEWS, [(2, 4, 0, at(10, 0))])
    assert harness.run().result().isEmpty()


def test_uncounted_loss_is_not_retracted(spark, tables, tmp_path):
    known_sale = (1, at(8, 0), 7)
    late_sale = (2, at(8, 0), 7)
    amounts = [(1, 10.0), (2, 99.0)]
    initial_dir = tables(transaction_metadata=[known_sale], amount_data=amounts)
    harness = StreamHarness(spark, ReviewedLosses, initial_dir, tmp_path)
    harness.deliver(layouts.REVIEWS, [(1, 1, 1, at(9, 0)), (2, 2, 1, at(9, 0))])
    harness.run()

    updated_dir = tables(
        transaction_metadata=[known_sale, late_sale], amount_data=amounts
    )
    harness = StreamHarness(spark, ReviewedLosses, updated_dir, tmp_path)
    harness.deliver(layouts.REVIEWS, [(3, 2, 0, at(10, 0))])
    assert collect_sorted_rows(harness.run().result()) == [(7, 1, 10, 1)]


def test_interrupted_compaction_can_be_retried(spark, tables, tmp_path, monkeypatch):
    data_dir = tables(transaction_records=[(n, 5.0, 9) for n in range(4)])
    harness = StreamHarness(spark, CustomerSessions, data_dir, tmp_path)
    for sale in [(0, at(9, 0), 1), (1, at(9, 20), 1)]:
        harness.deliver(layouts.METADATA, [sale])
        stream_job = harness.run()
    stream_job.tables()[1].fold(0, 1)
    assert collect_sorted_rows(stream_job.result()) == [(9, at(9, 0), at(9, 20), 2)]

    # Simulate a new run, which only deletes the folders it writes itself.
    monkeypatch.setattr(filesystem, "_own_folders", set())
    assert len(stream_job.compact()) == 4
    harness.deliver(layouts.METADATA, [(0, at(9, 0), 1), (2, at(8, 30), 1)])
    assert len(harness.run().compact()) == 5
    assert [table.segments() for table in stream_job.tables()] == [[(0, 2)]] * 2
    assert collect_sorted_rows(stream_job.tables()[1].history()) == [
        (9, at(8, 30), at(9, 20), 3, 1, 2)
    ]


def test_compaction_rolls_back_if_result_changes(spark, tmp_path, monkeypatch):
    harness = StreamHarness(spark, DistinctSalesStream, "", tmp_path)
    for transaction_id in range(2):
        harness.deliver(layouts.RECORDS, [(transaction_id, 5.0, 9)])
        stream_job = harness.run()
    monkeypatch.setattr(stream_job.seen, "_still_needed", lambda segments: segments[1:])
    with pytest.raises(CompactionError):
        stream_job.compact()
    assert collect_sorted_rows(stream_job.result()) == [(0,), (1,)]


def test_auto_compaction_limits_segment_folder_count(spark, tmp_path):
    stream_job = DistinctSalesStream(Sources.open(spark, ""), str(tmp_path))
    folder_counts = []
    stream_job.fan_in = 3
    for batch_id in range(30):
        stream_job.apply(
            create_df(spark, "transaction_id bigint", [(batch_id,), (0,)]), batch_id
        )
        folder_counts.append(len(list((tmp_path / "seen").iterdir())))
    assert max(folder_counts) == 7
    assert stream_job.seen.segments() == [(0, 26), (27, 27), (28, 28), (29, 29)]
    assert collect_sorted_rows(stream_job.result()) == [(n,) for n in range(30)]


@pytest.mark.parametrize("wrong_clock", [datetime(2025, 1, 1), datetime(2999, 1, 1)])
def test_day_is_published_once_and_late_sales_become_corrections(
    spark, tables, tmp_path, wrong_clock
):
    data_dir = tables(
        amount_data=[(n, 10.0) for n in range(9)], fraud_indicators=[(4, 1)]
    )
    harness = StreamHarness(spark, DailyClose, data_dir, tmp_path)
    within_grace = datetime(2024, 1, 2, 23, 59)
    after_grace = datetime(2024, 1, 3)

    other_sales = [
        (10, wrong_clock, 2),
        (11, within_grace, 3),
        (12, datetime(1999, 1, 1), 4),
    ]
    harness.deliver(
        layouts.METADATA, [(0, at(9, 0), 1), (1, within_grace, 1), *other_sales]
    )
    assert harness.run().published.read().filter("merchant_id = 1").isEmpty()
    harness.deliver(layouts.METADATA, [(13, after_grace, 2), (14, after_grace, 3)])
    assert harness.run().published.read().filter("merchant_id = 1").isEmpty()
    harness.deliver(layouts.METADATA, [(2, at(10, 0), 1), (3, after_grace, 1)])
    harness.die_before_saving_progress()
    published = [(1, date(2024, 1, 1), 20, 2, 0, 0)]
    assert (
        collect_sorted_rows(harness.run().published.read().filter("merchant_id = 1"))
        == published
    )

    harness.deliver(
        layouts.METADATA, [(4, at(11, 0), 1), (0, at(9, 0), 1), (5, within_grace, 1)]
    )
    daily_close = harness.run()
    assert (
        collect_sorted_rows(daily_close.published.read().filter("merchant_id = 1"))
        == published
    )
    assert collect_sorted_rows(daily_close.result().filter("merchant_id = 1")) == [
        ("correction", 1, date(2024, 1, 1), 10, 1, 1, 10),
        ("open", 1, date(2024, 1, 2), 20, 2, 0, 0),
        ("open", 1, date(2024, 1, 3), 10, 1, 0, 0),
        ("published", *published[0]),
    ]


def test_daily_close_totals_reconcile_with_source(spark, awkward_dir):
    totals_df = (
        stream_close_daily_totals(spark, awkward_dir)
        .groupBy()
        .sum("transactions", "frauds")
    )
    sales = [
        s
        for s in read_sales(awkward_dir)
        if s.transaction_ts and s.merchant_id is not None
    ]
    assert collect_sorted_rows(totals_df) == [
        (len(sales), sum(sale.fraud_indicator == 1 for sale in sales))
    ]
