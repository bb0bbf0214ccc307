"""Test the physical plan properties required to run at scale."""

import re

import pytest
from pyspark.sql.functions import greatest, lit

from tests.support import executed_plan, create_df, collect_sorted_rows, settings
from tillwatch.operators.joins import build_range_filter
from tillwatch.plans.transactions import (
    join_transaction_core,
    purchases,
    join_transaction_fragments,
)
from tillwatch.reports.categories import fraud_rate_by_category
from tillwatch.reports.merchants import top_vulnerable_merchants
from tillwatch.reports.trends import fraud_by_weekday_hour
from tillwatch.sources import layouts
from tillwatch.sources.tables import Sources
from tillwatch.warehouse.reviews import restate_daily_losses


def test_fragments_shuffle_once_and_only_strings_use_sort_aggregate(spark, awkward_dir):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = executed_plan(join_transaction_core(spark, awkward_dir))
    assert len(re.findall(r"- Exchange ", plan)) == len(layouts.FRAGMENTS)
    assert all(
        "max(category" in line for line in plan.splitlines() if "SortAggregate" in line
    )


def test_outlier_key_does_not_widen_range_filter(spark):
    keys = [7, *range(5_000_000, 5_000_100), *range(9_000_000, 9_000_100)]
    range_filter = build_range_filter(
        create_df(spark, "id bigint", [(n,) for n in [*keys, None]]), "id"
    )
    assert collect_sorted_rows(spark.range(10_000_000).filter(range_filter)) == [
        (n,) for n in keys
    ]


def test_report_prunes_unused_columns(spark, awkward_dir):
    plan = executed_plan(top_vulnerable_merchants(spark, awkward_dir))
    scanned_columns = set(
        re.findall(r"(\w+):", " ".join(re.findall("ReadSchema: (.*)", plan)))
    )
    assert "transaction_amount" in scanned_columns
    assert scanned_columns.isdisjoint(
        {"amount", "anomaly_score", "category", "customer_name", "address"}
    )


def test_filters_are_pushed_down_to_scans(spark, awkward_dir):
    plan = executed_plan(fraud_by_weekday_hour(spark, awkward_dir))
    assert "PushedFilters: [IsNotNull(transaction_ts)]" in plan
    assert (
        "PushedFilters: [EqualNullSafe(fraud_indicator,1), IsNotNull(transaction_id)]"
        in plan
    )


def test_bucketed_fragments_join_without_shuffle(spark, awkward_dir):
    table_layouts = (*layouts.WAREHOUSE_SOURCES, layouts.REVIEWS)
    bucketed = Sources.open(spark, awkward_dir).save_bucketed(
        "bucketed", 8, table_layouts
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "Exchange" not in executed_plan(join_transaction_fragments(bucketed))
        assert "Exchange" not in executed_plan(purchases(bucketed, bucketed.amounts))
    for job in (fraud_rate_by_category, restate_daily_losses):
        assert collect_sorted_rows(job(spark, bucketed)) == collect_sorted_rows(
            job(spark, awkward_dir)
        )


def test_save_bucketed_rejects_skewed_key(spark):
    flags_df = spark.range(400_000).select(
        greatest("id", lit(150_000)).alias("transaction_id"),
        lit(0).alias("fraud_indicator"),
    )
    with pytest.raises(ValueError, match="150001 of the 400000 rows"):
        Sources(spark, lambda layout: flags_df).save_bucketed(
            "lopsided", 8, [layouts.FLAGS]
        )
