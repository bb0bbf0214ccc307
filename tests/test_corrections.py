"""Tests for merging snapshots and reviews into persisted tables."""

from datetime import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from tests.support import (
    assert_matches_sql,
    load_duckdb_tables,
    create_df,
    collect_sorted_rows,
)
from tillwatch.sources import layouts
from tillwatch.sources.batch_tables import BatchTable, UpsertTable
from tillwatch.sources.tables import Sources
from tillwatch.warehouse.accounts import (
    BalanceHistory,
    upsert_customer_dim,
)
from tillwatch.warehouse.reviews import FraudFlags
from tillwatch.warehouse.schema import CUSTOMERS

LATEST_SNAPSHOTS_SQL = """
SELECT customer_id::VARCHAR AS customer_id, customer_name AS nombre,
       TRY_CAST(account_balance::VARCHAR AS DECIMAL(12, 2)) AS saldo_cuenta,
       last_login AS ultimo_login,
       CASE WHEN customer_data.customer_id IS NULL THEN 'inserted'
            WHEN account_activity.customer_id IS NULL THEN 'untouched' ELSE 'updated' END AS outcome
FROM customer_data FULL JOIN account_activity USING (customer_id)
QUALIFY row_number() OVER (
    PARTITION BY customer_id ORDER BY last_login DESC NULLS LAST, saldo_cuenta DESC NULLS LAST
) = 1
"""


def january_day(day):
    return datetime(2022, 1, day)


def test_batch_replay_is_idempotent(spark, tmp_path):
    totals = UpsertTable(spark, str(tmp_path), "k string, n bigint", keys=["k"])
    totals.add(create_df(spark, "k string, n bigint", [("a", 1), (None, 1)]), 0)
    for _ in range(2):
        totals.add(create_df(spark, "k string, n bigint", [(None, 5), ("b", 5)]), 1)
    assert collect_sorted_rows(totals.read()) == [(None, 6), ("a", 1), ("b", 5)]
    assert collect_sorted_rows(totals.batch(1)) == [(None, 6), ("b", 5)]


def test_failed_batch_write_leaves_no_partial_data(spark, tmp_path):
    table = BatchTable(spark, str(tmp_path), "id bigint")
    with pytest.raises(PySparkException):
        table.write(spark.range(100).filter(assert_true(col("id") < 99).isNull()), 0)
    assert table.read().isEmpty() and table.next_batch_no() == 0
    table.write(spark.range(100), 0)
    assert table.read().count() == 100


def test_upsert_keeps_latest_snapshot_per_customer(spark, awkward_dir):
    merged_df = upsert_customer_dim(spark, awkward_dir)
    assert_matches_sql(
        merged_df.drop("cliente_key"),
        load_duckdb_tables(awkward_dir),
        LATEST_SNAPSHOTS_SQL,
    )
    assert collect_sorted_rows(merged_df.select("cliente_key")) == [
        (n + 1,) for n in range(merged_df.count())
    ]


def test_late_arriving_snapshots_split_and_merge_versions(spark, tmp_path):
    history = BalanceHistory(spark, str(tmp_path))
    initial_rows = [
        (1, 5, january_day(1)),
        (1, 5, january_day(3)),
        (2, 8, january_day(1)),
        (2, 4, january_day(2)),
        (3, 1, january_day(1)),
    ]
    history.merge(create_df(spark, layouts.ACTIVITY.ddl, initial_rows))
    history.merge(
        create_df(
            spark,
            layouts.ACTIVITY.ddl,
            [(1, 6.0, january_day(2)), (2, 8.0, january_day(2))],
        )
    )
    assert collect_sorted_rows(history.read()) == [
        (1, 1, 5, january_day(1), january_day(2), False),
        (1, 2, 6, january_day(2), january_day(3), False),
        (1, 3, 5, january_day(3), None, True),
        (2, 1, 8, january_day(1), None, True),
        (3, 1, 1, january_day(1), None, True),
    ]


def test_merge_writes_only_newer_reviews_for_known_transactions(
    spark, five_sales_dir, tmp_path
):
    fraud_flags = FraudFlags(spark, str(tmp_path))
    fraud_flags.initialize(Sources.open(spark, five_sales_dir))
    unmatched_review = (99, 12345, 1, None)
    batches = [
        [
            (5, 1, 0, january_day(9)),
            (6, 4, 1, january_day(9)),
            unmatched_review,
            unmatched_review,
        ],
        [
            (7, 1, 1, january_day(8)),
            (8, 4, 0, january_day(9)),
            (9, 2, None, january_day(9)),
            unmatched_review,
        ],
    ]
    for reviews in (*batches, batches[0]):
        fraud_flags.merge(create_df(spark, layouts.REVIEWS.ddl, reviews))
    assert fraud_flags.flags.batch(3).isEmpty()
    assert collect_sorted_rows(fraud_flags.flags.batch(2)) == [
        (4, 10, 0, 0, 8, january_day(9))
    ]
    assert collect_sorted_rows(fraud_flags.flags.read())[:2] == [
        (1, 9, 1, 0, 5, january_day(9)),
        (2, 9, 1, 1, None, None),
    ]
    assert collect_sorted_rows(fraud_flags.quarantine.read()) == [unmatched_review]
