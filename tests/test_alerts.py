"""Tests for detector window boundaries and the backtest that compares detectors."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest

from tests.support import load_duckdb_tables, read_sales, collect_sorted_rows, settings
from tillwatch.alerts.amounts import card_testing_alerts, uncovered_refunds
from tillwatch.alerts.backtest import alert_backtest
from tillwatch.alerts.limits import velocity_limit_declines
from tillwatch.alerts.pace import rolling_customer_velocity
from tillwatch.sql_definitions import load_sql_definitions

NOON = datetime(2024, 1, 1, 12)


@pytest.fixture
def one_customer(tables):
    """Return a writer for one customer's sales, given as (minutes after noon, merchant, amount)."""

    def write_sales(*sales):
        indexed_sales = list(enumerate(sales))
        return tables(
            transaction_records=[(n, 0.0, 1) for n, _ in indexed_sales],
            transaction_metadata=[
                (n, NOON + timedelta(minutes=s[0]), s[1]) for n, s in indexed_sales
            ],
            amount_data=[(n, sale[2]) for n, sale in indexed_sales],
        )

    return write_sales


def test_rolling_window_excludes_start_and_includes_ties_at_end(spark, one_customer):
    data_dir = one_customer(
        (0, 1, 5), (59, 2, None), (60, 2, -1), (60, None, 2), (1440, 1, 1)
    )
    assert [
        row[3:]
        for row in collect_sorted_rows(rolling_customer_velocity(spark, data_dir))
    ] == [
        (1, 1, 1, 5),
        (2, 2, 2, 5),
        (3, 1, 4, 6),
        (3, 1, 4, 6),
        (1, 1, 4, 2),
    ]


def test_probe_window_includes_start_and_excludes_end(spark, one_customer):
    data_dir = one_customer(
        (0, 1, 1.0), (30, 2, 1.99), (60, 1, 1.0), (60, 1, 50.0), (61, 1, 50.0)
    )
    alerts_df = card_testing_alerts(spark, data_dir)
    assert collect_sorted_rows(
        alerts_df.select("transaction_id", "probes", "first_probe_ts")
    ) == [
        (3, 2, NOON),
        (4, 2, NOON + timedelta(minutes=30)),
    ]


def test_refund_is_covered_only_by_prior_purchases_at_same_merchant(
    spark, one_customer
):
    data_dir = one_customer(
        (0, 1, 30.0), (1, 1, -20.0), (2, 1, -25.0), (3, 2, -5.0), (4, 2, 5.0)
    )
    refunds_df = uncovered_refunds(spark, data_dir)
    assert collect_sorted_rows(
        refunds_df.select("transaction_id", "refund", "paid_before", "uncovered")
    ) == [
        (2, 25, 10, 15),
        (3, 5, 0, 5),
    ]


def test_covered_refund_is_not_flagged_after_uncovered_refund(spark, one_customer):
    data_dir = one_customer((0, 1, -100.0), (1, 1, 50.0), (2, 1, -50.0))
    refunds_df = uncovered_refunds(spark, data_dir)
    assert collect_sorted_rows(refunds_df.select("transaction_id", "uncovered")) == [
        (0, 100)
    ]


@pytest.mark.parametrize("limit, minutes", [(2, 10), (5, 45)])
def test_velocity_limit_declines_match_sequential_reference(
    spark, awkward_dir, tmp_path, limit, minutes
):
    window = timedelta(minutes=minutes)
    accepted = defaultdict(list)
    expected = []
    purchases = [
        s
        for s in read_sales(awkward_dir)
        if s.transaction_ts and s.customer_id is not None
    ]
    for sale in sorted(
        purchases, key=lambda sale: (sale.transaction_ts, sale.transaction_id)
    ):
        recent = [
            ts for ts in accepted[sale.customer_id] if ts > sale.transaction_ts - window
        ]
        if len(recent) < limit:
            accepted[sale.customer_id].append(sale.transaction_ts)
        else:
            expected.append(
                (sale.transaction_id, recent[0] + window, sale.fraud_indicator == 1)
            )

    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        declined_df = velocity_limit_declines(
            spark, awkward_dir, limit, window, str(tmp_path)
        )
    assert collect_sorted_rows(
        declined_df["transaction_id", "blocked_until", "is_fraud"]
    ) == sorted(expected)
    summary_df = spark.read.parquet(str(tmp_path / "summary")).drop("amount")
    assert dict(summary_df.collect()) == Counter(is_fraud for *_, is_fraud in expected)


def test_backtest_metrics_match_detector_definitions(spark, awkward_dir):
    sales = read_sales(awkward_dir)
    labelled_ids = {
        sale.transaction_id for sale in sales if sale.fraud_indicator in (0, 1)
    }
    fraud_ids = {sale.transaction_id for sale in sales if sale.fraud_indicator == 1}
    losses = {
        sale.transaction_id: Decimal(str(amount)).quantize(
            Decimal("0.01"), ROUND_HALF_UP
        )
        for sale in sales
        if (amount := sale.transaction_amount) and abs(amount) < 9999999999.995
    }

    connection = load_duckdb_tables(awkward_dir)
    definitions = load_sql_definitions()
    queries = {
        "impossible_travel": definitions["impossible_travel_alerts"],
        "rapid_switch": definitions["stream_velocity_alerts"],
        "card_testing": definitions["card_testing_alerts"],
        "double_charge": definitions["double_charges"],
        "amount_outlier": definitions["amount_outliers"],
        "uncovered_refund": definitions["uncovered_refunds"],
        "over_balance": f"{definitions['balance_at_purchase']} WHERE exceeds_balance",
        "burst": f"""
            SELECT transaction_id
            FROM transaction_records JOIN transaction_metadata USING (transaction_id)
            JOIN ({definitions["purchase_bursts"]}) USING (customer_id)
            WHERE transaction_ts BETWEEN started_at AND ended_at""",
    }
    alerts = {
        detector: {row[0] for row in connection.sql(query).fetchall()} & labelled_ids
        for detector, query in queries.items()
    }
    high_score_ids = {
        sale.transaction_id for sale in sales if 0.75 < (sale.anomaly_score or 0) <= 1
    }
    alerts["high_score"] = high_score_ids & labelled_ids
    single_detector_ids = {
        n
        for n in fraud_ids
        if sum(n in alerted_ids for alerted_ids in alerts.values()) == 1
    }
    alerts["any"] = set().union(*alerts.values())

    expected = []
    for detector, alerted_ids in sorted(alerts.items()):
        true_positives = len(alerted_ids & fraud_ids)
        loss = sum(losses.get(n, 0) for n in alerted_ids & fraud_ids)
        precision_recall = (
            true_positives / len(alerted_ids),
            true_positives / len(fraud_ids),
        )
        expected.append(
            (
                detector,
                len(alerted_ids),
                true_positives,
                len(alerted_ids & single_detector_ids),
                loss,
                *precision_recall,
            )
        )
    assert collect_sorted_rows(alert_backtest(spark, awkward_dir)) == expected
