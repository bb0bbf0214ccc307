"""Backtest the fraud detectors against labelled transactions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from tillwatch.alerts.amounts import (
    DOUBLE_CHARGE_WINDOW,
    find_charges_after_probes,
    find_amount_outliers,
    find_excess_refunds,
    find_duplicate_charges,
    with_balances,
)
from tillwatch.alerts.cloning import (
    SWITCH_WINDOW,
    TRAVEL_WINDOW,
    find_impossible_travel,
    find_rapid_merchant_switches,
)
from tillwatch.alerts.pace import BURST_GAP, find_burst_purchases
from tillwatch.functions.fraud import (
    is_fraud,
    is_high_score,
    is_labelled,
    is_valid_score,
)
from tillwatch.functions.nulls import all_not_null
from tillwatch.functions.numbers import money_total
from tillwatch.jobs import job
from tillwatch.operators.fragments import merge_by_key
from tillwatch.operators.sessions import filter_purchases_within_gap
from tillwatch.parallel import map_concurrently
from tillwatch.plans.transactions import transactions
from tillwatch.scratch import materialize
from tillwatch.sources.tables import Data, Sources


def score_detectors(labels_df: DataFrame, alerts: dict[str, DataFrame]) -> DataFrame:
    """Evaluate each detector, and all detectors combined as ``any``, against the fraud labels.

    ``sole_catches`` counts the frauds that exactly one detector caught.
    """
    fragments = {
        name: alerts_df.select("transaction_id") for name, alerts_df in alerts.items()
    }
    fragments["_outcomes"] = labels_df.select(
        "transaction_id", "fraud_indicator", "monto"
    )
    detector_count = sum(col(name) for name in alerts)
    alert_conditions = {
        **{name: col(name) > 0 for name in alerts},
        "any": detector_count > 0,
    }

    metrics = []
    for name, is_flagged in alert_conditions.items():
        is_true_positive = is_flagged & is_fraud()
        alert_count = count_if(is_flagged)
        true_positives = count_if(is_true_positive)
        metrics.append(
            struct(
                lit(name).alias("detector"),
                alert_count.alias("alerts"),
                true_positives.alias("frauds_caught"),
                count_if(is_true_positive & (detector_count == 1)).alias(
                    "sole_catches"
                ),
                money_total(when(is_true_positive, col("monto"))).alias("loss_caught"),
                try_divide(true_positives, alert_count).alias("alert_precision"),
                try_divide(true_positives, count_if(is_fraud())).alias("fraud_recall"),
            )
        )
    labelled_df = merge_by_key(fragments, "transaction_id").filter(is_labelled())
    return labelled_df.agg(array(*metrics).alias("scores")).select(inline("scores"))


@job
def alert_backtest(spark: SparkSession, data: Data) -> DataFrame:
    """Backtest the detectors on historical purchases and report their precision and recall.

    Covers every transaction-level detector. Each flags the same sales as its standalone job.
    """
    sources = Sources.open(spark, data)
    sales_df = transactions(sources.records, sources.metadata, sources.amounts)
    sales_df = materialize(sales_df.drop("amount", "transaction_amount"), compact=True)
    purchases_df = sales_df.filter(all_not_null("customer_id", "transaction_ts"))
    # Four detectors only compare purchases minutes apart. Isolated purchases can neither trigger
    # nor suppress their alerts, so filter those out first.
    max_gap = max(TRAVEL_WINDOW, SWITCH_WINDOW, BURST_GAP, DOUBLE_CHARGE_WINDOW)
    candidates_df = materialize(
        filter_purchases_within_gap(purchases_df, max_gap), compact=True
    )
    detectors = {
        "high_score": lambda: sources.scores.filter(
            is_valid_score() & is_high_score()
        ).distinct(),
        "impossible_travel": lambda: find_impossible_travel(candidates_df, sources),
        "rapid_switch": lambda: find_rapid_merchant_switches(candidates_df),
        "burst": lambda: find_burst_purchases(candidates_df),
        "card_testing": lambda: find_charges_after_probes(purchases_df),
        "double_charge": lambda: find_duplicate_charges(candidates_df),
        "amount_outlier": lambda: find_amount_outliers(sales_df),
        "over_balance": lambda: with_balances(purchases_df, sources.activity).filter(
            "exceeds_balance"
        ),
        "uncovered_refund": lambda: find_excess_refunds(purchases_df),
    }
    alerts = map_concurrently(spark, lambda detect: detect(), detectors.values())
    labels_df = transactions(sources.flags, sources.amounts)
    return score_detectors(labels_df, dict(zip(detectors, alerts)))
