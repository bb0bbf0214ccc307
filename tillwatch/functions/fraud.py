"""Predicates and aggregates for fraud labels and anomaly scores."""

from pyspark.sql import Column
from pyspark.sql.functions import col, count, count_if, when

from tillwatch.functions.nulls import nan_to_null
from tillwatch.functions.numbers import as_column, money_total

# Anomaly scores strictly above this mark a sale as risky.
HIGH_SCORE_THRESHOLD = 0.75

# Charges below this amount are typical of card testing ahead of larger fraudulent purchases.
SMALL_AMOUNT_THRESHOLD = 2


def is_fraud(flag: Column | str = "fraud_indicator") -> Column:
    """Return whether the flag is 1 (confirmed fraud). A flag of 2 means disputed."""
    return as_column(flag).eqNullSafe(1)


def is_labelled(flag: Column | str = "fraud_indicator") -> Column:
    """Return whether the sale is labelled as legitimate (0) or fraudulent (1)."""
    return as_column(flag).isin(0, 1)


def is_valid_score(score: Column | str = "anomaly_score") -> Column:
    """Return whether the score is in [0, 1], which excludes NaN and scoring system error codes."""
    return as_column(score).between(0, 1)


def is_high_score(
    score: Column | str = "anomaly_score", threshold: float = HIGH_SCORE_THRESHOLD
) -> Column:
    return nan_to_null(score) > threshold


def fraud_measures() -> list[Column]:
    """Return aggregate expressions for ``transactions``, ``frauds`` and ``fraud_loss``.

    Requires the ``fraud_indicator`` and ``monto`` columns.
    """
    return [
        count("*").alias("transactions"),
        count_if(is_fraud()).alias("frauds"),
        money_total(when(is_fraud(), col("monto"))).alias("fraud_loss"),
    ]
