"""Column expressions for monetary amounts, scores and percentages."""

import re
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    lit,
    rint,
    try_divide,
    when,
)

from tillwatch.functions.nulls import nan_to_null

MONEY = "decimal(12,2)"
MONEY_TOTAL = "decimal(22,2)"
MONEY_RUNNING_TOTAL = "decimal(32,2)"
SCORE = "decimal(6,4)"


def as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    return F.abs(value) < float("inf")


def to_money(amount: Column | str) -> Column:
    """Round the decimal representation to cents, half away from zero; null on NaN or overflow."""
    return as_column(amount).try_cast(MONEY)


def double_to_money(amount: Column | str) -> Column:
    """Fast ``to_money`` for doubles; falls back to it near a half-cent tie or when out of range."""
    cents = as_column(amount) * 100
    nearest_cents = rint(cents)
    use_fast_path = (F.abs(cents - nearest_cents) < 0.499) & fits_decimal(amount, MONEY)
    rounded = nearest_cents.cast("bigint").cast("decimal(12,0)") * lit(Decimal("0.01"))
    return when(use_fast_path, rounded.cast(MONEY)).otherwise(to_money(amount))


def to_score(score: Column | str) -> Column:
    """Round a score to the warehouse's four decimal places; null on NaN or overflow."""
    return as_column(score).try_cast(SCORE)


def fits_decimal(value: Column | str, decimal_type: str) -> Column:
    """Check whether a double fits ``decimal_type`` after rounding; much cheaper than casting."""
    precision, scale = (int(digits) for digits in re.findall(r"\d+", decimal_type))
    overflow_threshold = float(f"{'9' * (precision - scale)}.{'9' * scale}5")
    return coalesce(F.abs(value) < overflow_threshold, lit(False))


def overflows_decimal(value: Column | str, decimal_type: str) -> Column:
    """Check whether a number, including infinity, overflows ``decimal_type`` after rounding."""
    return nan_to_null(value).isNotNull() & ~fits_decimal(value, decimal_type)


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null for empty or all-null input."""
    return coalesce(F.sum(value), lit(0))


def money_total(amount: Column | str) -> Column:
    """Sum monetary amounts exactly, returning 0 for empty or all-null input."""
    return total(amount).cast(MONEY_TOTAL)


def rounded_percentage(part: Column | str, whole: Column | str) -> Column:
    """Return ``100 * part / whole`` for counts, rounded half up to two places without float error."""
    part, whole = (as_column(count).cast("decimal(20,0)") for count in (part, whole))
    basis_points = call_function("div", part * 20000 + whole, whole * 2)
    return (basis_points.cast("decimal(5,0)") / 100).cast("decimal(5,2)")


def float_percentage(part: Column | str, whole: Column | str) -> Column:
    """Return ``100 * part / whole`` without rounding; null when ``whole`` is 0."""
    return try_divide(as_column(part) * 100.0, whole)
