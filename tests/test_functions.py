import hashlib
import math
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql.functions import col, lit

from tests.datasets import INF, NAN
from tests.support import create_df, collect_rows
from tillwatch.functions import numbers, times, tokens


@pytest.fixture
def evaluate(spark):
    """Return a function that evaluates an expression over a list of values in column ``x``."""

    def evaluate_expression(expression, type_, values):
        df = create_df(spark, f"x {type_}", [(value,) for value in values])
        return [row[0] for row in df.select(expression).collect()]

    return evaluate_expression


def test_to_money_rounds_decimal_representation_half_away_from_zero(evaluate):
    values = [1.005, -1.005, 2.675, 0.004999, NAN, INF, 1e11, None]
    expected = [
        Decimal("1.01"),
        Decimal("-1.01"),
        Decimal("2.68"),
        Decimal(0),
        *[None] * 4,
    ]
    assert evaluate(numbers.to_money("x"), "double", values) == expected


def test_double_to_money_matches_to_money(evaluate):
    ties = [
        float(f"{integer_part}.{n:02}5")
        for integer_part in (0, 1, 8191, 10**10 - 1)
        for n in range(100)
    ]
    near_ties = [
        math.nextafter(tie, direction) for tie in ties for direction in (0, tie, INF)
    ]
    non_ties = [tie + offset for tie in ties for offset in (-2e-5, 2e-5, 0.005)]
    values = [
        sign * value
        for value in (*near_ties, *non_ties, 0.0, 1e300, INF, NAN)
        for sign in (1, -1)
    ]
    is_equal = numbers.double_to_money("x").eqNullSafe(numbers.to_money("x"))
    assert all(evaluate(is_equal, "double", [*values, None]))


@pytest.mark.parametrize(
    "type_, edge", [(numbers.MONEY, 9999999999.995), (numbers.SCORE, 99.99995)]
)
def test_fits_decimal_matches_try_cast_at_overflow_boundary(evaluate, type_, edge):
    boundary_values = [math.nextafter(edge, 0), edge, math.nextafter(edge, INF)]
    values = [
        *boundary_values,
        *(-value for value in boundary_values),
        0.0,
        INF,
        -INF,
        NAN,
        None,
    ]
    fits = evaluate(numbers.fits_decimal("x", type_), "double", values)
    assert fits == evaluate(col("x").try_cast(type_).isNotNull(), "double", values)
    assert fits[:3] == [True, False, False]
    overflows = evaluate(
        numbers.overflows_decimal("x", type_), "double", [INF, NAN, None]
    )
    assert overflows == [True, False, False]


def test_rounded_percentage_is_exact(spark):
    pairs = [(part, whole) for whole in (1, 3, 160, 800) for part in range(whole + 1)]
    pairs.append((2**62, 2**63 - 1))
    df = create_df(spark, "part bigint, whole bigint", pairs)
    expected = [
        ((Decimal(100 * part) / whole).quantize(Decimal("0.01"), ROUND_HALF_UP),)
        for part, whole in pairs
    ]
    assert (
        collect_rows(df.select(numbers.rounded_percentage("part", "whole"))) == expected
    )


def test_parse_timestamp_accepts_only_valid_timestamps(evaluate):
    valid = {
        "2024-02-29 23:59:59": datetime(2024, 2, 29, 23, 59, 59),
        "2024-03-10T02:30:00.25": datetime(2024, 3, 10, 2, 30, 0, 250_000),
        "0001-01-01 00:00:00.000001": datetime(1, 1, 1, 0, 0, 0, 1),
    }
    invalid = [
        "2023-02-29 00:00:00",
        "2024-01-01 24:00:00",
        "2024-01-01 23:59:60",
        "0000-01-01 00:00:00",
        "2024-01-01",
        "2024-1-1 00:00:00",
        " 2024-01-01 00:00:00",
        "2024-01-01 00:00:00\n",
        "2024-01-01 00:00:00Z",
        "2024-01-01 00:00:00.",
        "2024-01-01 00:00:00.1234567",
    ]
    parsed = evaluate(times.parse_timestamp("x"), "string", [*valid, *invalid])
    assert parsed == [*valid.values(), *[None] * len(invalid)]


def test_time_arithmetic_ignores_daylight_saving(spark):
    dst_gap_ts = datetime(2024, 3, 10, 2, 30, 0, 250_000)
    day_before = dst_gap_ts - timedelta(days=1)
    df = create_df(
        spark, "a timestamp_ntz, b timestamp_ntz", [(day_before, dst_gap_ts)]
    )
    assert collect_rows(
        df.select(
            times.shift_days("a", lit(1)),
            times.minutes_between("a", "b"),
            times.format_timestamp("b"),
            times.from_epoch_micros(times.epoch_micros("b")),
            times.month_start("b"),
            *times.date_parts("b").values(),
        )
    ) == [
        (dst_gap_ts, 1440, "2024-03-10 02:30:00.250000", dst_gap_ts, date(2024, 3, 1))
        + (2024, 3, 10, 2, 30, 7, True)
    ]


def test_time_buckets_have_constant_width_across_unix_epoch(evaluate):
    timestamps = [
        datetime(1970, 1, 1) + timedelta(minutes=n) for n in (-11, -10, -1, 0, 9, 10)
    ]
    buckets = evaluate(
        times.time_bucket("x", timedelta(minutes=10)), "timestamp_ntz", timestamps
    )
    assert [bucket - buckets[0] for bucket in buckets] == [0, 1, 1, 2, 2, 3]


def test_paydays(evaluate):
    days = [datetime(2024, 2, day) for day in (14, 15, 28, 29)]
    assert evaluate(times.is_payday("x"), "timestamp_ntz", days) == [
        False,
        True,
        False,
        True,
    ]


def test_card_token_changes_only_for_high_score_and_even_id(spark):
    default_token, fraud_token = (
        hashlib.md5(seed).hexdigest()[:16].upper()
        for seed in (b"CARD_10", b"CARD_10_FRAUD_ATTEMPT")
    )
    cases = {
        (4, 10, 0.75004): fraud_token,
        (-4, 10, 999.0): fraud_token,
        (4, 10, 0.75): default_token,
        (-3, 10, 0.9): default_token,
        (4, 10, NAN): default_token,
        (4, 10, None): default_token,
        (4, None, 0.9): None,
    }
    df = create_df(
        spark, "transaction_id bigint, customer_id bigint, anomaly_score double", cases
    )
    assert [row[0] for row in df.select(tokens.card_token()).collect()] == list(
        cases.values()
    )


def test_text_id_parity_uses_trailing_hex_digit(evaluate):
    ids = ["TXa", "TXB", "12", "TXz", "12 ", "TX٢"]
    assert evaluate(tokens.text_id_is_even("x"), "string", ids) == [
        True,
        False,
        True,
        *[None] * 3,
    ]
