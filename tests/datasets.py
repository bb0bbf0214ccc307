"""Synthetic source tables for the tests. All names, addresses and sales are fictitious."""

import random
from datetime import datetime, timedelta

NAN, INF = float("nan"), float("inf")

# Five sales whose expected results can be computed by hand. Customer 77 is not in customer_data.
FIVE_SALES = {
    "transaction_records": [
        (1, 5.0, 9),
        (2, 5.0, 9),
        (4, 5.0, 10),
        (6, 5.0, 10),
        (8, 5.0, 77),
    ],
    "transaction_metadata": [
        (1, datetime(2022, 1, 1, 0, 0, 0), 1),
        (2, datetime(2022, 1, 1, 0, 1, 30), 2),
        (4, datetime(2022, 1, 3, 8), 3),
        (6, datetime(2022, 1, 3, 8), 3),
        (8, datetime(2022, 1, 2, 12), 1),
    ],
    "amount_data": [(1, 1.005), (2, 1.01), (4, 20.0), (6, 30.0), (8, 99.0)],
    "anomaly_scores": [(1, 0.9), (2, 0.75), (4, 0.75004), (8, 0.1)],
    "fraud_indicators": [(1, 1), (2, 1), (6, 0), (8, 1)],
    "transaction_category_labels": [
        (1, "Food"),
        (2, "Food"),
        (6, "Food"),
        (8, "Online"),
    ],
    "customer_data": [(9, "Nine", 30, "9 Test Road"), (10, "Ten", 40, "10 Test Road")],
    "account_activity": [(9, 12.345, datetime(2021, 12, 31))],
    "suspicious_activity": [(10, 1)],
    "merchant_data": [
        (1, "Shop A", "North"),
        (2, "Shop A", "South"),
        (3, "Shop B", "North"),
    ],
}

_TYPICAL_AMOUNTS = [
    0.5,
    1.0,
    1.005,
    1.99,
    1.995,
    2.0,
    20.0,
    20.0,
    20.0,
    21.0,
    49.995,
    50.0,
    200.0,
    999.99,
]
_EDGE_CASE_AMOUNTS = [
    None,
    NAN,
    INF,
    -INF,
    0.0,
    0.004,
    -1.005,
    -50.0,
    9.6e9,
    9999999999.995,
    1e11,
]
_EDGE_CASE_SCORES = [
    None,
    NAN,
    INF,
    -1.0,
    999.0,
    0.0,
    1.0,
    0.75,
    0.75004,
    0.29,
    0.57,
    0.12345,
    99.99995,
]
_CATEGORIES = ["Web", "Web", "Web", "Trips", "Fuel", "Fuel", "Cafetería", "Cafetería"]
_EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "WEB",
    "Web ",
    "NULL",
    'a, "b"',
    "two\r\nlines",
    "#1",
    "𝔸" * 100,
]
_AGES = [None, -1, 17, 18, 29, 30, 65, 120, 121]
_TOWNS = ["North", " north ", "NORTH", "South", "South", "", None, "x" * 151]
# Includes a payday, a month end, and New York's DST gap on 10 March 2024.
_PEAK_HOURS = [
    datetime(2024, 1, 16, 1),
    datetime(2024, 2, 14, 23),
    datetime(2024, 2, 15, 1),
    datetime(2024, 2, 29, 23),
    datetime(2024, 3, 9, 1, 30),
    datetime(2024, 3, 10, 1, 30),
]


def generate_edge_case_tables(
    seed: int = 0, n_sales: int = 1500
) -> dict[str, list[tuple]]:
    """Generate source tables with ties, boundary values, missing data and duplicates.

    Keys are skewed: one customer and one merchant each have about a third of the sales. Most
    timestamps are whole minutes within a few hours, so gaps exactly at a threshold are common.
    """
    rng = random.Random(seed)
    customer_ids = [0, -3, 9, 10, 100, 2**40, *range(200, 240)]
    merchant_ids = [0, 7, 10, 70, *range(500, 512)]
    transaction_ids = sorted(rng.sample(range(-50, 20_000), n_sales))

    def maybe_edge_case(value, edge_cases):
        return rng.choice(edge_cases) if rng.random() < 0.1 else value

    def sample_skewed_key(keys):
        return (
            keys[0]
            if rng.random() < 1 / 3
            else maybe_edge_case(rng.choice(keys), [None, 9999])
        )

    def sample_timestamp():
        timestamp = rng.choice(_PEAK_HOURS) + timedelta(minutes=rng.randrange(150))
        return maybe_edge_case(
            timestamp, [None, timestamp + timedelta(microseconds=1), _PEAK_HOURS[0]]
        )

    def sample_amount():
        return maybe_edge_case(rng.choice(_TYPICAL_AMOUNTS), _EDGE_CASE_AMOUNTS)

    def sample_string(choices):
        return maybe_edge_case(rng.choice(choices), [*_EDGE_CASE_STRINGS, "y" * 101])

    def perturb_rows(rows):
        sampled_rows = [row for row in rows if rng.random() > 0.04]
        sampled_rows += (
            rng.choices(sampled_rows, k=len(sampled_rows) // 15) + sampled_rows[:1] * 2
        )
        return rng.sample(sampled_rows, len(sampled_rows))

    amounts = {n: sample_amount() for n in transaction_ids}
    scores = {
        n: maybe_edge_case(round(rng.random(), 2), _EDGE_CASE_SCORES)
        for n in transaction_ids
    }

    def sample_fraud_flag(transaction_id):
        is_risky = (scores[transaction_id] or 0) > 0.75 and (
            amounts[transaction_id] or 0
        ) >= 50
        return maybe_edge_case(
            int(rng.random() < (0.9 if is_risky else 0.08)), [None, 2]
        )

    addresses = [f"{n} Test Road" for n in range(60)] + [
        "1  TEST\tRoad ",
        " 2 test road",
    ]
    return {
        "transaction_records": perturb_rows(
            (
                n,
                maybe_edge_case(amounts[n], _TYPICAL_AMOUNTS),
                sample_skewed_key(customer_ids),
            )
            for n in transaction_ids
        ),
        "transaction_metadata": perturb_rows(
            (n, sample_timestamp(), sample_skewed_key(merchant_ids))
            for n in transaction_ids
        ),
        "amount_data": perturb_rows(amounts.items()),
        "anomaly_scores": perturb_rows(scores.items()),
        "fraud_indicators": perturb_rows(
            (n, sample_fraud_flag(n)) for n in transaction_ids
        ),
        "transaction_category_labels": perturb_rows(
            (n, sample_string(_CATEGORIES)) for n in transaction_ids
        ),
        "customer_data": perturb_rows(
            (
                n,
                sample_string(["Ann", "z" * 101]),
                rng.choice(_AGES),
                sample_string(addresses),
            )
            for n in customer_ids
        ),
        "account_activity": perturb_rows(
            (sample_skewed_key(customer_ids) or 0, sample_amount(), sample_timestamp())
            for _ in range(n_sales // 6)
        ),
        "suspicious_activity": perturb_rows(
            (rng.choice([*customer_ids, 9999]), rng.choice([0, 0, 0, 0, 1, None]))
            for _ in range(40)
        ),
        "merchant_data": perturb_rows(
            (
                n,
                sample_string(["Shop A", "Shop B", "shop a", "Ñu", None]),
                rng.choice(_TOWNS),
            )
            for n in merchant_ids
        ),
        "fraud_reviews": perturb_rows(
            (
                n,
                maybe_edge_case(rng.choice(transaction_ids[::8]), [-999]),
                maybe_edge_case(rng.randrange(2), [None]),
                sample_timestamp(),
            )
            for n in range(n_sales // 3)
        ),
    }
