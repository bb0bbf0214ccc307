"""Validate exact model fits against NumPy and predictions against held-out sales."""

import random
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest

from tests.datasets import generate_edge_case_tables
from tests.support import read_sales, read_table, collect_sorted_rows
from tillwatch.jobs import all_jobs
from tillwatch.models.categories import predict_missing_categories
from tillwatch.models.forecast import forecast_daily_fraud
from tillwatch.models.fraud_risk import (
    calibrate_anomaly_score,
    fraud_classifier,
    fraud_risk_factors,
)
from tillwatch.models.segments import customer_segments
from tillwatch.models.unusual_merchants import detect_unusual_merchants

CUTOFF = datetime(2024, 3, 1)
MODEL_JOBS = [
    job for job in all_jobs().values() if job.__module__.startswith("tillwatch.models")
]


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def filter_labelled_sales(sales):
    scored = [sale for sale in sales if sale.anomaly_score is not None]
    return [
        s for s in scored if 0 <= s.anomaly_score <= 1 and s.fraud_indicator in (0, 1)
    ]


def filter_valid_charges(sales):
    purchases = [
        sale for sale in sales if sale.transaction_ts and sale.customer_id is not None
    ]
    return [sale for sale in purchases if 0 < (sale.transaction_amount or 0) < 1e10]


def auc(scores, labels):
    scores = np.array(scores)
    labels = np.array(labels)
    differences = scores[labels == 1][:, None] - scores[labels == 0]
    return (np.sign(differences).mean() + 1) / 2


def test_classifier_outperforms_upstream_anomaly_score(spark, sample_dir, tmp_path):
    result_df = fraud_classifier(spark, sample_dir, str(tmp_path / "model"))
    probabilities = {
        row.transaction_id: row.fraud_probability for row in result_df.collect()
    }
    recent_sales = [
        s
        for s in read_sales(sample_dir)
        if s.transaction_ts and s.transaction_ts >= CUTOFF
    ]
    assert set(probabilities) == {sale.transaction_id for sale in recent_sales}
    assert all(0 <= p <= 1 for p in probabilities.values())

    holdout = filter_labelled_sales(recent_sales)
    labels = [sale.fraud_indicator for sale in holdout]
    predicted = [probabilities[sale.transaction_id] for sale in holdout]
    assert (
        auc(predicted, labels)
        > auc([sale.anomaly_score for sale in holdout], labels) + 0.02
    )
    assert 0.5 < np.mean(predicted) / np.mean(labels) < 2
    assert (tmp_path / "model" / "stages").is_dir()


def test_post_cutoff_labels_do_not_leak_into_predictions(spark, awkward_dir, tables):
    base_tables = generate_edge_case_tables()
    holdout_ids = {
        n
        for n, ts, _ in base_tables["transaction_metadata"]
        if (ts or CUTOFF) >= CUTOFF
    }
    flipped_labels = [
        (n, int(label == 0) if n in holdout_ids else label)
        for n, label in base_tables["fraud_indicators"]
    ]
    changed_categories = [
        (n, "Other" if n in holdout_ids and category else category)
        for n, category in base_tables["transaction_category_labels"]
    ]
    training_metadata = [
        row for row in base_tables["transaction_metadata"] if row[0] not in holdout_ids
    ]
    for job, overrides in (
        (fraud_classifier, {"fraud_indicators": flipped_labels}),
        (
            predict_missing_categories,
            {"transaction_category_labels": changed_categories},
        ),
        (forecast_daily_fraud, {"transaction_metadata": training_metadata}),
    ):
        before, after = (
            collect_sorted_rows(job(spark, d))
            for d in (awkward_dir, tables(**base_tables | overrides))
        )
        assert after == [
            tuple(
                pytest.approx(x, rel=1e-9) if isinstance(x, float) else x for x in row
            )
            for row in before
        ]


def test_calibration_matches_isotonic_regression(spark, data_dir):
    labels_by_score = defaultdict(list)
    for sale in filter_labelled_sales(read_sales(data_dir)):
        rounded = Decimal(str(sale.anomaly_score)).quantize(
            Decimal("0.0001"), ROUND_HALF_UP
        )
        labels_by_score[rounded].append(sale.fraud_indicator)
    blocks = []
    for score in sorted(labels_by_score):
        scores, labels = [score], labels_by_score[score]
        while blocks and sum(blocks[-1][1]) * len(labels) > sum(labels) * len(
            blocks[-1][1]
        ):
            previous_scores, previous_labels = blocks.pop()
            scores, labels = previous_scores + scores, previous_labels + labels
        blocks.append((scores, labels))
    assert collect_sorted_rows(calibrate_anomaly_score(spark, data_dir)) == [
        (
            score,
            len(labels_by_score[score]),
            sum(labels_by_score[score]),
            pytest.approx(sum(labels) / len(labels)),
        )
        for scores, labels in blocks
        for score in scores
    ]


def test_risk_factors_match_maximum_likelihood_fit(spark, data_dir):
    activity_rows = read_table(data_dir, "suspicious_activity")
    suspicious_ids = {
        row["customer_id"] for row in activity_rows if row["suspicious_flag"] == 1
    }
    sales = filter_valid_charges(filter_labelled_sales(read_sales(data_dir)))
    terms = {
        "intercept": [1] * len(sales),
        "anomaly_score": [sale.anomaly_score for sale in sales],
        "log_amount": [np.log1p(sale.transaction_amount) for sale in sales],
        "night": [sale.transaction_ts.hour < 6 for sale in sales],
        "weekend": [sale.transaction_ts.isoweekday() > 5 for sale in sales],
        "suspicious": [sale.customer_id in suspicious_ids for sale in sales],
    }
    x = np.array(list(terms.values()), float).T
    y = np.array([s.fraud_indicator for s in sales])
    weights = np.zeros(len(terms))
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ weights))
        weights += np.linalg.solve(x.T * (p * (1 - p)) @ x, x.T @ (y - p))
    assert collect_sorted_rows(fraud_risk_factors(spark, data_dir)) == [
        (term, pytest.approx(odds_ratio, rel=1e-9), len(sales))
        for term, odds_ratio in sorted(zip(terms, np.exp(weights)))
    ]


def test_segments_form_compact_clusters(spark, data_dir):
    sales_by_customer = defaultdict(list)
    for sale in filter_valid_charges(read_sales(data_dir)):
        sales_by_customer[sale.customer_id].append(sale)
    result = collect_sorted_rows(customer_segments(spark, data_dir))
    assert [row[:5] for row in result] == [
        (
            customer,
            len(sales),
            pytest.approx(np.mean([sale.transaction_amount for sale in sales])),
            pytest.approx(np.mean([sale.transaction_ts.hour < 6 for sale in sales])),
            sum(sale.fraud_indicator == 1 for sale in sales),
        )
        for customer, sales in sorted(sales_by_customer.items())
    ]

    features = np.array([(np.log(row[1]), np.log(row[2]), row[3]) for row in result])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    segment_ids = np.array([row[5] for row in result])
    assert set(segment_ids) == set(range(5))
    centroids = np.array([features[segment_ids == n].mean(axis=0) for n in range(5)])
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segment_ids).mean() >= 0.95
    assert ((features - centroids[segment_ids]) ** 2).sum() <= 0.55 * (
        features**2
    ).sum()


def test_category_predictions_outperform_majority_class_baseline(
    spark, data_dir, sample_dir
):
    metadata_ids = {
        row["transaction_id"] for row in read_table(data_dir, "transaction_metadata")
    }
    sales = {
        s.transaction_id: s
        for s in read_sales(data_dir)
        if s.transaction_id in metadata_ids
    }
    training_ids = {
        n
        for n, s in sales.items()
        if s.category and (s.transaction_ts or CUTOFF) < CUTOFF
    }
    category_counts = Counter(sales[n].category for n in training_ids)
    result = collect_sorted_rows(predict_missing_categories(spark, data_dir))
    assert [row[:2] for row in result] == [
        (n, bool(sales[n].category)) for n in sorted(set(sales) - training_ids)
    ]
    assert {row[2] for row in result} <= set(category_counts)

    if data_dir == sample_dir:
        holdout = [
            (sales[n].category, predicted)
            for n, is_holdout, predicted in result
            if is_holdout
        ]
        baseline = np.mean(
            [actual == category_counts.most_common(1)[0][0] for actual, _ in holdout]
        )
        assert (
            np.mean([actual == predicted for actual, predicted in holdout])
            >= baseline + 0.3
        )


def test_forecast_error_is_bounded_relative_to_mean_baseline(spark, sample_dir):
    dated_sales = [sale for sale in read_sales(sample_dir) if sale.transaction_ts]
    daily_sales = Counter(sale.transaction_ts.date() for sale in dated_sales)
    daily_frauds = Counter(
        sale.transaction_ts.date() for sale in dated_sales if sale.fraud_indicator == 1
    )
    training_days = [day for day in daily_sales if day < CUTOFF.date()]
    forecast = collect_sorted_rows(forecast_daily_fraud(spark, sample_dir))
    assert [row[0] for row in forecast] == [date(2024, 3, day) for day in range(1, 32)]
    assert all(0 <= frauds <= sales for _, sales, frauds in forecast)
    for column, actual, max_error_ratio in (
        (1, daily_sales, 0.85),
        (2, daily_frauds, 1.25),
    ):
        baseline = np.mean([actual[day] for day in training_days])
        error = sum(abs(row[column] - actual[row[0]]) for row in forecast)
        assert error <= max_error_ratio * sum(
            abs(baseline - actual[row[0]]) for row in forecast
        )


def test_forecast_is_robust_to_outlier_day(spark, tables):
    days = [CUTOFF - timedelta(days=n) for n in range(1, 57)]
    timestamps = [
        day for day in days for _ in range(20 if day.isoweekday() == 6 else 10)
    ]
    timestamps += [days[20]] * 1000
    data_dir = tables(
        transaction_metadata=[(n, ts, 1) for n, ts in enumerate(timestamps)]
    )
    for day, sales, frauds in collect_sorted_rows(
        forecast_daily_fraud(spark, data_dir)
    ):
        assert (sales, frauds) == (
            pytest.approx(20 if day.isoweekday() == 6 else 10, rel=0.05),
            0,
        )


@pytest.mark.parametrize("weeks", [1, 21])
@pytest.mark.parametrize("week", [(50, 50, 50, 50, 250, 250, 250), (*[100] * 6, 20)])
def test_forecast_learns_weekly_seasonality_from_short_or_long_history(
    spark, tables, week, weeks
):
    days = [datetime(2024, 2, 26) - timedelta(days=n) for n in range(7 * weeks)]
    timestamps = [day for day in days for _ in range(week[day.weekday()])]
    data_dir = tables(
        transaction_metadata=[(n, ts, 1) for n, ts in enumerate(timestamps)]
    )
    for day, sales, _ in collect_sorted_rows(forecast_daily_fraud(spark, data_dir)):
        assert sales == pytest.approx(week[day.weekday()], rel=0.1)


def test_merchant_profiles_count_all_sales_with_merchant_id(spark, awkward_dir):
    sale_counts = Counter(
        s.merchant_id for s in read_sales(awkward_dir) if s.merchant_id is not None
    )
    result_df = detect_unusual_merchants(spark, awkward_dir)
    assert (
        dict(result_df.select("merchant_id", "transactions").collect()) == sale_counts
    )


def test_detects_injected_merchant_anomalies(spark, tables):
    rng = random.Random(0)
    night_outlier = 1
    refund_outlier = 2
    amount_outlier = 4
    new_merchant = 41
    metadata, amounts, categories = [], [], []
    for n, merchant in enumerate([*range(40)] * 80 + [new_merchant]):
        category, log_mean = ("Trips", 5.5) if merchant % 2 else ("Fuel", 3.5)
        is_night = (
            rng.random() < (0.6 if merchant == night_outlier else 0.08)
            or merchant == new_merchant
        )
        sign = -1 if rng.random() < (0.4 if merchant == refund_outlier else 0.02) else 1
        ts = datetime(2024, 1, 1, 3 if is_night else 12) + timedelta(days=n % 60)
        metadata.append((n, ts, merchant))
        amounts.append(
            (
                n,
                sign
                * rng.lognormvariate(
                    5.5 if merchant == amount_outlier else log_mean, 0.8
                ),
            )
        )
        categories.append((n, category))
    data_dir = tables(
        transaction_metadata=metadata,
        amount_data=amounts,
        transaction_category_labels=categories,
        merchant_data=[(n, "Shop", "North") for n in range(43)],
    )
    result_df = detect_unusual_merchants(spark, data_dir)
    assert result_df.count() == 41
    assert collect_sorted_rows(
        result_df.filter("is_unusual").select("merchant_id", "main_reason")
    ) == [
        (night_outlier, "night_share"),
        (refund_outlier, "refund_share"),
        (amount_outlier, "mean_log_amount"),
    ]


def test_unusual_merchants_have_higher_fraud_rate(spark, sample_dir):
    result_df = detect_unusual_merchants(spark, sample_dir)
    unusual_ids = {row.merchant_id for row in result_df.filter("is_unusual").collect()}
    sales = read_sales(sample_dir)
    unusual_fraud_rate = np.mean(
        [sale.fraud_indicator == 1 for sale in sales if sale.merchant_id in unusual_ids]
    )
    assert unusual_fraud_rate > 3 * np.mean(
        [sale.fraud_indicator == 1 for sale in sales]
    )


@pytest.mark.parametrize("job", MODEL_JOBS)
@pytest.mark.parametrize("flags", [(0, 0, 0), (1, 1, 1), (0, 1, 0)])
def test_models_handle_zero_variance_features(spark, tables, job, flags):
    timestamps = [datetime(2024, 2, 1), datetime(2024, 2, 1), datetime(2024, 3, 7)]
    data_dir = tables(
        transaction_records=[(n, 5.0, 1) for n in range(3)],
        transaction_metadata=[(n, ts, 1) for n, ts in enumerate(timestamps)],
        amount_data=[(n, 5.0) for n in range(3)],
        anomaly_scores=[(n, 0.5) for n in range(3)],
        fraud_indicators=list(enumerate(flags)),
        merchant_data=[(1, "Shop", "North")],
    )
    rows = job(spark, data_dir).collect()
    assert rows and all(value == value for row in rows for value in row)
