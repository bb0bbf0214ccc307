"""Tests that approximate aggregates stay within their stated error bounds."""

import bisect
import math
from collections import defaultdict
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

import pytest

from tests.support import read_sales, collect_sorted_rows, write_tables
from tillwatch.estimates.customers import (
    approx_customers_per_merchant,
    approx_rolling_customers,
    merged_estimates,
)
from tillwatch.estimates.volumes import approx_amount_quantiles, sampled_dashboard_kpis


@pytest.fixture(scope="module")
def crowd_dir(tmp_path_factory):
    """Write a single-merchant dataset with too many distinct customers for exact sketch counts."""
    sale_ids = range(60_000)
    start = datetime(2024, 1, 1)
    tables = {
        "transaction_records": [(n, 1.0, n % 40_000) for n in sale_ids],
        "transaction_metadata": [
            (n, start + timedelta(minutes=n), 1) for n in sale_ids
        ],
        "amount_data": [(n, n * 7919 % 60_013 / 100) for n in sale_ids],
        "fraud_indicators": [(n, int(n > 30_000 and n % 4 == 0)) for n in sale_ids],
    }
    return write_tables(tmp_path_factory.mktemp("crowd"), tables)


@pytest.fixture(params=["crowd_dir", "awkward_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def purchases(data_dir):
    return [
        s
        for s in read_sales(data_dir)
        if s.transaction_ts and s.customer_id is not None
    ]


def test_customers_per_merchant(spark, data_dir):
    groups = defaultdict(list)
    for sale in purchases(data_dir):
        if sale.merchant_id is not None:
            month = sale.transaction_ts.date().replace(day=1)
            groups[sale.merchant_id, month].append(sale.customer_id)
    assert collect_sorted_rows(approx_customers_per_merchant(spark, data_dir)) == [
        (*key, len(ids), pytest.approx(len(set(ids)), rel=0.05))
        for key, ids in sorted(groups.items())
    ]


def test_rolling_customers(spark, data_dir, tmp_path):
    sales_by_day = defaultdict(list)
    for sale in purchases(data_dir):
        sales_by_day[sale.transaction_ts.date()].append(sale)

    def get_expected_counts(sales):
        customers = {sale.customer_id for sale in sales}
        fraud_victims = {
            sale.customer_id for sale in sales if sale.fraud_indicator == 1
        }
        return len(sales), *(
            pytest.approx(len(ids), rel=0.06) for ids in (customers, fraud_victims)
        )

    sketch_path = str(tmp_path / "sketches")
    assert collect_sorted_rows(
        approx_rolling_customers(spark, data_dir, sketch_path)
    ) == [
        (
            end,
            *get_expected_counts(
                [
                    s
                    for day in sales_by_day
                    if 0 <= (end - day).days < 30
                    for s in sales_by_day[day]
                ]
            ),
        )
        for end in sorted(sales_by_day)
    ]
    totals_df = spark.read.parquet(sketch_path).agg(*merged_estimates())
    assert collect_sorted_rows(totals_df) == [get_expected_counts(purchases(data_dir))]


def test_amount_quantiles(spark, data_dir):
    groups = defaultdict(list)
    for sale in read_sales(data_dir):
        if sale.transaction_amount is not None and math.isfinite(
            sale.transaction_amount
        ):
            groups[sale.category, sale.fraud_indicator == 1].append(
                sale.transaction_amount
            )
    estimates = collect_sorted_rows(approx_amount_quantiles(spark, data_dir))
    assert len(estimates) == 5 * len(groups)
    for category, is_fraud, percentile, count, estimate in estimates:
        amounts = sorted(groups[category, is_fraud])
        min_rank = bisect.bisect_left(amounts, estimate) + 1
        max_rank = bisect.bisect(amounts, estimate)
        tolerance = 0.001 * count + 1
        assert count == len(amounts) and min_rank <= max_rank
        assert min_rank - tolerance <= count * percentile / 100 <= max_rank + tolerance


def test_sampled_totals(spark, data_dir):
    population = [s for s in read_sales(data_dir) if s.transaction_amount is not None]
    population = [s for s in population if abs(s.transaction_amount) < 9999999999.995]
    cent = Decimal("0.01")
    values_by_kpi = {
        "volumen_operaciones": [1] * len(population),
        "capital_auditado": [
            float(Decimal(str(s.transaction_amount)).quantize(cent, ROUND_HALF_UP))
            for s in population
        ],
        "incidentes_confirmados": [s.fraud_indicator or 0 for s in population],
    }
    estimates = collect_sorted_rows(sampled_dashboard_kpis(spark, data_dir))
    assert estimates == collect_sorted_rows(sampled_dashboard_kpis(spark, data_dir))
    assert [kpi for kpi, _, _ in estimates] == sorted(values_by_kpi)
    for kpi, estimate, sample_size in estimates:
        assert abs(estimate - sum(values_by_kpi[kpi])) <= 15 * math.hypot(
            *values_by_kpi[kpi]
        )
        assert 10 * sample_size == estimates[-1][1]
    full_sample_kpis = {
        row.kpi: row.estimate
        for row in sampled_dashboard_kpis(spark, data_dir, 1).collect()
    }
    assert full_sample_kpis == pytest.approx(
        {kpi: sum(values) for kpi, values in values_by_kpi.items()}
    )
