import pytest

from tests.datasets import FIVE_SALES
from tests.support import (
    collect_sorted_rows,
)
from tillwatch.plans.staging import StagedStar, stage_star
from tillwatch.sources.tables import Sources
from tillwatch.warehouse import schema

FACTS_WITH_PENDING_SQL = """
SELECT transaction_id::VARCHAR AS transaction_id, customer_id::VARCHAR AS customer_id,
       customer_name AS nombre, customer.customer_id IS NULL AS customer_pending,
       merchant_id::VARCHAR AS merchant_id, merchant_name AS nombre_comercio,
       merchant.merchant_id IS NULL AS merchant_pending, transaction_ts AS fecha_completa,
       TRY_CAST(transaction_amount::VARCHAR AS DECIMAL(12, 2)) AS monto,
       coalesce(fraud_indicator, 0) AS es_fraude
FROM ({joined})
LEFT JOIN (SELECT DISTINCT * FROM customer_data) AS customer USING (customer_id)
LEFT JOIN (SELECT DISTINCT * FROM merchant_data) AS merchant USING (merchant_id)
WHERE customer_id + merchant_id IS NOT NULL AND transaction_ts IS NOT NULL AND monto IS NOT NULL
"""


def stage_star_schema(spark, data_dir):
    return StagedStar.of(Sources.open(spark, data_dir))


def content(warehouse):
    return {
        table.name: collect_sorted_rows(warehouse.read(table)) for table in schema.STAR
    }


def extend_five_sales(**extra_rows):
    return {
        name: [*rows, *extra_rows.get(name, [])] for name, rows in FIVE_SALES.items()
    }


def test_staging_writes_all_four_tables(spark, five_sales_dir, tmp_path):
    stage_star(spark, five_sales_dir, str(tmp_path), copies=1)
    counts = [
        spark.read.parquet(f"{tmp_path}/{table.name}").count() for table in schema.STAR
    ]
    assert counts == [2, 3, 4, 5]


def fail_on_source_read():
    raise AssertionError("a restart must not read the sources again")
