"""Production jobs that run the standard reports and the dashboard on the persisted warehouse."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.jobs import job
from tillwatch.operators.columns import union_labelled
from tillwatch.plans.star import Star
from tillwatch.reports.categories import category_fraud_rates
from tillwatch.reports.dashboard import Dashboard, Selection
from tillwatch.reports.merchants import most_vulnerable_merchants
from tillwatch.reports.velocity import first_purchase_gaps
from tillwatch.scratch import scratch_path
from tillwatch.sources.tables import Data
from tillwatch.warehouse.etl import multiplied_warehouse

# Default category filter for the dashboard job; None means "uncategorized".
AUDIT_SELECTION = ("Groceries", "Web", 'Apparel, "outlet"', "Toys", None)

_INDICATOR_COLUMN_MAP = {
    "capital_auditado": "monto",
    "volumen_operaciones": "total",
    "incidentes_confirmados": "fraudes",
}


def build_standard_reports(star: Star) -> DataFrame:
    """Union the three standard reports, labelled by a ``report`` column."""
    reports = {
        "purchase_velocity": first_purchase_gaps(star),
        "top_vulnerable_merchants": most_vulnerable_merchants(star),
        "fraud_rate_by_category": category_fraud_rates(star),
    }
    return union_labelled(reports, "report")


def save_dashboard_tiles(
    star: Star, selection: Selection, output_path: str
) -> DataFrame:
    """Save every tile for a selection and return their union, labelled by a ``tile`` column."""
    saved = Dashboard(star).save(selection, output_path)
    tiles = {
        "kpis": saved["indicators"].withColumnsRenamed(_INDICATOR_COLUMN_MAP),
        "merchants": saved["top_merchants"],
        "categories": saved["category_rates"],
    }
    return union_labelled(tiles, "tile").select(
        *("tile", "nombre_comercio", "categoria", "monto", "total", "fraudes"),
        *("riesgo_promedio", "pct_fraude", "participacion"),
    )


@job
def reports_on_multiplied_warehouse(
    spark: SparkSession, data: Data, target: str | None = None
) -> DataFrame:
    """Run the full batch ETL, then the three standard reports on its persisted output."""
    return build_standard_reports(multiplied_warehouse(spark, data, target))


@job
def dashboard_for_selection(
    spark: SparkSession,
    data: Data,
    selection: Selection = AUDIT_SELECTION,
    target: str | None = None,
) -> DataFrame:
    """Run the full batch ETL and save the dashboard for the selected categories to ``target``."""
    target = target or scratch_path(spark, "dashboard")
    return save_dashboard_tiles(multiplied_warehouse(spark, data), selection, target)
