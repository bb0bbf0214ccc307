"""Datasets for the audit dashboard: a category filter, four KPIs and two charts.

The charts intentionally differ from the standard reports: they group merchants by name only,
exclude null merchant names and categories, and sum the fraud flag instead of counting rows where
it equals 1.
"""

from collections.abc import Callable, Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, try_divide

from tillwatch.functions.nulls import all_not_null
from tillwatch.functions.numbers import float_percentage, money_total, total
from tillwatch.jobs import job
from tillwatch.operators.columns import union_labelled
from tillwatch.parallel import map_concurrently
from tillwatch.plans.staging import StagedStar
from tillwatch.plans.star import SourceStar, Star
from tillwatch.scratch import materialize, scratch_path, store
from tillwatch.sources import layouts
from tillwatch.sources.tables import Data, Sources
from tillwatch.warehouse.load import Load
from tillwatch.warehouse.schema import FACTS
from tillwatch.warehouse.store import Warehouse

# Categories to include. A None element matches null categories; None itself disables the filter.
Selection = Collection[str | None] | None
Tile = Callable[[Selection], DataFrame]

STANDARD_SELECTIONS: Mapping[str, Selection] = {
    "all": None,
    "some": ("Web", "Trips", "Electronics", None),
    "none": (),
}


def filter_categories(df: DataFrame, selection: Selection) -> DataFrame:
    if selection is None:
        return df
    category = col("categoria")
    is_selected = category.isin([name for name in selection if name is not None])
    return df.filter(
        is_selected | category.isNull() if None in selection else is_selected
    )


class Dashboard:
    """Serves any number of category selections from a single scan of the facts.

    The scan materializes a rollup of the wide view with one row per merchant and category, the
    finest grain any tile needs. Call ``refresh`` after the star schema has been reloaded.
    """

    def __init__(self, star: Star):
        self._star = star
        self.refresh()

    def refresh(self) -> None:
        self._totals = materialize(self._star.merchant_totals("categoria"))

    def categories(self) -> DataFrame:
        """Return the distinct categories available in the filter, including null."""
        return self._totals.select("categoria").distinct()

    def indicators(self, selection: Selection = None) -> DataFrame:
        """Return one KPI row: total amount, transactions, incidents, mean score, category count."""
        measures = ("amount", "facts", "incidents", "score_sum", "scores")
        return self._per_category(selection, *measures).agg(
            money_total("amount").alias("capital_auditado"),
            total("facts").alias("volumen_operaciones"),
            total("incidents").alias("incidentes_confirmados"),
            try_divide(F.sum("score_sum").cast("double"), F.sum("scores")).alias(
                "riesgo_promedio"
            ),
            count("*").alias("categorias"),
        )

    def top_merchants(self, selection: Selection = None, limit: int = 5) -> DataFrame:
        """Return the top merchant names by fraud loss, for the bar chart."""
        return (
            filter_categories(self._totals, selection)
            .filter(all_not_null("nombre_comercio", "fraud_loss"))
            .groupBy("nombre_comercio")
            .agg(money_total("fraud_loss").alias("monto"))
            .orderBy(desc("monto"), "nombre_comercio")
            .limit(limit)
        )

    def category_rates(self, selection: Selection = None) -> DataFrame:
        """Return each category's fraud rate and share of the summed rates, for the pie chart."""
        rates = (
            self._per_category(selection, "facts", "incidents")
            .filter(all_not_null("categoria"))
            .toDF("categoria", "total", "fraudes")
            .withColumn("pct_fraude", float_percentage("fraudes", "total"))
        )
        rate_sum = rates.agg(F.sum("pct_fraude")).scalar()
        return rates.withColumn(
            "participacion", float_percentage("pct_fraude", rate_sum)
        )

    def save(self, selection: Selection, path: str) -> dict[str, DataFrame]:
        """Write each tile's full result for ``selection`` under ``path`` and return the results."""
        return self.save_tiles(lambda tile: tile(selection), path)

    def save_tiles(
        self, query_fn: Callable[[Tile], DataFrame], path: str
    ) -> dict[str, DataFrame]:
        """Write the categories and each tile's ``query_fn`` result to ``<path>/<name>``."""
        tiles = (self.indicators, self.top_merchants, self.category_rates)
        dfs = {tile.__name__: query_fn(tile) for tile in tiles} | {
            "categories": self.categories()
        }
        spark = self._totals.sparkSession
        written = map_concurrently(
            spark, lambda name: store(dfs[name], f"{path}/{name}"), dfs
        )
        return dict(zip(dfs, written))

    def _per_category(self, selection: Selection, *measures: str) -> DataFrame:
        filtered = filter_categories(self._totals, selection)
        return filtered.groupBy("categoria").agg(
            *(F.sum(name).alias(name) for name in measures)
        )


class WideView:
    """Materialized view of warehouse facts with merchant and time attributes, for drill-down.

    The view is computed once and refreshed on read if the warehouse has been reloaded.
    """

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self.refresh()

    def refresh(self) -> None:
        columns = (*FACTS.types, "nombre_comercio", "ubicacion", "fecha_completa")
        self._version = self._warehouse.version()
        self._rows = materialize(self._warehouse.wide_facts().select(*columns))

    def select(self, selection: Selection = None) -> DataFrame:
        if self._version != self._warehouse.version():
            self.refresh()
        return filter_categories(self._rows, selection)


def for_selections(
    tile: Tile, selections: Mapping[str, Selection] = STANDARD_SELECTIONS
) -> DataFrame:
    """Union a tile's results for several selections, labelled by the ``seleccion`` column."""
    return union_labelled(
        {name: tile(values) for name, values in selections.items()}, "seleccion"
    )


@job
def dashboard_base(spark: SparkSession, data: Data) -> DataFrame:
    """Create the dashboard's wide view, load the warehouse, and return the refreshed view."""
    sources = Sources.open(spark, data).without(layouts.ACTIVITY, layouts.SUSPICIOUS)
    warehouse = Warehouse(spark)
    view = WideView(warehouse)
    Load.prepare(StagedStar.of(sources)).write(warehouse)
    return view.select()


@job
def dashboard_report(
    spark: SparkSession, data: Data, target: str | None = None
) -> DataFrame:
    """Write every dashboard tile for the standard selections, and return the KPIs."""
    target = target or scratch_path(spark, "dashboard-report")
    return Dashboard(SourceStar.open(spark, data)).save_tiles(for_selections, target)[
        "indicators"
    ]


@job
def dashboard_top_merchants(spark: SparkSession, data: Data) -> DataFrame:
    """Return bar chart data per standard selection: the top five merchant names by fraud loss."""
    return for_selections(Dashboard(SourceStar.open(spark, data)).top_merchants)


@job
def dashboard_category_rates(spark: SparkSession, data: Data) -> DataFrame:
    """Return pie chart data per standard selection: category fraud rates and their shares."""
    return for_selections(Dashboard(SourceStar.open(spark, data)).category_rates)
