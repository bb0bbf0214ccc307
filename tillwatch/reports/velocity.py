"""Purchase velocity: time between a customer's purchases. Very short gaps suggest card cloning."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, explode, lag, least, lit, sequence, when

from tillwatch.functions.times import minutes_between
from tillwatch.jobs import job
from tillwatch.operators.fragments import expand_repeats, materialize_with_stats
from tillwatch.operators.ordered import OrderedGroups, lag_value
from tillwatch.plans.star import SourceStar, Star
from tillwatch.sources.tables import Data

_COLUMNS = (
    "transaction_id",
    "customer_id",
    "nombre_comercio",
    "fecha_completa",
    "monto",
)
_TIME_ORDER = ("fecha_completa", "transaction_id", "transaccion_key")
_PREVIOUS_TS_COLUMN = "fecha_transaccion_anterior"


def _with_elapsed_minutes(facts: DataFrame) -> DataFrame:
    minutes = minutes_between(_PREVIOUS_TS_COLUMN, "fecha_completa").alias(
        "minutos_desde_ultima_compra"
    )
    return facts.select(*_COLUMNS, _PREVIOUS_TS_COLUMN, minutes)


def purchase_gaps(star: Star) -> DataFrame:
    """Return each fact row with the customer's previous purchase time and the elapsed minutes."""
    facts = star.flat_facts().select(*_COLUMNS, "transaccion_key", "repeats")
    facts, stats = materialize_with_stats(facts)
    by_customer = OrderedGroups(
        facts, ["customer_id"], _TIME_ORDER, stored=True, size=stats.rows
    )
    lagged = by_customer.scan(earlier=lag_value("fecha_completa"))
    expanded = expand_repeats(lagged, numbered=True, most=stats.most_repeats)
    # A duplicate directly follows its original, so its previous timestamp equals its own.
    prev_ts = when(col("repeat_no") == 0, col("earlier")).otherwise(
        col("fecha_completa")
    )
    return _with_elapsed_minutes(expanded.withColumn(_PREVIOUS_TS_COLUMN, prev_ts))


def first_purchase_gaps(star: Star, limit: int = 100) -> DataFrame:
    """Return the first rows of ``purchase_gaps``, ordered by customer ID as a string, then time.

    A row's predecessor sorts before it, so it is also within the limit. The rows can therefore be
    selected first with a shuffle-free top-k, and the window is applied only to that subset.
    """
    sort_order = ("customer_id", *_TIME_ORDER)
    repeat_numbers = sequence(lit(1), least("repeats", lit(limit)))
    top_k = (
        star.leading_facts(limit)
        .select(*_COLUMNS, "transaccion_key", "repeats")
        .orderBy(*sort_order)
        .limit(limit)
        .withColumn("repeat_no", explode(repeat_numbers))
    )
    customer_window = Window.partitionBy("customer_id").orderBy(
        *_TIME_ORDER, "repeat_no"
    )
    lagged = top_k.withColumn(
        _PREVIOUS_TS_COLUMN, lag("fecha_completa").over(customer_window)
    )
    return _with_elapsed_minutes(lagged.orderBy(*sort_order, "repeat_no").limit(limit))


@job
def purchase_velocity(spark: SparkSession, data: Data, limit: int = 100) -> DataFrame:
    """Return the first page of the card-cloning report: minutes between a customer's purchases."""
    return first_purchase_gaps(SourceStar.open(spark, data), limit)


@job
def purchase_velocity_all(spark: SparkSession, data: Data) -> DataFrame:
    """Compute minutes since the previous purchase for all fact rows, to feed card-cloning rules."""
    return purchase_gaps(SourceStar.open(spark, data))
