"""Star schema interface for reports, backed by the warehouse or computed from the sources."""

from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tillwatch.functions.fraud import is_fraud
from tillwatch.functions.nulls import all_not_null
from tillwatch.functions.numbers import (
    MONEY,
    MONEY_TOTAL,
    fits_decimal,
    to_money,
    to_score,
    total,
)
from tillwatch.functions.times import date_parts
from tillwatch.jobs import job
from tillwatch.operators.columns import rename_aliases
from tillwatch.operators.fragments import expand_repeats
from tillwatch.operators.joins import lookup_join
from tillwatch.plans.dimensions import deduplicate_merchants
from tillwatch.plans.staging import stage_transactions
from tillwatch.plans.transactions import find_hot_keys
from tillwatch.sources.layouts import WAREHOUSE_NAMES
from tillwatch.sources.tables import Data, Sources


class Star(Protocol):
    """Query interface for reports. ``SourceStar`` and ``Warehouse`` return equivalent results."""

    def flat_facts(self) -> DataFrame:
        """Return the facts denormalized with all dimension attributes.

        Each row represents ``repeats`` identical facts and has a unique ``transaccion_key``.
        """

    def leading_facts(self, limit: int) -> DataFrame:
        """Return at least the first ``limit`` rows of ``flat_facts`` by customer ID and timestamp.

        Ties are included, and the result may contain additional rows.
        """

    def merchant_totals(self, *group_cols: str) -> DataFrame:
        """Aggregate ``fact_measures`` by merchant and the fact columns in ``group_cols``.

        The result includes the merchant's name and location.
        """


def fact_measures(repeats: Column) -> list[Column]:
    """Return aggregate expressions for the additive fact measures, weighted by ``repeats``.

    ``fraud_loss`` is null, not 0, without a confirmed fraud. ``incidents`` sums the raw fraud flag.
    """
    is_confirmed_fraud = is_fraud("es_fraude")
    amount = col("monto") * repeats
    score = col("anomaly_score")
    return [
        F.sum(repeats).alias("facts"),
        F.sum(amount).cast(MONEY_TOTAL).alias("amount"),
        total(when(is_confirmed_fraud, repeats)).alias("frauds"),
        F.sum(when(is_confirmed_fraud, amount)).cast(MONEY_TOTAL).alias("fraud_loss"),
        total(col("es_fraude") * repeats).alias("incidents"),
        total(when(score.isNotNull(), repeats)).alias("scores"),
        F.sum(score * repeats).alias("score_sum"),
    ]


class SourceStar:
    """A view of the facts that a load would write, computed directly from the sources."""

    def __init__(self, sources: Sources):
        customers = sources.customers.dropDuplicates(["customer_id"])
        customers = rename_aliases(customers, WAREHOUSE_NAMES)
        valid_transactions = (
            stage_transactions(sources)
            .filter(all_not_null("fecha_completa") & fits_decimal("monto", MONEY))
            .withColumns(
                {"monto": to_money("monto"), "anomaly_score": to_score("anomaly_score")}
            )
        )
        self._hot = find_hot_keys(sources)
        self._sales = lookup_join(
            valid_transactions, customers, "customer_id", hot=self._hot
        )
        self._merchants = rename_aliases(
            deduplicate_merchants(sources), WAREHOUSE_NAMES
        )

    @classmethod
    def open(cls, spark: SparkSession, data: Data) -> "SourceStar":
        return cls(Sources.open(spark, data))

    def flat_facts(self) -> DataFrame:
        id_cols = ("transaction_id", "customer_id", "merchant_id")
        return (
            lookup_join(self._sales, self._merchants, "merchant_id", hot=self._hot)
            .withColumn("transaccion_key", col("transaction_id"))
            .withColumns({name: col(name).cast("string") for name in id_cols})
            .withColumns(date_parts("fecha_completa"))
        )

    def leading_facts(self, limit: int) -> DataFrame:
        return self.flat_facts()

    def merchant_totals(self, *group_cols: str) -> DataFrame:
        totals = self._sales.groupBy("merchant_id", *group_cols).agg(
            *fact_measures(col("repeats"))
        )
        return lookup_join(totals, self._merchants, "merchant_id")


def audit_table(star: Star) -> DataFrame:
    """Return one row per fact, with its customer, merchant and time attributes."""
    return expand_repeats(
        star.flat_facts().select(
            "transaction_id",
            "customer_id",
            "nombre",
            "edad",
            "merchant_id",
            "nombre_comercio",
            "ubicacion",
            "fecha_completa",
            "hora",
            "dia_semana",
            "es_fin_de_semana",
            "monto",
            "categoria",
            "es_fraude",
            "repeats",
        )
    )


@job
def star_join(spark: SparkSession, data: Data) -> DataFrame:
    """Denormalize the facts with their customer, merchant and time attributes for auditing."""
    return audit_table(SourceStar.open(spark, data))
