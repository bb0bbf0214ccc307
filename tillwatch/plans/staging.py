"""Transform the ten source tables into a staged star schema with natural keys."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from tillwatch.functions.numbers import total
from tillwatch.functions.times import date_parts
from tillwatch.functions.tokens import card_token, text_id_card_token
from tillwatch.jobs import job
from tillwatch.operators.augment import COPIES, Augmentation
from tillwatch.operators.columns import fill_null_flags, rename_aliases, union_labelled
from tillwatch.operators.fragments import (
    RepeatStats,
    join_fragments,
    expand_repeats,
    materialize_with_stats,
)
from tillwatch.parallel import map_concurrently
from tillwatch.plans.dimensions import get_current_customers, join_customer_profile
from tillwatch.plans.transactions import join_transaction_fragments
from tillwatch.scratch import materialize, scratch_path, store
from tillwatch.session import small_tasks
from tillwatch.sources.layouts import WAREHOUSE_NAMES
from tillwatch.sources.tables import Data, Sources

STAGED_COLUMNS = (
    "transaction_id",
    "customer_id",
    "merchant_id",
    "fecha_completa",
    "monto",
    "anomaly_score",
    "categoria",
    "es_fraude",
    "tarjeta_simulada_hash",
)


def with_card_token(df: DataFrame) -> DataFrame:
    """Add the ``tarjeta_simulada_hash`` card token. Must be called before scores are rounded."""
    has_string_ids = ("transaction_id", "string") in df.dtypes
    token = text_id_card_token() if has_string_ids else card_token()
    return df.withColumn("tarjeta_simulada_hash", token)


def stage_transactions(sources: Sources) -> DataFrame:
    """Return one tokenized, unrounded row per transaction, with fact column names and ``repeats``.

    ``monto`` is the settled amount; the point-of-sale amount is not loaded into the warehouse.
    """
    renamed = fill_null_flags(
        rename_aliases(join_transaction_fragments(sources), WAREHOUSE_NAMES),
        "es_fraude",
    )
    return with_card_token(renamed).select(*STAGED_COLUMNS, "repeats")


def build_time_dimension(
    transactions: DataFrame, augmentation: Augmentation
) -> DataFrame:
    """Return one row per distinct ``fecha_completa`` in the augmented transactions."""
    timestamps = augmentation.distinct_timestamps(transactions, "fecha_completa")
    return timestamps.withColumns(date_parts("fecha_completa"))


@dataclass(frozen=True)
class StagedStar:
    """Logical plans for the four staging tables.

    ``transactions`` holds one row per transaction. Duplicates and augmented copies are expanded
    last, so the load's joins shuffle each transaction once instead of once per copy.
    """

    sources: Sources
    transactions: DataFrame
    augmentation: Augmentation
    extent: RepeatStats | None = None
    """Duplicate statistics, available once the transactions are materialized."""

    @classmethod
    def of(
        cls, sources: Sources, copies: int = 1, stride: int | None = None
    ) -> "StagedStar":
        augmentation = Augmentation.fitting(sources.records, copies, stride)
        return cls(sources, stage_transactions(sources), augmentation)

    def with_transactions(self, transactions: DataFrame) -> "StagedStar":
        return replace(self, transactions=transactions, extent=None)

    def stored(self) -> "StagedStar":
        """Return a copy with the transactions materialized for reuse by downstream plans."""
        transactions, stats = materialize_with_stats(self.transactions)
        return replace(self, transactions=transactions, extent=stats)

    def multiply(self, df: DataFrame) -> DataFrame:
        return self.augmentation.apply(df, "fecha_completa", "monto")

    def times(self) -> DataFrame:
        return build_time_dimension(self.transactions, self.augmentation)

    def tables(self) -> dict[str, DataFrame]:
        """Return staged DataFrames by warehouse table, before merging, rounding or validation."""
        # Equal amounts stay equal in each augmented copy, so sorting by amount aids compression.
        sorted_df = self.transactions.sortWithinPartitions("monto")
        expanded = expand_repeats(
            sorted_df, most=self.extent and self.extent.most_repeats
        )
        return {
            "dim_clientes": join_customer_profile(self.sources),
            "dim_comercios": rename_aliases(self.sources.merchants, WAREHOUSE_NAMES),
            "dim_tiempo": self.times(),
            "fact_transacciones": self.multiply(expanded).drop("copy_no"),
        }

    def row_counts(self, customers: DataFrame, time_dim: DataFrame) -> DataFrame:
        """Return the row count (``filas``) of each table in ``tables`` without expanding rows.

        Takes the output of ``get_current_customers`` and the time dimension, which a load has
        already materialized.
        """
        row_count = count("*")
        counts = {
            "dim_clientes": customers.agg(total("repeats")),
            "dim_comercios": self.sources.merchants.agg(row_count),
            "dim_tiempo": time_dim.agg(row_count),
            "fact_transacciones": self.transactions.agg(
                total("repeats") * self.augmentation.copies
            ),
        }
        return union_labelled(
            {name: df.toDF("filas") for name, df in counts.items()}, "tabla"
        )


@job
def stage_star(
    spark: SparkSession, data: Data, target: str | None = None, copies: int = COPIES
) -> DataFrame:
    """Stage the fact table and its three dimensions under ``target``; return the fact table."""
    target = target or scratch_path(spark, "staging")
    tables = StagedStar.of(Sources.open(spark, data), copies).stored().tables()
    written = map_concurrently(
        spark,
        lambda name: store(tables[name], f"{target}/{name}", compact=True),
        tables,
    )
    return dict(zip(tables, written))["fact_transacciones"]


@job
def build_customer_dim(spark: SparkSession, data: Data) -> DataFrame:
    """Stage the customer dimension: every combination of profile, snapshot and audit flag."""
    customers = join_customer_profile(Sources.open(spark, data))
    return customers.withColumn("customer_id", col("customer_id").cast("string"))


@job
def build_time_dim(spark: SparkSession, data: Data, copies: int = COPIES) -> DataFrame:
    """Stage the time dimension: distinct augmented transaction timestamps with their date parts."""
    sources = Sources.open(spark, data)
    sales = rename_aliases(
        join_fragments(sources.records, sources.metadata), WAREHOUSE_NAMES
    )
    return build_time_dimension(sales, Augmentation(copies))


@job
def etl_row_counts(spark: SparkSession, data: Data, copies: int = COPIES) -> DataFrame:
    """Summarize a run with the row counts of the four staging tables."""
    sources = Sources.open(spark, data)
    staged = StagedStar(sources, stage_transactions(sources), Augmentation(copies))
    customers = get_current_customers(sources)
    with small_tasks(spark, staged.transactions, customers):
        return materialize(staged.row_counts(customers, staged.times()))
