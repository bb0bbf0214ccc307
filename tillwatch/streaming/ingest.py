"""Streaming ingestion: join transaction fragments and load facts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from tillwatch.functions.nulls import all_not_null
from tillwatch.functions.numbers import MONEY, to_money
from tillwatch.jobs import job
from tillwatch.operators.columns import (
    fill_null_flags,
    rename_aliases,
    replace_nans_with_null,
)
from tillwatch.operators.joins import HotKeys, build_range_filter, find_existing_keys
from tillwatch.plans.screening import match_to_sources, rejection_reason
from tillwatch.scratch import materialize
from tillwatch.sources import layouts
from tillwatch.sources.batch_tables import BatchTable
from tillwatch.sources.tables import Data, Sources
from tillwatch.streaming.runner import DeduplicatedTable, StreamJob, enrich_transactions

_FACT_SCHEMA = (
    "transaction_id string, customer_id string, merchant_id string, "
    f"fecha_completa timestamp_ntz, monto {MONEY}, es_fraude int"
)
_ASSEMBLED_SCHEMA = (
    "transaction_id bigint, customer_id bigint, merchant_id bigint, "
    "transaction_ts timestamp_ntz, transaction_amount double"
)


class FactLoader(StreamJob):
    """Appends valid sales to ``facts`` and invalid ones, with a reason, to ``quarantine``."""

    feeds = (layouts.RECORDS,)

    def __init__(self, sources: Sources, folder: str):
        super().__init__(sources, folder)
        self._seen = DeduplicatedTable(
            self.spark, f"{folder}/seen", layouts.RECORDS.ddl
        )
        self.facts = BatchTable(self.spark, f"{folder}/facts", _FACT_SCHEMA)
        self.quarantine = BatchTable(
            self.spark, f"{folder}/quarantine", f"reason string, {_FACT_SCHEMA}"
        )

    def process(self, batch: DataFrame, batch_no: int) -> None:
        sources = self.sources
        new_rows = self._seen.admit(batch, batch_no, "transaction_id")
        sales = enrich_transactions(
            new_rows, sources.metadata, sources.amounts, sources.flags
        )
        renamed = rename_aliases(sales.drop("monto"), layouts.WAREHOUSE_NAMES)
        staged = materialize(fill_null_flags(renamed, "es_fraude"))
        matched = match_to_sources(
            staged,
            find_existing_keys(sources.customers, staged, ["customer_id"]),
            find_existing_keys(sources.merchants, staged, ["merchant_id"]),
            HotKeys(staged),
        )
        validated = materialize(
            matched.withColumns(
                {"reason": rejection_reason(), "monto": to_money("monto")}
            )
        )
        self.facts.write(validated.filter(col("reason").isNull()), batch_no)
        self.quarantine.write(validated.filter(all_not_null("reason")), batch_no)

    def result(self) -> DataFrame:
        return self.facts.read()


class FragmentJoiner(StreamJob):
    """Joins a transaction's three fragments and writes it in the batch where the last arrives."""

    feeds = (layouts.RECORDS, layouts.METADATA, layouts.AMOUNTS)

    def __init__(self, sources: Sources, folder: str):
        super().__init__(sources, folder)
        self._fragments = DeduplicatedTable(
            self.spark, f"{folder}/fragments", f"{_ASSEMBLED_SCHEMA}, feed string"
        )
        self.completed = BatchTable(
            self.spark, f"{folder}/transactions", _ASSEMBLED_SCHEMA
        )

    def process(self, batch: DataFrame, batch_no: int) -> None:
        new_rows = self._fragments.admit(batch, batch_no, "transaction_id", "feed")
        value_columns = [
            name for name in new_rows.columns if name not in ("feed", "transaction_id")
        ]
        completed = (
            self._fragments.read()
            .filter(build_range_filter(new_rows, "transaction_id"))
            .join(new_rows, "transaction_id", "semi")
            .groupBy("transaction_id")
            .agg(
                *(F.max(name).alias(name) for name in value_columns),
                count("*").alias("fragments"),
            )
            .filter(col("fragments") == len(self.feeds))
        )
        self.completed.write(replace_nans_with_null(completed), batch_no)

    def result(self) -> DataFrame:
        return self.completed.read()


@job
def stream_load_facts(
    spark: SparkSession, data: Data, target: str | None = None
) -> DataFrame:
    """Load sales from a stream: enrich, validate and store each exactly once."""
    return FactLoader.replay(spark, data, target)


@job
def stream_join_fragments(
    spark: SparkSession, data: Data, target: str | None = None
) -> DataFrame:
    """Join three independent streams of fragments into complete transactions."""
    return FragmentJoiner.replay(spark, data, target)
