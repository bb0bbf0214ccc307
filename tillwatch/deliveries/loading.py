"""Load sales from branch deliveries into a warehouse."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, isnull, lit, struct, when

from tillwatch.deliveries.inspection import delivery_completeness
from tillwatch.deliveries.parsing import canonical_id, get_delivery_files, parse_number
from tillwatch.functions.nulls import all_not_null
from tillwatch.functions.times import parse_timestamp
from tillwatch.jobs import job
from tillwatch.operators.columns import union_batches
from tillwatch.operators.joins import HotKeys, lookup_join
from tillwatch.operators.ranking import top_n_per_group
from tillwatch.parallel import map_concurrently
from tillwatch.plans.staging import STAGED_COLUMNS, StagedStar, stage_transactions
from tillwatch.scratch import materialize
from tillwatch.sources import layouts
from tillwatch.sources.csv_text import parse_records
from tillwatch.sources.layouts import Field, Layout
from tillwatch.sources.tables import Data, Sources
from tillwatch.warehouse.incremental import append_increment, append_new_rows
from tillwatch.warehouse.schema import QUARANTINE, REJECTED_RECORDS
from tillwatch.warehouse.store import Warehouse

# These tables can have multiple distinct rows per customer, so they are not deduplicated by key.
_HISTORY_LAYOUTS = (layouts.ACTIVITY, layouts.SUSPICIOUS)
# The load defaults null flags to 0, so an unparseable flag must be rejected instead of nulled.
_FLAG_COLUMNS = ("fraud_indicator", "suspicious_flag")


def _cast_field(field: Field) -> Column:
    if field.name == "transaction_id":
        return col(field.name)
    parsers = {
        "bigint": canonical_id,
        "double": parse_number,
        "timestamp_ntz": parse_timestamp,
    }
    return (
        parsers.get(field.type, col)(field.name).try_cast(field.type).alias(field.name)
    )


def _parse_typed_records(files: DataFrame, layout: Layout) -> DataFrame:
    """Parse and cast all records, adding ``position`` and, for rejected records, ``refusal``."""
    reason = when(col("has_extra_fields"), "extra_fields")
    reason = reason.when(_cast_field(layout.fields[0]).isNull(), "no_key")
    for field in layout.fields:
        if field.name in _FLAG_COLUMNS:
            reason = reason.when(
                all_not_null(field.name) & _cast_field(field).isNull(),
                "unreadable_flag",
            )
    records = parse_records(
        files, **{field.name: field.header for field in layout.fields}
    )
    return records.withColumns({"reason": reason, "key_value": col(layout.key)}).select(
        *map(_cast_field, layout.fields),
        struct("delivery_id", "record_no").alias("position"),
        when(all_not_null("reason"), struct(*REJECTED_RECORDS.types)).alias("refusal"),
    )


@dataclass(frozen=True)
class Delivered:
    """The parsed contents of all complete deliveries, with every record accounted for.

    Transaction ids remain strings. Sale, customer and merchant records are deduplicated by key,
    keeping the last one delivered. Unparseable values become null, so the load quarantines the
    sale if the value is required.
    """

    sources: Sources
    """The ten source tables, excluding the sales in ``held_back``."""
    refused: DataFrame
    """Raw records rejected for extra fields, a missing or invalid key, or an unparseable flag."""
    held_back: DataFrame
    """Staged sales with a rejected fragment that no later valid record has replaced."""

    @classmethod
    def read(cls, spark: SparkSession, data: Data) -> "Delivered":
        raw_sources = Sources.open(spark, data)
        loadable_ids = (
            delivery_completeness(raw_sources.deliveries)
            .filter("loadable")
            .select("delivery_id")
        )
        loadable_ids = materialize(loadable_ids)
        hot_keys = HotKeys(raw_sources.deliveries, spread_by="file_id")
        is_valid = isnull("refusal")

        def read_records(layout: Layout) -> tuple[DataFrame, DataFrame]:
            files = lookup_join(
                get_delivery_files(raw_sources, layout),
                loadable_ids,
                "delivery_id",
                "semi",
                hot=hot_keys,
            )
            records = materialize(_parse_typed_records(files, layout))
            if layout in _HISTORY_LAYOUTS:
                return records, records.filter(is_valid).drop("position").distinct()
            # A rejected master data record does not supersede the previous valid one.
            is_eligible = (
                all_not_null(layout.key) if layout in layouts.FRAGMENTS else is_valid
            )
            deduplicated = top_n_per_group(
                records.filter(is_eligible), [layout.key], [desc("position")], 1
            )
            return records, materialize(deduplicated.drop("position", "place"))

        parsed_dfs, latest_dfs = zip(
            *map_concurrently(spark, read_records, layouts.WAREHOUSE_SOURCES)
        )
        latest_dfs = dict(zip(layouts.WAREHOUSE_SOURCES, latest_dfs))
        valid_dfs = {
            layout: df.filter(is_valid).drop("refusal")
            for layout, df in latest_dfs.items()
        }
        rejected_fragments = (
            latest_dfs[layout].filter(~is_valid) for layout in layouts.FRAGMENTS
        )
        quarantined_ids = materialize(
            union_batches(*rejected_fragments).select("transaction_id").distinct()
        )

        def build_sources(records_df: DataFrame) -> Sources:
            return Sources(
                spark, {**valid_dfs, layouts.RECORDS: records_df}.__getitem__
            )

        transaction_records = valid_dfs[layouts.RECORDS]
        return cls(
            build_sources(
                materialize(
                    transaction_records.join(quarantined_ids, "transaction_id", "anti")
                )
            ),
            union_batches(
                *(df.filter(~is_valid).select("refusal.*") for df in parsed_dfs)
            ),
            stage_transactions(
                build_sources(
                    quarantined_ids.join(transaction_records, "transaction_id", "left")
                )
            ),
        )

    def report_to(self, warehouse: Warehouse) -> None:
        """Idempotently append the rejected records and quarantine the affected sales."""
        append_new_rows(
            warehouse, REJECTED_RECORDS, self.refused, "file_id", "record_no"
        )
        quarantined = materialize(
            self.held_back.withColumn("reason", lit("refused_record"))
        )
        append_new_rows(warehouse, QUARANTINE, quarantined, "transaction_id", "reason")


@job
def load_deliveries(
    spark: SparkSession, data: Data, target: str | None = None, load_no: int = 1
) -> DataFrame:
    """Append the sales from all complete deliveries to a warehouse and return its fact rows."""
    warehouse = Warehouse(spark, target)
    delivered = Delivered.read(spark, data)
    append_increment(warehouse, StagedStar.of(delivered.sources), load_no)
    delivered.report_to(warehouse)
    return warehouse.flat_facts().select(*STAGED_COLUMNS)
