"""Access to the source tables that all jobs read."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillwatch.sources import layouts
from tillwatch.sources.layouts import Layout

# A single task sorts this many rows quickly, so keys with fewer rows are not treated as skewed.
_MAX_SAFE_REPEATS = 100_000


def _table(layout: Layout) -> property:
    return property(lambda sources: sources[layout], doc=f"The {layout.name} table.")


class Sources:
    """The source tables, each loaded lazily by ``open_table`` on first access."""

    records = _table(layouts.RECORDS)
    metadata = _table(layouts.METADATA)
    amounts = _table(layouts.AMOUNTS)
    scores = _table(layouts.SCORES)
    flags = _table(layouts.FLAGS)
    categories = _table(layouts.CATEGORIES)
    customers = _table(layouts.CUSTOMERS)
    activity = _table(layouts.ACTIVITY)
    suspicious = _table(layouts.SUSPICIOUS)
    merchants = _table(layouts.MERCHANTS)
    reviews = _table(layouts.REVIEWS)
    deliveries = _table(layouts.DELIVERIES)

    def __init__(self, spark: SparkSession, open_table: Callable[[Layout], DataFrame]):
        self.spark = spark
        self._open_table = open_table
        self._opened: dict[Layout, DataFrame] = {}

    @classmethod
    def open(cls, spark: SparkSession, data: "Data") -> "Sources":
        """Open the tables at ``<data>/<table name>.parquet``; a ``Sources`` is returned as is."""
        if isinstance(data, Sources):
            return data

        def open_table(layout: Layout) -> DataFrame:
            return spark.read.schema(layout.ddl).parquet(
                f"{data}/{layout.name}.parquet"
            )

        return cls(spark, open_table)

    @classmethod
    def catalog(cls, spark: SparkSession, namespace: str) -> "Sources":
        """Open the catalog tables ``<namespace>.<table name>``."""

        def open_table(layout: Layout) -> DataFrame:
            # Aliasing drops the table qualifier, which would make a union lose the bucketing.
            columns = (col(field.name).alias(field.name) for field in layout.fields)
            return spark.table(f"{namespace}.{layout.name}").select(*columns)

        return cls(spark, open_table)

    def __getitem__(self, layout: Layout) -> DataFrame:
        if layout not in self._opened:
            self._opened[layout] = self._open_table(layout)
        return self._opened[layout]

    def refresh(self) -> None:
        """Reload each table on its next access, to pick up newly added files."""
        self._opened.clear()

    def without(self, *excluded: Layout) -> "Sources":
        """Return sources with ``excluded`` tables empty, for jobs that omit their columns."""

        def open_table(layout: Layout) -> DataFrame:
            if layout not in excluded:
                return self[layout]
            columns = (
                lit(None).cast(field.type).alias(field.name) for field in layout.fields
            )
            return self.spark.range(0).select(*columns)

        return Sources(self.spark, open_table)

    def save_bucketed(
        self,
        namespace: str,
        num_buckets: int,
        tables: Sequence[Layout] = layouts.WAREHOUSE_SOURCES,
    ) -> "Sources":
        """Copy tables into the catalog, bucketed by key, for downstream jobs to read.

        The shuffle that co-locates a transaction's fragments then runs once, here, instead of in
        every job. Buckets cannot be split, so a heavily skewed key raises ``ValueError``.
        """
        for layout in tables:
            key_counts = self[layout].groupBy(layout.key).count()
            max_count, total_rows = key_counts.agg(
                F.max("count"), F.sum("count")
            ).first()
            if total_rows and max_count > max(
                total_rows / num_buckets, _MAX_SAFE_REPEATS
            ):
                raise ValueError(
                    f"one {layout.key} has {max_count} of the {total_rows} rows of {layout.name}"
                )
        self.spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(?)", [namespace])
        for layout in tables:
            writer = (
                self[layout]
                .repartition(num_buckets, layout.key)
                .write.format("parquet")
            )
            writer.bucketBy(num_buckets, layout.key).sortBy(layout.key)
            writer.saveAsTable(f"{namespace}.{layout.name}")
        return Sources.catalog(self.spark, namespace)


# Job input: the path to a folder of Parquet tables, or a Sources instance for any other backend.
Data = str | Sources
