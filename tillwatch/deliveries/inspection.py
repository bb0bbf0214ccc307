"""Check deliveries for completeness and schema drift before loading."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    concat_ws,
    count_if,
    explode_outer,
    get,
    lit,
    posexplode,
    when,
)

from tillwatch.jobs import job
from tillwatch.sources.csv_text import present, split_fields, split_files
from tillwatch.sources.layouts import WAREHOUSE_SOURCES
from tillwatch.sources.tables import Data, Sources

# Ordered from narrowest to widest. A column is inferred as the widest type among its values.
_TYPES = ("empty", "bigint", "double", "string")
_BIGINT_PATTERN = r"\A *-?[0-9]{1,18} *\z"
_DOUBLE_PATTERN = r"\A *-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)? *\z"


def _infer_type_rank(value: Column) -> Column:
    return (
        when(value.isNull(), _TYPES.index("empty"))
        .when(value.rlike(_BIGINT_PATTERN), _TYPES.index("bigint"))
        .when(value.rlike(_DOUBLE_PATTERN), _TYPES.index("double"))
        .otherwise(_TYPES.index("string"))
    )


def delivery_completeness(deliveries: DataFrame) -> DataFrame:
    """Report the missing and duplicate sources of each delivery. Empty files count as absent."""
    required = sorted(layout.name for layout in WAREHOUSE_SOURCES)
    source = when(col("csv_text") != "", col("source_name"))
    file_counts = {name: count_if(source == name) for name in required}
    missing = (when(count == 0, name) for name, count in file_counts.items())
    duplicated = (when(count > 1, name) for name, count in file_counts.items())
    return (
        deliveries.groupBy("delivery_id")
        .agg(
            count_if(source.isin(required)).alias("file_count"),
            concat_ws(",", *missing).alias("missing_sources"),
            concat_ws(",", *duplicated).alias("repeated_sources"),
        )
        .withColumn("loadable", concat("missing_sources", "repeated_sources") == "")
    )


@job
def check_deliveries(spark: SparkSession, data: Data) -> DataFrame:
    """Check which deliveries are loadable: each of the ten sources must appear exactly once."""
    return delivery_completeness(Sources.open(spark, data).deliveries)


@job
def infer_csv_types(spark: SparkSession, data: Data) -> DataFrame:
    """Infer each delivered file's column types from all its records to detect schema drift."""
    files = split_files(Sources.open(spark, data).deliveries)
    # explode_outer keeps a row for header-only files, so their columns are still reported.
    records = files.select(
        "file_id", "header", explode_outer("raw_records").alias("raw_record")
    )
    field_values = (
        records.withColumn("fields", split_fields(col("raw_record")))
        .withColumn("counts", array_size("fields") <= array_size("header"))
        .select("*", posexplode("header").alias("position", "column_name"))
        .withColumn("value", when(col("counts"), present(get("fields", "position"))))
    )
    widest_type = get(lit(list(_TYPES)), F.max(_infer_type_rank(col("value"))))
    return field_values.groupBy(
        "file_id", (col("position") + 1).alias("column_no"), "column_name"
    ).agg(
        widest_type.alias("inferred_type"),
        F.count("value").alias("value_count"),
        (count_if("counts") - F.count("value")).alias("null_count"),
    )
