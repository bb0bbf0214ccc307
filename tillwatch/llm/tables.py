"""Helpers for reading corpus tables and for sanitizing and hashing their content."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit, make_valid_utf8, struct, xxhash64


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def whole_text(text: Column | str) -> Column:
    """Sanitize text for all operators: null becomes empty and invalid UTF-8 becomes U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def content_hash(content: Column | str) -> Column:
    """Return a 128-bit hash to use as a join or grouping key in place of a large value."""
    return struct(
        xxhash64(content).alias("high"), xxhash64(lit(1), content).alias("low")
    )
