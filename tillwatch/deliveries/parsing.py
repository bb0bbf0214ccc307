"""Parse delivered files into rows, normalizing header and id formats."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, nullif, regexp_extract, when

from tillwatch.functions.nulls import all_not_null
from tillwatch.functions.times import parse_timestamp
from tillwatch.functions.tokens import text_id_card_token
from tillwatch.jobs import job
from tillwatch.operators.joins import lookup_join
from tillwatch.scratch import scratch_path, store
from tillwatch.sources import layouts
from tillwatch.sources.csv_text import parse_records
from tillwatch.sources.layouts import WAREHOUSE_NAMES, Layout
from tillwatch.sources.tables import Data, Sources

_NUMERIC_ID_PATTERN = r"\A *([0-9]{1,18})(\.0)? *\z"
_NUMBER_PATTERN = r"\A *[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)? *\z"


def get_delivery_files(sources: Sources, *source_layouts: Layout) -> DataFrame:
    return sources.deliveries.filter(
        col("source_name").isin([layout.name for layout in source_layouts])
    )


def parse_well_formed_records(files: DataFrame, **headers: str) -> DataFrame:
    """Run ``parse_records`` and drop records with extra fields, which are likely misaligned."""
    return parse_records(files, **headers).filter(~col("has_extra_fields"))


def canonical_id(raw_id: Column | str) -> Column:
    """Parse an id as a bigint, or null if invalid. Accepts spreadsheet padding and ``.0``."""
    return nullif(regexp_extract(raw_id, _NUMERIC_ID_PATTERN, 1), lit("")).cast(
        "bigint"
    )


def parse_number(text: str) -> Column:
    """Parse a column of decimal strings as doubles.

    Any other text becomes null, including values like ``NaN`` that a plain cast would accept.
    """
    return when(col(text).rlike(_NUMBER_PATTERN), col(text).cast("double"))


@job
def csv_scan(spark: SparkSession, data: Data, target: str | None = None) -> DataFrame:
    """Parse delivered metadata files into typed rows with a validation status.

    Invalid records are also written to ``<target>/quarantine`` with their raw text.
    """
    target = target or scratch_path(spark, "csv-scan")
    records = parse_records(
        get_delivery_files(Sources.open(spark, data), layouts.METADATA),
        **{field.name: field.header for field in layouts.METADATA.fields},
    ).withColumn("parsed_ts", parse_timestamp("transaction_ts"))
    is_well_formed = ~col("has_extra_fields")
    status = (
        when(~is_well_formed, "extra_fields")
        .when(
            all_not_null("transaction_ts") & col("parsed_ts").isNull(), "bad_timestamp"
        )
        .otherwise("ok")
    )
    typed_records = records.select(
        "file_id",
        "record_no",
        when(is_well_formed, col("transaction_id")).alias("transaction_id"),
        when(is_well_formed, col("parsed_ts")).alias("transaction_ts"),
        when(is_well_formed, col("merchant_id")).alias("merchant_id"),
        status.alias("status"),
        when(status != "ok", col("raw_record")).alias("raw_record"),
    )
    stored_records = store(typed_records, f"{target}/records")
    rejected_records = stored_records.filter(col("status") != "ok")
    store(
        rejected_records.select("file_id", "record_no", "status", "raw_record"),
        f"{target}/quarantine",
    )
    return stored_records.drop("raw_record")


@job
def union_aliased_files(spark: SparkSession, data: Data) -> DataFrame:
    """Union the three delivered customer file types by name, using the warehouse column names."""
    customer_layouts = (layouts.CUSTOMERS, layouts.ACTIVITY, layouts.SUSPICIOUS)
    headers = {
        WAREHOUSE_NAMES.get(field.name, field.name): field.header
        for layout in customer_layouts
        for field in layout.fields
    }
    records = parse_well_formed_records(
        get_delivery_files(Sources.open(spark, data), *customer_layouts), **headers
    )
    return records.select("file_id", "record_no", "source_name", *headers)


@job
def harmonize_keys(spark: SparkSession, data: Data) -> DataFrame:
    """Normalize each raw merchant id and flag whether it exists in the merchants table."""
    sources = Sources.open(spark, data)
    id_variants = (
        parse_well_formed_records(
            get_delivery_files(sources, layouts.METADATA), raw_id="MerchantID"
        )
        .groupBy("raw_id")
        .agg(count("raw_id").alias("record_count"))
        .filter(col("record_count") > 0)
        .withColumn("merchant_id", canonical_id("raw_id"))
    )
    known_merchants = sources.merchants.select(
        "merchant_id", lit(True).alias("is_known")
    ).distinct()
    return lookup_join(id_variants, known_merchants, "merchant_id", "left").select(
        "raw_id",
        col("merchant_id").cast("string"),
        "record_count",
        all_not_null("is_known").alias("is_known"),
    )


@job
def tokenize_text_ids(
    spark: SparkSession, data: Data, target: str | None = None
) -> DataFrame:
    """Generate card tokens for delivered sales, whose ids may be strings ending in a hex digit.

    Ids with any other ending get a null token and are written to ``<target>/unreadable_ids``.
    """
    target = target or scratch_path(spark, "text-tokens")
    sources = Sources.open(spark, data)
    join_keys = ["delivery_id", "transaction_id"]
    sales = parse_well_formed_records(
        get_delivery_files(sources, layouts.RECORDS),
        transaction_id="TransactionID",
        customer_id="CustomerID",
    )
    scores = parse_well_formed_records(
        get_delivery_files(sources, layouts.SCORES),
        transaction_id="TransactionID",
        score="AnomalyScore",
    )
    scored_sales = lookup_join(
        sales.select(*join_keys, "customer_id").dropna().distinct(),
        scores.groupBy(*join_keys).agg(
            F.max(parse_number("score")).alias("anomaly_score")
        ),
        join_keys,
        "left",
    )
    token = text_id_card_token().alias("tarjeta_simulada_hash")
    tokens = store(
        scored_sales.select(*join_keys, "customer_id", token), f"{target}/tokens"
    )
    invalid_ids = (
        tokens.filter(col("tarjeta_simulada_hash").isNull())
        .select(*join_keys)
        .distinct()
    )
    store(invalid_ids, f"{target}/unreadable_ids")
    return tokens
