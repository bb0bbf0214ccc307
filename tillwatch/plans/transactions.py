"""Reconstruct transactions by joining the fragments exported by the operational systems."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions.fraud import is_fraud, is_labelled, is_valid_score
from tillwatch.functions.nulls import all_not_null
from tillwatch.functions.numbers import to_money
from tillwatch.functions.tokens import card_token
from tillwatch.jobs import job
from tillwatch.operators.augment import COPIES, Augmentation
from tillwatch.operators.columns import replace_nans_with_null
from tillwatch.operators.fragments import join_fragments, expand_repeats
from tillwatch.operators.joins import HotKeys
from tillwatch.sources.layouts import FRAGMENTS
from tillwatch.sources.tables import Data, Sources

# Sort order for a customer's purchases; the transaction ID breaks timestamp ties.
PURCHASE_ORDER = ("transaction_ts", "transaction_id")


def transactions(base: DataFrame, *fragments: DataFrame) -> DataFrame:
    """Join ``fragments`` to ``base``, returning one row per transaction in ``base``.

    If the settled amount column is present, it is also added as ``monto``.
    """
    joined = join_fragments(base, *fragments).drop("repeats")
    if "transaction_amount" in joined.columns:
        return joined.withColumn("monto", to_money("transaction_amount"))
    return joined


def get_dated_sales(sources: Sources, *fragments: DataFrame) -> DataFrame:
    """Return transactions with a non-null timestamp."""
    return transactions(
        sources.metadata.filter(all_not_null("transaction_ts")), *fragments
    )


def purchases(sources: Sources, *fragments: DataFrame) -> DataFrame:
    """Return transactions with a non-null timestamp and customer ID."""
    return get_dated_sales(sources, sources.records, *fragments).filter(
        all_not_null("customer_id")
    )


def get_labelled_scores(sources: Sources, *fragments: DataFrame) -> DataFrame:
    """Return transactions with both a valid anomaly score and a fraud label."""
    scored = transactions(
        sources.scores.filter(is_valid_score()), sources.flags, *fragments
    )
    return scored.filter(is_labelled())


def get_confirmed_frauds(sources: Sources, *fragments: DataFrame) -> DataFrame:
    """Return transactions confirmed as fraud."""
    return transactions(fraud_flags(sources), *fragments)


def fraud_flags(sources: Sources) -> DataFrame:
    """Filter the flags fragment to confirmed fraud, for jobs that don't distinguish other flags."""
    return sources.flags.filter(is_fraud())


def find_hot_keys(sources: Sources) -> HotKeys:
    """Find skewed customer and merchant join keys in the raw fragments."""
    return HotKeys(sources.records, sources.metadata)


def join_transaction_fragments(sources: Sources) -> DataFrame:
    """Join all six fragments of every recorded transaction, including its ``repeats`` count."""
    return replace_nans_with_null(
        join_fragments(*(sources[layout] for layout in FRAGMENTS))
    )


@job
def join_transaction_core(spark: SparkSession, data: Data) -> DataFrame:
    """Left-join the six transaction fragments, preserving source values and duplicates."""
    return expand_repeats(join_transaction_fragments(Sources.open(spark, data)))


@job
def augment_transactions(
    spark: SparkSession, data: Data, copies: int = COPIES, stride: int | None = None
) -> DataFrame:
    """Replicate transactions with shifted IDs, dates and amounts, preserving foreign keys."""
    sources = Sources.open(spark, data)
    augmentation = Augmentation.fitting(sources.records, copies, stride)
    joined = join_fragments(
        sources.records.drop("amount"), sources.metadata, sources.amounts
    )
    return augmentation.apply(
        expand_repeats(replace_nans_with_null(joined)),
        "transaction_ts",
        "transaction_amount",
    ).select(
        "transaction_id",
        "copy_no",
        "customer_id",
        "merchant_id",
        "transaction_ts",
        "transaction_amount",
    )


@job
def tokenize_cards(spark: SparkSession, data: Data) -> DataFrame:
    """Generate a card token for each transaction."""
    sources = Sources.open(spark, data)
    joined = expand_repeats(
        join_fragments(sources.records.drop("amount"), sources.scores)
    )
    token = card_token().alias("tarjeta_simulada_hash")
    return joined.select("transaction_id", "customer_id", token)
