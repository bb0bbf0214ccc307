"""Mine prevention rules: minimal sets of conditions with an unusually high fraud rate."""

import itertools

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_and,
    col,
    count,
    count_if,
    explode,
    lit,
    struct,
    when,
)

from tillwatch.functions.fraud import SMALL_AMOUNT_THRESHOLD, is_fraud, is_high_score
from tillwatch.functions.nulls import all_not_null
from tillwatch.functions.numbers import is_finite
from tillwatch.functions.times import is_night
from tillwatch.jobs import job
from tillwatch.plans.transactions import get_labelled_scores
from tillwatch.scratch import materialize
from tillwatch.sources.tables import Data, Sources

LARGE_AMOUNT = 200


def amount_band(amount: Column) -> Column:
    is_tiny = amount < SMALL_AMOUNT_THRESHOLD
    is_large = amount >= LARGE_AMOUNT
    return when(is_tiny, "tiny").when(is_large, "large").otherwise("usual")


def _exact_product(left: str, right: str) -> Column:
    """Multiply counts as decimals for exact rate comparisons; the product can exceed 64 bits."""
    return col(left).cast("decimal(16,0)") * col(right).cast("decimal(16,0)")


def _condition_subsets(attributes: list[str]) -> Column:
    """Return the power set of a rule's conditions as an array of structs."""
    masks = itertools.product((True, False), repeat=len(attributes))
    subsets = (
        struct(*(when(lit(keep), col(a)).alias(a) for keep, a in zip(mask, attributes)))
        for mask in masks
    )
    return array_distinct(array(*subsets))


def mine_minimal_rules(
    transactions: DataFrame, attributes: list[str], min_frauds: int, min_lift: int
) -> DataFrame:
    """Return the minimal rules that meet the support and lift thresholds.

    A rule is minimal if its fraud rate exceeds that of every proper subset of its conditions.
    ``attributes`` must have no nulls; in a rule, null means that the attribute is unconstrained.
    """
    base_counts = transactions.groupBy(*attributes).agg(
        count("*").alias("transactions"), count_if(is_fraud()).alias("frauds")
    )
    agg_exprs = [F.sum(name).alias(name) for name in ("transactions", "frauds")]
    frequent_rules = materialize(
        base_counts.cube(*attributes)
        .agg(*agg_exprs)
        .filter(col("frauds") >= min_frauds)
    )

    # A subset matches at least as many frauds, so every subset of a frequent rule is frequent.
    rule = struct(*attributes)
    subset_counts = frequent_rules.select(
        rule.alias("subset"),
        col("transactions").alias("subset_transactions"),
        col("frauds").alias("subset_frauds"),
    )
    exceeds_subset_rate = _exact_product(
        "frauds", "subset_transactions"
    ) > _exact_product("subset_frauds", "transactions")
    # The empty subset matches all transactions, so the maximum counts are the overall totals.
    candidates = (
        frequent_rules.withColumn("subset", explode(_condition_subsets(attributes)))
        .filter(col("subset") != rule)
        .join(subset_counts, "subset")
        .groupBy(*frequent_rules.columns)
        .agg(
            bool_and(exceeds_subset_rate).alias("is_minimal"),
            F.max("subset_transactions").alias("all_transactions"),
            F.max("subset_frauds").alias("all_frauds"),
        )
    )
    observed = _exact_product("frauds", "all_transactions")
    expected = _exact_product("all_frauds", "transactions")
    return candidates.filter(
        col("is_minimal") & (observed >= expected * min_lift)
    ).select(
        *frequent_rules.columns,
        (observed.cast("double") / expected.cast("double")).alias("lift")
    )


@job
def mine_prevention_rules(
    spark: SparkSession, data: Data, min_frauds: int = 10, min_lift: int = 3
) -> DataFrame:
    """Mine rules over category, night flag, score and amount, with no redundant conditions."""
    sources = Sources.open(spark, data)
    amount = col("transaction_amount")
    attributes = {
        "category": col("category"),
        "is_night": is_night("transaction_ts"),
        "high_score": is_high_score(),
        "amount_band": amount_band(amount),
    }
    transactions = (
        get_labelled_scores(
            sources, sources.metadata, sources.amounts, sources.categories
        )
        .filter(all_not_null("transaction_ts", "category"))
        .filter(is_finite(amount) & (amount > 0))
        .withColumns(attributes)
    )
    return mine_minimal_rules(transactions, list(attributes), min_frauds, min_lift)
