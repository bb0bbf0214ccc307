"""Predict the category of a sale from its merchant and amount."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    ln,
    log2,
    rint,
    stddev_pop,
    struct,
    when,
)

from tillwatch.functions.nulls import all_not_null
from tillwatch.jobs import job
from tillwatch.models.features import TRAINING_CUTOFF, charged_amount, is_before
from tillwatch.operators.joins import HotKeys, lookup_join
from tillwatch.plans.transactions import transactions
from tillwatch.scratch import materialize
from tillwatch.sources.tables import Data, Sources

# Amounts are bucketed by their nearest power of two, from 1 to 4,096.
_AMOUNT_BANDS = range(13)
_MISSING_AMOUNT_BAND = -1
# Standard deviation floor, to avoid overfitting a category with only one observed amount.
_MIN_SPREAD = 0.75


def _amount_band() -> Column:
    rounded = rint("log2_amount").cast("int")
    clamped = least(greatest(rounded, lit(_AMOUNT_BANDS[0])), lit(_AMOUNT_BANDS[-1]))
    return when(rounded.isNull(), _MISSING_AMOUNT_BAND).otherwise(clamped)


def _select_most_likely_category(
    candidates: DataFrame, *group_columns: str
) -> DataFrame:
    """Select the category maximizing sales count times amount density per group and amount band."""
    z_score = (col("band") - col("centre")) / col("spread")
    log_density = -ln("spread") - z_score * z_score / 2
    log_posterior = ln("sales") + when(
        col("band") == _MISSING_AMOUNT_BAND, 0
    ).otherwise(log_density)
    return (
        candidates.withColumn(
            "band", explode(lit([_MISSING_AMOUNT_BAND, *_AMOUNT_BANDS]))
        )
        .groupBy(*group_columns, "band")
        .agg(F.max(struct(log_posterior, "category"))["category"].alias("guess"))
    )


class CategoryModel:
    """Naive Bayes classifier with per-merchant category priors and log-normal amounts per category.

    Merchant cardinality is too high for a feature vector, so the model is a lookup table of
    predictions joined to sales. Training needs ``merchant_id``, ``log2_amount`` and ``category``.
    """

    def __init__(self, training_df: DataFrame):
        category_stats = materialize(
            training_df.groupBy("category").agg(
                count("*").alias("sales"),
                coalesce(avg("log2_amount"), lit(0.0)).alias("centre"),
                greatest(stddev_pop("log2_amount"), lit(_MIN_SPREAD)).alias("spread"),
            )
        )
        counts = training_df.groupBy("merchant_id", "category").agg(
            count("*").alias("sales")
        )
        merchant_stats = lookup_join(counts, category_stats.drop("sales"), "category")
        self._per_merchant = _select_most_likely_category(merchant_stats, "merchant_id")
        self._overall = _select_most_likely_category(category_stats).withColumnRenamed(
            "guess", "overall_guess"
        )

    def predict(self, sales: DataFrame) -> DataFrame:
        """Add ``predicted_category``. Unseen merchants fall back to the overall category priors."""
        banded = sales.withColumn("band", _amount_band())
        hot_keys = HotKeys(banded)
        predictions = lookup_join(
            banded, self._per_merchant, ["merchant_id", "band"], "left", hot=hot_keys
        )
        # Safe to broadcast: one row per amount band, regardless of input size.
        return predictions.join(broadcast(self._overall), "band", "left").select(
            *sales.columns,
            coalesce("guess", "overall_guess").alias("predicted_category")
        )


@job
def predict_missing_categories(
    spark: SparkSession, data: Data, cutoff: date = TRAINING_CUTOFF
) -> DataFrame:
    """Predict categories for unlabelled sales and, for evaluation, the labelled holdout set."""
    sources = Sources.open(spark, data)
    labels = sources.categories.filter(col("category") != "")
    has_label = all_not_null("category")
    sales = materialize(
        transactions(sources.metadata, sources.amounts, labels).select(
            "transaction_id",
            "merchant_id",
            "category",
            log2(charged_amount()).alias("log2_amount"),
            (has_label & is_before(cutoff)).eqNullSafe(True).alias("is_training"),
        )
    )
    model = CategoryModel(sales.filter("is_training"))
    scoring_df = (
        sales.filter(~col("is_training"))
        .withColumn("is_holdout", has_label)
        .drop("category")
    )
    return model.predict(scoring_df).select(
        "transaction_id", "is_holdout", "predicted_category"
    )
