"""Fraud probability models: classification, score calibration and risk factor analysis."""

from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GeneralizedLinearRegression, IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    count,
    count_distinct,
    count_if,
    exp,
    hour,
    inline,
    lit,
    log1p,
    struct,
    when,
)

from tillwatch.functions.fraud import (
    SMALL_AMOUNT_THRESHOLD,
    is_fraud,
    is_labelled,
    is_valid_score,
)
from tillwatch.functions.nulls import all_not_null
from tillwatch.functions.numbers import to_score
from tillwatch.functions.times import is_night, is_weekend, minutes_between
from tillwatch.jobs import job
from tillwatch.models.features import TRAINING_CUTOFF, charged_amount, is_before
from tillwatch.operators.ordered import OrderedGroups, lag_value
from tillwatch.plans.dimensions import with_suspicious_flag
from tillwatch.plans.transactions import (
    PURCHASE_ORDER,
    find_hot_keys,
    get_dated_sales,
    get_labelled_scores,
    purchases,
)
from tillwatch.scratch import materialize, scratch_path
from tillwatch.sources.tables import Data, Sources

_CATEGORY_BUCKETS = 256
_NON_FEATURE_COLUMNS = (
    "transaction_id",
    "transaction_ts",
    "fraud_indicator",
    "category",
)


def build_classifier_inputs(sources: Sources) -> DataFrame:
    """Return each dated sale with its label, if any, and the features known at the time of sale."""
    sales = get_dated_sales(
        sources,
        sources.records,
        sources.amounts,
        sources.scores,
        sources.flags,
        sources.categories,
    ).drop("amount", "monto")
    lagged_sales = OrderedGroups(sales, ["customer_id"], PURCHASE_ORDER).scan(
        previous_ts=lag_value("transaction_ts"),
        previous_amount=lag_value(charged_amount()),
    )
    gap = when(
        all_not_null("customer_id"), minutes_between("previous_ts", "transaction_ts")
    )
    score = when(is_valid_score(), F.col("anomaly_score"))
    amount = charged_amount()
    features = {
        "score": score,
        "score_squared": score * score,
        "lacks_score": score.isNull(),
        "log_amount": log1p(amount),
        "is_tiny": amount < SMALL_AMOUNT_THRESHOLD,
        "lacks_amount": amount.isNull(),
        "is_night": is_night("transaction_ts"),
        "is_late": hour("transaction_ts") >= 22,
        "is_weekend": is_weekend("transaction_ts"),
        "is_suspicious": F.col("is_suspicious"),
        "is_rapid": gap <= 10,
        "follows_probe": (gap <= 60)
        & (F.col("previous_amount") < SMALL_AMOUNT_THRESHOLD),
    }
    return with_suspicious_flag(lagged_sales, sources, find_hot_keys(sources)).select(
        *_NON_FEATURE_COLUMNS,
        *(
            coalesce(col.cast("double"), lit(0.0)).alias(name)
            for name, col in features.items()
        ),
    )


def train_classifier(training_df: DataFrame) -> PipelineModel:
    """Fit a logistic regression to labelled rows from ``build_classifier_inputs``.

    Categories are free text, so they are hashed into a fixed number of features.
    """
    numeric_columns = [
        name for name in training_df.columns if name not in _NON_FEATURE_COLUMNS
    ]
    stages = [
        FeatureHasher(
            inputCols=["category"], outputCol="hashed", numFeatures=_CATEGORY_BUCKETS
        ),
        VectorAssembler(inputCols=[*numeric_columns, "hashed"], outputCol="features"),
        LogisticRegression(
            labelCol="fraud_indicator", family="binomial", regParam=1e-3
        ),
    ]
    return Pipeline(stages=stages).fit(training_df)


def score_sales(inputs: DataFrame, model_path: str) -> DataFrame:
    """Add the saved model's ``fraud_probability`` to rows from ``build_classifier_inputs``."""
    scored = PipelineModel.load(model_path).transform(inputs)
    probability = vector_to_array(F.col("probability"))[1]
    return scored.select(*inputs.columns, probability.alias("fraud_probability"))


@job
def fraud_classifier(
    spark: SparkSession,
    data: Data,
    target: str | None = None,
    cutoff: date = TRAINING_CUTOFF,
) -> DataFrame:
    """Train a fraud classifier on sales before the cutoff, save it, and score the later sales."""
    inputs = materialize(build_classifier_inputs(Sources.open(spark, data)))
    training_df = inputs.filter(is_before(cutoff) & is_labelled())
    scoring_df = inputs.filter(~is_before(cutoff)).drop("fraud_indicator")
    if training_df.isEmpty():
        scored = scoring_df.withColumn("fraud_probability", lit(0.0))
    else:
        model_path = target or scratch_path(spark, "fraud-model")
        train_classifier(training_df).save(model_path)
        scored = score_sales(scoring_df, model_path)
    return scored.select("transaction_id", "transaction_ts", "fraud_probability")


@job
def calibrate_anomaly_score(spark: SparkSession, data: Data) -> DataFrame:
    """Calibrate anomaly scores to non-decreasing fraud probabilities with isotonic regression.

    The model is fitted on one weighted point per distinct stored score, at most 10,001 in total.
    """
    score_counts = materialize(
        get_labelled_scores(Sources.open(spark, data))
        .groupBy(to_score("anomaly_score").alias("anomaly_score"))
        .agg(count("*").alias("transactions"), count_if(is_fraud()).alias("frauds"))
    )
    training_df = score_counts.withColumns(
        {
            "x": F.col("anomaly_score").cast("double"),
            "y": F.col("frauds") / F.col("transactions"),
        }
    )
    isotonic = IsotonicRegression(
        featuresCol="x",
        labelCol="y",
        weightCol="transactions",
        predictionCol="fraud_probability",
    )
    return isotonic.fit(training_df).transform(training_df).drop("x", "y")


@job
def fraud_risk_factors(spark: SparkSession, data: Data) -> DataFrame:
    """Estimate fraud odds ratios for score, log amount, and night, weekend and suspicious flags."""
    sources = Sources.open(spark, data)
    features = {
        "anomaly_score": F.col("anomaly_score"),
        "log_amount": log1p(charged_amount()),
        "night": is_night("transaction_ts"),
        "weekend": is_weekend("transaction_ts"),
        "suspicious": F.col("is_suspicious"),
    }
    valid_df = purchases(
        sources, sources.amounts, sources.scores, sources.flags
    ).filter(is_labelled() & is_valid_score() & charged_amount().isNotNull())
    enriched = with_suspicious_flag(
        valid_df, sources, find_hot_keys(sources)
    ).withColumns(features)
    sales = materialize(enriched.select("fraud_indicator", *features))
    num_classes = sales.agg(count_distinct("fraud_indicator")).first()[0]
    coefficients = [None] * (len(features) + 1)
    if num_classes == 2:
        regression = GeneralizedLinearRegression(
            family="binomial", labelCol="fraud_indicator", tol=1e-8
        )
        vectors = VectorAssembler(
            inputCols=list(features), outputCol="features"
        ).transform(sales)
        model = regression.fit(vectors)
        coefficients = [model.intercept, *model.coefficients.toArray().tolist()]
    odds_ratios = (
        struct(lit(term).alias("term"), exp(lit(coefficient)).alias("odds_ratio"))
        for term, coefficient in zip(("intercept", *features), coefficients)
    )
    count_df = sales.agg(count("*").alias("transactions"))
    return count_df.select(inline(array(*odds_ratios)), "transactions")
