"""Evaluation of the upstream anomaly score: threshold curve, ROC AUC and drift."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    count,
    count_if,
    explode,
    floor,
    least,
    lit,
    ln,
    min_by,
    rint,
    sequence,
    try_divide,
    when,
    zip_with,
)

from tillwatch.functions.fraud import (
    fraud_measures,
    is_fraud,
    is_high_score,
    is_valid_score,
)
from tillwatch.functions.numbers import money_total, total
from tillwatch.functions.times import month_start
from tillwatch.jobs import job
from tillwatch.operators.columns import union_batches
from tillwatch.operators.ordered import OrderedGroups, running_sum
from tillwatch.plans.transactions import get_dated_sales, get_labelled_scores
from tillwatch.scratch import materialize
from tillwatch.sources.tables import Data, Sources

_DRIFT_BINS = 10


def _highest_percent_below(score: Column) -> Column:
    """Return the largest integer ``p`` with ``p / 100 < score``, comparing doubles as rules do."""
    nearest = rint(score * 100).cast("int")
    return when(nearest / 100.0 < score, nearest).otherwise(nearest - 1)


@job
def score_threshold_curve(spark: SparkSession, data: Data) -> DataFrame:
    """Report precision and recall at each threshold from 0.00 to 1.00, to tune the alert rule.

    Transactions are pre-aggregated into 101 score bins, and thresholds are evaluated on the bins.
    """
    sources = Sources.open(spark, data)
    score_bins = (
        get_labelled_scores(sources, sources.amounts)
        .groupBy(_highest_percent_below(col("anomaly_score")).alias("step"))
        .agg(*fraud_measures())
    )
    # An empty bin ensures that every threshold has a row even when there are no transactions.
    empty_bin = spark.range(1, numPartitions=1).select(lit(0).alias("step"))
    is_flagged = col("step") >= col("threshold_pct")
    flagged, caught = (
        total(when(is_flagged, col(n))) for n in ("transactions", "frauds")
    )
    return (
        union_batches(score_bins, empty_bin)
        .withColumn("threshold_pct", explode(sequence(lit(0), lit(100))))
        .groupBy("threshold_pct")
        .agg(
            flagged.alias("flagged"),
            caught.alias("frauds_caught"),
            money_total(when(is_flagged, col("fraud_loss"))).alias("loss_caught"),
            try_divide(caught, flagged).alias("alert_precision"),
            try_divide(caught, F.sum("frauds")).alias("fraud_recall"),
        )
    )


def compute_roc_auc(labelled: DataFrame, score_col: str, by: list[str]) -> DataFrame:
    """Compute exact ROC AUC per group: the share of (fraud, legitimate) pairs ranked correctly.

    A running sum avoids generating the pairs: at each distinct score, the frauds outrank all
    legitimate transactions with a lower score and tie with those at the same score.
    """
    score_counts = labelled.groupBy(*by, score_col).agg(
        count_if(is_fraud()).alias("frauds"), count_if(~is_fraud()).alias("legitimate")
    )
    cumulative = OrderedGroups(score_counts, by, [score_col]).scan(
        at_or_below=running_sum("legitimate")
    )
    doubled_concordance = col("frauds").cast("decimal(19,0)") * (
        col("at_or_below") * 2 - col("legitimate")
    )
    frauds = F.sum("frauds")
    legitimate = F.sum("legitimate")
    return cumulative.groupBy(*by).agg(
        frauds.alias("frauds"),
        legitimate.alias("legitimate"),
        try_divide(
            F.sum(doubled_concordance).cast("double"), frauds * 2.0 * legitimate
        ).alias("auc"),
    )


@job
def score_auc_by_category(spark: SparkSession, data: Data) -> DataFrame:
    """Compute the anomaly score's ROC AUC for each category."""
    sources = Sources.open(spark, data)
    labelled = get_labelled_scores(sources, sources.categories)
    return compute_roc_auc(labelled, "anomaly_score", by=["category"])


@job
def score_drift_by_month(spark: SparkSession, data: Data) -> DataFrame:
    """Measure monthly score drift from the first month with the population stability index."""
    sources = Sources.open(spark, data)
    score_bin = least(floor(col("anomaly_score") * _DRIFT_BINS), lit(_DRIFT_BINS - 1))
    row_count = count("*")
    # One pseudo-count per bin (Laplace smoothing) keeps the logarithm finite.
    shares = [
        (count_if(score_bin == n) + 1) / (row_count + _DRIFT_BINS)
        for n in range(_DRIFT_BINS)
    ]
    monthly_stats = materialize(
        get_dated_sales(sources, sources.scores)
        .filter(is_valid_score())
        .groupBy(month_start("transaction_ts").alias("month_start"))
        .agg(
            row_count.alias("scored"),
            avg("anomaly_score").alias("mean_score"),
            (count_if(is_high_score()) / row_count).alias("high_share"),
            array(*shares).alias("shares"),
        )
    )
    baseline_shares = monthly_stats.agg(min_by("shares", "month_start")).scalar()
    psi_terms = zip_with("shares", "first_shares", lambda p, q: (p - q) * ln(p / q))
    return (
        monthly_stats.withColumn("first_shares", baseline_shares)
        .withColumn(
            "stability_index", aggregate(psi_terms, lit(0.0), lambda acc, x: acc + x)
        )
        .drop("shares", "first_shares")
    )
