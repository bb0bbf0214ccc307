"""Approximate amount quantiles, heavy hitters and dashboard KPIs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    get,
    inline,
    lit,
    percentile_approx,
    posexplode,
    struct,
    when,
    xxhash64,
)

from tillwatch.functions.fraud import is_fraud
from tillwatch.functions.nulls import all_not_null
from tillwatch.functions.numbers import is_finite, total
from tillwatch.jobs import job
from tillwatch.operators.columns import union_labelled
from tillwatch.plans.transactions import fraud_flags, transactions
from tillwatch.sources.tables import Data, Sources

QUANTILE_PERCENTS = (25, 50, 75, 95, 99)

# A quantile's rank error is at most the group size divided by this value.
_QUANTILE_ACCURACY = 5_000


def find_heavy_hitters(df: DataFrame, key: str, min_share: float) -> DataFrame:
    """Return each ``key_value`` found in at least ``min_share`` of the rows with a non-null key.

    A Misra-Gries pass produces a bounded candidate list with no false negatives, and a second pass
    counts those candidates. In both passes, shuffle output per task is bounded by the size of that
    list, regardless of key cardinality.
    """
    keys = df.select(key).dropna()
    candidates = keys.freqItems([key], support=min_share / 2).first()[0]
    counts = keys.groupBy(
        when(col(key).isin(candidates), col(key)).alias("key_value")
    ).agg(count("*").alias("rows_estimate"))
    return (
        counts.agg(
            collect_list(struct("*")).alias("counts"),
            F.sum("rows_estimate").alias("feed_rows"),
        )
        .select(inline("counts"), "feed_rows")
        .filter(all_not_null("key_value"))
        .filter(col("rows_estimate") / col("feed_rows") >= min_share)
    )


@job
def approx_amount_quantiles(spark: SparkSession, data: Data) -> DataFrame:
    """Estimate transaction amount quantiles by category and fraud status."""
    sources = Sources.open(spark, data)
    amounts = sources.amounts.filter(is_finite("transaction_amount"))
    probabilities = [percent / 100 for percent in QUANTILE_PERCENTS]
    return (
        transactions(amounts, fraud_flags(sources), sources.categories)
        .groupBy("category", is_fraud().alias("is_fraud"))
        .agg(
            count("*").alias("transactions"),
            percentile_approx(
                "transaction_amount", probabilities, _QUANTILE_ACCURACY
            ).alias("amounts"),
        )
        .select(
            "*", posexplode(lit(list(QUANTILE_PERCENTS))).alias("index", "quantile_pct")
        )
        .select(
            "category",
            "is_fraud",
            "quantile_pct",
            "transactions",
            get("amounts", "index").alias("amount_estimate"),
        )
    )


@job
def approx_heavy_hitters(
    spark: SparkSession, data: Data, min_share: float = 0.005
) -> DataFrame:
    """Find the most frequent customers and merchants in the raw feed, such as shared accounts."""
    sources = Sources.open(spark, data)
    heavy_hitters = {
        "customer": find_heavy_hitters(sources.records, "customer_id", min_share),
        "merchant": find_heavy_hitters(sources.metadata, "merchant_id", min_share),
    }
    return union_labelled(heavy_hitters, "key_type")


@job
def sampled_dashboard_kpis(
    spark: SparkSession, data: Data, one_in: int = 10, seed: int = 0
) -> DataFrame:
    """Estimate the dashboard KPIs from a deterministic sample of sales.

    Sampling on a hash of the transaction id selects the same sales from both tables, so each can
    be filtered before the join.
    """
    sources = Sources.open(spark, data)
    is_sampled = xxhash64("transaction_id", lit(seed)) <= (2**64 - 1) // one_in - 2**63
    sample = transactions(
        sources.amounts.filter(is_sampled), sources.flags.filter(is_sampled)
    )
    totals = {
        "volumen_operaciones": count("*"),
        "capital_auditado": total("monto"),
        "incidentes_confirmados": total("fraud_indicator"),
    }
    estimates = (
        (value * one_in).cast("double").alias(kpi) for kpi, value in totals.items()
    )
    return (
        sample.filter(all_not_null("monto"))
        .agg(*estimates, count("*").alias("sample_size"))
        .unpivot("sample_size", list(totals), "kpi", "estimate")
        .select("kpi", "estimate", "sample_size")
    )
