"""Unsupervised detection of merchants that are outliers within their peer group."""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    count,
    greatest,
    lit,
    ln,
    lower,
    nullif,
    percentile_approx,
    sqrt,
    struct,
    trim,
    when,
    zeroifnull,
)

from tillwatch.functions.fraud import SMALL_AMOUNT_THRESHOLD
from tillwatch.functions.nulls import all_not_null
from tillwatch.functions.times import is_night
from tillwatch.jobs import job
from tillwatch.models.features import charged_amount
from tillwatch.operators.joins import HotKeys, lookup_join
from tillwatch.plans.dimensions import deduplicate_merchants
from tillwatch.plans.transactions import transactions
from tillwatch.scratch import materialize
from tillwatch.sources.tables import Data, Sources

# Prior weight of the global statistics, as an equivalent number of peers.
_PRIOR_PEERS = 2
_IQR_PER_SIGMA = 1.349
# Floor on the per-sale variance, for features that show no variation in any peer.
_MIN_SALE_VARIANCE = 0.01


def _behaviour_features() -> dict[str, Column]:
    """Return the per-sale expressions that are averaged into merchant features."""
    return {
        "night_share": is_night("transaction_ts").cast("int"),
        "refund_share": (F.col("transaction_amount") < 0).cast("int"),
        "tiny_share": (charged_amount() < SMALL_AMOUNT_THRESHOLD).cast("int"),
        "mean_log_amount": ln(charged_amount()),
    }


def build_merchant_features(sales: DataFrame) -> DataFrame:
    """Return each merchant's sale count, top category, and per-feature count, mean and variance."""
    features = _behaviour_features()
    power_sums = {
        f"{name}_{power}": F.sum(F.pow(value, power))
        for name, value in features.items()
        for power in (0, 1, 2)
    }
    category = nullif(lower(trim("category")), lit("")).alias("category")
    per_category = sales.groupBy("merchant_id", category).agg(
        count("*").alias("sales"),
        *(expr.alias(name) for name, expr in power_sums.items()),
    )

    def moment(name: str, power: int) -> Column:
        return F.sum(f"{name}_{power}") / F.sum(f"{name}_0")

    category_count = when(all_not_null("category"), struct("sales", "category"))
    return per_category.groupBy("merchant_id").agg(
        F.max(category_count)["category"].alias("main_category"),
        F.sum("sales").alias("transactions"),
        *(F.sum(f"{name}_0").alias(f"{name}_sales") for name in features),
        *(moment(name, 1).alias(name) for name in features),
        *(
            (moment(name, 2) - moment(name, 1) ** 2).alias(f"{name}_variance")
            for name in features
        ),
    )


def _peer_statistics() -> Column:
    """Aggregate each feature's quartiles across merchants and its mean within-merchant variance."""
    return struct(
        *(
            struct(
                percentile_approx(name, [0.25, 0.5, 0.75]).alias("quartiles"),
                greatest(avg(f"{name}_variance"), lit(_MIN_SALE_VARIANCE)).alias(
                    "variance"
                ),
            ).alias(name)
            for name in _behaviour_features()
        )
    ).alias("norms")


def _robust_z_score(feature: str) -> Column:
    """Return the deviation from the peer median, scaled by peer spread and sampling error."""
    other_peers = zeroifnull(F.col("peers") - 1)
    peer_weight = other_peers / (other_peers + _PRIOR_PEERS)

    def shrink(field: str) -> Column:
        peer, overall = (
            F.expr(f"{stats}.{feature}.{field}") for stats in ("norms", "overall")
        )
        return overall + peer_weight * zeroifnull(peer - overall)

    sigma = (shrink("quartiles[2]") - shrink("quartiles[0]")) / _IQR_PER_SIGMA
    sampling_var = shrink("variance") / F.col(f"{feature}_sales")
    return zeroifnull(
        (F.col(feature) - shrink("quartiles[1]")) / sqrt(sigma**2 + sampling_var)
    )


@job
def detect_unusual_merchants(
    spark: SparkSession, data: Data, threshold: float = 4.0
) -> DataFrame:
    """Score each merchant's deviation from its peers in trading hours, amounts and refunds.

    Every sale with a merchant id contributes to the features that are non-null for it, even if the
    merchant is missing from the master data. Peers share a main category; the smaller the peer
    group, the more its statistics are shrunk towards the global ones. The score is the L2 norm of
    the robust z-scores, and ``main_reason`` names the feature that contributes most.
    """
    sources = Sources.open(spark, data)
    metadata = sources.metadata.filter(all_not_null("merchant_id"))
    features = build_merchant_features(
        transactions(metadata, sources.amounts, sources.categories)
    )
    merchants = materialize(
        features.join(deduplicate_merchants(sources), "merchant_id", "left")
    )
    peer_stats = merchants.groupBy("main_category").agg(
        _peer_statistics(), count("*").alias("peers")
    )
    hot_keys = HotKeys(merchants, spread_by="merchant_id")
    joined = lookup_join(
        merchants, peer_stats, "main_category", "left", hot=hot_keys
    ).withColumns(
        {
            "peer_group": coalesce("main_category", lit("all")),
            "overall": merchants.agg(_peer_statistics()).scalar(),
        }
    )
    z_squared = {
        feature: _robust_z_score(feature) ** 2 for feature in _behaviour_features()
    }
    top_feature = greatest(
        *(
            struct(col.alias("z"), lit(name).alias("habit"))
            for name, col in z_squared.items()
        )
    )
    return joined.select(
        "merchant_id",
        "merchant_name",
        "merchant_location",
        "peer_group",
        "transactions",
        *z_squared,
        sqrt(reduce(add, z_squared.values())).alias("unusual_score"),
        top_feature["habit"].alias("main_reason"),
    ).withColumn("is_unusual", F.col("unusual_score") >= threshold)
