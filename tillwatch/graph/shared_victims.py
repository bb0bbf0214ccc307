"""Find merchants at which the same customers were defrauded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_union,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode_outer,
    lit,
    struct,
)

from tillwatch.graph.network import CUSTOMER, MERCHANT, Network
from tillwatch.jobs import job
from tillwatch.operators.joins import HotKeys, lookup_join
from tillwatch.operators.ranking import top_n_per_group
from tillwatch.scratch import materialize
from tillwatch.sources.tables import Data, Sources

_PAIR_KEY = ["merchant_a", "merchant_b"]


def find_pairs_sharing_customers(network: Network, min_shared: int) -> DataFrame:
    """Return all merchant pairs sharing at least ``min_shared`` customers, with exact counts.

    A customer defrauded at every merchant would turn the self-join into a cross product. Prefix
    filtering excludes each merchant's ``min_shared - 1`` highest-degree customers from candidate
    generation and counts them afterwards. No qualifying pair is missed, since neither merchant
    excludes the pair's lowest-degree shared customer.
    """
    edges = network.carrying(network.degrees(CUSTOMER))
    excluded_edges = top_n_per_group(
        edges, [MERCHANT], [desc("degree"), CUSTOMER], min_shared - 1
    )
    excluded_edges = materialize(excluded_edges.select(CUSTOMER, MERCHANT))
    prefix_edges = materialize(
        network.links.join(excluded_edges, [CUSTOMER, MERCHANT], "anti")
    )
    left, right = (prefix_edges.withColumnRenamed(MERCHANT, name) for name in _PAIR_KEY)
    hot_keys = HotKeys(prefix_edges, spread_by="merchant_a")
    pairs = materialize(
        lookup_join(
            left,
            right,
            CUSTOMER,
            where=col("merchant_a") < col("merchant_b"),
            hot=hot_keys,
        )
        .groupBy(*_PAIR_KEY)
        .agg(count("*").alias("shared"))
    )

    excluded_customers = excluded_edges.groupBy(MERCHANT).agg(collect_list(CUSTOMER))
    merchants = materialize(
        network.degrees(MERCHANT).join(excluded_customers, MERCHANT, "left")
    )
    hot_keys = HotKeys(pairs, spread_by=struct(*_PAIR_KEY))
    for suffix in "ab":
        merchant_attrs = merchants.toDF(
            f"merchant_{suffix}", f"victims_{suffix}", f"aside_{suffix}"
        )
        pairs = lookup_join(pairs, merchant_attrs, f"merchant_{suffix}", hot=hot_keys)
    exploded_pairs = materialize(
        pairs.withColumn(CUSTOMER, explode_outer(array_union("aside_a", "aside_b")))
    )
    hot_keys = HotKeys(exploded_pairs, spread_by=struct(*_PAIR_KEY))
    for suffix in "ab":
        join_keys = [CUSTOMER, f"merchant_{suffix}"]
        edge_flags = network.links.toDF(*join_keys).withColumn(
            f"at_{suffix}", lit(True)
        )
        exploded_pairs = lookup_join(
            exploded_pairs, edge_flags, join_keys, "left", hot=hot_keys
        )

    intersection_size = F.max("shared") + count_if(col("at_a") & col("at_b"))
    union_size = col("victims_a") + col("victims_b") - col("shared_victims")
    return (
        exploded_pairs.groupBy(*_PAIR_KEY, "victims_a", "victims_b")
        .agg(intersection_size.alias("shared_victims"))
        .filter(col("shared_victims") >= min_shared)
        .withColumn("overlap", col("shared_victims") / union_size)
    )


@job
def merchants_sharing_victims(
    spark: SparkSession, data: Data, min_shared: int = 3
) -> DataFrame:
    """Find merchant pairs with several victims in common, which may indicate coordinated fraud."""
    return find_pairs_sharing_customers(
        Network.of_frauds(Sources.open(spark, data)), min_shared
    )
