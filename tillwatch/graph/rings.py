"""Detect potential fraud rings: customers connected by shared addresses or fraud incidents."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    lower,
    nullif,
    regexp_replace,
    struct,
    trim,
    when,
)

from tillwatch.functions.times import calendar_date
from tillwatch.jobs import job
from tillwatch.operators.fragments import merge_by_key
from tillwatch.operators.joins import HotKeys, lookup_join
from tillwatch.plans.transactions import get_confirmed_frauds
from tillwatch.scratch import IterationCheckpoints, materialize
from tillwatch.sources.tables import Data, Sources


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node to the smallest node in its connected component.

    Input and output have the columns ``high`` and ``low``, with ``high > low``; a component's
    smallest node has no row. This alternates the large-star and small-star steps of Kiveris et
    al., "Connected Components in MapReduce and Beyond" (2014), which never increase the edge
    count and collapse even the longest path in a logarithmic number of iterations.
    """
    checkpoints = IterationCheckpoints("components")
    edges = checkpoints.advance(edges.distinct())
    while not _is_forest_of_stars(edges):
        hot_keys = HotKeys(edges, spread_by=struct("high", "low"))
        large_star_edges = _large_star(_large_star(edges, hot_keys), hot_keys)
        edges = checkpoints.advance(_small_star(large_star_edges, hot_keys))
    return edges


def _min_neighbours(edges: DataFrame, node_alias: str) -> DataFrame:
    return edges.groupBy(col("high").alias(node_alias)).agg(
        F.min("low").alias("lowest")
    )


def _large_star(edges: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Reattach each node's larger neighbours to the smallest node in its neighbourhood."""
    joined = lookup_join(
        edges, _min_neighbours(edges, "low"), "low", "left", hot=hot_keys
    )
    return joined.select("high", coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame, hot_keys: HotKeys) -> DataFrame:
    """Reattach each node and its smaller neighbours to the smallest of them."""
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return (
        lookup_join(edges, _min_neighbours(edges, "high"), "high", hot=hot_keys)
        .select(new_high.alias("high"), col("lowest").alias("low"))
        .distinct()
    )


def _is_forest_of_stars(edges: DataFrame) -> bool:
    endpoints = {
        name: edges.select(col(name).alias("node")) for name in ("high", "low")
    }
    is_internal_node = (col("high") > 0) & (col("high") + col("low") > 1)
    return merge_by_key(endpoints, "node").filter(is_internal_node).isEmpty()


def _link_by_shared_attributes(attrs: DataFrame) -> DataFrame:
    """Build an edge from each customer to the smallest customer ID matching on all other columns."""
    attrs = materialize(attrs.dropna().distinct())
    join_keys = [name for name in attrs.columns if name != "customer_id"]
    min_ids = attrs.groupBy(*join_keys).agg(F.min("customer_id").alias("low"))
    return (
        lookup_join(
            attrs, min_ids, join_keys, hot=HotKeys(attrs, spread_by="customer_id")
        )
        .select(col("customer_id").alias("high"), "low")
        .filter(col("high") != col("low"))
    )


def normalized_address() -> Column:
    """Lowercase the address and normalize its whitespace; null if the result is empty."""
    collapsed = trim(regexp_replace(lower("address"), r"\s+", " "))
    return nullif(collapsed, lit("")).alias("address")


@job
def fraud_rings(spark: SparkSession, data: Data) -> DataFrame:
    """Group customers into rings by shared address or same-day fraud at the same merchant."""
    sources = Sources.open(spark, data)
    incidents = get_confirmed_frauds(sources, sources.records, sources.metadata).select(
        "customer_id", "merchant_id", calendar_date("transaction_ts").alias("sale_date")
    )
    known_customers = sources.customers.select("customer_id").distinct()
    incidents = materialize(incidents.dropna().distinct())
    hot_keys = HotKeys(incidents, spread_by=struct("merchant_id", "sale_date"))
    incident_edges = _link_by_shared_attributes(
        lookup_join(incidents, known_customers, "customer_id", "semi", hot=hot_keys)
    )
    address_edges = _link_by_shared_attributes(
        sources.customers.select("customer_id", normalized_address())
    )

    members = connected_components(incident_edges.union(address_edges)).toDF(
        "customer_id", "ring_id"
    )
    rings = members.groupBy("ring_id").agg((count("*") + 1).alias("ring_size"))
    roots = rings.select(col("ring_id").alias("customer_id"), "ring_id", "ring_size")
    hot_keys = HotKeys(members, spread_by="customer_id")
    return lookup_join(members, rings, "ring_id", hot=hot_keys).unionByName(roots)
