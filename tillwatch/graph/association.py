"""Measure the graph proximity of customers and merchants to customers flagged by audits."""

import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tillwatch.graph.network import CUSTOMER, MERCHANT, OTHER_SIDE, Network, union_nodes
from tillwatch.jobs import job
from tillwatch.plans.dimensions import get_suspicious_customers, with_suspicious_flag
from tillwatch.plans.transactions import transactions
from tillwatch.scratch import IterationCheckpoints, scratch_path, store
from tillwatch.sources.tables import Data, Sources

_STEPS_PER_CHECKPOINT = 4


def spread_risk(
    network: Network, seeds: DataFrame, steps: int, damping: float
) -> DataFrame:
    """Compute each node's ``risk`` with an even number of synchronous personalized PageRank steps.

    ``seeds`` holds every customer's ``degree`` and ``seed`` (initial risk). The graph is bipartite,
    so each side's risk depends only on the other side's at the previous step. Updates therefore
    alternate between sides, tracking the risk at two consecutive steps as ``now`` and ``next``.
    """
    if steps < 2 or steps % 2:
        raise ValueError("steps must be even and positive")
    node_attrs = {
        CUSTOMER: seeds,
        MERCHANT: network.degrees(MERCHANT).withColumn("seed", lit(0.0)),
    }
    endpoint_attrs = (
        nodes.withColumnsRenamed({"degree": f"{side}_degree", "seed": f"{side}_seed"})
        for side, nodes in node_attrs.items()
    )
    # Store the destination node's attributes on each edge so a step needs one join instead of two.
    enriched_network = Network(network.carrying(*endpoint_attrs))

    def propagate(risks: DataFrame, src_side: str) -> DataFrame:
        dst_side = OTHER_SIDE[src_side]
        restart_term = F.max(f"{dst_side}_seed") * (1 - damping)
        new_risks = (
            restart_term + damping * F.sum(col(c) / col("degree"))
            for c in ("now", "next")
        )
        return (
            enriched_network.carrying(risks)
            .groupBy(dst_side)
            .agg(F.max(f"{dst_side}_degree"), *new_risks)
            .toDF(dst_side, "degree", "now", "next")
        )

    seed = col("seed")
    customers = seeds.select(
        CUSTOMER, "degree", seed.alias("now"), (seed * (1 - damping)).alias("next")
    )
    checkpoints = IterationCheckpoints("risk")
    for step in range(2, steps, 2):
        customers = propagate(propagate(customers, CUSTOMER), MERCHANT)
        if step % _STEPS_PER_CHECKPOINT == 0:
            customers = checkpoints.advance(customers)
    merchants = checkpoints.advance(propagate(customers, CUSTOMER))
    return union_nodes(
        propagate(merchants, MERCHANT).select(
            CUSTOMER, "degree", col("now").alias("risk")
        ),
        merchants.select(MERCHANT, "degree", col("next").alias("risk")),
    )


def compute_bfs_distances(network: Network, start_nodes: DataFrame) -> DataFrame:
    """Run breadth-first search from the customers in ``start_nodes`` until no new nodes are found.

    Each level is written once. Its neighbours are all in the previous or the next level, so only
    the previous frontier needs to be excluded.
    """
    spark = start_nodes.sparkSession
    levels_path = scratch_path(spark, "levels")
    next_frontier = start_nodes.select(
        col(CUSTOMER).alias("node_id"), col(CUSTOMER).alias("nearest_suspicious_id")
    )
    frontier = next_frontier.limit(0)
    for hops, side in enumerate(itertools.cycle((CUSTOMER, MERCHANT))):
        previous_frontier = frontier
        frontier = store(next_frontier, f"{levels_path}/hops={hops}")
        if frontier.isEmpty():
            break
        next_frontier = (
            network.carrying(frontier.withColumnRenamed("node_id", side))
            .groupBy(col(OTHER_SIDE[side]).alias("node_id"))
            .agg(F.min("nearest_suspicious_id").alias("nearest_suspicious_id"))
            .join(previous_frontier, "node_id", "anti")
        )
    node_type = when(col("hops") % 2 == 0, "customer").otherwise("merchant")
    reader = spark.read.schema("node_id bigint, hops int, nearest_suspicious_id bigint")
    return reader.parquet(levels_path).withColumn("node_type", node_type)


@job
def propagate_risk(
    spark: SparkSession, data: Data, steps: int = 20, damping: float = 0.85
) -> DataFrame:
    """Propagate risk from suspicious customers through the customer-merchant graph."""
    sources = Sources.open(spark, data)
    network = Network.of_sales(transactions(sources.records, sources.metadata))
    seeds = with_suspicious_flag(network.degrees(CUSTOMER), sources).select(
        CUSTOMER, "degree", col("is_suspicious").cast("double").alias("seed")
    )
    return spread_risk(network, seeds, steps, damping)


@job
def hops_from_suspicious(spark: SparkSession, data: Data) -> DataFrame:
    """Count the hops from each node to the nearest suspicious customer over confirmed-fraud edges."""
    sources = Sources.open(spark, data)
    network = Network.of_frauds(sources)
    node_key = ["node_type", "node_id"]
    distances = network.nodes().join(
        compute_bfs_distances(network, get_suspicious_customers(sources)),
        node_key,
        "left",
    )
    return distances.select(*node_key, "hops", "nearest_suspicious_id")
