"""K-core decomposition of the fraud graph."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, least

from tillwatch.graph.network import CUSTOMER, MERCHANT, OTHER_SIDE, Network, union_nodes
from tillwatch.jobs import job
from tillwatch.scratch import IterationCheckpoints
from tillwatch.sources.tables import Data, Sources


def _tighten_core_bounds(
    network: Network, bounds: DataFrame, src_side: str
) -> DataFrame:
    """For each node on the opposite side, find the largest k where k neighbours have a bound >= k.

    Neighbours are pre-aggregated by bound. Each bound requires at least that degree, so even the
    highest-degree node has at most ``sqrt(2 * edge count)`` rows in its window partition.
    """
    dst_side = OTHER_SIDE[src_side]
    descending_window = Window.partitionBy(dst_side).orderBy(desc("core_number"))
    return (
        network.carrying(bounds.select(src_side, "core_number"))
        .groupBy(dst_side, "core_number")
        .agg(count("*").alias("neighbours"))
        .withColumn("support", F.sum("neighbours").over(descending_window))
        .groupBy(dst_side)
        .agg(
            F.max("support").alias("degree"),
            F.max(least("core_number", "support")).alias("core_number"),
        )
    )


def compute_core_numbers(network: Network) -> DataFrame:
    """Compute every node's degree and exact core number.

    Degrees are the initial upper bounds; tightening them iteratively converges to the core numbers
    (Montresor et al., "Distributed k-Core Decomposition", 2013).
    """
    checkpoints = IterationCheckpoints("cores")
    customers = network.degrees(CUSTOMER).withColumn("core_number", col("degree"))
    previous_total, total = -1, network.links.count()
    while total != previous_total:
        merchants = _tighten_core_bounds(network, customers, CUSTOMER)
        customers = checkpoints.advance(
            _tighten_core_bounds(network, merchants, MERCHANT)
        )
        # Bounds never increase, so an unchanged total means they have converged.
        previous_total = total
        total = customers.agg(F.sum("core_number")).first()[0] or 0
    nodes = union_nodes(customers, _tighten_core_bounds(network, customers, CUSTOMER))
    return nodes.withColumn("core_number", col("core_number").cast("int"))


@job
def dense_fraud_core(spark: SparkSession, data: Data) -> DataFrame:
    """Compute core numbers to identify customers and merchants densely connected by fraud."""
    return compute_core_numbers(Network.of_frauds(Sources.open(spark, data)))
