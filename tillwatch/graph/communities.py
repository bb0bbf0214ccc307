"""Size-constrained community detection for splitting the fraud graph into investigation cases."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    desc,
    greatest,
    inline,
    least,
    lit,
    struct,
    xxhash64,
)

from tillwatch.graph.network import CUSTOMER, MERCHANT, Network
from tillwatch.jobs import job
from tillwatch.operators.columns import union_batches
from tillwatch.operators.joins import HotKeys, lookup_join
from tillwatch.operators.ordered import OrderedGroups, row_number
from tillwatch.operators.ranking import add_row_numbers, top_n_per_group
from tillwatch.scratch import IterationCheckpoints, materialize
from tillwatch.sources.tables import Data, Sources

_NODE_KEY = ["node_type", "node_id"]


def find_communities(network: Network, max_size: int) -> DataFrame:
    """Assign every node to a community of at most ``max_size`` nodes.

    Each node starts as a singleton. In each iteration, communities merge in parallel into their most
    densely connected neighbour, if that increases modularity and stays within ``max_size``. The graph
    is then contracted, making later iterations cheaper. This repeats until no such move remains.

    The size limit leaves some nodes as singletons, such as most victims of an online merchant. They
    are grouped by the hub that is their only connection, and ``overflow_of`` holds its community ID.
    """
    nodes = materialize(
        add_row_numbers(network.nodes(), "community", ["node_type", "node_id"])
    )
    total_volume = 2 * network.links.count()
    edge_checkpoints = IterationCheckpoints("ties")
    member_checkpoints = IterationCheckpoints("members")
    move_checkpoints = IterationCheckpoints("moves")

    members = nodes
    edges = edge_checkpoints.advance(_initial_community_edges(network, nodes))
    while True:
        candidate_moves = move_checkpoints.advance(
            _best_neighbours(edges, total_volume, max_size)
        )
        if candidate_moves.isEmpty():
            break
        moves = move_checkpoints.advance(
            _select_compatible_moves(candidate_moves, max_size)
        )
        members = member_checkpoints.advance(
            _relabel(members, moves, "community", None)
        )
        edges = edge_checkpoints.advance(
            _contract_edges(edges, moves, members, max_size)
        )

    members = materialize(_group_singletons(network, members, max_size))
    sizes = members.groupBy("community").agg(count("*").alias("community_size"))
    return lookup_join(members, sizes, "community").withColumnRenamed(
        "community", "community_id"
    )


def _group_singletons(network: Network, members: DataFrame, max_size: int) -> DataFrame:
    """Group singletons by their highest-degree neighbour, in batches of at most ``max_size``."""
    is_singleton = count("*").over(Window.partitionBy("community")) == 1
    members = materialize(members.withColumn("is_alone", is_singleton))
    endpoint_attrs = [
        members.filter(col("node_type") == node_type).select(
            col("node_id").alias(side),
            struct("degree", *_NODE_KEY, "is_alone").alias(node_type),
        )
        for side, node_type in ((CUSTOMER, "customer"), (MERCHANT, "merchant"))
    ]
    directed_edges = (
        struct(col(src).alias("own"), col(dst).alias("other"))
        for src, dst in (("customer", "merchant"), ("merchant", "customer"))
    )
    hubs = (
        network.carrying(*endpoint_attrs)
        .select(inline(array(*directed_edges)))
        .filter("own.is_alone")
        .groupBy("own.node_type", "own.node_id")
        .agg(F.max("other").dropFields("degree", "is_alone").alias("hub"))
    )
    singletons_by_hub = OrderedGroups(
        members.join(hubs, _NODE_KEY), ["hub"], ["community"]
    )
    batch_window = Window.partitionBy("hub", ceil(col("place") / max_size))
    overflow = materialize(
        singletons_by_hub.scan(place=row_number()).withColumn(
            "community", F.min("community").over(batch_window)
        )
    )
    non_singletons = members.filter(~col("is_alone"))
    hub_communities = union_batches(non_singletons, overflow).select(
        struct(*_NODE_KEY).alias("hub"), col("community").alias("overflow_of")
    )
    labelled_overflow = lookup_join(
        overflow, hub_communities, "hub", hot=HotKeys(overflow, spread_by="node_id")
    )
    return union_batches(non_singletons, labelled_overflow).select(
        *_NODE_KEY, "degree", "community", "overflow_of"
    )


def _initial_community_edges(network: Network, nodes: DataFrame) -> DataFrame:
    """Build edges between communities ``a`` and ``b``, with each one's size and volume (degree sum)."""
    endpoint_attrs = [
        nodes.filter(col("node_type") == node_type).select(
            col("node_id").alias(side),
            col("community").alias(endpoint),
            lit(1).cast("bigint").alias(f"{endpoint}_size"),
            col("degree").alias(f"{endpoint}_volume"),
        )
        for side, node_type, endpoint in (
            (CUSTOMER, "customer", "a"),
            (MERCHANT, "merchant", "b"),
        )
    ]
    return (
        network.carrying(*endpoint_attrs)
        .drop(CUSTOMER, MERCHANT)
        .withColumn("weight", lit(1))
    )


def _best_neighbours(edges: DataFrame, total_volume: int, max_size: int) -> DataFrame:
    """Return the best merge ``target`` for each community that can increase modularity by moving."""
    # Ratio of the observed edge count between two communities to the count expected by chance.
    density = col("weight") / col("a_volume") * total_volume / col("b_volume")
    candidate_moves = (
        struct(
            col(src).alias("community"),
            struct(
                density.alias("density"),
                xxhash64("a", "b").alias("tie_break"),
                col(dst).alias("target"),
                col(f"{dst}_size").alias("target_size"),
                col(f"{src}_size").alias("size"),
            ).alias("wish"),
        )
        for src, dst in ("ab", "ba")
    )
    return (
        edges.filter((density > 1) & (col("a_size") + col("b_size") <= max_size))
        .select(inline(array(*candidate_moves)))
        .groupBy("community")
        .agg(F.max("wish").alias("wish"))
        .select("community", "wish.*")
    )


def _select_compatible_moves(candidate_moves: DataFrame, max_size: int) -> DataFrame:
    """Select moves that can be applied together: no target also moves or exceeds ``max_size``."""
    incoming = candidate_moves.groupBy(col("target").alias("community")).agg(
        count("*").alias("suitors"), F.min("community").alias("suitor")
    )
    # When two communities are targeted only by each other, the one with the larger ID moves.
    is_larger_in_mutual_pair = (
        (col("suitors") == 1)
        & (col("suitor") == col("target"))
        & (col("community") > col("target"))
    )
    eligible = candidate_moves.join(incoming, "community", "left").filter(
        col("suitors").isNull() | is_larger_in_mutual_pair
    )
    ranked = top_n_per_group(
        eligible, ["target"], [desc("density"), "community"], max_size
    )
    cumulative_size = F.sum("size").over(Window.partitionBy("target").orderBy("place"))
    return (
        ranked.withColumn("taken", cumulative_size)
        .filter(col("target_size") + col("taken") <= max_size)
        .select("community", "target")
    )


def _relabel(
    df: DataFrame, moves: DataFrame, column: str, hot_keys: HotKeys | None
) -> DataFrame:
    joined = lookup_join(df, moves.toDF(column, "target"), column, "left", hot=hot_keys)
    return joined.withColumn(column, coalesce("target", column)).drop("target")


def _contract_edges(
    edges: DataFrame, moves: DataFrame, members: DataFrame, max_size: int
) -> DataFrame:
    """Aggregate the edges between merged communities, dropping pairs too large to merge."""
    hot_keys = HotKeys(edges, spread_by=struct("a", "b"))
    merged = materialize(
        _relabel(_relabel(edges, moves, "a", hot_keys), moves, "b", hot_keys)
        .filter(col("a") != col("b"))
        .groupBy(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
        .agg(F.sum("weight").alias("weight"))
    )
    stats = members.groupBy("community").agg(count("*"), F.sum("degree"))
    hot_keys = HotKeys(merged, spread_by=struct("a", "b"))
    for endpoint in "ab":
        merged = lookup_join(
            merged,
            stats.toDF(endpoint, f"{endpoint}_size", f"{endpoint}_volume"),
            endpoint,
            hot=hot_keys,
        )
    return merged.filter(col("a_size") + col("b_size") <= max_size)


@job
def fraud_communities(spark: SparkSession, data: Data, max_size: int = 50) -> DataFrame:
    """Partition the customer-merchant fraud graph into communities small enough to investigate."""
    return find_communities(Network.of_frauds(Sources.open(spark, data)), max_size)
