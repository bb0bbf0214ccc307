"""Shared helpers for near-duplicate operators: exact deduplication, tiling and clustering.

Rows with identical content collapse to one *node*. Candidate nodes are grouped (into buckets or
leaves), and a group of any size is compared in *tiles* of bounded size. Each tile emits only a
spanning forest of the edges it finds, so candidate pairs are never materialized as rows.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    count,
    explode,
    first,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillwatch.graph.rings import connected_components
from tillwatch.operators.joins import HotKeys, lookup_join
from tillwatch.scratch import materialize

TILE_KEY = ("group", "left_block", "right_block")
LINKS_SCHEMA = "high long, low long"

_LINKS_PER_TASK = 1_000_000
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files after each step, since the steps materialize their output."""
    previous = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous)


def collapse_duplicates(df: DataFrame, *payload: str) -> DataFrame:
    """Materialize one ``node`` per ``key``, with its ``copies`` count, min ``id`` and payload."""
    nodes = df.groupBy("key").agg(
        F.min("id").alias("id"),
        count("*").alias("copies"),
        *(first(name).alias(name) for name in payload),
    )
    return materialize(nodes.withColumn("node", monotonically_increasing_id()))


def deal_into_tiles(members: DataFrame, block_load: int) -> DataFrame:
    """Replicate materialized ``(group, node, load, active)`` rows to the tiles that need them.

    Each active member is paired with every other member of its group in exactly one tile, one as
    ``left`` and the other as ``right``; pairs of passive members may be skipped. Members are
    hash-partitioned into blocks of about ``block_load``, and a tile is a pair of blocks. The first
    passive block is also the last active one, so that a small group fits in a single tile.
    """
    active = F.col("active")

    def count_blocks(condition: Column) -> Column:
        load = when(condition, least("load", lit(block_load))).otherwise(0)
        return greatest(ceil(F.sum(load) / block_load), lit(1))

    block_counts = members.groupBy("group").agg(
        count_blocks(active).alias("active_blocks"),
        count_blocks(~active).alias("passive_blocks"),
    )
    last_active = F.col("active_blocks") - 1
    node_hash = xxhash64("node")
    assigned_block = when(active, pmod(node_hash, "active_blocks")).otherwise(
        last_active + pmod(node_hash, "passive_blocks")
    )
    last_partner = last_active + when(active, F.col("passive_blocks") - 1).otherwise(0)
    block, partner = F.col("block"), F.col("partner")
    return (
        lookup_join(
            members, block_counts, "group", hot=HotKeys(members, spread_by="node")
        )
        .withColumn("block", assigned_block)
        .withColumn("partner", explode(sequence(lit(0), last_partner)))
        .select(
            "group",
            least(block, partner).alias("left_block"),
            greatest(block, partner).alias("right_block"),
            "node",
            (active & (block <= partner)).alias("left"),
            (block >= partner).alias("right"),
        )
    )


def tile_sides(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indexes of a tile's left and right members."""
    return np.flatnonzero(tile["left"].to_numpy()), np.flatnonzero(
        tile["right"].to_numpy()
    )


def find_roots(size: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Map each of ``size`` nodes to the smallest node reachable via edges ``(src[i], dst[i])``."""
    parents = np.arange(size)
    while len(src):
        np.minimum.at(parents, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        unmerged = parents[src] != parents[dst]
        src = parents[src[unmerged]]
        dst = parents[dst[unmerged]]
    return parents


def spanning_forest(nodes: np.ndarray, src: np.ndarray, dst: np.ndarray) -> pa.Table:
    """Return a forest with the same connectivity as the given edges, which index into ``nodes``."""
    roots = nodes[find_roots(len(nodes), src, dst)]
    endpoints = nodes[nodes != roots], roots[nodes != roots]
    return pa.table({"high": np.maximum(*endpoints), "low": np.minimum(*endpoints)})


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def contract_to_stars(buffer: list[pa.RecordBatch]) -> list[pa.RecordBatch]:
        endpoints = np.concatenate(
            [batch[col].to_numpy() for col in ("high", "low") for batch in buffer]
        )
        nodes, indexes = np.unique(endpoints, return_inverse=True)
        return spanning_forest(nodes, *np.split(indexes, 2)).to_batches()

    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _LINKS_PER_TASK:
            yield from contract_to_stars(buffer)
            buffer = []
    if buffer:
        yield from contract_to_stars(buffer)


def components(links: DataFrame) -> DataFrame:
    """Map each node of the materialized ``(high, low)`` edges to its component's smallest node.

    Each task first contracts a million edges at a time to star graphs, which saves most iterations.
    """
    num_partitions = max(math.ceil(links.count() / _LINKS_PER_TASK), 1)
    return connected_components(
        links.coalesce(num_partitions).mapInArrow(_contract_edges, LINKS_SCHEMA)
    )


def with_root(df: DataFrame, roots: DataFrame) -> DataFrame:
    """Add the ``root`` of each row's node, given the result of ``components``."""
    rooted = lookup_join(df, roots.toDF("node", "root"), "node", "left")
    return rooted.withColumn("root", coalesce("root", "node"))


def with_duplicate_class(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    """Add ``class_id`` (min id), ``class_size`` (row count) and ``leads`` (representative flag)."""
    rooted = materialize(with_root(nodes, roots))
    sort_key = struct(isnull("id").alias("nameless"), "id", "key")
    classes = rooted.groupBy("root").agg(
        F.min(sort_key).alias("leader"), F.sum("copies").alias("class_size")
    )
    return (
        lookup_join(rooted, classes, "root", hot=HotKeys(rooted, spread_by="node"))
        .withColumns(
            {
                "class_id": F.col("leader.id"),
                "leads": F.col("leader.key") == F.col("key"),
            }
        )
        .drop("root", "leader")
    )
