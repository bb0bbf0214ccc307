"""Near-duplicate embedding detection using a forest of random-projection trees.

Each tree recursively splits the vectors with random hyperplanes. A vector close to a plane spills
to both sides, so near neighbours are rarely separated. A branch's plane is derived from its id, so
trees are never stored and each vector traverses them independently. Oversized leaves are split
further, and vectors that no plane separates are compared in tiles.

A vector belongs to many leaves and has no match in most of them. Leaves therefore compare 16-byte
sketches first, and a full vector is shuffled only to leaves that contain another similar sketch.

A pair that shares several leaves is counted only in the first, so link counts can be summed
without materializing the pairs.
"""

import math
from dataclasses import dataclass
from itertools import accumulate
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    exists,
    explode_outer,
    forall,
    greatest,
    isnotnull,
    least,
    lit,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tillwatch.llm.arrays import (
    from_lists,
    mix64,
    lengths_to_offsets,
    intersection_sizes,
    parent_indexes,
    to_lists,
)
from tillwatch.llm.batches import map_batches
from tillwatch.llm.linking import (
    TILE_KEY,
    collapse_duplicates,
    components,
    deal_into_tiles,
    find_roots,
    short_lived_shuffles,
    tile_sides,
    with_duplicate_class,
)
from tillwatch.llm.tables import content_hash, read_table
from tillwatch.operators.joins import HotKeys, lookup_join
from tillwatch.scratch import materialize

_NUM_DIRECTIONS = 2048
_EXTRA_LEVELS = (3, 3)
_BLOCK_VECTORS = 1024
_CELLS_PER_BATCH = 1 << 20
_SCREENING_TOLERANCE = 1e-3
_SKETCH_BITS = 128
# Fraction of the false-negative budget (1 - recall) allocated to the sketch filter.
_SKETCH_FRACTION = 0.001


def _to_scaled_matrix(vectors: pa.Array) -> np.ndarray:
    """Stack equal-length vectors as rows, scaled by powers of two so squaring cannot overflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return (matrix / np.linalg.norm(matrix, axis=1, keepdims=True)).astype(np.float32)


@dataclass(frozen=True)
class RandomProjectionForest:
    """Parameters and comparison steps for approximate cosine similarity search."""

    threshold: float = 0.95
    """Minimum cosine similarity for two vectors to be linked."""
    recall: float = 0.999
    """Probability of finding a pair exactly at the threshold; determines the number of trees."""
    leaf_size: int = 256
    spill: float = 0.1
    """Margin in which a vector takes both branches, in standard deviations of the projection."""
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.threshold < 1 and 0 < self.recall < 1):
            raise ValueError("threshold and recall must lie between 0 and 1")
        if self.leaf_size < 1 or not 0 <= self.spill <= 0.5:
            raise ValueError("leaf_size must be positive, and spill between 0 and 0.5")

    def levels_for(self, num_vectors: int) -> int:
        """Return the tree depth needed to reach ``leaf_size``, assuming even splits with spill."""
        split_ratio = NormalDist().cdf(self.spill)
        return math.ceil(
            math.log(self.leaf_size / max(num_vectors, self.leaf_size), split_ratio)
        )

    def trees_for(self, levels: int) -> int:
        """Return the number of trees needed to reach the target recall.

        A plane separates a pair only if their projections span its whole spill zone.
        """
        normal = NormalDist()
        distance = math.sqrt(2 - 2 * self.threshold)
        spill_width = 2 * self.spill / distance
        excess = distance * (
            normal.pdf(spill_width) - spill_width * normal.cdf(-spill_width)
        )
        p_split = 2 * excess * NormalDist(0, math.sqrt((1 + self.threshold) / 2)).pdf(0)
        max_miss_rate = (1 - self.recall) * (1 - _SKETCH_FRACTION)
        return math.ceil(
            math.log(max_miss_rate, max(1 - (1 - p_split) ** levels, max_miss_rate))
        )

    def sketch_reach(self) -> int:
        """Return the maximum Hamming distance between the sketches of a candidate pair.

        Each bit differs with probability equal to the angle between the vectors divided by pi.
        """
        p = math.acos(self.threshold) / math.pi
        bits = _SKETCH_BITS
        pmf = (math.comb(bits, n) * p**n * (1 - p) ** (bits - n) for n in range(bits))
        max_miss_rate = (1 - self.recall) * _SKETCH_FRACTION
        return sum(1 - cdf > max_miss_rate for cdf in accumulate(pmf))

    def shortlist(self, leaf: pa.Table, max_distance: int) -> pa.Table:
        """Return the leaf members whose sketch is within ``max_distance`` bits of another's."""
        size = len(leaf)
        words = np.frombuffer(b"".join(leaf["sketch"].to_pylist()), np.uint64).reshape(
            size, -1
        )
        step = max(_CELLS_PER_BATCH // size, 1)
        neighbour_counts = []
        for start in range(0, size, step):
            dists = sum(
                np.bitwise_count(w[start : start + step, None] ^ w)
                for w in words.T.copy()
            )
            neighbour_counts.append(np.count_nonzero(dists <= max_distance, axis=1) - 1)
        return leaf.select(["node", "group"]).filter(
            np.concatenate(neighbour_counts) > 0
        )

    def compare(self, tile: pa.Table) -> pa.Table:
        """Return the link count and component root (``hub``) of each tile vector with new links."""
        left, right = tile_sides(tile)
        rows = _to_scaled_matrix(tile["vector"].combine_chunks())
        normalized = _l2_normalize(rows)
        similar = (
            normalized[left] @ normalized[right].T
            >= self.threshold - _SCREENING_TOLERANCE
        )
        if tile["left_block"][0] == tile["right_block"][0]:
            similar &= left[:, None] < right
        left_mask = similar.any(axis=1)
        right_mask = similar.any(axis=0)
        left, right, similar = (
            left[left_mask],
            right[right_mask],
            similar[left_mask][:, right_mask],
        )

        norms = np.linalg.norm(rows, axis=1)
        similar &= (
            rows[left] @ rows[right].T / np.outer(norms[left], norms[right])
            >= self.threshold
        )
        offsets, leaves = from_lists(tile["leaves"].combine_chunks())
        is_earlier = leaves < tile["group"][0].as_py()
        similar &= (
            intersection_sizes(
                parent_indexes(offsets)[is_earlier], leaves[is_earlier], left, right
            )
            == 0
        )

        src, dst = (
            side[index] for side, index in zip((left, right), np.nonzero(similar))
        )
        nodes = tile["node"].to_numpy()
        copies = tile["copies"].to_numpy()
        link_counts = np.bincount(np.r_[src, dst], copies[np.r_[dst, src]], len(nodes))
        roots = nodes[find_roots(len(nodes), src, dst)]
        result = pa.table(
            {"node": nodes, "hub": roots, "links": link_counts.astype(np.int64)}
        )
        return result.filter(link_counts > 0)


class _TreeTraversal:
    """Routes each vector ``levels`` levels down from its ``branches`` and computes its sketch.

    Each sketch bit records the vector's side of a random hyperplane that no tree uses (SimHash).
    """

    def __init__(self, forest: RandomProjectionForest, levels: int):
        self._forest = forest
        self._levels = levels

    def __call__(self, batch: pa.Array) -> pa.Array:
        vectors = batch.field("vector")
        dims = vectors.value_lengths().to_numpy()
        sketches = np.empty((len(batch), _SKETCH_BITS // 8), np.uint8)
        assignments = []
        for dim in np.unique(dims):
            indexes = np.flatnonzero(dims == dim)
            offsets, branches = from_lists(batch.field("branches").take(indexes))
            normalized = _l2_normalize(_to_scaled_matrix(vectors.take(indexes)))
            shape = _NUM_DIRECTIONS + _SKETCH_BITS, dim
            normals = (
                np.random.RandomState(self._forest.seed)
                .normal(size=shape)
                .astype(np.float32)
            )
            sketches[indexes] = np.packbits(
                normalized @ normals[_NUM_DIRECTIONS:].T > 0, axis=1
            )
            owners, branches = self._descend(
                normalized,
                normals[:_NUM_DIRECTIONS],
                parent_indexes(offsets),
                branches.view(np.uint64),
            )
            assignments.append((indexes[owners], branches.view(np.int64)))
        owners, branches = map(np.concatenate, zip(*assignments))
        leaves = to_lists(
            lengths_to_offsets(np.bincount(owners)), branches[owners.argsort()]
        )
        packed = pa.array(map(bytes, sketches), pa.binary())
        return pa.StructArray.from_arrays([packed, leaves], ["sketch", "leaves"])

    def _descend(
        self,
        normalized: np.ndarray,
        directions: np.ndarray,
        owners: np.ndarray,
        branches: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        step = max(_CELLS_PER_BATCH // normalized.shape[1], 1)
        for _ in range(self._levels):
            planes = branches % np.uint64(_NUM_DIRECTIONS)
            projections = np.empty(len(owners))
            for start in range(0, len(owners), step):
                chunk = slice(start, start + step)
                projections[chunk] = np.einsum(
                    "ij,ij->i", normalized[owners[chunk]], directions[planes[chunk]]
                )
            below = projections <= self._forest.spill
            above = projections > -self._forest.spill
            owners = np.r_[owners[below], owners[above]]
            branches = mix64(np.r_[branches[below], ~branches[above]])
        return owners, branches


def _descend(
    df: DataFrame, branches: Column, forest: RandomProjectionForest, levels: int
) -> DataFrame:
    inputs = struct("vector", branches.alias("branches"))
    outputs = map_batches(
        inputs,
        lambda: _TreeTraversal(forest, levels),
        "sketch binary, leaves array<long>",
    )
    traversed = df.select("node", outputs.alias("ends"))
    return traversed.select(
        "node", "ends.sketch", explode_outer("ends.leaves").alias("group")
    )


def _find_oversized_leaves(
    members: DataFrame, forest: RandomProjectionForest
) -> DataFrame:
    leaf_sizes = members.groupBy("group").count()
    return materialize(
        leaf_sizes.filter(col("count") > 4 * forest.leaf_size).select("group")
    )


def _assign_leaves(
    nodes: DataFrame, forest: RandomProjectionForest
) -> tuple[DataFrame, DataFrame]:
    """Return the ``node``-to-leaf (``group``) assignments and the leaves that remain oversized."""
    levels = forest.levels_for(nodes.count())
    trees = range(forest.trees_for(levels + sum(_EXTRA_LEVELS)))
    roots = array(
        *(xxhash64(lit([forest.seed, tree]), F.size("vector")) for tree in trees)
    )
    members = materialize(_descend(nodes, roots, forest, levels))
    oversized = _find_oversized_leaves(members, forest)
    for extra_levels in _EXTRA_LEVELS:
        if oversized.isEmpty():
            break
        to_split = (
            lookup_join(members, oversized, "group", "semi")
            .groupBy("node")
            .agg(collect_list("group").alias("branches"))
            .join(nodes, "node")
        )
        reassigned = _descend(to_split, col("branches"), forest, extra_levels)
        members = materialize(
            lookup_join(members, oversized, "group", "anti").union(reassigned)
        )
        oversized = _find_oversized_leaves(members, forest)
    return members, oversized


def _filter_candidates(
    members: DataFrame, oversized: DataFrame, forest: RandomProjectionForest
) -> DataFrame:
    """Keep the members that may have a link in their leaf. Oversized leaves pass unfiltered."""
    max_distance = forest.sketch_reach()
    candidates = (
        lookup_join(members, oversized, "group", "anti")
        .groupBy("group")
        .applyInArrow(
            lambda leaf: forest.shortlist(leaf, max_distance), "node long, group long"
        )
    )
    return materialize(
        candidates.union(
            lookup_join(members, oversized, "group", "semi").drop("sketch")
        )
    )


def _compare_leaves(nodes: DataFrame, forest: RandomProjectionForest) -> DataFrame:
    members = _filter_candidates(*_assign_leaves(nodes, forest), forest)
    leaves = members.groupBy("node").agg(collect_list("group").alias("leaves"))
    active_members = members.withColumns({"load": lit(1), "active": lit(True)})
    payloads = nodes.select("node", "copies", "vector").join(leaves, "node")
    return materialize(
        lookup_join(deal_into_tiles(active_members, _BLOCK_VECTORS), payloads, "node")
        .groupBy(*TILE_KEY)
        .applyInArrow(
            lambda tile: forest.compare(tile), "node long, hub long, links long"
        )
    )


def _valid_vector_or_null(vector: Column) -> Column:
    is_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    return when(is_finite & exists(vector, lambda value: value != 0), vector)


def link_vectors(
    embeddings: DataFrame,
    forest: RandomProjectionForest = RandomProjectionForest(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return one row per vector with its id, ``n_links``, ``component_id`` and ``kept``.

    Two vectors are linked if their double-precision cosine similarity meets the threshold. Each
    connected component is identified by its minimum id, and the vector with that id is kept.

    Vectors that are null, empty or zero, or that contain a null or non-finite value, are never
    linked, nor are vectors of different dimensions. Duplicate rows count as separate vectors linked
    to each other. A component id is null only if all member ids are null. Other columns are
    ignored, and empty input produces empty output.
    """
    valid_vector = _valid_vector_or_null(col(vector_column)).alias("vector")
    df = embeddings.select(col(id_column).alias("id"), valid_vector)
    with short_lived_shuffles(embeddings.sparkSession):
        df = materialize(df.withColumn("key", content_hash("vector")))
        nodes = collapse_duplicates(df.filter(isnotnull("vector")), "vector")
        matches = _compare_leaves(nodes, forest)
        edges = matches.filter(col("node") != col("hub")).select(
            greatest("node", "hub").alias("high"), least("node", "hub").alias("low")
        )
        link_counts = matches.groupBy("node").agg(F.sum("links").alias("links"))
        n_links = zeroifnull("links") + col("copies") - 1
        labels = materialize(
            with_duplicate_class(nodes.drop("vector"), components(edges))
            .join(link_counts, "node", "left")
            .select("key", "class_id", n_links.alias("n_links"))
        )
    component_id = coalesce("class_id", "id")
    return lookup_join(
        df, labels, "key", "left", hot=HotKeys(df, spread_by="id")
    ).select(
        col("id").alias(id_column),
        zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("id")).alias("kept"),
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link embeddings with cosine similarity of at least 0.95 and keep one per component."""
    return link_vectors(read_table(spark, data_dir, "embeddings"))
