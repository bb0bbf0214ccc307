"""Detect near-duplicate documents by the weighted Jaccard similarity of their word shingles.

1. Identical texts collapse to one node, whose BagMinHash signature is split into LSH bands. Nodes
   that match on a band share a bucket.
2. Every bucket member is verified against the bucket's pivots: its first node and, in a large
   bucket, also its shortest. This links most of a group of near duplicates with linear work.
3. If a bucket still spans several duplicate classes, the members outside its largest class are
   verified against all the others, in tiles. Oversized buckets are first pruned of members whose
   class shares too few shingles with other classes to reach the threshold (e.g. only boilerplate).

The resulting classes are exactly those that all-pairs verification of every bucket would produce.
Bucket sizes are not capped, and verification uses the exact multiset overlap of the full texts.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bit_xor,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    struct,
    to_json,
    when,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from tillwatch.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    occurrence_numbers,
    lengths_to_offsets,
    intersection_sizes,
    parent_indexes,
    concat_ranges,
    run_starts,
    split_words,
    to_lists,
)
from tillwatch.llm.bag_minhash import bag_signatures
from tillwatch.llm.batches import map_batches
from tillwatch.llm.linking import (
    LINKS_SCHEMA,
    TILE_KEY,
    collapse_duplicates,
    components,
    deal_into_tiles,
    short_lived_shuffles,
    spanning_forest,
    tile_sides,
    with_duplicate_class,
    with_root,
)
from tillwatch.llm.tables import content_hash, read_table, whole_text
from tillwatch.operators.joins import HotKeys, lookup_join
from tillwatch.operators.ranking import top_n_per_group
from tillwatch.scratch import materialize

_SHINGLES_PER_BLOCK = 320_000
_BLOCK_TEXTS = 512
_LARGE_BUCKET_THRESHOLD = 64
_SIGNATURE_BATCH_SIZE = 128


@dataclass(frozen=True)
class Similarity:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A pair with similarity ``s`` shares no bucket with probability
    ``(1 - s ** band_size) ** bands``. With the defaults, this false negative rate is 6 in 100,000
    at the threshold and under 1 in a million at 0.85 or above.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_size: int = 6

    def __post_init__(self):
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.band_size) < 1
        ):
            raise ValueError("the threshold must be in (0, 1] and all counts positive")

    def shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each shingle's text index, hash and first-occurrence flag, sorted per text."""
        words = split_words(pc.utf8_lower(texts))
        vocabulary = words.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        lengths = np.diff(words.offsets)
        padded_offsets = lengths_to_offsets(np.maximum(lengths, self.shingle_words))
        sequence = np.zeros(padded_offsets[-1], np.uint64)
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )
        sequence[concat_ranges(padded_offsets[:-1], lengths)] = word_hashes[words.codes]

        windows = np.zeros(len(sequence) - self.shingle_words + 1, np.uint64)
        for shift in range(self.shingle_words):
            windows *= GOLDEN_GAMMA
            windows += sequence[shift : shift + len(windows)]
        counts = np.diff(padded_offsets) - self.shingle_words + 1
        hashes = windows[concat_ranges(padded_offsets[:-1], counts)]
        offsets = lengths_to_offsets(counts)
        for start, end in pairwise(offsets):
            hashes[start:end].sort()
        is_first = run_starts(hashes)
        is_first[offsets[:-1]] = True
        return parent_indexes(offsets), hashes, is_first

    def numbered_shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tag shingles by occurrence number, turning multisets into sets with the same overlaps."""
        text_indexes, hashes, is_first = self.shingles(texts)
        return text_indexes, (hashes ^ mix64(occurrence_numbers(is_first))).view(
            np.int64
        )

    def signatures(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's shingle count and BagMinHash signature."""
        text_indexes, hashes, is_first = self.shingles(texts)
        weights = np.diff(np.flatnonzero(is_first), append=len(is_first))
        bags = text_indexes[is_first], hashes[is_first], weights
        return np.bincount(text_indexes), bag_signatures(
            len(texts), *bags, self.bands * self.band_size
        )

    def sign(self, texts: pa.Array) -> pa.Array:
        """Return each text's ``size`` (shingle count) and ``buckets`` (one hash per LSH band)."""
        starts = range(0, len(texts), _SIGNATURE_BATCH_SIZE)
        batches = (
            self.signatures(texts.slice(start, _SIGNATURE_BATCH_SIZE))
            for start in starts
        )
        sizes, signatures = map(np.concatenate, zip(*batches))
        band_hashes = mix64(np.arange(self.bands, dtype=np.uint64))
        for band_values in np.split(signatures, self.band_size, axis=1):
            band_hashes = mix64(band_hashes ^ band_values)
        buckets = to_lists(
            np.arange(len(texts) + 1) * self.bands, band_hashes.view(np.int64).ravel()
        )
        return pa.StructArray.from_arrays([sizes, buckets], ["size", "buckets"])

    def verify(self, tile: pa.Table) -> pa.Table:
        """Return a spanning forest of the tile's pairs whose similarity meets the threshold."""
        text_indexes, shingles = self.numbered_shingles(tile["text"].combine_chunks())
        left, right = tile_sides(tile)
        overlap = intersection_sizes(text_indexes, shingles, left, right)
        sizes = np.bincount(text_indexes)
        is_match = (
            overlap / (sizes[left, None] + sizes[right] - overlap) >= self.threshold
        )
        left_matches, right_matches = np.nonzero(is_match)
        return spanning_forest(
            tile["node"].to_numpy(), left[left_matches], right[right_matches]
        )


def _bucket_members(nodes: DataFrame) -> DataFrame:
    """Return the members of all non-singleton buckets, each with its bucket's ``pivots``."""
    members = nodes.select(explode("buckets").alias("bucket"), "node", "size")
    shortest_node = when(count("*") > _LARGE_BUCKET_THRESHOLD, min_by("node", "size"))
    pivots = array_compact(array(F.min("node"), shortest_node))
    buckets = materialize(
        members.groupBy("bucket")
        .agg(pivots.alias("pivots"), count("*").alias("members"))
        .filter(col("members") > 1)
    )
    return materialize(
        lookup_join(members, buckets, "bucket", hot=HotKeys(members, spread_by="node"))
    )


def _group_by_pivot(members: DataFrame) -> DataFrame:
    """Build one group per pivot, containing every node that shares a bucket with it."""
    groups = members.select(explode("pivots").alias("group"), "node", "size").distinct()
    return groups.withColumn("active", col("node") == col("group"))


def _count_shared_shingles(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """For each class (``root``), count its shingles that also occur in another class."""

    def explode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text_indexes, hashes = similarity.numbered_shingles(batch["text"])
            yield pa.record_batch(
                {"shingle": hashes, "root": batch["root"].take(text_indexes)}
            )

    shingles = (
        texts.select("root", "text")
        .mapInArrow(explode_shingles, "shingle long, root long")
        .distinct()
    )
    unshared = (
        shingles.groupBy("shingle")
        .agg(F.min("root").alias("root"), count("*").alias("holders"))
        .filter(col("holders") == 1)
    )
    deltas = shingles.select("root", lit(1).alias("shared")).union(
        unshared.select("root", lit(-1))
    )
    return deltas.groupBy("root").agg(F.sum("shared").alias("shared"))


def _prune_large_buckets(
    members: DataFrame, roots: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Drop members of oversized buckets that provably cannot match another class in the bucket.

    A text's overlap with a text from another class is at most the number of shingles its class
    shares with all other classes. The other text is at least as long as both that overlap and the
    bucket's shortest text. Together, these give an upper bound on their similarity.
    """
    is_oversized = col("members") > 2 * _BLOCK_TEXTS
    oversized = members.filter(is_oversized)
    if oversized.isEmpty():
        return members
    nodes = materialize(with_root(oversized.select("node").distinct(), roots))
    shared_counts = materialize(
        _count_shared_shingles(texts.join(nodes, "node"), similarity)
    )
    bounds = lookup_join(
        nodes, shared_counts, "root", hot=HotKeys(nodes, spread_by="node")
    )
    min_sizes = oversized.groupBy("bucket").agg(F.min("size").alias("shortest"))
    max_overlap = least("size", "shared")
    max_similarity = max_overlap / (
        col("size") + greatest("shortest", max_overlap) - max_overlap
    )
    candidates = lookup_join(
        oversized.join(bounds, "node"),
        min_sizes,
        "bucket",
        where=max_similarity >= similarity.threshold,
        hot=HotKeys(oversized, spread_by="node"),
    )
    return members.filter(~is_oversized).union(candidates.select(members.columns))


def _find_unresolved_buckets(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Find buckets that may contain more matches. Members outside the largest class are active."""
    rooted = materialize(with_root(members.filter(col("members") > 2), roots))
    largest_class = max_by("root", struct("nodes", "root")).alias("main_class")
    buckets = (
        rooted.groupBy("bucket", "root")
        .agg(count("*").alias("nodes"), bit_xor(xxhash64("node")).alias("roster"))
        .groupBy("bucket")
        .agg(
            largest_class,
            count("*").alias("classes"),
            bit_xor("roster").alias("roster"),
        )
        .filter(col("classes") > 1)
        # The same nodes often collide in many bands, so deduplicate buckets by membership hash.
        .groupBy("roster", "main_class")
        .agg(F.min("bucket").alias("bucket"))
    )
    is_minority_class = col("root") != col("main_class")
    return lookup_join(
        rooted, buckets, "bucket", hot=HotKeys(rooted, spread_by="node")
    ).select(
        col("bucket").alias("group"), "node", "size", is_minority_class.alias("active")
    )


def _verify_candidates(
    groups: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    load = greatest("size", lit(_SHINGLES_PER_BLOCK // _BLOCK_TEXTS))
    tiles = deal_into_tiles(
        materialize(groups.withColumn("load", load)), _SHINGLES_PER_BLOCK
    )
    return materialize(
        lookup_join(tiles, texts, "node")
        .groupBy(*TILE_KEY)
        .applyInArrow(lambda tile: similarity.verify(tile), LINKS_SCHEMA)
    )


def _assign_duplicate_classes(
    df: DataFrame, similarity: Similarity
) -> tuple[DataFrame, DataFrame]:
    """Given ``(id, text)`` rows, return their materialized ``(id, key)`` and each key's class."""
    df = df.withColumn("key", content_hash("text"))
    signature = map_batches(
        "text", lambda: similarity.sign, "size long, buckets array<long>"
    )
    with short_lived_shuffles(df.sparkSession):
        signatures = materialize(
            df.withColumn("signed", signature).select("id", "key", "signed.*")
        )
        nodes = collapse_duplicates(signatures, "size", "buckets")
        members = _bucket_members(nodes)

        candidates = nodes.join(members.select("node").distinct(), "node", "semi")
        join_key = struct("id", "key").alias("row")
        texts = materialize(
            lookup_join(
                df.select(join_key, "text"), candidates.select(join_key, "node"), "row"
            )
            .select("node", "text")
            .dropDuplicates(["node"])
        )
        roots = components(
            _verify_candidates(_group_by_pivot(members), texts, similarity)
        )
        unresolved = _find_unresolved_buckets(
            _prune_large_buckets(members, roots, texts, similarity), roots
        )
        roots = components(
            roots.union(_verify_candidates(unresolved, texts, similarity))
        )
        return signatures, materialize(
            with_duplicate_class(nodes.select("node", "id", "key", "copies"), roots)
        )


def near_duplicate_classes(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return each document's id, ``class_id`` (the minimum id in its class) and ``class_size``.

    Texts are lowercased and split on whitespace, and never truncated. A text shorter than a shingle
    counts as one shingle, so null, empty and blank texts form one class. Duplicate rows each get an
    output row. Rows with null ids are included, and ``class_id`` is null only if every id in the
    class is null. Other columns are ignored, and empty input produces empty output.
    """
    texts = docs.select(col(id_column).alias("id"), whole_text(text).alias("text"))
    signatures, classes = _assign_duplicate_classes(texts, similarity)
    labels = classes.select("key", "class_id", "class_size")
    labelled = lookup_join(
        signatures, labels, "key", hot=HotKeys(signatures, spread_by="id")
    )
    return labelled.select(col("id").alias(id_column), "class_id", "class_size")


def _row_key(doc_id: Column, key: Column) -> list[Column]:
    """Hash an id and a content key into two non-null join key columns.

    A window and a join on these columns share one shuffle, unlike on a struct or a nullable id.
    """
    return [xxhash64(key[field], doc_id).alias(field) for field in ("high", "low")]


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    id_column: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep exactly one row per duplicate class, the one with the minimum id, with all its columns.

    Classes are the same as in ``near_duplicate_classes``. If rows tie on the id, or all ids are
    null, a hash of their content breaks the tie.
    """
    doc_id = col(id_column).alias("id")
    _, classes = _assign_duplicate_classes(
        docs.select(doc_id, whole_text(text).alias("text")), similarity
    )
    representatives = classes.filter("leads").select(*_row_key(col("id"), col("key")))
    join_keys = _row_key(col(id_column), content_hash(whole_text(text)))
    tiebreaker = xxhash64(to_json(struct(docs.drop(text)["*"]))).alias("tie")
    keyed_docs = docs.select(struct("*").alias("row"), *join_keys, tiebreaker)
    deduplicated = top_n_per_group(keyed_docs, representatives.columns, ["tie"], 1)
    # A semi join would be pushed down below the window and shuffle the texts twice.
    return deduplicated.join(representatives, representatives.columns).select("row.*")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents, marking each class's minimum id as ``kept``."""
    classes = near_duplicate_classes(read_table(spark, data_dir, "documents"))
    return classes.withColumn("kept", col("doc_id").eqNullSafe(col("class_id")))
