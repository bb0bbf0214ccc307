"""Order MinHash fingerprints, which are sensitive to both edits and reordered passages.

Based on Marçais et al., "Locality-sensitive hashing for the edit distance" (2019). Each k-mer of a
text is tagged with its occurrence number. For each hash function, the k-mers with the smallest
hashes are selected, sorted by their position in the text, and hashed to a single value.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    array_size,
    lit,
    octet_length,
    regexp_extract_all,
    zip_with,
)

from tillwatch.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    occurrence_numbers,
    lengths_to_offsets,
    run_starts,
    to_lists,
)
from tillwatch.llm.batches import map_batches
from tillwatch.llm.tables import whole_text

_TUPLE_BYTES = 4
_NUM_CODE_POINTS = 0x110000
_CELLS_PER_BATCH = 1 << 17
_HALF_BITS = np.uint64(32)


@dataclass(frozen=True)
class OrderMinHash:
    """Fingerprint parameters. Fingerprints are only comparable if their parameters match."""

    k: int = 8
    """Code points per k-mer."""
    tuple_size: int = 2
    """Number of k-mers selected per hash function. A value of 1 ignores their order."""
    tuples: int = 64
    seed: int = 0

    def __post_init__(self):
        if not 0 < self.tuple_size < self.k or self.tuples < 1:
            raise ValueError(
                "tuples must be positive, and tuple_size between 1 and k - 1"
            )


class _Sketcher:
    def __init__(self, shape: OrderMinHash):
        self._shape = shape
        seeds = mix64(
            mix64(np.uint64([shape.seed])) + np.arange(shape.tuples, dtype=np.uint64)
        )
        # Multiplying by an odd number permutes the 32-bit integers.
        self._permutations = (seeds.astype(np.uint32) | 1)[:, None]

    def __call__(self, text_lists: pa.Array) -> pa.Array:
        texts = text_lists.flatten().dictionary_encode()
        sketches = pa.array(
            map(self._sketch, texts.dictionary.to_pylist()), pa.binary()
        )
        return to_lists(
            lengths_to_offsets(text_lists.value_lengths().to_numpy()),
            sketches.take(texts.indices),
        )

    def _sketch(self, text: str) -> bytes:
        kmers, positions = self._numbered_kmers(text)
        selected = self._least((kmers >> _HALF_BITS).astype(np.uint32))
        in_text_order = np.take_along_axis(
            selected, positions[selected].argsort(axis=1), axis=1
        )
        tuple_hashes = np.zeros(self._shape.tuples, np.uint64)
        for kmer_hashes in kmers[in_text_order].T:
            tuple_hashes = mix64(tuple_hashes ^ kmer_hashes)
        return tuple_hashes.astype(f">u{_TUPLE_BYTES}").tobytes()

    def _kmers(self, text: str) -> np.ndarray:
        """Hash each k-mer. The text is padded at both ends, so even an empty text has k-mers."""
        padding = self._shape.k - 1
        code_points = np.full(len(text) + 2 * padding, _NUM_CODE_POINTS, np.uint64)
        code_points[padding:-padding] = np.frombuffer(text.encode("utf-32-le"), "<u4")
        kmers = np.zeros(len(text) + padding, np.uint64)
        for shift in range(self._shape.k):
            kmers += code_points[shift : shift + len(kmers)]
            kmers *= GOLDEN_GAMMA
        return kmers

    def _numbered_kmers(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and text position of each (k-mer, occurrence number) pair."""
        # Pack the position into the low 32 bits, so one sort orders by k-mer and then by position.
        kmers = self._kmers(text) >> _HALF_BITS << _HALF_BITS
        kmers |= np.arange(len(kmers), dtype=np.uint64)
        kmers.sort()
        positions = kmers.astype(np.uint32)
        kmers >>= _HALF_BITS
        kmers |= occurrence_numbers(run_starts(kmers)) << _HALF_BITS
        return mix64(kmers), positions

    def _least(self, keys: np.ndarray) -> np.ndarray:
        """Return the indexes of the ``tuple_size`` smallest keys under each permutation."""
        selected = np.empty((self._shape.tuples, self._shape.tuple_size), np.intp)
        step = max(_CELLS_PER_BATCH // len(keys), 1)
        for start in range(0, self._shape.tuples, step):
            ranks = self._permutations[start : start + step] * keys
            rows = np.arange(len(ranks))
            for slot in range(self._shape.tuple_size):
                selected[start : start + step, slot] = min_indexes = ranks.argmin(
                    axis=1
                )
                ranks[rows, min_indexes] = 0xFFFFFFFF
        return selected


def compute_fingerprints(
    *texts: Column | str, shape: OrderMinHash = OrderMinHash()
) -> Column:
    """Return an array column with the fingerprint of each full text, at four bytes per tuple.

    Null is treated as empty text. Identical texts in the same or nearby rows are sketched once.
    """
    return map_batches(
        array(*map(whole_text, texts)), lambda: _Sketcher(shape), "array<binary>"
    )


def with_fingerprints(
    docs: DataFrame, shape: OrderMinHash = OrderMinHash(), text: str = "text"
) -> DataFrame:
    """Add or replace the ``fingerprint`` column, without a shuffle.

    The fingerprint depends only on the text, which is never truncated. Null and empty texts get
    the same fingerprint. Duplicate rows and nulls in other columns are preserved, and empty input
    produces empty output.
    """
    return docs.withColumn("fingerprint", compute_fingerprints(text, shape=shape)[0])


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching tuples: 1 for identical texts, null if either is null."""
    tuple_pattern = lit(f".{{{2 * _TUPLE_BYTES}}}")
    left_tuples, right_tuples = (
        regexp_extract_all(F.hex(side), tuple_pattern, 0) for side in (left, right)
    )
    matches = array_remove(
        zip_with(left_tuples, right_tuples, lambda x, y: x == y), False
    )
    return array_size(matches) * _TUPLE_BYTES / octet_length(left)
