"""NumPy building blocks for the kernels.

Variable-length lists use the Arrow layout: a flat array of values, plus ``offsets`` marking the
start of each list and the end of the last one.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_MAX_DENSE_CELLS = 1 << 22


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 mixer."""
    mixed = values + GOLDEN_GAMMA
    mixed ^= mixed >> np.uint64(30)
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indexes(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that each value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``start, ..., start + length - 1``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start


def occurrence_numbers(is_start: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each element within its run."""
    positions = np.arange(len(is_start), dtype=np.uint64)
    positions -= np.maximum.accumulate(positions * is_start)
    return positions


def to_lists(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_lists(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and values of a numeric list array, treating null lists as empty."""
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return lengths_to_offsets(lengths), lists.flatten().to_numpy()


class EncodedWords(NamedTuple):
    """Dictionary-encoded words of a batch of texts: indexes into a much smaller vocabulary."""

    offsets: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array


def split_words(
    texts: pa.Array, split: Callable = pc.utf8_split_whitespace
) -> EncodedWords:
    # Arrow reads one character past trailing whitespace and doesn't split there if it is invalid
    # UTF-8. Pad the array so the last text is followed by a valid character, not arbitrary memory.
    padded = pa.concat_arrays([texts, pa.array(["."], texts.type)])
    word_lists = split(padded).slice(0, len(texts))
    flat = word_lists.flatten()
    is_word = pc.binary_length(flat).to_numpy() > 0
    offsets = lengths_to_offsets(is_word)[
        lengths_to_offsets(word_lists.value_lengths().to_numpy())
    ]
    encoded = flat.dictionary_encode()
    return EncodedWords(
        offsets, encoded.indices.to_numpy()[is_word], encoded.dictionary
    )


def intersection_sizes(
    set_ids: np.ndarray, elements: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the intersection size of each ``left`` set with every other set in ``right``.

    Set ``set_ids[i]`` contains ``elements[i]``. Only elements that occur more than once enter the
    matrix product, which is computed in chunks of bounded size.
    """
    order = np.argsort(elements)
    is_first = run_starts(elements[order])
    is_shared = ~(is_first & np.roll(is_first, -1))
    rows = set_ids[order[is_shared]]
    columns = np.cumsum(is_first[is_shared]) - 1
    sizes = np.zeros((len(left), len(right)))
    if not (len(rows) and sizes.size):
        return sizes
    num_rows = max(rows.max(), left.max(), right.max()) + 1
    num_columns = columns[-1] + 1
    chunk_size = max(_MAX_DENSE_CELLS // num_rows, 1)
    for start in range(0, num_columns, chunk_size):
        chunk = slice(*np.searchsorted(columns, [start, start + chunk_size]))
        membership = np.zeros(
            (num_rows, min(chunk_size, num_columns - start)), np.float32
        )
        membership[rows[chunk], columns[chunk] - start] = 1
        sizes += membership[left] @ membership[right].T
    return sizes
