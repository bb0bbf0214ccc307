"""BPE encoding by tree concatenation, and decoding.

A long text is split recursively at its midpoint, even inside a word or a special token. The leaves
are encoded independently, across multiple tasks for the longest texts, and then merged bottom-up.
A window around each boundary is re-encoded and doubled until its tokens match the existing tokens
on both sides. The result is identical to tokenizing the whole text at once.
"""

import os
import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from hashlib import sha256
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    flatten,
    lit,
    log2,
    octet_length,
    posexplode,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    substr,
    transform,
)
from tokenizers import Tokenizer

from tillwatch.llm.arrays import from_lists, lengths_to_offsets, split_words, to_lists
from tillwatch.llm.batches import map_batches
from tillwatch.llm.tables import content_hash, read_table, whole_text

DEFAULT_VOCABULARY = "word_bpe_49k.json"

_INITIAL_WINDOW_SIZE = 48
_MIN_MATCHING_TOKENS = 6
_CACHE_BYTES = 24 << 20
_WORDS_PER_CALL = 256
_TOKEN_IDS_TYPE = pa.list_(pa.int32())


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition in the JSON format of the ``tokenizers`` library."""

    definition: str

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Load a tokenizer file, by default from ``$TOKENIZER_DIR``. Only the driver reads it."""
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        return cls(file.read_text(encoding="utf-8"))

    def tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


class _Span(NamedTuple):
    text: str
    ids: np.ndarray


def _common_prefix_length(first: np.ndarray, second: np.ndarray) -> int:
    length = min(len(first), len(second))
    mismatches = np.flatnonzero(first[:length] != second[:length])
    return int(mismatches[0]) if len(mismatches) else length


def _common_suffix_length(first: np.ndarray, second: np.ndarray) -> int:
    return _common_prefix_length(first[::-1], second[::-1])


def _is_boundary_stable(span: _Span, window: str, num_matching: int) -> bool:
    """Return whether the tokens of ``span`` outside the window are unaffected by the merge."""
    # Unicode normalization can move an accent across any number of other combining marks.
    has_base = any(not unicodedata.category(char).startswith("M") for char in window)
    return len(window) == len(span.text) or (
        num_matching >= _MIN_MATCHING_TOKENS and has_base
    )


class TreeEncoder:
    """Encodes and merges the subtrees assigned to one task."""

    def __init__(self, vocabulary: Vocabulary, leaf_chars: int):
        self._tokenizer = vocabulary.tokenizer()
        self._leaf_chars = leaf_chars
        special_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._first_window = max(
            [_INITIAL_WINDOW_SIZE, *(2 * len(token) for token in special_tokens)]
        )
        # A tokenizer that drops whitespace encodes each word independently.
        self._words_are_independent = (
            np.array_equal(self._ids(" a \t\n\v\f\ra "), np.tile(self._ids("a"), 2))
            and not len(self._ids(" \t\n\v\f\r"))
            and all(token.split() == [token] for token in special_tokens)
        )
        self._forget_words()

    def encode(self, texts: pa.Array) -> pa.Array:
        """Split each text into leaves, encode all leaves in one batch, and merge the results."""
        leaves = pa.array(
            [self._halve(text) for text in texts.to_pylist()], pa.list_(pa.string())
        )
        flat = leaves.flatten()
        return self._join_each(leaves, flat, *self._encode_leaves(flat))

    def join(self, subtrees: pa.Array) -> pa.Array:
        """Merge each list of consecutive ``(text, ids)`` spans encoded by other tasks."""
        flat = subtrees.flatten()
        return self._join_each(
            subtrees, flat.field("text"), *from_lists(flat.field("ids"))
        )

    def _halve(self, text: str) -> list[str]:
        if len(text) <= self._leaf_chars:
            return [text]
        return self._halve(text[: len(text) // 2]) + self._halve(text[len(text) // 2 :])

    def _join_each(
        self, lists: pa.Array, texts: pa.Array, offsets: np.ndarray, ids: np.ndarray
    ) -> pa.Array:
        spans = [
            _Span(text, ids[start:end])
            for text, (start, end) in zip(texts.to_pylist(), pairwise(offsets))
        ]
        bounds = pairwise(lengths_to_offsets(lists.value_lengths().to_numpy()))
        merged_ids = [self._join_all(spans[start:end]).ids for start, end in bounds]
        return pa.array(merged_ids, _TOKEN_IDS_TYPE)

    def _join_all(self, spans: Sequence[_Span]) -> _Span:
        if len(spans) == 1:
            return spans[0]
        middle = len(spans) // 2
        return self._join_halves(
            self._join_all(spans[:middle]), self._join_all(spans[middle:])
        )

    def _join_halves(self, left: _Span, right: _Span) -> _Span:
        window_size = self._first_window
        while True:
            tail = left.text[-window_size:]
            head = right.text[:window_size]
            tail_ids = self._ids(tail)
            head_ids = self._ids(head)
            window_ids = self._ids(tail + head)
            prefix_len = _common_prefix_length(tail_ids, window_ids)
            suffix_len = _common_suffix_length(head_ids, window_ids[prefix_len:])
            # Number of tokens on each side of the boundary to replace with re-encoded tokens.
            stale_left = len(tail_ids) - prefix_len
            stale_right = len(head_ids) - suffix_len
            matching_left = _common_suffix_length(left.ids, tail_ids) - stale_left
            matching_right = _common_prefix_length(right.ids, head_ids) - stale_right
            if _is_boundary_stable(left, tail, matching_left) and _is_boundary_stable(
                right, head, matching_right
            ):
                parts = (
                    left.ids[: len(left.ids) - stale_left],
                    window_ids[prefix_len : len(window_ids) - suffix_len],
                    right.ids[stale_right:],
                )
                return _Span(left.text + right.text, np.concatenate(parts))
            window_size *= 2

    def _ids(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode(text, add_special_tokens=False).ids, np.int32
        )

    def _encode_leaves(self, leaves: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if not self._words_are_independent:
            encoded = [self._ids(leaf) for leaf in leaves.to_pylist()]
            return from_lists(pa.array(encoded, _TOKEN_IDS_TYPE))
        words = split_words(leaves, pc.ascii_split_whitespace)
        cache_indexes = self._learn_words(words.vocabulary)
        offsets, ids = from_lists(self._word_ids.take(cache_indexes[words.codes]))
        return offsets[words.offsets], ids

    def _forget_words(self) -> None:
        self._words, self._word_ids = pa.array([], pa.string()), pa.array(
            [], _TOKEN_IDS_TYPE
        )

    def _learn_words(self, words: pa.Array) -> np.ndarray:
        """Encode and cache the distinct words not yet cached; return each word's cache index."""
        if self._words.nbytes + self._word_ids.nbytes > _CACHE_BYTES:
            self._forget_words()
        # Build the hash table from the batch's words, which are far fewer than the cached words.
        batch_indexes = pc.index_in(self._words, words)
        cache_indexes = np.full(len(words), -1, np.int32)
        cache_indexes[batch_indexes.drop_null()] = pc.indices_nonzero(
            batch_indexes.is_valid()
        )
        uncached = words.filter(cache_indexes < 0)
        cache_indexes[cache_indexes < 0] = len(self._words) + np.arange(len(uncached))
        encoded = [self._word_ids]
        for start in range(0, len(uncached), _WORDS_PER_CALL):
            chunk = uncached.slice(start, _WORDS_PER_CALL).to_pylist()
            tokens = self._tokenizer.encode(
                chunk, is_pretokenized=True, add_special_tokens=False
            )
            offsets = np.searchsorted(tokens.word_ids, range(len(chunk) + 1))
            encoded.append(to_lists(offsets, np.array(tokens.ids, np.int32)))
        self._words = pa.concat_arrays([self._words, uncached])
        self._word_ids = pa.concat_arrays(encoded)
        return cache_indexes


class _Decoder:
    def __init__(self, vocabulary: Vocabulary):
        self._tokenizer = vocabulary.tokenizer()
        ids = range(max(self._tokenizer.get_vocab().values()) + 1)
        self._tokens = pa.array(map(self._tokenizer.id_to_token, ids), pa.string())

    def __call__(self, lists: pa.Array) -> pa.Array:
        offsets, ids = from_lists(lists)
        tokens = to_lists(offsets, self._tokens.take(ids))
        if self._tokenizer.decoder is None:
            return pc.binary_join(tokens, " ")
        return pa.array(
            map(self._tokenizer.decoder.decode, tokens.to_pylist()), pa.string()
        )


def _split_in_half(pieces: Column, _level: Column) -> Column:
    def split_piece(piece: Column) -> Column:
        middle = shiftright(F.length(piece), 1)
        return array(F.left(piece, middle), substr(piece, middle + 1))

    return flatten(transform(pieces, split_piece))


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    keep: Sequence[str] = ("doc_id",),
    text_col: str = "text",
    leaf_chars: int = 8192,
    task_bytes: int = 65_536,
) -> DataFrame:
    """Tokenize each document, returning the ``keep`` columns and the token ``ids`` of its text.

    Texts larger than ``task_bytes`` are split into subtrees of about that size and shuffled across
    tasks; smaller texts are not shuffled. Neither size parameter affects the token IDs.

    Null and empty texts have no tokens. The ``keep`` columns may contain nulls or duplicates, and
    each input row produces one output row. Other columns are ignored. Empty input gives an empty
    result.
    """
    if leaf_chars < 1 or task_bytes < 1:
        raise ValueError("leaf_chars and task_bytes must be positive")

    def make_encoder() -> TreeEncoder:
        return TreeEncoder(vocabulary, leaf_chars)

    passthrough = struct(*(name for name in keep if name != "ids")).alias("kept")
    text_bytes = coalesce(octet_length(text_col), lit(0))
    sized_docs = docs.select(
        passthrough,
        whole_text(text_col).alias("text"),
        (text_bytes / task_bytes).alias("tasks"),
    )
    ids = map_batches("text", lambda: make_encoder().encode, "array<int>").alias("ids")
    encoded_small = sized_docs.filter(col("tasks") <= 1).select("kept.*", ids)

    levels = sequence(lit(1), ceil(log2("tasks")))
    pieces = posexplode(aggregate(levels, array("text"), _split_in_half)).alias(
        "place", "text"
    )
    merged_ids = map_batches(
        "subtrees", lambda: make_encoder().join, "array<int>"
    ).alias("ids")
    encoded_large = (
        sized_docs.filter(col("tasks") > 1)
        .withColumn("key", content_hash("text"))
        .select("kept", "key", pieces)
        .groupBy("kept", "key", "place", "text")
        .agg(count("*").alias("copies"))
        .select("kept", "key", "copies", struct("place", "text", ids).alias("subtree"))
        .groupBy("kept", "key", "copies")
        .agg(sort_array(collect_list("subtree")).alias("subtrees"))
        .select("kept", "copies", merged_ids)
        .withColumn("copy", explode(sequence(lit(1), "copies")))
        .select("kept.*", "ids")
    )
    return encoded_small.union(encoded_large)


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode token IDs, including special tokens. Null and empty arrays give an empty string."""
    return map_batches(ids, lambda: _Decoder(vocabulary), "string")


def _compute_digests(decoder: _Decoder, lists: pa.Array) -> pa.Array:
    """Compute SHA-256 digests of each ID list (packed as uint32) and of its decoded text."""
    offsets, ids = from_lists(lists)
    packed = ids.astype("<u4")
    id_digests = [
        sha256(packed[start:end]).hexdigest() for start, end in pairwise(offsets)
    ]
    text_digests = [sha256(text.as_buffer()).hexdigest() for text in decoder(lists)]
    return pa.StructArray.from_arrays(
        [id_digests, text_digests], ["ids_sha256", "decoded_sha256"]
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Encode and decode every document, and return digests of both results."""
    vocabulary = Vocabulary.load(tokenizer)
    digests = map_batches(
        "ids",
        lambda: partial(_compute_digests, _Decoder(vocabulary)),
        "ids_sha256 string, decoded_sha256 string",
    )
    return (
        encode(read_table(spark, data_dir, "documents"), vocabulary)
        .withColumn("digests", digests)
        .select("doc_id", size("ids").cast("long").alias("n_tokens"), "digests.*")
    )
