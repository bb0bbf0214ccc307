from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import lit

from tests.llm.corpora import replace_random_words, generate_text
from tests.support import create_df
from tillwatch.llm.fingerprints import (
    OrderMinHash,
    compute_fingerprints,
    fingerprint_similarity,
    with_fingerprints,
)


def compute_similarities(spark, pairs, minhash):
    texts = create_df(spark, "a string, b string", pairs).coalesce(1)
    fingerprints = compute_fingerprints("a", "b", shape=minhash)
    return [
        row[0]
        for row in texts.select(
            fingerprint_similarity(fingerprints[0], fingerprints[1])
        ).collect()
    ]


def collision_probability(left_text, right_text, k):
    """Return the fraction of occurrence-indexed k-mer pairs found in both texts in the same order."""

    def index_kmers(text):
        padded = [None] * (k - 1) + list(text) + [None] * (k - 1)
        occurrences = Counter()
        positions = {}
        for position in range(len(padded) - k + 1):
            kmer = tuple(padded[position : position + k])
            positions[kmer, occurrences[kmer]] = position
            occurrences[kmer] += 1
        return positions

    left_positions = index_kmers(left_text)
    right_positions = index_kmers(right_text)
    shared_positions = [
        right_positions[kmer] for kmer in left_positions if kmer in right_positions
    ]
    union_size = len(left_positions | right_positions)
    return sum(a < b for a, b in combinations(shared_positions, 2)) / (
        union_size * (union_size - 1) / 2
    )


def test_similarity_estimates_tuple_collision_probability(spark):
    text = generate_text(1, 60)
    other = generate_text(2, 60)
    pairs = [
        (text, text),
        (text, replace_random_words(text, 1, 2)),
        (text, replace_random_words(text, 1, 10)),
        (text, other),
        (text + other, other + text),
        ("ab" * 100, "ab" * 150),
        ("", "a"),
    ]
    expected = [collision_probability(*pair, k=8) for pair in pairs]
    assert compute_similarities(
        spark, pairs, OrderMinHash(tuples=4096)
    ) == pytest.approx(expected, abs=0.035)


def test_detects_reordered_passages_only_with_tuple_size_above_one(spark):
    passages = [generate_text(n, 200) for n in range(8)]
    pairs = [(" ".join(passages), " ".join(reversed(passages)))]
    assert compute_similarities(spark, pairs, OrderMinHash(tuple_size=1))[0] > 0.9
    assert compute_similarities(spark, pairs, OrderMinHash())[0] < 0.4


def test_long_texts_are_not_truncated(spark):
    prefix = generate_text(1, 50_000)
    pair = prefix + generate_text(2, 25_000), prefix + generate_text(3, 25_000)
    assert 0.1 < compute_similarities(spark, [pair], OrderMinHash())[0] < 0.9


def test_edge_case_fingerprints_match_only_for_equal_texts(odd_docs):
    result = with_fingerprints(odd_docs.withColumn("fingerprint", lit(0)))
    rows = result.collect()
    assert Counter(row[:-1] for row in rows) == Counter(map(tuple, odd_docs.collect()))
    pairs = {(row.text or "", bytes(row.fingerprint)) for row in rows}
    assert (
        len(pairs) == len(dict(pairs)) == len({fingerprint for _, fingerprint in pairs})
    )


def test_empty_input_returns_no_rows(no_docs):
    assert with_fingerprints(no_docs).collect() == []
