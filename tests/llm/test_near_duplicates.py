from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.llm.brute_force import min_id_per_component
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    document,
    replace_random_words,
    generate_text,
)
from tests.support import executed_plan, create_df, collect_sorted_rows, settings
from tillwatch.llm import near_duplicates
from tillwatch.llm.bag_minhash import bag_signatures
from tillwatch.llm.linking import deal_into_tiles
from tillwatch.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes


def weighted_jaccard(first: Counter, second: Counter) -> float:
    intersection = (first & second).total()
    return intersection / (first.total() + second.total() - intersection)


def signatures(*bags, size):
    entries = [(n, *entry) for n, bag in enumerate(bags) for entry in bag.items()]
    bag_indices, elements, weights = map(np.array, zip(*entries))
    return bag_signatures(
        len(bags), bag_indices, elements.astype(np.uint64), weights, size
    )


@pytest.mark.parametrize(
    ("first", "second"),
    [
        ({1: 1}, {1: 3}),
        ({1: 3, 2: 20}, {1: 30, 2: 7}),
        ({1: 1_000_000, 2: 5}, {1: 700_001, 3: 100_000}),
        (dict.fromkeys(range(300), 1), dict.fromkeys(range(100, 400), 2)),
        ({1: 1}, {2: 1}),
    ],
)
def test_signatures_estimate_weighted_jaccard_without_bias(first, second):
    first_signature, second_signature = signatures(first, second, size=20_000)
    expected = weighted_jaccard(Counter(first), Counter(second))
    assert (first_signature == second_signature).mean() == pytest.approx(
        expected, abs=0.012
    )


def test_signature_is_independent_of_other_bags_in_batch():
    bag = {5: 9, 6: 1}
    assert (signatures(bag, size=64)[0] == signatures({1: 1000}, bag, size=64)[1]).all()


def test_clusters_match_brute_force(spark, monkeypatch):
    base = generate_text(0, 200)
    passage = generate_text(1, 100)
    repeated_phrase = generate_text(2, 10) + " "
    chain = [generate_text(3, 150)]
    for step in range(15):
        chain.append(replace_random_words(chain[-1], step, 3))
    texts = [
        *(replace_random_words(base, n, n % 9) for n in range(180)),
        *(f"{passage} {generate_text(100 + n, 8 + n)}" for n in range(60)),
        *chain,
        # These have the same set of shingles and differ only in shingle weights.
        *(repeated_phrase * repeats for repeats in (3, 10, 11, 30)),
        base.upper(),
    ]
    words = [text.lower().split() for text in texts]
    bags = [Counter(zip(*(w[n:] for n in range(5)))) for w in words]
    ids = range(len(texts))
    edges = [
        (a, b)
        for a, b in combinations(ids, 2)
        if weighted_jaccard(bags[a], bags[b]) >= 0.8
    ]
    expected = min_id_per_component(ids, edges)
    cluster_sizes = Counter(expected.values())

    monkeypatch.setattr(near_duplicates, "_BLOCK_TEXTS", 16)
    docs = create_df(
        spark, DOCUMENTS_SCHEMA, [document(*pair) for pair in enumerate(texts)]
    )
    assert collect_sorted_rows(near_duplicate_classes(docs)) == [
        (n, c, cluster_sizes[c]) for n, c in expected.items()
    ]


@pytest.mark.parametrize("endings", [[""], ["", " again"]])
def test_skips_pairwise_comparison_for_texts_sharing_only_boilerplate(
    spark, monkeypatch, endings
):
    max_group_sizes = []

    def spy_deal_into_tiles(members, block_load):
        max_group_sizes.append(
            max(row["count"] for row in members.groupBy("group").count().collect())
        )
        return deal_into_tiles(members, block_load)

    monkeypatch.setattr(near_duplicates, "deal_into_tiles", spy_deal_into_tiles)
    monkeypatch.setattr(near_duplicates, "_BLOCK_TEXTS", 16)
    texts = [
        f"{generate_text(0, 100)} {generate_text(n, 20)}{suffix}"
        for n in range(1, 3000)
        for suffix in endings
    ]
    rows = [document(*pair) for pair in enumerate(texts)]
    clusters = near_duplicate_classes(create_df(spark, DOCUMENTS_SCHEMA, rows))
    assert clusters.filter(f"class_size != {len(endings)}").isEmpty()
    pivot_group_size, pairwise_group_size = max_group_sizes
    assert pivot_group_size > 1000 and pairwise_group_size <= 2 * 16


def test_assigns_cluster_to_every_edge_case_row(odd_docs):
    assert collect_sorted_rows(near_duplicate_classes(odd_docs)) == [
        *[(None, None, 1), (None, 1, 4), (None, 6, 4), (-(2**63), -(2**63), 1)],
        *[(1, 1, 4), (2, 1, 4), (3, 1, 4), (4, 4, 1), (5, 5, 1)],
        *[(6, 6, 4)] * 3,
        *[(7, 7, 1)] * 2,
    ]


def test_deduplication_keeps_one_unmodified_row_per_cluster(odd_docs):
    deduplicated = drop_near_duplicates(odd_docs).collect()
    assert Counter(row.doc_id for row in deduplicated) == Counter(
        [None, -(2**63), 1, 4, 5, 6, 7, 7]
    )
    assert set(deduplicated) <= set(odd_docs.collect())


def test_deduplication_shuffles_documents_once(spark, odd_docs):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = executed_plan(drop_near_duplicates(odd_docs))
    # One shuffle for the documents and one for the keys of the cluster representatives.
    assert plan.count("- Exchange ") == 2


def test_empty_input_returns_no_rows(no_docs):
    assert near_duplicate_classes(no_docs).collect() == []
