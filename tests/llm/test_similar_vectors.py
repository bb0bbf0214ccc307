import math

import numpy as np

from tests.llm.brute_force import min_id_per_component
from tests.support import create_df, collect_sorted_rows
from tillwatch.llm import similar_vectors
from tillwatch.llm.linking import deal_into_tiles
from tillwatch.llm.similar_vectors import RandomProjectionForest, link_vectors

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>"


def normalize_rows(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def make_vectors_at_cosine(vectors, cosine, rng):
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize_rows(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def collect_vector_links(spark, vectors, forest):
    return collect_sorted_rows(
        link_vectors(
            create_df(spark, EMBEDDINGS_SCHEMA, enumerate(vectors.tolist())), forest
        )
    )


def test_links_and_components_match_brute_force(spark, monkeypatch):
    rng = np.random.default_rng(0)
    base_vectors = normalize_rows(rng.normal(size=(600, 32)))
    dense_cluster = make_vectors_at_cosine(
        np.repeat(base_vectors[:1], 400, axis=0), 0.995, rng
    )
    chain = [base_vectors[1:2]]
    for _ in range(20):
        chain.append(make_vectors_at_cosine(chain[-1], 0.97, rng))
    vectors = np.vstack(
        [
            base_vectors,
            dense_cluster,
            *chain,
            dense_cluster[:30],
            make_vectors_at_cosine(base_vectors[:50], 0.9499, rng),
        ]
    )

    adjacency = normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.95
    component_ids = min_id_per_component(
        range(len(vectors)), zip(*np.nonzero(adjacency))
    )
    expected = [
        (n, adjacency[n].sum() - 1, root, n == root)
        for n, root in component_ids.items()
    ]
    monkeypatch.setattr(similar_vectors, "_BLOCK_VECTORS", 150)
    assert (
        collect_vector_links(spark, vectors, RandomProjectionForest(leaf_size=50))
        == expected
    )


def test_finds_pairs_just_above_similarity_threshold(spark):
    rng = np.random.default_rng(1)
    base_vectors = normalize_rows(rng.normal(size=(3000, 64)))
    rows = collect_vector_links(
        spark,
        np.vstack([base_vectors, make_vectors_at_cosine(base_vectors, 0.950001, rng)]),
        RandomProjectionForest(),
    )
    assert np.mean([n_links == 1 for _, n_links, _, _ in rows]) >= 0.999


def test_prunes_vectors_without_neighbors_before_tiling(spark, monkeypatch):
    member_counts = []

    def spy_deal_into_tiles(members, block_load):
        member_counts.append(members.count())
        return deal_into_tiles(members, block_load)

    monkeypatch.setattr(similar_vectors, "deal_into_tiles", spy_deal_into_tiles)
    rng = np.random.default_rng(2)
    base_vectors = normalize_rows(rng.normal(size=(3000, 64)))
    rows = collect_vector_links(
        spark,
        np.vstack([base_vectors, make_vectors_at_cosine(base_vectors[:10], 0.96, rng)]),
        RandomProjectionForest(),
    )
    assert [n for n, n_links, _, _ in rows if n_links] == [
        *range(10),
        *range(3000, 3010),
    ]
    assert member_counts[0] < len(rows)


def test_links_duplicate_vectors_but_not_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2
    valid_rows = [
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (21, [1e300, 1e298]),
        (None, [1e-320, 0.0]),
    ]
    rows = [
        *enumerate(invalid_vectors),
        *valid_rows,
        (22, [1.0, 0.0, 0.0]),
        (None, None),
    ]
    embeddings = create_df(spark, EMBEDDINGS_SCHEMA, rows).selectExpr(
        "*", "1 AS key", "1 AS id", "1 AS kept"
    )
    assert collect_sorted_rows(link_vectors(embeddings)) == [
        *[(None, 0, None, True), (None, 3, 20, False)],
        *[(n, 0, n, True) for n in range(12)],
        *[(20, 3, 20, True), (20, 3, 20, True), (21, 3, 20, False), (22, 0, 22, True)],
    ]


def test_empty_input_returns_no_rows(spark):
    assert link_vectors(create_df(spark, EMBEDDINGS_SCHEMA, [])).collect() == []
