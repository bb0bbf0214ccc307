from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.brute_force import min_id_per_component
from tests.support import create_df
from tillwatch.llm import linking
from tillwatch.llm.linking import LINKS_SCHEMA, components, deal_into_tiles, find_roots


@given(st.lists(st.tuples(st.integers(0, 29), st.integers(0, 29)), max_size=40))
def test_find_roots_returns_min_id_per_component(edges):
    src, dst = np.array(edges, int).reshape(-1, 2).T
    assert dict(enumerate(find_roots(30, src, dst))) == min_id_per_component(
        range(30), edges
    )


def test_components_merge_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(linking, "_LINKS_PER_TASK", 10)
    chain = create_df(spark, LINKS_SCHEMA, [(n + 1, n) for n in range(40)]).repartition(
        4
    )
    assert dict(components(chain).collect()) == dict.fromkeys(range(1, 41), 0)


def test_each_pair_with_active_member_is_assigned_to_exactly_one_small_tile(spark):
    rows = [(1, node, 1, node < 60) for node in range(200)]
    members = create_df(spark, "group long, node long, load int, active boolean", rows)
    tiles = defaultdict(list)
    for row in deal_into_tiles(members, block_load=20).collect():
        tiles[row.left_block, row.right_block].append(row)
    pair_counts = Counter(
        pair
        for tile in tiles.values()
        for pair in {
            frozenset((a.node, b.node))
            for a in tile
            for b in tile
            if a.left and b.right
        }
    )
    assert all(
        pair_counts[frozenset(pair)] == (pair[0] < 60)
        for pair in combinations(range(200), 2)
    )
    assert max(map(len, tiles.values())) < 90
