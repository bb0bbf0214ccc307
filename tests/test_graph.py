"""Compare the graph jobs with single-machine reference algorithms."""

import random
import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest

from tests.support import (
    read_sales,
    read_table,
    collect_sorted_rows,
    sort_rows,
    write_tables,
)
from tillwatch.graph import shared_victims
from tillwatch.graph.association import hops_from_suspicious, propagate_risk
from tillwatch.graph.communities import fraud_communities
from tillwatch.graph.cores import dense_fraud_core
from tillwatch.graph.rings import fraud_rings
from tillwatch.scratch import materialize


def make_fraud_tables(pairs):
    """Build tables with one confirmed fraud per (customer, merchant) pair, all on the same day."""
    start = datetime(2024, 1, 1)
    return {
        "transaction_records": [
            (n, 1.0, customer) for n, (customer, _) in enumerate(pairs)
        ],
        "transaction_metadata": [
            (n, start + timedelta(seconds=n), merchant)
            for n, (_, merchant) in enumerate(pairs)
        ],
        "fraud_indicators": [(n, 1) for n in range(len(pairs))],
    }


@pytest.fixture(scope="module")
def shapes_dir(tmp_path_factory):
    """Write a graph with a chain attached to a clique, a star and an isolated edge.

    Customer and merchant IDs overlap.
    """
    chain = [(n + step, n) for n in range(6) for step in (0, 1)]
    clique = [
        (customer, merchant) for customer in range(6, 10) for merchant in range(6, 9)
    ]
    star = [(customer, 50) for customer in range(100, 160)]
    tables = make_fraud_tables(
        [*chain, *clique, *star, (-1, -1), (None, 3), (3, None), (0, 0)]
    )
    tables["suspicious_activity"] = [
        (0, 1),
        (0, 0),
        (101, 1),
        (100, 1),
        (999, 1),
        (5, None),
    ]
    tables["customer_data"] = [(n, "Name", 30, None) for n in range(-1, 150) if n != 4]
    return write_tables(tmp_path_factory.mktemp("shapes"), tables)


@pytest.fixture(params=["shapes_dir", "awkward_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def network(data_dir, frauds_only=True):
    neighbours = defaultdict(set)
    for sale in read_sales(data_dir):
        if None not in (sale.customer_id, sale.merchant_id):
            if sale.fraud_indicator == 1 or not frauds_only:
                customer = ("customer", sale.customer_id)
                merchant = ("merchant", sale.merchant_id)
                neighbours[customer].add(merchant)
                neighbours[merchant].add(customer)
    return dict(neighbours)


def read_suspicious_customers(data_dir):
    flags = read_table(data_dir, "suspicious_activity")
    return {
        ("customer", row["customer_id"]) for row in flags if row["suspicious_flag"] == 1
    }


def find_reachable_nodes(start, neighbours):
    visited, stack = {start}, [start]
    while stack:
        unvisited = neighbours[stack.pop()] - visited
        visited |= unvisited
        stack += unvisited
    return visited


def test_rings_match_connected_components(spark, data_dir):
    profiles = read_table(data_dir, "customer_data")
    customers = {row["customer_id"]: row["address"] for row in profiles}
    link_keys = [
        (
            customer,
            re.sub(r"\s+", " ", (address or "").lower(), flags=re.ASCII).strip(" "),
        )
        for customer, address in customers.items()
    ] + [
        (sale.customer_id, (sale.merchant_id, sale.transaction_ts.date()))
        for sale in read_sales(data_dir)
        if sale.fraud_indicator == 1
        and sale.transaction_ts
        and sale.merchant_id is not None
    ]
    neighbours = defaultdict(set)
    for customer, link_key in link_keys:
        if link_key and customer in customers:
            neighbours[customer].add(link_key)
            neighbours[link_key].add(customer)
    rings = {
        customer: find_reachable_nodes(customer, neighbours) & set(customers)
        for customer in customers
    }
    expected = [
        (member, min(ring), len(ring))
        for member, ring in rings.items()
        if len(ring) > 1
    ]
    assert collect_sorted_rows(fraud_rings(spark, data_dir)) == sorted(expected)


@pytest.mark.parametrize("shuffled", [False, True])
def test_long_chain_forms_single_ring(spark, tables, shuffled):
    ids = random.Random(0).sample(range(2000), 2000) if shuffled else list(range(2000))
    chain = make_fraud_tables(
        [(ids[n + step], n) for n in range(1999) for step in (0, 1)]
    )
    data_dir = tables(**chain, customer_data=[(n, "Name", 30, None) for n in ids])
    assert collect_sorted_rows(fraud_rings(spark, data_dir)) == [
        (n, 0, 2000) for n in range(2000)
    ]


def test_risk_propagation_matches_personalized_pagerank(spark, data_dir):
    neighbours = network(data_dir, frauds_only=False)
    flagged = read_suspicious_customers(data_dir)
    risk = seed = {node: float(node in flagged) for node in neighbours}
    for _ in range(20):
        risk = {
            node: 0.15 * seed[node]
            + 0.85 * sum(risk[n] / len(neighbours[n]) for n in adjacent)
            for node, adjacent in neighbours.items()
        }
    assert collect_sorted_rows(propagate_risk(spark, data_dir)) == [
        (*node, len(neighbours[node]), pytest.approx(risk[node], rel=1e-10))
        for node in sorted(risk)
    ]


def test_hops_match_breadth_first_search(spark, data_dir):
    neighbours = network(data_dir)
    nearest_source = {
        node: (0, node[1])
        for node in read_suspicious_customers(data_dir) & set(neighbours)
    }
    queue = sorted(nearest_source)
    for node in queue:
        for neighbour in neighbours[node] - set(nearest_source):
            nearest_source[neighbour] = (
                nearest_source[node][0] + 1,
                nearest_source[node][1],
            )
            queue.append(neighbour)
    expected = [(*node, *nearest_source.get(node, (None, None))) for node in neighbours]
    assert collect_sorted_rows(hops_from_suspicious(spark, data_dir)) == sort_rows(
        expected
    )


def test_core_numbers_match_k_core_decomposition(spark, data_dir):
    neighbours = network(data_dir)
    degrees = {node: len(adjacent) for node, adjacent in neighbours.items()}
    expected, core_number = [], 0
    while degrees:
        node = min(degrees, key=degrees.get)
        core_number = max(core_number, degrees.pop(node))
        expected.append((*node, len(neighbours[node]), core_number))
        for neighbour in neighbours[node] & set(degrees):
            degrees[neighbour] -= 1
    assert collect_sorted_rows(dense_fraud_core(spark, data_dir)) == sorted(expected)


def group_by_community(rows):
    members = defaultdict(set)
    for row in rows:
        members[row.community_id].add((row.node_type, row.node_id))
    assert all(row.community_size == len(members[row.community_id]) for row in rows)
    return dict(members)


def test_communities_are_size_limited_connected_and_cover_all_nodes(
    spark, data_dir, sample_dir
):
    neighbours = network(data_dir)
    rows = fraud_communities(spark, data_dir, max_size=25).collect()
    communities = group_by_community(rows)
    assert Counter((row.node_type, row.node_id) for row in rows) == Counter(
        list(neighbours)
    )

    total_degree = sum(map(len, neighbours.values()))
    modularity = 0
    for community, overflow_of in {(row.community_id, row.overflow_of) for row in rows}:
        members = communities[community]
        subgraph = {node: neighbours[node] & members for node in members}
        if overflow_of is None:
            assert (
                1 < len(members) <= 25
                and find_reachable_nodes(min(members), subgraph) == members
            )
        else:
            common_neighbours = set.intersection(
                *(neighbours[node] for node in members)
            )
            assert len(members) <= 25 and common_neighbours & communities[overflow_of]
        modularity += sum(map(len, subgraph.values())) / total_degree
        modularity -= (
            sum(len(neighbours[node]) for node in members) / total_degree
        ) ** 2
    assert modularity > (0.6 if data_dir == sample_dir else 0)


def test_hub_neighbours_beyond_max_size_form_overflow_communities(spark, tables):
    data_dir = tables(**make_fraud_tables([(customer, 1) for customer in range(34)]))
    rows = fraud_communities(spark, data_dir, max_size=10).collect()
    (hub_community,) = (row.community_id for row in rows if row.node_type == "merchant")
    groups = {(row.community_id, row.community_size, row.overflow_of) for row in rows}
    assert Counter(group[1:] for group in groups) == {
        (10, None): 1,
        (10, hub_community): 2,
        (5, hub_community): 1,
    }


def test_high_degree_victims_are_counted_without_pair_explosion(
    spark, tables, monkeypatch
):
    row_counts = []

    def materialize_and_count(df):
        materialized_df = materialize(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(shared_victims, "materialize", materialize_and_count)
    hub_edges = [(customer, merchant) for customer in (0, 1) for merchant in range(300)]
    data_dir = tables(**make_fraud_tables([*hub_edges, (2, 7), (2, 8), (3, 8)]))
    pairs_df = shared_victims.merchants_sharing_victims(spark, data_dir)
    assert collect_sorted_rows(pairs_df) == [(7, 8, 3, 4, 3, 0.75)]
    assert max(row_counts) <= len(hub_edges)


def test_bridged_cliques_form_separate_communities(spark, tables):
    cliques = [range(start, start + 4) for start in range(0, 50, 10)]
    internal_edges = [
        (customer, merchant) for ids in cliques for customer in ids for merchant in ids
    ]
    bridges = [(left[0], right[1]) for left, right in zip(cliques, cliques[1:])]
    data_dir = tables(**make_fraud_tables(internal_edges + bridges))
    communities = group_by_community(
        fraud_communities(spark, data_dir).collect()
    ).values()
    assert sorted(sorted({n for _, n in members}) for members in communities) == [
        list(ids) for ids in cliques
    ]
