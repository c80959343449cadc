"""Test the graph algorithms against brute-force results on small graphs with hubs, chains and cycles."""

from __future__ import annotations

from collections import Counter
from datetime import datetime, timedelta
from decimal import Decimal
from itertools import combinations, permutations
from random import Random

import pytest
from pyspark.sql.functions import col, lit

from bankloom.operators import graph
from bankloom.plans.network import money_flows
from bankloom.sources.folders import materialize
from tests.comparison import assert_same_rows
from tests.shuffles import measure_shuffle_bytes

TRANSFER_SCHEMA = (
    "txn_id string, src string, dst string, ts timestamp_ntz, amount decimal(10,2)"
)


def generate_random_edges(
    seed: int, num_nodes: int, max_edges: int
) -> list[tuple[int, int]]:
    """Return distinct random edges without self-loops, skewed towards node 0."""
    endpoints = Random(seed).choices(
        range(num_nodes), [num_nodes / 4] + [1] * (num_nodes - 1), k=2 * max_edges
    )
    return sorted(
        {(src, dst) for src, dst in zip(endpoints[::2], endpoints[1::2]) if src != dst}
    )


def test_connected_components_of_long_chain_star_and_cycle(spark):
    chain = [(i, i + 1) for i in range(300)]
    star = [(1200, leaf) for leaf in range(1000, 1100)]
    edge_cases = [(2000, 2001), (2001, 2000), (3000, 3000), (None, 1)]
    edges_df = spark.createDataFrame([*chain, *star, *edge_cases], "src int, dst int")
    components = [range(301), [*range(1000, 1100), 1200], [2000, 2001]]
    expected = [
        (node, min(component), len(component))
        for component in components
        for node in component
    ]
    assert_same_rows(
        graph.connected_components(edges_df).select("node", "group", "size").collect(),
        expected,
    )


@pytest.mark.parametrize(
    "edges",
    [generate_random_edges(1, 30, 70), [(0, 1), (1, 2)]],
    ids=["cycles", "dead end"],
)
def test_page_rank_matches_power_iteration(spark, monkeypatch, edges):
    monkeypatch.setattr(graph, "MAX_EDGES_PER_PART", 3)
    weighted_edges = [(src, dst, float(1 + (src + 2 * dst) % 5)) for src, dst in edges]
    nodes = {node for edge in edges for node in edge}
    out_weights = {
        node: sum(weight for src, _, weight in weighted_edges if src == node)
        for node in nodes
    }
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(6):
        contributions = dict.fromkeys(
            nodes,
            sum(scores[node] for node in nodes if not out_weights[node]) / len(nodes),
        )
        for src, dst, weight in weighted_edges:
            contributions[dst] += scores[src] * weight / out_weights[src]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    ranks_df = graph.page_rank(
        spark.createDataFrame(weighted_edges, "src int, dst int, weight double"),
        iterations=6,
    )
    assert dict(ranks_df.collect()) == pytest.approx(scores, rel=1e-12)


def test_min_label_propagation_prefers_lower_cost_over_fewer_hops(spark):
    path = [(i, i + 1, 1) for i in range(10)]
    edges_df = spark.createDataFrame(
        [*path, (0, 9, 50), (9, 0, 1)], "src int, dst int, cost int"
    )
    seed_df = spark.createDataFrame([(0, 0)], "node int, label int")
    costs_df = graph.propagate_min_labels(
        seed_df, materialize(edges_df), lambda cost: cost + col("cost")
    )
    assert dict(costs_df.collect()) == {node: node for node in range(11)}


def test_each_short_cycle_is_found_once(spark):
    edges = generate_random_edges(2, 10, 45)
    expected = [
        cycle
        for length in (2, 3, 4)
        for cycle in permutations(range(10), length)
        if cycle[0] == min(cycle)
        and all(edge in edges for edge in zip(cycle, cycle[1:] + cycle[:1]))
    ]
    edges_df = materialize(
        spark.createDataFrame(edges, "src int, dst int").withColumn("layer", lit(0))
    )
    cycles = [row.nodes for row in graph.find_short_cycles(edges_df, "layer").collect()]
    assert {len(cycle) for cycle in expected} == {2, 3, 4}
    assert sorted(
        tuple((c + c)[c.index(min(c)) :][: len(c)]) for c in cycles
    ) == sorted(expected)


def test_round_trips_are_chronological_and_within_time_window(spark):
    rng = Random(3)
    transfers = [
        (
            f"T{i}",
            *rng.sample("ABCDE", 2),
            datetime(2024, 1, 1) + timedelta(rng.randrange(20) / 2),
            Decimal(i),
        )
        for i in range(90)
    ]

    def enumerate_round_trips(legs):
        if legs[-1][2] == legs[0][1]:
            txn_ids, senders, _, timestamps, amounts = zip(*legs)
            yield ">".join(txn_ids), senders[0], len(legs), timestamps[0], timestamps[
                -1
            ], min(amounts)
        elif len(legs) < 4 and legs[-1][2] not in [leg[1] for leg in legs]:
            for next_leg in transfers:
                if next_leg[1] == legs[-1][2] and legs[-1][3] < next_leg[3] <= legs[0][
                    3
                ] + timedelta(hours=72):
                    yield from enumerate_round_trips([*legs, next_leg])

    expected = [
        trip for first_leg in transfers for trip in enumerate_round_trips([first_leg])
    ]
    assert {trip[2] for trip in expected} == {2, 3, 4}
    assert_same_rows(
        money_flows.find_round_trips(
            spark.createDataFrame(transfers, TRANSFER_SCHEMA)
        ).collect(),
        expected,
    )


def test_community_detection_recovers_cliques_connected_by_hub(spark):
    groups = [[f"A-{group}{member}" for member in range(6)] for group in range(5)]
    internal_edges = [
        (src, dst, 100) for group in groups for src, dst in combinations(group, 2)
    ]
    hub_edges = [("HUB", account, 10) for group in groups for account in group]
    rows = [
        ("T", src, dst, datetime(2024, 1, 1), Decimal(amount))
        for src, dst, amount in internal_edges + hub_edges
    ]
    actual = money_flows.detect_account_communities(
        spark.createDataFrame(rows, TRANSFER_SCHEMA)
    ).collect()
    row_by_account = {row.account_id: row for row in actual}
    assert len(actual) == len(row_by_account) == 31
    assert all(
        row_by_account[account].community_id == group[0]
        for group in groups
        for account in group
    )
    assert Counter(row[2:] for row in actual) == {(6, 1500, 60): 24, (7, 1560, 240): 7}


def test_high_degree_hub_does_not_merge_communities(spark):
    groups = [[f"A-{group:02}{member}" for member in range(6)] for group in range(50)]
    internal_edges = [
        (src, dst, 50) for group in groups for src, dst in combinations(group, 2)
    ]
    hub_edges = [("HUB", account, 3000) for group in groups for account in group]
    rows = [
        ("T", src, dst, datetime(2024, 1, 1), Decimal(amount))
        for src, dst, amount in internal_edges + hub_edges
    ]
    communities_df = money_flows.detect_account_communities(
        spark.createDataFrame(rows, TRANSFER_SCHEMA)
    )
    community_by_account = dict(
        communities_df.select("account_id", "community_id").collect()
    )
    assert all(
        community_by_account[account] == group[0]
        for group in groups
        for account in group
    )


def test_community_detection_does_not_reshuffle_edges_each_iteration(spark):
    edges = [
        (src, dst, 1)
        for start in range(0, 600, 100)
        for src, dst in combinations(range(start, start + 100), 2)
    ]
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    edges_df = materialize(
        session.createDataFrame(edges, "src int, dst int, weight bigint")
    )

    def run_detection():
        assignments = (
            graph.detect_communities(edges_df).select("node", "group").collect()
        )
        assert dict(assignments) == {node: node // 100 * 100 for node in range(600)}

    assert 0 < measure_shuffle_bytes(spark, run_detection) < 180 * len(edges)
