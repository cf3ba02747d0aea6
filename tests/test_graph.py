"""Tests for graph algorithms against brute-force reference implementations.

The test graph has high-degree members, a very large group, a chain and isolated groups.
"""

import csv
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from nestflow.operators.graph import extract
from nestflow.operators.graph.communities import detect_communities
from nestflow.operators.graph.components import components
from nestflow.operators.graph.hops import compute_hop_distances, get_largest_group
from nestflow.operators.graph.membership import MembershipGraph
from nestflow.operators.graph.overlap import compute_group_overlap
from nestflow.operators.graph.pagerank import pagerank
from nestflow.sinks.graph_files import write_import_files
from tests.odd_rows import NAMES, served
from tests.support import assert_same_rows, make_df


def make_edge_case_groups() -> dict[str, set[int]]:
    rng = random.Random(7)
    names = [f"{n:03}" for n in rng.sample(range(1_000), 50)]
    groups = {names.pop(): set(range(60))}
    groups |= {names.pop(): {0, 1, 100 + n} for n in range(20)}
    groups |= {names.pop(): {59 + n, 60 + n} for n in range(6)}
    return groups | {name: set(rng.sample(range(200, 260), 2)) for name in names}


GROUPS = make_edge_case_groups()


def make_graph(spark, groups):
    pairs = [(group, member) for group, members in groups.items() for member in members]
    rows = [*pairs, *pairs[:9], (None, 1), ("no members", None)]
    return MembershipGraph(
        make_df(spark, rows, "aglomeracao_id string, municipio_id int")
    )


@pytest.fixture
def graph(spark, as_if_large):
    return make_graph(spark, GROUPS)


def compute_distances(source, groups=GROUPS):
    distances, queue = {source: 0}, [source]
    for group in queue:
        for other in groups.keys() - distances.keys():
            if groups[group] & groups[other]:
                distances[other] = distances[group] + 1
                queue.append(other)
    return distances


def test_connected_components_match_reference(graph):
    expected = []
    for group in GROUPS:
        reachable = compute_distances(group)
        members = set().union(*map(GROUPS.get, reachable))
        expected.append((group, min(reachable), len(reachable), len(members)))
    assert_same_rows(components(graph).collect(), expected)


def test_hop_distances_match_reference(graph):
    distances = compute_distances(max(GROUPS, key=lambda group: len(GROUPS[group])))
    actual = compute_hop_distances(graph, get_largest_group(graph)).collect()
    assert_same_rows(actual, [(group, distances.get(group)) for group in GROUPS])


def test_group_overlap_when_member_spans_multiple_blocks(graph):
    expected = [
        (a, b, len(intersection), len(intersection) / len(GROUPS[a] | GROUPS[b]))
        for a, b in combinations(sorted(GROUPS), 2)
        if (intersection := GROUPS[a] & GROUPS[b])
    ]
    assert_same_rows(
        compute_group_overlap(graph, groups_per_block=4).collect(), expected
    )


def test_pagerank_matches_reference(graph):
    adjacency = defaultdict(list)
    for group, members in GROUPS.items():
        for member in members:
            adjacency["aglomeracao", group].append(("municipio", str(member)))
            adjacency["municipio", str(member)].append(("aglomeracao", group))
    scores = dict.fromkeys(adjacency, 1 / len(adjacency))
    for _ in range(7):
        scores = {
            vertex: 0.15 / len(scores)
            + 0.85 * sum(scores[n] / len(adjacency[n]) for n in neighbours)
            for vertex, neighbours in adjacency.items()
        }
    expected = [
        (*vertex, len(adjacency[vertex]), score) for vertex, score in scores.items()
    ]
    assert_same_rows(pagerank(graph, iterations=7).collect(), expected)


def test_communities_split_dense_clusters_joined_by_bridge_edges(spark, as_if_large):
    rng = random.Random(3)
    groups = {
        f"{cluster}-{n}": set(rng.sample(range(100 * cluster, 100 * cluster + 12), 7))
        for cluster in range(4)
        for n in range(6)
    }
    for cluster in range(3):
        groups[f"{cluster}-5"].add(min(groups[f"{cluster + 1}-0"]))
    assignments = detect_communities(make_graph(spark, groups)).collect()

    members = set().union(*groups.values())
    assert Counter(row.id for row in assignments) == Counter(
        [*groups, *map(str, members)]
    )
    community_by_vertex = {row.id: row.community_id for row in assignments}
    for a, b in combinations(groups, 2):
        assert (community_by_vertex[a] == community_by_vertex[b]) == (a[0] == b[0])
    for member in members:
        edge_counts = Counter(
            community_by_vertex[group] for group in groups if member in groups[group]
        )
        assert edge_counts[community_by_vertex[str(member)]] == max(
            edge_counts.values()
        )


def test_communities_are_connected_and_independent_of_partitioning(spark, request):
    assignments = detect_communities(make_graph(spark, GROUPS)).collect()
    community_by_vertex = {(row.kind, row.id): row.community_id for row in assignments}
    for community_id in set(community_by_vertex.values()):
        subgraph = {
            group: {
                member
                for member in members
                if community_by_vertex["municipio", str(member)] == community_id
            }
            for group, members in GROUPS.items()
            if community_by_vertex["aglomeracao", group] == community_id
        }
        assert compute_distances(community_id, subgraph).keys() == subgraph.keys()
    for fixture in ("as_if_large", "many_slices"):
        request.getfixturevalue(fixture)
    assert_same_rows(
        detect_communities(make_graph(spark, GROUPS)).collect(), assignments
    )


def test_large_group_does_not_collapse_small_communities(spark):
    groups = {f"small-{n}": set(range(10 * n, 10 * n + 10)) for n in range(8)}
    assignments = detect_communities(
        make_graph(spark, groups | {"huge": set(range(80))})
    ).collect()
    community_by_member = {
        int(row.id): row.community_id for row in assignments if row.kind == "municipio"
    }
    assert all(
        len({community_by_member[member] for member in members}) == 1
        for members in groups.values()
    )
    assert len(set(community_by_member.values())) > 4


def test_import_files_are_standard_csv_with_referential_integrity(spark, tmp_path):
    rows = [served("1", n, municipio_nome=name) for n, name in enumerate(NAMES)]
    flat_df = make_df(spark, rows, "served_rows")
    entities = extract.TERRITORY_ENTITIES
    edges = extract.edges(flat_df, entities, extract.TERRITORY_RELATIONS)
    write_import_files(extract.vertices(flat_df, entities), edges, str(tmp_path))

    def read_records(subdir):
        for path in tmp_path.glob(f"{subdir}/*.csv"):
            with path.open(newline="", encoding="utf-8") as file:
                yield from csv.DictReader(file)

    names_by_id = {node[":ID"]: node["nome"] for node in read_records("nodes")}
    assert [names_by_id[f"municipio:{n}"] for n in range(len(NAMES))] == NAMES
    endpoint_ids = {
        edge[column]
        for edge in read_records("relationships")
        for column in (":START_ID", ":END_ID")
    }
    assert endpoint_ids == names_by_id.keys()
