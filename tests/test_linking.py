"""Test connected components and linked cases against a breadth-first search reference."""

import random
from collections import defaultdict
from itertools import pairwise

import pytest

from tallyard.operators.components import connected_components
from tallyard.operators.tickets import group_linked_cases
from tallyard.queries import lifecycle
from tallyard.runtime import small_table
from tests.support.compare import assert_rows_equal, rows, fetch_sql_rows
from tests.support.tables import make_incident, make_dataframe


def reference_connected_components(edges):
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    while neighbours:
        component, frontier = set(), {next(iter(neighbours))}
        while frontier:
            component |= frontier
            frontier = (
                set().union(*(neighbours.pop(node) for node in frontier)) - component
            )
        yield component


def test_connected_components_on_chains_stars_and_cycles(spark):
    rng = random.Random(5)
    edges = list(pairwise(range(-100, 200)))
    edges += [(2**62, leaf) for leaf in range(1000, 1300)]
    edges += [
        (rng.randrange(2000, 2200), rng.randrange(2000, 2200)) for _ in range(120)
    ]
    nodes_by_label = defaultdict(list)
    edges_df = small_table(spark, edges, "a bigint, b bigint")
    for node, label in rows(connected_components(edges_df)):
        nodes_by_label[label].append(node)
    assert sorted(nodes_by_label.values()) == sorted(
        map(sorted, reference_connected_components(edges))
    )


def test_items_link_only_on_valid_plant_ticket_or_document_keys(spark):
    incidents = [
        make_incident(id=1, plant="101", ticket="7"),
        make_incident(id=2, plant="0101", ticket="7", document_no="D"),
        make_incident(id=3, document_no="D"),
        make_incident(id=4, plant="102", ticket="7", document_no=""),
        make_incident(id=5, plant="x", ticket="7", document_no=""),
        make_incident(id=6, plant="x", ticket="7", document_no="101/7"),
        make_incident(id=None, plant="102", ticket="7", document_no="D"),
    ]
    expected = [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1), (5, 5, 1), (6, 6, 1)]
    assert rows(group_linked_cases(make_dataframe(spark, incidents * 2))) == expected


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir", "empty_dir"])
def test_linked_cases(request, spark, folder):
    data_dir = request.getfixturevalue(folder)
    edges = []
    link_keys_sql = (
        "SELECT id, document_no, {{whole_number plant}}, ticket FROM incidents"
    )
    for item_id, document_no, plant, ticket in fetch_sql_rows(
        f"{link_keys_sql} WHERE id NOTNULL", data_dir
    ):
        edges.append((item_id, document_no or item_id))
        if ticket and plant is not None:
            edges.append((item_id, (plant, ticket)))
    cases = [
        [node for node in nodes if isinstance(node, int)]
        for nodes in reference_connected_components(edges)
    ]
    expected = [(item_id, min(case), len(case)) for case in cases for item_id in case]
    assert_rows_equal(lifecycle.linked_cases(spark, data_dir), expected)
