"""Tests for chain resolution, connected components and cascading deletes.

Results are checked against plain Python references, covering both broadcast and shuffle joins.
"""

from __future__ import annotations

import random
from collections import deque

import pytest

from rowrelay import ForeignKey, TableSpec
from rowrelay.functions.types import BIGINT, schema_of
from rowrelay.operators import integrity, joins
from rowrelay.operators.graph import connected_components, resolve_chains
from tests.support.datasets import assert_same_rows, create_dataframe, collect_rows


@pytest.fixture(params=["broadcast", "shuffle"])
def either_join(request, monkeypatch):
    if request.param == "shuffle":
        monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)


@pytest.mark.usefixtures("either_join")
def test_resolves_long_chains_and_returns_null_for_cycles(spark):
    chain = {node: node - 1 if node else None for node in range(300)}
    cycles = {1000: 1000, 1001: 1002, 1002: 1003, 1003: 1001, 1004: 1001}
    edges = [
        {"node": n, "next": next_node, "label": n + 5}
        for n, next_node in (chain | cycles).items()
    ]
    actual_df = resolve_chains(
        create_dataframe(
            spark, edges, schema_of(node=BIGINT, next=BIGINT, label=BIGINT)
        )
    )
    expected = [{"node": n, "last_node": 0, "steps": n, "label": 5} for n in chain]
    expected += [
        {"node": n, "last_node": None, "steps": None, "label": None} for n in cycles
    ]
    assert_same_rows(collect_rows(actual_df), expected)


@pytest.mark.usefixtures("either_join")
def test_connected_components_of_random_paths_and_star_graph(spark):
    nodes = random.Random(1).sample(range(1000), 200)
    paths = [nodes[:100], nodes[100:102]]
    star = [2000, *nodes[102:]]
    edges = [edge for path in paths for edge in zip(path, path[1:], strict=False)]
    edges += [(star[0], leaf) for leaf in star]
    edges_df = create_dataframe(
        spark,
        [{"node": src, "next": dst} for src, dst in edges],
        schema_of(node=BIGINT, next=BIGINT),
    )
    expected = [
        {"node": n, "component": min(component)}
        for component in (*paths, star)
        for n in component
    ]
    assert_same_rows(collect_rows(connected_components(edges_df)), expected)


def test_cascade_delete_finds_minimum_depth_with_cyclic_foreign_keys(spark):
    schema = schema_of(id=BIGINT, own=BIGINT, other=BIGINT)
    left, right = (TableSpec(name, schema, ("id",)) for name in ("left", "right"))
    foreign_keys = [
        ForeignKey(left, "own", left),
        ForeignKey(left, "other", right),
        ForeignKey(right, "other", left),
    ]
    rng = random.Random(2)
    rows_by_table = {
        name: [
            {"id": n, "own": rng.randrange(45), "other": rng.randrange(45)}
            for n in range(40)
        ]
        for name in ("left", "right")
    }
    expected_depths = {("left", key): 0 for key in range(4)}
    queue = deque(expected_depths)
    while queue:
        parent = queue.popleft()
        for foreign_key in foreign_keys:
            for row in rows_by_table[foreign_key.child.name]:
                child = (foreign_key.child.name, row["id"])
                if (
                    foreign_key.parent.name,
                    row[foreign_key.column],
                ) == parent and child not in expected_depths:
                    expected_depths[child] = expected_depths[parent] + 1
                    queue.append(child)

    table_dfs = {
        name: create_dataframe(spark, rows, schema)
        for name, rows in rows_by_table.items()
    }
    delete_plan = integrity.plan_cascade_delete(table_dfs, foreign_keys, left, "id < 4")
    assert {
        (name, r.row_key): r.depth
        for name in delete_plan
        for r in delete_plan[name].collect()
    } == expected_depths
