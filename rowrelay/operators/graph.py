"""Chain resolution and connected components in a logarithmic number of passes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rowrelay.functions.sql import quote_identifiers
from rowrelay.operators.frames import aggregate, union_all
from rowrelay.operators.joins import lookup_join
from rowrelay.sources.scratch import checkpoint_with_count, checkpoint_with_metrics

_JUMPS_PER_PASS = 3


def resolve_chains(
    links: DataFrame, scope: Sequence[str] = (), allow_broadcast: bool = True
) -> DataFrame:
    """Find the terminal node of each node's chain by pointer jumping.

    Args:
        links: One row per ``node``, with its ``next`` node or null, and a small ``label``.
        scope: Columns that partition the input into independent graphs.
        allow_broadcast: Whether a small graph may be broadcast through the driver on every pass.

    Returns:
        Each ``node`` with its chain's ``last_node``, that node's ``label`` and the number of
        ``steps`` to it. All three are null if the chain leads into a cycle.
    """
    scope_columns = quote_identifiers(scope)
    metric_exprs = {"total": "count(*)", "open": "count_if(NOT done)"}
    initial_paths = links.selectExpr(
        *scope_columns,
        "node",
        "coalesce(next, node) AS last_node",
        "IF(next IS NULL, 0L, 1L) AS steps",
        "next IS NULL AS done",
        "label",
    )
    paths, metrics = checkpoint_with_metrics(initial_paths, **metric_exprs)
    node_count = metrics["total"] if allow_broadcast else None
    resolved = []
    # Each pass resolves at least one more node of every acyclic chain, so a pass without progress
    # means that only cycles remain.
    while 0 < metrics["open"] < metrics["total"]:
        jumps = union_all([*resolved, paths]).selectExpr(
            *scope_columns,
            "node AS last_node",
            "struct(last_node, steps, done, label) AS jump",
        )
        jumps = jumps if allow_broadcast else jumps.hint("merge")
        resolved.append(paths.where("done"))
        paths = paths.where("NOT done")
        for _ in range(_JUMPS_PER_PASS):
            paths = lookup_join(
                paths, jumps, [*scope, "last_node"], lookup_rows=node_count
            )
            paths = paths.selectExpr(
                *scope_columns,
                "node",
                "jump.last_node",
                "steps + jump.steps AS steps",
                "jump.done",
                "jump.label",
            )
        paths, metrics = checkpoint_with_metrics(paths, **metric_exprs)
    result_exprs = [
        f"IF(done, {column}, NULL) AS {column}"
        for column in ("last_node", "steps", "label")
    ]
    return union_all([*resolved, paths]).selectExpr(
        *scope_columns, "node", *result_exprs
    )


def connected_components(edges: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Label each ``node`` of the edges (``node``, ``next``) with its ``component``.

    A component is identified by its smallest node. Each pass links every node to its smallest
    neighbour, if smaller than itself, and contracts the resulting trees to their roots. Two passes
    at least halve the graph. Nodes with only a self-loop are omitted.
    """
    scope_columns = quote_identifiers(scope)
    edges, edge_count = _distinct_edges(edges, scope)
    if not edge_count:
        return edges.selectExpr(*scope_columns, "node", "next AS component")
    levels = []
    while edge_count:
        endpoints = union_all([edges, edges.selectExpr(*scope_columns, "next AS node")])
        links = aggregate(endpoints, [*scope, "node"], next="min(next)", label="0")
        roots = resolve_chains(links, scope).selectExpr(
            *scope_columns, "node", "last_node AS component"
        )
        levels.append((roots, 2 * edge_count))
        for endpoint in ("node", "next"):
            edges = _relabel(edges, endpoint, *levels[-1], scope)
        edges, edge_count = _distinct_edges(edges, scope)
    components, size = levels.pop()
    for roots, roots_size in reversed(levels):
        components = _relabel(roots, "component", components, size, scope)
        size = roots_size
    return components


def _distinct_edges(edges: DataFrame, scope: Sequence[str]) -> tuple[DataFrame, int]:
    normalized = edges.where("node != next").selectExpr(
        *quote_identifiers(scope),
        "greatest(node, next) AS node",
        "least(node, next) AS next",
    )
    return checkpoint_with_count(normalized.distinct())


def _relabel(
    df: DataFrame,
    column: str,
    components: DataFrame,
    lookup_size: int,
    scope: Sequence[str],
) -> DataFrame:
    lookup = components.selectExpr(
        *quote_identifiers(scope), f"node AS {column}", "component AS _component"
    )
    joined = lookup_join(df, lookup, [*scope, column], "left", lookup_rows=lookup_size)
    other_columns = quote_identifiers(name for name in df.columns if name != column)
    return joined.selectExpr(
        *other_columns, f"coalesce(_component, {column}) AS {column}"
    )
