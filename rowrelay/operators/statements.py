"""Statement-level analyses: no-op assignments, key lineage and safe parallelism."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from rowrelay.functions.sql import (
    literal,
    literal_list,
    named_struct,
    quote_identifiers,
    struct_of,
)
from rowrelay.functions.times import COMMIT_DATE
from rowrelay.operators.capture import STATEMENT_POSITION, filter_by_table
from rowrelay.operators.changelog import ChangeLog
from rowrelay.operators.frames import aggregate, add_columns, union_all
from rowrelay.operators.graph import connected_components, resolve_chains
from rowrelay.operators.joins import lookup_join
from rowrelay.operators.ordered import SlicedWindow, next_non_null
from rowrelay.sources.scratch import checkpoint, checkpoint_with_count
from rowrelay.spec import TableSpec


def count_column_updates(
    statements: DataFrame, transitions: DataFrame, spec: TableSpec
) -> DataFrame:
    """Count, per column, the row updates that assigned it, changed it and changed it to null."""
    assigns_key = f"arrays_overlap(set_columns, array({literal_list(map(spec.source_name, spec.key))}))"
    updates = filter_by_table(statements, spec).where(
        f"size(set_columns) > 0 AND {assigns_key} IS NOT TRUE"
    )
    old_rows, new_rows = (
        transitions.where(f"side = '{side}'").selectExpr(
            "statement_id",
            *quote_identifiers(spec.key),
            f"{struct_of(spec.values)} AS _{side}",
        )
        for side in ("deleted", "inserted")
    )
    row_pairs = lookup_join(
        old_rows.join(new_rows, ["statement_id", *spec.key]),
        updates.select("statement_id", "set_columns"),
        ["statement_id"],
    )

    def build_diff_struct(column: str) -> str:
        fields = {
            "column_name": literal(spec.source_name(column)),
            "changed": f"NOT (_deleted.`{column}` <=> _inserted.`{column}`)",
            "is_null": f"_inserted.`{column}` IS NULL",
        }
        return named_struct(fields)

    column_diffs = row_pairs.selectExpr(
        "set_columns",
        f"inline(array({', '.join(map(build_diff_struct, spec.values))}))",
    )
    counts = aggregate(
        column_diffs.where("array_contains(set_columns, column_name)"),
        ["column_name"],
        assigned_rows="count(*)",
        changed_rows="count_if(changed)",
        cleared_rows="count_if(changed AND is_null)",
    )
    return counts.selectExpr(
        f"{literal(spec.name)} AS table_name",
        "*",
        "1 - changed_rows / assigned_rows AS unchanged_share",
    )


def trace_key_lineage(
    statements: DataFrame, transitions: Mapping[TableSpec, DataFrame]
) -> DataFrame:
    """Return each single-row key change with the row's final key and number of later changes."""
    key_changes, change_count = checkpoint_with_count(
        union_all(
            _get_key_changes(statements, rows, spec)
            for spec, rows in transitions.items()
        )
    )
    # Emit one event for the old key and one for the new key. A change's successor is the next
    # change whose old key equals its new key.
    key_events = key_changes.selectExpr(
        "table_name",
        "at",
        "inline(array(struct(old_key AS row_key, true AS leaves),"
        " struct(new_key AS row_key, false AS leaves)))",
    )
    key_events = SlicedWindow.sampled(
        key_events, ["table_name", "row_key"], "at", 2 * change_count
    ).scan(key_events, next=next_non_null("IF(leaves, at.statement_id, NULL)"))
    links = key_events.where("NOT leaves").selectExpr(
        "at.statement_id node", "next", "row_key label"
    )
    final_keys = resolve_chains(links).selectExpr(
        "node AS statement_id",
        "label AS final_key",
        "CAST(steps AS INT) AS later_moves",
    )
    return key_changes.drop("at").join(final_keys, "statement_id")


def group_independent_statements(log: ChangeLog) -> DataFrame:
    """Group each day's statements so that no two groups on the same day modify the same key.

    Groups are connected components of a graph of keys. A statement is represented by its smallest
    key, so it adds one edge per additional key.
    """
    statement_key = ["commit_date", "publisher_id", "seq"]
    group_cols = ["commit_date", "group_key"]
    modified_keys = add_columns(log.rows, commit_date=COMMIT_DATE).selectExpr(
        *statement_key, f"`{log.spec.sole_key}` AS node"
    )
    statements = checkpoint(
        aggregate(
            modified_keys,
            statement_key,
            node="min(node)",
            links_keys="min(node) < max(node)",
        )
    )
    multi_key_statements = statements.where("links_keys").selectExpr(
        *statement_key, "node AS next"
    )
    edges = lookup_join(modified_keys, multi_key_statements, statement_key).select(
        "commit_date", "node", "next"
    )
    components = connected_components(edges, ["commit_date"])

    # A group's members are its statements and its keys. Key rows have a null seq.
    members = union_all(
        [statements, modified_keys.select("commit_date", "node").distinct()]
    )
    members = lookup_join(members, components, ["commit_date", "node"], "left")
    members = checkpoint(
        members.selectExpr(*statement_key, "coalesce(component, node) AS group_key")
    )
    group_sizes = aggregate(
        members,
        group_cols,
        group_statements="count(seq)",
        group_keys="count_if(seq IS NULL)",
    )
    return lookup_join(
        members.where("seq IS NOT NULL"), group_sizes, group_cols
    ).select(*statement_key, "group_key", "group_statements", "group_keys")


def _get_key_changes(
    statements: DataFrame, transitions: DataFrame, spec: TableSpec
) -> DataFrame:
    def build_single_key_expr(side: str) -> str:
        key_expr = f"IF(side = '{side}', `{spec.sole_key}`, NULL)"
        return f"IF(count({key_expr}) = 1, min({key_expr}), NULL)"

    key_pairs = aggregate(
        transitions,
        ["statement_id"],
        old_key=build_single_key_expr("deleted"),
        new_key=build_single_key_expr("inserted"),
    )
    return (
        filter_by_table(statements, spec)
        .join(key_pairs.where("old_key != new_key"), "statement_id")
        .selectExpr(
            "statement_id",
            "table_name",
            "old_key",
            "new_key",
            f"{STATEMENT_POSITION} at",
        )
    )
