"""Referential integrity for replicas, which do not enforce it: orphans, load order, cascades."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from rowrelay.functions.sql import first_matching_label, literal
from rowrelay.operators.frames import aggregate, add_columns, union_all
from rowrelay.operators.graph import resolve_chains
from rowrelay.operators.joins import lookup_join
from rowrelay.sources.scratch import checkpoint_with_metrics
from rowrelay.spec import ForeignKey, TableSpec

Tables = Mapping[str, DataFrame]


def find_orphans(tables: Tables, foreign_keys: Sequence[ForeignKey]) -> DataFrame:
    """Return child rows that reference a missing parent key. ``tables`` is keyed by spec name."""
    return union_all(
        _find_orphans_for_foreign_key(tables, foreign_key)
        for foreign_key in foreign_keys
    )


def explain_orphans(
    before: Tables, after: Tables, foreign_keys: Sequence[ForeignKey]
) -> DataFrame:
    """Return the orphans in ``after``, each with a ``cause`` inferred from ``before``."""
    cause = first_matching_label(
        {
            "parent_deleted": "_had_parent",
            "inherited": "_had_link",
            "new_reference": "true",
        }
    )

    def classify_orphans(foreign_key: ForeignKey) -> DataFrame:
        old_parents = add_columns(_parent_keys(before, foreign_key), _had_parent="true")
        old_references = add_columns(
            _child_references(before, foreign_key), _had_link="true"
        )
        orphans = lookup_join(
            _find_orphans_for_foreign_key(after, foreign_key),
            old_parents,
            ["missing_key"],
            "left",
        )
        return add_columns(
            orphans.join(old_references, ["child_key", "missing_key"], "left"),
            cause=cause,
        )

    return union_all(map(classify_orphans, foreign_keys)).drop(
        "_had_parent", "_had_link"
    )


def compute_load_order(table: DataFrame, foreign_key: ForeignKey) -> DataFrame:
    """Compute the ``wave`` in which each row of a self-referencing table can be loaded.

    ``status`` is ``loadable``, ``dangling`` or ``cyclic``, depending on how the row's parent chain
    ends. ``last_key`` is the key of the last existing row in that chain.
    """
    key = foreign_key.child.sole_key
    nodes = table.selectExpr(f"`{key}` AS node", f"`{foreign_key.column}` AS parent")
    existing_keys = table.selectExpr(f"`{key}` AS parent", f"`{key}` AS next")
    edges = lookup_join(nodes, existing_keys, ["parent"], "left")
    chains = resolve_chains(
        add_columns(edges, label="IF(parent IS NULL, 'loadable', 'dangling')")
    )
    return chains.selectExpr(
        f"node AS `{key}`",
        "coalesce(label, 'cyclic') AS status",
        "last_node AS last_key",
        "CAST(steps AS INT) AS wave",
    )


def plan_cascade_delete(
    tables: Tables,
    foreign_keys: Sequence[ForeignKey],
    root: TableSpec,
    condition: Column | str,
) -> dict[str, DataFrame]:
    """Find the rows removed by a cascading delete of the ``root`` rows matching ``condition``.

    Returns:
        For each table reachable through the foreign keys, the ``row_key`` values to delete and
        their ``depth``, the minimum number of foreign key hops to a matching row.
    """
    matching_rows = tables[root.name].where(condition)
    delete_sets = {
        root.name: _DeleteSet.of(
            matching_rows.selectExpr(f"`{root.sole_key}` AS row_key", "0 depth")
        )
    }
    pending = _foreign_keys_referencing(root, foreign_keys)
    while pending:
        foreign_key = pending.pop(0)
        child = foreign_key.child
        parent_deletes = delete_sets[foreign_key.parent.name]
        is_self_reference = child.name == foreign_key.parent.name
        find_dependents = _find_descendants if is_self_reference else _find_children
        dependents = find_dependents(tables[child.name], foreign_key, parent_deletes)
        previous = delete_sets.get(child.name)
        if previous is not None:
            dependents = aggregate(
                previous.rows.unionByName(dependents), ["row_key"], depth="min(depth)"
            )
        delete_sets[child.name] = current = _DeleteSet.of(dependents)
        if previous is None or (current.count, current.depth_sum) != (
            previous.count,
            previous.depth_sum,
        ):
            to_revisit = _foreign_keys_referencing(child, foreign_keys)
            # If all deleted parents have the same depth, the nearest ancestor already gives the
            # minimum depth, so the self-referencing key needs no further pass.
            if is_self_reference and parent_deletes.has_one_depth:
                to_revisit.remove(foreign_key)
            pending = [
                *to_revisit,
                *(other for other in pending if other not in to_revisit),
            ]
    return {name: delete_set.rows for name, delete_set in delete_sets.items()}


def drop_deleted_keys(
    table: DataFrame, spec: TableSpec, deleted_keys: DataFrame
) -> DataFrame:
    """Return the table without the rows that ``plan_cascade_delete`` marked for deletion."""
    keys = deleted_keys.selectExpr(f"row_key AS `{spec.sole_key}`")
    return table.join(keys, spec.sole_key, "left_anti")


@dataclass(frozen=True)
class _DeleteSet:
    rows: DataFrame
    count: int
    depth_sum: int | None
    has_one_depth: bool

    @classmethod
    def of(cls, rows: DataFrame) -> _DeleteSet:
        checkpointed, metrics = checkpoint_with_metrics(
            rows,
            count="count(*)",
            depth_sum="sum(depth)",
            has_one_depth="min(depth) <=> max(depth)",
        )
        return cls(checkpointed, **metrics)


def _foreign_keys_referencing(
    parent: TableSpec, foreign_keys: Sequence[ForeignKey]
) -> list[ForeignKey]:
    """Return the foreign keys that reference ``parent``, with self-references first."""
    referencing = [key for key in foreign_keys if key.parent.name == parent.name]
    return sorted(referencing, key=lambda key: key.child.name != parent.name)


def _find_children(
    table: DataFrame, foreign_key: ForeignKey, parent_deletes: _DeleteSet
) -> DataFrame:
    references = _child_references({foreign_key.child.name: table}, foreign_key)
    deleted_keys = parent_deletes.rows.withColumnRenamed("row_key", "missing_key")
    children = lookup_join(
        references, deleted_keys, ["missing_key"], lookup_rows=parent_deletes.count
    )
    return children.selectExpr("child_key AS row_key", "depth + 1 AS depth")


def _find_descendants(
    table: DataFrame, foreign_key: ForeignKey, parent_deletes: _DeleteSet
) -> DataFrame:
    """Return rows with a deleted ancestor in the same table, with depth based on the nearest."""
    references = _child_references({foreign_key.child.name: table}, foreign_key).toDF(
        "node", "parent"
    )
    deleted_keys = parent_deletes.rows.toDF("parent", "label")
    edges = lookup_join(
        references, deleted_keys, ["parent"], "left", lookup_rows=parent_deletes.count
    )
    edges = lookup_join(
        edges, references.selectExpr("node AS parent", "true _on"), ["parent"], "left"
    )
    chains = resolve_chains(
        add_columns(edges, next="IF(label IS NULL AND _on, parent, NULL)")
    )
    return chains.where("label IS NOT NULL").selectExpr(
        "node AS row_key", "CAST(label + steps + 1 AS INT) AS depth"
    )


def _child_references(tables: Tables, foreign_key: ForeignKey) -> DataFrame:
    child = foreign_key.child
    return (
        tables[child.name]
        .selectExpr(
            f"`{child.sole_key}` AS child_key", f"`{foreign_key.column}` AS missing_key"
        )
        .where("missing_key IS NOT NULL")
    )


def _parent_keys(tables: Tables, foreign_key: ForeignKey) -> DataFrame:
    parent = foreign_key.parent
    return tables[parent.name].selectExpr(f"`{parent.sole_key}` AS missing_key")


def _find_orphans_for_foreign_key(tables: Tables, foreign_key: ForeignKey) -> DataFrame:
    references = _child_references(tables, foreign_key)
    parent_keys = _parent_keys(tables, foreign_key)
    return lookup_join(
        references, parent_keys, ["missing_key"], "left_anti"
    ).selectExpr(
        f"{literal(foreign_key.child.name)} AS child_table",
        "child_key",
        f"{literal(foreign_key.parent.name)} AS parent_table",
        "missing_key",
    )
