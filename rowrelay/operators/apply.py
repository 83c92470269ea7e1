"""Apply a change log to a table using aggregation instead of sequential replay.

In a sequential replay, an insert adds its row only if the key is absent, an update overwrites the
assigned columns only if the key is present, and a delete removes the row. For any history, a key's
final row is therefore determined by:

* its last delete,
* its first insert after that delete,
* for each column, the last update that assigns it.

All three are maxima or minima over log positions. They are partially aggregated before any shuffle,
so hot keys cause no skew, and duplicate or late-arriving changes need no special handling.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import wraps

from pyspark.sql import DataFrame

from rowrelay.functions import compare
from rowrelay.functions.sql import (
    all_matching_labels,
    any_of,
    named_struct,
    quote_identifiers,
    struct_of,
)
from rowrelay.operators.changelog import ChangeLog
from rowrelay.operators.frames import aggregate, add_columns, union_all
from rowrelay.operators.joins import lookup_join
from rowrelay.sources.store import DELETED
from rowrelay.spec import TableSpec


def _with_column_aliasing(
    apply: Callable[[DataFrame, ChangeLog], DataFrame],
) -> Callable[[DataFrame, ChangeLog], DataFrame]:
    """Wrap ``apply`` to alias source column names on input and restore them on output."""

    @wraps(apply)
    def wrapper(table: DataFrame, log: ChangeLog) -> DataFrame:
        aliased = log.spec.aliased(table)
        return (
            apply(table, log)
            if aliased is table
            else log.spec.unaliased(apply(aliased, log))
        )

    return wrapper


@_with_column_aliasing
def apply_changes(table: DataFrame, log: ChangeLog) -> DataFrame:
    """Apply all changes to the table, with the same result as a sequential replay in log order.

    If the touched keys are small enough to broadcast, the rest of the table is not shuffled.
    """
    spec, keys = log.spec, log.keys()
    touched = resolve_touched_rows(table.join(keys, spec.identity, "left_semi"), log)
    untouched = table.select(*spec.scope, *spec.columns).join(
        keys, spec.identity, "left_anti"
    )
    return touched.where(f"NOT {DELETED}").drop(DELETED).unionByName(untouched)


def resolve_touched_rows(
    rows: DataFrame, log: ChangeLog, with_insert_position: bool = False
) -> DataFrame:
    """Return the final values and ``DELETED`` flag for each key in ``rows`` or the log.

    ``with_insert_position`` adds ``_born_at``, the log position of the insert that created the row.
    """
    spec = log.spec
    key_state = _aggregate_key_state(log, starting_rows=rows)
    base_row = "IF(_start IS NULL OR _was_deleted, _inserted, _start)"
    return add_columns(key_state, _origin=base_row).selectExpr(
        *_ordered_select_exprs(spec, _updated_value_exprs("_origin", spec)),
        f"_origin IS NULL AS {DELETED}",
        *(["_origin.at AS _born_at"] if with_insert_position else []),
    )


@_with_column_aliasing
def apply_inserts(table: DataFrame, log: ChangeLog) -> DataFrame:
    """Append the first insert for each key missing from the table. Other operations are ignored."""
    spec = log.spec
    first_insert = f"min_by({struct_of(spec.columns)}, {log.position})"
    inserts = aggregate(log.rows.where("op = 'I'"), spec.identity, _row=first_insert)
    new_rows = inserts.join(table, spec.identity, "left_anti").select(
        *spec.scope, "_row.*"
    )
    return table.unionByName(new_rows)


@_with_column_aliasing
def apply_updates(table: DataFrame, log: ChangeLog) -> DataFrame:
    """Set each column of existing rows to its last assigned value. Other operations are ignored."""
    spec = log.spec
    updates = add_columns(log.updates().decoded(), _at=log.position)
    last_assignments = aggregate(updates, spec.identity, **_last_assignment_exprs(spec))
    value_exprs = {
        c: f"IF(`_last_{c}` IS NULL, `{c}`, `_last_{c}`.value)" for c in spec.values
    }
    return table.join(last_assignments, spec.identity, "left").selectExpr(
        *_ordered_select_exprs(spec, value_exprs)
    )


@_with_column_aliasing
def apply_deletes(table: DataFrame, log: ChangeLog) -> DataFrame:
    """Remove every key that is deleted anywhere in the log. Other operations are ignored."""
    deleted_keys = log.where("op = 'D'").keys()
    return table.join(deleted_keys, log.spec.identity, "left_anti").select(
        *table.columns
    )


def compact_log(log: ChangeLog) -> ChangeLog:
    """Compact the log to at most two changes per key: a delete or update, then an insert.

    The compacted log has the same effect as the original on any table.
    """
    spec = log.spec
    is_assigned = {c: f"`_last_{c}` IS NOT NULL" for c in spec.values}
    op_conditions = {
        "D": "_was_deleted",
        "U": f"NOT _was_deleted AND {any_of(is_assigned.values())}",
        "I": "_inserted IS NOT NULL",
    }
    changes = add_columns(
        _aggregate_key_state(log), op=f"explode({all_matching_labels(op_conditions)})"
    )
    assigned_flags = {
        c: f"_is_insert OR (_is_update AND {is_assigned[c]})" for c in spec.values
    }
    value_exprs = {
        c: f"IF(_is_insert, {insert_value}, IF(_is_update, `_last_{c}`.value, NULL))"
        for c, insert_value in _updated_value_exprs("_inserted", spec).items()
    }
    rows = add_columns(
        changes, _is_insert="op = 'I'", _is_update="op = 'U'"
    ).selectExpr(
        "IF(_is_insert, 1, 0) AS part",
        "op",
        f"{named_struct(assigned_flags)} AS assigned",
        *_ordered_select_exprs(spec, value_exprs),
    )
    return ChangeLog(spec, rows)


def prune_log(log: ChangeLog) -> ChangeLog:
    """Keep only the changes that can still affect a row, allowing for late-arriving changes.

    For each key, these are the last change, the last delete, the last update of each column, and
    all inserts after that delete, since a late delete can make any of them the first insert.
    """
    spec, rows = log.spec, log.self_contained().rows
    predicates = [
        "true",
        "op = 'D'",
        *(f"op = 'U' AND assigned.`{c}`" for c in spec.values),
    ]
    max_exprs = ", ".join(
        f"max(IF({predicate}, _at, NULL))" for predicate in predicates
    )
    changes = add_columns(rows, _at=log.position)
    last_positions = aggregate(changes, spec.identity, _last=f"array({max_exprs})")
    retained = lookup_join(changes, last_positions, spec.identity).where(
        "array_contains(_last, _at) OR (op = 'I' AND (_at < _last[1]) IS NOT TRUE)"
    )
    return ChangeLog(spec, retained.select(*rows.columns).distinct(), order=log.order)


def find_reordering_mismatches(
    table: DataFrame, log: ChangeLog, wrong_order: Sequence[str]
) -> DataFrame:
    """Report which keys differ, and how, when the log is applied in ``wrong_order``."""
    spec = log.spec
    identity_columns = quote_identifiers(log.spec.identity)
    initial_rows = table.join(log.keys(), spec.identity, "left_semi")
    expected, actual = (
        resolve_touched_rows(initial_rows, ordered_log).selectExpr(
            *identity_columns,
            f"IF({DELETED}, NULL, {struct_of(spec.columns)}) AS {alias}",
        )
        for alias, ordered_log in (
            ("_expected", log),
            ("_found", replace(log, order=wrong_order)),
        )
    )
    mismatches = expected.join(actual, spec.identity).where(
        "NOT (_expected <=> _found)"
    )
    return mismatches.selectExpr(
        *identity_columns,
        f"{compare.verdict('_expected', '_found')} AS verdict",
        f"{compare.differing_columns('_expected', '_found', spec)} AS differing_columns",
    )


def to_keyed_structs(table: DataFrame, spec: TableSpec, alias: str) -> DataFrame:
    """Select the identity columns and a row struct, which is null if unmatched in an outer join."""
    row_struct = f"{struct_of(spec.columns)} AS {alias}"
    return spec.aliased(table).selectExpr(*quote_identifiers(spec.identity), row_struct)


def _aggregate_key_state(
    log: ChangeLog, starting_rows: DataFrame | None = None
) -> DataFrame:
    """Aggregate the log to one row per key with the state needed to compute its final row.

    The state is ``_was_deleted``, the first insert after the last delete as ``_inserted``
    (at, row), and each column's last assignment as ``_last_<column>`` (at, value). A starting row
    is stored as ``_start``, with the same schema as an insert and an all-null position that sorts
    before every change.
    """
    spec = log.spec
    last_deletes = aggregate(
        log.rows.where("op = 'D'"), spec.identity, _deleted_at=f"max({log.position})"
    )
    columns = [
        *quote_identifiers([*spec.identity, *spec.values]),
        f"{log.position} AS _at",
        "op",
    ]
    inserts = log.rows.where("op = 'I'").selectExpr(*columns)
    updates_and_deletes = log.where("op IN ('U', 'D')").decoded()
    union_inputs = [
        updates_and_deletes.selectExpr(
            *columns, "IF(op = 'U', assigned, NULL) AS assigned"
        ),
        lookup_join(inserts, last_deletes, spec.identity, "left")
        .where("_deleted_at IS NULL OR _at > _deleted_at")
        .drop("_deleted_at"),
    ]
    row_struct = f"{struct_of(spec.columns)} AS row"
    agg_exprs = {
        "_was_deleted": "bool_or(op <=> 'D')",
        "_inserted": f"min(IF(op = 'I', struct(_at AS at, {row_struct}), NULL))",
    }
    if starting_rows is not None:
        union_inputs.append(starting_rows.select(*spec.identity, *spec.values))
        null_position = named_struct(
            {name: f"_at.{name}" for name in log.order_columns or ["seq"]}
        )
        agg_exprs["_start"] = (
            f"first(IF(op IS NULL, struct({null_position} AS at, {row_struct}), NULL), true)"
        )
    return aggregate(
        union_all(union_inputs),
        spec.identity,
        **agg_exprs,
        **_last_assignment_exprs(spec),
    )


def _last_assignment_exprs(spec: TableSpec) -> dict[str, str]:
    return {
        f"_last_{c}": f"max(IF(assigned.`{c}`, struct(_at AS at, `{c}` AS value), NULL))"
        for c in spec.values
    }


def _updated_value_exprs(base_row: str, spec: TableSpec) -> dict[str, str]:
    """Build expressions that apply later updates to the non-key values of an (at, row) struct."""
    return {
        c: f"IF(`_last_{c}`.at > {base_row}.at, `_last_{c}`.value, {base_row}.row.`{c}`)"
        for c in spec.values
    }


def _ordered_select_exprs(spec: TableSpec, value_exprs: dict[str, str]) -> list[str]:
    return [
        f"{value_exprs.get(c, f'`{c}`')} AS `{c}`" for c in (*spec.scope, *spec.columns)
    ]
