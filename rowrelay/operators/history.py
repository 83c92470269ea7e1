"""Change log replay: per-change outcomes, row versions, audit trails and write conflicts."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DataType, TimestampNTZType

from rowrelay.functions import times
from rowrelay.functions.sql import (
    any_of,
    first_matching_label,
    literal,
    named_struct,
    quote_identifiers,
)
from rowrelay.operators.changelog import HAS_KNOWN_OP, ChangeLog, all_assigned_flags
from rowrelay.operators.frames import add_columns, union_all
from rowrelay.operators.ordered import (
    SlicedWindow,
    next_non_null,
    previous_non_null,
    running_sum,
)
from rowrelay.sources.scratch import checkpoint
from rowrelay.spec import TableSpec


def classify_change_outcomes(table: DataFrame, log: ChangeLog) -> DataFrame:
    """Label each distinct change with its ``outcome``: how it was applied or why it was skipped."""
    log, window = _prepare_key_ordering(log)
    spec = log.spec
    changes = add_columns(
        log.decoded(), _assigns=any_of(f"assigned.`{c}`" for c in spec.values)
    )
    changes = changes.select(
        *spec.identity, *log.order_columns, "op", "has_layout", "_assigns"
    )
    steps = _build_steps(table.select(*spec.identity), changes, log, window)
    outcome = first_matching_label(
        {
            "unknown_operation": f"NOT {HAS_KNOWN_OP}",
            "key_exists": "op = 'I' AND _existed",
            "inserted": "op = 'I'",
            "no_schema": "op = 'U' AND NOT has_layout",
            "key_missing": "NOT _existed",
            "deleted": "op = 'D'",
            "nothing_assigned": "NOT _assigns",
            "updated": "true",
        }
    )
    return steps.where("_is_change").selectExpr(
        *quote_identifiers([*log.order_columns, *spec.identity]),
        "op",
        f"{outcome} AS outcome",
    )


def build_row_versions(table: DataFrame, log: ChangeLog) -> DataFrame:
    """Build SCD Type 2 history: every row version, numbered per key, with its commit time range."""
    log, window = _prepare_key_ordering(log)
    spec = log.spec
    new_values = {
        c: f"IF(assigned.`{c}`, `{c}`, `_old_{c}`.value)" for c in spec.values
    }
    has_changed = any_of(
        f"assigned.`{c}` AND NOT (`{c}` <=> `_old_{c}`.value)" for c in spec.values
    )
    states = _build_effective_steps(table, log, window).selectExpr(
        *quote_identifiers(spec.identity),
        *(f"{value} AS `{c}`" for c, value in new_values.items()),
        "_at",
        "op",
        f"{has_changed} AS _alters",
    )
    versions = window.scan(
        checkpoint(states).where("op != 'U' OR _alters").drop("_alters"),
        version_number=running_sum("IF(op = 'D', 0, 1)"),
        _next=next_non_null("struct(_at.commit_ts AS commit_ts, op)"),
    )
    return versions.where("op != 'D'").selectExpr(
        "version_number",
        "_at.commit_ts AS valid_from",
        "_next.commit_ts AS valid_to",
        "_next.op AS ended_by",
        *quote_identifiers([*spec.scope, *spec.columns]),
    )


def build_audit_trail(table: DataFrame, log: ChangeLog) -> DataFrame:
    """Return one row per update and changed column, with the old and new values as strings."""
    spec = log.spec
    updates = _build_effective_steps(table, *_prepare_key_ordering(log)).where(
        "op = 'U'"
    )
    writes = _unpivot_assigned_columns(
        updates, spec, old_value="`_old_{}`.value", new_value="`{}`"
    )
    return writes.where("NOT (old_value <=> new_value)").select(
        *spec.identity, "_at.*", "column_name", "old_value", "new_value"
    )


def find_write_conflicts(log: ChangeLog, within_seconds: int = 60) -> DataFrame:
    """Find updates that overwrite a column value another publisher set within ``within_seconds``."""
    updates, window = _prepare_key_ordering(log.updates())
    spec = log.spec
    writes = _unpivot_assigned_columns(
        add_columns(updates.decoded(), _at=log.position), spec, _value="`{}`"
    )
    cell_key = [*spec.identity, "column_name"]
    # A duplicate change sorts directly after the original, so it never counts as a conflict.
    writes = replace(window, group=cell_key).scan(
        writes, _old=previous_non_null("struct(_at, _value)")
    )
    conflicts = writes.where(
        "_old._at.publisher_id != _at.publisher_id AND NOT (_old._value <=> _value)"
        f" AND _at.commit_ts - _old._at.commit_ts <= INTERVAL '{within_seconds}' SECOND"
    )
    overwritten_columns = [
        f"_old._at.{name} AS overwritten_{name}" for name in log.order_columns
    ]
    return conflicts.selectExpr(
        *quote_identifiers(cell_key), "_at.*", *overwritten_columns
    )


def _prepare_key_ordering(log: ChangeLog) -> tuple[ChangeLog, SlicedWindow]:
    window = SlicedWindow.sampled(
        add_columns(log.rows, _at=log.position), log.spec.identity, "_at"
    )
    return replace(log, rows=window.thin(log.rows)), window


def _build_steps(
    table: DataFrame, changes: DataFrame, log: ChangeLog, window: SlicedWindow
) -> DataFrame:
    """Union the distinct changes with the table's rows, as initial inserts, and add ``_existed``.

    A key exists after any insert, even an ignored one, so only the last insert or delete matters.
    """
    steps = union_all(
        [
            add_columns(changes, _is_change="true"),
            add_columns(table, _is_change="false", op="'I'"),
        ]
    )
    exists_after = "CASE op WHEN 'I' THEN true WHEN 'D' THEN false END"
    steps = window.scan_distinct(
        add_columns(steps, _at=log.position), _exists=previous_non_null(exists_after)
    )
    return add_columns(steps, _existed="_exists IS TRUE")


def _build_effective_steps(
    table: DataFrame, log: ChangeLog, window: SlicedWindow
) -> DataFrame:
    """Return the applied steps, with each column's previously written value as ``_old_<name>``."""
    changes = log.where(HAS_KNOWN_OP).decoded()
    effective = _build_steps(table, changes, log, window).where(
        "_existed != (op = 'I')"
    )
    assigned_expr = f"CASE op WHEN 'I' THEN {all_assigned_flags(log.spec)} WHEN 'U' THEN assigned END"
    effective = effective.withColumn("assigned", F.expr(assigned_expr))
    previous_values = {
        f"_old_{c}": previous_non_null(
            f"IF(assigned.`{c}`, struct(`{c}` AS value), NULL)"
        )
        for c in log.spec.values
    }
    return window.scan(effective, **previous_values)


def _unpivot_assigned_columns(
    updates: DataFrame, spec: TableSpec, /, **templates: str
) -> DataFrame:
    """Unpivot to one row per update and assigned column.

    Each of ``templates`` is formatted with the column name and output as a string column.
    """

    def build_struct(column: str) -> str:
        data_type = spec.type_of(column)
        exprs = {
            name: _cast_to_string(template.format(column), data_type)
            for name, template in templates.items()
        }
        fields = named_struct(
            {"column_name": literal(spec.source_name(column))} | exprs
        )
        return f"IF(assigned.`{column}`, {fields}, NULL)"

    unpivot_expr = f"inline(array({', '.join(map(build_struct, spec.values))}))"
    return updates.selectExpr(
        *quote_identifiers(spec.identity), "_at", unpivot_expr
    ).where("column_name IS NOT NULL")


def _cast_to_string(expr: str, data_type: DataType) -> str:
    match data_type:
        case TimestampNTZType():
            return times.format_timestamp_micros(expr)
        case BinaryType():
            return f"hex({expr})"
    return f"CAST({expr} AS STRING)"
