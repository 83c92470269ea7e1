"""Change data capture from committed statements or by diffing two snapshots.

A statement is described by its *transition rows*: the before images (side ``deleted``) and after
images (side ``inserted``) of the rows it affected. Statement-level attributes, such as the
operation and column mask, are computed once per statement and then joined to the rows.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from rowrelay.functions import compare, masks
from rowrelay.functions.sql import (
    first_matching_label,
    literal,
    literal_list,
    named_struct,
    quote_identifiers,
    struct_of,
)
from rowrelay.operators.apply import to_keyed_structs
from rowrelay.operators.changelog import ChangeLog, all_assigned_flags
from rowrelay.operators.frames import aggregate, add_columns, union_all
from rowrelay.operators.joins import lookup_join
from rowrelay.operators.layouts import Layouts, lookup_column_ids, layout_expr
from rowrelay.operators.ordered import SlicedWindow, previous_non_null
from rowrelay.sources.scratch import checkpoint_with_count
from rowrelay.spec import TableSpec

STATEMENT_POSITION = "struct(commit_ts, publisher_id, seq, statement_id)"


def classify_statements(
    statements: DataFrame, transitions: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return the table's statements that affected rows, with counts, ``op`` and ``key_assigned``."""
    row_counts = aggregate(
        transitions.where("side IN ('deleted', 'inserted')"),
        ["statement_id"],
        deleted_rows="count_if(side = 'deleted')",
        inserted_rows="count_if(side = 'inserted')",
    )
    op = first_matching_label(
        {"I": "deleted_rows = 0", "D": "inserted_rows = 0", "U": "true"}
    )
    key_names = f"array({literal_list(map(spec.source_name, spec.key))})"
    return add_columns(
        filter_by_table(statements, spec).join(row_counts, "statement_id"),
        op=op,
        key_assigned=f"{op} = 'U' AND arrays_overlap(set_columns, {key_names}) IS TRUE",
    )


def derive_operations(classified: DataFrame, spec: TableSpec) -> DataFrame:
    """Derive each statement's operations: ``op``, the ``side`` holding its rows, and ``assigned``.

    An update to a key column cannot be applied by key, so it becomes a delete of the old rows and
    an insert of the new ones. Other updates assign every column they set, even if its value is
    unchanged.
    """
    exploded = add_columns(
        classified, _op="explode(IF(key_assigned, array('D', 'I'), array(op)))"
    )
    assigned_flags = {
        c: f"op = 'I' OR (op = 'U' AND array_contains(set_columns, {name}) IS TRUE)"
        for c, name in ((c, literal(spec.source_name(c))) for c in spec.values)
    }
    return add_columns(
        exploded.drop("op").withColumnRenamed("_op", "op"),
        side="IF(op = 'D', 'deleted', 'inserted')",
        assigned=named_struct(assigned_flags),
    )


def with_masks(operations: DataFrame, layouts: Layouts, spec: TableSpec) -> DataFrame:
    """Add ``mask`` to the output of ``derive_operations``, dropping rows with no active layout."""
    rows = layouts.attach(operations, _layout=layout_expr(spec)).where(
        "_layout IS NOT NULL"
    )
    set_column_ids = lookup_column_ids("_layout", "coalesce(set_columns, array())")
    rows = add_columns(
        rows, _ids=f"IF(op = 'I', map_values(_layout), {set_column_ids})"
    )
    mask = masks.encode("_ids", "array_max(map_values(_layout))")
    return add_columns(rows, mask=f"IF(op = 'D', NULL, {mask})").drop("_layout", "_ids")


def build_change_rows(
    operations: DataFrame, transitions: DataFrame, spec: TableSpec
) -> ChangeLog:
    """Join the output of ``derive_operations`` to its rows, nulling unassigned non-key columns."""
    metadata = operations.drop(
        "table_name", "set_columns", "deleted_rows", "inserted_rows", "key_assigned"
    )
    rows = transitions.select("statement_id", "side", *spec.columns)
    joined = lookup_join(rows, metadata, ["statement_id", "side"])
    metadata_columns = [column for column in metadata.columns if column != "side"]
    return ChangeLog(
        spec,
        joined.selectExpr(
            *quote_identifiers(metadata_columns), *assigned_value_exprs(spec)
        ),
    )


def capture_changes(
    statements: DataFrame, transitions: DataFrame, spec: TableSpec
) -> ChangeLog:
    """Build a change log that replays the table's statements on a replica.

    For a key update, the deletes are ordered before the inserts.
    """
    operations = derive_operations(
        classify_statements(statements, transitions, spec), spec
    )
    return build_change_rows(
        add_columns(operations, part="IF(op = 'D', 0, 1)"), transitions, spec
    )


def diff_snapshots(before: DataFrame, after: DataFrame, spec: TableSpec) -> ChangeLog:
    """Compute the minimal change log that transforms ``before`` into ``after``.

    Unlike in statement-based capture, an update assigns only the columns whose values changed.
    """
    old = to_keyed_structs(before, spec, "_old")
    new = to_keyed_structs(after, spec, "_new")
    changed_rows = old.join(new, spec.identity, "full").where("NOT (_old <=> _new)")
    changed_flags = named_struct(
        {c: f"NOT (_old.`{c}` <=> _new.`{c}`)" for c in spec.values}
    )
    assigned_flags = (
        f"CASE WHEN _old IS NULL THEN {all_assigned_flags(spec)}"
        f" WHEN _new IS NULL THEN {all_assigned_flags(spec, False)} ELSE {changed_flags} END"
    )
    # Select assigned after the values it references, or Spark infers 2^columns constraints.
    changes = changed_rows.selectExpr(
        f"{first_matching_label({'I': '_old IS NULL', 'D': '_new IS NULL', 'U': 'true'})} AS op",
        *quote_identifiers(spec.identity),
        *(f"_new.`{c}` AS `{c}`" for c in spec.values),
        f"{assigned_flags} AS assigned",
    )
    rows = changes.selectExpr(
        *quote_identifiers(spec.scope), "op", "assigned", *assigned_value_exprs(spec)
    )
    return ChangeLog(spec, rows)


def build_rollback_plan(
    statements: DataFrame, transitions: DataFrame, spec: TableSpec, since: datetime
) -> DataFrame:
    """Return the undo action, ``restore`` or ``remove``, per key touched at or after ``since``."""
    statements_to_undo = statements.where(f"commit_ts >= TIMESTAMP_NTZ'{since}'")
    per_key = aggregate(
        _build_row_images(statements_to_undo, transitions, spec),
        spec.key,
        first_statement_id="min(_at).statement_id",
        statement_count="count(*)",
        _old="min_by(_old, _at)",
    )
    return per_key.selectExpr(
        "IF(_old IS NULL, 'remove', 'restore') AS undo_action",
        "first_statement_id",
        "statement_count",
        *(f"`{c}`" if c in spec.key else f"_old.`{c}` AS `{c}`" for c in spec.columns),
    )


def check_continuity(
    initial_snapshot: DataFrame,
    statements: DataFrame,
    transitions: DataFrame,
    spec: TableSpec,
) -> DataFrame:
    """Check each before image against the key's previous after image or the initial snapshot.

    Any verdict other than ``match`` means that the row changed without being captured, for example
    in a bulk load with capture disabled, and that replicas missed the change.
    """
    images = union_all(
        [
            _build_row_images(statements, transitions, spec),
            to_keyed_structs(initial_snapshot, spec, "_new"),
        ]
    )
    images, count = checkpoint_with_count(images)
    with_previous = SlicedWindow.sampled(images, spec.key, "_at", count).scan(
        images,
        _earlier=previous_non_null(
            "struct(_at.statement_id AS statement_id, _new AS row)"
        ),
    )
    return with_previous.where("_at IS NOT NULL").selectExpr(
        *quote_identifiers(spec.key),
        "_at.statement_id",
        "_earlier.statement_id AS previous_statement_id",
        f"{compare.verdict('_earlier.row', '_old')} AS verdict",
        f"{compare.differing_columns('_earlier.row', '_old', spec)} AS differing_columns",
    )


def format_changes(
    log: ChangeLog, *leading_columns: str, name: str = "assigned_columns"
) -> DataFrame:
    """Format changes for display: ``op``, the source names of assigned columns, and the row."""
    assigned_names = compare.flagged_column_names("assigned", log.spec)
    return log.rows.selectExpr(
        *leading_columns,
        "op",
        f"{assigned_names} AS {name}",
        *quote_identifiers(log.spec.columns),
    )


def filter_by_table(statements: DataFrame, spec: TableSpec) -> DataFrame:
    return statements.where(f"table_name = {literal(spec.name)}")


def assigned_value_exprs(spec: TableSpec) -> list[str]:
    """Build select expressions for the table's columns, nulling unassigned non-key columns."""
    return [
        f"`{c}`" if c in spec.key else f"IF(assigned.`{c}`, `{c}`, NULL) AS `{c}`"
        for c in spec.columns
    ]


def _build_row_images(
    statements: DataFrame, transitions: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return nullable ``_old`` and ``_new`` row images per key and statement position ``_at``."""
    positioned_transitions = lookup_join(
        transitions.where("side IN ('deleted', 'inserted')"),
        filter_by_table(statements, spec).selectExpr(
            "statement_id", f"{STATEMENT_POSITION} AS _at"
        ),
        ["statement_id"],
    )
    image_exprs = {
        name: f"first(IF(side = '{side}', {struct_of(spec.columns)}, NULL), true)"
        for name, side in (("_old", "deleted"), ("_new", "inserted"))
    }
    return aggregate(positioned_transitions, [*spec.key, "_at"], **image_exprs)
