"""Flat change logs: one row per changed key, with its operation and log position."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame

from rowrelay.functions import envelope
from rowrelay.functions.sql import (
    first_matching_label,
    literal_list,
    named_struct,
    quote_identifiers,
    struct_of,
)
from rowrelay.operators.frames import add_columns
from rowrelay.operators.layouts import (
    Layouts,
    column_ids_expr,
    layout_expr,
    with_assigned_flags,
)
from rowrelay.operators.ordered import SlicedWindow, group_total, running_sum
from rowrelay.spec import TableSpec

# Changes are sorted by whichever of these columns are present in the log.
LOG_ORDER = ("commit_ts", "publisher_id", "seq", "statement_id", "part")

HAS_KNOWN_OP = f"op IN ({literal_list(envelope.OPERATIONS)})"


@dataclass(frozen=True)
class ChangeLog:
    """Changes to one table. Rows may be duplicated and in any order.

    Attributes:
        rows: The table's columns, ``op`` (I, U or D) and the log's ordering columns.
        layouts: Used to decode each update's ``mask``, looked up by ``publisher_id`` and ``seq``.
            If None, updates use ``assigned``, a struct with a boolean for each non-key column.
        order: The columns that determine the order in which changes are applied.
    """

    spec: TableSpec
    rows: DataFrame
    layouts: Layouts | None = None
    order: Sequence[str] = LOG_ORDER

    @property
    def order_columns(self) -> list[str]:
        available_columns = self.rows.columns
        return [column for column in self.order if column in available_columns]

    @property
    def position(self) -> str:
        """A struct expression that sorts in log order. An unordered log has one change per key."""
        return (
            struct_of(self.order_columns) if self.order_columns else "struct(0 AS seq)"
        )

    def where(self, condition: Column | str) -> ChangeLog:
        return replace(self, rows=self.rows.where(condition))

    def only(self, *value_columns: str) -> ChangeLog:
        """Return the same changes with the spec restricted to the key and ``value_columns``."""
        return replace(self, spec=self.spec.only(*value_columns))

    def updates(self) -> ChangeLog:
        return self.where("op = 'U'")

    def keys(self) -> DataFrame:
        """Return the distinct keys affected by the changes."""
        return self.rows.select(*self.spec.identity).distinct()

    def distinct(self, with_values: bool = True) -> ChangeLog:
        """Deduplicate the changes. Dropping the value columns first greatly reduces the shuffle."""
        rows = self.rows if with_values else self.rows.drop(*self.spec.values)
        return replace(self, rows=rows.distinct())

    def decoded(self, columns: Sequence[str] | None = None) -> DataFrame:
        """Return the rows with ``has_layout`` and ``assigned`` for ``columns`` (default: non-key)."""
        if self.layouts is None:
            return add_columns(self.rows, has_layout="true")
        rows = self.layouts.attach(self.rows, column_ids=column_ids_expr(self.spec))
        rows = with_assigned_flags(
            rows, self.spec, self.spec.values if columns is None else columns
        )
        return add_columns(rows, has_layout="column_ids IS NOT NULL").drop("column_ids")

    def self_contained(self) -> ChangeLog:
        """Decode the changes with a known operation, keeping only the columns needed to apply them."""
        columns = [
            *self.spec.scope,
            *self.order_columns,
            "op",
            "assigned",
            *self.spec.columns,
        ]
        return replace(
            self, rows=self.where(HAS_KNOWN_OP).decoded().select(*columns), layouts=None
        )


def all_assigned_flags(spec: TableSpec, value: bool = True) -> str:
    """Build the ``assigned`` struct for an insert, or for a delete if ``value`` is False."""
    return named_struct(dict.fromkeys(spec.values, str(value)))


def find_invalid_changes(log: ChangeLog) -> DataFrame:
    """Return the distinct changes that cannot be applied, each with a ``reason``."""
    rows = log.rows
    reasons = {"unknown_operation": f"NOT {HAS_KNOWN_OP}"}
    if log.layouts is not None:
        rows = log.layouts.attach(
            rows, has_layout=f"{layout_expr(log.spec)} IS NOT NULL"
        )
        reasons["no_schema"] = "op = 'U' AND has_layout IS NOT TRUE"
    invalid = add_columns(rows, reason=first_matching_label(reasons)).where(
        "reason IS NOT NULL"
    )
    return invalid.drop("has_layout").distinct()


def with_envelope_columns(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Add ``version``, plus the ``message_type`` and ``contract_name`` derived from ``op``."""
    return df.selectExpr(
        "*", f"{envelope.VERSION} AS version", *envelope.envelope_columns(spec)
    )


def assign_lanes(log: ChangeLog, num_lanes: int) -> DataFrame:
    """Hash-partition distinct changes by key, adding ``lane``, ``lane_position`` and ``lane_size``.

    All changes to a key share a lane, so lanes can be applied in parallel.
    """
    identity = log.spec.identity
    lane_exprs = {
        "lane": f"CAST(pmod(xxhash64({', '.join(quote_identifiers(identity))}), {num_lanes}) AS INT)",
        "_place": struct_of([*log.order_columns, *identity]),
    }
    window = SlicedWindow.sampled(
        add_columns(log.rows, **lane_exprs), ["lane"], "_place"
    )
    changes = log.distinct(with_values=False).rows
    numbered = window.scan(
        add_columns(changes, **lane_exprs),
        lane_position=running_sum("1"),
        lane_size=group_total("1"),
    )
    return numbered.select(*changes.columns, "lane", "lane_position", "lane_size")
