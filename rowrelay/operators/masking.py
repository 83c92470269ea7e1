"""Encode, decode, translate and audit update masks across publisher layouts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rowrelay.functions import masks
from rowrelay.functions.sql import first_matching_label, quote_identifiers
from rowrelay.operators.changelog import ChangeLog
from rowrelay.operators.frames import aggregate, add_columns
from rowrelay.operators.layouts import (
    Layouts,
    column_ids_expr,
    lookup_column_ids,
    layout_expr,
)


def encode_masks(statements: DataFrame, layouts: Layouts) -> DataFrame:
    """Add ``column_ids`` and ``mask`` from ``set_columns``. Both are null without a layout."""
    rows = add_columns(
        layouts.attach(statements, _layouts="layouts"), _layout="_layouts[table_name]"
    )
    rows = add_columns(
        rows,
        column_ids=f"IF(_layout IS NULL, NULL, {lookup_column_ids('_layout', 'set_columns')})",
    )
    mask = masks.encode("column_ids", "array_max(map_values(_layout))")
    return add_columns(rows, mask=mask).drop("_layouts", "_layout")


def decode_masks(log: ChangeLog) -> DataFrame:
    """Return one row per distinct update and layout column whose mask bit is set.

    Columns that do not exist in the replica are included.
    """
    key_columns = _change_key_columns(log)
    updates = log.layouts.attach(
        _distinct_updates(log).rows, _layout=layout_expr(log.spec)
    )
    return (
        add_columns(updates, _mask_bytes=masks.mask_to_bytes("mask"))
        .selectExpr(
            *key_columns, "_mask_bytes", "explode(_layout) AS (column_name, column_id)"
        )
        .where(masks.is_bit_set("_mask_bytes", "column_id"))
        .drop("_mask_bytes")
    )


def pivot_masks(log: ChangeLog) -> DataFrame:
    """Return each distinct update with ``has_layout`` and a 0/1 ``set_<column>`` per column."""
    columns = log.spec.columns
    flags = [f"CAST(assigned.`{c}` AS INT) AS `set_{c}`" for c in columns]
    updates = _distinct_updates(log).decoded(columns)
    return updates.selectExpr(*_change_key_columns(log), "has_layout", *flags)


def translate_masks(log: ChangeLog) -> DataFrame:
    """Re-encode each distinct update's mask using the replica's 1-based column positions as ids."""
    spec = log.spec
    bits = [
        (
            f"IF(assigned.`{column}`, {1 << index % 8}, 0)"
            if column in spec.values
            else "0"
        )
        for index, column in enumerate(spec.columns)
    ]
    hex_bytes = [
        f"lpad(hex({' | '.join(bits[offset : offset + 8])}), 2, '0')"
        for offset in range(0, len(bits), 8)
    ]
    mask = f"IF(has_layout, unhex(concat({', '.join(hex_bytes)})), NULL)"
    return (
        _distinct_updates(log)
        .decoded()
        .selectExpr(*_change_key_columns(log), f"{mask} AS replica_mask")
    )


def find_unmapped_bits(log: ChangeLog) -> DataFrame:
    """Summarize set mask bits that map to no replica column, by publisher, column id and cause."""
    spec = log.spec
    updates = log.layouts.attach(
        _distinct_updates(log).rows.where("mask IS NOT NULL"),
        _layout_ids=f"map_values({layout_expr(spec)})",
        _replica_ids=f"array_compact({column_ids_expr(spec)})",
    )
    cause = first_matching_label(
        {
            "no_layout": "_layout_ids IS NULL",
            "unregistered": "NOT array_contains(_layout_ids, column_id)",
            "not_in_replica": "NOT array_contains(_replica_ids, column_id)",
        }
    )
    candidate_bits = add_columns(updates, _mask_bytes=masks.mask_to_bytes("mask"))
    candidate_bits = add_columns(
        candidate_bits,
        column_id=f"explode({masks.candidate_column_ids('_mask_bytes')})",
    )
    set_bits = add_columns(
        candidate_bits.where(masks.is_bit_set("_mask_bytes", "column_id")), cause=cause
    )
    return aggregate(
        set_bits.where("cause IS NOT NULL"),
        ["publisher_id", "column_id", "cause"],
        change_count="count(*)",
        key_count=f"count(DISTINCT {', '.join(quote_identifiers(spec.identity))})",
        first_seq="min(seq)",
        last_seq="max(seq)",
    )


def _distinct_updates(log: ChangeLog) -> ChangeLog:
    return log.updates().distinct(with_values=False)


def _change_key_columns(log: ChangeLog) -> list[str]:
    return quote_identifiers(["publisher_id", "seq", *log.spec.identity])
