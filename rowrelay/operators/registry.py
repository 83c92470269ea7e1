"""The column registry: each publisher's current column ids and their history."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rowrelay.functions.sql import quote_identifiers
from rowrelay.operators.frames import aggregate, add_columns
from rowrelay.operators.layouts import Layouts
from rowrelay.operators.ordered import SlicedWindow, next_non_null, previous_non_null
from rowrelay.sources.scratch import checkpoint_with_count


def get_latest_versions(layouts: Layouts) -> DataFrame:
    """Return the layout version with the highest seq for each publisher."""
    agg_exprs = {"from_seq": "max(from_seq)", "columns": "max_by(columns, from_seq)"}
    return aggregate(layouts.versions, layouts.owner, **agg_exprs)


def get_current_registry(layouts: Layouts) -> DataFrame:
    """Return one row per column of each publisher's latest version, with that version's seq."""
    return get_latest_versions(layouts).selectExpr(
        *quote_identifiers(layouts.owner), "inline(columns)", "from_seq AS schema_seq"
    )


def with_previous_columns(layouts: Layouts) -> DataFrame:
    """Add ``previous_columns`` from the publisher's preceding version (empty for the first)."""
    window = SlicedWindow.sampled(
        layouts.versions, layouts.owner, "from_seq", layouts.count
    )
    versions = window.scan(layouts.versions, _previous=previous_non_null("columns"))
    return add_columns(versions, previous_columns="coalesce(_previous, array())").drop(
        "_previous"
    )


def build_registry_history(layouts: Layouts) -> DataFrame:
    """Return one row per column id and seq validity interval, with why the interval ended."""
    column_key = [*layouts.owner, "table_name", "column_name", "column_id"]
    added_or_removed = "concat(array_except(columns, previous_columns), array_except(previous_columns, columns))"
    column_exists = "exists(columns, _c -> _c.table_name = table_name AND _c.column_name = column_name)"
    events, event_count = checkpoint_with_count(
        with_previous_columns(layouts)
        .where("columns != previous_columns")
        .selectExpr("*", f"inline({added_or_removed})")
        .selectExpr(
            *quote_identifiers(column_key),
            "from_seq",
            "array_contains(columns, struct(table_name, column_name, column_id)) AS _begins",
            f"IF({column_exists}, 'renumbered', 'dropped') AS _cause",
        )
    )
    intervals = SlicedWindow.sampled(events, column_key, "from_seq", event_count).scan(
        events, _end=next_non_null("struct(from_seq, _cause)")
    )
    return intervals.where("_begins").selectExpr(
        *quote_identifiers(column_key[:-1]),
        "from_seq AS valid_from_seq",
        "_end.from_seq AS valid_to_seq",
        "column_id",
        "_end._cause AS ended_by",
    )
