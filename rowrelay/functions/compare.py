"""Exact, null-safe row comparison: null equals null and differs from every other value."""

from __future__ import annotations

from collections.abc import Sequence

from rowrelay.functions.sql import all_matching_labels, first_matching_label
from rowrelay.spec import TableSpec


def checksum(columns: Sequence[str]) -> str:
    """Compute a 64-bit row checksum. ``xxhash64`` skips nulls, so null flags are hashed too."""
    return f"xxhash64({', '.join(f'`{column}` IS NULL, `{column}`' for column in columns)})"


def flagged_column_names(flags: str, spec: TableSpec) -> str:
    """Return the source names of the non-key columns set in the ``flags`` struct, in order."""
    return all_matching_labels(
        {spec.source_name(c): f"{flags}.`{c}`" for c in spec.values}
    )


def verdict(expected: str, actual: str) -> str:
    """Classify as ``missing``, ``extra``, ``match`` or ``differs``. Null means an absent row."""
    return first_matching_label(
        {
            "match": f"{expected} <=> {actual}",
            "missing": f"{actual} IS NULL",
            "extra": f"{expected} IS NULL",
            "differs": "true",
        }
    )


def differing_columns(expected: str, actual: str, spec: TableSpec) -> str:
    """Return the source names of columns that differ in two row structs; empty if either is null."""
    names = all_matching_labels(
        {
            spec.source_name(c): f"NOT ({expected}.`{c}` <=> {actual}.`{c}`)"
            for c in spec.values
        }
    )
    return f"IF({expected} IS NULL OR {actual} IS NULL, array(), {names})"
