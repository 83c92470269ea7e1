"""Helpers for quoting and building Spark SQL expression strings."""

from __future__ import annotations

from collections.abc import Iterable, Mapping


def literal(text: str) -> str:
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
    return f"'{escaped}'"


def literal_list(values: Iterable[str]) -> str:
    return ", ".join(map(literal, values))


def quote_identifiers(names: Iterable[str]) -> list[str]:
    return [f"`{name}`" for name in names]


def struct_of(names: Iterable[str]) -> str:
    return f"struct({', '.join(quote_identifiers(names))})"


def named_struct(fields: Mapping[str, str]) -> str:
    """Build a struct. An empty one gets a placeholder field, since Parquet cannot store it."""
    field_list = ", ".join(f"{value} AS `{name}`" for name, value in fields.items())
    return f"struct({field_list or 'false AS _none'})"


def any_of(conditions: Iterable[str]) -> str:
    return f"({' OR '.join(conditions) or 'false'})"


def case_when(expr: str, results: Mapping[str, str], otherwise: str = "NULL") -> str:
    """Build a CASE expression that maps the string value of ``expr`` through ``results``."""
    branches = " ".join(
        f"WHEN {literal(value)} THEN {result}" for value, result in results.items()
    )
    return f"CASE {expr} {branches} ELSE {otherwise} END" if results else otherwise


def first_matching_label(conditions: Mapping[str, str]) -> str:
    """Return the label of the first true condition, or null if there is none."""
    branches = " ".join(
        f"WHEN {condition} THEN {literal(label)}"
        for label, condition in conditions.items()
    )
    return f"CASE {branches} END"


def all_matching_labels(conditions: Mapping[str, str]) -> str:
    """Return an array of the labels of all true conditions, in the given order."""
    labels = [
        f"IF({condition}, {literal(label)}, '')"
        for label, condition in conditions.items()
    ]
    return f"array_remove(array({', '.join(labels) or literal('')}), '')"


def regexp_full_match(text: str, pattern: str) -> str:
    """Check whether all of ``text`` matches a regular expression."""
    return rf"({text} RLIKE r'\A(?:{pattern})\z')"
