"""Strict parsing of JSON objects with ``from_json``."""

from __future__ import annotations

from collections.abc import Sequence

from rowrelay.functions.sql import named_struct


def parse_string_fields(text: str, field_names: Sequence[str]) -> str:
    """Parse the given top-level fields into a struct. Fields that are not JSON strings are null.

    The struct is null unless the whole text is a single JSON object. ``from_json`` ignores
    trailing content, so the text is wrapped in an array and followed by a sentinel holding its
    hash. The sentinel is parsed as the second element only if nothing else follows the object.
    """
    sentinel = f"CAST(xxhash64({text}) AS STRING)"
    fields_ddl = ", ".join(f"`{name}`: VARIANT" for name in field_names)
    parsed = (
        f"""from_json(concat('[', {text}, ',{{"_mark":"', {sentinel}, '"}}]'),"""
        f" 'ARRAY<STRUCT<{fields_ddl}, _mark: STRING>>',"
        " map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false'))"
    )
    field_exprs = {
        name: _variant_string_or_null(f"get(_pair, 0).`{name}`") for name in field_names
    }
    is_single_object = f"size(_pair) = 2 AND get(_pair, 1)._mark = {sentinel}"
    return f"transform(array({parsed}), _pair -> IF({is_single_object}, {named_struct(field_exprs)}, NULL))[0]"


def _variant_string_or_null(variant: str) -> str:
    return (
        f"IF(schema_of_variant({variant}) = 'STRING', CAST({variant} AS STRING), NULL)"
    )
