"""Pure-Python reference implementation that replicates messages and changes sequentially."""

from __future__ import annotations

from collections.abc import Iterable
from functools import cache

from rowrelay.functions.types import BINARY, INT
from rowrelay.sales import ORDERS, PUBLISHED_SPECS
from rowrelay.sources.tables import SNAPSHOT_FILES
from rowrelay.spec import TableSpec
from tests.support import messages as wire
from tests.support.datasets import Dataset, select_fields

MESSAGE_TYPES = {"SchemaSync": (None, "SchemaSync")} | {
    spec.row_tag + operation: (spec, f"{operation}Contract")
    for spec in PUBLISHED_SPECS
    for operation in ("Insert", "Update", "Delete")
}


def position(change: dict) -> tuple:
    return change["commit_ts"], change["publisher_id"], change["seq"]


def get_effective_layout(
    catalog: list[dict], row: dict, table_name: str
) -> dict[str, int]:
    publisher_columns = [c for c in catalog if c["publisher_id"] == row["publisher_id"]]
    from_seq = max(
        (c["from_seq"] for c in publisher_columns if c["from_seq"] <= row["seq"]),
        default=None,
    )
    return {
        c["column_name"]: c["column_id"]
        for c in publisher_columns
        if c["from_seq"] == from_seq
        and c["table_name"] == table_name
        and c["is_published"]
    }


def get_assigned_columns(
    spec: TableSpec, mask: bytes | None, layout: dict[str, int]
) -> list[str]:
    source_names = {
        name
        for name, column_id in layout.items()
        if wire.is_column_set(mask, column_id)
    }
    return [
        column for column in spec.values if spec.source_name(column) in source_names
    ]


def apply_changes_sequentially(
    spec: TableSpec,
    snapshot: list[dict],
    changes: Iterable[tuple[str, dict, list[str]]],
) -> list[dict]:
    """Apply (op, row, assigned columns) changes to the snapshot and return the resulting rows."""
    table = {row[spec.sole_key]: dict(row) for row in snapshot}
    for op, row, assigned_columns in changes:
        key = row[spec.sole_key]
        if op == "I":
            table.setdefault(key, select_fields(row, *spec.columns))
        elif op == "D":
            table.pop(key, None)
        elif op == "U" and key in table:
            table[key] |= select_fields(row, *assigned_columns)
    return list(table.values())


def apply_order_changes(dataset: Dataset, changes: list[dict]) -> list[dict]:
    """Deduplicate flat change log rows and apply them to the orders snapshot in commit order."""
    catalog = dataset.table("column_catalog")
    deduplicated = {
        (*position(change), change["order_id"]): change for change in changes
    }
    ordered_changes = (
        (
            c["op"],
            c,
            get_assigned_columns(
                ORDERS, c["mask"], get_effective_layout(catalog, c, ORDERS.name)
            ),
        )
        for _, c in sorted(deduplicated.items())
    )
    return apply_changes_sequentially(
        ORDERS, dataset.table("sales_orders"), ordered_changes
    )


@cache
def verdicts(dataset: Dataset) -> list[dict]:
    return validate_messages(dataset.table("queue_messages"))


def validate_messages(queue: list[dict], follow_renames: bool = False) -> list[dict]:
    """Deduplicate and sort messages by publisher and seq, adding ``reason`` and parsed content."""
    deduplicated = {}
    for row in sorted(queue, key=lambda row: row["queue_id"]):
        deduplicated.setdefault((row["publisher_id"], row["seq"]), dict(row))
    schema_registry, original_names = {}, {}
    for (publisher, seq), message in sorted(deduplicated.items()):
        message["spec"] = spec = MESSAGE_TYPES.get(message["message_type"], (None,))[0]
        message["root"] = wire.parse_xml(message["payload"])
        layouts, names_by_table = schema_registry.get(
            publisher, {}
        ), original_names.get(publisher, {})
        message["originals"] = names_by_table.get(spec and spec.name, {})
        message["layout"] = _restore_original_names(
            layouts.get(spec and spec.name, {}), message["originals"]
        )
        message["reason"] = _get_rejection_reason(message)
        if "tables" in message:
            original_names[publisher] = {
                table: _resolve_original_names(
                    seq, layout, layouts.get(table, {}), names_by_table.get(table, {})
                )
                for table, layout in message["tables"].items()
                if follow_renames
            }
            schema_registry[publisher] = message["tables"]
    return [message for _, message in sorted(deduplicated.items())]


def filter_accepted(messages: list[dict], spec: TableSpec | None) -> list[dict]:
    """Return a table's accepted messages, or the accepted schema messages if ``spec`` is None."""
    return [m for m in messages if m["reason"] is None and m["spec"] is spec]


def replica(
    dataset: Dataset, spec: TableSpec, messages: list[dict] | None = None
) -> list[dict]:
    """Apply validated messages (by default the whole queue) to the table's snapshot."""
    messages = verdicts(dataset) if messages is None else messages
    changes = (
        (m["op"], row, get_assigned_columns(spec, m["mask"], m["layout"]))
        for m in sorted(filter_accepted(messages, spec), key=position)
        for row in m["rows"]
    )
    return apply_changes_sequentially(
        spec, dataset.table(SNAPSHOT_FILES[spec.name]), changes
    )


def widened(dataset: Dataset, spec: TableSpec, messages: list[dict]) -> list[dict]:
    """Return ``replica`` rows plus the raw values of published columns missing from the spec."""
    known_columns = {*map(spec.source_name, spec.columns), *spec.never_sent}
    added_by_key = {
        row[spec.sole_key]: {} for row in dataset.table(SNAPSHOT_FILES[spec.name])
    }
    for m in sorted(filter_accepted(messages, spec), key=position):
        added_ids = {
            name: column_id
            for name, column_id in m["layout"].items()
            if name not in known_columns
        }
        for row, raw_values in zip(m["rows"], parse_row_elements(m), strict=True):
            key = row[spec.sole_key]
            if m["op"] == "I":
                added_by_key.setdefault(
                    key, {name: raw_values.get(name) for name in added_ids}
                )
            elif m["op"] == "D":
                added_by_key.pop(key, None)
            elif key in added_by_key:
                added_by_key[key] |= {
                    n: raw_values.get(n)
                    for n in added_ids
                    if wire.is_column_set(m["mask"], added_ids[n])
                }
    rows = replica(dataset, spec, messages)
    return [row | {"added_columns": added_by_key[row[spec.sole_key]]} for row in rows]


def registry(messages: list[dict]) -> list[dict]:
    latest_schemas = {m["publisher_id"]: m for m in filter_accepted(messages, None)}
    return [
        select_fields(
            m,
            "publisher_id",
            table_name=table,
            column_name=name,
            column_id=column_id,
            schema_seq=m["seq"],
        )
        for m in latest_schemas.values()
        for table, layout in m["tables"].items()
        for name, column_id in layout.items()
    ]


DEAD_LETTER_COLUMNS = ("publisher_id", "seq", "message_type", "reason", "payload")


def dead_letters(messages: list[dict]) -> list[dict]:
    return [select_fields(m, *DEAD_LETTER_COLUMNS) for m in messages if m["reason"]]


def parse_row_elements(message: dict) -> list[dict[str, str]]:
    elements = wire.get_child_elements(message["root"], message["spec"].row_tag)
    return [
        _restore_original_names(wire.attributes(element), message["originals"])
        for element in elements
    ]


def parse_message_rows(message: dict) -> str | None:
    """Set the message's ``mask`` and ``rows`` in place, returning a rejection reason if invalid."""
    spec = message["spec"]
    if any(
        spec.source_name(spec.sole_key) not in raw_values
        for raw_values in parse_row_elements(message)
    ):
        return "null_key"
    try:
        message["mask"] = wire.decode(
            wire.attributes(message["root"]).get("__mask__"), BINARY
        )
        message["rows"] = [
            wire.decode_row(spec, raw_values)
            for raw_values in parse_row_elements(message)
        ]
    except ValueError:
        return "bad_value"
    keys = {row[spec.sole_key] for row in message["rows"]}
    return "duplicate_key" if len(keys) < len(message["rows"]) else None


def _resolve_original_names(
    seq: int, layout: dict, previous_layout: dict, original_names: dict
) -> dict[str, tuple[int, str]]:
    """Map each current column name to the (seq, name) with which it was first published."""
    removed_by_id = {
        previous_layout[name]: name
        for name in sorted(previous_layout, reverse=True)
        if name not in layout
    }
    previous_names = {
        name: name if name in previous_layout else removed_by_id.get(layout[name])
        for name in layout
    }
    return {
        name: original_names.get(previous_names[name], (seq, name)) for name in layout
    }


def _restore_original_names(values: dict, original_names: dict) -> dict:
    current_names = {}
    for (seq, original), name in sorted(
        (origin, name) for name, origin in original_names.items()
    ):
        current_names[
            f"{original}@{seq}" if original in current_names else original
        ] = name
    unmapped = {
        name: values[name]
        for name in values.keys() - original_names.keys() - current_names.keys()
    }
    return unmapped | {
        original: values[name]
        for original, name in current_names.items()
        if name in values
    }


def _get_rejection_reason(message: dict) -> str | None:
    spec, root = message["spec"], message["root"]
    if message["message_type"] not in MESSAGE_TYPES:
        return "unknown_type"
    if message["contract_name"] != MESSAGE_TYPES[message["message_type"]][1]:
        return "wrong_contract"
    if root is None:
        return "malformed"
    if root.tagName != (spec.root_tag if spec else "Tables"):
        return "wrong_root"
    if spec is None:
        return _parse_schema_message(message)
    header = wire.attributes(root)
    message["op"] = header.get("__operation__")
    if header.get("v") != "1":
        return "unsupported_version"
    if message["op"] not in ("I", "U", "D"):
        return "unknown_operation"
    if message["op"] == "U" and not message["layout"]:
        return "no_schema"
    return parse_message_rows(message)


def _parse_schema_message(message: dict) -> str | None:
    if any(
        not table.hasAttribute("name")
        for table in wire.get_child_elements(message["root"], "Table")
    ):
        return "bad_schema"
    tables = {}
    for table, name, raw_id in wire.extract_schema_columns(message["root"]):
        try:
            column_id = wire.decode(raw_id or "", INT)
        except ValueError:
            return "bad_schema"
        if name is None or column_id < 1 or name in tables.setdefault(table, {}):
            return "bad_schema"
        tables[table][name] = column_id
    message["tables"] = tables
    return None
