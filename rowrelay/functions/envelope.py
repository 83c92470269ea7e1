"""Message type and contract names for message envelopes."""

from __future__ import annotations

from rowrelay.functions.sql import case_when, literal
from rowrelay.spec import TableSpec

VERSION = 1

# Maps each operation code to the name used in message types and contracts.
OPERATIONS = {"I": "Insert", "U": "Update", "D": "Delete"}
CONTRACTS = {op: f"{op_name}Contract" for op, op_name in OPERATIONS.items()}

# Schema messages use the same name for both their type and their contract.
SCHEMA_SYNC = "SchemaSync"


def get_message_types(spec: TableSpec) -> dict[str, str]:
    """Return the table's message type for each operation code."""
    return {op: spec.row_tag + op_name for op, op_name in OPERATIONS.items()}


def envelope_columns(spec: TableSpec) -> list[str]:
    """Derive ``message_type`` and ``contract_name`` from ``op``; both are null if it is unknown."""
    names_by_column = {
        "message_type": get_message_types(spec),
        "contract_name": CONTRACTS,
    }
    return [
        f"{case_when('op', {op: literal(name) for op, name in names_by_op.items()})} AS {column}"
        for column, names_by_op in names_by_column.items()
    ]
