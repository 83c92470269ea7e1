"""Subscriber-side processing: from raw queue rows to validation results and typed changes.

``parse_messages`` parses each message once and runs the checks that need only the message itself.
``validate_messages`` adds the checks that depend on the publisher's layouts, and ``decode_changes``
explodes the accepted messages. A message is validated while it is still a single row, so it is
accepted or rejected atomically without a shuffle.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from rowrelay.functions import envelope, payloads, wire
from rowrelay.functions.sql import (
    any_of,
    case_when,
    first_matching_label,
    literal,
    literal_list,
    regexp_full_match,
    quote_identifiers,
)
from rowrelay.functions.types import BINARY, INT
from rowrelay.operators.changelog import LOG_ORDER, ChangeLog
from rowrelay.operators.frames import aggregate, add_columns
from rowrelay.operators.layouts import Layouts, column_ids_expr, with_assigned_flags
from rowrelay.sources.scratch import checkpoint_with_count
from rowrelay.spec import TableSpec

SCHEMA_HANDLER = "schema"
UNKNOWN_HANDLER = "unknown"

# A message is identified by whichever of these columns are present in the queue.
_MESSAGE_KEY = ("subscriber_id", "publisher_id", "seq", "statement_id", "part")


def message_key_columns(queue: DataFrame) -> list[str]:
    available_columns = queue.columns
    return [column for column in _MESSAGE_KEY if column in available_columns]


def deduplicate_deliveries(
    queue: DataFrame,
    message_types: Collection[str] | None = None,
    /,
    **aggregations: str,
) -> DataFrame:
    """Deduplicate by message key, keeping the delivery with the lowest ``queue_id``.

    If ``message_types`` is given, only those types are kept, and other payloads are not shuffled.
    ``aggregations`` are computed over all deliveries of each message.
    """
    key = message_key_columns(queue)
    values = {column: f"`{column}`" for column in queue.columns if column not in key}
    type_filter = (
        "true"
        if message_types is None
        else f"message_type IN ({literal_list(message_types)})"
    )
    if "payload" in values:
        values["payload"] = f"IF({type_filter}, payload, NULL)"
    first_values = {
        column: f"min_by({value}, queue_id)" for column, value in values.items()
    }
    messages = aggregate(queue, key, **first_values, **aggregations)
    return messages.where(type_filter).select(*queue.columns, *aggregations)


def route(queue: DataFrame, specs: Sequence[TableSpec]) -> DataFrame:
    """Add ``handler``, ``expected_contract`` and ``contract_ok`` based on the message type."""
    handlers = {envelope.SCHEMA_SYNC: literal(SCHEMA_HANDLER)}
    contracts = {envelope.SCHEMA_SYNC: literal(envelope.SCHEMA_SYNC)}
    for spec in specs:
        for op, message_type in envelope.get_message_types(spec).items():
            handlers[message_type] = literal(spec.name)
            contracts[message_type] = literal(envelope.CONTRACTS[op])
    expected = case_when("message_type", contracts)
    return add_columns(
        queue,
        handler=case_when("message_type", handlers, literal(UNKNOWN_HANDLER)),
        expected_contract=expected,
        contract_ok=f"(contract_name = {expected}) IS TRUE",
    )


def parse_headers(queue: DataFrame) -> DataFrame:
    """Add the header fields from each payload's root element, for any type, ignoring its rows."""
    is_byte = f"{regexp_full_match('_xml.version', '[0-9]+')} AND try_cast(_xml.version AS INT) <= 255"
    return add_columns(
        queue.withColumn("_xml", payloads.parse_payload("payload", row_tag="NULL")),
        well_formed="_xml IS NOT NULL",
        root_tag="_xml.root_tag",
        version=f"IF({is_byte}, try_cast(_xml.version AS INT), NULL)",
        operation="_xml.operation",
        header_publisher_id="_xml.publisher_id",
        mask=wire.try_decode("_xml.mask", BINARY),
        child_count="_xml.child_count",
    ).drop("_xml")


def parse_messages(
    messages: DataFrame, specs: Sequence[TableSpec], renames: str | None = None
) -> DataFrame:
    """Parse every message and run the checks that do not require a layout.

    Adds ``handler``, ``op``, ``mask``, ``rows`` (one attribute map per row, null unless the root
    tag matches the message type), the ``columns`` of a schema message, and the first
    ``header_defect`` and ``row_defect``, if any. ``renames`` is a SQL expression for a per-message
    map from attribute names to their new names, which must be distinct.
    """
    root_tags = {SCHEMA_HANDLER: literal(payloads.SCHEMA_ROOT_TAG)}
    row_tags = {SCHEMA_HANDLER: literal(payloads.SCHEMA_TABLE_TAG)}
    row_errors = {SCHEMA_HANDLER: _schema_error_expr()}
    for spec in specs:
        root_tags[spec.name] = literal(spec.root_tag)
        row_tags[spec.name] = literal(spec.row_tag)
        row_errors[spec.name] = _row_error_expr(spec)

    has_expected_root = f"_xml.root_tag = {case_when('handler', root_tags)}"
    is_change = f"handler != '{SCHEMA_HANDLER}'"
    has_known_op = f"(_xml.operation IN ({literal_list(envelope.OPERATIONS)}))"
    header_errors = {
        "unknown_type": f"handler = '{UNKNOWN_HANDLER}'",
        "wrong_contract": "NOT contract_ok",
        "malformed": "_xml IS NULL",
        "wrong_root": f"NOT ({has_expected_root})",
        "unsupported_version": f"{is_change} AND NOT (_xml.version <=> '{envelope.VERSION}')",
        "unknown_operation": f"{is_change} AND {has_known_op} IS NOT TRUE",
    }
    column_struct = (
        "struct(_c.table_name AS table_name, _c.column_name AS column_name,"
        " try_cast(_c.column_id AS INT) AS column_id)"
    )
    parsed_payload = payloads.parse_payload("payload", case_when("handler", row_tags))
    parsed = route(messages, specs).withColumn("_xml", parsed_payload)
    if renames is not None:
        renamed_rows = expr(
            f"transform(_xml.rows, _row -> {_rename_attributes('_row', renames)})"
        )
        parsed = parsed.withColumn("_xml", col("_xml").withField("rows", renamed_rows))
    return add_columns(
        parsed,
        op=f"IF({is_change}, _xml.operation, NULL)",
        mask=wire.try_decode("_xml.mask", BINARY),
        rows=f"IF({has_expected_root}, _xml.rows, NULL)",
        columns=f"transform(_xml.columns, _c -> {column_struct})",
        header_defect=first_matching_label(header_errors),
        row_defect=case_when("handler", row_errors),
    ).drop("_xml", "expected_contract", "contract_ok")


IS_VALID_SCHEMA_MESSAGE = (
    f"handler = '{SCHEMA_HANDLER}' AND coalesce(header_defect, row_defect) IS NULL"
)


def extract_layout_versions(parsed: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Return the valid schema messages in the format of ``Layouts.versions``."""
    return parsed.where(IS_VALID_SCHEMA_MESSAGE).selectExpr(
        *quote_identifiers(scope), "publisher_id", "seq AS from_seq", "columns"
    )


def extract_layouts(queue: DataFrame) -> Layouts:
    """Extract the layouts from a queue's schema messages. No other payloads are parsed."""
    schema_messages = deduplicate_deliveries(queue, [envelope.SCHEMA_SYNC])
    return Layouts(
        *checkpoint_with_count(
            extract_layout_versions(parse_messages(schema_messages, []))
        )
    )


def validate_messages(
    parsed: DataFrame, layouts: Layouts, specs: Sequence[TableSpec]
) -> DataFrame:
    """Add the ``column_ids`` in effect for each message, and the rejection ``reason``, if any."""
    id_columns = {f"_ids_{index}": spec for index, spec in enumerate(specs)}
    df = layouts.attach(
        parsed, **{name: column_ids_expr(spec) for name, spec in id_columns.items()}
    )
    ids_by_handler = {spec.name: name for name, spec in id_columns.items()}
    df = add_columns(
        df, column_ids=case_when("handler", ids_by_handler, "CAST(NULL AS ARRAY<INT>)")
    )
    no_schema = "IF(op = 'U' AND column_ids IS NULL, 'no_schema', NULL)"
    return add_columns(
        df, reason=f"coalesce(header_defect, {no_schema}, row_defect)"
    ).drop(*id_columns)


def validate_queue(
    queue: DataFrame, specs: Sequence[TableSpec], only_tables: bool = False
) -> DataFrame:
    """Deduplicate, parse and validate a whole queue, or only its messages for the given tables."""
    message_types = [
        name for spec in specs for name in envelope.get_message_types(spec).values()
    ]
    messages = deduplicate_deliveries(queue, message_types if only_tables else None)
    return validate_messages(
        parse_messages(messages, specs), extract_layouts(queue), specs
    )


def decode_changes(
    validated: DataFrame, spec: TableSpec, /, **extra_columns: str
) -> ChangeLog:
    """Decode the accepted messages for one table into a typed change log.

    ``spec`` must be one of the specs the messages were validated against. ``extra_columns`` are SQL
    expressions over the message's columns and the row's attribute map, ``_row``.
    """
    header = quote_identifiers(
        [*spec.scope, *(c for c in LOG_ORDER if c in validated.columns), "op", "mask"]
    )
    accepted = validated.where(f"reason IS NULL AND handler = {literal(spec.name)}")
    elements = add_columns(
        with_assigned_flags(accepted, spec, spec.values), _row="explode(rows)"
    )
    values = {
        column: _decode_column_value("_row", spec, column) for column in spec.columns
    } | extra_columns
    select_exprs = [f"{value} AS `{column}`" for column, value in values.items()]
    return ChangeLog(spec, elements.selectExpr(*header, "assigned", *select_exprs))


def find_unknown_attributes(
    validated: DataFrame, specs: Sequence[TableSpec]
) -> DataFrame:
    """Return the raw values in accepted messages for columns that are not in the table's schema."""
    is_known = {
        spec.name: f"column_name IN ({literal_list(_source_column_names(spec, spec.columns))})"
        for spec in specs
    }
    header = ["publisher_id", "seq", "row_key", "table_name", "op"]
    return (
        explode_keyed_elements(validated.where("reason IS NULL"), specs)
        .selectExpr(*header, "explode(_row) AS (column_name, raw_value)")
        .where(f"NOT {case_when('table_name', is_known)}")
    )


def explode_keyed_elements(parsed: DataFrame, specs: Sequence[TableSpec]) -> DataFrame:
    """Explode to one row per element ``_row``, with ``table_name`` and ``row_key`` (null if invalid)."""
    key_exprs = {
        spec.name: wire.try_decode(
            _text("_row", spec, spec.sole_key), spec.type_of(spec.sole_key)
        )
        for spec in specs
    }
    table_messages = parsed.where(f"handler IN ({literal_list(key_exprs)})")
    elements = add_columns(table_messages, _row="explode(rows)").drop("rows")
    return add_columns(
        elements, table_name="handler", row_key=case_when("handler", key_exprs)
    )


def key_hashes(specs: Sequence[TableSpec]) -> str:
    """Build SQL for the ``xxhash64`` of each row's key in a parsed message with a valid header."""

    def build_hashes_expr(spec: TableSpec) -> str:
        key_exprs = [
            wire.try_decode(_text("_row", spec, c), spec.type_of(c)) for c in spec.key
        ]
        return f"transform(rows, _row -> xxhash64({', '.join(key_exprs)}))"

    by_handler = case_when(
        "handler",
        {s.name: build_hashes_expr(s) for s in specs},
        "CAST(NULL AS ARRAY<BIGINT>)",
    )
    return f"IF(header_defect IS NULL, {by_handler}, NULL)"


def _rename_attributes(row: str, renames: str) -> str:
    """Rename a row's attributes, dropping any unrenamed one that collides with a new name."""
    is_rename_target = f"array_contains(map_values({renames}), _name) IS TRUE"
    filtered = f"map_filter({row}, (_name, _text) -> {renames}[_name] IS NOT NULL OR NOT {is_rename_target})"
    return f"transform_keys({filtered}, (_name, _text) -> coalesce({renames}[_name], _name))"


def _schema_error_expr() -> str:
    has_invalid_id = f"({wire.try_decode('_c.column_id', INT)} > 0) IS NOT TRUE"
    name_pairs = "transform(_xml.columns, _c -> array(_c.table_name, _c.column_name))"
    error_conditions = [
        "exists(_xml.rows, _table -> _table['name'] IS NULL)",
        f"exists(_xml.columns, _c -> _c.column_name IS NULL OR {has_invalid_id})",
        _has_duplicates(f"transform({name_pairs}, _pair -> to_json(_pair))"),
    ]
    return first_matching_label({"bad_schema": any_of(error_conditions)})


def _row_error_expr(spec: TableSpec) -> str:
    columns_by_rule = defaultdict(list)
    for column in spec.columns:
        rule = wire.is_valid(
            "_text", spec.type_of(column), spec.max_lengths.get(column)
        )
        columns_by_rule[rule].append(column)
    when_clauses = " ".join(
        f"WHEN _name IN ({literal_list(_source_column_names(spec, columns))}) THEN NOT {rule}"
        for rule, columns in columns_by_rule.items()
    )
    invalid_values = (
        f"map_filter(_row, (_name, _text) -> CASE {when_clauses} ELSE false END)"
    )
    has_invalid_mask = (
        f"_xml.mask IS NOT NULL AND NOT {wire.is_valid('_xml.mask', BINARY)}"
    )
    has_null_key = any_of(
        f"{_text('_row', spec, column)} IS NULL" for column in spec.key
    )
    key = _decode_key_values("_row", spec)
    if len(spec.key) > 1 or spec.type_of(spec.key[0]) == BINARY:
        key_parts = [
            wire.encode(_decode_column_value("_row", spec, c), spec.type_of(c))
            for c in spec.key
        ]
        key = f"concat_ws(' ', {', '.join(key_parts)})"
    return first_matching_label(
        {
            "null_key": f"exists(_xml.rows, _row -> {has_null_key})",
            "bad_value": f"({has_invalid_mask}) OR exists(_xml.rows, _row -> size({invalid_values}) > 0)",
            "duplicate_key": _has_duplicates(f"transform(_xml.rows, _row -> {key})"),
        }
    )


def _has_duplicates(scalar_array: str) -> str:
    """Build a predicate that checks an array of scalars for duplicates.

    ``array_distinct`` hashes scalars, but falls back to pairwise comparison for structs and binary.
    """
    return f"exists(array({scalar_array}), _all -> size(array_distinct(_all)) < size(_all))"


def _source_column_names(spec: TableSpec, columns: Sequence[str]) -> list[str]:
    return [spec.source_name(column) for column in columns]


def _text(row: str, spec: TableSpec, column: str) -> str:
    return f"{row}[{literal(spec.source_name(column))}]"


def _decode_column_value(row: str, spec: TableSpec, column: str) -> str:
    return wire.decode(_text(row, spec, column), spec.type_of(column))


def _decode_key_values(row: str, spec: TableSpec) -> str:
    return ", ".join(_decode_column_value(row, spec, column) for column in spec.key)
