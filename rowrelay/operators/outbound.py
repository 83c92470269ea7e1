"""Publisher-side serialization of changes and layouts into messages, and fan-out to subscribers."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from rowrelay.functions import envelope, masks, payloads
from rowrelay.functions.sql import (
    case_when,
    literal,
    named_struct,
    quote_identifiers,
    struct_of,
)
from rowrelay.operators import capture
from rowrelay.operators.changelog import HAS_KNOWN_OP, ChangeLog
from rowrelay.operators.dml import Statement
from rowrelay.operators.frames import aggregate, add_columns
from rowrelay.operators.joins import lookup_join
from rowrelay.operators.layouts import Layouts
from rowrelay.operators.ordered import SlicedWindow, running_sum
from rowrelay.spec import TableSpec

# Approximate size of the hash buckets within which an initial load numbers its rows.
_LOAD_BUCKET_ROWS = 1_000

_COLUMNS_BY_ID = (
    "sort_array(transform(filter(columns, _c -> _c.table_name = _name),"
    " _c -> struct(_c.column_id AS id, _c.column_name AS name)))"
)
_TABLES_BY_NAME = (
    "transform(sort_array(array_distinct(columns.table_name)),"
    f" _name -> struct(_name AS name, {_COLUMNS_BY_ID} AS columns))"
)


def build_change_messages(log: ChangeLog, max_rows: int) -> DataFrame:
    """Deduplicate each statement's changes and chunk them into messages of up to ``max_rows`` rows.

    Changes are grouped by publisher, seq, operation and mask, and sorted by key. ``first_key`` and
    ``last_key`` are structs of the key columns.
    """
    spec, log = log.spec, log.where(HAS_KNOWN_OP)
    group_cols = ["publisher_id", "seq", "op", "_mask_text"]
    window_exprs = {
        "_mask_text": "coalesce(hex(mask), 'none')",
        "_key": struct_of(spec.key),
    }
    window = SlicedWindow.sampled(
        add_columns(log.rows, **window_exprs), group_cols, "_key"
    )
    value_exprs = [
        f"IF(op = 'I' OR (op = 'U' AND assigned.`{c}`), `{c}`, NULL) AS `{c}`"
        for c in spec.values
    ]
    log = replace(log, rows=window.thin(log.rows))
    changes = add_columns(log.decoded(), **window_exprs).selectExpr(
        *group_cols, "mask", "_key", *quote_identifiers(spec.key), *value_exprs
    )
    elements = add_columns(
        window.scan(window.scan_distinct(changes), _number=running_sum("1")),
        chunk_number=f"CAST((_number - 1) DIV {max_rows} + 1 AS INT)",
        _element=payloads.build_row_element(spec),
    )
    chunks = aggregate(
        elements,
        [*group_cols, "mask", "chunk_number"],
        _rows="sort_array(collect_list(struct(_key, _element)))",
    )
    messages = chunks.selectExpr(
        "publisher_id",
        "seq",
        "element_at(_rows, 1)._key AS first_key",
        "element_at(_rows, -1)._key AS last_key",
        "chunk_number",
        "size(_rows) AS row_count",
        "op",
        "IF(op = 'D', NULL, mask) AS mask",
        "_rows",
    )
    return add_columns(
        messages, payload=payloads.build_change_payload(spec, "_rows._element")
    ).drop("_rows")


def build_statement_messages(
    statements: DataFrame,
    transitions: DataFrame,
    spec: TableSpec,
    layouts: Layouts,
    rows_per_message: int,
) -> DataFrame:
    """Build messages with envelope columns for the table's statements.

    Statements with no rows or no layout in effect are skipped. A large statement is split by key
    hash into messages of about ``rows_per_message`` rows and flagged with ``is_split``. ``part``
    orders a statement's messages so that the deletes of a key change precede its inserts.
    """
    operations = capture.derive_operations(
        capture.classify_statements(statements, transitions, spec), spec
    )
    operations = add_columns(
        capture.with_masks(operations, layouts, spec),
        _first_part=f"IF(key_assigned AND op = 'I', ceil(deleted_rows / {rows_per_message}), 0)",
        _parts=f"ceil(IF(op = 'D', deleted_rows, inserted_rows) / {rows_per_message})",
    )
    changes = add_columns(
        capture.build_change_rows(operations, transitions, spec).rows,
        part=f"_first_part + pmod(xxhash64({', '.join(quote_identifiers(spec.key))}), _parts)",
        is_split="_parts > 1",
    )
    elements = add_columns(
        changes.repartition("statement_id", "part"),
        _element=payloads.build_row_element(spec),
    )
    header_cols = [
        "publisher_id",
        "seq",
        "commit_ts",
        "statement_id",
        "part",
        "is_split",
        "op",
        "mask",
    ]
    return _serialize_messages(
        aggregate(elements, header_cols, _elements="collect_list(_element)"), spec
    )


def build_bulk_statement_messages(
    statement: Statement, publisher_id: str, seq: int, rows_per_message: int
) -> DataFrame:
    """Build the messages for a single bulk statement.

    Like ``build_statement_messages``, but uses the column ids from ``build_default_layouts``.
    """
    spec = statement.spec
    changes = statement.changes().rows
    max_op_rows = max(
        (count for _, count in changes.groupBy("op").count().collect()), default=1
    )
    num_parts = -(-max_op_rows // rows_per_message)
    elements = changes.selectExpr(
        f"part * {num_parts}L + pmod(xxhash64({', '.join(quote_identifiers(spec.key))}), {num_parts}) AS part",
        "op",
        f"{payloads.build_row_element(spec)} AS _element",
    )

    def build_mask_expr(columns: Sequence[str]) -> str:
        column_ids = ", ".join(
            str(spec.columns.index(column) + 1) for column in columns
        )
        return masks.encode(
            f"CAST(array({column_ids}) AS ARRAY<INT>)", str(len(spec.columns))
        )

    messages = add_columns(
        aggregate(
            elements.repartition("part"),
            ["part", "op"],
            _elements="collect_list(_element)",
        ),
        publisher_id=literal(publisher_id),
        seq=f"{seq}L",
        mask=case_when(
            "op",
            {
                "I": build_mask_expr(spec.columns),
                "U": build_mask_expr(statement.set_columns),
            },
        ),
    )
    return _serialize_messages(messages, spec)


def merge_message_parts(queues: DataFrame, header_cols: Sequence[str]) -> DataFrame:
    """Merge parts with the same ``header_cols`` values into one message per ``subscriber_id``.

    Intended for readers that need a statement as a single payload, which must fit in a task's
    memory. Only split statements are shuffled. Each is reassembled once, from one subscriber's
    queue, and then copied to all of its recipients.
    """
    split_messages = queues.where("is_split")
    statement_key = ["statement_id", "op"]
    recipients = aggregate(
        split_messages, statement_key, _audience="collect_set(subscriber_id)"
    )
    open_tag_expr = "substring_index(payload, '>', 1)"
    close_tag_expr = "substring_index(payload, '<', -1)"
    parts = add_columns(
        lookup_join(split_messages, recipients, statement_key).where(
            "subscriber_id = array_min(_audience)"
        ),
        _open=f"{open_tag_expr} || '>'",
        _close=f"'<' || {close_tag_expr}",
    )
    body_expr = "substr(payload, length(_open) + 1, length(payload) - length(_open) - length(_close))"
    merged = aggregate(
        parts,
        [*header_cols, "_open", "_close"],
        row_count="sum(row_count)",
        payload=f"concat_ws('', _open, collect_list({body_expr}), _close)",
        _audience="first(_audience)",
    )
    output_cols = ["subscriber_id", *header_cols, "row_count", "payload"]
    per_subscriber = add_columns(merged, subscriber_id="explode(_audience)").select(
        *output_cols
    )
    return queues.where("NOT is_split").select(*output_cols).unionByName(per_subscriber)


def build_initial_load_messages(
    table: DataFrame, spec: TableSpec, publisher_id: str, max_rows: int
) -> DataFrame:
    """Serialize a whole table as insert messages of at most ``max_rows`` rows for an initial load.

    The output is deterministic: a message's ``seq`` (starting at 1) and ``part`` depend only on
    the table's keys.
    """
    key_sql = ", ".join(quote_identifiers(spec.key))
    num_buckets = table.count() // _LOAD_BUCKET_ROWS + 1
    elements = add_columns(
        spec.aliased(table), seq=f"1 + pmod(xxhash64({key_sql}), {num_buckets})"
    ).selectExpr(
        "seq",
        f"(row_number() OVER (PARTITION BY seq ORDER BY {key_sql}) - 1) DIV {max_rows} AS part",
        f"{payloads.build_row_element(spec)} AS _element",
    )
    messages = add_columns(
        aggregate(elements, ["seq", "part"], _elements="collect_list(_element)"),
        publisher_id=literal(publisher_id),
        op="'I'",
        mask="CAST(NULL AS BINARY)",
    )
    return _serialize_messages(messages, spec)


def build_default_layouts(
    spark: SparkSession,
    specs: Sequence[TableSpec],
    publisher_id: str,
    from_seq: int = 0,
) -> Layouts:
    """Build the layout for tables without a catalog, numbering each table's columns from 1."""
    column_structs = ", ".join(
        named_struct(
            {
                "table_name": literal(spec.name),
                "column_name": literal(spec.source_name(column)),
                "column_id": str(column_id),
            }
        )
        for spec in specs
        for column_id, column in enumerate(spec.columns, start=1)
    )
    version = spark.range(1, numPartitions=1).selectExpr(
        f"{literal(publisher_id)} AS publisher_id",
        f"{from_seq}L AS from_seq",
        f"array({column_structs}) AS columns",
    )
    return Layouts(version, count=1)


def build_schema_messages(versions: DataFrame) -> DataFrame:
    """Build one schema message per row of ``Layouts.versions``.

    The schema is also returned in nested form, in the ``published_tables`` column.
    """
    messages = versions.selectExpr(
        "publisher_id",
        "from_seq",
        f"'{envelope.SCHEMA_SYNC}' AS message_type",
        f"'{envelope.SCHEMA_SYNC}' AS contract_name",
        f"{_TABLES_BY_NAME} AS published_tables",
    )
    return add_columns(
        messages, payload=payloads.build_schema_payload("published_tables")
    )


def fan_out(
    messages: DataFrame, subscriptions: DataFrame, subscriber_id: str | None = None
) -> DataFrame:
    """Copy each message to every subscriber of its publisher, or only to ``subscriber_id``."""
    if subscriber_id is not None:
        subscriptions = subscriptions.where(f"subscriber_id = {literal(subscriber_id)}")
    routes = subscriptions.select("publisher_id", "subscriber_id").distinct()
    return lookup_join(messages, routes, ["publisher_id"])


def _serialize_messages(messages: DataFrame, spec: TableSpec) -> DataFrame:
    return messages.selectExpr(
        "*",
        *envelope.envelope_columns(spec),
        "CAST(size(_elements) AS BIGINT) AS row_count",
        f"{payloads.build_change_payload(spec, 'sort_array(_elements)')} AS payload",
    ).drop("_elements")
