"""DuckDB SQL fragments shared by the expected-result modules."""

from __future__ import annotations

from rowrelay.sales import INVOICES, ORDERS
from rowrelay.spec import TableSpec

LOG_ORDER = "commit_ts, publisher_id, seq"
ORDER_COLUMNS = ", ".join(ORDERS.columns)
INVOICE_COLUMNS = ", ".join(INVOICES.columns)


def render_value_columns(spec: TableSpec, template: str, separator: str = ", ") -> str:
    """Render the template for each non-key column ``{c}``, with ``{name}`` as its source name."""
    return separator.join(
        template.format(c=c, name=spec.source_name(c)) for c in spec.values
    )


def column_names_where(spec: TableSpec, condition: str) -> str:
    """Build a SQL list of the source names of non-key columns that match a condition template."""
    name_exprs = render_value_columns(
        spec, f"CASE WHEN {condition} THEN '{{name}}' END"
    )
    return f"list_filter([{name_exprs}], lambda n: n IS NOT NULL)"


def bit_is_set(mask: str, column_id: str) -> str:
    hex_byte = f"substr(hex({mask}), 2 * (({column_id} - 1) // 8) + 1, 2)"
    return f"((('0x0' || {hex_byte})::INT >> (({column_id} - 1) % 8)) & 1) = 1"


def encode_mask_sql(column_ids: str, max_column_id: str) -> str:
    bits = f"[1 << ((id - 1) % 8) FOR id IN list_distinct({column_ids}) IF (id - 1) // 8 = b]"
    hex_bytes = (
        f"[lpad(hex(coalesce(list_sum({bits}), 0)::INT), 2, '0')"
        f" FOR b IN range(({max_column_id} + 7) // 8)]"
    )
    return f"unhex(array_to_string({hex_bytes}, ''))"


def join_effective_layout(alias: str, table_name: str) -> str:
    """Build the join condition matching each row of ``alias`` to its effective ``layout l``."""
    return (
        f"l.publisher_id = {alias}.publisher_id AND l.table_name = {table_name}"
        f" AND {alias}.seq BETWEEN l.from_seq AND l.last_seq"
    )


LAYOUT_CTE = """
layout AS (
  SELECT * FROM column_catalog JOIN (
    SELECT *, lead(from_seq - 1, 1, 9223372036854775807)
                OVER (PARTITION BY publisher_id ORDER BY from_seq) AS last_seq
    FROM (SELECT DISTINCT publisher_id, from_seq FROM column_catalog)
  ) USING (publisher_id, from_seq)
  WHERE is_published
)"""

# Deduplicated order changes, with the column names decoded from each mask.
CHANGES_CTE = f"""{LAYOUT_CTE},
changes AS (
  SELECT c.*, count(l.column_id) > 0 AS has_layout,
         coalesce(list(l.column_name) FILTER ({bit_is_set("c.mask", "l.column_id")}), []) AS names
  FROM (SELECT DISTINCT * FROM order_changes) c
  LEFT JOIN layout l ON {join_effective_layout("c", "'Sales.Orders'")}
  GROUP BY ALL
)"""

MESSAGES_CTE = """
messages AS (
  SELECT *, floor((epoch_us(enqueued_at) - epoch_us(commit_ts)) / 1000)::BIGINT AS lag_ms
  FROM queue_messages
  QUALIFY queue_id = min(queue_id) OVER (PARTITION BY publisher_id, seq)
)"""


def build_replay_ctes(
    spec: TableSpec = ORDERS,
    start: str = "sales_orders",
    changes: str = "changes",
    order: str = LOG_ORDER,
) -> str:
    """Build CTEs that replay changes with window functions (the library uses aggregation).

    Defines ``steps`` (initial rows and changes, with an ``existed`` flag), ``states`` (the row
    state after each applied step) and ``final`` (the resulting table).
    """
    key_cols = ", ".join(spec.identity)
    assigned_value = "CASE WHEN op = 'I' OR (op = 'U' AND list_contains(names, '{name}')) THEN [{c}] END"
    return f"""
steps AS (
  SELECT *, row_number() OVER so_far AS step,
         coalesce(lag(CASE op WHEN 'I' THEN true WHEN 'D' THEN false END IGNORE NULLS)
                    OVER so_far, false) AS existed
  FROM (SELECT *, 'I' AS op, false AS is_change FROM {start}
        UNION ALL BY NAME SELECT *, true AS is_change FROM {changes})
  WINDOW so_far AS (PARTITION BY {key_cols} ORDER BY is_change, {order})
),
states AS (
  SELECT {key_cols}, step, op, commit_ts, publisher_id, seq,
         {render_value_columns(spec, f"(last_value({assigned_value} IGNORE NULLS) OVER so_far)[1] AS {{c}}")}
  FROM steps
  WHERE (op = 'I' AND NOT existed) OR (op IN ('U', 'D') AND existed)
  WINDOW so_far AS (PARTITION BY {key_cols} ORDER BY step)
),
final AS (
  SELECT {", ".join([*spec.scope, *spec.columns])} FROM states
  QUALIFY step = max(step) OVER (PARTITION BY {key_cols}) AND op <> 'D'
)"""


_IS_ASSIGNED = "list_contains(names, '{name}')"
ANY_COLUMN_ASSIGNED = f"({render_value_columns(ORDERS, _IS_ASSIGNED, ' OR ')})"
LAST_ASSIGNED_VALUE = f"arg_max([{{c}}], ({LOG_ORDER})) FILTER ({_IS_ASSIGNED})"


def build_compaction_sql(spec: TableSpec, changes: str) -> str:
    """Build the end of a WITH query that compacts each key's changes into I, D and U rows."""
    key_cols = ", ".join(spec.identity)
    return f"""{build_replay_ctes(spec, "(FROM sales_orders WHERE false)", changes)}
SELECT {", ".join([*spec.scope, "'I' AS op"])}, {column_names_where(spec, "true")} AS assigned_columns,
       {ORDER_COLUMNS}
FROM final
UNION ALL BY NAME
SELECT DISTINCT op, []::VARCHAR[] AS assigned_columns, {key_cols} FROM {changes} WHERE op = 'D'
UNION ALL BY NAME
SELECT op, {column_names_where(spec, f"bool_or({_IS_ASSIGNED})")} AS assigned_columns, {key_cols},
       {render_value_columns(spec, f"({LAST_ASSIGNED_VALUE})[1] AS {{c}}")}
FROM {changes} ANTI JOIN (FROM {changes} WHERE op = 'D') USING ({key_cols})
WHERE op = 'U' AND {ANY_COLUMN_ASSIGNED}
GROUP BY op, {key_cols}"""


def build_capture_ctes(spec: TableSpec, transition_table: str) -> str:
    """Build CTEs ``classified`` (non-empty statements) and ``sent`` (their rows, with ``op``)."""
    source_key_name = spec.source_name(spec.sole_key)
    return f"""
classified AS (
  SELECT *,
         CASE WHEN deleted_rows = 0 THEN 'I' WHEN inserted_rows = 0 THEN 'D' ELSE 'U' END AS kind,
         kind = 'U' AND coalesce(list_contains(set_columns, '{source_key_name}'), false) AS key_assigned
  FROM dml_statements JOIN (
    SELECT statement_id, count(*) FILTER (side = 'deleted') AS deleted_rows,
           count(*) FILTER (side = 'inserted') AS inserted_rows
    FROM {transition_table} GROUP BY ALL
  ) USING (statement_id)
  WHERE table_name = '{spec.name}' AND deleted_rows + inserted_rows > 0
),
sent AS (
  SELECT *, CASE WHEN side = 'deleted' THEN 'D' WHEN key_assigned THEN 'I' ELSE kind END AS op
  FROM classified JOIN {transition_table} USING (statement_id)
  WHERE side = 'inserted' OR (side = 'deleted' AND (kind = 'D' OR key_assigned))
)"""


IS_COLUMN_SENT = "(op = 'I' OR (op = 'U' AND list_contains(set_columns, '{name}')))"

# For each subscriber site, the union of its keys and the publisher's, left joined to both sides.
SITE_PAIRS = """
(SELECT site, invoice_id FROM site_invoices WHERE site <> 'publisher'
 UNION
 SELECT unnest((SELECT list(DISTINCT site) FROM site_invoices WHERE site <> 'publisher')),
        invoice_id
 FROM site_invoices WHERE site = 'publisher') k
LEFT JOIN site_invoices p ON p.site = 'publisher' AND p.invoice_id = k.invoice_id
LEFT JOIN site_invoices s ON s.site = k.site AND s.invoice_id = k.invoice_id"""

MATCHED_COLUMN_DIFFERS = "p.invoice_id = s.invoice_id AND p.{c} IS DISTINCT FROM s.{c}"
INVOICES_DIFFER = " OR ".join(f"p.{c} IS DISTINCT FROM s.{c}" for c in INVOICES.columns)


def build_change_columns(spec: TableSpec, names_alias: str) -> str:
    """Build the select list for the change record that transforms row ``s`` into row ``p``."""
    key = spec.sole_key
    is_assigned = (
        f"p.{key} IS NOT NULL AND (s.{key} IS NULL OR p.{{c}} IS DISTINCT FROM s.{{c}})"
    )
    return f"""
CASE WHEN s.{key} IS NULL THEN 'I' WHEN p.{key} IS NULL THEN 'D' ELSE 'U' END AS op,
{column_names_where(spec, is_assigned)} AS {names_alias},
coalesce(p.{key}, s.{key}) AS {key},
{render_value_columns(spec, f"CASE WHEN {is_assigned} THEN p.{{c}} END AS {{c}}")}"""
