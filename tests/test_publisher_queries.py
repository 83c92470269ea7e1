"""Round-trip tests for payloads and lanes, whose exact representation is unspecified."""

from __future__ import annotations

from functools import partial
from itertools import batched

import pytest

from rowrelay.functions.types import BINARY
from rowrelay.queries import capturing, logs
from rowrelay.queries.logs_sql import CHANGELOG_FANOUT
from rowrelay.sales import ORDERS, PUBLISHED_SPECS
from rowrelay.sources.tables import TRANSITION_FILES
from tests.support import brute_force
from tests.support import messages as wire
from tests.support.datasets import (
    assert_same_rows,
    group_rows_by,
    select_fields,
    collect_rows,
)

OPERATION_NAMES = {"I": "Insert", "U": "Update", "D": "Delete"}


def _decode_message(message, spec):
    """Validate the payload header and return the message with its payload decoded into rows."""
    root = wire.parse_xml(message["payload"])
    header = wire.attributes(root)
    assert root.tagName == spec.root_tag
    assert wire.decode(header.pop("__mask__", None), BINARY) == message["mask"]
    assert header == {
        "v": "1",
        "__operation__": message["op"],
        "PublisherID": message["publisher_id"],
    }
    rows = [
        wire.decode_row(spec, wire.attributes(row))
        for row in wire.get_child_elements(root, spec.row_tag)
    ]
    return message | {"payload": sorted(rows, key=lambda row: row[spec.sole_key])}


def _build_published_rows(rows, spec, op, assigned_columns):
    columns = {"I": spec.values, "U": assigned_columns, "D": []}[op]
    rows = sorted(rows, key=lambda row: row[spec.sole_key])
    return [
        dict.fromkeys(spec.columns) | select_fields(row, *spec.key, *columns)
        for row in rows
    ]


def test_packed_changes_round_trip(results):
    def build_expected_chunks(data):
        catalog = data.table("column_catalog")
        changes = data.sql(
            "SELECT DISTINCT * FROM order_changes WHERE op IN ('I', 'U', 'D')"
        )
        groups = group_rows_by(
            changes, lambda c: (c["publisher_id"], c["seq"], c["op"], c["mask"])
        )
        for (_, _, op, mask), rows in groups.items():
            layout = brute_force.get_effective_layout(catalog, rows[0], ORDERS.name)
            published_rows = _build_published_rows(
                rows, ORDERS, op, brute_force.get_assigned_columns(ORDERS, mask, layout)
            )
            for chunk_number, chunk in enumerate(batched(published_rows, 25), start=1):
                yield select_fields(rows[0], "publisher_id", "seq", "op") | {
                    "first_key": chunk[0]["order_id"],
                    "last_key": chunk[-1]["order_id"],
                    "chunk_number": chunk_number,
                    "row_count": len(chunk),
                    "mask": None if op == "D" else mask,
                    "payload": list(chunk),
                }

    for data, actual in results(logs.messages_pack):
        assert_same_rows(
            [_decode_message(message, ORDERS) for message in actual],
            build_expected_chunks(data),
        )


def _build_statement_messages(data, spec):
    catalog = data.table("column_catalog")
    transitions = data.table(TRANSITION_FILES[spec.name])
    rows_by_side = group_rows_by(
        transitions, lambda row: (row["statement_id"], row["side"])
    )
    for statement in data.sql(f"FROM dml_statements WHERE table_name = '{spec.name}'"):
        old_rows, new_rows = (
            rows_by_side[statement["statement_id"], side]
            for side in ("deleted", "inserted")
        )
        set_columns = statement["set_columns"] or []
        layout = brute_force.get_effective_layout(catalog, statement, spec.name)
        is_update = (
            old_rows and new_rows and spec.source_name(spec.sole_key) not in set_columns
        )
        for op, rows in (
            [("U", new_rows)] if is_update else [("D", old_rows), ("I", new_rows)]
        ):
            if rows and layout:
                column_ids = [
                    i for name, i in layout.items() if op == "I" or name in set_columns
                ]
                assigned_columns = [
                    c for c in spec.values if spec.source_name(c) in set_columns
                ]
                yield select_fields(statement, "statement_id", "publisher_id") | {
                    "op": op,
                    "message_type": spec.row_tag + OPERATION_NAMES[op],
                    "contract_name": f"{OPERATION_NAMES[op]}Contract",
                    "mask": (
                        None
                        if op == "D"
                        else wire.build_column_mask(column_ids, max(layout.values()))
                    ),
                    "row_count": len(rows),
                    "payload": _build_published_rows(rows, spec, op, assigned_columns),
                }


@pytest.mark.parametrize("size", [2, 500])
def test_published_statements_round_trip(results, size):
    for data, actual in results(
        partial(capturing.publish_statements, rows_per_message=size)
    ):
        routes = data.sql(
            "SELECT DISTINCT publisher_id, subscriber_id FROM subscriptions"
        )
        expected = [
            message | route
            for spec in PUBLISHED_SPECS
            for message in _build_statement_messages(data, spec)
            for route in routes
            if route["publisher_id"] == message["publisher_id"]
        ]
        decoded = [
            _decode_message(m, brute_force.MESSAGE_TYPES[m["message_type"]][0])
            for m in actual
        ]
        assert_same_rows(decoded, expected)


def test_statement_parts_are_small_and_reassemble_into_full_message(spark, odd):
    parts = collect_rows(
        capturing.publish_statement_parts(spark, odd.folder, rows_per_message=2)
    )
    parts_by_message = group_rows_by(
        parts, lambda part: (part["subscriber_id"], part["statement_id"], part["op"])
    )
    full_messages = collect_rows(capturing.publish_statements(spark, odd.folder))
    assert len(full_messages) == len(parts_by_message)
    assert (
        max(m["row_count"] for m in parts)
        < 10
        < max(m["row_count"] for m in full_messages)
    )
    for message in full_messages:
        spec = brute_force.MESSAGE_TYPES[message["message_type"]][0]
        message_parts = parts_by_message[
            message["subscriber_id"], message["statement_id"], message["op"]
        ]
        rows = [
            row
            for part in message_parts
            for row in _decode_message(part, spec)["payload"]
        ]
        assert_same_rows(rows, _decode_message(message, spec)["payload"])


def test_catch_up_from_acked_state_matches_replay_in_log_order(results):
    for data, actual in results(logs.subscriber_catch_up):
        changes = data.table("order_changes")
        catch_up_by_subscriber = group_rows_by(
            actual, lambda change: change["subscriber_id"]
        )
        routes = data.sql(
            "SELECT subscriber_id, publisher_id, coalesce(max(acked_seq), -1e18) AS acked_seq"
            " FROM subscriptions GROUP BY ALL"
        )
        for subscriber_id, subscriber_routes in group_rows_by(
            routes, lambda route: route["subscriber_id"]
        ).items():
            acked_seqs = {
                route["publisher_id"]: route["acked_seq"] for route in subscriber_routes
            }
            received = [
                change for change in changes if change["publisher_id"] in acked_seqs
            ]
            acked_changes = [
                c for c in received if c["seq"] <= acked_seqs[c["publisher_id"]]
            ]
            catch_up_changes = [
                (
                    c["op"],
                    c,
                    [
                        v
                        for v in ORDERS.values
                        if ORDERS.source_name(v) in assigned_columns
                    ],
                )
                for c in catch_up_by_subscriber[subscriber_id]
                for assigned_columns in [c["assigned_columns"]]
            ]
            acked_state = brute_force.apply_order_changes(data, acked_changes)
            final_state = brute_force.apply_changes_sequentially(
                ORDERS, acked_state, catch_up_changes
            )
            assert_same_rows(
                final_state, brute_force.apply_order_changes(data, received)
            )


def test_schema_messages_round_trip(results):
    for data, actual in results(capturing.schema_publish):
        catalogs = group_rows_by(
            data.table("column_catalog"), lambda row: row["publisher_id"]
        )
        assert sorted(message["publisher_id"] for message in actual) == sorted(catalogs)
        for message in actual:
            publisher_catalog = catalogs[message["publisher_id"]]
            assert message["from_seq"] == max(
                row["from_seq"] for row in publisher_catalog
            )
            expected = sorted(
                (row["table_name"], row["column_id"], row["column_name"])
                for row in publisher_catalog
                if row["is_published"] and row["from_seq"] == message["from_seq"]
            )
            tables, root = message["published_tables"], wire.parse_xml(
                message["payload"]
            )
            assert [
                (t["name"], c["id"], c["name"]) for t in tables for c in t["columns"]
            ] == expected
            assert (
                sorted(
                    (t, int(i), name)
                    for t, name, i in wire.extract_schema_columns(root)
                )
                == expected
            )
            assert wire.attributes(root) == {"PublisherID": message["publisher_id"]}
            assert message["message_type"] == message["contract_name"] == "SchemaSync"


def test_fanout_can_target_a_single_subscriber(spark, odd):
    actual = collect_rows(logs.changelog_fanout(spark, odd.folder, only_to="007"))
    assert actual
    assert_same_rows(actual, odd.sql(f"{CHANGELOG_FANOUT} WHERE subscriber_id = '007'"))


def test_lanes_partition_by_key_and_preserve_order(results):
    sort_columns = ("commit_ts", "publisher_id", "seq", "order_id", "op")
    for data, actual in results(logs.changelog_partition):
        expected = data.sql(
            f"SELECT DISTINCT {', '.join(sort_columns)} FROM order_changes"
        )
        assert_same_rows(
            [select_fields(row, *sort_columns) for row in actual], expected
        )
        keys = {row["order_id"] for row in actual}
        assert len({(row["order_id"], row["lane"]) for row in actual}) == len(keys)
        for lane, rows in group_rows_by(actual, lambda row: row["lane"]).items():
            rows.sort(key=lambda row: [row[column] for column in sort_columns])
            assert lane in range(5)
            assert [row["lane_position"] for row in rows] == list(
                range(1, len(rows) + 1)
            )
            assert {row["lane_size"] for row in rows} == {len(rows)}
            assert (
                len(keys) < 200
                or 0.1 < len({row["order_id"] for row in rows}) / len(keys) < 0.3
            )
