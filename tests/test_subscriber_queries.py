"""Check raw queue queries against a reference subscriber that processes messages sequentially."""

from __future__ import annotations

import json
import math
from collections import Counter
from contextlib import suppress
from datetime import UTC, datetime, timedelta

import pytest

from rowrelay.functions.types import BIGINT, BINARY, TIMESTAMP_NTZ
from rowrelay.operators import inbound
from rowrelay.queries import foreign_keys, messages, monitoring
from rowrelay.sales import FOREIGN_KEYS, INVOICES, ORDERS, PUBLISHED_SPECS
from rowrelay.sources.tables import SNAPSHOT_FILES
from tests.support import brute_force
from tests.support import messages as wire
from tests.support.brute_force import filter_accepted, position, verdicts
from tests.support.datasets import assert_same_rows, group_rows_by, select_fields


def _decode_or_none(text, data_type):
    with suppress(ValueError):
        return wire.decode(text, data_type)


def test_edge_case_queue_covers_every_validation_outcome(odd):
    assert {message["reason"] for message in verdicts(odd)} == {
        None,
        "unknown_type",
        "wrong_contract",
        "malformed",
        "wrong_root",
        "bad_schema",
        "unsupported_version",
        "unknown_operation",
        "no_schema",
        "null_key",
        "bad_value",
        "duplicate_key",
    }


def test_parses_message_headers(results):
    def build_expected_header(row):
        root = wire.parse_xml(row["payload"])
        attributes = wire.attributes(root) if root else {}
        version = attributes.get("v", "")
        return {
            "queue_id": row["queue_id"],
            "well_formed": root is not None,
            "root_tag": root and root.tagName,
            "version": (
                int(version) if version.isdigit() and int(version) < 256 else None
            ),
            "operation": attributes.get("__operation__"),
            "header_publisher_id": attributes.get("PublisherID"),
            "mask": _decode_or_none(attributes.get("__mask__"), BINARY),
            "child_count": root and len(wire.get_child_elements(root)),
        }

    for dataset, actual in results(messages.messages_header):
        assert_same_rows(
            actual, map(build_expected_header, dataset.table("queue_messages"))
        )


def test_root_tags_are_returned_verbatim(spark):
    payloads = spark.sql(
        """SELECT explode(array('<Invoices xmlns="urn:x"/>', '<a:b/>')) payload"""
    )
    assert [row.root_tag for row in inbound.parse_headers(payloads).collect()] == [
        "Invoices",
        "a:b",
    ]


def test_validation_assigns_rejection_reasons(results):
    columns = ("queue_id", "publisher_id", "seq", "message_type", "reason")
    for dataset, actual in results(messages.messages_validate):
        assert_same_rows(
            actual, [select_fields(message, *columns) for message in verdicts(dataset)]
        )


def test_shreds_accepted_invoice_messages_into_rows(results):
    for dataset, actual in results(messages.messages_shred):
        expected = [
            select_fields(
                message, "publisher_id", "seq", "commit_ts", "op", "mask", **row
            )
            for message in filter_accepted(verdicts(dataset), INVOICES)
            for row in message["rows"]
        ]
        assert_same_rows(actual, expected)


def test_rescues_unknown_columns(results):
    for dataset, actual in results(messages.rescue_unknown_columns):
        expected = [
            select_fields(message, "publisher_id", "seq", "op", table_name=spec.name)
            | {
                "row_key": row[spec.sole_key],
                "column_name": name,
                "raw_value": raw_value,
            }
            for spec in PUBLISHED_SPECS
            for message in filter_accepted(verdicts(dataset), spec)
            for row, raw_row in zip(
                message["rows"], brute_force.parse_row_elements(message), strict=True
            )
            for name, raw_value in raw_row.items()
            if name not in map(spec.source_name, spec.columns)
        ]
        assert_same_rows(actual, expected)


def test_schema_sync_matches_reference_registry(results):
    for dataset, actual in results(messages.schema_sync):
        assert_same_rows(actual, brute_force.registry(verdicts(dataset)))


def test_schema_history_tracks_column_validity_intervals(results):
    def iter_intervals(schemas):
        open_intervals = {}
        for schema in schemas:
            column_ids = {
                (t, c): i for t, ids in schema["tables"].items() for c, i in ids.items()
            }
            for column_key, interval in list(open_intervals.items()):
                if column_ids.get(column_key) != interval["column_id"]:
                    cause = "renumbered" if column_key in column_ids else "dropped"
                    yield open_intervals.pop(column_key) | {
                        "valid_to_seq": schema["seq"],
                        "ended_by": cause,
                    }
            for (table, name), column_id in column_ids.items():
                interval = {
                    "table_name": table,
                    "column_name": name,
                    "column_id": column_id,
                }
                interval |= select_fields(
                    schema, "publisher_id", valid_from_seq=schema["seq"]
                )
                open_intervals.setdefault(
                    (table, name), interval | {"valid_to_seq": None, "ended_by": None}
                )
        yield from open_intervals.values()

    for dataset, actual in results(messages.schema_history):
        by_publisher = group_rows_by(
            filter_accepted(verdicts(dataset), None), lambda m: m["publisher_id"]
        )
        assert_same_rows(
            actual,
            [
                row
                for schemas in by_publisher.values()
                for row in iter_intervals(schemas)
            ],
        )


def test_dead_letters_record_rejections_with_unique_ids_and_storage_time(results):
    for dataset, actual in results(messages.dead_letters):
        dead_letters = [
            select_fields(row, *brute_force.DEAD_LETTER_COLUMNS) for row in actual
        ]
        assert_same_rows(dead_letters, brute_force.dead_letters(verdicts(dataset)))
        assert len({row["dead_letter_id"] for row in actual} - {None}) == len(actual)
        for row in actual:
            assert abs(datetime.now(UTC) - row["stored_at"]) < timedelta(minutes=30)
            assert row["stored_at"].microsecond % 1000 == 0


def test_replays_dead_letters_with_next_available_schema(results):
    def replay_message(message, schemas):
        message, spec = dict(message), message["spec"]
        row = select_fields(message, "publisher_id", "seq", table_name=spec.name)
        row |= {"schema_seq": None, "row_count": None, "assigned_columns": None}
        later_schemas = [
            schema
            for schema in schemas
            if schema["publisher_id"] == message["publisher_id"]
            and schema["seq"] > message["seq"]
            and spec.name in schema["tables"]
        ]
        if not later_schemas:
            return row | {"outcome": "waiting"}
        row["schema_seq"] = later_schemas[0]["seq"]
        if rejection_reason := brute_force.parse_message_rows(message):
            return row | {"outcome": rejection_reason}
        columns = brute_force.get_assigned_columns(
            spec, message["mask"], later_schemas[0]["tables"][spec.name]
        )
        row["assigned_columns"] = sorted(map(spec.source_name, columns))
        return row | {"outcome": "recovered", "row_count": len(message["rows"])}

    for dataset, actual in results(messages.dead_letter_replay):
        schemas = filter_accepted(verdicts(dataset), None)
        no_schema_messages = [
            message for message in verdicts(dataset) if message["reason"] == "no_schema"
        ]
        assert_same_rows(
            actual, [replay_message(message, schemas) for message in no_schema_messages]
        )


def test_reports_stale_keys_from_dead_letters(results):
    def explode_message_keys(dataset):
        for message in verdicts(dataset):
            spec, root = message["spec"], message["root"]
            if spec and root and root.tagName == spec.root_tag:
                key_name = spec.source_name(spec.sole_key)
                keys = {
                    _decode_or_none(row.get(key_name), BIGINT)
                    for row in brute_force.parse_row_elements(message)
                }
                yield from (
                    message | {"key": (spec.name, key)} for key in keys - {None}
                )

    def find_stale_keys(dataset):
        for (table, key), key_messages in group_rows_by(
            explode_message_keys(dataset), lambda m: m["key"]
        ).items():
            rejected_positions = [position(m) for m in key_messages if m["reason"]]
            delete_positions = [
                position(m) for m in key_messages if not m["reason"] and m["op"] == "D"
            ]
            if rejected_positions:
                yield {
                    "table_name": table,
                    "row_key": key,
                    "dead_letters": len(rejected_positions),
                    "last_commit_ts": max(rejected_positions)[0],
                    "superseded": any(
                        pos > max(rejected_positions) for pos in delete_positions
                    ),
                }

    for dataset, actual in results(messages.dead_letter_stale_keys):
        assert_same_rows(actual, find_stale_keys(dataset))


@pytest.mark.parametrize(
    ("query", "spec"),
    [
        (messages.process_invoice_messages, INVOICES),
        (messages.process_order_messages, ORDERS),
    ],
    ids=["invoices", "orders"],
)
def test_table_handlers_match_reference_replica(results, query, spec):
    for dataset, actual in results(query):
        assert_same_rows(actual, brute_force.replica(dataset, spec))


def test_recomputes_columns_from_delivery_json(results):
    def compute_delivery_columns(invoice):
        delivery_data = {}
        with suppress(ValueError):
            delivery_data = json.loads(
                invoice["returned_delivery_data"] or "", parse_constant=int
            )
        fields = delivery_data.items() if isinstance(delivery_data, dict) else []
        string_fields = {
            name: value for name, value in fields if isinstance(value, str)
        }
        raw_time = string_fields.get("deliveredAt", "")
        return {
            "invoice_id": invoice["invoice_id"],
            "confirmed_delivery_time": (
                _decode_or_none(raw_time, TIMESTAMP_NTZ)
                if len(raw_time) == 19
                else None
            ),
            "confirmed_received_by": string_fields.get("signedBy"),
        }

    for dataset, actual in results(messages.recompute_columns):
        assert_same_rows(
            actual,
            map(compute_delivery_columns, brute_force.replica(dataset, INVOICES)),
        )


def test_detects_orphaned_rows_after_applying_changes(results):
    def find_orphans(dataset):
        specs = [fk.child for fk in FOREIGN_KEYS]
        snapshots = {
            s: {r[s.sole_key]: r for r in dataset.table(SNAPSHOT_FILES[s.name])}
            for s in specs
        }
        replicas = {
            s: {r[s.sole_key]: r for r in brute_force.replica(dataset, s)}
            for s in specs
        }
        for fk in FOREIGN_KEYS:
            for child_key, row in replicas[fk.child].items():
                parent_key = row[fk.column]
                if parent_key is None or parent_key in replicas[fk.parent]:
                    continue
                reference_existed = (
                    snapshots[fk.child].get(child_key, {}).get(fk.column) == parent_key
                )
                cause = "inherited" if reference_existed else "new_reference"
                yield {
                    "child_table": SNAPSHOT_FILES[fk.child.name],
                    "child_key": child_key,
                    "missing_key": parent_key,
                    "cause": (
                        "parent_deleted"
                        if parent_key in snapshots[fk.parent]
                        else cause
                    ),
                }

    for dataset, actual in results(foreign_keys.orphans_after_apply):
        assert_same_rows(actual, find_orphans(dataset))


def test_delivery_health_reports_daily_metrics_per_publisher(results):
    def compute_daily_metrics(dataset):
        delivery_counts = Counter(
            (r["publisher_id"], r["seq"]) for r in dataset.table("queue_messages")
        )
        min_queue_ids, out_of_order_ids = {}, set()
        for m in reversed(verdicts(dataset)):
            if (
                min_queue_ids.setdefault(m["publisher_id"], m["queue_id"])
                < m["queue_id"]
            ):
                out_of_order_ids.add(m["queue_id"])
            else:
                min_queue_ids[m["publisher_id"]] = m["queue_id"]
        by_publisher_day = group_rows_by(
            verdicts(dataset), lambda m: (m["publisher_id"], m["commit_ts"].date())
        )
        for (publisher, day), daily_messages in by_publisher_day.items():
            millisecond = timedelta(milliseconds=1)
            lags_ms = sorted(
                (m["enqueued_at"] - m["commit_ts"]) // millisecond
                for m in daily_messages
            )
            yield {
                "publisher_id": publisher,
                "commit_date": day,
                "message_count": len(daily_messages),
                "rejected": sum(m["reason"] is not None for m in daily_messages),
                "redeliveries": sum(
                    delivery_counts[publisher, m["seq"]] - 1 for m in daily_messages
                ),
                "overtaken": sum(
                    m["queue_id"] in out_of_order_ids for m in daily_messages
                ),
                "lag_p50_ms": lags_ms[math.ceil(len(daily_messages) / 2) - 1],
                "lag_p99_ms": lags_ms[math.ceil(99 * len(daily_messages) / 100) - 1],
                "lag_max_ms": lags_ms[-1],
            }

    for dataset, actual in results(monitoring.delivery_health):
        assert_same_rows(actual, compute_daily_metrics(dataset))
