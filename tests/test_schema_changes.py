"""Tests for late-arriving schema messages and columns added, renamed or dropped on a live replica."""

from __future__ import annotations

from datetime import datetime, timedelta
from itertools import count

import pytest

from rowrelay import TableSpec
from rowrelay.functions.types import BIGINT, INT, STRING, schema_of
from rowrelay.plans.recovery import replay_dead_letters
from rowrelay.plans.subscriber import DEAD_LETTERS, Subscriber
from rowrelay.sources.tables import QUEUE_SCHEMA
from tests.support.datasets import create_dataframe, collect_rows
from tests.support.messages import build_change_xml, build_column_mask, build_schema_xml

PETS_SPEC = TableSpec("pets", schema_of(id=BIGINT, name=STRING, age=INT), ("id",))
# The same table as sent by a publisher that has additional columns.
WIDE_PETS_SPEC = TableSpec(
    "pets",
    schema_of(
        id=BIGINT, name=STRING, age=INT, years=INT, leg_count=INT, op_code=STRING
    ),
    ("id",),
)
OPERATION_NAMES = {"I": "Insert", "U": "Update"}

_queue_ids = count()


def _make_message(seq, message_type, contract_name, payload):
    return {
        "queue_id": next(_queue_ids),
        "publisher_id": "p",
        "seq": seq,
        "commit_ts": datetime(2025, 1, 1) + timedelta(seconds=seq),
        "message_type": message_type,
        "contract_name": contract_name,
        "payload": payload,
    }


def schema(seq, **column_ids):
    return _make_message(
        seq, "SchemaSync", "SchemaSync", build_schema_xml({"pets": column_ids})
    )


def make_change_message(seq, op, column_ids=(), **row):
    payload = build_change_xml(
        WIDE_PETS_SPEC, op, [row], build_column_mask(column_ids, 8)
    )
    return _make_message(
        seq, f"PetsRow{OPERATION_NAMES[op]}", f"{OPERATION_NAMES[op]}Contract", payload
    )


@pytest.fixture
def subscriber(spark, store):
    subscriber = Subscriber(store, [PETS_SPEC])
    subscriber.install(
        {
            "pets": create_dataframe(
                spark, [{"id": 1, "name": "Rex", "age": 3}], PETS_SPEC.schema
            )
        }
    )
    return subscriber


def apply_and_read(handler, store, *messages):
    with store.transaction() as transaction:
        handler.handle(
            transaction, create_dataframe(store.spark, messages, QUEUE_SCHEMA)
        )
    return collect_rows(store.read("pets").orderBy("id"))


def test_late_schemas_recover_reinterpret_and_invalidate_an_update(subscriber, store):
    def apply_and_get_state(message):
        [pet] = apply_and_read(subscriber, store, message)
        return (
            pet["name"],
            pet["age"],
            [row.reason for row in store.read(DEAD_LETTERS).collect()],
        )

    assert apply_and_get_state(
        make_change_message(9, "U", [2], id=1, name="Max", age=4)
    ) == ("Rex", 3, ["no_schema"])
    assert apply_and_get_state(schema(1, ID=1, Name=2, Age=3)) == ("Max", 3, [])
    assert apply_and_get_state(schema(2, ID=1, Name=3, Age=2)) == ("Rex", 4, [])
    assert apply_and_get_state(schema(3)) == ("Rex", 3, ["no_schema"])


@pytest.mark.parametrize("kind", [Subscriber])
def test_replayed_update_persists_until_its_effective_schema_arrives(
    subscriber, store, kind
):
    handler = kind(store, subscriber.specs)

    def apply_and_get_state(*messages):
        [pet] = (
            apply_and_read(handler, store, *messages)
            if messages
            else collect_rows(store.read("pets"))
        )
        return pet["name"], pet["age"]

    early_update = make_change_message(2, "U", [2], id=1, name="Max", age=4)
    later_update = make_change_message(9, "U", [3], id=1, age=5)
    assert apply_and_get_state(
        early_update, schema(5, ID=1, Name=2, Age=3), later_update
    ) == ("Rex", 5)
    replay_dead_letters(handler)
    assert apply_and_get_state() == ("Max", 5)
    assert apply_and_get_state(schema(7, ID=1, Name=2, Age=4)) == ("Max", 3)
    assert apply_and_get_state(schema(1, ID=1, Name=3, Age=2)) == ("Rex", 4)
