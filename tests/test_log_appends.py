"""Tests that change log appends deduplicate changes and scale with batch size, not log size."""

from __future__ import annotations

from datetime import datetime
from functools import partial

import pytest

from rowrelay import TableSpec
from rowrelay.functions.types import BIGINT, schema_of
from rowrelay.operators import joins
from rowrelay.operators.changelog import ChangeLog, with_envelope_columns
from rowrelay.plans.logs import CHANGE_LOG, append_changes
from rowrelay.sources.tables import change_log_schema
from tests.support.crashes import crash_at_commit
from tests.support.datasets import assert_same_rows, create_dataframe, collect_rows
from tests.test_backlogs import NO_BROADCAST_CONF
from tests.test_scaling import configured, count_records_shuffled

COUNTS_SPEC = TableSpec("counts", schema_of(id=BIGINT, value=BIGINT), ("id",))


def make_change(publisher_id, seq, key, value=0, day=1):
    header = {
        "publisher_id": publisher_id,
        "seq": seq,
        "received_at": datetime(2025, 1, day),
    }
    return header | {"op": "I", "id": key, "value": value}


def make_change_log(spark, changes):
    return ChangeLog(
        COUNTS_SPEC, create_dataframe(spark, changes, change_log_schema(COUNTS_SPEC))
    )


def read_logged_changes(store):
    return collect_rows(store.read(CHANGE_LOG).select(*make_change("p", 0, 0)))


def test_append_shuffles_batch_once_and_never_shuffles_existing_log(spark, store):
    append_changes(
        store,
        make_change_log(spark, [make_change("p", seq, 1) for seq in range(10_000)]),
    )
    late_seqs = range(0, 10_000, 500)
    new_seqs = range(10_000, 11_000)
    batch = make_change_log(
        spark, [make_change("p", seq, 2) for seq in (*late_seqs, *new_seqs)]
    )
    with configured(spark, NO_BROADCAST_CONF):
        assert (
            1_020
            <= count_records_shuffled(spark, partial(append_changes, store, batch))
            < 1_200
        )
    assert store.read(CHANGE_LOG).count() == 11_020


@pytest.mark.parametrize("max_broadcast_rows", [0, 100])
def test_append_skips_duplicate_keys_and_keeps_null_keys(
    spark, store, monkeypatch, max_broadcast_rows
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    null_key_changes = [
        make_change(None, 1, 1),
        make_change("p", None, 1),
        make_change("p", 1, None),
    ]
    first_batch = [make_change("p", 5, 1), make_change("q", 90, 1)]
    second_batch = [make_change("p", 7, 1)]
    duplicates = [make_change("p", 7, 1), make_change("q", 90, 1, value=3, day=20)]
    new_changes = [
        make_change("p", 2, 1),
        make_change("p", 5, 2),
        make_change("p", 5, 2, value=None),
        make_change("r", 5, 1),
    ]
    for batch in (
        first_batch + null_key_changes,
        [],
        second_batch * 2,
        duplicates + new_changes + null_key_changes,
    ):
        append_changes(store, make_change_log(spark, batch))
    assert_same_rows(
        read_logged_changes(store),
        first_batch + second_batch + new_changes + null_key_changes * 2,
    )


def test_retry_is_idempotent_for_log_without_high_water_marks(spark, store):
    changes = [make_change("p", 9, 1), make_change("p", 3, 1)]
    for change in changes:
        with store.transaction() as transaction:
            transaction.append(
                CHANGE_LOG,
                with_envelope_columns(
                    make_change_log(spark, [change]).rows, COUNTS_SPEC
                ),
            )
    initial_folders = store.snapshot().folders(CHANGE_LOG)
    with crash_at_commit():
        append_changes(store, make_change_log(spark, changes[:1]))
    append_changes(store, make_change_log(spark, changes[:1]))
    assert_same_rows(read_logged_changes(store), changes)
    assert store.snapshot().folders(CHANGE_LOG)[:2] == initial_folders
