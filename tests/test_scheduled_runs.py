"""Tests that a scheduled run scans its source and the replica once each, regardless of contents."""

from __future__ import annotations

from datetime import date
from functools import partial

import pytest

from rowrelay import TableSpec
from rowrelay.functions.types import BIGINT, schema_of
from rowrelay.operators import joins, lookups
from rowrelay.operators.changelog import ChangeLog
from rowrelay.plans import scheduled
from rowrelay.plans.replicas import LiveReplica, seed_replicas
from rowrelay.plans.scheduled import merge_run, read_run_history
from rowrelay.sources import store as store_module
from tests.test_backlogs import NO_BROADCAST_CONF
from tests.test_scaling import configured, count_records_read, count_records_shuffled

NUM_ROWS = 10_000
COUNTS_SPEC = TableSpec("counts", schema_of(id=BIGINT, value=BIGINT), ("id",))


def run(store, day, changes):
    log = ChangeLog(
        COUNTS_SPEC, changes.selectExpr("*", "struct(true AS value) AS assigned")
    )
    merge_run(store, date(2025, 1, day), log)


def get_run_metrics(store):
    return [tuple(row[1:]) for row in sorted(read_run_history(store).collect())]


def test_run_reads_source_once_and_shuffles_only_affected_rows(spark, store):
    seed_replicas(
        spark.range(NUM_ROWS).selectExpr("id", "0L AS value"), COUNTS_SPEC, [store.root]
    )
    source_df = store.save("source", spark.range(NUM_ROWS))

    def run_updates(day, step):
        change_exprs = ["id", f"{day}L AS value", "'U' AS op", f"{day} AS seq"]
        run(store, day, source_df.where(f"id % {step} = 0").selectExpr(*change_exprs))

    run_updates(day=1, step=1)
    with configured(spark, NO_BROADCAST_CONF):
        # Expected scans: the source, the update journal, the seed copy, the replica and its patch.
        assert (
            count_records_read(spark, partial(run_updates, day=2, step=500))
            < 5.1 * NUM_ROWS
        )
        assert (
            count_records_shuffled(spark, partial(run_updates, day=3, step=500))
            < NUM_ROWS / 20
        )
    assert get_run_metrics(store) == [
        (NUM_ROWS, NUM_ROWS, 0, 0, NUM_ROWS),
        *[(20, NUM_ROWS, 0, 0, 20)] * 2,
    ]


def test_small_run_scans_mixed_operation_journal_once(spark, store):
    seed_replicas(
        spark.range(1).selectExpr("id", "0L AS value"), COUNTS_SPEC, [store.root]
    )
    op_expr = "CASE id % 3 WHEN 0 THEN 'U' WHEN 1 THEN 'I' ELSE 'D' END AS op"
    run(
        store,
        1,
        spark.range(NUM_ROWS).selectExpr("id", "1L AS value", op_expr, "1 AS seq"),
    )
    small_batch_df = spark.range(3).selectExpr(
        "id", "2L AS value", "'U' AS op", "2 AS seq"
    )
    # Expected scans: the journal, the replica and its patch.
    assert (
        count_records_read(spark, partial(run, store, 2, small_batch_df))
        < 2.1 * NUM_ROWS
    )
    assert get_run_metrics(store)[-1] == (3, NUM_ROWS // 3 + 1, 0, 0, 2)


@pytest.mark.parametrize(
    "small_run_factor", [0, scheduled.SMALL_RUN_FACTOR], ids=["small", "bulk"]
)
@pytest.mark.parametrize(("max_broadcast_rows", "max_folders"), [(0, 2), (100, 16)])
def test_runs_handle_null_duplicate_and_invalid_rows(
    spark, store, monkeypatch, max_broadcast_rows, max_folders, small_run_factor
):
    monkeypatch.setattr(scheduled, "SMALL_RUN_FACTOR", small_run_factor)
    for module in (joins, lookups):
        monkeypatch.setattr(module, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    monkeypatch.setattr(store_module, "MAX_FOLDERS", max_folders)
    seed_rows = [(1, None), (2, 0), (2, 0), (3, 0), (None, 0)]
    seed_replicas(
        spark.createDataFrame(seed_rows, "id long, value long"),
        COUNTS_SPEC,
        [store.root],
    )
    runs = [
        [(8, 5, "i", 1), (1, 5, None, 2)],
        [
            (1, None, "U", 10),
            (1, None, "U", 10),
            (3, None, "D", 11),
            (None, 7, "U", 12),
        ],
        [],
        [(1, 9, "U", 3), (2, 9, "U", 20), (3, 9, "I", 21), (4, None, "D", 22)],
    ]
    for day, rows in enumerate(runs, start=1):
        run(
            store,
            day,
            spark.createDataFrame(rows, "id long, value long, op string, seq int"),
        )
    expected = [(2, 5, 0, 0, 0), (3, 4, 0, 1, 0), (0, 4, 0, 0, 0), (4, 5, 1, 0, 2)]
    assert get_run_metrics(store) == expected
    replica_df = store.read(COUNTS_SPEC.name).where("id IS NOT NULL")
    assert sorted(replica_df.collect()) == [(1, None), (2, 9), (3, 9)]
    touched_keys_df = LiveReplica(COUNTS_SPEC).touched_keys(store.snapshot())
    unpruned_null_keys = {None} if len(runs) <= max_folders else set()
    assert {row.id for row in touched_keys_df.collect()} == {
        1,
        2,
        3,
        4,
    } | unpruned_null_keys
