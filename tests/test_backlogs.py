"""Tests that the cost of processing a backlog scales linearly with its size."""

from __future__ import annotations

from functools import partial

import pytest

from rowrelay import TableSpec
from rowrelay.operators.changelog import ChangeLog
from rowrelay.plans.replicas import LiveReplica, seed_replicas
from tests.test_scaling import configured, count_records_shuffled

# Disable auto-broadcast so Spark treats every join input as large, as it does for backlog batches.
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def test_sparse_updates_do_not_shuffle_journal_or_initial_snapshot(spark, tmp_path):
    num_rows = 20_000
    df = spark.range(num_rows).selectExpr("id", "0L AS value")
    spec = TableSpec("large", df.schema, ("id",))
    [store] = seed_replicas(df, spec, [str(tmp_path)])

    def merge_updates(step, seq):
        change_exprs = [
            f"{seq}L AS value",
            "'U' AS op",
            f"{seq} AS seq",
            "struct(true value) assigned",
        ]
        log = ChangeLog(
            spec, spark.range(0, num_rows, step).selectExpr("id", *change_exprs)
        )
        with store.transaction() as transaction:
            LiveReplica(spec).merge(transaction, log)

    merge_updates(step=1, seq=1)
    with configured(spark, NO_BROADCAST_CONF):
        assert (
            100
            <= count_records_shuffled(spark, partial(merge_updates, step=200, seq=2))
            < num_rows / 20
        )
    expected = {key: 1 if key % 200 else 2 for key in range(num_rows)}
    assert dict(store.read(spec.name).collect()) == expected
