"""Tests that the cost of applying a change does not grow with other subscribers' replicas."""

from __future__ import annotations

from functools import partial

import pytest

from rowrelay import TableSpec
from rowrelay.functions.types import BIGINT, schema_of
from rowrelay.operators.changelog import ChangeLog
from rowrelay.plans import topology
from rowrelay.plans.replicas import LiveReplica
from rowrelay.plans.subscriber import Subscriber
from rowrelay.queries.topologies import _get_affected_rows
from rowrelay.sources import store as store_module
from tests.test_scaling import count_records_read

NUM_ROWS = 2_000
COUNTS_SPEC = TableSpec(
    "counts", schema_of(id=BIGINT, a=BIGINT, b=BIGINT), ("id",)
).per("subscriber_id")
EARLY = [f"early{i}" for i in range(8)]
LATE = ["late0", "late1"]
EXPECTED_UPDATED_ROWS = sorted(
    (name, 7, -1, 7 if name in EARLY else 70) for name in (*EARLY, *LATE)
)


@pytest.fixture
def subscriber(spark, store):
    """Seed the early and late subscribers from different initial snapshots."""
    subscriber = Subscriber(store, [COUNTS_SPEC])
    for subscriber_ids, factor in ((EARLY, 1), (LATE, 10)):
        seed_df = spark.range(NUM_ROWS).selectExpr(
            "id", "id AS a", f"id * {factor} AS b"
        )
        topology.seed_missing(
            subscriber, subscriber_ids, lambda _, seed_df=seed_df: seed_df
        )
    return subscriber


def update_everywhere(store):
    updates_df = store.spark.range(1).selectExpr(
        f"explode(array{(*EARLY, *LATE)}) AS subscriber_id",
        *("7L AS id", "-1L AS a", "0L AS b", "'U' AS op", "1 AS seq"),
        "struct(true AS a, false AS b) AS assigned",
    )
    with store.transaction() as transaction:
        LiveReplica(COUNTS_SPEC).merge(transaction, ChangeLog(COUNTS_SPEC, updates_df))


def test_merge_scans_identical_initial_snapshots_once(spark, store, subscriber):
    assert count_records_read(spark, partial(update_everywhere, store)) < 3 * NUM_ROWS
    replicas_df = store.read(COUNTS_SPEC.name).select(
        "subscriber_id", *COUNTS_SPEC.columns
    )
    assert sorted(replicas_df.where("id = 7").collect()) == EXPECTED_UPDATED_ROWS
    assert replicas_df.count() == 10 * NUM_ROWS


def test_affected_rows_are_read_without_scanning_initial_snapshots(
    spark, store, subscriber, monkeypatch
):
    def collect_affected_rows():
        return sorted(
            _get_affected_rows(subscriber)
            .select("subscriber_id", *COUNTS_SPEC.columns)
            .collect()
        )

    assert collect_affected_rows() == []
    update_everywhere(store)
    assert count_records_read(spark, collect_affected_rows) < NUM_ROWS
    assert collect_affected_rows() == EXPECTED_UPDATED_ROWS
    monkeypatch.setattr(store_module, "MAX_FOLDERS", 2)
    with store.transaction() as transaction:
        transaction.tidy(COUNTS_SPEC.name)
    assert len(store.snapshot().folders(COUNTS_SPEC.name)) == 1
    assert collect_affected_rows() == EXPECTED_UPDATED_ROWS
