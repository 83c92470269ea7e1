"""Tests that a live resync repairs a replica with corrupted rows or permanently lost changes."""

from __future__ import annotations

from datetime import datetime
from functools import partial

import pytest

from rowrelay.operators.apply import apply_changes
from rowrelay.operators.frames import add_columns
from rowrelay.operators.range_reads import RangeReads
from rowrelay.plans.replicas import seed_replicas
from rowrelay.queries.applying_sql import APPLY_CHANGES
from rowrelay.queries.common import load_order_log, load_initial_orders
from rowrelay.sales import ORDERS
from rowrelay.sources.scratch import checkpoint
from rowrelay.streaming.resync import LiveRangeReader, RecordedRangeReader, Resync
from tests.support.datasets import assert_same_rows, select_fields, collect_rows
from tests.test_backlogs import NO_BROADCAST_CONF
from tests.test_scaling import configured, count_records_shuffled

SPEC = ORDERS.only("customer_id", "comments")


def build_damaged_replica(spark, data, base_dir, as_of_ts):
    """Return a resync from the publisher's state at ``as_of_ts``, and the delivered changes."""
    orders_df = load_initial_orders(spark, data.folder)
    log = load_order_log(spark, data.folder)
    is_committed = f"commit_ts <= TIMESTAMP_NTZ'{as_of_ts}'"
    publisher_df = checkpoint(
        apply_changes(orders_df, log.only(*SPEC.values).where(is_committed))
    )
    # Simulate corruption: shift every row to the wrong key and drop some statements.
    [store] = seed_replicas(
        orders_df.withColumn("order_id", orders_df.order_id + 3), SPEC, [str(base_dir)]
    )
    delivered_df = log.rows.where(f"NOT ({is_committed} AND seq % 3 = 0)")
    reader = LiveRangeReader(
        SPEC, lambda key_filter: (publisher_df.where(key_filter), as_of_ts)
    )
    return Resync(store, SPEC, log.layouts, reader), delivered_df


def assert_replica_repaired(store, data):
    expected = [select_fields(row, *SPEC.columns) for row in data.sql(APPLY_CHANGES)]
    assert_same_rows(collect_rows(store.read(SPEC.name)), expected)


def test_resync_repairs_replica_on_idle_stream(spark, odd, tmp_path):
    resync, delivered_df = build_damaged_replica(
        spark, odd, tmp_path, datetime(2026, 1, 1)
    )
    resync.service().process(delivered_df, batch_id=0)
    with pytest.raises(AssertionError):
        assert_replica_repaired(resync.store, odd)
    resync.reader.begin(resync.store, range_rows=100)
    resync.finish()
    assert_replica_repaired(resync.store, odd)


def test_resync_avoids_shuffling_batch_and_later_range_reads(spark, empty, tmp_path):
    num_rows = 20_000
    timestamp_expr = "make_timestamp_ntz(2025, 3, {}, 0, 0, 0)".format
    orders_df = spark.range(num_rows).selectExpr(
        "id AS order_id", "7L AS customer_id", "'' AS comments"
    )
    ranges_df = spark.range(2).selectExpr(
        "id AS read_id", "10 * id AS first_key", f"9 + {num_rows} * id AS last_key"
    )
    reads = RangeReads(
        add_columns(ranges_df, read_at=timestamp_expr("4 + 20 * read_id")),
        add_columns(orders_df, read_id="IF(order_id < 10, 0L, 1L)"),
    )
    # All deletes except those for key 0 were committed before the first range read.
    deletes_df = add_columns(
        spark.range(num_rows).selectExpr(
            "id % 10 AS order_id", "id AS seq", "'D' AS op"
        ),
        commit_ts=timestamp_expr("IF(order_id = 0, 5, 3)"),
        received_at=timestamp_expr(6),
    )
    [store] = seed_replicas(orders_df.where("order_id < 3"), SPEC, [str(tmp_path)])
    resync = Resync(
        store,
        SPEC,
        load_order_log(spark, empty.folder).layouts,
        RecordedRangeReader(reads),
    )
    with configured(spark, NO_BROADCAST_CONF):
        shuffled_count = count_records_shuffled(
            spark, partial(resync.service().process, deletes_df, 0)
        )
    assert 10 <= shuffled_count < num_rows / 20
    replica_df = store.read(SPEC.name).select("order_id", "customer_id")
    assert dict(replica_df.collect()) == dict.fromkeys(range(1, 10), 7)
