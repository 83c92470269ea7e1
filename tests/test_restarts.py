"""Tests that jobs and services reach the same state regardless of batching, reruns or crashes."""

from __future__ import annotations

from datetime import datetime

import pytest
from rowrelay.operators.apply import apply_changes
from rowrelay.plans import logs, recovery, replicas, scheduled, topology
from rowrelay.plans.publisher import QUEUE
from rowrelay.plans.subscriber import DEAD_LETTERS, REGISTRY
from rowrelay.queries import applying_sql, common, topologies_sql
from rowrelay.sales import INVOICES, ORDERS, PUBLISHED_SPECS
from rowrelay.sources.store import Store
from rowrelay.sources.tables import Inputs
from tests.support import brute_force
from tests.support.crashes import crash_at_commit
from tests.support.datasets import assert_same_rows, select_fields, collect_rows


def assert_subscriber_state(store, data, queue):
    snapshot = store.snapshot()
    messages = brute_force.validate_messages(queue)
    dead_letters_df = snapshot.read(DEAD_LETTERS).select(
        *brute_force.DEAD_LETTER_COLUMNS
    )
    assert_same_rows(collect_rows(dead_letters_df), brute_force.dead_letters(messages))
    assert_same_rows(
        collect_rows(snapshot.read(REGISTRY)), brute_force.registry(messages)
    )
    assert_same_rows(
        collect_rows(snapshot.read(ORDERS.name)),
        brute_force.replica(data, ORDERS, messages),
    )


def test_receive_is_idempotent(spark, odd):
    inputs = Inputs(spark, odd.folder)
    subscriber = common.create_subscriber(inputs, [ORDERS])
    subscriber.receive(inputs.queue())
    dead_letters = collect_rows(subscriber.store.read(DEAD_LETTERS))
    subscriber.receive(inputs.queue())
    assert_subscriber_state(subscriber.store, odd, odd.table("queue_messages"))
    assert_same_rows(collect_rows(subscriber.store.read(DEAD_LETTERS)), dead_letters)


def test_reseeding_overwrites_only_the_target_replica(spark, odd, tmp_path):
    orders_df = common.load_initial_orders(spark, odd.folder)
    target_store, other_store = replicas.seed_replicas(
        orders_df, ORDERS, [f"{tmp_path}/one", f"{tmp_path}/other"]
    )
    with crash_at_commit():
        replicas.seed_replicas(orders_df.where("false"), ORDERS, [other_store.root])
    replicas.seed_replicas(orders_df.where("order_id < 9"), ORDERS, [target_store.root])
    assert_same_rows(
        collect_rows(target_store.read(ORDERS.name)),
        collect_rows(orders_df.where("order_id < 9")),
    )
    assert_same_rows(
        collect_rows(other_store.read(ORDERS.name)), collect_rows(orders_df)
    )


def test_scheduled_runs_are_crash_safe_and_idempotent(spark, odd):
    store = common.create_seeded_order_store(spark, odd.folder)
    weeks = list(
        scheduled.split_by_received_week(common.load_order_log(spark, odd.folder))
    )[:2]
    scheduled.merge_run(store, *weeks[0])
    with crash_at_commit():
        scheduled.merge_run(store, *weeks[1])
    for week in (weeks[1], *weeks):
        scheduled.merge_run(Store(spark, store.root), *week)
    runs_df = scheduled.read_run_history(store).withColumnRenamed("run", "week_start")
    expected = odd.sql(f"FROM ({applying_sql.APPLY_INCREMENTAL}) ORDER BY week_start")[
        :2
    ]
    assert_same_rows(collect_rows(runs_df), expected)
    received = [row for _, week in weeks for row in collect_rows(week.rows)]
    assert_same_rows(
        collect_rows(store.read(ORDERS.name)),
        brute_force.apply_order_changes(odd, received),
    )


def test_subscriber_resumes_from_stored_snapshot(spark, odd, store):
    log = common.load_order_log(spark, odd.folder)
    replicas.write_snapshot_as_of(
        store, common.load_initial_orders(spark, odd.folder), log, datetime(2025, 3, 17)
    )
    remaining_log = log.where(
        f"commit_ts >= TIMESTAMP_NTZ'{store.snapshot().progress['continue_from']}'"
    )
    final_df = apply_changes(store.read(ORDERS.name), remaining_log)
    assert_same_rows(collect_rows(final_df), odd.sql(applying_sql.APPLY_CHANGES))


def test_appends_and_purges_are_crash_safe_and_idempotent(spark, sample, store):
    log = common.load_order_log(spark, sample.folder)
    subscriptions = Inputs(spark, sample.folder).subscriptions()
    for changes in (log.updates(), log, log):
        logs.append_changes(store, changes)
    with crash_at_commit():
        logs.purge_acknowledged_changes(store, subscriptions)
    total_count = log.distinct().rows.count()
    assert store.read(logs.CHANGE_LOG).count() == total_count
    first_purge_count, second_purge_count = (
        sum(
            row.purged_changes
            for row in logs.purge_acknowledged_changes(store, subscriptions).collect()
        )
        for _ in range(2)
    )
    retained_df = store.read(logs.CHANGE_LOG).select(*log.rows.columns)
    assert (
        first_purge_count > 0
        and second_purge_count == 0
        and retained_df.count() == total_count - first_purge_count
    )
    assert retained_df.exceptAll(log.rows).isEmpty()


def test_dead_letter_replay_is_idempotent(spark, odd):
    inputs = Inputs(spark, odd.folder)
    subscriber = common.create_subscriber(inputs)
    subscriber.receive(inputs.queue())
    dead_letters = collect_rows(subscriber.store.read(DEAD_LETTERS))
    first_replay, second_replay = (
        collect_rows(recovery.replay_dead_letters(subscriber)) for _ in range(2)
    )
    assert_same_rows(
        second_replay, [row for row in first_replay if row["outcome"] != "recovered"]
    )
    recovered_counts = [
        subscriber.store.read(recovery.recovered_table_name(spec)).count()
        for spec in PUBLISHED_SPECS
    ]
    assert (
        0 < sum(recovered_counts) == sum(row["row_count"] or 0 for row in first_replay)
    )
    assert_same_rows(collect_rows(subscriber.store.read(DEAD_LETTERS)), dead_letters)


def test_replication_resumes_after_crash_and_install_resets_state(spark, odd, tmp_path):
    subscriptions = Inputs(spark, odd.folder).subscriptions()
    specs = [INVOICES]
    job_args = (subscriptions, odd.folder, str(tmp_path), specs)
    with crash_at_commit(
        lambda path: "subscribers" in path and path.endswith("2.json")
    ):
        topology.replicate(*job_args)
    publisher_store = Store(spark, f"{tmp_path}/publishers")
    sent_count = publisher_store.read(QUEUE).count()
    replica_rows = collect_rows(topology.replicate(*job_args).store.read(INVOICES.name))
    assert publisher_store.read(QUEUE).count() == sent_count

    expected = {
        (subscriber_row["subscriber_id"], row["invoice_id"]): row
        | subscriber_row
        | {"is_present": True}
        for subscriber_row in odd.sql(
            "SELECT DISTINCT subscriber_id FROM subscriptions"
        )
        for row in odd.table("invoices")
    }
    for row in odd.sql(topologies_sql.REPLICATE_END_TO_END):
        if row["table_name"] == INVOICES.name:
            expected[row["subscriber_id"], row["row_key"]] = row
    present_rows = [row for row in expected.values() if row["is_present"]]
    assert_same_rows(
        replica_rows,
        [
            select_fields(row, "subscriber_id", *INVOICES.columns)
            for row in present_rows
        ],
    )

    subscriber = topology.install(*job_args)
    expected_installation = odd.sql(
        f"FROM ({topologies_sql.INSTALL_REPLICATION}) WHERE table_name = 'Sales.Invoices'"
    )
    assert_same_rows(
        collect_rows(topology.describe_installation(subscriber, subscriptions)),
        expected_installation,
    )
    assert subscriber.store.read(DEAD_LETTERS).isEmpty()
