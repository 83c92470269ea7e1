"""Queries that apply the flat change log to the orders replica."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from rowrelay.operators import apply, capture, history
from rowrelay.operators.changelog import LOG_ORDER
from rowrelay.plans import replicas, scheduled
from rowrelay.queries.common import (
    order_changes,
    load_order_log,
    create_scratch_store,
    create_seeded_order_store,
    load_initial_orders,
)
from rowrelay.sales import ORDERS


def apply_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all inserts, masked updates and deletes in log order; write and return the orders."""
    store = create_scratch_store(spark)
    replicas.rebuild_replica(
        store, load_initial_orders(spark, data_dir), load_order_log(spark, data_dir)
    )
    return store.read(ORDERS.name)


def apply_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders plus the first insert for each key that is not already present."""
    return apply.apply_inserts(
        load_initial_orders(spark, data_dir), order_changes(spark, data_dir)
    )


def apply_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders with each column set to its last assigned value, including nulls."""
    return apply.apply_updates(
        load_initial_orders(spark, data_dir), load_order_log(spark, data_dir)
    )


def apply_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders, excluding keys deleted by any publisher."""
    return apply.apply_deletes(
        load_initial_orders(spark, data_dir), order_changes(spark, data_dir)
    )


def apply_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the log in one restartable run per arrival week and return each run's metrics."""
    store = create_seeded_order_store(spark, data_dir)
    for week_start, changes in scheduled.split_by_received_week(
        load_order_log(spark, data_dir)
    ):
        scheduled.merge_run(store, week_start, changes)
    return scheduled.read_run_history(store).withColumnRenamed("run", "week_start")


def apply_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each change was applied or ignored, and why."""
    outcomes = history.classify_change_outcomes(
        load_initial_orders(spark, data_dir), load_order_log(spark, data_dir)
    )
    return outcomes.select("publisher_id", "seq", "order_id", "op", "outcome")


def replica_as_of(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2025, 3, 17)
) -> DataFrame:
    """Write and return an orders snapshot from just before ``cutoff``, for recovery or seeding."""
    store = create_scratch_store(spark)
    orders = load_initial_orders(spark, data_dir)
    replicas.write_snapshot_as_of(
        store, orders, load_order_log(spark, data_dir), cutoff
    )
    return store.read(ORDERS.name)


def replica_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return every version of each order with its validity interval (SCD Type 2)."""
    versions = history.build_row_versions(
        load_initial_orders(spark, data_dir), load_order_log(spark, data_dir)
    )
    return create_scratch_store(spark).save("order_history", versions)


def column_audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the publisher, old value and new value of each column change.

    Old values are reconstructed because change records do not include them.
    """
    audit_trail = history.build_audit_trail(
        load_initial_orders(spark, data_dir), load_order_log(spark, data_dir)
    )
    return audit_trail.select(
        "publisher_id",
        "seq",
        "order_id",
        "column_name",
        "commit_ts",
        "old_value",
        "new_value",
    )


def changelog_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return an equivalent, compacted log with at most two changes per key."""
    compacted = capture.format_changes(
        apply.compact_log(load_order_log(spark, data_dir))
    )
    return create_scratch_store(spark).save("compacted_log", compacted)


def write_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find updates that overwrote another publisher's value within 60 seconds."""
    return history.find_write_conflicts(
        load_order_log(spark, data_dir), within_seconds=60
    ).select(
        "order_id",
        "column_name",
        "publisher_id",
        "seq",
        "commit_ts",
        "overwritten_publisher_id",
        "overwritten_seq",
        "overwritten_commit_ts",
    )


def reorder_damage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orders that differ when changes are applied in arrival order instead of commit order."""
    orders = load_initial_orders(spark, data_dir)
    log = load_order_log(spark, data_dir)
    return apply.find_reordering_mismatches(
        orders, log, wrong_order=("received_at", *LOG_ORDER)
    )
