"""Replication jobs that run across a full topology of publishers and subscribers.

The target directory contains two stores: ``publishers`` holds the queues, and ``subscribers`` holds
the replicas, schema registries and dead letters. The same Spark jobs process all subscribers, and
every table has one subdirectory per subscriber.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.types import IntegralType

from rowrelay.concurrency import run_in_parallel
from rowrelay.functions.sql import literal
from rowrelay.operators import outbound
from rowrelay.operators.frames import (
    aggregate,
    cross_join_names,
    collect_distinct_names,
    union_all,
)
from rowrelay.operators.layouts import Layouts
from rowrelay.operators.registry import get_latest_versions
from rowrelay.plans.publisher import Publisher
from rowrelay.plans.replicas import LiveReplica
from rowrelay.plans.subscriber import DEAD_LETTERS, REGISTRY, Subscriber
from rowrelay.sales import REPLICATED_SPECS
from rowrelay.sources.scratch import checkpoint
from rowrelay.sources.store import Store, Transaction
from rowrelay.sources.tables import Inputs
from rowrelay.spec import TableSpec


class ReplicationError(RuntimeError):
    """Raised when a replica that is required to match its source does not."""


def install(
    subscriptions: DataFrame,
    source_dir: str,
    target_dir: str,
    specs: Sequence[TableSpec] = REPLICATED_SPECS,
) -> Subscriber:
    """Reset each subscriber to new replicas, no dead letters and its publishers' latest layouts."""
    inputs = Inputs(subscriptions.sparkSession, source_dir)
    publisher, subscriber = open_stores(subscriptions, target_dir, specs)
    for store in (publisher.store, subscriber.store):
        with store.transaction() as transaction:
            transaction.reset()

    def publish_schemas() -> None:
        publisher.announce(get_latest_versions(Layouts.from_catalog(inputs.catalog())))

    subscriber_ids = collect_distinct_names(subscriptions, "subscriber_id")
    seed_task = partial(seed_missing, subscriber, subscriber_ids, inputs.starting_copy)
    run_in_parallel(inputs.spark, [seed_task, publish_schemas])
    subscriber.follow(publisher.store)
    return subscriber


def describe_installation(
    subscriber: Subscriber, subscriptions: DataFrame
) -> DataFrame:
    """Return the row count, integer key range and registry counts per subscriber and table."""
    snapshot = subscriber.store.snapshot()
    group_cols = ["subscriber_id", "table_name"]
    subscribers = subscriptions.select("subscriber_id")
    expected = cross_join_names(
        subscribers, "table_name", [spec.name for spec in subscriber.specs]
    )

    def row_key_expr(spec: TableSpec) -> str:
        has_integer_key = len(spec.key) == 1 and isinstance(
            spec.type_of(spec.key[0]), IntegralType
        )
        return f"CAST({f'`{spec.key[0]}`' if has_integer_key else 'NULL'} AS BIGINT) AS row_key"

    key_dfs = [
        snapshot.read(spec.name).selectExpr(
            "subscriber_id",
            f"{literal(spec.name)} AS table_name",
            "true AS is_row",
            row_key_expr(spec),
        )
        for spec in subscriber.specs
    ]
    replica_stats = aggregate(
        union_all([expected, *key_dfs]),
        group_cols,
        row_count="count(is_row)",
        min_key="min(row_key)",
        max_key="max(row_key)",
    )
    registry_aggs = {
        "publishers": "count(DISTINCT publisher_id)",
        "registered_columns": "count(*)",
    }
    registry_stats = aggregate(snapshot.read(REGISTRY), group_cols, **registry_aggs)
    return replica_stats.join(registry_stats, group_cols, "left").fillna(
        0, list(registry_aggs)
    )


def replicate(
    subscriptions: DataFrame,
    source_dir: str,
    target_dir: str,
    specs: Sequence[TableSpec] = REPLICATED_SPECS,
    until: datetime | None = None,
) -> Subscriber:
    """Bring every subscriber's replicas up to date with the statements in the source directory.

    Each step is an idempotent commit, so the job can be interrupted at any point and rerun, even
    after new statements have arrived. Statements committed at or after ``until`` are excluded.

    Topology additions since the last run are also picked up. New subscribers and tables are seeded
    from the initial snapshots. New routes are backfilled with their publisher's layouts and earlier
    statements, which are applied in log order. Other subscribers' data is not rewritten.
    """
    inputs = Inputs(subscriptions.sparkSession, source_dir)
    routes = checkpoint(subscriptions.select("publisher_id", "subscriber_id"))
    publisher, subscriber = open_stores(routes, target_dir, specs)

    def publish_changes() -> None:
        layouts = Layouts.from_catalog(inputs.catalog())
        statements = inputs.statements()
        if until is not None:
            statements = statements.where(f"commit_ts < TIMESTAMP_NTZ'{until}'")
        publisher.announce(layouts.versions)
        publisher.publish(
            statements, {spec: inputs.transitions(spec) for spec in specs}, layouts
        )

    subscriber_ids = collect_distinct_names(routes, "subscriber_id")
    seed_task = partial(seed_missing, subscriber, subscriber_ids, inputs.starting_copy)
    run_in_parallel(inputs.spark, [publish_changes, seed_task])
    publisher.retire(subscriber.follow(publisher.store))
    return subscriber


def load_table(
    df: DataFrame, spec: TableSpec, target_dir: str, max_rows: int
) -> DataFrame:
    """Load any table into an empty replica using a schema message and insert messages.

    Raises:
        ReplicationError: If a message was rejected, leaving its rows missing from the replica.
    """
    spark, publisher_id = df.sparkSession, "publisher"
    route = spark.sql(
        f"SELECT '{publisher_id}' AS publisher_id, 'subscriber' AS subscriber_id"
    )
    publisher, subscriber = open_stores(route, target_dir, [spec])

    def publish_initial_load() -> None:
        publisher.announce(
            outbound.build_default_layouts(spark, [spec], publisher_id).versions
        )
        publisher.send(
            outbound.build_initial_load_messages(df, spec, publisher_id, max_rows)
        )

    seed_task = partial(
        seed_missing, subscriber, ["subscriber"], lambda _: df.where("false")
    )
    run_in_parallel(spark, [publish_initial_load, seed_task])
    subscriber.follow(publisher.store)
    require_no_dead_letters(subscriber)
    return spec.unaliased(subscriber.store.read(spec.name))


def open_stores(
    subscriptions: DataFrame, target_dir: str, specs: Sequence[TableSpec]
) -> tuple[Publisher, Subscriber]:
    spark = subscriptions.sparkSession
    return (
        Publisher(Store(spark, f"{target_dir}/publishers"), subscriptions),
        Subscriber(
            Store(spark, f"{target_dir}/subscribers"),
            [s.per("subscriber_id") for s in specs],
        ),
    )


def seed_missing(
    subscriber: Subscriber,
    subscriber_ids: Sequence[str],
    load_snapshot: Callable[[TableSpec], DataFrame],
) -> None:
    """Seed any replicas that the given subscribers are missing, in a single commit."""

    def seed_table(
        transaction: Transaction, spec: TableSpec, seeded_ids: list[str]
    ) -> None:
        replica = LiveReplica(spec)
        missing_ids = sorted(set(subscriber_ids) - set(seeded_ids))
        is_seeded = replica.is_seeded(transaction)
        if missing_ids or not is_seeded:
            snapshot_df = load_snapshot(spec)
            (replica.add_copies if is_seeded else replica.seed)(
                transaction, snapshot_df, missing_ids
            )
            seeded_ids += missing_ids

    with subscriber.store.transaction() as transaction:
        seeded_by_table = transaction.progress.setdefault("holders", {})
        seed_tasks = [
            partial(
                seed_table, transaction, spec, seeded_by_table.setdefault(spec.name, [])
            )
            for spec in subscriber.specs
        ]
        run_in_parallel(subscriber.store.spark, seed_tasks)


def require_no_dead_letters(subscriber: Subscriber) -> None:
    if reason_counts := dict(
        subscriber.store.read(DEAD_LETTERS).groupBy("reason").count().collect()
    ):
        raise ReplicationError(
            f"{subscriber.store.root} has rejected messages: {reason_counts}"
        )
