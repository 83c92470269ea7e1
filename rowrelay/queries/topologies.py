"""End-to-end queries that set up sites and replicate changes from publisher to subscribers."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rowrelay.functions import compare
from rowrelay.functions.sql import literal, quote_identifiers, struct_of
from rowrelay.operators import dml
from rowrelay.operators.apply import to_keyed_structs
from rowrelay.operators.frames import (
    aggregate,
    cross_join_names,
    add_columns,
    union_all,
)
from rowrelay.operators.joins import lookup_join
from rowrelay.operators.reconcile import PUBLISHER
from rowrelay.plans import topology
from rowrelay.plans.publication import Publication
from rowrelay.plans.replicas import LiveReplica, seed_replicas
from rowrelay.plans.sites import MultiSiteStore
from rowrelay.plans.subscriber import Subscriber
from rowrelay.queries.common import create_scratch_store
from rowrelay.sales import (
    INVOICE_FOREIGN_KEYS,
    INVOICE_LINES,
    INVOICES,
    LEDGER_ENTRIES,
    PUBLISHED_SPECS,
)
from rowrelay.sources.scratch import create_scratch_dir
from rowrelay.sources.tables import SNAPSHOT_FILES, Inputs
from rowrelay.spec import TableSpec

SUBSCRIBERS = ("subscriber1", "subscriber2")


def snapshot_seed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed two subscribers with a snapshot of a keyed table and return both replicas."""
    table = Inputs(spark, data_dir).table("orders")
    spec = TableSpec("orders", table.schema, ("o_orderkey",))
    target_dir = create_scratch_dir(spark, "replicas")
    stores = seed_replicas(
        table, spec, [f"{target_dir}/{name}" for name in SUBSCRIBERS]
    )
    return union_all(
        store.read(spec.name).selectExpr(f"{literal(name)} AS subscriber_id", "*")
        for name, store in zip(SUBSCRIBERS, stores, strict=True)
    )


def install_replication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set up each subscriber's replicas, registry and dead-letter table, and return a summary."""
    subscriptions = Inputs(spark, data_dir).subscriptions()
    subscriber = topology.install(
        subscriptions, data_dir, create_scratch_dir(spark, "topology")
    )
    return topology.describe_installation(subscriber, subscriptions)


def replicate_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate all statements through XML queues and return each subscriber's affected rows."""
    subscriptions = Inputs(spark, data_dir).subscriptions()
    target_dir = create_scratch_dir(spark, "topology")
    return _get_affected_rows(
        topology.replicate(subscriptions, data_dir, target_dir, PUBLISHED_SPECS)
    )


def link_subscriber_live(
    spark: SparkSession, data_dir: str, linked_at: datetime = datetime(2025, 3, 17)
) -> DataFrame:
    """Add a subscriber and routes mid-replication; return the affected rows before and after."""
    subscriptions = Inputs(spark, data_dir).subscriptions()
    target_dir = create_scratch_dir(spark, "topology")
    subscriber_id = col("subscriber_id")
    existing_subscriber_routes, new_subscriber_routes = (
        subscriptions.where(subscriber_id == subscriber) for subscriber in SUBSCRIBERS
    )
    other_routes = subscriptions.where(~subscriber_id.isin(*SUBSCRIBERS))
    initial_routes = other_routes.unionByName(
        existing_subscriber_routes.join(
            new_subscriber_routes, "publisher_id", "left_semi"
        )
    )
    before = _get_affected_rows(
        topology.replicate(initial_routes, data_dir, target_dir, until=linked_at)
    )
    after = _get_affected_rows(topology.replicate(subscriptions, data_dir, target_dir))
    computed_columns = ["confirmed_delivery_time", "confirmed_received_by"]
    stages = union_all(
        [add_columns(before, stage="'before'"), add_columns(after, stage="'after'")]
    )
    return stages.select(
        "stage",
        *(c for c in after.columns if c not in computed_columns),
        *computed_columns,
    )


def publish_further_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish two more tables to live subscribers, run DML on them, and return all sites' rows."""
    inputs = Inputs(spark, data_dir)
    publication = Publication(spark, create_scratch_dir(spark, "topology"), SUBSCRIBERS)
    publication.publish(
        "invoices", inputs.starting_copy(INVOICES), INVOICES.key, by_copy=True
    )
    lines_table = "invoice_lines"
    ledger_table = "ledger_entries"
    publication.publish(
        lines_table, inputs.starting_copy(INVOICE_LINES), ["invoice_line_id"]
    )
    publication.publish(
        ledger_table, inputs.starting_copy(LEDGER_ENTRIES), ["ledger", "entry_id"]
    )
    publication.deliver()
    statements = [
        (
            lines_table,
            dml.update_where,
            "quantity >= 10",
            {"unit_price": "unit_price / 2"},
        ),
        (lines_table, dml.delete_where, "unit_price IS NULL"),
        (
            ledger_table,
            dml.insert_copies,
            "ledger = 'customer'",
            {"ledger": "'review'"},
        ),
        (ledger_table, dml.update_where, "ledger = 'review'", {"invoice_id": "NULL"}),
        (ledger_table, dml.delete_where, "ledger = 'customer' AND invoice_id IS NULL"),
    ]
    for step, statement in enumerate(statements, start=1):
        publication.execute(step, *statement)
    publication.deliver()
    publication.verify()
    return union_all(
        copies.rows.selectExpr(
            "site",
            f"{literal(copies.spec.name)} AS table_name",
            f"concat_ws(':', {', '.join(copies.spec.key)}) AS row_key",
            *copies.spec.columns,
        )
        for copies in map(publication.copies, (lines_table, ledger_table))
    )


def replicate_any_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the documents table into an empty replica via messages, given only schema and key."""
    table = Inputs(spark, data_dir).table("documents")
    spec = TableSpec("documents", table.schema, ("doc_id",))
    return topology.load_table(
        table, spec, create_scratch_dir(spark, "topology"), max_rows=25
    )


def replicate_update_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shift the date of invoices with chilled items at the publisher; return them for each site."""
    inputs = Inputs(spark, data_dir)
    sites = _create_sites(inputs, INVOICES)
    condition = "total_chiller_items > 0"
    sites.update(INVOICES, condition, {"invoice_date": "date_add(invoice_date, 1)"})

    row_struct = struct_of(INVOICES.columns)
    matching = inputs.starting_copy(INVOICES).where(condition)
    expected = sites.at_publisher(INVOICES).selectExpr(
        "invoice_id", f"{row_struct} AS expected"
    )
    return (
        matching.selectExpr("invoice_id", "invoice_date AS old_invoice_date")
        .join(expected, "invoice_id")
        .join(sites.copies(INVOICES).rows, "invoice_id")
        .selectExpr(
            "site",
            "invoice_id",
            "old_invoice_date",
            "invoice_date",
            f"{row_struct} <=> expected AS equals_publisher",
        )
    )


def replicate_cascade_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cascade-delete credit notes at the publisher and return row and orphan counts per site."""
    specs = (INVOICES, INVOICE_LINES, LEDGER_ENTRIES)
    sites = _create_sites(Inputs(spark, data_dir), *specs)
    before = sites.store.snapshot()
    sites.delete(INVOICES, "is_credit_note", INVOICE_FOREIGN_KEYS)
    after = sites.store.snapshot()

    old_rows, new_rows = (
        union_all(
            snapshot.read(spec.name).selectExpr(
                "site", f"'{SNAPSHOT_FILES[spec.name]}' AS table_name", "invoice_id"
            )
            for spec in specs
        )
        for snapshot in (before, after)
    )
    parents = after.read(INVOICES.name).selectExpr(
        "site", "invoice_id", "true AS has_parent"
    )
    new_rows = lookup_join(new_rows, parents, ["site", "invoice_id"], "left")
    all_sites = cross_join_names(
        spark.range(1, numPartitions=1), "site", [PUBLISHER, *SUBSCRIBERS]
    )
    site_table_pairs = cross_join_names(
        all_sites, "table_name", [SNAPSHOT_FILES[spec.name] for spec in specs]
    )
    return aggregate(
        union_all(
            [
                add_columns(old_rows, is_new="false"),
                add_columns(new_rows, is_new="true"),
                site_table_pairs,
            ]
        ),
        ["site", "table_name"],
        rows_before="count_if(NOT is_new)",
        rows_after="count_if(is_new)",
        orphans_after="count_if(is_new AND invoice_id IS NOT NULL AND has_parent IS NULL)",
    )


def replicate_clone_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clone undelivered invoices under new keys; return the clones with checksums for each site."""
    sites = _create_sites(Inputs(spark, data_dir), INVOICES)
    new_keys = sites.clone(INVOICES, "returned_delivery_data IS NULL")
    return new_keys.join(sites.copies(INVOICES).rows, "invoice_id").selectExpr(
        "site",
        "source_key AS source_invoice_id",
        *INVOICES.columns,
        f"{compare.checksum(INVOICES.columns)} AS checksum",
    )


def replicate_key_change(
    spark: SparkSession,
    data_dir: str,
    offset: int = 10,
    first_key: int | None = None,
    last_key: int | None = None,
) -> DataFrame:
    """Shift publisher invoice keys into an overlapping range; return old and new keys per site."""
    inputs = Inputs(spark, data_dir)
    sites = _create_sites(inputs, INVOICES)
    sites.shift_keys(INVOICES, offset, first_key, last_key)

    expected = to_keyed_structs(sites.at_publisher(INVOICES), INVOICES, "expected")
    keys = (
        inputs.starting_copy(INVOICES)
        .select("invoice_id")
        .join(expected, "invoice_id", "full")
    )
    actual = to_keyed_structs(
        sites.copies(INVOICES).rows, INVOICES.per("site"), "found"
    )
    site_keys = cross_join_names(keys, "site", [PUBLISHER, *SUBSCRIBERS])
    return site_keys.join(actual, ["site", "invoice_id"], "left").selectExpr(
        "site",
        "invoice_id",
        "found IS NOT NULL AS is_present",
        *(f"found.{column}" for column in INVOICES.values),
        "found <=> expected AS equals_publisher",
    )


def _get_affected_rows(subscriber: Subscriber) -> DataFrame:
    """Return the current row, if any, for each subscriber and key affected by a message."""
    snapshot = subscriber.store.snapshot()

    def get_table_rows(spec: TableSpec) -> DataFrame:
        replica, key = LiveReplica(spec), spec.sole_key
        keys = replica.touched_keys(snapshot).withColumnRenamed(key, "row_key")
        rows = replica.rewritten_rows(snapshot)
        joined = keys.join(
            add_columns(rows, row_key=key), ["subscriber_id", "row_key"], "left"
        )
        return joined.selectExpr(
            "subscriber_id",
            f"{literal(spec.name)} AS table_name",
            "row_key",
            f"{key} IS NOT NULL AS is_present",
            *quote_identifiers(rows.drop("subscriber_id").columns),
        )

    return union_all(map(get_table_rows, subscriber.specs))


def _create_sites(inputs: Inputs, *specs: TableSpec) -> MultiSiteStore:
    sites = MultiSiteStore(
        create_scratch_store(inputs.spark), SUBSCRIBERS, published=[INVOICES]
    )
    sites.seed({spec.name: inputs.starting_copy(spec) for spec in specs})
    return sites
