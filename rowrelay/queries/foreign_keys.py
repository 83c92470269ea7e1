"""Referential integrity queries for orders, invoices, invoice lines and ledger entries."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rowrelay.concurrency import run_in_parallel
from rowrelay.operators import inbound, integrity
from rowrelay.operators.apply import apply_changes
from rowrelay.operators.frames import union_all
from rowrelay.queries.common import create_scratch_store
from rowrelay.sales import BACKORDER_FOREIGN_KEY, FOREIGN_KEYS, ORDERS, PUBLISHED_SPECS
from rowrelay.sources.scratch import checkpoint
from rowrelay.sources.tables import SNAPSHOT_FILES, Inputs
from rowrelay.spec import TableSpec

_CHILD_SPECS = {fk.child.name: fk.child for fk in FOREIGN_KEYS}


def orphan_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows whose foreign key references a missing parent."""
    orphans = integrity.find_orphans(_tables(spark, data_dir), FOREIGN_KEYS)
    return orphans.replace(SNAPSHOT_FILES, subset=["child_table", "parent_table"])


def orphans_after_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned rows after applying the queue, and report whether replication caused them."""
    before = _tables(spark, data_dir)
    validated = inbound.validate_queue(
        Inputs(spark, data_dir).queue(), PUBLISHED_SPECS, only_tables=True
    )
    accepted = checkpoint(validated.where("reason IS NULL").drop("payload"))

    def apply_fk_changes(spec: TableSpec) -> tuple[str, DataFrame]:
        fk_columns = [fk.column for fk in FOREIGN_KEYS if fk.child is spec]
        log = inbound.decode_changes(accepted, spec).only(*fk_columns)
        return spec.name, checkpoint(apply_changes(before[spec.name], log))

    after = before | dict(
        run_in_parallel(
            spark, [partial(apply_fk_changes, spec) for spec in PUBLISHED_SPECS]
        )
    )
    orphans = integrity.explain_orphans(before, after, FOREIGN_KEYS)
    orphans = orphans.replace(SNAPSHOT_FILES, subset=["child_table"])
    return orphans.select("child_table", "child_key", "missing_key", "cause")


def backorder_load_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a topological load order, in waves, that satisfies the backorder foreign key.

    Orders that cannot be loaded are flagged as dangling or cyclic.
    """
    load_order = integrity.compute_load_order(
        Inputs(spark, data_dir).starting_copy(ORDERS), BACKORDER_FOREIGN_KEY
    )
    return load_order.withColumnRenamed("last_key", "last_order_id")


def cascade_delete_recursive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cascade delete unpicked orders, write the resulting tables and return the deleted keys."""
    tables = _tables(spark, data_dir)
    keys_to_delete = integrity.plan_cascade_delete(
        tables, FOREIGN_KEYS, ORDERS, "picking_completed_when IS NULL"
    )
    with create_scratch_store(spark).transaction() as transaction:
        transaction.replace_all(
            {
                name: integrity.drop_deleted_keys(
                    tables[name], _CHILD_SPECS[name], keys_to_delete[name]
                )
                for name in tables
            }
        )
    return union_all(
        keys_df.selectExpr(
            f"'{SNAPSHOT_FILES[name]}' AS table_name", "row_key", "depth"
        )
        for name, keys_df in keys_to_delete.items()
    )


def _tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        name: Inputs(spark, data_dir).starting_copy(spec)
        for name, spec in _CHILD_SPECS.items()
    }
