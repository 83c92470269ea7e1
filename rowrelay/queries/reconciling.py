"""Queries that detect, measure and repair drift between publisher tables and their replicas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowrelay.operators import capture, reconcile, sketches
from rowrelay.operators.range_reads import RangeReads, compare_live_replica
from rowrelay.operators.reconcile import SiteCopies
from rowrelay.plans.sites import MultiSiteStore
from rowrelay.queries.common import load_order_log, create_scratch_store
from rowrelay.sales import INVOICES
from rowrelay.sources.tables import Inputs


def reconcile_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each subscriber's invoices with the publisher's and list the columns that differ."""
    return reconcile.compare_values(_copies(spark, data_dir))


def reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each subscriber's monthly row counts with the publisher's."""
    month = "coalesce(date_format(invoice_date, 'yyyy-MM'), 'none')"
    return reconcile.compare_counts(_copies(spark, data_dir), invoice_month=month)


def reconcile_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each subscriber's invoices with the publisher's using row-level checksums."""
    return reconcile.compare_checksums(_copies(spark, data_dir))


def reconcile_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each subscriber's mismatched key ranges, narrowing from a million keys down to one."""
    return reconcile.find_mismatched_ranges(
        _copies(spark, data_dir), widths=(1_000_000, 10_000, 100)
    )


def reconcile_while_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a live replica with publisher range reads, separating drift from in-flight changes."""
    inputs = Inputs(spark, data_dir)
    reads = RangeReads(inputs.range_reads(), inputs.range_read_rows())
    return compare_live_replica(
        inputs.damaged_orders(), load_order_log(spark, data_dir), reads
    )


def drift_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute drift per subscriber and column to distinguish lost updates from mapping errors."""
    return reconcile.compute_column_drift(_copies(spark, data_dir))


def repair_replicas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair and verify every subscriber's stored replica, and return the applied changes."""
    copies = _copies(spark, data_dir)
    sites = MultiSiteStore(
        create_scratch_store(spark), copies.subscribers, published=[INVOICES]
    )
    sites.load({INVOICES.name: copies.rows})
    return capture.format_changes(sites.repair(INVOICES), "site")


def approx_drift_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each subscriber's fraction of mismatched rows from a 10% sample of the keys."""
    return reconcile.estimate_drift_from_sample(_copies(spark, data_dir), share=0.1)


def approx_missing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nearly all missing and extra invoices using stored sketches of under 2 bytes per key."""
    copies = _copies(spark, data_dir)
    sizes = sketches.compute_summary_sizes(copies)
    summaries = create_scratch_store(spark).save(
        "key_summaries", sketches.key_summaries(copies, sizes), partition_by=["site"]
    )
    return sketches.find_missing_keys(copies, summaries, sizes)


def _copies(spark: SparkSession, data_dir: str) -> SiteCopies:
    return SiteCopies.of(INVOICES, Inputs(spark, data_dir).site_invoices())
