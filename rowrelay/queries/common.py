"""Input loaders and output helpers shared by the query modules."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from rowrelay.functions.sql import literal
from rowrelay.operators.changelog import ChangeLog
from rowrelay.operators.frames import union_all
from rowrelay.operators.layouts import Layouts
from rowrelay.plans.replicas import seed_replicas
from rowrelay.plans.subscriber import Subscriber
from rowrelay.sales import ORDERS, PUBLISHED_SPECS
from rowrelay.sources.scratch import create_scratch_dir
from rowrelay.sources.store import Store
from rowrelay.sources.tables import Inputs
from rowrelay.spec import TableSpec


def order_changes(spark: SparkSession, data_dir: str) -> ChangeLog:
    """Load the flat order change log without layouts, for jobs that do not decode masks."""
    return ChangeLog(ORDERS, Inputs(spark, data_dir).order_changes())


def load_order_log(spark: SparkSession, data_dir: str) -> ChangeLog:
    """Load the flat order change log with the layouts from the column catalog."""
    layouts = Layouts.from_catalog(Inputs(spark, data_dir).catalog())
    return replace(order_changes(spark, data_dir), layouts=layouts)


def load_initial_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).starting_copy(ORDERS)


def create_scratch_store(spark: SparkSession) -> Store:
    return Store(spark, create_scratch_dir(spark, "store"))


def create_seeded_order_store(spark: SparkSession, data_dir: str) -> Store:
    """Create a store with the orders replica seeded from the initial snapshot."""
    return seed_replicas(
        load_initial_orders(spark, data_dir),
        ORDERS,
        [create_scratch_dir(spark, "store")],
    )[0]


def create_subscriber(inputs: Inputs, replicas: Sequence[TableSpec] = ()) -> Subscriber:
    """Create a subscriber that maintains ``replicas``.

    It validates messages for all published tables, including those it does not replicate.
    """
    specs_by_name = {spec.name: spec for spec in (*PUBLISHED_SPECS, *replicas)}
    subscriber = Subscriber(
        create_scratch_store(inputs.spark), list(specs_by_name.values())
    )
    subscriber.install({spec.name: inputs.starting_copy(spec) for spec in replicas})
    return subscriber


def union_tables(tables: Mapping[TableSpec, DataFrame]) -> DataFrame:
    """Union the tables, adding ``table_name`` and ``row_key``; missing columns are null."""
    return union_all(
        df.selectExpr(
            f"{literal(spec.name)} AS table_name", f"`{spec.sole_key}` AS row_key", "*"
        )
        for spec, df in tables.items()
    )
