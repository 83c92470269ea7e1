"""Command line: run a replication job on stored folders, or one of the ready-made queries."""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

import rowrelay.queries
from rowrelay.operators.layouts import Layouts
from rowrelay.plans import topology
from rowrelay.plans.evolution import ORIGINAL_NAMES, EvolvingSubscriber
from rowrelay.plans.recovery import replay_dead_letters
from rowrelay.plans.replicas import LiveReplica, seed_replicas, write_snapshot_as_of
from rowrelay.plans.subscriber import DEAD_LETTERS, Subscriber
from rowrelay.queries.common import load_order_log, load_initial_orders
from rowrelay.sales import ORDERS, REPLICATED_SPECS
from rowrelay.session import session_builder
from rowrelay.sources.store import Store
from rowrelay.sources.streams import landing_folder
from rowrelay.sources.tables import QUEUE_SCHEMA, Inputs, change_log_schema
from rowrelay.spec import TableSpec
from rowrelay.streaming import replication, resync


def main(arguments: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(arguments)
    if options.command == "list":
        for name, query in sorted(get_all_queries().items()):
            print(f"{name:28}{query.__doc__}")
        return
    spark = SparkSession.getActiveSession() or session_builder().getOrCreate()
    result = options.run(spark, options)
    if result is not None and options.output:
        result.write.parquet(options.output)
    elif result is not None:
        result.show()


def get_all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The ready-made queries by name."""
    found = {}
    for entry in pkgutil.iter_modules(rowrelay.queries.__path__):
        if entry.name != "common" and not entry.name.endswith("_sql"):
            module = importlib.import_module(f"rowrelay.queries.{entry.name}")
            for name, function in inspect.getmembers(module, inspect.isfunction):
                if function.__module__ == module.__name__ and not name.startswith("_"):
                    found[name] = function
    return found


def _query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run a ready-made query."""
    return get_all_queries()[options.name](spark, options.source)


def _install(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Give every subscriber fresh replicas and its publishers' layouts."""
    subscriptions = Inputs(spark, options.source).subscriptions()
    specs = _published(spark, options)
    subscriber = topology.install(subscriptions, options.source, options.target, specs)
    return topology.describe_installation(subscriber, subscriptions)


def _replicate(spark: SparkSession, options: argparse.Namespace) -> None:
    """Link new subscribers, routes and tables, then send and apply all new statements."""
    subscriptions = Inputs(spark, options.source).subscriptions()
    topology.replicate(
        subscriptions, options.source, options.target, _published(spark, options)
    )


def _subscribe(spark: SparkSession, options: argparse.Namespace) -> None:
    """Keep one subscriber current from the queue files that land in a folder."""
    specs = _published(spark, options)
    kind = EvolvingSubscriber if options.evolve else Subscriber
    subscriber = kind(Store(spark, options.store), specs)
    if not LiveReplica(specs[0]).is_seeded(subscriber.store.snapshot()):
        inputs = Inputs(spark, options.source)
        subscriber.install({spec.name: inputs.starting_copy(spec) for spec in specs})
    service = replication.replicating(subscriber)
    stream = landing_folder(spark, options.queue, QUEUE_SCHEMA, options.files_per_batch)
    if options.every:
        service.start(stream, processingTime=options.every).awaitTermination()
    else:
        service.drain(stream)


def _snapshot(spark: SparkSession, options: argparse.Namespace) -> None:
    """Store the published orders as they stood just before a time, for replicas to reload from."""
    orders = load_initial_orders(spark, options.source)
    log = load_order_log(spark, options.source)
    write_snapshot_as_of(
        Store(spark, options.publisher),
        orders,
        log,
        datetime.fromisoformat(options.time),
    )


def _resync(spark: SparkSession, options: argparse.Namespace) -> None:
    """Reload the order replica range by range, while applying the changes that land in a folder."""
    inputs = Inputs(spark, options.source)
    store = Store(spark, options.store)
    if not LiveReplica(ORDERS).is_seeded(store.snapshot()):
        seed_replicas(inputs.starting_copy(ORDERS).where("false"), ORDERS, [store.root])
    read_publisher = resync.make_snapshot_reader(
        Store(spark, options.publisher), ORDERS
    )
    reader = resync.LiveRangeReader(ORDERS, read_publisher)
    if reader.is_done(store.snapshot()):
        reader.begin(store, options.range_rows)
    job = resync.Resync(store, ORDERS, Layouts.from_catalog(inputs.catalog()), reader)
    schema = change_log_schema(ORDERS)
    job.service().drain(
        landing_folder(spark, options.changes, schema, options.files_per_batch)
    )
    job.finish()


def _replay(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Retry the dead letters that lacked a schema, and apply those that can now be read."""
    store = Store(spark, options.store)
    kind = EvolvingSubscriber if store.snapshot().has(ORIGINAL_NAMES) else Subscriber
    is_shared = "subscriber_id" in store.read(DEAD_LETTERS).columns
    specs = [
        spec.per("subscriber_id") if is_shared else spec for spec in REPLICATED_SPECS
    ]
    return replay_dead_letters(kind(store, specs))


def _export(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Show a stored table, or write it out as plain Parquet."""
    return Store(spark, options.store).read(options.table)


def _published(spark: SparkSession, options: argparse.Namespace) -> list[TableSpec]:
    """The sales tables, and each ``--table NAME:KEY,KEY`` with the schema of its starting copy."""
    further = (table.partition(":") for table in options.table)
    inputs = Inputs(spark, options.source)
    return [
        *REPLICATED_SPECS,
        *(
            TableSpec(n, inputs.table(n).schema, tuple(key.split(",")))
            for n, _, key in further
        ),
    ]


_ARGUMENT_HELP = {
    "name": "one of the queries that the command list shows",
    "source": "the folder of the input tables",
    "target": "the folder for the publishers' and subscribers' stores",
    "queue": "the folder in which Parquet files of queue rows land",
    "changes": "the folder in which Parquet files of flat order changes land",
    "store": "the folder of a store",
    "publisher": "the folder of the store with the publisher's snapshot",
    "time": "a commit time, such as 2025-03-17T00:00:00",
    "table": "a table of the store, such as Sales.Orders or dead_letters",
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="rowrelay", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="Name the ready-made queries.")

    def add(run: Callable, *arguments: str) -> argparse.ArgumentParser:
        command = commands.add_parser(run.__name__.lstrip("_"), help=run.__doc__)
        command.set_defaults(run=run)
        for argument in arguments:
            choices = sorted(get_all_queries()) if argument == "name" else None
            command.add_argument(
                argument,
                metavar=argument,
                choices=choices,
                help=_ARGUMENT_HELP[argument],
            )
        return command

    install, replicate = (
        add(job, "source", "target") for job in (_install, _replicate)
    )
    subscribe = add(_subscribe, "source", "queue", "store")
    reload = add(_resync, "source", "changes", "store", "publisher")
    add(_snapshot, "source", "publisher", "time")
    for with_result in (
        add(_query, "name", "source"),
        install,
        add(_replay, "store"),
        add(_export, "store", "table"),
    ):
        with_result.add_argument(
            "--output", help="a new folder for the result, else it is shown"
        )
    for publishing in (install, replicate, subscribe):
        publishing.add_argument(
            "--table",
            action="append",
            default=[],
            help="a further table, as NAME:KEY[,KEY]",
        )
    for streaming in (subscribe, reload):
        streaming.add_argument("--files-per-batch", type=int, default=1000)
    reload.add_argument("--range-rows", type=int, default=resync.ROWS_PER_RANGE)
    subscribe.add_argument(
        "--every", help="keep running with this trigger, such as '1 minute'"
    )
    subscribe.add_argument(
        "--evolve", action="store_true", help="follow renamed and added columns"
    )
    return parser
