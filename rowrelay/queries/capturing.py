"""Publisher-side queries that turn statements, snapshots and catalogs into changes and messages."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from rowrelay.functions.sql import literal
from rowrelay.operators import capture, outbound, statements
from rowrelay.operators.changelog import ChangeLog, with_envelope_columns
from rowrelay.operators.frames import union_all
from rowrelay.operators.layouts import Layouts
from rowrelay.operators.reconcile import PUBLISHER
from rowrelay.operators.registry import get_latest_versions
from rowrelay.plans.publisher import QUEUE, ROWS_PER_MESSAGE, Publisher
from rowrelay.queries.common import create_scratch_store
from rowrelay.sales import INVOICES, PUBLISHED_SPECS
from rowrelay.sources.tables import Inputs
from rowrelay.spec import TableSpec

_STATEMENT_COLUMNS = ("statement_id", "publisher_id", "seq", "commit_ts")
_ENVELOPE_COLUMNS = (
    "statement_id",
    "op",
    "publisher_id",
    "message_type",
    "contract_name",
    "mask",
)


def capture_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify statements that affected rows as insert, update or delete, with envelope columns."""
    inputs = Inputs(spark, data_dir)
    classified = union_all(
        with_envelope_columns(
            capture.classify_statements(
                inputs.statements(), inputs.transitions(spec), spec
            ),
            spec,
        )
        for spec in PUBLISHED_SPECS
    )
    return classified.select(
        "statement_id",
        "publisher_id",
        "table_name",
        "op",
        "deleted_rows",
        "inserted_rows",
        "key_assigned",
        "version",
        "message_type",
        "contract_name",
    )


def capture_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full rows captured from invoice insert statements."""
    inserts = _capture_changes(Inputs(spark, data_dir), INVOICES, "I")
    return inserts.rows.select(*_STATEMENT_COLUMNS, "op", *INVOICES.columns)


def capture_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys and assigned columns of invoice updates.

    A key change is captured as a delete and an insert.
    """
    updates = _capture_changes(Inputs(spark, data_dir), INVOICES, "U")
    return capture.format_changes(updates, "statement_id")


def capture_delete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the keys captured from delete statements on both published tables."""
    return union_all(
        _capture_changes(Inputs(spark, data_dir), spec, "D").rows.selectExpr(
            *_STATEMENT_COLUMNS,
            f"{literal(spec.name)} AS table_name",
            "op",
            f"{spec.sole_key} AS row_key",
        )
        for spec in PUBLISHED_SPECS
    )


def capture_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the initial invoice snapshot against the publisher's later export."""
    inputs = Inputs(spark, data_dir)
    publisher_snapshot = inputs.site_invoices().where(f"site = '{PUBLISHER}'")
    changes = capture.diff_snapshots(
        inputs.starting_copy(INVOICES), publisher_snapshot, INVOICES
    )
    return capture.format_changes(changes, name="changed_columns")


def undo_statements(
    spark: SparkSession, data_dir: str, since: datetime = datetime(2025, 3, 24)
) -> DataFrame:
    """Return the invoices to restore or remove to roll back statements at or after ``since``."""
    inputs = Inputs(spark, data_dir)
    return capture.build_rollback_plan(
        inputs.statements(), inputs.transitions(INVOICES), INVOICES, since
    )


def capture_continuity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for uncaptured invoice changes between consecutive statements."""
    inputs = Inputs(spark, data_dir)
    initial_snapshot = inputs.starting_copy(INVOICES)
    transitions = inputs.transitions(INVOICES)
    return capture.check_continuity(
        initial_snapshot, inputs.statements(), transitions, INVOICES
    )


def assigned_versus_changed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per column, the share of updates that left the value unchanged."""
    inputs = Inputs(spark, data_dir)
    return union_all(
        statements.count_column_updates(
            inputs.statements(), inputs.transitions(spec), spec
        )
        for spec in PUBLISHED_SPECS
    )


def key_change_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each key change through subsequent key changes to the row's final key."""
    inputs = Inputs(spark, data_dir)
    transitions = {spec: inputs.transitions(spec) for spec in PUBLISHED_SPECS}
    return statements.trace_key_lineage(inputs.statements(), transitions)


def schema_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append one schema message per publisher to a log, with its current tables and column IDs."""
    layouts = Layouts.from_catalog(Inputs(spark, data_dir).catalog())
    with create_scratch_store(spark).transaction() as transaction:
        return transaction.append(
            "messages", outbound.build_schema_messages(get_latest_versions(layouts))
        )


def publish_statements(
    spark: SparkSession, data_dir: str, rows_per_message: int = ROWS_PER_MESSAGE
) -> DataFrame:
    """Publish each statement to its publisher's subscribers and return the reassembled messages."""
    queues = _published(Inputs(spark, data_dir), rows_per_message)
    return outbound.merge_message_parts(queues, _ENVELOPE_COLUMNS)


def publish_statement_parts(
    spark: SparkSession, data_dir: str, rows_per_message: int = ROWS_PER_MESSAGE
) -> DataFrame:
    """Publish each statement and return it as queued, with large ones split into bounded parts."""
    queues = _published(Inputs(spark, data_dir), rows_per_message)
    return queues.select(
        "subscriber_id", *_ENVELOPE_COLUMNS, "part", "row_count", "payload"
    )


def _published(inputs: Inputs, rows_per_message: int) -> DataFrame:
    publisher = Publisher(create_scratch_store(inputs.spark), inputs.subscriptions())
    publisher.publish(
        inputs.statements(),
        {spec: inputs.transitions(spec) for spec in PUBLISHED_SPECS},
        Layouts.from_catalog(inputs.catalog()),
        rows_per_message,
    )
    return publisher.store.read(QUEUE)


def _capture_changes(inputs: Inputs, spec: TableSpec, op: str) -> ChangeLog:
    transitions = inputs.transitions(spec)
    classified = capture.classify_statements(
        inputs.statements(), transitions, spec
    ).where(f"op = '{op}'")
    return capture.build_change_rows(
        capture.derive_operations(classified, spec), transitions, spec
    )
