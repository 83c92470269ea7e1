"""Tests that applying changes by aggregation matches sequential replay for all short histories."""

from __future__ import annotations

from itertools import product

import pytest

from rowrelay import TableSpec
from rowrelay.functions.types import BIGINT, BOOLEAN, STRING, schema_of
from rowrelay.operators import capture
from rowrelay.operators.apply import apply_changes, compact_log, prune_log
from rowrelay.operators.changelog import ChangeLog
from rowrelay.sales import INVOICES
from rowrelay.sources.scratch import checkpoint
from rowrelay.sources.tables import Inputs
from tests.support.brute_force import apply_changes_sequentially
from tests.support.datasets import (
    assert_same_rows,
    create_dataframe,
    select_fields,
    collect_rows,
)

SPEC = TableSpec("pairs", schema_of(id=BIGINT, a=BIGINT, b=BIGINT), ("id",))
CHANGE_LOG_SCHEMA = schema_of(
    id=BIGINT,
    a=BIGINT,
    b=BIGINT,
    seq=BIGINT,
    op=STRING,
    assigned=schema_of(a=BOOLEAN, b=BOOLEAN),
)

# Each entry is (op, assigned columns, values are null). Assigned columns only matter for updates.
CHANGE_KINDS = [
    ("I", "a", False),
    ("U", "a", False),
    ("U", "ab", True),
    ("D", "b", False),
    ("X", "a", False),
]
HISTORIES = [
    (has_initial_row, history)
    for length in range(6)
    for history in product(CHANGE_KINDS, repeat=length)
    for has_initial_row in (True, False)
]
INITIAL_ROWS = [
    {"id": key, "a": -1, "b": -1}
    for key, (has_initial_row, _) in enumerate(HISTORIES)
    if has_initial_row
]
CHANGES = [
    {"id": key, "seq": seq, "op": op, "assigned": {c: c in columns for c in "ab"}}
    | dict.fromkeys("ab", None if is_null else seq)
    for key, (_, history) in enumerate(HISTORIES)
    for seq, (op, columns, is_null) in enumerate(history)
]
EXPECTED_ROWS = apply_changes_sequentially(
    SPEC,
    INITIAL_ROWS,
    ((c["op"], c, [name for name in "ab" if c["assigned"][name]]) for c in CHANGES),
)


@pytest.fixture
def start(spark):
    return checkpoint(create_dataframe(spark, INITIAL_ROWS, SPEC.schema))


@pytest.fixture
def log(spark):
    return ChangeLog(
        SPEC,
        checkpoint(
            create_dataframe(spark, CHANGES[::-1] + CHANGES[::7], CHANGE_LOG_SCHEMA)
        ),
    )


def test_apply_matches_sequential_replay_for_up_to_five_changes(start, log):
    assert_same_rows(collect_rows(apply_changes(start, log)), EXPECTED_ROWS)


def test_log_compaction_preserves_result(start, log):
    compacted_log = compact_log(log)
    assert compacted_log.rows.groupBy("id").count().where("count > 2").isEmpty()
    assert_same_rows(collect_rows(apply_changes(start, compacted_log)), EXPECTED_ROWS)


@pytest.mark.parametrize("is_late", ["seq = 0", "seq IN (1, 3)", "seq = 2"])
def test_pruned_log_handles_late_arriving_changes(start, log, is_late):
    on_time_log = log.where(f"NOT ({is_late})")
    pruned_df = prune_log(on_time_log).rows
    assert pruned_df.count() < on_time_log.self_contained().distinct().rows.count()
    merged_log = ChangeLog(SPEC, pruned_df.unionByName(log.where(is_late).rows))
    assert_same_rows(collect_rows(apply_changes(start, merged_log)), EXPECTED_ROWS)


def test_applying_diff_reproduces_target_snapshot(spark, odd):
    inputs = Inputs(spark, odd.folder)
    before_df = inputs.starting_copy(INVOICES)
    after_df = inputs.site_invoices().where("site = 'publisher'").drop("site")
    changes = capture.diff_snapshots(before_df, after_df, INVOICES)
    assert_same_rows(
        collect_rows(apply_changes(before_df, changes)), collect_rows(after_df)
    )


def test_applying_captured_statements_reproduces_publisher_table(spark, sample):
    expected_by_id = {row["invoice_id"]: row for row in sample.table("invoices")}
    for row in sample.sql(
        "FROM invoice_transitions JOIN dml_statements USING (statement_id)"
        " ORDER BY commit_ts, publisher_id, seq, statement_id, side"
    ):
        if row["side"] == "deleted":
            del expected_by_id[row["invoice_id"]]
        else:
            expected_by_id[row["invoice_id"]] = select_fields(row, *INVOICES.columns)

    inputs = Inputs(spark, sample.folder)
    changes = capture.capture_changes(
        inputs.statements(), inputs.transitions(INVOICES), INVOICES
    )
    replica_df = apply_changes(inputs.starting_copy(INVOICES), changes)
    assert_same_rows(collect_rows(replica_df), expected_by_id.values())
