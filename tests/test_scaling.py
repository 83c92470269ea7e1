"""Tests that code paths for large or skewed data give the same results and distribute the work."""

from __future__ import annotations

import uuid
from contextlib import contextmanager, suppress
from functools import partial
from itertools import product

import pytest
from py4j.protocol import Py4JJavaError

from rowrelay import TableSpec
from rowrelay.operators import joins, lookups, ordered
from rowrelay.operators.changelog import ChangeLog
from rowrelay.operators.frames import aggregate
from rowrelay.operators.ordered import SlicedWindow
from rowrelay.plans.replicas import LiveReplica, seed_replicas
from rowrelay.queries import applying, capturing, logs, masks, monitoring, reconciling
from rowrelay.queries.applying_sql import APPLY_OUTCOMES
from rowrelay.sources import store as store_module
from rowrelay.sources.scratch import checkpoint
from rowrelay.sources.tables import Inputs
from rowrelay.streaming import ordering
from tests.support.datasets import assert_same_rows, collect_rows, write_tables


@contextmanager
def configured(spark, settings):
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in settings:
            spark.conf.unset(name)


def get_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 0, many tied on the first sort field."""
    return spark.range(30_000).selectExpr(
        "IF(id % 3 = 0, 0, id % 2000) AS key",
        "struct(greatest(id, 20000) DIV 7 AS time, CAST(xxhash64(id) AS STRING) AS name) AS place",
        "IF(id % 1100 < 3, hash(id) % 100, NULL) AS sparse",
        "hash(id) % 10 AS amount",
    )


def test_sliced_window_matches_native_window_functions(skewed):
    actual_df = SlicedWindow.sampled(skewed, ["key"], "place").scan(
        skewed,
        earlier=ordered.previous_non_null("sparse"),
        later=ordered.next_non_null("sparse"),
        added=ordered.running_sum("amount"),
        most=ordered.running_max("sparse"),
        least=ordered.running_min("sparse"),
        total=ordered.group_total("amount"),
    )
    window = "OVER (PARTITION BY key ORDER BY place)"
    expected_df = skewed.selectExpr(
        "*",
        f"lag(sparse) IGNORE NULLS {window} AS earlier",
        f"lead(sparse) IGNORE NULLS {window} AS later",
        f"sum(amount) {window} AS added",
        f"max(sparse) {window} AS most",
        f"min(sparse) {window} AS least",
        "sum(amount) OVER (PARTITION BY key) AS total",
    )
    assert_same_rows(
        collect_rows(actual_df.select(*expected_df.columns)), collect_rows(expected_df)
    )
    parallelism = skewed.sparkSession.sparkContext.defaultParallelism
    slice_sizes_df = actual_df.groupBy("key", "_slice_by_place").count()
    assert slice_sizes_df.where(f"count > {30_000 // (2 * parallelism)}").isEmpty()


def test_value_propagates_from_slice_with_only_a_null_sort_key(spark):
    df = spark.range(3).selectExpr("id * 0 AS key", "nullif(id, 0) AS place", "id")
    window = SlicedWindow(["key"], "place", slicing=["coalesce(place, 0)"])
    actual_df = window.scan(df, earlier=ordered.previous_non_null("id"))
    assert {row.id: row.earlier for row in actual_df.collect()} == {0: None, 1: 0, 2: 1}


def test_apply_outcomes_handles_heavily_duplicated_change(spark, odd, tmp_path):
    tables = {
        name: odd.table(name)
        for name in ("order_changes", "sales_orders", "column_catalog")
    }
    tables["order_changes"] += tables["order_changes"][:1] * (
        len(tables["order_changes"]) // 2
    )
    data = write_tables(tmp_path, tables)
    changes_df = Inputs(spark, data.folder).order_changes()
    assert SlicedWindow.sampled(changes_df, ["order_id"], "seq").has_heavy_ties
    outcomes_df = applying.apply_outcomes(spark, data.folder)
    assert_same_rows(collect_rows(outcomes_df), data.sql(APPLY_OUTCOMES))


def test_shuffled_lookup_join_splits_skewed_partition(spark, skewed, capsys):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    with configured(spark, skew_join_conf):
        joined_df = joins.lookup_join(
            skewed, aggregate(skewed, ["key"], top="max(place)"), ["key"]
        )
        aggregated_df = aggregate(joined_df, ["key"], below="count_if(place < top)")
        assert sum(row.below + 1 for row in aggregated_df.collect()) == 30_000
        assert "skew=true" in get_query_plan(aggregated_df, capsys)


@pytest.mark.parametrize("count", [1, 600, 10**9], ids=["few", "binned", "huge"])
def test_all_as_of_join_strategies_find_effective_version(spark, count):
    boundary_values = "array(-9223372036854775808L, 9223372036854775807L, 0L)"
    versions_df = spark.range(600).selectExpr(
        "id % 3 AS owner", f"IF(id < 3, {boundary_values}[id], id * id - 900) AS start"
    )
    df = spark.range(4_000).selectExpr(
        "id % 4 AS owner",
        f"IF(id < 12, {boundary_values}[id % 3], id * 100 - 3000) AS seq",
    )
    versions = versions_df.collect()

    def get_effective_start(owner, seq):
        return max(
            (
                start
                for version_owner, start in versions
                if version_owner == owner and start <= seq
            ),
            default=None,
        )

    expected = [row | {"start": get_effective_start(**row)} for row in collect_rows(df)]
    actual_df = joins.as_of_join(df, versions_df, ["owner"], "seq", "start", count)
    assert_same_rows(collect_rows(actual_df), expected)


@pytest.mark.parametrize("max_ranges", [1, 6, 32])
def test_multi_file_lookups_push_down_key_range_filters(
    spark, store, monkeypatch, capsys, max_ranges
):
    monkeypatch.setattr(lookups, "MAX_FILES_READ_WHOLE", 1)
    monkeypatch.setattr(lookups, "MAX_KEY_RANGES", max_ranges)
    df = spark.range(-5_000, 5_000, numPartitions=4).selectExpr(
        """IF(id % 2 = 0, "it's", 'b') AS owner""", "id * 100003 AS seq"
    )
    keys_df = df.where("seq % 499 = 0")
    stored_df = store.save("rows", df)
    actual_df = lookups.filter_by_keys(stored_df, keys_df)
    assert_same_rows(collect_rows(actual_df), collect_rows(keys_df))
    assert ("Or(" in get_query_plan(actual_df, capsys).split("PushedFilters")[1]) == (
        max_ranges > 1
    )
    assert lookups.filter_by_keys(stored_df, keys_df.where("false")).isEmpty()


def count_records_read(spark, job):
    """Run ``job`` and return the number of records its scans read."""
    return sum_task_metric(spark, job, "inputRecords")


def count_records_shuffled(spark, job):
    return sum_task_metric(spark, job, "shuffleWriteRecords")


def sum_task_metric(spark, job, metric):
    """Run ``job`` and sum a task metric from Spark's status store across its stages."""
    sc = spark.sparkContext
    sc.setJobGroup(job_group := uuid.uuid4().hex, "measured")
    job()
    sc.setLocalProperty("spark.jobGroup.id", None)
    tracker, jvm_sc = sc.statusTracker(), sc._jsc.sc()
    jvm_sc.listenerBus().waitUntilEmpty()
    job_infos = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    total = 0
    for stage_id in {stage_id for info in job_infos for stage_id in info.stageIds}:
        # In a long-running session, skipped stages are quickly evicted from the status store.
        with suppress(Py4JJavaError):
            total += getattr(jvm_sc.statusStore().lastStageAttempt(stage_id), metric)()
    return total


def test_merging_adjacent_keys_skips_most_of_replica_seeded_in_random_order(
    spark, tmp_path
):
    num_rows = 2_000_000
    seed_df = spark.range(num_rows).selectExpr(
        f"id * 1234567 % {num_rows} AS id", "xxhash64(id) AS value"
    )
    spec = TableSpec("large", seed_df.schema, ("id",))
    [store] = seed_replicas(seed_df, spec, [str(tmp_path)])
    deletes_df = spark.range(700_000, 700_100).selectExpr(
        "id",
        "0L AS value",
        "'D' AS op",
        "1 AS seq",
        "struct(false AS value) AS assigned",
    )
    with store.transaction() as transaction:
        merge = partial(
            LiveReplica(spec).merge, transaction, ChangeLog(spec, deletes_df)
        )
        assert 1_000 < count_records_read(spark, merge) < num_rows / 20
    assert store.read(spec.name).count() == num_rows - 100


@pytest.mark.parametrize("key", [["route", "seq"], ["name"]])
def test_lookups_skip_data_with_many_routes_or_string_only_keys(
    spark, store, monkeypatch, key
):
    monkeypatch.setattr(lookups, "MAX_FILES_READ_WHOLE", 1)
    df = spark.range(80_000, numPartitions=8).selectExpr(
        "string(id % 48) AS route", "id AS seq", "string(100000 + id) AS name"
    )
    expected_df = checkpoint(df.where("seq BETWEEN 500 AND 599"))
    actual_df = lookups.filter_by_keys(store.save("rows", df), expected_df.select(*key))
    assert 100 <= count_records_read(spark, actual_df.collect) < 11_000
    assert_same_rows(collect_rows(actual_df), collect_rows(expected_df))


def test_range_join_matches_keys_for_any_range_width(spark):
    bounds = [
        -(2**63),
        -(2**40),
        -17,
        -1,
        0,
        15,
        16,
        255,
        4096,
        2**62,
        2**62 + 500,
        2**63 - 1,
    ]
    keys_df = spark.sql(
        f"SELECT explode(array({', '.join(f'{bound}L' for bound in bounds)})) AS key"
    )
    ranges_df = keys_df.toDF("first_key").crossJoin(keys_df.toDF("last_key"))
    expected = [
        (k, low, high) for k, low, high in product(bounds, repeat=3) if low <= k <= high
    ]
    actual_df = joins.range_join(keys_df, ranges_df, "key").select(
        "key", "first_key", "last_key"
    )
    assert sorted(map(tuple, actual_df.collect())) == expected


def test_blocked_conversations_are_not_rewritten(spark, store, monkeypatch):
    def process_batch(batch_id, first_message, last_message):
        batch_df = spark.range(first_message, last_message + 1).selectExpr(
            "'c' AS conversation_id",
            "id AS message_number",
            f"{1000 * batch_id} + id AS queue_id",
            "TIMESTAMP_NTZ'2025-01-01' AS enqueued_at",
        )
        ordering.create_ordered_release_service(store).process(batch_df, batch_id)
        return store.snapshot()

    blocked = process_batch(0, 1, 500)
    assert (
        process_batch(1, 501, 502)
        .appended_since(ordering.PARKED, blocked.version)
        .count()
        == 2
    )
    monkeypatch.setattr(store_module, "MAX_FOLDERS", 2)
    unblocked = process_batch(2, 0, 0)
    assert (
        unblocked.read(ordering.RELEASED).count()
        == ordering.get_release_status(unblocked).count()
        == 503
    )
    assert len(unblocked.folders(ordering.RELEASED)) <= 2


@pytest.mark.parametrize(
    "query",
    [
        applying.apply_outcomes,
        applying.apply_update,
        applying.column_audit_trail,
        applying.reorder_damage,
        applying.write_conflicts,
        capturing.capture_update,
        capturing.undo_statements,
        logs.changelog_partition,
        logs.messages_pack,
        logs.subscriber_backlog,
        masks.mask_decode,
        monitoring.conversation_gaps,
        reconciling.drift_by_column,
        reconciling.reconcile_values,
    ],
)
def test_plans_stay_distributed_and_in_the_jvm(
    spark, sample, capsys, monkeypatch, query
):
    """Plans avoid broadcasts and single-partition stages when all inputs exceed the size limits."""
    for limit in (
        "MAX_BROADCAST_ROWS",
        "MAX_BROADCAST_VERSIONS",
        "MAX_SCANNED_VERSIONS",
    ):
        monkeypatch.setattr(joins, limit, 0)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_query_plan(query(spark, sample.folder), capsys)
    for forbidden_operator in (
        "Cartesian",
        "Broadcast",
        "SinglePartition",
        "Coalesce",
        "Python",
    ):
        assert forbidden_operator not in plan


def test_mask_decoding_prunes_value_columns(spark, sample, capsys):
    masks.mask_pivot(spark, sample.folder).explain("formatted")
    plan = capsys.readouterr().out
    assert "EqualTo(op,U)" in plan and "comments:string" not in plan
