"""Tests that adding a route evaluates subscriptions once and backfills only missing statements."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql.functions import udf

from rowrelay import TableSpec
from rowrelay.functions.types import BIGINT, schema_of
from rowrelay.plans import topology
from rowrelay.plans.publisher import QUEUE
from rowrelay.sources.store import DELETED, Store
from rowrelay.sources.tables import transitions_schema
from tests.support.datasets import write_file, write_tables
from tests.test_scaling import get_query_plan

COUNTS_SPEC = TableSpec("counts", schema_of(id=BIGINT, value=BIGINT), ("id",))


def test_routes_are_evaluated_once_and_receive_only_missing_statements(spark, tmp_path):
    common_fields = {
        "table_name": "counts",
        "commit_ts": datetime(2025, 1, 1),
        "from_seq": 0,
        "seq": 1,
    }
    catalog = [
        common_fields
        | {
            "publisher_id": publisher_id,
            "column_name": name,
            "column_id": column_id,
            "is_published": True,
        }
        for publisher_id in "pq"
        for column_id, name in enumerate(["ID", "Value"], start=1)
    ]
    statements = [
        common_fields | {"publisher_id": publisher_id, "statement_id": statement_id}
        for publisher_id, statement_id in [("p", 1), ("q", 2), ("q", None)]
    ]
    transitions = [
        {"statement_id": statement_id, "side": "inserted", "id": key}
        for statement_id, key in [(1, 10), (2, 20), (None, 30), (4, 40)]
    ]
    write_tables(tmp_path, {"column_catalog": catalog, "dml_statements": statements})
    write_file(tmp_path / "counts.parquet", [{"id": 1}], COUNTS_SPEC.schema)
    write_file(
        tmp_path / "counts_transitions.parquet",
        transitions,
        transitions_schema(COUNTS_SPEC),
    )
    evaluation_count = spark.sparkContext.accumulator(0)

    @udf("string")
    def track_evaluation(subscriber_id):
        evaluation_count.add(1)
        return subscriber_id

    initial_routes = [("p", "first")]
    added_routes = [("q", "second"), ("q", "second"), (None, "second")]
    for routes in (initial_routes, initial_routes + added_routes):
        subscriptions_df = spark.createDataFrame(
            routes, "publisher_id string, subscriber_id string"
        )
        subscriptions_df = subscriptions_df.withColumn(
            "subscriber_id", track_evaluation("subscriber_id")
        )
        subscriber = topology.replicate(
            subscriptions_df, str(tmp_path), f"{tmp_path}/sites", [COUNTS_SPEC]
        )

    stored_df = subscriber.store.read(COUNTS_SPEC.name).select("subscriber_id", "id")
    assert sorted(stored_df.collect()) == [
        ("first", 1),
        ("first", 10),
        ("second", 1),
        ("second", 20),
    ]
    queue_df = Store(spark, f"{tmp_path}/sites/publishers").read(QUEUE)
    sent_df = queue_df.where("op IS NOT NULL").select("subscriber_id", "statement_id")
    assert sorted(sent_df.collect()) == [("first", 1), ("second", 2)]
    assert evaluation_count.value == 2 * len(initial_routes) + len(added_routes)


def test_patches_are_scanned_once_when_all_other_folders_are_skipped(
    spark, store, capsys
):
    store.save("counts", spark.range(5).selectExpr("id", "0L AS value"))
    seed_folders = store.snapshot().folders("counts")
    for patch_rows in (
        [(1, 1, False), (2, 1, False)],
        [(1, None, False), (2, None, True)],
    ):
        with store.transaction() as transaction:
            patch_df = spark.createDataFrame(
                patch_rows, f"id long, value long, {DELETED} boolean"
            )
            transaction.upsert("counts", patch_df, ["id"])
    upserted_df = store.snapshot().read("counts", skip=seed_folders)
    plan = get_query_plan(upserted_df, capsys)
    assert upserted_df.collect() == [(1, None)]
    assert plan.count("FileScan") == 1
