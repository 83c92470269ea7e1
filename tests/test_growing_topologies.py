"""Tests for adding subscribers, routes and tables while replication is running."""

from __future__ import annotations

from datetime import datetime

import pytest

from rowrelay import TableSpec
from rowrelay.functions.types import BIGINT, STRING, schema_of
from rowrelay.operators import dml
from rowrelay.plans import topology
from rowrelay.plans.publication import Publication
from rowrelay.plans.publisher import QUEUE, Publisher
from rowrelay.queries.topologies import link_subscriber_live
from rowrelay.queries.topologies_sql import LINKED_ROWS
from rowrelay.sales import add_confirmed_delivery
from rowrelay.sources import store as store_module
from rowrelay.sources.scratch import checkpoint
from rowrelay.sources.store import Store
from tests.support.crashes import crash_at_commit
from tests.support.datasets import (
    assert_same_rows,
    collect_rows,
    write_file,
    write_tables,
)

SHOPS_SCHEMA = schema_of(id=BIGINT, site=STRING)


def test_late_subscriptions_converge_to_same_state_as_initial_ones(results):
    def run_and_check_computed_columns(spark, folder):
        result_df = checkpoint(link_subscriber_live(spark, folder))
        replicated_df = result_df.drop(
            "confirmed_delivery_time", "confirmed_received_by"
        )
        assert_same_rows(
            collect_rows(result_df), collect_rows(add_confirmed_delivery(replicated_df))
        )
        return replicated_df

    for dataset, actual in results(run_and_check_computed_columns):
        assert_same_rows(actual, dataset.sql(LINKED_ROWS))


def test_custom_table_backfills_new_routes_once_without_rewriting_others(
    spark, tmp_path, monkeypatch
):
    common_fields = {
        "publisher_id": "p",
        "table_name": "shops",
        "commit_ts": datetime(2025, 1, 1),
    }
    catalog = [
        common_fields
        | {
            "from_seq": 0,
            "column_name": name,
            "column_id": column_id,
            "is_published": True,
        }
        for column_id, name in enumerate(["ID", "Site"], start=1)
    ]
    statement = common_fields | {"statement_id": 1, "seq": 1, "set_columns": ["Site"]}
    write_tables(tmp_path, {"column_catalog": catalog, "dml_statements": [statement]})
    write_file(tmp_path / "shops.parquet", [{"id": 1, "site": "old"}], SHOPS_SCHEMA)
    write_file(
        tmp_path / "shops_transitions.parquet",
        [
            {"statement_id": 1, "side": "deleted", "id": 1, "site": "old"},
            {"statement_id": 1, "side": "inserted", "id": 1, "site": "new"},
        ],
        schema_of(statement_id=BIGINT, side=STRING, id=BIGINT, site=STRING),
    )
    spec = TableSpec("shops", SHOPS_SCHEMA, ("id",))

    def replicate(routes):
        subscriptions_df = spark.sql(
            f"FROM VALUES {routes} AS t(publisher_id, subscriber_id)"
        )
        store = topology.replicate(
            subscriptions_df, str(tmp_path), f"{tmp_path}/sites", [spec]
        ).store
        shops_df = store.read("shops")
        return shops_df.inputFiles(), dict(
            shops_df.select("subscriber_id", "own_site").collect()
        )

    initial_files, site_by_subscriber = replicate(
        "('p', 'first'), ('silent', 'widened')"
    )
    assert site_by_subscriber == {"first": "new", "widened": "old"}
    all_routes = "('p', 'first'), ('p', 'widened'), ('p', 'newcomer')"
    files, site_by_subscriber = replicate(all_routes)
    assert site_by_subscriber == dict.fromkeys(["first", "widened", "newcomer"], "new")
    assert set(initial_files) < set(files)
    assert not any("=first" in file for file in set(files) - set(initial_files))

    publisher_store = Store(spark, f"{tmp_path}/sites/publishers")
    assert publisher_store.read(QUEUE).count() == 6
    with monkeypatch.context() as patch:
        patch.setattr(store_module, "MAX_FOLDERS", 1)
        Publisher(publisher_store, spark.range(0)).retire(
            publisher_store.snapshot().version
        )
    assert (
        replicate(all_routes)[1] == site_by_subscriber
        and publisher_store.read(QUEUE).isEmpty()
    )


def test_publication_resumes_after_crash_and_detects_drift(spark, tmp_path):
    def run_publication():
        publication = Publication(spark, str(tmp_path), ["north"], rows_per_message=2)
        publication.publish(
            "counts", spark.range(5).selectExpr("id", "id AS seq"), ["id"]
        )
        publication.execute(
            1, "counts", dml.update_where, "seq > 0", {"seq": "seq + 1"}
        )
        publication.deliver()
        return publication

    for crash_path in (
        "publishers/_commits/0000000002",
        "subscribers/_commits/0000000002",
    ):
        with crash_at_commit(lambda path, crash_path=crash_path: crash_path in path):
            run_publication()
    publication = run_publication()
    publication.verify()
    copies = publication.copies("counts")
    north_df = copies.spec.unaliased(copies.rows.where("site = 'north'"))
    assert dict(north_df.collect()) == {0: 0, 1: 2, 2: 3, 3: 4, 4: 5}
    publication.execute(2, "counts", dml.delete_where, "id = 0")
    with pytest.raises(topology.ReplicationError, match="1 rows of counts"):
        publication.verify()
