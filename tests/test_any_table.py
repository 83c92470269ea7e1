"""Tests for arbitrary (non-sales) tables: all atomic types, composite keys and special names."""

from __future__ import annotations

import pytest

from rowrelay import TableSpec
from rowrelay.functions.types import BIGINT, schema_of
from rowrelay.operators import reconcile
from rowrelay.operators.apply import apply_changes
from rowrelay.operators.capture import diff_snapshots
from rowrelay.plans import topology
from rowrelay.plans.publisher import QUEUE
from rowrelay.plans.sites import RepairError, MultiSiteStore, sent_table_name
from rowrelay.sources.store import Store
from tests.support.datasets import assert_same_rows, collect_rows

ALL_TYPES_QUERY = """
SELECT concat('region ', id % 2) AS `group`, CAST(id DIV 2 AS SMALLINT) AS `order`,
       CAST(id - 5 AS TINYINT) AS `value`, id % 2 = 0 AS `row`,
       array(1e-300, -1.5e300, double('NaN'), double('-inf'), 0.1, NULL)[id % 6] AS ratio,
       CAST(id / 3 AS FLOAT) AS share, CAST(id / 1e9 AS DECIMAL(30, 12)) AS price,
       date_add(DATE'0001-01-01', CAST(id AS INT) * 300000) AS day,
       TIMESTAMP_NTZ'2025-03-09 02:30:00.000001' AS at,
       timestamp_micros(1762061400000001 + id * 1800000000) AS instant,
       unhex(repeat('00FF', CAST(id AS INT) * 20)) AS payload, '' AS reason
FROM range(11)
"""


@pytest.fixture
def table(spark):
    return spark.sql(ALL_TYPES_QUERY)


@pytest.fixture
def spec(table):
    return TableSpec("shop.all_types", table.schema, ("group", "order"))


@pytest.fixture
def sites(store, table, spec):
    sites = MultiSiteStore(store, ["north", "south"], published=[spec])
    sites.seed({spec.name: table})
    return sites


def _at(sites, spec, site):
    return collect_rows(sites.at_site(spec, site))


def test_load_via_messages_is_lossless_and_idempotent(spark, table, spec, tmp_path):
    for _ in range(2):
        replica_df = topology.load_table(table, spec, str(tmp_path), max_rows=4)
        assert_same_rows(collect_rows(replica_df), collect_rows(table))
    queue_df = Store(spark, f"{tmp_path}/publishers").read(QUEUE).where("op = 'I'")
    assert sorted(message.row_count for message in queue_df.collect()) == [3, 4, 4]


def test_update_sends_only_keys_and_assigned_columns(sites, spec):
    sites.update(spec, "`row`", {"value": "value + 1", "day": "NULL"})
    sent_changes = collect_rows(sites.store.read(sent_table_name(spec)))
    assert len(sent_changes) == 6
    for change in sent_changes:
        assert {c for c in spec.values if change["assigned"][c]} == {"value", "day"}
        assert {c for c in spec.columns if change[c] is not None} == {
            *spec.key,
            "value",
        }
    assert sum(row["day"] is None for row in _at(sites, spec, "south")) == 6


def test_overlapping_key_updates_preserve_all_rows(sites, spec, table):
    sites.update(spec, "true", {"order": "`order` + 1"})
    expected = [row | {"order": row["order"] + 1} for row in collect_rows(table)]
    for site in ("publisher", "north"):
        assert_same_rows(_at(sites, spec, site), expected)


def test_repair_commits_only_if_all_differences_are_resolved(
    sites, spec, table, monkeypatch
):
    sites.load(
        {
            spec.name: sites.copies(spec).rows.where(
                "site != 'north' AND (site != 'south' OR `row`)"
            )
        }
    )
    version_before_repair = sites.store.snapshot().version
    with monkeypatch.context() as patch, pytest.raises(RepairError, match="11 rows"):
        original_repairs = reconcile.repairs
        patch.setattr(
            reconcile,
            "repairs",
            lambda copies: original_repairs(copies).where("site = 'south'"),
        )
        sites.repair(spec)
    assert sites.store.snapshot().version == version_before_repair
    assert sites.repair(spec).rows.count() == 11 + 5
    assert_same_rows(_at(sites, spec, "north"), collect_rows(table))
    assert sites.repair(spec).rows.isEmpty()


def test_diff_and_apply_support_more_than_128_columns(spark):
    def make_snapshot(first_key, multiplier):
        value_exprs = [
            f"IF({n} % 7 = id % 7, id * {multiplier}, {n}) AS column_{n}"
            for n in range(130)
        ]
        return spark.range(first_key, first_key + 9, numPartitions=1).selectExpr(
            "id", *value_exprs
        )

    before_df = make_snapshot(0, 1)
    after_df = make_snapshot(2, 5)
    changes = diff_snapshots(
        before_df, after_df, TableSpec("wide", before_df.schema, ("id",))
    )
    assert_same_rows(
        collect_rows(apply_changes(before_df, changes)), collect_rows(after_df)
    )


@pytest.fixture
def awkward(spark):
    """Return a DataFrame whose column names collide at the source, are reserved or need quoting."""
    names = [
        "address_1",
        "address1",
        "subscriber_id",
        "site",
        "op",
        "own_op",
        "a b.c",
        "1st",
        "名",
    ]
    value_exprs = [f"'{i}/' || id AS `{name}`" for i, name in enumerate(names)]
    return spark.range(5).selectExpr("id AS seq", *value_exprs)


def test_load_supports_special_column_names_and_key_only_tables(awkward, tmp_path):
    for df, key in (
        (awkward, ("seq",)),
        (awkward.select("seq", "site"), ("site", "seq")),
    ):
        spec = TableSpec("3 things", df.schema, key)
        replica_df = topology.load_table(df, spec, f"{tmp_path}/{len(key)}", max_rows=2)
        assert_same_rows(collect_rows(replica_df), collect_rows(df))


def test_diffs_and_dml_support_special_column_names(awkward, store):
    spec = TableSpec("things", awkward.schema, ("seq",))
    after_df = awkward.withColumns({"seq": awkward.seq + 2, "op": awkward.site})
    assert_same_rows(
        collect_rows(apply_changes(awkward, diff_snapshots(awkward, after_df, spec))),
        collect_rows(after_df),
    )
    sites = MultiSiteStore(store, ["north"], published=[spec])
    sites.seed({spec.name: awkward})
    sites.update(spec, "site LIKE '3/%'", {"op": "site"})
    sites.shift_keys(spec, 2)
    assert_same_rows(_at(sites, spec, "north"), collect_rows(after_df))


def test_load_fails_on_dead_letters(awkward, tmp_path):
    df = awkward.select("seq", "site")
    spec = TableSpec("things", df.schema, ("seq",), max_lengths={"site": 1})
    with pytest.raises(topology.ReplicationError, match="bad_value"):
        topology.load_table(df, spec, str(tmp_path), max_rows=2)


@pytest.mark.parametrize(
    ("shift", "complaint"),
    [((2**63 - 4,), "1 keys overflow"), ((2, 0, 2), "2 are taken")],
)
def test_key_shift_commits_nothing_on_overflow_or_collision(
    spark, store, shift, complaint
):
    spec = TableSpec("things", spark.range(5).schema, ("id",))
    sites = MultiSiteStore(store, ["north"], published=[spec])
    sites.seed({spec.name: spark.range(5)})
    with pytest.raises(ValueError, match=complaint):
        sites.shift_keys(spec, *shift)
    assert store.snapshot().version == 1


@pytest.mark.parametrize(("column", "key"), [("ID", "id"), ("fine", "absent")])
def test_rejects_invalid_table_specs(column, key):
    with pytest.raises(ValueError, match="things"):
        TableSpec("things", schema_of(id=BIGINT, **{column: BIGINT}), (key,))
