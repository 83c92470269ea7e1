"""Checksum values are implementation-defined, but verdicts must match a full value comparison."""

from __future__ import annotations

from rowrelay.functions import compare
from rowrelay.functions.types import STRING, schema_of
from rowrelay.queries import reconciling, topologies
from rowrelay.queries.reconciling_sql import RECONCILE_VALUES
from rowrelay.sales import INVOICES
from tests.support.datasets import assert_same_rows, create_dataframe, select_fields


def test_checksum_verdicts_match_value_comparison(results):
    columns = ("site", "invoice_id", "verdict")
    for dataset, actual in results(reconciling.reconcile_checksums):
        expected = [
            select_fields(row, *columns) for row in dataset.sql(RECONCILE_VALUES)
        ]
        assert_same_rows([select_fields(row, *columns) for row in actual], expected)
        for row in actual:
            assert (row["site_checksum"] is None) == (row["verdict"] == "missing")
            assert (row["publisher_checksum"] is None) == (row["verdict"] == "extra")


def test_checksum_changes_when_values_move_between_columns(spark):
    values = [None, "", "NULL", "a", "A", "a ", "b", "ab", "é", "é"]
    df = create_dataframe(
        spark,
        [{"x": x, "y": y} for x in values for y in values],
        schema_of(x=STRING, y=STRING),
    )
    assert (
        df.selectExpr(compare.checksum(["x", "y"])).distinct().count()
        == len(values) ** 2
    )


def test_cloned_rows_get_consecutive_keys_and_match_across_sites(results):
    for dataset, actual in results(topologies.replicate_clone_rows):
        expected = dataset.sql("""
            SELECT unnest(['publisher', 'subscriber1', 'subscriber2']) AS site,
                   invoice_id AS source_invoice_id,
                   * REPLACE ((SELECT max(invoice_id) FROM invoices)
                              + row_number() OVER (ORDER BY invoice_id) AS invoice_id)
            FROM invoices WHERE returned_delivery_data IS NULL
            """)
        columns = ("site", "source_invoice_id", *INVOICES.columns)
        assert_same_rows([select_fields(row, *columns) for row in actual], expected)
        key_checksums = {(row["invoice_id"], row["checksum"]) for row in actual}
        assert (
            len(key_checksums)
            == len({checksum for _, checksum in key_checksums} - {None})
            == len(actual) // 3
        )
