"""Helpers for reading and writing test datasets and for order-insensitive row comparison."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping
from functools import cached_property
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rowrelay.functions.types import BIGINT, DOUBLE, STRING, TIMESTAMP_NTZ, schema_of
from rowrelay.sales import INVOICE_LINES, INVOICES, LEDGER_ENTRIES, ORDERS
from rowrelay.sources import tables

SCHEMAS = {
    "sales_orders": ORDERS.schema,
    "invoices": INVOICES.schema,
    "invoice_lines": INVOICE_LINES.schema,
    "ledger_entries": LEDGER_ENTRIES.schema,
    "site_invoices": StructType([*INVOICES.schema]).add("site", STRING),
    "dml_statements": tables.STATEMENTS_SCHEMA,
    "invoice_transitions": tables.transitions_schema(INVOICES),
    "order_transitions": tables.transitions_schema(ORDERS),
    "order_changes": tables.change_log_schema(ORDERS),
    "queue_messages": tables.QUEUE_SCHEMA,
    "migration_messages": tables.QUEUE_SCHEMA,
    "damaged_orders": ORDERS.schema,
    "range_reads": tables.RANGE_READS_SCHEMA,
    "range_read_rows": StructType([*ORDERS.schema]).add("read_id", BIGINT),
    "column_catalog": tables.CATALOG_SCHEMA,
    "subscriptions": tables.SUBSCRIPTIONS_SCHEMA,
    "orders": schema_of(
        o_orderkey=BIGINT,
        o_orderstatus=STRING,
        o_totalprice=DOUBLE,
        o_orderdate=TIMESTAMP_NTZ,
    ),
    "documents": schema_of(
        doc_id=BIGINT, text=STRING, lang=STRING, source=STRING, n_chars=BIGINT
    ),
}


class Dataset:
    """A directory of Parquet input tables, each exposed as a DuckDB view."""

    def __init__(self, folder: str):
        self.folder = folder

    def __repr__(self) -> str:
        return f"Dataset({self.folder!r})"

    @cached_property
    def _database(self) -> duckdb.DuckDBPyConnection:
        connection = duckdb.connect()
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{self.folder}/{name}.parquet'"
            )
        return connection

    def sql(self, query: str) -> list[dict]:
        cursor = self._database.execute(query)
        column_names = [column[0] for column in cursor.description]
        return [dict(zip(column_names, row, strict=True)) for row in cursor.fetchall()]

    def table(self, name: str) -> list[dict]:
        return self.sql(f"FROM {name}")


def write_tables(folder: Path, rows_by_table: Mapping[str, list[dict]]) -> Dataset:
    """Write every input table to Parquet. Omitted tables are empty and omitted columns are null."""
    folder.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        write_file(folder / f"{name}.parquet", rows_by_table.get(name, []), schema)
    return Dataset(str(folder))


def write_file(path: Path, rows: list[dict], schema: StructType) -> None:
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(schema)), path)


def create_dataframe(
    spark: SparkSession, rows: Iterable[dict], schema: StructType
) -> DataFrame:
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def select_fields(row: Mapping, *names: str, **extra_fields) -> dict:
    return {name: row[name] for name in names} | extra_fields


def group_rows_by(rows: Iterable, key) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def assert_same_rows(actual: Iterable[dict], expected: Iterable[dict]) -> None:
    actual = Counter(map(_to_hashable, actual))
    expected = Counter(map(_to_hashable, expected))
    extra = list(actual - expected)
    missing = list(expected - actual)
    assert (
        not extra and not missing
    ), f"{len(extra)} rows too many, such as {extra[:2]}\n{len(missing)} missing, as {missing[:2]}"


def _to_hashable(value):
    match value:
        case dict():
            return tuple(
                sorted((name, _to_hashable(item)) for name, item in value.items())
            )
        case list():
            return tuple(map(_to_hashable, value))
        case float():
            return f"{value:.12g}"
    return value
