"""Small DataFrame helpers that take SQL expression strings."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowrelay.functions.sql import literal_list


def add_columns(rows: DataFrame, /, **columns: str) -> DataFrame:
    """Append a column for each named SQL expression."""
    return rows.selectExpr(
        "*", *(f"{expr} AS `{name}`" for name, expr in columns.items())
    )


def aggregate(
    rows: DataFrame, group_by: Sequence[str], /, **aggregations: str
) -> DataFrame:
    """Group by the given columns and compute the named aggregate expressions."""
    agg_columns = [F.expr(f"{expr} AS `{name}`") for name, expr in aggregations.items()]
    return rows.groupBy(*group_by).agg(*agg_columns)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def cross_join_names(rows: DataFrame, column: str, names: Sequence[str]) -> DataFrame:
    """Repeat every row once per name, storing the name in a new ``column``."""
    return add_columns(
        rows,
        **{column: f"explode(CAST(array({literal_list(names)}) AS ARRAY<STRING>))"},
    )


def collect_distinct_names(rows: DataFrame, column: str) -> list[str]:
    """Collect the sorted distinct values of a site name column, such as ``subscriber_id``."""
    return sorted(row[0] for row in rows.select(column).distinct().collect())
