"""Versioned publisher layouts (column name to id mappings) and helpers for decoding masks."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from rowrelay.functions import masks
from rowrelay.functions.sql import (
    literal,
    literal_list,
    named_struct,
    quote_identifiers,
)
from rowrelay.operators.frames import aggregate, add_columns
from rowrelay.operators.joins import as_of_join
from rowrelay.sources.scratch import checkpoint_with_metrics
from rowrelay.spec import TableSpec

# Aggregate over versions that computes ``Layouts.count``, assuming a typical width of 50 columns.
VERSION_COUNT_EXPR = "greatest(count(*), sum(size(columns)) DIV 50)"

_IDS_BY_NAME = (
    "map_from_entries(transform(filter(columns, _c -> _c.table_name = _table),"
    " _c -> struct(_c.column_name, _c.column_id)))"
)
_LAYOUTS_BY_TABLE = (
    "map_from_entries(transform(array_distinct(columns.table_name),"
    f" _table -> struct(_table, {_IDS_BY_NAME})))"
)


@dataclass(frozen=True)
class Layouts:
    """The column ids assigned by each publisher, versioned by log sequence number.

    Attributes:
        versions: One row per ``publisher_id`` and ``from_seq``. Its ``columns``, an array of
            (table_name, column_name, column_id), supersede all earlier versions from that seq on.
        count: The number of versions, scaled up if they are wide. Determines the join strategy.
        scope: Additional join keys between versions and rows, such as a subscriber.
    """

    versions: DataFrame
    count: int
    scope: Sequence[str] = ()

    @classmethod
    def from_catalog(cls, catalog: DataFrame) -> Layouts:
        """Build layouts from each catalog version's published columns, which may be empty."""
        published_column = (
            "IF(is_published, struct(table_name, column_name, column_id), NULL)"
        )
        versions, metrics = checkpoint_with_metrics(
            aggregate(
                catalog,
                ["publisher_id", "from_seq"],
                columns=f"collect_list({published_column})",
            ),
            count=VERSION_COUNT_EXPR,
        )
        return cls(versions, metrics["count"])

    @property
    def owner(self) -> list[str]:
        return [*self.scope, "publisher_id"]

    def by_table(self) -> DataFrame:
        """Return the versions with ``layouts``, a nested map of table name to column name to id."""
        return add_columns(self.versions, layouts=_LAYOUTS_BY_TABLE)

    def attach(self, rows: DataFrame, /, **columns: str) -> DataFrame:
        """Add columns computed from the version in effect at each row's ``seq``, or null if none.

        ``columns`` are expressions over ``layouts`` (see ``by_table``), evaluated once per version.
        """
        versions = self.by_table().selectExpr(
            *quote_identifiers(self.owner),
            "from_seq AS _from_seq",
            *(f"{expr} AS `{name}`" for name, expr in columns.items()),
        )
        joined = as_of_join(rows, versions, self.owner, "seq", "_from_seq", self.count)
        return joined.drop("_from_seq")


def layout_expr(spec: TableSpec) -> str:
    """Return a ``Layouts.attach`` expression for the table's name-to-id map, or null if absent."""
    return f"layouts[{literal(spec.name)}]"


def column_ids_expr(spec: TableSpec) -> str:
    """Return a ``Layouts.attach`` expression for the column ids in table order, matched by name."""
    layout = layout_expr(spec)
    names = literal_list(map(spec.source_name, spec.columns))
    return f"IF({layout} IS NULL, NULL, transform(array({names}), _name -> {layout}[_name]))"


def with_assigned_flags(
    rows: DataFrame, spec: TableSpec, columns: Sequence[str]
) -> DataFrame:
    """Add ``assigned``, a struct of flags showing which of ``columns`` have their mask bit set.

    ``rows`` must contain ``mask`` and the ``column_ids`` computed by ``column_ids_expr(spec)``.
    """
    flags = {
        column: masks.is_bit_set(
            "_mask_bytes", f"column_ids[{spec.columns.index(column)}]"
        )
        for column in columns
    }
    rows = add_columns(rows, _mask_bytes=masks.mask_to_bytes("mask"))
    return add_columns(rows, assigned=named_struct(flags)).drop("_mask_bytes")


def lookup_column_ids(layout: str, names: str) -> str:
    """Return SQL mapping an array of names to sorted, distinct ids. Unknown names are ignored."""
    ids = f"array_compact(transform({names}, _name -> {layout}[_name]))"
    return f"sort_array(array_distinct({ids}))"
