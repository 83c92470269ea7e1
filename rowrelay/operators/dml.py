"""Bulk DML on a publisher's table, represented as transition rows (before and after images)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from rowrelay.functions.sql import named_struct
from rowrelay.operators.capture import assigned_value_exprs
from rowrelay.operators.changelog import ChangeLog
from rowrelay.operators.frames import add_columns, union_all
from rowrelay.operators.ordered import SlicedWindow, running_sum
from rowrelay.sources.scratch import checkpoint_with_count
from rowrelay.sources.store import DELETED
from rowrelay.spec import TableSpec


@dataclass(frozen=True)
class Statement:
    """A DML statement: the before and after images of affected rows, and the columns it sets."""

    spec: TableSpec
    deleted: DataFrame | None = None
    inserted: DataFrame | None = None
    set_columns: Sequence[str] = ()

    def outcome(self) -> DataFrame:
        """Return the after image of each affected key, or a tombstone flagged ``DELETED``."""
        columns, dfs = self.spec.columns, []
        if self.inserted is not None:
            dfs.append(
                add_columns(self.inserted.select(*columns), **{DELETED: "false"})
            )
        if self.deleted is not None:
            removed = self.deleted
            if self.inserted is not None:
                removed = removed.join(self.inserted, list(self.spec.key), "left_anti")
            dfs.append(add_columns(removed.select(*columns), **{DELETED: "true"}))
        return union_all(dfs)

    def changes(self) -> ChangeLog:
        """Build the change log to publish, containing only keys and assigned columns.

        An update to a key column is emitted as a delete followed by an insert.
        """
        is_update = self.deleted is not None and self.inserted is not None
        if is_update and not set(self.set_columns) & set(self.spec.key):
            operations = [("U", self.inserted, self.set_columns)]
        else:
            operations = [
                ("D", self.deleted, ()),
                ("I", self.inserted, self.spec.values),
            ]
        dfs = []
        for part, (op, rows, columns) in enumerate(operations):
            if rows is not None:
                assigned = named_struct(
                    {c: str(c in columns) for c in self.spec.values}
                )
                tagged = add_columns(
                    rows, part=str(part), op=f"'{op}'", assigned=assigned
                )
                dfs.append(
                    tagged.selectExpr(
                        "part", "op", "assigned", *assigned_value_exprs(self.spec)
                    )
                )
        return ChangeLog(self.spec, union_all(dfs))


def update_where(
    table: DataFrame,
    spec: TableSpec,
    condition: Column | str,
    assignments: Mapping[str, str],
) -> Statement:
    """Set columns of the matching rows to SQL expressions, all evaluated on the old values."""
    set_columns = list(map(spec.alias, assignments))
    if unknown_columns := set(set_columns) - set(spec.columns):
        raise ValueError(f"{spec.name} has no columns {sorted(unknown_columns)}")
    old_rows = table.where(condition)
    new_rows = old_rows.withColumns(
        {
            c: expr(value).cast(spec.type_of(spec.alias(c)))
            for c, value in assignments.items()
        }
    )
    return Statement(spec, spec.aliased(old_rows), spec.aliased(new_rows), set_columns)


def delete_where(
    table: DataFrame, spec: TableSpec, condition: Column | str
) -> Statement:
    return delete_keys(spec, spec.aliased(table.where(condition)))


def insert_copies(
    table: DataFrame,
    spec: TableSpec,
    condition: Column | str,
    assignments: Mapping[str, str],
) -> Statement:
    """Insert a copy of each matching row with ``assignments`` applied, skipping existing keys."""
    copies = update_where(table, spec, condition, assignments).inserted
    return Statement(
        spec, inserted=copies.join(spec.aliased(table), list(spec.key), "left_anti")
    )


def shift_keys(
    table: DataFrame,
    spec: TableSpec,
    offset: int,
    first_key: int | None = None,
    last_key: int | None = None,
) -> Statement:
    """Add an offset to the integer keys in a range (default: all). New and old keys may overlap.

    Raises:
        ValueError: If a key would overflow, or collide with a row outside the range.
    """
    table, key = spec.aliased(table), spec.sole_key
    bounds = [(">=", first_key), ("<=", last_key)]
    in_range = (
        " AND ".join(f"`{key}` {op} {n}" for op, n in bounds if n is not None) or "true"
    )
    shifted = f"try_cast(decimal(0) + `{key}` + {offset} AS {spec.type_of(key).simpleString()})"
    new_keys = table.where(in_range).selectExpr(f"{shifted} AS _key")
    unchanged_keys = table.where(f"NOT ({in_range})").selectExpr(
        f"`{key}` AS _key", "true AS _is_taken"
    )
    counts = new_keys.join(unchanged_keys, "_key", "left").selectExpr(
        "count_if(_key IS NULL)", "count(_is_taken)"
    )
    overflows, collisions = counts.first()
    if overflows or collisions:
        raise ValueError(
            f"shifting {spec.name} by {offset}: {overflows} keys overflow, {collisions} are taken"
        )
    return update_where(table, spec, in_range, {key: shifted})


def delete_keys(spec: TableSpec, keys: DataFrame) -> Statement:
    """Delete the rows with these keys. Their values are never sent, so they are not fetched."""
    null_values = {
        c: f"CAST(NULL AS {spec.type_of(c).simpleString()})" for c in spec.values
    }
    return Statement(spec, deleted=add_columns(keys.select(*spec.key), **null_values))


def clone_rows(table: DataFrame, spec: TableSpec, condition: Column | str) -> DataFrame:
    """Return copies of the matching rows, each with its ``source_key``.

    The copies get consecutive keys after the table's maximum key, in source key order.
    """
    key = spec.sole_key
    max_key = spec.aliased(table).agg(F.max(key)).scalar()
    matching = spec.aliased(table.where(condition)).withColumnRenamed(key, "source_key")
    source_rows, row_count = checkpoint_with_count(
        matching.withColumn("_greatest", max_key)
    )
    window = SlicedWindow.sampled(source_rows, ["_greatest"], "source_key", row_count)
    numbered = window.scan(source_rows, _number=running_sum("1"))
    new_key = f"CAST(_greatest + _number AS {spec.type_of(key).simpleString()})"
    return add_columns(numbered, **{key: new_key}).select("source_key", *spec.columns)
