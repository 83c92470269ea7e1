"""Specifications of replicated tables and the foreign keys between them."""

from __future__ import annotations

import re
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field, replace
from itertools import chain, count

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StructField, StructType

# Metadata columns that change records and stored tables carry alongside the table's own columns.
RESERVED_COLUMNS = frozenset(
    "assigned chunk_number column_ids commit_ts contract_name has_layout is_split mask message_type"
    " op part publisher_id read_id reason received_at seq side site source_key statement_id"
    " subscriber_id version".split()
)

_IDENTIFIER_PATTERN = re.compile(r"[A-Za-z][A-Za-z0-9_]*")


def source_name(name: str) -> str:
    """Convert to the publisher's PascalCase: ``bill_to_customer_id`` to ``BillToCustomerID``."""
    words = re.findall(r"[A-Za-z0-9]+", name)
    return "".join(
        "ID" if word == "id" else word[0].upper() + word[1:] for word in words
    )


def column_name(name: str) -> str:
    """Convert a publisher's PascalCase name to snake_case, reversing ``source_name``."""
    return "_".join(re.findall(r"[A-Z]+(?![a-z])|[A-Za-z][a-z]*|[0-9]+", name)).lower()


@dataclass(frozen=True, eq=False)
class TableSpec:
    """Table metadata used by the operators. Only the first three fields are required.

    Columns may have any name. Reserved names and invalid identifiers are aliased in ``schema``,
    ``key``, change logs and stores. Use ``aliased`` and ``unaliased`` to convert a DataFrame.

    Attributes:
        name: The table name used in catalogs, statements and schema messages.
        schema: The published columns, in table order.
        key: The primary key columns, which are never null.
        root_tag: The XML root element of the table's messages.
        row_tag: The XML element of one row, also the prefix of the table's message types.
        max_lengths: Maximum lengths of string columns, in UTF-16 code units.
        spellings: The publisher's name for each column. Defaults to ``source_name``, with a
            numeric suffix added on collision.
        never_sent: Source names of computed columns that have a column id but are not published.
        compute: Adds computed columns to rows before they are written to a replica.
        scope: Columns that distinguish copies of the table within one DataFrame, such as a site.
        aliases: The alias of each column that needs one, generated on initialization.
    """

    name: str
    schema: StructType
    key: tuple[str, ...]
    root_tag: str = ""
    row_tag: str = ""
    max_lengths: Mapping[str, int] = field(default_factory=dict)
    spellings: Mapping[str, str] = field(default_factory=dict)
    never_sent: tuple[str, ...] = ()
    compute: Callable[[DataFrame], DataFrame] | None = None
    scope: tuple[str, ...] = ()
    aliases: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if not self.key or not set(self.key) <= set(self.columns):
            raise ValueError(f"the key {self.key!r} must name columns of {self.name}")
        if len({column.lower() for column in self.columns}) < len(self.columns):
            raise ValueError(
                f"Spark cannot tell the columns of {self.name} apart by their names"
            )
        aliases = dict(self.aliases)
        source_names = dict(self.spellings)
        for column in self.columns:
            if column.lower() in RESERVED_COLUMNS or not _IDENTIFIER_PATTERN.fullmatch(
                column
            ):
                existing_names = [
                    name.lower() for name in (*self.columns, *aliases.values())
                ]
                aliases[column] = _make_unique_name(
                    f"own_{source_name(column).lower()}", existing_names
                )
            xml_name = source_names.pop(column, None) or _make_unique_name(
                _to_xml_name(column), source_names.values()
            )
            source_names[aliases.get(column, column)] = xml_name
        object.__setattr__(self, "aliases", aliases)
        fields = [
            StructField(self.alias(c.name), c.dataType, c.nullable) for c in self.schema
        ]
        root_tag = self.root_tag or _to_xml_name(self.name)
        derived_attrs = {
            "schema": StructType(fields),
            "key": tuple(map(self.alias, self.key)),
            "max_lengths": {
                self.alias(c): length for c, length in self.max_lengths.items()
            },
            "spellings": source_names,
            "root_tag": root_tag,
            "row_tag": self.row_tag or f"{root_tag}Row",
        }
        for name, value in derived_attrs.items():
            object.__setattr__(self, name, value)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def values(self) -> list[str]:
        """The non-key columns."""
        return [column for column in self.columns if column not in self.key]

    @property
    def identity(self) -> list[str]:
        """The scope and key columns, which uniquely identify a row across all copies."""
        return [*self.scope, *self.key]

    @property
    def sole_key(self) -> str:
        """The single key column, for reports that combine several tables' keys in one column."""
        if len(self.key) != 1:
            raise ValueError(
                f"{self.name} has a composite key, but a single column is needed"
            )
        return self.key[0]

    def type_of(self, column: str) -> DataType:
        return self.schema[column].dataType

    def source_name(self, column: str) -> str:
        return self.spellings[column]

    def alias(self, column: str) -> str:
        return self.aliases.get(column, column)

    def aliased(self, df: DataFrame) -> DataFrame:
        """Rename columns to their aliases in ``schema``, skipping any that are already aliased."""
        existing_columns = df.columns if self.aliases else []
        renames = {
            column: alias
            for column, alias in self.aliases.items()
            if alias not in existing_columns
        }
        return df.withColumnsRenamed(renames) if renames else df

    def unaliased(self, df: DataFrame) -> DataFrame:
        """Select only the table's columns and restore their original names."""
        original_names = {alias: column for column, alias in self.aliases.items()}
        return df.select(*self.columns).withColumnsRenamed(original_names)

    def per(self, *scope: str) -> TableSpec:
        """Return a spec for one copy of the table per value of the ``scope`` columns."""
        return replace(self, scope=scope)

    def only(self, *value_columns: str) -> TableSpec:
        """Prune the spec to the key and ``value_columns`` so nothing else is read or shuffled."""
        selected_fields = [
            column
            for column in self.schema
            if column.name in (*self.key, *value_columns)
        ]
        return replace(self, schema=StructType(selected_fields), compute=None)


@dataclass(frozen=True)
class ForeignKey:
    """A nullable foreign key from ``child.column`` to the primary key of ``parent``."""

    child: TableSpec
    column: str
    parent: TableSpec


def _to_xml_name(name: str) -> str:
    pascal_name = source_name(name)
    return pascal_name if pascal_name[:1].isalpha() else f"_{pascal_name}"


def _make_unique_name(name: str, existing_names: Collection[str]) -> str:
    candidates = chain([name], (f"{name}_{suffix}" for suffix in count(2)))
    return next(
        candidate for candidate in candidates if candidate not in existing_names
    )
