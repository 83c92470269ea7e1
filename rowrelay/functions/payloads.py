"""Serialize and parse XML message payloads."""

from __future__ import annotations

from collections.abc import Iterator
from xml.etree import ElementTree
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, expr
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, MapType

from rowrelay.functions import wire
from rowrelay.functions.envelope import VERSION
from rowrelay.functions.types import BINARY, INT, STRING, schema_of
from rowrelay.spec import TableSpec

SCHEMA_ROOT_TAG = "Tables"
SCHEMA_TABLE_TAG = "Table"

# Characters that terminate an attribute or that XML parsers normalize to spaces.
# The ampersand comes first to avoid double escaping.
_XML_ESCAPE_CHARS = '&<>"\t\n\r'

# Parsed XML uses far more memory than its text, so flush results after this many input characters.
_SLICE_CHARS = 1 << 20

_PARSED_PAYLOAD_SCHEMA = schema_of(
    root_tag=STRING,
    version=STRING,
    operation=STRING,
    publisher_id=STRING,
    mask=STRING,
    child_count=INT,
    rows=ArrayType(MapType(STRING, STRING)),
    columns=ArrayType(
        schema_of(table_name=STRING, column_name=STRING, column_id=STRING)
    ),
)


def build_row_element(spec: TableSpec) -> str:
    """Serialize a row as an XML element with one attribute per non-null column."""
    attributes = [
        _xml_attribute(
            spec.source_name(column), wire.encode(f"`{column}`", spec.type_of(column))
        )
        for column in spec.columns
    ]
    return f"concat_ws('', '<{spec.row_tag}', {', '.join(attributes)}, '/>')"


def build_change_payload(spec: TableSpec, row_elements: str) -> str:
    """Wrap an array of row elements in a message, using ``publisher_id``, ``op`` and ``mask``."""
    header = [
        _xml_attribute("v", f"'{VERSION}'"),
        _xml_attribute("__mask__", wire.encode("mask", BINARY)),
        _xml_attribute("__operation__", "op"),
        _xml_attribute("PublisherID", _escape_xml("publisher_id")),
    ]
    root_tag = spec.root_tag
    return f"concat_ws('', '<{root_tag}', {', '.join(header)}, '>', {row_elements}, '</{root_tag}>')"


def build_schema_payload(tables: str) -> str:
    """Build the schema message for ``publisher_id`` from an array of (name, array of (id, name))."""
    id_attribute = _xml_attribute("id", "CAST(_column.id AS STRING)")
    column_xml = f"concat('<Column', {id_attribute}, {_xml_attribute('name', _escape_xml('_column.name'))}, '/>')"
    table_xml = (
        f"concat_ws('', '<Table', {_xml_attribute('name', _escape_xml('_table.name'))}, '><Columns>',"
        f" transform(_table.columns, _column -> {column_xml}), '</Columns></Table>')"
    )
    return (
        f"concat_ws('', '<Tables', {_xml_attribute('PublisherID', _escape_xml('publisher_id'))}, '>',"
        f" transform({tables}, _table -> {table_xml}), '</Tables>')"
    )


def parse_payload(payload: str, row_tag: str) -> Column:
    """Parse a payload into a struct without decoding its values. Null if the XML is malformed.

    The struct holds the root's tag, header attributes and child count, the attributes of each
    child named ``row_tag``, and the columns listed in a schema message.

    This is the only Python UDF used in replication. ``from_xml`` is not a substitute: it is
    case-insensitive, ignores the root tag and any content after the root, and drops attributes
    that are not in its schema.
    """
    arrow_type = to_arrow_type(_PARSED_PAYLOAD_SCHEMA)

    # Nested functions are pickled by value, so executors do not need this package installed.
    def parse_xml(text: str | None, tag: str | None) -> tuple | None:
        # Use expat directly: ElementTree's parser resolves namespaces, which would rewrite names.
        parser = expat.ParserCreate()
        builder = ElementTree.TreeBuilder()
        parser.StartElementHandler, parser.EndElementHandler = (
            builder.start,
            builder.end,
        )
        try:
            parser.Parse(text or "", True)
        except (expat.ExpatError, ValueError, LookupError):
            return None
        root = builder.close()
        rows = [child for child in root if child.tag == tag]
        columns = None
        if root.tag == SCHEMA_ROOT_TAG:
            columns = [
                (table.get("name"), column.get("name"), column.get("id"))
                for table in rows
                for column in table.iterfind("Columns/Column")
            ]
        header = map(root.get, ("v", "__operation__", "PublisherID", "__mask__"))
        return (root.tag, *header, len(root), [row.items() for row in rows], columns)

    def split_payloads(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, tags in batches:
            records, buffered_chars = [], 0
            for scalar, tag in zip(texts, tags.to_pylist(), strict=True):
                if buffered_chars >= _SLICE_CHARS:
                    yield pa.array(records, arrow_type)
                    records, buffered_chars = [], 0
                records.append(parse_xml(text := scalar.as_py(), tag))
                buffered_chars += len(text or "")
            yield pa.array(records, arrow_type)

    # Marked nondeterministic only to stop the optimizer from duplicating the UDF call in filters.
    parse_udf = arrow_udf(split_payloads, _PARSED_PAYLOAD_SCHEMA).asNondeterministic()
    return parse_udf(
        expr(f"try_validate_utf8({payload})"), expr(f"CAST({row_tag} AS STRING)")
    )


def _xml_attribute(name: str, text: str) -> str:
    return f"""concat(' {name}="', {text}, '"')"""


def _escape_xml(text: str) -> str:
    for character in _XML_ESCAPE_CHARS:
        text = f"replace({text}, char({ord(character)}), '&#{ord(character)};')"
    return text
