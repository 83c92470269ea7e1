"""Pure-Python wire format implementation, independent of the library's encoder and decoder."""

from __future__ import annotations

import base64
import re
from collections.abc import Iterable, Mapping
from datetime import date, datetime
from xml.dom import minidom
from xml.parsers.expat import ExpatError
from xml.sax.saxutils import quoteattr

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    IntegerType,
    IntegralType,
    StringType,
    TimestampNTZType,
)

from rowrelay.spec import TableSpec


def build_column_mask(column_ids: Iterable[int], max_column_id: int) -> bytes:
    return sum(1 << (i - 1) for i in set(column_ids)).to_bytes(
        (max_column_id + 7) // 8, "little"
    )


def is_column_set(mask: bytes | None, column_id: int) -> bool:
    return bool(int.from_bytes(mask or b"", "little") >> (column_id - 1) & 1)


def build_change_xml(
    spec: TableSpec, op: str, rows: list[dict], mask: bytes | None = None
) -> str:
    header = (
        _format_attributes({"v": 1, "__mask__": mask})
        + f' __operation__="{op}" PublisherID="p"'
    )
    elements = "".join(
        f"<{spec.row_tag}{_format_attributes({spec.source_name(c): v for c, v in row.items()})}/>"
        for row in rows
    )
    return f"<{spec.root_tag}{header}>{elements}</{spec.root_tag}>"


def build_schema_xml(tables: Mapping[str, Mapping[str, int]]) -> str:
    def build_columns_xml(layout: Mapping[str, int]) -> str:
        column_elements = "".join(
            f'<Column id="{i}" name={quoteattr(name)}/>' for name, i in layout.items()
        )
        return f"<Columns>{column_elements}</Columns>" if layout else ""

    table_elements = "".join(
        f"<Table name={quoteattr(table)}>{build_columns_xml(layout)}</Table>"
        for table, layout in tables.items()
    )
    return f'<Tables PublisherID="p">{table_elements}</Tables>'


def parse_xml(payload: str | None) -> minidom.Element | None:
    try:
        return minidom.parseString(payload or "").documentElement
    except ExpatError:
        return None


def get_child_elements(
    element: minidom.Element, tag: str | None = None
) -> list[minidom.Element]:
    elements = [
        node for node in element.childNodes if node.nodeType == node.ELEMENT_NODE
    ]
    return [child for child in elements if tag in (None, child.tagName)]


def attributes(element: minidom.Element) -> dict[str, str]:
    return dict(element.attributes.items())


def extract_schema_columns(root: minidom.Element) -> list[tuple]:
    """Return (table name, column name, raw column ID) for each column in a schema message."""
    return [
        (attributes(table).get("name"), *map(attributes(column).get, ("name", "id")))
        for table in get_child_elements(root, "Table")
        for group in get_child_elements(table, "Columns")
        for column in get_child_elements(group, "Column")
    ]


def decode_row(spec: TableSpec, raw_values: Mapping[str, str]) -> dict:
    """Decode XML attributes into a row. Raises ValueError if a value violates the wire format."""
    return {
        c: decode(
            raw_values.get(spec.source_name(c)),
            spec.type_of(c),
            spec.max_lengths.get(c),
        )
        for c in spec.columns
    }


def decode(text: str | None, data_type: DataType, max_length: int | None = None):
    if text is None:
        return None
    match data_type:
        case BinaryType():
            return base64.b64decode(text, validate=True)
        case StringType():
            data = base64.b64decode(text, validate=True)
            if max_length is None or len(data) <= 2 * max_length:
                return data.decode("utf-16-le")
        case BooleanType() if text in ("0", "1"):
            return text == "1"
        case IntegralType() if re.fullmatch("-?[0-9]+", text):
            bound = 2 ** (31 if data_type == IntegerType() else 63)
            if -bound <= int(text) < bound:
                return int(text)
        case DateType() if re.fullmatch(r"\d{4}-\d\d-\d\d", text):
            return date.fromisoformat(text)
        case TimestampNTZType() if re.fullmatch(
            r"\d{4}-\d\d-\d\dT[\d:]{8}(\.\d{1,7})?", text
        ):
            return datetime.fromisoformat(text)
    raise ValueError(f"{text!r} is no {data_type.simpleString()}")


def _format_attributes(values: Mapping[str, object]) -> str:
    return "".join(
        f' {name}="{_encode_value(v)}"' for name, v in values.items() if v is not None
    )


def _encode_value(value) -> str:
    match value:
        case str():
            return _encode_value(value.encode("utf-16-le"))
        case bytes():
            return base64.b64encode(value).decode()
        case date():
            return value.isoformat()
    return str(int(value))
