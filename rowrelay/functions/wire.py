"""Encode and decode XML attribute values in version 1 of the wire format.

Numbers are decimal, booleans are ``0`` or ``1``, dates and timestamps are ISO 8601, binary is
padded base64, and strings are base64-encoded UTF-16LE. Encoded values never need XML escaping.
"""

from __future__ import annotations

import string

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    FractionalType,
    IntegralType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from rowrelay.functions.sql import regexp_full_match

# Patterns allowed by the wire format; Spark's casts alone are more lenient.
_INTEGER_PATTERN = r"-?\d++"
_DECIMAL_PATTERN = r"-?\d++(?:\.\d++)?(?:E[-+]?\d++)?"
_FLOAT_PATTERN = rf"{_DECIMAL_PATTERN}|NaN|-?Infinity"
_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIMESTAMP_SECONDS_PATTERN = rf"{_DATE_PATTERN}T\d\d:\d\d:[0-5]\d"
_TIMESTAMP_PATTERN = rf"{_TIMESTAMP_SECONDS_PATTERN}(?:\.\d{{1,7}})?"
# Java matches an enumerated character class by table lookup, which is much faster than ranges.
_BASE64_PATTERN = (
    f"[{string.ascii_uppercase}{string.ascii_lowercase}{string.digits}+/]*={{0,2}}"
)
# Matches raw bytes: either no possible surrogate bytes, or only BMP code units and complete pairs.
_UTF16LE_PATTERN = r"[^\xD8-\xDF]*|(?s:.[^\xD8-\xDF]|.[\xD8-\xDB].[\xDC-\xDF])*+"


def encode(value: str, data_type: DataType) -> str:
    """Encode a value in the wire format, preserving nulls."""
    match data_type:
        case StringType():
            return encode(f"encode({value}, 'UTF-16LE')", BinaryType())
        case BinaryType():
            return rf"replace(base64({value}), '\r\n', '')"
        case BooleanType():
            return f"CAST(CAST({value} AS INT) AS STRING)"
        case TimestampNTZType():
            return f"replace(CAST({value} AS STRING), ' ', 'T')"
        case TimestampType():
            since_epoch = f"INTERVAL '0.000001' SECOND * unix_micros({value})"
            return encode(
                f"TIMESTAMP_NTZ'1970-01-01' + {since_epoch}", TimestampNTZType()
            )
        case NumericType() | DateType():
            return f"CAST({value} AS STRING)"
    raise _unsupported_type_error(data_type)


def decode(text: str, data_type: DataType) -> str:
    """Decode text that passes ``is_valid``. Timestamps are truncated to microseconds."""
    match data_type:
        case StringType():
            return f"decode(unbase64({text}), 'UTF-16LE')"
        case BinaryType():
            return f"unbase64({text})"
        case BooleanType():
            return f"({text} = '1')"
        case TimestampType():
            return f"try_cast(concat({text}, 'Z') AS TIMESTAMP)"
        case NumericType() | DateType() | TimestampNTZType():
            return f"try_cast({text} AS {data_type.simpleString()})"
    raise _unsupported_type_error(data_type)


def is_valid(text: str, data_type: DataType, max_length: int | None = None) -> str:
    """Check whether text is a valid encoding of the type. Malformed text never raises an error."""
    match data_type:
        case StringType():
            num_bytes = f"(3L * octet_length(trim(TRAILING '=' FROM {text})) DIV 4)"
            is_valid_length = f"{num_bytes} % 2 = 0" + (
                f" AND {num_bytes} <= {2 * max_length}" if max_length else ""
            )
            is_valid_utf16 = regexp_full_match(
                f"decode(unbase64({text}), 'ISO-8859-1')", _UTF16LE_PATTERN
            )
            return f"IF({is_valid(text, BinaryType())} AND {is_valid_length}, {is_valid_utf16}, false)"
        case BinaryType():
            return f"(octet_length({text}) % 4 = 0 AND {regexp_full_match(text, _BASE64_PATTERN)})"
        case BooleanType():
            return f"({text} IN ('0', '1'))"
        case IntegralType():
            pattern = _INTEGER_PATTERN
        case DecimalType():
            pattern = _DECIMAL_PATTERN
        case FractionalType():
            pattern = _FLOAT_PATTERN
        case DateType():
            pattern = _DATE_PATTERN
        case TimestampNTZType() | TimestampType():
            pattern = _TIMESTAMP_PATTERN
        case _:
            raise _unsupported_type_error(data_type)
    return f"({regexp_full_match(text, pattern)} AND {decode(text, data_type)} IS NOT NULL)"


def try_decode(text: str, data_type: DataType) -> str:
    """Decode wire-format text, returning null if it is invalid."""
    return f"IF({is_valid(text, data_type)}, {decode(text, data_type)}, NULL)"


def try_parse_timestamp_seconds(text: str) -> str:
    """Parse a timestamp formatted exactly as ``yyyy-MM-ddTHH:mm:ss``, returning null if invalid."""
    return f"IF({regexp_full_match(text, _TIMESTAMP_SECONDS_PATTERN)}, {decode(text, TimestampNTZType())}, NULL)"


def _unsupported_type_error(data_type: DataType) -> TypeError:
    return TypeError(f"the wire format has no encoding for {data_type.simpleString()}")
