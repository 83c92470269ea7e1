"""Variable-width update bitmasks.

Column id ``c`` maps to bit ``(c - 1) mod 8`` (LSB first) of byte ``(c - 1) div 8`` (leftmost first).
"""


def mask_to_bytes(mask: str) -> str:
    """Convert a mask to an array of byte values (0-255) by decoding one character per byte."""
    return f"transform(split(decode({mask}, 'ISO-8859-1'), ''), _byte -> ascii(_byte))"


def is_bit_set(mask_bytes: str, column_id: str) -> str:
    """Check a column's bit in ``mask_to_bytes`` output. False if out of range or either is null."""
    byte = f"get({mask_bytes}, shiftright({column_id} - 1, 3))"
    return f"(shiftright({byte}, ({column_id} - 1) & 7) & 1 <=> 1)"


def candidate_column_ids(mask_bytes: str) -> str:
    """Return an array of all column ids that a mask of this width can represent."""
    return f"sequence(1, 8 * size({mask_bytes}))"


def encode(column_ids: str, max_column_id: str) -> str:
    """Encode an array of column ids as a mask just wide enough for ``max_column_id``."""
    bit = "IF(shiftright(_id - 1, 3) = _byte, shiftleft(1, (_id - 1) & 7), 0)"
    hex_byte = (
        f"lpad(hex(aggregate(_set_ids, 0, (_bits, _id) -> _bits | {bit})), 2, '0')"
    )
    hex_bytes = f"transform(sequence(0, shiftright({max_column_id} - 1, 3)), _byte -> {hex_byte})"
    # The outer lambda only binds the ids to a variable, so they are not recomputed for each byte.
    return f"unhex(transform(array({column_ids}), _set_ids -> array_join({hex_bytes}, ''))[0])"
