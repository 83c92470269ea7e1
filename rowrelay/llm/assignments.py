"""Extract assignments of literal values from source code and configuration files.

One small lexer covers the assignments of common languages and formats: ``a = "x"``, ``a := "x"``,
``"a": "x"``, ``a => 'x'``, ``A=x``, ``a: x``, ``a: str = "x"``, ``set("a", "x")``, ``<a>x</a>`` and
``key="a" value="x"``. A value may concatenate literals and previously assigned variables with
``+`` or a dot surrounded by spaces, or interpolate variables as ``$a``, ``${a}`` or ``{a}``.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

_NAME_PATTERN = r"[A-Za-z_][\w.-]*+"
_ASSIGNMENT_TARGET_RE = re.compile(
    rf"""
      \b(?:name|key)=["'](?P<attribute>{_NAME_PATTERN})["']\s+value=
    | <(?P<element>{_NAME_PATTERN})>
    | \(\ *["'](?P<argument>{_NAME_PATTERN})["']\ *,\ *(?=["'])
    | (?<![\w.-])-*+(?P<name>{_NAME_PATTERN})(?:["']\]?)?[\ \t]*+(?::\ *+[\w\[\]]++\ ++(?==))?
      (?P<operator>:=|=>|\+=|=(?!=)|:(?![/:]))(?P<gap>[\ \t]*+)
    """,
    re.VERBOSE | re.ASCII,
)
_QUOTED_LITERAL_RE = re.compile(
    r"""[bfru]{0,2}(?:(?P<fence>\"\"\"|''')(?P<block>(?s:.)*?)(?P=fence)
        | (?P<quote>["'`])(?P<line>(?:\\.|(?!(?P=quote))[^\\\n])*+)(?P=quote))""",
    re.VERBOSE,
)
_UNQUOTED_VALUE_RE = re.compile(r"""(?:\$\{\w+\}|[^\s"'`,;()\[\]{}<>&])++""")
_CONCAT_OPERATOR_RE = re.compile(r"[ \t]*\+\s*|[ \t]+\.[ \t]+")
_INTERPOLATION_RE = re.compile(r"\$?\{([A-Za-z_][\w.]*)\}|\$([A-Za-z_]\w*)")
_IDENTIFIER_RE = re.compile(r"\$?[A-Za-z_][A-Za-z_.]*\d{0,2}")
_LINE_END_RE = re.compile(r"[ \t]*(?:[\r\n#]|\Z)")
_ASSIGNMENT_HINT_RE = re.compile(r"[=:<(]")

# Cap on tracked lengths, so that repeated self-concatenation cannot grow them without bound.
_LONG_VALUE_THRESHOLD = 1 << 20


@dataclass(eq=False)
class Constant:
    """An expression's value. The string is never materialized, as it could grow exponentially.

    Attributes:
        spans: Start and end offsets of the expression's own literals in the source text.
        parts: Previously assigned constants that the expression references.
        length: Length of the full value.
        alphabet: Distinct ASCII characters in the full value.
    """

    spans: list[tuple[int, int]] = field(default_factory=list)
    parts: list[Constant] = field(default_factory=list)
    length: int = 0
    alphabet: frozenset[str] = frozenset()

    def add_literal(self, text: str, start: int, end: int) -> None:
        if start < end:
            self.spans.append((start, end))
            self.length += end - start
            self.alphabet |= frozenset(filter(str.isascii, set(text[start:end])))

    def include(self, other: Constant) -> None:
        self.parts.append(other)
        self.length = min(self.length + other.length, _LONG_VALUE_THRESHOLD)
        self.alphabet |= other.alphabet


def parse_assignments(text: str) -> Iterator[tuple[str, Constant]]:
    """Yield each assignment's name and constant value, in source order."""
    constants: dict[str, Constant] = {}
    position = 0
    while hint := _ASSIGNMENT_HINT_RE.search(text, position):
        position = max(position, text.rfind("\n", position, hint.start()))
        line_end = text.find("\n", hint.start())
        line_end = len(text) if line_end < 0 else line_end
        while target := _ASSIGNMENT_TARGET_RE.search(text, position, line_end):
            name = next(
                filter(None, target.group("attribute", "element", "argument", "name"))
            )
            value = Constant()
            if target["operator"] == "+=" and name in constants:
                value.include(constants[name])
            position = _parse_value(text, target, constants, value)
            constants[name] = value
            if value.length:
                yield name, value
        position = max(position, line_end)


def _parse_value(
    text: str, target: re.Match[str], constants: dict[str, Constant], value: Constant
) -> int:
    """Parse the operands following ``target`` into ``value`` and return their end offset."""
    position = target.end()
    while True:
        if operand := _QUOTED_LITERAL_RE.match(text, position):
            span = operand.span("block" if operand["fence"] else "line")
            _add_interpolated_literal(text, *span, constants, value)
        elif not (operand := _UNQUOTED_VALUE_RE.match(text, position)):
            return position
        elif operand[0] in constants:
            value.include(constants[operand[0]])
        elif "$" in operand[0] or _is_unquoted_literal(text, target, operand):
            _add_interpolated_literal(text, *operand.span(), constants, value)
        if not (concat_operator := _CONCAT_OPERATOR_RE.match(text, operand.end())):
            return operand.end()
        position = concat_operator.end()


def _is_unquoted_literal(
    text: str, target: re.Match[str], token: re.Match[str]
) -> bool:
    """Check whether an unquoted token is a literal rather than a call, a variable or prose."""
    if token.start() != target.end() or text.startswith(("(", "["), token.end()):
        return False
    if target["element"]:
        return text.startswith("</", token.end())
    if target["operator"] == ":":
        return bool(_LINE_END_RE.match(text, token.end()))
    is_shell_style = not target["gap"] and not text.startswith((",", ")"), token.end())
    return is_shell_style or not _IDENTIFIER_RE.fullmatch(token[0])


def _add_interpolated_literal(
    text: str, start: int, end: int, constants: dict[str, Constant], value: Constant
) -> None:
    """Add a literal to ``value``, resolving interpolated variables from ``constants``."""
    for placeholder in _INTERPOLATION_RE.finditer(text, start, end):
        resolved = constants.get(placeholder[1] or placeholder[2])
        if resolved or placeholder[1] or placeholder.span() == (start, end):
            value.add_literal(text, start, placeholder.start())
            start = placeholder.end()
        if resolved:
            value.include(resolved)
    value.add_literal(text, start, end)
