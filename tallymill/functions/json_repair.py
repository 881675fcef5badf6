"""Python fallback for the few JSON files that Spark rejects or would parse with precision loss.

Spark's parser limits nesting depth and number length, and rounds long or scientific-notation
numbers to the nearest double. This module rewrites valid JSON to fit those limits without turning
fractional values into integers; Spark then parses the result like any other file.
"""

import json
import math
import re
from decimal import Decimal, InvalidOperation

# Arrays and objects nested deeper than this are validated and then emptied.
MAX_DEPTH = 100
_TOKENS = re.compile(r'"[^"\\]*(?:\\.[^"\\]*)*"?|[\[\]{}]|[^"\[\]{}]+', re.DOTALL)
_MAX_INTEGER_DIGITS = 30


class _RawNumber(str):
    """A JSON number literal preserved as its source text."""


def repair_json(text: str, data: str | None = None) -> str | None:
    """Rewrite a JSON array of records, or an object with that array under the key ``data``.

    Returns None for invalid input. Non-object elements become null, as does a non-array value
    under ``data``.
    """
    try:
        value = _load(_truncate_deep_nesting(text))
    except ValueError:
        return None
    if not isinstance(value, list if data is None else dict):
        return None
    if data is None:
        return _dump(_nullify_non_objects(value))
    return _dump(value | {data: _nullify_non_objects(value.get(data))})


def _nullify_non_objects(elements: object) -> list | None:
    if isinstance(elements, list):
        return [element if isinstance(element, dict) else None for element in elements]
    return None


def _load(text: str) -> object:
    def reject_constant(constant: str) -> None:
        raise ValueError(f"{constant} is not JSON")

    return json.loads(
        text,
        parse_int=_RawNumber,
        parse_float=_RawNumber,
        parse_constant=reject_constant,
    )


def _truncate_deep_nesting(text: str) -> str:
    tokens, bracket_stack = [], []
    for token in _TOKENS.findall(text):
        tokens.append(token)
        if token in ("[", "{"):
            bracket_stack.append(len(tokens) - 1)
        elif token in ("]", "}") and bracket_stack:
            start = bracket_stack.pop()
            if len(bracket_stack) >= MAX_DEPTH:
                _load("".join(tokens[start:]))
                del tokens[start + 1 : -1]
    if bracket_stack:
        raise ValueError("the text ends inside a container")
    return "".join(tokens)


def _dump(value: object) -> str:
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(f"{_dump(key)}:{_dump(item)}" for key, item in value.items())
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(_dump, value)) + "]"
    return (
        _shorten_number(value) if isinstance(value, _RawNumber) else json.dumps(value)
    )


def _shorten_number(literal: str) -> str:
    if len(literal) <= _MAX_INTEGER_DIGITS and "e" not in literal.lower():
        return literal
    nearest_float = float(literal)
    try:
        exact = Decimal(literal)
    except InvalidOperation:
        exact = Decimal("NaN")
    if (
        abs(nearest_float) < 10**_MAX_INTEGER_DIGITS
        and exact == exact.to_integral_value()
    ):
        return f"{int(exact)}.0"
    if math.isinf(nearest_float):
        return "1e999" if nearest_float > 0 else "-1e999"
    if not nearest_float.is_integer() or abs(nearest_float) >= 10**_MAX_INTEGER_DIGITS:
        return repr(nearest_float)
    next_float = math.nextafter(nearest_float, math.inf)
    return f"{int(exact)}.5" if next_float.is_integer() else repr(next_float)
