"""Rewrite the rare JSON payloads that Spark's parser would round or reject.

Spark parses a number with an exponent or over 38 digits as a double, and fails on very long
numbers, very long keys and deep nesting. Such payloads are validated here by the same strict
rules and rewritten as simpler JSON from which Spark reads every field correctly.
"""

import hashlib
import json
import re
from collections.abc import Mapping
from decimal import ROUND_05UP, Decimal

# Maps each JSON key to read to the keys to read from its elements.
Shape = Mapping[str, "Shape"]

# No field holds a number this large, or has more than four decimal places.
_OUT_OF_RANGE_SENTINEL = 10**20
_DECIMAL_QUANTUM = Decimal("1e-6")

_MAX_KEY_LENGTH = 50_000
_MAX_PARSE_DEPTH = 100
_STRING_OR_BRACKET_PATTERN = re.compile(r'"[^"\\]*(?:\\.[^"\\]*)*"?|([\[\]{}])')


def simplified(payload: bytes, shape: Shape) -> bytes | None:
    """Return simplified JSON with the same keys and types, or None if the payload is not strict JSON.

    Values outside ``shape`` are emptied. Keys too long for Spark are truncated with a hash suffix.
    """
    try:
        value = _parse(payload.decode())
    except ValueError:
        return None
    return _write(value, shape if isinstance(value, dict) else None).encode(
        errors="replace"
    )


def _parse(text: str) -> object:
    """Validate the whole text, but return containers at depth ``_MAX_PARSE_DEPTH`` as empty lists."""
    fragment_stack, depth, offset = [[]], 0, 0
    for token in _STRING_OR_BRACKET_PATTERN.finditer(text):
        if token[1] in ("[", "{"):
            depth += 1
            if depth % _MAX_PARSE_DEPTH == 0:
                fragment_stack[-1].append(text[offset : token.start()] + "[]")
                fragment_stack.append([])
                offset = token.start()
        elif token[1] and depth:
            if depth % _MAX_PARSE_DEPTH == 0:
                _parse_shallow(
                    "".join(fragment_stack.pop()) + text[offset : token.end()]
                )
                offset = token.end()
            depth -= 1
    if depth:
        raise ValueError("A bracket is never closed")
    return _parse_shallow("".join(fragment_stack[0]) + text[offset:])


def _parse_shallow(text: str) -> object:
    return json.loads(
        text,
        parse_int=_parse_integer,
        parse_float=_parse_decimal,
        parse_constant=_reject_constant,
        object_pairs_hook=_build_object,
    )


def _parse_integer(numeral: str) -> int:
    return int(numeral) if len(numeral) <= 38 else _OUT_OF_RANGE_SENTINEL


def _parse_decimal(numeral: str) -> Decimal:
    mantissa, _, exponent = numeral.lower().partition("e")
    max_exponent = len(mantissa) + 30
    number = Decimal(
        f"{mantissa}e{int(min(max(float(exponent or 0), -max_exponent), max_exponent))}"
    )
    number = min(
        max(number, Decimal(-_OUT_OF_RANGE_SENTINEL)), Decimal(_OUT_OF_RANGE_SENTINEL)
    )
    # With ROUND_05UP an inexact result never ends in 0 or 5, so it cannot be mistaken for an
    # integer or a rounding tie.
    return number.quantize(_DECIMAL_QUANTUM, ROUND_05UP)


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")


def _build_object(members: list[tuple[str, object]]) -> dict:
    if len(obj := dict(members)) < len(members):
        raise ValueError("A name is used twice")
    return obj


def _write(value: object, shape: Shape | None) -> str:
    """Serialize to JSON. Without a shape only the type matters, so strings and containers are emptied."""
    if isinstance(value, Decimal):
        return f"{value:f}"
    if shape is None and isinstance(value, str | list | dict):
        return json.dumps(type(value)())
    if isinstance(value, list):
        return "[" + ",".join(_write(element, shape) for element in value) + "]"
    if isinstance(value, dict):
        members = (
            f"{_encode_key(key)}:{_write(child, shape.get(key))}"
            for key, child in value.items()
        )
        return "{" + ",".join(members) + "}"
    return json.dumps(value, ensure_ascii=False)


def _encode_key(key: str) -> str:
    utf16_bytes = key.encode("utf-16-le", "surrogatepass")
    if len(utf16_bytes) > 2 * _MAX_KEY_LENGTH:
        key = f"{key[:100]}...{hashlib.sha256(utf16_bytes).hexdigest()}"
    return json.dumps(key)
