"""Evaluates licence expressions such as ``(MIT OR GPL-2.0+ WITH Classpath-exception-2.0)``."""

import re
from collections.abc import Iterator
from enum import IntEnum
from typing import NamedTuple


class LicenseCategory(IntEnum):
    """License categories, ordered from least to most restrictive."""

    PUBLIC_DOMAIN = 0
    PERMISSIVE = 1
    WEAK_COPYLEFT = 2
    COPYLEFT = 3
    UNKNOWN = 4
    RESTRICTED = 5


# Lowercase SPDX identifiers without version suffixes, grouped by category.
_FAMILIES_BY_CATEGORY = {
    LicenseCategory.PUBLIC_DOMAIN: "0bsd cc0 pddl public-domain unlicense wtfpl",
    LicenseCategory.PERMISSIVE: "afl apache artistic bsd bsl cc-by isc mit ncsa odc-by psf python x11 zlib",
    LicenseCategory.WEAK_COPYLEFT: "cddl epl lgpl mpl ofl",
    LicenseCategory.COPYLEFT: "agpl cc-by-sa eupl gfdl gpl odbl osl",
    LicenseCategory.RESTRICTED: "busl cc-by-nc cc-by-nd proprietary sspl",
}
CATEGORY_BY_FAMILY = {
    name: category
    for category, names in _FAMILIES_BY_CATEGORY.items()
    for name in names.split()
}

# Lowercase prefixes of SPDX exceptions that allow linking to copyleft code.
_LINKING_EXCEPTIONS = (
    "autoconf",
    "bison",
    "classpath",
    "font",
    "gcc",
    "libtool",
    "linux",
    "llvm",
)

_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_TOKEN_PATTERN = re.compile(r"[ \t]*([()]|[a-z0-9]+(?:[.:-][a-z0-9]+)*\+?)")


class LicenseGrant(NamedTuple):
    """The least restrictive category an expression allows, and the license families it names."""

    terms: LicenseCategory
    families: frozenset[str]


def get_license_family(identifier: str) -> str:
    """Return the longest known family that prefixes a lowercase identifier, or ``unknown``."""
    parts = identifier.rstrip("+").split("-", 3)
    prefixes = ("-".join(parts[:count]) for count in (3, 2, 1))
    return next(
        (prefix for prefix in prefixes if prefix in CATEGORY_BY_FAMILY), "unknown"
    )


def evaluate(text: str, start: int = 0) -> LicenseGrant:
    """Evaluate the expression at offset ``start`` of lowercase ``text``, ignoring trailing text.

    ``or`` takes the less restrictive operand, ``and`` takes the more restrictive one, and ``with``
    a linking exception downgrades copyleft to weak copyleft. Raises ``ValueError`` if the
    expression is malformed.
    """
    families = set()

    def resolve_category(operand: LicenseCategory | str) -> LicenseCategory:
        if isinstance(operand, LicenseCategory):
            return operand
        families.add(family := get_license_family(operand))
        return CATEGORY_BY_FAMILY.get(family, LicenseCategory.UNKNOWN)

    stack: list[LicenseCategory | str] = []
    for token in _to_postfix(_tokenize(text, start)):
        if token not in _PRECEDENCE:
            stack.append(token)
            continue
        right, left = stack.pop(), stack.pop()
        if token != "with":
            stack.append(
                (min if token == "or" else max)(
                    resolve_category(left), resolve_category(right)
                )
            )
        elif isinstance(left, LicenseCategory) or isinstance(right, LicenseCategory):
            raise ValueError("WITH must join one licence and one exception")
        elif resolve_category(left) == LicenseCategory.COPYLEFT and right.startswith(
            _LINKING_EXCEPTIONS
        ):
            stack.append(LicenseCategory.WEAK_COPYLEFT)
        else:
            stack.append(resolve_category(left))
    return LicenseGrant(resolve_category(stack.pop()), frozenset(families))


def _tokenize(text: str, position: int) -> Iterator[str]:
    """Yield the tokens of one well-formed expression, stopping at prose or a comment delimiter."""
    depth, expects_operand = 0, True
    while match := _TOKEN_PATTERN.match(text, position):
        token, position = match[1], match.end()
        must_follow_operand = token == ")" or token in _PRECEDENCE
        if must_follow_operand == expects_operand or (token == ")" and not depth):
            break
        depth += (token == "(") - (token == ")")
        expects_operand = token == "(" or token in _PRECEDENCE
        yield token
    if depth or expects_operand:
        raise ValueError("The licence expression is incomplete")


def _to_postfix(tokens: Iterator[str]) -> Iterator[str]:
    """Convert infix tokens to postfix order using Dijkstra's shunting-yard algorithm."""
    operator_stack = []
    for token in tokens:
        if token == "(":
            operator_stack.append(token)
        elif token == ")":
            yield from iter(operator_stack.pop, "(")
        elif token in _PRECEDENCE:
            while (
                operator_stack
                and _PRECEDENCE.get(operator_stack[-1], 0) >= _PRECEDENCE[token]
            ):
                yield operator_stack.pop()
            operator_stack.append(token)
        else:
            yield token
    yield from reversed(operator_stack)
