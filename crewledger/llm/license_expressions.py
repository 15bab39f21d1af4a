"""Parse and classify license expressions such as `MIT OR (GPL-2.0 WITH Classpath-exception-2.0)`."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable
from typing import NamedTuple

# Ordered from least to most restrictive.
LICENSE_CATEGORIES = (
    "permissive",
    "weak-copyleft",
    "copyleft",
    "unknown",
    "restricted",
)
PERMISSIVE, WEAK_COPYLEFT, COPYLEFT, UNKNOWN, RESTRICTED = range(
    len(LICENSE_CATEGORIES)
)

# Lowercase identifier prefixes of the license families in each category. The first match wins.
_FAMILY_PATTERNS = {
    RESTRICTED: "cc-by-nc|cc-by-nd|all-rights-reserved|busl|sspl|elastic",
    COPYLEFT: "gpl|agpl|gfdl|eupl|osl|odbl|cc-by-sa",
    WEAK_COPYLEFT: "lgpl|mpl|epl|cddl",
    PERMISSIVE: "mit|apache|bsd|0bsd|isc|zlib|bsl|psf|unlicense|cc0|cc-by|public-domain",
}
# Exceptions that let other code link to a copyleft work.
_LINKING_EXCEPTIONS = (
    "classpath-exception",
    "gcc-exception",
    "llvm-exception",
    "linux-syscall-note",
)
_PRECEDENCE = {"or": 1, "and": 2, "with": 3}


class ParsedLicense(NamedTuple):
    """A fully parenthesized expression, its recognized licenses, and its index in `LICENSE_CATEGORIES` (`terms`)."""

    expression: str
    licenses: tuple[str, ...]
    terms: int


def classify_license(identifier: str) -> int:
    """Return the `LICENSE_CATEGORIES` index for a lowercase license identifier or label."""
    return next(
        (
            category
            for category, pattern in _FAMILY_PATTERNS.items()
            if re.match(rf"({pattern})\b", identifier)
        ),
        UNKNOWN,
    )


def is_license_identifier(name: str) -> bool:
    """Return whether a lowercase name belongs to a known license family or is a custom `LicenseRef-` identifier."""
    return classify_license(name) != UNKNOWN or "licenseref-" in name


def to_postfix(tokens: Iterable[str]) -> list[str]:
    """Convert lowercase tokens to postfix with the shunting-yard algorithm. Raise ValueError on malformed input.

    Parsing stops at the first token that cannot extend an already complete expression.
    """
    output = []
    operator_stack = []
    depth = 0
    expects_operand = True
    for token in tokens:
        if expects_operand and token == "(":
            operator_stack.append(token)
            depth += 1
        elif expects_operand:
            if token == ")" or token in _PRECEDENCE:
                raise ValueError(f"A licence is missing before {token!r}.")
            output.append(token)
            expects_operand = False
        elif token in _PRECEDENCE:
            while (
                operator_stack
                and _PRECEDENCE.get(operator_stack[-1], 0) >= _PRECEDENCE[token]
            ):
                output.append(operator_stack.pop())
            operator_stack.append(token)
            expects_operand = True
        elif token == ")" and depth:
            output.extend(iter(operator_stack.pop, "("))
            depth -= 1
        else:
            break
    if expects_operand or depth:
        raise ValueError("The expression ends too early.")
    return output + operator_stack[::-1]


def evaluate_expression(tokens: Iterable[str]) -> ParsedLicense:
    """Parse and classify a tokenized license expression.

    OR takes the less restrictive operand and AND takes the more restrictive one. WITH a linking exception
    downgrades copyleft to weak copyleft.
    """
    operands: list[str] = []
    operators: dict[int, str] = {}
    open_parens, close_parens = Counter(), Counter()
    # Each entry holds a subexpression's category and the indices in `operands` of its first and last operand.
    stack: list[tuple[int, int, int]] = []
    for token in to_postfix(tokens):
        if token not in _PRECEDENCE:
            stack.append((classify_license(token), len(operands), len(operands)))
            operands.append(token)
            continue
        (right, right_first, last), (left, first, _) = stack.pop(), stack.pop()
        if token != "with":
            category = min(left, right) if token == "or" else max(left, right)
        elif last > first + 1:
            raise ValueError("WITH joins one licence and one exception.")
        else:
            category = (
                WEAK_COPYLEFT
                if left == COPYLEFT and operands[last].startswith(_LINKING_EXCEPTIONS)
                else left
            )
        operators[right_first] = f" {token.upper()} "
        open_parens[first] += 1
        close_parens[last] += 1
        stack.append((category, first, last))
    fragments = (
        operators.get(i, "") + "(" * open_parens[i] + name + ")" * close_parens[i]
        for i, name in enumerate(operands)
    )
    licenses = (
        name
        for i, name in enumerate(operands)
        if operators.get(i) != " WITH " and is_license_identifier(name)
    )
    return ParsedLicense("".join(fragments), tuple(licenses), stack[0][0])
