"""Parse and evaluate SPDX expressions such as ``MIT OR (GPL-2.0 WITH Classpath-exception-2.0)``."""

import re
from collections.abc import Callable, Sequence

_TOKEN = re.compile(r"[ \t]*([()]|[A-Za-z0-9][A-Za-z0-9.+:-]*)")
_PRECEDENCE = {"or": 1, "and": 2, "with": 3}

# An exception waives some licence obligations, so the restriction score is scaled by this factor.
EXCEPTION_FACTOR = 0.75


def parse_expression(text: str, start: int = 0) -> tuple[list[str], int]:
    """Parse the expression at ``start`` and return its lower-case postfix tokens and end offset.

    Uses the shunting-yard algorithm. Parsing stops before the first token that cannot continue the
    expression, so prose or a comment terminator may follow. An expression truncated after an
    operator or inside parentheses returns no tokens.
    """
    output: list[str] = []
    operator_stack: list[str] = []
    expects_operand, depth, end = True, 0, start
    while match := _TOKEN.match(text, end):
        token = match[1].lower().rstrip(".:-")
        if expects_operand == (token == ")" or token in _PRECEDENCE) or (
            token == ")" and not depth
        ):
            break
        if token == "(":
            operator_stack.append(token)
            depth += 1
        elif token == ")":
            while (operator := operator_stack.pop()) != "(":
                output.append(operator)
            depth -= 1
        elif token in _PRECEDENCE:
            while (
                operator_stack
                and _PRECEDENCE.get(operator_stack[-1], 0) >= _PRECEDENCE[token]
            ):
                output.append(operator_stack.pop())
            operator_stack.append(token)
            expects_operand = True
        else:
            output.append(token)
            expects_operand = False
        end = match.end()
    return (
        ([], start)
        if expects_operand or depth
        else (output + operator_stack[::-1], end)
    )


def evaluate(
    postfix: Sequence[str], get_restriction: Callable[[str], float]
) -> tuple[float, set[str]]:
    """Return the restriction score of a parsed expression and the licence identifiers in it.

    ``or`` takes the lower score as the user may choose; ``and`` takes the higher as both apply.
    """
    stack: list[tuple[float, set[str]]] = []
    for token in postfix:
        if token not in _PRECEDENCE:
            stack.append((get_restriction(token), {token}))
            continue
        (right, right_identifiers), (left, identifiers) = stack.pop(), stack.pop()
        if token == "with":
            stack.append((left * EXCEPTION_FACTOR, identifiers))
        else:
            identifiers |= right_identifiers
            stack.append(((min if token == "or" else max)(left, right), identifiers))
    return stack.pop()
