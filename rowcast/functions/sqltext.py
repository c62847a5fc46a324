"""Safely escaped SQL fragments for expressions with one term per column, weight or tree node.

Passing Spark a single SQL string is much faster than building such expressions with the Column API.
"""

import json
import math
import re
from collections.abc import Iterable, Mapping, Sequence

_PLAIN_TEXT = re.compile(r'[\w ,.=+:"{}\[\]-]*', re.ASCII)


def quoted(column: str) -> str:
    """Quote a column name."""
    return "`" + column.replace("`", "``") + "`"


def literal(value: str | int | float) -> str:
    """Format a SQL literal. Unusual strings are hex-encoded so no parser setting can alter them."""
    if isinstance(value, str):
        if _PLAIN_TEXT.fullmatch(value):
            return f"'{value}'"
        return f"CAST(X'{value.encode().hex()}' AS STRING)"
    if isinstance(value, float):
        return f"{float(value)!r}D" if math.isfinite(value) else f"double('{value}')"
    return str(int(value))


def array_of(items: Iterable[str]) -> str:
    return f"array({', '.join(items)})"


def constant_array(values: Iterable, element_type: str = "double") -> str:
    """Encode a long array as a single JSON literal, which the optimiser constant-folds."""
    return f"from_json({literal(json.dumps(list(values)))}, 'array<{element_type}>')"


def is_in(expression: str, values: Iterable[str]) -> str:
    literals = ", ".join(literal(value) for value in values)
    return f"{expression} IN ({literals})" if literals else "false"


def map_lookup(expression: str, mapping: Mapping) -> str:
    """Look up ``expression`` in a small mapping, scanning keys in order. Missing keys give null."""
    entries = ", ".join(
        f"{literal(key)}, {literal(value)}" for key, value in mapping.items()
    )
    return f"try_element_at(map({entries}), {expression})" if mapping else "NULL"


def all_finite(*columns: str) -> str:
    """Check that none of the columns is null, NaN or infinite. The result is never null."""
    return " AND ".join(
        f"{name} IS NOT NULL AND abs(double({name})) < double('inf')"
        for name in map(quoted, columns)
    )


def finite_or(column: str, fallback: str = "NULL") -> str:
    """Cast the column to double, replacing null, NaN and infinite values with ``fallback``."""
    value = f"double({quoted(column)})"
    return f"coalesce(if(abs({value}) < double('inf'), {value}, NULL), {fallback})"


def lookup_by_interval(
    expression: str, edges: Sequence[float], results: Sequence[int | float]
) -> str:
    """Select ``results[i]`` where ``edges[i - 1] < expression <= edges[i]``, using binary search.

    ``edges`` must be in ascending order, and ``results`` must have one more element than ``edges``.
    """
    if not edges:
        return literal(results[0])
    mid = len(edges) // 2
    left = lookup_by_interval(expression, edges[:mid], results[: mid + 1])
    right = lookup_by_interval(expression, edges[mid + 1 :], results[mid + 1 :])
    return f"if({expression} <= {literal(edges[mid])}, {left}, {right})"
