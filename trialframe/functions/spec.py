"""Filter specifications: a dict of conditions turned into one Spark predicate.

A specification maps a field (snake_case or camelCase) to a condition:

- a plain value means equality;
- a pair ``(operator, value)`` compares with one of ``==``, ``!=``, ``<``, ``<=``, ``>``, ``>=``;
- a list (or set, or tuple that is not an operator pair) means any of its elements; an empty list
  matches nothing;
- ``None`` means the field is NULL, and ``("!=", None)`` that it is not NULL.

All entries are ANDed; an empty specification matches everything. Comparison is exact: case and
spaces count and NULL never matches a value. Unknown fields raise ``ValueError``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from trialframe.functions.names import snake

OPERATORS: dict[str, Callable[[Column, Column], Column]] = {
    "==": lambda c, v: c == v,
    "!=": lambda c, v: c != v,
    "<": lambda c, v: c < v,
    "<=": lambda c, v: c <= v,
    ">": lambda c, v: c > v,
    ">=": lambda c, v: c >= v,
}


def _literal(value: Any) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.datetime):
        return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
    return F.lit(value)


def resolve_field(name: str, columns: Sequence[str]) -> str:
    """The column a specification key refers to."""
    if name in columns:
        return name
    converted = snake(name)
    if converted in columns:
        return converted
    raise ValueError(f"unknown field {name!r}; known fields: {sorted(columns)}")


def condition(field: Column, cond: Any) -> Column:
    """The predicate for one specification entry."""
    if cond is None:
        return field.isNull()
    if isinstance(cond, tuple) and len(cond) == 2 and isinstance(cond[0], str) and cond[0] in OPERATORS:
        if cond[1] is None and cond[0] in ("==", "!="):
            return field.isNull() if cond[0] == "==" else field.isNotNull()
        return OPERATORS[cond[0]](field, _literal(cond[1]))
    if isinstance(cond, (list, tuple, set, frozenset)):
        values = list(cond)
        if not values:
            return F.lit(False)
        present = [v for v in values if v is not None]
        pred = field.isin([_literal(v) for v in present]) if present else F.lit(False)
        if len(present) < len(values):
            pred = pred | field.isNull()
        return pred
    return field == _literal(cond)


def spec_predicate(spec: Mapping[str, Any] | None, columns: Sequence[str]) -> Column:
    """AND of all entries of ``spec`` over a table with ``columns``."""
    pred = F.lit(True)
    for key, cond in (spec or {}).items():
        pred = pred & condition(F.col(resolve_field(key, columns)), cond)
    return pred
