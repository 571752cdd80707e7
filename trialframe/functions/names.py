"""Field-name conversions between the wire form (camelCase) and table form (snake_case)."""

from __future__ import annotations

import re


def camel(name: str) -> str:
    """``visit_date_question`` -> ``visitDateQuestion``."""
    head, *rest = name.split("_")
    return head + "".join(part[:1].upper() + part[1:] for part in rest)


def snake(name: str) -> str:
    """``visitDateQuestion`` -> ``visit_date_question``; snake_case input is returned unchanged."""
    return re.sub(r"(?<=[a-z0-9])([A-Z])", r"_\1", name).lower()
