"""A plain-Python reading of payload JSON, used as an independent check of the Spark jobs.

Numbers keep their literal text, a repeated key keeps its last value at its first position, and
text that is not JSON is reported as malformed.
"""

from __future__ import annotations

import json


class Literal(str):
    """A JSON number as written."""


class JsonObject(list):
    """Members of a JSON object in order, repeats included."""


def parse(text):
    if text is None:
        return "malformed", None
    try:
        value = json.loads(text, object_pairs_hook=JsonObject, parse_float=Literal, parse_int=Literal,
                           parse_constant=Literal)
    except ValueError:
        return "malformed", None
    return ("object" if isinstance(value, JsonObject) else "other"), value


def kind(value) -> str:
    if value is None:
        return "null"
    if isinstance(value, bool):
        return "boolean"
    if isinstance(value, Literal):
        return "number"
    if isinstance(value, str):
        return "string"
    if isinstance(value, JsonObject):
        return "object"
    return "array"


def text_of(value):
    if value is None:
        return None
    if isinstance(value, bool):
        return "true" if value else "false"
    if isinstance(value, str):
        return str(value)
    return json.dumps(_plain(value), ensure_ascii=False, separators=(",", ":"))


def _plain(value):
    if isinstance(value, JsonObject):
        return {k: _plain(v) for k, v in value}
    if isinstance(value, list):
        return [_plain(v) for v in value]
    if isinstance(value, Literal):
        return json.loads(value)
    return value


def entries(text):
    """``[(key, position, value_text, kind)]``; ``[]`` for non-objects, None when malformed."""
    state, value = parse(text)
    if state == "malformed":
        return None
    if state != "object":
        return []
    order, last = [], {}
    for k, v in value:
        if k not in last:
            order.append(k)
        last[k] = v
    return [(k, i, text_of(last[k]), kind(last[k])) for i, k in enumerate(order)]


def payload_map(text) -> dict:
    return {k: v for k, _, v, _ in (entries(text) or [])}
