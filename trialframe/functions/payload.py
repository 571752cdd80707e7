"""Column expressions over record payloads held as JSON text.

Payloads are loosely typed JSON objects mapping variable names to values. The expressions here keep
what the text says exactly: key order, the last value of a key written twice (at the position of its
first occurrence), each value's JSON kind, and number literals as written (``1.0`` stays ``1.0``,
``1e3`` stays ``1e3``), inside nested values too.

Spark's JSON functions render numbers anew, accept text that isn't JSON and give up on repeated nested
keys, so each text is parsed once by a strict parser over Arrow batches. State and entries of one text
come from the same call.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: JSON kinds reported for payload values.
KINDS = ("string", "number", "boolean", "null", "object", "array")

ENTRY_TYPE = "array<struct<key:string,position:int,value:string,kind:string>>"
_PARSED_TYPE = f"struct<state:string,entries:{ENTRY_TYPE}>"


class _Number(str):
    """A number literal as written."""


class _Members(dict):
    """An object; a repeated key has its last value at its first position."""


def _refuse(constant: str):
    raise ValueError(f"{constant} is not JSON")


_decode = json.JSONDecoder(object_pairs_hook=_Members, parse_int=_Number, parse_float=_Number, parse_constant=_refuse).decode


def _text_and_kind(value) -> tuple[str | None, str]:
    if isinstance(value, _Number):
        return str(value), "number"
    if isinstance(value, str):
        return value, "string"
    if value is None:
        return None, "null"
    if isinstance(value, bool):
        return ("true" if value else "false"), "boolean"
    return _compact(value), ("object" if isinstance(value, _Members) else "array")


def _compact(value) -> str:
    text, kind = (None, "") if isinstance(value, dict | list) else _text_and_kind(value)
    if isinstance(value, dict):
        return "{" + ",".join(f"{json.dumps(k, ensure_ascii=False)}:{_compact(v)}" for k, v in value.items()) + "}"
    if isinstance(value, list):
        return "[" + ",".join(map(_compact, value)) + "]"
    return "null" if text is None else json.dumps(text, ensure_ascii=False) if kind == "string" else text


def _strings(values: list, lone: str = "replace") -> pa.Array:
    """A string column; ``lone`` says what half of a surrogate pair becomes, which JSON can escape and UTF-8 can't hold."""
    try:
        return pa.array(values, pa.string())
    except UnicodeEncodeError:
        return pa.array([v and v.encode("utf-8", lone).decode() for v in values], pa.string())


def parse_payloads(texts: pa.Array) -> pa.Array:
    states, offsets, keys, positions, values, kinds = [], [0], [], [], [], []
    for text in texts.to_pylist():
        try:
            value = None if text is None else _decode(text)
            state = "malformed" if text is None else "object" if isinstance(value, _Members) else "other"
            found = [_text_and_kind(v) for v in value.values()] if state == "object" else []
        except (ValueError, RecursionError):
            state, found = "malformed", []
        states.append(state)
        if found:
            keys += value
            positions += range(len(found))
            values += [v for v, _ in found]
            kinds += [k for _, k in found]
        offsets.append(len(keys))
    members = pa.StructArray.from_arrays(
        [_strings(keys, "backslashreplace"), pa.array(positions, pa.int32()), _strings(values), pa.array(kinds, pa.string())],
        ["key", "position", "value", "kind"])
    return pa.StructArray.from_arrays(
        [pa.array(states, pa.string()), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), members)], ["state", "entries"])


def route_text(route: Iterable[str]) -> str:
    """The keys that lead to a value, outermost first, as one text."""
    return json.dumps(list(route), separators=(",", ":"))


def leaves(text: str | None) -> list[tuple[str, tuple[int, ...], str | None]]:
    """Route, place and value text of everything in a JSON object that isn't an object itself.

    The place lists the position at each level. Lists are values. Other texts have none.
    """
    found = []
    try:
        value = None if text is None else _decode(text)
        level = [((), (), value)] if isinstance(value, _Members) else []
        while level:
            keys, places, members = level.pop()
            for position, (key, item) in enumerate(members.items()):
                if isinstance(item, _Members):
                    level.append(((*keys, key), (*places, position), item))
                else:
                    found.append((route_text((*keys, key)), (*places, position), _text_and_kind(item)[0]))
    except (ValueError, RecursionError):
        return []
    return found


def parse_leaves(texts: pa.Array) -> pa.Array:
    offsets, routes, values = [0], [], []
    for text in texts.to_pylist():
        for route, _, value in leaves(text):
            routes.append(route)
            values.append(value)
        offsets.append(len(routes))
    return pa.MapArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(routes, pa.string()), _strings(values))


def payload_leaves(text: Column) -> Column:
    """``map<string,string>`` from the route (see :func:`route_text`) to the text of every value at any depth."""
    return F.arrow_udf(parse_leaves, "map<string,string>")(text)


@lru_cache
def _parser():
    """One function object for all calls, so that Spark parses a text once for everything read from it."""
    return F.arrow_udf(parse_payloads, _PARSED_TYPE)


def _parsed(text: Column) -> Column:
    return _parser()(text)


def parsed_payload(text: Column) -> Column:
    """``struct(state, entries)`` of a text, for a column of its own: filters on what is derived from
    it are not moved below it, which would parse the text again."""
    return F.arrow_udf(parse_payloads, _PARSED_TYPE).asNondeterministic()(text)


def payload_state(text: Column) -> Column:
    """``'object'``, ``'other'`` (valid JSON that is not an object) or ``'malformed'`` (NULL text too)."""
    return _parsed(text)["state"]


def payload_is_object(text: Column) -> Column:
    """True when ``text`` is a JSON object (repeated keys allowed)."""
    return payload_state(text) == "object"


def payload_entries(text: Column) -> Column:
    """Distinct members of a JSON object text, in first-occurrence order.

    Each entry is ``struct(key, position, value, kind)``: ``position`` is the 0-based index among
    distinct keys, ``value`` the text of the last value written for the key (string content,
    number literal as written, ``true``/``false``, compact JSON for objects and lists, NULL for
    JSON null) and ``kind`` one of :data:`KINDS`. Text that is not a JSON object gives an empty
    array.
    """
    return _parsed(text)["entries"]


def entries_to_map(entries: Column) -> Column:
    """``map<string,string>`` of key to value text from :func:`payload_entries`."""
    return F.map_from_entries(F.transform(entries, lambda e: F.struct(e["key"], e["value"])))


def payload_map(text: Column) -> Column:
    """Last-wins ``map<string,string>`` of a JSON object text; empty for anything else."""
    return entries_to_map(payload_entries(text))


def is_json_integer(value: Column, kind: Column) -> Column:
    """A JSON number written without fraction or exponent."""
    return (kind == "number") & value.rlike(r"^-?[0-9]+$")


def integral_number(value: Column, kind: Column) -> Column:
    """The value of a JSON number with an integral value (``150`` or ``150.0``) as bigint, else NULL."""
    exact = F.when(kind == "number", value.try_cast("decimal(38,15)"))
    return F.when(exact == F.floor(exact), exact.try_cast("bigint"))
