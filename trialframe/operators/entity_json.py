"""Loose JSON items of the source's listings to typed entity tables, nested lists included.

An :class:`Entity` declares the typed columns. An item is a JSON object whose members, and those of
objects in its lists, may have camelCase or snake_case names. Per declared type:

- text: null or absent gives ``""``; a boolean gives ``True``/``False``; other values their text.
- integer: a number is truncated (``1.9`` gives 1); a string holding an integer (spaces allowed)
  gives it, any other string 0; ``true`` gives 1, ``false`` 0; null or absent 0.
- boolean: a trimmed, lower-cased ``true``, ``1``, ``yes``, ``y`` or ``t`` is true; a number is
  true when non-zero; anything else is false.
- timestamp: ISO text (``T`` or a space, up to six fraction digits, ``Z`` or an offset, which is
  applied to give UTC); null, ``""`` or absent gives the missing-date sentinel, an absent member the
  ``as_of`` time if there is one. Other text rejects the whole item, also inside a list.
- list: null or absent gives an empty list, a single value becomes a list holding it. A list of
  objects that holds anything else rejects the item.
- variant: the value as it is, null or absent an empty object.

Optional fields stay null when they are null or absent (and, for timestamps, empty). Everything runs as
Spark expressions over variants, so an item is parsed once and numbers stay exact.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DataType, LongType, StringType, StructType, TimestampNTZType, VariantType

from trialframe.functions.names import camel
from trialframe.functions.timestamps import MISSING_DATE

TRUE_TEXTS = ("true", "1", "yes", "y", "t")

_ZONE = "(Z|[+-][0-9]{2}:[0-9]{2})"
_ISO = "^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?" + _ZONE + "?$"


def iso_to_utc(text: str) -> str:
    """SQL for a UTC ``timestamp_ntz`` from ISO text; NULL when the text is not of that shape. Without an offset it counts as UTC."""
    moment = f"try_cast(if({text} RLIKE '{_ISO}', {text} || if({text} RLIKE '{_ZONE}$', '', 'Z'), NULL) AS timestamp)"
    return (f"(timestamp_ntz'1970-01-01 00:00:00' + make_dt_interval(0, 0, 0, "
            f"CAST(CAST(unix_micros({moment}) AS decimal(18,0)) / 1000000BD AS decimal(18,6))))")


@dataclass(frozen=True)
class Entity:
    """The typed columns of an entity, as a DDL string, and which of them stay null when they have no value."""

    fields: str
    optional: tuple[str, ...] = ()

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.fields)


def _members(item: str, schema: StructType) -> str:
    """The members that a schema names, under all their names, as a struct of variants; NULL if this isn't an object."""
    names = dict.fromkeys(key for f in schema for key in (camel(f.name), f.name))
    return f"try_variant_get({item}, '$', 'struct<{','.join(f'`{name}`:variant' for name in names)}>')"


def _member(members: str, name: str) -> str:
    """A member by its camelCase name or else its snake_case name; NULL when absent."""
    return f"{members}.`{name}`" if camel(name) == name else f"coalesce({members}.`{camel(name)}`, {members}.`{name}`)"


def _stripped(text: str) -> str:
    return f"regexp_replace({text}, '^[ \t\n\x0b\f\r]+|[ \t\n\x0b\f\r]+$', '')"


def typed_value(value: str, dtype: DataType, optional: bool = False, as_of: str | None = None) -> str:
    """SQL for a variant as ``dtype`` by the rules of this module; a timestamp or list item that breaks them is NULL."""
    kind, text = f"schema_of_variant({value})", f"CAST({value} AS string)"
    if isinstance(dtype, TimestampNTZType):
        if optional:
            return iso_to_utc(text)
        dated = f"if(coalesce({text}, '') = '', timestamp_ntz'{MISSING_DATE}', {iso_to_utc(text)})"
        return dated if as_of is None else f"if({value} IS NULL, timestamp_ntz'{as_of}', {dated})"
    if isinstance(dtype, ArrayType):
        items = (f"coalesce(try_variant_get({value}, '$', 'array<variant>'), "
                 f"filter(array({value}), v -> coalesce(schema_of_variant(v) <> 'VOID', false)))")
        inner = dtype.elementType
        if not isinstance(inner, StructType):
            return f"transform({items}, v -> {typed_value('v', inner, False, as_of)})"
        members = ", ".join(f"'{f.name}', {typed_value(_member('m', f.name), f.dataType, False, as_of)}" for f in inner)
        return f"transform(transform({items}, v -> {_members('v', inner)}), m -> if(m IS NULL, NULL, named_struct({members})))"
    if isinstance(dtype, VariantType):
        return f"if({kind} <> 'VOID', {value}, parse_json('{{}}'))"
    if isinstance(dtype, StringType):
        typed, default = f"if({kind} = 'BOOLEAN', initcap({text}), {text})", "''"
    elif isinstance(dtype, LongType):
        written = f"if({_stripped(text)} RLIKE '^[+-]?[0-9]+$', try_cast({_stripped(text)} AS bigint), NULL)"
        typed, default = f"if({kind} = 'STRING', {written}, try_variant_get({value}, '$', 'bigint'))", "0L"
    elif isinstance(dtype, BooleanType):
        true = ", ".join(f"'{word}'" for word in TRUE_TEXTS)
        typed = f"if({kind} = 'STRING', lower({_stripped(text)}) IN ({true}), try_variant_get({value}, '$', 'double') <> 0)"
        default = "false"
    else:
        raise ValueError(f"no rule for type {dtype.simpleString()}")
    return typed if optional else f"coalesce({typed}, {default})"


def _broken(value: str, dtype: DataType) -> str | None:
    """SQL for whether a typed value that can't be null has a NULL for something malformed in it."""
    if isinstance(dtype, TimestampNTZType):
        return f"{value} IS NULL"
    if isinstance(dtype, ArrayType) and isinstance(dtype.elementType, StructType):
        parts = [_broken(f"m.`{f.name}`", f.dataType) for f in dtype.elementType]
        return f"exists({value}, m -> {' OR '.join(['m IS NULL', *filter(None, parts)])})"
    return None


def normalize_entity(
    items: DataFrame,
    entity: Entity,
    text: str = "item",
    as_of: str | None = None,
    keep: Sequence[str] = (),
    fail_on_reject: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Typed rows from the JSON objects in column ``text`` (JSON text or variants); returns ``(typed, rejects)``.

    Items that are not JSON objects (text with a repeated member name isn't), or hold a malformed timestamp or
    list item, go to ``rejects`` with a reason; with ``fail_on_reject`` the first such item raises instead.
    ``as_of`` fills timestamps whose member is absent. ``keep`` names input columns carried along (page and position, say).
    """
    fields = [f for f in entity.schema if f.name not in keep]
    parsed = f"`{text}`" if isinstance(items.schema[text].dataType, VariantType) else f"try_parse_json(`{text}`)"
    staged = items.select(*keep, F.col(text).cast("string").alias("_text"), F.expr(_members(parsed, entity.schema)).alias("_members"))
    typed = staged.select(*keep, "_text", "_members", *[
        F.expr(typed_value(_member("_members", f.name), f.dataType, f.name in entity.optional, as_of)).alias(f.name) for f in fields])
    reasons = ["if(_members IS NULL, 'not_an_object', NULL)"]
    for f in fields:
        if f.name not in entity.optional:
            broken = _broken(f"`{f.name}`", f.dataType)
        elif isinstance(f.dataType, TimestampNTZType):
            broken = f"`{f.name}` IS NULL AND CAST({_member('_members', f.name)} AS string) <> ''"
        else:
            broken = None
        if broken:
            reasons.append(f"if({broken}, '{'bad_list_item' if isinstance(f.dataType, ArrayType) else 'bad_timestamp'}', NULL)")
    reason = F.expr(f"coalesce({', '.join(reasons)})")
    if fail_on_reject:
        reason = F.when(reason.isNotNull(), F.raise_error(F.concat(F.lit("rejected item: "), reason)))
    judged = typed.withColumn("_reason", reason)
    return (judged.where(F.col("_reason").isNull()).select(*keep, *[f.name for f in fields]),
            judged.where(F.col("_reason").isNotNull()).select(*keep, F.col("_text").alias("item"), F.col("_reason").alias("reason")))


_DATES = "date_created timestamp_ntz, date_modified timestamp_ntz"

ENTITIES = {
    "studies": Entity(f"sponsor_key string, study_key string, study_id bigint, study_name string, study_description string, study_type string, {_DATES}"),
    "sites": Entity(f"site_id bigint, study_key string, site_name string, site_enrollment_status string, {_DATES}"),
    "forms": Entity(
        "form_id bigint, study_key string, form_key string, form_name string, form_type string, revision bigint, embedded_log boolean, "
        "enforce_ownership boolean, user_agreement boolean, subject_record_report boolean, unscheduled_visit boolean, "
        f"other_forms boolean, epro_form boolean, allow_copy boolean, disabled boolean, {_DATES}"),
    "variables": Entity(
        f"variable_id bigint, study_key string, variable_type string, variable_name string, sequence bigint, revision bigint, disabled boolean, {_DATES}, "
        "form_id bigint, variable_oid string, deleted boolean, form_key string, form_name string, label string, blinded boolean",
        optional=("variable_oid",)),
    "intervals": Entity(
        "interval_id bigint, study_key string, interval_name string, interval_description string, interval_sequence bigint, "
        f"interval_group_id bigint, interval_group_name string, disabled boolean, {_DATES}, timeline string, "
        "defined_using_interval string, window_calculation_form string, window_calculation_date string, actual_date_form string, "
        "actual_date string, due_date_will_be_in bigint, negative_slack bigint, positive_slack bigint, epro_grace_period bigint, "
        "forms array<struct<form_id:bigint,form_key:string,form_name:string>>"),
    "users": Entity(
        "user_id string, study_key string, login string, first_name string, last_name string, email string, user_active_in_study boolean, "
        "roles array<struct<date_created:timestamp_ntz,date_modified:timestamp_ntz,role_id:string,community_id:bigint,name:string,"
        "description:string,level:bigint,type:string,inactive:boolean>>"),
    "subjects": Entity(
        "subject_id bigint, study_key string, subject_oid string, subject_key string, subject_status string, site_id bigint, "
        f"site_name string, deleted boolean, enrollment_start_date timestamp_ntz, {_DATES}, "
        "keywords array<struct<keyword_name:string,keyword_key:string,keyword_id:bigint,date_added:timestamp_ntz>>"),
    "visits": Entity(
        "visit_id bigint, study_key string, interval_id bigint, interval_name string, subject_id bigint, subject_key string, "
        "start_date timestamp_ntz, end_date timestamp_ntz, due_date timestamp_ntz, visit_date timestamp_ntz, visit_date_form string, "
        f"visit_date_question string, deleted boolean, {_DATES}",
        optional=("start_date", "end_date", "due_date", "visit_date")),
    "record_revisions": Entity(
        "record_revision_id bigint, study_key string, record_id bigint, record_oid string, record_revision bigint, data_revision bigint, "
        "record_status string, subject_id bigint, subject_oid string, subject_key string, site_id bigint, form_key string, "
        "interval_id bigint, role string, user string, reason_for_change string, deleted boolean, date_created timestamp_ntz"),
    "queries": Entity(
        "annotation_id bigint, study_key string, subject_id bigint, subject_oid string, annotation_type string, type string, "
        f"description string, record_id bigint, variable string, subject_key string, {_DATES}, "
        "query_comments array<struct<sequence:bigint,annotation_status:string,user:string,comment:string,closed:boolean,date:timestamp_ntz>>",
        optional=("type",)),
    "codings": Entity(
        "coding_id bigint, study_key string, site_name string, site_id bigint, subject_id bigint, subject_key string, form_id bigint, "
        "form_name string, form_key string, revision bigint, record_id bigint, variable string, value string, code string, coded_by string, "
        "reason string, dictionary_name string, dictionary_version string, date_coded timestamp_ntz"),
}
