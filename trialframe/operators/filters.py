"""Row selection over entity tables: specifications, study scope, payload conditions, whitelists."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialframe.functions.payload import entries_to_map, integral_number, payload_entries
from trialframe.functions.spec import spec_predicate


def filter_by_spec(df: DataFrame, spec: Mapping[str, Any] | None) -> DataFrame:
    """Rows of ``df`` meeting every condition of ``spec`` (see :mod:`trialframe.functions.spec`)."""
    return df.where(spec_predicate(spec, df.columns))


def scope_study(
    df: DataFrame,
    study_keys: Sequence[str] | None = None,
    default_study: str | None = None,
) -> DataFrame:
    """Restrict to the studies in scope: an explicit list beats the default; neither means all."""
    if study_keys is not None:
        return df.where(F.col("study_key").isin(list(study_keys)) if study_keys else F.lit(False))
    if default_study is not None:
        return df.where(F.col("study_key") == default_study)
    return df


def active_users(users: DataFrame, include_inactive: bool = False) -> DataFrame:
    """Users active in their study; every row when ``include_inactive``."""
    if include_inactive:
        return users
    return users.where(F.col("user_active_in_study"))


def audit_trail(
    revisions: DataFrame,
    start_date: dt.date | str | None = None,
    end_date: dt.date | str | None = None,
    spec: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Record revisions created from ``start_date`` through the whole of ``end_date``."""
    pred = spec_predicate(spec, revisions.columns)
    if start_date is not None:
        start = F.lit(str(start_date)).cast("date").cast("timestamp_ntz")
        pred = pred & (F.col("date_created") >= start)
    if end_date is not None:
        end = F.date_add(F.lit(str(end_date)).cast("date"), 1).cast("timestamp_ntz")
        pred = pred & (F.col("date_created") < end)
    return revisions.where(pred)


def queries_for_subjects(
    queries: DataFrame, subjects: DataFrame, spec: Mapping[str, Any] | None = None
) -> DataFrame:
    """Data queries of the given subjects (by study and key) that also meet ``spec``."""
    keys = subjects.select("study_key", "subject_key")
    chosen = queries.where(spec_predicate(spec, queries.columns))
    return chosen.join(keys, ["study_key", "subject_key"], "left_semi")


def live_form_records(current: DataFrame, form_ids: DataFrame) -> DataFrame:
    """Current records of the listed forms that are not deleted in their latest version."""
    return current.where(~F.col("deleted")).join(
        form_ids.select("study_key", "form_id").distinct(), ["study_key", "form_id"], "left_semi"
    )


def filter_record_data(
    records: DataFrame, variable: str, op: str, value: int, column: str | None = None
) -> DataFrame:
    """Records whose payload ``variable`` is an integral JSON number satisfying ``op value``.

    Strings, booleans, nulls, numbers with a fractional value and absent keys never match. The
    value read is added as ``column`` (default: the variable name) of type bigint.
    """
    out = filter_payload(records, {variable: (op, value)}, {variable: "bigint"})
    return out.withColumnRenamed(variable, column) if column and column != variable else out


#: How a payload value is read for a comparison: the JSON kinds accepted and the Spark type.
PAYLOAD_READS = {
    "bigint": ("number",),
    "double": ("number",),
    "string": ("string",),
    "boolean": ("boolean",),
}


def payload_value(entries, name: str, read: str):
    """The payload value of ``name`` read as ``read`` (see :data:`PAYLOAD_READS`), else NULL.

    ``bigint`` accepts only numbers with an integral value (``150`` or ``150.0``).
    """
    entry = F.get(F.filter(entries, lambda e: e["key"] == name), 0)
    if read == "bigint":
        return integral_number(entry["value"], entry["kind"])
    if read == "double":
        return F.when(entry["kind"] == "number", entry["value"].try_cast("double"))
    if read == "boolean":
        return F.when(entry["kind"] == "boolean", entry["value"] == "true")
    if read == "string":
        return F.when(entry["kind"] == "string", entry["value"])
    raise ValueError(f"unknown read type {read!r}; use one of {sorted(PAYLOAD_READS)}")


def filter_payload(records: DataFrame, spec: Mapping[str, Any], reads: Mapping[str, str]) -> DataFrame:
    """Records whose payload meets every condition of ``spec`` (a filter specification over
    payload keys), each key read with the type named in ``reads``. The values read are added as
    columns named by their keys."""
    from trialframe.functions.spec import condition

    staged = records.withColumn("_entries", payload_entries(F.col("record_data")))
    staged = staged.select("*", *[payload_value(F.col("_entries"), k, reads[k]).alias(k) for k in spec]).drop("_entries")
    pred = F.lit(True)
    for key, cond in spec.items():
        pred = pred & condition(F.col(key), cond)
    return staged.where(pred)


def select_record_scope(
    records: DataFrame,
    variables: DataFrame,
    form_ids: Sequence[int] | None = None,
    variable_names: Sequence[str] | None = None,
    visit_id: int | None = None,
) -> DataFrame:
    """In-scope payload values: one row per record and whitelisted variable catalogued for its form.

    ``None`` for a whitelist means everything; an empty whitelist selects nothing. Values are text
    as in the wide table (NULL for JSON null or an absent key).
    """
    catalog = variables.select("form_id", "variable_name").distinct()
    if form_ids is not None:
        catalog = catalog.where(F.col("form_id").isin(list(form_ids)) if form_ids else F.lit(False))
        records = records.where(F.col("form_id").isin(list(form_ids)) if form_ids else F.lit(False))
    if variable_names is not None:
        catalog = catalog.where(
            F.col("variable_name").isin(list(variable_names)) if variable_names else F.lit(False)
        )
    if visit_id is not None:
        records = records.where(F.col("visit_id") == int(visit_id))
    staged = records.select(
        "record_id", "form_id", entries_to_map(payload_entries(F.col("record_data"))).alias("_p")
    )
    joined = staged.join(catalog, "form_id")
    return joined.select(
        "record_id",
        "form_id",
        "variable_name",
        F.col("_p")[F.col("variable_name")].alias("value"),
    )
