"""Typed entity tables from landed rows, with the source's defaults for missing values.

The source fills missing text with ``""``, missing flags with ``false``, missing lists with ``[]``
and missing dates with a fixed sentinel; these rules are applied here as column expressions over
whole tables. Payloads that are not valid JSON go to a reject table instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from trialframe.functions.names import camel
from trialframe.functions.payload import entries_to_map, payload_entries, payload_state
from trialframe.functions.timestamps import MISSING_DATE, iso_text
from trialframe.functions.types import canonical_type
from trialframe.operators.entity_json import ENTITIES


def n_items(items: Column) -> Column:
    """Length of a list, a null list counting as empty."""
    return F.coalesce(F.size(items), F.lit(0)).cast("int")


TYPED_RECORD_COLUMNS = ["record_id", "study_key", "form_id", "subject_key", "visit_id", "deleted", "date_modified",
                        "n_keywords", "payload"]
REJECT_COLUMNS = ["record_id", "study_key", "record_data", "reason"]


def record_outcomes(current: DataFrame) -> DataFrame:
    """Typed and rejected records in one table, told apart by ``outcome`` (``typed``/``rejected``).

    Typed rows carry the payload as ``map<string,string>``; a payload that is valid JSON but not an
    object gives an empty map. Malformed text (empty text included) is rejected with its raw text
    and ``reason``. One table lets one job write both sets, partitioned by ``outcome``.
    """
    bad = payload_state(F.col("record_data")) == "malformed"
    return current.select(
        "record_id", "study_key", "form_id", "subject_key", "visit_id", "deleted", "date_modified",
        n_items(F.col("keywords")).alias("n_keywords"),
        F.when(~bad, entries_to_map(payload_entries(F.col("record_data")))).alias("payload"),
        F.when(bad, F.col("record_data")).alias("record_data"),
        F.when(bad, F.lit("malformed_json")).alias("reason"),
        F.when(bad, F.lit("rejected")).otherwise(F.lit("typed")).alias("outcome"),
    )


def normalize_records(current: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed records with the payload as ``map<string,string>`` and a reject table.

    Returns ``(typed, rejects)``, both views of :func:`record_outcomes`; rejects are
    ``(record_id, study_key, record_data, reason)``.
    """
    outcomes = record_outcomes(current)
    typed = outcomes.where(F.col("outcome") == "typed").select(*TYPED_RECORD_COLUMNS)
    rejects = outcomes.where(F.col("outcome") == "rejected").select(*REJECT_COLUMNS)
    return typed, rejects


def normalize_subjects(subjects: DataFrame) -> DataFrame:
    """One row per subject (repeated copies collapse) with source defaults applied."""
    unique = subjects.dropDuplicates(["subject_id"])
    return unique.select(
        "subject_id", "study_key", "subject_oid", "subject_key",
        F.coalesce(F.col("subject_status"), F.lit("")).alias("subject_status"),
        "site_id", "site_name", "deleted", "enrollment_start_date", "date_created", "date_modified",
        n_items(F.col("keywords")).alias("n_keywords"),
    )


def display_name(first: Column, last: Column) -> Column:
    """First and last name joined by one space, leaving out parts that are null or empty."""
    return F.concat_ws(" ", F.nullif(first, F.lit("")), F.nullif(last, F.lit("")))


def user_directory(users: DataFrame) -> DataFrame:
    """Users with a display name and defaults: empty email, inactive, no roles."""
    return users.select(
        "user_id", "study_key", "login",
        display_name(F.col("first_name"), F.col("last_name")).alias("name"),
        F.coalesce(F.col("email"), F.lit("")).alias("email"),
        F.coalesce(F.col("user_active_in_study"), F.lit(False)).alias("user_active_in_study"),
        n_items(F.col("roles")).alias("n_roles"),
    )


def scan_sites(sites: DataFrame) -> DataFrame:
    return sites.select(
        "site_id", "study_key", "site_name",
        F.coalesce(F.col("site_enrollment_status"), F.lit("")).alias("site_enrollment_status"),
        "date_created", "date_modified",
    )


def scan_codings(codings: DataFrame) -> DataFrame:
    """Medical codings with the source's defaults for missing values."""
    defaults = {"string": "", "bigint": 0, "timestamp_ntz": MISSING_DATE}
    return codings.select(*[F.coalesce(F.col(f.name).cast(f.dataType), F.lit(defaults[f.dataType.simpleString()]).cast(f.dataType)).alias(f.name)
                            for f in ENTITIES["codings"].schema])


def scan_forms(latest: DataFrame) -> DataFrame:
    """Typed forms from one row per form: empty text for a missing type, false for missing flags."""
    return latest.select(
        "form_id", "study_key", "form_key", "form_name",
        F.coalesce(F.col("form_type"), F.lit("")).alias("form_type"),
        "revision", "subject_record_report", "epro_form",
        F.coalesce(F.col("disabled"), F.lit(False)).alias("disabled"),
        "date_modified",
    )


def flatten_interval_forms(intervals: DataFrame) -> DataFrame:
    """One row per interval and listed form in list order; an empty list keeps one row."""
    return intervals.select(
        "interval_id", "study_key", "interval_name", "interval_sequence", "disabled",
        "due_date_will_be_in",
        F.posexplode_outer("forms").alias("position", "f"),
    ).select(
        "interval_id", "study_key", "interval_name", "interval_sequence", "disabled",
        "due_date_will_be_in",
        F.col("position").cast("int").alias("position"),
        F.col("f.form_id").alias("form_id"),
        F.col("f.form_key").alias("form_key"),
    )


def classify_variables(variables: DataFrame) -> DataFrame:
    return variables.select(
        "variable_id", "study_key", "form_key", "variable_name", "variable_type",
        canonical_type(F.col("variable_type")).alias("canonical_type"),
    )


def _timestamp_fields(df: DataFrame) -> set[str]:
    return {f.name for f in df.schema.fields if f.dataType.typeName() in ("timestamp", "timestamp_ntz")}


def with_iso_timestamps(df: DataFrame, zulu: bool = False) -> DataFrame:
    """Top-level timestamps as ISO text (see :func:`trialframe.functions.timestamps.iso_text`)."""
    ts = _timestamp_fields(df)
    return df.select(*[iso_text(F.col(c), zulu).alias(c) if c in ts else F.col(c) for c in df.columns])


def _camel_type(dtype):
    if isinstance(dtype, StructType):
        return StructType([f.__class__(camel(f.name), _camel_type(f.dataType), f.nullable) for f in dtype.fields])
    if isinstance(dtype, ArrayType):
        return ArrayType(_camel_type(dtype.elementType), dtype.containsNull)
    if isinstance(dtype, MapType):
        return MapType(dtype.keyType, _camel_type(dtype.valueType), dtype.valueContainsNull)
    return dtype


def to_wire_format(df: DataFrame) -> DataFrame:
    """camelCase names (nested structs too) and timestamps as UTC ISO text ending in ``Z``."""
    wired = with_iso_timestamps(df, zulu=True)
    return wired.select(
        *[F.col(f.name).cast(_camel_type(f.dataType)).alias(camel(f.name)) if isinstance(f.dataType, (StructType, ArrayType, MapType))
          else F.col(f.name).alias(camel(f.name)) for f in wired.schema.fields]
    )
