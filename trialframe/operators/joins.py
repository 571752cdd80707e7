"""Joins between entities: criteria extraction, site and subject views, study trees, key lookups.

All joins run on ``(study_key, ...)`` keys. Semi joins never fan rows out; per-key child tables are
aggregated before they meet their parent, so a popular key (the empty subject key, say) is reduced
map-side and never multiplies rows.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trialframe.functions.spec import spec_predicate

SUBJECT_KEY = ["study_key", "subject_key"]


def records_by_criteria(
    records: DataFrame,
    subjects: DataFrame,
    visits: DataFrame,
    record_filter: Mapping[str, Any] | None = None,
    subject_filter: Mapping[str, Any] | None = None,
    visit_filter: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Records meeting ``record_filter`` of a subject meeting ``subject_filter`` and a visit meeting
    ``visit_filter`` whose subject also matches. An absent or empty filter skips its restriction.
    """
    out = records.where(spec_predicate(record_filter, records.columns))
    matching_subjects = None
    if subject_filter:
        matching_subjects = subjects.where(spec_predicate(subject_filter, subjects.columns)).select(
            *SUBJECT_KEY
        )
        out = out.join(matching_subjects, SUBJECT_KEY, "left_semi")
    if visit_filter:
        matching_visits = visits.where(spec_predicate(visit_filter, visits.columns))
        if matching_subjects is not None:
            matching_visits = matching_visits.join(matching_subjects, SUBJECT_KEY, "left_semi")
        out = out.join(matching_visits.select("study_key", "visit_id"), ["study_key", "visit_id"], "left_semi")
    return out


def queries_by_site(queries: DataFrame, subjects: DataFrame) -> DataFrame:
    """Data queries of the subjects of each site name, one row per site name and query."""
    sites = subjects.select("study_key", "site_name", "subject_key").distinct()
    return (
        queries.select("study_key", "subject_key", "annotation_id")
        .join(sites, SUBJECT_KEY)
        .select("study_key", "site_name", "annotation_id", "subject_key")
        .distinct()
    )


def subject_bundle(
    subjects: DataFrame, visits: DataFrame, current: DataFrame, queries: DataFrame
) -> DataFrame:
    """Per subject key seen anywhere: subject details and counts of visits, records and queries.

    One union of the four tables and one aggregation, so each child table is counted map-side and
    no join fans out.
    """
    null_long = F.lit(None).cast("bigint")
    null_str = F.lit(None).cast("string")

    def part(df: DataFrame, kind: str) -> DataFrame:
        is_subject = kind == "s"
        return df.select(
            *SUBJECT_KEY,
            (F.col("subject_id") if is_subject else null_long).alias("subject_id"),
            (F.col("subject_status") if is_subject else null_str).alias("subject_status"),
            F.lit(1 if kind == "s" else 0).alias("s"),
            F.lit(1 if kind == "v" else 0).alias("v"),
            F.lit(1 if kind == "r" else 0).alias("r"),
            F.lit(1 if kind == "q" else 0).alias("q"),
        )

    union = (
        part(subjects, "s")
        .unionByName(part(visits, "v"))
        .unionByName(part(current, "r"))
        .unionByName(part(queries, "q"))
    )
    agg = union.groupBy(*SUBJECT_KEY).agg(
        (F.max("s") > 0).alias("subject_found"),
        F.min(F.when(F.col("s") == 1, F.struct("subject_id", "subject_status"))).alias("first"),
        F.sum("v").cast("bigint").alias("n_visits"),
        F.sum("r").cast("bigint").alias("n_records"),
        F.sum("q").cast("bigint").alias("n_queries"),
    )
    return agg.select(
        *SUBJECT_KEY,
        "subject_found",
        F.col("first.subject_id").alias("subject_id"),
        F.col("first.subject_status").alias("subject_status"),
        "n_visits",
        "n_records",
        "n_queries",
    )


def lookup_subjects(keys: DataFrame, subjects: DataFrame) -> DataFrame:
    """For each ``(study_key, subject_key)`` the subjects row with the smallest ``subject_id``."""
    first = subjects.groupBy(*SUBJECT_KEY).agg(
        F.min(F.struct("subject_id", "subject_status", "site_id")).alias("first")
    )
    return keys.join(first, SUBJECT_KEY, "left").select(
        *SUBJECT_KEY,
        F.col("first").isNotNull().alias("found"),
        F.col("first.subject_id").alias("subject_id"),
        F.col("first.subject_status").alias("subject_status"),
        F.col("first.site_id").alias("site_id"),
    )


def study_structure(intervals: DataFrame, forms: DataFrame, variables: DataFrame) -> DataFrame:
    """Interval -> form -> variable tree as flat rows with positions in source order.

    ``forms`` must hold one row per form. Listed forms unknown to the study are dropped; an
    interval with no kept forms, or a form without variables, keeps one row with NULL children.
    The catalog tables are bounded by study design, so the windows here stay small.
    """
    listed = intervals.select(
        "study_key",
        "interval_id",
        "interval_name",
        F.posexplode("forms").alias("list_pos", "entry"),
    ).select("study_key", "interval_id", "list_pos", F.col("entry.form_id").alias("form_id"))
    kept = listed.join(
        forms.select("study_key", "form_id", "form_key", "form_name"), ["study_key", "form_id"]
    ).withColumn(
        "form_position",
        (F.row_number().over(Window.partitionBy("interval_id").orderBy("list_pos")) - 1).cast("int"),
    )
    numbered_vars = variables.select(
        "study_key",
        "form_id",
        "variable_id",
        "variable_name",
        (F.row_number().over(Window.partitionBy("study_key", "form_id").orderBy("variable_id")) - 1)
        .cast("int")
        .alias("variable_position"),
    )
    tree = kept.join(numbered_vars, ["study_key", "form_id"], "left")
    return intervals.select("study_key", "interval_id", "interval_name").join(
        tree, ["study_key", "interval_id"], "left"
    ).select(
        "study_key",
        "interval_id",
        "interval_name",
        "form_position",
        "form_id",
        "form_key",
        "variable_position",
        "variable_id",
        "variable_name",
    )
