"""Entity jobs: typed tables, current state, catalogs, study trees and subject bundles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialframe.operators import annotations, joins, normalize, validation
from trialframe.operators.current import current_records as current_records_of
from trialframe.plans.common import CURRENT_RECORDS_CTE, LATEST_FORMS_CTE, current, forms_latest, table
from trialframe.session import run_dir, table_path
from trialframe.sinks.current_state import read_current, upsert_latest
from trialframe.sinks.files import export_entity, write_parquet

RECORDS_SCHEMA = (
    "record_id bigint, study_key string, interval_id bigint, form_id bigint, form_key string, site_id bigint, "
    "record_oid string, record_type string, record_status string, deleted boolean, date_created timestamp_ntz, "
    "date_modified timestamp_ntz, subject_id bigint, subject_oid string, subject_key string, visit_id bigint, "
    "parent_record_id bigint, keywords array<struct<keyword_name:string,keyword_key:string,keyword_id:bigint,"
    "date_added:timestamp_ntz>>, record_data string"
)


def normalize_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed subjects, one per subject id."""
    return normalize.normalize_subjects(table(spark, data_dir, "subjects"))


NORMALIZE_SUBJECTS_SQL = """
SELECT DISTINCT subject_id, study_key, subject_oid, subject_key, coalesce(subject_status, '') AS subject_status,
       site_id, site_name, deleted, enrollment_start_date, date_created, date_modified,
       CAST(coalesce(len(keywords), 0) AS INTEGER) AS n_keywords
FROM subjects
"""


def normalize_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed current records with payload maps; malformed payloads go to a reject table."""
    records = spark.read.schema(RECORDS_SCHEMA).parquet(f"{data_dir}/records.parquet")
    cols = ["record_id", "study_key", "form_id", "subject_key", "visit_id", "deleted", "date_modified",
            "keywords", "record_data"]
    outcomes = normalize.record_outcomes(current_records_of(records, cols))
    # One job writes typed rows and rejects side by side, so the current-state shuffle and the
    # payload parse run once; the rejects stay in the run folder's outcome=rejected part.
    target = f"{run_dir(spark, 'normalize_records')}/outcomes"
    write_parquet(outcomes, target, partition_by=["outcome"])
    written = spark.read.schema(outcomes.schema).parquet(target)
    return written.where(F.col("outcome") == "typed").select(*normalize.TYPED_RECORD_COLUMNS)




def user_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users with display names and source defaults."""
    return normalize.user_directory(table(spark, data_dir, "users"))


USER_DIRECTORY_SQL = """
SELECT user_id, study_key, login,
       concat_ws(' ', nullif(first_name, ''), nullif(last_name, '')) AS name,
       coalesce(email, '') AS email, coalesce(user_active_in_study, false) AS user_active_in_study,
       CAST(coalesce(len(roles), 0) AS INTEGER) AS n_roles
FROM users
"""


def scan_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize.scan_sites(table(spark, data_dir, "sites"))


SCAN_SITES_SQL = """
SELECT site_id, study_key, site_name, coalesce(site_enrollment_status, '') AS site_enrollment_status,
       date_created, date_modified FROM sites
"""


def scan_codings(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize.scan_codings(table(spark, data_dir, "codings"))


SCAN_CODINGS_SQL = """
SELECT coding_id, study_key, coalesce(site_name, '') AS site_name, coalesce(site_id, 0) AS site_id, subject_id, subject_key, form_id,
       form_name, form_key, revision, record_id, variable, value, code, coded_by, reason, dictionary_name, dictionary_version, date_coded
FROM codings
"""


def scan_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize.scan_forms(forms_latest(spark, data_dir))


SCAN_FORMS_SQL = f"""
WITH {LATEST_FORMS_CTE}
SELECT form_id, study_key, form_key, form_name, coalesce(form_type, '') AS form_type, revision,
       subject_record_report, epro_form, coalesce(disabled, false) AS disabled, date_modified
FROM latest_forms
"""


def scan_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize.flatten_interval_forms(table(spark, data_dir, "intervals"))


SCAN_INTERVALS_SQL = """
WITH listed AS (
    SELECT interval_id, unnest(range(len(forms))) AS position FROM intervals WHERE len(forms) > 0
)
SELECT i.interval_id, i.study_key, i.interval_name, i.interval_sequence, i.disabled, i.due_date_will_be_in,
       CAST(l.position AS INTEGER) AS position, i.forms[l.position + 1].form_id AS form_id,
       i.forms[l.position + 1].form_key AS form_key
FROM intervals i LEFT JOIN listed l ON l.interval_id = i.interval_id
"""


def scan_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    return annotations.flatten_comments(table(spark, data_dir, "queries"))


SCAN_QUERIES_SQL = """
WITH listed AS (
    SELECT annotation_id, unnest(range(len(query_comments))) AS position FROM queries
    WHERE len(query_comments) > 0
)
SELECT q.annotation_id, q.study_key, q.subject_key, CAST(l.position AS INTEGER) AS position,
       q.query_comments[l.position + 1]."sequence" AS "sequence",
       q.query_comments[l.position + 1].annotation_status AS annotation_status,
       q.query_comments[l.position + 1]."user" AS "user",
       q.query_comments[l.position + 1].closed AS closed,
       q.query_comments[l.position + 1].date AS date
FROM queries q LEFT JOIN listed l ON l.annotation_id = q.annotation_id
"""


def classify_variables(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalize.classify_variables(table(spark, data_dir, "variables"))


CLASSIFY_VARIABLES_SQL = """
SELECT variable_id, study_key, form_key, variable_name, variable_type,
       CASE WHEN lower(variable_type) IN ('string', 'text') THEN 'string'
            WHEN lower(variable_type) IN ('number', 'int', 'integer', 'float', 'decimal') THEN 'number'
            WHEN lower(variable_type) IN ('memo', 'date', 'radio', 'dropdown', 'checkbox') THEN lower(variable_type)
       END AS canonical_type
FROM variables
"""


def to_wire_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits in the source's wire form."""
    return normalize.to_wire_format(table(spark, data_dir, "visits"))


VISITS_JSON_SCHEMA = (
    "visit_id bigint, study_key string, interval_id bigint, interval_name string, subject_id bigint, "
    "subject_key string, start_date string, end_date string, due_date string, visit_date string, "
    "visit_date_form string, visit_date_question string, deleted boolean, date_created string, "
    "date_modified string"
)


def entity_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits dumped as snake_case JSON lines with ISO timestamps, read back from the folder."""
    target = f"{run_dir(spark, 'entity_json_export')}/visits"
    export_entity(table(spark, data_dir, "visits"), target, "json")
    return spark.read.schema(VISITS_JSON_SCHEMA).json(target)


CURRENT_COLUMNS = ["record_id", "study_key", "form_id", "form_key", "subject_key", "visit_id", "record_status",
                   "deleted", "date_created", "date_modified", "record_data"]


def current_records(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Landed record pulls merged into the current-state table at ``target`` by upsert, read back.

    Without a target, the table starts empty in a folder of this run.
    """
    target = target or run_dir(spark, "current_records")
    upsert_latest(spark, table(spark, data_dir, "records", CURRENT_COLUMNS), target, columns=CURRENT_COLUMNS)
    return read_current(spark, target).select(*CURRENT_COLUMNS)


CURRENT_RECORDS_SQL = f"""
WITH {CURRENT_RECORDS_CTE}
SELECT record_id, study_key, form_id, form_key, subject_key, visit_id, record_status, deleted, date_created,
       date_modified, record_data
FROM current_records
"""


def variable_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation.variable_catalog(table(spark, data_dir, "variables")).select(
        "study_key", "form_key", "variable_name", "form_id", "variable_id", "variable_type", "label", "disabled",
        "deleted",
    )


VARIABLE_CATALOG_SQL = """
SELECT study_key, form_key, variable_name, form_id, variable_id, variable_type, label, disabled, deleted
FROM variables
QUALIFY row_number() OVER (PARTITION BY study_key, form_key, variable_name ORDER BY variable_id DESC) = 1
"""


def study_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    return joins.study_structure(
        table(spark, data_dir, "intervals"),
        forms_latest(spark, data_dir, ["form_id", "study_key", "form_key", "form_name"]),
        table(spark, data_dir, "variables", ["study_key", "form_id", "variable_id", "variable_name"]),
    )


STUDY_STRUCTURE_SQL = f"""
WITH {LATEST_FORMS_CTE},
listed AS (
    SELECT i.study_key, i.interval_id, p.pos AS list_pos, i.forms[p.pos + 1].form_id AS form_id
    FROM intervals i, (SELECT interval_id, unnest(range(len(forms))) AS pos FROM intervals) p
    WHERE p.interval_id = i.interval_id
),
kept AS (
    SELECT l.study_key, l.interval_id, l.form_id, f.form_key,
           CAST(row_number() OVER (PARTITION BY l.interval_id ORDER BY l.list_pos) - 1 AS INTEGER) AS form_position
    FROM listed l JOIN latest_forms f ON f.study_key = l.study_key AND f.form_id = l.form_id
),
vars AS (
    SELECT study_key, form_id, variable_id, variable_name,
           CAST(row_number() OVER (PARTITION BY study_key, form_id ORDER BY variable_id) - 1 AS INTEGER)
               AS variable_position
    FROM variables
)
SELECT i.study_key, i.interval_id, i.interval_name, k.form_position, k.form_id, k.form_key,
       v.variable_position, v.variable_id, v.variable_name
FROM intervals i
LEFT JOIN (kept k LEFT JOIN vars v ON v.study_key = k.study_key AND v.form_id = k.form_id)
       ON k.study_key = i.study_key AND k.interval_id = i.interval_id
"""


def subject_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    key = ["study_key", "subject_key"]
    return joins.subject_bundle(
        table(spark, data_dir, "subjects", key + ["subject_id", "subject_status"]),
        table(spark, data_dir, "visits", key),
        current(spark, data_dir, key),
        table(spark, data_dir, "queries", key),
    )


SUBJECT_BUNDLE_SQL = f"""
WITH {CURRENT_RECORDS_CTE},
keys AS (
    SELECT study_key, subject_key FROM subjects UNION SELECT study_key, subject_key FROM visits
    UNION SELECT study_key, subject_key FROM current_records UNION SELECT study_key, subject_key FROM queries
),
firsts AS (
    SELECT study_key, subject_key, subject_id, subject_status FROM subjects
    QUALIFY row_number() OVER (PARTITION BY study_key, subject_key ORDER BY subject_id) = 1
),
v AS (SELECT study_key, subject_key, count(*) AS n FROM visits GROUP BY ALL),
r AS (SELECT study_key, subject_key, count(*) AS n FROM current_records GROUP BY ALL),
q AS (SELECT study_key, subject_key, count(*) AS n FROM queries GROUP BY ALL)
SELECT k.study_key, k.subject_key, f.subject_id IS NOT NULL AS subject_found, f.subject_id, f.subject_status,
       coalesce(v.n, 0) AS n_visits, coalesce(r.n, 0) AS n_records, coalesce(q.n, 0) AS n_queries
FROM keys k
LEFT JOIN firsts f USING (study_key, subject_key)
LEFT JOIN v USING (study_key, subject_key)
LEFT JOIN r USING (study_key, subject_key)
LEFT JOIN q USING (study_key, subject_key)
"""


def incremental_records_load(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """Records loaded as a stream into a current-state table, read back once the stream is drained.

    ``state`` is the folder that keeps the table and the stream's progress between runs, so that a later run loads
    only files landed since; by default each run has its own.
    """
    from trialframe.streaming.incremental import LOAD_COLUMNS, load_records_incrementally

    # A pattern is matched by a single file as well as by a folder of files.
    source = table_path(data_dir, "record[s]")
    return load_records_incrementally(spark, source, RECORDS_SCHEMA, state or run_dir(spark, "incremental_records_load")).select(*LOAD_COLUMNS)


INCREMENTAL_RECORDS_LOAD_SQL = f"""
WITH {CURRENT_RECORDS_CTE}
SELECT record_id, study_key, form_id, subject_key, record_status, deleted, date_modified, record_data
FROM current_records
"""


def _iso_sql(column: str, zulu: bool) -> str:
    suffix = " || 'Z'" if zulu else ""
    return (
        f"CASE WHEN {column} IS NULL THEN NULL ELSE strftime({column}, '%Y-%m-%dT%H:%M:%S') || "
        f"CASE WHEN date_part('microseconds', {column}) % 1000000 <> 0 THEN '.' || "
        f"lpad(CAST(date_part('microseconds', {column}) % 1000000 AS VARCHAR), 6, '0') ELSE '' END{suffix} END"
    )


_VISIT_TIMES = ("start_date", "end_date", "due_date", "visit_date", "date_created", "date_modified")
_VISIT_COLUMNS = ("visit_id", "study_key", "interval_id", "interval_name", "subject_id", "subject_key", "start_date",
                  "end_date", "due_date", "visit_date", "visit_date_form", "visit_date_question", "deleted",
                  "date_created", "date_modified")


def _visits_sql(zulu: bool, rename) -> str:
    cols = [f"{_iso_sql(c, zulu) if c in _VISIT_TIMES else c} AS \"{rename(c)}\"" for c in _VISIT_COLUMNS]
    return "SELECT " + ", ".join(cols) + " FROM visits"


TO_WIRE_FORMAT_SQL = _visits_sql(True, lambda c: c.split("_")[0] + "".join(p.title() for p in c.split("_")[1:]))

ENTITY_JSON_EXPORT_SQL = _visits_sql(False, lambda c: c)
