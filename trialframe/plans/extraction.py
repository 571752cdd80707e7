"""Extraction jobs: filtered and joined reads of the entity tables.

Each job reads a folder of landed tables and returns one DataFrame. The ``*_SQL`` constants state
the same results in DuckDB SQL over the same tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialframe.operators import filters, joins
from trialframe.plans.common import CURRENT_RECORDS_CTE, LATEST_FORMS_CTE, current, forms_latest, table


def records_by_criteria(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vital-sign records of enrolled subjects at their week-4 visits."""
    cols = ["record_id", "study_key", "subject_key", "visit_id", "form_key", "record_status", "date_modified"]
    return joins.records_by_criteria(
        current(spark, data_dir, cols),
        table(spark, data_dir, "subjects", ["study_key", "subject_key", "subject_status"]),
        table(spark, data_dir, "visits", ["study_key", "subject_key", "visit_id", "interval_name"]),
        record_filter={"form_key": "VS"},
        subject_filter={"subject_status": "Enrolled"},
        visit_filter={"interval_name": "Week 4"},
    ).select(*cols)


RECORDS_BY_CRITERIA_SQL = f"""
WITH {CURRENT_RECORDS_CTE},
subj AS (SELECT DISTINCT study_key, subject_key FROM subjects WHERE subject_status = 'Enrolled'),
vis AS (
    SELECT DISTINCT v.study_key, v.visit_id FROM visits v
    JOIN subj s ON s.study_key = v.study_key AND s.subject_key = v.subject_key
    WHERE v.interval_name = 'Week 4'
)
SELECT r.record_id, r.study_key, r.subject_key, r.visit_id, r.form_key, r.record_status, r.date_modified
FROM current_records r
WHERE r.form_key = 'VS'
  AND EXISTS (SELECT 1 FROM subj s WHERE s.study_key = r.study_key AND s.subject_key = r.subject_key)
  AND EXISTS (SELECT 1 FROM vis v WHERE v.study_key = r.study_key AND v.visit_id = r.visit_id)
"""


def audit_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revisions by monitors in the first quarter of 2025, whole end day included."""
    cols = ["record_revision_id", "study_key", "record_id", "record_revision", "subject_key", "form_key",
            "user", "reason_for_change", "date_created"]
    revisions = table(spark, data_dir, "record_revisions")
    return filters.audit_trail(revisions, "2025-01-01", "2025-03-31", {"role": "Monitor"}).select(*cols)


AUDIT_TRAIL_SQL = """
SELECT record_revision_id, study_key, record_id, record_revision, subject_key, form_key, "user",
       reason_for_change, date_created
FROM record_revisions
WHERE date_created >= TIMESTAMP '2025-01-01 00:00:00' AND date_created < TIMESTAMP '2025-04-01 00:00:00'
  AND role = 'Monitor'
"""


def queries_for_subject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Question-type data queries of withdrawn subjects."""
    subjects = table(spark, data_dir, "subjects").where(F.col("subject_status") == "Withdrawn")
    queries = table(spark, data_dir, "queries")
    out = filters.queries_for_subjects(queries, subjects, {"annotation_type": "question"})
    return out.select("annotation_id", "study_key", "subject_key", "annotation_type", "record_id", "variable")


QUERIES_FOR_SUBJECT_SQL = """
SELECT q.annotation_id, q.study_key, q.subject_key, q.annotation_type, q.record_id, q.variable
FROM queries q
WHERE q.annotation_type = 'question'
  AND EXISTS (SELECT 1 FROM subjects s WHERE s.subject_status = 'Withdrawn'
              AND s.study_key = q.study_key AND s.subject_key = q.subject_key)
"""


def queries_by_site(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data queries listed under every site name their subjects carry."""
    return joins.queries_by_site(
        table(spark, data_dir, "queries", ["study_key", "subject_key", "annotation_id"]),
        table(spark, data_dir, "subjects", ["study_key", "site_name", "subject_key"]),
    )


QUERIES_BY_SITE_SQL = """
SELECT DISTINCT s.study_key, s.site_name, q.annotation_id, q.subject_key
FROM queries q JOIN subjects s ON s.study_key = q.study_key AND s.subject_key = q.subject_key
"""


def scope_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits of two explicitly scoped studies (the explicit scope beats the default study)."""
    visits = table(spark, data_dir, "visits", ["visit_id", "study_key", "subject_key", "interval_id"])
    return filters.scope_study(visits, ["NRO-1125", "HPT-3301"], default_study="ONC-3017")


SCOPE_STUDY_SQL = """
SELECT visit_id, study_key, subject_key, interval_id FROM visits WHERE study_key IN ('NRO-1125', 'HPT-3301')
"""


def filter_by_spec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrolled or screened, not deleted subjects at sites from id 1010 on."""
    subjects = table(spark, data_dir, "subjects")
    spec = {"subjectStatus": ["Enrolled", "Screened"], "site_id": (">=", 1010), "deleted": False}
    return filters.filter_by_spec(subjects, spec).select(
        "subject_id", "study_key", "subject_key", "subject_status", "site_id", "deleted"
    )


FILTER_BY_SPEC_SQL = """
SELECT subject_id, study_key, subject_key, subject_status, site_id, deleted FROM subjects
WHERE subject_status IN ('Enrolled', 'Screened') AND site_id >= 1010 AND deleted = false
"""


def scan_variables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Live catalog variables of the adverse event forms."""
    variables = table(spark, data_dir, "variables")
    return filters.filter_by_spec(variables, {"formKey": "AE", "deleted": False}).select(
        "variable_id", "study_key", "form_id", "form_key", "variable_name", "variable_type", "sequence",
        "variable_oid", "label",
    )


SCAN_VARIABLES_SQL = """
SELECT variable_id, study_key, form_id, form_key, variable_name, variable_type, "sequence", variable_oid, label
FROM variables WHERE form_key = 'AE' AND deleted = false
"""


def scan_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completed baseline visits that are not deleted."""
    visits = table(spark, data_dir, "visits")
    spec = {"interval_name": "Baseline", "deleted": False, "visit_date": ("!=", None)}
    return filters.filter_by_spec(visits, spec).select(
        "visit_id", "study_key", "subject_key", "interval_id", "due_date", "visit_date", "start_date", "end_date"
    )


SCAN_VISITS_SQL = """
SELECT visit_id, study_key, subject_key, interval_id, due_date, visit_date, start_date, end_date
FROM visits WHERE interval_name = 'Baseline' AND deleted = false AND visit_date IS NOT NULL
"""


def scan_record_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revisions of laboratory records after their first revision."""
    revisions = table(spark, data_dir, "record_revisions")
    return filters.filter_by_spec(revisions, {"form_key": "LB", "record_revision": (">", 1)}).select(
        "record_revision_id", "study_key", "record_id", "record_revision", "data_revision", "user",
        "reason_for_change", "date_created",
    )


SCAN_RECORD_REVISIONS_SQL = """
SELECT record_revision_id, study_key, record_id, record_revision, data_revision, "user", reason_for_change,
       date_created
FROM record_revisions WHERE form_key = 'LB' AND record_revision > 1
"""


def filter_record_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current records whose payload systolic pressure, read as an integer, exceeds 140."""
    records = current(spark, data_dir, ["record_id", "study_key", "form_key", "subject_key", "record_data"])
    return filters.filter_record_data(records, "sysbp", ">", 140).select(
        "record_id", "study_key", "form_key", "subject_key", "sysbp"
    )


def live_form_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-deleted current records of every patient-reported form."""
    epro = forms_latest(spark, data_dir, ["form_id", "study_key", "epro_form"]).where(F.col("epro_form"))
    records = current(
        spark, data_dir, ["record_id", "study_key", "form_id", "form_key", "subject_key", "date_modified", "deleted"]
    )
    return filters.live_form_records(records, epro).select(
        "record_id", "study_key", "form_id", "form_key", "subject_key", "date_modified"
    )


LIVE_FORM_RECORDS_SQL = f"""
WITH {CURRENT_RECORDS_CTE}, {LATEST_FORMS_CTE}
SELECT r.record_id, r.study_key, r.form_id, r.form_key, r.subject_key, r.date_modified
FROM current_records r
WHERE NOT r.deleted
  AND EXISTS (SELECT 1 FROM latest_forms f WHERE f.epro_form AND f.form_id = r.form_id AND f.study_key = r.study_key)
"""


def select_record_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vital-sign and ECG values of one study for a whitelist of variables."""
    study = "CRD-2204"
    forms = forms_latest(spark, data_dir, ["form_id", "study_key", "form_key"]).where(
        (F.col("study_key") == study) & F.col("form_key").isin("VS", "EG")
    )
    # The form whitelist is a handful of ids from the catalog.
    form_ids = [r.form_id for r in forms.select("form_id").collect()]
    records = current(spark, data_dir, ["record_id", "study_key", "form_id", "record_data"]).where(
        F.col("study_key") == study
    )
    variables = table(spark, data_dir, "variables", ["form_id", "variable_name"])
    return filters.select_record_scope(records, variables, form_ids, ["sysbp", "diabp", "pulse", "hr"])


def lookup_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The subject row behind every subject key named in write requests."""
    keys = (
        table(spark, data_dir, "submissions", ["study_key", "subject_key"])
        .where(F.col("subject_key").isNotNull())
        .distinct()
    )
    subjects = table(spark, data_dir, "subjects", ["study_key", "subject_key", "subject_id", "subject_status", "site_id"])
    return joins.lookup_subjects(keys, subjects)


LOOKUP_BY_KEY_SQL = """
WITH keys AS (SELECT DISTINCT study_key, subject_key FROM submissions WHERE subject_key IS NOT NULL),
firsts AS (
    SELECT study_key, subject_key, subject_id, subject_status, site_id FROM subjects
    QUALIFY row_number() OVER (PARTITION BY study_key, subject_key ORDER BY subject_id) = 1
)
SELECT k.study_key, k.subject_key, f.subject_id IS NOT NULL AS found, f.subject_id, f.subject_status, f.site_id
FROM keys k LEFT JOIN firsts f ON f.study_key = k.study_key AND f.subject_key = k.subject_key
"""


def active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users active in their study."""
    users = table(spark, data_dir, "users", ["user_id", "study_key", "login", "email", "user_active_in_study"])
    return filters.active_users(users).select("user_id", "study_key", "login", "email")


ACTIVE_USERS_SQL = """
SELECT user_id, study_key, login, email FROM users WHERE user_active_in_study
"""
