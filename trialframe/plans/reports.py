"""Report jobs: data-query states, form counts, first usable entities and record previews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialframe.operators import annotations, summaries
from trialframe.plans.common import CURRENT_RECORDS_CTE, LATEST_FORMS_CTE, current, forms_latest, table


def open_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    return annotations.open_queries(table(spark, data_dir, "queries"))


# The deciding comment: highest sequence, the first in list order on a tie.
_DECIDER = """
deciders AS (
    SELECT q.annotation_id, min_by(u.pos, u.pos) AS pos
    FROM queries q,
         (SELECT annotation_id, unnest(range(len(query_comments))) AS pos FROM queries) u
    WHERE u.annotation_id = q.annotation_id
      AND q.query_comments[u.pos + 1]."sequence" = list_max([c."sequence" FOR c IN q.query_comments])
    GROUP BY q.annotation_id
)"""

OPEN_QUERIES_SQL = f"""
WITH {_DECIDER}
SELECT q.annotation_id, q.study_key, q.subject_key, q.record_id,
       q.query_comments[d.pos + 1]."sequence" AS top_sequence,
       q.query_comments[d.pos + 1].annotation_status AS annotation_status
FROM queries q JOIN deciders d ON d.annotation_id = q.annotation_id
WHERE q.query_comments[d.pos + 1].closed = false
"""


def query_state_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return annotations.query_state_counts(
        table(spark, data_dir, "queries", ["study_key", "query_comments"]),
        table(spark, data_dir, "sites", ["study_key"]),
    )


QUERY_STATE_COUNTS_SQL = f"""
WITH {_DECIDER},
states AS (
    SELECT q.study_key,
           CASE WHEN coalesce(len(q.query_comments), 0) = 0 THEN 'unknown'
                WHEN q.query_comments[d.pos + 1].closed THEN 'closed' ELSE 'open' END AS state
    FROM queries q LEFT JOIN deciders d ON d.annotation_id = q.annotation_id
),
studies AS (SELECT DISTINCT study_key FROM sites)
SELECT s.study_key,
       count(*) FILTER (WHERE t.state = 'open') AS open_count,
       count(*) FILTER (WHERE t.state = 'closed') AS closed_count,
       count(*) FILTER (WHERE t.state = 'unknown') AS unknown_count
FROM studies s LEFT JOIN states t ON t.study_key = s.study_key
GROUP BY s.study_key
"""


def open_query_aging(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Open data queries per study and site by days open, as of ``as_of`` (default: the latest
    modification time in the query listing, one scalar aggregated by Spark)."""
    queries = table(spark, data_dir, "queries", ["study_key", "subject_id", "date_created", "date_modified",
                                                 "query_comments"])
    if as_of is None:
        as_of = queries.agg(F.max("date_modified").cast("string")).first()[0]
    subjects = table(spark, data_dir, "subjects", ["study_key", "subject_id", "site_id"])
    return annotations.open_query_aging(queries, subjects, as_of)


OPEN_QUERY_AGING_SQL = f"""
WITH {_DECIDER},
open_q AS (
    SELECT q.study_key, q.subject_id, q.date_created,
           date_diff('day', CAST(q.date_created AS DATE),
                     (SELECT CAST(max(date_modified) AS DATE) FROM queries)) AS age
    FROM queries q JOIN deciders d ON d.annotation_id = q.annotation_id
    WHERE NOT coalesce(q.query_comments[d.pos + 1].closed, false)
),
subj AS (SELECT study_key, subject_id, min(site_id) AS site_id FROM subjects GROUP BY study_key, subject_id)
SELECT o.study_key, s.site_id, count(*) AS open_count,
       count(*) FILTER (WHERE age <= 7) AS open_0_7_days,
       count(*) FILTER (WHERE age > 7 AND age <= 30) AS open_8_30_days,
       count(*) FILTER (WHERE age > 30 AND age <= 90) AS open_31_90_days,
       count(*) FILTER (WHERE age > 90) AS open_over_90_days,
       min(o.date_created) AS oldest_open_created,
       max(age) AS max_age_days
FROM open_q o LEFT JOIN subj s ON s.study_key = o.study_key AND s.subject_id = o.subject_id
GROUP BY o.study_key, s.site_id
"""


def visit_window_compliance(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Visit-window compliance per study and interval, with overdue visits counted as of ``as_of``
    (default: the latest modification time in the visit listing, one scalar aggregated by Spark)."""
    visits = table(spark, data_dir, "visits", ["visit_id", "study_key", "interval_name", "start_date", "end_date",
                                               "due_date", "visit_date", "deleted", "date_modified"])
    if as_of is None:
        as_of = visits.agg(F.max("date_modified").cast("string")).first()[0]
    return summaries.visit_window_compliance(visits, as_of)


VISIT_WINDOW_COMPLIANCE_SQL = """
WITH v AS (
    SELECT * FROM visits
    QUALIFY row_number() OVER (PARTITION BY visit_id ORDER BY date_modified DESC) = 1
),
live AS (
    SELECT *, visit_date IS NOT NULL AS done, start_date IS NOT NULL AND end_date IS NOT NULL AS windowed
    FROM v WHERE NOT coalesce(deleted, false)
)
SELECT study_key, interval_name, count(*) AS n_visits,
       count(*) FILTER (WHERE done) AS n_done,
       count(*) FILTER (WHERE done AND windowed AND visit_date >= start_date AND visit_date <= end_date)
           AS n_in_window,
       count(*) FILTER (WHERE done AND windowed AND visit_date < start_date) AS n_early,
       count(*) FILTER (WHERE done AND windowed AND visit_date > end_date) AS n_late,
       count(*) FILTER (WHERE done AND NOT windowed) AS n_no_window,
       count(*) FILTER (WHERE NOT done AND due_date < (SELECT max(date_modified) FROM visits)) AS n_overdue,
       max(CASE WHEN done AND windowed AND visit_date > end_date
                THEN date_diff('day', CAST(end_date AS DATE), CAST(visit_date AS DATE)) END) AS max_days_late
FROM live GROUP BY study_key, interval_name
"""


def form_load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.form_load_summary(forms_latest(spark, data_dir, ["form_id", "study_key", "disabled"]))


FORM_LOAD_SUMMARY_SQL = f"""
WITH {LATEST_FORMS_CTE}
SELECT study_key, count(*) AS total_forms, count(*) FILTER (WHERE disabled = false) AS enabled_forms,
       count(*) FILTER (WHERE disabled = true) AS disabled_forms
FROM latest_forms GROUP BY study_key
"""


def enabled_forms_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.enabled_forms_by_type(
        forms_latest(spark, data_dir, ["form_id", "study_key", "form_type", "disabled"])
    )


ENABLED_FORMS_BY_TYPE_SQL = f"""
WITH {LATEST_FORMS_CTE}
SELECT study_key, form_type, count(*) AS enabled_forms FROM latest_forms
WHERE disabled = false AND form_type IS NOT NULL GROUP BY study_key, form_type
"""


def first_eligible(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.first_eligible(
        table(spark, data_dir, "sites"),
        forms_latest(spark, data_dir),
        table(spark, data_dir, "subjects", ["study_key", "subject_id", "subject_key", "subject_status"]),
        table(spark, data_dir, "intervals", ["study_key", "interval_id", "interval_name", "disabled"]),
    )


FIRST_ELIGIBLE_SQL = f"""
WITH {LATEST_FORMS_CTE},
studies AS (SELECT DISTINCT study_key FROM sites),
f AS (SELECT study_key, min_by(form_key, form_id) AS form_key FROM latest_forms
      WHERE subject_record_report AND NOT coalesce(disabled, false) GROUP BY study_key),
s AS (SELECT study_key, min_by(site_name, site_id) AS site_name FROM sites
      WHERE lower(site_enrollment_status) = 'active' GROUP BY study_key),
j AS (SELECT study_key, min_by(subject_key, subject_id) AS subject_key FROM subjects
      WHERE lower(subject_status) = 'active' GROUP BY study_key),
i AS (SELECT study_key, min_by(interval_name, interval_id) AS interval_name FROM intervals
      WHERE disabled = false GROUP BY study_key)
SELECT st.study_key, st.study_key = (SELECT min(study_key) FROM studies) AS is_first_study,
       f.form_key, s.site_name, j.subject_key, i.interval_name
FROM studies st LEFT JOIN f USING (study_key) LEFT JOIN s USING (study_key)
LEFT JOIN j USING (study_key) LEFT JOIN i USING (study_key)
"""


def preview_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.preview_records(
        current(spark, data_dir, ["record_id", "study_key", "form_key", "subject_key", "record_status"])
    )


PREVIEW_RECORDS_SQL = f"""
WITH {CURRENT_RECORDS_CTE},
ranked AS (
    SELECT study_key, CAST(row_number() OVER (PARTITION BY study_key ORDER BY record_id) AS INTEGER) AS rank,
           record_id, form_key, subject_key, record_status,
           count(*) OVER (PARTITION BY study_key) AS total_records
    FROM current_records
)
SELECT * FROM ranked WHERE rank <= 5
"""


def revision_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly audit-trail activity of every user and role in every study."""
    return summaries.revision_activity(
        table(spark, data_dir, "record_revisions", ["study_key", "user", "role", "record_id", "date_created"])
    )


REVISION_ACTIVITY_SQL = """
SELECT study_key, "user", role, CAST(date_trunc('month', date_created) AS DATE) AS month,
       count(*) AS n_revisions, count(DISTINCT record_id) AS n_records,
       min(date_created) AS first_revision_at, max(date_created) AS last_revision_at
FROM record_revisions
GROUP BY study_key, "user", role, CAST(date_trunc('month', date_created) AS DATE)
"""
