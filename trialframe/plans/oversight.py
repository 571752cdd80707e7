"""Ready-made oversight jobs over a folder of landed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialframe.operators import oversight, summaries
from trialframe.operators.annotations import open_queries
from trialframe.operators.validation import variable_catalog
from trialframe.plans import writes
from trialframe.plans.common import CURRENT_RECORDS_CTE, current, table
from trialframe.session import run_dir
from trialframe.sinks.files import write_parquet
from trialframe.sources import dictionary


def scan_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest status answer of every submission batch."""
    return oversight.latest_jobs(table(spark, data_dir, "job_status"))


SCAN_JOBS_SQL = r"""
SELECT study_key, batch_id, job_id, coalesce(state, '') AS state,
    coalesce(CASE WHEN regexp_full_match(progress, '\s*[+-]?[0-9]+\s*') THEN try_cast(trim(progress) AS BIGINT) END, 0) AS progress,
    date_created, coalesce(date_started, TIMESTAMP '1969-04-20 16:20:00') AS date_started,
    coalesce(date_finished, TIMESTAMP '1969-04-20 16:20:00') AS date_finished, coalesce(result_url, '') AS result_url
FROM job_status
QUALIFY row_number() OVER (PARTITION BY study_key, batch_id ORDER BY observed_at DESC, observation_id DESC) = 1
"""


def job_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The final job state of every submission batch, or that it ran beyond 300 seconds."""
    return summaries.job_outcomes(table(spark, data_dir, "job_status"), timeout_seconds=300, keys=["study_key", "batch_id"])


def submission_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """What became of every submission batch: refused, never taken up, or the state of its job."""
    rejected = writes.validate_batch(spark, data_dir).where("batch_rejected")
    return oversight.submission_reconciliation(table(spark, data_dir, "submissions"), rejected, job_outcomes(spark, data_dir))


def value_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every payload value that a later version of a record added, removed or changed."""
    return oversight.value_changes(table(spark, data_dir, "records"))


def change_from_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric measurements per visit with their change from the subject's first value."""
    records = current(spark, data_dir, ["record_id", "study_key", "subject_id", "form_id", "visit_id", "deleted", "record_data"])
    return oversight.change_from_baseline(records, table(spark, data_dir, "visits"), variable_catalog(table(spark, data_dir, "variables")))


def coding_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every reported term with its latest code, and whether it is uncoded or outdated."""
    records = current(spark, data_dir, ["record_id", "study_key", "subject_key", "form_id", "deleted", "record_data"])
    return oversight.coding_status(records, table(spark, data_dir, "codings"))


def missing_visit_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forms due at completed visits that have no record yet."""
    return oversight.missing_visit_forms(
        table(spark, data_dir, "visits"), table(spark, data_dir, "intervals"), table(spark, data_dir, "forms"),
        current(spark, data_dir, ["record_id", "visit_id", "form_id", "deleted"]))


MISSING_VISIT_FORMS_SQL = f"""
WITH {CURRENT_RECORDS_CTE}, entries AS (
    SELECT interval_id, unnest(forms) AS f, generate_subscripts(forms, 1) AS place FROM intervals
), listed AS (
    SELECT interval_id, f.form_id AS form_id, f.form_key AS form_key, f.form_name AS form_name FROM entries
    QUALIFY row_number() OVER (PARTITION BY interval_id, f.form_id ORDER BY place) = 1
)
SELECT v.visit_id, l.form_id, v.study_key, v.subject_key, v.interval_name, v.visit_date, l.form_key, l.form_name
FROM visits v JOIN listed l USING (interval_id)
WHERE NOT v.deleted AND v.visit_date IS NOT NULL
    AND EXISTS (SELECT 1 FROM forms f WHERE f.study_key = v.study_key AND f.form_id = l.form_id)
    AND NOT EXISTS (SELECT 1 FROM current_records r WHERE NOT r.deleted AND r.visit_id = v.visit_id AND r.form_id = l.form_id)
"""


def dictionary_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rows of the four tables of every study's data dictionaries, each with its fields as text."""
    return dictionary.dictionary_rows(table(spark, data_dir, "dictionary_files"))


def lock_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every subject with its missing forms, open queries, terms to code and incomplete records."""
    visits, codings = table(spark, data_dir, "visits"), table(spark, data_dir, "codings")
    missing = oversight.missing_visit_forms(
        visits, table(spark, data_dir, "intervals"), table(spark, data_dir, "forms"),
        current(spark, data_dir, ["record_id", "visit_id", "form_id", "deleted"]), keep=["subject_id"])
    records = current(spark, data_dir, ["record_id", "study_key", "subject_id", "subject_key", "form_id", "deleted", "record_data"])
    return oversight.lock_readiness(
        table(spark, data_dir, "subjects"), missing, open_queries(table(spark, data_dir, "queries"), keep=["subject_id"]),
        oversight.coding_status(records, codings, keep=["subject_id"]),
        current(spark, data_dir, ["record_id", "subject_id", "deleted", "record_status"]))


def newest_dictionaries(spark: SparkSession, data_dir: str, target: str) -> tuple[DataFrame, DataFrame]:
    """Each study's newest complete data dictionary: its tables' rows, and one row per study.

    The rows are written to ``<target>/tables``, and the versions that lack a file, which don't count, to
    ``<target>/incomplete``.
    """
    files = table(spark, data_dir, "dictionary_files")
    versions = dictionary.dictionary_versions(files)
    write_parquet(versions.where(F.size("missing_files") > 0), f"{target}/incomplete")
    newest = versions.where(F.size("missing_files") == 0).groupBy("study_key").agg(F.max("version").alias("version"))
    rows = dictionary.dictionary_rows(files.join(newest, ["study_key", "version"], "left_semi"))
    write_parquet(rows, f"{target}/tables", partition_by=["table_name"])
    return spark.read.schema(rows.schema).parquet(f"{target}/tables"), newest.select("study_key")


def dictionary_questions(rows: DataFrame) -> DataFrame:
    """One row per study, form and question, with the fields of its last row as a map ``_q``."""
    field = F.col("fields")
    return rows.where("table_name = 'QUESTIONS'").groupBy(
        "study_key", field["Form Key"].alias("form_key"), field["Question Name"].alias("variable_name")
    ).agg(F.max_by("fields", "row_index").alias("_q"))


def dictionary_drift(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Where each study's newest complete data dictionary differs from the live variable catalog.

    The dictionaries' tables are kept in ``target``, a folder of this run if none is given.
    """
    rows, studies = newest_dictionaries(spark, data_dir, target or run_dir(spark, "dictionary_drift"))
    questions = dictionary_questions(rows).select(
        "study_key", "form_key", "variable_name", F.col("_q")["Question Type"].alias("dictionary_type"),
        F.col("_q")["Question Label"].alias("dictionary_label"))
    return oversight.dictionary_drift(questions, variable_catalog(table(spark, data_dir, "variables")), studies)


def choice_violations(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Entered answers that their question's choice list, in the study's newest complete dictionary, doesn't have.

    The dictionaries' tables are kept in ``target``, a folder of this run if none is given.
    """
    rows, _ = newest_dictionaries(spark, data_dir, target or run_dir(spark, "choice_violations"))
    questions = dictionary_questions(rows).select("study_key", "form_key", "variable_name", F.col("_q")["Choice List"].alias("choice_list"))
    choices = rows.where("table_name = 'CHOICES'").select(
        "study_key", F.col("fields")["Choice List"].alias("choice_list"), F.col("fields")["Choice Value"].alias("choice"))
    records = current(spark, data_dir, ["record_id", "study_key", "subject_key", "form_key", "deleted", "record_data"])
    return oversight.choice_violations(records, questions, choices)
