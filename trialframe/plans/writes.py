"""Write-request jobs: payloads, form resolution, validation checks, outbox and delivery."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialframe.operators import submissions as subs
from trialframe.operators import validation as val
from trialframe.plans.common import table
from trialframe.session import run_dir
from trialframe.sinks.files import shared_files


def _resolved(spark: SparkSession, data_dir: str) -> DataFrame:
    return val.resolve_form_key(
        table(spark, data_dir, "submissions"), table(spark, data_dir, "forms", ["study_key", "form_id", "form_key"])
    )


def _catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return val.variable_catalog(table(spark, data_dir, "variables"))


def build_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    return subs.build_submissions(table(spark, data_dir, "submissions"))


def resolve_form_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return _resolved(spark, data_dir).select(
        "submission_id", "study_key", "batch_id", "row_index", "resolved_form_key", "unresolved"
    )


RESOLVE_FORM_KEY_SQL = """
WITH keys AS (SELECT study_key, form_id, min(form_key) AS form_key FROM forms GROUP BY ALL)
SELECT s.submission_id, s.study_key, s.batch_id, s.row_index,
       CASE WHEN s.form_key IS NOT NULL AND s.form_key <> '' THEN s.form_key ELSE k.form_key END
           AS resolved_form_key,
       (CASE WHEN s.form_key IS NOT NULL AND s.form_key <> '' THEN s.form_key ELSE k.form_key END) IS NULL
           AS unresolved
FROM submissions s LEFT JOIN keys k ON k.study_key = s.study_key AND k.form_id = s.form_id
"""


def check_known_form(spark: SparkSession, data_dir: str) -> DataFrame:
    return val.check_known_form(_resolved(spark, data_dir), _catalog(spark, data_dir))


CHECK_KNOWN_FORM_SQL = f"""
WITH resolved AS ({RESOLVE_FORM_KEY_SQL})
SELECT r.study_key, r.batch_id, r.row_index, 'known_form' AS "check", CAST(NULL AS INTEGER) AS position,
       CAST(NULL AS VARCHAR) AS variable_name, 'unknown_form' AS code
FROM resolved r
WHERE NOT r.unresolved
  AND NOT EXISTS (SELECT 1 FROM variables v WHERE v.study_key = r.study_key AND v.form_key = r.resolved_form_key)
"""


def check_known_variables(spark: SparkSession, data_dir: str) -> DataFrame:
    return val.check_known_variables(_resolved(spark, data_dir), _catalog(spark, data_dir))


def check_required(spark: SparkSession, data_dir: str) -> DataFrame:
    return val.check_required(_resolved(spark, data_dir), _catalog(spark, data_dir))


CHECK_REQUIRED_SQL = """
SELECT study_key, batch_id, row_index, 'required' AS "check", CAST(NULL AS INTEGER) AS position,
       CAST(NULL AS VARCHAR) AS variable_name, 'missing_required' AS code
FROM submissions WHERE false
"""


def check_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return val.check_types(_resolved(spark, data_dir), _catalog(spark, data_dir))


def validate_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    return val.validate_batch(_resolved(spark, data_dir), _catalog(spark, data_dir))


def file_sender(folder: str):
    """A delivery function that stores each batch part's body in ``<folder>``, one file per part.

    It stands in for the service in local runs: the write is idempotent per batch, and the receipt
    is derived from the body, so a retried task delivers the same thing again harmlessly. The
    folder must be reachable by every executor.
    """

    def send(row: dict) -> str:
        files, local = shared_files(folder)
        files.create_dir(local)
        part = int(row.get("part") or 0)
        name = row["batch_id"] if part == 0 else f"{row['batch_id']}#{part}"
        with files.open_output_stream(f"{local}/{hashlib.sha1(name.encode()).hexdigest()}.json") as out:
            out.write(row["body"].encode())
        return "job-" + hashlib.sha1(row["body"].encode()).hexdigest()[:16]

    return send


def queue_and_deliver(spark: SparkSession, outbox: DataFrame, work: str, send=None) -> DataFrame:
    """Write ``outbox`` to ``<work>/outbox``, deliver it, and return the outbox as written.

    With the same ``work`` folder, batches that an earlier call delivered are not sent again.
    """
    outbox_path = f"{work}/outbox"
    outbox.write.mode("overwrite").parquet(outbox_path)
    subs.deliver(spark, outbox_path, f"{work}/receipts", send or file_sender(f"{work}/delivered"))
    return spark.read.parquet(outbox_path)


def record_update_submission(spark: SparkSession, data_dir: str, state: str | None = None, send=None) -> DataFrame:
    """Validate each batch, queue and deliver the accepted ones, report one outcome per batch.

    ``state`` is the folder that keeps the outbox and the receipts between runs; by default each run has its own.
    ``send`` delivers one outbox row (see ``deliver``); by default bodies are stored in the state folder.
    """
    work = state or run_dir(spark, "record_update_submission")
    resolved = _resolved(spark, data_dir)
    outcomes = val.batch_outcomes(resolved, _catalog(spark, data_dir))
    outcomes_path = f"{work}/outcomes"
    outcomes.write.mode("overwrite").parquet(outcomes_path)
    outcomes = spark.read.parquet(outcomes_path)
    accepted = outcomes.where(F.col("accepted")).select("batch_id")
    queue_and_deliver(spark, subs.outbox(table(spark, data_dir, "submissions"), accepted), work, send)
    return outcomes


def subject_registration(spark: SparkSession, data_dir: str, state: str | None = None, send=None) -> DataFrame:
    """Registration errors per request; batches without errors are queued for delivery.

    ``state`` and ``send`` are as in ``record_update_submission``.
    """
    work = state or run_dir(spark, "subject_registration")
    submissions = table(spark, data_dir, "submissions")
    errors = val.check_registrations(
        submissions, table(spark, data_dir, "sites", ["study_key", "site_name"]),
        table(spark, data_dir, "subjects", ["study_key", "subject_key"]),
    )
    errors_path = f"{work}/errors"
    errors.write.mode("overwrite").parquet(errors_path)
    errors = spark.read.parquet(errors_path)
    requests = submissions.where(F.col("site_name").isNotNull())
    clean = requests.select("batch_id").distinct().join(errors.select("batch_id"), "batch_id", "left_anti")
    queue_and_deliver(spark, subs.outbox(requests, clean), work, send)
    return errors


SUBJECT_REGISTRATION_SQL = """
WITH reqs AS (SELECT * FROM submissions WHERE site_name IS NOT NULL),
errs AS (
    SELECT study_key, batch_id, row_index,
           CASE WHEN site_name = '' THEN 'missing_site'
                WHEN NOT EXISTS (SELECT 1 FROM sites t WHERE t.study_key = r.study_key AND t.site_name = r.site_name)
                THEN 'unknown_site' END AS site_err,
           CASE WHEN subject_key IS NULL OR subject_key = '' THEN 'missing_subject_key'
                WHEN NOT EXISTS (SELECT 1 FROM subjects s WHERE s.study_key = r.study_key
                                 AND s.subject_key = r.subject_key) THEN 'unknown_subject' END AS subject_err
    FROM reqs r
)
SELECT study_key, batch_id, row_index, site_err AS code, true AS batch_blocked FROM errs WHERE site_err IS NOT NULL
UNION ALL
SELECT study_key, batch_id, row_index, subject_err, true FROM errs WHERE subject_err IS NOT NULL
"""


def submit_records(spark: SparkSession, data_dir: str, state: str | None = None, send=None) -> DataFrame:
    """Queue every batch that passed validation as one JSON array and deliver each batch once.

    ``state`` and ``send`` are as in ``record_update_submission``.
    """
    work = state or run_dir(spark, "submit_records")
    checked = val.validate_batch(_resolved(spark, data_dir), _catalog(spark, data_dir))
    clean = checked.groupBy("batch_id").agg(F.bool_or("batch_rejected").alias("_rejected")).where(~F.col("_rejected"))
    out = queue_and_deliver(spark, subs.outbox(table(spark, data_dir, "submissions"), clean), work, send)
    return out.select("study_key", "batch_id", "n_records", "body", "email_notify")
