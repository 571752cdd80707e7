"""Per-study summaries: form counts, first usable entities, record previews and job outcomes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trialframe.operators.current import latest_by

#: Job states after which the service does no more work on a batch (compared ignoring case).
TERMINAL_STATES = ("COMPLETED", "FAILED", "CANCELLED")


def form_load_summary(forms: DataFrame) -> DataFrame:
    """Total, enabled (``disabled`` false) and disabled form counts per study."""
    return forms.groupBy("study_key").agg(
        F.count("*").alias("total_forms"),
        F.count_if(F.col("disabled") == F.lit(False)).alias("enabled_forms"),
        F.count_if(F.col("disabled") == F.lit(True)).alias("disabled_forms"),
    )


def enabled_forms_by_type(forms: DataFrame) -> DataFrame:
    """Enabled forms per study and (non-null) form type."""
    return (
        forms.where((F.col("disabled") == F.lit(False)) & F.col("form_type").isNotNull())
        .groupBy("study_key", "form_type")
        .agg(F.count("*").alias("enabled_forms"))
    )


def _first(df: DataFrame, cond, value: str, order: str, alias: str) -> DataFrame:
    return df.where(cond).groupBy("study_key").agg(F.min_by(value, order).alias(alias))


def first_eligible(sites: DataFrame, forms: DataFrame, subjects: DataFrame, intervals: DataFrame) -> DataFrame:
    """Per study the first (smallest id) usable form, active site, active subject and enabled
    interval; ``is_first_study`` marks the smallest study key. ``forms`` holds one row per form."""
    # The distinct study keys are a handful of rows; the unpartitioned window stays tiny.
    studies = sites.select("study_key").distinct()
    studies = studies.withColumn("_first_study", F.min("study_key").over(Window.partitionBy()))
    form = _first(
        forms,
        F.col("subject_record_report") & ~F.coalesce(F.col("disabled"), F.lit(False)),
        "form_key", "form_id", "form_key",
    )
    site = _first(sites, F.lower("site_enrollment_status") == "active", "site_name", "site_id", "site_name")
    subject = _first(subjects, F.lower("subject_status") == "active", "subject_key", "subject_id", "subject_key")
    interval = _first(intervals, F.col("disabled") == F.lit(False), "interval_name", "interval_id", "interval_name")
    out = studies
    for part in (form, site, subject, interval):
        out = out.join(part, "study_key", "left")
    return out.select(
        "study_key",
        (F.col("study_key") == F.col("_first_study")).alias("is_first_study"),
        "form_key", "site_name", "subject_key", "interval_name",
    )


def revision_activity(revisions: DataFrame) -> DataFrame:
    """Audit-trail activity per study, user, role and month of ``date_created``.

    Columns: revisions made, distinct records touched, first and last revision time. Users are
    heavily skewed, so the first aggregation keys on the record as well: a busy user's rows are
    spread over many tasks and reduced map-side before the per-user totals.
    """
    month = F.trunc(F.col("date_created"), "month").alias("month")
    keys = ["study_key", "user", "role", "month"]
    per_record = revisions.groupBy("study_key", "user", "role", month, "record_id").agg(
        F.count("*").alias("n"), F.min("date_created").alias("first"), F.max("date_created").alias("last")
    )
    return per_record.groupBy(*keys).agg(
        F.sum("n").cast("bigint").alias("n_revisions"),
        F.count("*").alias("n_records"),
        F.min("first").alias("first_revision_at"),
        F.max("last").alias("last_revision_at"),
    )


def preview_records(current: DataFrame, n: int = 5) -> DataFrame:
    """Per study the first ``n`` current records by ``record_id`` and the study's record total.

    The rank filter lets Spark keep only the top rows of each study in every task before the
    shuffle (a window group limit), so a large study never lands whole in one task.
    """
    ranked = current.select(
        "study_key", "record_id", "form_key", "subject_key", "record_status",
        F.row_number().over(Window.partitionBy("study_key").orderBy("record_id")).alias("rank"),
    ).where(F.col("rank") <= n)
    totals = current.groupBy("study_key").agg(F.count("*").alias("total_records"))
    return ranked.join(totals, "study_key").select(
        "study_key", F.col("rank").cast("int").alias("rank"), "record_id", "form_key", "subject_key",
        "record_status", "total_records",
    )


def job_outcomes(
    observations: DataFrame, timeout_seconds: int = 300, keys: Sequence[str] = ("batch_id",)
) -> DataFrame:
    """Final state per batch from job status observations ``(batch_id, state, observed_at)``.

    The first terminal observation decides, unless a non-terminal one at or after ``timeout``
    seconds from the first observation comes earlier: then the batch timed out. Without either
    the batch is still running. ``succeeded`` is true only for ``COMPLETED``.
    """
    keys = list(keys)
    terminal = F.upper(F.col("state")).isin(*TERMINAL_STATES)
    # Two aggregations joined on the batch: a batch with very many observations is reduced
    # map-side instead of being gathered in one window partition.
    starts = observations.groupBy(*keys).agg(
        F.min("observed_at").alias("first_observed"),
        F.min(F.when(terminal, F.struct("observed_at", "state"))).alias("_term"),
        F.count("*").alias("n_observations"),
    )
    deadline = F.col("first_observed") + F.make_dt_interval(secs=F.lit(timeout_seconds))
    late = (
        observations.join(starts.select(*keys, "first_observed"), keys)
        .where(~terminal & (F.col("observed_at") >= deadline))
        .groupBy(*keys)
        .agg(F.min("observed_at").alias("_late"))
    )
    agg = starts.join(late, keys, "left")
    timed_out = F.col("_late").isNotNull() & (F.col("_term").isNull() | (F.col("_late") < F.col("_term.observed_at")))
    state = F.when(timed_out, "TIMED_OUT").when(F.col("_term").isNotNull(), F.upper("_term.state")).otherwise("RUNNING")
    return agg.select(
        *keys,
        state.alias("final_state"),
        F.when(timed_out, F.col("_late")).otherwise(F.col("_term.observed_at")).alias("decided_at"),
        timed_out.alias("timed_out"),
        (state == "COMPLETED").alias("succeeded"),
        "first_observed",
        "n_observations",
    )


def visit_window_compliance(visits: DataFrame, as_of) -> DataFrame:
    """Per study and interval: how the non-deleted visits sit against their visit windows.

    Visits are first reduced to the latest row per ``visit_id``. A done visit (``visit_date`` set)
    is ``in_window`` when it falls within ``start_date``..``end_date``, ``early`` before the window,
    ``late`` after it, and ``no_window`` when the window is not known. A visit not done whose
    ``due_date`` lies before ``as_of`` is ``overdue``. ``max_days_late`` is the largest number of
    calendar days a late visit came after its window closed. The counts are aggregated partially
    in every task, so an interval holding most visits is not gathered whole in one task.
    """
    current = latest_by(
        visits, ["visit_id"], "date_modified",
        ["study_key", "interval_name", "start_date", "end_date", "due_date", "visit_date", "deleted"],
    ).where(~F.coalesce(F.col("deleted"), F.lit(False)))
    done = F.col("visit_date").isNotNull()
    windowed = F.col("start_date").isNotNull() & F.col("end_date").isNotNull()
    early = done & windowed & (F.col("visit_date") < F.col("start_date"))
    late = done & windowed & (F.col("visit_date") > F.col("end_date"))
    return current.groupBy("study_key", "interval_name").agg(
        F.count("*").alias("n_visits"),
        F.count_if(done).alias("n_done"),
        F.count_if(done & windowed & ~early & ~late).alias("n_in_window"),
        F.count_if(early).alias("n_early"),
        F.count_if(late).alias("n_late"),
        F.count_if(done & ~windowed).alias("n_no_window"),
        F.count_if(~done & (F.col("due_date") < F.lit(as_of).cast("timestamp_ntz"))).alias("n_overdue"),
        F.max(F.when(late, F.datediff(F.col("visit_date"), F.col("end_date")))).alias("max_days_late"),
    )
