"""Daily extraction bookkeeping: the control history, pending forms, batches, staging and status.

The control table holds one row per form and load day (plus reruns). A day's run appends a PENDING
snapshot for forms missing that day, stages the live current records of every pending form in one
join (pending forms are a bounded, per-catalog list), and appends one status row per extracted
form; the latest row of a form and day is its status. Every step is keyed by study, form and day,
so rerunning a day changes nothing and a restart extracts only forms not yet done.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SUCCESS = "SUCCESS"
PENDING = "PENDING"

CONTROL_COLUMNS = (
    "study_key", "form_id", "form_key", "form_name", "form_type", "revision", "disabled",
    "date_created", "date_modified", "record_count", "extraction_status", "last_extracted",
    "error_message", "load_date",
)


def _day(load_date: dt.date | str) -> Column:
    return F.lit(str(load_date)).cast("date")


def control_snapshot(forms: DataFrame, control: DataFrame | None, load_date: dt.date | str) -> DataFrame:
    """PENDING rows for the day, one per form (disabled included) without a row that day yet.

    ``forms`` holds one row per form (its latest revision).
    """
    rows = forms.select(
        "study_key", "form_id", "form_key", "form_name", "form_type", "revision", "disabled",
        "date_created", "date_modified",
        F.lit(None).cast("bigint").alias("record_count"),
        F.lit(PENDING).alias("extraction_status"),
        F.lit(None).cast("timestamp_ntz").alias("last_extracted"),
        F.lit(None).cast("string").alias("error_message"),
        _day(load_date).alias("load_date"),
    )
    if control is not None:
        present = control.where(F.col("load_date") == _day(load_date)).select("study_key", "form_id")
        rows = rows.join(present, ["study_key", "form_id"], "left_anti")
    return rows.select(*CONTROL_COLUMNS)


def pending_forms(control: DataFrame, load_date: dt.date | str) -> DataFrame:
    """Forms of the day that are enabled and have no exact ``SUCCESS`` row, with a per-study count."""
    day = control.where(F.col("load_date") == _day(load_date))
    per_form = day.groupBy("study_key", "form_id").agg(
        F.min("form_key").alias("form_key"),
        F.bool_or(F.col("disabled") == F.lit(False)).alias("_enabled"),
        F.bool_or(F.coalesce(F.col("extraction_status") == SUCCESS, F.lit(False))).alias("_done"),
    )
    pending = per_form.where(F.col("_enabled") & ~F.col("_done")).select("study_key", "form_id", "form_key")
    counts = pending.groupBy("study_key").agg(F.count("*").alias("n_pending"))
    return pending.join(counts, "study_key")


def number_batches(pending: DataFrame, batch_size: int = 20) -> DataFrame:
    """Number pending forms by ``form_id`` within each study and group them into batches.

    The window runs over the day's pending forms, a list bounded by the catalog.
    """
    order = Window.partitionBy("study_key").orderBy("form_id")
    rn = F.row_number().over(order)
    return pending.select(
        "study_key", "form_id", "form_key",
        rn.cast("int").alias("row_number"),
        F.ceil(rn / F.lit(batch_size)).cast("int").alias("batch_no"),
    )


def live_records(forms: DataFrame, current: DataFrame) -> DataFrame:
    """The current records of ``forms`` that aren't deleted, with their payload text."""
    live = current.where(~F.col("deleted")).select("study_key", "form_id", "record_id", "record_data")
    return live.join(forms.select("study_key", "form_id").distinct(), ["study_key", "form_id"], "left_semi")


STATUS = ("study_key string, form_id bigint, load_date date, extraction_status string, record_count bigint, "
          "last_extracted timestamp_ntz, error_message string")


def status_rows(
    pending: DataFrame,
    staged_counts: DataFrame,
    load_date: dt.date | str,
    extracted_at: str,
    errors: DataFrame | None = None,
) -> DataFrame:
    """One status row per pending form: SUCCESS with its staged count (0 when none), or FAILED
    with the error message when ``errors`` lists the form."""
    out = pending.select("study_key", "form_id").distinct().join(
        staged_counts.select("study_key", "form_id", "record_count"), ["study_key", "form_id"], "left"
    )
    if errors is not None:
        out = out.join(errors.select("study_key", "form_id", "error_message"), ["study_key", "form_id"], "left")
    else:
        out = out.withColumn("error_message", F.lit(None).cast("string"))
    failed = F.col("error_message").isNotNull()
    return out.select(
        "study_key",
        "form_id",
        _day(load_date).alias("load_date"),
        F.when(failed, "FAILED").otherwise(SUCCESS).alias("extraction_status"),
        F.when(failed, F.lit(None)).otherwise(F.coalesce(F.col("record_count"), F.lit(0))).cast("bigint").alias("record_count"),
        F.lit(extracted_at).cast("timestamp_ntz").alias("last_extracted"),
        "error_message",
    )


def status_as_control(status: DataFrame, forms: DataFrame) -> DataFrame:
    """Status rows widened to the control table's columns with the form's fields."""
    f = forms.select(
        "study_key", "form_id", "form_key", "form_name", "form_type", "revision", "disabled",
        "date_created", "date_modified",
    )
    return status.join(f, ["study_key", "form_id"], "left").select(*CONTROL_COLUMNS)


def day_status(control: DataFrame, load_date: dt.date | str) -> DataFrame:
    """Status of each form on the day: its latest control row by ``last_extracted``, rows without a time first."""
    day = control.where(F.col("load_date") == _day(load_date))
    order = F.struct(F.col("last_extracted"), F.coalesce(F.col("extraction_status") == SUCCESS, F.lit(False)))
    latest = day.groupBy("study_key", "form_id").agg(
        F.max_by(F.struct("extraction_status", "record_count", "last_extracted", "error_message"), order).alias("_s")
    )
    return latest.select("study_key", "form_id", "_s.*")
