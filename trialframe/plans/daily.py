"""The daily form extraction and its steps, over a working copy of the control history."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialframe.operators import loads
from trialframe.plans.common import current, forms_latest, table
from trialframe.session import run_dir
from trialframe.sinks.files import read_if_exists
from trialframe.sinks.staging import RawStaging

LOAD_DATE = "2026-06-14"
EXTRACTED_AT = "2026-06-14 06:00:00"
CONTROL_PARTITIONS = ["study_key", "load_date"]


class ControlTable:
    """The control history: landed rows (read-only) plus rows appended by this library.

    Appended rows go to a Parquet table at ``path`` partitioned by study and load date; reading
    returns the union of both, so a landed history is used as it is, without a copy.
    """

    def __init__(self, spark: SparkSession, path: str, history: DataFrame | None = None):
        self.spark = spark
        self.path = path
        self.history = history.select(*loads.CONTROL_COLUMNS) if history is not None else None

    def read(self) -> DataFrame:
        appended = read_if_exists(self.spark, self.path)
        if appended is not None:
            appended = appended.select(*[F.col(c).cast(t).alias(c) for c, t in CONTROL_TYPES])
        parts = [p for p in (self.history, appended) if p is not None]
        if not parts:
            return self.spark.createDataFrame([], ", ".join(f"{c} {t}" for c, t in CONTROL_TYPES))
        out = parts[0]
        for more in parts[1:]:
            out = out.unionByName(more)
        return out

    def append(self, rows: DataFrame) -> None:
        append_control(rows, self.path)


CONTROL_TYPES = (
    ("study_key", "string"), ("form_id", "bigint"), ("form_key", "string"), ("form_name", "string"),
    ("form_type", "string"), ("revision", "bigint"), ("disabled", "boolean"), ("date_created", "timestamp_ntz"),
    ("date_modified", "timestamp_ntz"), ("record_count", "bigint"), ("extraction_status", "string"),
    ("last_extracted", "timestamp_ntz"), ("error_message", "string"), ("load_date", "date"),
)


def landed_control(spark: SparkSession, data_dir: str, path: str) -> ControlTable:
    """The landed control history of ``data_dir`` with appended rows kept at ``path``."""
    return ControlTable(spark, path, table(spark, data_dir, "load_control"))


def append_control(df: DataFrame, path: str) -> None:
    rows = df.select(*loads.CONTROL_COLUMNS).hint("rebalance", *CONTROL_PARTITIONS)
    rows.write.mode("append").partitionBy(*CONTROL_PARTITIONS).parquet(path)


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once and read it back, so later steps see a fixed result."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def _message(error: Exception) -> str:
    """The first line that says something, without the stack trace."""
    return next((line for line in str(error).splitlines() if line.strip()), type(error).__name__)[:500]


def extract_batches(staging: RawStaging, batches: DataFrame, records: DataFrame, load_date: str, extracted_at: str,
                    parallel: int = 4) -> tuple[DataFrame, DataFrame]:
    """Stage the records of all batches; returns the forms' counts, and the forms that failed with their error.

    All forms are staged in one pass. Only if that fails, each study's batches run on their own, so that one that can't
    be extracted doesn't stop the others.
    """
    spark = batches.sparkSession
    failed = "study_key string, batch_no int, error_message string"
    try:
        staging.stage(batches, records, load_date, extracted_at)
        errors = []
    except Exception:
        def extract(key) -> tuple[str, int, str] | None:
            own = batches.where((F.col("study_key") == key.study_key) & (F.col("batch_no") == key.batch_no))
            # A filter on the form ids reaches the scan, so a batch reads nothing of another one.
            forms = [row.form_id for row in own.collect()]
            try:
                staging.stage(own, records.where((F.col("study_key") == key.study_key) & F.col("form_id").isin(forms)), load_date, extracted_at)
            except Exception as error:
                return key.study_key, key.batch_no, _message(error)

        with ThreadPoolExecutor(max_workers=parallel) as pool:
            results = list(pool.map(extract, batches.select("study_key", "batch_no").distinct().collect()))
        errors = [result for result in results if result]
    return (staging.published(load_date).select("study_key", "form_id", "record_count"),
            batches.join(spark.createDataFrame(errors, failed), ["study_key", "batch_no"]).select("study_key", "form_id", "error_message"))


def run_extraction_day(
    spark: SparkSession,
    forms: DataFrame,
    records: DataFrame,
    control: ControlTable,
    staging_path: str,
    work: str,
    load_date: str = LOAD_DATE,
    batch_size: int = 20,
    extracted_at: str = EXTRACTED_AT,
) -> DataFrame:
    """Run one day's extraction and return one outcome row per form.

    1. Append a PENDING control row for every form without a row that day (disabled included).
    2. Forms with an exact ``SUCCESS`` row that day are done and keep that row's count.
    3. Enabled forms not done are numbered into batches and their live current records staged,
       replacing only what they had that day.
    4. A status row per form is appended: SUCCESS with its count (0 when empty), or FAILED with the error of its batch.

    Rerunning a finished day appends and stages nothing; after a stop or a failure, a restart extracts only the
    forms without a SUCCESS row.
    """
    day = F.lit(load_date).cast("date")
    snapshot = materialize(loads.control_snapshot(forms, control.read(), load_date), f"{work}/snapshot")
    if not snapshot.isEmpty():
        control.append(snapshot)
    done = (
        control.read().where((F.col("load_date") == day) & (F.col("extraction_status") == loads.SUCCESS))
        .groupBy("study_key", "form_id")
        .agg(F.max_by("record_count", "last_extracted").alias("done_count"), F.lit(True).alias("_done"))
    )
    todo = forms.where(F.col("disabled") == F.lit(False)).join(done, ["study_key", "form_id"], "left_anti")
    batches = materialize(loads.number_batches(todo, batch_size), f"{work}/batches")
    done = materialize(done, f"{work}/done")  # as it was before this run
    status = spark.createDataFrame([], loads.STATUS)
    if not batches.isEmpty():
        counts, errors = extract_batches(RawStaging(spark, staging_path), batches, records, load_date, extracted_at)
        status = materialize(loads.status_rows(batches, counts, load_date, extracted_at, errors), f"{work}/status")
        control.append(loads.status_as_control(status, forms))
    keys = ["study_key", "form_id"]
    outcome = forms.select(*keys, "form_key").join(done, keys, "left").join(batches.select(*keys, "batch_no"), keys, "left").join(
        status.select(*keys, F.col("extraction_status").alias("new_status"), F.col("record_count").alias("new_count")), keys, "left")
    return outcome.select(
        *keys, "form_key", day.alias("load_date"),
        F.when(F.col("_done"), loads.SUCCESS).otherwise(F.coalesce("new_status", F.lit(loads.PENDING))).alias("extraction_status"),
        F.coalesce("new_count", "done_count").alias("record_count"), "batch_no",
    )


def daily_form_extraction(spark: SparkSession, data_dir: str, load_date: str = LOAD_DATE, batch_size: int = 20,
                          state: str | None = None) -> DataFrame:
    """One day's extraction, on top of the landed control history.

    ``state`` is the folder that keeps appended control rows and staged records between runs; by default each run has its own.
    """
    work = run_dir(spark, "daily_form_extraction")
    state = state or work
    control = landed_control(spark, data_dir, f"{state}/control")
    records = current(spark, data_dir, ["record_id", "study_key", "form_id", "deleted", "record_data"])
    result = run_extraction_day(
        spark, forms_latest(spark, data_dir), records, control, f"{state}/staging", f"{work}/run",
        load_date, batch_size,
    )
    return materialize(result, f"{work}/result")


def control_snapshot(spark: SparkSession, data_dir: str, load_date: str = "2026-06-15") -> DataFrame:
    """Append the day's PENDING snapshot to a copy of the control history; return the appended rows."""
    work = run_dir(spark, "control_snapshot")
    control = landed_control(spark, data_dir, f"{work}/control")
    rows = materialize(loads.control_snapshot(forms_latest(spark, data_dir), control.read(), load_date), f"{work}/appended")
    control.append(rows)
    return rows.select(
        "study_key", "form_id", "form_key", "form_name", "form_type", "revision", "disabled", "record_count",
        "extraction_status", "last_extracted", "error_message", "load_date",
    )


def pending_forms(spark: SparkSession, data_dir: str) -> DataFrame:
    return loads.pending_forms(table(spark, data_dir, "load_control"), LOAD_DATE)


PENDING_FORMS_SQL = """
WITH day AS (SELECT * FROM load_control WHERE load_date = DATE '2026-06-14'),
per_form AS (
    SELECT study_key, form_id, min(form_key) AS form_key, bool_or(disabled = false) AS enabled,
           bool_or(coalesce(extraction_status = 'SUCCESS', false)) AS done
    FROM day GROUP BY study_key, form_id
),
pending AS (SELECT study_key, form_id, form_key FROM per_form WHERE enabled AND NOT done)
SELECT p.study_key, p.form_id, p.form_key, count(*) OVER (PARTITION BY p.study_key) AS n_pending FROM pending p
"""


def form_batches(spark: SparkSession, data_dir: str, batch_size: int = 20) -> DataFrame:
    return loads.number_batches(loads.pending_forms(table(spark, data_dir, "load_control"), LOAD_DATE), batch_size)


FORM_BATCHES_SQL = f"""
WITH pending AS ({PENDING_FORMS_SQL})
SELECT study_key, form_id, form_key,
       CAST(row_number() OVER (PARTITION BY study_key ORDER BY form_id) AS INTEGER) AS row_number,
       CAST(ceil(row_number() OVER (PARTITION BY study_key ORDER BY form_id) / 20) AS INTEGER) AS batch_no
FROM pending
"""


def raw_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw records of the day's pending forms, staged by study, day and form."""
    staging = RawStaging(spark, run_dir(spark, "raw_staging"))
    pending = loads.pending_forms(table(spark, data_dir, "load_control"), LOAD_DATE)
    staging.stage(pending, current(spark, data_dir, ["record_id", "study_key", "form_id", "deleted", "record_data"]), LOAD_DATE, EXTRACTED_AT)
    return staging.read(LOAD_DATE)


def control_status(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    """Status rows of the day's pending forms after staging, appended to the control history.

    ``state`` is as in ``daily_form_extraction``.
    """
    work = run_dir(spark, "control_status")
    state = state or work
    control = landed_control(spark, data_dir, f"{state}/control")
    batches = materialize(loads.number_batches(loads.pending_forms(control.read(), LOAD_DATE)), f"{work}/batches")
    records = current(spark, data_dir, ["record_id", "study_key", "form_id", "deleted", "record_data"])
    counts, errors = extract_batches(RawStaging(spark, f"{state}/staging"), batches, records, LOAD_DATE, EXTRACTED_AT)
    status = materialize(loads.status_rows(batches, counts, LOAD_DATE, EXTRACTED_AT, errors), f"{work}/status")
    control.append(loads.status_as_control(status, forms_latest(spark, data_dir)))
    return status


CONTROL_SNAPSHOT_SQL = """
WITH latest_forms AS (
    SELECT * FROM forms
    QUALIFY row_number() OVER (PARTITION BY form_id ORDER BY revision DESC, date_modified DESC, form_key DESC) = 1
)
SELECT f.study_key, f.form_id, f.form_key, f.form_name, f.form_type, f.revision, f.disabled,
       CAST(NULL AS BIGINT) AS record_count, 'PENDING' AS extraction_status,
       CAST(NULL AS TIMESTAMP) AS last_extracted, CAST(NULL AS VARCHAR) AS error_message,
       DATE '2026-06-15' AS load_date
FROM latest_forms f
WHERE NOT EXISTS (SELECT 1 FROM load_control c WHERE c.study_key = f.study_key AND c.form_id = f.form_id
                  AND c.load_date = DATE '2026-06-15')
"""

_STAGED_CTE = f"""
pending AS ({PENDING_FORMS_SQL}),
current_records AS (
    SELECT * FROM records
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY date_modified DESC) = 1
),
staged AS (
    SELECT DATE '2026-06-14' AS load_date, r.study_key, r.form_id, p.form_key, r.record_id, r.record_data,
           count(*) OVER (PARTITION BY r.study_key, r.form_id) AS record_count,
           TIMESTAMP '2026-06-14 06:00:00' AS extraction_timestamp
    FROM current_records r JOIN pending p ON p.study_key = r.study_key AND p.form_id = r.form_id
    WHERE NOT r.deleted
)"""

RAW_STAGING_SQL = f"""
WITH {_STAGED_CTE}
SELECT * FROM staged
"""

CONTROL_STATUS_SQL = f"""
WITH {_STAGED_CTE},
counts AS (SELECT study_key, form_id, count(*) AS n FROM staged GROUP BY ALL)
SELECT p.study_key, p.form_id, DATE '2026-06-14' AS load_date, 'SUCCESS' AS extraction_status,
       coalesce(c.n, 0) AS record_count, TIMESTAMP '2026-06-14 06:00:00' AS last_extracted,
       CAST(NULL AS VARCHAR) AS error_message
FROM pending p LEFT JOIN counts c ON c.study_key = p.study_key AND c.form_id = p.form_id
"""

DAILY_FORM_EXTRACTION_SQL = """
WITH latest_forms AS (
    SELECT * FROM forms
    QUALIFY row_number() OVER (PARTITION BY form_id ORDER BY revision DESC, date_modified DESC, form_key DESC) = 1
),
current_records AS (
    SELECT * FROM records
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY date_modified DESC) = 1
),
done AS (
    SELECT study_key, form_id, arg_max(record_count, last_extracted) AS n FROM load_control
    WHERE load_date = DATE '2026-06-14' AND extraction_status = 'SUCCESS' GROUP BY ALL
),
todo AS (
    SELECT f.study_key, f.form_id, row_number() OVER (PARTITION BY f.study_key ORDER BY f.form_id) AS rn
    FROM latest_forms f
    WHERE f.disabled = false
      AND NOT EXISTS (SELECT 1 FROM done d WHERE d.study_key = f.study_key AND d.form_id = f.form_id)
),
live AS (SELECT study_key, form_id, count(*) AS n FROM current_records WHERE NOT deleted GROUP BY ALL)
SELECT f.study_key, f.form_id, f.form_key, DATE '2026-06-14' AS load_date,
       CASE WHEN d.form_id IS NOT NULL OR t.form_id IS NOT NULL THEN 'SUCCESS' ELSE 'PENDING' END
           AS extraction_status,
       CASE WHEN d.form_id IS NOT NULL THEN d.n WHEN t.form_id IS NOT NULL THEN coalesce(l.n, 0) END
           AS record_count,
       CAST(CASE WHEN t.form_id IS NOT NULL THEN ceil(t.rn / 20) END AS INTEGER) AS batch_no
FROM latest_forms f
LEFT JOIN done d ON d.study_key = f.study_key AND d.form_id = f.form_id
LEFT JOIN todo t ON t.study_key = f.study_key AND t.form_id = f.form_id
LEFT JOIN live l ON l.study_key = f.study_key AND l.form_id = f.form_id
"""
