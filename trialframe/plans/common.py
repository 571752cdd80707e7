"""Shared inputs of the ready-made jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from trialframe.operators.current import current_records, latest_forms
from trialframe.sources.tables import read_table


def table(spark: SparkSession, data_dir: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    return read_table(spark, data_dir, name, columns)


def current(spark: SparkSession, data_dir: str, columns: Sequence[str], study_key: str | None = None) -> DataFrame:
    """Current records (latest version per record) of all studies or one, carrying only ``columns``."""
    records = read_table(spark, data_dir, "records")
    return current_records(records if study_key is None else records.where(records.study_key == study_key), columns)


def forms_latest(spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    return latest_forms(read_table(spark, data_dir, "forms"), columns)


#: DuckDB common table expressions: the current records and one row per form.
CURRENT_RECORDS_CTE = """current_records AS (
    SELECT * FROM records
    QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY date_modified DESC) = 1
)"""

LATEST_FORMS_CTE = """latest_forms AS (
    SELECT * FROM forms
    QUALIFY row_number() OVER (PARTITION BY form_id ORDER BY revision DESC, date_modified DESC, form_key DESC) = 1
)"""
