"""Readers for landed entity tables.

Each landed table is a Parquet dataset named ``<entity>.parquet`` inside a data folder. Reading by
name and selecting columns lets Spark prune columns and push filters into the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from trialframe.session import table_path


def read_table(
    spark: SparkSession, data_dir: str, name: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read landed table ``name`` from ``data_dir``, optionally only ``columns``."""
    df = spark.read.parquet(table_path(data_dir, name))
    if columns is not None:
        df = df.select(*columns)
    return df
