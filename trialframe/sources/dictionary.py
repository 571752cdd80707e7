"""A study's data dictionary: four all-string tables from CSV files or ZIP archives.

The tables are business logic, choices, forms and questions. Their columns are whatever the
files' header rows say; every value is text and an empty field is the empty string.
"""

from __future__ import annotations

import csv
import io
import zipfile
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DICTIONARY_TABLES = ("BUSINESS_LOGIC", "CHOICES", "FORMS", "QUESTIONS")

ENTRY_SCHEMA = "archive string, table_name string, row_index bigint, fields map<string,string>"


def read_dictionary_csv(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The four tables from ``<folder>/<TABLE>.csv`` (a file or a folder of CSV parts); all required."""
    out = {}
    for name in DICTIONARY_TABLES:
        df = (
            spark.read.option("header", "true")
            .option("multiLine", "true")
            .option("escape", '"')
            .option("encoding", "UTF-8")
            .csv(f"{folder}/{name}.csv")
        )
        out[name] = df.fillna("")
    return out


def _table_rows(text: str) -> Iterator[tuple[int, dict[str, str]]]:
    """Numbered rows of one CSV text, every field as text."""
    for i, fields in enumerate(csv.DictReader(io.StringIO(text.removeprefix("\ufeff"), newline=""))):
        yield i, {key: value or "" for key, value in fields.items() if key is not None}


def read_dictionary_zips(spark: SparkSession, folder: str, require_all: bool = True) -> DataFrame:
    """Rows of every dictionary table in every ``*.zip`` archive of ``folder``.

    Archives are decoded in the executors, one task per group of files; the result is one row per
    archive, table and CSV row with the fields as a map. An archive that lacks a table is an error unless ``require_all`` is off.
    """

    def archive_rows(batches):
        for pdf in batches:
            rows = []
            for path, content in zip(pdf["path"], pdf["content"]):
                with zipfile.ZipFile(io.BytesIO(content)) as archive:
                    members = {m.rsplit("/", 1)[-1].upper(): m for m in archive.namelist()}
                    for name in DICTIONARY_TABLES:
                        if f"{name}.CSV" in members:
                            text = archive.read(members[f"{name}.CSV"]).decode("utf-8")
                            rows += [(path, name, *row) for row in _table_rows(text)]
                        elif require_all:
                            raise ValueError(f"{path} lacks {name}.csv")
            yield pd.DataFrame(rows, columns=["archive", "table_name", "row_index", "fields"])

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").load(folder)
    return files.select("path", "content").mapInPandas(archive_rows, ENTRY_SCHEMA)


def dictionary_table(entries: DataFrame, table_name: str) -> DataFrame:
    """One dictionary table as columns, with the archive and row index first.

    The header names are found with one small distinct query over the map keys.
    """
    rows = entries.where(F.col("table_name") == table_name)
    names = sorted(r[0] for r in rows.select(F.explode(F.map_keys("fields"))).distinct().collect())
    return rows.select(
        "archive", "row_index", *[F.coalesce(F.col("fields").getItem(n), F.lit("")).alias(n) for n in names]
    )


def _file_rows(batches):
    for pdf in batches:
        rows = []
        for study, version, name, text in zip(pdf["study_key"], pdf["version"], pdf["file_name"], pdf["content"]):
            rows += [(study, version, name.removesuffix(".csv"), *row) for row in _table_rows(text or "")]
        yield pd.DataFrame(rows, columns=["study_key", "version", "table_name", "row_index", "fields"])


def dictionary_rows(files: DataFrame) -> DataFrame:
    """Rows of all four tables from landed dictionary files (study_key, version, file_name, content)."""
    known = files.where(F.col("file_name").isin(*[f"{name}.csv" for name in DICTIONARY_TABLES]))
    return known.select("study_key", "version", "file_name", "content").mapInPandas(
        _file_rows, "study_key string, version bigint, table_name string, row_index bigint, fields map<string,string>")


def dictionary_versions(files: DataFrame) -> DataFrame:
    """Every study's dictionary versions with the tables that they lack."""
    names = F.array(*[F.lit(f"{name}.csv") for name in DICTIONARY_TABLES])
    return files.groupBy("study_key", "version").agg(F.array_except(names, F.collect_set("file_name")).alias("missing_files"))
