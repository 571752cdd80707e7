"""Writers for analysis tables: Parquet, CSV, JSON lines, JDBC and column-limited targets."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyarrow.fs import FileSystem
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Column limit of the narrowest common SQL target.
DEFAULT_MAX_COLUMNS = 2000

IF_EXISTS_MODES = {"replace": "overwrite", "append": "append", "fail": "errorifexists"}


def read_if_exists(spark: SparkSession, path: str, fmt: str = "parquet", schema: str | None = None) -> DataFrame | None:
    """The table at ``path``, or None when nothing has been written there yet."""
    reader = spark.read.format(fmt)
    try:
        return (reader.schema(schema) if schema else reader).load(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def shared_files(path: str) -> tuple[FileSystem, str]:
    """The file system of a folder that Spark also uses, and its path there, for single files written inside tasks."""
    return FileSystem.from_uri(re.sub("^s3[an]://", "s3://", path))


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` as Parquet, replacing the folder; an empty result still records its columns."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV with a header, every value as text and white space kept.

    Fields with commas, quotes or line breaks are quoted with inner quotes doubled. Nested values
    are written as JSON text.
    """
    cols = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if field.dataType.typeName() in ("array", "map", "struct"):
            c = F.to_json(c)
        cols.append(c.cast("string").alias(field.name))
    df.select(*cols).write.mode("overwrite").options(**CSV_OPTIONS).option("emptyValue", "").csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Read CSV written by :func:`write_csv`: all columns as strings unless a schema is given."""
    reader = spark.read.options(**CSV_OPTIONS).option("multiLine", "true")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(path)


def write_json_lines(df: DataFrame, path: str) -> None:
    """Write ``df`` as JSON lines with every column present and nulls written as JSON null."""
    df.write.mode("overwrite").option("ignoreNullFields", "false").json(path)


def export_entity(df: DataFrame, path: str, fmt: str = "json", wire: bool = False) -> None:
    """Dump an entity table to ``path``, replacing it, with timestamps as ISO text.

    ``fmt`` is ``json`` (JSON lines with nulls written) or ``csv``; with ``wire`` the names are
    camelCase and timestamps end in ``Z``, as the source service writes them.
    """
    from trialframe.operators.normalize import to_wire_format, with_iso_timestamps

    out = to_wire_format(df) if wire else with_iso_timestamps(df)
    if fmt == "json":
        write_json_lines(out, path)
    elif fmt == "csv":
        write_csv(out, path)
    else:
        raise ValueError("fmt must be 'json' or 'csv'")


def write_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    if_exists: str = "replace",
    properties: dict | None = None,
    batch_size: int = 1000,
) -> None:
    """Write ``df`` into one SQL table: ``replace`` (default), ``append`` or ``fail`` if it exists."""
    if if_exists not in IF_EXISTS_MODES:
        raise ValueError(f"if_exists must be one of {sorted(IF_EXISTS_MODES)}")
    (
        df.write.mode(IF_EXISTS_MODES[if_exists])
        .option("batchsize", batch_size)
        .jdbc(url, table, properties=properties or {})
    )


def column_parts(columns: Sequence[str], key: str, max_columns: int = DEFAULT_MAX_COLUMNS) -> list[list[str]]:
    """Split ``columns`` by position into parts of at most ``max_columns``.

    A table within the limit is one part. Otherwise the first part holds the first ``max_columns``
    columns and every later part holds ``key`` followed by the next ``max_columns - 1`` columns.
    """
    columns = list(columns)
    if len(columns) <= max_columns:
        return [columns]
    if max_columns < 2:
        raise ValueError("max_columns must leave room for the key and one column")
    parts = [columns[:max_columns]]
    rest = [c for c in columns[max_columns:] if c != key]
    step = max_columns - 1
    for i in range(0, len(rest), step):
        parts.append([key] + rest[i : i + step])
    return parts


def part_names(base: str, n_parts: int) -> list[str]:
    """Table names for the parts: the base name alone, or ``<base>_part1``, ``_part2``, ..."""
    if n_parts == 1:
        return [base]
    return [f"{base}_part{i}" for i in range(1, n_parts + 1)]


def write_column_parts(
    df: DataFrame,
    write_table,
    base: str,
    key: str,
    max_columns: int = DEFAULT_MAX_COLUMNS,
) -> list[tuple[str, list[str]]]:
    """Write ``df`` as one or more part tables through ``write_table(part_df, name)``.

    Every part holds every row. Returns ``(table_name, columns)`` per written part. Each part is a
    separate write, so a costly ``df`` should be a written (columnar) table that every part reads
    only its own columns from.
    """
    parts = column_parts(df.columns, key, max_columns)
    names = part_names(base, len(parts))
    for name, cols in zip(names, parts):
        write_table(df.select(*[F.col(f"`{c}`") for c in cols]), name)
    return list(zip(names, parts))
