"""A current-state table kept up to date by upserts: one row per key, the latest version wins.

The table is a list of parts. Each upsert writes the latest row of each of its keys to a folder of its own below
``<target>/parts``; of a key's rows in several parts, the one with the latest version counts, or the first written of those.
New files come first, and then one row appended to ``<target>/versions`` makes them current, so a stop in between loses
nothing and readers never see half an upsert. Rerunning an upsert with the same rows changes no reader's result, so a retried streaming micro-batch is harmless.

An upsert reads no stored rows, and its cost follows its own size. Superseded rows leave when parts are merged: all of them once the
later ones have outgrown the first, which costs no more than a fixed multiple of all rows ever written, and small ones of like size
among themselves, so that many small upserts leave few parts. Rows whose key is in one part only aren't shuffled for a merge or a read.
There may be one writer at a time. Folders of merged parts are kept for readers of earlier versions; ``unused_parts`` lists them.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialframe.operators.current import RECORD_VERSION, latest_by, latest_of_repeated
from trialframe.sinks.files import read_if_exists

_VERSION = "version bigint, key string, parts array<struct<name:string,rows:bigint>>, latest_by string"
#: Column of the parts that is greater in rows written earlier, which stay when a later row has the same version.
_PRECEDENCE = "_precedence"
#: All parts are merged once the later ones have this many times the first one's rows.
MERGE_FACTOR = 2
#: So many small parts of like size are merged, if they have at most ``SMALL_ROWS`` rows in all.
SMALL_PARTS, SMALL_ROWS = 4, 100_000


def _latest_version(spark: SparkSession, target: str) -> tuple[int, str, str, list[tuple[str, int]]]:
    """Number, key column, version column and parts of the table's latest version."""
    versions = read_if_exists(spark, f"{target}/versions", schema=_VERSION)
    row = versions.orderBy(F.desc("version")).first() if versions is not None else None
    # Versions without the last column were written by upserts of records.
    return (row["version"], row["key"], row["latest_by"] or RECORD_VERSION, [tuple(part) for part in row["parts"]]) if row else (0, "", "", [])


def _live_rows(spark: SparkSession, target: str, parts: Sequence[tuple[str, int]], key: str, version: str) -> DataFrame:
    """The latest row of every key in the parts, with its precedence."""
    paths = [f"{target}/parts/{name}" for name, _ in parts]
    newest = spark.read.parquet(paths[-1])
    if len(paths) == 1:
        return newest
    rows = spark.read.schema(newest.schema).parquet(*paths).fillna(0, [_PRECEDENCE])  # the oldest parts may lack the column
    return latest_of_repeated(rows, [key], [version, _PRECEDENCE], rows.columns)


def _write_part(rows: DataFrame, target: str) -> tuple[str, int]:
    name = uuid.uuid4().hex
    rows.write.parquet(f"{target}/parts/{name}")
    return name, rows.sparkSession.read.schema(rows.schema).parquet(f"{target}/parts/{name}").count()


def first_to_merge(rows: Sequence[int]) -> int:
    """From which part on all are merged, given the parts' row counts; the last part if none are."""
    if sum(rows[1:]) >= MERGE_FACTOR * rows[0]:
        return 0
    first, merged = len(rows) - 1, list(rows)
    while len(merged) > SMALL_PARTS:  # the first part isn't among them
        last = merged[-SMALL_PARTS:]
        if max(last) > 2 * min(last) or sum(last) > SMALL_ROWS:
            break
        merged[-SMALL_PARTS:] = [sum(last)]
        first = len(merged) - 1
    return first


def upsert_latest(
    spark: SparkSession,
    updates: DataFrame,
    target: str,
    key: str = "record_id",
    version: str = "date_modified",
    columns: Sequence[str] | None = None,
) -> None:
    """Merge ``updates`` into the current-state table at ``target``; keys must not be null.

    A row replaces the stored row of its key only when its ``version`` is later. The updates are evaluated once.
    """
    columns = list(columns) if columns is not None else list(updates.columns)
    number, _, _, parts = _latest_version(spark, target)
    latest = latest_by(updates, [key], version, columns).select(*columns, F.lit(-number - 1).cast("bigint").alias(_PRECEDENCE))
    part = _write_part(latest, target)
    if parts and not part[1]:
        return
    parts.append(part)
    first = first_to_merge([rows for _, rows in parts])
    if first < len(parts) - 1:
        parts[first:] = [_write_part(_live_rows(spark, target, parts[first:], key, version), target)]
    spark.createDataFrame([(number + 1, key, parts, version)], _VERSION).coalesce(1).write.mode("append").parquet(f"{target}/versions")


def read_current(spark: SparkSession, target: str) -> DataFrame:
    """The rows of the latest published version."""
    _, key, version, parts = _latest_version(spark, target)
    if not parts:
        raise ValueError(f"{target} holds no current-state table")
    return _live_rows(spark, target, parts, key, version).drop(_PRECEDENCE)


def unused_parts(spark: SparkSession, target: str) -> list[str]:
    """Folders that only earlier versions read."""
    versions = read_if_exists(spark, f"{target}/versions", schema=_VERSION)
    if versions is None:
        return []
    known = {row[0] for row in versions.select(F.explode("parts.name")).distinct().collect()}
    return sorted(f"{target}/parts/{name}" for name in known - {name for name, _ in _latest_version(spark, target)[3]})
