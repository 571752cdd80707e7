"""Current state of versioned entity tables.

Landed pulls repeat rows and append later versions of the same entity. The current state keeps,
per key, the row with the greatest version column. This is one aggregation on the key with a
map-side partial step, so exact repeats and versions landing in the same input split are merged
before the shuffle and a key with very many versions never gathers its rows in one task.

Most records have a single landed row, whose payload need not be moved to find that out. So when payloads
are wanted, record ids alone are counted first, and only records that may have several rows are merged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RECORD_KEY = "record_id"
RECORD_VERSION = "date_modified"
RECORD_PAYLOAD = "record_data"
#: Repeated record ids are marked in up to 2**20 words, about 50 MB once broadcast.
MARK_WORD_BITS = 20


def latest_by(
    df: DataFrame,
    keys: Sequence[str],
    version: str | Sequence[str],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``version``.

    ``version`` is a column or a list of columns compared in order (later ones break ties).
    ``columns`` (default: all) are the output columns besides the keys; only they are carried
    through the shuffle. Rows tied on the whole version should be copies of each other.
    """
    keys = list(keys)
    versions = [version] if isinstance(version, str) else list(version)
    wanted = [c for c in (columns if columns is not None else df.columns) if c not in keys]
    order = F.col(versions[0]) if len(versions) == 1 else F.struct(*versions)
    latest = df.groupBy(*keys).agg(F.max_by(F.struct(*wanted), order).alias("_latest"))
    return latest.select(*keys, *[F.col("_latest")[c].alias(c) for c in wanted])


def _repeat_marks(rows: DataFrame, key: str) -> DataFrame:
    """Hashes of the keys that occur more than once, as at most ``2**MARK_WORD_BITS`` words of 64 bits."""
    repeated = rows.groupBy(key).agg(F.count("*").alias("_rows")).where("_rows > 1")
    return repeated.groupBy(_mark_word(key).alias("_word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("bigint"), _mark_bit(key))).alias("_marks"))


def _mark_word(key: str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(key), 64 - MARK_WORD_BITS)


def _mark_bit(key: str) -> Column:
    return F.xxhash64(key).bitwiseAND(F.lit(63)).cast("int")


def latest_of_repeated(rows: DataFrame, keys: Sequence[str], version: str | Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Like :func:`latest_by`, but only rows whose first key may occur again are moved; the others are passed on where they are."""
    # The marks have a fixed greatest size. A row that only shares its hash with a repeated one is merged too.
    marked = rows.withColumn("_word", _mark_word(keys[0])).join(F.broadcast(_repeat_marks(rows, keys[0])), "_word", "left")
    repeated = F.getbit("_marks", _mark_bit(keys[0])) == 1
    merged = latest_by(marked.where(repeated), keys, version, columns)
    return marked.where(~F.coalesce(repeated, F.lit(False))).select(*columns).unionByName(merged.select(*columns))


def current_records(records: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per ``record_id`` the row with the latest ``date_modified``; deleted records are kept.

    Record ids are never reused by another study, so the study belongs to the key, and a later filter
    on it reaches the scan. With payloads, rows of records that land once are passed on where they are;
    any later filter reaches their scan.
    """
    cols = list(columns) if columns is not None else list(records.columns)
    if RECORD_KEY not in cols:
        cols = [RECORD_KEY] + cols
    keys = [RECORD_KEY, "study_key"] if "study_key" in records.columns else [RECORD_KEY]
    if RECORD_PAYLOAD not in cols:
        return latest_by(records, keys, RECORD_VERSION, cols).select(*cols)
    return latest_of_repeated(records, keys, RECORD_VERSION, cols)


#: Order of form definitions sharing an id: revision, then modification time, then key.
FORM_VERSION = ("revision", "date_modified", "form_key")


def latest_forms(forms: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per ``form_id``: the listed row with the highest ``revision``.

    A tie on the revision goes to the later ``date_modified``, then the greater ``form_key``, so
    the choice never depends on file order.
    """
    cols = list(columns) if columns is not None else list(forms.columns)
    out = latest_by(forms, ["form_id"], list(FORM_VERSION), cols)
    return out.select(*cols)
