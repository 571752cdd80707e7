"""Exact duplicates by content-defined chunk recipes.

A text is cut where the bytes themselves say so, and every chunk gets a 128-bit identifier. One pass
moves each distinct chunk once and verifies, byte by byte, that no identifier stands for two contents
(otherwise all chunks are identified anew with another seed). From then on a document is its recipe,
the ordered list of its chunks' identifiers: equal recipes mean equal texts, and no long text moves
again.

White space counts as one space (``[\\x20\\x09-\\x0D]+``). A null text is empty, and empty texts equal
each other. Among equal texts the smallest id stays; rows that repeat an id with the same text are
marked alike, and ``drop_exact_duplicates`` leaves one of them; other texts under the same id stay. A row without an id is never the one
that others point to, and goes if another row has its text, unless the whole group has none. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialframe.llm.tables import id_and_text, id_type, row_key, stored, without_rows
from trialframe.session import table_path

#: Chunks end after about one in this many bytes (a power of two), within the bounds below.
MEAN_CHUNK = 1024
MIN_CHUNK, MAX_CHUNK = 256, 8192
_STRETCH = 1 << 20
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def normalised(text: bytes) -> bytes:
    """The text with every run of white space replaced by one space."""
    words = text.split()
    if not words:
        return b" " if text else b""
    return b" " * text[:1].isspace() + b" ".join(words) + b" " * text[-1:].isspace()


def chunk_ends(text: bytes) -> list[int]:
    """Where the chunks of a text end: after eight bytes whose product has leading zeros."""
    found = []
    for start in range(0, max(len(text) - 7, 0), _STRETCH):
        size = min(_STRETCH, len(text) - 7 - start)
        eights = np.ndarray((size,), "<u8", text, start, (1,))
        found.append(np.flatnonzero((eights * _FACTOR) >> np.uint64(64 - MEAN_CHUNK.bit_length() + 1) == 0) + start + 8)
    ends, last = [], 0
    for end in [*(np.concatenate(found).tolist() if found else []), len(text)]:
        while end - last > MAX_CHUNK:
            last += MAX_CHUNK
            ends.append(last)
        if end - last >= MIN_CHUNK or end == len(text) > last:
            ends.append(last := end)
    return ends


def _chunks(text: bytes, seed: int, id_bytes: int) -> Iterator[tuple[bytes, bytes]]:
    start = 0
    for end in chunk_ends(text):
        chunk = text[start:end]
        yield xxhash.xxh3_128_digest(chunk, seed)[:id_bytes], chunk
        start = end


def _texts(batch: pa.RecordBatch) -> Iterator[bytes]:
    for text in batch["text"].cast(pa.large_binary()):
        yield normalised(text.as_py() or b"")


def _recipe_batches(batches: Iterator[pa.RecordBatch], seed: int, id_bytes: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        digests, recipes = [], []
        for text in _texts(batch):
            digests.append(hashlib.sha256(text).digest())
            recipes.append(b"".join(name for name, _ in _chunks(text, seed, id_bytes)))
        yield pa.RecordBatch.from_arrays(
            [batch["id"], pa.array(digests, pa.binary()), pa.array(recipes, pa.binary())], ["id", "digest", "recipe"])


def _chunk_batches(batches: Iterator[pa.RecordBatch], seed: int, id_bytes: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in range(0, len(batch), 1000):
            found = dict.fromkeys(pair for text in _texts(batch.slice(part, 1000)) for pair in _chunks(text, seed, id_bytes))
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[i] for x in found], pa.binary()) for i in (0, 1)], ["name", "chunk"])


def chunk_recipes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", id_bytes: int = 16) -> DataFrame:
    """One row per document: id, SHA-256 of the normalised text, and its recipe of verified identifiers.

    ``id_bytes`` shortens the identifiers, so that a test can see clashes being resolved.
    """
    texts = id_and_text(docs, id_col, text_col)
    seed = 0
    while True:
        chunks = texts.mapInArrow(partial(_chunk_batches, seed=seed, id_bytes=id_bytes), "name binary, chunk binary")
        contents = chunks.distinct().groupBy("name").count()
        if contents.filter("count > 1").isEmpty():
            break
        seed += 1
    return stored(texts.mapInArrow(partial(_recipe_batches, seed=seed, id_bytes=id_bytes),
                                   f"id {id_type(docs, id_col)}, digest binary, recipe binary"), "chunk_recipes")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, the id that stays for its text, the group's size, whether it stays, digest."""
    recipes = chunk_recipes(docs, id_col, text_col)
    groups = recipes.groupBy("recipe").agg(F.min("id").alias("keep_id"), F.count("*").alias("group_size"))
    return recipes.join(groups, "recipe").select(
        F.col("id").alias(id_col), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One document of each text, with all its columns: the one with the smallest id."""
    marked = stored(exact_duplicates(docs, id_col, text_col), "exact_duplicates")
    gone = marked.filter(~F.col("kept")).select(row_key(F.col(id_col), F.col("text_sha256")))
    left = without_rows(docs, gone, row_key(docs[id_col], _digest(docs[text_col])))
    repeated = marked.filter("kept").groupBy(id_col, "text_sha256").count().filter("count > 1")
    if repeated.isEmpty():
        return left
    return left.select(F.struct("*").alias("row"), row_key(left[id_col], _digest(left[text_col])).alias("key")).dropDuplicates(["key"]).select("row.*")


def _digest(text: Column) -> Column:
    """SHA-256 of a text with its white space as in ``normalised``, for joining texts with the groups found."""
    return F.sha2(F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ").cast("binary"), 256)


def exact_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the one that stays for its text."""
    return exact_duplicates(spark.read.parquet(table_path(data_dir, "documents")))
