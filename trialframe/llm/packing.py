"""Packing documents into training sequences of a fixed number of tokens.

A document is its token ids and a closing id; only documents longer than a sequence are cut, into full
pieces and a shorter last one. The plan (see ``packing_plan``) says how many pieces of each length go where.
Pieces of a length are numbered with a window over small hash buckets and a running count of the buckets,
so that one frequent length never has to pass through one task.

A null or empty text has only the closing id. Repeated rows are packed as documents of their own, rows
without an id as well. An empty table gives an empty result.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trialframe.llm.packing_plan import Plan, plan_sequences
from trialframe.llm.tables import id_and_text, id_type, stored
from trialframe.llm.textbytes import row_stretches, text_buffers
from trialframe.llm.tokens import worker_tokenizer
from trialframe.session import table_path

CAPACITY = 2048
#: Pieces that are numbered together, about.
BUCKET_ROWS = 2000
PIECE = "piece int, start long, length long, ids_crc32 long"
_RANK_BITS = 40


def _piece_batches(batches: Iterator[pa.RecordBatch], tokenizer, capacity: int, closing_id: int) -> Iterator[pa.RecordBatch]:
    encode, closing, width = worker_tokenizer(tokenizer.value).ids, closing_id.to_bytes(4, "little"), 4 * capacity
    for batch in batches:
        data, starts = text_buffers(batch["text"])
        rows, pieces = [], []
        for begin, end in row_stretches(starts):
            texts = [data[starts[i] : starts[i + 1]].tobytes() for i in range(begin, end)]
            for row, ids in enumerate(encode(texts), begin):
                ids += closing
                for start in range(0, len(ids), width):
                    part = ids[start : start + width]
                    rows.append(row)
                    pieces.append((start // width, start // 4, len(part) // 4, zlib.crc32(part)))
        columns = np.array(pieces, np.int64).reshape(-1, 4).T
        yield pa.RecordBatch.from_arrays(
            [batch["id"].take(pa.array(rows, pa.int64())), pa.array(columns[0].astype(np.int32)), *map(pa.array, columns[1:])],
            ["id", "piece", "start", "length", "ids_crc32"])


def token_pieces(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                 capacity: int = CAPACITY, closing_id: int = 0) -> DataFrame:
    """One row per piece of a document: id, piece number, start in the document's ids, length, checksum of its ids."""
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = docs.sparkSession.sparkContext.broadcast(file.read())
    return id_and_text(docs, id_col, text_col).mapInArrow(
        partial(_piece_batches, tokenizer=tokenizer, capacity=capacity, closing_id=closing_id),
        f"id {id_type(docs, id_col)}, {PIECE}")


def _placed_batches(batches: Iterator[pa.RecordBatch], plan: np.ndarray) -> Iterator[pa.RecordBatch]:
    keys = (plan[:, 0] << _RANK_BITS) + plan[:, 1]
    for batch in batches:
        length, rank = (batch[name].to_numpy() for name in ("length", "rank"))
        _, from_rank, each, first, offset = plan[np.searchsorted(keys, (length << _RANK_BITS) + rank, "right") - 1].T
        place = rank - from_rank
        kept = [name for name in batch.schema.names if name != "rank"]
        yield pa.RecordBatch.from_arrays(
            [*(batch[name] for name in kept), pa.array(first + place // each), pa.array(offset + place % each * length)],
            [*kept, "sequence_id", "offset"])


def numbered(pieces: DataFrame) -> DataFrame:
    """Number the pieces of each length from 0, as ``rank``."""
    buckets = 1 + pieces.count() // BUCKET_ROWS
    pieces = pieces.withColumn("bucket", F.pmod(F.xxhash64("id", "piece"), F.lit(buckets)))
    sizes = pieces.groupBy("length", "bucket").count()
    before = sizes.select("length", "bucket", (F.sum("count").over(
        Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, 0)) - F.col("count")).alias("before"))
    order = Window.partitionBy("length", "bucket").orderBy("id", "piece", "ids_crc32")
    return pieces.withColumn("own", F.row_number().over(order)).join(before, ["length", "bucket"]).withColumn(
        "rank", F.col("before") + F.col("own") - 1).drop("before", "own", "bucket")


def packed(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Give every piece its sequence and its offset there."""
    pieces = stored(pieces, "token_pieces")
    histogram = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most ``capacity`` rows
    plan: Plan = plan_sequences(histogram, capacity)
    rows = np.array(sorted(plan.rows), np.int64).reshape(-1, 5)
    schema = f"id {id_type(pieces, 'id')}, {PIECE}, rank long"
    ranked = numbered(pieces).select("id", "piece", "start", "length", "ids_crc32", "rank")
    return ranked.mapInArrow(partial(_placed_batches, plan=rows), schema.replace("rank long", "sequence_id long, offset long"))


def pack_documents(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = CAPACITY) -> DataFrame:
    """One row per piece of a document, with its place in the packed sequences."""
    return packed(token_pieces(docs, tokenizer_file, id_col, text_col, capacity), capacity).withColumnRenamed("id", id_col)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces and their places in sequences of 2048 tokens."""
    return pack_documents(spark.read.parquet(table_path(data_dir, "documents")), default_tokenizer())
