"""Fitting and applying text classifiers: bounded samples in, scores for every document out."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trialframe.llm.ngrams import Features
from trialframe.llm.tables import id_and_text, id_type

#: One fold in five is never trained on.
FOLDS = 5


def held_out(doc_id: Column) -> Column:
    """Whether a document belongs to the fold kept for evaluation."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % FOLDS == 0, F.lit(False))


def sampled_ids(rows: DataFrame, id_col: str, limit: int) -> DataFrame:
    """At most ``limit`` trainable rows in an order set by a hash of their ids."""
    free = rows.filter(rows[id_col].isNotNull() & ~held_out(rows[id_col]))
    return free.orderBy(F.xxhash64(id_col), id_col).limit(limit)


def fit(texts: DataFrame, features: Features, train: Callable[[list, np.ndarray], bytes]) -> bytes | None:
    """Train on the ``text`` and ``label`` columns in one task and return the model.

    ``train`` gets each text's buckets and shares, and the labels; ``texts`` must be a bounded sample.
    Without any rows there is no model.
    """
    row = texts.select("text", F.col("label").cast("int").alias("label")).repartition(1).mapInArrow(
        partial(_fit_batches, features=features, train=train), "model binary").first()
    return bytes(row[0]) if row else None


def _fit_batches(batches: Iterator[pa.RecordBatch], features: Features, train) -> Iterator[pa.RecordBatch]:
    vectors, labels = [], []
    for batch in batches:
        vectors += features.vectors(batch["text"])
        labels += batch["label"].to_pylist()
    if vectors:
        # An order that doesn't depend on how the rows arrived makes training repeatable.
        order = sorted(range(len(labels)), key=lambda i: (labels[i], len(vectors[i][0]), vectors[i][0].tobytes()))
        model = train([vectors[i] for i in order], np.array(labels)[order])
        yield pa.RecordBatch.from_arrays([pa.array([model], pa.binary())], ["model"])


def scored(docs: DataFrame, score: Callable[[pa.Array], np.ndarray], id_col: str, text_col: str) -> DataFrame:
    """One row per document: id and score."""
    texts = id_and_text(docs, id_col, text_col)
    return texts.mapInArrow(partial(_score_batches, score=score), f"id {id_type(docs, id_col)}, score double").withColumnRenamed("id", id_col)


def _score_batches(batches: Iterator[pa.RecordBatch], score) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([batch["id"], pa.array(score(batch["text"]))], ["id", "score"])


def filtered(docs: DataFrame, score: Callable[[pa.Array], np.ndarray], text_col: str, least: float) -> DataFrame:
    """The documents that score at least ``least``, with all their columns."""
    return docs.mapInArrow(partial(_filter_batches, score=score, text_col=text_col, least=least), docs.schema)


def _filter_batches(batches: Iterator[pa.RecordBatch], score, text_col: str, least: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.filter(pa.array(score(batch.column(batch.schema.get_field_index(text_col))) >= least))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(logits, -500, 500)))
