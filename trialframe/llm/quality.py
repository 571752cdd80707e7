"""A quality classifier of supervised subword embeddings.

Every hashed word and character n-gram has a learned vector. A document is the mean of its features'
vectors, and a softmax over that mean tells good text from bad; vectors and softmax are trained together
by stochastic gradient descent. As the softmax is linear in the mean, scoring needs only one learned
number per feature, so whole texts are scored in one vectorised pass without a shuffle.

Training takes at most ``max_rows`` labelled documents outside the held-out fold, and only their texts
and labels. Null and empty texts get the score of the bias alone. Without labelled rows every score is
0.5. Repeated rows are scored alike; an empty table gives an empty result.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialframe.llm.ngrams import Features
from trialframe.llm.training import filtered, fit, held_out, sampled_ids, scored, sigmoid
from trialframe.session import table_path

FEATURES = Features(sizes=(3, 4), bits=18, repeats=True)
#: Labelled documents that training reads at most.
MAX_ROWS = 3000
#: Documents that score less are rejected.
THRESHOLD = 0.3


def train_embeddings(vectors: list, labels: np.ndarray, size: int = 8, epochs: int = 4, rate: float = 5.0,
                     batch: int = 64) -> bytes:
    """Learn feature vectors and a softmax; returns the two classes' logit difference by feature, and the bias."""
    rng = np.random.default_rng(0)
    table = rng.uniform(-1 / size, 1 / size, (1 << FEATURES.bits, size)).astype(np.float32)
    output, bias = rng.normal(0, 0.1, (size, 2)).astype(np.float32), np.zeros(2, np.float32)
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for rows in np.array_split(rng.permutation(len(vectors)), -(-len(vectors) // batch)):
            buckets, shares = (np.concatenate([vectors[i][k] for i in rows]) for k in (0, 1))
            row = np.repeat(np.arange(len(rows)), [len(vectors[i][0]) for i in rows])
            spread = np.zeros((len(rows), size), np.float32)
            for k in range(size):
                spread[:, k] = np.bincount(row, table[buckets, k] * shares, len(rows))
            logits = spread @ output + bias
            error = np.exp(logits - logits.max(axis=1, keepdims=True))
            error /= error.sum(axis=1, keepdims=True)
            error[np.arange(len(rows)), labels[rows]] -= 1
            moves = (error @ output.T)[row] * shares[:, None]
            output -= step * spread.T @ error / len(rows)
            bias -= 0.01 * step * error.mean(axis=0)
            used, place = np.unique(buckets, return_inverse=True)
            for k in range(size):
                table[used, k] -= step * np.bincount(place, moves[:, k], len(used))
    return np.append(table @ (output[:, 1] - output[:, 0]), bias[1] - bias[0]).astype(np.float32).tobytes()


def _score(column: pa.Array, model) -> np.ndarray:
    weights = model.value
    return sigmoid(FEATURES.means(column, weights[:-1]) + weights[-1])


def quality_model(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "quality", max_rows: int = MAX_ROWS):
    """Train on labelled documents; returns a function that scores an Arrow column of texts."""
    known = labels.filter(labels[label_col].isin(0, 1)).select(labels[id_col].alias("__id"), labels[label_col].alias("label"))
    chosen = F.broadcast(sampled_ids(known, "__id", max_rows))
    texts = docs.join(chosen, docs[id_col] == chosen["__id"]).select(docs[text_col].alias("text"), "label")
    model = fit(texts, FEATURES, train_embeddings)
    weights = np.frombuffer(model, np.float32) if model else np.zeros((1 << FEATURES.bits) + 1, np.float32)
    return partial(_score, model=docs.sparkSession.sparkContext.broadcast(weights))


def drop_low_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     threshold: float = THRESHOLD) -> DataFrame:
    """The documents that the classifier accepts, with all their columns."""
    return filtered(docs, quality_model(docs, labels, id_col, text_col), text_col, threshold)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its quality score and the decision on it."""
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    score = quality_model(docs, spark.read.parquet(table_path(data_dir, "labels")))
    return scored(docs, score, "doc_id", "text").select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
