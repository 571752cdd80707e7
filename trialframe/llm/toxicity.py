"""A toxicity classifier from confirmed toxic examples and unlabelled text.

Nobody has to label clean text: a sample of all documents stands for the mixture, of which a share (the
class prior) is toxic. The examples tell how much more often a document has each n-gram when it is toxic than
among all documents, where n-grams are counted without sampling; each text's own evidence comes from other texts. A logistic classifier of that evidence
is trained by the non-negative positive-unlabelled risk: the toxic part's share is taken out of the unlabelled loss, and whenever that
leaves a negative loss, which only overfitting can, the step goes back.

The classifier is fitted to at most ``max_toxic`` toxic and ``max_unlabelled`` other texts. These and the counted
documents are outside the held-out fold. Null and empty texts carry no evidence. With fewer than four toxic examples every score is 0. Repeated rows are
scored alike; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialframe.llm.ngrams import Features
from trialframe.llm.textbytes import text_buffers
from trialframe.llm.training import fit, held_out, sampled_ids, scored, sigmoid
from trialframe.session import table_path

FEATURES = Features(sizes=(4, 5), bits=21, words="plain")
MAX_TOXIC, MAX_UNLABELLED = 3000, 6000
THRESHOLD = 0.5
#: Log-ratio that an n-gram must exceed to count as evidence, and the documents added to both counts.
LEAST_RATIO, SMOOTHING = 0.7, 2
#: Parts of the sample for estimating evidence on other texts than those it is applied to.
PARTS = 4


def _having(vectors: list) -> np.ndarray:
    """By bucket, the number of documents that have it."""
    return np.bincount(np.concatenate([b for b, _ in vectors]), minlength=1 << FEATURES.bits)


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One task's counts of documents for the buckets that occur; bucket -1 has the number of documents."""
    total, seen = 0, 0
    counts, last = np.zeros(1 << FEATURES.bits, np.int64), np.full(1 << FEATURES.bits, -1)
    for batch in batches:
        data, starts = text_buffers(batch["text"])
        for row in range(len(batch)):
            begin = seen
            for buckets, low, high in FEATURES.streams(data, starts[row : row + 2]):
                own = buckets[low[0] : high[0]]
                own = own[last[own] < begin]  # not yet in this text
                places = np.arange(seen, seen + len(own))
                last[own] = places
                counts[own[last[own] == places]] += 1  # each bucket once
                seen += len(own)
        total += len(batch)
    found = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(np.append(-1, found), pa.int32()), pa.array(np.append(total, counts[found]))], ["bucket", "count"])


def document_counts(docs: DataFrame, text_col: str = "text") -> tuple[int, np.ndarray]:
    """The number of documents, and by bucket of n-grams how many of them have it."""
    parts = docs.select(docs[text_col].cast("string").alias("text")).mapInArrow(_count_batches, "bucket int, count bigint")
    summed = parts.groupBy("bucket").agg(F.sum("count").alias("count")).toArrow()  # at most a row for each bucket
    counts = np.zeros(1 + (1 << FEATURES.bits), np.int64)
    counts[summed["bucket"].to_numpy()] = summed["count"].to_numpy()
    return int(counts[-1]), counts[:-1]


def _evidence(toxic: list, total: int, having: np.ndarray) -> np.ndarray:
    """By bucket, how much more often than in all documents it is in toxic ones, as a log-ratio above the least."""
    smooth = SMOOTHING / len(toxic)
    return np.maximum(np.log((_having(toxic) / len(toxic) + smooth) / (having / max(total, 1) + smooth)) - LEAST_RATIO, 0)


def nonnegative_fit(toxic: np.ndarray, other: np.ndarray, prior: float, steps: int = 3000, rate: float = 0.05) -> np.ndarray:
    """Slope and bias of the logistic classifier with the least non-negative risk."""
    toxic, other = (np.column_stack([x, np.ones(len(x))]) for x in (toxic, other))
    weights, mean, square = np.array([0.0, np.log(prior / (1 - prior))]), np.zeros(2), np.zeros(2)
    for step in range(1, steps + 1):
        a, b = toxic @ weights, other @ weights
        clean_risk = np.logaddexp(0, b).mean() - prior * np.logaddexp(0, a).mean()
        clean_slope = sigmoid(b) @ other / len(other) - prior * sigmoid(a) @ toxic / len(toxic)
        toxic_slope = prior * (sigmoid(a) - 1) @ toxic / len(toxic)
        slope = toxic_slope + clean_slope if clean_risk >= 0 else -clean_slope
        mean, square = 0.9 * mean + 0.1 * slope, 0.999 * square + 0.001 * slope**2
        weights = weights - rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-9)
    return weights


def train_evidence(vectors: list, labels: np.ndarray, prior: float, total: int = 0, having=None) -> bytes:
    """Evidence by feature, followed by its unit, the classifier's slope and its bias.

    ``total`` and the broadcast ``having`` are the counts of all documents.
    """
    toxic, other = ([v for v, y in zip(vectors, labels) if y == k] for k in (1, 0))
    if min(len(toxic), len(other)) < PARTS:
        return np.append(np.zeros(1 << FEATURES.bits), [1, 0, -500]).astype(np.float32).tobytes()
    means = [np.zeros(len(part)) for part in (toxic, other)]
    for fold in range(PARTS):
        others = [v for i, v in enumerate(toxic) if i % PARTS != fold]
        for part, mean in zip((toxic, other), means):
            own = part[fold::PARTS]
            evidence = _evidence(others, total - len(own), np.maximum(having.value - _having(own), 0))
            mean[fold::PARTS] = [shares @ evidence[buckets] for buckets, shares in own]
    evidence = _evidence(toxic, total, having.value)
    unit = max(float(np.median(means[0])) / 10, 1e-9)
    slope, bias = nonnegative_fit(np.log1p(means[0] / unit), np.log1p(means[1] / unit), prior)
    return np.append(evidence, [unit, slope, bias]).astype(np.float32).tobytes()


def _score(column: pa.Array, model) -> np.ndarray:
    weights = model.value
    unit, slope, bias = weights[-3:].astype(np.float64)
    return sigmoid(slope * np.log1p(FEATURES.means(column, weights[:-3]) / unit) + bias)


def toxicity_model(docs: DataFrame, toxic_ids: DataFrame, prior: float, id_col: str = "doc_id", text_col: str = "text",
                   max_toxic: int = MAX_TOXIC, max_unlabelled: int = MAX_UNLABELLED):
    """Train on the documents named in the one-column table ``toxic_ids`` and a sample of all documents.

    ``prior`` is the share of toxic documents among all. Returns a function that scores an Arrow column.
    """
    toxic = sampled_ids(toxic_ids.toDF("__id"), "__id", max_toxic).withColumn("label", F.lit(1))
    other = sampled_ids(docs.select(docs[id_col].alias("__id")), "__id", max_unlabelled).withColumn("label", F.lit(0))
    chosen = F.broadcast(toxic.union(other))
    texts = docs.join(chosen, docs[id_col] == chosen["__id"]).select(docs[text_col].alias("text"), "label")
    prior = min(max(prior, 1e-4), 1 - 1e-4)
    total, having = document_counts(docs.filter(docs[id_col].isNotNull() & ~held_out(docs[id_col])), text_col)
    having = docs.sparkSession.sparkContext.broadcast(having)
    model = fit(texts, FEATURES, partial(train_evidence, prior=prior, total=total, having=having))
    model = model or train_evidence([], np.zeros(0), prior)
    return partial(_score, model=docs.sparkSession.sparkContext.broadcast(np.frombuffer(model, np.float32)))


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its toxicity score and the decision on it.

    The class prior is the share of toxic rows among the labelled ones outside the held-out fold.
    """
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    labels = spark.read.parquet(table_path(data_dir, "labels")).filter(~held_out(F.col("doc_id")))
    prior = labels.agg(F.avg("toxic")).first()[0] or 0.0
    score = toxicity_model(docs, labels.filter("toxic = 1").select("doc_id"), prior)
    return scored(docs, score, "doc_id", "text").select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
