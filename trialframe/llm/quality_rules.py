"""Quality rules: counts of words, symbols and repeats, and how much a text resembles trusted ones.

Two multinomials over hashed n-grams are counted, one of the whole corpus and one of trusted documents. A
text's score is the mean of its n-grams' log-likelihood ratios between the trusted and the corpus
multinomial, so it doesn't depend on the text's length. Every document gets the same fixed threshold, nothing is drawn at
random. Before that, texts that are too short or mostly repeat themselves fail.

The corpus is counted completely. Trusted documents are counted up to ``max_trusted``, all outside the held-out
fold of the classifiers. Rare n-grams tell little, since both counts are smoothed by the same number of
occurrences. Null and empty texts have no words and fail. Without trusted documents, every ratio is 0 and only the counts
decide. Repeated rows are judged alike; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialframe.llm.ngrams import Features
from trialframe.llm.tables import id_and_text, id_type
from trialframe.llm.textbytes import row_stretches, text_buffers
from trialframe.llm.training import sampled_ids
from trialframe.session import table_path

FEATURES = Features(sizes=(3, 4), bits=16)
#: Trusted documents that are counted at most.
MAX_TRUSTED = 20_000
#: Occurrences, at the trusted documents' total, that are added to both counts of an n-gram.
SMOOTHING = 5
#: Texts with a lower mean ratio are rejected.
LEAST_RATIO = -0.3
#: Texts with fewer words fail, and those with a larger percentage of their words in repeated windows.
LEAST_WORDS, MOST_REPEATED = 50, 50

_SYMBOLS = b"#*$%&|<>"
#: White space, and the bytes that continue a character.
_NOT_COUNTED = bytes([32, *range(9, 14), *range(0x80, 0xC0)])
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def repeated_words(words: list[bytes], window: int = 3) -> int:
    """How many words lie in a window of consecutive words that occurs more than once."""
    if len(words) <= window:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.fromiter((numbers.setdefault(word, len(numbers)) for word in words), np.int64, len(words))
    # Windows are numbered one word at a time, so that equal numbers mean equal words.
    windows = ids
    for i in range(1, window):
        windows, times = np.unique(windows[:-1] * len(numbers) + ids[i:], return_inverse=True, return_counts=True)[1:]
    inside = np.zeros(len(words) + 1, np.int64)
    again = np.flatnonzero(times[windows] > 1)
    np.add.at(inside, again, 1)
    np.add.at(inside, again + window, -1)
    return int(np.count_nonzero(np.cumsum(inside)))


def text_counts(text: bytes) -> tuple[int, ...]:
    """The numbers named in ``COUNTS``, for one text."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (len(words), len(text.translate(None, _NOT_COUNTED)), len(text) - len(text.translate(None, _SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words))


def _inside(low: np.ndarray, high: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` places lie in one of the ranges."""
    steps = np.zeros(size + 1, np.int64)
    np.add.at(steps, low, 1)
    np.add.at(steps, high, -1)
    return np.cumsum(steps[:-1]) > 0


def _count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One task's n-gram counts, as a row for each bucket that occurs."""
    corpus, trusted = np.zeros((2, 1 << FEATURES.bits), np.int64)
    for batch in batches:
        data, starts = text_buffers(batch["text"])
        chosen = batch["trusted"].to_numpy(zero_copy_only=False)
        for begin, end in row_stretches(starts):
            for buckets, low, high in FEATURES.streams(data, starts[begin : end + 1]):
                corpus += np.bincount(buckets[_inside(low, high, len(buckets))], minlength=len(corpus))
                own = chosen[begin:end]
                if own.any():
                    trusted += np.bincount(buckets[_inside(low[own], high[own], len(buckets))], minlength=len(corpus))
    found = np.flatnonzero(corpus)
    yield pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), pa.array(corpus[found]), pa.array(trusted[found])],
                                     ["bucket", "corpus", "trusted"])


def likelihood_ratios(docs: DataFrame, trusted_ids: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      max_trusted: int = MAX_TRUSTED) -> np.ndarray:
    """By bucket of n-grams, the log of its share in trusted documents over its share in the corpus."""
    chosen = F.broadcast(sampled_ids(trusted_ids.toDF("__id").distinct(), "__id", max_trusted))
    texts = id_and_text(docs, id_col, text_col).join(chosen, F.col("id") == F.col("__id"), "left")
    parts = texts.select("text", F.col("__id").isNotNull().alias("trusted")).mapInArrow(
        _count_batches, "bucket int, corpus bigint, trusted bigint")
    corpus, trusted = np.zeros((2, 1 << FEATURES.bits))
    for row in parts.groupBy("bucket").agg(F.sum("corpus"), F.sum("trusted")).collect():
        corpus[row[0]], trusted[row[0]] = row[1:]
    expected = corpus * (trusted.sum() / max(corpus.sum(), 1))
    return np.log((trusted + SMOOTHING) / (expected + SMOOTHING))


def _judge_batches(batches: Iterator[pa.RecordBatch], ratios) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = [text_counts(text.as_py() or b"") for text in batch["text"].cast(pa.large_binary())]
        columns = np.array(counts, np.int64).reshape(-1, len(COUNTS)).T
        yield pa.RecordBatch.from_arrays(
            [batch["id"], *map(pa.array, columns), pa.array(FEATURES.means(batch["text"], ratios.value))], ["id", *COUNTS, "ratio"])


def judged(docs: DataFrame, trusted_ids: DataFrame, id_col: str = "doc_id", text_col: str = "text",
           least_ratio: float = LEAST_RATIO, max_trusted: int = MAX_TRUSTED) -> DataFrame:
    """One row per document: id, its counts, whether they fail it, its ratio and whether it is kept.

    ``trusted_ids`` is a one-column table of ids.
    """
    ratios = docs.sparkSession.sparkContext.broadcast(likelihood_ratios(docs, trusted_ids, id_col, text_col, max_trusted))
    measured = id_and_text(docs, id_col, text_col).mapInArrow(
        partial(_judge_batches, ratios=ratios),
        f"id {id_type(docs, id_col)}, {', '.join(f'{name} bigint' for name in COUNTS)}, ratio double")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return measured.withColumn("base_failed", failed).withColumn(
        "kept", ~F.col("base_failed") & (F.col("ratio") >= least_ratio)).withColumnRenamed("id", id_col)


def quality_rules_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its counts and verdict; documents labelled as good are the trusted ones."""
    trusted = spark.read.parquet(table_path(data_dir, "labels")).filter("quality = 1").select("doc_id")
    return judged(spark.read.parquet(table_path(data_dir, "documents")), trusted).select(
        "doc_id", *COUNTS, "base_failed", "kept", "ratio")
