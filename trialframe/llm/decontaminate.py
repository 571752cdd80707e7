"""Benchmark passages in training documents, by winnowed word-gram fingerprints.

Of every run of consecutive word-gram hashes the smallest is kept, on both sides, so any shared passage
as long as a window shares a kept fingerprint. Documents and benchmark items meet on these fingerprints;
around each meeting the windows are compared word by word, and the words of equal windows are marked.

Words are runs of ASCII letters and digits and of non-ASCII characters, with A-Z lower-cased. An item
with fewer words than a window is one window of its own; items and documents without words, or with a
null text, match nothing. A repeated item counts once by its id. The benchmark goes to the tasks in
blocks of bounded size, each against all documents, so its size isn't limited by a task's memory.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trialframe.llm.tables import id_and_text, id_type, stored
from trialframe.llm.textbytes import ALNUM_WORDS, mix, row_stretches, text_buffers, word_hashes
from trialframe.session import table_path

#: Words of a fingerprinted gram; shorter windows are fingerprinted whole.
GRAM_WORDS = 5
#: Benchmark text that one block holds.
BLOCK_BYTES = 4_000_000
_SPACED = bytes(b if b else 32 for b in ALNUM_WORDS.tolist())
_NONE = np.uint64(2**64 - 1)
SPANS = "array<struct<start:int,end:int>>"


def words_of(text: bytes) -> list[bytes]:
    return text.translate(_SPACED).split()


def gram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words."""
    total = np.zeros(max(len(words) - size + 1, 0), np.uint64)
    for k in range(size):
        total = total * np.uint64(0x9E3779B97F4A7C15) + words[k : k + len(total)]
    return mix(total)


def kept_grams(grams: np.ndarray, run: int) -> np.ndarray:
    """Positions of grams that are the smallest of some ``run`` consecutive ones."""
    if run == 1 or not len(grams):
        return np.arange(len(grams))
    padded = np.concatenate([np.full(run - 1, _NONE), grams, np.full(run - 1, _NONE)])
    least = np.minimum.reduce([padded[k : k + len(grams) + run - 1] for k in range(run)])
    return np.flatnonzero(np.maximum.reduce([least[k : k + len(grams)] for k in range(run)]) == grams)


@dataclass
class Windows:
    """A benchmark block's windows of one length: kept fingerprints, and windows by hash."""

    length: int
    grams: np.ndarray
    hashes: np.ndarray
    owners: dict[bytes, set[str]]

    @property
    def gram(self) -> int:
        return min(self.length, GRAM_WORDS)


def index_items(items: list[tuple[str, bytes]], window: int) -> list[Windows]:
    """The windows of benchmark items, by length."""
    by_length = defaultdict(list)
    for item, text in items:
        if words := words_of(text):
            by_length[min(window, len(words))].append((item, words))
    out = []
    for length, group in sorted(by_length.items()):
        grams, hashes, owners = [], [], defaultdict(set)
        for item, words in group:
            text = np.frombuffer(b" ".join(words), np.uint8)
            hashed, _ = word_hashes(text, np.array([0, len(text)]), ALNUM_WORDS)
            found = gram_hashes(hashed, min(length, GRAM_WORDS))
            grams.append(found[kept_grams(found, length - min(length, GRAM_WORDS) + 1)])
            hashes.append(gram_hashes(hashed, length))
            for start in range(len(words) - length + 1):
                owners[b" ".join(words[start : start + length])].add(item)
        out.append(Windows(length, np.unique(np.concatenate(grams)), np.unique(np.concatenate(hashes)), dict(owners)))
    return out


def _among(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def marked_words(text: bytes, hashed: np.ndarray, index: list[Windows]) -> tuple[np.ndarray, set[str]]:
    """Which words of a document lie in a benchmark window, and the items these windows are from."""
    marks, items, words = np.zeros(len(hashed) + 1, np.int64), set(), None
    for part in index:
        grams = gram_hashes(hashed, part.gram)
        met = kept_grams(grams, part.length - part.gram + 1)
        met = met[_among(grams[met], part.grams)]
        starts = np.unique(met[:, None] - np.arange(part.length - part.gram + 1))
        starts = starts[(starts >= 0) & (starts <= len(hashed) - part.length)]
        if not len(starts):
            continue
        windows = gram_hashes(hashed, part.length)[starts]
        words = words or words_of(text)
        for start in starts[_among(windows, part.hashes)].tolist():
            if owners := part.owners.get(b" ".join(words[start : start + part.length])):
                items |= owners
                marks[start] += 1
                marks[start + part.length] -= 1
    return np.cumsum(marks[:-1]) > 0, items


def _candidates(hashed: np.ndarray, first: np.ndarray, index: list[Windows]) -> np.ndarray:
    """Documents of a stretch that share a kept fingerprint; grams across two documents may add some."""
    found = np.zeros(len(first) - 1, bool)
    for part in index:
        grams = gram_hashes(hashed, part.gram)
        met = kept_grams(grams, part.length - part.gram + 1)
        found[np.searchsorted(first, met[_among(grams[met], part.grams)], "right") - 1] = True
    return found


def scan(column: pa.Array, index: list[Windows]) -> Iterator[tuple[int, list[dict], list[str]]]:
    """Word count, marked spans and item ids of each text."""
    data, starts = text_buffers(column)
    for begin, end in row_stretches(starts):
        hashed, first = word_hashes(data, starts[begin : end + 1], ALNUM_WORDS)
        near = _candidates(hashed, first, index)
        for row in range(end - begin):
            own = hashed[first[row] : first[row + 1]]
            if not near[row]:
                yield len(own), [], []
                continue
            text = data[starts[begin + row] : starts[begin + row + 1]].tobytes()
            marked, items = marked_words(text, own, index)
            edges = np.flatnonzero(np.diff(np.concatenate([[0], marked.astype(np.int8), [0]])))
            yield len(own), [{"start": a, "end": b} for a, b in edges.reshape(-1, 2).tolist()], sorted(items)


def _scan_batches(batches: Iterator[pa.RecordBatch], index) -> Iterator[pa.RecordBatch]:
    spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
    for batch in batches:
        found = list(scan(batch["text"], index.value))
        columns = [pa.array([x[k] for x in found], kind) for k, kind in enumerate((pa.int64(), spans, pa.list_(pa.string())))]
        digests = [xxhash.xxh3_128_digest(x.as_py() or b"") for x in batch["text"].cast(pa.large_binary())]
        yield pa.RecordBatch.from_arrays([batch["id"], pa.array(digests, pa.binary()), *columns],
                                         ["id", "digest", "n_words", "spans", "items"])


def _clean_batches(batches: Iterator[pa.RecordBatch], index, text_col: str) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        place = batch.schema.get_field_index(text_col)
        yield batch.filter(pa.array([not spans for _, spans, _ in scan(batch.column(place), index.value)], pa.bool_()))


def _indexes(benchmark: DataFrame, item_col: str, text_col: str, window: int, block_bytes: int) -> Iterator:
    """Broadcast indexes of the benchmark's blocks; each holds items of about ``block_bytes``."""
    items = id_and_text(benchmark, item_col, text_col).select(
        F.coalesce(F.col("id").cast("string"), F.lit("")).alias("item"), F.coalesce("text", F.lit("")).alias("text")).distinct()
    blocks = 1 + int(items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes
    for block in range(blocks):
        rows = items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()
        yield benchmark.sparkSession.sparkContext.broadcast(index_items([(r.item, r.text.encode()) for r in rows], window))


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text", window: int = 10,
                       block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per document: id, its number of words, the spans of words found in the benchmark
    (end exclusive) and the ids, as text, of the items they are from."""
    texts = id_and_text(docs, id_col, text_col)
    schema = f"id {id_type(docs, id_col)}, digest binary, n_words long, spans {SPANS}, items array<string>"
    parts = [texts.mapInArrow(partial(_scan_batches, index=index), schema)
             for index in _indexes(benchmark, item_col, item_text_col, window, block_bytes)]
    if len(parts) == 1:
        return parts[0].drop("digest").withColumnRenamed("id", id_col)
    parts = [stored(part, "benchmark_passages") for part in parts]
    every = reduce(DataFrame.union, parts).groupBy("id", "digest", "n_words").agg(
        merged_spans(F.flatten(F.collect_set("spans"))).alias("spans"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
        F.explode(F.array_repeat(F.lit(1), (F.count("*") / len(parts)).cast("int"))).alias("copy"))
    return every.drop("digest", "copy").withColumnRenamed("id", id_col)


def merged_spans(spans: Column) -> Column:
    """Spans in order, with touching and overlapping ones joined."""

    def add(done: Column, span: Column) -> Column:
        last = F.element_at(done, -1)
        longer = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        joined = F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer))
        return F.when((F.size(done) > 0) & (F.try_element_at(done, F.lit(-1))["end"] >= span["start"]), joined).otherwise(
            F.concat(done, F.array(span)))

    return F.aggregate(F.array_sort(spans), F.array().cast(SPANS), add)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                      item_text_col: str = "text", window: int = 10, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The documents without any benchmark window, with all their columns."""
    for number, index in enumerate(_indexes(benchmark, item_col, item_text_col, window, block_bytes)):
        docs = stored(docs, "decontaminated") if number else docs  # so that a task holds one block at a time
        docs = docs.mapInArrow(partial(_clean_batches, index=index, text_col=text_col), docs.schema)
    return docs


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its words inside benchmark passages and the items it repeats."""
    found = benchmark_passages(spark.read.parquet(table_path(data_dir, "documents")),
                               spark.read.parquet(table_path(data_dir, "benchmark")))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
                        (hit > 0).alias("contaminated"), "spans")
