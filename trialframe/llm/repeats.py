"""Removal of long byte strings that occur more than once in a corpus.

A byte goes if a string of ``length`` bytes that covers it also starts anywhere else, in the same text or
another one. The repeated strings are the intervals of depth ``length`` in the suffix order of all texts.
That order is never sorted as a whole:

1. Every window of ``length`` bytes is filed under one of its own short grams, the one with the smallest hash,
   so equal windows always meet under the same gram. Neighbouring windows with one gram form a piece of text.
   Grams that occur once hold no repeats; pieces with the same gram and content are repeated as they stand.
2. What is left are different pieces around one gram. They are the shards whose Burrows-Wheeler transforms are
   merged: starting from an interleave by gram, each pass reads the byte before every row's suffix and refines
   the interleave by it. After ``length`` passes, rows still in one interval share ``length`` bytes. A row alone in its
   interval is finished at once, and only rows that lead to the start of a window are followed.
3. A gram with very many different pieces (the border of a passage that a large part of the corpus holds) isn't
   gathered in one task: its windows are counted by their 128-bit digests.

Texts are UTF-8 bytes. Null texts are empty, texts shorter than ``length`` stay whole, and rows that repeat count as
copies of each other. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialframe.llm.tables import id_and_text, id_type, stored
from trialframe.llm.textbytes import powers, mix, text_buffers
from trialframe.session import table_path

#: Bytes whose windows are filed together, and pieces whose transforms are merged together.
_STRETCH, _MERGED = 1 << 18, 4096
#: Grams with more different pieces than this are counted window by window.
CROWDED = 1000
_PLACE = np.uint64((1 << 20) - 1)
_PIECE = "key binary, start long, size int, gram long, content long"


def filed_windows(data: np.ndarray, starts: np.ndarray, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Pieces of the texts: position of the first window, number of windows, hash of the gram and of the content."""
    gram = max(1, length // 4)
    power, inverse = powers(1 << (_STRETCH + length).bit_length())
    for begin in range(int(starts[0]), int(starts[-1]), _STRETCH):
        part = data[begin : min(begin + _STRETCH + length - 1, int(starts[-1]))]
        windows = len(part) - length + 1
        if windows <= 0:
            continue
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((part + np.uint64(1)) * power[: len(part)], out=sums[1:])
        hashes = mix((sums[gram:] - sums[:-gram]) * inverse[: len(part) - gram + 1])
        lowest = (hashes & ~_PLACE) | np.arange(len(hashes), dtype=np.uint64)
        span, grams = 1, length - gram + 1
        while span < grams:
            step = min(span, grams - span)
            lowest = np.minimum(lowest[:-step], lowest[step:])
            span += step
        chosen = (lowest & _PLACE).astype(np.int64)
        borders = starts[np.searchsorted(starts, begin, "right") : np.searchsorted(starts, begin + len(part))] - begin
        crossing = np.zeros(windows + 1, np.int64)
        np.add.at(crossing, np.clip(borders - length + 1, 0, windows), 1)
        np.add.at(crossing, np.clip(borders, 0, windows), -1)
        chosen[np.cumsum(crossing[:-1]) > 0] = -1
        first = np.flatnonzero(np.diff(chosen, prepend=-2))
        after = np.append(first[1:], windows)
        whole = chosen[first] >= 0
        first, after = first[whole], after[whole]
        content = mix((sums[after + length - 1] - sums[first]) * inverse[first] + (after - first).astype(np.uint64))
        yield first + begin, after - first, hashes[chosen[first]], content


def _piece_batches(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, starts = text_buffers(batch["text"])
        for first, size, gram, content in filed_windows(data, starts, length):
            row = np.searchsorted(starts, first, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [batch["key"].take(pa.array(row)), pa.array(first - starts[row]), pa.array(size.astype(np.int32)),
                 pa.array(gram.view(np.int64)), pa.array(content.view(np.int64))], ["key", "start", "size", "gram", "content"])


def _cut_batches(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The bytes of the listed pieces of each text."""
    for batch in batches:
        data, starts = text_buffers(batch["text"])
        lists = batch["pieces"]
        pieces = lists.flatten()
        row = np.repeat(np.arange(len(batch)), lists.value_lengths().to_numpy(zero_copy_only=False))
        begin = starts[row] + pieces.field("start").to_numpy()
        end = begin + pieces.field("size").to_numpy() + length - 1
        for part in range(0, len(pieces), _MERGED):
            own = pieces.slice(part, _MERGED)
            cut = [data[b:e].tobytes() for b, e in zip(begin[part : part + _MERGED], end[part : part + _MERGED])]
            yield pa.RecordBatch.from_arrays(
                [batch["key"].take(pa.array(row[part : part + _MERGED])), own.field("start"), own.field("gram"),
                 own.field("crowded"), pa.array(cut, pa.binary())], ["key", "start", "gram", "crowded", "bytes"])


def repeated_rows(data: np.ndarray, rows: np.ndarray, interval: np.ndarray, length: int) -> np.ndarray:
    """Indexes of the rows whose ``length`` bytes from ``rows`` on equal those of another row in their interval.

    ``interval`` numbers the intervals of the first interleave.
    """
    order = np.argsort(interval, kind="stable")
    interval = interval[order]
    for depth in range(length + 1):
        opens = np.append(True, interval[1:] != interval[:-1])
        shared = ~(opens & np.append(opens[1:], True))
        if not shared.all():
            order, interval = order[shared], interval[shared]
        if depth == length or not len(order):
            break
        before = data[rows[order] + (length - 1 - depth)]
        refined = np.argsort(before, kind="stable")
        order, before, interval = order[refined], before[refined], interval[refined]
        interval = np.cumsum(np.append(False, (before[1:] != before[:-1]) | (interval[1:] != interval[:-1])))
    return order


def _merged(table: pa.Table, length: int) -> pa.RecordBatch:
    """Repeated windows of the pieces, as runs of neighbouring ones."""
    table = table.combine_chunks()
    column = table["bytes"].chunk(0)
    data = np.frombuffer(column.buffers()[2], np.uint8)
    starts = np.frombuffer(column.buffers()[1], np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    sizes = np.diff(starts) - length + 1
    piece = np.repeat(np.arange(len(sizes)), sizes)
    place = np.arange(len(piece)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    gram = np.unique(table["gram"].to_numpy(), return_inverse=True)[1]
    found = np.sort(repeated_rows(data, starts[piece] + place, gram[piece], length))
    opens = np.diff(found, prepend=-2) != 1
    opens[1:] |= piece[found[1:]] != piece[found[:-1]]
    first = np.flatnonzero(opens)
    size = np.diff(np.append(first, len(found)))
    own = pa.array(piece[found[first]])
    begin = table["start"].to_numpy()[piece[found[first]]] + place[found[first]]
    return pa.RecordBatch.from_arrays(
        [table["key"].chunk(0).take(own), pa.array(begin), pa.array(size.astype(np.int32))], ["key", "start", "size"])


def _merge_batches(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Merge the pieces of whole grams, some thousand pieces at a time; the batches come ordered by gram."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        held.append(batch)
        if sum(map(len, held)) >= _MERGED:
            table = pa.Table.from_batches(held)
            grams = table["gram"].to_numpy()
            done = int(np.searchsorted(grams, grams[-1]))
            if done:
                yield _merged(table.slice(0, done), length)
                held = table.slice(done).to_batches()
    if held:
        yield _merged(pa.Table.from_batches(held), length)


def _window_batches(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in range(0, len(batch), 256):
            own = batch.slice(part, 256)
            texts = own["bytes"].to_pylist()
            sizes = [len(t) - length + 1 for t in texts]
            row = np.repeat(np.arange(len(own)), sizes)
            place = np.concatenate([np.arange(n) for n in sizes])
            names = [xxhash.xxh3_128_digest(t[i : i + length]) for t, n in zip(texts, sizes) for i in range(n)]
            yield pa.RecordBatch.from_arrays(
                [own["key"].take(pa.array(row)), pa.array(own["start"].to_numpy()[row] + place), pa.array(names, pa.binary())],
                ["key", "start", "name"])


def _keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Ids and texts with a key that differs between rows, unless they have the same id and text."""
    text = F.coalesce("text", F.lit(""))
    return id_and_text(docs, id_col, text_col).select(
        "id", text.alias("text"), F.unhex(F.md5(F.concat(F.coalesce(F.col("id").cast("string"), F.lit("")), F.lit("\n"), text))).alias("key"))


def repeated_windows(texts: DataFrame, length: int) -> DataFrame:
    """Runs of window starts (``key``, ``start``, ``size``) whose strings also start elsewhere."""
    pieces = texts.select("key", "text").mapInArrow(partial(_piece_batches, length=length), _PIECE)
    # Stored before it is joined, so that Spark can split the partition of a gram that very many texts hold.
    grams = stored(pieces.groupBy("gram").agg(
        F.count("*").alias("n"), (F.min("content") != F.max("content")).alias("mixed")).filter("n > 1").drop("n"), "repeats_grams")
    shared = stored(pieces.join(grams, "gram"), "repeats_shared")
    mixed = shared.filter("mixed")
    contents = stored(mixed.groupBy("gram", "content").agg(
        F.count("*").alias("n"), F.min(F.struct("key", "start", "size")).alias("at")), "repeats_contents")
    copied = mixed.join(contents.filter("n > 1").select("gram", "content"), ["gram", "content"], "left_semi")

    crowds = contents.groupBy("gram").agg((F.count("*") > CROWDED).alias("crowded"))
    listed = contents.join(crowds, "gram").groupBy("at.key").agg(
        F.collect_list(F.struct("at.start", "at.size", "gram", "crowded")).alias("pieces"))
    cut = stored(texts.select("key", "text").join(listed, "key").mapInArrow(
        partial(_cut_batches, length=length), "key binary, start long, gram long, crowded boolean, bytes binary"), "repeats_pieces")
    merged = cut.filter("not crowded").select("key", "start", "gram", "bytes").repartition("gram").sortWithinPartitions(
        "gram").mapInArrow(partial(_merge_batches, length=length), "key binary, start long, size int")
    windows = cut.filter("crowded").select("key", "start", "bytes").mapInArrow(
        partial(_window_batches, length=length), "key binary, start long, name binary")
    again = stored(windows.groupBy("name").count().filter("count > 1").select("name"), "repeats_windows")
    single = windows.join(again, "name", "left_semi").select("key", "start", F.lit(1).alias("size"))
    runs = [d.select("key", "start", "size") for d in (shared.filter("not mixed"), copied, merged, single)]
    return runs[0].unionAll(runs[1]).unionAll(runs[2]).unionAll(runs[3])


def _strip_batches(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Each text without the bytes that its runs of repeated windows cover."""
    for batch in batches:
        data, starts = text_buffers(batch["text"])
        spans, kept = [], []
        for row, runs in enumerate(batch["runs"]):
            text = data[starts[row] : starts[row + 1]]
            if not runs.is_valid or not len(runs.values):
                spans.append([])
                kept.append(text.tobytes())
                continue
            begin = runs.values.field("start").to_numpy()
            order = np.argsort(begin)
            begin, end = begin[order], (begin + runs.values.field("size").to_numpy() + length - 1)[order]
            reach = np.maximum.accumulate(end)
            opens = np.flatnonzero(np.append(True, begin[1:] > reach[:-1]))
            first, last = begin[opens], reach[np.append(opens[1:], len(begin)) - 1]
            spans.append([{"start": b, "end": e} for b, e in zip(first.tolist(), last.tolist())])
            kept.append(b"".join(text[b:e].tobytes() for b, e in zip([0, *last], [*first, len(text)])))
        yield pa.RecordBatch.from_arrays(
            [batch["id"], pa.array(np.diff(starts)), pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
             pa.array(kept, pa.binary())], ["id", "n_bytes", "spans", "kept"])


def strip_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 200) -> DataFrame:
    """One row per document: id, ``n_bytes``, the removed ``spans`` (byte offsets) and the bytes ``kept``.

    The bytes kept can start or end within a character.
    """
    texts = _keyed(docs, id_col, text_col)
    runs = repeated_windows(texts, length).groupBy("key").agg(F.collect_list(F.struct("start", "size")).alias("runs"))
    return texts.join(runs, "key", "left").select("id", "text", "runs").mapInArrow(
        partial(_strip_batches, length=length),
        f"id {id_type(docs, id_col)}, n_bytes long, spans array<struct<start: long, end: long>>, kept binary").withColumnRenamed("id", id_col)


def repeat_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats elsewhere in strings of 200 bytes, and a digest of the rest."""
    left = strip_repeats(spark.read.parquet(table_path(data_dir, "documents")))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return left.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                       F.sha2("kept", 256).alias("kept_sha256"))
