"""Near duplicates by SimHash fingerprints at a few differing bits.

A fingerprint is mapped to its bit counts per four-bit segment. The Manhattan distance of two such
points never exceeds the number of differing bits, so fingerprints within ``max_bits`` lie close on the
grid. Each is entered at the grid points within half that distance, where every close pair meets, and
the pairs that meet are verified on their bits. Grid points shared by many fingerprints (large groups
of edited copies) would give a pair for each two of them; there, fingerprints are linked through the
bit patterns between them instead, which finds the same links without listing pairs.

Copies share a fingerprint and are handled once. Texts are lower-cased (A-Z) and cut at ASCII white
space; fewer words than a shingle make one shingle, and no words at all the fingerprint zero. Null
texts count as empty, repeated rows belong together, rows without an id keep a null id and never name
a group that has another id. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trialframe.llm.components import connected_components
from trialframe.llm.tables import id_and_text, id_type, row_key, shuffled_join, stored, without_rows
from trialframe.session import table_path

#: Grid points with more fingerprints than this are linked through shared bit patterns.
CROWDED = 16
SEED = 42
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_FIVES, _THREES = np.uint64(0x5555555555555555), np.uint64(0x3333333333333333)


def fingerprint(text: bytes, words_per_shingle: int = 3) -> int:
    """The 64-bit fingerprint of a UTF-8 text: a bit is set if most shingle hashes have it."""
    words = text.translate(_LOWER).split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(words_per_shingle))) if len(words) >= words_per_shingle else [words]
    digest, join = xxhash.xxh64_intdigest, b" ".join
    hashes = np.array([digest(join(run), SEED) for run in runs], "<u8")
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[start : start + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def _fingerprint_batches(batches: Iterator[pa.RecordBatch], words_per_shingle: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = [fingerprint(text.as_py() or b"", words_per_shingle) for text in batch["text"].cast(pa.large_binary())]
        yield pa.RecordBatch.from_arrays([batch["id"], pa.array(np.array(prints, np.uint64).view(np.int64))], ["id", "print"])


def segment_counts(prints: np.ndarray) -> np.ndarray:
    """Grid points: the bit count of each four-bit segment, packed into the segment's place."""
    pairs = (prints & _FIVES) + ((prints >> np.uint64(1)) & _FIVES)
    return (pairs & _THREES) + ((pairs >> np.uint64(2)) & _THREES)


def _around(points: np.ndarray) -> np.ndarray:
    """Each point and its neighbours one step away, as rows; impossible counts repeat the point."""
    steps = [points]
    for segment in range(0, 64, 4):
        one, count = np.uint64(1 << segment), (points >> np.uint64(segment)) & np.uint64(15)
        steps += [np.where(count < 4, points + one, points), np.where(count > 0, points - one, points)]
    return np.stack(steps, axis=1)


def _flipped(patterns: np.ndarray) -> np.ndarray:
    """Each pattern and those with one bit flipped, as rows."""
    return patterns[:, None] ^ np.concatenate([np.zeros(1, np.uint64), np.uint64(1) << np.arange(64, dtype=np.uint64)])


def _entries(batches: Iterator[pa.RecordBatch], max_bits: int, bits: bool) -> Iterator[pa.RecordBatch]:
    """(place, print) rows. Grid places are half the distance around the print's counts. Places on the
    bits themselves are chosen so that two prints share one exactly if they differ in ``max_bits`` or fewer."""
    for batch in batches:
        every = batch["print"].to_numpy(zero_copy_only=False).view(np.uint64)
        for start in range(0, len(every), 1024):
            prints = every[start : start + 1024]
            places = (prints if bits else segment_counts(prints))[:, None]
            for _ in range(max_bits // 2 if bits else (max_bits + 1) // 2):
                places = (_flipped if bits else _around)(places.ravel()).reshape(len(prints), -1)
            cleared = np.zeros(places.shape[1], np.int8)
            if bits and max_bits % 2:
                places = (places[:, :, None] & ~(np.uint64(1) << np.arange(64, dtype=np.uint64))).reshape(len(prints), -1)
                cleared = np.tile(np.arange(64, dtype=np.int8), places.shape[1] // 64)
            new = np.ones(places.shape, bool)
            if not bits:
                places.sort(axis=1)
                new[:, 1:] = places[:, 1:] != places[:, :-1]
            columns = np.broadcast_to(cleared, places.shape)[new], places[new], np.broadcast_to(prints[:, None], places.shape)[new]
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0]), *(pa.array(x.view(np.int64)) for x in columns[1:])], ["cleared", "place", "print"])


def near_links(prints: DataFrame, max_bits: int = 2, crowded: int = CROWDED) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints that join all within ``max_bits`` of each other.

    ``prints`` has one column ``print`` without repeats.
    """
    schema = "cleared tinyint, place bigint, print bigint"
    entries = prints.mapInArrow(partial(_entries, max_bits=max_bits, bits=False), schema).select("place", "print")
    sizes = entries.groupBy("place").count().filter("count > 1")
    met = stored(shuffled_join(entries, sizes, "place"), "simhash_grid")
    few = met.filter(F.col("count") <= crowded)
    one, two = few.select("place", F.col("print").alias("a")), few.select("place", F.col("print").alias("b"))
    pairs = shuffled_join(one, two, "place").filter((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits))
    many = met.filter(F.col("count") > crowded).select("print").distinct()
    between = many.mapInArrow(partial(_entries, max_bits=max_bits, bits=True), schema)
    hubs = between.groupBy("cleared", "place").agg(F.min("print").alias("a"), F.max("print").alias("last")).filter("a < last")
    through = shuffled_join(between, hubs.select("cleared", "place", "a"), ["cleared", "place"]).filter(F.col("a") < F.col("print"))
    return pairs.select("a", "b").union(through.select("a", F.col("print").alias("b"))).distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words_per_shingle: int = 3,
                    max_bits: int = 2) -> DataFrame:
    """One row per document: id, fingerprint and the smallest id of its group of linked documents."""
    texts = id_and_text(docs, id_col, text_col)
    prints = stored(texts.mapInArrow(partial(_fingerprint_batches, words_per_shingle=words_per_shingle),
                                     f"id {id_type(docs, id_col)}, print bigint"), "simhash_prints")
    distinct = prints.groupBy("print").agg(F.min("id").alias("first"))
    roots = connected_components(near_links(distinct.select("print"), max_bits))
    rooted = shuffled_join(distinct, roots.withColumnRenamed("node", "print"), "print").select("print", "root", "first")
    groups = rooted.groupBy("root").agg(F.min("first").alias("smallest"))
    linked = shuffled_join(rooted, groups, "root").select("print", "smallest")
    firsts = shuffled_join(distinct, linked, "print", "left").select("print", F.coalesce("smallest", "first").alias("component_id"))
    return shuffled_join(prints, firsts, "print").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words_per_shingle: int = 3,
                         max_bits: int = 2) -> DataFrame:
    """The documents with the smallest id of their group, with all their columns.

    Of different texts under that id, one stays; texts of other groups do too. Equal rows are kept or dropped together.
    """
    key = row_key(docs[id_col], F.sha2(F.coalesce(docs[text_col], F.lit("")).cast("binary"), 256))
    marked = near_duplicates(docs.select(key.alias("key"), docs[text_col].alias("text")), "key", "text", words_per_shingle, max_bits)
    return without_rows(docs, marked.filter(F.col("key") != F.col("component_id")).select("key"), key)


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its fingerprint and the smallest document reachable over near-equal fingerprints."""
    return near_duplicates(spark.read.parquet(table_path(data_dir, "documents")))
