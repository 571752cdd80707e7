"""Quality rules against a plain reading of the same counts and ratios."""

import re
from collections import Counter
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from trialframe.llm.quality_rules import FEATURES, SMOOTHING, judged, likelihood_ratios, text_counts

# Made-up texts with odd white space, repeated lines and windows, symbols and non-ASCII letters.
ODD = [
    "", " \t\n\x0b\x0c\r ", "a", "a a a", "a a a a", "a b c a b c", "ab c abc ab c", "one two three four two three four",
    "x y é ü ß\n\nx y é ü ß", "l1\nl1\n \n \nl1 \nl2", "#*$%&|<> #a", "\x1f\x85 \x00 q", "日本 語 日本 語 日本 語", "𝔘𝔫 😀 𝔘𝔫",
]


def slow_counts(text):
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    repeated = {i + k for i, window in enumerate(windows) if times[window] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


@pytest.mark.parametrize("text", [*ODD, " ".join("abcd"[i * i % 7 % 4] for i in range(500)), "w " * 100_000])
def test_counts_match_a_plain_reading(text):
    assert text_counts(text.encode()) == slow_counts(text)


def test_ratios_match_counts_of_all_ngrams(spark, documents):
    trusted = {0, 1, 4, 5, 6} - {i for i in range(9) if crc32(str(i).encode()) % 5 == 0}  # one fold is never counted
    texts = ["good words here", "good words there", None, "", "bad bad ### bad", "x", "good words here"]
    docs = documents(texts)
    found = likelihood_ratios(docs, spark.createDataFrame([(i,) for i in (0, 1, 4, 5, 6, 6, 99)], "id bigint"))
    counts = np.zeros((2, 1 << FEATURES.bits))
    for i, text in enumerate(texts):
        buckets, shares = next(iter(FEATURES.vectors(pa.array([text]))))
        if len(buckets):
            total = sum(len(b[low[0]:high[0]]) for b, low, high in _streams(text))
            times = np.rint(shares * total)
            counts[0, buckets] += times
            if i in trusted:
                counts[1, buckets] += times
    expected = counts[0] * counts[1].sum() / counts[0].sum()
    assert np.allclose(found, np.log((counts[1] + SMOOTHING) / (expected + SMOOTHING)))


def _streams(text):
    data = np.frombuffer((text or "").encode(), np.uint8)
    return FEATURES.streams(data, np.array([0, len(data)]))


def test_verdicts(spark, documents):
    good = " ".join(f"{a}{b}ing" for a in ("walk", "talk", "sing", "read", "cook", "look", "jump", "play") for b in "abcdefgh")
    bad = " ".join(f"$$@{a}{b}##" for a in range(8) for b in range(8))
    texts = [good] * 30 + [bad] * 30 + [None, "", "too short", "again and again " * 40, good + " more"]
    docs = documents(texts)
    rows = {r.doc_id: r for r in judged(docs, spark.range(10).toDF("id")).collect()}
    assert len(rows) == len(texts)
    assert all(rows[i].kept for i in (*range(30), 64))
    assert not any(rows[i].kept or rows[i].base_failed for i in range(30, 60))
    assert all(rows[i].base_failed and not rows[i].kept for i in range(60, 64))
    assert [rows[62][k] for k in ("n_words", "word_chars", "ratio")] == [2, 8, rows[62].ratio]


def test_without_trusted_documents_only_the_counts_decide(spark, documents):
    docs = documents([" ".join(map(str, range(60))), "short", None])
    none = spark.createDataFrame([], "id bigint")
    assert {r.doc_id: (r.ratio, r.kept) for r in judged(docs, none).collect()}[0] == (0.0, True)
    assert judged(docs.limit(0), none).count() == 0


def test_trusted_documents_separate_good_from_bad(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    result = judged(docs, labels.filter("quality = 1").select("doc_id")).join(labels, "doc_id").filter("not base_failed")
    assert result.filter("quality = 1 and not kept").count() == 0
    assert result.filter("quality = 0 and kept").count() == 0
