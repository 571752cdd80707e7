"""Benchmark passages against a brute-force search for every window."""

import random
import re

import pytest

from trialframe.llm import decontaminate


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text, items, window=10):
    own, marked, found = words(text), set(), set()
    for item, item_text in items:
        theirs = words(item_text)
        size = min(window, len(theirs))
        runs = {tuple(theirs[i : i + size]) for i in range(len(theirs) - size + 1)} if size else set()
        for i in range(len(own) - size + 1):
            if tuple(own[i : i + size]) in runs:
                marked.update(range(i, i + size))
                found.add(str(item))
    return len(own), marked, found


@pytest.mark.parametrize("block_bytes", [decontaminate.BLOCK_BYTES, 700])
def test_marks_equal_brute_force(spark, documents, block_bytes):
    rng = random.Random(11)
    vocabulary = ["Ab", "cd", "é", "x9", "the", "of", "ß-t"]
    text = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    items = [(i, text(n)) for i, n in enumerate([40, 30, 10, 11, 9, 7, 5, 4, 25, 60])] + [
        (10, "solo"), (11, ""), (12, None), (13, "..."), (3, "a repeated id with quite other words than before it had here"), (14, "q " * 40)]
    docs = [text(n) for n in (0, 3, 30, 200, 500)] + [None, "", "!?", "Solo, SOLO", "q " * 300]
    docs += [text(12) + ", " + (items[k][1] or "").replace(" ", "...\n") + " " + text(5) for k in range(10)]
    docs += [items[0][1][:60], items[9][1].upper()] + ["qq zz " + items[9][1]] * 2
    rows = list(enumerate(docs)) + [(0, docs[3])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = decontaminate.benchmark_passages(documents(rows), benchmark, block_bytes=block_bytes).collect()
    assert len(got) == len(rows)
    for r in got:
        texts = [t for i, t in rows if i == r.doc_id]
        marked = {w for span in r.spans for w in range(span.start, span.end)}
        assert (r.n_words, marked, set(r["items"])) in [expected(t, items) for t in texts], r.doc_id
        assert len(r["items"]) == len(set(r["items"]))
        assert all(a.end < b.start for a, b in zip(r.spans, r.spans[1:]))


@pytest.mark.parametrize("block_bytes", [decontaminate.BLOCK_BYTES, 50])
def test_clean_documents_stay_whole(spark, documents, block_bytes):
    passage = "one two three four five six seven eight nine ten eleven"
    benchmark = spark.createDataFrame([("a", passage), ("b", "other words entirely " * 4), (None, None)], "item_id string, text string")
    docs = documents(["x " + passage.upper() + " y", passage[:40], None, "", "clean words", "clean words"])
    left = decontaminate.drop_contaminated(docs, benchmark, block_bytes=block_bytes)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == [1, 2, 3, 4, 5]
    assert decontaminate.drop_contaminated(docs, benchmark.limit(0)).count() == 6
    assert decontaminate.benchmark_passages(documents([]), benchmark).count() == 0
