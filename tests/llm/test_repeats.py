"""Repeated strings against a plain count of every window."""

import random
from collections import Counter

import numpy as np
import pytest

from trialframe.llm import repeats


def expected(texts, length):
    texts = [(t or "").encode() for t in texts]
    seen = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for text in texts:
        gone = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if seen[text[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        out.append((len(text), sum(gone), bytes(b for b, g in zip(text, gone) if not g)))
    return out


def odd_texts(rng):
    """Made-up texts with passages, near copies and runs of one letter."""

    def words(n):
        return " ".join(rng.choice(["alpha", "beta", "gamma", "é", "of", "the", str(rng.random())]) for _ in range(n))

    passage, copy = words(60), words(150)
    texts = [None, "", "short", "z" * 500, "z" * 199, "z" * 200, "é" * 150, copy, copy, copy[:400] + "!" + copy[401:], "ab" * 300]
    texts += [words(20) + passage[rng.randrange(20) :] + words(20) for _ in range(30)]
    return texts + [words(40) + passage[:199] + words(3), words(5) + passage[:200] + "~" + words(5), copy[100:299], copy[100:300]]


@pytest.mark.parametrize("length, crowded", [(200, 1000), (200, 3), (40, 1000)])
def test_equals_a_count_of_all_windows(documents, monkeypatch, length, crowded):
    monkeypatch.setattr(repeats, "CROWDED", crowded)
    texts = odd_texts(random.Random(length))
    got = {r.doc_id: r for r in repeats.strip_repeats(documents(texts), length=length).collect()}
    assert len(got) == len(texts)
    for i, (n_bytes, n_removed, kept) in enumerate(expected(texts, length)):
        row = got[i]
        assert (row.n_bytes, sum(s.end - s.start for s in row.spans), bytes(row.kept)) == (n_bytes, n_removed, kept), i
        assert all(a.end < b.start for a, b in zip(row.spans, row.spans[1:]))


def test_repeated_rows_and_missing_ids(documents):
    text = "".join(str(i) for i in range(200))
    rows = repeats.strip_repeats(documents([(1, text), (1, text), (None, text), (2, text[::-1])])).collect()
    assert sorted((r.doc_id or 0, len(r.kept)) for r in rows) == [(0, 0), (1, 0), (1, 0), (2, len(text))]


def test_no_documents(documents):
    assert repeats.strip_repeats(documents([])).count() == 0


def test_refinement_keeps_equal_rows_of_one_interval():
    data = np.frombuffer(b"abcabcabdabc", np.uint8)
    rows = np.array([0, 3, 6, 9, 1])
    assert sorted(repeats.repeated_rows(data, rows, np.array([0, 0, 0, 1, 0]), 3)) == [0, 1]


def test_pieces_cover_every_window_once():
    data = np.frombuffer(random.Random(3).randbytes(600_000), np.uint8)
    starts = np.array([0, 0, 100, 300, 300, 550_000, 600_000])
    windows = np.concatenate([np.arange(s, s + n) for first, size, *_ in repeats.filed_windows(data, starts, 200)
                              for s, n in zip(first, size)])
    assert windows.tolist() == [i for a, b in zip(starts, starts[1:]) for i in range(a, b - 199)]
