"""Hashed word and character n-gram features of whole texts, for the text classifiers."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from trialframe.llm.textbytes import ALNUM_WORDS, CASED_WORDS, STRETCH_BYTES, row_stretches, text_buffers, word_hashes

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_TABLES = {"cased": CASED_WORDS, "plain": ALNUM_WORDS}


@dataclass(frozen=True)
class Features:
    """Which n-grams of a text count, and into how many buckets (2**bits) they are hashed.

    ``sizes`` are lengths in bytes, up to 8. ``words`` is "cased" (all between white space, as written) or
    "plain" (letters and digits only, lower-cased); n-grams run over the words and what separates them,
    white space and left-out characters being alike. With ``repeats``, a word that equals the one before it also
    counts as one shared feature.
    """

    sizes: tuple[int, ...]
    bits: int = 18
    words: str = "cased"
    repeats: bool = False

    def streams(self, data: np.ndarray, starts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Buckets of features in text order, with each text's range in them."""
        shift = np.uint64(64 - self.bits)
        hashes, first = word_hashes(data, starts, _TABLES[self.words])
        yield (hashes >> shift).astype(np.int64), first[:-1], first[1:]
        if self.repeats:
            again = np.flatnonzero(hashes[1:] == hashes[:-1]) + 1
            yield np.zeros(len(again), np.int64), np.searchsorted(again, first[:-1], "right"), np.searchsorted(again, np.maximum(first[1:], first[:-1] + 1))
        for begin in range(int(starts[0]), int(starts[-1]), 4 * STRETCH_BYTES):
            end = min(begin + 4 * STRETCH_BYTES, int(starts[-1]))
            part = np.zeros(end - begin + 16, np.uint8)
            known = data[begin : min(end + 8, int(starts[-1]))]
            part[: len(known)] = _TABLES[self.words][known]
            eights = np.ndarray((end - begin,), "<u8", part, 0, (1,))
            for size in self.sizes:
                grams = ((eights << np.uint64(64 - 8 * size)) + np.uint64(size)) * _FACTOR
                low = np.clip(starts[:-1], begin, end) - begin
                high = np.clip(starts[1:] - size + 1, begin, end) - begin
                yield (grams >> shift).astype(np.int64), low, np.maximum(low, high)

    def vectors(self, column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Each text's buckets and their shares of its features."""
        data, starts = text_buffers(column)
        for row in range(len(starts) - 1):
            own = [b[low[0] : high[0]] for b, low, high in self.streams(data, starts[row : row + 2])]
            buckets, counts = np.unique(np.concatenate(own), return_counts=True)
            yield buckets.astype(np.int32), (counts / max(counts.sum(), 1)).astype(np.float32)

    def means(self, column: pa.Array, weights: np.ndarray) -> np.ndarray:
        """Each text's mean weight over its features (0 for an empty text)."""
        data, starts = text_buffers(column)
        out = np.zeros(len(starts) - 1)
        for begin, end in row_stretches(starts):
            total, count = np.zeros(end - begin), np.zeros(end - begin)
            for buckets, low, high in self.streams(data, starts[begin : end + 1]):
                sums = np.concatenate([[0.0], np.cumsum(weights[buckets], dtype=np.float64)])
                total += sums[high] - sums[low]
                count += high - low
            out[begin:end] = total / np.maximum(count, 1)
        return out
