"""Vectorised word and n-gram hashing over the UTF-8 bytes of Arrow string columns."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Texts are hashed in stretches of about this many bytes, which bounds a task's working memory.
STRETCH_BYTES = 1 << 20

_BASE = 0x9E3779B97F4A7C15 | 1
_MASK = (1 << 64) - 1


def byte_table(word_bytes: bytes | range | list[int], fold_case: bool = True) -> np.ndarray:
    """A 256-entry table that maps a byte to itself (ASCII letters lower-cased on request) if it
    belongs to a word, else to 0."""
    table = np.zeros(256, np.uint8)
    chosen = np.fromiter(word_bytes, np.uint8)
    table[chosen] = chosen
    if fold_case:
        upper = np.arange(65, 91)
        table[upper] = np.where(table[upper + 32] != 0, upper + 32, 0)
    return table


_DARK = [b for b in range(1, 256) if b != 32 and not 9 <= b <= 13]
#: Words are everything between ASCII white space, letters lower-cased or as they are.
SPACED_WORDS, CASED_WORDS = byte_table(_DARK), byte_table(_DARK, fold_case=False)
#: Words are runs of ASCII letters and digits and of non-ASCII characters, letters lower-cased.
ALNUM_WORDS = byte_table([b for b in range(256) if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128])


def text_buffers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the start of each row in them (one more start than rows)."""
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    starts = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    body = column.buffers()[2]
    return np.frombuffer(body, np.uint8) if body else np.zeros(0, np.uint8), starts


def row_stretches(starts: np.ndarray, limit: int = STRETCH_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges whose texts hold up to ``limit`` bytes together, or one longer text."""
    row, rows = 0, len(starts) - 1
    while row < rows:
        end = max(row + 1, int(np.searchsorted(starts, starts[row] + limit, side="right")) - 1)
        yield row, min(end, rows)
        row = end


@lru_cache(maxsize=2)
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse, modulo 2**64."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        factors = np.full(size, base, np.uint64)
        factors[0] = 1
        out.append(np.cumprod(factors, dtype=np.uint64))
    return out[0], out[1]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(32))


def word_hashes(data: np.ndarray, starts: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash every word of the texts; equal words always have equal hashes.

    ``starts`` are the texts' starts in ``data``, with the end of the last one. Returns the hashes of
    all words in order and, for each text, the index of its first word (again with the end).
    """
    hashes, places = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    begin, stop = int(starts[0]), int(starts[-1])
    while begin < stop:
        end = min(begin + STRETCH_BYTES, stop)
        border = int(starts[np.searchsorted(starts, end)])
        rest = np.flatnonzero(table[data[end:border]] == 0)  # a word that the stretch cuts is finished
        end = end + int(rest[0]) if len(rest) else border
        part = table[data[begin:end]]
        rows = starts[np.searchsorted(starts, begin, "right") : np.searchsorted(starts, end)] - begin
        inside = part != 0
        opens, closes = inside.copy(), inside.copy()
        opens[1:] &= ~inside[:-1]
        opens[rows] = inside[rows]
        closes[:-1] &= ~inside[1:]
        closes[rows - 1] = inside[rows - 1]
        first, last = np.flatnonzero(opens), np.flatnonzero(closes)
        power, inverse = powers(1 << max(20, (len(part) - 1).bit_length()))
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(part * power[: len(part)], out=sums[1:])
        hashes.append(mix((sums[last + 1] - sums[first]) * inverse[first]))
        places.append(first + begin)
        begin = end
    return np.concatenate(hashes), np.searchsorted(np.concatenate(places), starts)
