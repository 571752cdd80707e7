"""Token counts of greedy longest-match word pieces, without building the pieces.

The vocabulary is a trie whose nodes have a failure link: where to go on when a word's next byte doesn't
continue the node, and how many pieces are finished by going there. Walking a word through the trie once
and adding those numbers gives its piece count in time linear in its length.

Vocabularies may mark pieces that end a word, so a word's last byte is a symbol of its own in the trie: such pieces
match only at the end of a word, and all others only before it. Without any marks, every piece matches anywhere.

Words are runs of ASCII letters and digits and of non-ASCII characters, with A-Z lower-cased; every other
visible character is a word of its own. Bytes missing from the vocabulary are added as pieces of both kinds, so
each word can be split. Null and empty texts have no tokens. Repeated rows are counted alike, rows without an id keep
a null id, and an empty table gives an empty result.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Iterable, Iterator
from functools import lru_cache, partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from trialframe.llm.packing import default_tokenizer
from trialframe.llm.tables import id_and_text, id_type
from trialframe.llm.textbytes import ALNUM_WORDS
from trialframe.llm.tokens import byte_letters
from trialframe.session import table_path

#: Words whose counts a worker remembers before it starts afresh.
REMEMBERED_WORDS = 500_000
#: How a vocabulary marks pieces that end a word.
WORD_END = "</w>"
#: Added to a byte that is the last one of its word.
LAST = 256
_SPACED = bytes(b if b else 32 for b in ALNUM_WORDS.tolist())
_NOT_MARKS = bytes(b for b in range(256) if b <= 32 or b >= 127 or chr(b).isalnum())

#: Pieces that match inside a word, and pieces that match at its end.
Pieces = tuple[tuple[bytes, ...], tuple[bytes, ...]]


class PieceCounter:
    """The automaton of the pieces inside words and those that end words."""

    def __init__(self, inner: Iterable[bytes], final: Iterable[bytes]):
        pieces = {(*p,) for p in inner if p} | {(*p[:-1], p[-1] + LAST) for p in final if p} | {(b,) for b in range(2 * LAST)}
        self._next: dict[int, int] = {}  # node * 512 + symbol: child
        self._link, self._done = [0], [0]
        complete, children = [False], [[]]
        for piece in sorted(pieces):
            node = 0
            for byte in piece:
                child = self._next.get(node << 9 | byte)
                if child is None:
                    child = self._next[node << 9 | byte] = len(complete)
                    complete.append(False)
                    children.append([])
                    children[node].append((byte, child))
                node = child
            complete[node] = True
        self._link, self._done = [0] * len(complete), [0] * len(complete)
        queue = deque([0])
        while queue:
            node = queue.popleft()
            for byte, child in children[node]:
                queue.append(child)
                if complete[child]:
                    self._done[child] = 1  # the whole node is the longest piece; go on from the root
                    continue
                link, done = self._link[node], self._done[node]
                while (link << 9 | byte) not in self._next:
                    done += self._done[link]
                    link = self._link[link]
                self._link[child], self._done[child] = self._next[link << 9 | byte], done

    def count(self, word: bytes) -> int:
        """The number of pieces that greedy longest matching splits a word, which isn't empty, into."""
        step, link, done, node, total = self._next, self._link, self._done, 0, 0
        for byte in (*word[:-1], word[-1] + LAST):
            while (child := step.get(node << 9 | byte)) is None:
                total += done[node]
                node = link[node]
            node = child
        while node:
            total += done[node]
            node = link[node]
        return total


class _Counts(dict):
    """Counts of the words seen so far."""

    def __init__(self, counter: PieceCounter):
        super().__init__()
        self._count = counter.count

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = found = self._count(word)
        return found


@lru_cache(maxsize=1)
def _worker_counts(pieces: Pieces) -> _Counts:
    return _Counts(PieceCounter(*pieces))


def _count_batches(batches: Iterator[pa.RecordBatch], pieces) -> Iterator[pa.RecordBatch]:
    counts = _worker_counts(pieces.value)
    for batch in batches:
        words, tokens = [], []
        for text in batch["text"].cast(pa.large_binary()):
            text = text.as_py() or b""
            own, marks = text.translate(_SPACED).split(), len(text.translate(None, _NOT_MARKS))
            words.append(len(own) + marks)
            tokens.append(sum(map(counts.__getitem__, own)) + marks)
        yield pa.RecordBatch.from_arrays([batch["id"], pa.array(words, pa.int64()), pa.array(tokens, pa.int64())],
                                         ["id", "n_words", "n_tokens"])


def vocabulary_pieces(tokenizer_file: str) -> Pieces:
    """The pieces of a byte-level vocabulary file by where they match."""
    with open(tokenizer_file, encoding="utf-8") as file:
        tokens = json.load(file)["model"]["vocab"]
    letters = byte_letters()

    def as_bytes(pieces: Iterable[str]) -> tuple[bytes, ...]:
        return tuple(sorted(bytes(letters[c] for c in piece) for piece in pieces if all(c in letters for c in piece)))

    final = as_bytes(token.removesuffix(WORD_END) for token in tokens if token.endswith(WORD_END))
    inner = as_bytes(token for token in tokens if not token.endswith(WORD_END))
    return inner, final or inner


def token_counts(docs: DataFrame, pieces: Pieces, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, number of words, number of word pieces."""
    shared = docs.sparkSession.sparkContext.broadcast(pieces)
    return id_and_text(docs, id_col, text_col).mapInArrow(
        partial(_count_batches, pieces=shared), f"id {id_type(docs, id_col)}, n_words long, n_tokens long").withColumnRenamed("id", id_col)


def token_count_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's number of words and word pieces."""
    return token_counts(spark.read.parquet(table_path(data_dir, "documents")), vocabulary_pieces(default_tokenizer()))
