"""Token ids of whole texts from a public tokenizer that treats white-space-separated words one by one."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

#: Words whose ids a worker remembers; rarer ones are tokenized again.
REMEMBERED_WORDS = 400_000
#: Latin letters, then punctuation without apostrophes: two tokens-to-be that never depend on each other.
_SIMPLE = re.compile(rb"((?:[A-Za-z]|\xc3[\x80-\x96\x98-\xb6\xb8-\xbf])*)([!-&(-/:-@\[-`{-~]*)")


_END = "</w>"


def byte_letters() -> dict[str, int]:
    """The letters that byte-level vocabularies write bytes with: printable Latin-1 ones stand for
    themselves, the others for the letters from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class WordTokenizer:
    """Turns texts into token ids by way of their distinct words.

    The tokenizer must lower-case, cut at white space, and number its merges in their order, with word
    ends marked ``</w>``. Plain words then get their ids from the same merges as ranks, with a space as
    the mark, which is several times faster; all others go through the tokenizer itself.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        letters, ranks = byte_letters(), {}
        for token, i in json.loads(definition)["model"]["vocab"].items():
            last = token.endswith(_END)
            if all(c in letters for c in token.removesuffix(_END)) and i not in self._tokenizer.get_added_tokens_decoder():
                ranks[bytes(letters[c] for c in token.removesuffix(_END)) + b" " * last] = i
        self._merges = tiktoken.Encoding("words", pat_str="[^ ]+ ", mergeable_ranks=ranks, special_tokens={})
        self._ends = np.zeros(max(ranks.values()) + 1, bool)
        self._ends[[i for token, i in ranks.items() if token.endswith(b" ")]] = True
        self._known: dict[bytes, bytes] = {}

    def ids(self, texts: list[bytes]) -> Iterator[bytes]:
        """Each text's ids as little-endian unsigned 32-bit numbers."""
        words = [text.split() for text in texts]
        new = set().union(*words) - self._known.keys()
        added = self._learn(new)
        known = self._known
        for own in words:
            yield b"".join([known[word] for word in own])
        if len(known) > REMEMBERED_WORDS:
            for word in added:
                del known[word]

    def _learn(self, words: set[bytes]) -> set[bytes]:
        """Add words to the known ones; returns all keys that were added."""
        known, halves, others = self._known, {}, []
        for word in words:
            found = _SIMPLE.fullmatch(word)
            if found:
                halves[word] = found[1], found[2]
            else:
                others.append(word)
        parts = [p for p in {p for pair in halves.values() for p in pair} if p and p not in known]
        if parts:
            ids = np.array(self._merges.encode_ordinary((b" ".join(parts) + b" ").decode().lower()), "<u4")
            starts = np.concatenate([[0], np.flatnonzero(self._ends[ids]) + 1])
            if len(starts) != len(parts) + 1:
                raise ValueError("the tokenizer doesn't end each word with one </w> token")
            packed = ids.tobytes()
            known.update((p, packed[4 * a : 4 * b]) for p, a, b in zip(parts, starts.tolist(), starts[1:].tolist()))
        for word, (letters, marks) in halves.items():
            known[word] = known.get(letters, b"") * bool(letters) + known.get(marks, b"") * bool(marks)
        encoded = self._tokenizer.encode_batch([w.decode() for w in others], add_special_tokens=False)
        known.update((w, np.array(e.ids, "<u4").tobytes()) for w, e in zip(others, encoded))
        return words | set(parts)


@lru_cache(maxsize=1)
def worker_tokenizer(definition: str) -> WordTokenizer:
    """The tokenizer of this Python worker, kept between tasks."""
    return WordTokenizer(definition)
