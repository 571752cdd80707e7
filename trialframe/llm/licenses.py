"""Licences of files in a tree, from notices in them or from the nearest licence file above.

Passages of every file are compared with template notices, headers and full licence texts by the cosine of
sparse TF-IDF vectors. A passage is a line, or as many whole lines as a template is long, so notices may be
wrapped, stand in comments and have other text around them. Full licence texts are known by their first ``OPENING`` words,
and what follows is taken as part of them, for as many words as the licence has. Document frequencies of the templates' words are counted over all texts; words that
no template has weigh as much as the rarest one, so passages about other things stay apart.

A file whose best passage reaches the threshold has that licence. The passage must have the words that name the
licence and its version in the template, and a notice within a much longer matching passage is part of that one.
Other files inherit the licence of the nearest ancestor directory that holds a licence file, by a join on
directory paths.

A file without a path can't inherit. Ties go to the licence that comes first by name. Null and empty texts
have no notice of their own. Repeated rows each get a row, and an empty table gives an empty result.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Set
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trialframe.llm.licence_notices import common_notices
from trialframe.llm.tables import stored

NOTICES = common_notices()
LICENCE_FILE = r"(?i)^(licen[cs]e|copying|notice)(\.[a-z]+)?$"
THRESHOLD = 0.75
#: Words of a template that passages are compared with at most.
OPENING = 300
#: Characters of texts that are compared together.
_STRETCH = 1 << 20
_WORDS = re.compile(r"[^\W_]+(?:\.[0-9]+)?")
_BREAKS = "\n\r\v\f\x1c\x1d\x1e\x85\u2028\u2029"
_WORDS_AND_BREAKS = re.compile(f"[{_BREAKS}]|{_WORDS.pattern}")
#: Words that tell licences with similar notices apart.
_NAMING = frozenset("affero agpl apache boost bsd cc0 gpl isc lesser lgpl mit mozilla mpl nc noncommercial sa sharealike".split())


def words_of(text: str) -> list[str]:
    return _WORDS.findall(text.lower())


def _naming_words(licence: str, words: Iterable[str]) -> frozenset[str]:
    """The words of a template that a passage must have: names, the version in the licence's name, and "licen" for
    any word that begins so ("mit" alone is also a German word)."""
    version = licence.rpartition("-")[2]
    return (_NAMING | {version, version.removesuffix(".0"), "v" + version.removesuffix(".0")}).intersection(words) | _licence_word(words)


def _licence_word(words: Iterable[str]) -> frozenset[str]:
    return frozenset({"licen"} if any(w.startswith("licen") for w in words) else ())


def _frequency_batches(batches: Iterator[pa.RecordBatch], known: frozenset[str]) -> Iterator[pa.RecordBatch]:
    total, counts = 0, Counter()
    for batch in batches:
        for text in batch["text"]:
            total += 1
            counts.update(known.intersection(words_of(text.as_py() or "")))
    yield pa.RecordBatch.from_pydict({"word": ["", *counts], "count": [total, *counts.values()]})


class _Numbers(dict):
    """Numbers of the templates' words; line breaks have -1, and all other words the number after the last."""

    def __init__(self, vocabulary: list[str]):
        super().__init__({w: i for i, w in enumerate(vocabulary)} | dict.fromkeys(_BREAKS, -1))
        self.other = len(vocabulary)

    def __missing__(self, word: str) -> int:
        return self.other


class _Lines:
    """The lines with words of some texts, one text after the other."""

    def __init__(self, texts: list[str], numbers: _Numbers):
        self._parts, text_ends = [], [0]
        for text in texts:
            self._parts += _WORDS_AND_BREAKS.findall(text.lower())
            self._parts.append("\n")
            text_ends.append(len(self._parts))
        found = np.fromiter(map(numbers.__getitem__, self._parts), np.int32, len(self._parts))
        self._places, self.numbers = np.flatnonzero(found >= 0), found[found >= 0]
        before = np.append(0, np.cumsum(found >= 0))
        self.ends = np.unique(np.append(0, before[np.flatnonzero(found < 0)]))  # words up to each line
        self.first = np.searchsorted(self.ends, before[text_ends])  # each text's first line, and the number of lines
        self.last = np.repeat(self.first[1:], np.diff(self.first))  # by line, where its text ends

    def counts(self, start: int, end: int) -> Counter:
        """The words of some lines."""
        return Counter(self._parts[i] for i in self._places[self.ends[start] : self.ends[end]].tolist())

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """The summed weights of the words up to each line."""
        return np.append(0.0, np.cumsum(np.add.reduceat(weights[self.numbers], self.ends[:-1])))

    def passages(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """First and last lines of the passages to compare with a template of so many words."""
        starts, filled = self.first[:-1], np.diff(self.first) > 0
        whole = starts[filled], self.first[1:][filled]
        lines = np.arange(len(self.last))
        reach = self.ends[:-1] + size
        longer = np.minimum(np.searchsorted(self.ends, reach), self.last)
        shorter = np.clip(np.searchsorted(self.ends, reach, "right") - 1, lines + 1, self.last)
        return np.concatenate([lines, lines, lines, whole[0]]), np.concatenate([lines + 1, shorter, longer, whole[1]])


class Templates:
    """TF-IDF vectors of the notices."""

    def __init__(self, notices: Mapping[str, list[str]], total: int, frequencies: Mapping[str, int], threshold: float = THRESHOLD):
        texts = [(name, words) for name in sorted(notices) for words in map(words_of, notices[name]) if words]
        vocabulary = sorted({w for _, words in texts for w in words})
        self.threshold, self.numbers = threshold, _Numbers(vocabulary)
        idf = [1 + math.log((1 + total) / (1 + frequencies.get(w, 0))) for w in vocabulary]
        self.idf = np.array([*idf, max(idf, default=1.0)])
        self.templates = []
        for name, words in texts:
            opening = words[:OPENING]
            vector = np.bincount([self.numbers[w] for w in opening], minlength=len(self.idf)) * self.idf
            self.templates.append((name, len(words), len(opening), _naming_words(name, opening), vector * self.idf / np.linalg.norm(vector)))

    def _norm(self, counts: Counter) -> float:
        return math.sqrt(sum((n * self.idf[self.numbers[w]]) ** 2 for w, n in counts.items()))

    def best(self, texts: list[str]) -> list[tuple[float, str | None]]:
        """For each text, the cosine and licence of its best notice; without a notice, the cosine of the likeliest line."""
        lines = _Lines(texts, self.numbers)
        if not len(lines.last):
            return [(0.0, None)] * len(texts)
        # A vector is at least as long as if no word came twice, which bounds the cosines of all passages from sums.
        least = lines.sums(self.idf**2)
        likeliest, line_products = np.zeros((2, len(lines.last)))
        found = [{} for _ in texts]
        counted = {}

        def cosine(start: int, end: int, product: float) -> tuple[float, Set[str]]:
            if (start, end) not in counted:
                counts = lines.counts(start, end)
                counted[start, end] = self._norm(counts), counts.keys() | _licence_word(counts)
            return product / counted[start, end][0], counted[start, end][1]

        for number, (name, full, size, naming, weights) in enumerate(self.templates):
            sums, (starts, ends) = lines.sums(weights), lines.passages(size)
            products = sums[ends] - sums[starts]
            bounds = products / np.sqrt(least[ends] - least[starts])
            nearer = np.flatnonzero(bounds[: len(likeliest)] > likeliest)  # the single lines come first
            likeliest[nearer], line_products[nearer] = bounds[nearer], products[nearer]
            for i in np.flatnonzero(bounds >= self.threshold):
                start, end = int(starts[i]), int(ends[i])
                score, words = cosine(start, end, products[i])
                own = found[np.searchsorted(lines.first, start, "right") - 1]
                if score >= self.threshold and naming <= words and score > own.get(number, (0.0,))[0]:
                    rest = full - size if full > size else 0
                    own[number] = round(score, 9), name, lines.ends[start], lines.ends[end] + rest, rest > 0
        out = []
        for text, matches in enumerate(found):
            first, last = lines.first[text : text + 2]
            if matches:
                out.append(min((-score, name) for score, name, *_ in _separate(list(matches.values()))))
            elif first < last:
                start = int(first + likeliest[first:last].argmax())
                out.append((-cosine(start, start + 1, line_products[start])[0], None))
            else:
                out.append((0.0, None))
        return [(abs(score), name) for score, name in out]


def _separate(matches: list[tuple]) -> list[tuple]:
    """The matches (score, licence, first word, last word, whether of a full text) that aren't part of another one.

    Where full texts overlap, the best match decides. A notice belongs to a much longer one around it.
    """
    full = [m for m in matches if m[4]]
    worse = [m for m in full if any(n[0] > m[0] and n[2] < m[3] and m[2] < n[3] for n in full)]
    matches = [m for m in matches if m not in worse]
    return [m for m in matches if not any(n[2] <= m[2] and m[3] <= n[3] and n[3] - n[2] >= 1.5 * (m[3] - m[2]) for n in matches)]


def _stretches(column: pa.Array) -> Iterator[list[str]]:
    """The texts in lists of bounded length; a longer text is alone."""
    texts, size = [], 0
    for text in column:
        text = text.as_py() or ""
        if texts and size + len(text) > _STRETCH:
            yield texts
            texts, size = [], 0
        texts.append(text)
        size += len(text)
    if texts:
        yield texts


def _notice_batches(batches: Iterator[pa.RecordBatch], templates) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [best for texts in _stretches(batch["text"]) for best in templates.value.best(texts)]
        kept = [batch[name] for name in ("id", "path", "is_licence_file")]
        scores, names = (pa.array([x[i] for x in found], kind) for i, kind in enumerate((pa.float64(), pa.string())))
        yield pa.RecordBatch.from_arrays([*kept, scores, names], ["id", "path", "is_licence_file", "score", "notice"])


def file_licences(files: DataFrame, id_col: str, path_col: str, text_col: str, notices: Mapping[str, list[str]] = NOTICES,
                  threshold: float = THRESHOLD) -> DataFrame:
    """One row per file: id, path, licence, how it was found (``notice``, ``inherited`` or ``none``), the best
    passage's similarity and, if inherited, from which directory."""
    name = F.element_at(F.split(files[path_col], "/"), -1)
    texts = files.select(files[id_col].alias("id"), files[path_col].alias("path"), files[text_col].alias("text"),
                         F.coalesce(name.rlike(LICENCE_FILE), F.lit(False)).alias("is_licence_file"))
    known = frozenset(w for group in notices.values() for text in group for w in words_of(text))
    counted = texts.select("text").mapInArrow(partial(_frequency_batches, known=known), "word string, count long")
    counts = {r.word: r.total for r in counted.groupBy("word").agg(F.sum("count").alias("total")).collect()}  # template words only
    templates = files.sparkSession.sparkContext.broadcast(Templates(notices, counts.pop("", 0), counts, threshold))
    id_type = files.schema[id_col].dataType.simpleString()
    found = stored(texts.mapInArrow(partial(_notice_batches, templates=templates),
                                    f"id {id_type}, path string, is_licence_file boolean, score double, notice string"), "licences")
    folder = F.regexp_replace("path", "/?[^/]*$", "")
    granted = found.filter("is_licence_file and notice is not null").groupBy(folder.alias("folder")).agg(F.min("notice").alias("granted"))
    parts = F.split(folder, "/")
    ancestors = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    # Files of a directory inherit alike, so only distinct directories are matched with their ancestors.
    folders = found.filter("notice is null and path is not null").select(folder.alias("own"), ancestors.alias("ancestors")).distinct()
    nearest = folders.select("own", F.explode(F.array_distinct("ancestors")).alias("folder")).join(granted, "folder").groupBy("own").agg(
        F.max_by(F.struct("granted", "folder"), F.length("folder")).alias("from"))
    own = F.when(F.col("notice").isNull(), folder)
    joined = found.withColumn("own", own).join(nearest, "own", "left")
    return joined.select(
        F.col("id").alias(id_col), F.col("path").alias(path_col), F.coalesce("notice", "from.granted").alias("licence"),
        F.when(F.col("notice").isNotNull(), "notice").when(F.col("from").isNotNull(), "inherited").otherwise("none").alias("found_by"),
        "score", F.col("from.folder").alias("inherited_from"))
