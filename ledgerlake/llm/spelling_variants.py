"""Words that differ by one letter, found by composing word acceptors with a one-edit transducer."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.tables import stored
from ledgerlake.llm.textarrays import slices, span_hashes, text_bytes

#: A-Z and a-z as bytes. U+00C0 to U+00FF are the two-byte characters that begin with LATIN.
LETTERS = np.isin(np.arange(256), [*range(65, 91), *range(97, 123)])
LATIN = 0xC3


def ascii_lower(data: np.ndarray) -> np.ndarray:
    return np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)


def letter_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end bytes of the maximal runs of A-Z, a-z and U+00C0 to U+00FF; none spans two texts."""
    inside = LETTERS[data] | (data == LATIN)
    inside[1:] |= data[:-1] == LATIN
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before, after = np.concatenate(([False], inside)), np.concatenate((inside, [False]))
    return np.flatnonzero(after & (~before | edge)), np.flatnonzero(before & (~after | edge))


def cut_out(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """data[start:end] of every pair as one text column."""
    sizes = end - start
    offsets = np.concatenate(([0], np.cumsum(sizes)))
    places = np.arange(offsets[-1]) + np.repeat(start - offsets[:-1], sizes)
    return pa.LargeStringArray.from_buffers(len(sizes), pa.py_buffer(offsets), pa.py_buffer(data[places])).cast(pa.string())


def _count_words(min_chars: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 0, 1 << 22):
                data, offsets = text_bytes(part.column(0))
                start, end = letter_runs(data, offsets)
                chars = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
                long = chars[end] - chars[start] >= min_chars
                start, end, data = start[long], end[long], ascii_lower(data)
                _, first, n = np.unique(span_hashes(data.astype(np.uint64), start, end), return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([cut_out(data, start[first], end[first]), pa.array(n)], ["word", "n"])
    return count


def word_counts(docs: DataFrame, text_col: str = "text", min_chars: int = 7, min_count: int = 2) -> DataFrame:
    """(word, n) for every word of at least min_chars letters that occurs at least min_count times.

    A word is a maximal run of A-Z, a-z and U+00C0 to U+00FF, with A-Z in lower case. Null and empty
    texts have none.
    """
    counted = docs.select(F.col(text_col).cast("string")).mapInArrow(_count_words(min_chars), "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


class Acceptors:
    """Minimal acceptors that share their states.

    Every state knows how many words it accepts, so a path gives the place of its word in the sorted
    list: `arcs[state]` maps a letter to the next state and to the number of words before that arc.
    """

    def __init__(self) -> None:
        self.arcs: list[dict[str, tuple[int, int]]] = []
        self.size: list[int] = []
        self.final: list[bool] = []
        self._known: dict[tuple, int] = {}

    def _state(self, final: bool, arcs: list[tuple[str, int]]) -> int:
        kind = (final, *arcs)
        if kind not in self._known:
            self._known[kind] = len(self.arcs)
            placed, before = {}, int(final)
            for letter, target in arcs:
                placed[letter] = target, before
                before += self.size[target]
            self.arcs.append(placed)
            self.size.append(before)
            self.final.append(final)
        return self._known[kind]

    def build(self, words: list[str]) -> int:
        """The first state of an acceptor of distinct words in ascending order."""
        path: list[tuple[bool, list[tuple[str, int]]]] = [(False, [])]
        last = ""

        def close(depth: int) -> None:
            while len(path) > depth:
                state = self._state(*path.pop())
                path[-1][1].append((last[len(path) - 1], state))

        for word in words:
            shared = 0
            for a, b in zip(last, word):
                if a != b:
                    break
                shared += 1
            close(shared + 1)
            path += [(False, []) for _ in word[shared:]]
            path[-1] = True, path[-1][1]
            last = word
        close(1)
        return self._state(*path[0])

    def common(self, p: int, q: int, i: int, j: int) -> Iterator[tuple[int, int]]:
        """Places of the words that both states accept, counted from i and j."""
        stack = [(p, q, i, j)]
        while stack:
            p, q, i, j = stack.pop()
            if p == q:
                yield from zip(range(i, i + self.size[p]), range(j, j + self.size[p]))
                continue
            if self.final[p] and self.final[q]:
                yield i, j
            ours, theirs = self.arcs[p], self.arcs[q]
            for letter in ours.keys() & theirs.keys():
                (a, x), (b, y) = ours[letter], theirs[letter]
                stack.append((a, b, i + x, j + y))

    def replaced(self, root: int) -> Iterator[tuple[int, int]]:
        """Places of all pairs of words that differ by one replaced letter, each pair once."""
        stack = [(root, 0)]
        while stack:
            state, at = stack.pop()
            arcs = list(self.arcs[state].values())
            for k, (a, x) in enumerate(arcs):
                if self.size[a] > 1:
                    stack.append((a, at + x))
                for b, y in arcs[k + 1:]:
                    yield from self.common(a, b, at + x, at + y)

    def inserted(self, root: int, longer: int) -> Iterator[tuple[int, int]]:
        """Places of all pairs in which the second word has one letter more, each pair once.

        Of equal neighbours the last one counts as inserted, so the next letter is another one.
        """
        stack = [(root, longer, 0, 0)]
        while stack:
            p, q, i, j = stack.pop()
            ours, theirs = self.arcs[p], self.arcs[q]
            for letter, (b, y) in theirs.items():
                if letter in ours:
                    a, x = ours[letter]
                    stack.append((a, b, i + x, j + y))
                if self.final[p] and self.final[b]:
                    yield i, j + y
                for following in ours.keys() & self.arcs[b].keys():
                    if following != letter:
                        (a, x), (c, z) = ours[following], self.arcs[b][following]
                        yield from self.common(a, c, i + x, j + y + z)


def _near_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of near words within each group of rows(chars, backwards, half, longer, rest, n).

    Rows come sorted. A group shares its first or last half, and `rest` is read away from that half.
    """
    def rows():
        for batch in batches:
            yield from zip(*(column.to_pylist() for column in batch.columns))

    def flushed(found):
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), (pa.string(), pa.int64()) * 2)],
                                          ["word", "n", "near", "near_n"])

    found: list[tuple[str, int, str, int]] = []
    for (chars, backwards, half), group in groupby(rows(), itemgetter(0, 1, 2)):
        short: list[tuple[str, int]] = []
        long: list[tuple[str, int]] = []
        for row in group:
            (long if row[3] else short).append(row[4:])
        if not short or len(short) + len(long) < 2:
            continue
        acceptors = Acceptors()
        root = acceptors.build([rest for rest, _ in short])
        pairs = [(short[i], short[j]) for i, j in acceptors.replaced(root)]
        if long:
            pairs += [(short[i], long[j]) for i, j in acceptors.inserted(root, acceptors.build([rest for rest, _ in long]))]
        for (a, n), (b, m) in pairs:
            a, b = (a[::-1] + half, b[::-1] + half) if backwards else (half + a, half + b)
            if not backwards or a[:chars // 2] != b[:chars // 2]:  # else the groups of first halves have the pair
                found += [(a, n, b, m), (b, m, a, n)]
        if len(found) > 50_000:
            yield flushed(found)
            found = []
    if found:
        yield flushed(found)


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, near, near_n) for all pairs of words(word, n) that are one edit apart, in both directions.

    An edit inserts, deletes or replaces one character. Of a pair whose shorter word has c characters,
    either the first c // 2 characters are equal, or the others are. So words are grouped by both
    halves, and in each group the acceptor of its shorter words is composed with the edit and with the
    acceptors of its words. A group is read from the half that it shares, which is its initial state.
    """
    chars = F.length("word")

    def halves(c):
        first = F.floor(c / 2).cast("int")
        return [F.struct(c.alias("chars"), F.lit(False).alias("backwards"), F.left("word", first).alias("half"),
                         F.substring("word", first + 1, chars).alias("rest")),
                F.struct(c.alias("chars"), F.lit(True).alias("backwards"), F.right("word", c - first).alias("half"),
                         F.reverse(F.left("word", chars - c + first)).alias("rest"))]

    keys = ["chars", "backwards", "half"]
    grouped = (words.select("n", chars.alias("own"), F.explode(F.array(*halves(chars), *halves(chars - 1))).alias("part"))
               .select("part.chars", "part.backwards", "part.half", (F.col("own") - F.col("part.chars")).alias("longer"), "part.rest", "n")
               .where("chars > 0").repartition(*keys).sortWithinPartitions(*keys, "longer", "rest"))
    return grouped.mapInArrow(_near_words, "word string, n long, near string, near_n long")


def spelling_variants(words: DataFrame, ratio: int = 10) -> DataFrame:
    """Every word of words(word, n) with the far more frequent word that it is a variant of.

    A word's form is its most frequent near word (see near_words; the first in code-point order among
    equals), if that occurs at least `ratio` times as often. Its root is found by following forms to
    the last. Returns word, form, root, n, n_near (how many near words it has) and form_n; form and
    form_n are null if there is none, and the root is then the word itself.

    Rows that repeat a word are added up; null and empty words are left out. An empty table gives no
    rows. Each step to a form multiplies the frequency, so there are few steps, and following doubles
    their length every time. ratio must be at least 2.
    """
    words = stored(words.where(F.length("word") > 0).groupBy("word").agg(F.sum("n").alias("n")), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near", "near_n")).alias("best")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    is_form = F.col("best.near_n") >= ratio * F.col("n")
    variants = stored(words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(is_form, F.col("best.near")).alias("form"),
        F.when(is_form, F.col("best.near_n")).alias("form_n")), "variants")

    roots = variants.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"),
                                                                  F.col("next").isNotNull().alias("moved")), "roots")
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            break
    return variants.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
