"""Language identification by unigram piece models, summed over every segmentation of a word."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.tables import labelled_sample
from ledgerlake.llm.textarrays import slices

MARK = "▁"
#: Runs of letters, and of signs that Python counts as word characters although they are neither letters nor
#: digits, like fractions. A pattern without these signs would take many times as long.
RUN = re.compile(r"[^\W\d_]+")
#: Longer words are scored in parts of this many characters, which keeps sums within doubles.
PART_CHARS = 24
TABLE_ROWS = 1 << 19
UNKNOWN = "und"


class PieceLookup:
    """Finds the pieces of a vocabulary in many strings of one length at once, by hash."""

    def __init__(self, pieces: list[str]):
        self.size = len(pieces)
        self.longest = max(map(len, pieces), default=1)
        keys = np.array([self._hashes(self._codes([p]), len(p))[-1][0, 0] for p in pieces], np.uint64)
        ids = np.arange(len(pieces))
        self.tables = []
        while len(ids):  # pieces that share a slot with another one go to the next table
            slot, first = np.unique(keys >> np.uint64(46), return_index=True)
            table = np.zeros(1 << 18, np.uint64), np.zeros(1 << 18, np.int64)
            table[0][slot], table[1][slot] = keys[first], ids[first]
            self.tables.append(table)
            keys, ids = np.delete(keys, first), np.delete(ids, first)

    @staticmethod
    def _codes(parts: list[str]) -> np.ndarray:
        return np.frombuffer("".join(parts).encode("utf-32-le"), np.uint32).reshape(len(parts), -1)

    @staticmethod
    def _hashes(codes: np.ndarray, longest: int) -> list[np.ndarray]:
        rolled, found = np.zeros(codes.shape, np.uint64), []
        for size in range(1, min(longest, codes.shape[1]) + 1):
            rolled = (rolled[:, :codes.shape[1] - size + 1] + codes[:, size - 1:]) * np.uint64(0x9E3779B97F4A7C15)
            rolled ^= rolled >> np.uint64(31)
            found.append(rolled)
            rolled = rolled[:, :-1]
        return found

    def places(self, parts: list[str]) -> list[np.ndarray]:
        """For each piece length from 1: the piece at every place of every part.

        `size` stands for a single character that is no piece, and size + 1 for no piece.
        """
        result = []
        for hashes in self._hashes(self._codes(parts), self.longest):
            found = np.full(hashes.shape, self.size + bool(result))
            for keys, ids in self.tables:
                slot = (hashes >> np.uint64(46)).astype(np.int64)
                found = np.where(keys[slot] == hashes, ids[slot], found)
            result.append(found)
        return result


class LanguageModel:
    """Per-language probabilities of the pieces of a fixed vocabulary."""

    def __init__(self, pieces: list[str], languages: list[str], words: list[Counter], smoothing: float = 0.05):
        self.lookup, self.languages = PieceLookup(pieces), languages
        self.clear()
        # Expected piece counts start from equal chances for all pieces, and are refined once.
        self.chances = np.full((len(pieces) + 2, max(1, len(languages))), 1 / (len(pieces) + 1))
        self.chances[-1] = 0
        for _ in range(2 if languages else 0):
            counts = np.stack([self._expected_counts(w, i) for i, w in enumerate(words)], 1) + smoothing
            self.chances = np.concatenate((counts / counts.sum(0), np.zeros((1, len(languages)))))

    def __getstate__(self):
        return self.__dict__ | {"known": {}, "scores": self.scores[:0]}

    def clear(self) -> None:
        self.known: dict[str, int] = {}
        self.scores = np.zeros((0, max(1, len(self.languages))))

    def _sums(self, places: list[np.ndarray], chances: np.ndarray) -> np.ndarray:
        """Forward sums: [part, place, language] is the chance of all segmentations up to there."""
        count, length = places[0].shape
        sums = np.zeros((count, length + 1, chances.shape[1]))
        sums[:, 0] = 1
        for stop in range(1, length + 1):
            for size, pieces in enumerate(places[:stop], 1):
                sums[:, stop] += sums[:, stop - size] * chances[pieces[:, stop - size]]
        return sums

    def _expected_counts(self, words: Counter, language: int) -> np.ndarray:
        """How often each piece occurs in the words, over all segmentations by their chance."""
        parts = Counter()
        for word, n in words.items():
            for part in _parts(word):
                parts[part] += n
        total, chances = np.zeros(len(self.chances)), self.chances[:, language:language + 1]
        for group in _by_length(list(parts)):
            places = self.lookup.places(group)
            before = self._sums(places, chances)[:, :, 0]
            after = self._sums([p[:, ::-1] for p in places], chances)[:, ::-1, 0]
            times = np.fromiter((parts[t] for t in group), float, len(group)) / before[:, -1]
            for size, pieces in enumerate(places, 1):
                share = before[:, :-size] * chances[pieces, 0] * after[:, size:] * times[:, None]
                total += np.bincount(pieces.ravel(), share.ravel(), len(total))
        return total[:-1]

    def _learn(self, words: list[str]) -> None:
        parts = [_parts(w) for w in words]
        logs = {}
        for group in _by_length(list({p for of in parts for p in of})):
            logs |= zip(group, np.log(self._sums(self.lookup.places(group), self.chances)[:, -1]))
        self.known.update(zip(words, range(len(self.known), len(self.known) + len(words))))
        self.scores = np.concatenate((self.scores, [logs[of[0]] if len(of) == 1 else sum(map(logs.get, of)) for of in parts]))

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text, and its probability with equal priors."""
        if len(self.known) > TABLE_ROWS:
            self.clear()
        words = [letter_runs(t.lower()) for t in texts]
        new = list({w for of in words for w in of} - self.known.keys())
        if new:
            self._learn(new)
        labels, chances = [UNKNOWN] * len(texts), np.zeros(len(texts))
        for i, of in enumerate(words if self.languages else []):
            if of:
                total = self.scores[[self.known[w] for w in of]].sum(0)
                best = int(total.argmax())
                labels[i], chances[i] = self.languages[best], 1 / np.exp(total - total[best]).sum()
        return labels, chances


def letter_runs(text: str) -> list[str]:
    """The longest runs of letters."""
    runs = RUN.findall(text)
    if text.isascii() or "".join(runs).isalpha():
        return runs
    return [w for run in runs for w in ([run] if run.isalpha() else "".join(c if c.isalpha() else " " for c in run).split())]


def _parts(word: str) -> list[str]:
    marked = MARK + word
    return [marked[i:i + PART_CHARS] for i in range(0, len(marked), PART_CHARS)]


def _by_length(parts: list[str], most: int = 1 << 13) -> Iterator[list[str]]:
    """The parts in groups of one length, at most `most` in each."""
    parts.sort(key=len)
    for _, group in groupby(parts, len):
        yield from iter(lambda: list(islice(group, most)), [])


def train_languages(docs: DataFrame, model_path: str, max_texts: int = 500, id_col: str = "doc_id",
                    text_col: str = "text", label_col: str = "lang") -> LanguageModel:
    """Learn piece probabilities from about max_texts documents of each language, chosen by a hash of the id.

    model_path names a SentencePiece model, of which the pieces of letters without capitals are used. Rows without
    a text or a language are left out. Without any, every text is of unknown language.
    """
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=model_path)
    pieces = [p for p in map(library.id_to_piece, range(library.vocab_size()))
              if p.removeprefix(MARK).isalpha() and p == p.lower()]
    usable = docs.where(F.col(text_col).isNotNull())
    rows = (labelled_sample(usable.select(id_col, F.col(text_col).alias("sample_text")), usable.select(id_col, label_col),
                            label_col, id_col, max_texts).select(label_col, "sample_text").collect())
    words: dict[str, Counter] = {}
    for language, text in rows:
        words.setdefault(language, Counter()).update(letter_runs(text.lower()))
    return LanguageModel(pieces, sorted(words), [words[k] for k in sorted(words)])


def identify_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id_col, lang_pred and score for every row; texts that are null or have no letter are `und` with score 0.

    Repeated rows and null ids come back as they are; other columns are ignored. An empty table gives no rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (s for b in batches for s in slices(b, 1)):
            labels, scores = shared.value.predict(pc.fill_null(part.column(1), "").to_pylist())
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(labels, pa.string()), pa.array(scores)],
                                             [id_col, "lang_pred", "score"])

    return (docs.select(id_col, F.col(text_col).cast("string"))
            .mapInArrow(run, f"`{id_col}` {dict(docs.dtypes)[id_col]}, lang_pred string, score double"))
