"""Toxicity scores from subword-bag embeddings, so misspelt words share their parts' vectors."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.tables import labelled_sample
from ledgerlake.llm.textarrays import slices

WORD = re.compile(r"[^\W\d_]+")
GRAM_SIZES = (3, 4, 5)
BUCKETS = 1 << 18
TABLE_ROWS = 1 << 20
STRONGEST = 3


def _subwords(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of the character n-grams of every <word>, and where each word's begin."""
    marked = [f"<{w}>" for w in words]
    codes = np.frombuffer("".join(marked).encode("utf-32-le"), np.uint32).astype(np.uint64)
    sizes = np.fromiter(map(len, marked), np.int64, len(marked))
    word = np.repeat(np.arange(len(words)), sizes)
    buckets, owners = [], []
    rolled = np.zeros(len(codes), np.uint64)
    for size in range(1, max(GRAM_SIZES) + 1):
        count = len(codes) - size + 1
        if count <= 0:
            break
        rolled = (rolled[:count] + codes[size - 1:]) * np.uint64(0x9E3779B97F4A7C15)
        rolled ^= rolled >> np.uint64(29)
        if size in GRAM_SIZES:
            inside = word[:count] == word[size - 1:]
            buckets.append((rolled[inside] >> np.uint64(11)) % np.uint64(BUCKETS))
            owners.append(word[:count][inside])
    owner = np.concatenate(owners)
    order = np.argsort(owner, kind="stable")
    return np.concatenate(buckets)[order].astype(np.int64), np.searchsorted(owner[order], np.arange(len(words) + 1))


def _fit_words(words: list[str], toxic: np.ndarray, clean: np.ndarray, dimensions: int = 8, steps: int = 40,
               rate: float = 0.1) -> np.ndarray:
    """Train embeddings and a softmax layer together; returns each subword's share of the log-odds.

    toxic and clean say which share of the texts of each label hold the word. A word's embedding
    is the average of its subword vectors, and the layer is linear, so the two multiply into one
    number per subword.
    """
    one_text = toxic[toxic > 0].min(initial=1.0)
    toxic, clean = toxic + one_text, clean + one_text  # a word met once says little
    grams, bounds = _subwords(words)
    used, grams = np.unique(grams, return_inverse=True)
    sizes = np.diff(bounds)
    share = np.repeat(1 / sizes, sizes)
    rng = np.random.default_rng(0)
    vectors, layer = rng.normal(0, 0.1, (dimensions, len(used))), rng.normal(0, 1, dimensions)
    moments = [[np.zeros_like(p), np.zeros_like(p)] for p in (vectors, layer)]
    scale = 1 / (toxic.sum() + clean.sum())
    for step in range(1, steps + 1):
        bags = np.stack([np.add.reduceat(v[grams] * share, bounds[:-1]) for v in vectors])
        odds = layer @ bags
        error = ((toxic + clean) / (1 + np.exp(-odds)) - toxic) * scale
        spread = np.bincount(grams, np.repeat(error, sizes) * share, len(used))
        slopes = np.outer(layer, spread) + 1e-8 * vectors, bags @ error + 1e-6 * layer
        for param, slope, (mean, square) in zip((vectors, layer), slopes, moments):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope ** 2 - square)
            param -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-12)
    weights = np.zeros(BUCKETS, np.float32)
    weights[used] = layer @ vectors
    return weights


def _sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of values between each two bounds; empty ranges give 0."""
    total = np.concatenate(([0.0], np.cumsum(values)))
    return total[bounds[1:]] - total[bounds[:-1]]


def _fit_texts(texts: list[str], toxic: np.ndarray, dimensions: int = 8, steps: int = 40, rate: float = 1.0) -> np.ndarray:
    """Train embeddings and a softmax layer on whole texts; returns each subword's share of the log-odds.

    A text's embedding is the average of those of all its words. Both labels weigh the same.
    """
    place: dict[str, int] = {}
    bags = [Counter(WORD.findall(t.lower())) for t in texts]
    word = np.array([place.setdefault(w, len(place)) for bag in bags for w in bag])
    bounds = np.cumsum([0, *map(len, bags)])
    share = np.array([n / bag.total() for bag in bags for n in bag.values()])
    text = np.repeat(np.arange(len(texts)), np.diff(bounds))
    grams, ends = _subwords(list(place))
    used, grams = np.unique(grams, return_inverse=True)
    sizes = np.diff(ends)
    weight = np.where(toxic, 0.5 / max(1, toxic.sum()), 0.5 / max(1, (1 - toxic).sum()))
    rng = np.random.default_rng(0)
    vectors, layer, offset = rng.normal(0, 0.1, (dimensions, len(used))), rng.normal(0, 1, dimensions), 0.0
    moments = [[np.zeros_like(p), np.zeros_like(p)] for p in (vectors, layer)]
    for step in range(1, steps + 1):
        odds = _sums(share * (_sums((layer @ vectors)[grams], ends) / sizes)[word], bounds) + offset
        error = (1 / (1 + np.exp(-np.clip(odds, -30, 30))) - toxic) * weight
        by_word = np.bincount(word, share * error[text], len(place)) / sizes
        spread = np.bincount(grams, np.repeat(by_word, sizes), len(used))
        slopes = np.outer(layer, spread) + 1e-5 * vectors, vectors @ spread + 1e-6 * layer
        for param, slope, (mean, square) in zip((vectors, layer), slopes, moments):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope ** 2 - square)
            param -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-12)
        offset -= rate * error.sum()
    weights = np.zeros(BUCKETS, np.float32)
    weights[used] = layer @ vectors
    return weights


class ToxicityModel:
    """Scores texts by the average of all their words and by their most toxic words.

    The more words a text has, the stronger its strongest ones are by chance, so their number counts too.
    """

    def __init__(self, word_weights: np.ndarray, text_weights: np.ndarray):
        self.word_weights, self.text_weights = word_weights, text_weights
        self.slope, self.offset = np.zeros(4), 0.0
        self.strength: dict[str, float] = {}
        self.part: dict[str, float] = {}

    def __getstate__(self):
        return self.__dict__ | {"strength": {}, "part": {}}

    def _features(self, texts: list[str]) -> np.ndarray:
        """Log-odds of the strongest word, the mean of the STRONGEST distinct ones, the average
        over the whole text, and the logarithm of the number of distinct words."""
        words = [WORD.findall(t.lower()) for t in texts]
        distinct = [set(of) for of in words]
        if len(self.strength) > TABLE_ROWS:
            self.strength.clear()
            self.part.clear()
        new = list(set().union(*distinct) - self.strength.keys())
        if new:
            grams, bounds = _subwords(new)
            for known, weights in ((self.strength, self.word_weights), (self.part, self.text_weights)):
                known.update(zip(new, (np.add.reduceat(weights[grams], bounds[:-1]) / np.diff(bounds)).tolist()))
        result = np.tile([-10.0, -10.0, 0.0, 0.0], (len(texts), 1))
        for i, (of, once) in enumerate(zip(words, distinct)):
            if of:
                top = sorted(map(self.strength.__getitem__, once))[-STRONGEST:]
                result[i] = top[-1], sum(top) / len(top), sum(map(self.part.__getitem__, of)) / len(of), np.log1p(len(once))
        result[:, :2] = np.clip(result[:, :2], -10, 10)
        return result

    def calibrate(self, texts: list[str], toxic: np.ndarray) -> None:
        """Fit the features to labelled texts that the weights have not seen."""
        features = self._features(texts)
        middle, spread = features.mean(0), np.maximum(features.std(0), 0.01)
        x = np.column_stack(((features - middle) / spread, np.ones(len(texts))))
        coefficients = np.zeros(x.shape[1])
        for _ in range(50):
            p = 1 / (1 + np.exp(-np.clip(x @ coefficients, -30, 30)))
            slope = x.T @ (p - toxic) + 0.1 * coefficients
            bend = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(coefficients))
            coefficients -= np.clip(np.linalg.solve(bend, slope), -1, 1)
        self.slope = coefficients[:-1] / spread
        self.offset = coefficients[-1] - middle @ self.slope

    def score(self, texts: list[str]) -> np.ndarray:
        """Probability that each text is toxic; a text without words gets the lowest evidence."""
        return 1 / (1 + np.exp(-np.clip(self._features(texts) @ self.slope + self.offset, -30, 30)))


def fit_model(clean: list[str], toxic: list[str]) -> ToxicityModel:
    """A model of example texts; every third one is kept back to calibrate the scores."""
    samples = clean, toxic
    seen = [[t for i, t in enumerate(texts) if i % 3] for texts in samples]
    counts = [Counter(w for t in texts for w in set(WORD.findall(t.lower()))) for texts in seen]
    words = sorted(counts[0].keys() | counts[1].keys())
    model = ToxicityModel(np.zeros(BUCKETS, np.float32), np.zeros(BUCKETS, np.float32))
    if words:
        clean_share, toxic_share = (np.array([c[w] for w in words], float) / len(s) for c, s in zip(counts, samples))
        model.word_weights = _fit_words(words, toxic_share, clean_share)
        model.text_weights = _fit_texts(seen[0] + seen[1], np.repeat([0.0, 1.0], [len(seen[0]), len(seen[1])]))
    held = [texts[::3] for texts in samples]
    model.calibrate(held[0] + held[1], np.repeat([0.0, 1.0], [len(held[0]), len(held[1])]))
    return model


def train_toxicity(docs: DataFrame, labels: DataFrame, max_texts: int = 2000, id_col: str = "doc_id",
                   text_col: str = "text", label_col: str = "toxic") -> ToxicityModel:
    """Fit a model to a sample of about max_texts documents of each label (0 or 1), chosen by a hash of the id.

    labels holds id_col and label_col. Rows with a null text or label are left out. A third of the
    sample is kept back to calibrate the scores. Without texts of both labels every text scores
    below 0.5.
    """
    texts = docs.select(id_col, F.col(text_col).alias("sample_text")).where("sample_text is not null")
    rows = (labelled_sample(texts, labels.where(F.col(label_col).isin(0, 1)), label_col, id_col, max_texts)
            .select(label_col, "sample_text").collect())
    samples = [sorted(r[1] for r in rows if r[0] == label) for label in (0, 1)]
    if min(map(len, samples)) < 2:
        model = ToxicityModel(np.zeros(BUCKETS, np.float32), np.zeros(BUCKETS, np.float32))
        model.offset = -1.0
        return model
    return fit_model(*samples)


def toxicity_scores(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id_col and score, from 0 to 1, for every row of docs; a null text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (s for b in batches for s in slices(b, 1)):
            scores = shared.value.score(pc.fill_null(part.column(1), "").to_pylist())
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(scores)], [id_col, "score"])

    return (docs.select(id_col, F.col(text_col).cast("string"))
            .mapInArrow(run, f"`{id_col}` {dict(docs.dtypes)[id_col]}, score double"))


def without_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.5, text_col: str = "text") -> DataFrame:
    """The rows of docs, with all their columns, that score below threshold."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (s for b in batches for s in slices(b, b.schema.get_field_index(text_col))):
            yield part.filter(pa.array(shared.value.score(pc.fill_null(part.column(text_col), "").to_pylist()) < threshold))

    return docs.mapInArrow(run, docs.schema)
