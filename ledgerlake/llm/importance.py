"""Importance resampling: keep documents that look drawn from a target collection."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.tables import stored
from ledgerlake.llm.textarrays import gram_hashes, slices

TOKEN = re.compile(r"\w+|[^\w\s]+")
#: Buckets of the gram models for a corpus of BASE_TEXTS texts or fewer.
BASE_BUCKETS, BASE_TEXTS = 1 << 14, 1 << 13
TABLE_ROWS = 1 << 20
BINS = 1000


class _TokenHashes(dict):
    def __missing__(self, token: str) -> int:
        value = self[token] = xxhash.xxh64_intdigest(token)
        return value


def buckets_for(texts: int) -> int:
    """Buckets for a corpus of this many texts: distinct grams grow about with the square root of its size."""
    return int(BASE_BUCKETS * max(1.0, texts / BASE_TEXTS) ** 0.5)


def _grams(texts: list[str], known: _TokenHashes, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and bucket of every word and every pair of neighbouring words."""
    if len(known) > TABLE_ROWS:
        known.clear()
    tokens = [TOKEN.findall(t.lower()) for t in texts]
    sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
    hashes = np.fromiter((known[t] for of in tokens for t in of), np.uint64, int(sizes.sum()))
    row = np.repeat(np.arange(len(texts)), sizes)
    pairs = gram_hashes(hashes, 2)[row[:-1] == row[1:]] if len(row) > 1 else hashes[:0]
    pair_row = row[:-1][row[:-1] == row[1:]]
    return np.concatenate((row, pair_row)), (np.concatenate((hashes, pairs)) % np.uint64(buckets)).astype(np.int64)


def _count_grams(texts: DataFrame, buckets: int) -> np.ndarray:
    """How often each bucket occurs in a one-column table of texts; each partition sends one row per bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, known = np.zeros(buckets, np.int64), _TokenHashes()
        for part in (s for b in batches for s in slices(b, 0)):
            total += np.bincount(_grams(pc.fill_null(part.column(0), "").to_pylist(), known, buckets)[1], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"bucket": used, "n": total[used]})

    counts = np.zeros(buckets)
    found = texts.mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return counts


def _kth_largest(values: DataFrame, k: int) -> float:
    """The k-th largest number of a one-column table, by counting within ever narrower bins."""
    name = values.columns[0]
    low, high = values.agg(F.min(name), F.max(name)).first()
    while high > low:
        width = (high - low) / BINS
        place = F.least(F.floor((F.col(name) - low) / width), F.lit(BINS - 1))
        inside = values.where(F.col(name).between(low, high))
        bins = inside.groupBy(place.alias("place")).agg(F.count("*").alias("n"), F.min(name), F.max(name)).collect()
        for _, n, least, most in sorted(bins, reverse=True):
            if k <= n:
                break
            k -= n
        if k == 1:
            return most
        if n == k:
            return least
        low, high = least, most
    return low


def resample(docs: DataFrame, target_ids: DataFrame, keep_share: float, max_targets: int = 10_000, seed: int = 42,
             buckets: int | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id_col, log_weight, draw and kept.

    Two generative models over hashed words and word pairs are compared: one of all documents, and
    one of those in target_ids, a one-column table of ids. log_weight is the log of a text's
    likelihood under the second over that under the first. draw adds Gumbel noise that a hash of
    id and seed fixes, and the keep_share of all rows with the largest draws are kept. That equals
    sampling without replacement by weight. Rows that tie with the last one kept stay too.

    Both models have `buckets` counts; unless given, their number follows that of the texts.
    The target model uses a sample of about max_targets ids, chosen by hash; the other counts all
    texts. Null texts and texts without words have log_weight 0, and without targets all weights
    are 0. Repeated rows share a draw, and null ids count as one id. An empty table gives no rows.
    """
    targets = target_ids.toDF("target").where("target is not null")
    share = max_targets / max(1, targets.count())
    uniform = lambda column, salt: (F.pmod(F.xxhash64(column, F.lit(salt)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    few = targets.where(uniform(F.col("target"), seed + 1) < share).limit(2 * max_targets)
    text = F.col(text_col).cast("string").alias("text")
    buckets = buckets or buckets_for(docs.count())
    good = _count_grams(docs.join(F.broadcast(few), F.col(id_col) == F.col("target"), "left_semi").select(text), buckets)
    everything = _count_grams(docs.select(text), buckets)
    ratio = np.zeros(buckets)
    if good.any():
        ratio = np.log((good + 1) / (good.sum() + buckets)) - np.log((everything + 1) / (everything.sum() + buckets))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _TokenHashes()
        for part in (s for b in batches for s in slices(b, 1)):
            row, bucket = _grams(pc.fill_null(part.column(1), "").to_pylist(), known, buckets)
            total = np.bincount(row, ratio[bucket], part.num_rows)
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(total)], [id_col, "log_weight"])

    kind = dict(docs.dtypes)[id_col]
    weights = docs.select(id_col, text).mapInArrow(run, f"`{id_col}` {kind}, log_weight double")
    noise = -F.log(-F.log(uniform(F.col(id_col), seed)))
    drawn = stored(weights.withColumn("draw", F.col("log_weight") + noise), "draws")
    size = drawn.count()
    keep = round(keep_share * size)
    least = _kth_largest(drawn.select("draw"), keep) if keep else float("inf")
    return drawn.withColumn("kept", F.col("draw") >= least)
