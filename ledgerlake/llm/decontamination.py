"""Benchmark items that occur in documents, found by size-partitioned MinHash containment."""

from __future__ import annotations

import re
from collections.abc import Iterator
from fractions import Fraction
from hashlib import sha256
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.textarrays import Words, slices, span_hashes, text_bytes, words_of

#: Words are runs of letters, digits and non-ASCII characters.
WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
PARTS = np.array([WORD.match(bytes([b])) is None for b in range(256)])
#: Benchmark characters that are broadcast at once; a longer benchmark takes several scans.
BLOCK_CHARS = 8 << 20


def _shingles(text: bytes, size: int) -> set[bytes]:
    """Every `size` consecutive words."""
    words = WORD.findall(text)
    return {b" ".join(words[i:i + size]) for i in range(len(words) - size + 1)}


def _shingle_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every shingle."""
    start = np.flatnonzero(np.arange(len(words.hash)) + size <= np.searchsorted(words.row, words.row, side="right"))
    return words.row[start], span_hashes(words.hash, start, start + size)


class BenchmarkIndex:
    """MinHash signatures of benchmark items, long enough that no containing document is missed.

    Items are partitioned by their number of shingles, in powers of two. If a document contains
    the share `threshold` of an item's shingles, it lacks at most the rest. So any set of one
    more shingle than that has a member in the document. Each item's signature is the set of its
    smallest hashes, as many as the largest item of its partition needs.

    An item of fewer words than a shingle has is one shingle of its own length, and is looked up among
    the documents' shingles of that length.
    """

    def __init__(self, texts: list[str], shingle_words: int, threshold: float):
        self.share = Fraction(str(threshold))
        folded = pc.utf8_lower(pa.array([t or "" for t in texts], pa.large_string()))
        raw = folded.cast(pa.large_binary()).to_pylist()
        words = words_of(*text_bytes(folded), PARTS)
        self.sizes = np.minimum(np.bincount(words.row, minlength=len(texts)), shingle_words)
        self.items = [_shingles(t, size) if size else set() for t, size in zip(raw, self.sizes.tolist())]
        counts = np.array([len(s) for s in self.items], np.int64)
        classes = np.frexp(counts)[1]
        self.tables: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for size in sorted(set(self.sizes[self.sizes > 0].tolist())):
            row, hashes = _shingle_hashes(words, size)
            signatures, owners = [], []
            for i in np.flatnonzero(self.sizes == size).tolist():
                largest = int(counts[(classes == classes[i]) & (self.sizes == size)].max())
                length = largest - ceil(self.share * largest) + 1
                signatures.append(np.unique(hashes[np.searchsorted(row, i):np.searchsorted(row, i, side="right")])[:length])
                owners.append(np.full(len(signatures[-1]), i))
            keys, owner = np.concatenate(signatures), np.concatenate(owners)
            order = np.argsort(keys, kind="stable")
            self.tables[size] = keys[order], owner[order]

    def matches(self, texts: pa.Array) -> list[tuple[int, int, int]]:
        """(row, item, shared shingles) wherever a text contains enough of an item."""
        folded = pc.utf8_lower(pc.fill_null(texts, "").cast(pa.large_string()))
        data, offsets = text_bytes(folded)
        words, found = words_of(data, offsets, PARTS), []
        for size, (keys, owner) in self.tables.items():
            row, hashes = _shingle_hashes(words, size)
            begin = np.searchsorted(keys, hashes)
            hit = np.flatnonzero(keys[np.minimum(begin, len(keys) - 1)] == hashes)
            candidates = {(int(row[i]), int(item)) for i in hit
                          for item in owner[begin[i]:np.searchsorted(keys, hashes[i], side="right")]}
            of, shingles = None, set()
            for r, item in sorted(candidates):
                if r != of:
                    of, shingles = r, _shingles(data[offsets[r]:offsets[r + 1]].tobytes(), size)
                shared = len(self.items[item] & shingles)
                if shared >= self.share * len(self.items[item]):
                    found.append((r, item, shared))
        return found


def _indexes(items: DataFrame, text_col: str, shingle_words: int, threshold: float):
    """(texts, broadcast index) for each block of the benchmark's distinct texts; a block's size is bounded."""
    texts = items.where(F.length(text_col) > 0).select(F.col(text_col).alias("text")).distinct()
    total = texts.agg(F.sum(F.length("text").cast("long"))).first()[0] or 0
    blocks = 1 + total // BLOCK_CHARS
    for block in range(blocks):
        rows = [r[0] for r in texts.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()]
        if rows:
            yield rows, items.sparkSession.sparkContext.broadcast(BenchmarkIndex(rows, shingle_words, threshold))


def benchmark_matches(docs: DataFrame, items: DataFrame, shingle_words: int = 5, threshold: float = 0.8,
                      id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id",
                      item_text_col: str = "text") -> DataFrame:
    """One row per document and benchmark item in it: id_col, item_id_col, shared, shingles, containment.

    Texts are lower-cased and cut into words of letters and digits, so case and punctuation do not
    hide a copy. An item is in a document if at least `threshold` of its distinct shingles are.
    An item of fewer than shingle_words words is in every document that holds its words in a row. Null
    and wordless texts match nothing. Repeated rows each give their own matches; ids may be null. Other
    columns are ignored. Empty tables give no rows.
    """
    schema = f"id {dict(docs.dtypes)[id_col]}, digest binary, shared int, shingles int, containment double"
    found_all = docs.sparkSession.createDataFrame([], schema)
    for texts, index in _indexes(items, item_text_col, shingle_words, threshold):
        def run(batches: Iterator[pa.RecordBatch], index=index,
                digests=[sha256(t.encode()).digest() for t in texts]) -> Iterator[pa.RecordBatch]:
            for part in (s for b in batches for s in slices(b, 1)):
                found = index.value.matches(part.column(1))
                rows, items_found, shared = (list(x) for x in zip(*found)) if found else ([], [], [])
                sizes = [len(index.value.items[i]) for i in items_found]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(rows, pa.int64())), pa.array([digests[i] for i in items_found], pa.binary()),
                     pa.array(shared, pa.int32()), pa.array(sizes, pa.int32()),
                     pa.array([a / b for a, b in zip(shared, sizes)], pa.float64())],
                    ["id", "digest", "shared", "shingles", "containment"])

        found_all = found_all.union(docs.select(id_col, F.col(text_col).cast("string")).mapInArrow(run, schema))
    ids = items.select(F.col(item_id_col).alias("item"), F.unhex(F.sha2(item_text_col, 256)).alias("digest"))
    return found_all.join(ids, "digest").select(F.col("id").alias(id_col), F.col("item").alias(item_id_col),
                                                "shared", "shingles", "containment")


def without_benchmark(docs: DataFrame, items: DataFrame, shingle_words: int = 5, threshold: float = 0.8,
                      text_col: str = "text", item_text_col: str = "text") -> DataFrame:
    """The rows of docs, with all their columns, that benchmark_matches would find nothing in.

    Rows with a null or wordless text stay, as do repeated rows. Without items, all rows stay.
    """
    for _, index in _indexes(items, item_text_col, shingle_words, threshold):
        def run(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for part in (s for b in batches for s in slices(b, b.schema.get_field_index(text_col))):
                keep = np.ones(part.num_rows, bool)
                keep[[r for r, _, _ in index.value.matches(part.column(text_col))]] = False
                yield part.filter(pa.array(keep))
        docs = docs.mapInArrow(run, docs.schema)
    return docs
