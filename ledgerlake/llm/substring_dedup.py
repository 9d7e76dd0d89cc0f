"""Removal of word sequences that repeat an earlier place, through a compacted De Bruijn graph.

Every window of `window` consecutive words is an edge of the graph, between its first and its last
words. An edge's anchor is the smallest hash among its short word grams, so equal edges have equal
anchors. Consecutive edges with the same anchor form a path and are stored as one row: an anchor,
a hash of the path's words, and its source coordinates (document, first word).
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.tables import stored, with_row_key
from ledgerlake.llm.textarrays import Words, gram_hashes, slices, span_hashes, text_bytes, words_of

GRAM_WORDS = 6
#: An edge with more than this share of all compared edges is joined by broadcast; so few can exist.
HOT_SHARE = 1 / 2000


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every `width` consecutive values."""
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[:len(values) - (width - span)], values[width - span:])


def _anchors(words: Words, window: int, gram: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each place where a window can start: that place, its anchor, and whether the anchor occurs twice."""
    count = len(words.hash) - window + 1
    if count <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, bool)
    grams, width = gram_hashes(words.hash, gram), window - gram + 1
    low = _sliding_min(grams, width)
    times = np.zeros(count, np.uint8)
    for i in range(width):
        times += grams[i:i + count] == low
    at = np.flatnonzero(words.row[:count] == words.row[window - 1:])
    return at, low[at], times[at] > 1


def _paths(window: int, gram: int, anchors_only: bool):
    """Rows of (key, text) to their paths, or to the paths' anchors alone."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (s for b in batches for s in slices(b, 1)):
            words = words_of(*text_bytes(part.column(1)))
            at, anchor, loops = _anchors(words, window, gram)
            if not len(at):
                continue
            row = words.row[at]
            new = np.concatenate(([True], (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])))
            first = np.flatnonzero(new)
            size = np.diff(np.concatenate((first, [len(at)])))
            begin = at[first]
            loops = np.logical_or.reduceat(loops, first) | (size > window - gram + 1)
            columns = {"anchor": anchor[first].view(np.int64), "loops": loops}
            if not anchors_only:
                in_doc = begin - np.searchsorted(words.row, words.row[begin])
                columns |= {"path": span_hashes(words.hash, begin, begin + size + window - 1).view(np.int64),
                            "key": part.column(0).to_numpy(zero_copy_only=False)[words.row[begin]],
                            "start": in_doc.astype(np.int32), "edges": size.astype(np.int32)}
            yield pa.RecordBatch.from_pydict(columns)
    return run


def _edges(window: int, gram: int):
    """Rows of (key, text, starts, edges) to the single edges of the paths named there."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (s for b in batches for s in slices(b, 1)):
            words = words_of(*text_bytes(part.column(1)))
            at, anchor, _ = _anchors(words, window, gram)
            wanted = _covered(words, part.num_rows, part.column(2), part.column(3), 0)[at]
            at, anchor = at[wanted], anchor[wanted]
            yield pa.RecordBatch.from_pydict({
                "anchor": anchor.view(np.int64), "edge": span_hashes(words.hash, at, at + window).view(np.int64),
                "key": part.column(0).to_numpy(zero_copy_only=False)[words.row[at]],
                "start": (at - np.searchsorted(words.row, words.row[at])).astype(np.int32)})
    return run


def _covered(words: Words, rows: int, starts: pa.Array, sizes: pa.Array, extra: int) -> np.ndarray:
    """Which words lie in the listed spans of their text; each span is its size plus extra words long."""
    row = np.repeat(np.arange(rows), starts.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
    begin = np.searchsorted(words.row, row) + starts.flatten().to_numpy(zero_copy_only=False)
    end = begin + sizes.flatten().to_numpy(zero_copy_only=False) + extra
    change = np.zeros(len(words.hash) + 1, np.int64)
    np.add.at(change, begin, 1)
    np.add.at(change, end, -1)
    return np.cumsum(change[:-1]) > 0


def _kept(window: int):
    """Rows of (key, text, starts, edges) to word counts and the digest of the words that stay."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (s for b in batches for s in slices(b, 1)):
            data, offsets = text_bytes(part.column(1))
            words = words_of(data, offsets)
            removed = _covered(words, part.num_rows, part.column(2), part.column(3), window - 1)
            bounds = np.searchsorted(words.row, np.arange(part.num_rows + 1))
            gone = np.concatenate(([0], np.cumsum(removed)))[bounds]
            whole, texts = data.tobytes(), []
            for i in range(part.num_rows):
                tokens = whole[offsets[i]:offsets[i + 1]].split()
                if gone[i] != gone[i + 1]:
                    tokens = [tokens[j] for j in np.flatnonzero(~removed[bounds[i]:bounds[i + 1]]).tolist()]
                texts.append(b" ".join(tokens))
            yield pa.RecordBatch.from_pydict({
                "key": part.column(0), "n_words": np.diff(bounds).astype(np.int64),
                "n_removed": np.diff(gone).astype(np.int64), "kept_text": pa.array(texts, pa.binary()).cast(pa.string())})
    return run


def _span_lists(spans: DataFrame) -> DataFrame:
    """One row per document with its spans as two arrays; a document's own length bounds them."""
    return (spans.groupBy("key").agg(F.collect_list(F.struct("start", "edges")).alias("spans"))
            .select("key", F.col("spans.start").alias("starts"), F.col("spans.edges").alias("edges")))


def remove_repeats(docs: DataFrame, window: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id_col, n_words, n_removed and kept_text.

    Words are runs of characters other than ASCII white space. Every word is removed that lies in
    a window of `window` words whose sequence also starts earlier: in a document with a smaller
    id, or earlier in the same one. kept_text joins the other words by one space. A null text has
    no words. Rows that repeat an id, or have none, are documents of their own, in the order of
    their ids and texts. Other columns of docs are ignored; an empty table gives no rows.

    Most anchors occur once, and a join drops their paths. A path that recurs unbranched is
    settled as one piece against the coordinates of its first source. Only where paths branch, or
    loop within themselves, are single edges compared, once per distinct path. All minima
    are aggregated before the shuffle, and the few edges with a large share of all rows are joined by
    broadcast, so a passage in a third of the documents makes no task large.
    """
    gram = min(GRAM_WORDS, window)
    docs, key = with_row_key(docs, id_col)
    texts = docs.select(F.col(key).cast("long").alias("key"), F.col(text_col).cast("string").alias("text"))
    texts = texts.where("key is not null")  # as joins on the key ask, so that all share one shuffle
    anchors = (texts.mapInArrow(_paths(window, gram, True), "anchor long, loops boolean")
               .groupBy("anchor").agg(F.count("*").alias("n"), F.max("loops").alias("loops"))
               .where("n > 1 or loops").select("anchor"))
    paths = stored(texts.mapInArrow(_paths(window, gram, False), "anchor long, loops boolean, path long, "
                                    "key long, start int, edges int").join(anchors, "anchor", "left_semi"), "paths")

    place = F.struct("key", "start")
    sources = stored(paths.groupBy("anchor", "path").agg(
        F.min(F.struct("key", "start", "edges")).alias("source"), F.max("loops").alias("loops"), F.count("*").alias("n")),
        "path-sources")
    repeats = (paths.join(sources.where("n > 1").select("anchor", "path", "source"), ["anchor", "path"])
               .where((F.col("key") != F.col("source.key")) | (F.col("start") != F.col("source.start")))
               .select("key", "start", "edges"))

    branching = (sources.groupBy("anchor").agg(F.count("*").alias("n"), F.max("loops").alias("loops"))
                 .where("n > 1 or loops").select("anchor"))
    branches = _span_lists(sources.join(branching, "anchor", "left_semi").select("source.*"))
    edges = (texts.join(branches, "key")
             .mapInArrow(_edges(window, gram), "anchor long, edge long, key long, start int"))
    firsts = (edges.groupBy("anchor", "edge").agg(F.min(place).alias("source"), F.count("*").alias("n"))
              .where("n > 1"))
    compared = sources.join(branching, "anchor", "left_semi").agg(F.sum("source.edges")).first()[0] or 0
    is_hot = F.col("n") > 1 + compared * HOT_SHARE
    hot = F.broadcast(firsts.where(is_hot).drop("n"))
    common = firsts.where(~is_hot).drop("n")
    later = (edges.join(hot, ["anchor", "edge"]).union(
                 edges.join(hot.drop("source"), ["anchor", "edge"], "left_anti").join(common, ["anchor", "edge"]))
             .where(place != F.col("source")).select("key", "start", F.lit(1).alias("edges")))

    result = (texts.join(_span_lists(repeats.union(later)), "key", "left")
              .mapInArrow(_kept(window), "key long, n_words long, n_removed long, kept_text string"))
    if key == id_col:
        return result.select(F.col("key").cast(dict(docs.dtypes)[id_col]).alias(id_col), "n_words", "n_removed", "kept_text")
    ids = docs.select(F.col(key).alias("key"), F.col(id_col).alias("id"))
    return result.join(ids, "key").select(F.col("id").alias(id_col), "n_words", "n_removed", "kept_text")
