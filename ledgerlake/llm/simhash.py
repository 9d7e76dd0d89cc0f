"""Near duplicates by SimHash, searched around the codewords of a covering code."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.components import connected_components
from ledgerlake.llm.tables import stored, with_row_key

#: The binary Golay code: words of 23 bits, generator polynomial, covering radius.
CODE_BITS, GENERATOR, RADIUS = 23, 0b110001110101, 3
HASH_SEED = 42
PAIRWISE_ROWS = 32
GATHERED_ROWS = 1 << 18
#: A fingerprint with more than this share of all documents is joined by broadcast; so few can exist.
HOT_SHARE = 1 / 2000


def text_fingerprint(text: bytes, shingle_words: int) -> int:
    """64 bits, each set where over half of the text's shingle hashes have it."""
    words = text.split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate(([0], ends[:-1]))
    last = max(1, len(words) - shingle_words + 1)
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], HASH_SEED) for a, b in
                          zip(starts[:last].tolist(), (ends[min(shingle_words, len(words)) - 1:] - 1).tolist())),
                         np.uint64, last)
    ones = np.zeros(64, np.int64)
    for at in range(0, last, 1 << 14):
        bits = np.unpackbits(hashes[at:at + (1 << 14)].view(np.uint8), bitorder="little").reshape(-1, 64)
        ones += bits.sum(0, dtype=np.uint32)
    return int(np.packbits(2 * ones > last, bitorder="little").view(np.uint64)[0])


def _fingerprints(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.ascii_lower(pc.fill_null(batch.column(1), "")).cast(pa.large_binary())
            prints = np.fromiter((text_fingerprint(t.as_py(), shingle_words) for t in texts), np.uint64, len(texts))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], ["key", "fingerprint"])
    return run


def _syndromes(words: np.ndarray) -> np.ndarray:
    rest = words.copy()
    for bit in range(CODE_BITS - 1, 10, -1):
        rest ^= np.where(rest >> bit & 1, GENERATOR << (bit - 11), 0)
    return rest


@cache
def _patterns(limit: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Bit patterns that lead from a word to a codeword, by how far beyond RADIUS they reach.

    For each excess: the patterns sorted by syndrome, and where each syndrome's patterns begin.
    """
    found = []
    for excess in range(limit + 1):
        weights = range(RADIUS + 1) if excess == 0 else [RADIUS + excess]
        flips = np.array([sum(1 << b for b in bits) for w in weights for bits in combinations(range(CODE_BITS), w)])
        of = _syndromes(flips)
        order = np.argsort(of, kind="stable")
        found.append((flips[order], np.searchsorted(of[order], np.arange((1 << 11) + 1))))
    return found


def _nth(counts: np.ndarray) -> np.ndarray:
    """0, 1, 2, ... within each run of the given lengths."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def anchors_of(prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """All anchors near each fingerprint, and the place of the fingerprint that each belongs to.

    An anchor is a 64-bit word: a codeword in the lowest 23 bits, another in the next 23, and any
    value in the other 18. Two fingerprints that differ in max_bits or fewer bits have a word half-way
    between them, and that word has an anchor within RADIUS in both code parts and equal in the rest.
    So the two meet there when each goes to all anchors that exceed this by at most half of max_bits.
    """
    reach = (max_bits + 1) // 2
    mask = np.uint64((1 << CODE_BITS) - 1)
    halves = [(prints >> np.uint64(s) & mask).astype(np.int64) for s in (0, CODE_BITS)]
    rest = (prints >> np.uint64(2 * CODE_BITS)).astype(np.int64)
    syndromes = [_syndromes(h) for h in halves]
    anchors, places = [], []
    table = _patterns(reach)
    for i in range(reach + 1):
        for j in range(reach + 1 - i):
            (left, left_at), (right, right_at) = table[i], table[j]
            n_left = left_at[syndromes[0] + 1] - left_at[syndromes[0]]
            n_right = right_at[syndromes[1] + 1] - right_at[syndromes[1]]
            count = n_left * n_right
            place, nth = np.repeat(np.arange(len(prints)), count), _nth(count)
            a = halves[0][place] ^ left[left_at[syndromes[0]][place] + nth // np.maximum(n_right[place], 1)]
            b = halves[1][place] ^ right[right_at[syndromes[1]][place] + nth % np.maximum(n_right[place], 1)]
            for flipped in range(reach + 1 - i - j):
                for bits in combinations(range(64 - 2 * CODE_BITS), flipped):
                    c = rest[place] ^ sum(1 << bit for bit in bits)
                    anchors.append((c << CODE_BITS | b) << CODE_BITS | a)
                    places.append(place)
    return np.concatenate(anchors), np.concatenate(places)


def _replicate(max_bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            nodes = batch.column(1).to_numpy(zero_copy_only=False)
            for at in range(0, len(prints), 1 << 12):
                anchors, places = anchors_of(prints[at:at + (1 << 12)], max_bits)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchors), pa.array(prints[at + places].view(np.int64)), pa.array(nodes[at + places])],
                    ["anchor", "fingerprint", "node"])
    return run


def _links_around(prints: np.ndarray, nodes: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """A spanning forest of the links among one anchor's fingerprints."""
    links, order = [], np.argsort(nodes)
    prints, nodes = prints[order], nodes[order]
    while len(nodes):
        root, frontier = nodes[0], [prints[0]]
        prints, nodes = prints[1:], nodes[1:]
        while frontier and len(nodes):
            near = np.bitwise_count(prints ^ frontier.pop()) <= max_bits
            if near.any():
                links += [(n, root) for n in nodes[near].tolist()]
                frontier += list(prints[near])
                prints, nodes = prints[~near], nodes[~near]
    return links


def _compare(max_bits: int):
    """Links among rows sorted by anchor: at most one per row for large groups, pairs for small ones."""
    def links(anchors: np.ndarray, prints: np.ndarray, nodes: np.ndarray) -> pa.RecordBatch:
        cuts = np.flatnonzero(np.diff(anchors)) + 1
        first = np.concatenate(([0], cuts))
        size = np.diff(np.concatenate((first, [len(anchors)])))
        found = []
        small = np.repeat(size <= PAIRWISE_ROWS, size)
        for lag in range(1, min(PAIRWISE_ROWS, int(size.max()))):
            at = np.flatnonzero((anchors[lag:] == anchors[:-lag]) & small[lag:])
            at = at[np.bitwise_count(prints[at] ^ prints[at + lag]) <= max_bits]
            found.append(np.stack((nodes[at], nodes[at + lag]), 1))
        for a, n in zip(first[size > PAIRWISE_ROWS], size[size > PAIRWISE_ROWS]):
            found.append(np.array(_links_around(prints[a:a + n], nodes[a:a + n], max_bits), np.int64).reshape(-1, 2))
        pairs = np.unique(np.sort(np.concatenate(found), axis=1), axis=0) if found else np.zeros((0, 2), np.int64)
        return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, rows = [], 0
        for batch in batches:
            held.append([c.to_numpy(zero_copy_only=False) for c in batch.columns])
            rows += batch.num_rows
            if rows >= GATHERED_ROWS and held[0][0][0] != held[-1][0][-1]:
                anchors, prints, nodes = map(np.concatenate, zip(*held))
                cut = np.searchsorted(anchors, anchors[-1])
                yield links(anchors[:cut], prints[:cut].view(np.uint64), nodes[:cut])
                held, rows = [[anchors[cut:], prints[cut:], nodes[cut:]]], len(anchors) - cut
        if rows:
            anchors, prints, nodes = map(np.concatenate, zip(*held))
            yield links(anchors, prints.view(np.uint64), nodes)
    return run


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id_col, its SimHash fingerprint and component_id.

    Texts are lower-cased (A-Z) and cut into shingles of shingle_words words; a shorter text is
    one shingle, and a text without words (or null) has fingerprint zero. Documents link when
    their fingerprints differ in max_bits or fewer bits, and component_id is the smallest id
    that links reach. Other columns of docs are ignored; an empty table gives no rows. Rows that
    repeat an id, or have none, are documents of their own.

    Equal fingerprints become one node first, so exact copies cost nothing. Nodes are copied to
    every anchor of the covering code near them, which sends each linked pair to a common anchor,
    and each anchor yields a spanning forest instead of all pairs.
    """
    docs, key = with_row_key(docs, id_col)
    prints = stored(docs.select(F.col(key).cast("long").alias("key"), F.col(text_col).cast("string"))
                    .mapInArrow(_fingerprints(shingle_words), "key long, fingerprint long"), "fingerprints")
    nodes = prints.groupBy("fingerprint").agg(F.min("key").alias("node"), F.count("*").alias("n"))
    links = (nodes.mapInArrow(_replicate(max_bits), "anchor long, fingerprint long, node long")
             .repartition("anchor").sortWithinPartitions("anchor")
             .mapInArrow(_compare(max_bits), "a long, b long"))
    classes = (nodes.join(connected_components(links), "node", "left")
               .select("fingerprint", "n", F.coalesce("component", "node").alias("component")))
    if key == id_col:
        kind = dict(docs.dtypes)[id_col]
        prints = prints.select("fingerprint", F.col("key").cast(kind).alias("id"))
        classes = classes.withColumn("component_id", F.col("component").cast(kind))
    else:
        ids = docs.select(F.col(key).alias("key"), F.col(id_col).alias("id"))
        prints = prints.join(ids, "key").select("fingerprint", "id")
        classes = classes.join(ids.select(F.col("key").alias("component"), F.col("id").alias("component_id")), "component")
    classes = stored(classes.drop("component"), "classes")
    is_hot = F.col("n") > prints.count() * HOT_SHARE
    hot = F.broadcast(classes.where(is_hot))
    result = prints.join(hot, "fingerprint").union(
        prints.join(hot.select("fingerprint"), "fingerprint", "left_anti").join(classes.where(~is_hot), "fingerprint"))
    return result.select(F.col("id").alias(id_col),
                         F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
