"""Hard negatives for contrastive training, from exact integer products of anchor and candidate tiles."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.llm.tables import stored, with_row_key

#: Rows of a tile, on average. A task holds one pair of tiles and their products, about 16 MB.
ANCHOR_ROWS, CANDIDATE_ROWS = 512, 4096
#: Matrices with a side of at most this many rows are multiplied directly.
LEAF = 32


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The product of two int64 matrices with seven half-size products instead of eight.

    Sides of odd length get a row or column of zeros. Sums wrap at 64 bits, which is exact arithmetic
    modulo 2**64: the result is right whenever it fits into 64 bits, whatever lies between.
    """
    (n, k), m = a.shape, b.shape[1]
    if min(n, k, m) <= LEAF:
        return a @ b
    a, b = np.pad(a, ((0, n % 2), (0, k % 2))), np.pad(b, ((0, k % 2), (0, m % 2)))
    h, i, j = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:h, :i], a[:h, i:], a[h:, :i], a[h:, i:]
    b11, b12, b21, b22 = b[:i, :j], b[:i, j:], b[i:, :j], b[i:, j:]
    p1, p2, p3 = strassen(a11 + a22, b11 + b22), strassen(a21 + a22, b11), strassen(a11, b12 - b22)
    p4, p5 = strassen(a22, b21 - b11), strassen(a11 + a12, b22)
    p6, p7 = strassen(a21 - a11, b11 + b12), strassen(a12 - a22, b21 + b22)
    return np.block([[p1 + p4 - p5 + p7, p3 + p5], [p2 + p4, p1 - p2 + p3 + p6]])[:n, :m]


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    column = vectors.combine_chunks()
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy()
    return out


def _largest(scores: np.ndarray, places: np.ndarray, count: int) -> np.ndarray:
    """Of the ascending places, those of the `count` largest scores; among equals the first ones."""
    if len(places) <= count:
        return places
    own = scores[places]
    least = np.partition(own, len(own) - count)[len(own) - count]
    above = places[own > least]
    return np.concatenate([above, places[own == least][:count - len(above)]])


def _tile_scores(anchors: pa.Table, candidates: pa.Table):
    """Candidates ordered by key, all scores, and per anchor the candidates that share its label."""
    candidates = candidates.sort_by("key")
    width = max(int(np.diff(c.combine_chunks().offsets.to_numpy()).max(initial=0))
                for c in (anchors["vector"], candidates["vector"]))
    scores = strassen(_matrix(anchors["vector"], width), _matrix(candidates["vector"], width).T)
    labels = pa.chunked_array([*anchors["label"].chunks, *candidates["label"].chunks]).combine_chunks() \
        .dictionary_encode().indices.to_numpy()
    return candidates, scores, labels[:len(anchors), None] == labels[len(anchors):]


def _positives(count: int):
    """Per tile: the best `count` candidates with an anchor's own label, itself left out."""
    def of(anchors: pa.Table, candidates: pa.Table) -> pa.Table:
        candidates, scores, same = _tile_scores(anchors, candidates)
        keys = candidates["key"].to_numpy()
        same &= anchors["key"].to_numpy()[:, None] != keys
        rows = [(a, place) for a in range(len(anchors))
                for place in _largest(scores[a], np.flatnonzero(same[a]), count)]
        a, place = np.array(rows, np.int64).reshape(-1, 2).T
        return pa.table({"anchor": anchors["key"].take(a), "positive": candidates["key"].take(place),
                         "positive_id": candidates["id"].take(place), "positive_score": scores[a, place]})
    return of


def _negatives(count: int, low: int, high: int):
    """Per tile: the best `count` candidates of another label in the score window of each positive."""
    def of(anchors: pa.Table, candidates: pa.Table) -> pa.Table:
        candidates, scores, same = _tile_scores(anchors, candidates)
        rows = []
        for a, positives in enumerate(anchors["positives"].to_pylist()):
            others = np.flatnonzero(~same[a])
            own = scores[a, others]
            for p in positives:
                least, most = -(-low * p["positive_score"] // 100), high * p["positive_score"] // 100
                rows += [(a, p["positive"], p["positive_id"], p["positive_score"], place)
                         for place in _largest(scores[a], others[(own >= least) & (own <= most)], count)]
        a, positive, positive_id, score, place = zip(*rows) if rows else [()] * 5
        a, place = np.array(a, np.int64), np.array(place, np.int64)
        return pa.table({"anchor": anchors["key"].take(a), "anchor_id": anchors["id"].take(a), "positive": pa.array(positive, pa.int64()),
                         "positive_id": pa.array(positive_id, anchors["id"].type), "positive_score": pa.array(score, pa.int64()),
                         "negative": candidates["key"].take(place), "negative_id": candidates["id"].take(place),
                         "negative_score": scores[a, place]})
    return of


def _best(found: DataFrame, of: list[str], score: str, key: str, count: int) -> DataFrame:
    """Merge the tiles' best rows: each task cuts its own to `count` before they are shuffled."""
    order = Window.partitionBy(*of).orderBy(F.col(score).desc(), key)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(vectors: DataFrame, is_anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label", positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95,
                   scale: int = 256) -> DataFrame:
    """For each anchor and each of its nearest rows of the same label, the nearest rows of other labels.

    A score is the inner product of two vectors whose components x became floor(scale * x). Negatives
    score at least `low` and at most `high` percent of the positive. Equal scores are ordered by id.
    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and negative_score.

    Rows without an id, label or vector, or with a null or non-finite component, take no part. A
    shorter vector counts as if it ended in zeros. Rows that repeat an id are rows of their own.
    Anchors without positives, or positives without negatives, give no rows, as does an empty table.
    Scores must fit into 64 bits.

    Anchors and candidates are dealt into tiles of even size by a hash, so labels and repeated vectors
    do not matter. Every pair of tiles is one group, multiplied on its own. The tiles are multiplied
    twice: a positive's window is known only after all candidates have been seen.
    """
    def usable(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    usable_rows = vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.col(vector_col).isNotNull()
                                & F.forall(vector_col, usable))
    usable_rows, key = with_row_key(usable_rows, id_col)
    quantised = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    rows = stored(usable_rows.select(F.col(key).cast("long").alias("key"), F.col(id_col).alias("id"), F.col(label_col).alias("label"),
                                     quantised.alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor")), "vectors")
    n_rows, n_anchors = rows.agg(F.count("*"), F.count_if("is_anchor")).first()
    across, down = max(1, math.ceil(n_anchors / ANCHOR_ROWS)), max(1, math.ceil(n_rows / CANDIDATE_ROWS))

    def tiles(table: DataFrame, own: str, own_tiles: int, other: str, other_tiles: int) -> DataFrame:
        return table.withColumns({own: F.pmod(F.xxhash64("key"), F.lit(own_tiles)),
                                  other: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other_tiles - 1).cast("long")))})

    candidates = tiles(rows.drop("is_anchor"), "tile", down, "anchor_tile", across).groupBy("anchor_tile", "tile")

    def multiplied(anchors: DataFrame, choose, schema: str) -> DataFrame:
        return tiles(anchors, "anchor_tile", across, "tile", down).groupBy("anchor_tile", "tile") \
            .cogroup(candidates).applyInArrow(choose, schema)

    anchors, ids = rows.where("is_anchor").drop("is_anchor"), dict(rows.dtypes)["id"]
    nearest = _best(multiplied(anchors, _positives(positives), f"anchor long, positive long, positive_id {ids}, positive_score long"),
                    ["anchor"], "positive_score", "positive", positives)
    chosen = nearest.groupBy(F.col("anchor").alias("key")).agg(
        F.collect_list(F.struct("positive", "positive_id", "positive_score")).alias("positives"))
    found = multiplied(stored(anchors.join(chosen, "key"), "anchors"), _negatives(negatives, low, high),
                       f"anchor long, anchor_id {ids}, positive long, positive_id {ids}, positive_score long, negative long, "
                       f"negative_id {ids}, negative_score long")
    return _best(found, ["anchor", "positive"], "negative_score", "negative", negatives).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
