"""Exact quantiles by linear interpolation, computed without gathering a column in one task.

Spark's exact `percentile` merges every distinct value of a group in one task. Here each
wanted order statistic is first bracketed by an approximate quantile sketch (mergeable, built
map-side); one pass then counts the values below the bracket and inside it. A bracket with at
most `band_limit` values is resolved by a window over only its distinct values. A larger one is
narrowed by the same procedure applied to the bracket's own values, which shrinks it by a factor
of about accuracy/4 per level, so no task ever holds more than `band_limit` values of a group.
Groups of at most `accuracy` values skip the sketch and use the whole group as bracket. A
bracket the sketch missed is widened and counted again.
"""

from __future__ import annotations

import math
from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_ACCURACY = 10000
DEFAULT_BAND_LIMIT = 2_000_000
_WIDEN = (2, 20, 200, None)


def _group_filter(keys: Sequence[str], group: tuple):
    cond = F.lit(True)
    for k, v in zip(keys, group):
        cond = cond & (F.col(k).eqNullSafe(F.lit(v)))
    return cond


def _interpolation_ranks(n: int, p: float) -> list[int]:
    k = math.floor(p * (n - 1))
    return sorted({k, min(k + 1, n - 1)})


def _select(values: DataFrame, keys: list[str], requests: list[tuple] | None, key_fields: list,
            accuracy: int, band_limit: int, parent_band: int | None = None,
            probs: Sequence[float] = ()) -> tuple[dict[tuple, float], dict[tuple, int]]:
    """Order statistics of `_val` per group, and the size of each group.

    `requests` holds (group, p, ranks): 0-based ranks wanted in a group of n values, with p the
    probability to bracket them by (they lie near p·n). Without requests, the ranks that
    interpolate each of `probs` are requested in every group, once the first pass has counted
    the groups. Returns ({(group, rank): value}, {group: n}).
    A bracket that did not shrink below `parent_band` (many equal values) is not narrowed again:
    its window runs over distinct values, which are then few.
    """
    spark = values.sparkSession
    eps = 1.0 / accuracy
    found: dict[tuple, float] = {}
    sizes: dict[tuple, int] = {}
    pending = None if requests is None else list(requests)
    for widen in _WIDEN:
        if pending is not None and not pending:
            break
        wanted = sorted({float(p) for p in probs}) if pending is None else sorted({p for _, p, _ in pending})
        stats = values.groupBy(*keys).agg(
            F.count("*").alias("_n"),
            *([F.percentile_approx("_val", [max(0.0, p - widen * eps) for p in wanted]
                                   + [min(1.0, p + widen * eps) for p in wanted], accuracy).alias("_b")]
              if widen is not None else [])).collect()
        bounds = {}
        for r in stats:
            g = tuple(r[k] for k in keys)
            sketch = r["_b"] if widen is not None and r["_n"] > accuracy else None
            bounds[g] = (r["_n"], sketch)
        if pending is None:
            sizes = {g: n for g, (n, _) in bounds.items()}
            pending = [(g, p, _interpolation_ranks(n, p)) for g, n in sizes.items() for p in wanted]
            if not pending:
                break
        probs = wanted
        rows = []
        for tag, (g, p, ranks) in enumerate(pending):
            n, sketch = bounds.get(g, (0, None))
            lo = hi = None
            if sketch is not None:
                i = probs.index(p)
                lo, hi = sketch[i], sketch[i + len(probs)]
            rows.append(g + (tag, lo, hi))
        schema = T.StructType(key_fields + [T.StructField("_tag", T.IntegerType()),
                                            T.StructField("_lo", T.DoubleType()),
                                            T.StructField("_hi", T.DoubleType())])
        # One row per request (groups × probabilities): a bounded table.
        tdf = F.broadcast(spark.createDataFrame(rows, schema))
        joined = values.join(tdf, keys)
        lo, hi = F.col("_lo"), F.col("_hi")
        in_band = (lo.isNull() | (F.col("_val") >= lo)) & (hi.isNull() | (F.col("_val") <= hi))
        counts = {r["_tag"]: (r["_below"], r["_band"]) for r in joined.groupBy("_tag").agg(
            F.count_if(lo.isNotNull() & (F.col("_val") < lo)).alias("_below"),
            F.count_if(in_band).alias("_band")).collect()}

        retry, windowed, narrowed = [], [], []
        for tag, (g, p, ranks) in enumerate(pending):
            below, band = counts.get(tag, (0, 0))
            if band == 0 or below > min(ranks) or below + band <= max(ranks):
                retry.append((g, p, ranks))
            elif band > band_limit and rows[tag][-2] is not None and \
                    (parent_band is None or band < parent_band):
                narrowed.append((tag, g, ranks, below, band))
            else:
                windowed.append((tag, g, ranks, below))

        if windowed:
            want = [(tag, r - below) for tag, _, ranks, below in windowed for r in ranks]
            wdf = F.broadcast(spark.createDataFrame(want, "_tag int, _r long"))
            small = [t for t, _, _, _ in windowed]
            vc = (joined.where(in_band & F.col("_tag").isin(small))
                  .groupBy("_tag", "_val").agg(F.count("*").alias("_c")))
            w = Window.partitionBy("_tag").orderBy("_val").rowsBetween(Window.unboundedPreceding, 0)
            cum = vc.withColumn("_cum", F.sum("_c").over(w)).withColumn("_prev", F.col("_cum") - F.col("_c"))
            picked = cum.join(wdf, "_tag").where((F.col("_prev") <= F.col("_r")) & (F.col("_r") < F.col("_cum")))
            offsets = {tag: (g, below) for tag, g, _, below in windowed}
            for r in picked.select("_tag", "_r", "_val").collect():
                g, below = offsets[r["_tag"]]
                found[(g, r["_r"] + below)] = r["_val"]

        for tag, g, ranks, below, band in narrowed:
            lo_v, hi_v = rows[tag][-2], rows[tag][-1]
            sub = values.where(_group_filter(keys, g) & (F.col("_val") >= lo_v) & (F.col("_val") <= hi_v)) \
                .select(F.lit(0).alias("_one"), "_val")
            rel = [r - below for r in ranks]
            p_rel = min(1.0, max(0.0, (sum(rel) / len(rel)) / band))
            inner, _ = _select(sub, ["_one"], [((0,), p_rel, rel)],
                               [T.StructField("_one", T.IntegerType(), False)],
                               accuracy, band_limit, parent_band=band)
            for r in rel:
                if ((0,), r) in inner:
                    found[(g, r + below)] = inner[((0,), r)]

        pending = retry
    return found, sizes


def exact_quantiles(values: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float],
                    accuracy: int = DEFAULT_ACCURACY, band_limit: int = DEFAULT_BAND_LIMIT) -> DataFrame:
    """Quantiles of `value` per group of `keys`: rows (keys..., p, q), q interpolated at p·(n−1).

    `values` must hold only non-missing values. Groups without rows are absent.
    """
    spark = values.sparkSession
    keys = list(keys)
    probs = sorted({float(p) for p in probs})
    vals = values.select(*keys, F.col(value).cast("double").alias("_val"))
    key_fields = [vals.schema[c] for c in keys]
    found, sizes = _select(vals, keys, None, key_fields, accuracy, band_limit, probs=probs)
    out = []
    for g, n in sizes.items():
        for p in probs:
            pos = p * (n - 1)
            k = math.floor(pos)
            k1 = min(k + 1, n - 1)
            frac = pos - k
            a, b = found.get((g, k)), found.get((g, k1))
            if a is None or b is None:
                raise RuntimeError(f"quantile {p} of group {g} not resolved")
            out.append(g + (p, a if frac == 0 or a == b else a + frac * (b - a)))
    schema = T.StructType(key_fields + [T.StructField("p", T.DoubleType()), T.StructField("q", T.DoubleType())])
    return spark.createDataFrame(out, schema)


def counted_quantiles(counted: DataFrame, keys: Sequence[str], value: str, n: str, probs: Sequence[float]) -> DataFrame:
    """exact_quantiles of values that come with their number of rows, such as value counts.

    A group's values are sorted in one task, so this suits groups with few different values.
    """
    order = Window.partitionBy(*keys).orderBy("_val", "_c")
    ranked = (counted.select(*keys, F.col(value).cast("double").alias("_val"), F.col(n).alias("_c"))
              .withColumn("_cum", F.sum("_c").over(order.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("_n", F.sum("_c").over(Window.partitionBy(*keys)))
              .withColumn("p", F.explode(F.array(*[F.lit(float(p)) for p in sorted(set(probs))]))))
    place = F.col("p") * (F.col("_n") - 1)

    def at(rank: Column) -> Column:
        return F.max(F.when((F.col("_cum") - F.col("_c") <= rank) & (rank < F.col("_cum")), F.col("_val")))

    found = ranked.groupBy(*keys, "p").agg(at(F.floor(place)).alias("_a"), at(F.least(F.floor(place) + 1, F.col("_n") - 1)).alias("_b"),
                                           F.max(place - F.floor(place)).alias("_part"))
    between = F.col("_a") + F.col("_part") * (F.col("_b") - F.col("_a"))
    return found.select(*keys, "p", F.when((F.col("_part") == 0) | (F.col("_a") == F.col("_b")), F.col("_a")).otherwise(between).alias("q"))


def bin_limits(values: DataFrame, key: str, value: str, bins: int, accuracy: int = DEFAULT_ACCURACY,
               band_limit: int = DEFAULT_BAND_LIMIT) -> dict[object, list[float]]:
    """For each key with n values, the ceil(n·k/bins)-th smallest for k = 1 to bins - 1.

    A value is above the k-th limit exactly if at least k/bins of the key's values are smaller.
    """
    vals = values.select(key, F.col(value).cast("double").alias("_val"))
    sizes = {r[0]: r[1] for r in vals.groupBy(key).count().collect()}
    ranks = {g: [-(-n * k // bins) - 1 for k in range(1, bins)] for g, n in sizes.items()}
    requests = [((g,), k / bins, [rank]) for g, of in ranks.items() for k, rank in enumerate(of, 1)]
    found, _ = _select(vals, [key], requests, [vals.schema[key]], accuracy, band_limit)
    return {g: [found[(g,), rank] for rank in of] for g, of in ranks.items()}
