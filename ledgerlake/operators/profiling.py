"""Column profiles of any table: shape, missing values, statistics, frequencies, alerts.

Statistics run in long form, one row per (column, value), so every column of a table is
profiled by the same aggregation in one pass instead of one job per column. Missing means
null, or NaN in a floating-point column. Technical columns (`_row_seq`) are left out.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlake.operators.quantiles import DEFAULT_ACCURACY, counted_quantiles, exact_quantiles

EXCLUDED = ("_row_seq",)
KEYS = ["table_name", "column_name"]
NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType)
FLOAT_TYPES = (T.FloatType, T.DoubleType)

HISTOGRAM_BINS = 50
COMMON_VALUES = 10
EXTREME_VALUES = 5
HIGH_CARDINALITY = 50
ZERO_SHARE = 0.10
SKEW_LIMIT = 20.0
SAMPLE_ROWS = 10_000
#: Quantiles of columns with more different values are taken from the rows.
COUNTED_VALUES = 1_000_000


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def profiled_fields(df: DataFrame, excluded: Sequence[str] = EXCLUDED) -> list[T.StructField]:
    return [f for f in df.schema.fields if f.name not in excluded]


def numeric_fields(df: DataFrame, excluded: Sequence[str] = EXCLUDED) -> list[T.StructField]:
    return [f for f in profiled_fields(df, excluded) if isinstance(f.dataType, NUMERIC_TYPES)]


def string_fields(df: DataFrame, excluded: Sequence[str] = EXCLUDED) -> list[T.StructField]:
    return [f for f in profiled_fields(df, excluded) if isinstance(f.dataType, T.StringType)]


def is_missing(field: T.StructField) -> Column:
    c = _q(field.name)
    return (c.isNull() | F.isnan(c)) if isinstance(field.dataType, FLOAT_TYPES) else c.isNull()


def column_list(spark: SparkSession, df: DataFrame, table: str,
                fields: Sequence[T.StructField] | None = None) -> DataFrame:
    """(table_name, column_name, dtype) of a table's profiled columns, from its schema."""
    fields = profiled_fields(df) if fields is None else fields
    return spark.createDataFrame([(table, f.name, f.dataType.simpleString()) for f in fields],
                                 "table_name string, column_name string, dtype string")


def numeric_values(df: DataFrame, table: str, finite: bool = False) -> DataFrame:
    """Long form (table_name, column_name, value double) of non-missing numeric values."""
    fields = numeric_fields(df)
    if not fields:
        return df.sparkSession.createDataFrame([], "table_name string, column_name string, value double")
    cells = F.explode(F.array(*[F.struct(F.lit(f.name).alias("c"), _q(f.name).cast("double").alias("v"))
                                for f in fields])).alias("_cell")
    out = df.select(cells).select(F.lit(table).alias("table_name"),
                                  F.col("_cell.c").alias("column_name"), F.col("_cell.v").alias("value"))
    ok = F.col("value").isNotNull() & ~F.isnan("value")
    if finite:
        ok = ok & (F.abs("value") != F.lit(float("inf")))
    return out.where(ok)


def profile_shape(df: DataFrame, table: str) -> DataFrame:
    """Row count, repeats included, and the number of profiled columns."""
    return df.agg(F.count("*").alias("n_rows")).select(
        F.lit(table).alias("table_name"), "n_rows",
        F.lit(len(profiled_fields(df))).cast("long").alias("n_columns"))


def missing_counts(df: DataFrame, table: str) -> DataFrame:
    """(table_name, column_name, n_missing, n_rows) for every profiled column, in one pass."""
    fields = profiled_fields(df)
    agg = df.agg(F.count("*").alias("_rows"),
                 *[F.count_if(is_missing(f)).alias(f"_m{i}") for i, f in enumerate(fields)])
    cells = F.explode(F.array(*[F.struct(F.lit(f.name).alias("c"), F.col(f"_m{i}").alias("m"))
                                for i, f in enumerate(fields)])).alias("_cell")
    return agg.select("_rows", cells).select(
        F.lit(table).alias("table_name"), F.col("_cell.c").alias("column_name"),
        F.col("_cell.m").alias("n_missing"), F.col("_rows").alias("n_rows"))


def profile_nulls(df: DataFrame, table: str) -> DataFrame:
    """Missing percentage of each column that has missing values."""
    m = missing_counts(df, table)
    return m.where(F.col("n_missing") > 0).select(
        "table_name", "column_name",
        (F.col("n_missing") * F.lit(100.0) / F.col("n_rows")).alias("null_pct"))


def profile_dtypes(df: DataFrame, table: str) -> DataFrame:
    """Number of profiled columns of each Spark type."""
    return column_list(df.sparkSession, df, table).groupBy("table_name", "dtype") \
        .agg(F.count("*").alias("n_columns"))


def _wide_quantiles(q: DataFrame, names: dict[float, str]) -> DataFrame:
    return q.groupBy(*KEYS).agg(*[F.max(F.when(F.col("p") == p, F.col("q"))).alias(n)
                                  for p, n in names.items()])


def profile_describe(df: DataFrame, table: str, accuracy: int = DEFAULT_ACCURACY,
                     approximate: bool = False) -> DataFrame:
    """count, mean, sample std, min, quartiles and max per numeric column.

    Quartiles interpolate between order statistics at p·(n−1); with `approximate` they are
    sketch values of the column whose rank is within n/accuracy of the exact position.
    """
    vals = numeric_values(df, table)
    base = vals.groupBy(*KEYS).agg(
        F.count("*").alias("count"), F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"), F.min("value").alias("min"),
        F.max("value").alias("max"),
        *([F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("_qs")] if approximate else []))
    if approximate:
        base = base.withColumns({"q25": F.col("_qs")[0], "q50": F.col("_qs")[1], "q75": F.col("_qs")[2]})
    else:
        qs = _wide_quantiles(exact_quantiles(vals, KEYS, "value", [0.25, 0.5, 0.75], accuracy),
                             {0.25: "q25", 0.5: "q50", 0.75: "q75"})
        base = base.join(qs, KEYS, "left")
    cols = column_list(df.sparkSession, df, table, numeric_fields(df)).drop("dtype")
    out = cols.join(base, KEYS, "left")
    return out.select(*KEYS, F.coalesce("count", F.lit(0)).cast("long").alias("count"),
                      "mean", "std", "min", "q25", "q50", "q75", "max")


def _finite_quantiles(df: DataFrame, table: str, probs: Sequence[float], accuracy: int, counted: DataFrame | None,
                      centre: DataFrame | None = None) -> DataFrame:
    """Quantiles of each numeric column's finite values, or of their distance from its `_med` in `centre`.

    `counted` may hold the table's value_counts, which then serve for columns with few different values.
    """
    def measured(values: DataFrame, *more: str) -> DataFrame:
        if centre is None:
            return values
        # One median per profiled column: a bounded table.
        return values.join(F.broadcast(centre), KEYS).select(*KEYS, F.abs(F.col("value") - F.col("_med")).alias("value"), *more)

    if counted is None:
        return exact_quantiles(measured(numeric_values(df, table, finite=True)), KEYS, "value", probs, accuracy)
    finite = counted.where(F.abs("num") < float("inf")).select(*KEYS, F.col("num").alias("value"), "n")
    many = [r[0] for r in finite.groupBy("column_name").count().where(F.col("count") > COUNTED_VALUES).collect()]
    out = counted_quantiles(measured(finite.where(~F.col("column_name").isin(many)), "n"), KEYS, "value", "n", probs)
    if many:
        rows = numeric_values(df.select(*[_q(c) for c in many]), table, finite=True)
        out = out.unionByName(exact_quantiles(measured(rows), KEYS, "value", probs, accuracy))
    return out


def profile_numeric_detail(df: DataFrame, table: str, accuracy: int = DEFAULT_ACCURACY,
                           counted: DataFrame | None = None) -> DataFrame:
    """Sum, range, tail percentiles, spread, shape and value counts of each numeric column.

    Statistics use the non-missing finite values; the zero, negative and infinite counts use
    all non-missing values. Skewness and kurtosis carry the sample corrections. `counted` may hold the
    table's value_counts.
    """
    finite = F.when(F.abs("value") != float("inf"), F.col("value"))
    mom = numeric_values(df, table).groupBy(*KEYS).agg(
        F.count_if(F.col("value") == 0).alias("n_zeros"),
        F.count_if(F.col("value") < 0).alias("n_negative"),
        F.count_if(F.abs("value") == F.lit(float("inf"))).alias("n_infinite"),
        F.count(finite).alias("_n"), F.sum(finite).alias("total"),
        (F.max(finite) - F.min(finite)).alias("value_range"),
        F.var_samp(finite).alias("variance"), F.stddev_samp(finite).alias("_sd"),
        F.avg(finite).alias("_mean"), F.skewness(finite).alias("_g1"),
        F.kurtosis(finite).alias("_g2"))
    q = _finite_quantiles(df, table, [0.05, 0.25, 0.5, 0.75, 0.95], accuracy, counted)
    qw = _wide_quantiles(q, {0.05: "p05", 0.25: "_q25", 0.5: "_med", 0.75: "_q75", 0.95: "p95"})
    med = qw.select(*KEYS, "_med")
    mad = _finite_quantiles(df, table, [0.5], accuracy, counted, med).select(*KEYS, F.col("q").alias("mad"))
    n = F.col("_n").cast("double")
    skew = sample_skewness("_g1", n)
    kurt = F.when(n >= 4, ((n + 1) * F.col("_g2") + 6) * (n - 1) / ((n - 2) * (n - 3)))
    cols = column_list(df.sparkSession, df, table, numeric_fields(df)).drop("dtype")
    out = cols.join(mom, KEYS, "left").join(qw, KEYS, "left").join(mad, KEYS, "left")
    return out.select(
        *KEYS, "total", "value_range", "p05", "p95", (F.col("_q75") - F.col("_q25")).alias("iqr"),
        "variance", F.when(F.col("_mean") != 0, F.col("_sd") / F.col("_mean")).alias("cv"), "mad",
        skew.alias("skewness"), kurt.alias("kurtosis"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_zeros", "n_negative", "n_infinite")])


def profile_histogram(df: DataFrame, table: str, bins: int = HISTOGRAM_BINS,
                      counted: DataFrame | None = None) -> DataFrame:
    """Equal-width histogram of each numeric column; the last bin holds the maximum.

    A constant column has the single bin 1 with lower = upper = its value. `counted` may hold the
    table's value_counts, which are then binned instead of its rows.
    """
    vals = (numeric_values(df, table).withColumn("n", F.lit(1)) if counted is None else
            counted.where("num is not null").select(*KEYS, F.col("num").alias("value"), "n"))
    mm = vals.groupBy(*KEYS).agg(F.min("value").alias("_lo"), F.max("value").alias("_hi"))
    width = (F.col("_hi") - F.col("_lo")) / F.lit(bins)
    const = F.col("_hi") == F.col("_lo")
    grid = mm.select(*KEYS, "_lo", "_hi",
                     F.explode(F.when(const, F.array(F.lit(1))).otherwise(F.sequence(F.lit(1), F.lit(bins))))
                     .alias("bin"))
    # The division may round across an edge, so the bin is moved to where its published bounds hold
    # the value. One row per profiled column: a bounded table, safe to broadcast.
    near = F.floor((F.col("value") - F.col("_lo")) / width) + 1
    moved = (F.when(F.col("value") < F.col("_lo") + (near - 1) * width, near - 1)
             .when(F.col("value") >= F.col("_lo") + near * width, near + 1).otherwise(near))
    binned = vals.join(F.broadcast(mm), KEYS).select(
        *KEYS, F.when(const, F.lit(1)).otherwise(F.least(moved, F.lit(bins))).alias("bin"), "n")
    counts = binned.groupBy(*KEYS, "bin").agg(F.sum("n").alias("n"))
    out = grid.join(counts, KEYS + ["bin"], "left")
    return out.select(
        *KEYS, F.col("bin").cast("long").alias("bin"),
        F.when(const, F.col("_lo")).otherwise(F.col("_lo") + (F.col("bin") - 1) * width).alias("lower"),
        F.when(const, F.col("_hi")).otherwise(F.col("_lo") + F.col("bin") * width).alias("upper"),
        F.coalesce("n", F.lit(0)).cast("long").alias("n"))


def profile_text_lengths(df: DataFrame, table: str, counted: DataFrame | None = None) -> DataFrame:
    """Count, minimum, mean, median and maximum length (code points) of each text column.

    Rows are counted per length, of which there are few. `counted` may hold the table's value_counts.
    """
    fields = string_fields(df)
    spark = df.sparkSession
    if not fields:
        return spark.createDataFrame([], "table_name string, column_name string, n_values bigint, "
                                         "min_length bigint, mean_length double, median_length double, "
                                         "max_length bigint")
    if counted is None:
        cells = F.explode(F.array(*[F.struct(F.lit(f.name).alias("c"), F.length(_q(f.name)).alias("l"))
                                    for f in fields])).alias("_cell")
        lens = df.select(cells).select(F.lit(table).alias("table_name"), F.col("_cell.c").alias("column_name"),
                                       F.col("_cell.l").alias("len"), F.lit(1).alias("n"))
    else:
        lens = counted.where(F.col("column_name").isin([f.name for f in fields])).select(*KEYS, F.length("txt").alias("len"), "n")
    lens = lens.where(F.col("len").isNotNull()).groupBy(*KEYS, "len").agg(F.sum("n").alias("n"))
    agg = lens.groupBy(*KEYS).agg(F.sum("n").alias("n_values"), F.min("len").alias("min_length"),
                                  (F.sum(F.col("len") * F.col("n")) / F.sum("n")).alias("mean_length"), F.max("len").alias("max_length"))
    med = counted_quantiles(lens, KEYS, "len", "n", [0.5]).select(*KEYS, F.col("q").alias("median_length"))
    cols = column_list(spark, df, table, fields).drop("dtype")
    out = cols.join(agg, KEYS, "left").join(med, KEYS, "left")
    return out.select(*KEYS, F.coalesce("n_values", F.lit(0)).cast("long").alias("n_values"),
                      F.col("min_length").cast("long").alias("min_length"), "mean_length", "median_length",
                      F.col("max_length").cast("long").alias("max_length"))


def double_text(c: Column) -> Column:
    """A double as its shortest round-trip digits with a decimal point, from 1e-8 up to 1e16 without an
    exponent (Spark's own text has one below 1e-3 and from 1e7 on). Zero has no sign."""
    plain = F.when(F.abs(c) < 1, c.cast("decimal(38,30)").cast("string")).otherwise(c.cast("decimal(38,10)").cast("string"))
    plain = F.regexp_replace(plain, "0+$", "")
    plain = F.when(plain.endswith("."), F.concat(plain, F.lit("0"))).otherwise(plain)
    size = F.abs(c)
    with_exponent = (size >= 1e7) & (size < 1e16) | (size < 1e-3) & (size >= 1e-8)
    return F.when(size == 0, F.lit("0.0")).when(with_exponent, plain).otherwise(c.cast("string"))


def value_counts(df: DataFrame, table: str) -> DataFrame:
    """Long form of distinct non-missing values with their row counts.

    Columns: table_name, column_name, value (as text), num (numeric order key) and txt
    (text order key), n. Grouping spreads over all values, so no column is one task.
    """
    fields = profiled_fields(df)
    cells = []
    for f in fields:
        c = _q(f.name)
        numeric = isinstance(f.dataType, NUMERIC_TYPES)
        text = (F.lit(None).cast("string") if isinstance(f.dataType, T.DoubleType) else
                double_text(c) if isinstance(f.dataType, T.FloatType) else c.cast("string"))
        cells.append(F.when(~is_missing(f), F.struct(
            F.lit(f.name).alias("c"), text.alias("value"),
            (c.cast("double") if numeric else F.lit(None).cast("double")).alias("num"),
            (F.lit(None).cast("string") if numeric else c).alias("txt"))))
    long = df.select(F.explode(F.array(*cells)).alias("_cell")).where(F.col("_cell").isNotNull())
    return (long.groupBy(F.col("_cell.c").alias("column_name"), F.col("_cell.value").alias("value"),
                         F.col("_cell.num").alias("num"), F.col("_cell.txt").alias("txt"))
            .agg(F.count("*").alias("n"))
            .select(F.lit(table).alias("table_name"), "column_name",
                    F.coalesce("value", double_text(F.col("num"))).alias("value"), "num", "txt", "n"))


def profile_value_frequencies(df: DataFrame, table: str, common: int = COMMON_VALUES,
                              extremes: int = EXTREME_VALUES, counted: DataFrame | None = None) -> DataFrame:
    """Most common values (ties to the smaller), and the smallest and largest distinct values.

    Each ranking is a row_number filter per column, which Spark runs as a group limit before
    the shuffle, so a column's distinct values never meet in one task. `counted` may hold the
    table's value_counts.
    """
    vc = value_counts(df, table) if counted is None else counted
    asc = [F.col("num").asc_nulls_last(), F.col("txt").asc_nulls_last()]
    desc = [F.col("num").desc_nulls_last(), F.col("txt").desc_nulls_last()]
    parts = []
    for kind, order, k in (("common", [F.col("n").desc()] + asc, common),
                           ("smallest", asc, extremes), ("largest", desc, extremes)):
        w = Window.partitionBy(*KEYS).orderBy(*order)
        ranked = vc.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
        parts.append(ranked.select(*KEYS, F.lit(kind).alias("kind"), F.col("rank").cast("long").alias("rank"),
                                   "value", "n"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def profile_column_overview(df: DataFrame, table: str, counted: DataFrame | None = None) -> DataFrame:
    """Type, missing count and share, distinct values and values seen in exactly one row.

    `counted` may hold the table's value_counts.
    """
    vc = value_counts(df, table) if counted is None else counted
    distinct = vc.groupBy(*KEYS).agg(F.count("*").alias("n_distinct"),
                                     F.count_if(F.col("n") == 1).alias("n_unique"))
    miss = missing_counts(df, table)
    cols = column_list(df.sparkSession, df, table)
    out = cols.join(miss, KEYS, "left").join(distinct, KEYS, "left")
    return out.select(*KEYS, "dtype", "n_missing",
                      F.try_divide(F.col("n_missing").cast("double"), F.col("n_rows").cast("double"))
                      .alias("share_missing"),
                      F.coalesce("n_distinct", F.lit(0)).cast("long").alias("n_distinct"),
                      F.coalesce("n_unique", F.lit(0)).cast("long").alias("n_unique"))


# Relative standard deviation of the distinct-count sketch: 2.5 standard errors inside 5%.
OVERVIEW_RSD = 0.02


def approx_column_overview(df: DataFrame, table: str, rsd: float = OVERVIEW_RSD,
                           exact_below: int = 1000) -> DataFrame:
    """Type, exact missing count and an approximate distinct count per column.

    One pass takes a HyperLogLog++ sketch of every column; a second pass counts exactly the
    columns the sketch puts below `exact_below`, whose distinct values are few by then.
    """
    spark = df.sparkSession
    fields = profiled_fields(df)
    agg = df.agg(*[F.approx_count_distinct(F.when(~is_missing(f), _q(f.name)), rsd).alias(f"_d{i}")
                   for i, f in enumerate(fields)]).first()
    small = [f for i, f in enumerate(fields) if agg[f"_d{i}"] < exact_below]
    approx = spark.createDataFrame([(table, f.name, int(agg[f"_d{i}"])) for i, f in enumerate(fields)],
                                   "table_name string, column_name string, _approx bigint")
    if small:
        exact = value_counts(df.select(*[_q(f.name) for f in small]), table) \
            .groupBy(*KEYS).agg(F.count("*").alias("_exact"))
        approx = approx.join(exact, KEYS, "left")
    else:
        approx = approx.withColumn("_exact", F.lit(None).cast("long"))
    small_names = [f.name for f in small]
    miss = missing_counts(df, table)
    cols = column_list(spark, df, table)
    out = cols.join(miss, KEYS, "left").join(approx, KEYS, "left")
    n_distinct = F.when(F.col("column_name").isin(small_names), F.coalesce("_exact", F.lit(0))) \
        .otherwise(F.col("_approx")) if small_names else F.col("_approx")
    return out.select(*KEYS, "dtype", "n_missing", n_distinct.cast("long").alias("n_distinct"))


def sample_skewness(g1: str, n: Column) -> Column:
    """Skewness with the sample correction; null below three values."""
    return F.when(n >= 3, F.col(g1) * F.sqrt(n * (n - 1)) / (n - 2))


def profile_alerts(df: DataFrame, table: str, counted: DataFrame | None = None) -> DataFrame:
    """Alerts per column: constant, unique, high_cardinality, missing, zeros, skewed.

    `counted` may hold the table's value_counts.
    """
    ov = profile_column_overview(df, table, counted)
    finite = F.when(F.abs("value") != float("inf"), F.col("value"))
    shape = numeric_values(df, table).groupBy(*KEYS).agg(
        F.count_if(F.col("value") == 0).alias("n_zeros"), F.count(finite).cast("double").alias("_n"), F.skewness(finite).alias("_g1"))
    detail = shape.select(*KEYS, "n_zeros", sample_skewness("_g1", F.col("_n")).alias("skewness"))
    rows = missing_counts(df, table).select(*KEYS, "n_rows")
    j = ov.join(rows, KEYS).join(detail, KEYS, "left")
    non_missing = F.col("n_rows") - F.col("n_missing")
    numeric = F.col("n_zeros").isNotNull()
    rules = [
        ("constant", F.col("n_distinct") == 1),
        ("unique", (F.col("n_distinct") > 1) & (F.col("n_distinct") == non_missing)),
        ("high_cardinality", (F.col("dtype") == "string") & (F.col("n_distinct") > HIGH_CARDINALITY)),
        ("missing", F.col("n_missing") > 0),
        ("zeros", numeric & (F.col("n_zeros") > F.lit(ZERO_SHARE) * F.col("n_rows"))),
        ("skewed", F.coalesce(F.abs("skewness") > SKEW_LIMIT, F.lit(False))),
    ]
    flags = F.array(*[F.when(cond, F.lit(name)) for name, cond in rules])
    return j.select(*KEYS, F.explode(flags).alias("alert")).where(F.col("alert").isNotNull())


def profile_correlation(df: DataFrame, table: str) -> DataFrame:
    """Pearson r for every ordered pair of numeric columns, on pairwise non-missing rows.

    One aggregation computes the co-moments of all pairs. r is null with fewer than two rows
    or a constant column; the diagonal is 1 otherwise.
    """
    fields = numeric_fields(df)
    vals = {f.name: F.when(~is_missing(f), _q(f.name).cast("double")) for f in fields}
    pairs = [(a, b) for i, a in enumerate(vals) for b in list(vals)[i:]]
    aggs = []
    for i, (a, b) in enumerate(pairs):
        x, y = vals[a], vals[b]
        aggs += [F.regr_count(y, x).alias(f"_n{i}"), F.regr_sxx(y, x).alias(f"_sxx{i}"),
                 F.regr_syy(y, x).alias(f"_syy{i}"), F.regr_sxy(y, x).alias(f"_sxy{i}")]
    if not pairs:
        return df.sparkSession.createDataFrame([], "table_name string, col_a string, col_b string, r double")
    agg = df.agg(*aggs)
    cells = []
    for i, (a, b) in enumerate(pairs):
        ok = (F.col(f"_n{i}") >= 2) & (F.col(f"_sxx{i}") > 0) & (F.col(f"_syy{i}") > 0)
        r = F.lit(1.0) if a == b else F.col(f"_sxy{i}") / F.sqrt(F.col(f"_sxx{i}") * F.col(f"_syy{i}"))
        r = F.when(ok, F.least(F.lit(1.0), F.greatest(F.lit(-1.0), r)))
        cells.append(F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), r.alias("r")))
        if a != b:
            cells.append(F.struct(F.lit(b).alias("a"), F.lit(a).alias("b"), r.alias("r")))
    return agg.select(F.explode(F.array(*cells)).alias("_c")).select(
        F.lit(table).alias("table_name"), F.col("_c.a").alias("col_a"), F.col("_c.b").alias("col_b"),
        F.col("_c.r").alias("r"))


# Largest sample taken with a top-k sort; larger ones pick a hash threshold by bisection.
TOPK_SAMPLE_LIMIT = 100_000


def seeded_sample(df: DataFrame, n: int = SAMPLE_ROWS, seed: int = 42, row_id: str = "_row_seq") -> DataFrame:
    """min(n, distinct rows) rows drawn without replacement, the same for the same seed and input.

    Rows are ranked by a seeded hash of their id. A hash threshold first keeps about 1.25·n
    candidates (rows sharing an id are copies and pass or fail together), the candidates are
    deduplicated by id, and the n lowest hashes are kept: by a top-k sort for small n, else by
    bisecting the hash threshold with distributed counts, so no task gathers the sample.
    """
    key = F.xxhash64(F.lit(seed), F.col(row_id))
    total = df.count()
    frac = min(1.0, 1.25 * n / max(total, 1))
    while True:
        cand = df
        if frac < 1.0:
            cut = int(-(2 ** 63) + frac * (2 ** 64))
            cand = df.where(key < F.lit(cut))
        cand = cand.dropDuplicates([row_id]).withColumn("_h", key)
        have = cand.count()
        if have >= n or frac >= 1.0:
            break
        frac = min(1.0, frac * 2)
    if have <= n:
        return cand.drop("_h")
    if n <= TOPK_SAMPLE_LIMIT:
        return cand.orderBy("_h", row_id).limit(n).drop("_h")
    lo, hi = cand.agg(F.min("_h"), F.max("_h")).first()
    while lo < hi:
        mid = (lo + hi) // 2
        if cand.where(F.col("_h") <= mid).count() >= n:
            hi = mid
        else:
            lo = mid + 1
    below = cand.where(F.col("_h") < lo)
    short = n - below.count()
    ties = cand.where(F.col("_h") == lo).orderBy(row_id).limit(short)
    return below.unionByName(ties).drop("_h")
