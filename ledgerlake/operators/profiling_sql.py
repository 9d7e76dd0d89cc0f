"""The bronze profiles restated as plain SQL (DuckDB dialect), for comparison in tests.

The statements cover the two exports with their own headers; they are generated from the
column lists below, which are the exports' schemas without `_row_seq`.
"""

from __future__ import annotations

# Profiled columns of each export: (header, Spark type name).
TABLE_COLUMNS = {
    "ecommerce_data": [("InvoiceNo", "string"), ("StockCode", "string"), ("Description", "string"),
                       ("Quantity", "bigint"), ("InvoiceDate", "string"), ("UnitPrice", "double"),
                       ("CustomerID", "double"), ("Country", "string")],
    "online_retail": [("index", "bigint"), ("Invoice", "string"), ("StockCode", "string"),
                      ("Description", "string"), ("Quantity", "bigint"), ("InvoiceDate", "string"),
                      ("Price", "double"), ("Customer_ID", "double"), ("Country", "string")],
}


def _missing(col: str, dtype: str) -> str:
    if dtype == "double":
        return f'("{col}" IS NULL OR lower(CAST("{col}" AS VARCHAR)) LIKE \'%nan%\')'
    return f'("{col}" IS NULL)'


def _union(parts: list[str]) -> str:
    return "\n  UNION ALL ".join(parts)


def _cols_values(kind: str | None = None) -> str:
    rows = [f"('{t}', '{c}', '{d}', {i})" for t, cols in TABLE_COLUMNS.items()
            for i, (c, d) in enumerate(cols)
            if kind is None or (kind == "numeric" and d != "string") or (kind == "string" and d == "string")]
    return "(VALUES " + ", ".join(rows) + ") AS c(table_name, column_name, dtype, pos)"


def _numeric_long() -> str:
    parts = [f"""SELECT '{t}' AS table_name, '{c}' AS column_name, CAST("{c}" AS DOUBLE) AS value
           FROM {t} WHERE NOT {_missing(c, d)}"""
             for t, cols in TABLE_COLUMNS.items() for c, d in cols if d != "string"]
    return _union(parts)


def _text_long() -> str:
    parts = [f"""SELECT '{t}' AS table_name, '{c}' AS column_name, CAST("{c}" AS VARCHAR) AS value,
                  {'NULL' if d == 'string' else f'CAST("{c}" AS DOUBLE)'} AS num,
                  {f'"{c}"' if d == 'string' else 'NULL'} AS txt
           FROM {t} WHERE NOT {_missing(c, d)}"""
             for t, cols in TABLE_COLUMNS.items() for c, d in cols]
    return _union(parts)


def _missing_counts() -> str:
    parts = [f"""SELECT '{t}' AS table_name, '{c}' AS column_name,
                  CAST(count_if({_missing(c, d)}) AS BIGINT) AS n_missing, count(*) AS n_rows FROM {t}"""
             for t, cols in TABLE_COLUMNS.items() for c, d in cols]
    return _union(parts)


PROFILE_SHAPE_SQL = _union([f"SELECT '{t}' AS table_name, count(*) AS n_rows, "
                            f"CAST({len(cols)} AS BIGINT) AS n_columns FROM {t}"
                            for t, cols in TABLE_COLUMNS.items()])

PROFILE_DTYPES_SQL = f"""
SELECT table_name, dtype, count(*) AS n_columns FROM {_cols_values()} GROUP BY table_name, dtype"""

PROFILE_NULLS_SQL = f"""
WITH m AS ({_missing_counts()})
SELECT table_name, column_name, n_missing * 100.0 / n_rows AS null_pct
FROM m WHERE n_missing > 0 ORDER BY null_pct DESC, table_name, column_name"""

PROFILE_DESCRIBE_SQL = f"""
WITH v AS ({_numeric_long()})
SELECT c.table_name, c.column_name, count(v.value) AS count, avg(v.value) AS mean,
       stddev_samp(v.value) AS std, min(v.value) AS min,
       quantile_cont(v.value, 0.25) AS q25, quantile_cont(v.value, 0.5) AS q50,
       quantile_cont(v.value, 0.75) AS q75, max(v.value) AS max
FROM {_cols_values('numeric')} LEFT JOIN v ON v.table_name = c.table_name AND v.column_name = c.column_name
GROUP BY c.table_name, c.column_name"""

PROFILE_NUMERIC_DETAIL_SQL = f"""
WITH allv AS ({_numeric_long()}),
v AS (SELECT * FROM allv WHERE abs(value) <> 'inf'::DOUBLE),
s AS (SELECT table_name, column_name, count(*) AS n, avg(value) AS mean,
             quantile_cont(value, 0.5) AS med FROM v GROUP BY ALL),
mom AS (SELECT v.table_name, v.column_name, avg(power(value - mean, 2)) AS m2,
               avg(power(value - mean, 3)) AS m3, avg(power(value - mean, 4)) AS m4,
               quantile_cont(abs(value - med), 0.5) AS mad
        FROM v JOIN s USING (table_name, column_name) GROUP BY ALL),
agg AS (SELECT table_name, column_name, sum(value) AS total, max(value) - min(value) AS value_range,
               quantile_cont(value, 0.05) AS p05, quantile_cont(value, 0.95) AS p95,
               quantile_cont(value, 0.75) - quantile_cont(value, 0.25) AS iqr,
               var_samp(value) AS variance, stddev_samp(value) AS sd, avg(value) AS mean, count(*) AS n
        FROM v GROUP BY ALL),
cnt AS (SELECT table_name, column_name, CAST(count_if(value = 0) AS BIGINT) AS n_zeros,
               CAST(count_if(value < 0) AS BIGINT) AS n_negative,
               CAST(count_if(abs(value) = 'inf'::DOUBLE) AS BIGINT) AS n_infinite
        FROM allv GROUP BY ALL)
SELECT c.table_name, c.column_name, a.total, a.value_range, a.p05, a.p95, a.iqr, a.variance,
       CASE WHEN a.mean <> 0 THEN a.sd / a.mean END AS cv, m.mad,
       CASE WHEN a.n >= 3 AND m.m2 > 0
            THEN m.m3 / power(m.m2, 1.5) * sqrt(a.n * (a.n - 1.0)) / (a.n - 2) END AS skewness,
       CASE WHEN a.n >= 4 AND m.m2 > 0
            THEN ((a.n + 1.0) * (m.m4 / (m.m2 * m.m2) - 3) + 6) * (a.n - 1.0)
                 / ((a.n - 2.0) * (a.n - 3.0)) END AS kurtosis,
       coalesce(k.n_zeros, 0) AS n_zeros, coalesce(k.n_negative, 0) AS n_negative,
       coalesce(k.n_infinite, 0) AS n_infinite
FROM {_cols_values('numeric')}
LEFT JOIN agg a ON a.table_name = c.table_name AND a.column_name = c.column_name
LEFT JOIN mom m ON m.table_name = c.table_name AND m.column_name = c.column_name
LEFT JOIN cnt k ON k.table_name = c.table_name AND k.column_name = c.column_name"""

PROFILE_HISTOGRAM_SQL = f"""
WITH v AS ({_numeric_long()}),
mm AS (SELECT table_name, column_name, min(value) AS lo, max(value) AS hi FROM v GROUP BY ALL),
grid AS (SELECT table_name, column_name, lo, hi, b AS bin
         FROM mm, range(1, 51) r(b) WHERE hi > lo OR b = 1),
binned AS (SELECT v.table_name, v.column_name, g.bin
           FROM v JOIN grid g ON v.table_name = g.table_name AND v.column_name = g.column_name
            AND (g.hi = g.lo OR (value >= lo + (g.bin - 1) * ((hi - lo) / 50.0)
                                 AND (value < lo + g.bin * ((hi - lo) / 50.0) OR g.bin = 50)))),
cnt AS (SELECT table_name, column_name, bin, count(*) AS n FROM binned GROUP BY ALL)
SELECT g.table_name, g.column_name, CAST(g.bin AS BIGINT) AS bin,
       CASE WHEN hi = lo THEN lo ELSE lo + (g.bin - 1) * ((hi - lo) / 50.0) END AS lower,
       CASE WHEN hi = lo THEN hi ELSE lo + g.bin * ((hi - lo) / 50.0) END AS upper,
       coalesce(c.n, 0) AS n
FROM grid g LEFT JOIN cnt c USING (table_name, column_name, bin)"""

PROFILE_TEXT_LENGTHS_SQL = f"""
WITH t AS ({_text_long()}),
l AS (SELECT table_name, column_name, length(value) AS len FROM t WHERE txt IS NOT NULL)
SELECT c.table_name, c.column_name, count(l.len) AS n_values, min(l.len) AS min_length,
       avg(l.len) AS mean_length, quantile_cont(l.len, 0.5) AS median_length,
       max(l.len) AS max_length
FROM {_cols_values('string')} LEFT JOIN l ON l.table_name = c.table_name AND l.column_name = c.column_name
GROUP BY c.table_name, c.column_name"""

_VALUE_COUNTS = f"""
t AS ({_text_long()}),
vc AS (SELECT table_name, column_name, value, num, txt, count(*) AS n FROM t GROUP BY ALL)"""

PROFILE_COLUMN_OVERVIEW_SQL = f"""
WITH {_VALUE_COUNTS},
d AS (SELECT table_name, column_name, count(*) AS n_distinct, count_if(n = 1) AS n_unique
      FROM vc GROUP BY ALL),
m AS ({_missing_counts()})
SELECT c.table_name, c.column_name, c.dtype, m.n_missing,
       CAST(m.n_missing AS DOUBLE) / m.n_rows AS share_missing,
       coalesce(d.n_distinct, 0) AS n_distinct, CAST(coalesce(d.n_unique, 0) AS BIGINT) AS n_unique
FROM {_cols_values()}
JOIN m ON m.table_name = c.table_name AND m.column_name = c.column_name
LEFT JOIN d ON d.table_name = c.table_name AND d.column_name = c.column_name"""

PROFILE_VALUE_FREQUENCIES_SQL = f"""
WITH {_VALUE_COUNTS},
r AS (
  SELECT table_name, column_name, value, n,
         row_number() OVER (PARTITION BY table_name, column_name
                            ORDER BY n DESC, num ASC NULLS LAST, txt ASC NULLS LAST) AS rc,
         row_number() OVER (PARTITION BY table_name, column_name
                            ORDER BY num ASC NULLS LAST, txt ASC NULLS LAST) AS rs,
         row_number() OVER (PARTITION BY table_name, column_name
                            ORDER BY num DESC NULLS LAST, txt DESC NULLS LAST) AS rl
  FROM vc)
SELECT table_name, column_name, 'common' AS kind, rc AS rank, value, n FROM r WHERE rc <= 10
UNION ALL SELECT table_name, column_name, 'smallest', rs, value, n FROM r WHERE rs <= 5
UNION ALL SELECT table_name, column_name, 'largest', rl, value, n FROM r WHERE rl <= 5"""


def _pairs_sql() -> str:
    parts = []
    for t, cols in TABLE_COLUMNS.items():
        nums = [c for c, d in cols if d != "string"]
        for a in nums:
            for b in nums:
                da = dict(cols)[a]
                db = dict(cols)[b]
                xa = f'CASE WHEN NOT {_missing(a, da)} THEN CAST("{a}" AS DOUBLE) END'
                xb = f'CASE WHEN NOT {_missing(b, db)} THEN CAST("{b}" AS DOUBLE) END'
                parts.append(f"""SELECT '{t}' AS table_name, '{a}' AS col_a, '{b}' AS col_b,
                  regr_count({xb}, {xa}) AS n, regr_sxx({xb}, {xa}) AS sxx,
                  regr_syy({xb}, {xa}) AS syy, regr_sxy({xb}, {xa}) AS sxy,
                  {'true' if a == b else 'false'} AS diag FROM {t}""")
    return _union(parts)


PROFILE_CORRELATION_SQL = f"""
WITH p AS ({_pairs_sql()})
SELECT table_name, col_a, col_b,
       CASE WHEN n >= 2 AND sxx > 0 AND syy > 0
            THEN CASE WHEN diag THEN 1.0 ELSE greatest(-1.0, least(1.0, sxy / sqrt(sxx * syy))) END
       END AS r
FROM p"""

PROFILE_ALERTS_SQL = f"""
WITH ov AS ({PROFILE_COLUMN_OVERVIEW_SQL}),
det AS ({PROFILE_NUMERIC_DETAIL_SQL}),
m AS ({_missing_counts()}),
j AS (SELECT ov.*, m.n_rows, det.n_zeros, det.skewness
      FROM ov JOIN m USING (table_name, column_name)
      LEFT JOIN det USING (table_name, column_name))
SELECT table_name, column_name, 'constant' AS alert FROM j WHERE n_distinct = 1
UNION ALL SELECT table_name, column_name, 'unique' FROM j
          WHERE n_distinct > 1 AND n_distinct = n_rows - n_missing
UNION ALL SELECT table_name, column_name, 'high_cardinality' FROM j
          WHERE dtype = 'string' AND n_distinct > 50
UNION ALL SELECT table_name, column_name, 'missing' FROM j WHERE n_missing > 0
UNION ALL SELECT table_name, column_name, 'zeros' FROM j
          WHERE n_zeros IS NOT NULL AND n_zeros > 0.10 * n_rows
UNION ALL SELECT table_name, column_name, 'skewed' FROM j WHERE abs(skewness) > 20"""
