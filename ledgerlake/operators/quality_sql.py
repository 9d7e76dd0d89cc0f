"""The data-quality checks restated as plain SQL (DuckDB dialect), for comparison in tests."""

from __future__ import annotations

from ledgerlake.functions.text import WHITESPACE
from ledgerlake.plans.report_sql import SILVER_CTES

_WS = " || ".join(f"chr({ord(c)})" for c in WHITESPACE)

_PARSE = """coalesce(try_strptime(InvoiceDate, '%Y-%m-%d %H:%M:%S'),
                  timezone('UTC', try_strptime(InvoiceDate, '%Y-%m-%dT%H:%M:%S%z')),
                  try_strptime(InvoiceDate, '%m/%d/%Y %H:%M'))"""

LATE_ARRIVALS_SQL = f"""
WITH t AS (
  SELECT 'ecommerce_data' AS table_name, _row_seq, {_PARSE} AS invoice_date FROM ecommerce_data
  UNION ALL
  SELECT 'online_retail', _row_seq, {_PARSE} FROM online_retail
), m AS (
  SELECT *, max(invoice_date) OVER (PARTITION BY table_name ORDER BY _row_seq
             RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_earlier_date
  FROM t
)
SELECT table_name, _row_seq, invoice_date, max_earlier_date,
       CAST(epoch(max_earlier_date) - epoch(invoice_date) AS BIGINT) AS lag_seconds
FROM m WHERE max_earlier_date > invoice_date"""

INVOICE_ATTRIBUTE_CONFLICTS_SQL = SILVER_CTES + """
SELECT invoice_no, count(*) AS n_lines, count(DISTINCT customer_id) AS n_customers,
       count(DISTINCT country) AS n_countries, count(DISTINCT invoice_date) AS n_times
FROM silver GROUP BY invoice_no
HAVING count(DISTINCT customer_id) > 1 OR count(DISTINCT country) > 1
    OR count(DISTINCT invoice_date) > 1"""

COUNTRY_VARIANTS_SQL = f"""
WITH c AS (SELECT Country FROM ecommerce_data UNION ALL SELECT Country FROM online_retail),
f AS (SELECT upper(trim(Country, {_WS})) AS country_folded, Country FROM c)
SELECT country_folded, count(DISTINCT Country) AS n_spellings, count(*) AS n_rows
FROM f GROUP BY country_folded HAVING count(DISTINCT Country) > 1"""

STOCK_CODE_COLLISIONS_SQL = f"""
WITH c AS (SELECT StockCode FROM ecommerce_data UNION ALL SELECT StockCode FROM online_retail),
f AS (SELECT coalesce(trim(upper(replace(StockCode, 'ß', 'SS')), {_WS}), 'NONE') AS stock_code,
             StockCode FROM c)
SELECT stock_code,
       count(DISTINCT StockCode) + max(CASE WHEN StockCode IS NULL THEN 1 ELSE 0 END) AS n_spellings,
       count(*) AS n_rows
FROM f GROUP BY stock_code
HAVING count(DISTINCT StockCode) + max(CASE WHEN StockCode IS NULL THEN 1 ELSE 0 END) > 1"""

SOURCE_OVERLAP_SQL = SILVER_CTES + """
, k AS (
  SELECT bool_or(src_rank = 0) AS in_ecommerce, bool_or(src_rank = 1) AS in_retail, count(*) AS n
  FROM valid GROUP BY invoice_no, stock_code, customer_id, invoice_date, quantity
)
SELECT in_ecommerce, in_retail, count(*) AS n_keys, CAST(sum(n) AS BIGINT) AS n_rows
FROM k GROUP BY in_ecommerce, in_retail"""

DUPLICATE_PRICE_CONFLICTS_SQL = SILVER_CTES + """
SELECT invoice_no, stock_code, customer_id, invoice_date, quantity, count(*) AS n_rows,
       count(DISTINCT unit_price) AS n_prices, min(unit_price) AS min_price,
       max(unit_price) AS max_price, arg_max(unit_price, (src_rank, _row_seq)) AS kept_price
FROM valid GROUP BY invoice_no, stock_code, customer_id, invoice_date, quantity
HAVING count(DISTINCT unit_price) > 1"""

REJECT_REASON_SUMMARY_SQL = SILVER_CTES + """
SELECT source_dataset,
       CASE WHEN unit_price IS NULL THEN 'null'
            WHEN lower(CAST(unit_price AS VARCHAR)) LIKE '%nan%' THEN 'not_a_number'
            WHEN unit_price = 0 THEN 'zero' ELSE 'negative' END AS price_class,
       count(*) AS n_rows, count(DISTINCT invoice_no) AS n_invoices
FROM cleaned WHERE NOT price_ok GROUP BY 1, 2"""

REJECT_LOG_REPEATS_SQL = """
WITH per AS (
  SELECT invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id,
         country, is_guest_customer, is_return, source_dataset, rejection_reason, batch_id,
         count(*) AS n
  FROM rejected_history GROUP BY ALL
), f AS (
  SELECT *, min(batch_id) OVER (PARTITION BY invoice_no, stock_code, description, quantity,
         invoice_date, unit_price, customer_id, country, is_guest_customer, is_return,
         source_dataset, rejection_reason) AS first_batch
  FROM per
)
SELECT batch_id, CAST(sum(n) AS BIGINT) AS n_rows, count(*) AS n_lines,
       CAST(sum(n) AS BIGINT) - count(*) AS n_repeats,
       CAST(count_if(batch_id > first_batch) AS BIGINT) AS n_seen_before
FROM f GROUP BY batch_id"""

AUDIT_ROW_COUNTS_SQL = SILVER_CTES + """
SELECT 'read' AS stage, source_dataset, count(*) AS n_rows FROM cleaned GROUP BY source_dataset
UNION ALL SELECT 'valid', source_dataset, count(*) FROM valid GROUP BY source_dataset
UNION ALL SELECT 'rejected', source_dataset, count(*) FROM cleaned WHERE NOT price_ok
          GROUP BY source_dataset
UNION ALL SELECT 'before_dedup', 'all', count(*) FROM valid
UNION ALL SELECT 'after_dedup', 'all', count(*) FROM silver"""

PROFILE_DUPLICATES_SQL = """
SELECT 'ecommerce_data' AS table_name, 'row' AS scope, sum(n) AS n_rows, count(*) AS n_distinct,
       sum(n) - count(*) AS n_duplicates
FROM (SELECT count(*) AS n FROM ecommerce_data
      GROUP BY InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID,
               Country)
UNION ALL
SELECT 'ecommerce_data', 'key', sum(n), count(*), sum(n) - count(*)
FROM (SELECT count(*) AS n FROM ecommerce_data
      GROUP BY InvoiceNo, StockCode, CustomerID, InvoiceDate, Quantity)
UNION ALL
SELECT 'online_retail', 'row', sum(n), count(*), sum(n) - count(*)
FROM (SELECT count(*) AS n FROM online_retail
      GROUP BY Invoice, StockCode, Description, Quantity, InvoiceDate, Price, Customer_ID, Country)
UNION ALL
SELECT 'online_retail', 'key', sum(n), count(*), sum(n) - count(*)
FROM (SELECT count(*) AS n FROM online_retail
      GROUP BY Invoice, StockCode, Customer_ID, InvoiceDate, Quantity)"""

REJECT_LOG_COMPACTION_SQL = """
SELECT invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country,
       is_guest_customer, is_return, source_dataset, rejection_reason,
       min(batch_id) AS first_batch_id, max(batch_id) AS last_batch_id
FROM rejected_history GROUP BY ALL"""
