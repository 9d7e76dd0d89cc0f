"""The gold tables and reports restated as plain SQL (DuckDB dialect).

Each constant is a complete statement over the views `ecommerce_data` and `online_retail`, and
computes the same result as the DataFrame job of the same name. The tests run both and compare
them. Money totals are exact decimal sums, as in the DataFrame code.
"""

from __future__ import annotations

from ledgerlake.functions.text import WHITESPACE

# NaN test that holds for every NaN bit pattern Parquet files may carry.
def _nan(col: str) -> str:
    return f"(lower(CAST({col} AS VARCHAR)) LIKE '%nan%')"


# White space stripped from both ends of codes and descriptions, as SQL text.
_WS = " || ".join(f"chr({ord(c)})" for c in WHITESPACE)

SILVER_CTES = f"""
WITH raw_lines AS (
  SELECT CAST(InvoiceNo AS VARCHAR) AS invoice_no, StockCode AS raw_code, Description AS raw_desc,
         Quantity AS quantity, InvoiceDate AS raw_date, CAST(UnitPrice AS DOUBLE) AS unit_price,
         CAST(CustomerID AS DOUBLE) AS raw_cust, Country AS country, _row_seq,
         0 AS src_rank, 'ecommerce_data' AS source_dataset
  FROM ecommerce_data
  UNION ALL
  SELECT CAST(Invoice AS VARCHAR), StockCode, Description, Quantity, InvoiceDate,
         CAST(Price AS DOUBLE), CAST(Customer_ID AS DOUBLE), Country, _row_seq,
         1, 'online_retail'
  FROM online_retail
),
cleaned AS (
  SELECT invoice_no,
         coalesce(trim(upper(replace(raw_code, 'ß', 'SS')), {_WS}), 'NONE') AS stock_code,
         trim(upper(replace(raw_desc, 'ß', 'SS')), {_WS}) AS description,
         quantity,
         coalesce(try_strptime(raw_date, '%Y-%m-%d %H:%M:%S'),
                  timezone('UTC', try_strptime(raw_date, '%Y-%m-%dT%H:%M:%S%z')),
                  try_strptime(raw_date, '%m/%d/%Y %H:%M')) AS invoice_date,
         unit_price,
         CASE WHEN raw_cust IS NULL OR {_nan('raw_cust')} THEN -1
              ELSE CAST(trunc(raw_cust) AS BIGINT) END AS customer_id,
         country,
         coalesce(raw_cust IS NULL OR {_nan('raw_cust')}, true) AS is_guest_customer,
         coalesce(quantity <= 0, false) AS is_return,
         source_dataset, _row_seq, src_rank,
         coalesce(unit_price > 0 AND NOT {_nan('unit_price')}, false) AS price_ok
  FROM raw_lines
),
valid AS (SELECT * FROM cleaned WHERE price_ok),
silver AS (
  SELECT invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id,
         country, is_guest_customer, is_return, source_dataset
  FROM (SELECT *, row_number() OVER (
          PARTITION BY invoice_no, stock_code, customer_id, invoice_date, quantity
          ORDER BY src_rank DESC, _row_seq DESC) AS rn
        FROM valid)
  WHERE rn = 1
),
fact_sales AS (
  SELECT invoice_no, stock_code, customer_id, CAST(invoice_date AS DATE) AS date_id,
         invoice_date AS exact_timestamp, country, quantity, unit_price,
         quantity * unit_price AS gross_revenue, is_return, source_dataset
  FROM silver
),
dim_products AS (
  SELECT stock_code, description,
         CASE WHEN contains(description, 'SHIRT') OR contains(description, 'BAG')
                   OR contains(description, 'NECKLACE') THEN 'Ropa y Accesorios'
              WHEN contains(description, 'PHONE') OR contains(description, 'CABLE')
                   OR contains(description, 'USB') THEN 'Electrónica'
              WHEN contains(description, 'BALL') OR contains(description, 'BIKE')
                   OR contains(description, 'SPORT') THEN 'Deportes'
              WHEN contains(description, 'PAPER') OR contains(description, 'PEN')
                   OR contains(description, 'PENCIL') THEN 'Papelería'
              ELSE 'Hogar y Decoración' END AS category,
         'Global' AS provider_country, true AS is_active
  FROM (SELECT stock_code, max(description) AS description FROM silver GROUP BY stock_code)
),
dim_customers AS (
  SELECT DISTINCT customer_id, is_guest_customer,
         CASE WHEN is_guest_customer THEN 'Guest' ELSE 'Registered' END AS customer_type
  FROM silver
)
"""

_REV = "CAST(sum(CAST(gross_revenue AS DECIMAL(18,4))) AS DOUBLE)"

UNIFY_SILVER_SQL = SILVER_CTES + "SELECT * FROM silver"

FACT_SALES_SQL = SILVER_CTES + "SELECT * FROM fact_sales"

DIM_PRODUCTS_SQL = SILVER_CTES + "SELECT * FROM dim_products"

DIM_CUSTOMERS_SQL = SILVER_CTES + "SELECT * FROM dim_customers"

TRANSFORM_ECOMMERCE_SQL = SILVER_CTES + """
SELECT invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id,
       country, is_guest_customer, is_return, source_dataset
FROM valid WHERE source_dataset = 'ecommerce_data'"""

TRANSFORM_RETAIL_SQL = SILVER_CTES + """
SELECT invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id,
       country, is_guest_customer, is_return, source_dataset
FROM valid WHERE source_dataset = 'online_retail'"""

QUARANTINE_REJECTS_SQL = SILVER_CTES + """
SELECT invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id,
       country, is_guest_customer, is_return, source_dataset,
       'Precio unitario menor o igual a cero' AS rejection_reason,
       TIMESTAMP '2011-12-10 06:00:00' AS rejection_date, 'b20111209' AS batch_id
FROM cleaned WHERE NOT price_ok"""

MONTHLY_NET_SALES_SQL = SILVER_CTES + f"""
SELECT CAST(year(date_id) AS BIGINT) AS anio, CAST(month(date_id) AS BIGINT) AS mes,
       {_REV} AS ventas_netas
FROM fact_sales GROUP BY 1, 2 ORDER BY 1, 2"""

CATEGORY_REVENUE_RETURNS_SQL = SILVER_CTES + f"""
SELECT p.category, {_REV} AS total_revenue_bruto,
       CAST(count_if(f.is_return) AS DOUBLE) * 100.0 / count(*) AS porcentaje_devoluciones
FROM fact_sales f JOIN dim_products p ON f.stock_code = p.stock_code
GROUP BY p.category ORDER BY total_revenue_bruto DESC NULLS FIRST, p.category"""

TOP_PRODUCTS_BY_REVENUE_SQL = SILVER_CTES + f"""
SELECT p.description, {_REV} AS revenue_neto
FROM fact_sales f JOIN dim_products p ON f.stock_code = p.stock_code
GROUP BY p.description ORDER BY revenue_neto DESC NULLS FIRST, p.description NULLS LAST LIMIT 10"""

TOP_PRODUCTS_BY_RETURN_RATE_SQL = SILVER_CTES + """
SELECT p.description,
       CAST(count_if(f.is_return) AS DOUBLE) * 100.0 / count(*) AS tasa_devolucion
FROM fact_sales f JOIN dim_products p ON f.stock_code = p.stock_code
GROUP BY p.description HAVING count(*) > 50
ORDER BY tasa_devolucion DESC NULLS FIRST, p.description NULLS LAST LIMIT 10"""

COUNTRY_TICKETS_ALL_SQL = SILVER_CTES + f"""
SELECT country, count(DISTINCT invoice_no) AS total_transacciones,
       {_REV} / count(DISTINCT invoice_no) AS ticket_promedio
FROM fact_sales GROUP BY country"""

COUNTRY_TICKETS_SQL = COUNTRY_TICKETS_ALL_SQL + """
ORDER BY total_transacciones DESC, country NULLS LAST LIMIT 10"""

CUSTOMER_TYPE_BEHAVIOR_SQL = SILVER_CTES + f"""
SELECT c.customer_type, count(DISTINCT f.invoice_no) AS total_transacciones,
       {_REV} AS total_revenue,
       {_REV} / count(DISTINCT f.invoice_no) AS ticket_promedio,
       CAST(count_if(f.is_return) AS DOUBLE) * 100.0 / count(*) AS tasa_devolucion
FROM fact_sales f JOIN dim_customers c ON f.customer_id = c.customer_id
GROUP BY c.customer_type"""

UNDESCRIBED_PRODUCTS_ALL_SQL = SILVER_CTES + """
SELECT stock_code, count(*) AS veces_vendido
FROM fact_sales
WHERE stock_code NOT IN (SELECT stock_code FROM dim_products
                         WHERE description IS NOT NULL AND description <> '')
GROUP BY stock_code"""

UNDESCRIBED_PRODUCTS_SQL = UNDESCRIBED_PRODUCTS_ALL_SQL + """
ORDER BY veces_vendido DESC, stock_code NULLS LAST LIMIT 10"""

UNIQUE_PRODUCT_CODES_SQL = SILVER_CTES + """
SELECT count(DISTINCT stock_code) AS total_codigos_unicos FROM dim_products"""

MONTHLY_CATEGORY_NET_SALES_SQL = SILVER_CTES + f"""
SELECT CAST(year(f.date_id) AS BIGINT) AS anio, CAST(month(f.date_id) AS BIGINT) AS mes,
       p.category, {_REV} AS ventas_netas
FROM fact_sales f JOIN dim_products p ON f.stock_code = p.stock_code
GROUP BY 1, 2, 3"""

COUNTRY_MONTHLY_NET_SALES_SQL = SILVER_CTES + f"""
SELECT country, CAST(year(date_id) AS BIGINT) AS anio, CAST(month(date_id) AS BIGINT) AS mes,
       {_REV} AS ventas_netas, count(DISTINCT invoice_no) AS n_invoices
FROM fact_sales GROUP BY 1, 2, 3"""

MONTHLY_RETURN_RATE_SQL = SILVER_CTES + """
SELECT CAST(year(date_id) AS BIGINT) AS anio, CAST(month(date_id) AS BIGINT) AS mes,
       count(*) AS n_lines, CAST(count_if(is_return) AS BIGINT) AS n_return_lines,
       CAST(count_if(is_return) AS DOUBLE) * 100.0 / count(*) AS tasa_devolucion
FROM fact_sales GROUP BY 1, 2"""

DAILY_NET_SALES_SQL = SILVER_CTES + f"""
SELECT date_id, count(*) AS n_lines, count(DISTINCT invoice_no) AS n_invoices,
       {_REV} AS ventas_netas
FROM fact_sales GROUP BY date_id"""

CUSTOMER_TYPE_MONTHLY_SQL = SILVER_CTES + f"""
SELECT c.customer_type, CAST(year(f.date_id) AS BIGINT) AS anio,
       CAST(month(f.date_id) AS BIGINT) AS mes,
       count(DISTINCT f.invoice_no) AS total_transacciones, {_REV} AS total_revenue
FROM fact_sales f JOIN dim_customers c ON f.customer_id = c.customer_id
GROUP BY 1, 2, 3"""

CATEGORY_PRODUCT_COUNTS_SQL = SILVER_CTES + """
SELECT p.category, count(DISTINCT p.stock_code) AS n_products, count(f.stock_code) AS n_lines
FROM dim_products p LEFT JOIN fact_sales f ON f.stock_code = p.stock_code
GROUP BY p.category"""

COUNTRY_RETURN_RATES_SQL = SILVER_CTES + """
SELECT country, count(*) AS n_lines, CAST(count_if(is_return) AS BIGINT) AS n_return_lines,
       CAST(count_if(is_return) AS DOUBLE) * 100.0 / count(*) AS tasa_devolucion
FROM fact_sales GROUP BY country"""

TOP_CUSTOMERS_BY_REVENUE_SQL = SILVER_CTES + f"""
SELECT customer_id, {_REV} AS total_revenue, count(DISTINCT invoice_no) AS total_transacciones
FROM fact_sales WHERE customer_id <> -1
GROUP BY customer_id ORDER BY total_revenue DESC NULLS FIRST, customer_id LIMIT 10"""

INVOICE_TOTALS_SQL = SILVER_CTES + f"""
SELECT invoice_no, count(*) AS n_lines, CAST(sum(quantity) AS BIGINT) AS total_quantity,
       CAST(count_if(is_return) AS BIGINT) AS n_return_lines, {_REV} AS net_revenue
FROM fact_sales GROUP BY invoice_no"""

DAILY_PRODUCT_NET_REVENUE_SQL = SILVER_CTES + f"""
SELECT stock_code, date_id,
       coalesce(CAST(sum(CAST(gross_revenue AS DECIMAL(18,4))) FILTER (WHERE NOT is_return)
                     AS DOUBLE), 0.0) AS sales,
       coalesce(CAST(sum(CAST(gross_revenue AS DECIMAL(18,4))) FILTER (WHERE is_return)
                     AS DOUBLE), 0.0) AS returns,
       {_REV} AS net_revenue
FROM fact_sales GROUP BY stock_code, date_id"""

GUEST_SHARE_BY_COUNTRY_SQL = SILVER_CTES + """
SELECT country, count(*) AS n_lines, CAST(count_if(customer_id = -1) AS BIGINT) AS n_guest_lines,
       CAST(count_if(customer_id = -1) AS DOUBLE) * 100.0 / count(*) AS guest_pct,
       coalesce(CAST(sum(CAST(gross_revenue AS DECIMAL(18,4))) FILTER (WHERE customer_id = -1)
                     AS DOUBLE), 0.0) AS revenue_guest,
       coalesce(CAST(sum(CAST(gross_revenue AS DECIMAL(18,4))) FILTER (WHERE customer_id <> -1)
                     AS DOUBLE), 0.0) AS revenue_registered
FROM fact_sales GROUP BY country"""

LATEST_VALID_DESCRIPTION_SQL = SILVER_CTES + """
SELECT s.stock_code, l.description
FROM (SELECT DISTINCT stock_code FROM silver) s
LEFT JOIN (SELECT stock_code, arg_max(description, (invoice_date, description)) AS description
           FROM silver WHERE description IS NOT NULL AND description <> ''
           GROUP BY stock_code) l ON s.stock_code = l.stock_code"""

INCONSISTENT_DESCRIPTIONS_SQL = SILVER_CTES + """
SELECT stock_code, count(DISTINCT description) AS n_descriptions
FROM silver WHERE description IS NOT NULL AND description <> ''
GROUP BY stock_code HAVING count(DISTINCT description) > 1"""

CUSTOMER_COHORTS_SQL = SILVER_CTES + """
, pm AS (
  SELECT customer_id, year(date_id) * 100 + month(date_id) AS ym,
         sum(CAST(gross_revenue AS DECIMAL(18,4))) AS rev
  FROM fact_sales WHERE customer_id <> -1 GROUP BY ALL
), fm AS (SELECT customer_id, min(year(date_id) * 100 + month(date_id)) AS cohort
          FROM fact_sales WHERE NOT is_return GROUP BY customer_id)
SELECT CAST(cohort // 100 AS BIGINT) AS cohort_anio, CAST(cohort % 100 AS BIGINT) AS cohort_mes,
       CAST(ym // 100 AS BIGINT) AS anio, CAST(ym % 100 AS BIGINT) AS mes,
       count(*) AS n_customers, CAST(sum(rev) AS DOUBLE) AS net_revenue
FROM pm JOIN fm USING (customer_id) WHERE ym >= cohort GROUP BY cohort, ym"""

MONTHLY_SOURCE_COVERAGE_SQL = SILVER_CTES + """
, held AS (
  SELECT invoice_date, bool_or(src_rank = 0) AS e, bool_or(src_rank = 1) AS r
  FROM valid GROUP BY invoice_no, stock_code, customer_id, invoice_date, quantity
)
SELECT CAST(year(invoice_date) AS BIGINT) AS anio, CAST(month(invoice_date) AS BIGINT) AS mes,
       count_if(e AND NOT r) AS only_ecommerce, count_if(r AND NOT e) AS only_retail, count_if(e AND r) AS both
FROM held GROUP BY 1, 2"""

COUNTRY_MONTHLY_RETURN_VALUE_SQL = SILVER_CTES + """
SELECT country, CAST(year(date_id) AS BIGINT) AS anio, CAST(month(date_id) AS BIGINT) AS mes,
       coalesce(CAST(sum(CAST(gross_revenue AS DECIMAL(18,4))) FILTER (is_return) AS DOUBLE), 0.0) AS returns
FROM fact_sales GROUP BY 1, 2, 3"""

DAILY_SALES_LOAD_SQL = SILVER_CTES + """,
export_lines AS (SELECT *, CAST(invoice_date AS DATE) AS date_id FROM cleaned WHERE source_dataset = 'ecommerce_data'),
new_lines AS (
  SELECT date_id, quantity, unit_price
  FROM export_lines e
  WHERE price_ok AND NOT EXISTS (
    SELECT 1 FROM valid r
    WHERE r.source_dataset = 'online_retail' AND r.invoice_no IS NOT DISTINCT FROM e.invoice_no
      AND r.stock_code = e.stock_code AND r.customer_id = e.customer_id AND r.invoice_date = e.invoice_date
      AND r.quantity IS NOT DISTINCT FROM e.quantity)
  QUALIFY row_number() OVER (
    PARTITION BY invoice_no, stock_code, customer_id, invoice_date, quantity ORDER BY _row_seq DESC) = 1
),
days AS (
  SELECT date_id, count(*) AS n_read, count(*) FILTER (WHERE NOT price_ok) AS n_rejected FROM export_lines GROUP BY date_id
),
added AS (
  SELECT date_id, count(*) AS n_new, sum(quantity * unit_price) AS revenue FROM new_lines GROUP BY date_id
)
SELECT date_id, n_read, n_rejected, coalesce(n_new, 0) AS n_new, n_read - n_rejected - coalesce(n_new, 0) AS n_known,
       coalesce(revenue, 0.0) AS net_revenue_new
FROM days LEFT JOIN added USING (date_id)"""

MONTHLY_REVENUE_DRIVERS_SQL = SILVER_CTES + """,
months AS (SELECT DISTINCT date_trunc('month', date_id) AS m FROM fact_sales),
sales AS (
  SELECT date_trunc('month', date_id) AS m, stock_code, sum(quantity) AS q, sum(CAST(gross_revenue AS DECIMAL(38,12))) AS r
  FROM fact_sales WHERE NOT is_return GROUP BY ALL
),
paired AS (
  SELECT coalesce(n.m, b.m + INTERVAL 1 MONTH) AS m, n.q AS q, CAST(n.r AS DOUBLE) AS r, b.q AS q0, CAST(b.r AS DOUBLE) AS r0
  FROM sales n FULL JOIN sales b ON n.stock_code = b.stock_code AND n.m = b.m + INTERVAL 1 MONTH
),
effects AS (
  SELECT m, sum((q - q0) * (r0 / q0)) AS volume_effect, sum(q * (r / q - r0 / q0)) AS price_effect,
         sum(r) FILTER (WHERE q0 IS NULL) AS gained_products, -sum(r0) FILTER (WHERE q IS NULL) AS lost_products
  FROM paired GROUP BY m
),
totals AS (
  SELECT date_trunc('month', date_id) AS m, sum(CAST(gross_revenue AS DECIMAL(38,12))) AS net,
         coalesce(sum(CAST(gross_revenue AS DECIMAL(38,12))) FILTER (WHERE is_return), 0) AS returned
  FROM fact_sales GROUP BY ALL
)
SELECT year(m) AS anio, month(m) AS mes, round(coalesce(volume_effect, 0), 4) AS volume_effect,
       round(coalesce(price_effect, 0), 4) AS price_effect, round(coalesce(gained_products, 0), 4) AS gained_products,
       round(coalesce(lost_products, 0), 4) AS lost_products,
       round(CAST(n.returned - coalesce(b.returned, 0) AS DOUBLE), 4) AS returns_effect,
       round(CAST(n.net - coalesce(b.net, 0) AS DOUBLE), 4) AS net_change
FROM months LEFT JOIN effects USING (m) LEFT JOIN totals n USING (m)
LEFT JOIN (SELECT m + INTERVAL 1 MONTH AS m, net, returned FROM totals) b USING (m)"""
