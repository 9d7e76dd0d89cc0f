"""The customer and basket analyses restated as plain SQL (DuckDB dialect), for the tests."""

from __future__ import annotations

from ledgerlake.plans.report_sql import SILVER_CTES

CUSTOMER_RFM_SQL = SILVER_CTES + """,
customers AS (
  SELECT customer_id,
         date_diff('day', max(date_id) FILTER (WHERE NOT is_return), (SELECT max(date_id) FROM fact_sales)) AS recency_days,
         count(DISTINCT invoice_no) FILTER (WHERE NOT is_return) AS n_invoices,
         CAST(sum(CAST(gross_revenue AS DECIMAL(38,12))) AS DOUBLE) AS net_revenue
  FROM fact_sales WHERE customer_id <> -1
  GROUP BY customer_id HAVING count(*) FILTER (WHERE NOT is_return) > 0
)
SELECT customer_id, recency_days, n_invoices, net_revenue,
       1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS r_score,
       1 + 5 * (rank() OVER (ORDER BY n_invoices) - 1) // count(*) OVER () AS f_score,
       1 + 5 * (rank() OVER (ORDER BY round(net_revenue, 4)) - 1) // count(*) OVER () AS m_score
FROM customers"""

RETURNED_PURCHASES_SQL = SILVER_CTES + """
SELECT r.invoice_no, r.stock_code, r.customer_id, r.exact_timestamp, r.quantity, r.unit_price,
       s.invoice_no AS sale_invoice_no, s.exact_timestamp AS sale_timestamp, s.quantity AS sale_quantity,
       s.unit_price AS sale_unit_price, date_diff('day', s.date_id, r.date_id) AS days_to_return
FROM fact_sales r LEFT JOIN fact_sales s
  ON NOT s.is_return AND s.customer_id = r.customer_id AND s.stock_code = r.stock_code
     AND s.exact_timestamp <= r.exact_timestamp
WHERE r.is_return AND r.customer_id <> -1
QUALIFY row_number() OVER (PARTITION BY r.invoice_no, r.stock_code, r.customer_id, r.exact_timestamp, r.quantity
                           ORDER BY s.exact_timestamp DESC, s.invoice_no DESC, s.quantity DESC) = 1"""

PRODUCT_AFFINITY_SQL = SILVER_CTES + """,
baskets AS (SELECT DISTINCT invoice_no, stock_code FROM fact_sales WHERE NOT is_return),
total AS (SELECT count(DISTINCT invoice_no) AS n FROM baskets),
products AS (SELECT stock_code, count(*) AS n FROM baskets GROUP BY stock_code),
pairs AS (
  SELECT a.stock_code AS antecedent, b.stock_code AS consequent, count(*) AS n_baskets
  FROM baskets a JOIN baskets b ON a.invoice_no = b.invoice_no AND a.stock_code <> b.stock_code
  GROUP BY ALL
)
SELECT antecedent, consequent, n_baskets, n_baskets / total.n AS support, n_baskets / a.n AS confidence,
       n_baskets / a.n / (b.n / total.n) AS lift
FROM pairs, total, products a, products b
WHERE a.stock_code = antecedent AND b.stock_code = consequent AND n_baskets * 100 >= total.n"""

COHORT_RETURN_SHARE_SQL = SILVER_CTES + """,
traced AS (
  SELECT date_trunc('month', s.date_id) AS cohort, date_diff('month', s.date_id, r.date_id) AS months_since, r.gross_revenue
  FROM fact_sales r JOIN fact_sales s
    ON NOT s.is_return AND s.customer_id = r.customer_id AND s.stock_code = r.stock_code
       AND s.exact_timestamp <= r.exact_timestamp
  WHERE r.is_return AND r.customer_id <> -1
  QUALIFY row_number() OVER (PARTITION BY r.invoice_no, r.stock_code, r.customer_id, r.exact_timestamp, r.quantity
                             ORDER BY s.exact_timestamp DESC, s.invoice_no DESC, s.quantity DESC) = 1
),
cohorts AS (
  SELECT date_trunc('month', date_id) AS cohort, CAST(sum(CAST(gross_revenue AS DECIMAL(38,12))) AS DOUBLE) AS purchase_value
  FROM fact_sales WHERE NOT is_return AND customer_id <> -1 GROUP BY ALL
),
returned AS (
  SELECT cohort, months_since, -CAST(sum(CAST(gross_revenue AS DECIMAL(38,12))) AS DOUBLE) AS returned_value
  FROM (SELECT * FROM traced UNION ALL SELECT cohort, 0, 0 FROM cohorts) GROUP BY ALL
)
SELECT year(cohort) AS anio, month(cohort) AS mes, months_since, purchase_value, returned_value,
       returned_value / purchase_value AS return_share
FROM cohorts JOIN returned USING (cohort)"""
