"""How customers buy: scores of their activity, the purchases behind returns, and products bought together.

All functions take the sales fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.money import exact_sum, exact_sum_if
from ledgerlake.functions.numeric import GUEST_ID
from ledgerlake.operators.quantiles import bin_limits

SCORES = 5
MIN_SUPPORT_PCT = 1


def customer_activity(fact: DataFrame) -> DataFrame:
    """Per customer: latest line, latest purchase, invoices with purchases (0 for guests) and net revenue."""
    bought = ~F.col("is_return")
    return fact.groupBy("customer_id").agg(
        F.max("date_id").alias("last_line"),
        F.max(F.when(bought, F.col("date_id"))).alias("last_purchase"),
        F.count_distinct(F.when(bought & (F.col("customer_id") != GUEST_ID), F.col("invoice_no"))).alias("n_invoices"),
        exact_sum(F.col("gross_revenue")).alias("net_revenue"))


def customer_rfm(activity: DataFrame) -> DataFrame:
    """Recency, frequency and money of each registered customer who bought, scored from 1 to 5.

    A score is one more than the number of whole fifths of the customers that do strictly worse,
    so equal values get equal scores. It compares each customer with four exact limits per
    measure; no task sorts all customers. `activity` is read several times and should be stored.
    """
    today = activity.agg(F.max("last_line")).first()[0]
    customers = (activity.where((F.col("customer_id") != GUEST_ID) & F.col("last_purchase").isNotNull())
                 .select("customer_id", F.date_diff(F.lit(today).cast("date"), "last_purchase").cast("long").alias("recency_days"),
                         "n_invoices", "net_revenue"))
    measures = {"r_score": -F.col("recency_days").cast("double"), "f_score": F.col("n_invoices").cast("double"),
                "m_score": F.round("net_revenue", 4)}
    values = (customers.select(*[c.alias(name) for name, c in measures.items()])
              .unpivot([], list(measures), "score", "value").where("value IS NOT NULL"))
    limits = bin_limits(values, "score", "value", SCORES)
    for name, measure in measures.items():
        score = F.lit(1).cast("long")
        for limit in limits.get(name, []):
            score += (measure > F.lit(limit)).cast("long")
        customers = customers.withColumn(name, score)
    return customers


def _with_purchase(fact: DataFrame) -> DataFrame:
    """Registered customers' lines; `_sale` is the latest purchase of the same product up to then.

    Ties go to the greatest invoice number, then quantity. One window per customer and product
    walks through purchases and returns in time order, so no return meets all purchases in a join.
    """
    sale = F.struct("invoice_no", F.col("exact_timestamp").alias("sold"), "quantity", "unit_price")
    order = Window.partitionBy("customer_id", "stock_code").orderBy("exact_timestamp", "is_return", "invoice_no", "quantity")
    before = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (fact.where(F.col("customer_id") != GUEST_ID)
            .withColumn("_sale", F.last(F.when(~F.col("is_return"), sale), ignorenulls=True).over(before)))


def returned_purchases(fact: DataFrame) -> DataFrame:
    """Each registered customer's return lines with the latest earlier purchase of the same product."""
    return _with_purchase(fact).where("is_return").select(
        "invoice_no", "stock_code", "customer_id", "exact_timestamp", "quantity", "unit_price",
        F.col("_sale.invoice_no").alias("sale_invoice_no"), F.col("_sale.sold").alias("sale_timestamp"),
        F.col("_sale.quantity").alias("sale_quantity"), F.col("_sale.unit_price").alias("sale_unit_price"),
        F.date_diff(F.to_date("exact_timestamp"), F.to_date("_sale.sold")).cast("long").alias("days_to_return"))


def cohort_return_share(fact: DataFrame) -> DataFrame:
    """Per month of purchase and months until the return: the share of the purchases' value that came back.

    Every cohort has a row for its own month. Returns without a known purchase don't count. A purchase is
    its own `_sale`, so purchases and returns go into one grouping and no join is needed.
    """
    months = [F.year(day) * 12 + F.month(day) for day in ("date_id", "_sale.sold")]
    value = F.col("gross_revenue")
    parts = (_with_purchase(fact).where("_sale IS NOT NULL")
             .groupBy(F.year("_sale.sold").cast("long").alias("anio"), F.month("_sale.sold").cast("long").alias("mes"),
                      (months[0] - months[1]).cast("long").alias("months_since"))
             .agg(exact_sum(F.when(~F.col("is_return"), value)).alias("_bought"),
                  exact_sum_if(F.col("is_return"), -value).alias("returned_value")))
    # One row per pair of months is left, and only a cohort's own month holds purchases.
    cohort = Window.partitionBy("anio", "mes")
    return (parts.withColumn("purchase_value", F.max("_bought").over(cohort))
            .select("anio", "mes", "months_since", "purchase_value", "returned_value",
                    F.try_divide("returned_value", "purchase_value").alias("return_share")))


def baskets(fact: DataFrame) -> DataFrame:
    """The distinct products that each invoice sold."""
    return fact.where(~F.col("is_return")).select("invoice_no", "stock_code").distinct()


def product_affinity(basket_lines: DataFrame, min_support_pct: float = MIN_SUPPORT_PCT) -> DataFrame:
    """Pairs of products in at least min_support_pct percent of all baskets, in both directions.

    A pair is only as frequent as its rarer product, so products below the limit go first. That
    leaves at most (100 / min_support_pct) x the mean basket size, which bounds each basket's
    pairs; they are counted before the shuffle. `basket_lines` is read several times and should be
    stored.
    """
    total = basket_lines.agg(F.count_distinct("invoice_no")).first()[0]

    def frequent(count: str):
        return F.col(count) * 100 >= F.lit(total) * min_support_pct

    products = basket_lines.groupBy("stock_code").agg(F.count("*").alias("n")).where(frequent("n"))
    items = (basket_lines.join(products, "stock_code").groupBy("invoice_no")
             .agg(F.collect_list(F.struct("stock_code", "n")).alias("items")))
    pairs = (items.select(F.explode("items").alias("a"), "items").select("a", F.explode("items").alias("b"))
             .where("a.stock_code < b.stock_code").groupBy("a", "b").agg(F.count("*").alias("n_baskets"))
             .where(frequent("n_baskets")))
    both = pairs.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
                        .alias("pair"), "n_baskets").select("pair.*", "n_baskets")
    return both.select(F.col("a.stock_code").alias("antecedent"), F.col("b.stock_code").alias("consequent"), "n_baskets",
                       (F.col("n_baskets") / total).alias("support"), (F.col("n_baskets") / F.col("a.n")).alias("confidence"),
                       (F.col("n_baskets") * F.lit(float(total)) / F.col("a.n") / F.col("b.n")).alias("lift"))
