"""Business reports over the gold star schema.

Every report is a lazy DataFrame over (fact, products, customers). Reports that join the fact
to a dimension first aggregate the fact to the dimension's key (partial aggregation runs before
the shuffle), so the join sees one row per product or per (customer, invoice) instead of one
per line. Joins carry no broadcast hint: dimensions grow with the data, and adaptive execution
broadcasts a side only after measuring it below the threshold, else it keeps a sort-merge join
and splits skewed partitions such as the guest key -1.

Money totals are exact decimal sums (see `ledgerlake.functions.money`); rates are
lines × 100 / lines as doubles. Top-k reports break ties on the group key, ascending.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlake.functions.categories import categorize
from ledgerlake.functions.money import exact_sum, exact_sum_if, partial_sum, rate_pct, total_of
from ledgerlake.functions.numeric import GUEST_ID
from ledgerlake.functions.text import has_text
from ledgerlake.operators.dedup import DEDUP_KEY

TOP_K = 10
MIN_LINES = 50


def _year_month(col: str = "date_id"):
    return [F.year(col).cast("long").alias("anio"), F.month(col).cast("long").alias("mes")]


def _per_product(fact: DataFrame) -> DataFrame:
    """Fact lines pre-aggregated per stock code: exact revenue, lines and return lines."""
    return fact.groupBy("stock_code").agg(
        partial_sum(F.col("gross_revenue")).alias("_revenue"),
        F.count("*").alias("_lines"),
        F.count_if("is_return").alias("_returns"),
    )


def product_lines(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Per product: its dimension description and category, and its fact revenue and lines."""
    return _per_product(fact).join(products.select("stock_code", "description", "category"), "stock_code")


def product_lines_from_silver(silver: DataFrame) -> DataFrame:
    """product_lines computed straight from silver lines in one aggregation.

    The product dimension is the greatest description per code of the same silver lines, and
    the fact holds one row per silver line, so one grouping by stock code yields both sides of
    the fact-to-product join: one shuffle instead of a second deduplication and a join.
    """
    agg = silver.groupBy("stock_code").agg(
        F.max("description").alias("description"),
        partial_sum(F.col("quantity") * F.col("unit_price")).alias("_revenue"),
        F.count("*").alias("_lines"),
        F.count_if("is_return").alias("_returns"))
    return agg.withColumn("category", categorize(F.col("description")))


def monthly_net_sales(fact: DataFrame) -> DataFrame:
    """Net sales per calendar month of date_id, oldest first; months without sales are absent."""
    return (fact.groupBy(*_year_month())
            .agg(exact_sum(F.col("gross_revenue")).alias("ventas_netas"))
            .orderBy("anio", "mes"))


def category_revenue_returns(fact: DataFrame, products: DataFrame, lines: DataFrame | None = None) -> DataFrame:
    """Net revenue and return-line percentage per category, highest revenue first.

    `lines` may carry product_lines precomputed; otherwise the fact is joined to products.
    """
    joined = lines if lines is not None else product_lines(fact, products)
    return (joined.groupBy("category")
            .agg(total_of("_revenue").alias("total_revenue_bruto"),
                 rate_pct(F.sum("_returns"), F.sum("_lines")).alias("porcentaje_devoluciones"))
            .orderBy(F.col("total_revenue_bruto").desc_nulls_first(), F.col("category").asc_nulls_last()))


def _per_description(fact: DataFrame, products: DataFrame, lines: DataFrame | None = None) -> DataFrame:
    joined = lines if lines is not None else product_lines(fact, products)
    return joined.groupBy("description").agg(
        total_of("_revenue").alias("revenue_neto"),
        F.sum("_lines").alias("n_lines"),
        F.sum("_returns").alias("n_returns"),
    )


def top_products_by_revenue(fact: DataFrame, products: DataFrame, k: int | None = TOP_K,
                            lines: DataFrame | None = None) -> DataFrame:
    """The k descriptions with the highest net revenue; codes sharing a description merge."""
    out = (_per_description(fact, products, lines).select("description", "revenue_neto")
           .orderBy(F.col("revenue_neto").desc_nulls_first(), F.col("description").asc_nulls_last()))
    return out if k is None else out.limit(k)


def top_products_by_return_rate(fact: DataFrame, products: DataFrame, k: int | None = TOP_K,
                                min_lines: int = MIN_LINES, lines: DataFrame | None = None) -> DataFrame:
    """The k descriptions with the highest return rate among those with more than min_lines lines."""
    out = (_per_description(fact, products, lines).where(F.col("n_lines") > min_lines)
           .select("description", rate_pct(F.col("n_returns"), F.col("n_lines")).alias("tasa_devolucion"))
           .orderBy(F.col("tasa_devolucion").desc_nulls_first(), F.col("description").asc_nulls_last()))
    return out if k is None else out.limit(k)


def country_tickets(fact: DataFrame, k: int | None = TOP_K) -> DataFrame:
    """Distinct invoices and average ticket per country as stored; the k with most invoices."""
    out = (fact.groupBy("country")
           .agg(F.count_distinct("invoice_no").alias("total_transacciones"),
                exact_sum(F.col("gross_revenue")).alias("_revenue"))
           .select("country", "total_transacciones",
                   F.try_divide(F.col("_revenue"), F.col("total_transacciones").cast("double"))
                   .alias("ticket_promedio")))
    if k is None:
        return out
    return out.orderBy(F.col("total_transacciones").desc(), F.col("country").asc_nulls_last()).limit(k)


# Size of the invoice-count sketch: 2^14 registers have a standard error of 0.65%, a third of the
# 2% that counts may be off. Small countries are counted almost exactly.
TICKETS_LOG_SIZE = 14


def approx_country_tickets(fact: DataFrame, log_size: int = TICKETS_LOG_SIZE) -> DataFrame:
    """country_tickets for every country from a HyperLogLog sketch of its invoices.

    One pass with map-side sketches instead of the two shuffles an exact distinct count needs.
    """
    return (fact.groupBy("country")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("invoice_no", F.lit(log_size))).alias("total_transacciones"),
                 exact_sum(F.col("gross_revenue")).alias("_revenue"))
            .select("country", F.col("total_transacciones").cast("long").alias("total_transacciones"),
                    F.try_divide(F.col("_revenue"), F.col("total_transacciones").cast("double"))
                    .alias("ticket_promedio")))


def _per_customer_invoice(fact: DataFrame, *extra) -> DataFrame:
    """Fact lines pre-aggregated per (customer, invoice[, extra keys])."""
    return fact.groupBy("customer_id", "invoice_no", *extra).agg(
        partial_sum(F.col("gross_revenue")).alias("_revenue"),
        F.count("*").alias("_lines"),
        F.count_if("is_return").alias("_returns"),
    )


def join_customers(per: DataFrame, customers: DataFrame) -> DataFrame:
    """Join rows keyed by customer_id to the customer dimension, isolating the guest key.

    Guest lines share id -1, a hot key holding a large share of rows. They join a broadcast of
    the dimension rows with id -1, which is at most one row per guest flag; every other key
    takes the ordinary join, which adaptive execution plans from measured sizes.
    """
    dim = customers.select("customer_id", "customer_type")
    guest = F.col("customer_id") == GUEST_ID
    hot = per.where(guest).join(F.broadcast(dim.where(guest)), "customer_id")
    rest = per.where(~guest).join(dim.where(~guest), "customer_id")
    return hot.unionByName(rest)


def _typed_invoices(fact: DataFrame, customers: DataFrame | None, *extra) -> DataFrame:
    """Invoice totals with their customer type, from the dimension or from the fact's own column."""
    if customers is not None:
        return join_customers(_per_customer_invoice(fact, *extra), customers)
    return _per_customer_invoice(fact, "customer_type", *extra)


def customer_type_behavior(fact: DataFrame, customers: DataFrame | None = None) -> DataFrame:
    """Guests against registered customers: invoices, revenue, average ticket, return rate.

    Without customers, the fact must have a customer_type column, as star.typed_sales adds.
    """
    joined = _typed_invoices(fact, customers)
    agg = joined.groupBy("customer_type").agg(
        F.count_distinct("invoice_no").alias("total_transacciones"),
        total_of("_revenue").alias("total_revenue"),
        F.sum("_lines").alias("_lines"),
        F.sum("_returns").alias("_returns"),
    )
    return agg.select(
        "customer_type", "total_transacciones", "total_revenue",
        F.try_divide(F.col("total_revenue"), F.col("total_transacciones").cast("double")).alias("ticket_promedio"),
        rate_pct(F.col("_returns"), F.col("_lines")).alias("tasa_devolucion"),
    )


def undescribed_products(fact: DataFrame, products: DataFrame, k: int | None = TOP_K,
                         lines: DataFrame | None = None) -> DataFrame:
    """Codes with no usable description and their line counts; the k sold most often."""
    if lines is not None:
        out = lines.where(~has_text(F.col("description"))) \
            .select("stock_code", F.col("_lines").alias("veces_vendido"))
    else:
        described = products.where(has_text(F.col("description"))).select("stock_code")
        counts = fact.groupBy("stock_code").agg(F.count("*").alias("veces_vendido"))
        out = counts.join(described, "stock_code", "left_anti")
    if k is None:
        return out
    return out.orderBy(F.col("veces_vendido").desc(), F.col("stock_code").asc_nulls_last()).limit(k)


def unique_product_codes(products: DataFrame) -> DataFrame:
    """Number of distinct product codes in the product dimension."""
    return products.agg(F.count_distinct("stock_code").alias("total_codigos_unicos"))


def monthly_category_net_sales(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Net sales per year, month and category."""
    per = fact.groupBy("stock_code", *_year_month()).agg(partial_sum(F.col("gross_revenue")).alias("_revenue"))
    joined = per.join(products.select("stock_code", "category"), "stock_code")
    return joined.groupBy("anio", "mes", "category").agg(
        total_of("_revenue").alias("ventas_netas"))


def country_monthly_net_sales(fact: DataFrame) -> DataFrame:
    """Net sales and distinct invoices per country (as stored), year and month."""
    return fact.groupBy("country", *_year_month()).agg(
        exact_sum(F.col("gross_revenue")).alias("ventas_netas"),
        F.count_distinct("invoice_no").alias("n_invoices"))


def country_monthly_return_value(fact: DataFrame) -> DataFrame:
    """Signed value of return lines per country (as stored), year and month; 0 for months without returns."""
    return fact.groupBy("country", *_year_month()).agg(
        exact_sum_if(F.col("is_return"), F.col("gross_revenue")).alias("returns"))


def monthly_return_rate(fact: DataFrame) -> DataFrame:
    """Lines, return lines and return-line percentage per year and month."""
    agg = fact.groupBy(*_year_month()).agg(F.count("*").alias("n_lines"),
                                           F.count_if("is_return").alias("n_return_lines"))
    return agg.withColumn("tasa_devolucion", rate_pct(F.col("n_return_lines"), F.col("n_lines")))


def daily_net_sales(fact: DataFrame) -> DataFrame:
    """Lines, distinct invoices and net sales per day."""
    return fact.groupBy("date_id").agg(
        F.count("*").alias("n_lines"),
        F.count_distinct("invoice_no").alias("n_invoices"),
        exact_sum(F.col("gross_revenue")).alias("ventas_netas"))


def customer_type_monthly(fact: DataFrame, customers: DataFrame | None = None) -> DataFrame:
    """Distinct invoices and net revenue per customer type, year and month.

    Without customers, the fact must have a customer_type column, as star.typed_sales adds.
    """
    joined = _typed_invoices(fact, customers, *_year_month())
    return joined.groupBy("customer_type", "anio", "mes").agg(
        F.count_distinct("invoice_no").alias("total_transacciones"),
        total_of("_revenue").alias("total_revenue"))


def monthly_category_net_sales_from_silver(silver: DataFrame) -> DataFrame:
    """monthly_category_net_sales in one pass: months per product, then its category over all of them."""
    per = silver.groupBy("stock_code", *_year_month("invoice_date")).agg(
        partial_sum(F.col("quantity") * F.col("unit_price")).alias("_revenue"),
        F.max("description").alias("_described"))
    described = per.withColumn("category", categorize(F.max("_described").over(Window.partitionBy("stock_code"))))
    return described.groupBy("anio", "mes", "category").agg(total_of("_revenue").alias("ventas_netas"))


def category_product_counts_from_lines(lines: DataFrame) -> DataFrame:
    """category_product_counts from product_lines_from_silver."""
    return lines.groupBy("category").agg(F.count("*").alias("n_products"), F.sum("_lines").cast("long").alias("n_lines"))


def category_product_counts(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Products and fact lines per category; a category without lines counts 0."""
    lines = fact.groupBy("stock_code").agg(F.count("*").alias("_lines"))
    joined = products.select("stock_code", "category").join(lines, "stock_code", "left")
    return joined.groupBy("category").agg(
        F.count("*").alias("n_products"),
        F.coalesce(F.sum("_lines"), F.lit(0)).cast("long").alias("n_lines"))


def country_return_rates(fact: DataFrame) -> DataFrame:
    """Lines, return lines and return-line percentage per country as stored."""
    agg = fact.groupBy("country").agg(F.count("*").alias("n_lines"),
                                      F.count_if("is_return").alias("n_return_lines"))
    return agg.withColumn("tasa_devolucion", rate_pct(F.col("n_return_lines"), F.col("n_lines")))


def top_customers_by_revenue(fact: DataFrame, k: int | None = TOP_K) -> DataFrame:
    """The k registered customers with the highest net revenue, with their invoice counts."""
    out = (fact.where(F.col("customer_id") != GUEST_ID)
           .groupBy("customer_id")
           .agg(exact_sum(F.col("gross_revenue")).alias("total_revenue"),
                F.count_distinct("invoice_no").alias("total_transacciones")))
    if k is None:
        return out
    return out.orderBy(F.col("total_revenue").desc_nulls_first(), F.col("customer_id").asc()).limit(k)


def invoice_totals(fact: DataFrame) -> DataFrame:
    """Lines, units, return lines and net value of every invoice."""
    return fact.groupBy("invoice_no").agg(
        F.count("*").alias("n_lines"),
        F.sum("quantity").cast("long").alias("total_quantity"),
        F.count_if("is_return").alias("n_return_lines"),
        exact_sum(F.col("gross_revenue")).alias("net_revenue"))


def daily_product_net_revenue(fact: DataFrame) -> DataFrame:
    """Sales, returns and net revenue per product and day; an empty side gives 0."""
    ret = F.col("is_return")
    return fact.groupBy("stock_code", "date_id").agg(
        exact_sum_if(~ret, F.col("gross_revenue")).alias("sales"),
        exact_sum_if(ret, F.col("gross_revenue")).alias("returns"),
        exact_sum(F.col("gross_revenue")).alias("net_revenue"))


def guest_share_by_country(fact: DataFrame) -> DataFrame:
    """Share of guest lines, and guest and registered revenue, per country as stored."""
    guest = F.col("customer_id") == GUEST_ID
    agg = fact.groupBy("country").agg(
        F.count("*").alias("n_lines"),
        F.count_if(guest).alias("n_guest_lines"),
        exact_sum_if(guest, F.col("gross_revenue")).alias("revenue_guest"),
        exact_sum_if(~guest, F.col("gross_revenue")).alias("revenue_registered"))
    return agg.select("country", "n_lines", "n_guest_lines",
                      rate_pct(F.col("n_guest_lines"), F.col("n_lines")).alias("guest_pct"),
                      "revenue_guest", "revenue_registered")


# The seven reports of the pipeline, in the order it runs them.
PIPELINE_REPORTS = (
    "monthly_net_sales", "category_revenue_returns", "top_products_by_revenue",
    "top_products_by_return_rate", "country_tickets", "customer_type_behavior",
    "undescribed_products",
)


def run_business_queries(fact: DataFrame, products: DataFrame, customers: DataFrame) -> dict[str, DataFrame]:
    """The seven pipeline reports as lazy DataFrames, in pipeline order."""
    return {
        "monthly_net_sales": monthly_net_sales(fact),
        "category_revenue_returns": category_revenue_returns(fact, products),
        "top_products_by_revenue": top_products_by_revenue(fact, products),
        "top_products_by_return_rate": top_products_by_return_rate(fact, products),
        "country_tickets": country_tickets(fact),
        "customer_type_behavior": customer_type_behavior(fact, customers),
        "undescribed_products": undescribed_products(fact, products),
    }


def customer_cohorts(fact: DataFrame) -> DataFrame:
    """Registered customers by the month of their first purchase (cohort), in that month and each
    later one: active customers and their net revenue.

    A return is no purchase: months before the first one, and customers who only returned, are out.
    The fact is first reduced to one row per customer and month.
    """
    ym = F.year("date_id").cast("long") * 100 + F.month("date_id").cast("long")
    per_month = (fact.where(F.col("customer_id") != GUEST_ID)
                 .groupBy("customer_id", ym.alias("_ym"))
                 .agg(partial_sum(F.col("gross_revenue")).alias("_revenue"), F.count_if(~F.col("is_return")).alias("_purchases")))
    first = F.min(F.when(F.col("_purchases") > 0, F.col("_ym"))).over(Window.partitionBy("customer_id"))
    joined = per_month.withColumn("_cohort", first).where("_ym >= _cohort")
    agg = joined.groupBy("_cohort", "_ym").agg(
        F.count("*").alias("n_customers"), total_of("_revenue").alias("net_revenue"))
    return agg.select(
        (F.col("_cohort") / 100).cast("long").alias("cohort_anio"),
        (F.col("_cohort") % 100).cast("long").alias("cohort_mes"),
        (F.col("_ym") / 100).cast("long").alias("anio"), (F.col("_ym") % 100).cast("long").alias("mes"),
        "n_customers", "net_revenue")


def monthly_source_coverage(ecommerce: DataFrame, retail: DataFrame) -> DataFrame:
    """Invoice lines per year and month that only one export holds, and that both hold, by the dedup key."""
    sides = ecommerce.select(*DEDUP_KEY, F.lit(1).alias("_side")).union(retail.select(*DEDUP_KEY, F.lit(2)))
    held = sides.groupBy(*DEDUP_KEY).agg(F.min("_side").alias("_low"), F.max("_side").alias("_high"))
    return held.groupBy(*_year_month("invoice_date")).agg(
        F.count_if(F.col("_high") == 1).alias("only_ecommerce"), F.count_if(F.col("_low") == 2).alias("only_retail"),
        F.count_if(F.col("_low") != F.col("_high")).alias("both"))


def monthly_revenue_drivers(fact: DataFrame) -> DataFrame:
    """Each month's change in net sales, split into volume, price, products gained, products lost and returns.

    A month is compared with the calendar month just before it. Lines without a date take no part. After the
    first grouping, a row per product and month stands once for its own month and once for the next.
    """
    month, sold = F.year("date_id") * 12 + F.month("date_id") - 1, ~F.col("is_return")
    totals = (fact.where("date_id IS NOT NULL").groupBy("stock_code", month.alias("month"))
              .agg(F.sum(F.when(sold, F.col("quantity"))).alias("q"), exact_sum(F.when(sold, F.col("gross_revenue"))).alias("r"),
                   exact_sum_if(F.col("is_return"), F.col("gross_revenue")).alias("returned")))
    sides = (totals.select("stock_code", F.explode(F.array(F.lit(0), F.lit(1))).alias("later"), "month", F.struct("q", "r", "returned").alias("v"))
             .groupBy("stock_code", (F.col("month") + F.col("later")).alias("month"))
             .agg(F.max(F.when(F.col("later") == 0, F.col("v"))).alias("now"), F.max(F.when(F.col("later") == 1, F.col("v"))).alias("before")))
    q, r, q0, r0 = (F.col(c) for c in ("now.q", "now.r", "before.q", "before.r"))

    def change(field: str):
        return F.coalesce(F.col(f"now.{field}"), F.lit(0.0)) - F.coalesce(F.col(f"before.{field}"), F.lit(0.0))

    effects = {
        "volume_effect": (q - q0) * r0 / q0,
        "price_effect": q * (r / q - r0 / q0),
        "gained_products": F.when(q0.isNull(), r),
        "lost_products": F.when(q.isNull(), -r0),
        "returns_effect": change("returned"),
        "net_change": change("returned") + change("r"),
    }
    return (sides.groupBy("month").agg(F.count("now").alias("_lines"), *[
                F.round(F.coalesce(exact_sum(effect), F.lit(0.0)), 4).alias(name) for name, effect in effects.items()])
            .where("_lines > 0")
            .select(F.floor(F.col("month") / 12).cast("long").alias("anio"), (F.col("month") % 12 + 1).cast("long").alias("mes"), *effects))
