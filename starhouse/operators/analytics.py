"""Exploratory and advanced analyses over the star: groupings, trends, windows and rankings.

Analyses that group facts by a dimension attribute aggregate the fact by its
surrogate key first (partial aggregation on every task, one shuffle on the
key) and join the dimension to that aggregate, so the join moves one row per
key instead of one row per line and a hot key costs no more than any other.
Windows run over aggregated rows (periods, products, categories), never over
raw lines.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from typing import TYPE_CHECKING

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starhouse.functions.exprs import (
    customer_segment,
    int_mean,
    month_diff,
    percent_2dp,
    ratio,
    truncating_div,
)
from starhouse.operators.keys import broadcast_if_small

if TYPE_CHECKING:
    from starhouse.plans.warehouse import Star

AS_OF = date(2025, 1, 1)
GRAINS = ("month", "year")


def dated(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("order_date").isNotNull())


def period_start(c: str | Column, grain: str) -> Column:
    """First day of the month or year containing the date."""
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {GRAINS}")
    return F.trunc(F.col(c) if isinstance(c, str) else c, grain)


def by_product(fact: DataFrame, prod: DataFrame, attrs: Sequence[str], measures: Sequence[Column],
               extra_keys: Sequence[Column | str] = ()) -> DataFrame:
    """Fact measures per product key (pre-aggregated), left-joined to product attributes.

    `measures` must be sums or counts, which the caller may re-aggregate per attribute.
    Lines without a product keep NULL attributes.
    """
    pre = fact.groupBy(*extra_keys, "product_key").agg(*measures)
    dim = broadcast_if_small(prod.select("product_key", *attrs))
    return pre.join(dim, "product_key", "left")


def by_customer(fact: DataFrame, cust: DataFrame, attrs: Sequence[str], measures: Sequence[Column]) -> DataFrame:
    """Fact measures per customer key, left-joined to customer attributes (one row per key)."""
    pre = fact.groupBy("customer_key").agg(*measures)
    return pre.join(cust.select("customer_key", *attrs), "customer_key", "left")


# ---- dimension profiles -------------------------------------------------------------------------

def distinct_countries(cust: DataFrame) -> DataFrame:
    return cust.select("country").distinct()


def product_hierarchy(prod: DataFrame) -> DataFrame:
    return prod.select("category", "subcategory", "product_name").distinct()


def order_date_range(fact: DataFrame) -> DataFrame:
    return fact.agg(F.min("order_date").alias("first_order_date"), F.max("order_date").alias("last_order_date")).select(
        "first_order_date", "last_order_date", month_diff("first_order_date", "last_order_date").alias("order_range_months"))


def customer_age_range(cust: DataFrame, as_of: date = AS_OF) -> DataFrame:
    """Oldest and youngest birthdates with their plain calendar-year difference to `as_of`."""
    year = F.lit(as_of.year)
    return cust.agg(F.min("birthdate").alias("oldest_birthdate"), F.max("birthdate").alias("youngest_birthdate")).select(
        "oldest_birthdate", (year - F.year("oldest_birthdate")).cast("int").alias("oldest_age"),
        "youngest_birthdate", (year - F.year("youngest_birthdate")).cast("int").alias("youngest_age"))


def sales_totals(fact: DataFrame) -> DataFrame:
    return fact.agg(
        F.sum("sales_amount").cast("long").alias("total_sales"),
        F.sum("quantity").cast("long").alias("total_quantity"),
        int_mean("price").alias("avg_price"),
    )


def order_counts(fact: DataFrame) -> DataFrame:
    return fact.agg(
        F.count("order_number").alias("order_lines"),
        F.count_distinct("order_number").alias("total_orders"),
        F.count_distinct("customer_key").alias("total_customers"),
    )


def dimension_counts(prod: DataFrame, cust: DataFrame) -> DataFrame:
    p = prod.agg(F.count("product_name").alias("total_products"))
    c = cust.agg(F.count(F.lit(1)).alias("total_customers"))
    return p.crossJoin(c)


def _count_by(df: DataFrame, key: str, out: str) -> DataFrame:
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(out))


def customers_by_country(cust: DataFrame) -> DataFrame:
    return _count_by(cust, "country", "total_customers").orderBy(F.desc("total_customers"), F.asc_nulls_first("country"))


def customers_by_gender(cust: DataFrame) -> DataFrame:
    return _count_by(cust, "gender", "total_customers")


def products_by_category(prod: DataFrame) -> DataFrame:
    return _count_by(prod, "category", "total_products")


def avg_cost_by_category(prod: DataFrame) -> DataFrame:
    return prod.groupBy("category").agg(truncating_div(F.sum("cost"), F.count(F.lit(1))).alias("avg_cost"))


def cost_range(cost: Column) -> Column:
    return (
        F.when(cost < 100, F.lit("Below 100"))
        .when(cost.between(100, 500), F.lit("100-500"))
        .when(cost.between(501, 1000), F.lit("500-1000"))
        .otherwise(F.lit("Above 1000"))
    )


def cost_bands(prod: DataFrame) -> DataFrame:
    """Products per cost band; a NULL cost falls in Above 1000."""
    return prod.groupBy(cost_range(F.col("cost")).alias("cost_range")).agg(F.count(F.lit(1)).alias("total_products"))


# ---- fact by dimension ----------------------------------------------------------------------------

def revenue_by_category(star: "Star") -> DataFrame:
    per = by_product(star.fact_sales, star.dim_products, ["category"], [F.sum("sales_amount").alias("_s")])
    return per.groupBy("category").agg(F.sum("_s").cast("long").alias("total_revenue"))


def revenue_by_customer(star: "Star") -> DataFrame:
    per = by_customer(star.fact_sales, star.dim_customers, ["first_name", "last_name"],
                      [F.sum("sales_amount").cast("long").alias("total_revenue")])
    return per.select("customer_key", "first_name", "last_name", "total_revenue")


def items_by_country(star: "Star") -> DataFrame:
    per = by_customer(star.fact_sales, star.dim_customers, ["country"], [F.sum("quantity").alias("_q")])
    return per.groupBy("country").agg(F.sum("_q").cast("long").alias("total_sold_items"))


def _period_measures() -> list[Column]:
    return [
        F.sum("sales_amount").cast("long").alias("total_sales"),
        F.count_distinct("customer_key").alias("total_customers"),
        F.sum("quantity").cast("long").alias("total_quantity"),
    ]


def sales_by_year_month(fact: DataFrame) -> DataFrame:
    return dated(fact).groupBy(
        F.year("order_date").cast("int").alias("order_year"), F.month("order_date").cast("int").alias("order_month")
    ).agg(*_period_measures())


def sales_by_period(fact: DataFrame, grain: str = "month") -> DataFrame:
    return dated(fact).groupBy(period_start("order_date", grain).alias("order_date")).agg(*_period_measures())


def sales_by_month_label(fact: DataFrame) -> DataFrame:
    """Per `yyyy-MMM` text label; sorting the labels as text is not calendar order."""
    return sales_by_period(fact).withColumn("order_date", F.date_format("order_date", "yyyy-MMM"))


def customer_segment_counts(star: "Star", months: int = 12, spend: int = 5000) -> DataFrame:
    """Customers per spending segment; undated lines count toward spend."""
    per = (
        star.fact_sales.where(F.col("customer_key").isNotNull())
        .groupBy("customer_key")
        .agg(F.sum("sales_amount").alias("total_spending"),
             month_diff(F.min("order_date"), F.max("order_date")).alias("lifespan"))
    )
    return per.groupBy(customer_segment("lifespan", "total_spending", months, spend).alias("customer_segment")).agg(
        F.count("customer_key").alias("total_customers"))


# ---- windows --------------------------------------------------------------------------------------

def running_sales(fact: DataFrame, grain: str = "year") -> DataFrame:
    """Per period: sales, running total, and running integer mean of each period's integer mean price.

    The window runs over one row per period, so its single ordered partition is
    bounded by the number of periods, not by the data.
    """
    per = dated(fact).groupBy(period_start("order_date", grain).alias("order_date")).agg(
        F.sum("sales_amount").cast("long").alias("total_sales"), int_mean("price").alias("_avg_price"))
    w = Window.orderBy("order_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per.select(
        "order_date", "total_sales",
        F.sum("total_sales").over(w).cast("long").alias("running_total_sales"),
        truncating_div(F.sum("_avg_price").over(w), F.count("_avg_price").over(w)).alias("moving_average_price"),
    )


def _change(diff: Column, up: str, down: str, same: str) -> Column:
    return F.when(diff > 0, F.lit(up)).when(diff < 0, F.lit(down)).otherwise(F.lit(same))


def product_yearly_performance(star: "Star") -> DataFrame:
    """Per product name and year: sales against the product's integer mean and its previous year with sales."""
    per = by_product(dated(star.fact_sales), star.dim_products, ["product_name"],
                     [F.sum("sales_amount").alias("_s")], [F.year("order_date").cast("int").alias("order_year")])
    yearly = per.groupBy("order_year", "product_name").agg(F.sum("_s").cast("long").alias("current_sales"))
    whole = Window.partitionBy("product_name")
    ordered = Window.partitionBy("product_name").orderBy("order_year")
    avg_sales = truncating_div(F.sum("current_sales").over(whole), F.count("current_sales").over(whole))
    out = yearly.withColumns({
        "avg_sales": avg_sales,
        "py_sales": F.lag("current_sales").over(ordered).cast("long"),
    }).withColumns({
        "diff_avg": F.col("current_sales") - F.col("avg_sales"),
        "diff_py": F.col("current_sales") - F.col("py_sales"),
    })
    return out.select(
        "order_year", "product_name", "current_sales", "avg_sales", "diff_avg",
        _change(F.col("diff_avg"), "Above Avg", "Below Avg", "Avg").alias("avg_change"),
        "py_sales", "diff_py",
        _change(F.col("diff_py"), "Increase", "Decrease", "No Change").alias("py_change"),
    )


def category_share(star: "Star") -> DataFrame:
    """Category sales, overall sales, and percentage of the total to 2 decimals."""
    cats = revenue_by_category(star).withColumnRenamed("total_revenue", "total_sales")
    overall = cats.agg(F.sum("total_sales").cast("long").alias("overall_sales"))
    return cats.crossJoin(F.broadcast(overall)).select(
        "category", "total_sales", "overall_sales",
        percent_2dp("total_sales", "overall_sales").alias("percentage_of_total"))


# ---- rankings -------------------------------------------------------------------------------------

def revenue_by_product_name(star: "Star") -> DataFrame:
    per = by_product(star.fact_sales, star.dim_products, ["product_name"], [F.sum("sales_amount").alias("_s")])
    return per.groupBy("product_name").agg(F.sum("_s").cast("long").alias("total_revenue"))


def top_products(star: "Star", n: int = 5, ascending: bool = False) -> DataFrame:
    """Best (or worst) n product names by revenue; NULL revenue ranks lowest. Unsold products never appear."""
    order = F.asc_nulls_first("total_revenue") if ascending else F.desc_nulls_last("total_revenue")
    return revenue_by_product_name(star).orderBy(order, F.asc_nulls_first("product_name")).limit(n)


def ranked_products(star: "Star", n: int = 5) -> DataFrame:
    """Names ranked by revenue with rank <= n; ties at the cut are all kept.

    A distributed top-n finds the n-th revenue; only names at or above it (the
    n plus any ties) are ranked, so the window never holds every name.
    """
    names = revenue_by_product_name(star)
    top = names.orderBy(F.desc_nulls_last("total_revenue")).limit(n)
    cut = top.agg(F.min("total_revenue").alias("_cut"), F.count(F.lit(1)).alias("_n"),
                  F.count("total_revenue").alias("_nn"))
    r = F.col("total_revenue")
    # NULL revenue ranks last; NULL names are candidates only when the top n reaches them.
    keep = F.when(F.col("_nn") < F.col("_n"), F.lit(True)).otherwise(r.isNotNull() & (r >= F.col("_cut")))
    candidates = names.crossJoin(F.broadcast(cut)).where(keep).select("product_name", "total_revenue")
    ranked = candidates.withColumn(
        "rank_products", F.rank().over(Window.orderBy(F.desc_nulls_last("total_revenue"))).cast("int"))
    return ranked.where(F.col("rank_products") <= n)


def _customer_revenue(star: "Star") -> DataFrame:
    return by_customer(star.fact_sales, star.dim_customers, ["first_name", "last_name"],
                       [F.sum("sales_amount").cast("long").alias("total_revenue")]).select(
        "customer_key", "first_name", "last_name", "total_revenue")


def top_customers(star: "Star", n: int = 10) -> DataFrame:
    return _customer_revenue(star).orderBy(F.desc_nulls_last("total_revenue"), F.asc_nulls_first("customer_key")).limit(n)


def least_active_customers(star: "Star", n: int = 3) -> DataFrame:
    """The n customer groups with the fewest distinct orders."""
    per = by_customer(star.fact_sales, star.dim_customers, ["first_name", "last_name"],
                      [F.count_distinct("order_number").alias("total_orders")])
    return per.select("customer_key", "first_name", "last_name", "total_orders").orderBy(
        F.asc("total_orders"), F.asc_nulls_first("customer_key")).limit(n)


def top_report_rows(report: DataFrame, n: int = 10) -> DataFrame:
    return report.orderBy(F.desc_nulls_last("total_sales"), F.asc_nulls_first("customer_key")).limit(n).select(
        "customer_key", "customer_number", "customer_name", "customer_segment", "total_orders", "total_sales")



def sales_by_category_year(star: "Star") -> DataFrame:
    """Yearly sales per category (dated lines; NULL category for lines without a product) and each
    category's share of that year's sales, as a fraction."""
    per = by_product(dated(star.fact_sales), star.dim_products, ["category"], [F.sum("sales_amount").alias("_s")],
                     [F.year("order_date").cast("int").alias("order_year")])
    cats = per.groupBy("order_year", "category").agg(F.sum("_s").cast("long").alias("total_sales"))
    years = cats.groupBy("order_year").agg(F.sum("total_sales").alias("_year_sales"))
    # one row per order year
    return cats.join(F.broadcast(years), "order_year").select(
        "order_year", "category", "total_sales", ratio("total_sales", "_year_sales").alias("share_of_year"))


def customer_retention_by_cohort(star: "Star") -> DataFrame:
    """Customers of each first-order year (cohort) who ordered again in each later or same calendar year.

    One row per (cohort_year, order_year) with buyers: active_customers, and
    retention, the fraction of the cohort active that year. Dated lines only.
    """
    active = dated(star.fact_sales).where(F.col("customer_key").isNotNull()).select(
        "customer_key", F.year("order_date").cast("int").alias("order_year")).distinct()
    first = active.groupBy("customer_key").agg(F.min("order_year").alias("cohort_year"))
    per = active.join(first, "customer_key").groupBy("cohort_year", "order_year").agg(
        F.count(F.lit(1)).alias("active_customers"))
    size = per.where(F.col("cohort_year") == F.col("order_year")).select(
        "cohort_year", F.col("active_customers").alias("_cohort_size"))
    # one row per cohort year
    return per.join(F.broadcast(size), "cohort_year").select(
        "cohort_year", "order_year", "active_customers", ratio("active_customers", "_cohort_size").alias("retention"))

# ---- headline figures -----------------------------------------------------------------------------

def kpi_summary(star: "Star") -> DataFrame:
    """Six (measure_name, measure_value) rows of headline measures."""
    f = star.fact_sales.agg(
        F.sum("sales_amount").cast("long").alias("Total Sales"),
        F.sum("quantity").cast("long").alias("Total Quantity"),
        int_mean("price").alias("Average Price"),
        F.count_distinct("order_number").cast("long").alias("Total Orders"),
    )
    p = star.dim_products.agg(F.count_distinct("product_name").cast("long").alias("Total Products"))
    c = star.dim_customers.agg(F.count(F.lit(1)).cast("long").alias("Total Customers"))
    one = f.crossJoin(p).crossJoin(c)
    names = ["Total Sales", "Total Quantity", "Average Price", "Total Orders", "Total Products", "Total Customers"]
    return one.unpivot([], names, "measure_name", "measure_value")


# Reference statements over the layer names (silver_*, dim_*, fact_sales), as an independent check.
_BY_PRODUCT = "FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key"
_BY_CUSTOMER = "FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key"
_PERIOD_MEASURES = ("CAST(sum(sales_amount) AS BIGINT) AS total_sales, count(DISTINCT customer_key) AS total_customers, "
                    "CAST(sum(quantity) AS BIGINT) AS total_quantity FROM fact_sales WHERE order_date IS NOT NULL")
_SEGMENT = ("CASE WHEN lifespan >= 12 AND total_spending > 5000 THEN 'VIP' "
            "WHEN lifespan >= 12 AND total_spending <= 5000 THEN 'Regular' ELSE 'New' END")

REFERENCE_SQL = {
    "sales_by_category_year": f"""
        WITH c AS (SELECT CAST(year(f.order_date) AS INTEGER) AS order_year, p.category, sum(f.sales_amount) AS ts
                   {_BY_PRODUCT} WHERE f.order_date IS NOT NULL GROUP BY 1, 2)
        SELECT order_year, category, CAST(ts AS BIGINT) AS total_sales,
               CAST(ts AS DOUBLE) / nullif(sum(ts) OVER (PARTITION BY order_year), 0) AS share_of_year
        FROM c""",
    "customer_retention_by_cohort": """
        WITH a AS (SELECT DISTINCT customer_key, CAST(year(order_date) AS INTEGER) AS order_year FROM fact_sales
                   WHERE order_date IS NOT NULL AND customer_key IS NOT NULL),
        f AS (SELECT customer_key, min(order_year) AS cohort_year FROM a GROUP BY 1),
        p AS (SELECT f.cohort_year, a.order_year, count(*) AS active_customers FROM a JOIN f USING (customer_key)
              GROUP BY 1, 2)
        SELECT p.cohort_year, p.order_year, p.active_customers,
               CAST(p.active_customers AS DOUBLE) / s.active_customers AS retention
        FROM p JOIN p s ON s.cohort_year = p.cohort_year AND s.order_year = s.cohort_year""",
    "distinct_countries": "SELECT DISTINCT country FROM dim_customers",
    "product_hierarchy": "SELECT DISTINCT category, subcategory, product_name FROM dim_products",
    "order_date_range": """
        SELECT min(order_date) AS first_order_date, max(order_date) AS last_order_date,
               CAST(12 * (year(max(order_date)) - year(min(order_date))) + month(max(order_date)) - month(min(order_date)) AS INTEGER) AS order_range_months
        FROM fact_sales""",
    "customer_age_range": """
        SELECT min(birthdate) AS oldest_birthdate, CAST(2025 - year(min(birthdate)) AS INTEGER) AS oldest_age,
               max(birthdate) AS youngest_birthdate, CAST(2025 - year(max(birthdate)) AS INTEGER) AS youngest_age
        FROM dim_customers""",
    "sales_totals": """
        SELECT CAST(sum(sales_amount) AS BIGINT) AS total_sales, CAST(sum(quantity) AS BIGINT) AS total_quantity,
               CAST(sum(price) // nullif(count(price), 0) AS BIGINT) AS avg_price
        FROM fact_sales""",
    "order_counts": """
        SELECT count(order_number) AS order_lines, count(DISTINCT order_number) AS total_orders,
               count(DISTINCT customer_key) AS total_customers FROM fact_sales""",
    "dimension_counts": """
        SELECT (SELECT count(product_name) FROM dim_products) AS total_products,
               (SELECT count(*) FROM dim_customers) AS total_customers""",
    "customers_by_country": "SELECT country, count(*) AS total_customers FROM dim_customers GROUP BY country",
    "customers_by_gender": "SELECT gender, count(*) AS total_customers FROM dim_customers GROUP BY gender",
    "products_by_category": "SELECT category, count(*) AS total_products FROM dim_products GROUP BY category",
    "avg_cost_by_category": """
        SELECT category, CAST(sum(cost) // count(*) AS BIGINT) AS avg_cost FROM dim_products GROUP BY category""",
    "cost_bands": """
        SELECT CASE WHEN cost < 100 THEN 'Below 100' WHEN cost BETWEEN 100 AND 500 THEN '100-500'
                    WHEN cost > 500 AND cost <= 1000 THEN '500-1000' ELSE 'Above 1000' END AS cost_range,
               count(*) AS total_products
        FROM dim_products GROUP BY 1""",
    "revenue_by_category": f"""
        SELECT p.category, CAST(sum(f.sales_amount) AS BIGINT) AS total_revenue {_BY_PRODUCT} GROUP BY p.category""",
    "revenue_by_customer": f"""
        SELECT c.customer_key, c.first_name, c.last_name, CAST(sum(f.sales_amount) AS BIGINT) AS total_revenue
        {_BY_CUSTOMER} GROUP BY c.customer_key, c.first_name, c.last_name""",
    "items_by_country": f"""
        SELECT c.country, CAST(sum(f.quantity) AS BIGINT) AS total_sold_items {_BY_CUSTOMER} GROUP BY c.country""",
    "sales_by_year_month": f"""
        SELECT CAST(year(order_date) AS INTEGER) AS order_year, CAST(month(order_date) AS INTEGER) AS order_month,
               {_PERIOD_MEASURES} GROUP BY 1, 2""",
    "sales_by_period": f"""
        SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_date, {_PERIOD_MEASURES} GROUP BY 1""",
    "sales_by_month_label": f"""
        SELECT strftime(order_date, '%Y-%b') AS order_date, {_PERIOD_MEASURES} GROUP BY 1""",
    "customer_segment_counts": f"""
        WITH per AS (
          SELECT f.customer_key, sum(f.sales_amount) AS total_spending,
                 12 * (year(max(f.order_date)) - year(min(f.order_date))) + month(max(f.order_date)) - month(min(f.order_date)) AS lifespan
          {_BY_CUSTOMER} WHERE f.customer_key IS NOT NULL GROUP BY f.customer_key)
        SELECT {_SEGMENT} AS customer_segment, count(customer_key) AS total_customers FROM per GROUP BY 1""",
    "running_sales": """
        WITH per AS (
          SELECT CAST(date_trunc('year', order_date) AS DATE) AS order_date, sum(sales_amount) AS total_sales,
                 sum(price) // nullif(count(price), 0) AS avg_price
          FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1)
        SELECT order_date, CAST(total_sales AS BIGINT) AS total_sales,
               CAST(sum(total_sales) OVER (ORDER BY order_date) AS BIGINT) AS running_total_sales,
               CAST(sum(avg_price) OVER (ORDER BY order_date) // nullif(count(avg_price) OVER (ORDER BY order_date), 0) AS BIGINT) AS moving_average_price
        FROM per""",
    "product_yearly_performance": f"""
        WITH y AS (
          SELECT CAST(year(f.order_date) AS INTEGER) AS order_year, p.product_name, sum(f.sales_amount) AS current_sales
          {_BY_PRODUCT} WHERE f.order_date IS NOT NULL GROUP BY 1, 2),
        z AS (
          SELECT *, sum(current_sales) OVER (PARTITION BY product_name) // count(current_sales) OVER (PARTITION BY product_name) AS avg_sales,
                 lag(current_sales) OVER (PARTITION BY product_name ORDER BY order_year) AS py_sales
          FROM y)
        SELECT order_year, product_name, CAST(current_sales AS BIGINT) AS current_sales, CAST(avg_sales AS BIGINT) AS avg_sales,
               CAST(current_sales - avg_sales AS BIGINT) AS diff_avg,
               CASE WHEN current_sales - avg_sales > 0 THEN 'Above Avg' WHEN current_sales - avg_sales < 0 THEN 'Below Avg' ELSE 'Avg' END AS avg_change,
               CAST(py_sales AS BIGINT) AS py_sales, CAST(current_sales - py_sales AS BIGINT) AS diff_py,
               CASE WHEN current_sales - py_sales > 0 THEN 'Increase' WHEN current_sales - py_sales < 0 THEN 'Decrease' ELSE 'No Change' END AS py_change
        FROM z""",
    "category_share": f"""
        WITH c AS (SELECT p.category, sum(f.sales_amount) AS total_sales {_BY_PRODUCT} GROUP BY 1),
        o AS (SELECT category, total_sales, sum(total_sales) OVER () AS overall_sales FROM c)
        SELECT category, CAST(total_sales AS BIGINT) AS total_sales, CAST(overall_sales AS BIGINT) AS overall_sales,
               CASE WHEN overall_sales IS NULL OR overall_sales = 0 THEN NULL
                    ELSE sign(total_sales) * sign(overall_sales) * ((200 * abs(100 * total_sales) + abs(overall_sales)) // (2 * abs(overall_sales))) / 100.0
               END AS percentage_of_total
        FROM o""",
    "top_products": f"""
        SELECT p.product_name, CAST(sum(f.sales_amount) AS BIGINT) AS total_revenue {_BY_PRODUCT}
        GROUP BY 1 ORDER BY 2 DESC NULLS LAST, 1 ASC NULLS FIRST LIMIT 5""",
    "bottom_products": f"""
        SELECT p.product_name, CAST(sum(f.sales_amount) AS BIGINT) AS total_revenue {_BY_PRODUCT}
        GROUP BY 1 ORDER BY 2 ASC NULLS FIRST, 1 ASC NULLS FIRST LIMIT 5""",
    "ranked_products": f"""
        SELECT * FROM (
          SELECT product_name, total_revenue, CAST(rank() OVER (ORDER BY total_revenue DESC NULLS LAST) AS INTEGER) AS rank_products
          FROM (SELECT p.product_name, CAST(sum(f.sales_amount) AS BIGINT) AS total_revenue {_BY_PRODUCT} GROUP BY 1))
        WHERE rank_products <= 5""",
    "top_customers": f"""
        SELECT c.customer_key, c.first_name, c.last_name, CAST(sum(f.sales_amount) AS BIGINT) AS total_revenue
        {_BY_CUSTOMER} GROUP BY 1, 2, 3 ORDER BY 4 DESC NULLS LAST, 1 ASC NULLS FIRST LIMIT 10""",
    "least_active_customers": f"""
        SELECT c.customer_key, c.first_name, c.last_name, count(DISTINCT f.order_number) AS total_orders
        {_BY_CUSTOMER} GROUP BY 1, 2, 3 ORDER BY 4 ASC, 1 ASC NULLS FIRST LIMIT 3""",
    "top_report_rows": """
        SELECT customer_key, customer_number, customer_name, customer_segment, total_orders, total_sales
        FROM report_customers ORDER BY total_sales DESC NULLS LAST, customer_key ASC NULLS FIRST LIMIT 10""",
    "kpi_summary": """
        SELECT 'Total Sales' AS measure_name, CAST(sum(sales_amount) AS BIGINT) AS measure_value FROM fact_sales
        UNION ALL SELECT 'Total Quantity', CAST(sum(quantity) AS BIGINT) FROM fact_sales
        UNION ALL SELECT 'Average Price', CAST(sum(price) // nullif(count(price), 0) AS BIGINT) FROM fact_sales
        UNION ALL SELECT 'Total Orders', count(DISTINCT order_number) FROM fact_sales
        UNION ALL SELECT 'Total Products', count(DISTINCT product_name) FROM dim_products
        UNION ALL SELECT 'Total Customers', count(*) FROM dim_customers""",
}
