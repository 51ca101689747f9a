"""Customer and product reports over the star.

Both reports use dated lines only and inner-join their dimension, so unsold
products and customers without a dated order are absent. Facts are aggregated
per order and surrogate key, then per surrogate key, and only then joined to the
dimension and to the one-row reference
date, so per-customer work such as age runs once per customer.
"""

from __future__ import annotations

from typing import TYPE_CHECKING

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.functions.exprs import (
    age_group,
    completed_years,
    customer_segment,
    money_ratio,
    month_diff,
    product_segment,
    full_name,
    ratio,
)
from starhouse.operators.cleanse import conform
from starhouse.operators.keys import group_rare
from starhouse.schemas import REPORTS

if TYPE_CHECKING:
    from starhouse.plans.warehouse import Star


def reference_date(fact: DataFrame) -> DataFrame:
    """One row: the latest order date of the whole fact, as `ref_date`."""
    return fact.agg(F.max("order_date").alias("ref_date"))


def customer_age(cust: DataFrame, fact: DataFrame) -> DataFrame:
    """Customers with `age` in completed years at the fact's latest order date, and `age_group`."""
    return cust.crossJoin(F.broadcast(reference_date(fact))).withColumns({
        "age": completed_years("birthdate", "ref_date"),
    }).withColumn("age_group", age_group("age")).drop("ref_date")


def _monthly(total, lifespan):
    """total / lifespan in money, or the total itself when the lifespan is 0."""
    return F.when(lifespan == 0, total.cast("decimal(18,2)")).otherwise(money_ratio(total, lifespan))


def _per_key(fact: DataFrame, key: str, other: str, count: str) -> DataFrame:
    """Dated lines summed per `key`, with its distinct orders and, as `count`, its distinct values of `other`."""
    s, q = F.col("sales_amount"), F.col("quantity")
    line_price = F.when(s.isNotNull() & q.isNotNull() & (q != 0), s.cast("double") / q.cast("double"))
    lines = fact.where(F.col("order_date").isNotNull() & F.col(key).isNotNull())
    per_order = group_rare(lines.select(key, "order_number", "order_date", "sales_amount", "quantity"), key, "order_number").agg(
        F.min("order_date").alias("first"), F.max("order_date").alias("last"), F.sum("sales_amount").alias("sales"),
        F.sum("quantity").alias("units"), F.sum(line_price).alias("prices"), F.count(line_price).alias("priced"))
    sums = per_order.groupBy(key).agg(
        F.min("first").alias("first_date"), F.max("last").alias("last_date"), F.count("order_number").alias("total_orders"),
        F.sum("sales").alias("total_sales"), F.sum("units").alias("total_quantity"), ratio(F.sum("prices"), F.sum("priced")).alias("_avg_price"))
    others = group_rare(lines.select(key, other), key, other).agg(F.count("*").alias("lines")).groupBy(key).agg(F.count(other).alias(count))
    # Both have the same keys; as a left join, `others` is not even computed where only rows are counted.
    return sums.join(others, key, "left")


def report_customers(star: "Star", months: int = 12, spend: int = 5000) -> DataFrame:
    """Per buying customer: age group, segment, recency, orders, sales, lifespan and spend KPIs."""
    fact, cust = star.fact_sales, star.dim_customers
    per_customer = _per_key(fact, "customer_key", "product_key", "total_products").withColumnsRenamed(
        {"first_date": "first_order_date", "last_date": "last_order_date"})
    ref = F.broadcast(reference_date(fact))
    lifespan = month_diff("first_order_date", "last_order_date")
    age = completed_years("birthdate", "ref_date")
    out = (
        per_customer.join(cust.select("customer_key", "customer_number", "first_name", "last_name", "birthdate"),
                          "customer_key")
        .crossJoin(ref)
        .select(
            "customer_key",
            "customer_number",
            full_name("first_name", "last_name").alias("customer_name"),
            age.alias("age"),
            age_group(age).alias("age_group"),
            customer_segment(lifespan, F.col("total_sales"), months, spend).alias("customer_segment"),
            "last_order_date",
            month_diff("last_order_date", "ref_date").alias("recency_in_months"),
            "total_orders",
            "total_sales",
            "total_quantity",
            "total_products",
            lifespan.alias("lifespan"),
            money_ratio("total_sales", "total_orders").alias("avg_order_value"),
            _monthly(F.col("total_sales"), lifespan).alias("avg_monthly_spend"),
        )
    )
    return out.transform(conform, REPORTS["customers"])


def report_products(star: "Star", high: int = 50000, mid: int = 10000) -> DataFrame:
    """Per sold product: segment, recency, orders, customers, sales, selling price and revenue KPIs."""
    fact, prod = star.fact_sales, star.dim_products
    per_product = _per_key(fact, "product_key", "customer_key", "total_customers").withColumnsRenamed(
        {"first_date": "first_sale_date", "last_date": "last_sale_date"})
    lifespan = month_diff("first_sale_date", "last_sale_date")
    out = (
        per_product.join(prod.select("product_key", "product_name", "category", "subcategory", "cost"), "product_key")
        .crossJoin(F.broadcast(reference_date(fact)))
        .select(
            "product_key",
            "product_name",
            "category",
            "subcategory",
            "cost",
            "last_sale_date",
            month_diff("last_sale_date", "ref_date").alias("recency_in_months"),
            product_segment(F.col("total_sales"), high, mid).alias("product_segment"),
            lifespan.alias("lifespan"),
            "total_orders",
            "total_sales",
            "total_quantity",
            "total_customers",
            F.round("_avg_price", 1).alias("avg_selling_price"),
            money_ratio("total_sales", "total_orders").alias("avg_order_revenue"),
            _monthly(F.col("total_sales"), lifespan).alias("avg_monthly_revenue"),
        )
    )
    return out.transform(conform, REPORTS["products"])


# The reports as SQL views. They name the gold tables, which are views themselves.
REPORT_VIEWS = {
    "report_customers": """
        SELECT customer_key, customer_number, concat(coalesce(first_name, ''), ' ', coalesce(last_name, '')) AS customer_name, age,
               CASE WHEN age IS NULL THEN 'n/a' WHEN age < 20 THEN 'Under 20' WHEN age < 30 THEN '20-29'
                    WHEN age < 40 THEN '30-39' WHEN age < 50 THEN '40-49' ELSE '50 and above' END AS age_group,
               CASE WHEN lifespan >= 12 AND total_sales > 5000 THEN 'VIP' WHEN lifespan >= 12 AND total_sales <= 5000 THEN 'Regular'
                    ELSE 'New' END AS customer_segment,
               last_order_date, 12 * (year(today) - year(last_order_date)) + month(today) - month(last_order_date) AS recency_in_months,
               total_orders, total_sales, total_quantity, total_products, lifespan,
               CAST(round(CAST(total_sales AS DECIMAL(20, 0)) / total_orders, 2) AS DECIMAL(18, 2)) AS avg_order_value,
               CAST(round(CAST(total_sales AS DECIMAL(20, 0)) / if(lifespan = 0, 1, lifespan), 2) AS DECIMAL(18, 2)) AS avg_monthly_spend
        FROM (
          SELECT *, 12 * (year(last_order_date) - year(first_order)) + month(last_order_date) - month(first_order) AS lifespan,
                 year(today) - year(birthdate) - if(add_months(birthdate, 12 * (year(today) - year(birthdate))) > today, 1, 0) AS age
          FROM (SELECT customer_key, count(DISTINCT order_number) AS total_orders, sum(sales_amount) AS total_sales, sum(quantity) AS total_quantity,
                       count(DISTINCT product_key) AS total_products, min(order_date) AS first_order, max(order_date) AS last_order_date
                FROM fact_sales WHERE order_date IS NOT NULL GROUP BY customer_key)
          JOIN dim_customers USING (customer_key) CROSS JOIN (SELECT max(order_date) AS today FROM fact_sales))""",
    "report_products": """
        SELECT product_key, product_name, category, subcategory, cost, last_sale_date,
               12 * (year(today) - year(last_sale_date)) + month(today) - month(last_sale_date) AS recency_in_months,
               CASE WHEN total_sales > 50000 THEN 'High-Performer' WHEN total_sales >= 10000 THEN 'Mid-Range' ELSE 'Low-Performer' END AS product_segment,
               lifespan, total_orders, total_sales, total_quantity, total_customers, round(average_price, 1) AS avg_selling_price,
               CAST(round(CAST(total_sales AS DECIMAL(20, 0)) / total_orders, 2) AS DECIMAL(18, 2)) AS avg_order_revenue,
               CAST(round(CAST(total_sales AS DECIMAL(20, 0)) / if(lifespan = 0, 1, lifespan), 2) AS DECIMAL(18, 2)) AS avg_monthly_revenue
        FROM (
          SELECT *, 12 * (year(last_sale_date) - year(first_sale)) + month(last_sale_date) - month(first_sale) AS lifespan
          FROM (SELECT product_key, count(DISTINCT order_number) AS total_orders, count(DISTINCT customer_key) AS total_customers,
                       sum(sales_amount) AS total_sales, sum(quantity) AS total_quantity, min(order_date) AS first_sale, max(order_date) AS last_sale_date,
                       avg(CAST(sales_amount AS DOUBLE) / nullif(quantity, 0)) AS average_price
                FROM fact_sales WHERE order_date IS NOT NULL GROUP BY product_key)
          JOIN dim_products USING (product_key) CROSS JOIN (SELECT max(order_date) AS today FROM fact_sales))""",
}


REPORT_CUSTOMERS_SQL = """
WITH ref AS (SELECT max(order_date) AS r FROM fact_sales),
agg AS (
  SELECT customer_key, count(DISTINCT order_number) AS total_orders, sum(sales_amount) AS total_sales,
         sum(quantity) AS total_quantity, count(DISTINCT product_key) AS total_products,
         min(order_date) AS first_order, max(order_date) AS last_order_date
  FROM fact_sales WHERE order_date IS NOT NULL GROUP BY customer_key
),
base AS (
  SELECT a.*, c.customer_number, c.first_name, c.last_name, c.birthdate, ref.r,
         CAST(12 * (year(a.last_order_date) - year(a.first_order)) + month(a.last_order_date) - month(a.first_order) AS INTEGER) AS lifespan,
         CAST(CASE WHEN c.birthdate IS NULL THEN NULL
              WHEN c.birthdate + to_months(CAST(12 * (year(ref.r) - year(c.birthdate)) AS INTEGER)) > ref.r
              THEN year(ref.r) - year(c.birthdate) - 1 ELSE year(ref.r) - year(c.birthdate) END AS INTEGER) AS age
  FROM agg a JOIN dim_customers c ON a.customer_key = c.customer_key CROSS JOIN ref
)
SELECT customer_key, customer_number, coalesce(first_name, '') || ' ' || coalesce(last_name, '') AS customer_name,
       age,
       CASE WHEN age IS NULL THEN 'n/a' WHEN age < 20 THEN 'Under 20' WHEN age < 30 THEN '20-29'
            WHEN age < 40 THEN '30-39' WHEN age < 50 THEN '40-49' ELSE '50 and above' END AS age_group,
       CASE WHEN lifespan >= 12 AND total_sales > 5000 THEN 'VIP' WHEN lifespan >= 12 AND total_sales <= 5000 THEN 'Regular'
            ELSE 'New' END AS customer_segment,
       last_order_date,
       CAST(12 * (year(r) - year(last_order_date)) + month(r) - month(last_order_date) AS INTEGER) AS recency_in_months,
       CAST(total_orders AS BIGINT) AS total_orders, CAST(total_sales AS BIGINT) AS total_sales,
       CAST(total_quantity AS BIGINT) AS total_quantity, CAST(total_products AS BIGINT) AS total_products, lifespan,
       CASE WHEN total_orders = 0 THEN NULL
            ELSE CAST(sign(total_sales) * ((200 * abs(total_sales) + total_orders) // (2 * total_orders)) / 100.0 AS DECIMAL(18, 2)) END AS avg_order_value,
       CASE WHEN lifespan = 0 THEN CAST(total_sales AS DECIMAL(18, 2))
            ELSE CAST(sign(total_sales) * sign(lifespan) * ((200 * abs(total_sales) + abs(lifespan)) // (2 * abs(lifespan))) / 100.0 AS DECIMAL(18, 2)) END AS avg_monthly_spend
FROM base
"""

REPORT_PRODUCTS_SQL = """
WITH ref AS (SELECT max(order_date) AS r FROM fact_sales),
agg AS (
  SELECT product_key, min(order_date) AS first_sale, max(order_date) AS last_sale_date,
         count(DISTINCT order_number) AS total_orders, count(DISTINCT customer_key) AS total_customers,
         sum(sales_amount) AS total_sales, sum(quantity) AS total_quantity,
         avg(CASE WHEN sales_amount IS NOT NULL AND quantity IS NOT NULL AND quantity != 0
                  THEN CAST(sales_amount AS DOUBLE) / quantity END) AS avg_price
  FROM fact_sales WHERE order_date IS NOT NULL GROUP BY product_key
),
base AS (
  SELECT a.*, p.product_name, p.category, p.subcategory, p.cost, ref.r,
         CAST(12 * (year(a.last_sale_date) - year(a.first_sale)) + month(a.last_sale_date) - month(a.first_sale) AS INTEGER) AS lifespan
  FROM agg a JOIN dim_products p ON a.product_key = p.product_key CROSS JOIN ref
)
SELECT product_key, product_name, category, subcategory, cost, last_sale_date,
       CAST(12 * (year(r) - year(last_sale_date)) + month(r) - month(last_sale_date) AS INTEGER) AS recency_in_months,
       CASE WHEN total_sales > 50000 THEN 'High-Performer' WHEN total_sales >= 10000 THEN 'Mid-Range' ELSE 'Low-Performer' END AS product_segment,
       lifespan, CAST(total_orders AS BIGINT) AS total_orders, CAST(total_sales AS BIGINT) AS total_sales,
       CAST(total_quantity AS BIGINT) AS total_quantity, CAST(total_customers AS BIGINT) AS total_customers,
       round(avg_price, 1) AS avg_selling_price,
       CASE WHEN total_orders = 0 THEN NULL
            ELSE CAST(sign(total_sales) * ((200 * abs(total_sales) + total_orders) // (2 * total_orders)) / 100.0 AS DECIMAL(18, 2)) END AS avg_order_revenue,
       CASE WHEN lifespan = 0 THEN CAST(total_sales AS DECIMAL(18, 2))
            ELSE CAST(sign(total_sales) * sign(lifespan) * ((200 * abs(total_sales) + abs(lifespan)) // (2 * abs(lifespan))) / 100.0 AS DECIMAL(18, 2)) END AS avg_monthly_revenue
FROM base
"""
