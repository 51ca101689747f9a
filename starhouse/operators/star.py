"""Gold star schema: customer and product dimensions, sales fact and calendar.

Dimensions are numbered with dense surrogate keys; the fact swaps business keys
for them. Joins are equi-joins on precomputed match keys (case- and
trailing-space-insensitive), so Catalyst can pick broadcast or sort-merge and
AQE can split a hot key (one product or one corporate customer holding a large
share of the lines) on the fact side of the left joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.functions.exprs import date_key, match_key
from starhouse.operators.cleanse import conform
from starhouse.operators.keys import broadcast_if_small, surrogate_key
from starhouse.schemas import GOLD


def resolve_attribute(primary, fallback, unknown: str = "n/a"):
    """The primary value unless it is unknown or NULL; then the fallback; then `unknown`."""
    return F.when(primary.isNotNull() & (primary != F.lit(unknown)), primary).otherwise(
        F.coalesce(fallback, F.lit(unknown))
    )


def current_versions(df: DataFrame, end: str = "prd_end_dt") -> DataFrame:
    """Product versions that are still open (no derived end date)."""
    return df.where(F.col(end).isNull())


def dim_customers(crm: DataFrame, demo: DataFrame, loc: DataFrame) -> DataFrame:
    """CRM customers with ERP birthdate, gender and country, keyed by customer id order.

    A repeated ERP id multiplies the customer's rows (one per match combination).
    """
    c = crm.withColumn("_k", match_key("cst_key"))
    d = demo.select(match_key("cid").alias("_dk"), "bdate", "gen")
    lo = loc.select(match_key("cid").alias("_lk"), "cntry")
    joined = (
        c.join(d, c["_k"] == d["_dk"], "left")
        .join(lo, c["_k"] == lo["_lk"], "left")
        .select(
            F.col("cst_id").alias("customer_id"),
            F.col("cst_key").alias("customer_number"),
            F.col("cst_firstname").alias("first_name"),
            F.col("cst_lastname").alias("last_name"),
            F.col("cntry").alias("country"),
            F.col("cst_marital_status").alias("marital_status"),
            resolve_attribute(F.col("cst_gndr"), F.col("gen")).alias("gender"),
            F.col("bdate").alias("birthdate"),
            F.col("cst_create_date").alias("create_date"),
        )
    )
    order = [F.col(c).asc_nulls_first() for c in ("customer_id", "birthdate", "gender", "country")]
    return surrogate_key(joined, order, "customer_key").transform(conform, GOLD["dim_customers"])


def dim_products(prd: DataFrame, cat: DataFrame) -> DataFrame:
    """Current product versions with category attributes, keyed by (start, number, id) order."""
    cur = current_versions(prd).withColumn("_k", match_key("cat_id"))
    lookup = broadcast_if_small(cat.select(match_key("id").alias("_ck"), "cat", "subcat", "maintenance"))
    joined = cur.join(lookup, cur["_k"] == lookup["_ck"], "left").select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_number"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("category_id"),
        F.col("cat").alias("category"),
        F.col("subcat").alias("subcategory"),
        F.col("maintenance"),
        F.col("prd_cost").alias("cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("start_date"),
    )
    order = [F.col(c).asc_nulls_first() for c in ("start_date", "product_number", "product_id")]
    return surrogate_key(joined, order, "product_key").transform(conform, GOLD["dim_products"])


def keyed_lines(sales: DataFrame, prod: DataFrame, broadcast_rows: int = 1_000_000) -> DataFrame:
    """Silver order lines in the fact's columns, still with the customer's id instead of the surrogate key.

    The product dimension is broadcast when its row count is under `broadcast_rows`.
    What an order's lines have in common comes first, since they are shuffled in fewer bytes that way.
    """
    p = broadcast_if_small(prod.select(match_key("product_number").alias("_pk"), "product_key"), broadcast_rows)
    s = sales.withColumn("_pk_s", match_key("sls_prd_key"))
    return s.join(p, s["_pk_s"] == p["_pk"], "left").select(
        F.col("sls_ord_num").alias("order_number"),
        F.col("sls_cust_id").alias("customer_id"),
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
        "product_key",
    )


def with_customer_key(lines: DataFrame, cust: DataFrame) -> DataFrame:
    """The lines with the surrogate key of their `customer_id`, once for every customer row that has it; NULL if none has."""
    c = cust.select(F.col("customer_id").alias("_ck"), "customer_key")
    return lines.join(c, lines["customer_id"] == c["_ck"], "left").drop("customer_id", "_ck")


def fact_sales(sales: DataFrame, prod: DataFrame, cust: DataFrame, broadcast_rows: int = 1_000_000) -> DataFrame:
    """Every silver order line with surrogate keys; unmatched lines stay, with a NULL key.

    The product dimension is broadcast when its row count is under
    `broadcast_rows`; otherwise, like the customer dimension, it is a
    sort-merge join whose skewed partitions AQE splits on the fact side.
    """
    return keyed_lines(sales, prod, broadcast_rows).transform(with_customer_key, cust).transform(conform, GOLD["fact_sales"])


def calendar_bounds(fact: DataFrame) -> DataFrame:
    """One row: 1 January of the earliest and 31 December of the latest year of any fact date."""
    dates = ("order_date", "shipping_date", "due_date")
    return fact.agg(
        F.min(F.least(*[F.col(c) for c in dates])).alias("_lo"),
        F.max(F.greatest(*[F.col(c) for c in dates])).alias("_hi"),
    ).select(
        F.make_date(F.year("_lo"), F.lit(1), F.lit(1)).alias("start_date"),
        F.make_date(F.year("_hi"), F.lit(12), F.lit(31)).alias("end_date"),
    )


def calendar(days: DataFrame, column: str = "full_date") -> DataFrame:
    """Calendar attributes of a column of dates (English names; Monday is weekday 1)."""
    d = F.col(column)
    weekday = (F.weekday(d) + 1).cast("int")
    return days.select(
        date_key(d).alias("date_key"),
        d.alias("full_date"),
        F.year(d).alias("calendar_year"),
        F.quarter(d).alias("calendar_quarter"),
        F.month(d).alias("month_number"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.date_format(d, "MMM").alias("month_short"),
        F.date_format(d, "yyyy-MM").alias("year_month"),
        F.dayofmonth(d).alias("day_of_month"),
        weekday.alias("weekday_number"),
        F.date_format(d, "EEEE").alias("weekday_name"),
        (weekday >= 6).alias("is_weekend"),
    )


def dim_date(fact: DataFrame) -> DataFrame:
    """Gap-free calendar over every whole year touched by an order, ship or due date; empty without dates."""
    days = calendar_bounds(fact).select(
        F.explode(F.sequence("start_date", "end_date", F.expr("INTERVAL 1 DAY"))).alias("full_date")
    )
    return calendar(days).transform(conform, GOLD["dim_date"])


DIM_CUSTOMERS_SQL = """
SELECT row_number() OVER (ORDER BY c.cst_id NULLS FIRST, d.bdate NULLS FIRST,
         CASE WHEN c.cst_gndr != 'n/a' THEN c.cst_gndr ELSE coalesce(d.gen, 'n/a') END NULLS FIRST,
         l.cntry NULLS FIRST) AS customer_key,
       c.cst_id AS customer_id, c.cst_key AS customer_number, c.cst_firstname AS first_name,
       c.cst_lastname AS last_name, l.cntry AS country, c.cst_marital_status AS marital_status,
       CASE WHEN c.cst_gndr != 'n/a' THEN c.cst_gndr ELSE coalesce(d.gen, 'n/a') END AS gender,
       d.bdate AS birthdate, c.cst_create_date AS create_date
FROM silver_customers c
LEFT JOIN silver_demographics d ON upper(rtrim(c.cst_key)) = upper(rtrim(d.cid))
LEFT JOIN silver_locations l ON upper(rtrim(c.cst_key)) = upper(rtrim(l.cid))
"""

DIM_PRODUCTS_SQL = """
SELECT row_number() OVER (ORDER BY p.prd_start_dt NULLS FIRST, p.prd_key NULLS FIRST, p.prd_id NULLS FIRST) AS product_key,
       p.prd_id AS product_id, p.prd_key AS product_number, p.prd_nm AS product_name, p.cat_id AS category_id,
       c.cat AS category, c.subcat AS subcategory, c.maintenance, p.prd_cost AS cost, p.prd_line AS product_line,
       p.prd_start_dt AS start_date
FROM silver_products p
LEFT JOIN silver_categories c ON upper(rtrim(p.cat_id)) = upper(rtrim(c.id))
WHERE p.prd_end_dt IS NULL
"""

FACT_SALES_SQL = """
SELECT s.sls_ord_num AS order_number, p.product_key, c.customer_key, s.sls_order_dt AS order_date,
       s.sls_ship_dt AS shipping_date, s.sls_due_dt AS due_date, s.sls_sales AS sales_amount,
       s.sls_quantity AS quantity, s.sls_price AS price
FROM silver_sales s
LEFT JOIN dim_products p ON upper(rtrim(s.sls_prd_key)) = upper(rtrim(p.product_number))
LEFT JOIN dim_customers c ON s.sls_cust_id = c.customer_id
"""

DIM_DATE_SQL = """
SELECT CAST(year(d) * 10000 + month(d) * 100 + day(d) AS INTEGER) AS date_key, CAST(d AS DATE) AS full_date,
       CAST(year(d) AS INTEGER) AS calendar_year, CAST(quarter(d) AS INTEGER) AS calendar_quarter,
       CAST(month(d) AS INTEGER) AS month_number, strftime(d, '%B') AS month_name, strftime(d, '%b') AS month_short,
       strftime(d, '%Y-%m') AS year_month, CAST(day(d) AS INTEGER) AS day_of_month,
       CAST(isodow(d) AS INTEGER) AS weekday_number, strftime(d, '%A') AS weekday_name, isodow(d) >= 6 AS is_weekend
FROM (
  SELECT unnest(generate_series(make_date(year(lo), 1, 1), make_date(year(hi), 12, 31), INTERVAL 1 DAY)) AS d
  FROM (SELECT min(least(order_date, shipping_date, due_date)) AS lo,
               max(greatest(order_date, shipping_date, due_date)) AS hi FROM fact_sales)
  WHERE lo IS NOT NULL
)
"""

STAR_SQL = {
    "dim_customers": DIM_CUSTOMERS_SQL,
    "dim_products": DIM_PRODUCTS_SQL,
    "fact_sales": FACT_SALES_SQL,
    "dim_date": DIM_DATE_SQL,
}
