"""Analyses across tables: customer source matching, baskets, margin at historical cost and sales growth."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starhouse.functions.exprs import match_key, ratio
from starhouse.operators.analytics import dated
from starhouse.operators.keys import broadcast_if_small, group_rare
from starhouse.operators.measures import apply_slicers

if TYPE_CHECKING:
    from starhouse.plans.warehouse import Star

GROWTH_GRAINS = ("month", "quarter", "year")


def match_customer_sources(crm: DataFrame, demo: DataFrame, loc: DataFrame) -> DataFrame:
    """Customer numbers that are missing or repeated in a source, or whose sources contradict each other.

    dimension_rows is the number of rows that the number has in the customer
    dimension. The three sources are stacked and grouped once, after partial
    aggregation, so a number with very many rows costs no more than any other.
    """
    def source(df: DataFrame, key: str, name: str, gender: str = "NULL", born: str = "NULL", country: str = "NULL") -> DataFrame:
        return df.select(match_key(key).alias("customer_number"), F.lit(name).alias("source"),
                         F.expr(gender).cast("string").alias("gender"), F.expr(born).cast("date").alias("born"),
                         F.nullif(F.expr(country).cast("string"), F.lit("n/a")).alias("country"))

    rows = (
        source(crm, "cst_key", "crm", gender="cst_gndr")
        .unionByName(source(demo, "cid", "demographic", gender="gen", born="bdate"))
        .unionByName(source(loc, "cid", "location", country="cntry"))
    )
    counts = [F.count_if(F.col("source") == s).alias(f"{s}_rows") for s in ("crm", "demographic", "location")]
    return (
        rows.where(F.col("customer_number").isNotNull()).groupBy("customer_number").agg(
            *counts,
            F.expr("coalesce(bool_or(gender = 'Female') and bool_or(gender = 'Male'), false)").alias("gender_conflict"),
            F.expr("coalesce(min(born) <> max(born), false)").alias("birthdate_conflict"),
            F.expr("coalesce(min(country) <> max(country), false)").alias("country_conflict"))
        .withColumn("dimension_rows", F.expr("crm_rows * greatest(demographic_rows, 1) * greatest(location_rows, 1)"))
        .where("crm_rows <> 1 or demographic_rows <> 1 or location_rows <> 1 or gender_conflict or birthdate_conflict or country_conflict")
    )


def products_bought_together(fact: DataFrame) -> DataFrame:
    """Pairs of products that share an order: how often, how surely one comes with the other, and lift over chance.

    A product counts once per order. An order holds few different products, so
    its set of them stays small however often lines repeat, and gives its pairs without a join.
    """
    lines = fact.where("product_key is not null and order_number is not null").select("order_number", "product_key")
    baskets = group_rare(lines, "order_number").agg(F.collect_set("product_key").alias("products"))
    orders = baskets.select(F.explode("products").alias("product_key")).groupBy("product_key").agg(F.count("*").alias("orders"))
    total = baskets.agg(F.count("*").alias("n"))
    pairs = (
        baskets.select(F.explode("products").alias("product_key_a"), "products")
        .select("product_key_a", F.explode(F.filter("products", lambda b: b > F.col("product_key_a"))).alias("product_key_b"))
        .groupBy("product_key_a", "product_key_b").agg(F.count("*").alias("orders_together"))
    )
    for x in "ab":
        pairs = pairs.join(orders.select(F.col("product_key").alias(f"product_key_{x}"), F.col("orders").alias(f"orders_{x}")),
                           f"product_key_{x}")
    return pairs.crossJoin(F.broadcast(total)).select(  # one row
        "product_key_a", "product_key_b", "orders_together", "orders_a", "orders_b",
        ratio("orders_together", "orders_a").alias("confidence_a_to_b"),
        ratio("orders_together", "orders_b").alias("confidence_b_to_a"),
        ratio(F.col("orders_together").cast("double") * F.col("n"), F.col("orders_a").cast("double") * F.col("orders_b")).alias("lift"))


def historical_margin(star: Star, versions: DataFrame) -> DataFrame:
    """Margin per category and order year at the unit cost valid on each order date, beside that at today's cost.

    `versions` are the clean product versions. Only lines with a version valid
    on their date, an amount and a quantity are costed. Lines are summed per
    product and date before they meet the versions.
    """
    complete = "sales_amount is not null and quantity is not null"
    daily = star.fact_sales.groupBy("product_key", "order_date").agg(
        F.sum("sales_amount").alias("sales"), F.expr(f"sum(sales_amount) filter (where {complete})").alias("complete_sales"),
        F.expr(f"sum(quantity) filter (where {complete})").alias("units"))
    products = star.dim_products.select("product_key", "category", "category_id", "product_number", F.col("cost").alias("cost_now"))
    valid = versions.select("cat_id", "prd_key", "prd_start_dt", "prd_end_dt", F.struct("prd_start_dt", "prd_id", "prd_cost").alias("version"))
    then = F.expr("category_id = cat_id and product_number = prd_key and order_date >= prd_start_dt "
                  "and (prd_end_dt is null or order_date <= prd_end_dt)")
    costed = (
        daily.join(broadcast_if_small(products), "product_key", "left").join(broadcast_if_small(valid), then, "left")
        .groupBy("product_key", "order_date", "category", "sales", "complete_sales", "units", "cost_now")
        .agg(F.max("version").alias("version"))
    )
    found = "filter (where version is not null)"
    return (
        costed.groupBy("category", F.year("order_date").alias("order_year")).agg(
            F.sum("sales").alias("total_sales"), F.expr(f"sum(complete_sales) {found}").alias("costed_sales"),
            F.expr(f"sum(units * version.prd_cost) {found}").alias("cost_at_order"),
            F.expr(f"sum(units * cost_now) {found}").alias("cost_today"))
        .withColumn("margin_at_order", ratio(F.expr("costed_sales - cost_at_order"), "costed_sales"))
        .withColumn("margin_today", ratio(F.expr("costed_sales - cost_today"), "costed_sales"))
    )


def sales_growth(star: Star, where: Mapping[str, object] | None = None, years: Sequence[int] | None = None) -> DataFrame:
    """Sales, orders and order value of every month, quarter and year, with growth on last year and running totals.

    `where` maps customer and product attributes to a value or a list of values.
    `years` picks the rows shown; comparisons and running totals look past it.
    """
    grains = F.explode(F.array(*[F.struct(F.lit(g).alias("grain"), F.trunc("day", g).alias("period_start")) for g in GROWTH_GRAINS]))
    # In order of its months, a line is an order's first in a period if the line before it lies in another one.
    before = F.lag("day").over(Window.partitionBy("order_number").orderBy("day"))
    lines = dated(apply_slicers(star, where).fact_sales).select("order_number", F.trunc("order_date", "month").alias("day"), "sales_amount")
    monthly = lines.withColumn("before", before).groupBy("day").agg(F.sum("sales_amount").alias("sales"), *[
        F.count_if(F.col("order_number").isNotNull() & ~F.trunc("before", g).eqNullSafe(F.trunc("day", g))).alias(f"orders_{g}") for g in GROWTH_GRAINS])
    orders = F.coalesce(*[F.when(F.col("p.grain") == g, F.col(f"orders_{g}")) for g in GROWTH_GRAINS])
    sums = monthly.withColumn("p", grains).groupBy("p.grain", "p.period_start").agg(
        F.sum("sales").alias("total_sales"), F.sum(orders).alias("total_orders"))
    periods = star.dim_date.select(F.col("full_date").alias("day")).select(grains.alias("p")).select("p.*").distinct()
    # From here on there is one row per period of the calendar.
    found = periods.join(sums, ["grain", "period_start"], "left").withColumn("total_orders", F.coalesce("total_orders", F.lit(0)))
    before = found.select("grain", F.add_months("period_start", 12).alias("period_start"),
                          F.col("total_sales").alias("sales_ly"), F.col("total_orders").alias("orders_ly"))
    running = Window.partitionBy("grain").orderBy("period_start")
    in_year = Window.partitionBy("grain", F.year("period_start")).orderBy("period_start")
    out = found.join(before, ["grain", "period_start"], "left").select(
        "grain", "period_start", "total_sales", "total_orders",
        ratio("total_sales", "total_orders").alias("avg_order_value"), "sales_ly",
        ratio(F.coalesce("total_sales", F.lit(0)) - F.col("sales_ly"), "sales_ly").alias("sales_yoy_pct"),
        ratio(F.col("total_orders") - F.col("orders_ly"), "orders_ly").alias("orders_yoy_pct"),
        F.sum("total_sales").over(in_year).alias("sales_ytd"), F.sum("total_sales").over(running).alias("cumulative_sales"))
    return out if years is None else out.where(F.year("period_start").isin(list(years)))


# Reference statements over the names of the silver and gold layers.
REFERENCE_SQL = {
    "match_customer_sources": """
WITH numbers AS (
  SELECT upper(rtrim(cst_key, ' ')) AS k FROM silver_customers UNION SELECT upper(rtrim(cid, ' ')) FROM silver_demographics
  UNION SELECT upper(rtrim(cid, ' ')) FROM silver_locations),
c AS (SELECT upper(rtrim(cst_key, ' ')) AS k, count(*) AS n, list(cst_gndr) AS g FROM silver_customers GROUP BY 1),
d AS (SELECT upper(rtrim(cid, ' ')) AS k, count(*) AS n, list(gen) AS g, count(DISTINCT bdate) AS dates FROM silver_demographics GROUP BY 1),
l AS (SELECT upper(rtrim(cid, ' ')) AS k, count(*) AS n, count(DISTINCT nullif(cntry, 'n/a')) AS countries FROM silver_locations GROUP BY 1),
found AS (
  SELECT k AS customer_number, coalesce(c.n, 0) AS crm_rows, coalesce(d.n, 0) AS demographic_rows, coalesce(l.n, 0) AS location_rows,
    list_has_all(list_concat(coalesce(c.g, []), coalesce(d.g, [])), ['Female', 'Male']) AS gender_conflict,
    coalesce(dates, 0) > 1 AS birthdate_conflict, coalesce(countries, 0) > 1 AS country_conflict
  FROM numbers LEFT JOIN c USING (k) LEFT JOIN d USING (k) LEFT JOIN l USING (k) WHERE k IS NOT NULL)
SELECT *, crm_rows * greatest(demographic_rows, 1) * greatest(location_rows, 1) AS dimension_rows FROM found
WHERE (crm_rows, demographic_rows, location_rows) <> (1, 1, 1) OR gender_conflict OR birthdate_conflict OR country_conflict""",
    "products_bought_together": """
WITH pairs AS (
  SELECT a.product_key AS a, b.product_key AS b, count(DISTINCT a.order_number) AS together
  FROM fact_sales a JOIN fact_sales b ON a.order_number = b.order_number AND a.product_key < b.product_key GROUP BY 1, 2),
o AS (SELECT product_key, count(DISTINCT order_number) AS n FROM fact_sales GROUP BY 1)
SELECT a AS product_key_a, b AS product_key_b, together AS orders_together, x.n AS orders_a, y.n AS orders_b,
  together / x.n AS confidence_a_to_b, together / y.n AS confidence_b_to_a,
  together * (SELECT count(DISTINCT order_number) FROM fact_sales WHERE product_key IS NOT NULL) / (x.n * y.n) AS lift
FROM pairs JOIN o x ON x.product_key = a JOIN o y ON y.product_key = b""",
    "historical_margin": """
WITH lines AS (
  SELECT p.category, year(f.order_date) AS order_year, f.sales_amount, f.quantity, p.cost,
    (SELECT arg_max(v.prd_cost, (v.prd_start_dt, v.prd_id)) FROM silver_products v
     WHERE v.cat_id = p.category_id AND v.prd_key = p.product_number AND f.order_date >= v.prd_start_dt
       AND f.order_date <= coalesce(v.prd_end_dt, DATE '9999-12-31')) AS cost_then
  FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key),
sums AS (
  SELECT category, order_year, sum(sales_amount) AS total_sales, sum(sales_amount) FILTER (costed) AS costed_sales,
    sum(quantity * cost_then) FILTER (costed) AS cost_at_order, sum(quantity * cost) FILTER (costed) AS cost_today
  FROM (SELECT *, cost_then IS NOT NULL AND sales_amount IS NOT NULL AND quantity IS NOT NULL AS costed FROM lines) GROUP BY 1, 2)
SELECT *, (costed_sales - cost_at_order) / nullif(costed_sales, 0) AS margin_at_order,
  (costed_sales - cost_today) / nullif(costed_sales, 0) AS margin_today FROM sums""",
    "sales_growth": """
WITH periods AS (SELECT DISTINCT g AS grain, date_trunc(g, full_date)::DATE AS s FROM dim_date, (VALUES ('month'), ('quarter'), ('year')) t(g)),
m AS (
  SELECT grain, s, sum(sales_amount) AS ts, count(DISTINCT order_number) AS n
  FROM periods LEFT JOIN fact_sales ON date_trunc(grain, order_date)::DATE = s GROUP BY 1, 2)
SELECT m.grain, m.s AS period_start, m.ts AS total_sales, m.n AS total_orders, m.ts / nullif(m.n, 0) AS avg_order_value, ly.ts AS sales_ly,
  (coalesce(m.ts, 0) - ly.ts) / nullif(ly.ts, 0) AS sales_yoy_pct, (m.n - ly.n) / nullif(ly.n, 0) AS orders_yoy_pct,
  (SELECT sum(x.ts) FROM m x WHERE x.grain = m.grain AND x.s <= m.s AND year(x.s) = year(m.s)) AS sales_ytd,
  (SELECT sum(x.ts) FROM m x WHERE x.grain = m.grain AND x.s <= m.s) AS cumulative_sales
FROM m LEFT JOIN m ly ON ly.grain = m.grain AND ly.s = (m.s - INTERVAL 1 YEAR)::DATE""",
}
