"""Jobs whose result is an estimate or allows ties are checked against exact brute-force answers."""

from collections import Counter

from pyspark.sql import functions as F

from starhouse.operators import analytics, measures
from starhouse.plans.warehouse import warehouse_for


def test_approx_customers_within_tolerance(spark, feeds):
    star = warehouse_for(spark, feeds).star
    est = {(r["order_year"], r["order_month"]): (r["approx_customers"], r["total_sales"])
           for r in measures.approx_customers_by_month(star).collect()}
    exact = {(r["order_year"], r["order_month"]): (r["n"], r["s"]) for r in star.fact_sales.where(
        F.col("order_date").isNotNull()).groupBy(F.year("order_date").alias("order_year"),
                                                 F.month("order_date").alias("order_month")).agg(
        F.count_distinct("customer_key").alias("n"), F.sum("sales_amount").alias("s")).collect()}
    assert est.keys() == exact.keys()
    errors = [abs(e[0] - exact[k][0]) / exact[k][0] for k, e in est.items()]
    assert max(errors) <= 0.10
    assert sum(err <= 0.05 for err in errors) >= 0.95 * len(errors)
    assert all(e[1] == exact[k][1] for k, e in est.items())


def _revenue_by_name(star):
    fact = star.fact_sales.select("product_key", "sales_amount").toPandas()
    names = star.dim_products.select("product_key", "product_name").toPandas()
    joined = fact.merge(names, on="product_key", how="left")
    joined["product_name"] = joined["product_name"].astype(object).where(joined["product_name"].notna(), None)
    totals = Counter()
    for name, amount in zip(joined["product_name"], joined["sales_amount"]):
        totals[name] += 0 if amount != amount or amount is None else int(amount)
    return totals


def test_top_and_bottom_products_match_brute_force(spark, feeds):
    star = warehouse_for(spark, feeds).star
    totals = sorted(_revenue_by_name(star).values())
    top = sorted(r["total_revenue"] for r in analytics.top_products(star, 5).collect())
    bottom = sorted(r["total_revenue"] for r in analytics.top_products(star, 5, ascending=True).collect())
    assert top == totals[-5:]
    assert bottom == totals[:5]


def test_least_active_customers_match_brute_force(spark, feeds):
    star = warehouse_for(spark, feeds).star
    lines = star.fact_sales.select("customer_key", "order_number").toPandas()
    lines["customer_key"] = lines["customer_key"].astype(object).where(lines["customer_key"].notna(), None)
    orders: dict = {}
    for key, order in zip(lines["customer_key"], lines["order_number"]):
        orders.setdefault(key, set()).add(order)
    fewest = sorted(len(v) for v in orders.values())[:3]
    got = sorted(r["total_orders"] for r in analytics.least_active_customers(star, 3).collect())
    assert got == fewest
