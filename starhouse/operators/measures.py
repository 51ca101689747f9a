"""Dashboard measures and the tables behind each dashboard visual.

A measure is an aggregate evaluated under slicer filters that flow from the
dimensions to the fact. Here one filtered `groupBy` computes every cell; time
intelligence (year to date, previous month or year, cumulative) then runs as
windows over the small per-month or per-year aggregate laid on the full
calendar. Ratios are real numbers and NULL on a zero or NULL divisor.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce
from operator import and_, or_
from typing import TYPE_CHECKING

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starhouse.functions.exprs import (
    age_group,
    completed_years,
    customer_segment,
    full_name,
    month_diff,
    ratio,
)
from starhouse.operators.analytics import by_customer, by_product, dated, period_start
from starhouse.operators.keys import broadcast_if_small

if TYPE_CHECKING:
    from starhouse.plans.warehouse import Star

# Slicers that belong to each dimension.
CUSTOMER_SLICERS = ("country", "gender", "marital_status")
PRODUCT_SLICERS = ("category", "subcategory", "product_line", "maintenance")
DEFAULT_SLICE = {"order_year": 2023, "country": "United States"}


def _values(wanted: object) -> list:
    """What a slicer lets through: one value, or each of several."""
    return list(wanted) if isinstance(wanted, (list, tuple, set, frozenset)) else [wanted]


def _in_years(fact: DataFrame, years: Sequence[int]) -> DataFrame:
    """Fact lines of these order years; a fact stored in year folders is pruned to their folders.

    The years become date ranges, which the Parquet scan can push down.
    """
    d = F.col("order_date")
    ranges = [(d >= F.lit(date(y, 1, 1))) & (d < F.lit(date(y + 1, 1, 1))) for y in years]
    fact = fact.where(reduce(or_, ranges, F.lit(False)))
    return fact.where(F.col("order_year").isin(list(years))) if "order_year" in fact.columns else fact


def _years(where: Mapping[str, object] | None) -> list[int] | None:
    """The years that the date slicer lets through; None without one."""
    wanted = (where or {}).get("order_year")
    return None if wanted is None else sorted({int(y) for y in _values(wanted)})


def _split_slicers(where: Mapping[str, object]) -> tuple[list[int] | None, dict, dict]:
    rest = {k: v for k, v in where.items() if k != "order_year"}
    c_filters = {k: v for k, v in rest.items() if k in CUSTOMER_SLICERS}
    p_filters = {k: v for k, v in rest.items() if k in PRODUCT_SLICERS}
    unknown = set(rest) - set(c_filters) - set(p_filters)
    if unknown:
        raise ValueError(f"unknown slicers: {sorted(unknown)}")
    return _years(where), c_filters, p_filters


def _matches(column: str, wanted: object) -> Column:
    """Whether a slicer lets an attribute pass: it equals the value, or one of a list of values."""
    return F.col(column).isin(_values(wanted))


def _split_by(by: Sequence[str]) -> tuple[list[str], list[str]]:
    c_cols = [c for c in by if c in CUSTOMER_SLICERS]
    p_cols = [c for c in by if c in PRODUCT_SLICERS or c == "product_name"]
    unknown = set(by) - set(c_cols) - set(p_cols)
    if unknown:
        raise ValueError(f"unknown grouping columns: {sorted(unknown)}")
    return c_cols, p_cols


def apply_slicers(star: "Star", where: Mapping[str, object] | None, dates: bool = True) -> "Star":
    """The star with its fact restricted by dashboard slicers (exact match; a NULL attribute never matches).

    Customer and product slicers filter their dimension and semi-join its keys
    into the fact (broadcast when the key set is small). The year slicer is a
    date range on the fact, unless `dates` is False: time measures look past
    the date slicer and apply it to their output rows instead.
    """
    if not where:
        return star
    from starhouse.plans.warehouse import Star

    years, c_filters, p_filters = _split_slicers(where)
    fact = star.fact_sales
    for dim, key, filters in ((star.dim_customers, "customer_key", c_filters),
                              (star.dim_products, "product_key", p_filters)):
        if filters:
            keys = dim
            for k, v in filters.items():
                keys = keys.where(_matches(k, v))
            fact = fact.join(broadcast_if_small(keys.select(key)), key, "left_semi")
    if dates and years is not None:
        fact = _in_years(fact, years)
    return Star(star.dim_customers, star.dim_products, fact, star.dim_date)


def _keep_years(df: DataFrame, where: Mapping[str, object] | None) -> DataFrame:
    """Apply a year slicer to the rows of a time measure, after it was computed over the full calendar."""
    years = _years(where)
    return df if years is None else df.where(F.year("period").isin(years))


def sliced_sales(star: "Star", where: Mapping[str, object] | None = None) -> DataFrame:
    """Fact lines joined to customer and product attributes, filtered by slicers (exact match).

    A slicer on a dimension filters that dimension first and inner-joins it,
    since a NULL attribute never matches; an unsliced dimension is left-joined.
    """
    years, c_filters, p_filters = _split_slicers(DEFAULT_SLICE if where is None else where)
    fact = star.fact_sales if years is None else _in_years(star.fact_sales, years)
    cust = star.dim_customers.select("customer_key", *CUSTOMER_SLICERS)
    prod = star.dim_products.select("product_key", *PRODUCT_SLICERS)
    for k, v in c_filters.items():
        cust = cust.where(_matches(k, v))
    for k, v in p_filters.items():
        prod = prod.where(_matches(k, v))
    out = fact.join(broadcast_if_small(prod), "product_key", "inner" if p_filters else "left")
    out = out.join(cust, "customer_key", "inner" if c_filters else "left")
    return out.select("order_number", "order_date", "customer_key", "product_key", "country", "category",
                      "product_line", "maintenance", "sales_amount", "quantity")


def core_measures(star: "Star", by: Sequence[str] = ("order_year",),
                  where: Mapping[str, object] | None = None) -> DataFrame:
    """Sales, quantity, orders, customers, average order value and selling price per group.

    `by` may name order_year and any customer or product attribute; `where` holds slicers.
    Product attributes arrive through a broadcast (size-checked) join, customer
    attributes through a key join; the distinct order and customer counts need
    the lines, so nothing is collapsed before the joins.
    """
    star = apply_slicers(star, where)
    fact = star.fact_sales.withColumn("order_year", F.year("order_date").cast("int"))
    c_cols, p_cols = _split_by([c for c in by if c != "order_year"])
    sales, qty = "sales_amount", "quantity"
    if p_cols:
        fact = fact.join(broadcast_if_small(star.dim_products.select("product_key", *p_cols)), "product_key", "left")
    if c_cols:
        fact = fact.join(star.dim_customers.select("customer_key", *c_cols), "customer_key", "left")
    return fact.groupBy(*by).agg(
        F.sum(sales).cast("long").alias("total_sales"),
        F.sum(qty).cast("long").alias("total_quantity"),
        F.count_distinct("order_number").alias("total_orders"),
        F.count_distinct("customer_key").alias("total_customers"),
    ).withColumns({
        "avg_order_value": ratio("total_sales", "total_orders"),
        "avg_selling_price": ratio("total_sales", "total_quantity"),
    })


def profit_measures(star: "Star", by: Sequence[str] = ("category",),
                    where: Mapping[str, object] | None = None) -> DataFrame:
    """Total cost (quantity x current unit cost), gross profit and margin per product attribute group."""
    star = apply_slicers(star, where)
    per = by_product(star.fact_sales, star.dim_products, list(by) + ["cost"],
                     [F.sum("sales_amount").alias("_s"), F.sum("quantity").alias("_q")])
    return per.groupBy(*by).agg(
        F.sum("_s").cast("long").alias("total_sales"),
        F.sum(F.col("_q") * F.col("cost")).cast("long").alias("total_cost"),
    ).withColumn("gross_profit", F.col("total_sales") - F.col("total_cost")).withColumn(
        "profit_margin", ratio("gross_profit", "total_sales"))


# ---- time intelligence ----------------------------------------------------------------------------

def calendar_months(cal: DataFrame) -> DataFrame:
    """One row per month of the calendar: month start and its yyyy-MM label."""
    return cal.select(F.trunc("full_date", "month").alias("month"), "year_month").distinct()


def _dated_sales(star: "Star", period: Column, by: Sequence[str]) -> DataFrame:
    """Sales of dated lines per period (`_p`) and attribute group.

    Lines collapse per period and the surrogate keys of the dimensions the
    grouping needs (product, customer or both) before any dimension join, so
    the joins move one row per such key rather than one per line.
    """
    fact = dated(star.fact_sales)
    c_cols, p_cols = _split_by(by)
    if not by:
        return fact.groupBy(period.alias("_p")).agg(F.sum("sales_amount").cast("long").alias("total_sales"))
    dims = (["product_key"] if p_cols else []) + (["customer_key"] if c_cols else [])
    pre = fact.groupBy(period.alias("_p"), *dims).agg(F.sum("sales_amount").alias("_s"))
    if p_cols:
        pre = pre.join(broadcast_if_small(star.dim_products.select("product_key", *p_cols)), "product_key", "left")
    if c_cols:
        pre = pre.join(star.dim_customers.select("customer_key", *c_cols), "customer_key", "left")
    return pre.groupBy("_p", *by).agg(F.sum("_s").cast("long").alias("total_sales"))


def _on_calendar(periods: DataFrame, sales: DataFrame, by: Sequence[str]) -> DataFrame:
    """Every calendar period for every attribute group that has sales, with that group's sales (NULL if none).

    The calendar side is bounded by the calendar length and is broadcast.
    """
    if not by:
        return periods.join(sales, "_p", "left")
    groups = sales.select(*by).distinct().crossJoin(F.broadcast(periods))
    found = sales.select(*[F.col(c).alias(f"_{c}") for c in by], F.col("_p").alias("_in"), "total_sales")
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in by], F.col("_p") == F.col("_in"))
    return groups.join(found, same, "left").select("_p", *by, "total_sales")


def _period_name(grain: str) -> Column:
    """The column that names a period in results: year_month, year_quarter or calendar_year."""
    if grain == "month":
        return F.date_format("period", "yyyy-MM").alias("year_month")
    if grain == "quarter":
        return F.concat(F.date_format("period", "yyyy"), F.lit("-Q"), F.quarter("period")).alias("year_quarter")
    if grain == "year":
        return F.year("period").alias("calendar_year")
    raise ValueError("grain must be month, quarter or year")


def _period_sales(star: "Star", grain: str, by: Sequence[str] = ()) -> DataFrame:
    """Every calendar month, quarter or year (per group) by its first day, `period`, with the sales of dated lines ordered in it (NULL if none)."""
    periods = star.dim_date.select(F.trunc("full_date", grain).alias("_p")).distinct()
    return _on_calendar(periods, _dated_sales(star, F.trunc("order_date", grain), by), by).withColumnRenamed("_p", "period")


def sales_ytd(star: "Star", where: Mapping[str, object] | None = None, by: Sequence[str] = (), grain: str = "month") -> DataFrame:
    """Sales per month, quarter or year and year-to-date sales restarting each January, per attribute group in `by`."""
    name = _period_name(grain)
    w = Window.partitionBy(*by, F.year("period")).orderBy("period").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    m = _period_sales(apply_slicers(star, where, dates=False), grain, by).withColumn(
        "sales_ytd", F.sum("total_sales").over(w).cast("long"))
    return _keep_years(m, where).select(*by, name, "total_sales", "sales_ytd")


def _growth(current: Column, previous: Column) -> Column:
    """(current - previous) / previous with an empty current period counting as 0."""
    return ratio(F.coalesce(current, F.lit(0)) - previous, previous)


def sales_mom(star: "Star", where: Mapping[str, object] | None = None, by: Sequence[str] = ()) -> DataFrame:
    """Monthly sales against the previous calendar month, per attribute group in `by`.

    The window is ordered over one row per calendar month (per group), so each
    window partition is bounded by the calendar length.
    """
    w = Window.partitionBy(*by).orderBy("period")
    m = _period_sales(apply_slicers(star, where, dates=False), "month", by).withColumn(
        "sales_prev_month", F.lag("total_sales").over(w))
    return _keep_years(m, where).select(*by, _period_name("month"), "total_sales", "sales_prev_month",
                                        _growth(F.col("total_sales"), F.col("sales_prev_month")).alias("sales_mom_pct"))


def _partly_covered(period: Column, grain: str) -> Column:
    """Whether the dated lines, from _lo to _hi, start or stop inside the period that begins on this day."""
    after = F.add_months(period, {"month": 1, "quarter": 3, "year": 12}[grain])
    return ((F.col("_lo") > period) & (F.col("_lo") < after)) | ((F.col("_hi") >= period) & (F.col("_hi") < F.date_sub(after, 1)))


def sales_yoy(star: "Star", where: Mapping[str, object] | None = None, by: Sequence[str] = (),
              full_years_only: bool = False, grain: str = "year") -> DataFrame:
    """Sales of every year, quarter or month against the same period a calendar year earlier (per group in `by`).

    With `full_years_only`, the growth is left empty where either period is only
    partly covered by the dated lines (the first year when sales start after
    1 January, the last when they stop before 31 December).
    """
    name = _period_name(grain)
    star = apply_slicers(star, where, dates=False)
    per = _period_sales(star, grain, by)
    # The same period of the last year; the group columns may be NULL.
    last = per.select(*[F.col(c).alias(f"_{c}") for c in by], F.add_months("period", 12).alias("_period"), F.col("total_sales").alias("sales_ly"))
    same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in by], F.col("period") == F.col("_period"))
    growth = _growth(F.col("total_sales"), F.col("sales_ly"))
    out = per.join(last, same, "left")
    if full_years_only:
        out = out.crossJoin(F.broadcast(dated(star.fact_sales).agg(F.min("order_date").alias("_lo"), F.max("order_date").alias("_hi"))))
        growth = F.when(~(_partly_covered(F.col("period"), grain) | _partly_covered(F.add_months("period", -12), grain)), growth)
    return _keep_years(out, where).select(*by, name, "total_sales", "sales_ly", growth.alias("sales_yoy_pct"))


def cumulative_sales(star: "Star", where: Mapping[str, object] | None = None, by: Sequence[str] = (), grain: str = "month") -> DataFrame:
    """All dated sales up to the end of each month, quarter or year (the date slicer only picks the rows shown)."""
    name = _period_name(grain)
    w = Window.partitionBy(*by).orderBy("period").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    m = _period_sales(apply_slicers(star, where, dates=False), grain, by).withColumn(
        "cumulative_sales", F.sum("total_sales").over(w).cast("long"))
    return _keep_years(m, where).select(*by, name, "total_sales", "cumulative_sales")


def sales_share(star: "Star", by: str = "country", where: Mapping[str, object] | None = None) -> DataFrame:
    """Sales per customer attribute as a fraction of all sales; the shares add to 1.

    The denominator keeps the slicers and drops only the grouping.
    """
    star = apply_slicers(star, where)
    per = by_customer(star.fact_sales, star.dim_customers, [by], [F.sum("sales_amount").alias("_s")])
    groups = per.groupBy(by).agg(F.sum("_s").cast("long").alias("total_sales"))
    total = groups.agg(F.sum("total_sales").alias("_all"))
    return groups.crossJoin(F.broadcast(total)).select(
        by, "total_sales", ratio("total_sales", "_all").alias("sales_pct_of_total"))


def sales_by_date_role(star: "Star", role: str = "shipping_date", grain: str = "month") -> DataFrame:
    """Sales per calendar month (yyyy-MM) or year attributed by another date of the line (ship or due date)."""
    if role not in ("order_date", "shipping_date", "due_date"):
        raise ValueError("role must be order_date, shipping_date or due_date")
    out = f"sales_by_{role.replace('shipping', 'ship')}"
    sales = star.fact_sales.where(F.col(role).isNotNull())
    if grain == "year":
        years = star.dim_date.select("calendar_year").distinct()
        per = sales.groupBy(F.year(role).cast("int").alias("calendar_year")).agg(
            F.sum("sales_amount").cast("long").alias(out))
        return years.join(per, "calendar_year")
    months = calendar_months(star.dim_date)
    per = sales.groupBy(period_start(role, grain).alias("month")).agg(F.sum("sales_amount").cast("long").alias(out))
    return months.join(per, "month").drop("month")


def approx_customers_by_month(star: "Star", rsd: float = 0.01) -> DataFrame:
    """Approximate distinct buying customers per order month (HyperLogLog++), with exact sales."""
    return dated(star.fact_sales).groupBy(
        F.year("order_date").cast("int").alias("order_year"), F.month("order_date").cast("int").alias("order_month")
    ).agg(F.approx_count_distinct("customer_key", rsd).cast("long").alias("approx_customers"),
          F.sum("sales_amount").cast("long").alias("total_sales"))


# ---- customer and product cards -------------------------------------------------------------------

def segment_kpis(customers: DataFrame, products: DataFrame) -> DataFrame:
    c = customers.agg(F.count_if(F.col("customer_segment") == "VIP").alias("vip_customers"),
                      F.avg(F.col("avg_monthly_spend").cast("double")).alias("avg_monthly_spend"))
    p = products.agg(F.count_if(F.col("product_segment") == "High-Performer").alias("high_performer_products"))
    return c.crossJoin(p).select("vip_customers", "high_performer_products", "avg_monthly_spend")


def sales_per_customer(star: "Star", where: Mapping[str, object] | None = None, by: Sequence[str] = ()) -> DataFrame:
    """Average sales per buying customer and the period the sales cover, overall or per attribute group.

    Lines collapse per customer (and product, when product attributes are
    asked for) before the attribute joins; the distinct customer count stays
    exact because the customer key is kept.
    """
    fact = apply_slicers(star, where).fact_sales
    if not by:
        return fact.agg(
            ratio(F.sum("sales_amount"), F.count_distinct("customer_key")).alias("avg_sales_per_customer"),
            F.min("order_date").alias("first_order_date"), F.max("order_date").alias("last_order_date"))
    c_cols, p_cols = _split_by(by)
    pre = fact.groupBy(*(["product_key"] if p_cols else []), "customer_key").agg(
        F.sum("sales_amount").alias("_s"), F.min("order_date").alias("_lo"), F.max("order_date").alias("_hi"))
    if p_cols:
        pre = pre.join(broadcast_if_small(star.dim_products.select("product_key", *p_cols)), "product_key", "left")
    if c_cols:
        pre = pre.join(star.dim_customers.select("customer_key", *c_cols), "customer_key", "left")
    return pre.groupBy(*by).agg(
        ratio(F.sum("_s"), F.count_distinct("customer_key")).alias("avg_sales_per_customer"),
        F.min("_lo").alias("first_order_date"), F.max("_hi").alias("last_order_date"))


def product_coverage(star: "Star", where: Mapping[str, object] | None = None, by: Sequence[str] = ()) -> DataFrame:
    """Current products, those sold on any line (under the slicers), and those never sold; per product group."""
    _, p_cols = _split_by(by)
    sold_keys = apply_slicers(star, where).fact_sales.select("product_key").where(
        F.col("product_key").isNotNull()).distinct()
    flagged = star.dim_products.select("product_key", *p_cols).join(
        sold_keys.withColumn("_sold", F.lit(True)), "product_key", "left")
    return flagged.groupBy(*p_cols).agg(
        F.count(F.lit(1)).alias("total_products"), F.count("_sold").alias("products_sold")).withColumn(
        "products_without_sales", F.col("total_products") - F.col("products_sold"))


def repeat_customers(star: "Star", where: Mapping[str, object] | None = None, by: Sequence[str] = ()) -> DataFrame:
    """Buying customers, those with more than one order, and their share; overall or per customer group."""
    c_cols, _ = _split_by(by)
    per = apply_slicers(star, where).fact_sales.where(F.col("customer_key").isNotNull()).groupBy("customer_key").agg(
        F.count_distinct("order_number").alias("_orders"))
    if c_cols:
        per = per.join(star.dim_customers.select("customer_key", *c_cols), "customer_key", "left")
    return per.groupBy(*c_cols).agg(F.count(F.lit(1)).alias("total_customers"),
                                    F.count_if(F.col("_orders") > 1).alias("repeat_customers")).withColumn(
        "repeat_rate", ratio("repeat_customers", "total_customers"))


SEGMENT_ORDER = ("VIP", "Regular", "New")
AGE_GROUP_ORDER = ("Under 20", "20-29", "30-39", "40-49", "50 and above", "Unknown")
ORDERS_BUCKET_ORDER = ("0", "1", "2", "3-5", "6+")


def _ordinal(c: Column, values: Sequence[str]) -> Column:
    out = None
    for i, v in enumerate(values, start=1):
        out = F.when(c == F.lit(v), F.lit(i)) if out is None else out.when(c == F.lit(v), F.lit(i))
    return out.cast("int")


def _unknown(c: Column) -> Column:
    return F.when(c == F.lit("n/a"), F.lit("Unknown")).otherwise(c)


def orders_bucket(orders: Column) -> Column:
    return (F.when(orders == 0, F.lit("0")).when(orders == 1, F.lit("1")).when(orders == 2, F.lit("2"))
            .when(orders <= 5, F.lit("3-5")).otherwise(F.lit("6+")))


def customer_profile(star: "Star", months: int = 12, spend: int = 5000) -> DataFrame:
    """Every customer, buyer or not, with lifetime figures, segment, age group and order bucket."""
    per = star.fact_sales.where(F.col("customer_key").isNotNull()).groupBy("customer_key").agg(
        F.min("order_date").alias("first_order_date"), F.max("order_date").alias("last_order_date"),
        F.sum("sales_amount").cast("long").alias("lifetime_sales"),
        F.count_distinct("order_number").alias("lifetime_orders"))
    ref = F.broadcast(star.fact_sales.agg(F.max("order_date").alias("_ref")))
    life = month_diff("first_order_date", "last_order_date")
    age = completed_years("birthdate", "_ref")
    orders = F.coalesce(F.col("lifetime_orders"), F.lit(0)).cast("long")
    segment = customer_segment(life, F.col("lifetime_sales"), months, spend)
    group = age_group(age, "Unknown")
    bucket = orders_bucket(orders)
    base = star.dim_customers.join(per, "customer_key", "left").crossJoin(ref)
    return base.select(
        "customer_key",
        full_name("first_name", "last_name").alias("full_name"),
        _unknown(F.col("gender")).alias("gender"),
        _unknown(F.col("marital_status")).alias("marital_status"),
        _unknown(F.col("country")).alias("country"),
        "first_order_date", "last_order_date",
        F.year("first_order_date").cast("int").alias("first_order_year"),
        life.alias("lifespan_months"),
        "lifetime_sales",
        orders.alias("lifetime_orders"),
        segment.alias("customer_segment"),
        age.alias("age"),
        group.alias("age_group"),
        bucket.alias("orders_bucket"),
        _ordinal(segment, SEGMENT_ORDER).alias("segment_sort"),
        _ordinal(group, AGE_GROUP_ORDER).alias("age_group_sort"),
        _ordinal(bucket, ORDERS_BUCKET_ORDER).alias("orders_bucket_sort"),
    )


def customer_mix(profile: DataFrame, by: Sequence[str] = ("customer_segment",)) -> DataFrame:
    """Customers and lifetime sales per profile attribute (or attribute pair)."""
    return profile.groupBy(*by).agg(F.count(F.lit(1)).alias("total_customers"),
                                    F.sum("lifetime_sales").cast("long").alias("total_sales"))


def new_customers_by_year(star: "Star") -> DataFrame:
    """Customers per year of their first dated order (not their CRM creation date)."""
    first = dated(star.fact_sales).where(F.col("customer_key").isNotNull()).groupBy("customer_key").agg(
        F.min("order_date").alias("_first"))
    return first.groupBy(F.year("_first").cast("int").alias("first_order_year")).agg(
        F.count(F.lit(1)).alias("new_customers"))


def sales_trends(star: "Star", grain: str = "month") -> DataFrame:
    """Sales, orders, average order value and lines per order per month (yyyy-MM) or year (yyyy)."""
    label = F.date_format("period", "yyyy-MM" if grain == "month" else "yyyy")
    return dated(star.fact_sales).groupBy(period_start("order_date", grain).alias("period")).agg(
        F.sum("sales_amount").cast("long").alias("total_sales"),
        F.count_distinct("order_number").alias("total_orders"),
        F.count(F.lit(1)).alias("_lines"),
    ).select(label.alias("period"), "total_sales", "total_orders", ratio("total_sales", "total_orders").alias("avg_order_value"),
             ratio("_lines", "total_orders").alias("lines_per_order"))


def sales_heatmap(star: "Star") -> DataFrame:
    """Month-by-year matrix of sales: one row per month number, one column y<year> per order year."""
    per = dated(star.fact_sales).groupBy(
        F.month("order_date").cast("int").alias("month_number"), F.year("order_date").cast("int").alias("_year")
    ).agg(F.sum("sales_amount").cast("long").alias("_s"))
    # The distinct years are one small row each: bounded by the calendar, not by the data.
    years = sorted(r["_year"] for r in per.select("_year").distinct().collect())
    wide = per.groupBy("month_number").pivot("_year", years).agg(F.first("_s"))
    return wide.select("month_number", *[F.col(f"`{y}`").cast("long").alias(f"y{y}") for y in years])


def product_matrix(star: "Star", where: Mapping[str, object] | None = None) -> DataFrame:
    """Category / subcategory / product sales with subtotals, quantity and share of the grand total."""
    star = apply_slicers(star, where)
    attrs = ["category", "subcategory", "product_name"]
    per = by_product(star.fact_sales, star.dim_products, attrs,
                     [F.sum("sales_amount").alias("_s"), F.sum("quantity").alias("_q")])
    cube = per.rollup(*attrs).agg(F.sum("_s").cast("long").alias("total_sales"),
                                  F.sum("_q").cast("long").alias("total_quantity"),
                                  F.grouping_id().alias("_gid"))
    level = (F.when(F.col("_gid") == 0, F.lit("product")).when(F.col("_gid") == 1, F.lit("subcategory"))
             .when(F.col("_gid") == 3, F.lit("category")).otherwise(F.lit("total")))
    grand = cube.where(F.col("_gid") == 7).select(F.col("total_sales").alias("_grand"))
    return cube.crossJoin(F.broadcast(grand)).select(
        level.alias("level"), *attrs, "total_sales", "total_quantity",
        ratio("total_sales", "_grand").alias("sales_share"))


def product_economics(star: "Star", by: str = "product_key") -> DataFrame:
    """Per product (or product line): sales, cost, margin, quantity and average selling price."""
    per = by_product(star.fact_sales, star.dim_products, ["product_name", "product_line", "cost"],
                     [F.sum("sales_amount").alias("_s"), F.sum("quantity").alias("_q")])
    keys = ["product_key", "product_name", "product_line"] if by == "product_key" else [by]
    out = per.groupBy(*keys).agg(F.sum("_s").cast("long").alias("total_sales"),
                                 F.sum("_q").cast("long").alias("total_quantity"),
                                 F.sum(F.col("_q") * F.col("cost")).cast("long").alias("total_cost"))
    return out.withColumn("gross_profit", F.col("total_sales") - F.col("total_cost")).select(
        *keys, "total_sales", "total_quantity", "total_cost", "gross_profit",
        ratio("gross_profit", "total_sales").alias("profit_margin"),
        ratio("total_sales", "total_quantity").alias("avg_selling_price"))


def unsold_products(star: "Star") -> DataFrame:
    sold = star.fact_sales.select("product_key").where(F.col("product_key").isNotNull()).distinct()
    return star.dim_products.join(sold, "product_key", "left_anti").select(
        "product_key", "product_number", "product_name", "category", "subcategory")


def product_segment_mix(products: DataFrame) -> DataFrame:
    return products.groupBy("product_segment").agg(F.count(F.lit(1)).alias("total_products"))


def order_detail(star: "Star", customer_id: int | None = 100000, product_number: str | None = None) -> DataFrame:
    """Drill-through: every line of one customer (by CRM id) or one product (by number), with the month's total."""
    fact = star.fact_sales
    if customer_id is not None:
        keys = star.dim_customers.where(F.col("customer_id") == F.lit(customer_id)).select("customer_key")
        fact = fact.join(broadcast_if_small(keys), "customer_key", "left_semi")
    if product_number is not None:
        keys = star.dim_products.where(F.col("product_number") == F.lit(product_number)).select("product_key")
        fact = fact.join(broadcast_if_small(keys), "product_key", "left_semi")
    lines = fact.join(
        broadcast_if_small(star.dim_products.select("product_key", "product_name")), "product_key", "left")
    month = F.trunc("order_date", "month")
    monthly = lines.where(F.col("order_date").isNotNull()).groupBy(month.alias("_m")).agg(
        F.sum("sales_amount").cast("long").alias("month_sales"))
    # one row per calendar month of the selected lines, bounded by the calendar
    return lines.withColumn("_m", month).join(F.broadcast(monthly), "_m", "left").select(
        "order_number", "order_date", "product_name", "quantity", "price", "sales_amount", "month_sales")



def executive_overview(star: "Star", where: Mapping[str, object] | None = None) -> DataFrame:
    """The overview page in one job: the KPI row plus sales by month, by category and by country.

    `level` names the grouping (total, month, category, country). Orders and
    customers are counted exactly: each order and each customer is reduced to
    the set of groups it occurs in, which no number of lines makes larger than
    the calendar times the categories and countries, and then adds one to each
    of its groups. No line is repeated per grouping.
    """
    star = apply_slicers(star, where)
    keys = {"month": "year_month", "category": "category", "country": "country"}
    lines = star.fact_sales.withColumn("year_month", F.date_format("order_date", "yyyy-MM")).join(
        broadcast_if_small(star.dim_products.select("product_key", "category")), "product_key", "left")
    countries = star.dim_customers.select("customer_key", "country")
    sold = lines.groupBy("customer_key", "year_month", "category").agg(
        F.sum("sales_amount").alias("sales"), F.sum("quantity").alias("units")).join(countries, "customer_key", "left")
    ordered = lines.select("order_number", "customer_key", "year_month", "category").join(countries, "customer_key", "left")

    def groups(cell: Column) -> Column:
        """The groups of all levels that a combination of month, category and country belongs to."""
        return F.array(*[
            F.struct(F.lit(level).alias("level"), *[(cell[k] if k == key else F.lit(None).cast("string")).alias(k) for k in keys.values()])
            for level, key in [("total", None), *keys.items()]])

    def counted(rows: DataFrame, what: str, name: str) -> DataFrame:
        cells = rows.where(F.col(what).isNotNull()).groupBy(what).agg(F.collect_set(F.struct(*keys.values())).alias("cells"))
        each = F.array_distinct(F.flatten(F.transform("cells", groups)))
        return cells.select(F.explode(each).alias("group")).groupBy("group").agg(F.count("*").alias(name))

    sums = sold.groupBy(*keys.values()).agg(F.sum("sales").alias("total_sales"), F.sum("units").alias("total_quantity")).select(
        F.explode(groups(F.struct(*keys.values()))).alias("group"), "total_sales", "total_quantity")
    parts = sums.unionByName(counted(ordered, "order_number", "total_orders"), allowMissingColumns=True).unionByName(
        counted(sold, "customer_key", "total_customers"), allowMissingColumns=True)
    return parts.groupBy("group").agg(
        F.sum("total_sales").cast("long").alias("total_sales"), F.sum("total_quantity").cast("long").alias("total_quantity"),
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("total_orders", "total_customers")],
    ).select("group.*", "total_sales", "total_quantity", "total_orders", "total_customers")


# Reference statements over the layer names (silver_*, dim_*, fact_sales, report_*), as an independent check.
_MONTHS = "SELECT DISTINCT date_trunc('month', full_date) AS m, year_month FROM dim_date"
_MONTH_SALES = ("SELECT date_trunc('month', order_date) AS m, sum(sales_amount) AS ts FROM fact_sales "
                "WHERE order_date IS NOT NULL GROUP BY 1")
_PER_PRODUCT = "FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key"

CUSTOMER_PROFILE_SQL = """
SELECT c.customer_key, coalesce(c.first_name, '') || ' ' || coalesce(c.last_name, '') AS full_name,
       CASE WHEN c.gender = 'n/a' THEN 'Unknown' ELSE c.gender END AS gender,
       CASE WHEN c.marital_status = 'n/a' THEN 'Unknown' ELSE c.marital_status END AS marital_status,
       CASE WHEN c.country = 'n/a' THEN 'Unknown' ELSE c.country END AS country,
       a.first_order_date, a.last_order_date, CAST(year(a.first_order_date) AS INTEGER) AS first_order_year,
       CAST(12 * (year(a.last_order_date) - year(a.first_order_date)) + month(a.last_order_date) - month(a.first_order_date) AS INTEGER) AS lifespan_months,
       CAST(a.lifetime_sales AS BIGINT) AS lifetime_sales, CAST(coalesce(a.lifetime_orders, 0) AS BIGINT) AS lifetime_orders,
       CASE WHEN lifespan_months >= 12 AND a.lifetime_sales > 5000 THEN 'VIP'
            WHEN lifespan_months >= 12 AND a.lifetime_sales <= 5000 THEN 'Regular' ELSE 'New' END AS customer_segment,
       CAST(CASE WHEN c.birthdate IS NULL THEN NULL
            WHEN c.birthdate + to_months(CAST(12 * (year(ref.r) - year(c.birthdate)) AS INTEGER)) > ref.r
            THEN year(ref.r) - year(c.birthdate) - 1 ELSE year(ref.r) - year(c.birthdate) END AS INTEGER) AS age,
       CASE WHEN age IS NULL THEN 'Unknown' WHEN age < 20 THEN 'Under 20' WHEN age < 30 THEN '20-29'
            WHEN age < 40 THEN '30-39' WHEN age < 50 THEN '40-49' ELSE '50 and above' END AS age_group,
       CASE WHEN coalesce(a.lifetime_orders, 0) = 0 THEN '0' WHEN a.lifetime_orders = 1 THEN '1'
            WHEN a.lifetime_orders = 2 THEN '2' WHEN a.lifetime_orders <= 5 THEN '3-5' ELSE '6+' END AS orders_bucket,
       CAST(CASE customer_segment WHEN 'VIP' THEN 1 WHEN 'Regular' THEN 2 ELSE 3 END AS INTEGER) AS segment_sort,
       CAST(CASE age_group WHEN 'Under 20' THEN 1 WHEN '20-29' THEN 2 WHEN '30-39' THEN 3 WHEN '40-49' THEN 4
            WHEN '50 and above' THEN 5 ELSE 6 END AS INTEGER) AS age_group_sort,
       CAST(CASE orders_bucket WHEN '0' THEN 1 WHEN '1' THEN 2 WHEN '2' THEN 3 WHEN '3-5' THEN 4 ELSE 5 END AS INTEGER) AS orders_bucket_sort
FROM dim_customers c
LEFT JOIN (
  SELECT customer_key, min(order_date) AS first_order_date, max(order_date) AS last_order_date,
         sum(sales_amount) AS lifetime_sales, count(DISTINCT order_number) AS lifetime_orders
  FROM fact_sales WHERE customer_key IS NOT NULL GROUP BY customer_key
) a ON c.customer_key = a.customer_key
CROSS JOIN (SELECT max(order_date) AS r FROM fact_sales) ref
"""

REFERENCE_SQL = {
    "executive_overview": """
        SELECT CASE grouping_id(year_month, category, country) WHEN 7 THEN 'total' WHEN 3 THEN 'month'
                    WHEN 5 THEN 'category' ELSE 'country' END AS level,
               year_month, category, country, CAST(sum(sales_amount) AS BIGINT) AS total_sales,
               CAST(sum(quantity) AS BIGINT) AS total_quantity, count(DISTINCT order_number) AS total_orders,
               count(DISTINCT customer_key) AS total_customers
        FROM (SELECT f.*, p.category, c.country, strftime(f.order_date, '%Y-%m') AS year_month
              FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
              LEFT JOIN dim_customers c ON f.customer_key = c.customer_key)
        GROUP BY GROUPING SETS ((), (year_month), (category), (country))""",
    "sales_by_due_date": f"""
        SELECT m.year_month, CAST(s.v AS BIGINT) AS sales_by_due_date
        FROM ({_MONTHS}) m JOIN (
          SELECT date_trunc('month', due_date) AS m, sum(sales_amount) AS v FROM fact_sales
          WHERE due_date IS NOT NULL GROUP BY 1) s ON m.m = s.m""",
    "product_line_economics": f"""
        SELECT p.product_line, CAST(sum(f.sales_amount) AS BIGINT) AS total_sales,
               CAST(sum(f.quantity) AS BIGINT) AS total_quantity, CAST(sum(f.quantity * p.cost) AS BIGINT) AS total_cost,
               CAST(sum(f.sales_amount) - sum(f.quantity * p.cost) AS BIGINT) AS gross_profit,
               CAST(sum(f.sales_amount) - sum(f.quantity * p.cost) AS DOUBLE) / nullif(sum(f.sales_amount), 0) AS profit_margin,
               CAST(sum(f.sales_amount) AS DOUBLE) / nullif(sum(f.quantity), 0) AS avg_selling_price
        {_PER_PRODUCT} GROUP BY 1""",
    "sliced_sales": """
        SELECT f.order_number, f.order_date, f.customer_key, f.product_key, c.country, p.category, p.product_line,
               p.maintenance, f.sales_amount, f.quantity
        FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
        LEFT JOIN dim_products p ON f.product_key = p.product_key
        WHERE year(f.order_date) = 2023 AND c.country = 'United States'""",
    "core_measures": """
        SELECT CAST(year(order_date) AS INTEGER) AS order_year, CAST(sum(sales_amount) AS BIGINT) AS total_sales,
               CAST(sum(quantity) AS BIGINT) AS total_quantity, count(DISTINCT order_number) AS total_orders,
               count(DISTINCT customer_key) AS total_customers,
               sum(sales_amount) / nullif(count(DISTINCT order_number), 0) AS avg_order_value,
               sum(sales_amount) / nullif(sum(quantity), 0) AS avg_selling_price
        FROM fact_sales GROUP BY 1""",
    "profit_measures": f"""
        SELECT p.category, CAST(sum(f.sales_amount) AS BIGINT) AS total_sales,
               CAST(sum(f.quantity * p.cost) AS BIGINT) AS total_cost,
               CAST(sum(f.sales_amount) - sum(f.quantity * p.cost) AS BIGINT) AS gross_profit,
               (sum(f.sales_amount) - sum(f.quantity * p.cost)) / nullif(sum(f.sales_amount), 0) AS profit_margin
        {_PER_PRODUCT} GROUP BY 1""",
    "sales_ytd": f"""
        SELECT m.year_month, CAST(s.ts AS BIGINT) AS total_sales,
               CAST(sum(s.ts) OVER (PARTITION BY year(m.m) ORDER BY m.m) AS BIGINT) AS sales_ytd
        FROM ({_MONTHS}) m LEFT JOIN ({_MONTH_SALES}) s ON m.m = s.m""",
    "sales_mom": f"""
        WITH x AS (
          SELECT m.m, m.year_month, s.ts, lag(s.ts) OVER (ORDER BY m.m) AS prev
          FROM ({_MONTHS}) m LEFT JOIN ({_MONTH_SALES}) s ON m.m = s.m)
        SELECT year_month, CAST(ts AS BIGINT) AS total_sales, CAST(prev AS BIGINT) AS sales_prev_month,
               CASE WHEN prev IS NULL OR prev = 0 THEN NULL ELSE CAST(coalesce(ts, 0) - prev AS DOUBLE) / prev END AS sales_mom_pct
        FROM x""",
    "sales_yoy": """
        WITH y AS (SELECT DISTINCT calendar_year FROM dim_date),
        s AS (SELECT CAST(year(order_date) AS INTEGER) AS calendar_year, sum(sales_amount) AS ts FROM fact_sales
              WHERE order_date IS NOT NULL GROUP BY 1),
        x AS (SELECT y.calendar_year, s.ts FROM y LEFT JOIN s ON y.calendar_year = s.calendar_year)
        SELECT a.calendar_year, CAST(a.ts AS BIGINT) AS total_sales, CAST(b.ts AS BIGINT) AS sales_ly,
               CASE WHEN b.ts IS NULL OR b.ts = 0 THEN NULL ELSE CAST(coalesce(a.ts, 0) - b.ts AS DOUBLE) / b.ts END AS sales_yoy_pct
        FROM x a LEFT JOIN x b ON b.calendar_year = a.calendar_year - 1""",
    "cumulative_sales": f"""
        SELECT m.year_month, CAST(s.ts AS BIGINT) AS total_sales,
               CAST(sum(s.ts) OVER (ORDER BY m.m) AS BIGINT) AS cumulative_sales
        FROM ({_MONTHS}) m LEFT JOIN ({_MONTH_SALES}) s ON m.m = s.m""",
    "sales_share": """
        SELECT c.country, CAST(sum(f.sales_amount) AS BIGINT) AS total_sales,
               CAST(sum(f.sales_amount) AS DOUBLE) / nullif(sum(sum(f.sales_amount)) OVER (), 0) AS sales_pct_of_total
        FROM fact_sales f LEFT JOIN dim_customers c ON f.customer_key = c.customer_key GROUP BY 1""",
    "sales_by_ship_date": f"""
        SELECT m.year_month, CAST(s.v AS BIGINT) AS sales_by_ship_date
        FROM ({_MONTHS}) m JOIN (
          SELECT date_trunc('month', shipping_date) AS m, sum(sales_amount) AS v FROM fact_sales
          WHERE shipping_date IS NOT NULL GROUP BY 1) s ON m.m = s.m""",
    "segment_kpis": """
        SELECT (SELECT count(*) FROM report_customers WHERE customer_segment = 'VIP') AS vip_customers,
               (SELECT count(*) FROM report_products WHERE product_segment = 'High-Performer') AS high_performer_products,
               (SELECT avg(CAST(avg_monthly_spend AS DOUBLE)) FROM report_customers) AS avg_monthly_spend""",
    "sales_per_customer": """
        SELECT CAST(sum(sales_amount) AS DOUBLE) / nullif(count(DISTINCT customer_key), 0) AS avg_sales_per_customer,
               min(order_date) AS first_order_date, max(order_date) AS last_order_date
        FROM fact_sales""",
    "product_coverage": """
        SELECT count(*) AS total_products,
               count(*) FILTER (WHERE product_key IN (SELECT product_key FROM fact_sales WHERE product_key IS NOT NULL)) AS products_sold,
               count(*) - count(*) FILTER (WHERE product_key IN (SELECT product_key FROM fact_sales WHERE product_key IS NOT NULL)) AS products_without_sales
        FROM dim_products""",
    "repeat_customers": """
        WITH per AS (SELECT customer_key, count(DISTINCT order_number) AS o FROM fact_sales
                     WHERE customer_key IS NOT NULL GROUP BY 1)
        SELECT count(*) AS total_customers, count(*) FILTER (WHERE o > 1) AS repeat_customers,
               CAST(count(*) FILTER (WHERE o > 1) AS DOUBLE) / nullif(count(*), 0) AS repeat_rate
        FROM per""",
    "customer_profile": CUSTOMER_PROFILE_SQL,
    "customer_mix": f"""
        SELECT customer_segment, count(*) AS total_customers, CAST(sum(lifetime_sales) AS BIGINT) AS total_sales
        FROM ({CUSTOMER_PROFILE_SQL}) GROUP BY 1""",
    "new_customers_by_year": """
        SELECT CAST(year(d) AS INTEGER) AS first_order_year, count(*) AS new_customers
        FROM (SELECT customer_key, min(order_date) AS d FROM fact_sales
              WHERE order_date IS NOT NULL AND customer_key IS NOT NULL GROUP BY 1)
        GROUP BY 1""",
    "sales_trends": """
        SELECT strftime(order_date, '%Y-%m') AS period, CAST(sum(sales_amount) AS BIGINT) AS total_sales,
               count(DISTINCT order_number) AS total_orders,
               CAST(sum(sales_amount) AS DOUBLE) / nullif(count(DISTINCT order_number), 0) AS avg_order_value,
               CAST(count(*) AS DOUBLE) / nullif(count(DISTINCT order_number), 0) AS lines_per_order
        FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1""",
    "sales_heatmap": "SELECT CAST(month(order_date) AS INTEGER) AS month_number, "
                     + ", ".join(f"CAST(sum(sales_amount) FILTER (WHERE year(order_date) = {y}) AS BIGINT) AS y{y}"
                                 for y in range(2019, 2025))
                     + " FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1",
    "product_matrix": f"""
        WITH r AS (
          SELECT p.category, p.subcategory, p.product_name, sum(f.sales_amount) AS ts, sum(f.quantity) AS tq,
                 grouping_id(p.category, p.subcategory, p.product_name) AS gid
          {_PER_PRODUCT} GROUP BY ROLLUP (p.category, p.subcategory, p.product_name))
        SELECT CASE gid WHEN 0 THEN 'product' WHEN 1 THEN 'subcategory' WHEN 3 THEN 'category' ELSE 'total' END AS level,
               category, subcategory, product_name, CAST(ts AS BIGINT) AS total_sales, CAST(tq AS BIGINT) AS total_quantity,
               CAST(ts AS DOUBLE) / nullif((SELECT ts FROM r WHERE gid = 7), 0) AS sales_share
        FROM r""",
    "product_economics": f"""
        SELECT f.product_key, p.product_name, p.product_line, CAST(sum(f.sales_amount) AS BIGINT) AS total_sales,
               CAST(sum(f.quantity) AS BIGINT) AS total_quantity, CAST(sum(f.quantity * p.cost) AS BIGINT) AS total_cost,
               CAST(sum(f.sales_amount) - sum(f.quantity * p.cost) AS BIGINT) AS gross_profit,
               CAST(sum(f.sales_amount) - sum(f.quantity * p.cost) AS DOUBLE) / nullif(sum(f.sales_amount), 0) AS profit_margin,
               CAST(sum(f.sales_amount) AS DOUBLE) / nullif(sum(f.quantity), 0) AS avg_selling_price
        {_PER_PRODUCT} GROUP BY 1, 2, 3""",
    "unsold_products": """
        SELECT product_key, product_number, product_name, category, subcategory FROM dim_products
        WHERE product_key NOT IN (SELECT product_key FROM fact_sales WHERE product_key IS NOT NULL)""",
    "product_segment_mix": "SELECT product_segment, count(*) AS total_products FROM report_products GROUP BY 1",
    "order_detail": """
        WITH lines AS (
          SELECT f.order_number, f.order_date, p.product_name, f.quantity, f.price, f.sales_amount
          FROM fact_sales f LEFT JOIN dim_products p ON f.product_key = p.product_key
          WHERE f.customer_key IN (SELECT customer_key FROM dim_customers WHERE customer_id = 100000))
        SELECT l.*, CAST(m.v AS BIGINT) AS month_sales
        FROM lines l LEFT JOIN (
          SELECT date_trunc('month', order_date) AS mm, sum(sales_amount) AS v FROM lines
          WHERE order_date IS NOT NULL GROUP BY 1) m ON date_trunc('month', l.order_date) = m.mm""",
}
