"""Runnable jobs: each takes a Spark session and a folder and returns a DataFrame.

The folder holds raw feeds, or, for all jobs but the loads and streams, a published warehouse.
Analysis jobs share the silver and gold tables of one feed folder per Spark
application, each built when a job first needs it (see `warehouse_for`) and written under the session's shared scratch
folder. Load jobs run the real refresh into a fresh warehouse folder there.
"""

from __future__ import annotations

import os
import threading

from pyspark.sql import DataFrame, SparkSession

from starhouse.operators import analytics as A
from starhouse.operators import behaviour as B
from starhouse.operators import insights as I
from starhouse.operators import measures as M
from starhouse.operators import quality as Q
from starhouse.operators import reports as R
from starhouse.operators import tracing
from starhouse.plans import scorecard
from starhouse.plans import warehouse as W
from starhouse.schemas import GOLD, SILVER
from starhouse.sources.feeds import read_table
from starhouse.sources.snapshots import new_folder
from starhouse.streaming import sales as S


def _wh(spark: SparkSession, feeds_dir: str) -> W.Warehouse:
    return W.warehouse_for(spark, feeds_dir)


def _star(spark: SparkSession, feeds_dir: str) -> W.Star:
    return W.warehouse_for(spark, feeds_dir).star


# ---- silver ---------------------------------------------------------------------------------------

def silver_customers(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Clean CRM customers: newest row per id, trimmed names, decoded marital status and gender."""
    return _wh(spark, feeds_dir).silver["crm_cust_info"]


def silver_products(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Clean product versions: category id split off the key, cost defaulted, line decoded, validity derived."""
    return _wh(spark, feeds_dir).silver["crm_prd_info"]


def silver_sales(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Clean order lines: integer dates parsed, sales and price repaired from the raw row; every line kept."""
    return _wh(spark, feeds_dir).silver["crm_sales_details"]


def silver_demographics(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Clean ERP demographics: NAS prefix dropped, future birthdates nulled, gender decoded."""
    return _wh(spark, feeds_dir).silver["erp_cust_az12"]


def silver_locations(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Clean ERP locations: hyphens dropped from ids, country codes expanded, blanks made n/a."""
    return _wh(spark, feeds_dir).silver["erp_loc_a101"]


def silver_categories(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The ERP category lookup copied into silver with the load time."""
    return _wh(spark, feeds_dir).silver["erp_px_cat_g1v2"]


# ---- gold -----------------------------------------------------------------------------------------

def dim_customers(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Customer dimension: CRM customers with ERP birthdate, gender and country, densely keyed."""
    return _star(spark, feeds_dir).dim_customers


def dim_products(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Product dimension: open product versions with category attributes, densely keyed."""
    return _star(spark, feeds_dir).dim_products


def fact_sales(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Sales fact: clean order lines carrying customer and product surrogate keys."""
    return _star(spark, feeds_dir).fact_sales


def dim_date(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Calendar dimension over every whole year any order, ship or due date touches."""
    return _star(spark, feeds_dir).dim_date


# ---- reports --------------------------------------------------------------------------------------

def report_customers(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Customer report: age group, segment, recency, orders, sales and spend per buying customer."""
    return R.report_customers(_star(spark, feeds_dir))


def report_products(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Product report: segment, recency, orders, customers, sales and revenue per sold product."""
    return R.report_products(_star(spark, feeds_dir))


# ---- loads ----------------------------------------------------------------------------------------

def load_bronze(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Reload the six raw feeds into bronze unchanged; rows per feed."""
    return W.load_bronze(spark, feeds_dir, new_folder(spark, "warehouse"))


def load_silver(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Reload bronze, then rebuild the six silver tables; rows per table."""
    root = new_folder(spark, "warehouse")
    W.load_bronze(spark, feeds_dir, root)
    return W.load_silver(spark, root)


def load_gold(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Reload bronze and silver, then rebuild gold and publish it only if its blocking checks pass."""
    root = new_folder(spark, "warehouse")
    W.load_bronze(spark, feeds_dir, root)
    W.load_silver(spark, root)
    return W.load_gold(spark, root)


def refresh_warehouse(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Bronze, silver and gold in order, stopping at the first failing layer; rows per written table."""
    return W.refresh_warehouse(spark, feeds_dir, new_folder(spark, "warehouse"))


_REFRESHED: dict[tuple[str, str, str], str] = {}
_REFRESH_LOCK = threading.Lock()


def _refreshed_root(spark: SparkSession, folder: str) -> str:
    """The warehouse in `folder`, or one refreshed from its feeds, once per application and state of the feeds."""
    if W.gold_store(spark, folder).current() is not None:
        return folder
    key = (spark.conf.get("spark.app.id", ""), os.path.abspath(folder), W.feed_files(spark, folder))
    with _REFRESH_LOCK:
        if key not in _REFRESHED:
            root = new_folder(spark, "warehouse")
            W.refresh_warehouse(spark, folder, root)
            _REFRESHED[key] = root
        return _REFRESHED[key]


def load_audit(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Audit of one refresh: rows written and seconds taken per table and layer."""
    return W.load_audit(spark, _refreshed_root(spark, feeds_dir))


def table_inventory(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Every table and view the warehouse holds after a refresh, with its kind and row count."""
    return W.table_inventory(spark, _refreshed_root(spark, feeds_dir))


def column_profile(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Profile of the customer dimension: declared type, nullability, NULLs and longest text per column."""
    return Q.column_profile(_star(spark, feeds_dir).dim_customers, GOLD["dim_customers"])


# ---- streaming ------------------------------------------------------------------------------------

def stream_sales_ingest(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Clean order lines as sales files land, appending to silver sales exactly once across restarts."""
    folder = new_folder(spark, "stream-ingest")
    q = S.stream_sales_ingest(spark, S.landing_pattern(feeds_dir), f"{folder}/silver_sales", f"{folder}/checkpoint")
    q.awaitTermination()
    return read_table(spark, f"{folder}/silver_sales", SILVER["crm_sales_details"])


def stream_daily_sales(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Running sales, quantity and line totals per order date, kept in streaming state."""
    folder = new_folder(spark, "stream-daily")
    q = S.stream_daily_sales(spark, S.landing_pattern(feeds_dir), f"{folder}/daily_sales", f"{folder}/checkpoint")
    q.awaitTermination()
    return S.read_daily_sales(spark, f"{folder}/daily_sales")


# ---- analyses -------------------------------------------------------------------------------------

def distinct_countries(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The distinct countries of the customer dimension."""
    return A.distinct_countries(_star(spark, feeds_dir).dim_customers)


def product_hierarchy(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Distinct category, subcategory and product name combinations."""
    return A.product_hierarchy(_star(spark, feeds_dir).dim_products)


def order_date_range(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """First and last order date and the months between them."""
    return A.order_date_range(_star(spark, feeds_dir).fact_sales)


def customer_age_range(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Oldest and youngest birthdates with their calendar-year ages."""
    return A.customer_age_range(_star(spark, feeds_dir).dim_customers)


def sales_totals(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Total sales and quantity and the integer mean price over all lines."""
    return A.sales_totals(_star(spark, feeds_dir).fact_sales)


def order_counts(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Order lines, distinct orders and distinct buying customers."""
    return A.order_counts(_star(spark, feeds_dir).fact_sales)


def dimension_counts(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Named current products and all customers."""
    star = _star(spark, feeds_dir)
    return A.dimension_counts(star.dim_products, star.dim_customers)


def customers_by_country(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Customers per country, largest first."""
    return A.customers_by_country(_star(spark, feeds_dir).dim_customers)


def customers_by_gender(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Customers per resolved gender."""
    return A.customers_by_gender(_star(spark, feeds_dir).dim_customers)


def products_by_category(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Current products per category."""
    return A.products_by_category(_star(spark, feeds_dir).dim_products)


def avg_cost_by_category(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Integer mean cost of current products per category."""
    return A.avg_cost_by_category(_star(spark, feeds_dir).dim_products)


def revenue_by_category(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Revenue per product category, lines without a product as one group."""
    return A.revenue_by_category(_star(spark, feeds_dir))


def revenue_by_customer(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Revenue per customer, lines without a customer as one group."""
    return A.revenue_by_customer(_star(spark, feeds_dir))


def items_by_country(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Units sold per customer country."""
    return A.items_by_country(_star(spark, feeds_dir))


def sales_by_year_month(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Sales, buyers and units per order year and month."""
    return A.sales_by_year_month(_star(spark, feeds_dir).fact_sales)


def sales_by_period(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Sales, buyers and units per order month, keyed by its first day."""
    return A.sales_by_period(_star(spark, feeds_dir).fact_sales, "month")


def sales_by_month_label(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Sales, buyers and units per yyyy-MMM text label."""
    return A.sales_by_month_label(_star(spark, feeds_dir).fact_sales)


def cost_bands(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Current products per cost band."""
    return A.cost_bands(_star(spark, feeds_dir).dim_products)


def customer_segment_counts(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Customers per spending segment, undated lines counting toward spend."""
    return A.customer_segment_counts(_star(spark, feeds_dir))


def running_sales(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Yearly sales with a running total and a running mean of yearly mean prices."""
    return A.running_sales(_star(spark, feeds_dir).fact_sales, "year")


def product_yearly_performance(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Per product name and year: sales against the product's mean and its previous year with sales."""
    return A.product_yearly_performance(_star(spark, feeds_dir))


def category_share(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Category sales and their percentage of all sales."""
    return A.category_share(_star(spark, feeds_dir))


def top_products(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The five product names with the most revenue."""
    return A.top_products(_star(spark, feeds_dir), 5)


def bottom_products(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The five sold product names with the least revenue."""
    return A.top_products(_star(spark, feeds_dir), 5, ascending=True)


def ranked_products(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Product names ranked by revenue, every name ranked five or better kept."""
    return A.ranked_products(_star(spark, feeds_dir), 5)


def top_customers(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The ten customers with the most revenue."""
    return A.top_customers(_star(spark, feeds_dir), 10)


def least_active_customers(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The three customer groups with the fewest distinct orders."""
    return A.least_active_customers(_star(spark, feeds_dir), 3)


def top_report_rows(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """The ten customer-report rows with the highest sales."""
    return A.top_report_rows(R.report_customers(_star(spark, feeds_dir)), 10)


def sales_by_category_year(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Yearly sales per category and each category's share of its year."""
    return A.sales_by_category_year(_star(spark, feeds_dir))


def customer_retention_by_cohort(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Buyers of each first-order year active in each later year, and their share of the cohort."""
    return A.customer_retention_by_cohort(_star(spark, feeds_dir))


def kpi_summary(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Six headline measures as name and value rows."""
    return A.kpi_summary(_star(spark, feeds_dir))


# ---- measures and dashboard tables ----------------------------------------------------------------

def sliced_sales(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Order lines with customer and product attributes under the default dashboard slicers."""
    return M.sliced_sales(_star(spark, feeds_dir), M.DEFAULT_SLICE)


def core_measures(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Sales, units, orders, buyers, order value and selling price per order year."""
    return M.core_measures(_star(spark, feeds_dir), ["order_year"])


def profit_measures(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Estimated cost, gross profit and margin per category at current unit costs."""
    return M.profit_measures(_star(spark, feeds_dir), ["category"])


def sales_ytd(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Monthly sales and year-to-date sales over the full calendar."""
    return M.sales_ytd(_star(spark, feeds_dir))


def sales_yoy(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Yearly sales against the previous calendar year, with growth."""
    return M.sales_yoy(_star(spark, feeds_dir))


def sales_mom(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Monthly sales against the previous calendar month, with growth."""
    return M.sales_mom(_star(spark, feeds_dir))


def cumulative_sales(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """All-time cumulative sales at each calendar month end."""
    return M.cumulative_sales(_star(spark, feeds_dir))


def sales_share(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Sales per customer country as a share of all sales."""
    return M.sales_share(_star(spark, feeds_dir), "country")


def sales_by_ship_date(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Monthly sales attributed by ship date."""
    return M.sales_by_date_role(_star(spark, feeds_dir), "shipping_date")


def sales_by_due_date(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Monthly sales attributed by due date."""
    return M.sales_by_date_role(_star(spark, feeds_dir), "due_date")


def executive_overview(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """KPI row plus sales, units, orders and buyers by month, category and country in one pass."""
    return M.executive_overview(_star(spark, feeds_dir))


def product_line_economics(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Sales, cost, margin, units and selling price per product line."""
    return M.product_economics(_star(spark, feeds_dir), "product_line")


def approx_customers_by_month(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Estimated distinct buyers per order month (HyperLogLog++), with exact sales."""
    return M.approx_customers_by_month(_star(spark, feeds_dir))


def segment_kpis(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """VIP customers, high-performing products and the mean monthly spend card."""
    star = _star(spark, feeds_dir)
    return M.segment_kpis(R.report_customers(star), R.report_products(star))


def sales_per_customer(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Mean sales per buying customer and the period the sales cover."""
    return M.sales_per_customer(_star(spark, feeds_dir))


def product_coverage(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Current products, how many sold and how many never sold."""
    return M.product_coverage(_star(spark, feeds_dir))


def repeat_customers(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Buyers with more than one order and their share of all buyers."""
    return M.repeat_customers(_star(spark, feeds_dir))


def customer_profile(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Every customer with lifetime figures, segment, age group and order bucket for slicing."""
    return M.customer_profile(_star(spark, feeds_dir))


def customer_mix(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Customers and lifetime sales per customer segment."""
    return M.customer_mix(M.customer_profile(_star(spark, feeds_dir)), ["customer_segment"])


def new_customers_by_year(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """New customers per year of their first dated order."""
    return M.new_customers_by_year(_star(spark, feeds_dir))


def sales_trends(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Monthly sales, orders, order value and lines per order."""
    return M.sales_trends(_star(spark, feeds_dir), "month")


def sales_heatmap(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Month-by-year sales matrix."""
    return M.sales_heatmap(_star(spark, feeds_dir))


def product_matrix(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Category, subcategory and product sales with subtotals and shares."""
    return M.product_matrix(_star(spark, feeds_dir))


def product_economics(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Per product: sales, cost, margin, units and selling price."""
    return M.product_economics(_star(spark, feeds_dir), "product_key")


def unsold_products(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Current products on no sales line."""
    return M.unsold_products(_star(spark, feeds_dir))


def product_segment_mix(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Sold products per revenue segment."""
    return M.product_segment_mix(R.report_products(_star(spark, feeds_dir)))


def order_detail(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Every line of one customer with product name and that month's total."""
    return M.order_detail(_star(spark, feeds_dir), 100000)


def sales_growth(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Sales, orders and order value by month, quarter and year, with growth on last year and running totals."""
    return I.sales_growth(_star(spark, feeds_dir))


def historical_margin(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Margin per category and year at the cost valid on each order date, beside that at today's cost."""
    wh = _wh(spark, feeds_dir)
    return I.historical_margin(wh.star, wh.silver["crm_prd_info"])


def products_bought_together(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Product pairs that share orders, with confidence and lift."""
    return I.products_bought_together(_star(spark, feeds_dir).fact_sales)


def next_order_scores(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """How likely every past buyer is to order again within half a year, and whether they did."""
    return B.next_order_scores(_star(spark, feeds_dir).fact_sales)


def product_demand_forecast(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Units that each product will sell in each month of the coming half year, beside those it sold."""
    return B.product_demand_forecast(_star(spark, feeds_dir).fact_sales)


def active_customer_movement(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Customers won, returned and lapsed in every month, and the active base before and after it."""
    return B.active_customer_movement(_star(spark, feeds_dir).fact_sales)


def customer_history(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Every version of each customer, when it was valid and what was sold then, kept as a table."""
    wh, folder = _wh(spark, feeds_dir), new_folder(spark, "customer-history")
    B.customer_history(wh.bronze["crm_cust_info"], wh.silver["crm_sales_details"]).write.parquet(folder)
    return spark.read.parquet(folder)


# ---- quality --------------------------------------------------------------------------------------

def quality_scorecard(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Findings of every quality check, and whether it passed; the offending rows are written beside the scorecard."""
    return scorecard.quality_scorecard(spark, _wh(spark, feeds_dir), new_folder(spark, "scorecard"))


def trace_sales_differences(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Orders whose lines or sales differ between the stored raw, clean and gold tables, and whether cleaning explains it."""
    root = _refreshed_root(spark, feeds_dir)
    star = W.current_star(spark, root)
    stored = [W.read_layer(spark, root, layer)["crm_sales_details"] for layer in ("bronze", "silver")]
    return tracing.trace_sales_differences(*stored, star.fact_sales.select(*GOLD["fact_sales"].fieldNames()), star.dim_products, star.dim_customers)


def match_customer_sources(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Customer numbers that are missing, repeated or contradictory across the CRM and ERP tables."""
    silver = _wh(spark, feeds_dir).silver
    return I.match_customer_sources(silver["crm_cust_info"], silver["erp_cust_az12"], silver["erp_loc_a101"])


def check_primary_key(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """NULL or repeated ids in clean customers and products."""
    return Q.check_silver_primary_keys(_wh(spark, feeds_dir).silver)


def check_whitespace(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Text values with leading or trailing spaces in key and category columns."""
    return Q.check_silver_whitespace(_wh(spark, feeds_dir).silver)


def value_domains(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Distinct values of every coded column after cleaning."""
    return Q.silver_value_domains(_wh(spark, feeds_dir).silver)


def check_non_negative(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Product versions with a missing or negative cost."""
    return Q.check_non_negative(_wh(spark, feeds_dir).silver["crm_prd_info"])


def check_version_dates(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Product versions that end before they start."""
    return Q.check_version_dates(_wh(spark, feeds_dir).silver["crm_prd_info"])


def check_order_dates(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Order lines placed after their ship or due date."""
    return Q.check_order_dates(_wh(spark, feeds_dir).silver["crm_sales_details"])


def check_int_dates(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Raw integer due dates that cannot be dates."""
    return Q.check_int_dates(_wh(spark, feeds_dir).bronze["crm_sales_details"], "sls_due_dt")


def check_sales_consistency(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Distinct sales, quantity and price combinations still missing or inconsistent after repair."""
    return Q.check_sales_consistency(_wh(spark, feeds_dir).silver["crm_sales_details"])


def check_birthdate_range(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Distinct birthdates outside the plausible range."""
    return Q.check_birthdate_range(_wh(spark, feeds_dir).silver["erp_cust_az12"])


def check_surrogate_keys(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Repeated surrogate keys in either dimension."""
    return Q.check_surrogate_keys(_star(spark, feeds_dir))


def check_business_keys(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Customer ids and product numbers on more than one dimension row."""
    return Q.check_business_keys(_star(spark, feeds_dir))


def check_orphan_facts(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Fact lines with a missing or dangling customer or product key."""
    return Q.check_orphan_facts(_star(spark, feeds_dir))


def reconcile_layers(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Row counts and sales of silver sales against the gold fact."""
    wh = _wh(spark, feeds_dir)
    return Q.reconcile_layers(wh.silver["crm_sales_details"], wh.star.fact_sales)


def control_totals(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Rows of each gold table and total sales."""
    return Q.control_totals(_star(spark, feeds_dir))


def check_calendar_coverage(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Dated fact lines whose order date has no calendar row."""
    star = _star(spark, feeds_dir)
    return Q.check_calendar_coverage(star.fact_sales, star.dim_date)


def check_encoding(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Customer names damaged by a wrong code page."""
    return Q.check_encoding(_star(spark, feeds_dir).dim_customers)


def check_declared_schema(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Over-wide text and NULL required keys per gold column."""
    return Q.check_declared_schema(_star(spark, feeds_dir))


def reconcile_reports(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Fact totals against the two report views."""
    star = _star(spark, feeds_dir)
    return Q.reconcile_reports(star, R.report_customers(star), R.report_products(star))


def fulfilment_profile(spark: SparkSession, feeds_dir: str) -> DataFrame:
    """Lines per ship lead time, due lead time and quantity."""
    return Q.fulfilment_profile(_star(spark, feeds_dir).fact_sales)

