"""Declared schemas of every warehouse table.

Schemas are fixed and declared, never inferred. Raw feeds bind by position, so
the column order here is the order of the fields in a feed file. Ids, keys and
money are widened to 64-bit integers so that sums and products cannot overflow.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object, bool]) -> StructType:
    return StructType([StructField(n, t, nullable) for n, t, nullable in fields])


def _nullable(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


# Raw feeds (bronze). Every column is nullable: the sources enforce nothing.
BRONZE: dict[str, StructType] = {
    "crm_cust_info": _nullable(
        ("cst_id", LongType()),
        ("cst_key", StringType()),
        ("cst_firstname", StringType()),
        ("cst_lastname", StringType()),
        ("cst_marital_status", StringType()),
        ("cst_gndr", StringType()),
        ("cst_create_date", DateType()),
    ),
    "crm_prd_info": _nullable(
        ("prd_id", LongType()),
        ("prd_key", StringType()),
        ("prd_nm", StringType()),
        ("prd_cost", IntegerType()),
        ("prd_line", StringType()),
        ("prd_start_dt", TimestampNTZType()),
        ("prd_end_dt", TimestampNTZType()),
    ),
    "crm_sales_details": _nullable(
        ("sls_ord_num", StringType()),
        ("sls_prd_key", StringType()),
        ("sls_cust_id", LongType()),
        ("sls_order_dt", IntegerType()),
        ("sls_ship_dt", IntegerType()),
        ("sls_due_dt", IntegerType()),
        ("sls_sales", IntegerType()),
        ("sls_quantity", IntegerType()),
        ("sls_price", IntegerType()),
    ),
    "erp_cust_az12": _nullable(
        ("cid", StringType()),
        ("bdate", DateType()),
        ("gen", StringType()),
    ),
    "erp_loc_a101": _nullable(
        ("cid", StringType()),
        ("cntry", StringType()),
    ),
    "erp_px_cat_g1v2": _nullable(
        ("id", StringType()),
        ("cat", StringType()),
        ("subcat", StringType()),
        ("maintenance", StringType()),
    ),
}

FEEDS: tuple[str, ...] = tuple(BRONZE)

# Clean tables (silver). Each silver table carries its feed's name.
SILVER: dict[str, StructType] = {
    "crm_cust_info": _nullable(
        ("cst_id", LongType()),
        ("cst_key", StringType()),
        ("cst_firstname", StringType()),
        ("cst_lastname", StringType()),
        ("cst_marital_status", StringType()),
        ("cst_gndr", StringType()),
        ("cst_create_date", DateType()),
        ("dwh_create_date", TimestampNTZType()),
    ),
    "crm_prd_info": _nullable(
        ("prd_id", LongType()),
        ("cat_id", StringType()),
        ("prd_key", StringType()),
        ("prd_nm", StringType()),
        ("prd_cost", LongType()),
        ("prd_line", StringType()),
        ("prd_start_dt", DateType()),
        ("prd_end_dt", DateType()),
        ("dwh_create_date", TimestampNTZType()),
    ),
    "crm_sales_details": _nullable(
        ("sls_ord_num", StringType()),
        ("sls_prd_key", StringType()),
        ("sls_cust_id", LongType()),
        ("sls_order_dt", DateType()),
        ("sls_ship_dt", DateType()),
        ("sls_due_dt", DateType()),
        ("sls_sales", LongType()),
        ("sls_quantity", LongType()),
        ("sls_price", LongType()),
        ("dwh_create_date", TimestampNTZType()),
    ),
    "erp_cust_az12": _nullable(
        ("cid", StringType()),
        ("bdate", DateType()),
        ("gen", StringType()),
        ("dwh_create_date", TimestampNTZType()),
    ),
    "erp_loc_a101": _nullable(
        ("cid", StringType()),
        ("cntry", StringType()),
        ("dwh_create_date", TimestampNTZType()),
    ),
    "erp_px_cat_g1v2": _nullable(
        ("id", StringType()),
        ("cat", StringType()),
        ("subcat", StringType()),
        ("maintenance", StringType()),
        ("dwh_create_date", TimestampNTZType()),
    ),
}

# Star schema (gold).
GOLD: dict[str, StructType] = {
    "dim_customers": _schema(
        ("customer_key", LongType(), False),
        ("customer_id", LongType(), True),
        ("customer_number", StringType(), True),
        ("first_name", StringType(), True),
        ("last_name", StringType(), True),
        ("country", StringType(), True),
        ("marital_status", StringType(), True),
        ("gender", StringType(), True),
        ("birthdate", DateType(), True),
        ("create_date", DateType(), True),
    ),
    "dim_products": _schema(
        ("product_key", LongType(), False),
        ("product_id", LongType(), True),
        ("product_number", StringType(), True),
        ("product_name", StringType(), True),
        ("category_id", StringType(), True),
        ("category", StringType(), True),
        ("subcategory", StringType(), True),
        ("maintenance", StringType(), True),
        ("cost", LongType(), True),
        ("product_line", StringType(), True),
        ("start_date", DateType(), True),
    ),
    "fact_sales": _nullable(
        ("order_number", StringType()),
        ("product_key", LongType()),
        ("customer_key", LongType()),
        ("order_date", DateType()),
        ("shipping_date", DateType()),
        ("due_date", DateType()),
        ("sales_amount", LongType()),
        ("quantity", LongType()),
        ("price", LongType()),
    ),
    "dim_date": _schema(
        ("date_key", IntegerType(), False),
        ("full_date", DateType(), False),
        ("calendar_year", IntegerType(), False),
        ("calendar_quarter", IntegerType(), False),
        ("month_number", IntegerType(), False),
        ("month_name", StringType(), False),
        ("month_short", StringType(), False),
        ("year_month", StringType(), False),
        ("day_of_month", IntegerType(), False),
        ("weekday_number", IntegerType(), False),
        ("weekday_name", StringType(), False),
        ("is_weekend", BooleanType(), False),
    ),
}

GOLD_TABLES: tuple[str, ...] = tuple(GOLD)

# Report views, derived on read from gold.
REPORTS: dict[str, StructType] = {
    "customers": _nullable(
        ("customer_key", LongType()),
        ("customer_number", StringType()),
        ("customer_name", StringType()),
        ("age", IntegerType()),
        ("age_group", StringType()),
        ("customer_segment", StringType()),
        ("last_order_date", DateType()),
        ("recency_in_months", IntegerType()),
        ("total_orders", LongType()),
        ("total_sales", LongType()),
        ("total_quantity", LongType()),
        ("total_products", LongType()),
        ("lifespan", IntegerType()),
        ("avg_order_value", DecimalType(18, 2)),
        ("avg_monthly_spend", DecimalType(18, 2)),
    ),
    "products": _nullable(
        ("product_key", LongType()),
        ("product_name", StringType()),
        ("category", StringType()),
        ("subcategory", StringType()),
        ("cost", LongType()),
        ("last_sale_date", DateType()),
        ("recency_in_months", IntegerType()),
        ("product_segment", StringType()),
        ("lifespan", IntegerType()),
        ("total_orders", LongType()),
        ("total_sales", LongType()),
        ("total_quantity", LongType()),
        ("total_customers", LongType()),
        ("avg_selling_price", DoubleType()),
        ("avg_order_revenue", DecimalType(18, 2)),
        ("avg_monthly_revenue", DecimalType(18, 2)),
    ),
}

# Declared width of every text column in the star.
MAX_TEXT_LENGTH = 50

# Columns that the star declares as required.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "dim_customers": ("customer_key",),
    "dim_products": ("product_key",),
    "fact_sales": (),
}
