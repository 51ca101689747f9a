"""Silver tables: one cleaning job per raw feed.

Each job takes the raw (bronze) DataFrame and returns the clean table in its
declared silver schema, stamped with the load time. None of them shuffles
except the customer dedup (a grouped max, pre-aggregated per task) and the
product versioning window (a handful of rows per key).

The `*_SQL` constants state the same rules in plain SQL over the raw feed
names; tests run them in an independent engine and compare.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.operators.cleanse import (
    CRM_GENDER,
    ERP_GENDER,
    MARITAL_STATUS,
    PRODUCT_LINE,
    conform,
    decode_values,
    dedup_latest,
    default_missing,
    derive_validity_end,
    normalize_country,
    null_future_dates,
    parse_int_dates,
    repaired_price,
    repaired_sales,
    split_product_key,
    stamp_load_time,
    strip_key_prefix,
    strip_key_separator,
    trim_text,
)
from starhouse.schemas import SILVER
from starhouse.sources.feeds import spread

LOAD_TS = datetime(2025, 1, 1)
AS_OF = date(2025, 1, 1)


def silver_customers(raw: DataFrame, load_ts: datetime = LOAD_TS) -> DataFrame:
    """One current row per customer id, names trimmed, marital status and gender decoded."""
    return (
        dedup_latest(raw, "cst_id", "cst_create_date")
        .transform(trim_text, ["cst_firstname", "cst_lastname"])
        .transform(decode_values, "cst_marital_status", MARITAL_STATUS)
        .transform(decode_values, "cst_gndr", CRM_GENDER)
        .transform(stamp_load_time, load_ts)
        .transform(conform, SILVER["crm_cust_info"])
    )


def silver_products(raw: DataFrame, load_ts: datetime = LOAD_TS) -> DataFrame:
    """Every product version with the category id split off and a derived validity range.

    The end date is derived from the raw, unsplit key before the key is split.
    """
    return (
        raw.transform(derive_validity_end, "prd_key", "prd_start_dt", "prd_id", "prd_end_dt")
        .transform(split_product_key, "prd_key")
        .transform(default_missing, "prd_cost", 0)
        .transform(decode_values, "prd_line", PRODUCT_LINE)
        .withColumn("prd_start_dt", F.to_date(F.col("prd_start_dt")))
        .transform(stamp_load_time, load_ts)
        .transform(conform, SILVER["crm_prd_info"])
    )


def silver_sales(raw: DataFrame, load_ts: datetime = LOAD_TS, strict_dates: bool = False) -> DataFrame:
    """Every order line with dates parsed and amounts repaired; no line is dropped.

    Both repairs read the raw row, so they are computed in one projection.
    Rows are independent: the job is a pure map, usable on a stream as well.
    `strict_dates` fails the load on an eight-digit value that is no date.
    """
    return (
        raw.withColumns({"sls_sales": repaired_sales(), "sls_price": repaired_price()})
        .transform(parse_int_dates, ["sls_order_dt", "sls_ship_dt", "sls_due_dt"], strict_dates)
        .transform(stamp_load_time, load_ts)
        .transform(conform, SILVER["crm_sales_details"])
    )


def silver_demographics(raw: DataFrame, as_of: date = AS_OF, load_ts: datetime = LOAD_TS) -> DataFrame:
    """ERP demographics: id prefix removed, future birthdates nulled, gender decoded."""
    return (
        raw.transform(strip_key_prefix, "cid", "NAS")
        .transform(null_future_dates, "bdate", as_of)
        .transform(decode_values, "gen", ERP_GENDER)
        .transform(stamp_load_time, load_ts)
        .transform(conform, SILVER["erp_cust_az12"])
    )


def silver_locations(raw: DataFrame, load_ts: datetime = LOAD_TS) -> DataFrame:
    """ERP locations: hyphens removed from ids, country codes and blanks normalised."""
    return (
        raw.transform(strip_key_separator, "cid", "-")
        .transform(normalize_country, "cntry")
        .transform(stamp_load_time, load_ts)
        .transform(conform, SILVER["erp_loc_a101"])
    )


def silver_categories(raw: DataFrame, load_ts: datetime = LOAD_TS) -> DataFrame:
    """The category lookup, copied unchanged."""
    return raw.transform(stamp_load_time, load_ts).transform(conform, SILVER["erp_px_cat_g1v2"])


# The order-line feed is the one that carries the volume; spread it on line columns when it arrives in few splits.
SPREAD_KEYS = {"crm_sales_details": ("sls_ord_num", "sls_prd_key", "sls_cust_id")}

SILVER_JOBS = {
    "crm_cust_info": silver_customers,
    "crm_prd_info": silver_products,
    "crm_sales_details": silver_sales,
    "erp_cust_az12": silver_demographics,
    "erp_loc_a101": silver_locations,
    "erp_px_cat_g1v2": silver_categories,
}


def build_silver(bronze: dict[str, DataFrame], as_of: date = AS_OF, load_ts: datetime = LOAD_TS) -> dict[str, DataFrame]:
    """All six silver tables from the six bronze tables, keyed by feed name."""
    out = {}
    for name, job in SILVER_JOBS.items():
        raw = spread(bronze[name], *SPREAD_KEYS[name]) if name in SPREAD_KEYS else bronze[name]
        out[name] = job(raw, as_of, load_ts) if name == "erp_cust_az12" else job(raw, load_ts)
    return out


# The same rules in SQL over the raw feed names, as an independent statement of them.
SILVER_CUSTOMERS_SQL = """
SELECT cst_id, cst_key, trim(cst_firstname) AS cst_firstname, trim(cst_lastname) AS cst_lastname,
       CASE upper(trim(cst_marital_status)) WHEN 'S' THEN 'Single' WHEN 'M' THEN 'Married' ELSE 'n/a' END AS cst_marital_status,
       CASE upper(trim(cst_gndr)) WHEN 'F' THEN 'Female' WHEN 'M' THEN 'Male' ELSE 'n/a' END AS cst_gndr,
       cst_create_date, TIMESTAMP '2025-01-01 00:00:00' AS dwh_create_date
FROM (
  SELECT *, row_number() OVER (
      PARTITION BY cst_id
      ORDER BY cst_create_date DESC NULLS LAST, cst_key DESC NULLS LAST, cst_firstname DESC NULLS LAST,
               cst_lastname DESC NULLS LAST, cst_marital_status DESC NULLS LAST, cst_gndr DESC NULLS LAST) AS rn
  FROM crm_cust_info WHERE cst_id IS NOT NULL
) WHERE rn = 1
"""

SILVER_PRODUCTS_SQL = """
SELECT prd_id, replace(substr(prd_key, 1, 5), '-', '_') AS cat_id, substr(prd_key, 7) AS prd_key, prd_nm,
       CAST(coalesce(prd_cost, 0) AS BIGINT) AS prd_cost,
       CASE upper(trim(prd_line)) WHEN 'M' THEN 'Mountain' WHEN 'R' THEN 'Road' WHEN 'S' THEN 'Other Sales'
            WHEN 'T' THEN 'Touring' ELSE 'n/a' END AS prd_line,
       CAST(prd_start_dt AS DATE) AS prd_start_dt,
       CAST(CAST(lead(prd_start_dt) OVER (PARTITION BY prd_key ORDER BY prd_start_dt, prd_id) AS DATE) - INTERVAL 1 DAY AS DATE) AS prd_end_dt,
       TIMESTAMP '2025-01-01 00:00:00' AS dwh_create_date
FROM crm_prd_info
"""

SILVER_SALES_SQL = """
SELECT sls_ord_num, sls_prd_key, sls_cust_id,
       CASE WHEN sls_order_dt > 0 AND length(CAST(sls_order_dt AS VARCHAR)) = 8
            THEN CAST(try_strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_order_dt,
       CASE WHEN sls_ship_dt > 0 AND length(CAST(sls_ship_dt AS VARCHAR)) = 8
            THEN CAST(try_strptime(CAST(sls_ship_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_ship_dt,
       CASE WHEN sls_due_dt > 0 AND length(CAST(sls_due_dt AS VARCHAR)) = 8
            THEN CAST(try_strptime(CAST(sls_due_dt AS VARCHAR), '%Y%m%d') AS DATE) END AS sls_due_dt,
       CAST(CASE WHEN sls_sales IS NULL OR sls_sales <= 0 OR sls_sales != sls_quantity * abs(sls_price)
            THEN CAST(sls_quantity AS BIGINT) * abs(sls_price) ELSE sls_sales END AS BIGINT) AS sls_sales,
       CAST(sls_quantity AS BIGINT) AS sls_quantity,
       CAST(CASE WHEN sls_price IS NULL OR sls_price <= 0 THEN sls_sales // nullif(sls_quantity, 0)
            ELSE sls_price END AS BIGINT) AS sls_price,
       TIMESTAMP '2025-01-01 00:00:00' AS dwh_create_date
FROM crm_sales_details
"""

SILVER_DEMOGRAPHICS_SQL = """
SELECT CASE WHEN upper(cid) LIKE 'NAS%' THEN substr(cid, 4) ELSE cid END AS cid,
       CASE WHEN bdate > DATE '2025-01-01' THEN NULL ELSE bdate END AS bdate,
       CASE WHEN upper(trim(gen)) IN ('F', 'FEMALE') THEN 'Female'
            WHEN upper(trim(gen)) IN ('M', 'MALE') THEN 'Male' ELSE 'n/a' END AS gen,
       TIMESTAMP '2025-01-01 00:00:00' AS dwh_create_date
FROM erp_cust_az12
"""

SILVER_LOCATIONS_SQL = """
SELECT replace(cid, '-', '') AS cid,
       CASE WHEN cntry IS NULL OR trim(cntry) = '' THEN 'n/a'
            WHEN upper(trim(cntry)) = 'DE' THEN 'Germany'
            WHEN upper(trim(cntry)) IN ('US', 'USA') THEN 'United States'
            ELSE trim(cntry) END AS cntry,
       TIMESTAMP '2025-01-01 00:00:00' AS dwh_create_date
FROM erp_loc_a101
"""

SILVER_CATEGORIES_SQL = """
SELECT id, cat, subcat, maintenance, TIMESTAMP '2025-01-01 00:00:00' AS dwh_create_date FROM erp_px_cat_g1v2
"""

# CTE names under which the silver statements are composed with later layers.
SILVER_SQL = {
    "silver_customers": SILVER_CUSTOMERS_SQL,
    "silver_products": SILVER_PRODUCTS_SQL,
    "silver_sales": SILVER_SALES_SQL,
    "silver_demographics": SILVER_DEMOGRAPHICS_SQL,
    "silver_locations": SILVER_LOCATIONS_SQL,
    "silver_categories": SILVER_CATEGORIES_SQL,
}
