"""Data-quality jobs on silver and gold.

Each job returns the offending rows (or a small summary) as a DataFrame: an
empty result means the check passed. Checks over many columns compute every
column's figure in one aggregation pass and then unpivot the single result
row, instead of scanning the table once per column.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from starhouse.functions.exprs import match_key
from starhouse.operators.keys import broadcast_if_small
from starhouse.schemas import GOLD, MAX_TEXT_LENGTH, REQUIRED_COLUMNS

if TYPE_CHECKING:
    from starhouse.plans.warehouse import Star

AS_OF = date(2025, 1, 1)
# The character a wrong code page leaves in decoded accented names (box drawing U+251C).
MISDECODED_MARK = "├"


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out


def check_primary_key(df: DataFrame, key: str, table_name: str) -> DataFrame:
    """Key values that are NULL or repeated: table_name, key_value, occurrences."""
    return (
        df.groupBy(F.col(key).alias("key_value"))
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("key_value").isNull() | (F.col("occurrences") > 1))
        .select(F.lit(table_name).alias("table_name"), F.col("key_value").cast("long"), "occurrences")
    )


def check_silver_primary_keys(silver: dict[str, DataFrame]) -> DataFrame:
    return check_primary_key(silver["crm_cust_info"], "cst_id", "crm_cust_info").unionByName(
        check_primary_key(silver["crm_prd_info"], "prd_id", "crm_prd_info"))


WHITESPACE_COLUMNS = (
    ("crm_cust_info", "cst_key"),
    ("crm_prd_info", "prd_nm"),
    ("erp_px_cat_g1v2", "cat"),
    ("erp_px_cat_g1v2", "subcat"),
    ("erp_px_cat_g1v2", "maintenance"),
)


def check_whitespace(df: DataFrame, cols: Sequence[str], table_name: str) -> DataFrame:
    """One row per value with a leading or trailing space (NULL never fails)."""
    frames = [
        df.where(F.col(c) != F.trim(F.col(c))).select(
            F.lit(table_name).alias("table_name"), F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
        for c in cols
    ]
    return _union(frames)


def check_silver_whitespace(silver: dict[str, DataFrame]) -> DataFrame:
    return _union([check_whitespace(silver[t], [c], t) for t, c in WHITESPACE_COLUMNS])


DOMAIN_COLUMNS = (
    ("crm_cust_info", "cst_marital_status"),
    ("crm_cust_info", "cst_gndr"),
    ("crm_prd_info", "prd_line"),
    ("erp_cust_az12", "gen"),
    ("erp_loc_a101", "cntry"),
    ("erp_px_cat_g1v2", "maintenance"),
)


def value_domains(df: DataFrame, cols: Sequence[str], table_name: str) -> DataFrame:
    """Distinct values of coded columns (NULL is a value): table_name, column_name, value."""
    frames = [
        df.select(F.lit(table_name).alias("table_name"), F.lit(c).alias("column_name"),
                  F.col(c).cast("string").alias("value")).distinct()
        for c in cols
    ]
    return _union(frames)


def silver_value_domains(silver: dict[str, DataFrame]) -> DataFrame:
    return _union([value_domains(silver[t], [c], t) for t, c in DOMAIN_COLUMNS])


def check_non_negative(df: DataFrame, column: str = "prd_cost", keep: Sequence[str] = ("prd_id", "prd_key")) -> DataFrame:
    c = F.col(column)
    return df.where(c.isNull() | (c < 0)).select(*keep, column)


def check_date_order(df: DataFrame, earlier: str, later: str, keep: Sequence[str]) -> DataFrame:
    """Rows whose `later` date comes before `earlier` (a NULL never fails)."""
    return df.where(F.col(later) < F.col(earlier)).select(*keep)


def check_version_dates(prd: DataFrame) -> DataFrame:
    return check_date_order(prd, "prd_start_dt", "prd_end_dt", ["prd_id", "prd_key", "prd_start_dt", "prd_end_dt"])


def check_order_dates(sales: DataFrame) -> DataFrame:
    """Order lines placed after their ship date or after their due date."""
    o = F.col("sls_order_dt")
    return sales.where((o > F.col("sls_ship_dt")) | (o > F.col("sls_due_dt"))).select(
        "sls_ord_num", "sls_prd_key", "sls_order_dt", "sls_ship_dt", "sls_due_dt")


def check_int_dates(raw: DataFrame, column: str = "sls_due_dt", lo: int = 19000101, hi: int = 20500101) -> DataFrame:
    """Raw yyyyMMdd integers that cannot be dates; 0 is shown as NULL."""
    c = F.col(column)
    bad = (c <= 0) | (F.length(c.cast("string")) != 8) | (c > hi) | (c < lo)
    return raw.where(bad).select(F.nullif(c, F.lit(0)).cast("int").alias(column))


def check_sales_consistency(sales: DataFrame) -> DataFrame:
    """Distinct (sales, quantity, price) that are missing, not positive, or where sales != quantity x price."""
    s, q, p = F.col("sls_sales"), F.col("sls_quantity"), F.col("sls_price")
    bad = (s.isNull() | q.isNull() | p.isNull() | (s <= 0) | (q <= 0) | (p <= 0) | (s != q * p))
    return sales.where(bad).select("sls_sales", "sls_quantity", "sls_price").distinct()


def check_birthdate_range(demo: DataFrame, as_of: date = AS_OF, lo: date = date(1924, 1, 1)) -> DataFrame:
    """Distinct non-NULL birthdates outside [lo, as_of]."""
    b = F.col("bdate")
    return demo.where(b.isNotNull() & ~b.between(F.lit(lo), F.lit(as_of))).select("bdate").distinct()


def _repeated(df: DataFrame, key: str, table_name: str, out_col: str, as_text: bool) -> DataFrame:
    k = F.col(key).cast("string") if as_text else F.col(key)
    return (
        df.groupBy(k.alias(out_col)).agg(F.count(F.lit(1)).alias("occurrences"))
        .where(F.col("occurrences") > 1)
        .select(F.lit(table_name).alias("table_name"), out_col, "occurrences")
    )


def check_surrogate_keys(star: "Star") -> DataFrame:
    """Surrogate keys held by more than one dimension row."""
    return _repeated(star.dim_customers, "customer_key", "dim_customers", "key_value", False).unionByName(
        _repeated(star.dim_products, "product_key", "dim_products", "key_value", False))


def check_business_keys(star: "Star") -> DataFrame:
    """Customer ids and product numbers on more than one dimension row; they would multiply facts."""
    return _repeated(star.dim_customers, "customer_id", "dim_customers", "business_key", True).unionByName(
        _repeated(star.dim_products, "product_number", "dim_products", "business_key", True))


def check_orphan_facts(star: "Star") -> DataFrame:
    """Fact lines whose customer or product key is NULL or matches no dimension row.

    Dangling keys are found on the distinct key sets first (pre-aggregated on
    every task). Usually there are none, and the fact is only scanned; else it
    is joined to them, and not shuffled unless they are very many.
    """
    flagged = star.fact_sales
    bad = F.col("customer_key").isNull() | F.col("product_key").isNull()
    for key, dim, flag in (("customer_key", star.dim_customers, "_dc"), ("product_key", star.dim_products, "_dp")):
        used = star.fact_sales.select(key).where(F.col(key).isNotNull()).distinct()
        dangling = used.join(dim.select(key), key, "left_anti")
        if not dangling.isEmpty():
            flagged = flagged.join(broadcast_if_small(dangling.withColumn(flag, F.lit(True))), key, "left")
            bad = bad | F.col(flag).isNotNull()
    return flagged.where(bad).select("order_number", "customer_key", "product_key", "order_date", "sales_amount")


def check_dangling_keys(star: "Star") -> DataFrame:
    """Surrogate keys on fact lines that no dimension row has: table_name, key_value."""
    frames = [star.fact_sales.select(F.col(key).alias("key_value")).where("key_value is not null").distinct()
              .join(dim.select(F.col(key).alias("key_value")), "key_value", "left_anti").select(F.lit(name).alias("table_name"), "key_value")
              for key, dim, name in (("customer_key", star.dim_customers, "dim_customers"), ("product_key", star.dim_products, "dim_products"))]
    return _union(frames)


def check_fact_completeness(silver_sales: DataFrame, star: "Star") -> DataFrame:
    """Rows and sales of the fact beside those it should have: one row if they differ, else none.

    A silver line belongs into the fact once for every combination of dimension
    rows that have its product number and its customer id, and at least once.
    Only keys on several dimension rows are looked up, and lines are summed as
    they are read, so no line is shuffled unless very many keys repeat.
    """
    def repeated(keys: DataFrame, times: str) -> DataFrame:
        return broadcast_if_small(keys.groupBy(*keys.columns).agg(F.count(F.lit(1)).alias(times)).where(F.col(times) > 1))

    products = repeated(star.dim_products.select(match_key("product_number").alias("product")), "products")
    customers = repeated(star.dim_customers.select(F.col("customer_id").alias("customer")), "customers")
    lines = silver_sales.select(match_key("sls_prd_key").alias("product"), F.col("sls_cust_id").alias("customer"), "sls_sales")
    times = F.coalesce("products", F.lit(1)) * F.coalesce("customers", F.lit(1))
    due = lines.join(products, "product", "left").join(customers, "customer", "left").agg(
        F.coalesce(F.sum(times), F.lit(0)).alias("expected_rows"), F.sum(F.col("sls_sales") * times).alias("expected_sales"))
    found = star.fact_sales.agg(F.count(F.lit(1)).alias("gold_rows"), F.sum("sales_amount").alias("gold_sales"))
    return due.crossJoin(found).where("expected_rows <> gold_rows or not expected_sales <=> gold_sales")


def reconcile_layers(silver_sales: DataFrame, fact: DataFrame) -> DataFrame:
    """Row counts and sales sums of silver sales and the gold fact, and their differences."""
    s = silver_sales.agg(F.count(F.lit(1)).alias("silver_rows"), F.sum("sls_sales").alias("silver_sales"))
    g = fact.agg(F.count(F.lit(1)).alias("gold_rows"), F.sum("sales_amount").alias("gold_sales"))
    return s.crossJoin(g).select(
        "silver_rows", "gold_rows", (F.col("gold_rows") - F.col("silver_rows")).alias("row_difference"),
        F.col("silver_sales").cast("long"), F.col("gold_sales").cast("long"),
        (F.col("gold_sales") - F.col("silver_sales")).cast("long").alias("sales_difference"),
    )


def control_totals(star: "Star") -> DataFrame:
    """Rows of each gold table and total sales, as (metric, value)."""
    frames = [df.agg(F.count(F.lit(1)).cast("long").alias("value")).select(F.lit(n).alias("metric"), "value")
              for n, df in star.tables().items()]
    frames.append(star.fact_sales.agg(F.sum("sales_amount").cast("long").alias("value"))
                  .select(F.lit("total_sales").alias("metric"), "value"))
    return _union(frames)


def check_calendar_coverage(fact: DataFrame, cal: DataFrame) -> DataFrame:
    """One row: dated fact lines whose order date has no calendar row."""
    days = broadcast_if_small(cal.select(F.col("full_date").alias("order_date")), 1_000_000)
    return (
        fact.where(F.col("order_date").isNotNull()).select("order_date")
        .join(days, "order_date", "left_anti")
        .agg(F.count(F.lit(1)).alias("missing_dates"))
    )


def check_encoding(cust: DataFrame, mark: str = MISDECODED_MARK) -> DataFrame:
    """Customers whose first or last name carries the mark of a wrong code page."""
    m = F.lit(mark)
    return cust.where(F.contains(F.col("first_name"), m) | F.contains(F.col("last_name"), m)).select(
        "customer_id", "first_name", "last_name")


def find_customer_name(cust: DataFrame, last_name: str) -> DataFrame:
    """Lookup of one known accented surname, to confirm it survived decoding intact."""
    return cust.where(F.col("last_name") == F.lit(last_name)).select("customer_id", "first_name", "last_name")


def _one_row_per_column(one: DataFrame, metrics: Sequence[str], columns: Sequence[str], key_col: str) -> DataFrame:
    """Turn a one-row aggregate with `<metric>__<column>` fields into one row per column."""
    rows = [F.struct(F.lit(c).alias(key_col), *[F.col(f"{m}__{c}").alias(m) for m in metrics]) for c in columns]
    return one.select(F.explode(F.array(*rows)).alias("_r")).select("_r.*")


def check_declared_schema(star: "Star", max_length: int = MAX_TEXT_LENGTH) -> DataFrame:
    """Per column of the two dimensions and the fact: values over the declared width and NULLs where required."""
    frames = []
    for table in ("dim_customers", "dim_products", "fact_sales"):
        df = getattr(star, table)
        schema: StructType = GOLD[table]
        required = set(REQUIRED_COLUMNS[table])
        aggs = []
        for f in schema.fields:
            c = F.col(f.name)
            over = F.count_if(F.length(c) > max_length) if isinstance(f.dataType, StringType) else F.lit(0)
            nulls = F.count_if(c.isNull()) if f.name in required else F.lit(0)
            aggs += [over.cast("long").alias(f"over_length__{f.name}"), nulls.cast("long").alias(f"nulls_in_required__{f.name}")]
        per_column = _one_row_per_column(df.agg(*aggs), ["over_length", "nulls_in_required"],
                                         schema.fieldNames(), "column_name")
        frames.append(per_column.select(F.lit(table).alias("table_name"), "column_name", "over_length",
                                        "nulls_in_required"))
    return _union(frames)


def column_profile(df: DataFrame, schema: StructType | None = None) -> DataFrame:
    """Per column: declared type, nullability, NULL count and longest text value (in code points)."""
    schema = schema or df.schema
    aggs = []
    for f in schema.fields:
        c = F.col(f.name)
        aggs.append(F.count_if(c.isNull()).cast("long").alias(f"null_count__{f.name}"))
        longest = F.max(F.length(c)) if isinstance(f.dataType, StringType) else F.lit(None)
        aggs.append(longest.cast("int").alias(f"max_length__{f.name}"))
    profile = _one_row_per_column(df.agg(*aggs), ["null_count", "max_length"], schema.fieldNames(), "column_name")
    declared = df.sparkSession.createDataFrame(
        [(f.name, f.dataType.simpleString(), f.nullable) for f in schema.fields],
        "column_name string, data_type string, nullable boolean")
    # one row per column of the schema
    return declared.join(F.broadcast(profile), "column_name").select(
        "column_name", "data_type", "nullable", "null_count", "max_length")


def reconcile_reports(star: "Star", customers: DataFrame, products: DataFrame) -> DataFrame:
    """Totals over all fact lines against the report views; undated and unmatched lines explain gaps."""
    f = star.fact_sales.agg(
        F.sum("sales_amount").cast("long").alias("total_sales"),
        F.count_distinct("customer_key").alias("total_customers"),
        F.count_distinct("order_number").alias("total_orders"),
        F.count_distinct("product_key").alias("products_sold"),
    )
    c = customers.agg(
        F.sum("total_sales").cast("long").alias("r_total_sales"),
        F.count(F.lit(1)).alias("r_total_customers"),
        F.sum("total_orders").cast("long").alias("r_total_orders"),
    )
    p = products.agg(F.count(F.lit(1)).alias("r_products_sold"))
    one = f.crossJoin(c).crossJoin(p)
    measures = ["total_sales", "total_customers", "total_orders", "products_sold"]
    rows = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("long").alias("fact_value"),
                              F.col(f"r_{m}").cast("long").alias("report_value")) for m in measures])
    return one.select(F.explode(rows).alias("_r")).select("_r.*").withColumn(
        "difference", F.col("fact_value") - F.col("report_value"))


def fulfilment_profile(fact: DataFrame) -> DataFrame:
    """Lines per (days to ship, days to due, quantity): the profile behind constant lead times."""
    o = F.col("order_date")
    return (
        fact.groupBy(
            F.datediff("shipping_date", o).cast("int").alias("days_to_ship"),
            F.datediff("due_date", o).cast("int").alias("days_to_due"),
            F.col("quantity"),
        )
        .agg(F.count(F.lit(1)).alias("order_lines"))
    )


# Reference statements over the layer names (silver_*, dim_*, fact_sales, report_*), as an independent check.
def _declared_schema_sql() -> str:
    parts = []
    for table in ("dim_customers", "dim_products", "fact_sales"):
        required = set(REQUIRED_COLUMNS[table])
        for f in GOLD[table].fields:
            over = (f"count(*) FILTER (WHERE length({f.name}) > {MAX_TEXT_LENGTH})"
                    if isinstance(f.dataType, StringType) else "0 * count(*)")
            nulls = f"count(*) FILTER (WHERE {f.name} IS NULL)" if f.name in required else "0 * count(*)"
            parts.append(f"SELECT '{table}' AS table_name, '{f.name}' AS column_name, "
                         f"CAST({over} AS BIGINT) AS over_length, CAST({nulls} AS BIGINT) AS nulls_in_required FROM {table}")
    return "\nUNION ALL ".join(parts)


def _column_profile_sql(table: str = "dim_customers") -> str:
    parts = []
    for f in GOLD[table].fields:
        longest = f"CAST(max(length({f.name})) AS INTEGER)" if isinstance(f.dataType, StringType) else "CAST(NULL AS INTEGER)"
        parts.append(f"SELECT '{f.name}' AS column_name, '{f.dataType.simpleString()}' AS data_type, "
                     f"{str(f.nullable).upper()} AS nullable, count(*) FILTER (WHERE {f.name} IS NULL) AS null_count, "
                     f"{longest} AS max_length FROM {table}")
    return "\nUNION ALL ".join(parts)


DECLARED_SCHEMA_SQL = _declared_schema_sql()
COLUMN_PROFILE_SQL = _column_profile_sql()

REFERENCE_SQL = {
    "check_primary_key": """
        SELECT 'crm_cust_info' AS table_name, cst_id AS key_value, count(*) AS occurrences FROM silver_customers
        GROUP BY cst_id HAVING cst_id IS NULL OR count(*) > 1
        UNION ALL
        SELECT 'crm_prd_info', prd_id, count(*) FROM silver_products GROUP BY prd_id HAVING prd_id IS NULL OR count(*) > 1""",
    "check_whitespace": "\nUNION ALL ".join(
        f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS value FROM {n} WHERE {c} != trim({c})"
        for t, c, n in (("crm_cust_info", "cst_key", "silver_customers"), ("crm_prd_info", "prd_nm", "silver_products"),
                        ("erp_px_cat_g1v2", "cat", "silver_categories"), ("erp_px_cat_g1v2", "subcat", "silver_categories"),
                        ("erp_px_cat_g1v2", "maintenance", "silver_categories"))),
    "value_domains": "\nUNION ALL ".join(
        f"SELECT DISTINCT '{t}' AS table_name, '{c}' AS column_name, {c} AS value FROM {n}"
        for t, c, n in (("crm_cust_info", "cst_marital_status", "silver_customers"),
                        ("crm_cust_info", "cst_gndr", "silver_customers"),
                        ("crm_prd_info", "prd_line", "silver_products"), ("erp_cust_az12", "gen", "silver_demographics"),
                        ("erp_loc_a101", "cntry", "silver_locations"),
                        ("erp_px_cat_g1v2", "maintenance", "silver_categories"))),
    "check_non_negative": "SELECT prd_id, prd_key, prd_cost FROM silver_products WHERE prd_cost IS NULL OR prd_cost < 0",
    "check_version_dates": """
        SELECT prd_id, prd_key, prd_start_dt, prd_end_dt FROM silver_products WHERE prd_end_dt < prd_start_dt""",
    "check_order_dates": """
        SELECT sls_ord_num, sls_prd_key, sls_order_dt, sls_ship_dt, sls_due_dt FROM silver_sales
        WHERE sls_order_dt > sls_ship_dt OR sls_order_dt > sls_due_dt""",
    "check_int_dates": """
        SELECT CAST(nullif(sls_due_dt, 0) AS INTEGER) AS sls_due_dt FROM crm_sales_details
        WHERE sls_due_dt <= 0 OR length(CAST(sls_due_dt AS VARCHAR)) != 8 OR sls_due_dt > 20500101 OR sls_due_dt < 19000101""",
    "check_sales_consistency": """
        SELECT DISTINCT sls_sales, sls_quantity, sls_price FROM silver_sales
        WHERE sls_sales IS NULL OR sls_quantity IS NULL OR sls_price IS NULL OR sls_sales <= 0 OR sls_quantity <= 0
              OR sls_price <= 0 OR sls_sales != sls_quantity * sls_price""",
    "check_birthdate_range": """
        SELECT DISTINCT bdate FROM silver_demographics
        WHERE bdate IS NOT NULL AND NOT (bdate BETWEEN DATE '1924-01-01' AND DATE '2025-01-01')""",
    "check_surrogate_keys": """
        SELECT 'dim_customers' AS table_name, customer_key AS key_value, count(*) AS occurrences FROM dim_customers
        GROUP BY 2 HAVING count(*) > 1
        UNION ALL SELECT 'dim_products', product_key, count(*) FROM dim_products GROUP BY 2 HAVING count(*) > 1""",
    "check_business_keys": """
        SELECT 'dim_customers' AS table_name, CAST(customer_id AS VARCHAR) AS business_key, count(*) AS occurrences
        FROM dim_customers GROUP BY 2 HAVING count(*) > 1
        UNION ALL SELECT 'dim_products', product_number, count(*) FROM dim_products GROUP BY 2 HAVING count(*) > 1""",
    "check_orphan_facts": """
        SELECT order_number, customer_key, product_key, order_date, sales_amount FROM fact_sales
        WHERE customer_key IS NULL OR customer_key NOT IN (SELECT customer_key FROM dim_customers)
           OR product_key IS NULL OR product_key NOT IN (SELECT product_key FROM dim_products)""",
    "reconcile_layers": """
        SELECT s.n AS silver_rows, g.n AS gold_rows, g.n - s.n AS row_difference, CAST(s.v AS BIGINT) AS silver_sales,
               CAST(g.v AS BIGINT) AS gold_sales, CAST(g.v - s.v AS BIGINT) AS sales_difference
        FROM (SELECT count(*) AS n, sum(sls_sales) AS v FROM silver_sales) s,
             (SELECT count(*) AS n, sum(sales_amount) AS v FROM fact_sales) g""",
    "control_totals": """
        SELECT 'dim_customers' AS metric, CAST(count(*) AS BIGINT) AS value FROM dim_customers
        UNION ALL SELECT 'dim_products', count(*) FROM dim_products
        UNION ALL SELECT 'fact_sales', count(*) FROM fact_sales
        UNION ALL SELECT 'dim_date', count(*) FROM dim_date
        UNION ALL SELECT 'total_sales', CAST(sum(sales_amount) AS BIGINT) FROM fact_sales""",
    "check_calendar_coverage": """
        SELECT count(*) AS missing_dates FROM fact_sales
        WHERE order_date IS NOT NULL AND order_date NOT IN (SELECT full_date FROM dim_date)""",
    "check_encoding": """
        SELECT customer_id, first_name, last_name FROM dim_customers
        WHERE contains(first_name, '├') OR contains(last_name, '├')""",
    "check_declared_schema": DECLARED_SCHEMA_SQL,
    "column_profile": COLUMN_PROFILE_SQL,
    "reconcile_reports": """
        WITH f AS (SELECT CAST(sum(sales_amount) AS BIGINT) AS ts, count(DISTINCT customer_key) AS tc,
                          count(DISTINCT order_number) AS tor, count(DISTINCT product_key) AS ps FROM fact_sales),
        c AS (SELECT CAST(sum(total_sales) AS BIGINT) AS ts, count(*) AS tc, CAST(sum(total_orders) AS BIGINT) AS tor
              FROM report_customers),
        p AS (SELECT count(*) AS ps FROM report_products)
        SELECT 'total_sales' AS measure, f.ts AS fact_value, c.ts AS report_value, f.ts - c.ts AS difference FROM f, c
        UNION ALL SELECT 'total_customers', f.tc, c.tc, f.tc - c.tc FROM f, c
        UNION ALL SELECT 'total_orders', f.tor, c.tor, f.tor - c.tor FROM f, c
        UNION ALL SELECT 'products_sold', f.ps, p.ps, f.ps - p.ps FROM f, p""",
    "fulfilment_profile": """
        SELECT CAST(shipping_date - order_date AS INTEGER) AS days_to_ship, CAST(due_date - order_date AS INTEGER) AS days_to_due,
               quantity, count(*) AS order_lines
        FROM fact_sales GROUP BY 1, 2, 3""",
}
