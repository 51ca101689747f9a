"""Cleansing rules applied when raw feeds become silver tables.

Each rule is a `DataFrame -> DataFrame` (or a Column builder) so silver jobs can
compose them with `DataFrame.transform`. Rules that must read the raw row (the
sales and price repairs) are written as one projection, never chained, so a
repaired value never feeds the other repair.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starhouse.functions.exprs import code_of, decode, truncating_div, yyyymmdd_to_date

# Code tables of the source systems: code -> label.
MARITAL_STATUS = {"S": "Single", "M": "Married"}
CRM_GENDER = {"F": "Female", "M": "Male"}
ERP_GENDER = {"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"}
PRODUCT_LINE = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}
# Country codes that the location feed abbreviates.
COUNTRY_CODES = {"DE": "Germany", "US": "United States", "USA": "United States"}


def dedup_latest(df: DataFrame, key: str, order_by: str) -> DataFrame:
    """Drop NULL keys and keep, per key, the row with the latest `order_by` (a NULL date loses).

    Written as a grouped `max` over a struct that leads with the ordering column,
    so every task pre-aggregates before the shuffle and a key holding a large
    share of the rows never lands whole in one task. Ties on the date keep one
    whole row (the one with the largest remaining fields), deterministically.
    """
    others = [c for c in df.columns if c not in (key, order_by)]
    latest = F.max(F.struct(F.col(order_by), *[F.col(c) for c in others])).alias("_latest")
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(latest)
        .select(*[F.col(f"_latest.{c}").alias(c) if c != key else F.col(key) for c in df.columns])
    )


def trim_text(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Strip leading and trailing spaces; NULL stays NULL."""
    return df.withColumns({c: F.trim(F.col(c)) for c in cols})


def decode_values(df: DataFrame, column: str, mapping: dict[str, str], default: str = "n/a") -> DataFrame:
    """Replace a code (trimmed, any case) by its label, or `default`."""
    return df.withColumn(column, decode(column, mapping, default))


def category_id_of(raw_key: Column) -> Column:
    """Characters 1-5 of the raw product key, with '-' replaced by '_'."""
    return F.replace(F.substring(raw_key, 1, 5), F.lit("-"), F.lit("_"))


def product_number_of(raw_key: Column) -> Column:
    """The raw product key from its seventh character on."""
    return F.substring(raw_key, 7, 1 << 30)


def split_product_key(df: DataFrame, column: str = "prd_key") -> DataFrame:
    """Split `CC-SS-number` into `cat_id` (CC_SS) and the product number."""
    raw = F.col(column)
    return df.withColumns({"cat_id": category_id_of(raw), column: product_number_of(raw)})


def default_missing(df: DataFrame, column: str, value: int = 0) -> DataFrame:
    return df.withColumn(column, F.coalesce(F.col(column), F.lit(value)))


def derive_validity_end(df: DataFrame, key: str = "prd_key", start: str = "prd_start_dt",
                        tie: str = "prd_id", end: str = "prd_end_dt") -> DataFrame:
    """End of a version is the day before the next version of the same key starts; NULL for the last.

    Versions are ordered by start, then `tie`. The raw end date is discarded.
    A key has only a handful of versions, so the window per key stays small.
    """
    w = Window.partitionBy(key).orderBy(F.col(start), F.col(tie))
    return df.withColumn(end, F.date_sub(F.lead(F.col(start)).over(w), 1))


def parse_int_dates(df: DataFrame, cols: Iterable[str], strict: bool = False) -> DataFrame:
    """Integer yyyyMMdd columns to dates; impossible values give NULL.

    With `strict`, an eight-digit value that is no calendar date (such as
    20130231) fails the job instead, while 0, NULL and values of another length
    still give NULL.
    """
    out = {}
    for c in cols:
        parsed = yyyymmdd_to_date(c)
        if strict:
            eight_digits = F.col(c).between(10000000, 99999999)
            parsed = F.when(eight_digits & parsed.isNull(),
                            F.raise_error(F.concat(F.lit(f"{c} is no calendar date: "), F.col(c).cast("string")))
                            .cast("date")).otherwise(parsed)
        out[c] = parsed
    return df.withColumns(out)


def repaired_sales(sales: str = "sls_sales", quantity: str = "sls_quantity", price: str = "sls_price") -> Column:
    """Sales recomputed as quantity x |price| when NULL, not positive or inconsistent (reads the raw row)."""
    s, q, p = (F.col(c).cast("long") for c in (sales, quantity, price))
    expected = q * F.abs(p)
    return F.when(s.isNull() | (s <= 0) | (s != expected), expected).otherwise(s)


def repaired_price(sales: str = "sls_sales", quantity: str = "sls_quantity", price: str = "sls_price") -> Column:
    """Price derived as raw sales div quantity when NULL or not positive (reads the raw row)."""
    s, q, p = (F.col(c).cast("long") for c in (sales, quantity, price))
    return F.when(p.isNull() | (p <= 0), truncating_div(s, q)).otherwise(p)


def repair_sales(df: DataFrame) -> DataFrame:
    """Apply the sales repair alone (the price stays raw)."""
    return df.withColumn("sls_sales", repaired_sales())


def repair_price(df: DataFrame) -> DataFrame:
    """Apply the price repair alone (the sales stay raw)."""
    return df.withColumn("sls_price", repaired_price())


def strip_key_prefix(df: DataFrame, column: str = "cid", prefix: str = "NAS") -> DataFrame:
    """Remove a leading prefix (any case) so ERP ids match CRM keys."""
    c = F.col(column)
    return df.withColumn(
        column,
        F.when(F.upper(c).startswith(prefix.upper()), F.substring(c, len(prefix) + 1, 1 << 30)).otherwise(c),
    )


def null_future_dates(df: DataFrame, column: str, as_of: date) -> DataFrame:
    """Dates after `as_of` become NULL."""
    c = F.col(column)
    return df.withColumn(column, F.when(c <= F.lit(as_of), c))


def strip_key_separator(df: DataFrame, column: str = "cid", sep: str = "-") -> DataFrame:
    return df.withColumn(column, F.replace(F.col(column), F.lit(sep), F.lit("")))


def normalized_country(c: Column) -> Column:
    key = code_of(c)
    out = F.when(c.isNull() | (key == F.lit("")), F.lit("n/a"))
    for code, name in COUNTRY_CODES.items():
        out = out.when(key == F.lit(code), F.lit(name))
    return out.otherwise(F.trim(c))


def normalize_country(df: DataFrame, column: str = "cntry") -> DataFrame:
    """Expand country codes, turn blanks into n/a and keep anything else trimmed."""
    return df.withColumn(column, normalized_country(F.col(column)))


def stamp_load_time(df: DataFrame, load_ts) -> DataFrame:
    """Add `dwh_create_date`, the load time (a wall-clock time without zone), to every row.

    The time goes in as text so that no session or process time zone can shift it.
    """
    text = load_ts.isoformat(sep=" ") if hasattr(load_ts, "isoformat") else str(load_ts)
    return df.withColumn("dwh_create_date", F.lit(text).cast("timestamp_ntz"))


def conform(df: DataFrame, schema) -> DataFrame:
    """Select and cast the columns of a declared schema, in its order."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])

