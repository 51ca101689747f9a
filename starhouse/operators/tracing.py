"""Traces order lines through the stored layers and tells repairs from faults."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starhouse.functions.exprs import content_sums, row_hash
from starhouse.operators.cleanse import repaired_sales
from starhouse.operators.silver import silver_sales
from starhouse.operators.star import fact_sales, keyed_lines, with_customer_key
from starhouse.schemas import GOLD, SILVER

# Per order, what is summed up over the rows of all layers.
_SUMS = ("bronze_lines", "silver_lines", "gold_lines", "bronze_sales", "silver_sales", "gold_sales", "repaired_lines")


def _same_rows(left: DataFrame, right: DataFrame) -> bool:
    """Whether two tables with the same columns hold the same rows, repeats counted, in any order."""
    sums = [df.agg(*content_sums(*left.columns)) for df in (left, right)]
    return sums[0].unionByName(sums[1]).distinct().count() == 1


def trace_sales_differences(bronze: DataFrame, silver: DataFrame, fact: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders whose lines or sales differ between the stored sales tables, and whether cleaning explains it.

    The stored clean and gold lines are first compared as a whole with those that
    the raw lines should have become, by sums of row hashes. If they are the same,
    that holds for every order. Only in a table that differs are the hashes summed
    per order: every stored row subtracts its hash from a sum to which the row due
    adds its own, so nothing is left over exactly if an order's lines are all there,
    once and unchanged. The layers are not joined: each is summed up as it is read,
    and a single shuffle brings together one row per order and layer.
    """
    clean = [f for f in SILVER["crm_sales_details"].fieldNames() if f != "dwh_create_date"]
    gold = GOLD["fact_sales"].fieldNames()
    line = [c for c in gold if c != "customer_key"]
    due = silver_sales(bronze)

    # A line's other columns are hashed before it meets its customer, so only the hash and the customer's id are shuffled.
    hashed = row_hash(*line).alias("line")
    due_lines = keyed_lines(due, products).select("customer_id", hashed).transform(with_customer_key, customers)
    altered = [layer for layer, same in (
        ("silver", _same_rows(due.select(*clean), silver.select(*clean))),
        ("gold", _same_rows(due_lines, fact.select(hashed, "customer_key"))),
    ) if not same]
    left_over = [f"{layer}_{part}" for layer in altered for part in ("low", "high", "missing")]
    sums = [*_SUMS, *left_over]

    def part(rows: DataFrame, order: str, **values: Column) -> DataFrame:
        return rows.groupBy(F.col(order).alias("order_number")).agg(*[
            F.coalesce(F.sum(values[c]), F.lit(0)).cast("long").alias(c) if c in values else F.lit(0).cast("long").alias(c) for c in sums])

    def hashes(layer: str, columns: list[str], sign: int) -> dict[str, Column]:
        row = row_hash(*columns)
        return {f"{layer}_low": sign * row.bitwiseAND(F.lit(0xFFFFFFFF)), f"{layer}_high": sign * F.shiftrightunsigned(row, 32), f"{layer}_missing": F.lit(sign)}

    one = F.lit(1)
    repaired = (~repaired_sales().eqNullSafe(F.col("sls_sales").cast("long"))).cast("int")
    parts = [
        part(bronze, "sls_ord_num", bronze_lines=one, bronze_sales=F.col("sls_sales"), repaired_lines=repaired),
        part(silver, "sls_ord_num", silver_lines=one, silver_sales=F.col("sls_sales"), **hashes("silver", clean, -1)),
        part(fact, "order_number", gold_lines=one, gold_sales=F.col("sales_amount"), **hashes("gold", gold, -1)),
    ]
    if "silver" in altered:
        parts.append(part(due, "sls_ord_num", **hashes("silver", clean, 1)))
    if "gold" in altered:
        parts.append(part(fact_sales(due, products, customers), "order_number", **hashes("gold", gold, 1)))
    found = reduce(DataFrame.unionByName, parts).groupBy("order_number").agg(*[F.sum(c).alias(c) for c in sums])
    explained = " and ".join(["true", *[f"{c} = 0" for c in left_over]])
    return found.withColumn("explained", F.expr(explained)).where(
        "repaired_lines <> 0 or bronze_lines <> silver_lines or silver_lines <> gold_lines or bronze_sales <> silver_sales or silver_sales <> gold_sales or not explained"
    ).select("order_number", *_SUMS, "explained")


REFERENCE_SQL = {
    "trace_sales_differences": """
WITH b AS (
  SELECT sls_ord_num AS k, count(*) AS n, coalesce(sum(sls_sales), 0) AS s, count(*) FILTER (sls_sales IS DISTINCT FROM
    CASE WHEN sls_sales IS NULL OR sls_sales <= 0 OR sls_sales != sls_quantity * abs(sls_price) THEN sls_quantity * abs(sls_price) ELSE sls_sales END) AS repaired
  FROM crm_sales_details GROUP BY 1),
s AS (SELECT sls_ord_num AS k, count(*) AS n, coalesce(sum(sls_sales), 0) AS s FROM silver_sales GROUP BY 1),
g AS (SELECT order_number AS k, count(*) AS n, coalesce(sum(sales_amount), 0) AS s FROM fact_sales GROUP BY 1)
SELECT b.k AS order_number, b.n AS bronze_lines, s.n AS silver_lines, g.n AS gold_lines, CAST(b.s AS BIGINT) AS bronze_sales,
  CAST(s.s AS BIGINT) AS silver_sales, CAST(g.s AS BIGINT) AS gold_sales, repaired AS repaired_lines, true AS explained
FROM b JOIN s USING (k) JOIN g USING (k) WHERE repaired <> 0 OR b.n <> s.n OR s.n <> g.n OR b.s <> s.s OR s.s <> g.s""",
}
