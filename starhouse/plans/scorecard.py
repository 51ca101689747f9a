"""All quality checks in one job, with the offending rows kept for repair."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starhouse.operators import quality as Q
from starhouse.plans.warehouse import Warehouse

SUMMARY_CHECKS = ("check_calendar_coverage", "check_declared_schema", "reconcile_layers")


def offending_rows(wh: Warehouse) -> dict[str, DataFrame]:
    """The checks that return one row per finding, by name."""
    silver, star = wh.silver, wh.star
    return {
        "check_primary_key": Q.check_silver_primary_keys(silver),
        "check_whitespace": Q.check_silver_whitespace(silver),
        "check_non_negative": Q.check_non_negative(silver["crm_prd_info"]),
        "check_version_dates": Q.check_version_dates(silver["crm_prd_info"]),
        "check_order_dates": Q.check_order_dates(silver["crm_sales_details"]),
        "check_int_dates": Q.check_int_dates(wh.bronze["crm_sales_details"]),
        "check_sales_consistency": Q.check_sales_consistency(silver["crm_sales_details"]),
        "check_birthdate_range": Q.check_birthdate_range(silver["erp_cust_az12"]),
        "check_surrogate_keys": Q.check_surrogate_keys(star),
        "check_business_keys": Q.check_business_keys(star),
        "check_orphan_facts": Q.check_orphan_facts(star),
        "check_encoding": Q.check_encoding(star.dim_customers),
    }


def quality_scorecard(spark: SparkSession, wh: Warehouse, folder: str) -> DataFrame:
    """One row per check: check_name, findings, passed. A check with findings stops nothing.

    Writes two tables under `folder`: `scorecard`, which is also returned, and
    `findings` with every offending row as JSON under its check's name.
    """
    checks = offending_rows(wh)
    rows = [df.select(F.lit(name).alias("check_name"), F.to_json(F.struct("*"), {"ignoreNullFields": "false"}).alias("row"))
            for name, df in checks.items()]
    reduce(DataFrame.unionByName, rows).write.parquet(f"{folder}/findings")
    found = spark.read.schema("check_name string, row string").parquet(f"{folder}/findings").groupBy("check_name").count()
    names = spark.createDataFrame([(name,) for name in checks], "check_name string")
    counted = names.join(found, "check_name", "left").select("check_name", F.coalesce("count", F.lit(0)).alias("findings"))

    star = wh.star
    summaries = zip(SUMMARY_CHECKS, (
        Q.check_calendar_coverage(star.fact_sales, star.dim_date).select("missing_dates"),
        Q.check_declared_schema(star).agg(F.sum(F.col("over_length") + F.col("nulls_in_required"))),
        Q.reconcile_layers(wh.silver["crm_sales_details"], star.fact_sales).select(F.expr(
            "int(row_difference <> 0 or not silver_sales <=> gold_sales)")),
    ), strict=True)
    card = reduce(DataFrame.unionByName, [df.toDF("findings").select(F.lit(name).alias("check_name"), F.col("findings").cast("long"))
                                          for name, df in summaries], counted)
    card.withColumn("passed", F.col("findings") == 0).coalesce(1).write.parquet(f"{folder}/scorecard")
    return spark.read.schema("check_name string, findings long, passed boolean").parquet(f"{folder}/scorecard")


def _reference_sql() -> str:
    found = [f"SELECT '{name}' AS check_name, count(*) AS findings FROM ({Q.REFERENCE_SQL[name]})" for name in (
        "check_primary_key", "check_whitespace", "check_non_negative", "check_version_dates", "check_order_dates", "check_int_dates",
        "check_sales_consistency", "check_birthdate_range", "check_surrogate_keys", "check_business_keys", "check_orphan_facts",
        "check_encoding")]
    found += [f"SELECT '{name}', {value} FROM ({Q.REFERENCE_SQL[name]})" for name, value in zip(SUMMARY_CHECKS, (
        "missing_dates", "sum(over_length + nulls_in_required)",
        "CAST(row_difference <> 0 OR silver_sales IS DISTINCT FROM gold_sales AS BIGINT)"), strict=True)]
    return f"SELECT check_name, CAST(findings AS BIGINT) AS findings, findings = 0 AS passed FROM ({' UNION ALL '.join(found)})"


REFERENCE_SQL = {"quality_scorecard": _reference_sql()}
