"""Scores, forecasts, the active base, customer versions and traced differences on made-up and given rows."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from starhouse.operators.silver import silver_sales
from starhouse.operators.star import fact_sales
from starhouse.operators.tracing import trace_sales_differences
from starhouse.plans.warehouse import warehouse_for
from starhouse.schemas import BRONZE


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture(scope="module")
def fact(spark):
    return warehouse_for(spark, data_dir("sf0.01")).star.fact_sales


def _ranked(table, score):
    """The area under the ROC curve of a column."""
    ranks = table[score].rank()
    yes = table["ordered_again"]
    return (ranks[yes].sum() - yes.sum() * (yes.sum() + 1) / 2) / (yes.sum() * (~yes).sum())


def test_faults_are_told_from_repairs(spark):
    # Made-up lines: SO1 is sound, SO2 is repaired, SO3 has a customer on two dimension rows; the others get one fault each.
    lines = [(f"SO{i}", "P1", 7 if i == 3 else 1, 20200101, 20200102, 20200103, None if i == 2 else 10, 1, 10) for i in (1, 2, 3, 4, 5, 5, 6, 7)]
    bronze = spark.createDataFrame(lines, BRONZE["crm_sales_details"])
    products = spark.createDataFrame([(1, "P1")], "product_key long, product_number string")
    customers = spark.createDataFrame([(1, 1), (2, 7), (3, 7)], "customer_key long, customer_id long")
    silver = silver_sales(bronze)
    fact = fact_sales(silver, products, customers)
    assert rows(trace_sales_differences(bronze, silver, fact, products, customers)) == [("SO2", 1, 1, 1, 0, 10, 10, 1, True), ("SO3", 1, 1, 2, 10, 10, 20, 0, True)]
    damaged = silver.where("sls_ord_num <> 'SO4'").withColumn("sls_quantity", F.when(F.col("sls_ord_num") == "SO6", 2).otherwise(F.col("sls_quantity")))
    twice = fact.union(fact.where("order_number = 'SO5'")).withColumn("customer_key", F.when(F.col("order_number") == "SO7", 2).otherwise(F.col("customer_key")))
    found = {r["order_number"]: r["explained"] for r in trace_sales_differences(bronze, damaged, twice, products, customers).collect()}
    assert found == {"SO2": True, "SO3": True, "SO4": False, "SO5": False, "SO6": False, "SO7": False}


def test_sound_tables_are_traced_without_shuffling_their_lines_again(spark):
    bronze = spark.createDataFrame([("SO1", "P1", 1, 20200101, 20200102, 20200103, 10, 1, 10), ("SO2", "P1", None, 0, 1, 20200103, None, 1, 10)], BRONZE["crm_sales_details"])
    products = spark.createDataFrame([(1, "P1")], "product_key long, product_number string")
    customers = spark.createDataFrame([(1, 1)], "customer_key long, customer_id long")
    fact = fact_sales(silver_sales(bronze), products, customers)
    found = trace_sales_differences(bronze, silver_sales(bronze), fact.localCheckpoint(), products, customers)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert "xxhash64" not in plan and "Join" not in plan, plan
    assert rows(found) == [("SO2", 1, 1, 1, 0, 10, 10, 1, True)]
