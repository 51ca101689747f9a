"""Hand-worked cases for the analyses across tables. All rows are made up for the tests."""

from datetime import date

import pytest

from starhouse.operators import insights, star
from starhouse.plans.warehouse import Star
from starhouse.schemas import GOLD, SILVER


@pytest.fixture(scope="module")
def shop(spark):
    customers = [(k, 100 + k, f"CU{k}", "First", "Last", country, "Single", "Female", None, None)
                 for k, country in enumerate(("Peru", "Chile", "Cuba"), 1)]
    products = [(k, 200 + k, f"P{k}", f"Bike {k}", "AB_CD", "Bikes", "Road Bikes", "Yes", 8, "Road", date(2019, 1, 1)) for k in (1, 2, 3)]
    lines = [
        ("SO1", 1, 1, date(2020, 1, 31), None, None, 100, 10, 10), ("SO1", 2, 1, date(2020, 1, 31), None, None, 50, 5, 10),
        ("SO1", 2, 1, date(2020, 1, 31), None, None, 50, 5, 10), ("SO2", 1, 2, date(2021, 1, 1), None, None, 300, 30, 10),
        ("SO3", 3, 3, date(2021, 3, 1), None, None, 1000, 1, 1000), ("SO4", 1, 2, None, None, None, 7, 1, 7),
        ("SO5", None, 2, date(2021, 3, 1), None, None, None, 1, None),
    ]
    fact = spark.createDataFrame(lines, GOLD["fact_sales"])
    return Star(spark.createDataFrame(customers, GOLD["dim_customers"]), spark.createDataFrame(products, GOLD["dim_products"]),
                fact, star.dim_date(fact))


def test_growth_looks_past_the_year_slicer_and_takes_lists(shop):
    got = {(r["grain"], r["period_start"]): r for r in insights.sales_growth(shop, {"country": ["Peru", "Chile"]}, [2021]).collect()}
    assert len(got) == 12 + 4 + 1
    year, march = got["year", date(2021, 1, 1)], got["month", date(2021, 3, 1)]
    assert (year["total_sales"], year["total_orders"], year["sales_ly"], year["sales_yoy_pct"], year["orders_yoy_pct"]) == (300, 2, 200, 0.5, 1.0)
    assert (year["avg_order_value"], year["sales_ytd"], year["cumulative_sales"]) == (150.0, 300, 500)
    assert (march["total_sales"], march["total_orders"], march["sales_yoy_pct"], march["sales_ytd"]) == (None, 1, None, 300)


def test_a_product_counts_once_per_order(shop):
    assert [tuple(r) for r in insights.products_bought_together(shop.fact_sales).collect()] == [(1, 2, 1, 3, 1, 1 / 3, 1.0, 4 / 3)]


def test_margin_uses_the_cost_of_the_day(spark, shop):
    versions = spark.createDataFrame([
        (1, "AB_CD", "P1", "Bike", 5, "Road", date(2019, 1, 1), date(2020, 12, 31), None),
        (2, "AB_CD", "P1", "Bike", 8, "Road", date(2021, 1, 1), None, None),
        (3, "AB_CD", "P2", "Bike", 9, "Road", date(2020, 2, 1), None, None),
    ], SILVER["crm_prd_info"])
    got = {(r["category"], r["order_year"]): tuple(r)[2:] for r in insights.historical_margin(shop, versions).collect()}
    assert got == {
        ("Bikes", 2020): (200, 100, 50, 80, 0.5, 0.2),
        ("Bikes", 2021): (1300, 300, 240, 240, 0.2, 0.2),
        ("Bikes", None): (7, None, None, None, None, None),
        (None, 2021): (None, None, None, None, None, None),
    }


def test_customer_sources_with_gaps_repeats_and_conflicts(spark):
    crm = spark.createDataFrame([(i, k, None, None, None, "Male", None, None) for i, k in enumerate(("CU1", "cu2 ", "CU3", None))],
                                SILVER["crm_cust_info"])
    demo = spark.createDataFrame([("CU1", None, "Male", None), ("CU2", date(1990, 1, 1), "Female", None), ("CU2", date(1991, 1, 1), "n/a", None),
                                  ("CU4", None, None, None)], SILVER["erp_cust_az12"])
    loc = spark.createDataFrame([("CU1", "Peru", None), ("CU2", "Peru", None), ("CU2", "n/a", None)], SILVER["erp_loc_a101"])
    got = sorted(tuple(r) for r in insights.match_customer_sources(crm, demo, loc).collect())
    assert got == [("CU2", 1, 2, 2, True, True, False, 4), ("CU3", 1, 0, 0, False, False, False, 1), ("CU4", 0, 1, 0, False, False, False, 0)]
