"""Hand-worked cases for the cleansing, star, report and analysis rules, on rows built here."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from starhouse.functions import exprs
from starhouse.operators import analytics, cleanse, measures, reports, silver, star
from starhouse.plans.warehouse import Star
from starhouse.schemas import BRONZE, GOLD


# Every row in this module (names, keys, amounts) is made up for the tests.


def raw(spark, feed, rows):
    return spark.createDataFrame(rows, BRONZE[feed])


@pytest.mark.parametrize(
    "s, q, p, want_s, want_p",
    [
        (20, 2, 10, 20, 10),
        (None, 2, 10, 20, 10),
        (25, 2, 10, 20, 10),
        (20, 2, -10, 20, 10),
        (20, 2, None, 20, 10),
        (25, 2, None, 25, 12),
        (20, 2, 0, 0, 10),
        (-20, 2, -10, 20, -10),
        (None, 2, -10, 20, None),
        (20, 0, None, 20, None),
    ],
)
def test_amount_repairs_read_the_raw_row(spark, s, q, p, want_s, want_p):
    df = raw(spark, "crm_sales_details", [("SO1", "P-1", 1, 20200101, 20200108, 20200113, s, q, p)])
    row = silver.silver_sales(df).first()
    assert (row["sls_sales"], row["sls_price"]) == (want_s, want_p)


def test_latest_customer_row_wins_and_null_ids_drop(spark):
    rows = [
        (1, "CU1", " Ann ", "Lee", "s", "f", date(2020, 1, 1)),
        (1, "CU1", "ANN", "LEE", "M", "M", date(2021, 1, 1)),
        (1, "CU1", "Old", "Row", "S", "F", None),
        (None, "CU2", "No", "Id", "S", "F", date(2022, 1, 1)),
    ]
    out = silver.silver_customers(raw(spark, "crm_cust_info", rows)).collect()
    assert len(out) == 1
    assert (out[0]["cst_firstname"], out[0]["cst_create_date"], out[0]["cst_marital_status"]) == (
        "ANN", date(2021, 1, 1), "Married")
    assert out[0]["dwh_create_date"] == datetime(2025, 1, 1)


def test_customer_names_trimmed_codes_decoded(spark):
    rows = [(7, "CU7 ", "  José ", " Ñúñez", " m ", "x", None)]
    out = silver.silver_customers(raw(spark, "crm_cust_info", rows)).first()
    assert (out["cst_key"], out["cst_firstname"], out["cst_lastname"]) == ("CU7 ", "José", "Ñúñez")
    assert (out["cst_marital_status"], out["cst_gndr"]) == ("Married", "n/a")


def test_product_key_split_and_validity_derived_before_split(spark):
    rows = [
        (1, "AB-CD-XY-123", "Bike", None, "r ", datetime(2019, 3, 1), datetime(2010, 1, 1)),
        (2, "AB-CD-XY-123", "Bike", 5, "x", datetime(2020, 3, 1), None),
        (3, "EF-GH-XY-123", "Other", 7, None, datetime(2019, 5, 1), None),
    ]
    out = {r["prd_id"]: r for r in silver.silver_products(raw(spark, "crm_prd_info", rows)).collect()}
    assert (out[1]["cat_id"], out[1]["prd_key"]) == ("AB_CD", "XY-123")
    assert out[1]["prd_end_dt"] == date(2020, 2, 29)
    assert out[2]["prd_end_dt"] is None
    assert out[3]["prd_end_dt"] is None  # another raw key, although the split number is the same
    assert (out[1]["prd_cost"], out[1]["prd_line"], out[3]["prd_line"]) == (0, "Road", "n/a")


@pytest.mark.parametrize("value, want", [(20200131, date(2020, 1, 31)), (0, None), (5489, None), (20200231, None),
                                         (None, None), (-2020010, None)])
def test_integer_dates(spark, value, want):
    df = spark.createDataFrame([(value,)], "d int")
    assert df.select(exprs.yyyymmdd_to_date("d").alias("d")).first()["d"] == want


def test_country_normalisation(spark):
    df = raw(spark, "erp_loc_a101", [("CU-1", " DE"), ("CU-2", "USA"), ("CU-3", " "), ("CU-4", None),
                                     ("CU-5", "Peru "), ("C-U-6", "us")])
    out = {r["cid"]: r["cntry"] for r in silver.silver_locations(df).collect()}
    assert out == {"CU1": "Germany", "CU2": "United States", "CU3": "n/a", "CU4": "n/a", "CU5": "Peru",
                   "CU6": "United States"}


def test_demographics_prefix_future_dates_gender(spark):
    df = raw(spark, "erp_cust_az12", [("NASCU1", date(2030, 1, 1), " female"), ("nasCU2", date(1910, 1, 1), "MALE "),
                                      ("CU3", None, "  "), ("CU4", date(1990, 1, 1), "Mx")])
    out = {r["cid"]: (r["bdate"], r["gen"]) for r in silver.silver_demographics(df).collect()}
    assert out == {"CU1": (None, "Female"), "CU2": (date(1910, 1, 1), "Male"), "CU3": (None, "n/a"),
                   "CU4": (date(1990, 1, 1), "n/a")}


def test_gender_resolution(spark):
    df = spark.createDataFrame([("Male", "Female"), ("n/a", "Female"), ("n/a", None)], "p string, f string")
    got = [r[0] for r in df.select(star.resolve_attribute(F.col("p"), F.col("f"))).collect()]
    assert got == ["Male", "Female", "n/a"]


def _fact(spark, rows):
    return spark.createDataFrame(rows, GOLD["fact_sales"])


def test_calendar_covers_whole_years(spark):
    fact = _fact(spark, [("SO1", 1, 1, date(2019, 12, 28), None, date(2020, 1, 9), 10, 1, 10)])
    cal = star.dim_date(fact)
    rows = cal.orderBy("full_date").collect()
    assert len(rows) == 731
    assert (rows[0]["full_date"], rows[-1]["full_date"]) == (date(2019, 1, 1), date(2020, 12, 31))
    first = rows[0]
    assert (first["date_key"], first["weekday_name"], first["weekday_number"], first["is_weekend"]) == (
        20190101, "Tuesday", 2, False)
    assert (first["month_name"], first["month_short"], first["year_month"]) == ("January", "Jan", "2019-01")
    assert star.dim_date(fact.limit(0)).count() == 0


@pytest.mark.parametrize("ref, want", [(date(2013, 2, 27), 12), (date(2013, 2, 28), 13)])
def test_completed_age_for_leap_day_birthday(spark, ref, want):
    df = spark.createDataFrame([(date(2000, 2, 29), ref)], "b date, r date")
    assert df.select(exprs.completed_years("b", "r")).first()[0] == want


def _star(spark, cust_rows, prod_rows, fact_rows):
    cust = spark.createDataFrame(cust_rows, GOLD["dim_customers"])
    prod = spark.createDataFrame(prod_rows, GOLD["dim_products"])
    fact = _fact(spark, fact_rows)
    return Star(cust, prod, fact, star.dim_date(fact))


def _cust(key, birth=None, country="Peru"):
    return (key, 100 + key, f"CU{key}", "First", "Last", country, "Single", "Female", birth, None)


def _prod(key, name, cost=10, category="Bikes"):
    return (key, 200 + key, f"P{key}", name, "AB_CD", category, "Road Bikes", "Yes", cost, "Road", date(2019, 1, 1))


@pytest.mark.parametrize("spend, segment", [(5000, "Regular"), (5001, "VIP")])
def test_customer_segment_boundaries(spark, spend, segment):
    s = _star(spark, [_cust(1)], [_prod(1, "Bike")],
              [("SO1", 1, 1, date(2019, 1, 31), None, None, spend - 1, 1, spend - 1),
               ("SO2", 1, 1, date(2020, 1, 1), None, None, 1, 1, 1)])
    row = reports.report_customers(s).first()
    assert (row["lifespan"], row["customer_segment"]) == (12, segment)


def test_report_kpis_round_half_away_from_zero(spark):
    s = _star(spark, [_cust(1, date(2000, 2, 29))], [_prod(1, "Bike")],
              [("SO1", 1, 1, date(2020, 1, 1), None, None, 10, 1, 10),
               ("SO2", 1, 1, date(2020, 3, 1), None, None, 10, 1, 10),
               ("SO3", 1, 1, date(2020, 4, 1), None, None, 5, 1, 5),
               ("SO4", 1, None, None, None, None, 1000, 1, 1000)])
    row = reports.report_customers(s).first()
    assert (row["total_sales"], row["total_orders"], row["lifespan"]) == (25, 3, 3)
    assert str(row["avg_order_value"]) == "8.33" and str(row["avg_monthly_spend"]) == "8.33"
    assert (row["age"], row["age_group"], row["customer_name"]) == (20, "20-29", "First Last")
    prod = reports.report_products(s).first()
    assert prod["avg_selling_price"] == 8.3 and str(prod["avg_order_revenue"]) == "8.33"


@pytest.mark.parametrize("sales, segment", [(9999, "Low-Performer"), (10000, "Mid-Range"), (50000, "Mid-Range"),
                                            (50001, "High-Performer")])
def test_product_segment_boundaries(spark, sales, segment):
    df = spark.createDataFrame([(sales,)], "s long")
    assert df.select(exprs.product_segment("s")).first()[0] == segment


def test_integer_mean_truncates(spark):
    prod = spark.createDataFrame([_prod(1, "a", 1), _prod(2, "b", 2), _prod(3, "c", -3, "Neg"), _prod(4, "d", -4, "Neg")],
                                 GOLD["dim_products"])
    got = {r["category"]: r["avg_cost"] for r in analytics.avg_cost_by_category(prod).collect()}
    assert got == {"Bikes": 1, "Neg": -3}


def test_cost_bands(spark):
    costs = [99, 100, 500, 1000, 1001, None]
    prod = spark.createDataFrame([_prod(i, str(i), c) for i, c in enumerate(costs, 1)], GOLD["dim_products"])
    got = {r["cost_range"]: r["total_products"] for r in analytics.cost_bands(prod).collect()}
    assert got == {"Below 100": 1, "100-500": 2, "500-1000": 1, "Above 1000": 2}


def test_previous_year_with_sales_against_calendar_year(spark):
    s = _star(spark, [_cust(1)], [_prod(1, "Bike")],
              [("SO1", 1, 1, date(2018, 5, 1), None, None, 100, 1, 100),
               ("SO2", 1, 1, date(2020, 5, 1), None, None, 300, 1, 300)])
    perf = {r["order_year"]: r for r in analytics.product_yearly_performance(s).collect()}
    assert (perf[2020]["py_sales"], perf[2020]["py_change"], perf[2018]["py_change"]) == (100, "Increase", "No Change")
    assert (perf[2020]["avg_sales"], perf[2020]["avg_change"]) == (200, "Above Avg")
    yoy = {r["calendar_year"]: r for r in measures.sales_yoy(s).collect()}
    assert yoy[2020]["sales_ly"] is None and yoy[2019]["sales_yoy_pct"] == -1.0


def test_top_products_cut_and_ranked_ties(spark):
    names = ["a", "b", "c", "d", "e", "f"]
    revenue = [60, 50, 40, 30, 20, 20]
    s = _star(spark, [_cust(1)], [_prod(i, n) for i, n in enumerate(names, 1)],
              [(f"SO{i}", i, 1, date(2020, 1, 1), None, None, r, 1, r) for i, r in enumerate(revenue, 1)])
    top = analytics.top_products(s, 5).collect()
    assert len(top) == 5 and sorted(r["total_revenue"] for r in top) == [20, 30, 40, 50, 60]
    ranked = analytics.ranked_products(s, 5).collect()
    assert len(ranked) == 6 and sorted(r["rank_products"] for r in ranked) == [1, 2, 3, 4, 5, 5]


def test_ranked_products_null_revenue_ranks_last(spark):
    s = _star(spark, [_cust(1)], [_prod(1, "a"), _prod(2, "b")],
              [("SO1", 1, 1, date(2020, 1, 1), None, None, 10, 1, 10),
               ("SO2", 2, 1, date(2020, 1, 1), None, None, None, 1, None)])
    ranked = {r["product_name"]: r["rank_products"] for r in analytics.ranked_products(s, 5).collect()}
    assert ranked == {"a": 1, "b": 2}


def test_month_difference_counts_boundaries(spark):
    df = spark.createDataFrame([(date(2020, 1, 31), date(2020, 2, 1))], "a date, b date")
    assert df.select(exprs.month_diff("a", "b")).first()[0] == 1


def test_decode_is_case_and_space_insensitive(spark):
    df = spark.createDataFrame([(" t ",), ("S",), ("q",), (None,)], "c string")
    got = [r[0] for r in df.select(cleanse.decode("c", cleanse.PRODUCT_LINE)).collect()]
    assert got == ["Touring", "Other Sales", "n/a", "n/a"]


def _sliced_star(spark):
    custs = [_cust(1, country="Peru"), _cust(2, country="Chile"), _cust(3, country=None)]
    prods = [_prod(1, "Bike", 10, "Bikes"), _prod(2, "Helmet", 5, "Gear")]
    facts = [("SO1", 1, 1, date(2022, 12, 1), None, None, 100, 1, 100),
             ("SO2", 2, 1, date(2023, 1, 5), None, None, 30, 2, 15),
             ("SO3", 1, 2, date(2023, 2, 1), None, None, 200, 2, 100),
             ("SO4", 1, 3, date(2023, 2, 1), None, None, 50, 1, 50),
             ("SO5", 2, None, None, None, None, 7, 1, 7)]
    return _star(spark, custs, prods, facts)


def test_slicers_filter_through_the_dimensions(spark):
    s = _sliced_star(spark)
    core = {r["order_year"]: r for r in measures.core_measures(s, ["order_year"], {"country": "Peru"}).collect()}
    assert {y: r["total_sales"] for y, r in core.items()} == {2022: 100, 2023: 30}
    gear = measures.core_measures(s, ["order_year"], {"category": "Gear", "order_year": 2023}).collect()
    assert [(r["order_year"], r["total_sales"], r["total_orders"]) for r in gear] == [(2023, 30, 1)]
    share = {r["country"]: r["sales_pct_of_total"] for r in measures.sales_share(s, "country", {"order_year": 2023}).collect()}
    assert share == {"Peru": 30 / 280, "Chile": 200 / 280, None: 50 / 280}
    lines = measures.sliced_sales(s, {"order_year": 2023, "country": "Peru"}).collect()
    assert [r["order_number"] for r in lines] == ["SO2"]


def test_time_measures_look_past_the_date_slicer(spark):
    s = _sliced_star(spark)
    ytd = {r["year_month"]: (r["total_sales"], r["sales_ytd"]) for r in measures.sales_ytd(s, {"order_year": 2023}).collect()}
    assert len(ytd) == 12 and ytd["2023-02"] == (250, 280)
    mom = {r["year_month"]: r for r in measures.sales_mom(s, {"order_year": 2023, "country": "Peru"}).collect()}
    # the previous month lies outside the year slicer and still counts
    assert (mom["2023-01"]["total_sales"], mom["2023-01"]["sales_prev_month"]) == (30, 100)
    assert mom["2023-01"]["sales_mom_pct"] == -0.7 and mom["2023-02"]["sales_mom_pct"] == -1.0
    cum = {r["year_month"]: r["cumulative_sales"] for r in measures.cumulative_sales(s, {"order_year": 2023}).collect()}
    assert cum["2023-01"] == 130 and cum["2023-12"] == 380
    yoy = {r["calendar_year"]: r for r in measures.sales_yoy(s, {"order_year": 2023}).collect()}
    assert list(yoy) == [2023] and yoy[2023]["sales_ly"] == 100 and yoy[2023]["sales_yoy_pct"] == 1.8


def test_order_detail_by_product(spark):
    s = _sliced_star(spark)
    lines = measures.order_detail(s, None, "P2").collect()
    assert sorted(r["order_number"] for r in lines) == ["SO2", "SO5"]
    assert {r["order_number"]: r["month_sales"] for r in lines} == {"SO2": 30, "SO5": None}


def test_executive_overview_levels_and_slicers(spark):
    s = _sliced_star(spark)
    rows = measures.executive_overview(s).collect()
    total = [r for r in rows if r["level"] == "total"][0]
    assert (total["total_sales"], total["total_orders"], total["total_customers"]) == (387, 5, 3)
    by_cat = {r["category"]: r["total_sales"] for r in rows if r["level"] == "category"}
    assert by_cat == {"Bikes": 350, "Gear": 37}
    peru = [r for r in measures.executive_overview(s, {"country": "Peru"}).collect() if r["level"] == "total"][0]
    assert (peru["total_sales"], peru["total_orders"]) == (130, 2)


def test_core_measures_by_attribute_keeps_distinct_counts(spark):
    s = _sliced_star(spark)
    got = {(r["order_year"], r["category"]): (r["total_sales"], r["total_orders"], r["total_customers"])
           for r in measures.core_measures(s, ["order_year", "category"]).collect()}
    assert got == {(2022, "Bikes"): (100, 1, 1), (2023, "Bikes"): (250, 2, 2), (2023, "Gear"): (30, 1, 1),
                   (None, "Gear"): (7, 1, 0)}


def test_time_measures_per_group(spark):
    s = _sliced_star(spark)
    ytd = {(r["category"], r["year_month"]): (r["total_sales"], r["sales_ytd"])
           for r in measures.sales_ytd(s, by=["category"]).collect()}
    assert len(ytd) == 2 * 24
    assert ytd[("Bikes", "2023-02")] == (250, 250) and ytd[("Gear", "2023-02")] == (None, 30)
    yoy = {(r["category"], r["calendar_year"]): r["sales_yoy_pct"] for r in measures.sales_yoy(s, by=["category"]).collect()}
    assert yoy[("Bikes", 2023)] == 1.5 and yoy[("Gear", 2023)] is None
    cum = {(r["category"], r["year_month"]): r["cumulative_sales"]
           for r in measures.cumulative_sales(s, by=["category"]).collect()}
    assert cum[("Bikes", "2023-12")] == 350 and cum[("Gear", "2022-12")] is None
    yearly = {r["calendar_year"]: r["sales_by_order_date"]
              for r in measures.sales_by_date_role(s, "order_date", "year").collect()}
    assert yearly == {2022: 100, 2023: 280}


def test_customer_and_product_cards_per_group(spark):
    s = _sliced_star(spark)
    per = {r["category"]: (r["avg_sales_per_customer"], r["first_order_date"])
           for r in measures.sales_per_customer(s, by=["category"]).collect()}
    assert per == {"Bikes": (350 / 3, date(2022, 12, 1)), "Gear": (37 / 1, date(2023, 1, 5))}
    cover = {r["category"]: (r["total_products"], r["products_sold"])
             for r in measures.product_coverage(s, {"country": "Chile"}, ["category"]).collect()}
    assert cover == {"Bikes": (1, 1), "Gear": (1, 0)}
    rep = {r["country"]: (r["total_customers"], r["repeat_customers"])
           for r in measures.repeat_customers(s, by=["country"]).collect()}
    assert rep == {"Peru": (1, 1), "Chile": (1, 0), None: (1, 0)}


def test_strict_dates_fail_on_impossible_eight_digit_values(spark):
    rows = [("SO1", "P1", 1, 20200231, 0, None, 10, 1, 10)]
    df = raw(spark, "crm_sales_details", rows)
    assert silver.silver_sales(df).first()["sls_order_dt"] is None
    with pytest.raises(Exception, match="no calendar date"):
        silver.silver_sales(df, strict_dates=True).collect()
    ok = raw(spark, "crm_sales_details", [("SO1", "P1", 1, 20200131, 0, 5489, 10, 1, 10)])
    row = silver.silver_sales(ok, strict_dates=True).first()
    assert (row["sls_order_dt"], row["sls_ship_dt"], row["sls_due_dt"]) == (date(2020, 1, 31), None, None)


def test_yoy_can_skip_partial_years(spark):
    s = _sliced_star(spark)
    plain = {r["calendar_year"]: r["sales_yoy_pct"] for r in measures.sales_yoy(s).collect()}
    full = {r["calendar_year"]: r["sales_yoy_pct"] for r in measures.sales_yoy(s, full_years_only=True).collect()}
    assert plain[2023] == 1.8 and full[2023] is None  # 2022 starts in December, 2023 stops in February


def test_time_measures_take_quarters_years_and_groups(spark):
    s = _sliced_star(spark)
    ytd = {(r["category"], r["year_quarter"]): (r["total_sales"], r["sales_ytd"]) for r in measures.sales_ytd(s, by=["category"], grain="quarter").collect()}
    assert len(ytd) == 2 * 8
    assert ytd[("Bikes", "2023-Q1")] == (250, 250) and ytd[("Gear", "2023-Q4")] == (None, 30) and ytd[("Bikes", "2022-Q4")] == (100, 100)
    cum = {(r["country"], r["calendar_year"]): r["cumulative_sales"] for r in measures.cumulative_sales(s, by=["country"], grain="year").collect()}
    assert cum == {("Peru", 2022): 100, ("Peru", 2023): 130, ("Chile", 2022): None, ("Chile", 2023): 200, (None, 2022): None, (None, 2023): 50}
    yoy = {r["year_quarter"]: (r["total_sales"], r["sales_ly"], r["sales_yoy_pct"]) for r in measures.sales_yoy(s, {"country": "Peru"}, grain="quarter").collect()}
    assert yoy["2023-Q4"] == (None, 100, -1.0) and yoy["2023-Q1"] == (30, None, None)
    full = {r["year_month"]: r["sales_yoy_pct"] for r in measures.sales_yoy(s, grain="month", full_years_only=True).collect()}
    assert full["2023-12"] == -1.0  # December 2022 is covered from its first day on
    with pytest.raises(ValueError, match="grain"):
        measures.sales_ytd(s, grain="week")


def test_the_year_slicer_takes_several_years(spark):
    s = _sliced_star(spark)
    both = measures.core_measures(s, ["order_year"], {"order_year": [2022, 2023]}).collect()
    assert {r["order_year"]: r["total_sales"] for r in both} == {2022: 100, 2023: 280}
    assert len(measures.sales_ytd(s, {"order_year": [2022, 2023]}).collect()) == 24
    assert [r["order_number"] for r in measures.sliced_sales(s, {"order_year": (2022,)}).collect()] == ["SO1"]
    assert measures.sliced_sales(s, {"order_year": []}).count() == 0


def test_overview_counts_orders_and_customers_once_per_group(spark):
    custs = [_cust(1, country="Peru"), _cust(2, country="Chile"), _cust(3, country=None)]
    prods = [_prod(1, "Bike", 10, "Bikes"), _prod(2, "Helmet", 5, "Gear")]
    may, june = date(2023, 5, 1), date(2023, 6, 1)
    # One order with lines of two months, categories and customers, a line without customer, and one without order number or date.
    facts = [("SO1", 1, 1, may, None, None, 10, 1, 10), ("SO1", 1, 1, may, None, None, 10, 1, 10), ("SO1", 2, 2, june, None, None, 5, 1, 5),
             ("SO2", 2, 1, june, None, None, 5, 1, 5), ("SO3", 2, None, june, None, None, None, 1, 5), (None, 1, 3, None, None, None, 10, 1, 10)]
    rows = {(r["level"], r["year_month"] or r["category"] or r["country"]): tuple(r)[4:]
            for r in measures.executive_overview(_star(spark, custs, prods, facts)).collect()}
    assert rows == {
        ("total", None): (40, 6, 3, 3),
        ("month", "2023-05"): (20, 2, 1, 1), ("month", "2023-06"): (10, 3, 3, 2), ("month", None): (10, 1, 0, 1),
        ("category", "Bikes"): (30, 3, 1, 2), ("category", "Gear"): (10, 3, 3, 2),
        ("country", "Peru"): (25, 3, 2, 1), ("country", "Chile"): (5, 1, 1, 1), ("country", None): (10, 2, 1, 1)}
