"""Each check finds a fault planted in rows built here, and passes the same rows without it."""

from datetime import date

from starhouse.operators import quality as Q
from starhouse.operators import star as S
from starhouse.plans.warehouse import Star
from starhouse.schemas import GOLD, SILVER


# Every row in this module (names, keys, amounts) is made up for the tests.


def _cust(key, cid, first="Ann", last="Lee"):
    return (key, cid, f"CU{cid}", first, last, "Peru", "Single", "Female", date(1990, 1, 1), None)


def _prod(key, number, cost=10):
    return (key, key, number, "Bike", "AB_CD", "Bikes", "Road", "Yes", cost, "Road", date(2019, 1, 1))


def _fact(order_date, ck=1, pk=1):
    return ("SO1", pk, ck, order_date, None, None, 10, 1, 10)


def _star(spark, custs, prods, facts):
    fact = spark.createDataFrame(facts, GOLD["fact_sales"])
    return Star(spark.createDataFrame(custs, GOLD["dim_customers"]), spark.createDataFrame(prods, GOLD["dim_products"]),
                fact, S.dim_date(fact))


def test_primary_key_finds_null_and_repeated_ids(spark):
    rows = [(1, "CU1", "A", "B", "Single", "Female", None, None), (1, "CU1", "A", "B", "Single", "Female", None, None),
            (None, "CU9", "A", "B", "Single", "Female", None, None), (2, "CU2", "A", "B", "Single", "Female", None, None)]
    df = spark.createDataFrame(rows, SILVER["crm_cust_info"])
    got = {(r["key_value"], r["occurrences"]) for r in Q.check_primary_key(df, "cst_id", "crm_cust_info").collect()}
    assert got == {(1, 2), (None, 1)}
    assert Q.check_primary_key(df.where("cst_id = 2"), "cst_id", "crm_cust_info").count() == 0


def test_non_negative_cost(spark):
    rows = [(1, "AB_CD", "P1", "x", -5, "Road", date(2020, 1, 1), None, None),
            (2, "AB_CD", "P2", "x", 0, "Road", date(2020, 1, 1), None, None),
            (3, "AB_CD", "P3", "x", None, "Road", date(2020, 1, 1), None, None)]
    df = spark.createDataFrame(rows, SILVER["crm_prd_info"])
    assert sorted(r["prd_id"] for r in Q.check_non_negative(df).collect()) == [1, 3]


def test_whitespace_flags_either_end(spark):
    df = spark.createDataFrame([("a ",), (" b",), ("c",), (None,), ("d e",)], "v string")
    got = sorted(r["value"] for r in Q.check_whitespace(df, ["v"], "t").collect())
    assert got == [" b", "a "]


def test_surrogate_and_business_keys(spark):
    clean = _star(spark, [_cust(1, 10), _cust(2, 11)], [_prod(1, "P1"), _prod(2, "P2")], [_fact(date(2020, 1, 1))])
    assert Q.check_surrogate_keys(clean).count() == 0
    assert Q.check_business_keys(clean).count() == 0
    dirty = _star(spark, [_cust(1, 10), _cust(1, 11), _cust(3, 11)], [_prod(1, "P1"), _prod(2, "P1")],
                  [_fact(date(2020, 1, 1))])
    assert {(r["table_name"], r["key_value"]) for r in Q.check_surrogate_keys(dirty).collect()} == {("dim_customers", 1)}
    assert {(r["table_name"], r["business_key"], r["occurrences"]) for r in Q.check_business_keys(dirty).collect()} == {
        ("dim_customers", "11", 2), ("dim_products", "P1", 2)}


def test_orphan_facts_and_calendar_coverage(spark):
    s = _star(spark, [_cust(1, 10)], [_prod(1, "P1")],
              [_fact(date(2020, 1, 1)), _fact(date(2020, 1, 2), ck=None), _fact(None, pk=7)])
    assert Q.check_orphan_facts(s).count() == 2
    assert Q.check_calendar_coverage(s.fact_sales, s.dim_date).first()["missing_dates"] == 0
    short = s.dim_date.where("full_date <> DATE'2020-01-02'")
    assert Q.check_calendar_coverage(s.fact_sales, short).first()["missing_dates"] == 1


def test_encoding_mark(spark):
    # Made-up names for the test: one decoded with the wrong code page, one correct.
    s = _star(spark, [_cust(1, 10, "Ren├®", "Dupont"), _cust(2, 11, "René", "Müller")], [_prod(1, "P1")],
              [_fact(date(2020, 1, 1))])
    assert [r["customer_id"] for r in Q.check_encoding(s.dim_customers).collect()] == [10]
    assert Q.find_customer_name(s.dim_customers, "Müller").count() == 1


def test_declared_schema(spark):
    long_name = "x" * 51
    s = _star(spark, [_cust(1, 10, long_name)], [_prod(1, "P1")], [_fact(date(2020, 1, 1))])
    got = {(r["table_name"], r["column_name"]): (r["over_length"], r["nulls_in_required"])
           for r in Q.check_declared_schema(s).collect()}
    assert got[("dim_customers", "first_name")] == (1, 0)
    assert got[("dim_customers", "customer_key")] == (0, 0)
    assert sum(o + n for o, n in got.values()) == 1
    assert len(got) == len(GOLD["dim_customers"].fields) + len(GOLD["dim_products"].fields) + len(GOLD["fact_sales"].fields)


def test_int_dates_and_sales_consistency(spark):
    raw = spark.createDataFrame([(0,), (2020010,), (20990101,), (20200101,), (None,), (-20200101,)], "sls_due_dt int")
    assert sorted((r[0] is None, r[0] or 0) for r in Q.check_int_dates(raw).collect()) == [
        (False, -20200101), (False, 2020010), (False, 20990101), (True, 0)]
    sales = spark.createDataFrame([(20, 2, 10), (20, 2, 10), (25, 2, 10), (20, 0, None)],
                                  "sls_sales long, sls_quantity long, sls_price long")
    assert Q.check_sales_consistency(sales).count() == 2


def test_birthdate_range_keeps_stated_bounds(spark):
    demo = spark.createDataFrame([(date(1923, 12, 31),), (date(1924, 1, 1),), (date(2025, 1, 1),), (None,)], "bdate date")
    assert [r["bdate"] for r in Q.check_birthdate_range(demo).collect()] == [date(1923, 12, 31)]


def test_reconcile_layers_differences(spark):
    silver = spark.createDataFrame([(10,), (20,)], "sls_sales long")
    fact = spark.createDataFrame([(10,), (20,), (20,)], "sales_amount long")
    row = Q.reconcile_layers(silver, fact).first()
    assert (row["row_difference"], row["sales_difference"]) == (1, 20)
