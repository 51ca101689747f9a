"""Column expressions against brute-force Python versions, over many generated values in one Spark job each."""

import random
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal

from starhouse.functions import exprs

RNG = random.Random(20250101)


def python_date(v):
    if v is None or v <= 0 or len(str(v)) != 8:
        return None
    try:
        return date(v // 10000, v // 100 % 100, v % 100)
    except ValueError:
        return None


def test_integer_dates_match_python(spark):
    values = [RNG.randint(19000101, 20991231) for _ in range(3000)]
    values += [RNG.randint(-99999999, 99999999) for _ in range(1000)]
    values += [0, None, 20240229, 20230229, 20001231, 19000101, 99991231, 10000101, 9999999, 100000000]
    df = spark.createDataFrame([(v,) for v in values], "v int")
    got = [r[0] for r in df.select(exprs.yyyymmdd_to_date("v")).collect()]
    assert got == [python_date(v) for v in values]


def test_money_ratio_rounds_half_away_from_zero(spark):
    pairs = [(RNG.randint(-10**12, 10**12), RNG.choice([1, 2, 3, 7, 8, 40, 400, 12345, -3])) for _ in range(2000)]
    pairs += [(5, 2), (-5, 2), (1, 8), (-1, 8), (3, 8), (0, 5), (7, 0), (None, 3), (3, None)]
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r[0] for r in df.select(exprs.money_ratio("n", "d")).collect()]

    def want(n, d):
        if n is None or d is None or d == 0:
            return None
        return (Decimal(n) / Decimal(d)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)

    assert got == [want(n, d) for n, d in pairs]


def test_percent_and_truncating_division(spark):
    pairs = [(RNG.randint(-10**9, 10**9), RNG.randint(-10**6, 10**6) or 1) for _ in range(2000)]
    df = spark.createDataFrame(pairs, "n long, d long")
    rows = df.select(exprs.percent_2dp("n", "d"), exprs.truncating_div("n", "d")).collect()
    for (n, d), (pct, q) in zip(pairs, rows):
        exact = (Decimal(100 * n) / Decimal(d)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        assert pct == float(exact)
        assert q == int(Decimal(n) / Decimal(d))  # int() of a Decimal truncates toward zero


def python_age(birth, ref):
    years = ref.year - birth.year
    try:
        anniversary = birth.replace(year=ref.year)
    except ValueError:  # 29 February in a common year is reached on 28 February
        anniversary = date(ref.year, 2, 28)
    return years - 1 if anniversary > ref else years


def test_month_difference_and_completed_age(spark):
    start = date(1920, 1, 1)
    pairs = []
    for _ in range(3000):
        a = start + timedelta(days=RNG.randint(0, 40000))
        b = a + timedelta(days=RNG.randint(0, 40000))
        pairs.append((a, b))
    pairs += [(date(2000, 2, 29), date(2013, 2, 28)), (date(2000, 2, 29), date(2013, 2, 27)),
              (date(2000, 2, 29), date(2016, 2, 29)), (date(2020, 1, 31), date(2020, 2, 1))]
    df = spark.createDataFrame(pairs, "a date, b date")
    rows = df.select(exprs.month_diff("a", "b"), exprs.completed_years("a", "b")).collect()
    for (a, b), (months, age) in zip(pairs, rows):
        assert months == 12 * (b.year - a.year) + b.month - a.month
        assert age == python_age(a, b)
