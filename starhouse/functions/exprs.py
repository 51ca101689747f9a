"""Column expressions shared by the cleansing, star, report and analysis jobs.

Everything here is a built-in Spark expression, so it stays inside whole-stage
code generation. The helpers encode the warehouse's arithmetic conventions:
integer means truncate toward zero, month differences count month boundaries,
and two-decimal KPIs round half away from zero exactly, in integers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def match_key(c: ColumnOrName) -> Column:
    """Join key that ignores case and trailing spaces, as the source systems compare keys."""
    return F.upper(F.rtrim(col(c)))


def code_of(c: ColumnOrName) -> Column:
    """A code value compared after trimming and ignoring case."""
    return F.upper(F.trim(col(c)))


def decode(c: ColumnOrName, mapping: dict[str, str], default: str = "n/a") -> Column:
    """Map a code (trimmed, any case) to its label; anything else, NULL included, gives `default`."""
    key = code_of(c)
    out: Column | None = None
    for code, label in mapping.items():
        cond = key == F.lit(code.upper())
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return F.lit(default) if out is None else out.otherwise(F.lit(default))


def month_diff(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Month boundaries crossed from `start` to `end`: 31 January to 1 February is 1."""
    s, e = col(start), col(end)
    return ((F.year(e) - F.year(s)) * 12 + F.month(e) - F.month(s)).cast("int")


def truncating_div(num: ColumnOrName, den: ColumnOrName) -> Column:
    """Integer division truncated toward zero; NULL for a zero or NULL divisor."""
    d = col(den).cast("long")
    return F.call_function("div", col(num).cast("long"), F.nullif(d, F.lit(0).cast("long")))


def int_mean(c: ColumnOrName) -> Column:
    """Aggregate: sum of non-NULL values divided by their count, truncated toward zero."""
    v = col(c).cast("long")
    return truncating_div(F.sum(v), F.count(v))


def ratio(num: ColumnOrName, den: ColumnOrName) -> Column:
    """Real ratio; NULL when the divisor is zero or NULL."""
    return F.try_divide(col(num).cast("double"), F.nullif(col(den).cast("double"), F.lit(0.0)))


def _rounded_units(num: ColumnOrName, den: ColumnOrName, scale: int) -> Column:
    """num / den * scale rounded half away from zero, computed exactly.

    For |n| and |d| > 0 the rounded quotient is (2*scale*|n| + |d|) div (2*|d|);
    the sign is restored afterwards. The intermediate products run in 38-digit
    decimals, so warehouse-wide totals cannot overflow. NULL for a zero or NULL divisor.
    """
    n, d = col(num), col(den)
    an, ad = F.abs(n).cast("decimal(38,0)"), F.abs(d).cast("decimal(38,0)")
    units = F.call_function("div", F.lit(2 * scale).cast("decimal(38,0)") * an + ad,
                            F.nullif(F.lit(2).cast("decimal(38,0)") * ad, F.lit(0).cast("decimal(38,0)")))
    return units.cast("long") * (F.signum(n) * F.signum(d)).cast("long")


def money_ratio(num: ColumnOrName, den: ColumnOrName) -> Column:
    """num / den as DECIMAL(18,2), rounded half away from zero; NULL for a zero or NULL divisor."""
    cents = _rounded_units(num, den, 100)
    return (cents.cast("decimal(18,0)") / F.lit(100)).cast("decimal(18,2)")


def percent_2dp(num: ColumnOrName, den: ColumnOrName) -> Column:
    """100 * num / den rounded half away from zero to 2 decimals, as a double."""
    hundredths = _rounded_units(col(num).cast("decimal(38,0)") * 100, den, 100)
    return hundredths.cast("double") / F.lit(100.0)


def completed_years(birth: ColumnOrName, ref: ColumnOrName) -> Column:
    """Completed years from `birth` to `ref`; a 29 February birthday is reached on 28 February."""
    b, r = col(birth), col(ref)
    years = F.year(r) - F.year(b)
    return F.when(
        F.add_months(b, (years * 12).cast("int")) > r, years - 1
    ).otherwise(years).cast("int")


def age_group(age: ColumnOrName, unknown: str = "n/a") -> Column:
    a = col(age)
    return (
        F.when(a.isNull(), F.lit(unknown))
        .when(a < 20, F.lit("Under 20"))
        .when(a < 30, F.lit("20-29"))
        .when(a < 40, F.lit("30-39"))
        .when(a < 50, F.lit("40-49"))
        .otherwise(F.lit("50 and above"))
    )


def customer_segment(lifespan: ColumnOrName, sales: ColumnOrName, months: int = 12, spend: int = 5000) -> Column:
    """VIP and Regular need `months` of lifespan; VIP also spends over `spend`. Otherwise New."""
    life, s = col(lifespan), col(sales)
    return (
        F.when((life >= months) & (s > spend), F.lit("VIP"))
        .when((life >= months) & (s <= spend), F.lit("Regular"))
        .otherwise(F.lit("New"))
    )


def product_segment(sales: ColumnOrName, high: int = 50000, mid: int = 10000) -> Column:
    s = col(sales)
    return (
        F.when(s > high, F.lit("High-Performer"))
        .when(s >= mid, F.lit("Mid-Range"))
        .otherwise(F.lit("Low-Performer"))
    )


def full_name(first: ColumnOrName, last: ColumnOrName) -> Column:
    """First and last name joined by a space; a NULL part counts as empty."""
    return F.concat(F.coalesce(col(first), F.lit("")), F.lit(" "), F.coalesce(col(last), F.lit("")))


def yyyymmdd_to_date(c: ColumnOrName) -> Column:
    """An integer yyyyMMdd date; 0, NULL, a text other than 8 characters or an impossible date give NULL.

    Parsed with integer arithmetic rather than a text pattern: the year, month
    and day are split off, the month and day are checked against the calendar
    (the day against the month's last day), and only then is the date built.
    """
    v = col(c).cast("int")
    year, month, day = F.call_function("div", v, F.lit(10000)), F.call_function("div", v, F.lit(100)) % 100, v % 100
    plausible = v.between(10000000, 99999999) & month.between(1, 12) & day.between(1, 31)
    first = F.make_date(year, month, F.lit(1))
    return F.when(plausible, F.when(day <= F.dayofmonth(F.last_day(first)), F.date_add(first, (day - 1).cast("int"))))


def date_key(c: ColumnOrName) -> Column:
    """A date as the integer yyyyMMdd."""
    d = col(c)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def row_hash(*cols: ColumnOrName) -> Column:
    """A 64-bit hash of these columns; NULLs count as values of their own."""
    values = [col(c) for c in cols]
    return F.xxhash64(*values, *[v.isNull() for v in values])


def content_sums(*cols: ColumnOrName) -> list[Column]:
    """Aggregates `lines`, `low` and `high` that tell two sets of rows apart, counting repeats and ignoring order.

    The two sums hold both halves of every row's `row_hash`, so they can be
    added up over parts of a table.
    """
    row = row_hash(*cols)
    return [F.count(F.lit(1)).alias("lines"), F.coalesce(F.sum(row.bitwiseAND(F.lit(0xFFFFFFFF))), F.lit(0)).alias("low"),
            F.coalesce(F.sum(F.shiftrightunsigned(row, 32)), F.lit(0)).alias("high")]
