"""Column expressions shared by the jobs.

All are built-in Spark SQL expressions, so they stay inside whole-stage code
generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text shapes accepted for dates: ISO day with an optional time of day, or a
# day-first slash date. Anything else (including impossible days) reads as null.
TIME_OF_DAY = r"^([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,9})?)?\z"
PERIOD = r"^\d{4}-(0[1-9]|1[0-2])\z"
# A decimal number written as text (sign, digits, optional fraction and exponent).
DECIMAL_TEXT = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"
# White space trimmed from keys: space, tab, line feed, carriage return, form feed, vertical tab.
EDGE_SPACE_CHARS = " \t\n\r\f\u000b"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN is not null in Spark; the jobs treat it as missing."""
    c = col_of(c)
    return F.when(~F.isnan(c), c)


def strip_space(c: str | Column) -> Column:
    """Remove leading and trailing white space, tabs and line breaks included."""
    return F.btrim(col_of(c), F.lit(EDGE_SPACE_CHARS))


def parse_day(c: str | Column) -> Column:
    """Lenient date parse: ``YYYY-MM-DD[ hh:mm[:ss[.f]]]`` or ``DD/MM/YYYY``; else null.

    Pattern-based parsing is strict (exact widths, real calendar days), so a
    regular expression is only needed for the rare values with a time of day.
    """
    c = col_of(c)
    day = F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd")
    with_time = (F.substring(c, 11, 1) == " ") & F.substring(c, 12, 40).rlike(TIME_OF_DAY)
    iso = F.when((F.length(c) == 10) | with_time, day)
    return F.coalesce(iso, F.try_to_date(c, "dd/MM/yyyy"))


def valid_period(c: str | Column) -> Column:
    """The period text when it reads as ``YYYY-MM`` with month 01-12, else null."""
    c = col_of(c)
    return F.when(c.rlike(PERIOD), c)


def period_start(c: str | Column) -> Column:
    """First day of a ``YYYY-MM`` period, null when the text is not a valid period."""
    return F.try_to_date(F.concat(valid_period(c), F.lit("-01")), "yyyy-MM-dd")


def safe_ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator; null when either is null or the denominator is 0."""
    return F.try_divide(col_of(numerator), col_of(denominator))


def change_pct(change: str | Column, previous: str | Column) -> Column:
    """Change over the previous forecast: 0.0 without a usable previous value."""
    change, previous = col_of(change), col_of(previous)
    return F.when(previous.isNull() | (previous == 0), F.lit(0.0)).otherwise(
        F.try_divide(change, previous)
    )


def payment_days(terms: str | Column) -> Column:
    """First run of decimal digits in the payment terms as an integer, else null."""
    digits = F.regexp_extract(col_of(terms), r"(\d+)", 1)
    return F.when(digits != "", digits.try_cast("int"))


def yes_no(c: str | Column) -> Column:
    """1 for exactly ``Yes``, 0 for exactly ``No``, null otherwise."""
    c = col_of(c)
    return F.when(c == "Yes", F.lit(1)).when(c == "No", F.lit(0)).cast("int")


def clip01(c: str | Column) -> Column:
    """Limit to [0, 1], keeping null as null (least/greatest would skip it)."""
    c = col_of(c)
    return F.when(c.isNotNull(), F.least(F.greatest(c, F.lit(0.0)), F.lit(1.0)))


def risk_band(mean_p: str | Column) -> Column:
    """Green up to 0.25, Amber up to 0.50, Red above, Unknown when missing."""
    m = col_of(mean_p)
    return (
        F.when(m.isNull(), F.lit("Unknown"))
        .when(m <= 0.25, F.lit("Green"))
        .when(m <= 0.50, F.lit("Amber"))
        .otherwise(F.lit("Red"))
    )


def event_key(programme: str, supplier: str, commodity: str, period: str) -> Column:
    """Event identifier: the four key parts joined by '|' (null when any part is)."""
    sep = F.lit("|")
    return F.concat(
        F.col(programme), sep, F.col(supplier), sep, F.col(commodity), sep, F.col(period)
    )


def numeric_text(c: str | Column) -> Column:
    """True when text, without surrounding white space, reads as a decimal number."""
    return strip_space(c).rlike(DECIMAL_TEXT)
