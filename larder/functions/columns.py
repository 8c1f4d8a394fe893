"""Column expressions shared by the operators: search, numbers in text, calendar flags and display text.

All are compositions of Spark built-ins, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from larder.policy import FIXED_HOLIDAYS

# A number typed as text: optional sign, digits, optional point with digits.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?$"

# Display formats: day, short English month, year, then 12-hour clock with AM/PM.
DATE_TEXT_FORMAT = "dd MMM yyyy, hh:mm a"
CURRENCY_SIGN = "₹"


def contains_ci(col: Column | str, term: str) -> Column:
    """Case-insensitive literal substring test: '%' and '_' in the term have no special meaning."""
    col = F.col(col) if isinstance(col, str) else col
    return F.lower(col).contains(term.lower())


def name_or_sku_contains(term: str) -> Column:
    return contains_ci("name", term) | contains_ci("sku", term)


def is_number_text(text: Column) -> Column:
    """True when ``text``, trimmed, is an optional sign, digits and an optional point with digits."""
    return F.coalesce(F.trim(text).rlike(NUMBER_PATTERN), F.lit(False))






def truncate_int(value: Column) -> Column:
    """Truncate toward zero to an int ('10.7' gives 10, '-2.5' gives -2); NULL when too large."""
    return F.when(value >= 0, F.floor(value)).otherwise(F.ceil(value)).try_cast("int")


def first_failure(*checks: tuple[Column, str]) -> Column:
    """The message of the first check that is not true (NULL counts as failed); NULL when every check passes."""
    expr = None
    for ok, message in checks:
        failed = ~F.coalesce(ok, F.lit(False))
        expr = F.when(failed, message) if expr is None else expr.when(failed, message)
    return expr




def is_weekend(day: Column) -> Column:
    """1 on Saturday and Sunday, else 0 (``weekday`` counts Monday as 0)."""
    return (F.weekday(day) >= 5).cast("int")


def is_fixed_holiday(day: Column, holidays: tuple[tuple[int, int], ...] = FIXED_HOLIDAYS) -> Column:
    """1 when the date's (month, day) is one of the fixed holidays, else 0."""
    md = F.month(day) * 100 + F.dayofmonth(day)
    return md.isin([m * 100 + d for m, d in holidays]).cast("int")


def date_text(ts: Column) -> Column:
    return F.date_format(ts, DATE_TEXT_FORMAT)


def money_text(amount: Column) -> Column:
    """Rupee sign, thousands separators and exactly two decimals."""
    return F.concat(F.lit(CURRENCY_SIGN), F.format_number(amount, 2))


def date_lit(day: dt.date) -> Column:
    return F.lit(day.isoformat()).cast("date")


def day_start(day: dt.date) -> Column:
    """Midnight of ``day`` as a local timestamp (independent of the session time zone)."""
    return F.lit(day.isoformat()).cast("timestamp_ntz")


def ts_lit(ts: dt.datetime) -> Column:
    """A local timestamp literal, independent of the session time zone."""
    return F.lit(ts.isoformat(sep=" ")).cast("timestamp_ntz")
