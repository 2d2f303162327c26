"""Date expressions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, expr, month


def is_in_year(column: str, year: int) -> Column:
    """Match `year` with a date range, which unlike `year(column)` allows Parquet predicate pushdown."""
    return col(column).between(date(year, 1, 1), date(year, 12, 31))


def month_index(date_col: Column | str) -> Column:
    """Return the number of months since the start of year 0, so consecutive months differ by one."""
    return F.year(date_col) * 12 + month(date_col) - 1


def month_start(index: Column | str) -> Column:
    """Return the first day of the month for a `month_index` value."""
    return add_months(expr("DATE '0000-01-01'"), index)
