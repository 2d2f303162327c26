"""Exact decimal arithmetic. Every result is rounded once, to cents, half away from zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, try_divide

from forecourt.schema import DISCOUNT_RULE, PRICE_RULE

PRICE_TYPE = "decimal(10,2)"
LIST_PRICE_TYPE = "decimal(14,2)"
TOTAL_TYPE = "decimal(24,2)"


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def total(amount: Column | str) -> Column:
    """Sum amounts or partial sums and cast the result to `TOTAL_TYPE`."""
    return F.sum(amount).cast(TOTAL_TYPE)


def mean_from_total(amount_total: Column | str, count: Column | str) -> Column:
    """Compute a mean price from a sum and count; null if there are no rows.

    `avg` rounds to six decimal places first, so rounding it to cents risks a double-rounding error.
    This division keeps sixteen places, enough for groups of up to 10^14 rows.
    """
    return try_divide(_to_column(amount_total).cast(TOTAL_TYPE), count).cast(PRICE_TYPE)


def mean(price: Column | str) -> Column:
    """Compute the exact mean of a group's prices."""
    return mean_from_total(F.sum(price), F.count(price))


def percentage(numerator: Column | str, denominator: Column | str) -> Column:
    """Return one count as a percentage of another; null if the denominator is zero."""
    return try_divide(
        _to_column(numerator).cast("decimal(19,0)") * 100, denominator
    ).cast("decimal(5,2)")


def has_list_price() -> Column:
    """Check whether the list price can be derived, which requires a discount below 100%."""
    return col("discount") < 100


def list_price(price: Column | str = "price") -> Column:
    """Compute the price before the row's percentage `discount` was applied."""
    return try_divide(_to_column(price) * 100, 100 - col("discount")).cast(
        LIST_PRICE_TYPE
    )


def is_in_range() -> Column:
    """Check whether `price` and `discount` satisfy the fact table's range constraints."""
    return expr(f"({PRICE_RULE}) AND ({DISCOUNT_RULE})")
