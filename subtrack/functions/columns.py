"""Small column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; nothing here calls Python per row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

MODES = ("otp", "sub")
# Purchase-type label of an order line for each basket mode.
LINE_TYPE = {"otp": "OTP", "sub": "Subscription"}
# Order-type label of a cart edit for each mode.
ACTION_TYPE = {"otp": "OTP", "sub": "Sub"}
GIFT = "Free Gift"
ADDED = "added"

# The eight order transition flags, in report order.
TRANSITION_FLAGS = (
    "upsell_otp", "upsell_sub", "downgrade_otp", "downgrade_sub",
    "core_cross_sell_otp", "core_cross_sell_sub",
    "companion_cross_sell_otp", "companion_cross_sell_sub",
)
# The four portfolio cross-sell flags.
PORTFOLIO_FLAGS = (
    "core_cross_sell_otp", "core_cross_sell_sub",
    "companion_cross_sell_otp", "companion_cross_sell_sub",
)


def false_if_null(c: Column) -> Column:
    """Three-valued logic collapsed to two: NULL counts as false."""
    return F.coalesce(c, F.lit(False))


def all_of(*cs: Column) -> Column:
    """AND of the conditions where any NULL makes the result false."""
    return reduce(lambda a, b: a & b, [false_if_null(c) for c in cs])


def any_of(*cs: Column) -> Column:
    return reduce(lambda a, b: a | b, [false_if_null(c) for c in cs])


def ts_flag_columns(flags: tuple[str, ...]) -> list[str]:
    return [f"{f}_ts" for f in flags]


def distinct_time_count(cols: list[str]) -> Column:
    """Number of distinct non-NULL values among the given timestamp columns."""
    arr = F.array(*[F.col(c) for c in cols])
    return F.size(F.array_distinct(F.filter(arr, lambda x: x.isNotNull()))).cast("int")


def latest_time(cols: list[str]) -> Column:
    """Latest non-NULL value among the columns; NULL when all are NULL."""
    return F.greatest(*[F.col(c) for c in cols])


def month_start(c: Column) -> Column:
    return F.trunc(c, "month")


def customer_order_key(customer_id: Column, order_id: Column) -> Column:
    """Text key ``customer-order``; pending ids keep their minus sign."""
    return F.concat(customer_id.cast("string"), F.lit("-"), order_id.cast("string"))
