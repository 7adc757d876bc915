"""Exact money arithmetic on decimals (never binary floats)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def cents(value: Column, precision: int = 10) -> Column:
    """Round a numeric value, or numeric JSON text, to cents with halves up.

    Text is converted through a wide decimal first, so ``"2.675"`` becomes 2.68
    rather than inheriting the binary error of a double. Text that is not a
    number, or a value too large for the result, gives NULL instead of failing
    the query under ANSI mode.
    """
    wide = value.try_cast("decimal(38,18)")
    return F.round(wide, 2).try_cast(f"decimal({precision},2)")


def line_amount(unit_price: Column, quantity: Column, precision: int = 12) -> Column:
    """Exact ``unit_price * quantity``; NULL if either side is NULL or too large."""
    return (unit_price * quantity.try_cast("decimal(10,0)")).try_cast(f"decimal({precision},2)")
