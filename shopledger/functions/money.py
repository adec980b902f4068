"""Exact money arithmetic on Spark decimals.

Amounts stay decimal from the scan to the final cell: converted amounts are
``amount / rate`` held at 18 decimals, sums are taken on that exact value and
rounded half up once, at the end (``cents``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Converted per-row amounts: 20 integer digits, 18 decimals. Rounding a row to
# 1e-18 keeps the error of a trillion-row sum far below a cent while leaving
# room for totals up to 1e20 before overflow.
CONVERTED = "decimal(38,18)"
CENTS = "decimal(38,2)"


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_store(amount: str | Column, rate: str | Column = "rate") -> Column:
    """Amount in store currency: divide by the row's own exchange rate."""
    return F.try_divide(col_(amount), col_(rate)).cast(CONVERTED)


def cents(c: str | Column) -> Column:
    """Round half up to 2 decimals, once."""
    return F.round(col_(c), 2).cast(CENTS)


def round_to(c: str | Column, scale: int) -> Column:
    return F.round(col_(c), scale).cast(f"decimal(38,{scale})")


def zero() -> Column:
    return F.lit(0).cast(CONVERTED)


def sum0(c: str | Column) -> Column:
    """Sum that is 0 rather than NULL over no rows (keeps the input type)."""
    return F.coalesce(F.sum(col_(c)), F.lit(0))
