"""Exact money arithmetic and shared aggregate expressions.

Money is summed as DECIMAL(38, 6) and turned back into DOUBLE only at the
end, so a revenue total is the correctly rounded exact sum, whatever the
partitioning, the order of rows or the engine.  Partial sums stay decimal
when a query pre-aggregates before a join.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

MONEY = DecimalType(38, 6)

#: Stands for a value that no decimal can hold (NaN, infinity) in exact sums.  It is far beyond
#: any real total, so a sum that holds one is recognised and shown as NaN.
NOT_A_NUMBER = Decimal(10) ** 20


def money(c: str | Column) -> Column:
    """A money value as an exact decimal; NaN, infinite and absurdly large values stay visible (:data:`NOT_A_NUMBER`)."""
    col = F.col(c) if isinstance(c, str) else c
    fits = F.abs(col) < float(NOT_A_NUMBER)  # false for NaN, which Spark orders above all numbers
    return F.when(fits, col.try_cast(MONEY)).when(col.isNotNull(), F.lit(NOT_A_NUMBER).cast(MONEY))


def money_sum(c: str | Column) -> Column:
    """Exact decimal sum of non-null values; null when there are none."""
    return F.sum(money(c))


def as_double(c: str | Column) -> Column:
    """A sum of money as a double; NaN if any of its values was no number."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col >= F.lit(NOT_A_NUMBER / 2).cast(MONEY), F.lit(float("nan"))).otherwise(col.cast("double"))


def ratio(num: Column, den: Column, scale: float | None = None) -> Column:
    """``num / den`` (times ``scale``), null when ``den`` is 0 or null."""
    top = num * F.lit(scale) if scale is not None else num
    return F.when(den.isNull() | (den == 0), F.lit(None).cast("double")).otherwise(top / den)
