"""Calendar attributes of a purchase day."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def purchase_date(ts: str | Column) -> Column:
    """The calendar day of a timestamp.

    For TIMESTAMP_NTZ this is the day of the stored wall-clock time; for a
    zoned TIMESTAMP it is the day in the session time zone.
    """
    return F.to_date(F.col(ts) if isinstance(ts, str) else ts)


def weekday_name(d: str | Column) -> Column:
    """Short English weekday name, ``Mon`` to ``Sun``."""
    return F.date_format(F.col(d) if isinstance(d, str) else d, "E")


def date_parts(d: str = "data") -> list[Column]:
    """Year, month, day of month, quarter and weekday name of a DATE column."""
    c = F.col(d)
    return [
        F.year(c).alias("ano"),
        F.month(c).alias("mes"),
        F.dayofmonth(c).alias("dia"),
        F.quarter(c).alias("trimestre"),
        weekday_name(c).alias("nome_dia_semana"),
    ]


def month_index(year: Column, month: Column) -> Column:
    """Months since year 0, so calendar neighbours differ by one."""
    return year * 12 + month - 1
