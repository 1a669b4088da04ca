"""Strict parsing of year-month-day dates with optional zero padding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

YMD_TEXT = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"


def ymd_date(text: Column) -> Column:
    """``2015-3-7`` or ``2015-03-07`` as a DATE; NULL for impossible dates like ``2011-2-30``."""
    return F.when(text.rlike(YMD_TEXT), F.try_to_date(text, "yyyy-M-d"))


def year_range(col: str, year: int) -> Column:
    """``col`` falls in calendar ``year``, written as a range so Parquet can push it down."""
    return (F.col(col) >= F.lit(f"{year:04d}-01-01").cast("date")) & (
        F.col(col) < F.lit(f"{year + 1:04d}-01-01").cast("date")
    )
