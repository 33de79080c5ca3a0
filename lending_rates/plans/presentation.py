"""Presentation order, applied once at the end of a plan and never inside views."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_first(df: DataFrame, time_col: str = "hour", name_col: str = "market_name") -> DataFrame:
    """Newest rows first, then by market name (NULL times and names last)."""
    return df.orderBy(F.col(time_col).desc_nulls_last(), F.col(name_col).asc_nulls_last())
