"""Expressions over file paths of the monthly trip files."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def file_period_key(path: Column | str) -> Column:
    """Period key of a monthly file: its base name after the last ``_``,
    without ``.parquet`` (``2021/trips_2021-03.parquet`` -> ``2021-03``).

    Only the base name is used, so directories never leak into the key.
    """
    p = F.col(path) if isinstance(path, str) else path
    key = F.substring_index(F.substring_index(p, "/", -1), "_", -1)
    # Scans compute this for every row, and a regular expression would take longer than the rest of it.
    return F.when(key.endswith(".parquet"), F.substring(key, F.lit(1), F.length(key) - len(".parquet"))).otherwise(key)


def period_month_index(period: Column | str) -> Column:
    """``year * 12 + month - 1`` of a ``YYYY-MM`` period; null if it is not one."""
    p = F.col(period) if isinstance(period, str) else period
    year = F.substring(p, 1, 4).try_cast("int")
    month = F.substring(p, 6, 2).try_cast("int")
    return F.when(month.between(1, 12), year * 12 + month - 1)


def month_index(ts: Column | str) -> Column:
    """``year * 12 + month - 1`` of a timestamp's wall-clock month."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.year(t) * 12 + F.month(t) - 1
