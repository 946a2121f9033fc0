"""Time and ratio expressions.

All of them work on ``TIMESTAMP_NTZ`` wall-clock values and give the same
answer under any session time zone or ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Full English month names, January first.
MONTH_NAMES = [
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
]


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def seconds_between(end: Column | str, start: Column | str) -> Column:
    """Whole seconds from ``start`` to ``end``; each side is cut to a whole
    second first, so 00:00:00.9 -> 00:00:01.1 is one second."""
    return F.unix_timestamp(_col(end)) - F.unix_timestamp(_col(start))


def month_name(month: Column | str) -> Column:
    """English name of a month number; null outside 1-12."""
    m = _col(month).cast("int")
    names = F.array(*[F.lit(n) for n in MONTH_NAMES])
    return F.when(m.between(1, 12), F.element_at(names, m))


def day_type_label(is_weekend: Column | str = "is_weekend") -> Column:
    """``Weekend`` for true; ``Weekday`` for false and for null."""
    return F.when(_col(is_weekend), F.lit("Weekend")).otherwise(F.lit("Weekday"))


def rounded_ratio(numerator: Column | str, denominator: Column | str, scale: int = 0) -> Column:
    """numerator / denominator as a double, rounded half away from zero;
    null instead of an error when the denominator is 0 or null."""
    return F.round(F.try_divide(_col(numerator).cast("double"), _col(denominator)), scale)


def wall_micros(moment: Column | str) -> Column:
    """Microseconds from 1970-01-01 00:00 to a wall-clock time, whatever the session's time zone."""
    elapsed = _col(moment) - F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")
    return (elapsed.cast("interval second").cast("decimal(18,6)") * 1_000_000).cast("bigint")


def wall_time(micros: Column | str) -> Column:
    """The wall-clock time of :func:`wall_micros`."""
    seconds = _col(micros).cast("decimal(18,0)") / F.lit(1_000_000).cast("decimal(7,0)")
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'") + F.make_dt_interval(secs=seconds.cast("decimal(18,6)"))


def cut_down(number: Column | str, step: int) -> Column:
    """The greatest multiple of ``step`` that isn't above ``number``, also below zero."""
    return _col(number) - F.pmod(_col(number), F.lit(step).cast("bigint"))
