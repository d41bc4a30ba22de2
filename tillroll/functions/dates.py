"""Date and time expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def minute_field(later: Column, earlier: Column) -> Column:
    """The minutes field (0-59) of ``later - earlier``: 75 minutes reads as 15."""
    return F.extract(F.lit("MINUTE"), later - earlier).cast("int")


def days_between(later: Column, earlier: Column) -> Column:
    """Whole days from ``earlier`` to ``later`` as INT."""
    return F.datediff(later, earlier)


def month_index(d: Column) -> Column:
    """Months since year 0, so month differences are plain subtraction."""
    return F.year(d) * 12 + F.month(d)


def drifting_step(start: Column, i: Column, step_months: int | Column) -> Column:
    """The ``i``-th date of a series that adds ``step_months`` to the previous date.

    Each step clamps the day to the end of the month it lands in, and the clamped
    day carries forward: from 31 January the series runs 29 February, 29 March,
    29 April. Element ``i`` lies in the month of ``start + i * step``; its day is
    the smallest day seen so far. Every 24 consecutive months hold a February of
    a common year, so looking back at most 24 steps reaches that minimum.
    """
    step = step_months if isinstance(step_months, Column) else F.lit(step_months)
    j_last = F.least(i, F.lit(24))
    day = F.aggregate(
        F.sequence(F.lit(0), j_last),
        F.dayofmonth(start),
        lambda acc, j: F.least(acc, F.dayofmonth(F.last_day(F.add_months(start, j * step)))),
    )
    anchor = F.add_months(F.trunc(start, "month"), i * step)
    return F.make_date(F.year(anchor), F.month(anchor), day)


def drifting_series(
    start: Column, stop: Column, step_months: int | Column, anchored: bool = False
) -> Column:
    """ARRAY<DATE> of the drifting series from ``start`` while on or before ``stop``.

    NULL or earlier ``stop`` gives an empty array. The series is generated by
    month count and cut at ``stop`` after drifting, since drifted dates fall on
    or before the anchored ones. With ``anchored`` every date is ``start`` plus
    a whole number of steps instead (31 January, 29 February, 31 March).
    """
    step = step_months if isinstance(step_months, Column) else F.lit(step_months)
    last_i = F.floor((month_index(stop) - month_index(start)) / step).cast("int")
    idx = F.when(stop >= start, F.sequence(F.lit(0), last_i)).otherwise(F.array().cast("array<int>"))
    if anchored:
        dates = F.transform(idx, lambda i: F.add_months(start, i * step))
    else:
        dates = F.transform(idx, lambda i: drifting_step(start, i, step))
    return F.filter(dates, lambda d: d <= stop)
