"""Calendar helpers: UTC buckets, bucket spines and named ranges."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

GRAINS = ("hour", "day", "month")


def ts_lit(value: str | dt.datetime | dt.date) -> Column:
    """A timestamp literal read as UTC."""
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S")
    elif isinstance(value, dt.date):
        value = value.isoformat()
    return F.to_timestamp(F.lit(value))


def bucket(c: str | Column, grain: str, tz: str = "UTC") -> Column:
    """Start of the bucket holding ``c``: a date for day/month, a timestamp for hour.

    With a zone other than UTC the instant is first moved to that zone's wall
    clock, per row, so daylight saving is honoured for every historical row.
    """
    col = F.col(c) if isinstance(c, str) else c
    if tz != "UTC":
        col = F.from_utc_timestamp(col, tz)
    if grain == "hour":
        return F.date_trunc("hour", col)
    if grain == "day":
        return F.to_date(col)
    if grain == "month":
        return F.trunc(F.to_date(col), "month")
    if grain == "year":
        return F.year(col)
    raise ValueError(f"unknown grain {grain!r}")


def choose_grain(start: str, end: str) -> str:
    """Bucket size for ``[start, end)``: hours up to two days, days under a quarter year, else months.

    The span is measured between the first and the last second of the range,
    and a quarter year is 365 / 4 days.
    """
    days = ((dt.datetime.fromisoformat(end) - dt.datetime.fromisoformat(start)).total_seconds() - 1) / 86400
    if days <= 2:
        return "hour"
    if days < 365 / 4:
        return "day"
    return "month"


def bucket_sequence(start: str, end: str, grain: str) -> Column:
    """Array of every bucket start in ``[start, end)``."""
    last = f"(timestamp'{end}' - INTERVAL 1 MICROSECOND)"
    if grain == "hour":
        seq = f"sequence(date_trunc('hour', timestamp'{start}'), date_trunc('hour', {last}), INTERVAL 1 HOUR)"
    elif grain == "day":
        seq = f"sequence(to_date(timestamp'{start}'), to_date({last}), INTERVAL 1 DAY)"
    elif grain == "month":
        seq = (f"sequence(trunc(to_date(timestamp'{start}'), 'month'), "
               f"trunc(to_date({last}), 'month'), INTERVAL 1 MONTH)")
    else:
        raise ValueError(f"unknown grain {grain!r}")
    return F.expr(seq)


def spine(spark: SparkSession, start: str, end: str, grain: str, name: str = "bucket") -> DataFrame:
    """Every bucket start in ``[start, end)``: one row each.

    The spine is a function of the range only, so it stays tiny whatever the
    data size; reports left-join their aggregates onto it to fill gaps.
    """
    return spark.range(1).select(F.explode(bucket_sequence(start, end, grain)).alias(name))


def year_spine(spark: SparkSession, first: int, last: int, name: str = "year") -> DataFrame:
    return spark.range(first, last + 1).select(F.col("id").cast("int").alias(name))


def in_range(c: str | Column, start: str | None, end: str | None) -> Column:
    """``start <= c < end`` with open ends; stays a plain range so it reaches the scan."""
    col = F.col(c) if isinstance(c, str) else c
    cond = F.lit(True)
    if start is not None:
        cond = cond & (col >= ts_lit(start))
    if end is not None:
        cond = cond & (col < ts_lit(end))
    return cond


def add_months(d: dt.date, months: int) -> dt.date:
    y, m = divmod(d.month - 1 + months, 12)
    return dt.date(d.year + y, m + 1, 1)


def named_range(name: str, as_of: dt.datetime, week_start: int = 0) -> tuple[dt.datetime, dt.datetime]:
    """UTC ``[start, end)`` of a named range relative to ``as_of``.

    ``today`` and the ``this_*`` ranges end at ``as_of``; the others end where
    the following period starts. ``week_start`` is 0 for Monday, 6 for Sunday.
    Quarters use calendar arithmetic, so ``last_quarter`` in January starts in
    October of the previous year.
    """
    day = as_of.replace(hour=0, minute=0, second=0, microsecond=0)
    one_day = dt.timedelta(days=1)
    week0 = day - dt.timedelta(days=(day.weekday() - week_start) % 7)
    month0 = dt.datetime.combine(add_months(day.date(), 0), dt.time())
    q_first_month = (day.month - 1) // 3 * 3 + 1
    quarter0 = dt.datetime(day.year, q_first_month, 1)
    year0 = dt.datetime(day.year, 1, 1)

    def months_back(start: dt.datetime, n: int) -> dt.datetime:
        return dt.datetime.combine(add_months(start.date(), -n), dt.time())

    ranges = {
        "today": (day, as_of),
        "yesterday": (day - one_day, day),
        "this_week": (week0, as_of),
        "last_week": (week0 - 7 * one_day, week0),
        "this_month": (month0, as_of),
        "last_month": (months_back(month0, 1), month0),
        "this_quarter": (quarter0, as_of),
        "last_quarter": (months_back(quarter0, 3), quarter0),
        "this_year": (year0, as_of),
        "last_year": (dt.datetime(day.year - 1, 1, 1), year0),
    }
    if name not in ranges:
        raise ValueError(f"unknown range {name!r}")
    return ranges[name]


RANGE_NAMES = ("today", "yesterday", "this_week", "last_week", "this_month", "last_month",
               "this_quarter", "last_quarter", "this_year", "last_year")
