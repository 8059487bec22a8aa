"""Date arithmetic on `timestamp_ntz` columns. Results are independent of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

# A timestamp is a signed 64-bit count of microseconds.
MAX_MICROS = 2**63 - 1
MICROS_PER_DAY = 86_400_000_000


def start_of_day(day: date) -> Column:
    """Return the start of a day as a `timestamp_ntz` literal, which supports Parquet predicate pushdown."""
    return F.expr(f"timestamp_ntz'{day.year:04d}-{day.month:02d}-{day.day:02d}'")


def days(count: int) -> Column:
    """Return an interval of `count` 24-hour days."""
    return F.expr(f"interval '{count:d}' day")


def microseconds(ts: Column | str) -> Column:
    """Convert a timestamp to integer microseconds since the Unix epoch."""
    elapsed = (F.col(ts) if isinstance(ts, str) else ts) - start_of_day(
        date(1970, 1, 1)
    )
    return F.call_function("div", elapsed, F.expr("interval 1 microsecond"))


def year_of(ts: Column | str) -> Column:
    """Return the calendar year as a bigint, consistent with all other integer columns in the tables."""
    return F.year(ts).cast("long")


def in_calendar_year(ts: Column, year: int) -> Column:
    """Check whether a timestamp is in the year. Uses a range predicate because `year(x) = y` is not pushed down."""
    return (ts >= start_of_day(date(year, 1, 1))) & (
        ts < start_of_day(date(year + 1, 1, 1))
    )


def in_bank_year(ts: Column, year: int) -> Column:
    """Check whether a timestamp is in the bank year, which ends on 31 December at 00:00 inclusive."""
    return ts.between(start_of_day(date(year, 1, 1)), start_of_day(date(year, 12, 31)))


def in_any_bank_year(ts: Column) -> Column:
    """Check whether a timestamp is in any bank year. Times after 00:00 on 31 December are not."""
    return ts <= F.make_date(F.year(ts), F.lit(12), F.lit(31)).cast("timestamp_ntz")


def full_days_between(start: Column, end: Column) -> Column:
    """Count complete 24-hour periods from `start` to `end`, rather than calendar day boundaries."""
    return F.extract(F.lit("DAY"), end - start).cast("long")


def full_years_between(start: Column, end: Column) -> Column:
    """Count complete years between two calendar dates, truncating toward zero.

    An anniversary of 29 February falls on the last day of February.
    """
    return (
        F.months_between(end.cast("date"), start.cast("date"), roundOff=False) / 12
    ).cast("long")


def months_since(start_date: date, ts: Column | str) -> Column:
    """Count calendar months from `start_date` to `ts`, ignoring the day of the month."""
    return F.year(ts) * 12 + F.month(ts) - (start_date.year * 12 + start_date.month)


def ceil_date(ts: Column) -> Column:
    """Round a timestamp up to a date. A timestamp at exactly 00:00 keeps its date."""
    day = ts.cast("date")
    return F.when(ts == day.cast("timestamp_ntz"), day).otherwise(F.date_add(day, 1))


def is_month_end(ts: Column) -> Column:
    """Check whether a timestamp falls on the last day of its month."""
    day = ts.cast("date")
    return day == F.last_day(day)


def add_months(
    ts: Column, months: Column, to_month_end: Column | None = None
) -> Column:
    """Add whole months to a timestamp, preserving the time of day.

    Month-end dates map to month-end dates, and days past the end of the target month are clamped to its last day.
    `to_month_end` forces a month-end result for other days too.
    """
    return _with_date(ts, _add_months_to_date(ts, months, to_month_end))


def try_add_months(
    ts: Column, months: Column, to_month_end: Column | None = None
) -> Column:
    """Like `add_months` for any non-negative number of months, but return null on timestamp overflow."""
    max_epoch_day, max_time_micros = divmod(MAX_MICROS, MICROS_PER_DAY)
    # Cap the month count, since an offset wider than the full timestamp range could overflow even a date.
    target_date = _add_months_to_date(
        ts, F.least(months, F.lit(2 * max_epoch_day // 28)), to_month_end
    )
    is_time_in_range = _time_of_day(ts) <= F.expr(
        f"interval {max_time_micros} microseconds"
    )
    is_in_range = months.isNotNull() & (
        F.unix_date(target_date) < max_epoch_day + is_time_in_range.cast("int")
    )
    return F.when(is_in_range, _with_date(ts, target_date))


def _add_months_to_date(
    ts: Column, months: Column, to_month_end: Column | None
) -> Column:
    shifted_date = F.add_months(ts.cast("date"), months.cast("int"))
    use_month_end = (
        is_month_end(ts) if to_month_end is None else is_month_end(ts) | to_month_end
    )
    return F.when(use_month_end, F.last_day(shifted_date)).otherwise(shifted_date)


def _with_date(ts: Column, day: Column) -> Column:
    return day.cast("timestamp_ntz") + _time_of_day(ts)


def _time_of_day(ts: Column) -> Column:
    return ts - ts.cast("date").cast("timestamp_ntz")
