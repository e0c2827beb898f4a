"""Date and TIMESTAMP_NTZ helpers, all independent of the session time zone."""

from collections.abc import Iterable
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


def timestamp_ntz_literal(value: date | datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal, treating a date as midnight."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def elapsed_days(start: str, end: str) -> Column:
    """Return the signed difference between two timestamp columns in fractional days."""
    return F.expr(f"double(CAST({end} - {start} AS decimal(18,6))) / {SECONDS_PER_DAY}")


def day_of(column: str) -> Column:
    """Cast a timestamp column to a date."""
    return F.expr(f"CAST({column} AS date)")


def month_of(column: str) -> Column:
    """Truncate a date or timestamp column to the first day of the month."""
    return F.trunc(day_of(column), "month")


def date_isin(column: str, dates: Iterable[date | None]) -> Column:
    """Return a predicate testing whether a date column is in `dates`; None matches null."""
    dates = set(dates)
    sorted_dates = sorted(dates - {None})
    if not sorted_dates:
        condition = "false"
    elif len(sorted_dates) == (sorted_dates[-1] - sorted_dates[0]).days + 1:
        condition = (
            f"{column} BETWEEN DATE '{sorted_dates[0]}' AND DATE '{sorted_dates[-1]}'"
        )
    else:
        literals = ", ".join(f"DATE '{day}'" for day in sorted_dates)
        condition = f"{column} IN ({literals})"
    return F.expr(f"{condition} OR {column} IS NULL" if None in dates else condition)


def inclusive_date_range(start: date, end: date) -> list[date]:
    """Return the dates from `start` to `end`, inclusive."""
    if end < start:
        raise ValueError(f"the range ends on {end}, before its start {start}")
    return [start + timedelta(days=offset) for offset in range((end - start).days + 1)]


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)
