"""Date arithmetic for job parameters."""

from calendar import monthrange
from datetime import date, timedelta

ONE_DAY = timedelta(days=1)


def date_sql(day: date) -> str:
    """Return a date as a SQL literal."""
    return f"DATE '{day.isoformat()}'"


def days_between(start: date, end: date) -> list[date]:
    """Return the dates from ``start`` to ``end`` inclusive, or an empty list if ``end < start``."""
    return [start + timedelta(days=offset) for offset in range((end - start).days + 1)]


def month_of(day: date) -> date:
    """Return the first day of the month containing ``day``."""
    return day.replace(day=1)


def month_end(day: date) -> date:
    """Return the last day of the month containing ``day``."""
    return day.replace(day=monthrange(day.year, day.month)[1])
