"""Default reporting year and month arithmetic for job parameters."""

from datetime import date

YEAR_START = date(2023, 7, 1)
YEAR_END = date(2024, 6, 30)
LAST_CLOSE = date(2024, 3, 31)


def add_months(day: date, months: int) -> date:
    """Return the first day of the month that is ``months`` months after the month of ``day``."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, 1)


def months_from(day: date, count: int) -> list[date]:
    """Return the start dates of ``count`` consecutive months, beginning with the month of ``day``."""
    return [add_months(day, offset) for offset in range(count)]


def days_in_month(day: date) -> int:
    return (add_months(day, 1) - add_months(day, 0)).days
