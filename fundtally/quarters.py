"""Date helpers for calendar quarters."""

from datetime import date, timedelta


def previous_quarter_end(day: date) -> date:
    """Return the last day of the quarter before the one containing `day`."""
    return date(day.year, day.month - (day.month - 1) % 3, 1) - timedelta(1)


def next_quarter_end(day: date) -> date:
    """Return the first quarter end strictly after `day`."""
    # A quarter has at most 92 days, so 93 days after a quarter end is always two quarters later.
    return previous_quarter_end(
        previous_quarter_end(day + timedelta(1)) + timedelta(93)
    )


def quarter_ends(start_date: date, end_date: date) -> list[date]:
    """Return the quarter ends between `start_date` and `end_date`, inclusive."""
    dates, day = [], start_date - timedelta(1)
    while (day := next_quarter_end(day)) <= end_date:
        dates.append(day)
    return dates
